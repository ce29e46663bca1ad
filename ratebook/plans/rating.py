"""Rating jobs: payments priced by the rule in force, and the fee tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import knowledge, rating, timelines
from ratebook.operators.rating import standard_sources
from ratebook.sources.sinks import scratch_path
from ratebook.sources.versioned import commit_version
from ratebook.sources.tables import PricingTables


def _tables(spark: SparkSession, data_dir: str) -> PricingTables:
    return PricingTables(spark, data_dir)


def rate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees of every payment, sorted by payment_id."""
    t = _tables(spark, data_dir)
    return rating.rate_payments(t.payments, t.custom_pricing, t.default_pricing)


def run_rate_payments(spark: SparkSession, data_dir: str, output_root: str) -> DataFrame:
    """Rate all payments and commit the result as a new version of the table at ``output_root``."""
    return spark.read.parquet(commit_version(spark, rate_payments(spark, data_dir), output_root))


def rate_payments_month_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating with customer rules matched inside calendar-month buckets; same rows as rate_payments."""
    t = _tables(spark, data_dir)
    return rating.rate_payments(t.payments, t.custom_pricing, t.default_pricing, bucket="month")


def price_as_known_on(spark: SparkSession, data_dir: str, known_at: str | None = None) -> DataFrame:
    """Each payment's price by the records of one moment, by default of its own arrival, beside today's."""
    t = _tables(spark, data_dir)
    moment = F.lit(known_at) if known_at else F.col("ingested_at")
    return knowledge.prices_as_known(t.payments, t.custom_pricing, t.default_pricing, t.pricing_updates, moment)


def payment_fees_from_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating by the wall-clock calendar date of payment_ts instead of payment_date."""
    t = _tables(spark, data_dir)
    payments = t.payments.withColumn("payment_date", F.to_date("payment_ts"))
    return rating.rate_payments(payments, t.custom_pricing, t.default_pricing)


def custom_pricing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment paired with every customer rule valid on its date."""
    t = _tables(spark, data_dir)
    return rating.candidates(t.payments, [rating.custom_source(t.custom_pricing)])


def default_pricing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment paired with every method default valid on its date."""
    t = _tables(spark, data_dir)
    return rating.candidates(t.payments, [rating.default_source(t.default_pricing)])


def ranked_pricing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates numbered per payment_id by priority, then latest start."""
    t = _tables(spark, data_dir)
    return rating.ranked_candidates(t.payments, standard_sources(t.custom_pricing, t.default_pricing))


def active_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning rule per payment, unpriced payments kept."""
    t = _tables(spark, data_dir)
    return rating.active_pricing(t.payments, t.custom_pricing, t.default_pricing)


def payment_fee_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees per payment with the pricing source that produced them."""
    t = _tables(spark, data_dir)
    return rating.fee_breakdown(t.payments, standard_sources(t.custom_pricing, t.default_pricing))


def rate_payments_with_partner_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating with partner rules ranked between customer rules and method defaults."""
    t = _tables(spark, data_dir)
    return rating.rate_with_partner_overrides(t.payments, t.custom_pricing, t.partner_pricing,
                                              t.default_pricing)


def rate_payments_normalised(spark: SparkSession, data_dir: str, prices_path: str | None = None) -> DataFrame:
    """Write the price table with one custom price per day, then rate all payments from it."""
    t = _tables(spark, data_dir)
    path = prices_path or scratch_path(spark, "price-table")
    timelines.price_table(t.custom_pricing).write.parquet(path)
    return rating.rate_from_price_table(t.payments, spark.read.parquet(path), t.default_pricing)


def payment_pricing_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pricing row behind each payment's fee, and how many others tied with it."""
    t = _tables(spark, data_dir)
    return rating.pricing_trace(t.payments, t.custom_pricing, t.default_pricing)


# Reference SQL (DuckDB dialect) for the rating jobs, over tables named like the inputs.

# Every payment paired with every customer rule valid on its date.
CUSTOM_PRICING_MATCHES_SQL = """
SELECT p.payment_id, p.customer_id, p.payment_date, p.payment_method_id, p.total_volume,
       c.starts_at, c.ends_at, c.fixed_rate, c.variable_rate,
       1 AS priority_id, 'custom_pricing' AS priority_name
FROM payments p JOIN custom_pricing c
  ON c.customer_id = p.customer_id AND c.payment_method_id = p.payment_method_id
 AND p.payment_date >= c.starts_at AND p.payment_date < COALESCE(c.ends_at, DATE '9999-12-31')
"""

# Every payment paired with every method default valid on its date.
DEFAULT_PRICING_MATCHES_SQL = """
SELECT p.payment_id, p.customer_id, p.payment_date, p.payment_method_id, p.total_volume,
       d.starts_at, d.ends_at, d.fixed_rate, d.variable_rate,
       2 AS priority_id, 'default_pricing' AS priority_name
FROM payments p JOIN default_pricing d
  ON d.payment_method_id = p.payment_method_id
 AND p.payment_date >= d.starts_at AND p.payment_date < COALESCE(d.ends_at, DATE '9999-12-31')
"""

# Both match sets stacked.
CANDIDATES_SQL = CUSTOM_PRICING_MATCHES_SQL + "UNION ALL" + DEFAULT_PRICING_MATCHES_SQL

# The winning rule per payment_id (null ids excluded).
WINNERS_SQL = f"""
SELECT payment_id, priority_name, fixed_rate, variable_rate FROM (
  SELECT *, row_number() OVER (
    PARTITION BY payment_id ORDER BY priority_id, starts_at DESC,
      COALESCE(ends_at, DATE '9999-12-31') DESC, fixed_rate DESC NULLS LAST,
      variable_rate DESC NULLS LAST) AS rn
  FROM ({CANDIDATES_SQL}) m WHERE payment_id IS NOT NULL) r
WHERE rn = 1
"""

ACTIVE_PRICING_SQL = f"""
SELECT p.payment_id, p.total_volume, w.priority_name, w.fixed_rate, w.variable_rate
FROM payments p LEFT JOIN ({WINNERS_SQL}) w ON w.payment_id = p.payment_id
"""

PAYMENT_FEE_BREAKDOWN_SQL = f"""
SELECT payment_id, total_volume, priority_name,
       CAST(COALESCE(fixed_rate, 0) AS DECIMAL(10,4)) AS total_fixed_fee,
       CAST(COALESCE(variable_rate, 0) * CAST(total_volume AS DECIMAL(28,2)) AS DECIMAL(29,6))
         AS total_variable_fee,
       CAST(COALESCE(fixed_rate, 0) + COALESCE(variable_rate, 0) * CAST(total_volume AS DECIMAL(28,2))
         AS DECIMAL(30,6)) AS total_fee
FROM ({ACTIVE_PRICING_SQL}) a
"""

RATE_PAYMENTS_SQL = f"""
SELECT payment_id, total_volume, total_fixed_fee, total_variable_fee, total_fee
FROM ({PAYMENT_FEE_BREAKDOWN_SQL}) f ORDER BY payment_id
"""

RANKED_PRICING_CANDIDATES_SQL = f"""
SELECT *, CAST(row_number() OVER (
    PARTITION BY payment_id ORDER BY priority_id, starts_at DESC,
      COALESCE(ends_at, DATE '9999-12-31') DESC, fixed_rate DESC NULLS LAST,
      variable_rate DESC NULLS LAST) AS INTEGER) AS rn
FROM ({CANDIDATES_SQL}) m
"""

PAYMENT_FEES_FROM_TIMESTAMPS_SQL = (
    "WITH payments AS (SELECT * REPLACE (CAST(payment_ts AS DATE) AS payment_date) FROM payments) "
    + RATE_PAYMENTS_SQL)

RATE_PAYMENTS_WITH_PARTNER_OVERRIDES_SQL = """
WITH m AS (
  SELECT p.payment_id, 1 AS pr, 'custom_pricing' AS src, c.starts_at,
         COALESCE(c.ends_at, DATE '9999-12-31') AS e, c.fixed_rate, c.variable_rate
  FROM payments p JOIN custom_pricing c
    ON c.customer_id = p.customer_id AND c.payment_method_id = p.payment_method_id
   AND p.payment_date >= c.starts_at AND p.payment_date < COALESCE(c.ends_at, DATE '9999-12-31')
  UNION ALL
  SELECT p.payment_id, 2, 'partner_pricing', r.starts_at, COALESCE(r.ends_at, DATE '9999-12-31'),
         r.fixed_rate, r.variable_rate
  FROM payments p JOIN partner_pricing r
    ON r.partner_id = p.partner_id AND r.payment_method_id = p.payment_method_id
   AND p.payment_date >= r.starts_at AND p.payment_date < COALESCE(r.ends_at, DATE '9999-12-31')
  UNION ALL
  SELECT p.payment_id, 3, 'default_pricing', d.starts_at, COALESCE(d.ends_at, DATE '9999-12-31'),
         d.fixed_rate, d.variable_rate
  FROM payments p JOIN default_pricing d
    ON d.payment_method_id = p.payment_method_id
   AND p.payment_date >= d.starts_at AND p.payment_date < COALESCE(d.ends_at, DATE '9999-12-31')),
w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY pr, starts_at DESC,
      e DESC, fixed_rate DESC NULLS LAST, variable_rate DESC NULLS LAST) AS rn
    FROM m WHERE payment_id IS NOT NULL) x WHERE rn = 1)
SELECT p.payment_id, p.total_volume, w.src AS priority_name,
       CAST(COALESCE(w.fixed_rate, 0) AS DECIMAL(10,4)) AS total_fixed_fee,
       CAST(COALESCE(w.variable_rate, 0) * CAST(p.total_volume AS DECIMAL(28,2)) AS DECIMAL(29,6))
         AS total_variable_fee,
       CAST(COALESCE(w.fixed_rate, 0) + COALESCE(w.variable_rate, 0)
         * CAST(p.total_volume AS DECIMAL(28,2)) AS DECIMAL(30,6)) AS total_fee
FROM payments p LEFT JOIN w ON w.payment_id = p.payment_id
"""

PAYMENT_PRICING_TRACE_SQL = """
WITH m AS (
  SELECT DISTINCT p.payment_id, 1 AS pr, 'custom_pricing' AS src, c.pricing_id, c.starts_at, c.fixed_rate, c.variable_rate
  FROM payments p JOIN custom_pricing c
    ON c.customer_id = p.customer_id AND c.payment_method_id = p.payment_method_id
   AND p.payment_date >= c.starts_at AND p.payment_date < COALESCE(c.ends_at, DATE '9999-12-31')
  UNION ALL
  SELECT DISTINCT p.payment_id, 2, 'default_pricing', d.pricing_id, d.starts_at, d.fixed_rate, d.variable_rate
  FROM payments p JOIN default_pricing d
    ON d.payment_method_id = p.payment_method_id
   AND p.payment_date >= d.starts_at AND p.payment_date < COALESCE(d.ends_at, DATE '9999-12-31')),
w AS (SELECT *, count(*) OVER (PARTITION BY payment_id, pr, starts_at) - 1 AS ties FROM m WHERE payment_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY pr, starts_at DESC, pricing_id DESC) = 1)
SELECT p.payment_id, p.total_volume, w.src AS priority_name, w.pricing_id, w.starts_at, w.fixed_rate, w.variable_rate,
       CAST(COALESCE(w.fixed_rate, 0) + COALESCE(w.variable_rate, 0) * CAST(p.total_volume AS DECIMAL(28,2))
         AS DECIMAL(30,6)) AS total_fee, COALESCE(w.ties, 0) AS tied_rules
FROM payments p LEFT JOIN w ON w.payment_id = p.payment_id
"""

# For each payment, the last change of each matching rule by its arrival, and the last of all.
PRICE_AS_KNOWN_ON_SQL = """
WITH p AS (SELECT DISTINCT payment_id, ingested_at, customer_id, payment_method_id, payment_date
           FROM payments WHERE payment_id IS NOT NULL),
feed AS (
  SELECT pricing_id, changed_at, update_id, op, customer_id, payment_method_id, starts_at, ends_at, fixed_rate, variable_rate
  FROM pricing_updates
  UNION ALL
  SELECT pricing_id, NULL, NULL, 'stored', customer_id, payment_method_id, starts_at, ends_at, fixed_rate, variable_rate
  FROM custom_pricing),
moments AS (SELECT 'known' AS side, * FROM p UNION ALL SELECT 'current', * FROM p),
-- Only changes of rules that ever had the payment's keys can matter.
touched AS (SELECT DISTINCT customer_id, payment_method_id, pricing_id FROM feed
            WHERE customer_id IS NOT NULL AND payment_method_id IS NOT NULL),
states AS (
  SELECT m.side, m.payment_id, m.ingested_at, m.payment_date, m.customer_id AS c, m.payment_method_id AS pm, f.*
           EXCLUDE (changed_at, update_id)
  FROM moments m JOIN touched t ON t.customer_id = m.customer_id AND t.payment_method_id = m.payment_method_id
  JOIN feed f ON f.pricing_id = t.pricing_id AND (f.changed_at IS NULL OR m.side = 'current' OR f.changed_at <= m.ingested_at)
  QUALIFY row_number() OVER (PARTITION BY m.side, m.payment_id, m.ingested_at, f.pricing_id
                             ORDER BY f.changed_at DESC NULLS LAST, f.update_id DESC NULLS LAST) = 1),
candidates AS (
  SELECT side, payment_id, ingested_at, 1 AS priority, 'custom_pricing' AS source, starts_at, ends_at, fixed_rate, variable_rate
  FROM states WHERE op <> 'delete' AND customer_id = c AND payment_method_id = pm
    AND starts_at <= payment_date AND payment_date < COALESCE(ends_at, DATE '9999-12-31')
  UNION ALL
  SELECT m.side, m.payment_id, m.ingested_at, 2, 'default_pricing', d.starts_at, d.ends_at, d.fixed_rate, d.variable_rate
  FROM moments m JOIN default_pricing d ON d.payment_method_id = m.payment_method_id
   AND d.starts_at <= m.payment_date AND m.payment_date < COALESCE(d.ends_at, DATE '9999-12-31')),
w AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (
    PARTITION BY side, payment_id, ingested_at ORDER BY priority, starts_at DESC, COALESCE(ends_at, DATE '9999-12-31') DESC,
      fixed_rate DESC NULLS LAST, variable_rate DESC NULLS LAST) = 1)
SELECT p.payment_id, p.ingested_at, k.source AS known_source, k.fixed_rate AS known_fixed_rate,
       k.variable_rate AS known_variable_rate, n.source AS current_source, n.fixed_rate AS current_fixed_rate,
       n.variable_rate AS current_variable_rate,
       k.fixed_rate IS DISTINCT FROM n.fixed_rate OR k.variable_rate IS DISTINCT FROM n.variable_rate AS repriced
FROM p LEFT JOIN w k ON k.side = 'known' AND k.payment_id = p.payment_id AND k.ingested_at = p.ingested_at
LEFT JOIN w n ON n.side = 'current' AND n.payment_id = p.payment_id AND n.ingested_at = p.ingested_at
"""
