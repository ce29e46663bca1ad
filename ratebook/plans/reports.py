"""Fee variants, revenue and billing reports, and distribution summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import closures, distribution, fees, graduated, ingest, lifetimes, payers, reporting, revenue_bridge, timelines
from ratebook.operators.rating import add_fees, price_payments, standard_sources
from ratebook.plans.ingest import LOAD_PAYMENTS_SQL
from ratebook.plans.rating import RATE_PAYMENTS_SQL, WINNERS_SQL
from ratebook.sources.sinks import checkpoint_root, scratch_path
from ratebook.sources.tables import PricingTables


# Day on which prices still in force are looked at, unless told otherwise.
LIFETIME_DATE = "2024-12-31"


def _rated(t: PricingTables) -> DataFrame:
    """Every payments row with its own columns, the winning rule and the fees."""
    return add_fees(price_payments(t.payments, standard_sources(t.custom_pricing, t.default_pricing)))


def tiered_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return fees.tiered_fees(t.payments, t.volume_tiers)


def graduated_tier_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees of cleaned payments whose monthly volume runs through the method's volume bands."""
    t = PricingTables(spark, data_dir)
    return graduated.graduated_tier_fees(ingest.load_payments(t.payments)[0], t.volume_tiers)


def price_lifetime_curves(spark: SparkSession, data_dir: str, as_of: str = LIFETIME_DATE) -> DataFrame:
    """How long negotiated prices last, by payment method and customer segment."""
    t = PricingTables(spark, data_dir)
    return lifetimes.price_lifetime_curves(timelines.normalise_timeline(t.custom_pricing), t.merchant_accounts, as_of)


def monthly_payers(spark: SparkSession, data_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Store daily summaries of who paid, then answer from them how many did in longer periods."""
    path = summaries_path or scratch_path(spark, "payer-summaries")
    payers.add_payments(PricingTables(spark, data_dir).payments, path)
    return payers.monthly_payers(payers.read_summaries(spark, path))


def fee_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's change in fees by customers won and lost, prices and activity, over cleaned payments."""
    t = PricingTables(spark, data_dir)
    clean = ingest.load_payments(t.payments)[0]
    # Dates after a payment's arrival are typing errors.
    arrived = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("ingested_at").cast("timestamp_ntz")))
    return revenue_bridge.fee_revenue_bridge(clean.where(F.col("payment_date") <= arrived), t.custom_pricing, t.default_pricing)


def changes_before_closure(spark: SparkSession, data_dir: str, as_of: str = LIFETIME_DATE) -> DataFrame:
    """Sequences of price changes frequent in merchants' last year, beside how many open accounts show them."""
    t = PricingTables(spark, data_dir)
    checkpoint_root(spark)
    return closures.changes_before_closure(t.custom_pricing, t.merchant_accounts, as_of)


def fees_with_min_and_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return fees.apply_fee_limits(_rated(t), t.fee_limits)


def latest_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fees.latest_fx_rates(PricingTables(spark, data_dir).fx_rates)


def fees_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return fees.fees_in_base_currency(_rated(t), t.fx_rates)


def monthly_fee_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.monthly_fee_revenue(_rated(PricingTables(spark, data_dir)))


def customer_fee_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.customer_fee_statement(_rated(PricingTables(spark, data_dir)))


def reconcile_billing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return reporting.reconcile_billing_ledger(_rated(t), t.fee_ledger)


def pricing_coverage_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.pricing_coverage_by_method(_rated(PricingTables(spark, data_dir)))


def effective_rate_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.effective_rate_by_customer(_rated(PricingTables(spark, data_dir)))


def approx_distinct_customers_by_method_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_distinct_customers_by_method_month(PricingTables(spark, data_dir).payments)


def approx_fee_quantiles_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_fee_quantiles_by_method(_rated(PricingTables(spark, data_dir)))


def approx_top_customers_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.heavy_hitters_by_volume(PricingTables(spark, data_dir).payments)


def payment_volume_outliers_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.volume_outliers_by_customer(PricingTables(spark, data_dir).payments)


def negotiated_discount_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer's own rates give away against the standard fees."""
    t = PricingTables(spark, data_dir)
    return reporting.negotiated_discount_by_customer(t.payments, t.custom_pricing, t.default_pricing)


def fee_revenue_by_signing_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying accounts and fees in euros of each signing month, by months since signing."""
    t = PricingTables(spark, data_dir)
    return reporting.fee_revenue_by_signing_cohort(fees.convert_fees(_rated(t), t.fx_rates), t.merchant_accounts)


# Reference SQL (DuckDB dialect).

# Every payments row with the winning rule's source and the fees.
RATED_SQL = f"""
SELECT p.*, w.priority_name,
       CAST(COALESCE(w.fixed_rate, 0) AS DECIMAL(10,4)) AS total_fixed_fee,
       CAST(COALESCE(w.variable_rate, 0) * CAST(p.total_volume AS DECIMAL(28,2)) AS DECIMAL(29,6))
         AS total_variable_fee,
       CAST(COALESCE(w.fixed_rate, 0) + COALESCE(w.variable_rate, 0) * CAST(p.total_volume AS DECIMAL(28,2))
         AS DECIMAL(30,6)) AS total_fee
FROM payments p LEFT JOIN ({WINNERS_SQL}) w ON w.payment_id = p.payment_id
"""

TIERED_FEES_SQL = """
WITH p AS (SELECT row_number() OVER () AS rid, * FROM payments),
m AS (SELECT p.rid, t.tier_no, t.variable_rate,
             row_number() OVER (PARTITION BY p.rid ORDER BY t.tier_no DESC, t.starts_at DESC) AS rn
      FROM p JOIN volume_tiers t ON t.payment_method_id = p.payment_method_id
       AND p.payment_date >= t.starts_at AND p.payment_date < COALESCE(t.ends_at, DATE '9999-12-31')
       AND t.volume_from <= p.total_volume AND (t.volume_to IS NULL OR p.total_volume < t.volume_to))
SELECT p.payment_id, p.total_volume, m.tier_no, m.variable_rate AS tier_variable_rate,
       CAST(m.variable_rate * CAST(p.total_volume AS DECIMAL(28,2)) AS DECIMAL(29,6)) AS tier_variable_fee
FROM p LEFT JOIN m ON m.rid = p.rid AND m.rn = 1
"""

FEES_WITH_MIN_AND_CAP_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM ({RATED_SQL}) x),
l AS (SELECT r.rid, f.min_fee, f.max_fee,
             row_number() OVER (PARTITION BY r.rid ORDER BY f.starts_at DESC) AS rn
      FROM r JOIN fee_limits f ON f.payment_method_id = r.payment_method_id
       AND r.payment_date >= f.starts_at AND r.payment_date < COALESCE(f.ends_at, DATE '9999-12-31'))
SELECT r.payment_id, r.total_fee, l.min_fee, l.max_fee,
       CAST(CASE WHEN l.max_fee IS NOT NULL
                  AND (CASE WHEN r.total_fee < l.min_fee THEN l.min_fee ELSE r.total_fee END) > l.max_fee
                 THEN l.max_fee
                 ELSE (CASE WHEN r.total_fee < l.min_fee THEN l.min_fee ELSE r.total_fee END) END
            AS DECIMAL(30,6)) AS charged_fee
FROM r LEFT JOIN l ON l.rid = r.rid AND l.rn = 1
"""

LATEST_FX_RATES_SQL = """
SELECT currency, rate_date, arg_max(eur_per_unit, published_at) AS eur_per_unit,
       count(DISTINCT published_at) - 1 AS corrections
FROM fx_rates GROUP BY 1, 2
"""

FEES_IN_BASE_CURRENCY_SQL = f"""
WITH fx AS ({LATEST_FX_RATES_SQL}),
r AS (SELECT row_number() OVER () AS rid, * FROM ({RATED_SQL}) x),
m AS (SELECT r.rid, fx.eur_per_unit,
             row_number() OVER (PARTITION BY r.rid ORDER BY fx.rate_date DESC) AS rn
      FROM r JOIN fx ON fx.currency = r.currency AND fx.rate_date <= r.payment_date)
SELECT r.payment_id, r.currency, r.total_fee,
       CASE WHEN r.currency = 'EUR' THEN CAST(1 AS DECIMAL(18,8)) ELSE m.eur_per_unit END AS eur_per_unit,
       CAST(CASE WHEN r.payment_date IS NOT NULL THEN round(r.total_fee * CASE WHEN r.currency = 'EUR'
            THEN CAST(1 AS DECIMAL(18,8)) ELSE m.eur_per_unit END, 6) END AS DECIMAL(38,6)) AS total_fee_eur
FROM r LEFT JOIN m ON m.rid = r.rid AND m.rn = 1
"""

MONTHLY_FEE_REVENUE_SQL = f"""
WITH r AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, * FROM ({RATED_SQL}) x)
SELECT month, payment_method_id, priority_name, count(*) AS payments,
       CAST(sum(total_volume) AS DECIMAL(28,2)) AS volume, CAST(sum(total_fee) AS DECIMAL(38,6)) AS fees
FROM r GROUP BY 1, 2, 3
UNION ALL
SELECT month, payment_method_id, 'ALL', count(*), CAST(sum(total_volume) AS DECIMAL(28,2)),
       CAST(sum(total_fee) AS DECIMAL(38,6)) FROM r GROUP BY 1, 2
UNION ALL
SELECT month, 'ALL', 'ALL', count(*), CAST(sum(total_volume) AS DECIMAL(28,2)),
       CAST(sum(total_fee) AS DECIMAL(38,6)) FROM r GROUP BY 1
"""

CUSTOMER_FEE_STATEMENT_SQL = f"""
SELECT customer_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, currency,
       count(*) AS payments, count(*) FILTER (WHERE total_volume < 0) AS refunds,
       CAST(sum(total_volume) AS DECIMAL(28,2)) AS volume, CAST(sum(total_fee) AS DECIMAL(38,6)) AS fees
FROM ({RATED_SQL}) r WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL
GROUP BY 1, 2, 3
"""

RECONCILE_BILLING_LEDGER_SQL = f"""
WITH e AS (SELECT payment_id, CAST(round(arg_max_null(total_fee, ingested_at), 2) AS DECIMAL(30,2)) AS expected_fee
           FROM ({RATED_SQL}) r WHERE payment_id IS NOT NULL GROUP BY 1),
b AS (SELECT payment_id, CAST(sum(billed_fee) AS DECIMAL(28,2)) AS billed_fee, count(*) AS ledger_lines
      FROM fee_ledger WHERE payment_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(e.payment_id, b.payment_id) AS payment_id, e.expected_fee, b.billed_fee,
       COALESCE(b.ledger_lines, 0) AS ledger_lines,
       CASE WHEN e.payment_id IS NULL THEN 'unknown_payment'
            WHEN b.payment_id IS NULL THEN 'unbilled'
            WHEN b.ledger_lines > 1 THEN 'double_billed'
            WHEN b.billed_fee = e.expected_fee THEN 'match' ELSE 'mismatch' END AS status
FROM e FULL OUTER JOIN b ON b.payment_id = e.payment_id
"""

PRICING_COVERAGE_BY_METHOD_SQL = f"""
SELECT payment_method_id, CAST(year(payment_date) AS INTEGER) AS pay_year,
       count(*) FILTER (WHERE priority_name = 'custom_pricing') AS custom_rows,
       count(*) FILTER (WHERE priority_name = 'default_pricing') AS default_rows,
       count(*) FILTER (WHERE priority_name IS NULL) AS unpriced_rows,
       CAST(count(*) FILTER (WHERE priority_name IS NULL) AS DOUBLE) / count(*) AS unpriced_share
FROM ({RATED_SQL}) r GROUP BY 1, 2
"""

EFFECTIVE_RATE_BY_CUSTOMER_SQL = f"""
SELECT customer_id, CAST(year(payment_date) AS INTEGER) AS pay_year,
       CAST(sum(total_volume) AS DECIMAL(28,2)) AS volume, CAST(sum(total_fee) AS DECIMAL(38,6)) AS fees,
       CASE WHEN sum(total_volume) <> 0 THEN CAST(sum(total_fee) AS DOUBLE) / CAST(sum(total_volume) AS DOUBLE)
       END AS effective_rate
FROM ({RATED_SQL}) r
WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL AND total_volume IS NOT NULL
  AND total_fee IS NOT NULL
GROUP BY 1, 2
"""

PAYMENT_VOLUME_OUTLIERS_BY_CUSTOMER_SQL = """
WITH b AS (SELECT payment_id, customer_id, total_volume, log10(CAST(total_volume AS DOUBLE)) AS x
           FROM payments WHERE customer_id IS NOT NULL AND payment_id IS NOT NULL AND total_volume > 0),
m AS (SELECT customer_id, median(x) AS m FROM b GROUP BY 1 HAVING count(*) >= 20),
d AS (SELECT b.*, m.m FROM b JOIN m USING (customer_id)),
mad AS (SELECT customer_id, median(abs(x - m)) AS mad FROM d GROUP BY 1)
SELECT d.payment_id, d.customer_id, d.total_volume, abs(d.x - d.m) / mad.mad AS score
FROM d JOIN mad USING (customer_id)
WHERE mad.mad > 0 AND abs(d.x - d.m) / mad.mad > 6
"""

NEGOTIATED_DISCOUNT_BY_CUSTOMER_SQL = f"""
WITH a AS (SELECT row_number() OVER () AS rid, * FROM ({RATED_SQL}) x),
s AS (WITH custom_pricing AS (SELECT * FROM custom_pricing WHERE false) SELECT * FROM ({WINNERS_SQL}) w),
r AS (SELECT a.*, CAST(COALESCE(s.fixed_rate, 0) + COALESCE(s.variable_rate, 0) * CAST(a.total_volume AS DECIMAL(28,2))
                       AS DECIMAL(30,6)) AS standard_fee
      FROM a JOIN s ON s.payment_id = a.payment_id
      WHERE a.priority_name = 'custom_pricing' AND customer_id IS NOT NULL AND payment_method_id IS NOT NULL
        AND total_volume IS NOT NULL)
SELECT customer_id, payment_method_id, currency, count(*) AS payments, CAST(sum(total_volume) AS DECIMAL(28,2)) AS volume,
       CAST(sum(total_fee) AS DECIMAL(38,6)) AS custom_fees, CAST(sum(standard_fee) AS DECIMAL(38,6)) AS standard_fees,
       CAST(sum(standard_fee) - sum(total_fee) AS DECIMAL(38,6)) AS discount
FROM r GROUP BY ALL
"""

# Fees in euros beside the payment's customer and date.
CONVERTED_SQL = FEES_IN_BASE_CURRENCY_SQL.replace(
    "SELECT r.payment_id, r.currency,", "SELECT r.customer_id, r.payment_date, r.payment_id, r.currency,")

FEE_REVENUE_BY_SIGNING_COHORT_SQL = f"""
WITH a AS (SELECT customer_id, CAST(date_trunc('month', signed_at) AS DATE) AS cohort FROM merchant_accounts),
n AS (SELECT cohort, count(*) AS accounts FROM a GROUP BY 1),
r AS (SELECT cohort, CAST(datediff('month', cohort, payment_date) AS INTEGER) AS months_since_signing, c.customer_id, total_fee_eur
      FROM ({CONVERTED_SQL}) c JOIN a ON a.customer_id = c.customer_id
      WHERE payment_date >= cohort)
SELECT cohort, months_since_signing, any_value(accounts) AS accounts, count(DISTINCT customer_id) AS active_accounts,
       CAST(count(DISTINCT customer_id) AS DOUBLE) / any_value(accounts) AS active_share,
       CAST(sum(total_fee_eur) AS DECIMAL(38,6)) AS fees_eur
FROM r JOIN n USING (cohort) GROUP BY 1, 2
"""

# Volume is cut at all band ends of the method; each part has one winning band on a given day.
GRADUATED_TIER_FEES_SQL = f"""
WITH p AS (
  SELECT *, sum(total_volume) OVER (PARTITION BY customer_id, payment_method_id, currency, date_trunc('month', payment_date)
                                    ORDER BY payment_date, payment_ts NULLS LAST, payment_id) AS after
  FROM ({LOAD_PAYMENTS_SQL}) c),
s AS (SELECT *, after - total_volume AS before, least(after, after - total_volume) AS low,
             greatest(after, after - total_volume) AS high FROM p),
e AS (SELECT payment_method_id, volume_from AS v FROM volume_tiers
      UNION SELECT payment_method_id, volume_to FROM volume_tiers WHERE volume_to IS NOT NULL),
i AS (SELECT payment_method_id, v AS i_low, lead(v) OVER (PARTITION BY payment_method_id ORDER BY v) AS i_high FROM e),
f AS (
  SELECT s.payment_id, (least(s.high, COALESCE(i_high, s.high)) - greatest(s.low, i_low)) AS part, t.variable_rate
  FROM s JOIN i ON i.payment_method_id = s.payment_method_id AND i_low < s.high AND (i_high IS NULL OR i_high > s.low)
  JOIN volume_tiers t ON t.payment_method_id = s.payment_method_id AND t.starts_at <= s.payment_date
   AND s.payment_date < COALESCE(t.ends_at, DATE '9999-12-31')
   AND t.volume_from <= i_low AND (t.volume_to IS NULL OR i_low < t.volume_to)
  QUALIFY row_number() OVER (PARTITION BY s.payment_id, i_low ORDER BY t.tier_no DESC, t.starts_at DESC) = 1),
g AS (SELECT payment_id, sum(CAST(part AS DECIMAL(28,2)) * variable_rate) AS fee FROM f GROUP BY payment_id)
SELECT s.payment_id, customer_id, payment_method_id, payment_date, currency, total_volume,
       CAST(before AS DECIMAL(28,2)) AS volume_before, CAST(after AS DECIMAL(28,2)) AS volume_after,
       CAST(CASE WHEN after < before THEN -1 ELSE 1 END * COALESCE(fee, 0) AS DECIMAL(38,6)) AS graduated_fee
FROM s LEFT JOIN g ON g.payment_id = s.payment_id
"""

# Exact counts; stored summaries give the same up to their exact size.
MONTHLY_PAYERS_SQL = """
WITH p AS (SELECT date_trunc('month', payment_date) AS m, payment_method_id AS k, false AS total, customer_id AS c FROM payments
           WHERE payment_date IS NOT NULL
           UNION SELECT date_trunc('month', payment_date), 'ALL', true, customer_id FROM payments WHERE payment_date IS NOT NULL),
g AS (SELECT DISTINCT m, k, total FROM p)
SELECT CAST(g.m AS DATE) AS month, g.k AS payment_method_id, count(DISTINCT CASE WHEN p.m = g.m THEN c END) AS payers,
       count(DISTINCT c) AS payers_12m,
       (SELECT count(*) FROM (SELECT c FROM p a WHERE a.m = g.m AND a.k IS NOT DISTINCT FROM g.k AND a.total = g.total AND c IS NOT NULL
                              INTERSECT SELECT c FROM p b WHERE b.m = g.m - INTERVAL 1 MONTH AND b.k IS NOT DISTINCT FROM g.k
                                AND b.total = g.total)) AS returning
FROM g JOIN p ON p.k IS NOT DISTINCT FROM g.k AND p.total = g.total AND p.m <= g.m AND p.m > g.m - INTERVAL 12 MONTH
GROUP BY g.m, g.k, g.total
"""

_ARRIVED_SQL = f"SELECT * FROM ({LOAD_PAYMENTS_SQL}) c WHERE payment_date <= CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)"

FEE_REVENUE_BRIDGE_SQL = f"""
WITH clean AS ({_ARRIVED_SQL}),
now AS (WITH payments AS (SELECT * FROM clean) {RATE_PAYMENTS_SQL}),
old AS (WITH payments AS (SELECT * REPLACE (CAST(payment_date - INTERVAL 1 YEAR AS DATE) AS payment_date) FROM clean) {RATE_PAYMENTS_SQL}),
r AS (SELECT c.customer_id, year(c.payment_date) AS y, c.payment_method_id, c.currency, n.total_fee AS fee, o.total_fee AS old_fee
      FROM clean c JOIN now n USING (payment_id) JOIN old o USING (payment_id)),
a AS (SELECT DISTINCT customer_id, y FROM r),
e AS (SELECT r.*, p.y IS NOT NULL AS had, n.y IS NOT NULL AS has FROM r LEFT JOIN a p ON p.customer_id = r.customer_id AND p.y = r.y - 1
      LEFT JOIN a n ON n.customer_id = r.customer_id AND n.y = r.y + 1),
s AS (SELECT y, payment_method_id, currency, 0 AS b, CASE WHEN NOT had THEN fee ELSE 0 END AS n, 0 AS l,
             CASE WHEN had THEN fee - old_fee ELSE 0 END AS p, fee AS f FROM e
      UNION ALL
      SELECT y + 1, payment_method_id, currency, fee, 0, CASE WHEN NOT has THEN -fee ELSE 0 END, 0, 0 FROM e
      WHERE y < (SELECT max(y) FROM r))
SELECT CAST(y AS INTEGER) AS pay_year, payment_method_id, currency, CAST(sum(b) AS DECIMAL(38,6)) AS fees_before,
       CAST(sum(n) AS DECIMAL(38,6)) AS new_customers, CAST(sum(l) AS DECIMAL(38,6)) AS lost_customers,
       CAST(sum(p) AS DECIMAL(38,6)) AS price_effect, CAST(sum(f) - sum(b) - sum(n) - sum(l) - sum(p) AS DECIMAL(38,6)) AS activity_effect,
       CAST(sum(f) AS DECIMAL(38,6)) AS fees
FROM s GROUP BY 1, 2, 3
"""
