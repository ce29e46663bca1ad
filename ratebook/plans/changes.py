"""Change-detection jobs over customer rule versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import change_analytics as ca
from ratebook.operators import changes
from ratebook.sources.versioned import commit_version
from ratebook.sources.tables import PricingTables

# Day up to which pricing_changes_as_of reports events, unless told otherwise.
DEFAULT_AS_OF = "2024-06-30"


def detect_pricing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions whose rates differ from the previous version of the same key."""
    return changes.detect_changes(PricingTables(spark, data_dir).custom_pricing)


def run_detect_pricing_changes(spark: SparkSession, data_dir: str, output_root: str) -> DataFrame:
    """Detect change events and commit them as a new version of the table at ``output_root``."""
    return spark.read.parquet(commit_version(spark, detect_pricing_changes(spark, data_dir), output_root))


def pricing_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version beside the rates of the version before it."""
    return changes.pricing_timeline(PricingTables(spark, data_dir).custom_pricing)


def pricing_changes_tiebreak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events with pricing_id ordering versions that start on the same day."""
    return changes.detect_changes(PricingTables(spark, data_dir).custom_pricing,
                                  tiebreak="pricing_id", keep=("pricing_id",))


def pricing_changes_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Change events known on ``as_of``: later versions are ignored."""
    return changes.detect_changes(PricingTables(spark, data_dir).custom_pricing, as_of=as_of)


def pricing_changes_fixed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events of the fixed fee alone."""
    return changes.detect_changes(PricingTables(spark, data_dir).custom_pricing, rates=("fixed_rate",))


def pricing_changes_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-first version whose rates differ, null compared as a value."""
    return changes.detect_changes(PricingTables(spark, data_dir).custom_pricing, null_safe=True)


def qc_noop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions repeating the previous version's rates."""
    return changes.noop_versions(PricingTables(spark, data_dir).custom_pricing)


def pricing_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the last change and changes in the last 90 days, per version."""
    return changes.change_features(PricingTables(spark, data_dir).custom_pricing)


def _events(t: PricingTables, keep: tuple[str, ...] = ()) -> DataFrame:
    return changes.detect_changes(t.custom_pricing, keep=keep, sort=False)


def top_customers_by_yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the ten customers with the most change events."""
    return ca.top_customers_by_yearly_changes(_events(PricingTables(spark, data_dir)))


def changes_near_contract_anniversary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events placed relative to the nearest contract anniversary."""
    t = PricingTables(spark, data_dir)
    return ca.changes_near_contract_anniversary(_events(t), t.merchant_accounts)


def unstable_pricing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with three or more changes within a year."""
    return ca.unstable_pricing_customers(_events(PricingTables(spark, data_dir)))


def rate_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events with unusually large rate increases."""
    return ca.rate_spike_alerts(_events(PricingTables(spark, data_dir)))


def rate_change_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events whose variable-rate step is an outlier for the method."""
    return ca.rate_change_outliers(_events(PricingTables(spark, data_dir)))


def fee_impact_of_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee difference of each change on the key's payments in the next 30 days."""
    t = PricingTables(spark, data_dir)
    return ca.fee_impact_of_changes(_events(t, keep=("pricing_id",)), t.payments)


def rate_change_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method, correlation of variable-rate steps with volume growth."""
    t = PricingTables(spark, data_dir)
    return ca.rate_change_volume_correlation(_events(t, keep=("pricing_id",)), t.payments)


def change_size_near_renewal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method, the size of rate changes near contract anniversaries and of all others."""
    t = PricingTables(spark, data_dir)
    return ca.change_size_near_renewal(_events(t), t.merchant_accounts)


def rate_change_effect_on_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments around each rate change, measured against the rest of the method."""
    t = PricingTables(spark, data_dir)
    return ca.rate_change_effect_on_payments(_events(t).dropna(subset=["customer_id", "pricing_updated_at"]), t.payments)


# Reference SQL (DuckDB dialect) for the change jobs.

# Versions in time order with the previous version's rates.
TIMELINE_SQL = """
SELECT *,
  lag(fixed_rate) OVER w AS old_fixed_rate,
  lag(variable_rate) OVER w AS old_variable_rate,
  row_number() OVER w AS version_no
FROM custom_pricing
WINDOW w AS (PARTITION BY customer_id, payment_method_id
             ORDER BY starts_at ASC NULLS LAST, COALESCE(ends_at, DATE '9999-12-31') ASC NULLS LAST,
                      fixed_rate ASC NULLS LAST, variable_rate ASC NULLS LAST)
"""

PRICING_TIMELINE_SQL = f"""
SELECT customer_id, payment_method_id, starts_at, ends_at, fixed_rate AS new_fixed_rate,
       variable_rate AS new_variable_rate, old_fixed_rate, old_variable_rate
FROM ({TIMELINE_SQL}) t
"""

# Faithful change events with their pricing_id (used by the per-event reports).
CHANGE_EVENTS_SQL = f"""
SELECT pricing_id, customer_id, payment_method_id, starts_at AS pricing_updated_at,
       fixed_rate AS new_fixed_rate, variable_rate AS new_variable_rate, old_fixed_rate, old_variable_rate
FROM ({TIMELINE_SQL}) t
WHERE old_fixed_rate IS NOT NULL
  AND (COALESCE(fixed_rate, 0) <> COALESCE(old_fixed_rate, 0)
       OR COALESCE(variable_rate, 0) <> COALESCE(old_variable_rate, 0))
"""

DETECT_PRICING_CHANGES_SQL = f"""
SELECT customer_id, payment_method_id, pricing_updated_at, new_fixed_rate, new_variable_rate,
       old_fixed_rate, old_variable_rate
FROM ({CHANGE_EVENTS_SQL}) e ORDER BY customer_id, payment_method_id, pricing_updated_at
"""

PRICING_CHANGES_TIEBREAK_SQL = """
SELECT pricing_id, customer_id, payment_method_id, starts_at AS pricing_updated_at,
       fixed_rate AS new_fixed_rate, variable_rate AS new_variable_rate, old_fixed_rate, old_variable_rate
FROM (SELECT *, lag(fixed_rate) OVER w AS old_fixed_rate, lag(variable_rate) OVER w AS old_variable_rate
      FROM custom_pricing
      WINDOW w AS (PARTITION BY customer_id, payment_method_id
                   ORDER BY starts_at ASC NULLS LAST, pricing_id ASC)) t
WHERE old_fixed_rate IS NOT NULL
  AND (COALESCE(fixed_rate, 0) <> COALESCE(old_fixed_rate, 0)
       OR COALESCE(variable_rate, 0) <> COALESCE(old_variable_rate, 0))
"""

PRICING_CHANGES_AS_OF_SQL = (
    f"WITH custom_pricing AS (SELECT * FROM custom_pricing WHERE starts_at <= DATE '{DEFAULT_AS_OF}') "
    + DETECT_PRICING_CHANGES_SQL)

PRICING_CHANGES_FIXED_ONLY_SQL = f"""
SELECT customer_id, payment_method_id, starts_at AS pricing_updated_at,
       fixed_rate AS new_fixed_rate, old_fixed_rate
FROM ({TIMELINE_SQL}) t
WHERE old_fixed_rate IS NOT NULL AND COALESCE(fixed_rate, 0) <> COALESCE(old_fixed_rate, 0)
"""

PRICING_CHANGES_NULL_SAFE_SQL = f"""
SELECT customer_id, payment_method_id, starts_at AS pricing_updated_at,
       fixed_rate AS new_fixed_rate, variable_rate AS new_variable_rate, old_fixed_rate, old_variable_rate
FROM ({TIMELINE_SQL}) t
WHERE version_no > 1
  AND (fixed_rate IS DISTINCT FROM old_fixed_rate OR variable_rate IS DISTINCT FROM old_variable_rate)
"""

QC_NOOP_CHANGES_SQL = f"""
SELECT customer_id, payment_method_id, starts_at, fixed_rate, variable_rate,
       old_fixed_rate AS prev_fixed, old_variable_rate AS prev_variable
FROM ({TIMELINE_SQL}) t
WHERE old_fixed_rate IS NOT NULL
  AND COALESCE(fixed_rate, 0) = COALESCE(old_fixed_rate, 0)
  AND COALESCE(variable_rate, 0) = COALESCE(old_variable_rate, 0)
ORDER BY customer_id, payment_method_id, starts_at
"""

PRICING_CHANGE_FEATURES_SQL = f"""
WITH ev AS ({CHANGE_EVENTS_SQL})
SELECT v.pricing_id, v.customer_id, v.payment_method_id, v.starts_at,
  CAST(v.starts_at - (SELECT max(e.pricing_updated_at) FROM ev e
                      WHERE e.customer_id = v.customer_id AND e.payment_method_id = v.payment_method_id
                        AND e.pricing_updated_at < v.starts_at) AS INTEGER) AS days_since_last_change,
  (SELECT count(*) FROM ev e
   WHERE e.customer_id = v.customer_id AND e.payment_method_id = v.payment_method_id
     AND e.pricing_updated_at BETWEEN v.starts_at - 89 AND v.starts_at) AS changes_last_90d
FROM custom_pricing v
WHERE v.customer_id IS NOT NULL AND v.payment_method_id IS NOT NULL AND v.starts_at IS NOT NULL
"""

TOP_CUSTOMERS_BY_YEARLY_CHANGES_SQL = f"""
SELECT change_year, customer_id, changes, rnk FROM (
  SELECT change_year, customer_id, changes,
         CAST(rank() OVER (PARTITION BY change_year ORDER BY changes DESC) AS INTEGER) AS rnk
  FROM (SELECT CAST(year(pricing_updated_at) AS INTEGER) AS change_year, customer_id, count(*) AS changes
        FROM ({CHANGE_EVENTS_SQL}) e WHERE customer_id IS NOT NULL GROUP BY 1, 2) g) r
WHERE rnk <= 10
"""

CHANGES_NEAR_CONTRACT_ANNIVERSARY_SQL = f"""
WITH ev AS (
  SELECT e.pricing_id, e.customer_id, e.payment_method_id, e.pricing_updated_at, a.signed_at,
         a.renewal_months
  FROM ({CHANGE_EVENTS_SQL}) e JOIN merchant_accounts a ON a.customer_id = e.customer_id),
k AS (SELECT *, greatest(1, CAST(floor(datediff('month', signed_at, pricing_updated_at)
                                        / renewal_months) AS INTEGER) + d) AS kk
      FROM ev, (SELECT unnest([-2, -1, 0, 1, 2]) AS d) s),
c AS (SELECT *, CAST(signed_at + to_months(kk * renewal_months) AS DATE) AS ann FROM k),
r AS (SELECT *, row_number() OVER (PARTITION BY pricing_id ORDER BY abs(pricing_updated_at - ann), ann) AS rn FROM c)
SELECT customer_id, payment_method_id, pricing_updated_at,
       CASE WHEN pricing_updated_at IS NOT NULL THEN ann END AS nearest_anniversary,
       CAST(pricing_updated_at - ann AS INTEGER) AS days_from_anniversary,
       abs(pricing_updated_at - ann) <= 30 AS within_30_days
FROM r WHERE rn = 1
"""

UNSTABLE_PRICING_CUSTOMERS_SQL = f"""
WITH ev AS (SELECT * FROM ({CHANGE_EVENTS_SQL}) e
            WHERE customer_id IS NOT NULL AND payment_method_id IS NOT NULL
              AND pricing_updated_at IS NOT NULL),
w AS (SELECT a.customer_id, a.payment_method_id, a.pricing_updated_at,
             (SELECT count(*) FROM ev b WHERE b.customer_id = a.customer_id
                AND b.payment_method_id = a.payment_method_id
                AND b.pricing_updated_at BETWEEN a.pricing_updated_at - 364 AND a.pricing_updated_at) AS wc
      FROM ev a)
SELECT customer_id, payment_method_id, count(*) AS change_events, max(wc) AS max_changes_365d,
       max(pricing_updated_at) AS last_change
FROM w GROUP BY 1, 2 HAVING max(wc) >= 3
"""

RATE_SPIKE_ALERTS_SQL = f"""
SELECT * FROM (
  SELECT customer_id, payment_method_id, pricing_updated_at, new_fixed_rate, new_variable_rate,
         old_fixed_rate, old_variable_rate,
         CASE WHEN COALESCE(new_variable_rate, 0) - COALESCE(old_variable_rate, 0) >= 0.0100
                THEN 'variable_absolute'
              WHEN COALESCE(old_variable_rate, 0) > 0
                   AND (COALESCE(new_variable_rate, 0) - COALESCE(old_variable_rate, 0))
                       / COALESCE(old_variable_rate, 0) >= 0.5 THEN 'variable_relative'
              WHEN COALESCE(new_fixed_rate, 0) - COALESCE(old_fixed_rate, 0) >= 0.1000
                THEN 'fixed_absolute' END AS alert_reason
  FROM ({CHANGE_EVENTS_SQL}) e) a
WHERE alert_reason IS NOT NULL
"""

RATE_CHANGE_OUTLIERS_SQL = f"""
WITH ev AS (SELECT *, CAST(COALESCE(new_variable_rate, 0) - COALESCE(old_variable_rate, 0)
                           AS DECIMAL(11,4)) AS dv FROM ({CHANGE_EVENTS_SQL}) e),
m AS (SELECT payment_method_id, median(CAST(dv AS DOUBLE)) AS m FROM ev GROUP BY 1),
d AS (SELECT ev.*, m.m FROM ev JOIN m ON ev.payment_method_id IS NOT DISTINCT FROM m.payment_method_id),
mad AS (SELECT payment_method_id, median(abs(CAST(dv AS DOUBLE) - m)) AS mad FROM d GROUP BY 1)
SELECT d.customer_id, d.payment_method_id, d.pricing_updated_at, d.dv,
       abs(CAST(d.dv AS DOUBLE) - d.m) / mad.mad AS score
FROM d JOIN mad ON d.payment_method_id IS NOT DISTINCT FROM mad.payment_method_id
WHERE mad.mad > 0 AND abs(CAST(d.dv AS DOUBLE) - d.m) / mad.mad > 3.5
"""

FEE_IMPACT_OF_CHANGES_SQL = f"""
SELECT e.customer_id, e.payment_method_id, e.pricing_updated_at, count(p.payment_date) AS payments,
       CAST(sum(p.total_volume) AS DECIMAL(28,2)) AS volume,
       CAST(COALESCE(sum(CASE WHEN p.payment_date IS NOT NULL THEN
                (COALESCE(e.new_fixed_rate, 0) - COALESCE(e.old_fixed_rate, 0))
                + (COALESCE(e.new_variable_rate, 0) - COALESCE(e.old_variable_rate, 0))
                  * COALESCE(CAST(p.total_volume AS DECIMAL(28,2)), 0) END), 0) AS DECIMAL(38,6))
         AS fee_delta
FROM ({CHANGE_EVENTS_SQL}) e
LEFT JOIN payments p
  ON p.customer_id = e.customer_id AND p.payment_method_id = e.payment_method_id
 AND p.payment_date >= e.pricing_updated_at AND p.payment_date < e.pricing_updated_at + 30
GROUP BY e.pricing_id, e.customer_id, e.payment_method_id, e.pricing_updated_at
"""

RATE_CHANGE_VOLUME_CORRELATION_SQL = f"""
WITH ev AS (
  SELECT e.pricing_id, e.payment_method_id,
         CAST(COALESCE(e.new_variable_rate, 0) - COALESCE(e.old_variable_rate, 0) AS DOUBLE) AS x,
         CAST(COALESCE(sum(CASE WHEN p.payment_date >= e.pricing_updated_at THEN p.total_volume END), 0)
              - COALESCE(sum(CASE WHEN p.payment_date < e.pricing_updated_at THEN p.total_volume END), 0)
              AS DOUBLE) AS y
  FROM ({CHANGE_EVENTS_SQL}) e
  LEFT JOIN payments p
    ON p.customer_id = e.customer_id AND p.payment_method_id = e.payment_method_id
   AND p.payment_date >= e.pricing_updated_at - 90 AND p.payment_date < e.pricing_updated_at + 90
  GROUP BY 1, 2, 3)
SELECT payment_method_id, count(*) AS events,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM ev GROUP BY 1
"""

CHANGE_SIZE_NEAR_RENEWAL_SQL = f"""
WITH ev AS (
  SELECT e.*, a.signed_at, a.renewal_months,
         abs(COALESCE(new_fixed_rate, 0) - COALESCE(old_fixed_rate, 0)) AS f,
         abs(COALESCE(new_variable_rate, 0) - COALESCE(old_variable_rate, 0)) AS v
  FROM ({CHANGE_EVENTS_SQL}) e JOIN merchant_accounts a ON a.customer_id = e.customer_id
  WHERE pricing_updated_at IS NOT NULL),
d AS (SELECT pricing_id, min(abs(pricing_updated_at - CAST(signed_at + to_months(k * renewal_months) AS DATE))) <= 30 AS near
      FROM ev, (SELECT unnest(range(1, 400)) AS k) GROUP BY pricing_id)
SELECT payment_method_id, near AS within_30_days, count(*) AS changes, CAST(sum(f) AS DOUBLE) / count(*) AS avg_fixed_step,
       CAST(sum(v) AS DOUBLE) / count(*) AS avg_variable_step, CAST(max(f) AS DECIMAL(11,4)) AS max_fixed_step,
       CAST(max(v) AS DECIMAL(11,4)) AS max_variable_step
FROM ev JOIN d USING (pricing_id) GROUP BY ALL
"""

RATE_CHANGE_EFFECT_ON_PAYMENTS_SQL = f"""
WITH ev AS (SELECT * FROM ({CHANGE_EVENTS_SQL}) e WHERE customer_id IS NOT NULL AND pricing_updated_at IS NOT NULL),
n AS (
  SELECT ev.pricing_id,
         count(*) FILTER (p.customer_id IS NOT DISTINCT FROM ev.customer_id AND p.payment_date < pricing_updated_at) AS pb,
         count(*) FILTER (p.customer_id IS NOT DISTINCT FROM ev.customer_id AND p.payment_date >= pricing_updated_at) AS pa,
         count(*) FILTER (p.customer_id IS DISTINCT FROM ev.customer_id AND p.payment_date < pricing_updated_at) AS ob,
         count(*) FILTER (p.customer_id IS DISTINCT FROM ev.customer_id AND p.payment_date >= pricing_updated_at) AS oa
  FROM ev JOIN payments p ON p.payment_method_id = ev.payment_method_id
   AND p.payment_date >= pricing_updated_at - 90 AND p.payment_date < pricing_updated_at + 90
  GROUP BY ev.pricing_id),
c AS (SELECT ev.*, COALESCE(pb, 0) AS payments_before, COALESCE(pa, 0) AS payments_after, COALESCE(ob, 0) AS others_before,
             COALESCE(oa, 0) AS others_after FROM ev LEFT JOIN n USING (pricing_id)),
x AS (SELECT *, CAST(payments_before AS DOUBLE) * others_after / NULLIF(others_before, 0) AS expected_after FROM c)
SELECT customer_id, payment_method_id, pricing_updated_at, new_fixed_rate, new_variable_rate, old_fixed_rate, old_variable_rate,
       payments_before, payments_after, others_before, others_after, expected_after,
       payments_after / NULLIF(expected_after, 0) AS relative_effect
FROM x
"""
