"""Quality-check jobs and the whole audit."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook.operators import quality as q
from ratebook.operators import rating
from ratebook.plans import rating as rating_plans
from ratebook.operators.changes import noop_versions
from ratebook.operators.rating import CUSTOMER_KEYS, METHOD_KEYS
from ratebook.sources.sinks import scratch_path
from ratebook.sources.versioned import commit_version
from ratebook.sources.tables import PricingTables


def qc_custom_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.overlaps(PricingTables(spark, data_dir).custom_pricing, CUSTOMER_KEYS)


def qc_default_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.overlaps(PricingTables(spark, data_dir).default_pricing, METHOD_KEYS)


def qc_custom_overlaps_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.overlaps(PricingTables(spark, data_dir).custom_pricing, CUSTOMER_KEYS, strict=True)


def qc_default_overlaps_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.overlaps(PricingTables(spark, data_dir).default_pricing, METHOD_KEYS, strict=True)


def qc_custom_duplicate_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.duplicate_starts(PricingTables(spark, data_dir).custom_pricing, CUSTOMER_KEYS)


def qc_default_duplicate_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.duplicate_starts(PricingTables(spark, data_dir).default_pricing, METHOD_KEYS)


def qc_inverted_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return q.inverted_ranges(t.custom_pricing, t.default_pricing)


def qc_custom_inverted_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.custom_inverted_ranges(PricingTables(spark, data_dir).custom_pricing)


def qc_empty_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return q.empty_spans(t.custom_pricing, t.default_pricing)


def qc_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.null_rates(PricingTables(spark, data_dir).custom_pricing)


def qc_negative_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return q.negative_rates(t.custom_pricing, t.default_pricing)


def qc_rate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return q.rate_bounds(t.custom_pricing, t.default_pricing)


def qc_default_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.gaps(PricingTables(spark, data_dir).default_pricing, METHOD_KEYS)


def qc_custom_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.gaps(PricingTables(spark, data_dir).custom_pricing, CUSTOMER_KEYS)


def qc_custom_gaps_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.gaps(PricingTables(spark, data_dir).custom_pricing, CUSTOMER_KEYS, strict=True)


def qc_default_gaps_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.gaps(PricingTables(spark, data_dir).default_pricing, METHOD_KEYS, strict=True)


def _matches(t: PricingTables) -> DataFrame:
    return q.match_summary(t.payments, t.custom_pricing, t.default_pricing)


def qc_unpriced_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return q.unpriced_payments(t.payments, _matches(t))


def qc_multi_match_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return q.match_counts(t.payments, _matches(t))


def qc_ledger_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines charged to another customer than the payment's own."""
    t = PricingTables(spark, data_dir)
    return q.ledger_customer_mismatches(t.fee_ledger, t.payments)


def qc_multi_match_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return q.match_counts(t.payments, _matches(t), per_source=True)


def qc_negative_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return q.negative_fees(rating.rate_payments(t.payments, t.custom_pricing, t.default_pricing, sort=False))


def qc_payment_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.payment_duplicates(PricingTables(spark, data_dir).payments)


def qc_unknown_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PricingTables(spark, data_dir)
    return q.unknown_methods(t.payments, t.default_pricing)


PARTNER_KEYS = ("partner_id", "payment_method_id")


def qc_partner_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping or touching spans of one partner and method."""
    return q.overlaps(PricingTables(spark, data_dir).partner_pricing, PARTNER_KEYS)


def qc_partner_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner versions starting after every earlier version of the key has ended."""
    return q.gaps(PricingTables(spark, data_dir).partner_pricing, PARTNER_KEYS, strict=True)


def qc_fee_limit_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee-limit rows of one method whose validity ranges share a day (the latest start wins silently)."""
    return q.overlaps(PricingTables(spark, data_dir).fee_limits, METHOD_KEYS, strict=True)


def qc_tier_band_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume bands leaving a hole or overlapping the next band of the same method and range."""
    return q.band_issues(PricingTables(spark, data_dir).volume_tiers)


def qc_fx_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business days without a reference rate inside each currency's feed span."""
    return q.missing_rate_days(PricingTables(spark, data_dir).fx_rates)


def audit_checks(p: DataFrame, c: DataFrame, d: DataFrame, matches: DataFrame) -> dict[str, tuple[DataFrame, bool]]:
    """The fourteen audit checks over payments, custom and default rules: name -> (rows, expect_empty).

    ``matches`` is the ``match_summary`` of the payments. Payments that are not ``questionable`` may be missing in both.
    """
    return {
        "qc_custom_overlaps": (q.overlaps(c, CUSTOMER_KEYS), True),
        "qc_default_overlaps": (q.overlaps(d, METHOD_KEYS), True),
        "qc_custom_duplicate_starts": (q.duplicate_starts(c, CUSTOMER_KEYS), False),
        "qc_default_duplicate_starts": (q.duplicate_starts(d, METHOD_KEYS), False),
        "qc_inverted_ranges": (q.inverted_ranges(c, d), True),
        "qc_custom_inverted_ranges": (q.custom_inverted_ranges(c), True),
        "qc_unpriced_payments": (q.unpriced_payments(p, matches), False),
        "qc_multi_match_payments": (q.match_counts(p, matches), False),
        "qc_negative_fees": (q.negative_fees(
            rating.add_fees(rating.with_winners(p, matches.select("payment_id", "w"))).select(*rating.FEE_COLUMNS)), False),
        "qc_negative_rates": (q.negative_rates(c, d), False),
        "qc_default_gaps": (q.gaps(d, METHOD_KEYS), False),
        "qc_custom_gaps": (q.gaps(c, CUSTOMER_KEYS), False),
        "qc_null_rates": (q.null_rates(c), False),
        "qc_noop_changes": (noop_versions(c), False),
    }


QC_LEDGER_UNKNOWN_CUSTOMERS_SQL = """
SELECT l.ledger_id, l.payment_id, l.customer_id, p.customer_id AS payment_customer_id, l.invoice_id, l.billed_fee
FROM fee_ledger l JOIN (
  SELECT payment_id, customer_id FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1) p ON p.payment_id = l.payment_id
WHERE l.customer_id IS DISTINCT FROM p.customer_id
"""


AUDIT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("expect_empty", T.BooleanType()),
])


def run_audit_on(spark: SparkSession, payments: DataFrame, custom: DataFrame, default: DataFrame,
                 output_dir: str, parallel_jobs: int = 4, distinct_ids: bool = False) -> DataFrame:
    """Run every check, commit each one's violating rows to ``output_dir/<check>``, return counts.

    All checks are built from the same input DataFrames, so they share one file
    listing of the inputs. The checks are independent Spark jobs and are
    submitted from ``parallel_jobs`` threads, so small checks fill the cores that
    a large one leaves idle. Payments are matched to rules once, for all checks, and
    only the questionable ones are kept for them. Counts are read back from the written
    tables, so no check is computed twice. ``distinct_ids`` tells that each payment has
    a payment_id that no other has.
    """
    path = scratch_path(spark, "matches")
    q.questionable(q.matched_payments(payments, custom, default, distinct_ids)).write.parquet(path)
    matched = spark.read.parquet(path)
    matches = matched.where(F.col("w").isNotNull()).select("payment_id", *q.MATCH_COLUMNS).dropDuplicates(["payment_id"])
    checks = audit_checks(matched.select(*q.PAYMENT_COLUMNS), custom, default, matches)

    def run(name: str) -> int:
        path = commit_version(spark, checks[name][0], f"{output_dir.rstrip('/')}/{name}")
        return spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        counts = dict(zip(checks, pool.map(run, checks)))
    summary = [(name, counts[name], expect_empty) for name, (_, expect_empty) in checks.items()]
    return spark.createDataFrame(summary, AUDIT_SCHEMA)


def run_audit(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """The whole audit over the tables of ``data_dir``."""
    t = PricingTables(spark, data_dir)
    return run_audit_on(spark, t.payments, t.custom_pricing, t.default_pricing, output_dir)


def audit_pricing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole audit, with violating rows kept under the session's checkpoint folder."""
    return run_audit(spark, data_dir, scratch_path(spark, "audit"))


# Reference SQL (DuckDB dialect) for the checks.

def _overlaps_sql(table: str, keys: tuple[str, ...], strict: bool) -> str:
    k = ", ".join(f"a.{c}" for c in keys)
    eq = " AND ".join(f"a.{c} = b.{c}" for c in keys)
    op = "<" if strict else "<="
    valid = "AND e > starts_at" if strict else ""
    notnull = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return f"""
WITH s AS (SELECT {", ".join(keys)}, starts_at, COALESCE(ends_at, DATE '9999-12-31') AS e FROM {table}
           WHERE {notnull} AND starts_at IS NOT NULL),
v AS (SELECT * FROM s WHERE TRUE {valid})
SELECT {k}, a.starts_at AS a_starts_at, a.e AS a_ends_at, b.starts_at AS b_starts_at, b.e AS b_ends_at
FROM v a JOIN v b ON {eq}
 AND (a.starts_at <> b.starts_at OR a.e <> b.e)
 AND a.starts_at {op} b.e AND b.starts_at {op} a.e
ORDER BY {k}, a_starts_at
"""


QC_CUSTOM_OVERLAPS_SQL = _overlaps_sql("custom_pricing", CUSTOMER_KEYS, False)
QC_DEFAULT_OVERLAPS_SQL = _overlaps_sql("default_pricing", METHOD_KEYS, False)
QC_CUSTOM_OVERLAPS_STRICT_SQL = _overlaps_sql("custom_pricing", CUSTOMER_KEYS, True)
QC_DEFAULT_OVERLAPS_STRICT_SQL = _overlaps_sql("default_pricing", METHOD_KEYS, True)

QC_CUSTOM_DUPLICATE_STARTS_SQL = """
SELECT customer_id, payment_method_id, starts_at, count(*) AS cnt FROM custom_pricing
GROUP BY 1, 2, 3 HAVING count(*) > 1 ORDER BY 1, 2, 3
"""

QC_DEFAULT_DUPLICATE_STARTS_SQL = """
SELECT payment_method_id, starts_at, count(*) AS cnt FROM default_pricing
GROUP BY 1, 2 HAVING count(*) > 1 ORDER BY 1, 2
"""

PRICING_ROW_COLUMNS = "pricing_id, customer_id, payment_method_id, starts_at, ends_at, fixed_rate, variable_rate"
DEFAULT_ROW_COLUMNS = ("pricing_id, CAST(NULL AS VARCHAR) AS customer_id, payment_method_id, starts_at, ends_at, "
                       "fixed_rate, variable_rate")


def _tagged_sql(test: str) -> str:
    return f"""
SELECT 'custom' AS src, {PRICING_ROW_COLUMNS} FROM custom_pricing WHERE {test}
UNION ALL
SELECT 'default' AS src, {DEFAULT_ROW_COLUMNS} FROM default_pricing WHERE {test}
"""


QC_INVERTED_RANGES_SQL = _tagged_sql("ends_at IS NOT NULL AND ends_at < starts_at")
QC_EMPTY_SPANS_SQL = _tagged_sql("ends_at = starts_at")
QC_RATE_BOUNDS_SQL = _tagged_sql(
    "(fixed_rate < 0 OR fixed_rate > 1.0000 OR variable_rate < 0 OR variable_rate > 0.0500)")
QC_CUSTOM_INVERTED_RANGES_SQL = (f"SELECT {PRICING_ROW_COLUMNS} FROM custom_pricing "
                                 "WHERE ends_at IS NOT NULL AND ends_at < starts_at")
QC_NULL_RATES_SQL = (f"SELECT {PRICING_ROW_COLUMNS} FROM custom_pricing "
                     "WHERE fixed_rate IS NULL AND variable_rate IS NULL")
QC_NEGATIVE_RATES_SQL = f"""
SELECT {PRICING_ROW_COLUMNS} FROM custom_pricing WHERE fixed_rate < 0 OR variable_rate < 0
UNION ALL
SELECT {DEFAULT_ROW_COLUMNS} FROM default_pricing WHERE fixed_rate < 0 OR variable_rate < 0
"""


def _gaps_sql(table: str, keys: tuple[str, ...], strict: bool) -> str:
    k = ", ".join(keys)
    order = ("starts_at ASC NULLS LAST, COALESCE(ends_at, DATE '9999-12-31') ASC NULLS LAST, "
             "fixed_rate ASC NULLS LAST, variable_rate ASC NULLS LAST")
    if strict:
        prev = (f"max(COALESCE(ends_at, DATE '9999-12-31')) OVER (PARTITION BY {k} ORDER BY {order} "
                "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
        src, test = f"(SELECT * FROM {table} WHERE starts_at IS NOT NULL)", "starts_at > prev_end"
    else:
        prev = f"lag(COALESCE(ends_at, DATE '9999-12-31')) OVER (PARTITION BY {k} ORDER BY {order})"
        src, test = table, "starts_at - prev_end > 1"
    return f"""
SELECT {k}, starts_at, ends_at_norm, prev_end FROM (
  SELECT {k}, starts_at, COALESCE(ends_at, DATE '9999-12-31') AS ends_at_norm, {prev} AS prev_end
  FROM {src} t) g
WHERE starts_at IS NOT NULL AND prev_end IS NOT NULL AND {test}
ORDER BY {k}, starts_at
"""


QC_PARTNER_OVERLAPS_SQL = _overlaps_sql("partner_pricing", PARTNER_KEYS, False)
QC_FEE_LIMIT_OVERLAPS_SQL = _overlaps_sql("fee_limits", METHOD_KEYS, True)
QC_DEFAULT_GAPS_SQL = _gaps_sql("default_pricing", METHOD_KEYS, False)
QC_CUSTOM_GAPS_SQL = _gaps_sql("custom_pricing", CUSTOMER_KEYS, False)
QC_DEFAULT_GAPS_STRICT_SQL = _gaps_sql("default_pricing", METHOD_KEYS, True)
QC_CUSTOM_GAPS_STRICT_SQL = _gaps_sql("custom_pricing", CUSTOMER_KEYS, True)
QC_PARTNER_GAPS_SQL = _gaps_sql("partner_pricing", PARTNER_KEYS, True)

QC_TIER_BAND_GAPS_SQL = """
SELECT payment_method_id, starts_at, ends_at, tier_no, volume_to, next_tier_no, next_volume_from, issue FROM (
  SELECT *, CASE WHEN volume_to IS NULL THEN 'unbounded_not_last'
                 WHEN next_volume_from > top THEN 'hole'
                 WHEN next_volume_from < top THEN 'overlap' END AS issue
  FROM (SELECT *, lead(tier_no) OVER w AS next_tier_no, lead(volume_from) OVER w AS next_volume_from,
               max(coalesce(volume_to, 9999999999999999.99)) OVER w AS top
        FROM volume_tiers
        WINDOW w AS (PARTITION BY payment_method_id, starts_at, ends_at ORDER BY volume_from, tier_no)) t
  WHERE next_volume_from IS NOT NULL) b
WHERE issue IS NOT NULL
"""

QC_FX_MISSING_DAYS_SQL = """
WITH span AS (SELECT currency, min(rate_date) AS f, max(rate_date) AS l FROM fx_rates GROUP BY 1),
days AS (SELECT currency, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT currency, d AS missing_day FROM days
WHERE isodow(d) <= 5
  AND NOT EXISTS (SELECT 1 FROM fx_rates x WHERE x.currency = days.currency AND x.rate_date = days.d)
"""

QC_UNPRICED_PAYMENTS_SQL = f"""
SELECT payment_id, customer_id, payment_method_id, payment_date, total_volume FROM payments p
WHERE payment_id IS NULL OR payment_id NOT IN (
  SELECT payment_id FROM ({rating_plans.CANDIDATES_SQL}) m WHERE payment_id IS NOT NULL)
"""

MATCH_COUNTS_SQL = f"""
SELECT p.payment_id, c.custom_cnt, c.default_cnt, c.custom_cnt + c.default_cnt AS total_matches
FROM payments p JOIN (
  SELECT payment_id, count(*) FILTER (WHERE priority_id = 1) AS custom_cnt,
         count(*) FILTER (WHERE priority_id = 2) AS default_cnt
  FROM ({rating_plans.CANDIDATES_SQL}) m WHERE payment_id IS NOT NULL GROUP BY 1) c
  ON c.payment_id = p.payment_id
"""

QC_MULTI_MATCH_PAYMENTS_SQL = (f"SELECT * FROM ({MATCH_COUNTS_SQL}) x WHERE total_matches > 2 "
                               "ORDER BY total_matches DESC")
QC_MULTI_MATCH_PER_SOURCE_SQL = f"SELECT * FROM ({MATCH_COUNTS_SQL}) x WHERE custom_cnt > 1 OR default_cnt > 1"

QC_NEGATIVE_FEES_SQL = f"""
SELECT * FROM ({rating_plans.RATE_PAYMENTS_SQL}) r
WHERE total_fixed_fee < 0 OR total_variable_fee < 0 OR total_fee < 0
"""

QC_PAYMENT_DUPLICATES_SQL = """
SELECT payment_id, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payments q WHERE q.payment_id = p.payment_id) d)
         AS distinct_rows,
       count(DISTINCT total_volume) AS distinct_volumes
FROM payments p WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
"""

QC_UNKNOWN_METHODS_SQL = """
SELECT payment_method_id, count(*) AS payment_rows FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM default_pricing d WHERE d.payment_method_id = p.payment_method_id)
GROUP BY 1
"""


def _audit_sql() -> str:
    from ratebook.plans.changes import QC_NOOP_CHANGES_SQL
    parts = {
        "qc_custom_overlaps": (QC_CUSTOM_OVERLAPS_SQL, True),
        "qc_default_overlaps": (QC_DEFAULT_OVERLAPS_SQL, True),
        "qc_custom_duplicate_starts": (QC_CUSTOM_DUPLICATE_STARTS_SQL, False),
        "qc_default_duplicate_starts": (QC_DEFAULT_DUPLICATE_STARTS_SQL, False),
        "qc_inverted_ranges": (QC_INVERTED_RANGES_SQL, True),
        "qc_custom_inverted_ranges": (QC_CUSTOM_INVERTED_RANGES_SQL, True),
        "qc_unpriced_payments": (QC_UNPRICED_PAYMENTS_SQL, False),
        "qc_multi_match_payments": (QC_MULTI_MATCH_PAYMENTS_SQL, False),
        "qc_negative_fees": (QC_NEGATIVE_FEES_SQL, False),
        "qc_negative_rates": (QC_NEGATIVE_RATES_SQL, False),
        "qc_default_gaps": (QC_DEFAULT_GAPS_SQL, False),
        "qc_custom_gaps": (QC_CUSTOM_GAPS_SQL, False),
        "qc_null_rates": (QC_NULL_RATES_SQL, False),
        "qc_noop_changes": (QC_NOOP_CHANGES_SQL, False),
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({sql}) x) AS violations, {str(empty).upper()} "
        "AS expect_empty" for name, (sql, empty) in parts.items())


# Count of violating rows per audit check.
AUDIT_PRICING_QUALITY_SQL = _audit_sql()
