"""Ingestion, snapshot, timeline and back-test jobs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import backtest, ingest, rated_store, timelines
from ratebook.sources.schemas import CUSTOM_PRICING
from ratebook.sources.tables import PricingTables
from ratebook.sources.sinks import scratch_path
from ratebook.sources.versioned import commit_version, latest_version, read_current, read_current_of_each

# Day of the pricing snapshot unless told otherwise.
DEFAULT_SNAPSHOT_DATE = "2024-12-31"
# Arrival time from which refresh_rated_payments takes payments as new, unless told otherwise.
DEFAULT_CUTOFF = "2024-12-01 00:00:00 UTC"


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned payments: normalised keys, one row per payment_id, unusable rows left out."""
    clean, _ = ingest.load_payments(PricingTables(spark, data_dir).payments)
    return clean


def run_load_payments(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Commit new versions of ``output_dir/payments`` (clean) and ``output_dir/payments_quarantine``.

    Re-running on the same input commits versions with the same rows, so the
    current tables stay the same; earlier versions are kept, never overwritten.
    """
    clean, quarantine = ingest.load_payments(PricingTables(spark, data_dir).payments)
    path = commit_version(spark, clean, f"{output_dir.rstrip('/')}/payments")
    commit_version(spark, quarantine, f"{output_dir.rstrip('/')}/payments_quarantine")
    return spark.read.parquet(path)


def upsert_custom_pricing_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom pricing with the change feed applied by pricing_id (latest change wins)."""
    t = PricingTables(spark, data_dir)
    return ingest.merge_pricing_updates(t.custom_pricing, t.pricing_updates)


def run_upsert_custom_pricing(spark: SparkSession, table_root: str, updates: DataFrame,
                              initial: DataFrame | None = None) -> DataFrame:
    """Merge ``updates`` into the versioned custom pricing table at ``table_root``.

    The first run starts from ``initial``; later runs from the current version.
    Re-applying a feed, or re-running after a stop, gives the same table.
    """
    version = latest_version(spark, table_root)
    current = read_current(spark, table_root, CUSTOM_PRICING)
    base = current if current is not None else initial
    if base is None:
        raise ValueError("no committed version and no initial table")
    path = commit_version(spark, ingest.merge_pricing_updates(base, updates), table_root, after=version)
    return spark.read.schema(CUSTOM_PRICING).parquet(path)


def active_price_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Rules in force on ``as_of`` for every customer key and method default."""
    t = PricingTables(spark, data_dir)
    return timelines.active_price_snapshot(t.custom_pricing, t.default_pricing, as_of)


def run_active_price_snapshot(spark: SparkSession, data_dir: str, output_root: str,
                              as_of: str = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Commit the snapshot of ``as_of`` as the new version of that date's table; returns all dates.

    Each date has its own versioned table under ``output_root/as_of_date=<day>``,
    so a new snapshot of a date replaces that date's earlier one for readers and
    leaves the other dates untouched.
    """
    commit_version(spark, active_price_snapshot(spark, data_dir, as_of), f"{output_root.rstrip('/')}/as_of_date={as_of}")
    return read_snapshots(spark, output_root)


def read_snapshots(spark: SparkSession, output_root: str) -> DataFrame | None:
    """The current snapshot of every date under ``output_root``."""
    return read_current_of_each(spark, output_root, r"^as_of_date=(.+)$")


def normalise_pricing_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint custom spans pricing every day exactly as the original versions."""
    return timelines.normalise_timeline(PricingTables(spark, data_dir).custom_pricing)


def rerate_payments_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose fee changes once the pricing change feed is applied."""
    t = PricingTables(spark, data_dir)
    after = ingest.merge_pricing_updates(t.custom_pricing, t.pricing_updates)
    return backtest.rerate(t.payments, t.custom_pricing, after, t.default_pricing)


def pricing_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the feed with the version's values before and after it."""
    t = PricingTables(spark, data_dir)
    return ingest.pricing_audit_trail(t.custom_pricing, t.pricing_updates)


def refresh_rated_payments(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                           output_root: str | None = None) -> DataFrame:
    """Store the payments that arrived before ``cutoff``, then take in the rest and the change feed.

    Returns the stored table after the second step, with what it did to each payment.
    """
    root = output_root or scratch_path(spark, "rated-payments")
    for changes in _refreshes(spark, data_dir, cutoff, root):
        pass
    stored = rated_store.read_rated(spark, root, columns=("payment_id", *rated_store.REPORTED))
    return (stored.join(changes.select("payment_id", "refresh_status"), "payment_id", "left")
            .select("payment_id", "payment_date", "total_volume", "total_fixed_fee", "total_variable_fee", "total_fee",
                    F.coalesce("refresh_status", F.lit("unchanged")).alias("refresh_status")))


def _refreshes(spark: SparkSession, data_dir: str, cutoff: str, root: str) -> Iterator[DataFrame]:
    """The changed payments of two runs: up to ``cutoff``, and with the rest and the change feed."""
    t = PricingTables(spark, data_dir)
    arrived_later = F.col("ingested_at") >= F.lit(cutoff).cast("timestamp")
    yield rated_store.refresh(spark, root, t.payments.where(~arrived_later), t.custom_pricing, t.default_pricing)
    merged = ingest.merge_pricing_updates(t.custom_pricing, t.pricing_updates)
    yield rated_store.refresh(spark, root, t.payments.where(arrived_later), merged, t.default_pricing)


def incremental_fee_revenue(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                            output_root: str | None = None) -> DataFrame:
    """Monthly revenue per method after the second of two runs, and by how much that run corrected it.

    The totals are stored, and each run corrects only those of payments that it changed.
    """
    root = output_root or scratch_path(spark, "fee-revenue")
    totals = []
    for _ in _refreshes(spark, data_dir, cutoff, root):
        rated_store.refresh_revenue(spark, root)
        # Spark takes two reads of one folder for the same table, so each state is kept as it is now.
        totals.append(rated_store.read_revenue(spark, root).checkpoint(eager=True))
    before, after = totals[0].alias("b"), totals[1].alias("a")
    same = F.col("a.month").eqNullSafe(F.col("b.month")) & F.col("a.payment_method_id").eqNullSafe(F.col("b.payment_method_id"))
    change = {c: F.coalesce(F.col(f"a.{c}"), F.lit(0)) - F.coalesce(F.col(f"b.{c}"), F.lit(0)) for c in ("payments", "volume", "fees")}
    return after.join(before, same, "left").select("a.*", change["payments"].alias("payments_change"),
                                                   change["volume"].cast("decimal(29,2)").alias("volume_change"),
                                                   change["fees"].cast("decimal(38,6)").alias("fees_change"))


# Reference SQL (DuckDB dialect).

LOAD_PAYMENTS_SQL = """
WITH n AS (
  SELECT payment_id,
         NULLIF(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g'), '') AS customer_id,
         lower(NULLIF(regexp_replace(payment_method_id, '^\\s+|\\s+$', '', 'g'), '')) AS payment_method_id,
         payment_date, payment_ts, total_volume, currency, partner_id, ingested_at
  FROM payments),
v AS (SELECT * FROM n WHERE NULLIF(regexp_replace(payment_id, '^\\s+|\\s+$', '', 'g'), '') IS NOT NULL
        AND customer_id IS NOT NULL AND payment_method_id IS NOT NULL AND payment_date IS NOT NULL
        AND total_volume IS NOT NULL)
SELECT DISTINCT * FROM v QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY payment_id)
"""

UPSERT_CUSTOM_PRICING_FROM_UPDATES_SQL = """
WITH last AS (
  SELECT * FROM pricing_updates
  QUALIFY row_number() OVER (PARTITION BY pricing_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT pricing_id, customer_id, payment_method_id, starts_at, ends_at, fixed_rate, variable_rate
FROM custom_pricing WHERE pricing_id NOT IN (SELECT pricing_id FROM last)
UNION ALL
SELECT pricing_id, customer_id, payment_method_id, starts_at, ends_at, fixed_rate, variable_rate
FROM last WHERE op <> 'delete'
"""


def _snapshot_sql(as_of: str) -> str:
    day = f"DATE '{as_of}'"
    order = ("starts_at DESC, COALESCE(ends_at, DATE '9999-12-31') DESC, fixed_rate DESC NULLS LAST, "
             "variable_rate DESC NULLS LAST")
    return f"""
WITH cw AS (SELECT * FROM custom_pricing
            WHERE customer_id IS NOT NULL AND payment_method_id IS NOT NULL
              AND {day} >= starts_at AND {day} < COALESCE(ends_at, DATE '9999-12-31')
            QUALIFY row_number() OVER (PARTITION BY customer_id, payment_method_id ORDER BY {order}) = 1),
dw AS (SELECT * FROM default_pricing
       WHERE payment_method_id IS NOT NULL
         AND {day} >= starts_at AND {day} < COALESCE(ends_at, DATE '9999-12-31')
       QUALIFY row_number() OVER (PARTITION BY payment_method_id ORDER BY {order}) = 1),
k AS (SELECT DISTINCT customer_id, payment_method_id FROM custom_pricing
      WHERE customer_id IS NOT NULL AND payment_method_id IS NOT NULL)
SELECT k.customer_id, k.payment_method_id, {day} AS as_of_date,
       CASE WHEN cw.customer_id IS NOT NULL THEN 'custom_pricing'
            WHEN dw.payment_method_id IS NOT NULL THEN 'default_pricing' END AS priority_name,
       CASE WHEN cw.customer_id IS NOT NULL THEN cw.starts_at ELSE dw.starts_at END AS starts_at,
       CASE WHEN cw.customer_id IS NOT NULL THEN cw.ends_at ELSE dw.ends_at END AS ends_at,
       CASE WHEN cw.customer_id IS NOT NULL THEN cw.fixed_rate ELSE dw.fixed_rate END AS fixed_rate,
       CASE WHEN cw.customer_id IS NOT NULL THEN cw.variable_rate ELSE dw.variable_rate END AS variable_rate
FROM k LEFT JOIN cw USING (customer_id, payment_method_id) LEFT JOIN dw ON dw.payment_method_id = k.payment_method_id
UNION ALL
SELECT NULL, m.payment_method_id, {day},
       CASE WHEN dw.payment_method_id IS NOT NULL THEN 'default_pricing' END,
       dw.starts_at, dw.ends_at, dw.fixed_rate, dw.variable_rate
FROM (SELECT DISTINCT payment_method_id FROM default_pricing WHERE payment_method_id IS NOT NULL) m
LEFT JOIN dw ON dw.payment_method_id = m.payment_method_id
"""


ACTIVE_PRICE_SNAPSHOT_SQL = _snapshot_sql(DEFAULT_SNAPSHOT_DATE)


def _rerate_sql() -> str:
    from ratebook.plans.rating import WINNERS_SQL
    after = (f"WITH custom_pricing AS ({UPSERT_CUSTOM_PRICING_FROM_UPDATES_SQL}) "
             f"SELECT * FROM ({WINNERS_SQL}) w")
    fee = ("COALESCE({w}.fixed_rate, 0) + COALESCE({w}.variable_rate, 0) "
           "* CAST(p.total_volume AS DECIMAL(28,2))")
    return f"""
WITH o AS ({WINNERS_SQL}), n AS ({after}),
f AS (SELECT p.payment_id, p.total_volume, CAST({fee.format(w='o')} AS DECIMAL(30,6)) AS old_total_fee,
             CAST({fee.format(w='n')} AS DECIMAL(30,6)) AS new_total_fee
      FROM payments p LEFT JOIN o ON o.payment_id = p.payment_id LEFT JOIN n ON n.payment_id = p.payment_id)
SELECT *, CAST(new_total_fee - old_total_fee AS DECIMAL(31,6)) AS fee_delta FROM f
WHERE old_total_fee IS DISTINCT FROM new_total_fee
"""


RERATE_PAYMENTS_AFTER_UPDATES_SQL = _rerate_sql()

# The state of a version after each change is a lateral lookup; before the first it is the stored row.
PRICING_AUDIT_TRAIL_SQL = """
WITH u AS (SELECT DISTINCT * FROM pricing_updates),
s AS (
  SELECT update_id, pricing_id, changed_at, op <> 'delete' AS alive, starts_at, ends_at, fixed_rate, variable_rate FROM u
  UNION ALL
  SELECT -1, pricing_id, TIMESTAMPTZ '0001-01-01 00:00:00+00', true, starts_at, ends_at, fixed_rate, variable_rate
  FROM custom_pricing),
v AS (SELECT update_id, pricing_id, changed_at, alive, CASE WHEN alive THEN starts_at END AS s, CASE WHEN alive THEN ends_at END AS e,
             CASE WHEN alive THEN fixed_rate END AS f, CASE WHEN alive THEN variable_rate END AS r FROM s),
b AS (SELECT *, COALESCE(lag(alive) OVER w, false) AS existed_before, lag(s) OVER w AS os, lag(e) OVER w AS oe,
             lag(f) OVER w AS of_, lag(r) OVER w AS ov
      FROM v WINDOW w AS (PARTITION BY pricing_id ORDER BY changed_at, update_id))
SELECT u.update_id, u.pricing_id, u.changed_at, u.source, u.op, u.customer_id, u.payment_method_id, b.existed_before,
       os AS old_starts_at, s AS new_starts_at, oe AS old_ends_at, e AS new_ends_at, of_ AS old_fixed_rate,
       f AS new_fixed_rate, ov AS old_variable_rate, r AS new_variable_rate,
       of_ IS DISTINCT FROM f OR ov IS DISTINCT FROM r AS rates_changed,
       os IS DISTINCT FROM s OR oe IS DISTINCT FROM e AS validity_changed
FROM u JOIN b ON b.update_id = u.update_id
"""


def _refreshed_sql(cutoff: str) -> str:
    from ratebook.plans.rating import RATE_PAYMENTS_SQL
    last = "QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1"
    rated = "SELECT p.payment_date, r.* FROM payments p JOIN ({fees}) r ON r.payment_id = p.payment_id"
    before = (f"WITH payments AS (SELECT * FROM payments WHERE payment_id IS NOT NULL AND ingested_at < TIMESTAMPTZ '{cutoff}' {last}) "
              + rated.format(fees=RATE_PAYMENTS_SQL))
    after = (f"WITH payments AS (SELECT * FROM payments WHERE payment_id IS NOT NULL {last}), "
             f"custom_pricing AS ({UPSERT_CUSTOM_PRICING_FROM_UPDATES_SQL}) " + rated.format(fees=RATE_PAYMENTS_SQL))
    return f"""
SELECT n.payment_id, n.payment_date, n.total_volume, n.total_fixed_fee, n.total_variable_fee, n.total_fee,
       CASE WHEN o.payment_id IS NULL THEN 'new'
            WHEN o.payment_date IS DISTINCT FROM n.payment_date OR o.total_volume IS DISTINCT FROM n.total_volume
              OR o.total_fixed_fee IS DISTINCT FROM n.total_fixed_fee
              OR o.total_variable_fee IS DISTINCT FROM n.total_variable_fee THEN 'changed'
            ELSE 'unchanged' END AS refresh_status
FROM ({after}) n LEFT JOIN ({before}) o ON o.payment_id = n.payment_id
"""


REFRESH_RATED_PAYMENTS_SQL = _refreshed_sql("2024-12-01 00:00:00+00")


def _revenue_sql(cutoff: str) -> str:
    """Both states rated from nothing and added up."""
    from ratebook.plans.rating import RATE_PAYMENTS_SQL
    last = "QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1"
    totals = f"""
SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, p.payment_method_id, count(*) AS payments,
       CAST(sum(p.total_volume) AS DECIMAL(28,2)) AS volume, CAST(sum(r.total_fee) AS DECIMAL(38,6)) AS fees
FROM payments p JOIN ({RATE_PAYMENTS_SQL}) r ON r.payment_id = p.payment_id GROUP BY 1, 2
"""
    before = f"WITH payments AS (SELECT * FROM payments WHERE payment_id IS NOT NULL AND ingested_at < TIMESTAMPTZ '{cutoff}' {last}) {totals}"
    after = (f"WITH payments AS (SELECT * FROM payments WHERE payment_id IS NOT NULL {last}), "
             f"custom_pricing AS ({UPSERT_CUSTOM_PRICING_FROM_UPDATES_SQL}) {totals}")
    return f"""
SELECT a.*, a.payments - COALESCE(b.payments, 0) AS payments_change,
       CAST(COALESCE(a.volume, 0) - COALESCE(b.volume, 0) AS DECIMAL(29,2)) AS volume_change,
       CAST(COALESCE(a.fees, 0) - COALESCE(b.fees, 0) AS DECIMAL(38,6)) AS fees_change
FROM ({after}) a LEFT JOIN ({before}) b
  ON a.month IS NOT DISTINCT FROM b.month AND a.payment_method_id IS NOT DISTINCT FROM b.payment_method_id
"""


INCREMENTAL_FEE_REVENUE_SQL = _revenue_sql("2024-12-01 00:00:00+00")
