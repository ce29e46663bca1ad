"""The scheduled entry-point job: load, merge, rate, detect changes and audit in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratebook.operators import changes, ingest, rated_store
from ratebook.plans.quality import run_audit_on
from ratebook.sources.schemas import CUSTOM_PRICING
from ratebook.sources.sinks import scratch_path
from ratebook.sources.tables import PricingTables
from ratebook.sources.versioned import commit_version, latest_version, read_current

REFRESH_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def run_daily_refresh(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """One scheduled run over the landed tables of ``data_dir``, writing under ``output_dir``.

    1. Clean the landed payments (quarantine kept apart).
    2. Merge the pricing change feed into the versioned custom pricing table
       (starting from the landed custom pricing on the first run).
    3. Rate the payments that are new or whose rules changed; the other months' files stay.
    4. Detect rate changes on the merged rules.
    5. Audit the clean payments and merged rules, one table per check.

    Every step commits its table when it is complete, so a re-run on the same
    inputs yields the same current outputs. Returns rows per table. Clean payments
    have one row per payment_id, so rating and audit need not bring rows together by id.
    """
    t = PricingTables(spark, data_dir)
    out = output_dir.rstrip("/")
    summary: list[tuple[str, str, int]] = []

    def written(step: str, df: DataFrame, root: str) -> DataFrame:
        table = spark.read.parquet(commit_version(spark, df, root))
        summary.append((step, root, table.count()))
        return table

    clean, quarantine = ingest.load_payments(t.payments)
    payments = written("load_payments", clean, f"{out}/payments")
    written("quarantine", quarantine, f"{out}/payments_quarantine")

    pricing_root = f"{out}/custom_pricing"
    version = latest_version(spark, pricing_root)
    current = read_current(spark, pricing_root, CUSTOM_PRICING)
    base = current if current is not None else t.custom_pricing
    custom = spark.read.schema(CUSTOM_PRICING).parquet(
        commit_version(spark, ingest.merge_pricing_updates(base, t.pricing_updates), pricing_root, after=version))
    summary.append(("merge_pricing_updates", pricing_root, custom.count()))

    rated_root = f"{out}/rated_payments"
    rated_store.refresh(spark, rated_root, payments, custom, t.default_pricing, distinct_ids=True)
    summary.append(("rate_payments", rated_root, rated_store.count_rated(spark, rated_root)))
    written("detect_changes", changes.detect_changes(custom, sort=False), f"{out}/pricing_changes")
    audit = run_audit_on(spark, payments, custom, t.default_pricing, f"{out}/audit", distinct_ids=True)
    for row in audit.collect():
        summary.append((f"audit:{row['check_name']}", f"{out}/audit/{row['check_name']}", row["violations"]))
    return spark.createDataFrame(summary, REFRESH_SCHEMA)


def daily_pricing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run with its outputs kept under the session's checkpoint folder."""
    return run_daily_refresh(spark, data_dir, scratch_path(spark, "daily-refresh"))
