"""Ingestion jobs: quarantine, idempotent re-runs, the versioned pricing table and snapshots."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratebook.operators import ingest
from ratebook.plans import ingest as ingest_plans
from ratebook.sources.schemas import CUSTOM_PRICING
from ratebook.sources.tables import PricingTables
from ratebook.sources.versioned import committed_versions, read_current, read_current_of_each


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_load_payments_quarantines_and_reruns_identically(spark, odd, scratch):
    first = ingest_plans.run_load_payments(spark, odd, scratch)
    q = read_current(spark, f"{scratch}/payments_quarantine")
    raw = PricingTables(spark, odd).payments
    assert q.where(F.col("reject_reason").isNull()).count() == 0
    assert q.count() > 0
    assert first.select("payment_id").distinct().count() == first.count()
    assert first.where(F.col("customer_id") != F.trim("customer_id")).count() == 0
    assert first.where(F.col("payment_method_id") != F.lower("payment_method_id")).count() == 0
    before = _rows(first)
    assert raw.count() >= len(before) + q.count()
    again = ingest_plans.run_load_payments(spark, odd, scratch)
    assert _rows(again) == before
    assert len(committed_versions(spark, f"{scratch}/payments")) == 2


def test_blank_ids_are_quarantined(spark):
    from datetime import date, datetime
    from decimal import Decimal as D

    from ratebook.sources.schemas import PAYMENTS
    rows = [("  ", "c1", "card", date(2024, 1, 1), None, D("1.00"), "EUR", None, datetime(2024, 1, 1)),
            ("p1", " c1 ", " CARD", date(2024, 1, 1), None, D("1.00"), "EUR", None, datetime(2024, 1, 1)),
            ("p2", "c1", "card", date(2024, 1, 1), None, None, "EUR", None, datetime(2024, 1, 1))]
    clean, quarantine = ingest.load_payments(spark.createDataFrame(rows, PAYMENTS))
    assert [(r["customer_id"], r["payment_method_id"]) for r in clean.collect()] == [("c1", "card")]
    assert sorted(r["reject_reason"] for r in quarantine.collect()) == ["missing payment_id", "missing total_volume"]


def test_feed_merge_is_idempotent_and_restartable(spark, odd, scratch):
    t = PricingTables(spark, odd)
    root = os.path.join(scratch, "custom_pricing")
    once = _rows(ingest_plans.run_upsert_custom_pricing(spark, root, t.pricing_updates, t.custom_pricing))
    # A run stopped before its commit leaves an uncommitted folder that readers ignore.
    t.custom_pricing.write.parquet(os.path.join(root, "v00000002-0badc0ffee"))
    os.remove(os.path.join(root, "v00000002-0badc0ffee", "_SUCCESS"))
    assert len(committed_versions(spark, root)) == 1
    twice = _rows(ingest_plans.run_upsert_custom_pricing(spark, root, t.pricing_updates))
    assert once == twice
    assert _rows(read_current(spark, root, CUSTOM_PRICING)) == once
    shuffled = t.pricing_updates.orderBy(F.rand(3))
    assert _rows(ingest.merge_pricing_updates(t.custom_pricing, shuffled)) == once


def test_snapshot_job_replaces_only_its_date(spark, odd, scratch):
    path = os.path.join(scratch, "snapshots")
    a = ingest_plans.run_active_price_snapshot(spark, odd, path, "2023-12-31").count()
    b = ingest_plans.run_active_price_snapshot(spark, odd, path, "2024-12-31").where(
        "as_of_date = '2024-12-31'").count()
    again = ingest_plans.run_active_price_snapshot(spark, odd, path, "2024-12-31")
    assert again.where("as_of_date = '2023-12-31'").count() == a
    assert again.where("as_of_date = '2024-12-31'").count() == b
    assert read_current_of_each(spark, path, r"^as_of_date=(.+)$").count() == a + b


def test_declared_schema_rejects_a_stored_type_mismatch(spark, scratch):
    import pytest

    from ratebook.sources.tables import read_table
    folder = os.path.join(scratch, "bad")
    bad = spark.createDataFrame([("p1", "not a number")], "payment_id string, total_volume string")
    bad.write.parquet(os.path.join(folder, "payments.parquet"))
    with pytest.raises(Exception):
        read_table(spark, folder, "payments").collect()


def test_extra_stored_columns_are_ignored(spark, odd, scratch):
    from ratebook.sources.tables import read_table
    folder = os.path.join(scratch, "extra")
    spark.read.parquet(f"{odd}/default_pricing.parquet").withColumn("note", F.lit("x")) \
        .write.parquet(os.path.join(folder, "default_pricing.parquet"))
    assert "note" not in read_table(spark, folder, "default_pricing").columns
