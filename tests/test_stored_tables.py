"""Tables that jobs write: versions, rated payments and revenue kept current, and the daily run."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal as D

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from ratebook.operators import ingest, quality, rated_store
from ratebook.operators.rating import rate_payments
from ratebook.plans import changes, rating
from ratebook.plans.quality import run_audit_on
from ratebook.plans.refresh import run_daily_refresh
from ratebook.sources.tables import PricingTables
from ratebook.sources.versioned import commit_version, read_current
from tests import fixtures as fx


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_of_two_commits_of_one_version_the_second_fails(spark, scratch):
    commit_version(spark, spark.range(1), scratch)
    commit_version(spark, spark.range(3), scratch, after=1)
    with pytest.raises(Py4JJavaError, match="exist"):
        commit_version(spark, spark.range(5), scratch, after=1)
    assert read_current(spark, scratch).count() == 3


def _files(folder):
    return sorted(f"{d}/{f}" for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))


def test_refresh_rates_anew_only_what_changed(spark, scratch):
    payments, custom, default = fx.payments_df(spark), fx.custom_df(spark), fx.default_df(spark)
    first = rated_store.refresh(spark, f"{scratch}/a", payments, custom, default)
    assert {r["refresh_status"] for r in first.collect()} == {"new"}
    rated_store.refresh_revenue(spark, f"{scratch}/a")
    january = _files(f"{scratch}/a/payments/month=2024-01")
    plan = rated_store.read_rated(spark, f"{scratch}/a", ["2024-01"])._jdf.queryExecution().toString()
    assert january and "PartitionFilters: [isnotnull(month" in plan

    # Customer A's price from March on changes, and a payment arrives.
    dearer = fx.custom_df(spark, [(*r[:5], "0.50", r[6]) if r[0] == 2 else r for r in fx.CUSTOM_ROWS])
    late = fx.payments_df(spark, [("p99", "A", "card", "2024-05-02", "10.00")])
    second = rated_store.refresh(spark, f"{scratch}/a", late, dearer, default)
    assert _rows(second.select("payment_id", "refresh_status")) == [("p4", "changed"), ("p99", "new")]
    assert _files(f"{scratch}/a/payments/month=2024-01") == january

    rated_store.refresh(spark, f"{scratch}/b", payments.unionByName(late), dearer, default)
    assert _rows(rated_store.read_rated(spark, f"{scratch}/a")) == _rows(rated_store.read_rated(spark, f"{scratch}/b"))

    for root in ("a", "b"):
        rated_store.refresh_revenue(spark, f"{scratch}/{root}")
    revenue = _rows(rated_store.read_revenue(spark, f"{scratch}/a"))
    assert revenue == _rows(rated_store.read_revenue(spark, f"{scratch}/b"))
    may = {(r["month"], r["payment_method_id"]): tuple(r)[2:] for r in rated_store.read_revenue(spark, f"{scratch}/a").collect()}
    assert may[date(2024, 5, 1), "card"] == (1, D("10.00"), D("0.65"))  # 0.50 and 1.5 % of 10

    files = _files(f"{scratch}/a")
    assert rated_store.refresh(spark, f"{scratch}/a", late, dearer, default).count() == 0
    rated_store.refresh_revenue(spark, f"{scratch}/a")
    assert _files(f"{scratch}/a") == files


def test_a_stopped_run_is_repaired_by_the_next(spark, scratch):
    """The run stopped while its files were moved into place: the payment is in its new month, and still in the old one."""
    custom, default = fx.custom_df(spark), fx.default_df(spark)
    rated_store.refresh(spark, scratch, fx.payments_df(spark, [("p1", "A", "card", "2024-01-15", "100.00")]), custom, default)
    rated_store.refresh_revenue(spark, scratch)
    moved = fx.payments_df(spark, [("p1", "A", "card", "2024-03-15", "100.00")]).withColumn("ingested_at", F.expr("ingested_at + INTERVAL 1 DAY"))
    rated_store.refresh(spark, scratch, moved, custom, default)
    for path in _files(f"{scratch}/payments/month=2024-01"):
        if not spark.read.parquet(path).where("not present").isEmpty():
            os.remove(path)
    assert rated_store.read_rated(spark, scratch).count() == 2
    rated_store.refresh(spark, scratch, moved, custom, default)
    rated_store.refresh_revenue(spark, scratch)
    assert [r["payment_date"] for r in rated_store.read_rated(spark, scratch).collect()] == [date(2024, 3, 15)]
    assert [tuple(r)[:3] for r in rated_store.read_revenue(spark, scratch).collect()] == [(date(2024, 3, 1), "card", 1)]


def test_a_resent_payment_moves_to_its_new_month(spark, scratch):
    custom, default = fx.custom_df(spark), fx.default_df(spark)
    rated_store.refresh(spark, scratch, fx.payments_df(spark, [("p1", "A", "card", "2024-01-15", "100.00")]), custom, default)
    resent = fx.payments_df(spark, [("p1", "A", "card", None, "100.00")]).withColumn("ingested_at", F.expr("ingested_at + INTERVAL 1 DAY"))
    rated_store.refresh(spark, scratch, resent, custom, default)
    assert [r["payment_date"] for r in rated_store.read_rated(spark, scratch).collect()] == [None]
    assert rated_store.read_rated(spark, scratch, ["2024-01"]).count() == 0


@pytest.mark.parametrize("run,query", [(rating.run_rate_payments, rating.rate_payments),
                                       (changes.run_detect_pricing_changes, changes.detect_pricing_changes)])
def test_written_results_equal_the_query_on_every_run(spark, odd, scratch, run, query):
    expected = _rows(query(spark, odd))
    for _ in range(2):
        run(spark, odd, scratch)
        assert _rows(read_current(spark, scratch)) == expected


def test_daily_run_after_new_payments_equals_a_rebuild(spark, odd, scratch):
    data = f"{scratch}/data"
    for name in ("custom_pricing", "default_pricing", "pricing_updates"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    payments = spark.read.parquet(f"{odd}/payments.parquet")
    is_late = F.col("ingested_at") >= "2024-12-01"
    payments.where(~is_late).write.parquet(f"{data}/payments.parquet")
    run_daily_refresh(spark, data, f"{scratch}/daily")
    payments.where(is_late).write.mode("append").parquet(f"{data}/payments.parquet")
    run_daily_refresh(spark, data, f"{scratch}/daily")
    run_daily_refresh(spark, data, f"{scratch}/rebuilt")
    daily, rebuilt = (rated_store.read_rated(spark, f"{scratch}/{d}/rated_payments") for d in ("daily", "rebuilt"))
    assert daily.count() > 0
    assert _rows(daily) == _rows(rebuilt)


def test_stored_payments_are_shuffled_once_to_work_on_them_by_id(spark, scratch):
    rated_store.refresh(spark, scratch, fx.payments_df(spark), fx.custom_df(spark), fx.default_df(spark))
    by_id = rated_store.read_rated(spark, scratch).groupBy("payment_id").count()
    assert by_id._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_a_table_without_rows_is_not_shuffled(spark, scratch):
    plan = rated_store.read_rated(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_payments_are_counted_without_bringing_their_rows_together(spark, scratch):
    assert rated_store.count_rated(spark, scratch) == 0
    custom, default = fx.custom_df(spark), fx.default_df(spark)
    payments = fx.payments_df(spark)
    moved = fx.payments_df(spark, [("p1", "A", "card", "2024-03-15", "100.00"), ("p99", "A", "card", None, "1.00")])
    for arrivals in (payments, moved.withColumn("ingested_at", F.expr("ingested_at + INTERVAL 1 DAY")), payments):
        rated_store.refresh(spark, scratch, arrivals, custom, default, distinct_ids=True)
        assert rated_store.count_rated(spark, scratch) == rated_store.read_rated(spark, scratch).count()
    assert rated_store.count_rated(spark, scratch) == payments.count() + 1


def test_payments_with_distinct_ids_are_audited_row_by_row(spark, odd, scratch):
    t = PricingTables(spark, odd)
    payments = spark.read.parquet(commit_version(spark, ingest.load_payments(t.payments)[0], f"{scratch}/payments"))
    tables = payments, t.custom_pricing, t.default_pricing
    by_row, by_id = (quality.matched_payments(*tables, distinct_ids=d) for d in (True, False))
    assert "hashpartitioning(payment_id" not in by_row._jdf.queryExecution().executedPlan().toString()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("custom_cnt", "default_cnt")]
    assert _rows(by_row.select("payment_id", "w", *counts)) == _rows(by_id.select("payment_id", "w", *counts))

    run_audit_on(spark, *tables, f"{scratch}/audit", distinct_ids=True)
    matches = quality.match_summary(*tables)
    for check, expected in (("qc_unpriced_payments", quality.unpriced_payments(payments, matches)),
                            ("qc_multi_match_payments", quality.match_counts(payments, matches)),
                            ("qc_negative_fees", quality.negative_fees(rate_payments(*tables, sort=False)))):
        found = read_current(spark, f"{scratch}/audit/{check}")
        assert found.count() > 0
        assert _rows(found) == _rows(expected)
