"""Invariants between queries, checked on the generated tables and on hand-built timelines."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal as D

from pyspark.sql import functions as F

from ratebook.operators import changes, fees, quality, rating
from ratebook.operators.lookups import best_match
from ratebook.operators.rating import CUSTOMER_KEYS
from ratebook.sources.tables import PricingTables
from tests import fixtures as fx


def _rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


def test_changes_and_noops_partition_versions_with_a_previous_fixed_rate(spark, odd):
    custom = PricingTables(spark, odd).custom_pricing
    flagged = changes.flag_changes(custom).where(F.col("prev_fixed_rate").isNotNull())
    n_changes = changes.detect_changes(custom).count()
    n_noops = changes.noop_versions(custom).count()
    assert n_changes + n_noops == flagged.count()


def test_as_of_equals_filtered_events(spark, odd):
    custom = PricingTables(spark, odd).custom_pricing
    as_of = changes.detect_changes(custom, as_of="2023-06-30")
    full = changes.detect_changes(custom).where(F.col("pricing_updated_at") <= F.lit("2023-06-30").cast("date"))
    assert _rows(as_of) == _rows(full)


def test_unpriced_equals_active_rows_without_source(spark, odd):
    t = PricingTables(spark, odd)
    unpriced = quality.unpriced_payments(t.payments, quality.match_summary(t.payments, t.custom_pricing, t.default_pricing))
    active = rating.active_pricing(t.payments, t.custom_pricing, t.default_pricing).where("priority_name is null")
    assert _rows(unpriced, ["payment_id", "total_volume"]) == _rows(active, ["payment_id", "total_volume"])


def test_unbounded_rate_bounds_equal_negative_rates(spark, odd):
    t = PricingTables(spark, odd)
    bounds = {"fixed_rate": (D("0"), None), "variable_rate": (D("0"), None)}
    got = quality.rate_bounds(t.custom_pricing, t.default_pricing, bounds).drop("src")
    assert _rows(got) == _rows(quality.negative_rates(t.custom_pricing, t.default_pricing))


def test_fee_laws(spark, odd):
    t = PricingTables(spark, odd)
    b = rating.fee_breakdown(t.payments, rating.standard_sources(t.custom_pricing, t.default_pricing))
    assert b.count() == t.payments.count()
    assert b.where(F.col("total_fee") != F.col("total_fixed_fee") + F.col("total_variable_fee")).count() == 0
    assert b.where(F.col("priority_name").isNull() & (F.col("total_fixed_fee") != 0)).count() == 0


def test_golden_timeline_checks(spark):
    c = fx.custom_df(spark)
    events = _rows(changes.detect_changes(c), ["customer_id", "pricing_updated_at"])
    assert events == [("A", fx.d("2024-03-01")), ("B", fx.d("2024-03-01"))]
    assert quality.overlaps(c, CUSTOMER_KEYS).count() == 4
    assert _rows(quality.overlaps(c, CUSTOMER_KEYS, strict=True), ["customer_id"]) == [("B",), ("B",)]
    assert _rows(quality.gaps(c, CUSTOMER_KEYS), ["customer_id", "starts_at"]) == [("A", fx.d("2024-03-01"))]
    assert _rows(quality.gaps(c, CUSTOMER_KEYS, strict=True), ["customer_id", "starts_at"]) == [
        ("A", fx.d("2024-03-01")), ("C", fx.d("2024-03-02"))]
    assert _rows(quality.null_rates(c), ["customer_id", "starts_at"]) == [("C", fx.d("2024-01-01"))]
    assert _rows(changes.noop_versions(c), ["customer_id", "starts_at"]) == [("C", fx.d("2024-03-02"))]
    p, d = fx.payments_df(spark), fx.default_df(spark)
    assert _rows(quality.unpriced_payments(p, quality.match_summary(p, c, d)), ["payment_id"]) == [("p8",)]
    assert _rows(quality.match_counts(p, quality.match_summary(p, c, d)), ["payment_id"]) == [("p5",)]
    assert _rows(quality.negative_fees(rating.rate_payments(p, c, d)), ["payment_id"]) == [("p10",)]


def _random_timelines(seed: int, keys: int = 6, versions: int = 12):
    rnd = random.Random(seed)
    rows, pid = [], 0
    for k in range(keys):
        for _ in range(versions):
            pid += 1
            start = date(2020, 1, 1) + timedelta(days=rnd.randint(0, 900))
            end = None if rnd.random() < 0.15 else start + timedelta(days=rnd.randint(-20, 300))
            fixed = None if rnd.random() < 0.1 else f"{rnd.randint(0, 3) / 10:.2f}"
            rows.append((pid, f"c{k}", "card", start.isoformat(), None if end is None else end.isoformat(),
                         fixed, f"{rnd.randint(0, 2) / 100:.4f}"))
    return rows


def _brute_overlaps(rows, strict):
    far = date(9999, 12, 31)
    spans = [(c, m, fx.d(s), fx.d(e) or far) for _, c, m, s, e, *_ in rows]
    out = []
    for a in spans:
        for b in spans:
            if a[:2] != b[:2] or (a[2], a[3]) == (b[2], b[3]):
                continue
            if strict:
                ok = a[3] > a[2] and b[3] > b[2] and a[2] < b[3] and b[2] < a[3]
            else:
                ok = a[2] <= b[3] and b[2] <= a[3]
            if ok:
                out.append((a[0], a[1], a[2], a[3], b[2], b[3]))
    return sorted(out, key=repr)


def test_bucketed_overlaps_equal_all_pairs(spark):
    rows = _random_timelines(7)
    c = fx.custom_df(spark, rows)
    for strict in (False, True):
        for unit in ("month", "year"):
            assert _rows(quality.overlaps(c, CUSTOMER_KEYS, strict=strict, bucket=unit)) == \
                _brute_overlaps(rows, strict), (strict, unit)


def test_lookup_finds_the_best_of_overlapping_rules_in_a_large_table(spark):
    # Per key: 0-100 (rank 1), 20-40 (rank 2), 30 and up (rank 0), and two that apply nowhere.
    spans = [(0, 100, 1), (20, 40, 2), (30, None, 0), (60, 60, 9), (None, 50, 9)]
    rules = spark.range(30_000).select(F.col("id").cast("string").alias("k")).join(
        F.broadcast(spark.createDataFrame(spans, "low int, high int, r int")))
    points = [("7", 0), ("7", 20), ("7", 39), ("7", 40), ("29999", 100), ("7", 60), ("7", -1), ("7", None),
              (None, 5), ("x", 5), ("7", 20)]
    got = best_match(spark.createDataFrame(points, "k string, x int"), rules, "k", {"x": ("low", "high")},
                     lambda t: F.struct(t["r"].alias("r")), "best")
    want = [("7", 0, 1), ("7", 20, 2), ("7", 39, 2), ("7", 40, 1), ("29999", 100, 0), ("7", 60, 1), ("7", -1, None),
            ("7", None, None), (None, 5, None), ("x", 5, None), ("7", 20, 2)]
    assert sorted(map(str, ((r.k, r.x, r.best and r.best.r) for r in got.collect()))) == sorted(map(str, want))


def test_latest_fx_correction_wins(spark):
    from datetime import datetime

    from ratebook.sources.schemas import FX_RATES
    fx_rows = [("USD", date(2024, 1, 2), D("0.9"), datetime(2024, 1, 2, 16)),
               ("USD", date(2024, 1, 2), D("0.91"), datetime(2024, 1, 3, 9)),
               ("USD", date(2024, 1, 2), D("0.91"), datetime(2024, 1, 3, 9))]
    out = fees.latest_fx_rates(spark.createDataFrame(fx_rows, FX_RATES)).collect()
    assert len(out) == 1 and out[0]["eur_per_unit"] == D("0.91000000") and out[0]["corrections"] == 1


def test_surrogate_key_orders_same_day_versions(spark):
    c = fx.custom_df(spark, [
        (1, "A", "card", "2024-01-01", "2024-02-01", "0.10", "0.0100"),
        (3, "A", "card", "2024-02-01", None, "0.20", "0.0100"),
        (2, "A", "card", "2024-02-01", "2024-02-10", "0.10", "0.0100"),
    ])
    by_rates = _rows(changes.noop_versions(c), ["starts_at", "fixed_rate"])
    by_id = _rows(changes.noop_versions(c, tiebreak="pricing_id"), ["starts_at", "fixed_rate"])
    assert by_rates == [(fx.d("2024-02-01"), D("0.1000"))]
    assert by_id == [(fx.d("2024-02-01"), D("0.1000"))]
    timeline = changes.pricing_timeline(c, tiebreak="pricing_id").where("new_fixed_rate = 0.2").collect()
    assert timeline[0]["old_fixed_rate"] == D("0.1000")
    assert quality.gaps(c, CUSTOMER_KEYS, tiebreak="pricing_id").count() == 0


def test_nested_volume_bands_leave_no_hole(spark):
    rows = [("card", 1, 0, 1000), ("card", 2, 100, 200), ("card", 3, 500, None), ("wallet", 1, 0, 10), ("wallet", 2, 11, None)]
    tiers = spark.createDataFrame(rows, "payment_method_id string, tier_no int, volume_from int, volume_to int").selectExpr(
        "payment_method_id", "tier_no", "cast(volume_from as decimal(18,2)) volume_from", "cast(volume_to as decimal(18,2)) volume_to",
        "date'2024-01-01' starts_at", "cast(null as date) ends_at")
    found = {(r["payment_method_id"], r["tier_no"]): r["issue"] for r in quality.band_issues(tiers).collect()}
    assert found == {("card", 1): "overlap", ("card", 2): "overlap", ("wallet", 1): "hole"}
