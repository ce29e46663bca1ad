"""Graduated fees, prices as once known, and price lifetimes, worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from ratebook.operators.graduated import graduated_tier_fees
from ratebook.operators.knowledge import prices_as_known
from ratebook.operators.lifetimes import price_lifetime_curves
from ratebook.sources.schemas import PAYMENTS, SCHEMAS
from tests.fixtures import custom_df, d, default_df

TIERS = [  # method, tier, from, to, rate, starts, ends
    ("card", 1, "0", "100", "0.0300", "2024-01-01", None),
    ("card", 2, "100", "300", "0.0200", "2024-01-01", None),
    ("card", 3, "300", None, "0.0100", "2024-01-01", None),
    ("card", 4, "0", "100", "0.0500", "2024-03-01", "2024-04-01"),  # overlaps tier 1 and has the higher number
]


def tiers_df(spark):
    return spark.createDataFrame([(m, n, D(a), None if b is None else D(b), D(r), d(s), d(e)) for m, n, a, b, r, s, e in TIERS],
                                 SCHEMAS["volume_tiers"])


def payments_df(spark, rows):
    """Rows of (payment_id, customer, date, hour or None, volume)."""
    return spark.createDataFrame(
        [(i, c, "card", d(day), None if hour is None else datetime.fromisoformat(f"{day}T{hour:02}:00:00"), D(v), "EUR", None,
          datetime(2025, 1, 1)) for i, c, day, hour, v in rows], PAYMENTS)


def test_a_payment_is_split_over_the_bands_it_crosses(spark):
    rows = [("a", "A", "2024-01-05", 9, "80.00"), ("b", "A", "2024-01-05", 12, "250.00"), ("c", "A", "2024-01-05", None, "-50.00"),
            ("d", "A", "2024-02-01", 9, "100.00"), ("e", "A", "2024-03-02", 9, "150.00"), ("f", "B", "2024-01-09", 9, "-40.00"),
            ("g", "B", "2024-01-10", 9, "60.00"), ("h", "B", "2023-12-10", 9, "60.00")]
    found = {r["payment_id"]: (r["volume_before"], r["volume_after"], r["graduated_fee"])
             for r in graduated_tier_fees(payments_df(spark, rows), tiers_df(spark)).collect()}
    expected = {"a": ("0", "80", "2.4"), "b": ("80", "330", "4.9"),       # 20 at 3 %, 200 at 2 %, 30 at 1 %
                "c": ("330", "280", "-0.7"),                              # the refund returns 30 at 1 % and 20 at 2 %
                "d": ("0", "100", "3"),                                   # a new month begins at zero
                "e": ("0", "150", "6"),                                   # 100 at 5 %, 50 at 2 %
                "f": ("0", "-40", "0"), "g": ("-40", "20", "0.6"),        # volume below zero is free
                "h": ("0", "60", "0")}                                    # no band is valid yet
    assert found == {k: tuple(map(D, v)) for k, v in expected.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_a_months_fees_depend_on_its_volume_alone(spark, seed):
    import random
    rng = random.Random(seed)
    volumes = [rng.randint(-9000, 20000) for _ in range(200)]
    rows = [(f"p{i:03}", "A", f"2024-05-{rng.randint(1, 28):02}", rng.choice([None, 3, 7]), str(D(v) / 100)) for i, v in enumerate(volumes)]
    fees = graduated_tier_fees(payments_df(spark, rows), tiers_df(spark))
    total = D(sum(volumes)) / 100
    assert total > 300
    assert sum(r["graduated_fee"] for r in fees.collect()) == 3 + 4 + (total - 300) / 100


def test_prices_follow_the_records_of_their_time(spark):
    custom = custom_df(spark, [(1, "A", "card", "2024-01-01", None, "0.10", "0.0100"), (2, "B", "card", "2024-01-01", None, "0.20", "0.0200")])
    default = default_df(spark)
    change = [(1, 1, "update", "A", "card", "2024-01-01", None, "0.30", "0.0100", datetime(2024, 2, 1)),
              (2, 1, "update", "A", "card", "2024-01-01", None, "0.40", "0.0100", datetime(2024, 2, 1)),  # same moment, later update
              (3, 2, "delete", None, None, None, None, None, None, datetime(2024, 3, 1)),
              (4, 3, "insert", "C", "card", "2024-01-01", None, "0.50", None, datetime(2024, 3, 1))]
    updates = spark.createDataFrame(
        [(u, p, op, c or "", m or "", d(s), d(e), f and D(f), v and D(v), at, "test") for u, p, op, c, m, s, e, f, v, at in change + change[:2]],
        "update_id long, pricing_id long, op string, customer_id string, payment_method_id string, starts_at date, ends_at date, "
        "fixed_rate decimal(10,4), variable_rate decimal(10,4), changed_at timestamp, source string")
    arrivals = [("a1", "A", datetime(2024, 1, 31)), ("a2", "A", datetime(2024, 2, 1)), ("b1", "B", datetime(2024, 2, 9)),
                ("b2", "B", datetime(2024, 3, 2)), ("c1", "C", datetime(2024, 2, 9)), ("a1", "A", datetime(2024, 1, 31)), (None, "A", datetime(2024, 1, 1))]
    payments = spark.createDataFrame([(i, c, "card", date(2024, 1, 15), None, D(1), "EUR", None, at) for i, c, at in arrivals]
                                     + [("x", "A", "wire", date(2024, 1, 15), None, D(1), "EUR", None, datetime(2024, 1, 31))], PAYMENTS)
    found = {r["payment_id"]: tuple(r)[2:] for r in prices_as_known(payments, custom, default, updates).collect()}
    own, general, r = "custom_pricing", "default_pricing", lambda x: None if x is None else D(x)
    assert found == {
        "a1": (own, r("0.1"), r("0.01"), own, r("0.4"), r("0.01"), True), "a2": (own, r("0.4"), r("0.01"), own, r("0.4"), r("0.01"), False),
        "b1": (own, r("0.2"), r("0.02"), general, r("0.25"), r("0.029"), True),
        "b2": (general, r("0.25"), r("0.029"), general, r("0.25"), r("0.029"), False),
        "c1": (general, r("0.25"), r("0.029"), own, r("0.5"), None, True), "x": (None,) * 6 + (False,)}


def test_running_prices_count_only_as_long_as_they_have_lasted(spark):
    prices = spark.createDataFrame(
        [(c, "card", d(s), d(e)) for c, s, e in [
            ("A", "2024-01-01", "2024-01-11"), ("A", "2024-01-11", "2024-01-31"), ("B", "2024-01-01", "2024-01-11"),
            ("B", "2024-01-16", None), ("B", "2024-01-01", "2024-03-01"), ("A", "2024-02-05", None), ("X", "2024-01-01", "2024-01-02")]],
        "customer_id string, payment_method_id string, starts_at date, ends_at date")
    accounts = spark.createDataFrame([("A", "retail"), ("B", "retail")], "customer_id string, segment string")
    rows = {tuple(r)[1:5]: r["survival"] for r in price_lifetime_curves(prices, accounts, "2024-01-31").collect()}
    # Lengths in retail: 10, 10 and 20 days ended; 15 and 30 days so far.
    assert rows == {("retail", 10, 5, 2): pytest.approx(0.6), ("retail", 20, 2, 1): pytest.approx(0.3), (None, 1, 1, 1): 0.0}
