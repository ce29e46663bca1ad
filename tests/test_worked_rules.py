"""Rule checks and options on a few rows, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from ratebook.operators import quality
from ratebook.operators.changes import detect_changes
from ratebook.operators.rating import CUSTOMER_KEYS, METHOD_KEYS, ranked_candidates, standard_sources
from ratebook.plans import rating as rating_plans
from tests import fixtures as fx

RULES = [  # pricing_id, customer, method, starts, ends, fixed, variable
    (1, "A", "card", "2024-01-01", "2024-06-01", "0.10", "0.0100"),
    (2, "A", "card", "2024-01-01", "2024-03-01", "0.20", "0.0100"),   # same start, ends earlier
    (3, "A", "card", "2024-03-01", "2024-02-01", "0.10", "0.0100"),   # ends before it starts
    (4, "A", "wire", "2024-01-01", None, "0.10", "0.0100"),           # another method
    (5, "B", "card", "2024-01-01", "2024-01-01", "0.10", "0.0100"),   # empty, not inverted
    (6, None, "card", "2024-01-01", None, "0.10", "0.0100"),
    (7, None, "card", "2024-01-01", None, "0.30", "0.0100"),
]


@pytest.fixture(scope="module")
def custom(spark):
    return fx.custom_df(spark, RULES)


@pytest.fixture(scope="module")
def default(spark):
    return fx.default_df(spark, [(100, "card", "2023-01-01", None, "0.25", "0.0290"), (101, "card", "2023-01-01", None, "0.26", "0.0290"),
                                 (102, "wire", "2023-02-01", "2023-01-01", "0.25", "0.0290")])


def test_versions_that_start_on_the_same_day(custom, default):
    day = fx.d("2024-01-01")
    # Rows without a customer form a group like any other.
    assert [tuple(r) for r in quality.duplicate_starts(custom, CUSTOMER_KEYS).collect()] == [(None, "card", day, 2), ("A", "card", day, 2)]
    assert [tuple(r) for r in quality.duplicate_starts(default, METHOD_KEYS).collect()] == [("card", fx.d("2023-01-01"), 2)]


def test_ranges_that_end_before_they_start(custom, default):
    both = {(r["src"], r["pricing_id"], r["customer_id"]) for r in quality.inverted_ranges(custom, default).collect()}
    assert both == {("custom", 3, "A"), ("default", 102, None)}
    assert [r["pricing_id"] for r in quality.custom_inverted_ranges(custom).collect()] == [3]


def test_a_surrogate_key_can_settle_equal_starts(spark, custom, default):
    payments = fx.payments_df(spark, [("p", "A", "card", "2024-02-01", "1.00")])
    fees = {}
    for tiebreak in (None, "pricing_id"):
        ranked = ranked_candidates(payments, standard_sources(custom, default), tiebreak).orderBy("rn").collect()
        fees[tiebreak] = [(r["rn"], str(r["fixed_rate"])) for r in ranked]
    # By their ends rule 1 comes first, by their keys rule 2; the defaults differ in the same way.
    assert fees == {None: [(1, "0.1000"), (2, "0.2000"), (3, "0.2600"), (4, "0.2500")],
                    "pricing_id": [(1, "0.2000"), (2, "0.1000"), (3, "0.2600"), (4, "0.2500")]}


def test_changes_of_the_tracked_rates_alone(spark):
    versions = fx.custom_df(spark, [(1, "A", "card", "2024-01-01", None, "0.10", "0.0100"), (2, "A", "card", "2024-02-01", None, "0.10", "0.0200"),
                                    (3, "A", "card", "2024-03-01", None, "0.30", "0.0200")])
    for rates, months in ((("fixed_rate",), [3]), (("variable_rate",), [2]), (("fixed_rate", "variable_rate"), [2, 3])):
        found = detect_changes(versions, rates=rates, keep=("starts_at",)).collect()
        assert sorted(r["starts_at"].month for r in found) == months


def test_a_timestamp_is_rated_by_its_calendar_day(spark, scratch):
    """One second before midnight the old price still holds, whatever payment_date says."""
    fx.custom_df(spark, [(1, "A", "card", "2024-01-01", "2024-02-01", "0.10", None), (2, "A", "card", "2024-02-01", None, "0.20", None)]) \
        .write.parquet(f"{scratch}/custom_pricing.parquet")
    fx.default_df(spark, []).write.parquet(f"{scratch}/default_pricing.parquet")
    payments = fx.payments_df(spark, [(i, "A", "card", "2020-01-01", "1.00") for i in ("before", "after", "never")]).collect()
    moments = [datetime(2024, 1, 31, 23, 59, 59), datetime(2024, 2, 1), None]
    rows = [tuple({**r.asDict(), "payment_ts": at}.values()) for r, at in zip(payments, moments)]
    spark.createDataFrame(rows, fx.PAYMENTS).write.parquet(f"{scratch}/payments.parquet")
    found = rating_plans.payment_fees_from_timestamps(spark, scratch).collect()
    assert {r["payment_id"]: str(r["total_fixed_fee"]) for r in found} == {"before": "0.1000", "after": "0.2000", "never": "0.0000"}
