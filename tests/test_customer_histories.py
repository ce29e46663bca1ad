"""Payer summaries, revenue steps and changes before closure, worked out by hand or by brute force."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D
from itertools import product

import pytest
from pyspark.sql import functions as F

from ratebook.operators import closures, payers
from ratebook.operators.revenue_bridge import fee_revenue_bridge
from ratebook.plans.reports import changes_before_closure
from ratebook.sources.schemas import PAYMENTS
from ratebook.sources.sinks import checkpoint_root, scratch_path
from tests.fixtures import custom_df, default_df


def _paid(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, payment_method_id string, payment_date date")


def test_payers_from_summaries_added_in_two_runs(spark):
    path = scratch_path(spark, "payers")
    jan, feb = date(2024, 1, 9), date(2024, 2, 9)
    first = _paid(spark, [("a", "card", jan), ("b", "card", jan), ("", "card", jan), (None, None, jan), ("z", "card", None)])
    later = _paid(spark, [("a", "card", feb), ("", "card", feb), ("c", "wire", jan), ("b", "wire", feb)])
    for arrived in (first, later, later):  # the last run repeats the one before
        payers.add_payments(arrived, path)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in payers.monthly_payers(payers.read_summaries(spark, path)).collect()}
    jan, feb = jan.replace(day=1), feb.replace(day=1)
    assert found == {(jan, "card"): (3, 3, 0), (jan, None): (0, 0, 0), (jan, "wire"): (1, 1, 0), (jan, "ALL"): (4, 4, 0),
                     (feb, "card"): (2, 3, 2), (feb, "wire"): (1, 2, 0), (feb, "ALL"): (3, 4, 3)}


def test_many_payers_are_counted_closely(spark):
    ids = spark.range(120_000).select(F.col("id").cast("string").alias("customer_id"), F.lit("card").alias("payment_method_id"), "id")
    january = ids.where("id < 80000").withColumn("payment_date", F.expr("date_add(date'2024-01-01', cast(id % 20 as int))"))
    february = ids.where("id >= 40000").withColumn("payment_date", F.lit("2024-02-03").cast("date"))
    rows = payers.monthly_payers(payers.daily_summaries(january.union(february))).where("payment_method_id = 'card'").orderBy("month").collect()
    assert [r["payers"] for r in rows] == pytest.approx([80_000] * 2, rel=0.05)
    assert rows[1]["payers_12m"] == pytest.approx(120_000, rel=0.05) and rows[1]["returning"] == pytest.approx(40_000, abs=6_000)


def test_revenue_steps_by_hand(spark):
    # A stays and pays 0.10 more per payment in 2024, B leaves, C comes.
    custom = custom_df(spark, [(i, c, "card", s, e, f, "0") for i, (c, s, e, f) in enumerate([
        ("A", "2022-01-01", "2024-01-01", "0.10"), ("A", "2024-01-01", None, "0.20"), ("B", "2022-01-01", None, "1"), ("C", "2022-01-01", None, "5")])])
    paid = [("A", 2023), ("B", 2023), ("A", 2024), ("A", 2024), ("C", 2024)]
    payments = spark.createDataFrame([(str(i), c, "card", date(y, 6, 1), None, D(1), "EUR", None, datetime(y, 6, 2)) for i, (c, y) in enumerate(paid)], PAYMENTS)
    found = {r["pay_year"]: tuple(map(float, tuple(r)[3:])) for r in fee_revenue_bridge(payments, custom, default_df(spark)).collect()}
    assert found == {2023: (0, 1.1, 0, 0, 0, 1.1), 2024: (1.1, 5, -1, 0.2, 0.1, 5.4)}


def test_sequences_before_closure_equal_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = changes_before_closure(spark, data_dir).collect()
    custom, accounts = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("custom_pricing", "merchant_accounts"))
    histories = closures.change_steps(custom, accounts, "2024-12-31").collect()
    sets = [("fixed_down",), ("fixed_up",), ("variable_down",), ("variable_up",), ("fixed_down", "variable_down"),
            ("fixed_down", "variable_up"), ("fixed_up", "variable_down"), ("fixed_up", "variable_up")]

    def shows(steps, pattern):
        left = iter(steps)
        return all(any(set(p) <= set(s) for s in left) for p in pattern)

    total = sum(h["closed"] for h in histories)
    expected = {}
    for pattern in (p for n in (1, 2) for p in product(sets, repeat=n)):
        closed, still_open = (sum(h["closed"] == side and shows(h["steps"], pattern) for h in histories) for side in (True, False))
        if closed >= max(2, 0.02 * total):
            expected[" > ".join("+".join(s) for s in pattern)] = (closed, still_open)
    short = {r["sequence"]: (r["closed_accounts"], r["open_accounts"]) for r in rows
             if r["sequence"].count(">") < 2 and not any({"up", "down"} <= {m.split("_")[1] for m in s.split("+") if m.startswith(k)}
                                                         for s in r["sequence"].split(" > ") for k in ("fixed", "variable"))}
    assert short == expected
    assert all(r["closed_share"] == r["closed_accounts"] / total for r in rows)


def test_changes_before_closure_by_hand(spark):
    checkpoint_root(spark)
    versions = [(c, s, f, v) for c in "ABCD" for s, f, v in [("2023-01-01", "1", "0.01"), ("2024-03-01", "2", "0.02"), ("2024-05-01", "1", "0.02")]]
    custom = custom_df(spark, [(i, c, "card", s, None, f, v) for i, (c, s, f, v) in enumerate(versions)])
    ends = {"A": date(2024, 6, 1), "B": date(2024, 6, 1), "C": date(2024, 4, 1), "D": None, "E": None}
    accounts = spark.createDataFrame(list(ends.items()), "customer_id string, closed_at date")
    found = {r["sequence"]: tuple(r)[1:] for r in closures.changes_before_closure(custom, accounts, "2024-12-31").collect()}
    assert found["fixed_up+variable_up"] == (3, 1, 1.0, 0.5) and found["variable_up > fixed_down"] == (2, 1, pytest.approx(2 / 3), 0.5)
    assert len(found) == 7
    assert closures.changes_before_closure(custom, accounts.where("false"), "2024-12-31").collect() == []
