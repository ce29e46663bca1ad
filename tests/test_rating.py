"""Rating rules on hand-built rows: precedence, validity bounds, nulls, repeats and fees."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from ratebook.operators import quality, rating
from ratebook.operators.matching import RuleSource, bucket_rules, match_rules
from tests import fixtures as fx


def _fees(df):
    return {r["payment_id"]: (r["total_fixed_fee"], r["total_variable_fee"], r["total_fee"]) for r in df.collect()}


def _num(x):
    return None if x is None else D(x)


def test_golden_fees(spark):
    out = rating.rate_payments(fx.payments_df(spark), fx.custom_df(spark), fx.default_df(spark))
    assert [f.dataType.simpleString() for f in out.schema.fields][2:] == [
        "decimal(10,4)", "decimal(29,6)", "decimal(30,6)"]
    got = _fees(out)
    for pid, *_, fixed, variable, total in fx.PAYMENT_CASES:
        assert got[pid] == (_num(fixed), _num(variable), _num(total)), pid


def test_month_and_year_buckets_give_the_same_rows(spark):
    p, c, d = fx.payments_df(spark), fx.custom_df(spark), fx.default_df(spark)
    plain = sorted(map(tuple, rating.rate_payments(p, c, d).collect()))
    for unit in ("month", "year"):
        assert sorted(map(tuple, rating.rate_payments(p, c, d, bucket=unit).collect())) == plain


def test_buckets_handle_open_long_and_outside_rules(spark):
    custom = fx.custom_df(spark, [
        (1, "A", "card", "1990-01-01", None, "0.11", "0.0100"),          # open-ended, decades long
        (2, "A", "card", "2030-01-01", "2031-01-01", "0.12", "0.0100"),  # after every payment
        (3, "A", "card", "1980-01-01", "1981-01-01", "0.13", "0.0100"),  # before every payment
        (4, "A", "card", "2024-01-15", "2024-01-15", "0.14", "0.0100"),  # empty span
        (5, "A", "card", "2024-02-01", "2024-01-01", "0.15", "0.0100"),  # inverted span
    ])
    p, d = fx.payments_df(spark), fx.default_df(spark)
    plain = sorted(map(tuple, rating.rate_payments(p, custom, d).collect()))
    assert sorted(map(tuple, rating.rate_payments(p, custom, d, bucket="month").collect())) == plain
    bucketed = bucket_rules(custom, F.array(*[F.lit(fx.d(f"2024-0{m}-01")) for m in (1, 2, 3)]), "month")
    assert bucketed.where("pricing_id = 1").count() == 3
    assert bucketed.where("pricing_id in (2, 3, 4, 5)").count() == 0


def test_repeated_payment_ids_share_one_winner(spark):
    cases = [("p1", "A", "card", "2024-01-15", "100.00"), ("p1", "A", "card", "2024-03-05", "10.00"),
             ("p1", "A", "card", "2024-03-05", "10.00")]
    out = rating.rate_payments(fx.payments_df(spark, [(*c, None, None, None) for c in cases]),
                               fx.custom_df(spark), fx.default_df(spark))
    rows = out.collect()
    assert len(rows) == 3
    # Rule 2 (start 2024-03-01) is the latest start over all candidates of p1.
    assert {r["total_fixed_fee"] for r in rows} == {D("0.2000")}


def test_null_payment_id_is_unpriced_but_kept(spark):
    cases = [(None, "A", "card", "2024-01-15", "100.00", None, None, None)]
    p = fx.payments_df(spark, cases)
    out = rating.rate_payments(p, fx.custom_df(spark), fx.default_df(spark)).collect()
    assert len(out) == 1 and out[0]["total_fixed_fee"] == D("0") and out[0]["total_fee"] == D("0")
    assert quality.unpriced_payments(p, quality.match_summary(p, fx.custom_df(spark), fx.default_df(spark))).count() == 1


def test_text_keys_are_exact(spark):
    cases = [("p1", "A ", "card", "2024-01-15", "100.00"), ("p2", "A", "Card", "2024-01-15", "100.00")]
    out = _fees(rating.rate_payments(fx.payments_df(spark, [(*c, None, None, None) for c in cases]),
                                     fx.custom_df(spark), fx.default_df(spark)))
    assert out["p1"][0] == D("0.25")   # no customer rule for "A ", the card default applies
    assert out["p2"][0] == D("0")      # "Card" is no known method


def test_far_future_day_matches_nothing(spark):
    cases = [("p1", "A", "card", "9999-12-31", "1.00", None, None, None)]
    out = _fees(rating.rate_payments(fx.payments_df(spark, cases), fx.custom_df(spark), fx.default_df(spark)))
    assert out["p1"][0] == D("0")


def test_ties_prefer_later_end_then_higher_rates(spark):
    custom = fx.custom_df(spark, [
        (1, "A", "card", "2024-01-01", "2024-02-01", "0.10", "0.0100"),
        (2, "A", "card", "2024-01-01", "2024-03-01", "0.10", "0.0100"),
        (3, "A", "card", "2024-01-01", "2024-03-01", "0.30", None),
        (4, "A", "card", "2024-01-01", "2024-03-01", None, "0.0500"),
    ])
    out = rating.active_pricing(fx.payments_df(spark, fx.PAYMENT_CASES[:1]), custom, fx.default_df(spark))
    row = out.collect()[0]
    assert (row["fixed_rate"], row["variable_rate"]) == (D("0.3000"), None)


def test_match_rules_keeps_repeats(spark):
    p = fx.payments_df(spark, fx.PAYMENT_CASES[:1] * 2)
    custom = fx.custom_df(spark, fx.CUSTOM_ROWS[:1] * 2)
    m = match_rules(p, RuleSource(custom, rating.CUSTOMER_KEYS, 1, "custom_pricing"))
    assert m.count() == 4


def test_partner_rules_rank_between_customer_and_default(spark):
    from ratebook.sources.schemas import PARTNER_PRICING
    partner = spark.createDataFrame([(1, "ptn", "card", fx.d("2024-01-01"), None, D("0.5000"), D("0.0000"))],
                                    PARTNER_PRICING)
    p = fx.payments_df(spark, fx.PAYMENT_CASES[:2]).withColumn("partner_id", F.lit("ptn"))
    out = {r["payment_id"]: r for r in
           rating.rate_with_partner_overrides(p, fx.custom_df(spark), partner, fx.default_df(spark)).collect()}
    assert out["p1"]["priority_name"] == "custom_pricing"
    assert out["p2"]["priority_name"] == "partner_pricing" and out["p2"]["total_fee"] == D("0.5")
