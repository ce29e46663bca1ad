"""Numbering and sorting that spread one huge group over many partitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ratebook.operators import rating
from ratebook.operators.ranking import number_within_groups
from ratebook.sources.tables import PricingTables


def test_numbering_equals_window_when_groups_span_partitions(spark):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 5 == 4, None).otherwise((F.col("id") % 5 == 0).cast("string")).alias("g"),
        (F.col("id") % 97).alias("v"), F.col("id"))
    out = number_within_groups(df, "g", [F.col("v").desc()], ["id"], partitions=23)
    expected = F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id").asc()))
    assert out.count() == 20000
    assert out.withColumn("exp", expected).where("rn != exp").count() == 0


def test_ranked_candidates_agree_with_the_window_up_to_ties(spark, odd):
    t = PricingTables(spark, odd)
    sources = rating.standard_sources(t.custom_pricing, t.default_pricing)

    def signature(df):
        return sorted((r["payment_id"] or "", r["rn"], r["priority_id"], str(r["starts_at"]), str(r["ends_at"]),
                       str(r["fixed_rate"]), str(r["variable_rate"])) for r in df.collect())

    spread = rating.ranked_candidates(t.payments, sources)
    window = rating.rank_candidates(rating.candidates(t.payments, sources))
    assert spread.columns == window.columns
    assert signature(spread) == signature(window)


def test_rating_output_is_sorted_by_payment_id(spark, odd):
    t = PricingTables(spark, odd)
    ids = [r["payment_id"] for r in rating.rate_payments(t.payments, t.custom_pricing, t.default_pricing).collect()]
    nulls = sum(1 for i in ids if i is None)
    assert ids[:nulls] == [None] * nulls
    assert ids[nulls:] == sorted(ids[nulls:])


def test_group_medians_on_a_dominant_group(spark):
    from ratebook.operators.distribution import group_medians
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        df = spark.range(0, 30001).select(
            F.when(F.col("id") % 10 < 8, F.lit("big")).otherwise((F.col("id") % 7).cast("string")).alias("g"),
            ((F.col("id") * 7919) % 1013 / 10.0).alias("x"))
        got = {r["g"]: (r["_n"], r["_median"]) for r in group_medians(df, "g", "x").collect()}
        pdf = df.toPandas()
        want = pdf.groupby("g")["x"].agg(["count", "median"])
        assert set(got) == set(want.index)
        for g, row in want.iterrows():
            assert got[g][0] == row["count"]
            assert abs(got[g][1] - row["median"]) < 1e-9
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_spread_passes_accept_empty_and_tiny_inputs(spark, odd):
    from ratebook.operators import distribution, quality
    t = PricingTables(spark, odd)
    sources = rating.standard_sources(t.custom_pricing, t.default_pricing)
    none = t.payments.where(F.lit(False))
    assert rating.ranked_candidates(none, sources).count() == 0
    assert distribution.volume_outliers_by_customer(none).count() == 0
    assert quality.gaps(t.custom_pricing.where(F.lit(False)), rating.CUSTOMER_KEYS, strict=True).count() == 0
    few = t.payments.where(F.col("payment_id").isNotNull()).orderBy("payment_id", "ingested_at").limit(3)
    expected = rating.rank_candidates(rating.candidates(few, sources)).count()
    assert rating.ranked_candidates(few, sources).count() == expected
