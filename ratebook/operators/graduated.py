"""Graduated pricing: a month's volume runs through the method's volume bands.

A payment is charged for the stretch of volume that it adds to the month so far, each part
at the rate of the band it lies in. The running total of a customer with very many payments
is computed by many tasks (``ranking.number_within_groups``). The bands of a method are cut
into disjoint stretches first and kept as one short list for each span of days, so that a
payment meets one row, however many bands it crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.temporal import month_start, open_end
from ratebook.operators.lookups import disjoint_rules
from ratebook.operators.ranking import number_within_groups

VOLUME, FEE = "decimal(28,2)", "decimal(38,6)"


def band_lists(tiers: DataFrame) -> DataFrame:
    """For each method and span of days, its disjoint volume bands ``_bands`` with their rates.

    Where bands overlap, the highest tier_no counts, then the latest start.
    """
    pieces = disjoint_rules(
        tiers.withColumn("ends_at", open_end("ends_at")), "payment_method_id",
        {"payment_date": ("starts_at", "ends_at"), "volume": ("volume_from", "volume_to")},
        lambda t: F.struct(t["tier_no"].alias("tier_no"), t["starts_at"].alias("starts_at"), t["variable_rate"].alias("rate")), "_tier")
    band = F.struct(F.col("_from_volume").alias("low"), F.col("_to_volume").alias("high"), F.col("_tier.rate").alias("rate"))
    return pieces.groupBy("_key", "_from_payment_date", "_to_payment_date").agg(F.collect_list(band).alias("_bands"))


def _charge(before: Column, after: Column, bands: Column) -> Column:
    """Exact price of the volume between two totals; negative where the total runs back."""
    low, high = F.least(before, after), F.greatest(before, after)

    def part(band: Column) -> Column:
        reached = F.least(high, F.coalesce(band["high"], high)) - F.greatest(low, band["low"])
        return (F.greatest(reached, F.lit(0)).cast(VOLUME) * band["rate"]).cast(FEE)

    total = F.aggregate(bands, F.lit(0).cast(FEE), lambda sum_, band: (sum_ + part(band)).cast(FEE))
    return F.coalesce(F.when(after < before, -total).otherwise(total), F.lit(0)).cast(FEE)


def graduated_tier_fees(clean: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each cleaned payment with the month's volume before and after it, and its fee.

    A month's payments of one customer, method and currency follow each other by date, time
    (nulls last) and payment_id. Volume outside all bands is free, and so is volume below
    zero. A refund returns what its stretch costs. While the bands stay the same, a month's
    fees depend only on its total volume.
    """
    group = ["customer_id", "payment_method_id", "currency", "_month"]
    running = number_within_groups(
        clean.withColumn("_month", month_start("payment_date")), group, [F.col("payment_date").asc(), F.col("payment_ts").asc_nulls_last()],
        ["payment_id"], name="_after", weight="total_volume")
    totals = (running.withColumn("volume_after", F.col("_after").cast(VOLUME))
              .withColumn("volume_before", (F.col("volume_after") - F.col("total_volume")).cast(VOLUME)))
    p, b = totals.alias("p"), band_lists(tiers).alias("b")
    held = ((F.col("p.payment_method_id") == F.col("b._key")) & (F.col("p.payment_date") >= F.col("b._from_payment_date"))
            & (F.col("b._to_payment_date").isNull() | (F.col("p.payment_date") < F.col("b._to_payment_date"))))
    return p.join(b, held, "left").select(
        *[f"p.{c}" for c in ("payment_id", "customer_id", "payment_method_id", "payment_date", "currency", "total_volume",
                             "volume_before", "volume_after")],
        _charge(F.col("p.volume_before"), F.col("p.volume_after"), F.col("b._bands")).alias("graduated_fee"))
