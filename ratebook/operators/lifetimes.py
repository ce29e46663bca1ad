"""How long prices last, with those still in force taken into account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_lifetime_curves(prices: DataFrame, accounts: DataFrame, as_of: date | str) -> DataFrame:
    """Estimated share of prices that last longer than each length, by method and customer segment.

    ``prices`` holds disjoint spans (``timelines.normalise_timeline``). A price that runs on
    ``as_of`` tells only that it lasts at least as long as it has, so it counts among those at
    risk up to that length and never among those that ended. There is one row for each length at
    which a price ended. Customers without an account are in the null segment.
    """
    day = F.lit(as_of).cast("date")
    ended = F.coalesce(F.col("ends_at") <= day, F.lit(False))
    segments = accounts.select("customer_id", "segment")
    # Prices are counted by length first: there are no more lengths than days.
    lengths = (prices.where(F.col("starts_at") < day).join(segments, "customer_id", "left")
               .withColumn("days", F.date_diff(F.when(ended, F.col("ends_at")).otherwise(day), "starts_at"))
               .groupBy("payment_method_id", "segment", "days")
               .agg(F.count(F.lit(1)).alias("_prices"), F.count_if(ended).alias("ended")))
    group = Window.partitionBy("payment_method_id", "segment")
    longer = group.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (lengths.withColumn("at_risk", F.sum("_prices").over(longer))
            .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter))
            .where(F.col("ended") > 0).select("payment_method_id", "segment", "days", "at_risk", "ended", "survival"))
