"""Distribution summaries: approximate counts and quantiles, heavy hitters, outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.temporal import month_start
from ratebook.operators.ranking import number_within_groups


def approx_distinct_customers_by_method_month(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact payment rows and approximate distinct customers per month and method.

    HyperLogLog++ sketches merge map-side; with ``rsd`` = 1% the estimates stay
    well inside a 5% relative error and small counts are exact.
    """
    return (payments.groupBy(month_start("payment_date").alias("month"), "payment_method_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers_approx")))


def approx_fee_quantiles_by_method(rated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the total fee per method.

    ``percentile_approx`` keeps mergeable quantile summaries; rank error is at
    most n / accuracy.
    """
    fee = F.col("total_fee").cast("double")
    q = F.percentile_approx(fee, [0.5, 0.9, 0.99], accuracy)
    return (rated.where(F.col("total_fee").isNotNull())
            .groupBy("payment_method_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("payment_method_id", "n", F.col("_q")[0].alias("fee_p50"),
                    F.col("_q")[1].alias("fee_p90"), F.col("_q")[2].alias("fee_p99")))


def heavy_hitters_by_volume(payments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers carrying at least ``min_share`` of the total positive volume, with their share.

    One aggregation pass gives each customer's positive volume (combined
    map-side); the total is a scalar over those per-customer sums, so the shares
    are exact.
    """
    weights = (payments.where(F.col("customer_id").isNotNull() & (F.col("total_volume") > 0))
               .groupBy("customer_id").agg(F.sum("total_volume").alias("_w")))
    total = weights.select(F.sum("_w")).scalar()
    share = (F.col("_w") / total).cast("double")
    return weights.select("customer_id", share.alias("share_approx")).where(F.col("share_approx") >= min_share)


def group_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for even counts).

    Equal values are first collapsed into counts (combined map-side). The counts
    are then accumulated in value order with ``ranking.number_within_groups``,
    which spreads a group over as many range partitions as its distinct values
    need, and the one or two rows holding the middle ranks give the median.
    Output: ``group``, ``_n`` (rows) and ``_median``.
    """
    counts = (values.where(F.col(value).isNotNull()).groupBy(group, value)
              .agg(F.count(F.lit(1)).alias("_cnt")))
    cum = number_within_groups(counts, group, [F.col(value).asc()], [], name="_upto", weight="_cnt")
    sizes = counts.groupBy(F.col(group).alias("_grp")).agg(F.sum("_cnt").alias("_n"))
    ranked = cum.join(sizes, cum[group].eqNullSafe(sizes["_grp"])).drop("_grp")
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    first = F.col("_upto") - F.col("_cnt")

    def holds(rank: Column) -> Column:
        return (first <= rank) & (rank < F.col("_upto"))
    return (ranked.where(holds(lo) | holds(hi))
            .groupBy(group, "_n")
            .agg(((F.max(F.when(holds(lo), F.col(value))) + F.max(F.when(holds(hi), F.col(value)))) / 2)
                 .alias("_median")))


def volume_outliers_by_customer(payments: DataFrame, min_rows: int = 20, threshold: float = 6.0) -> DataFrame:
    """Payments far from the customer's usual volume on a log scale (robust z-score).

    Per customer with at least ``min_rows`` positive payments: m = median of
    log10(volume), mad = median of |log10(volume) - m|; rows with |x - m| / mad
    above ``threshold`` are returned. Both medians are exact and computed by
    ``group_medians``, so a customer holding a large share of the payments is
    split over many tasks; they are joined back on customer_id, where adaptive
    execution splits the partitions of a dominant customer.
    """
    base = (payments.where(F.col("customer_id").isNotNull() & F.col("payment_id").isNotNull()
                           & (F.col("total_volume") > 0))
            .withColumn("_x", F.log10(F.col("total_volume").cast("double"))))
    med = (group_medians(base, "customer_id", "_x").where(F.col("_n") >= min_rows)
           .select(F.col("customer_id").alias("_c"), F.col("_median").alias("_m")))
    with_m = base.join(med, F.col("customer_id") == F.col("_c")).drop("_c")
    dev = F.abs(F.col("_x") - F.col("_m"))
    mad = (group_medians(with_m.withColumn("_dev", dev), "customer_id", "_dev")
           .select(F.col("customer_id").alias("_c"), F.col("_median").alias("_mad")))
    scored = with_m.join(mad, F.col("customer_id") == F.col("_c")).drop("_c")
    return (scored.where(F.col("_mad") > 0)
            .withColumn("score", dev / F.col("_mad"))
            .where(F.col("score") > threshold)
            .select("payment_id", "customer_id", "total_volume", "score"))
