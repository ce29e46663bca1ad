"""Distinct payers of any period from stored daily summaries.

A summary is a theta sketch: the smallest hashes of the day's customers. Sketches of any days
and methods can be united and intersected, so questions are answered from the summaries alone.
Up to ``2 ** SKETCH_SIZE`` payers the counts are exact, beyond that the standard error is below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_SIZE = 14
ALL_METHODS = "ALL"


def daily_summaries(payments: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch of customers per payment_date and payment_method_id; payments without a date are left out."""
    # Hashed first: a sketch passes over empty text, which is a customer_id like any other here.
    payer = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    return (payments.where(F.col("payment_date").isNotNull()).groupBy("payment_date", "payment_method_id")
            .agg(F.theta_sketch_agg(payer, size).alias("payers")))


def add_payments(payments: DataFrame, path: str, size: int = SKETCH_SIZE) -> None:
    """Add the summaries of newly arrived payments to the table at ``path``.

    Only days with new payments get rows. A day may have several, which count together, so
    nothing stored is rewritten and a run that is repeated changes no answer.
    """
    daily_summaries(payments, size).write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def monthly_payers(summaries: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Payers of each month, of the 12 months up to it, and of both it and the month before.

    One row per month and method with payments, and one per month over all methods
    (``ALL_METHODS``).
    """
    month = F.trunc("payment_date", "month").alias("month")
    by_method = summaries.groupBy(month, "payment_method_id").agg(F.theta_union_agg("payers", size).alias("payers"))
    # The flag keeps the total apart from a method that has its name.
    total = by_method.groupBy("month").agg(F.theta_union_agg("payers", size).alias("payers")).select(
        "month", F.lit(ALL_METHODS).alias("payment_method_id"), "payers", F.lit(True).alias("_total"))
    months = by_method.withColumn("_total", F.lit(False)).unionByName(total)
    spread = months.withColumn("_later", F.explode(F.sequence(F.lit(0), F.lit(11)))).withColumn("month", F.expr("add_months(month, _later)"))
    found = spread.groupBy("month", "payment_method_id", "_total").agg(
        F.theta_union_agg("payers", size).alias("year"), *(F.max(F.when(F.col("_later") == i, F.col("payers"))).alias(name)
                                                           for i, name in enumerate(["now", "before"])))
    return found.where("now is not null").select(
        "month", "payment_method_id", F.theta_sketch_estimate("now").alias("payers"), F.theta_sketch_estimate("year").alias("payers_12m"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("now", "before")), F.lit(0)).cast("long").alias("returning"))
