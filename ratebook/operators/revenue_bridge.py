"""What changed a year's fee revenue: customers won and lost, prices, and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.rating import add_fees, price_payments, standard_sources

PARTS = ("fees_before", "new_customers", "lost_customers", "price_effect", "activity_effect", "fees")


def fee_revenue_bridge(payments: DataFrame, custom: DataFrame, default: DataFrame) -> DataFrame:
    """Steps from each year's fees to the next year's, by payment method and currency.

    ``payments`` holds each payment once. A customer is new in a year, or lost, without any
    payment the year before, or in it. For the others, the price effect is what their payments
    cost more than by the rules of one year before; the rest is activity. The steps add up.
    """
    sources = standard_sources(custom, default)
    dated = payments.withColumn("_year_before", F.add_months("payment_date", -12))
    rated = add_fees(price_payments(dated, sources)).select(*dated.columns, F.col("total_fee").alias("_fee"))
    rated = add_fees(price_payments(rated, sources, point="_year_before"))
    # Summed per customer first, so a customer with very many payments is a few rows from here on.
    group = ["payment_method_id", "currency"]
    sums = rated.groupBy("customer_id", F.year("payment_date").alias("year"), *group).agg(
        F.sum("_fee").alias("fee"), F.sum("total_fee").alias("old_price_fee"))
    active = sums.groupBy("customer_id").agg(F.collect_set("year").alias("active"))
    sums = sums.join(active, "customer_id")
    zero = F.lit(0).cast("decimal(38,6)")
    stayed, stays = F.array_contains("active", F.col("year") - 1), F.array_contains("active", F.col("year") + 1)
    # Each sum counts in its own year and as the past of the next one.
    own = F.struct(F.col("year").alias("pay_year"), F.lit(True).alias("present"), zero.alias("fees_before"), F.col("fee").alias("fees"),
                   F.when(stayed, zero).otherwise(F.col("fee")).alias("new_customers"), zero.alias("lost_customers"),
                   F.when(stayed, F.col("fee") - F.col("old_price_fee")).otherwise(zero).alias("price_effect"))
    past = F.struct((F.col("year") + 1).alias("pay_year"), F.lit(False).alias("present"), F.col("fee").alias("fees_before"), zero.alias("fees"),
                    zero.alias("new_customers"), F.when(stays, zero).otherwise(-F.col("fee")).alias("lost_customers"), zero.alias("price_effect"))
    added = [c for c in PARTS if c != "activity_effect"]
    years = (sums.select(*group, F.inline(F.array(own, past))).groupBy("pay_year", *group)
             .agg(F.max("present").alias("present"), *(F.sum(c).cast("decimal(38,6)").alias(c) for c in added)))
    # A row per year, method and currency is left, few enough for one window.
    last = F.max(F.when(F.col("present"), F.col("pay_year"))).over(Window.partitionBy(F.lit(0)))
    rest = F.expr("fees - fees_before - new_customers - lost_customers - price_effect").cast("decimal(38,6)")
    return (years.withColumn("_last", last).where("pay_year <= _last").withColumn("activity_effect", rest)
            .select("pay_year", *group, *PARTS))
