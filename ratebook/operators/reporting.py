"""Revenue, billing and coverage reports over rated payments.

Inputs are rated payment rows that still carry the payment's own columns
(``rating.price_payments`` followed by ``rating.add_fees``). Every report is a
grouped aggregate, combined map-side before its shuffle, so a customer or method
holding a large share of the payments adds one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.precedence import rule_precedence
from ratebook.functions.temporal import month_start
from ratebook.operators.rating import CUSTOM, add_fees, candidates, standard_sources

ALL = "ALL"


def monthly_fee_revenue(rated: DataFrame) -> DataFrame:
    """Payments, volume and fees per month, method and source, with subtotals.

    Subtotal rows per month and method carry source 'ALL'; per month, method and
    source 'ALL'. Null months, methods and sources are groups of their own.
    """
    # A rollup repeats its input for each level, so it gets the monthly sums, not the payments.
    monthly = (rated.groupBy(month_start("payment_date").alias("month"), "payment_method_id", "priority_name")
               .agg(F.count(F.lit(1)).alias("payments"), F.sum("total_volume").alias("volume"),
                    F.sum("total_fee").alias("fees")))
    grouped = (monthly.rollup("month", "payment_method_id", "priority_name")
               .agg(F.sum("payments").alias("payments"), F.sum("volume").alias("volume"), F.sum("fees").alias("fees"),
                    F.grouping("month").alias("_gm"), F.grouping("payment_method_id").alias("_gp"),
                    F.grouping("priority_name").alias("_gs")))
    return (grouped.where(F.col("_gm") == 0)
            .select("month",
                    F.when(F.col("_gp") == 1, F.lit(ALL)).otherwise(F.col("payment_method_id"))
                    .alias("payment_method_id"),
                    F.when(F.col("_gs") == 1, F.lit(ALL)).otherwise(F.col("priority_name")).alias("priority_name"),
                    "payments", F.col("volume").cast("decimal(28,2)").alias("volume"),
                    F.col("fees").cast("decimal(38,6)").alias("fees")))


def customer_fee_statement(rated: DataFrame) -> DataFrame:
    """Monthly fee statement per customer and currency, refunds counted apart."""
    return (rated.where(F.col("customer_id").isNotNull() & F.col("payment_date").isNotNull())
            .groupBy("customer_id", month_start("payment_date").alias("month"), "currency")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_if(F.col("total_volume") < 0).alias("refunds"),
                 F.sum("total_volume").cast("decimal(28,2)").alias("volume"),
                 F.sum("total_fee").cast("decimal(38,6)").alias("fees")))


def reconcile_billing_ledger(rated: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare expected fees with billed fees per payment_id and classify each difference.

    Expected: total fee of the payment's latest-ingested row, rounded to cents.
    Status: unknown_payment, unbilled, double_billed, match or mismatch.
    """
    expected = (rated.where(F.col("payment_id").isNotNull())
                .groupBy("payment_id")
                .agg(F.max(F.struct("ingested_at", "total_fee")).alias("_last"))
                .select("payment_id",
                        F.round(F.col("_last.total_fee"), 2).cast("decimal(30,2)").alias("expected_fee"),
                        F.lit(True).alias("_known")))
    billed = (ledger.where(F.col("payment_id").isNotNull())
              .groupBy("payment_id")
              .agg(F.sum("billed_fee").cast("decimal(28,2)").alias("billed_fee"),
                   F.count(F.lit(1)).alias("ledger_lines")))
    both = expected.join(billed, "payment_id", "full_outer")
    lines = F.coalesce(F.col("ledger_lines"), F.lit(0))
    status = (F.when(F.col("_known").isNull(), F.lit("unknown_payment"))
              .when(lines == 0, F.lit("unbilled"))
              .when(lines > 1, F.lit("double_billed"))
              .when(F.coalesce(F.col("billed_fee") == F.col("expected_fee"), F.lit(False)), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return both.select("payment_id", "expected_fee", "billed_fee", lines.cast("bigint").alias("ledger_lines"),
                       status.alias("status"))


def pricing_coverage_by_method(priced: DataFrame) -> DataFrame:
    """Rows priced by customer rules, by defaults or not at all, per method and year."""
    return (priced.groupBy("payment_method_id", F.year("payment_date").cast("int").alias("pay_year"))
            .agg(F.count_if(F.col("priority_name") == "custom_pricing").alias("custom_rows"),
                 F.count_if(F.col("priority_name") == "default_pricing").alias("default_rows"),
                 F.count_if(F.col("priority_name").isNull()).alias("unpriced_rows"),
                 F.count(F.lit(1)).alias("_rows"))
            .select("payment_method_id", "pay_year", "custom_rows", "default_rows", "unpriced_rows",
                    (F.col("unpriced_rows") / F.col("_rows")).cast("double").alias("unpriced_share")))


def effective_rate_by_customer(rated: DataFrame) -> DataFrame:
    """Fees divided by volume per customer and year (null when the volume sums to 0)."""
    return (rated.where(F.col("customer_id").isNotNull() & F.col("payment_date").isNotNull()
                        & F.col("total_volume").isNotNull() & F.col("total_fee").isNotNull())
            .groupBy("customer_id", F.year("payment_date").cast("int").alias("pay_year"))
            .agg(F.sum("total_volume").cast("decimal(28,2)").alias("volume"),
                 F.sum("total_fee").cast("decimal(38,6)").alias("fees"))
            .withColumn("effective_rate",
                        F.when(F.col("volume") != 0,
                               F.col("fees").cast("double") / F.col("volume").cast("double"))))


def negotiated_discount_by_customer(payments: DataFrame, custom: DataFrame, default: DataFrame) -> DataFrame:
    """What each customer's own rates give away against the method's standard fees.

    Candidates are matched once; one aggregate picks the actual winner and the winner
    among the defaults alone. Rows priced by a custom rule count where a default exists.
    """
    keyed = payments.where(F.col("payment_id").isNotNull())
    best = (candidates(keyed, standard_sources(custom, default), keep=("payment_id",))
            .select("payment_id", rule_precedence().alias("w"))
            .groupBy("payment_id")
            .agg(F.max("w").alias("actual"), F.max(F.when(F.col("w.priority_name") != CUSTOM, F.col("w"))).alias("standard"))
            .where((F.col("actual.priority_name") == CUSTOM) & F.col("standard").isNotNull()))
    keys = ["customer_id", "payment_method_id", "currency"]
    rows = payments.dropna(subset=["customer_id", "payment_method_id", "total_volume"]).join(best, "payment_id")
    for kind in ("actual", "standard"):
        rows = (add_fees(rows.withColumns({r: F.col(f"{kind}.{r}") for r in ("fixed_rate", "variable_rate")}))
                .withColumnRenamed("total_fee", f"{kind}_fee"))
    sums = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("payments"), F.sum("total_volume").cast("decimal(28,2)").alias("volume"),
                                   F.sum("actual_fee").cast("decimal(38,6)").alias("custom_fees"),
                                   F.sum("standard_fee").cast("decimal(38,6)").alias("standard_fees"))
    return sums.withColumn("discount", (F.col("standard_fees") - F.col("custom_fees")).cast("decimal(38,6)"))


def fee_revenue_by_signing_cohort(converted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Paying accounts and fees of each signing month, by calendar months since signing.

    ``converted`` has customer_id, payment_date and total_fee_eur. Fees are summed per
    customer and month before they meet the accounts, so an account counts once a month.
    """
    monthly = (converted.where(F.col("customer_id").isNotNull() & F.col("payment_date").isNotNull())
               .groupBy("customer_id", month_start("payment_date").alias("month")).agg(F.sum("total_fee_eur").alias("fees")))
    signed = accounts.where(F.col("signed_at").isNotNull()).select("customer_id", month_start("signed_at").alias("cohort"))
    sizes = signed.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts"))
    since = F.months_between("month", "cohort").cast("int")
    return (monthly.join(signed, "customer_id").where(F.col("month") >= F.col("cohort"))
            .groupBy("cohort", since.alias("months_since_signing"))
            .agg(F.count(F.lit(1)).alias("active_accounts"), F.sum("fees").cast("decimal(38,6)").alias("fees_eur"))
            .join(sizes, "cohort")
            .select("cohort", "months_since_signing", "accounts", "active_accounts",
                    (F.col("active_accounts") / F.col("accounts")).alias("active_share"), "fees_eur"))
