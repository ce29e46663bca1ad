"""Back-testing: rate the same payments under two rule sets and compare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.precedence import rule_precedence
from ratebook.functions.temporal import zero_filled
from ratebook.operators.matching import with_rules_in_force
from ratebook.operators.rating import candidates, custom_source, default_source


def _total_fee(w: str) -> F.Column:
    return zero_filled(f"{w}.fixed_rate") + zero_filled(f"{w}.variable_rate") * F.col("total_volume")


def rerate(payments: DataFrame, custom_before: DataFrame, custom_after: DataFrame,
           default: DataFrame) -> DataFrame:
    """Payments rows whose total fee differs between two sets of customer rules.

    A payment's winner can only differ if the best customer rule of one of its rows does, so
    only those payments are rated. The candidates of both rule sets and the defaults, which
    both share, are matched once and reduced to both winners in one aggregate. Null equals
    null and differs from any number; fee_delta is new minus old (null when either is null).
    """
    rows = payments.where(F.col("payment_id").isNotNull()).select("payment_id", "customer_id", "payment_method_id", "payment_date")
    for name, custom in (("_old", custom_before), ("_new", custom_after)):
        rows = with_rules_in_force(rows, custom_source(custom), name)
    affected = rows.where(~F.array_max("_old").eqNullSafe(F.array_max("_new"))).select("payment_id").distinct()
    payments = payments.join(affected, "payment_id", "left_semi")
    keyed = payments
    matches = None
    for source, old, new in ((custom_source(custom_before), True, False), (custom_source(custom_after), False, True),
                             (default_source(default), True, True)):
        found = candidates(keyed, [source], keep=("payment_id",)).select(
            "payment_id", rule_precedence().alias("w"), F.lit(old).alias("_old"), F.lit(new).alias("_new"))
        matches = found if matches is None else matches.unionByName(found)
    both = matches.groupBy("payment_id").agg(F.max(F.when(F.col("_old"), F.col("w"))).alias("o"),
                                             F.max(F.when(F.col("_new"), F.col("w"))).alias("n"))
    out = payments.join(both, "payment_id", "left").select(
        "payment_id", "total_volume", _total_fee("o").alias("old_total_fee"), _total_fee("n").alias("new_total_fee"))
    return (out.where(~F.col("old_total_fee").eqNullSafe(F.col("new_total_fee")))
            .withColumn("fee_delta", (F.col("new_total_fee") - F.col("old_total_fee")).cast("decimal(31,6)")))
