"""Fee variants: volume tiers, minimum fee and cap, and conversion to euros."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.temporal import open_end
from ratebook.operators.lookups import best_match


def tiered_fees(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Variable fee from the method's volume band in force on the payment date.

    The highest applicable tier_no wins, then the latest start. Rows in no band
    (negative or null volume, holes, null date) get nulls.
    """
    looked = best_match(
        payments, tiers.withColumn("ends_at", open_end("ends_at")), "payment_method_id",
        {"payment_date": ("starts_at", "ends_at"), "total_volume": ("volume_from", "volume_to")},
        lambda t: F.struct(t["tier_no"].alias("tier_no"), t["starts_at"].alias("starts_at"),
                           t["variable_rate"].alias("variable_rate")),
        "_tier")
    return looked.select(
        "payment_id", "total_volume", F.col("_tier.tier_no").alias("tier_no"),
        F.col("_tier.variable_rate").alias("tier_variable_rate"),
        (F.col("_tier.variable_rate") * F.col("total_volume")).alias("tier_variable_fee"))


def apply_fee_limits(rated: DataFrame, limits: DataFrame) -> DataFrame:
    """Raise the total fee to the method's minimum and lower it to its cap, as in force that day.

    ``rated`` carries payment_method_id, payment_date and total_fee. The limits
    row with the latest start wins; without one the fee is unchanged.
    """
    looked = best_match(
        rated, limits.withColumn("ends_at", open_end("ends_at")), "payment_method_id",
        {"payment_date": ("starts_at", "ends_at")},
        lambda t: F.struct(t["starts_at"].alias("starts_at"), t["min_fee"].alias("min_fee"),
                           t["max_fee"].alias("max_fee")),
        "_limit")
    fee, lo, hi = F.col("total_fee"), F.col("_limit.min_fee"), F.col("_limit.max_fee")
    raised = F.when(lo.isNotNull() & (fee < lo), lo.cast("decimal(30,6)")).otherwise(fee)
    charged = F.when(hi.isNotNull() & (raised > hi), hi.cast("decimal(30,6)")).otherwise(raised)
    return looked.select("payment_id", "total_fee", lo.alias("min_fee"), hi.alias("max_fee"),
                         charged.cast("decimal(30,6)").alias("charged_fee"))


def latest_fx_rates(fx: DataFrame) -> DataFrame:
    """One rate per (currency, rate_date): the latest published correction wins.

    corrections = distinct publication times of the pair minus one.
    """
    return (fx.groupBy("currency", "rate_date")
            .agg(F.max(F.struct("published_at", "eur_per_unit")).alias("_latest"),
                 F.count_distinct("published_at").alias("_pubs"))
            .select("currency", "rate_date", F.col("_latest.eur_per_unit").alias("eur_per_unit"),
                    (F.col("_pubs") - 1).alias("corrections")))


def daily_fx_calendar(clean_fx: DataFrame) -> DataFrame:
    """Rate in force on every day from a currency's first rate to the feed's last rate day.

    Days without a rate (weekends, gaps) carry the last earlier rate. The size of
    the calendar depends on the span of the feed, not on the payments.
    """
    last_day = clean_fx.select(F.max("rate_date")).scalar()
    w = Window.partitionBy("currency").orderBy("rate_date")
    until = F.coalesce(F.date_sub(F.lead("rate_date").over(w), 1), F.greatest(last_day, F.col("rate_date")))
    return (clean_fx.withColumn("_until", until)
            .select("currency", F.explode(F.sequence("rate_date", "_until")).alias("day"), "eur_per_unit"))


def convert_fees(rated: DataFrame, fx: DataFrame, base: str = "EUR") -> DataFrame:
    """Rated rows with all their columns, eur_per_unit and the total fee in the base currency.

    Rate: 1 for the base currency, else the latest cleaned rate on or before the
    payment date. The converted fee is rounded half away from zero to 6 places.
    Payments after the feed's last day use its last rate.
    """
    clean = latest_fx_rates(fx)
    calendar = daily_fx_calendar(clean)
    last_day = clean.select(F.max("rate_date")).scalar()
    cal = calendar.alias("c")
    day = F.when(F.col("payment_date").isNotNull(), F.least(F.col("payment_date"), last_day))
    r = rated.withColumn("_day", day).alias("r")
    joined = r.join(cal, (F.col("r.currency") == F.col("c.currency")) & (F.col("r._day") == F.col("c.day")),
                    "left")
    rate = F.when(F.col("r.currency") == base, F.lit(1).cast("decimal(18,8)")).otherwise(F.col("c.eur_per_unit"))
    fee_eur = F.when(F.col("r.payment_date").isNotNull(), F.round(F.col("r.total_fee") * rate, 6))
    return joined.select("r.*", rate.alias("eur_per_unit"), fee_eur.cast("decimal(38,6)").alias("total_fee_eur")).drop("_day")


def fees_in_base_currency(rated: DataFrame, fx: DataFrame, base: str = "EUR") -> DataFrame:
    """Total fee of each rated row before and after conversion to the base currency."""
    return convert_fees(rated, fx, base).select("payment_id", "currency", "total_fee", "eur_per_unit", "total_fee_eur")
