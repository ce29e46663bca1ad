"""Ingestion: cleaning landed payments and merging the pricing change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.sources.schemas import CUSTOM_PRICING, PAYMENTS

# Columns a payment needs to be rated, with the reason recorded when one is missing.
REQUIRED_PAYMENT_FIELDS = ("payment_id", "customer_id", "payment_method_id", "payment_date", "total_volume")


def _strip(c: Column) -> Column:
    """Text with surrounding white space removed; an empty result becomes null."""
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(stripped != "", stripped)


def normalise_payments(payments: DataFrame) -> DataFrame:
    """Trim customer ids; trim and lower-case method ids. Other values are unchanged."""
    return (payments
            .withColumn("customer_id", _strip(F.col("customer_id")))
            .withColumn("payment_method_id", F.lower(_strip(F.col("payment_method_id")))))


def rejection_reason(normalised: DataFrame) -> Column:
    """Why a row of ``normalised`` cannot be rated (its first missing field), or null."""
    reason = F.lit(None).cast("string")
    for field in reversed(REQUIRED_PAYMENT_FIELDS):
        value = _strip(normalised[field]) if field == "payment_id" else normalised[field]
        reason = F.when(value.isNull(), F.lit(f"missing {field}")).otherwise(reason)
    return reason


def load_payments(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean landed payments: ``(clean, quarantine)``.

    Rows missing a field needed for rating go to ``quarantine`` with a
    ``reject_reason``. Of the rest, each payment_id keeps its latest-ingested
    row (exact copies count once): a ``max`` over (ingested_at, row) per id, which
    combines map-side, so an id resent very many times never gathers its rows in
    one task.
    """
    normalised = normalise_payments(payments)
    norm = normalised.withColumn("reject_reason", rejection_reason(normalised))
    quarantine = norm.where(F.col("reject_reason").isNotNull())
    cols = [f.name for f in PAYMENTS.fields]
    others = [c for c in cols if c not in ("payment_id", "ingested_at")]
    clean = (norm.where(F.col("reject_reason").isNull())
             .groupBy("payment_id")
             .agg(F.max(F.struct("ingested_at", *others)).alias("_row"))
             .select(*[F.col("payment_id") if c == "payment_id" else F.col(f"_row.{c}").alias(c) for c in cols]))
    return clean, quarantine


PRICING_FIELDS = [f.name for f in CUSTOM_PRICING.fields if f.name != "pricing_id"]


def latest_changes(updates: DataFrame) -> DataFrame:
    """The last change per pricing_id: latest changed_at, then highest update_id.

    Repeated deliveries are identical rows, so they cannot change the maximum;
    the feed's order does not matter.
    """
    last = F.max(F.struct("changed_at", "update_id", "op", *PRICING_FIELDS)).alias("_last")
    return (updates.groupBy("pricing_id").agg(last)
            .select("pricing_id", *[F.col(f"_last.{c}").alias(c) for c in ("op", *PRICING_FIELDS)]))


def merge_pricing_updates(custom: DataFrame, updates: DataFrame) -> DataFrame:
    """Custom pricing after applying the feed by surrogate key.

    A pricing_id whose last change is a delete disappears; an insert or update
    sets the row to the change's values whether or not the id existed; ids
    without changes are unchanged. Applying the same feed again changes nothing.
    """
    last = latest_changes(updates)
    untouched = custom.select("pricing_id", *PRICING_FIELDS).join(
        last.select("pricing_id"), "pricing_id", "left_anti")
    upserts = last.where(F.col("op") != "delete").select("pricing_id", *PRICING_FIELDS)
    return untouched.unionByName(upserts)


def pricing_audit_trail(custom: DataFrame, updates: DataFrame) -> DataFrame:
    """Every change of the feed with the version's values before and after it.

    Changes of a version follow each other by changed_at, then update_id; the first meets
    the stored row. A version that does not exist has null values. Repeated deliveries
    count once.
    """
    fields = ("starts_at", "ends_at", "fixed_rate", "variable_rate")
    in_turn = Window.partitionBy("pricing_id").orderBy("changed_at", "update_id")
    feed = (updates.dropDuplicates(["update_id"])
            .withColumn("_new", F.when(F.col("op") != "delete", F.struct(*fields)))
            .select("*", F.lag("_new").over(in_turn).alias("_before"), F.row_number().over(in_turn).alias("_turn")))
    stored = custom.select("pricing_id", F.struct(*fields).alias("_stored"))
    trail = feed.join(stored, "pricing_id", "left").withColumn(
        "_old", F.when(F.col("_turn") == 1, F.col("_stored")).otherwise(F.col("_before")))

    def differ(*names: str) -> Column:
        return ~F.struct(*[F.col(f"_old.{n}") for n in names]).eqNullSafe(F.struct(*[F.col(f"_new.{n}") for n in names]))

    values = [F.col(f"_{when}.{n}").alias(f"{when}_{n}") for n in fields for when in ("old", "new")]
    return trail.select("update_id", "pricing_id", "changed_at", "source", "op", "customer_id", "payment_method_id",
                        F.col("_old").isNotNull().alias("existed_before"), *values,
                        differ("fixed_rate", "variable_rate").alias("rates_changed"),
                        differ("starts_at", "ends_at").alias("validity_changed"))
