"""Prices as they were known at an earlier moment.

A pricing record has two time spans: the days on which it is valid, and the time during
which it was what the records said. The second comes from the change feed. One match by key
and validity finds the rules of a payment at any time of knowledge, and two maxima over these
pick the one known then and the one known now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.precedence import rule_precedence
from ratebook.operators.ingest import PRICING_FIELDS
from ratebook.operators.matching import match_rules
from ratebook.operators.rating import custom_source, default_source

KEY = ("payment_id", "ingested_at")


def rule_history(custom: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state of every custom rule, with the half-open time ``known`` during which the records held it.

    A stored rule was known from the beginning until its first change. Of changes at the same
    moment the highest update_id counts. Repeated deliveries and the order of the feed don't
    matter, and a deleted rule has no state until it is changed again.
    """
    stored = custom.select("pricing_id", *PRICING_FIELDS, F.lit(None).cast("timestamp").alias("changed_at"),
                           F.lit(None).cast("long").alias("update_id"), F.lit("stored").alias("op"))
    changes = updates.dropDuplicates(["update_id"]).select("pricing_id", *PRICING_FIELDS, "changed_at", "update_id", "op")
    in_turn = Window.partitionBy("pricing_id").orderBy(F.asc_nulls_first("changed_at"), F.asc_nulls_first("update_id"))
    states = stored.unionByName(changes).withColumn("_until", F.lead("changed_at").over(in_turn))
    return (states.where((F.col("op") != "delete") & (F.col("changed_at").isNull() | F.col("_until").isNull()
                                                      | (F.col("changed_at") < F.col("_until"))))
            .select("pricing_id", *PRICING_FIELDS, F.struct(F.col("changed_at").alias("since"), F.col("_until").alias("until")).alias("known")))


def prices_as_known(payments: DataFrame, custom: DataFrame, default: DataFrame, updates: DataFrame,
                    known_at: Column | str = "ingested_at") -> DataFrame:
    """The price of each payment by the records of the moment ``known_at``, beside that by today's.

    One row for each payment_id and ingested_at; rows without a payment_id are left out. Method
    defaults were always known. Without a rule, source and rates are null. ``repriced`` tells
    whether a rate differs.
    """
    moment = F.col(known_at) if isinstance(known_at, str) else known_at
    values = ("customer_id", "payment_method_id", "payment_date", "_moment")
    events = (payments.where(F.col("payment_id").isNotNull()).withColumn("_moment", moment.cast("timestamp"))
              .groupBy(*KEY).agg(F.max(F.struct(*values)).alias("_row")).select(*KEY, "_row.*"))
    keep = (*KEY, "_moment")
    own = match_rules(events, custom_source(rule_history(custom, updates)), keep=keep, rule_id="known")
    # Payments without any rule stay as well, with an empty default.
    general = match_rules(events, default_source(default), keep=keep, how="left").withColumn("_rule_id", F.lit(None).cast(own.schema["_rule_id"].dataType))
    since, until = F.col("_rule_id.since"), F.col("_rule_id.until")
    known = (since.isNull() | (since <= F.col("_moment"))) & (until.isNull() | (F.col("_moment") < until))
    found = F.col("starts_at").isNotNull()
    best = own.unionByName(general).groupBy(*KEY).agg(
        F.max(F.when(found & known, rule_precedence())).alias("known"), F.max(F.when(found & until.isNull(), rule_precedence())).alias("current"))
    fields = (("source", "priority_name"), ("fixed_rate", "fixed_rate"), ("variable_rate", "variable_rate"))
    rates = [F.struct(f"{when}.fixed_rate", f"{when}.variable_rate") for when in ("known", "current")]
    return best.select(*KEY, *[F.col(f"{when}.{field}").alias(f"{when}_{name}") for when in ("known", "current") for name, field in fields],
                       (~rates[0].eqNullSafe(rates[1])).alias("repriced"))
