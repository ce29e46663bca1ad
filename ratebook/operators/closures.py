"""Sequences of price changes that are frequent before merchants close their account."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.operators.changes import RATES, detect_changes

DAYS_BEFORE = 365
MIN_SHARE = 0.02
MIN_ACCOUNTS = 2


def change_steps(custom: DataFrame, accounts: DataFrame, as_of: date | str) -> DataFrame:
    """Each account's price changes in its last year, in order: rows (customer_id, closed, steps).

    The year ends when the account closed, or on ``as_of`` if it was open then. A step is the set
    of directions in which rates moved on one day. Accounts without changes have no steps.
    """
    day = F.lit(as_of).cast("date")
    ended = accounts.where("customer_id is not null").groupBy("customer_id").agg(F.min("closed_at").alias("_closed")).select(
        "customer_id", F.coalesce(F.col("_closed") <= day, F.lit(False)).alias("closed"), F.least("_closed", day).alias("_end"))
    moves = []
    for rate in RATES:
        new, old = (F.coalesce(f"{side}_{rate}", F.lit(0)) for side in ("new", "old"))
        kind = rate.removesuffix("_rate")
        moves += [F.when(new < old, f"{kind}_down"), F.when(new > old, f"{kind}_up")]
    changed = F.col("pricing_updated_at")
    steps = (detect_changes(custom, sort=False).join(ended, "customer_id")
             .where((changed < F.col("_end")) & (changed >= F.date_sub("_end", DAYS_BEFORE)))
             .select("customer_id", changed.alias("day"), F.explode(F.array_compact(F.array(*moves))).alias("move"))
             .groupBy("customer_id", "day").agg(F.sort_array(F.collect_set("move")).alias("moves"))
             .groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("day", "moves"))).alias("days"))
             .select("customer_id", F.col("days.moves").alias("steps")))
    none = F.array().cast("array<array<string>>")
    return ended.join(steps, "customer_id", "left").select("customer_id", "closed", F.coalesce("steps", none).alias("steps"))


def _shows(steps: Column, pattern: Column) -> Column:
    """Whether the pattern's steps are held by steps of the account, in order."""
    matched = F.aggregate(steps, F.lit(0), lambda done, step: done + F.when(
        F.size(F.array_except(F.coalesce(F.get(pattern, done), F.array(F.lit(""))), step)) == 0, 1).otherwise(0))
    return matched == F.size(pattern)


def changes_before_closure(custom: DataFrame, accounts: DataFrame, as_of: date | str, min_share: float = MIN_SHARE,
                           min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Frequent sequences among closed accounts, with how many closed and open accounts show them.

    A sequence is frequent if at least ``min_share`` of the closed accounts, and at least
    ``min_accounts``, show it.
    """
    histories = change_steps(custom, accounts, as_of).groupBy("closed", "steps").agg(F.count("*").alias("accounts")).checkpoint()
    totals = {r["closed"]: r["n"] for r in histories.groupBy("closed").agg(F.sum("accounts").alias("n")).collect()}
    closed, still_open = totals.get(True, 0), totals.get(False, 0)
    least = max(min_accounts, math.ceil(round(min_share * closed, 9)))
    result = "sequence string, closed_accounts long, open_accounts long, closed_share double, open_share double"
    if closed < least:
        return custom.sparkSession.createDataFrame([], result)
    # Half an account less, so that rounding the share can't ask for one account more.
    mined = PrefixSpan(minSupport=(least - 0.5) / closed, maxPatternLength=4 * DAYS_BEFORE, sequenceCol="steps")
    each = histories.where("closed").select("steps", F.explode(F.sequence(F.lit(1), "accounts")).alias("_copy"))
    frequent = mined.findFrequentSequentialPatterns(each.select("steps")).select(
        F.transform("sequence", lambda s: F.sort_array(s)).alias("pattern"), F.col("freq").alias("closed_accounts"))
    # Equal histories are one row. They meet only patterns whose first step they hold.
    others = histories.where("not closed").withColumn("_of", F.explode(F.array_distinct(F.flatten("steps"))))
    first = F.element_at(F.element_at("pattern", 1), 1)
    shown = (frequent.join(others, first == F.col("_of")).where(_shows(F.col("steps"), F.col("pattern")))
             .groupBy("pattern").agg(F.sum("accounts").alias("open_accounts")))
    counted = frequent.join(shown, "pattern", "left").withColumn("open_accounts", F.coalesce("open_accounts", F.lit(0)))
    return counted.select(
        F.array_join(F.transform("pattern", lambda s: F.array_join(s, "+")), " > ").alias("sequence"), "closed_accounts", "open_accounts",
        (F.col("closed_accounts") / closed).alias("closed_share"), (F.col("open_accounts") / max(still_open, 1)).alias("open_share"))
