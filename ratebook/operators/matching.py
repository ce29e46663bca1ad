"""Point-in-interval matching of events against versioned rules.

A rule matches an event when every key column is equal (exact text, nulls never
equal) and the event's date lies in the rule's validity range. Spark has no
range-join operator, so the equi keys drive a hash or sort-merge join and the
validity test runs as a join condition on each key's candidate pairs.

For rule tables whose keys carry long timelines, ``bucket`` adds a calendar
bucket to the equi keys: every rule is repeated once per month (or year) that it is
valid in and that has events, and each event meets only the rules of its own bucket. Every matching pair still meets exactly once, because an
event lies in one bucket and a rule appears in it at most once; the work per key
falls from events x versions to events x versions of one bucket, and the hot
keys of the event side spread over many buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.precedence import rule_precedence
from ratebook.functions.temporal import in_force, open_end

RULE_FIELDS = ("starts_at", "ends_at", "fixed_rate", "variable_rate")
PAYMENT_FIELDS = ("payment_id", "customer_id", "payment_date", "payment_method_id", "total_volume")
BUCKET_UNITS = ("month", "year")


@dataclass(frozen=True)
class RuleSource:
    """One source of price rules with its match keys and priority.

    ``fixed_size`` marks tables whose size does not grow with the data (method
    defaults, partner rules); they are never bucketed, because the planner
    broadcasts them: the size check is Spark's own (file statistics at planning,
    measured shuffle sizes under adaptive execution), with a shuffle join beyond
    the broadcast threshold.
    """

    rules: DataFrame
    keys: tuple[str, ...]
    priority_id: int
    priority_name: str
    fixed_size: bool = False


def occurring_buckets(days: DataFrame, unit: str) -> Column:
    """The calendar buckets in which the one date column of ``days`` falls, as one array.

    Its length depends on the calendar only, not on the number of rows.
    """
    if unit not in BUCKET_UNITS:
        raise ValueError(f"bucket must be one of {BUCKET_UNITS}")
    return days.select(F.collect_set(F.trunc(F.col(days.columns[0]), unit))).scalar()


def bucket_rules(rules: DataFrame, buckets: Column, unit: str,
                 starts_at: str = "starts_at", ends_at: str = "ends_at") -> DataFrame:
    """Repeat each rule once per bucket of the array ``buckets`` that it is valid in.

    Rules that are empty or inverted, or valid in none of the buckets, produce no rows.
    """
    first, last = F.trunc(F.col(starts_at), unit), F.date_sub(open_end(ends_at), 1)
    return (rules.where(F.col(starts_at) < open_end(ends_at))
            .withColumn("_buckets", buckets)
            .withColumn("_bucket", F.explode(F.filter("_buckets", lambda b: (b >= first) & (b <= last))))
            .drop("_buckets"))


def match_rules(events: DataFrame, source: RuleSource, point: str = "payment_date",
                keep: tuple[str, ...] | list[str] = PAYMENT_FIELDS, bucket: str | None = None,
                rule_id: str | None = None, how: str = "inner", buckets: Column | None = None) -> DataFrame:
    """Every (event, rule) pair where the keys agree and ``point`` is in force.

    Output: the ``keep`` columns of the event, the rule's starts_at, ends_at (as
    stored), fixed_rate, variable_rate, and the source's priority_id and
    priority_name. Repeated rows on either side each give their own pairs.
    With ``rule_id``, that rule column is kept as ``_rule_id``. With ``how="left"``
    events without a matching rule are kept once, with null rule columns. ``buckets``
    are the buckets with events, if the caller knows them more cheaply.
    """
    extra = [F.col(rule_id).alias("_rule_id")] if rule_id else []
    rules = source.rules.select(*source.keys, *RULE_FIELDS, *extra)
    ev = events
    if bucket:
        rules = bucket_rules(rules, occurring_buckets(events.select(point), bucket) if buckets is None else buckets, bucket)
        ev = events.withColumn("_bucket", F.trunc(F.col(point), bucket))
    e, r = ev.alias("e"), rules.alias("r")
    cond = [F.col(f"e.{k}") == F.col(f"r.{k}") for k in source.keys]
    if bucket:
        cond.append(F.col("e._bucket") == F.col("r._bucket"))
    cond.append(in_force(F.col(f"e.{point}"), F.col("r.starts_at"), F.col("r.ends_at")))
    joined = e.join(r, on=cond, how=how)
    return joined.select(
        *[F.col(f"e.{c}") for c in keep],
        *[F.col(f"r.{c}") for c in RULE_FIELDS],
        F.lit(source.priority_id).cast("int").alias("priority_id"),
        F.lit(source.priority_name).alias("priority_name"),
        *([F.col("r._rule_id")] if rule_id else []),
    )


def with_rules_in_force(events: DataFrame, source: RuleSource, name: str, rule: Column | None = None,
                        point: str = "payment_date") -> DataFrame:
    """``events`` with a column ``name``: the list of the source's rules that match each row, or null.

    A key has a few versions, so they are gathered per key and each event meets one list. No
    event is repeated, sorted or buffered on the way, however many of them share a key. ``rule``
    is what the list holds of each rule, by default its precedence; it names ``starts_at`` and ``end_norm``.
    """
    if rule is None:
        rule = rule_precedence(F.lit(source.priority_id).cast("int"), F.lit(source.priority_name))
    lists = (source.rules.dropna(subset=[*source.keys, "starts_at"]).groupBy(*source.keys).agg(F.collect_list(rule).alias(name)))
    joined = events.join(lists if source.fixed_size else lists.hint("shuffle_hash"), list(source.keys), "left")
    return joined.withColumn(name, F.filter(name, lambda r: (F.col(point) >= r["starts_at"]) & (F.col(point) < r["end_norm"])))
