"""Per-row lookups in small rule tables (volume tiers, fee limits) whose ranges may overlap.

The rules of each key are first cut at every bound of every range, so that the pieces
are disjoint and each carries the one rule that wins there. A row then matches at most
one piece, found by one plain left join; the planner broadcasts the pieces when the rule
table is small. The cut compares the rules of one key with its bounds, so it suits tables
with up to some thousand rules a key, over any number of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Bounds = tuple[str, str]


def disjoint_rules(table: DataFrame, key: str, ranges: Mapping[str, Bounds], rank: Callable[[Column], Column],
                   name: str) -> DataFrame:
    """Rows ``_key, _from_<x>, _to_<x>, name``: the max of ``rank(rule)`` on each disjoint piece.

    ``ranges`` maps each looked-up column ``x`` to the table's (lower, upper) bound
    columns, a half-open range whose null upper bound means no end. Rules with a null
    key or lower bound apply nowhere.
    """
    cut = (table.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
           .agg(F.collect_list(F.struct(*table.columns)).alias("_rules")))
    for x, (low, high) in ranges.items():
        start, end = f"_from_{x}", f"_to_{x}"
        bounds = F.concat(F.col(f"_rules.{low}"), F.col(f"_rules.{high}"))
        cut = (cut.withColumn("_bounds", F.array_sort(F.array_distinct(F.array_compact(bounds))))
               .select("*", F.posexplode("_bounds").alias("_at", start))
               .withColumn(end, F.get("_bounds", F.col("_at") + 1))
               .withColumn("_rules", F.filter("_rules", lambda r: (
                   (r[low] <= F.col(start)) & (r[high].isNull() | (F.col(start) < r[high])))))
               .where(F.size("_rules") > 0).drop("_bounds", "_at"))
    return cut.withColumn(name, F.array_max(F.transform("_rules", rank))).drop("_rules")


def best_match(df: DataFrame, table: DataFrame, key: str, ranges: Mapping[str, Bounds],
               rank: Callable[[Column], Column], name: str) -> DataFrame:
    """Add struct column ``name``: the max of ``rank(rule)`` over the rules that apply to each row.

    A rule applies when ``key`` is equal (a null matches nothing) and every column of
    ``ranges`` lies in the rule's range. ``name`` is null when none applies.
    """
    rules = disjoint_rules(table, key, ranges, rank, name)
    applies = df[key] == rules["_key"]
    for x in ranges:
        start, end = rules[f"_from_{x}"], rules[f"_to_{x}"]
        applies = applies & (df[x] >= start) & (end.isNull() | (df[x] < end))
    return df.join(rules, applies, "left").drop("_key", *[f"{side}_{x}" for x in ranges for side in ("_from", "_to")])
