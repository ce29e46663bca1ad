"""URL verdicts from host and path rules, and from a list of blocked URLs of any size.

A rule decides first. Other URLs are looked up in the list in two steps: a blocked
Bloom filter of fixed size lets possible hits pass, and only those meet the list in an
exact join, which removes the false ones. The filter is a table of 256-bit blocks, one
row each; a key sets one bit in each of its block's four words.

Everything here is built-in column functions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 16
WORDS = 4
TRACKING_PARAMETERS = r"^(utm_[^=]*|ref|fbclid|gclid|sessionid)(=|$)"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One spelling for URLs that lead to one page; null if ``url`` has no ``://``.

    Leaves out the scheme, ``www.``, default ports, the fragment, a last slash and
    tracking parameters, and sorts the other parameters.
    """
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r"\.?(:80|:443)?$", "")
    path = F.regexp_replace(path_of(url), "/+$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETERS))), "&")
    return F.when(url.contains("://"), F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def _block(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BLOCK_BITS)


def _bits(key: Column) -> list[Column]:
    """One bit for each word of a key's block."""
    h = F.xxhash64(key)
    places = [F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def bloom_filter(listed: DataFrame, key: str = "canonical_url") -> DataFrame:
    """Filter of all keys: rows (block, word_0 to word_3), at most ``2 ** BLOCK_BITS`` of them."""
    rows = listed.where(F.col(key).isNotNull()).select(
        _block(F.col(key)).alias("block"), *(b.alias(f"word_{i}") for i, b in enumerate(_bits(F.col(key)))))
    return rows.groupBy("block").agg(*(F.bit_or(f"word_{i}").alias(f"word_{i}") for i in range(WORDS)))


def _rule_columns(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest fitting rule; null if none fits."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule], url: str = "url",
               key: str = "canonical_url") -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every row.

    ``listed`` has blocked canonical URLs in the column ``key``; repeats and nulls do no
    harm. A URL is blocked if its longest rule says so or, without a rule, if it is
    listed. Null and malformed URLs have an empty host and path and are allowed.
    Columns of ``pages`` with these names are replaced.
    """
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    rule, verdict = _rule_columns(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "verdict": verdict})
    ruled = judged.where("verdict is not null")

    open_ = judged.where("verdict is null").drop("verdict").withColumn("__key", canonical(F.col(url)))
    table = bloom_filter(listed, key).select(F.col("block").alias("__block"),
                                             *(F.col(f"word_{i}").alias(f"__word_{i}") for i in range(WORDS)))
    # At most 2 ** BLOCK_BITS rows of 40 bytes, however long the list is.
    probed = open_.withColumn("__block", _block(F.col("__key"))).join(F.broadcast(table), "__block", "left")
    hit = F.lit(True)
    for i, bit in enumerate(_bits(F.col("__key"))):
        hit = hit & (F.col(f"__word_{i}").bitwiseAND(bit) == bit)
    probed = probed.withColumn("__hit", F.coalesce(hit & F.col("__key").isNotNull(), F.lit(False)))
    passed = probed.where("not __hit").withColumn("verdict", F.lit("allow"))
    exact = listed.select(F.col(key).alias("__key")).where("__key is not null").distinct().withColumn("__listed", F.lit(True))
    checked = probed.where("__hit").join(exact, "__key", "left").withColumn(
        "verdict", F.when(F.col("__listed"), "block").otherwise("allow"))
    columns = ruled.columns
    return ruled.union(passed.select(*columns)).union(checked.select(*columns))
