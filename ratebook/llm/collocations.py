"""Collocations: phrases whose words occur together more often than apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.phrase_counts import LONGEST, frequent_phrases

#: A score of one million means that neither part ever occurs without the other.
SCORE_SCALE = 2_000_000


def _exact(column: str):
    return F.col(column).cast("decimal(20,0)")


def _weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase with a, l, r and score of the cut that scores lowest, the earliest among equals."""
    words = F.split("phrase", " ")
    cuts = (phrases.where("size >= 2").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("grp", "size", "phrase", F.col("f").alias("a"), "k",
                    F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
                    F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("rest")))
    first = phrases.select("grp", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = phrases.select("grp", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    scored = (cuts.join(first, ["grp", "first"]).join(rest, ["grp", "rest"])
              .withColumn("both", _exact("l") + _exact("r")).withColumn("scaled", _exact("a") * SCORE_SCALE)
              .withColumn("score", F.expr("scaled div both")))
    return (scored.groupBy("grp", "size", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("grp", "size", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def _longest_counts(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the highest count of these."""
    words, sizes = F.split("phrase", " "), F.sequence(F.lit(2), F.col("size") - 1)
    inside = F.flatten(F.transform(sizes, lambda s: F.transform(
        F.sequence(F.lit(1), F.col("size") - s + 1), lambda at: F.array_join(F.slice(words, at, s), " "))))
    return (phrases.where(f"size between 3 and {LONGEST}").select("grp", "f", F.explode(inside).alias("phrase"))
            .groupBy("grp", "phrase").agg(F.max("f").alias("longer")))


def collocations(docs: DataFrame, least: int = 30, inside_percent: int = 80, most: int = 2000, lang: str = "lang",
                 text: str = "text") -> DataFrame:
    """The best ``most`` phrases of two to four words for each language.

    Texts are lower-cased (A to Z) and cut at ``. , ; : ! ?`` and line ends; words are parted by
    spaces and tabs. A phrase must occur ``least`` times. Cut in two, it scores
    ``2000000 * a / (l + r)``, rounded down, from its own count a and the counts l and r of both
    parts; the cut with the lowest score counts. A phrase inside a longer one is left out if the
    longer one occurs at least ``inside_percent`` percent as often.

    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and score. Equal scores
    are ordered by a, then by phrase. Null languages count as ``und``; null and empty texts hold no
    words. Repeated rows count each time.
    """
    named = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    phrases, totals = frequent_phrases(named, least)
    best = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return (_weakest_cuts(phrases).join(_longest_counts(phrases), ["grp", "phrase"], "left")
            .where(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * inside_percent))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(totals, "grp")
            .select(F.col("grp").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
