"""Token counts of whole documents without shuffling words.

Lengths are looked up on the map side in two tiers. The first is a broadcast table
of the most frequent white-space chunks and their token counts; the second is a
cache in each Python worker, filled by encoding a missed chunk once. The frequent
chunks come from a mergeable heavy-hitter sketch over all rows, so only sketches
are shuffled. The tables save time only: any table gives the same counts.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.pretokens import ChunkCache, chunk_encoder, chunks
from ratebook.llm.runtime import read_local_file, ship_package

FREQUENT_CHUNKS = 4096
SKETCH_ITEMS = 16384
SKETCH_GROUPS = 64
CACHED_LENGTHS = 150_000


def frequent_chunks(docs: DataFrame, text: str = "text", k: int = FREQUENT_CHUNKS) -> list[str]:
    """About the ``k`` most frequent white-space chunks of all rows, most frequent first.

    Each task keeps one sketch of bounded size. Sketches are merged in groups and
    then once more, so the last task reads ``SKETCH_GROUPS`` of them however many
    tasks there were. An empty table has none.
    """
    words = docs.select(F.spark_partition_id().alias("part"),
                        F.explode(F.split(F.col(text), r"[ \n\t\r]+")).alias("chunk"))
    words = words.where((F.length("chunk") > 0) & (F.length("chunk") <= 32))
    sketches = words.groupBy((F.col("part") % SKETCH_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(chunk, {SKETCH_ITEMS})").alias("sketch"))
    # One group, not a global aggregate: that would also merge sketches of empty partitions, which have no item type.
    top = sketches.groupBy((F.col("part") < 0).alias("all")).agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"))
    rows = top.select(F.expr(f"approx_top_k_estimate(sketch, {k})").alias("top")).collect()
    return [item["item"] for item in (rows[0]["top"] or [])] if rows else []


@lru_cache(maxsize=4)
def _length_cache(content: bytes, frequent: tuple[tuple[str, int], ...]) -> ChunkCache:
    encoder = chunk_encoder(content)
    return ChunkCache(lambda c: len(encoder(c)) // 4, dict(frequent), CACHED_LENGTHS)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of the whole ``text`` to every row.

    Counts equal the tokenizer's own ids without added special tokens, truncation or
    padding. Null and empty texts count 0; special strings inside a text count as the
    tokenizer treats them by default. Repeated rows stay. A column named ``output``
    is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = read_local_file(tokenizer_path)
    encoder = chunk_encoder(content)
    frequent = tuple((c, len(encoder(c)) // 4) for c in frequent_chunks(docs, text))
    shared = spark.sparkContext.broadcast((content, frequent))

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        known = _length_cache(*shared.value)
        return pa.array([sum(map(known.__getitem__, chunks(t.as_py()))) if t.is_valid else 0 for t in texts], pa.int64())

    return docs.withColumn(output, lengths(F.col(text)))
