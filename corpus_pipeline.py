"""From raw documents to encoded training text, in four stages.

Documents without a language are left out, then all but one of each group of near
duplicates, then those that hold benchmark items; the rest is encoded. Each stage's
result is written before the next one reads it, so a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebook.llm.decontamination import remove_contaminated
from ratebook.llm.jobs import PIECE_MODEL
from ratebook.llm.language import held_out, keep_identified, train
from ratebook.llm.pieces import encode_pieces
from ratebook.llm.runtime import tokenizer_file
from ratebook.llm.simhash import keep_one_per_group
from ratebook.sources.sinks import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a language."""
    return keep_identified(docs, train(docs, ~held_out()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's piece ids as little-endian unsigned 32-bit integers."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
