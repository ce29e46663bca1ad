"""Corpus jobs over the tables of a data folder: documents, pages, benchmark and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import (collocations, decontamination, language, page_text, pieces, simhash, token_counts, token_files,
                          vector_search, whitening)
from ratebook.llm.runtime import tokenizer_file
from ratebook.sources.sinks import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
#: One embedding in so many searches for its nearest.
SEARCH_EVERY = 50


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, covered, changed_values."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_benchmark_leaks(_documents(spark, data_dir), benchmark)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training context."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file(WORD_TOKENIZER)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_documents(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page, and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a third of them is held out from training."""
    docs = _documents(spark, data_dir)
    model = language.train(docs, ~language.held_out())
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    model = tokenizer_file(PIECE_MODEL)
    encoded = pieces.encode_pieces(_documents(spark, data_dir).select("doc_id", "text"), model).drop("text")
    return pieces.decode_pieces(encoded, model).select(
        "doc_id", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to compressed files and digest what is read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, data_dir), path, tokenizer_file(WORD_TOKENIZER))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 2000 phrases of each language, by how seldom their parts occur apart."""
    return collocations.collocations(_documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of each embedding."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.top_matches(vectors, F.col("vec_id") % SEARCH_EVERY == 0)
