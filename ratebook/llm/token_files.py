"""Compressed token-id files in document order, readable block by block.

Ids are entropy coded with one frequency table for the whole corpus, counted over all
documents. A data set is a folder with two Parquet tables: ``table`` has the frequency
of each id, and ``blocks`` has independent blocks of whole documents with the checkpoints
and checksums needed to decode them in parallel. Spark writes both, so a lost task is
written again and readers see only finished files.
"""

from __future__ import annotations

from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.entropy import Block, decode_block, encode_block, make_table, scaled_frequencies
from ratebook.llm.pretokens import encode_all, id_cache, load_tokenizer
from ratebook.llm.runtime import read_local_file, ship_package
from ratebook.sources.sinks import scratch_path

END_ID = 1
BLOCK_TOKENS = 1 << 19
OUTPUT_BYTES = 1 << 24
TOGETHER_CHARS = 1 << 21

_PLAIN = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("counts", pa.binary()), ("ids", pa.binary())])
_PLAIN_SQL = ("part int, block int, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>, "
              "counts binary, ids binary")
_CODED = pa.schema([
    ("words", pa.binary()), ("checksum", pa.int64()),
    ("checkpoints", pa.list_(pa.struct([("step", pa.int32()), ("position", pa.int64()), ("states", pa.binary())])))])
_CODED_SQL = "words: binary, checksum: long, checkpoints: array<struct<step: int, position: long, states: binary>>"
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()), ("ids", pa.binary())])


@lru_cache(maxsize=2)
def _table(frequency: bytes):
    return make_table(np.frombuffer(frequency, "<i8"))


def _id_type(size: int) -> str:
    """The shortest type for ids below ``size``."""
    return "<u2" if size <= 1 << 16 else "<u4"


def _plain_blocks(docs: DataFrame, tokenizer, size: int, end_id: int, text: str) -> DataFrame:
    """Blocks of whole documents in ascending doc_id order, their ids not yet coded, and the count of each id."""

    def pack(batches):
        known, part = id_cache(tokenizer.value), TaskContext.get().partitionId()
        doc_ids, lengths, found, start, block = [], [], [], 0, 0

        def finish():
            nonlocal start, block
            ids = np.concatenate(found)
            counts = np.bincount(ids, minlength=size).astype("<i4").tobytes()
            row = (part, block, start, len(ids), list(doc_ids), list(lengths), counts, ids.astype(_id_type(size)).tobytes())
            start, block = start + len(ids), block + 1
            for waiting in (doc_ids, lengths, found):
                waiting.clear()
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _PLAIN)], schema=_PLAIN)

        def texts_together():
            """Some documents at a time, so that long ones don't add up."""
            for batch in batches:
                rows, chars = [], 0
                for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                    rows.append((doc_id, value.as_py()))
                    chars += len(rows[-1][1] or "")
                    if chars >= TOGETHER_CHARS:
                        yield rows
                        rows, chars = [], 0
                if rows:
                    yield rows

        for rows in texts_together():
            ids, counts = encode_all([t for _, t in rows], known)
            ends = np.cumsum(counts)
            ids, ends, first = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1), 0
            for (doc_id, _), count, end in zip(rows, (counts + 1).tolist(), ends.tolist()):
                doc_ids.append(doc_id)
                lengths.append(count)
                if sum(map(len, found)) + end - first >= BLOCK_TOKENS:
                    found.append(ids[first:end])
                    first = end
                    yield finish()
            if first < len(ids):
                found.append(ids[first:])
        if found:
            yield finish()

    ordered = docs.select(F.col("doc_id").cast("long"), text).repartitionByRange("doc_id").sortWithinPartitions("doc_id", text)
    return ordered.mapInArrow(pack, _PLAIN_SQL)


def _count_ids(blocks: DataFrame, size: int) -> np.ndarray:
    """Occurrences of every id in all blocks. A task returns one row per id at most."""

    def count(batches):
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for block in batch.column(0):
                counts += np.frombuffer(block.as_buffer(), "<i4")
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"id": pa.array(seen, pa.int64()), "n": pa.array(counts[seen], pa.int64())})

    counts = np.zeros(size, np.int64)
    for row in blocks.select("counts").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, text: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to the new folder ``path``.

    Documents are in ascending doc_id order, null first; equal doc_ids are ordered by
    text. Null and empty texts have the end id only. Texts are tokenized once: plain ids
    are kept in the shared checkpoint folder until the frequency table is known.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = read_local_file(tokenizer_path)
    size = max(load_tokenizer(content).get_vocab_size(with_added_tokens=True), end_id + 1)
    plain_path = scratch_path(spark, "plain-ids")
    _plain_blocks(docs, spark.sparkContext.broadcast(content), size, end_id, text).write.option("compression", "zstd").parquet(plain_path)
    plain = spark.read.schema(_PLAIN_SQL).parquet(plain_path)
    frequency = scaled_frequencies(_count_ids(plain, size))
    spark.createDataFrame(pa.table({"id": pa.array(range(size), pa.int64()), "frequency": pa.array(frequency)})).coalesce(1) \
        .write.parquet(f"{path}/table")
    shared = spark.sparkContext.broadcast(frequency.astype("<i8").tobytes())

    @F.arrow_udf(f"struct<{_CODED_SQL}>")
    def coded(blocks: pa.Array) -> pa.Array:
        table, rows = _table(shared.value), []
        for value in blocks:
            ids = np.frombuffer(value.as_buffer(), _id_type(size)).astype("<u4")
            block = encode_block(ids, table)
            marks = [dict(zip(("step", "position", "states"), c)) for c in block.checkpoints]
            rows.append((block.words, crc32(ids), marks))
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 3, _CODED)], fields=list(_CODED))

    (plain.withColumn("coded", coded(F.col("ids"))).select(*[c for c in plain.columns if c not in ("counts", "ids")], "coded.*")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a folder: doc_id, start, ids.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers. A block whose checksum does not fit raises an error.
    """
    ship_package(spark)
    frequency = [r["frequency"] for r in spark.read.parquet(f"{path}/table").orderBy("id").collect()]
    shared = spark.sparkContext.broadcast(np.array(frequency, "<i8").tobytes())
    blocks = spark.read.parquet(f"{path}/blocks")

    def documents(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _DOCUMENTS)], schema=_DOCUMENTS)

    def unpack(batches):
        table = _table(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                marks = [(c["step"], c["position"], c["states"]) for c in row["checkpoints"]]
                ids = decode_block(Block(row["n_tokens"], row["words"], marks), table).astype("<u4").tobytes()
                if crc32(ids) != row["checksum"]:
                    raise ValueError(f"damaged block {row['block']} of part {row['part']}")
                at, found, held = 0, [], 0
                for doc_id, length in zip(row["doc_ids"], row["lengths"]):
                    found.append((doc_id, row["part"], row["start_in_part"] + at, ids[4 * at:4 * (at + length)]))
                    at, held = at + length, held + 4 * length
                    if held >= OUTPUT_BYTES:
                        yield documents(found)
                        found, held = [], 0
                if found:
                    yield documents(found)

    # One total per file, not per document or block.
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = np.append(0, np.cumsum([r["n"] for r in totals])).tolist()
    starts = spark.createDataFrame([(r["part"], b) for r, b in zip(totals, before)], "part int, part_start long")
    found = blocks.mapInArrow(unpack, "doc_id long, part int, start_in_part long, ids binary")
    return found.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "ids")
