"""Near-duplicate groups from SimHash fingerprints and multi-index hashing.

A fingerprint has one bit per position of its shingles' 64-bit hashes: 1 where over
half of the hashes have it. Texts that share most shingles differ in few bits.

Pairs within ``2 * radius`` bits are found without comparing pairs. The fingerprint is
cut into two segments. For each, every value within ``radius`` bits of the segment is
written down beside the rest of the fingerprint; two fingerprints are close enough
exactly when they have such an entry in common. An entry can belong to at most 65
fingerprints (for radius 1), however many copies the corpus holds, because equal
fingerprints are merged first. Its members are linked to the smallest of them after
their full distance is verified, and linked groups are joined to components.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratebook.llm.components import components
from ratebook.llm.runtime import materialise, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
SEGMENT_BITS = 32


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of a whole text; 0 if it has no words.

    A-Z are lower-cased and words are separated by ASCII white space. A text with fewer
    words than a shingle is one shingle. Repeated shingles count each time.
    """
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size))))
    total = len(found) - size + 1
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = np.fromiter(hashes, "<u8", min(HASHES_AT_ONCE, total - start))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer; null counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return fingerprints(text)


def _entries(value: Column, low_bit: int, radius: int) -> list[Column]:
    """``value`` with up to ``radius`` bits of one segment changed, except for none."""
    found, ring = [], [(value, low_bit - 1)]
    for _ in range(radius):
        ring = [(v.bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long")), bit)
                for v, last in ring for bit in range(last + 1, low_bit + SEGMENT_BITS)]
        found += [v for v, _ in ring]
    return found


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (fingerprint, near) that connect all fingerprints within ``max_bits`` bits.

    ``fingerprints`` has one column of distinct values. ``max_bits`` is 0 or 2. Each
    returned pair is within that distance, and every closer pair is joined by returned
    pairs, though not always directly.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    value = F.col("fingerprint")
    near = [value, *(e for low in (0, SEGMENT_BITS) for e in _entries(value, low, max_bits // 2))]
    entries = fingerprints.select("fingerprint", F.explode(F.array(*near)).alias("entry"))
    table = entries.withColumn("near", F.min("fingerprint").over(Window.partitionBy("entry")))
    return (table.where("fingerprint != near")
            .where(F.bit_count(value.bitwiseXOR(F.col("near"))) <= max_bits)
            .select("fingerprint", "near"))


def near_duplicate_groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group of every fingerprint: rows (fingerprint, root, component_id).

    ``docs`` has ``doc_id`` and ``fingerprint``. ``component_id`` is the smallest doc_id of
    the group, null only if none of its rows has one; ``root`` is the group's smallest
    fingerprint, which names the group even then.
    """
    first = materialise(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(close_pairs(first.select("fingerprint"), max_bits))
    rooted = (first.join(roots, first["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (hex), component_id.

    Every row stays, repeated ones too. Null, empty and blank texts have fingerprint 0
    and are linked like any other.
    """
    ship_package(docs.sparkSession)
    marked = materialise(docs.select("doc_id", fingerprint(F.col(text), words).alias("fingerprint")))
    groups = near_duplicate_groups(marked, max_bits)
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest doc_id.

    Columns stay as they are. Repeated rows and rows without a doc_id are grouped by
    their text like any other, and one stays. Only the kept keys meet the full rows.
    """
    ship_package(docs.sparkSession)
    columns = docs.columns
    row_id, print_ = "__row_id", "__fingerprint"
    marked = docs.withColumns({row_id: F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                               print_: fingerprint(F.col(text), words)})
    keys = materialise(marked.select("doc_id", F.col(print_).alias("fingerprint")))
    groups = near_duplicate_groups(keys, max_bits)
    kept = (keys.join(groups, "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min("fingerprint").alias(print_), F.first("component_id").alias("component_id"))
            .select(F.coalesce(F.col("component_id").cast("string"), F.lit("")).alias(row_id), print_))
    return marked.join(kept, [row_id, print_], "left_semi").dropDuplicates([row_id, print_]).select(*columns)
