"""Exact counts of frequent word sequences from a dictionary of distinct text chunks.

Texts are cut into pieces at punctuation and line ends. A rare word cannot be part of a
frequent sequence, so words are counted first and rare ones cut the text as well. Long pieces
are cut into chunks that begin at trigger words, chosen by a hash of the word alone. So equal
passages give equal chunks wherever they stand, and each distinct chunk is looked at once,
weighted by how often it occurs. A chunk also holds the first words of the next one, its
context: sequences that reach across the border are counted there, and none is counted twice.

Most sequences are rare. A first look at the dictionary adds up their counts by hash in a table
of limited size, and a second one counts exactly those whose sums are high enough. Rare sequences
that share a sum with others are counted as well, and dropped at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratebook.llm.runtime import ship_package
from ratebook.sources.sinks import scratch_path

LONGEST = 4
#: Pieces of more words than this are cut at trigger words, one word in so many.
WHOLE_WORDS = 16
TRIGGER_EVERY = 16
#: Bits of the table of frequent words: 16 MB.
WORD_BITS = 1 << 27
#: The table of sums has a place for each word of all texts, within these bounds, and is kept in pages.
FEWEST_SUMS, MOST_SUMS, PAGE = 1 << 20, 1 << 29, 1 << 16
TABLES_JOINED = 256
SUMS_TOGETHER = 1 << 22
#: Text that a task looks at together.
TOGETHER_BYTES = 1 << 22

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_PIECE_ENDS = b".,;:!?\x0b\x0c\r"
_NORMAL = bytes.maketrans(_UPPER + _PIECE_ENDS, _LOWER + b"\n" * len(_PIECE_ENDS))
_BUCKET_BITS = 1 << 15  # of Spark's bitmaps
_SEED = 42  # of Spark's hash function
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normalised(texts: pa.StringArray) -> pa.StringArray:
    """Texts in lower case (A to Z), with a line end wherever a piece ends."""
    valid, offsets, content = texts.buffers()
    changed = content.to_pybytes().translate(_NORMAL) if content else b""
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(changed), valid, -1, texts.offset)


class Words:
    """The words of some texts as numbers: ``text`` has the text that each word is in."""

    def __init__(self, texts: pa.StringArray):
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        self.different, self.number = coded.dictionary, coded.indices.to_numpy()
        self.text = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy())
        empty = self.different.index("").as_py()
        if empty >= 0:  # from white space at the ends of a text
            kept = self.number != empty
            self.number, self.text = self.number[kept], self.text[kept]

    def hashes(self, seed: int) -> np.ndarray:
        """A hash for each different word."""
        return np.fromiter((xxh64_intdigest(w, seed) for w in self.different.to_pylist()), np.uint64, len(self.different))

    def joined(self, numbers: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Phrases of the given lengths, from their words one after another."""
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), self.different.take(pa.array(numbers))), " ")


def cut_into_chunks(words: Words, frequent: np.ndarray, trigger: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The chunks of two words or more, and how many words at each one's end are context.

    ``frequent`` and ``trigger`` hold a flag for each different word.
    """
    usable = frequent[words.number]
    follows = np.append(False, usable[:-1] & (words.text[1:] == words.text[:-1]))[:len(usable)]
    number, begins = words.number[usable], ~follows[usable]
    run = np.cumsum(begins) - 1
    run_end = np.append(np.flatnonzero(begins)[1:], len(number))
    long_run = np.diff(run_end, prepend=0) > WHOLE_WORDS
    begin = np.flatnonzero(begins | trigger[number] & long_run[run]) if len(number) else np.zeros(0, np.int64)
    end = np.append(begin[1:], len(number))[:len(begin)]
    stop = np.minimum(end + LONGEST - 1, run_end[run[begin]])
    kept = stop - begin > 1
    begin, end, stop = begin[kept], end[kept], stop[kept]
    lengths = stop - begin
    inner = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return words.joined(number[np.repeat(begin, lengths) + inner], lengths), stop - end


def _together(batches, counted: Callable[[str, pa.Table], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """``counted`` for the rows of each group, with as much text at a time as is looked at together.

    The first column holds the group, the second the text.
    """
    waiting, size = [], 0

    def all_groups() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(waiting).combine_chunks()
        for name in pc.unique(table.column(0)).to_pylist():
            yield from counted(name, table.filter(pc.equal(table.column(0), name)).combine_chunks())

    for batch in batches:
        waiting.append(batch)
        size += batch.column(1).nbytes
        if size >= TOGETHER_BYTES:
            yield from all_groups()
            waiting, size = [], 0
    if waiting:
        yield from all_groups()


def _strings(table: pa.Table, column: int) -> pa.StringArray:
    found = table.column(column).combine_chunks()
    return found if isinstance(found, pa.StringArray) else pa.concat_arrays(found.chunks or [pa.array([], pa.string())])


def _word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in its group; the empty word has the number of all words."""

    def counted(name: str, table: pa.Table) -> Iterator[pa.RecordBatch]:
        words = Words(normalised(_strings(table, 1)))
        counts = np.bincount(words.number, minlength=len(words.different))
        found = np.flatnonzero(counts)
        phrases = pa.concat_arrays([words.different.take(pa.array(found)), pa.array([""])])
        yield pa.record_batch({"grp": pa.array([name] * len(phrases), pa.string()), "phrase": phrases, "f": pa.array(np.append(counts[found], counts.sum()))})

    return (docs.mapInArrow(lambda batches: _together(batches, counted), "grp string, phrase string, f long")
            .groupBy("grp", "phrase").agg(F.sum("f").alias("f")))


def _listed(table: bytes, places: np.ndarray) -> np.ndarray:
    """Whether the bits at some places are set."""
    return (np.frombuffer(table, np.uint8)[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _word_table(words: DataFrame) -> bytes:
    """A bit for each word, at the hash of its group and itself."""
    place = F.xxhash64("grp", "phrase").bitwiseAND(F.lit(WORD_BITS - 1))
    rows = (words.select(place.alias("place")).groupBy(F.shiftright("place", 15).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(F.lit(_BUCKET_BITS - 1))).alias("bits")).collect())
    table = np.zeros((WORD_BITS // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for row in rows:
        table[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return table.tobytes()


def _chunk_dictionary(docs: DataFrame, frequent: bytes) -> DataFrame:
    """Every distinct chunk of frequent words in each group, its context and how often it occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def counted(name: str, table: pa.Table) -> Iterator[pa.RecordBatch]:
        words = Words(pc.split_pattern(normalised(_strings(table, 1)), "\n").flatten())
        hashes = words.hashes(xxh64_intdigest(name, _SEED))
        listed = _listed(shared.value, (hashes & np.uint64(WORD_BITS - 1)).astype(np.int64))
        found, context = cut_into_chunks(words, listed, hashes >> np.uint64(32) & np.uint64(TRIGGER_EVERY - 1) == 0)
        different = (pa.table({"chunk": found, "context": pa.array(context, pa.int32()), "n": np.ones(len(found), np.int64)})
                     .group_by(["chunk", "context"]).aggregate([("n", "sum")]).combine_chunks())
        for batch in different.select(["chunk", "context", "n_sum"]).to_batches():
            yield pa.record_batch([pa.array([name] * len(batch), pa.string()), *batch.columns], ["grp", "chunk", "context", "n"])

    return (docs.mapInArrow(lambda batches: _together(batches, counted), "grp string, chunk string, context int, n long")
            .groupBy("grp", "chunk", "context").agg(F.sum("n").alias("n")))


class Chunks(Words):
    """The words of some distinct chunks of one group."""

    def __init__(self, group: str, table: pa.Table):
        super().__init__(_strings(table, 1))
        context, n = (table.column(c).to_numpy() for c in (2, 3))
        ends = np.cumsum(np.bincount(self.text, minlength=len(n)))
        #: How often the sequences that begin at a word occur there.
        self.weight = np.where(np.arange(len(self.text)) < (ends - context)[self.text], n[self.text], 0)
        self.seed = xxh64_intdigest(group, _SEED)

    def sequences(self, sums: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, whether a sequence of that size begins at a word, its place in a table of so many sums)."""
        hashes = self.hashes(self.seed)[self.number]
        mixed = hashes
        for size in range(2, LONGEST + 1):
            mixed = (mixed[:-1] ^ mixed[:-1] >> np.uint64(29)) * _MIX + hashes[size - 1:]
            yield size, self.text[size - 1:] == self.text[:len(mixed)], ((mixed * _MIX) >> np.uint64(65 - sums.bit_length())).astype(np.int64)


def _added_up(pairs: np.ndarray, least: int) -> np.ndarray:
    """One pair for each place. A pair is a place times 2 ** 32 and its sum, which need not go beyond ``least``."""
    pairs = np.sort(pairs)
    places = pairs >> np.uint64(32)
    first = np.flatnonzero(np.diff(places, prepend=np.uint64(1 << 32)))
    sums = np.add.reduceat(pairs & np.uint64((1 << 32) - 1), first) if len(first) else first.astype(np.uint64)
    return places[first] << np.uint64(32) | np.minimum(sums, np.uint64(least))


def _page_sums(tables: list[dict], sum_type: np.dtype, least: int) -> np.ndarray:
    """Sums of one page of several tables, up to ``least``."""
    page = np.zeros(PAGE, np.int64)
    for t in tables:
        page[np.frombuffer(t["places"], "<u2")] += np.frombuffer(t["sums"], sum_type)
    return np.minimum(page, least)


def _high_sums(dictionary: DataFrame, least: int, size: int) -> bytes:
    """A bit for each place of the table of sums: whether the sequences there occur ``least`` times together."""
    sum_type = np.min_scalar_type(least)

    def add(batches):
        waiting = [np.zeros(0, np.uint64)]

        def counted(name: str, table: pa.Table) -> Iterator[pa.RecordBatch]:
            found = Chunks(name, table)
            for _, here, places in found.sequences(size):
                here = here & (found.weight[:len(here)] > 0)
                waiting.append(places[here].astype(np.uint64) << np.uint64(32) | np.minimum(found.weight[:len(here)][here], least).astype(np.uint64))
            if sum(map(len, waiting[1:])) > max(SUMS_TOGETHER, len(waiting[0])):
                waiting[:] = [_added_up(np.concatenate(waiting), least)]
            return iter(())

        yield from _together(batches, counted)
        pairs = _added_up(np.concatenate(waiting), least)
        places, sums = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64((1 << 32) - 1)).astype(sum_type)
        pages, first = np.unique(places // PAGE, return_index=True)
        ends = [*first[1:].tolist(), len(places)]
        yield pa.record_batch({
            "part": pa.array([TaskContext.get().partitionId()] * len(pages), pa.int32()), "page": pa.array(pages, pa.int32()),
            "places": pa.array([(places[a:b] % PAGE).astype("<u2").tobytes() for a, b in zip(first.tolist(), ends)], pa.binary()),
            "sums": pa.array([sums[a:b].tobytes() for a, b in zip(first.tolist(), ends)], pa.binary())})

    @F.arrow_udf("struct<places: binary, sums: binary>")
    def joined(groups: pa.Array) -> pa.Array:
        pages = [_page_sums(g.as_py(), sum_type, least) for g in groups]
        return pa.StructArray.from_arrays([pa.array([np.flatnonzero(p).astype("<u2").tobytes() for p in pages], pa.binary()),
                                           pa.array([p[p > 0].astype(sum_type).tobytes() for p in pages], pa.binary())], ["places", "sums"])

    @F.arrow_udf("binary")
    def high(groups: pa.Array) -> pa.Array:
        return pa.array([np.packbits(_page_sums(g.as_py(), sum_type, least) >= least, bitorder="little").tobytes() for g in groups], pa.binary())

    tables = dictionary.mapInArrow(add, "part int, page int, places binary, sums binary")
    listed, parts = F.collect_list(F.struct("places", "sums")).alias("tables"), dictionary.rdd.getNumPartitions()
    while parts > TABLES_JOINED:
        tables = (tables.groupBy(F.floor(F.col("part") / TABLES_JOINED).cast("int").alias("part"), "page").agg(listed)
                  .select("part", "page", joined("tables").alias("t")).select("part", "page", "t.*"))
        parts = -(-parts // TABLES_JOINED)
    result = np.zeros((size // PAGE, PAGE // 8), np.uint8)
    for row in tables.groupBy("page").agg(listed).select("page", high("tables").alias("high")).collect():
        result[row["page"]] = np.frombuffer(row["high"], np.uint8)
    return result.tobytes()


def _sequence_counts(dictionary: DataFrame, high_sums: bytes) -> DataFrame:
    """Exact counts of all sequences that may be frequent by their sums and those of their parts."""
    shared = dictionary.sparkSession.sparkContext.broadcast(high_sums)

    def count(batches):
        def counted(name: str, table: pa.Table) -> Iterator[pa.RecordBatch]:
            found = Chunks(name, table)
            # Sequences in the context are looked at too: longer ones may reach into it.
            likely, ids, spelled = np.ones(len(found.number), bool), found.number.astype(np.int64), np.arange(len(found.different))[:, None]
            for size, here, places in found.sequences(8 * len(shared.value)):
                likely = likely[:-1] & likely[1:] & here & _listed(shared.value, places)
                at = np.flatnonzero(likely)
                coded = pa.array(ids[at] * len(found.different) + found.number[at + size - 1]).dictionary_encode()
                before, last = np.divmod(coded.dictionary.to_numpy(), max(len(found.different), 1))
                spelled = np.column_stack([spelled[before], last])
                ids = np.zeros(len(likely), np.int64)
                ids[at] = coded.indices.to_numpy()
                counts = np.zeros(len(spelled), np.int64)
                np.add.at(counts, ids[at], found.weight[at])
                phrases = found.joined(spelled[counts > 0].ravel(), np.full(np.count_nonzero(counts), size))
                yield pa.record_batch({"grp": pa.array([name] * len(phrases), pa.string()), "size": pa.array([size] * len(phrases), pa.int32()),
                                       "phrase": phrases, "f": pa.array(counts[counts > 0])})

        yield from _together(batches, counted)

    return (dictionary.mapInArrow(count, "grp string, size int, phrase string, f long")
            .groupBy("grp", "size", "phrase").agg(F.sum("f").alias("f")))


def frequent_phrases(docs: DataFrame, least: int, group: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Every sequence of up to four words that occurs ``least`` times in its group, and each group's number of words.

    The first table has grp, size, phrase (words parted by single spaces) and f; the second grp
    and n. Groups must not be null. Null and empty texts hold no words.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.select(group, text).where(F.length(text) > 0)
    counts = stored(_word_counts(docs).where((F.col("f") >= least) | (F.col("phrase") == "")), "words")
    words = counts.where("phrase != ''")
    dictionary = stored(_chunk_dictionary(docs, _word_table(words)), "chunks")
    n_words = counts.where("phrase = ''").agg(F.sum("f")).first()[0] or 0
    size = min(max(1 << n_words.bit_length(), FEWEST_SUMS), MOST_SUMS)
    longer = stored(_sequence_counts(dictionary, _high_sums(dictionary, least, size)).where(F.col("f") >= least), "phrases")
    return (words.select("grp", F.lit(1).alias("size"), "phrase", "f").union(longer),
            counts.where("phrase = ''").select("grp", F.col("f").alias("n")))
