"""Documents that hold benchmark questions, re-parameterised ones included.

Texts are turned into templates: numbers (with a unit, if one follows) and names become
typed placeholders, all else lower-case words. Windows of template words are hashed, and
those of documents are joined to those of the benchmark. Where they agree, the values in
the placeholders are compared: a question asked again with other values replaces equal
values by equal ones, chance agreement does not. Windows of the words as they stand are
hashed too, so an exact copy is found even where a template has few plain words. Scripts
written without spaces are compared character by character.

A bitmap of fixed size, set from all benchmark windows, tells tasks which windows cannot
match, so only possible matches are shuffled, whatever the size of either table. A phrase
that many items and documents share does not pair them all: a pair is compared only if it
shares one of the item's rarer windows, and the others alone cover too little of the item.
"""

from __future__ import annotations

import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratebook.llm.pretokens import ChunkCache
from ratebook.llm.runtime import held, materialise, ship_package

WINDOW = 8
# Plain words that a template window needs: one of full size, and a whole shorter item.
MIN_LITERALS, MIN_SHORT_LITERALS = 4, 3
MIN_COVERED = 0.5
TOGETHER = 20_000  # words of short texts that are read in one go
BITMAP_BUCKETS = 2048
BITMAP_BITS = BITMAP_BUCKETS * 32768

# Units that may follow a number and then belong to it.
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t oz lb ml l s sec min h hr hrs day days week weeks month months year years "
    "second seconds minute minutes hour hours metre metres meter meters kilometre kilometres kilometer kilometers "
    "mile miles gram grams kilogram kilograms litre litres liter liters percent dollar dollars euro euros cent cents "
    "pound pounds kmh mph km/h m/s °c °f".split())
# Words that any question may hold; a template window needs a plain word besides these.
# English, German, Spanish and French.
COMMON_WORDS = frozenset(
    "a an the and or but if of in on at to from by for with as is are was were be been has have had do does did can "
    "will would it its he she they we you i his her their this that these those there what which who whom whose when "
    "where why how many much not no "
    "der die das den dem des ein eine einen einem einer eines und oder aber wenn von im am an auf aus bei mit nach zu "
    "zum zur für als ist sind war waren wird werden hat haben hatte kann er sie es wir ihr ich sein seine welche "
    "welcher welches wer wen wem wessen wann wo warum wie viel viele nicht kein keine "
    "el la los las un una y o de del en con por para que qué es son fue su sus se lo cuál quién cuándo dónde cómo "
    "le les une et ou du au aux dans avec pour est sont il elle ce cette quel quelle qui quand où comment".split())
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff]")
# A number and the one letter behind it, as in 3x; the first pattern finds texts without one faster.
_MAYBE_FACTOR, _FACTOR = re.compile(r"[0-9][A-Za-z](?!\w)"), re.compile(r"\b([0-9][0-9.,]*)([A-Za-z])\b")
_NUMBER = re.compile(r"[^\w]*[-+]?\d[\d.,:/]*(.*)", re.DOTALL)
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
# Signs that say something between numbers; other lone signs are punctuation.
_NO_OPERATOR = re.compile(r"[^-+*/=<>^%×÷±√≤≥≠−]+")

# What the lowest bits of a word's code say; the rest is the hash of its plain form.
FLAGS = np.uint64(31)
LITERAL, NUMBER, CAPITALISED, UNIT = 0, 1, 2, 3
ENDS_SENTENCE, OPERATOR, COMMON = 4, 8, 16
_NUMBER_CODE, _NAME_CODE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_STEP = 0x100000001B3


def split_words(text: str) -> list[str]:
    """White-space words; characters of unspaced scripts and the factors of letters stand alone."""
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", text)
    if _MAYBE_FACTOR.search(text):
        text = _FACTOR.sub(r"\1 \2", text)
    return text.split()


def _word_code(word: str) -> int:
    """Hash, kind and sentence end of one white-space word; hash 0 for punctuation."""
    cased = word if word.isalnum() else _EDGES.sub("", word)
    end = 0 if word[-1].isalnum() else ENDS_SENTENCE if word.rstrip("\"')]}»”’").endswith((".", "!", "?", ":")) else 0
    if not cased:
        operator = _NO_OPERATOR.sub("", word)
        return _hashed(operator) | OPERATOR | end if operator else end
    plain = cased.lower()
    if cased[0].isdigit() and (number := _NUMBER.fullmatch(word)) and (
            not (rest := _EDGES.sub("", number[1]).lower()) or rest in UNITS):
        return _hashed(plain) | NUMBER | end
    kind = UNIT if plain in UNITS else CAPITALISED if cased[0].isupper() and cased[1:].islower() else LITERAL
    return _hashed(plain) | kind | end | (COMMON if plain in COMMON_WORDS else 0)


def _hashed(plain: str) -> int:
    return xxh64_intdigest(plain) & ~31 | 32


def _codes() -> ChunkCache:
    return held("templates", "codes", lambda: ChunkCache(_word_code, room=150_000))


class Template(NamedTuple):
    """Template words of one or more texts, in one reading of them.

    ``codes`` and ``slots`` tell each one's code and whether it is a placeholder, ``places``
    where it begins in the text, ``bounds`` how many real words come before it (and, last,
    how many there are). ``own`` marks what other readings of the text don't have, ``telling``
    plain words that not just any text has, ``follows`` the words of the text that belong to the
    name before them, and ``texts`` the text of each. ``exact`` is the reading without placeholders.
    """

    codes: np.ndarray
    slots: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    own: np.ndarray
    telling: np.ndarray
    follows: np.ndarray
    texts: np.ndarray
    exact: bool

    def values(self, words: list[str], start: int, stop: int) -> list[str]:
        """What fills the placeholders of a window; a name has all its words."""
        found = []
        for at in self.places[start:stop][self.slots[start:stop]].tolist():
            end = at + 1
            while self.follows[end]:
                end += 1
            found.append(" ".join(_EDGES.sub("", w).lower() for w in words[at:end]))
        return found


def readings(texts: list[list[str]]) -> tuple[list[str], list[Template]]:
    """All words of some texts; these as they stand, and their canonical template in two variants.

    In a template capitalised words in a row are one name, a unit after a number goes into
    the number's placeholder, and lone signs are left out. A sentence's first word may or
    may not be a name: the first variant takes it for a plain word, the second for a name.
    """
    words = list(chain.from_iterable(texts))
    raw = np.fromiter(map(_codes().__getitem__, words), np.uint64, len(words))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text = np.repeat(np.arange(len(texts)), sizes)
    first = np.zeros(len(words), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    kind, plain = raw & np.uint64(3), raw & ~FLAGS
    begins = first | np.append(True, (raw[:-1] & np.uint64(ENDS_SENTENCE)) > 0)
    operator = (raw & np.uint64(OPERATOR)) > 0
    real = (plain != 0) & ~operator
    before = np.append(0, np.cumsum(real))
    number = kind == NUMBER
    joined = (kind == UNIT) & np.append(False, number[:-1]) & ~first

    capital, after_operator = kind == CAPITALISED, np.append(False, operator[:-1])

    uncommon = (raw & np.uint64(COMMON)) == 0

    def reading(codes, slots, kept, own, follows, exact=False):
        places = np.append(np.flatnonzero(kept), len(words))
        at = places[:-1]
        return Template(codes[at], slots[at], places, before[places], own[at], (uncommon & ~slots)[at],
                        np.append(follows, False), text[at], exact)

    def variant(name, own):
        follows = name & np.append(False, name[:-1]) & ~begins
        return reading(np.where(number, _NUMBER_CODE, np.where(name, _NAME_CODE, plain)), number | name,
                       real & ~joined & ~follows, own, follows)

    none = np.zeros(len(words), bool)
    return words, [reading(plain, none, plain != 0, real, none, exact=True),
                   variant(capital & ~begins, number | capital & ~begins | after_operator),
                   variant(capital, capital & begins)]


def window_hashes(made: Template, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` template words worth a comparison begin, and their hashes.

    They have something that other readings don't have. With placeholders, they also have
    enough plain words, a telling one among them.
    """
    if not 0 < size <= len(made.codes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    literals, own, telling = (np.concatenate(([0], np.cumsum(f))) for f in (~made.slots, made.own, made.telling))
    whole = made.texts[size - 1:] == made.texts[:len(made.texts) - size + 1]
    good = whole & (own[size:] > own[:-size])
    if not made.exact:
        least = MIN_LITERALS if size == WINDOW else MIN_SHORT_LITERALS
        good &= (literals[size:] - literals[:-size] >= least) & (telling[size:] > telling[:-size])
    starts = np.flatnonzero(good)
    hashes = np.full(len(starts), size, np.uint64)
    for i in range(size):
        hashes ^= made.codes[i:][starts]
        hashes *= np.uint64(_STEP)
        hashes ^= hashes >> np.uint64(32)
    return starts, hashes


_WINDOWS = "id long, n_words int, size int, place int, stop int, hash long, slots array<string>"


def _windows(table: DataFrame, key: str, text: str, sizes: list[int] | None, bitmap=None) -> DataFrame:
    """Windows of every text; with ``sizes`` null, one size per text: ``WINDOW``, or all of a shorter one."""
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int32()), ("size", pa.int32()), ("place", pa.int32()),
                        ("stop", pa.int32()), ("hash", pa.int64()), ("slots", pa.list_(pa.string()))])

    def groups(batch):
        keys, texts, n = [], [], 0
        for key_value, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys.append(key_value)
            texts.append(split_words(value.as_py() or ""))
            n += len(texts[-1])
            if n >= TOGETHER or sizes is None:
                yield keys, texts
                keys, texts, n = [], [], 0
        yield keys, texts

    def cut(batches):
        for batch in batches:
            rows = []
            for keys, texts in groups(batch):
                if not any(texts):
                    continue
                words, made_of = readings(texts)
                for made in made_of:
                    for size in sizes or [min(WINDOW, len(made.codes))]:
                        starts, hashes = window_hashes(made, size)
                        if bitmap is not None:
                            bit = hashes % np.uint64(BITMAP_BITS)
                            good = (bitmap.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                            starts, hashes = starts[good], hashes[good]
                        origins = made.bounds[np.searchsorted(made.texts, made.texts[starts])]
                        for at, origin, code in zip(starts.tolist(), origins.tolist(), hashes.view(np.int64).tolist()):
                            rows.append((keys[made.texts[at]], int(made.bounds[-1]), size, int(made.bounds[at]) - origin,
                                         int(made.bounds[at + size]) - origin, code, made.values(words, at, at + size)))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return table.select(F.col(key).cast("long"), text).mapInArrow(cut, _WINDOWS)


def _bitmap(windows: DataFrame) -> np.ndarray:
    """One bit for each possible remainder of a window hash: a fixed 8 MB on the driver."""
    bit = F.expr(f"cast(pmod(cast(hash as decimal(20,0)) + if(hash < 0, 18446744073709551616BD, 0BD), {BITMAP_BITS}) as long)")
    buckets = windows.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 32768).alias("bucket")).agg(
        F.bitmap_construct_agg((F.col("bit") % 32768).cast("long")).alias("bits"))
    made = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in buckets.collect():
        made[row["bucket"] * 4096:(row["bucket"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return made


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                         min_covered: float = MIN_COVERED) -> DataFrame:
    """Documents that hold a benchmark item: rows (doc_id, item_id, covered, changed_values).

    ``covered`` is the largest share of the item's words found in one piece of
    the document, at least ``min_covered``, where words may be put in or left out; ``changed_values`` tells whether that piece
    has other numbers or names than the item. Each pair comes once, however often the
    passage repeats. Texts without words match nothing; rows without a key are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = materialise(_windows(benchmark.where("item_id is not null"), "item_id", text, None).distinct())
    sizes = [r["size"] for r in items.select("size").distinct().collect()]
    if not sizes:
        return spark.createDataFrame([], "doc_id long, item_id long, covered double, changed_values boolean")
    bitmap = spark.sparkContext.broadcast(_bitmap(items))
    found = _windows(docs.where("doc_id is not null"), "doc_id", text, sorted(sizes), bitmap)
    found = materialise(found.select(F.col("id").alias("doc_id"), F.col("place").alias("doc_place"), "size", "hash",
                                     F.col("slots").alias("values")))
    items = items.select(F.col("id").alias("item_id"), "n_words", "place", "stop", "size", "hash", "slots")
    compared = (_pairs_to_compare(found, items, min_covered).join(items, ["item_id", "n_words"])
                .join(found, ["doc_id", "hash", "size"]))

    # A piece of a document lines up with an item at one distance between their places, until
    # a longer name or another word moves the rest.
    # Where a window has no placeholder on one side, its words are the same on both.
    pairs = F.when((F.size("slots") > 0) & (F.size("values") > 0), F.arrays_zip("slots", "values")).otherwise(F.array())
    pieces = (compared.withColumn("shift", F.col("doc_place") - F.col("place"))
              .groupBy("doc_id", "item_id", "n_words", "shift")
              .agg(F.collect_set(F.struct("place", "stop", pairs.alias("pairs"))).alias("windows")))
    # Names are compared by their last word: a heading's capitalised words may come before the first.
    filled = F.array_distinct(F.transform(F.flatten(F.transform("windows", lambda w: w["pairs"])), lambda s: F.struct(
        F.substring_index(s["slots"], " ", -1).alias("slots"), F.substring_index(s["values"], " ", -1).alias("values"))))
    # A window with other values than the item's counts only if each of the item's has one counterpart in the piece.
    # Nor may one name stand for several of the item's; different numbers may become equal by chance.
    pieces = (pieces.withColumn("filled", filled).withColumn("unclear", _ambiguous("slots"))
              .withColumn("shared", F.filter(_ambiguous("values"), lambda v: ~v.rlike("^[0-9]")))
              .withColumn("same", F.filter("windows", lambda w: ~F.exists(w["pairs"], lambda s: s["slots"] != s["values"])))
              .withColumn("windows", F.concat("same", F.filter("windows", lambda w: ~F.exists(
                  w["pairs"], lambda s: F.array_contains("unclear", F.substring_index(s["slots"], " ", -1))
                  | F.array_contains("shared", F.substring_index(s["values"], " ", -1)))))))

    # Ranges of distances overlap by half, so pieces up to half an item apart are in one range together.
    part = F.floor(F.col("shift") / F.greatest(F.lit(WINDOW), F.col("n_words") / 2))
    passages = (pieces.withColumn("range", F.explode(F.array(part, part - 1))).groupBy("doc_id", "item_id", "n_words", "range")
                .agg(F.flatten(F.collect_list("windows")).alias("windows"), F.flatten(F.collect_list("same")).alias("same")))
    return (passages.select("doc_id", "item_id", (_reach("windows") / F.col("n_words")).alias("covered"),
                            (_reach("same") / F.col("n_words")).alias("copied"))
            .where(F.col("covered") >= min_covered).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("covered", (F.col("copied") == F.col("covered")).alias("same"))).alias("best"))
            .select("doc_id", "item_id", "best.covered", (~F.col("best.same")).alias("changed_values")))


def _pairs_to_compare(found: DataFrame, items: DataFrame, min_covered: float) -> DataFrame:
    """Rows (doc_id, item_id, n_words) of all pairs that may share ``min_covered`` of the item.

    Each word of an item is as frequent as the most frequent window over it. Windows more
    frequent than the ``least``-th of these words lie over fewer than ``least`` words, so a
    pair that shares enough shares a window that is no more frequent.
    """
    item = ["item_id", "n_words"]
    counted = items.join(found.groupBy("hash", "size").agg(F.count("*").alias("n")), ["hash", "size"], "left").select(
        *item, "place", "stop", "hash", "size", F.coalesce("n", F.lit(0)).alias("n"))
    least = F.greatest(F.lit(1), F.ceil(F.col("n_words") * min_covered - 1e-9)).cast("int")
    limits = (counted.withColumn("word", F.explode(F.sequence("place", F.col("stop") - 1)))
              .groupBy(*item, "word").agg(F.max("n").alias("n"))
              .groupBy(*item).agg(F.sort_array(F.collect_list("n"), asc=False).alias("n"))
              .select(*item, F.get("n", least - 1).alias("most")))
    rare = counted.join(limits, item).where("n > 0 and n <= most").select(*item, "hash", "size").distinct()
    return found.select("doc_id", "hash", "size").distinct().join(rare, ["hash", "size"]).select("doc_id", *item).distinct()


def _ambiguous(side: str) -> Column:
    """Values on one side of ``filled`` that have several on the other."""
    return F.filter(F.array_distinct(F.transform("filled", lambda s: s[side])),
                    lambda k: F.size(F.filter("filled", lambda s: s[side] == k)) > 1)


def _reach(windows: str) -> Column:
    """Number of an item's words that lie in any of the windows."""
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(F.transform(windows, lambda w: F.struct(w["place"], w["stop"]))), none, lambda done, w: F.struct(
        (done["n"] + F.greatest(F.lit(0), w["stop"] - F.greatest(done["end"], w["place"]))).alias("n"),
        F.greatest(done["end"], w["stop"]).alias("end")))["n"]


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                        min_covered: float = MIN_COVERED) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns stay as they are.

    Rows without a doc_id are judged by their text too.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text))
    leaks = find_benchmark_leaks(docs.select(key.alias("doc_id"), text), benchmark, text, min_covered)
    leaking = leaks.select(F.col("doc_id").alias("__leaking")).distinct()
    return docs.join(leaking, key == F.col("__leaking"), "left_anti")
