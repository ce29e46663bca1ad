"""Document fingerprints for containment between texts of very unequal length.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range, so its
size follows the text's length and the fingerprint of a union is the union of the
fingerprints. Texts of few shingles would keep hardly any hash: the ``FLOOR`` smallest
hashes are kept as well, whatever their value. Both parts merge exactly.

Everything here is built-in column functions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SCALE = 8
FLOOR = 32
_LOWEST = -(1 << 63)


def shingles(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """All runs of ``words`` words of a lower-cased text; a shorter text is one shingle."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " "))
    # A look-ahead finds overlapping runs; possessive quantifiers never go back. The
    # second alternative is a whole text of fewer words.
    run, short = r"\S++(?: \S++){%d}" % (words - 1), r"^\S++(?: \S++){0,%d}$" % max(words - 2, 0)
    return F.regexp_extract_all(plain, F.lit(rf"(?<!\S)(?=({run}|{short}))"), F.lit(1))


def shrink(hashes: Column, scale: int = SCALE, floor: int = FLOOR) -> Column:
    """The part of a set of hashes that a fingerprint keeps, in ascending order."""
    ordered = F.array_sort(F.array_distinct(hashes))
    return F.filter(ordered, lambda h, place: (h < F.lit(_limit(scale))) | (place < floor))


def _limit(scale: int) -> int:
    """Signed 64-bit hashes below this value are one in ``scale``."""
    return _LOWEST + (1 << 64) // scale


def fingerprint(text: Column, words: int = SHINGLE_WORDS, scale: int = SCALE, floor: int = FLOOR) -> Column:
    """Fingerprint of a whole text as a sorted array of 64-bit hashes.

    Null, empty and blank texts have an empty one; equal texts have equal ones.
    """
    return shrink(F.transform(shingles(text, words), lambda s: F.xxhash64(s)), scale, floor)


def merge(left: Column, right: Column, scale: int = SCALE, floor: int = FLOOR) -> Column:
    """Fingerprint of two texts' shingles together."""
    return shrink(F.concat(left, right), scale, floor)


def _comparable(own: Column, other: Column, scale: int, floor: int) -> tuple[Column, Column]:
    """Both fingerprints up to the highest hash to which each is known to be complete."""
    def reach(f: Column) -> Column:
        complete = F.greatest(F.coalesce(F.element_at(f, -1), F.lit(_LOWEST)), F.lit(_limit(scale) - 1))
        return F.when(F.size(f) < floor, F.lit((1 << 63) - 1)).otherwise(complete)

    end = F.least(reach(own), reach(other))
    return F.filter(own, lambda h: h <= end), F.filter(other, lambda h: h <= end)


def containment(own: Column, other: Column, scale: int = SCALE, floor: int = FLOOR) -> Column:
    """Estimated share of the first text's shingles that the second also has, 0 to 1.

    Two texts without words contain each other; one without words is in no other.
    """
    a, b = _comparable(own, other, scale, floor)
    share = F.size(F.array_intersect(a, b)) / F.size(a)
    return F.when(F.size(a) > 0, share).otherwise((F.size(own) + F.size(other) == 0).cast("double"))


def resemblance(own: Column, other: Column, scale: int = SCALE, floor: int = FLOOR) -> Column:
    """Estimated share of both texts' shingles that they have in common, 0 to 1."""
    a, b = _comparable(own, other, scale, floor)
    share = F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
    return F.when(F.size(a) + F.size(b) > 0, share).otherwise((F.size(own) + F.size(other) == 0).cast("double"))


def as_text(hashes: Column) -> Column:
    """A fingerprint as one string: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def add_fingerprints(docs: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the whole ``text`` to every row, repeated rows included."""
    return docs.withColumn(output, fingerprint(F.col(text)))
