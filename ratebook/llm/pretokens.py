"""Token ids of whole texts from cached white-space chunks.

The word-level tokenizer drops white space and never lets a token, a normalisation
step or its split pattern reach across it. The ids of a text are therefore the ids
of its chunks in order, and a chunk needs the tokenizer only once per worker.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chunks longer than this are encoded each time: they hardly ever repeat.
MAX_CACHED_CHARS = 64
MAX_CACHED_CHUNKS = 400_000
_KEPT_CONTROLS = "\x1c\x1d\x1e\x1f"


# A full stop or comma that forms one run of signs with the sign before it.
_SIGN_RUN = re.compile(r"[.,](?<=(?:[^\w\s]|_)[.,])")


def chunks(text: str) -> list[str]:
    """``text`` cut at white space.

    Python also cuts at four separator controls that the tokenizer keeps; a text that
    holds one is cut at plain spaces and line ends only. Western texts are lower-cased
    first and lose the full stops and commas at word ends to chunks of their own, which
    leaves far fewer different chunks and the same ids.
    """
    if any(c in text for c in _KEPT_CONTROLS):
        return [c for c in re.split("[ \n\t\r]+", text) if c]
    return _separated(text).split()


def _separated(text: str) -> str:
    """A Western text in lower case, with spaces around the full stops and commas at word ends."""
    if "<|" not in text and _is_western(text):
        text = text.lower()
        if not _SIGN_RUN.search(text):
            text = text.replace(". ", " . ").replace(", ", " , ").replace(".\n", " . ")
    return text


def _is_western(text: str) -> bool:
    """Whether all of ``text`` is Latin-1, where case and accents have one spelling."""
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class ChunkCache(dict):
    """Values by chunk: a fixed first tier, and a second that fills with the first misses.

    Frequent chunks come early, so a full second tier keeps what it has; memory stays
    bounded.
    """

    def __init__(self, compute, first_tier: dict | None = None, room: int = MAX_CACHED_CHUNKS):
        super().__init__(first_tier or {})
        self.compute = compute
        self.room = len(self) + room

    def __missing__(self, chunk: str):
        value = self.compute(chunk)
        if len(self) < self.room and len(chunk) <= MAX_CACHED_CHARS:
            self[chunk] = value
        return value


@lru_cache(maxsize=4)
def load_tokenizer(content: bytes):
    """The tokenizer described by a ``tokenizers`` JSON file, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


# What the word-level tokenizer splits a lower-case chunk into: contractions, runs of
# letters, single digits, runs of other signs. Used for Latin letters only.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w]|_)+")
_LATIN_END = "\u0250"


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte, as a translation table."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ChunkEncoder:
    """Ids of one chunk as little-endian unsigned 32-bit integers.

    Latin chunks go piece by piece straight to the vocabulary's merges, which is several
    times faster; all others go through the whole tokenizer.
    """

    def __init__(self, content: bytes):
        self.tokenizer = load_tokenizer(content)
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.pieces = ChunkCache(self._piece_ids)

    def _piece_ids(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode("utf-8").decode("latin-1").translate(self.letters)
        return _packed(t.id for t in self.merge(piece))

    def __call__(self, chunk: str) -> bytes:
        body = chunk if chunk[-1] not in ".,!" else chunk[:-1]
        if body.isalpha() and (body.isascii() or max(body) < _LATIN_END and _plain(body)):
            ids = self.pieces[body.lower()]
            return ids if body is chunk else ids + self.pieces[chunk[-1]]
        if max(chunk) >= _LATIN_END or "<|" in chunk or not _plain(chunk):
            return _packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(chunk.lower())))


def _packed(ids) -> bytes:
    return array("I", ids).tobytes()


def _plain(chunk: str) -> bool:
    """Whether a Latin chunk holds only letters, digits and signs that Python's patterns
    class as the tokenizer does."""
    return is_normalized("NFC", chunk) and not _UNUSUAL.search(chunk)


# Non-ASCII white space, numbers and control characters among the Latin code points.
_UNUSUAL = re.compile("[\x00-\x1f\x7f-\xa0\xaa\xad\xb2\xb3\xb9\xba\xbc-\xbe\u0130]")


@lru_cache(maxsize=4)
def chunk_encoder(content: bytes) -> ChunkEncoder:
    return ChunkEncoder(content)


@lru_cache(maxsize=4)
def id_cache(content: bytes) -> ChunkCache:
    """Ids of a chunk as little-endian unsigned 32-bit integers."""
    return ChunkCache(chunk_encoder(content))


def encode(text: str | None, ids: ChunkCache) -> bytes:
    """Ids of a whole text as little-endian unsigned 32-bit integers; null counts as empty."""
    return b"".join(map(ids.__getitem__, chunks(text))) if text else b""


# White space that Python cuts at, besides plain spaces.
_OTHER_SPACES = re.compile("[\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def encode_all(texts: list[str | None], ids: ChunkCache) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and the number of ids of each; the same as ``encode``.

    Each different chunk is looked up once.
    """
    lists = pc.split_pattern(pa.array([_spaced(t) if t else "" for t in texts], pa.string()), " ")
    found, before = ids_of_chunks(lists.flatten(), ids)
    return found, np.diff(before[lists.offsets.to_numpy()])


def ids_of_chunks(found: pa.StringArray, ids: ChunkCache) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many chunks one after another, and the number of ids before each chunk and at the end.

    Empty chunks have no ids.
    """
    coded = found.dictionary_encode()
    known = [ids[c] if c else b"" for c in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
    lengths, number = np.fromiter(map(len, known), np.int64, len(known)) // 4, coded.indices.to_numpy()
    starts, taken = np.cumsum(lengths) - lengths, lengths[number]
    before = np.append(0, np.cumsum(taken))
    places = np.arange(before[-1]) + np.repeat(starts[number] - before[:-1], taken)
    return np.frombuffer(b"".join(known), "<u4")[places], before


def _spaced(text: str) -> str:
    """``text`` with single spaces between its chunks, or more."""
    if any(c in text for c in _KEPT_CONTROLS):
        return " ".join(chunks(text))
    return _OTHER_SPACES.sub(" ", _separated(text))
