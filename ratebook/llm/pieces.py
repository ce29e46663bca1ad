"""Exact piece encoding and decoding from a table of last tokens.

A piece vocabulary merges the best-ranked neighbouring pair first. For such a merge
order the encoding of every prefix of a text ends in exactly one token, so a text can
be encoded left to right: an automaton lists the pieces that end at each position, and
a piece is the last token there if it is compatible with the last token of the prefix
before it. Two tokens are compatible if merging their joined text gives them back. The
ids are then read backwards from the end.

Texts are cut where no piece can reach across (before a run of spaces, around line
ends), and each different cut is encoded once per worker. Runs of two or more spaces
are merged directly: the vocabulary ranks their pieces equally, so that the last token
of a prefix need not be unique.
"""

from __future__ import annotations

import heapq
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.pretokens import ChunkCache, ids_of_chunks
from ratebook.llm.runtime import held, read_local_file, ship_package

SPACE = "\u2581"
MAX_KNOWN_PAIRS = 300_000
#: Each worker keeps so many, and an executor may hold several workers for each of its cores.
CACHED_CUTS = 100_000
#: Characters of the texts that are encoded together.
TOGETHER_CHARS = 1 << 19


class PieceCodec:
    """Encoder and decoder for one sentencepiece BPE model with byte fallback."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        size = model.get_piece_size()
        special = [i for i in range(size) if model.is_control(i) or model.is_unknown(i)]
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        normal = [i for i in range(size) if i not in special and not model.is_byte(i)]
        self.ids = {model.id_to_piece(i): i for i in normal}
        self.texts = {i: p for p, i in self.ids.items()}
        scores = {p: model.get_score(i) for p, i in self.ids.items()}
        order = {s: k for k, s in enumerate(sorted({s for p, s in scores.items() if len(p) > 1}, reverse=True))}
        self.rank = {p: order[s] for p, s in scores.items() if len(p) > 1}
        self.bytes_of = {i: p.replace(SPACE, " ").encode() for i, p in self.texts.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in self.byte_ids.items()} | dict.fromkeys(special, b"")
        self._cuts = self._cut_pattern()
        self.halves: dict[str, tuple[str, str]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.automaton = self._build_automaton()
        self.cache = ChunkCache(self._encode_cut, room=CACHED_CUTS)

    def _cut_pattern(self) -> re.Pattern:
        """Parts of a text that no piece reaches across."""
        # Line ends alone, and runs of signs and digits apart from all else, each with the spaces before it.
        signs = r"\r!-@\[-`{-~\x80-\xbf\u2010-\u206f"
        fine = re.compile(f"\n|{SPACE}*[^{signs}{SPACE}\n]+|{SPACE}*[{signs}]+|{SPACE}+")
        coarse = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        for pattern in (fine, coarse):
            if all(pattern.fullmatch(p) and len(pattern.findall(p)) == 1 for p in self.rank):
                return pattern
        return re.compile(".+", re.DOTALL)

    def _build_automaton(self):
        from ahocorasick import Automaton

        automaton = Automaton()
        for piece in sorted(self.ids, key=len):
            if len(piece) == 1 or self._reachable(piece):
                automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    def _reachable(self, piece: str) -> bool:
        """Whether merging a piece's own text gives the piece; keeps its last merge."""
        merged = self.merge(piece, self.halves)
        return len(merged) == 1

    def merge(self, text: str, halves: dict | None = None) -> list[str]:
        """Best-ranked pair first, the leftmost among equals, until no pair is a piece."""
        parts: list[str | None] = list(text)
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        queue = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (rank := self.rank.get(parts[i] + parts[j])) is not None:
                heapq.heappush(queue, (rank, i, j, parts[i], parts[j]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, left, right = heapq.heappop(queue)
            if parts[i] != left or parts[j] != right or after[i] != j:
                continue
            if halves is not None:
                halves.setdefault(left + right, (left, right))
            parts[i], parts[j] = left + right, None
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay apart when their joined text is merged.

        Goes back in time from the finished tokens: the half that was merged last is
        undone first. While two parts stood side by side, merging them across the border
        must not have been better than the merge that ended their time.
        """
        a, b = left, right
        limit = (1 << 60, 0)  # of the merge that used up a or b; on the left side it wins a tie
        while True:
            across = self.rank.get(a + b)
            if across is not None and (across, 0) < limit:
                stays = False
                break
            rank_a, rank_b = self.rank.get(a, -1), self.rank.get(b, -1)
            if rank_a < 0 and rank_b < 0:
                stays = True
                break
            if rank_a > rank_b:
                limit, a = (rank_a, 0), self.halves[a][1]
            else:
                limit, b = (rank_b, 1), self.halves[b][0]
        if len(self.pairs) < MAX_KNOWN_PAIRS:
            self.pairs[left, right] = stays
        return stays

    def tokens(self, text: str) -> list[str]:
        """Pieces of ``text`` by the table of last tokens; unknown characters stay single."""
        last: list[str | None] = [""] + [None] * len(text)
        done = 0
        for at, piece in self.automaton.iter(text):
            while done < at:  # no piece ends at the character before: it is unknown
                done += 1
                last[done] = last[done] or text[done - 1]
            if last[at + 1] is None:
                previous = last[at + 1 - len(piece)]
                if previous:
                    fits = self.pairs.get((previous, piece))
                    if not (self.compatible(previous, piece) if fits is None else fits):
                        continue
                last[at + 1] = piece
        while done < len(text):
            done += 1
            last[done] = last[done] or text[done - 1]
        found, end = [], len(text)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _encode_cut(self, text: str) -> bytes:
        """Ids of one cut as little-endian unsigned 32-bit integers."""
        pieces = self.merge(text) if text.startswith(SPACE * 2) else self.tokens(text)
        ids: list[int] = []
        for piece in pieces:
            if (known := self.ids.get(piece)) is not None:
                ids.append(known)
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode())
        return array("I", ids).tobytes()

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """All ids of each text with begin and end, as little-endian unsigned 32-bit integers.

        Each different cut is looked up once.
        """
        cuts = [self._cuts.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        ids, before = ids_of_chunks(pa.array(chain.from_iterable(cuts), pa.string()), self.cache)
        ends, content = before[np.cumsum([0, *map(len, cuts)])] * 4, ids.tobytes()
        first, last = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        return [first + content[a:b] + last for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def decode(self, ids: bytes) -> str:
        """Text of ids: pieces and fallback bytes joined, without the space put before the text."""
        joined = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return joined.removeprefix(b" ").decode("utf-8", "replace")


def load_codec(content: bytes) -> PieceCodec:
    """The codec of a model file, kept in this process."""
    return held("pieces", content, lambda: PieceCodec(content))


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", output: str = "piece_ids") -> DataFrame:
    """Add each whole text's ids, with begin and end, as binary little-endian 32-bit integers.

    Null and empty texts have only the begin and end ids. Repeated rows stay; a column
    named ``output`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_local_file(model_path))

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        codec = load_codec(shared.value)
        found, waiting, chars = [], [], 0
        for text in texts:
            waiting.append(text.as_py())
            chars += len(waiting[-1] or "")
            if chars >= TOGETHER_CHARS:
                found += codec.encode_all(waiting)
                waiting, chars = [], 0
        return pa.array(found + codec.encode_all(waiting), pa.binary())

    # Otherwise the planner repeats the encoding wherever a later step uses its result.
    return docs.withColumn(output, encoded.asNondeterministic()(F.col(text)))


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "piece_ids", output: str = "text") -> DataFrame:
    """Add the text that binary ids stand for; null ids give null."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(read_local_file(model_path))

    @F.arrow_udf("string")
    def decoded(values: pa.Array) -> pa.Array:
        codec = load_codec(shared.value)
        return pa.array((codec.decode(v.as_py()) if v.is_valid else None for v in values), pa.string())

    return encoded.withColumn(output, decoded(F.col(ids)))
