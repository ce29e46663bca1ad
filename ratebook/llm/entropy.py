"""Static range asymmetric numeral system over token ids, many interleaved lanes at once.

Token ``k`` of a block belongs to lane ``k % LANES``; each lane has its own 64-bit state
and all share one stream of 32-bit words and one frequency table. A step codes one token
of every lane. Checkpoints hold the states and the stream position at some steps, so
decoding may start there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SCALE_BITS = 20
LANES = 4096
CHECKPOINT_STEPS = 64
_LOW = np.uint64(1 << 31)
_WORD, _SCALE = np.uint64(32), np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


class Table(NamedTuple):
    """Frequencies that add up to ``2 ** SCALE_BITS``, their running sums, and the id of each slot."""

    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts of all ids scaled to ``2 ** SCALE_BITS``; ids never seen keep a frequency of 1."""
    total, spare = int(counts.sum()), (1 << SCALE_BITS) - len(counts)
    if spare < 0:
        raise ValueError(f"at most {1 << SCALE_BITS} different ids")
    frequency = 1 + (counts.astype(object) * spare // max(total, 1)).astype(np.int64)
    frequency[int(counts.argmax())] += (1 << SCALE_BITS) - int(frequency.sum())
    return frequency


def make_table(frequency: np.ndarray) -> Table:
    frequency = np.asarray(frequency, np.uint64)
    start = np.append(np.uint64(0), np.cumsum(frequency)[:-1]).astype(np.uint64)
    return Table(frequency, start, np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64)))


class Block(NamedTuple):
    """One coded block: its length, the stream, and (step, position, states) at its checkpoints.

    The first checkpoint is step 0.
    """

    n_tokens: int
    words: bytes
    checkpoints: list[tuple[int, int, bytes]]


def encode_block(ids: np.ndarray, table: Table) -> Block:
    """Code ``ids``; steps are coded last to first, as the decoder undoes them."""
    states = np.full(LANES, _LOW, np.uint64)
    frequency, start = table.frequency[ids], table.start[ids]
    written, n_words, marks = [], 0, []
    for step in range((len(ids) - 1) // LANES, -1, -1):
        f, c = frequency[step * LANES:(step + 1) * LANES], start[step * LANES:(step + 1) * LANES]
        x = states[:len(f)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        written.append(x[full].astype("<u4"))
        n_words += len(written[-1])
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        states[:len(f)] = (whole << _SCALE) + (x - whole * f) + c
        if step % CHECKPOINT_STEPS == 0:
            marks.append((step, n_words, states.astype("<u8").tobytes()))
    words = np.concatenate(written[::-1]) if written else np.zeros(0, "<u4")
    return Block(len(ids), words.tobytes(), [(s, n_words - at, x) for s, at, x in reversed(marks)])


def decode_block(block: Block, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive; all by default), from the nearest checkpoint before."""
    last = block.n_tokens if last is None else min(last, block.n_tokens)
    if first >= last:
        return np.zeros(0, np.uint32)
    step, position, states = next(c for c in reversed(block.checkpoints) if c[0] * LANES <= first)
    states, words = np.frombuffer(states, "<u8").copy(), np.frombuffer(block.words, "<u4")
    found, origin = [], step * LANES
    while step * LANES < last:
        x = states[:min(LANES, block.n_tokens - step * LANES)]
        slot = x & _MASK
        ids = table.symbol[slot]
        x = table.frequency[ids] * (x >> _SCALE) + slot - table.start[ids]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[position:position + len(low)]
        position += len(low)
        states[:len(x)] = x
        found.append(ids)
        step += 1
    return np.concatenate(found)[first - origin:last - origin]
