"""Main text of web pages by a recurrent block labeller.

A page is read as the sequence of its text blocks. Each block is a vector of its tag
path and its hashed words; a bidirectional LSTM reads the sequence both ways, so every
block is judged in the light of the whole page. The network is small and runs in NumPy
on many pages at once. It is trained on made-up layouts when first used.
"""

from __future__ import annotations

from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.html_blocks import TextBlock, text_blocks
from ratebook.llm.page_layouts import MAIN, made_page
from ratebook.llm.pretokens import ChunkCache
from ratebook.llm.runtime import ship_package

PATH_SLOTS, WORD_SLOTS, FIGURES = 128, 64, 4
INPUTS = PATH_SLOTS + WORD_SLOTS + FIGURES
HIDDEN = 16
TRAINING_PAGES = 1600
EPOCHS = 10
PAGES_AT_ONCE = 64
BLOCKS_AT_ONCE = 1 << 14

Weights = dict[str, np.ndarray]
_slots = ChunkCache(lambda word: crc32(word.encode()) % WORD_SLOTS)


def block_vector(block: TextBlock) -> np.ndarray:
    """Tag path, share of words in each slot, and length, links and depth."""
    made = np.zeros(INPUTS, np.float32)
    for mark in block.path:
        made[crc32(mark.encode()) % PATH_SLOTS] = 1
    words = block.text.lower().split()
    counts = np.bincount(np.fromiter(map(_slots.__getitem__, words), np.int64, len(words)), minlength=WORD_SLOTS)
    made[PATH_SLOTS:-FIGURES] = counts / np.sqrt((counts ** 2).sum())
    made[-FIGURES:] = np.log1p(len(words)) / 4, block.links, block.depth / 10, block.text[-1] in ".!?…\"”»"
    return made


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, keep: list | None = None) -> np.ndarray:
    """One direction of the LSTM over (step, page, input); padding leaves the state as it is."""
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    c, states = h.copy(), np.empty((*x.shape[:2], HIDDEN), np.float32)
    drive = x @ w + b
    for t in range(len(x)):
        gates = drive[t] + h @ u
        i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN:])
        new = f * c + i * g
        if keep is not None:
            keep.append((h, c, i, f, o, g, new))
        m = mask[t][:, None]
        h, c = np.where(m, o * np.tanh(new), h), np.where(m, new, c)
        states[t] = h
    return states


def _learn(x: np.ndarray, mask: np.ndarray, u: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradients of one direction's weights from those of its states."""
    d_gates = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
    dh = np.zeros(d_states.shape[1:], np.float32)
    dc, du = dh.copy(), np.zeros_like(u)
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, new = kept[t]
        m = mask[t][:, None]
        dh = dh + d_states[t]
        bent = np.tanh(new)
        d_new = np.where(m, dc + dh * o * (1 - bent ** 2), 0)
        d = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f),
                            np.where(m, dh * bent, 0) * o * (1 - o), d_new * i * (1 - g ** 2)], axis=1)
        d_gates[t] = d
        du += h.T @ d
        dh, dc = np.where(m, d @ u.T, dh), np.where(m, d_new * f, dc)
    flat = d_gates.reshape(-1, 4 * HIDDEN)
    return x.reshape(-1, x.shape[2]).T @ flat, du, flat.sum(axis=0)


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), INPUTS), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k] = page
    return x, np.arange(len(x))[:, None] < lengths


def _states(weights: Weights, x: np.ndarray, mask: np.ndarray, kept: tuple[list, list] | None = None) -> np.ndarray:
    on, back = kept or (None, None)
    ahead = _read(x, mask, weights["w0"], weights["u0"], weights["b0"], on)
    behind = _read(x[::-1], mask[::-1], weights["w1"], weights["u1"], weights["b1"], back)[::-1]
    return np.concatenate([ahead, behind], axis=2)


def label_blocks(weights: Weights, pages: list[np.ndarray]) -> list[np.ndarray]:
    """Whether each block of each page is main text. Pages of like length are read together."""
    found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
    while order:
        some = [order.pop()]
        while order and len(some) < max(1, min(PAGES_AT_ONCE, BLOCKS_AT_ONCE // len(pages[some[0]]))):
            some.append(order.pop())
        x, mask = _padded([pages[i] for i in some])
        chosen = (_states(weights, x, mask) @ weights["v"] + weights["a"])[:, :, 0] > 0
        for k, i in enumerate(some):
            found[i] = chosen[:len(pages[i]), k]
    return found


@lru_cache(maxsize=2)
def train_labeller(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 7) -> tuple[tuple[str, np.ndarray], ...]:
    """Weights learned from ``pages`` made-up pages with Adam; the same every time."""
    rng = np.random.default_rng(seed)
    examples = []
    for i in range(pages):
        blocks = text_blocks(made_page(i))
        plain = [b._replace(text=b.text.replace(MAIN, "")) for b in blocks]
        examples.append((np.stack([block_vector(b) for b in plain]), np.array([MAIN in b.text for b in blocks])))
    shapes = {"w0": (INPUTS, 4 * HIDDEN), "u0": (HIDDEN, 4 * HIDDEN), "b0": (4 * HIDDEN,), "v": (2 * HIDDEN, 1), "a": (1,)}
    shapes |= {"w1": shapes["w0"], "u1": shapes["u0"], "b1": shapes["b0"]}
    weights = {k: (rng.normal(0, s[0] ** -0.5, s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    mean, square, step = {k: 0 * v for k, v in weights.items()}, {k: 0 * v for k, v in weights.items()}, 0
    for epoch in range(epochs):
        order = sorted(rng.permutation(pages), key=lambda i: len(examples[i][0]) // 8)
        batches = [order[i:i + 32] for i in range(0, pages, 32)]
        for k in rng.permutation(len(batches)):
            x, mask = _padded([examples[i][0] for i in batches[k]])
            # Pages lose some marks and blocks some words, so that no single one decides.
            x[:, :, :PATH_SLOTS] *= rng.random((1, x.shape[1], PATH_SLOTS)) > 0.15
            x[:, :, PATH_SLOTS:-FIGURES] *= rng.random((*mask.shape, WORD_SLOTS)) > 0.5
            y = np.zeros((*mask.shape, 1), np.float32)
            for j, i in enumerate(batches[k]):
                y[:len(examples[i][1]), j, 0] = examples[i][1]
            kept: tuple[list, list] = ([], [])
            states = _states(weights, x, mask, kept)
            d_out = np.where(mask[:, :, None], _sigmoid(states @ weights["v"] + weights["a"]) - y, 0) / mask.sum()
            d_states = d_out @ weights["v"].T
            slopes = {"v": states.reshape(-1, 2 * HIDDEN).T @ d_out.reshape(-1, 1), "a": d_out.sum(axis=(0, 1))}
            slopes |= zip(("w0", "u0", "b0"), _learn(x, mask, weights["u0"], kept[0], d_states[:, :, :HIDDEN]))
            slopes |= zip(("w1", "u1", "b1"), _learn(x[::-1], mask[::-1], weights["u1"], kept[1], d_states[::-1, :, HIDDEN:]))
            step += 1
            for name, slope in slopes.items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope ** 2
                rate = 0.02 * (1 - epoch / epochs) * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step)
                weights[name] = (weights[name] - rate * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return tuple(sorted(weights.items()))


def main_texts(weights: Weights, pages: list[str | None]) -> list[str]:
    """Main text of each page, its blocks joined by line ends; empty if there is none."""
    blocks = [text_blocks(html) for html in pages]
    vectors = [np.stack([block_vector(b) for b in page]) if page else np.zeros((0, INPUTS), np.float32) for page in blocks]
    return ["\n".join(b.text for b, is_main in zip(page, chosen) if is_main)
            for page, chosen in zip(blocks, label_blocks(weights, vectors))]


def extract_main_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of the whole ``html`` to every row.

    Null, empty and text-less pages give an empty text. Repeated rows stay; a column named
    ``output`` is replaced.
    """
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(train_labeller())

    @F.arrow_udf("string")
    def extracted(values: pa.Array) -> pa.Array:
        weights, found = dict(shared.value), []
        for start in range(0, len(values), 512):
            found += main_texts(weights, values.slice(start, 512).to_pylist())
        return pa.array(found, pa.string())

    return pages.withColumn(output, extracted(F.col(html)))
