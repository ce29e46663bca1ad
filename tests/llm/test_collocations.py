"""Collocations against a plain count of every word sequence."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ratebook.llm import phrase_counts
from ratebook.llm.collocations import collocations

SCHEMA = "text string, lang string, score string"


def brute_force(rows, least, most):
    f, n = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                f[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, counts in f.items():
        kept = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for phrase, a in kept.items():
            cuts = [(2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            longer = [b for q, b in kept.items() if len(q) > len(phrase) and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))]
            if all(100 * b < 80 * a for b in longer):
                found.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts from few words, with copies, odd white space, borders, long pieces and other scripts."""
    rng = random.Random(4)
    words = ["New", "york", "the", "THE", "of", "état", "É", "中文", "a b", "x\x1fy", "city", "and", "so", "on", "\U0001f600"]
    gaps = [" ", " ", " ", " ", "  ", "\t", " \t ", ". ", ",", "\n", "\r\n", " \x0b", "!?"]
    found = []
    for _ in range(300):
        text = "".join(w + g for w, g in zip(rng.choices(words, range(15, 0, -1), k=60), rng.choices(gaps, k=60)))
        found.append((text, rng.choice(["en", "fr", None]), "clash"))
    long_piece = " ".join(rng.choices(words, k=5000))
    return found + found[:40] + [(long_piece, "en", None)] * 2 + [("so " * 3000, "fr", None), (None, "en", None), ("", None, None), (" .\t", "xx", "")]


def test_collocations_equal_a_plain_count(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for most in (5, 2000):
        assert sorted(tuple(r) for r in collocations(docs, 10, most=most).collect()) == brute_force(rows, 10, most)
    assert collocations(docs.where("false")).collect() == []


def test_chunks_hold_every_sequence_once(rows):
    pieces = pc.split_pattern(phrase_counts.normalised(pa.array([t for t, *_ in rows], pa.string()).drop_null()), "\n").flatten()
    words = phrase_counts.Words(pieces)
    rare, trigger = ({"of", "état"}, {"so", "city"})
    flags = (np.array([(w in chosen) != inverted for w in words.different.to_pylist()]) for chosen, inverted in ((rare, True), (trigger, False)))
    found, expected = Counter(), Counter()
    for chunk, context in zip(*phrase_counts.cut_into_chunks(words, *flags)):
        inner = chunk.as_py().split(" ")
        found.update(tuple(inner[i:i + k]) for k in (2, 3, 4) for i in range(len(inner) - max(context, k - 1)))
    for piece in pieces.to_pylist():
        inner = re.findall("[^ \t]+", piece)
        expected.update(p for k in (2, 3, 4) for i in range(len(inner) - k + 1) if not rare & set(p := tuple(inner[i:i + k])))
    assert found == expected
