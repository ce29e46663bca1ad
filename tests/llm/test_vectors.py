"""Vector search and whitening against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook.llm import vector_search, whitening
from ratebook.llm.bidiagonal import principal_directions

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, every: int, k: int):
    """All searches one by one with Python's whole numbers."""
    usable = [(i, [int(np.floor(256 * float(c))) for c in v]) for i, v, _ in rows
              if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    found = []
    for at, (i, query) in enumerate(usable):
        if i is not None and i % every == 0:
            others = [(-sum(a * b for a, b in zip(query, v)), j is None, j or 0, j) for n, (j, v) in enumerate(usable) if n != at]
            found += [(i, rank, j, -s) for rank, (s, _, _, j) in enumerate(sorted(others, key=lambda o: o[:3])[:k], 1)]
    return sorted(found)


def searched(df, every: int, k: int):
    return sorted(tuple(r) for r in vector_search.top_matches(df, F.col("vec_id") % every == 0, k).collect())


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "FEW", 0.5)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=40).astype(np.float32).tolist(), "clash") for i in range(400)]
    rows += [(1000 + i, rows[7][1], None) for i in range(30)]  # copies tie
    assert searched(spark.createDataFrame(rows, SCHEMA), 10, 5) == brute_force(rows, 10, 5)


def test_search_handles_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0], "a"), (None, [1.0, 2.0], "a"), (2, None, "a"), (4, [nan, 1.0], "a"), (6, [inf, 1.0], "a"), (8, [None, 1.0], "a"),
            (10, [], None), (12, [3.0], "a"), (14, [-1.0, 0.5, 9.0], "a"), (16, [5e5, -2e6], "a"), (18, [1.0, 2.0], "a")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert searched(df, 2, 3) == brute_force(rows, 2, 3)
    assert searched(df.where("vec_id = 12"), 2, 3) == []
    assert searched(df.where("false"), 2, 3) == []


def test_huge_entries_end_at_the_limits_of_a_long(spark):
    df = spark.createDataFrame([(0, [1e30], ""), (2, [1e30], ""), (3, [-1e30], "")], SCHEMA)
    assert searched(df, 2, 1) == [(0, 1, 2, 2 ** 63 - 1), (2, 1, 0, 2 ** 63 - 1)]


@pytest.mark.parametrize("scale", [100, 10 ** 6])
def test_no_pair_above_the_least_score_is_dropped(scale):
    rng = np.random.default_rng(scale)
    queries, tile = (np.floor(rng.normal(size=(50, n)) * scale).astype(np.int64) for n in (30, 500))
    exact = queries.T @ tile
    least = np.partition(exact, -5, axis=1)[:, -5].astype(float)
    q, c, scores = vector_search.promising_pairs(queries, tile, least)
    assert set(zip(q, c, scores)) == {(i, j, exact[i, j]) for i, j in zip(*np.nonzero(exact >= least[:, None]))}


def _check_whitening(rows, found, components=16):
    """Compare with NumPy's eigenvectors of the covariance; signs are free."""
    x = {i: [int(np.floor(64 * float(c))) + 1_000_000 for c in v] for i, v, _ in rows
         if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    fit = np.array(sorted({tuple(v) for v in x.values()}), object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = ((fit * n - sums) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    k = min(components, (values > 1e-9 * values[0]).sum())
    assert len(found) == k * len(x)
    signs = {}
    for r in sorted(found, key=lambda r: (r["component"], r["vec_id"])):
        c, deviation = r["component"] - 1, np.array(x[r["vec_id"]], object) * n - sums
        expected = (deviation / n).astype(float) @ vectors[:, c] / np.sqrt(values[c])
        if abs(expected) > 1e-6:
            assert r["whitened"] * signs.setdefault(c, np.sign(expected * r["whitened"])) == pytest.approx(expected, rel=1e-6, abs=1e-9)
        assert (r["n"], r["deviation"]) == (n, sum(d * d for d in deviation))
        assert r["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_whitening_equals_the_covariance_method(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=20) * np.arange(1, 21)).tolist(), "clash") for i in range(300)]
    rows += [(1000 + i, rows[3][1], "clash") for i in range(50)]
    _check_whitening(rows, whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect())


def test_whitening_handles_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, None, "a"), (2, [nan, 1.0, 1.0], "a"), (3, [1.0, None, 1.0], "a"), (4, [1.0, 2.0, 0.0], "a"), (5, [3.0, -2.0, 0.0], "a"),
            (6, [0.5, 90.0, 0.0], None), (7, [0.5, 90.0, 0.0], "a")]
    df = spark.createDataFrame(rows, SCHEMA)
    _check_whitening(rows, whitening.whiten(df).collect())
    assert whitening.whiten(df.where("vec_id >= 6")).collect() == []
    assert whitening.whiten(df.where("false")).collect() == []
    short = whitening.whiten(spark.createDataFrame([(1, [1.0], ""), (None, [1.0, 1e30], ""), (3, [], "")], SCHEMA)).collect()
    assert {(r["vec_id"], r["deviation"]) for r in short} == {(1, None), (None, None), (3, None)}


@pytest.mark.parametrize("values", [[5.0] * 10 + [3.0] * 5 + [0.0] * 5, list(np.logspace(0, -12, 20)), [1.0] * 20, list(np.arange(1.0, 21.0))])
def test_principal_directions_are_singular_vectors(values):
    rng = np.random.default_rng(2)
    left, right = (np.linalg.qr(rng.normal(size=(20, 20)))[0] for _ in range(2))
    for matrix in (left @ np.diag(values) @ right, np.diag(rng.permutation(values))):
        squares, v = principal_directions(matrix, 12)
        assert np.sqrt(squares) == pytest.approx(np.linalg.svd(matrix)[1], abs=1e-12)
        assert v.T @ v == pytest.approx(np.eye(v.shape[1]), abs=1e-10)
        assert matrix.T @ (matrix @ v) == pytest.approx(v * squares[:v.shape[1]], abs=1e-12 * max(values) ** 2 + 1e-13)
