"""Whitening of embeddings by their principal components.

The covariance matrix is never formed. Tasks reduce their centred vectors to triangular
factors block by block, these are joined a few at a time, and the singular values and
directions of the last one are those of all vectors together. Vectors are fixed-point
numbers, so that sums and deviations from the mean are exact.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.bidiagonal import principal_directions
from ratebook.llm.runtime import materialise, ship_package

SCALE = 64
OFFSET = 1_000_000
FACTORS_JOINED = 16
_LIMIT = float(1 << 62)
_LONG = 1 << 63


def fixed_point(vector: str) -> Column:
    """``floor(64 * entry) + 1000000`` for each entry; null for a vector that is null or holds a
    null or non-finite entry. Scaled entries end at 2 ** 62 either way."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    scaled = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(_LIMIT)), F.lit(-_LIMIT))) + OFFSET)
    return F.when(finite, scaled)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(fit: DataFrame, width: int) -> tuple[int, np.ndarray, int]:
    """Number of vectors, exact sum of each dimension, and the highest partition number."""

    def add(batches):
        n, total = 0, np.zeros(width, object)
        for batch in batches:
            x = _matrix(batch.column(0))
            n += len(x)
            total += (x >> 31).sum(axis=0).astype(object) * (1 << 31) + (x & ((1 << 31) - 1)).sum(axis=0).astype(object)
        if n:
            yield pa.record_batch({
                "part": pa.array([TaskContext.get().partitionId()] * (width + 1), pa.int32()), "dimension": pa.array(range(-1, width), pa.int32()),
                "total": pa.array([Decimal(t) for t in (n, *total)], pa.decimal128(38, 0))})

    rows = (fit.mapInArrow(add, "part int, dimension int, total decimal(38,0)").groupBy("dimension")
            .agg(F.max("part").alias("part"), F.sum("total").alias("total")).collect())
    totals = {r["dimension"]: int(r["total"]) for r in rows}
    return totals.get(-1, 0), np.array([totals.get(d, 0) for d in range(width)], object), max((r["part"] for r in rows), default=0)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, exact: as longs where they fit, else as Python numbers."""
    if max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) * n + max(map(abs, sums), default=0) < _LONG:
        return x * n - sums.astype(np.int64)
    return x.astype(object) * n - sums


def _squared_length(deviations: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row; null beyond the range of a long."""
    if deviations.dtype != object and np.abs(deviations.astype(float)).max(initial=0) ** 2 * deviations.shape[1] < _LONG / 2:
        return (deviations ** 2).sum(axis=1).tolist()
    sums = (sum(int(d) ** 2 for d in row) for row in deviations)
    return [s if s < _LONG else None for s in sums]


def _triangle(matrix: np.ndarray) -> np.ndarray:
    """The triangular factor of a matrix, square also where it has fewer rows than columns."""
    r = np.linalg.qr(matrix, mode="r")
    return np.vstack([r, np.zeros((r.shape[1] - len(r), r.shape[1]))])


def _triangular_factor(fit: DataFrame, width: int, n: int, sums: np.ndarray, last_part: int) -> np.ndarray:
    """The triangular factor of all centred vectors."""

    def reduce(batches):
        factor = np.zeros((width, width))
        for batch in batches:
            factor = _triangle(np.vstack([factor, (_deviations(_matrix(batch.column(0)), n, sums) / n).astype(float)]))
        yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "factor": pa.array([factor.tobytes()], pa.binary())})

    @F.arrow_udf("binary")
    def joined(groups: pa.Array) -> pa.Array:
        return pa.array([_triangle(np.vstack([np.frombuffer(f).reshape(width, width) for f in g.as_py()])).tobytes() for g in groups], pa.binary())

    factors = fit.mapInArrow(reduce, "part int, factor binary")
    while True:
        last_part //= FACTORS_JOINED
        factors = (factors.groupBy(F.floor(F.col("part") / FACTORS_JOINED).cast("int").alias("part"))
                   .agg(F.collect_list("factor").alias("factors")).select("part", joined("factors").alias("factor")))
        if not last_part:
            return np.frombuffer(factors.first()["factor"]).reshape(width, width)


def _identity_error(fit: DataFrame, n: int, whitened, components: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""

    def multiply(batches):
        total = np.zeros((components + 1, components))
        for batch in batches:
            w = whitened(_matrix(batch.column(0)))[1]
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.record_batch({"place": pa.array(range(total.size), pa.int32()), "total": pa.array(total.ravel())})

    total = np.zeros((components + 1) * components)
    for row in fit.mapInArrow(multiply, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        total[row["place"]] = row["total"]
    moments = total.reshape(components + 1, components) / n
    return float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(components)).max())


def whiten(vectors: DataFrame, components: int = 16, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's whitened components, numbered from 1 by falling variance.

    Components are learned from every different vector once. Returns, for each row and
    component: vec_id, component, n (vectors learned from), deviation (squared distance from
    the mean times n squared, exact; null beyond the range of a long), whitened, explained
    (share of the total variance) and identity_error (largest difference between the
    covariance of the whitened vectors and the identity, one value for all rows).

    Vectors that are null or hold null or non-finite entries are left out; shorter vectors are
    filled up with zeros. Components without variance are left out, so equal vectors alone,
    or none, give no rows. Repeated rows stay.
    """
    ship_package(vectors.sparkSession)
    numbers = vectors.select(F.col(vec_id).alias("vec_id"), fixed_point(vector).alias("x")).where(F.col("x").isNotNull())
    width = numbers.agg(F.max(F.size("x"))).first()[0] or 0
    numbers = numbers.withColumn("x", F.concat("x", F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(width) - F.size("x"))))
    fit = materialise(numbers.select("x").distinct())
    n, sums, last_part = _sums(fit, width) if width else (0, np.zeros(0, object), 0)
    squares, directions = principal_directions(_triangular_factor(fit, width, n, sums, last_part), components) if n else (np.zeros(0), np.zeros((0, 0)))
    found = directions.shape[1]
    scaled = directions / np.sqrt(squares[:found] / n) if found else directions

    def whitened(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        deviations = _deviations(x, n, sums)
        return deviations, (deviations / n).astype(float) @ scaled

    error = _identity_error(fit, n, whitened, found) if found else 0.0
    explained = squares[:found] / squares.sum() if found else squares

    def project(batches):
        for batch in batches:
            if batch.num_rows and found:
                deviations, values = whitened(_matrix(batch.column(1)))
                rows = pa.array(np.repeat(np.arange(len(values)), found))
                yield pa.record_batch({
                    "vec_id": batch.column(0).take(rows), "component": pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(values))),
                    "deviation": pa.array(_squared_length(deviations), pa.int64()).take(rows), "whitened": pa.array(values.ravel()),
                    "explained": pa.array(np.tile(explained, len(values)))})

    id_type = numbers.schema["vec_id"].dataType.simpleString()
    return numbers.mapInArrow(project, f"vec_id {id_type}, component int, deviation long, whitened double, explained double").select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
