"""Exact search for the vectors with the highest inner product.

Vectors are stored in tiles, one row of the tile for each dimension. A block of queries
goes through a tile some dimensions at a time. What the dimensions still to come can add
is at most the product of the two remaining lengths, so pairs that cannot reach their
query's fifth best score any more are dropped, and only the others are carried on.

Each tile meets each block of queries once. Blocks are copied to the tiles by an ordinary
join, so neither side has to fit into one machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.runtime import materialise, ship_package
from ratebook.llm.vector_columns import finite_vectors

#: Numbers in a tile, so that it takes the same memory at any number of dimensions.
TILE_NUMBERS = 1 << 21
SLICE_ROWS = 1 << 12
QUERY_ROWS = 1 << 10
DIMENSIONS = 16
#: Pairs are carried on one by one, no longer as a matrix, once so few are left.
FEW = 1 / 16
_LONG = np.iinfo(np.int64)
_PART_BITS = 40

_TILES = "part int, tile int, first_row long, size int, wide boolean, ids array<long>, asks array<int>, numbers binary"
_TILE_SCHEMA = pa.schema([
    ("part", pa.int32()), ("tile", pa.int32()), ("first_row", pa.int64()), ("size", pa.int32()), ("wide", pa.bool_()),
    ("ids", pa.list_(pa.int64())), ("asks", pa.list_(pa.int32())), ("numbers", pa.binary())])
_QUERY_SCHEMA = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("size", pa.int32()), ("wide", pa.bool_()), ("numbers", pa.binary())])
_FOUND_SCHEMA = pa.schema([("row", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _stored(numbers: np.ndarray, wide: bool) -> bytes:
    return numbers.astype("<i8" if wide else "<i2").tobytes()


def _loaded(content: bytes, wide: bool, shape: tuple[int, int]) -> np.ndarray:
    return np.frombuffer(content, "<i8" if wide else "<i2").reshape(shape)


def _tiles(vectors: DataFrame, scale: float) -> DataFrame:
    """Tiles of fixed-point vectors of one length, in ascending id order, null ids last."""

    def build(batches):
        part, waiting, counts = TaskContext.get().partitionId(), {}, [0, 0]

        def tile(size: int, wide: bool) -> pa.RecordBatch:
            ids, asks, numbers = (np.concatenate(c) for c in zip(*waiting.pop((size, wide))))
            known = np.array([i is not None for i in ids])
            order = np.append(np.flatnonzero(known)[np.argsort(ids[known].astype(np.int64), kind="stable")], np.flatnonzero(~known))
            row = (part, counts[0], (part << _PART_BITS) + counts[1], size, wide, ids[order].tolist(),
                   np.flatnonzero(asks[order]).tolist(), _stored(numbers[order].T, wide))
            counts[0], counts[1] = counts[0] + 1, counts[1] + len(ids)
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _TILE_SCHEMA)], schema=_TILE_SCHEMA)

        for batch in batches:
            ids = np.array([*batch.column(0).to_pylist(), None], object)[:-1]
            asks = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for rows, values in finite_vectors(batch.column(2)):
                numbers = np.clip(np.floor(scale * values), _LONG.min, _LONG.max - 1023).astype(np.int64)
                large = (np.abs(numbers.astype(float)) > 32767).any(axis=1)
                for wide in (False, True):
                    if len(chosen := np.flatnonzero(large == wide)):
                        key = (values.shape[1], wide)
                        waiting.setdefault(key, []).append((ids[rows[chosen]], asks[rows[chosen]], numbers[chosen]))
                        if sum(len(c[0]) for c in waiting[key]) * max(key[0], 1) >= TILE_NUMBERS:
                            yield tile(*key)
        for key in list(waiting):
            yield tile(*key)

    return vectors.mapInArrow(build, _TILES)


def _queries(tiles: DataFrame) -> DataFrame:
    """The vectors that search, one in a row."""

    def pick(batches):
        for batch in batches:
            for t in batch.to_pylist():
                asks = t["asks"]
                numbers = _loaded(t["numbers"], t["wide"], (t["size"], len(t["ids"])))[:, asks].T
                yield pa.record_batch([
                    pa.array([t["first_row"] + a for a in asks], pa.int64()), pa.array([t["ids"][a] for a in asks], pa.int64()),
                    pa.array([t["size"]] * len(asks), pa.int32()), pa.array([t["wide"]] * len(asks)),
                    pa.array([_stored(v, t["wide"]) for v in numbers], pa.binary())], schema=_QUERY_SCHEMA)

    return tiles.where(F.size("asks") > 0).mapInArrow(pick, "row long, id long, size int, wide boolean, numbers binary")


def _rest_lengths(numbers: np.ndarray) -> np.ndarray:
    """Length of each column from every block of dimensions on, rounded up."""
    squares = np.add.reduceat(numbers.astype(float) ** 2, np.arange(0, len(numbers), DIMENSIONS), axis=0)
    return np.vstack([np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1]) * (1 + 1e-6), np.zeros(numbers.shape[1])])


def promising_pairs(queries: np.ndarray, tile: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, column, score) of all pairs whose inner product reaches the query's ``least``.

    Both matrices have one row for each dimension and hold whole numbers.
    """
    if not len(queries):
        q, c = np.nonzero(np.broadcast_to((least <= 0)[:, None], (queries.shape[1], tile.shape[1])))
        return q, c, np.zeros(len(q))
    rest_q, rest_c = _rest_lengths(queries), _rest_lengths(tile)
    # Every partial sum is at most the product of the lengths, so it is exact in this type.
    longest = rest_q[0].max(initial=0) * rest_c[0].max(initial=0)
    if longest >= 2 ** 53:
        return _exact_pairs(queries, tile, least)
    kind = np.float32 if longest < 2 ** 23 else np.float64
    queries, tile, rest_q, rest_c = (a.astype(kind) for a in (queries, tile, rest_q, rest_c))
    slack = kind(1 + 1e-5)
    scores, pairs = np.zeros((queries.shape[1], tile.shape[1]), kind), None
    for block, start in enumerate(range(0, len(queries), DIMENSIONS), 1):
        dims = slice(start, start + DIMENSIONS)
        if pairs is None:
            scores += queries[dims].T @ tile[dims]
            alive = scores + np.multiply.outer(rest_q[block] * slack, rest_c[block]) >= least[:, None]
            if np.count_nonzero(alive) <= FEW * alive.size:
                q, c = np.nonzero(alive)
                pairs = q, c, scores[q, c]
        else:
            q, c, found = pairs
            found = found + np.einsum("ij,ij->j", queries[dims][:, q], tile[dims][:, c])
            alive = found + rest_q[block][q] * slack * rest_c[block][c] >= least[q]
            pairs = q[alive], c[alive], found[alive]
    if pairs is None:
        q, c = np.nonzero(scores >= least[:, None])
        pairs = q, c, scores[q, c]
    return pairs


def _exact_pairs(queries: np.ndarray, tile: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for numbers too large for doubles; scores end at the limits of a long."""
    columns, found = tile.astype(object), []
    for i, query in enumerate(queries.T.astype(object)):
        scores = np.array([min(max(s, _LONG.min), _LONG.max) for s in query @ columns], np.int64)
        chosen = np.flatnonzero(scores >= least[i])
        found.append((np.full(len(chosen), i), chosen, scores[chosen]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _best(q: np.ndarray, c: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, the smaller column first among equals."""
    order = np.lexsort((c, -scores, q))
    starts = np.flatnonzero(np.diff(q[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]


def _least_scores(queries: np.ndarray, k: int) -> np.ndarray:
    """A score that ``k`` other vectors reach for sure: the ``k``-th best among the queries themselves."""
    n = queries.shape[1]
    lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=0))
    if n <= k or lengths.max() ** 2 >= 2 ** 53:
        return np.full(n, -np.inf)
    scores = queries.T.astype(float) @ queries.astype(float)
    np.fill_diagonal(scores, -np.inf)
    return np.partition(scores, n - k, axis=1)[:, n - k]


def search_tile(queries: np.ndarray, query_rows: np.ndarray, tile: np.ndarray, first_row: int, least: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, column, score) of each query's ``k`` best columns of a tile, its own row left out.

    May leave out columns below ``least``, which rises from slice to slice.
    """
    kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    least = least.copy()
    for start in range(0, tile.shape[1], SLICE_ROWS):
        q, c, scores = promising_pairs(queries, tile[:, start:start + SLICE_ROWS], least)
        c = c + start
        other = query_rows[q] != first_row + c
        kept = tuple(np.append(a, b[other].astype(np.int64)) for a, b in zip(kept, (q, c, scores)))
        best = _best(*kept, k)
        kept = tuple(a[best] for a in kept)
        full = np.flatnonzero(np.bincount(kept[0], minlength=len(least)) == k)
        lowest = np.full(len(least), np.inf)
        np.minimum.at(lowest, kept[0], kept[2])
        least[full] = np.maximum(least[full], lowest[full])
    return kept


def top_matches(vectors: DataFrame, asks: Column, k: int = 5, scale: float = 256, vec_id: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each vector that fulfils ``asks``.

    Returns query_id, rank (from 1), vec_id and score; fewer ranks if there are fewer other
    vectors. Entries count as ``floor(scale * entry)``, limited to the range of a long, and
    scores are exact. Ties go to the smaller id, null ids last.

    Vectors that are null or hold null or non-finite entries take no part. A shorter vector
    counts as filled up with zeros. Rows are vectors of their own even where ids repeat: each
    asks for itself, and the other rows with its id are candidates.
    """
    ship_package(vectors.sparkSession)
    chosen = vectors.select(F.col(vec_id).cast("long").alias("id"), asks.cast("boolean").alias("asks"), F.col(vector).alias("vector"))
    tiles = materialise(_tiles(chosen, scale))
    size = tiles.agg(F.max("part"), F.max("tile"), F.sum(F.size("asks"))).first()
    per_part, places, groups = (size[1] or 0) + 1, ((size[0] or 0) + 1) * ((size[1] or 0) + 1), -(-(size[2] or 0) // QUERY_ROWS)
    blocks = (_queries(tiles).groupBy("size", "wide", F.pmod(F.xxhash64("row"), F.lit(max(groups, 1))).alias("block"))
              .agg(F.collect_list(F.struct("row", "id", "numbers")).alias("queries"))
              .select(F.struct("size", "wide", "queries").alias("asking"), F.explode(F.sequence(F.lit(0), F.lit(places - 1))).alias("place")))
    pairs = tiles.withColumn("place", F.col("part") * per_part + F.col("tile")).join(blocks.hint("merge"), "place")

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                t = {name: batch.column(name)[i] for name in batch.schema.names}
                asking = t["asking"].as_py()
                rows, ids = (np.array([q[f] for q in asking["queries"]], object) for f in ("row", "id"))
                queries = np.stack([_loaded(q["numbers"], asking["wide"], (1, asking["size"]))[0] for q in asking["queries"]], axis=1)
                tile = _loaded(t["numbers"].as_buffer(), t["wide"].as_py(), (t["size"].as_py(), len(t["ids"])))
                shared = min(len(queries), len(tile))
                q, c, scores = search_tile(queries[:shared], rows.astype(np.int64), tile[:shared], t["first_row"].as_py(),
                                           _least_scores(queries, k), k)
                yield pa.record_batch([pa.array(rows[q], pa.int64()), pa.array(ids[q], pa.int64()), t["ids"].values.take(pa.array(c)),
                                       pa.array(scores, pa.int64())], schema=_FOUND_SCHEMA)

    found = pairs.select("first_row", "size", "wide", "ids", "numbers", "asking").mapInArrow(
        search, "row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
