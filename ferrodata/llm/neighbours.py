"""Approximate nearest neighbours by counting collisions of single projections.

Every vector is projected on a set of random lines, and each line keeps its
values in a sorted array. A query opens a window around its own value on every
line. A vector inside a window collides with the query there, and near vectors
collide on more lines. Vectors that collide often enough are verified with their
true distance. If the neighbours found lie farther than the windows vouch for, all
windows grow by a factor (virtual rehashing) and counting goes on.

The vectors are dealt into blocks with arrays of their own. Every block of queries
meets every block of vectors in one task, and the best of each are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEAREST = 10
LINES = 192
# Half a window's width, in distances that the windows vouch for.
WIDTH = 1.3
GROWTH = 1.03
# The first windows vouch for this share of the distance at which neighbours are known by then.
START = 0.9
# Standard deviations below the expected collisions at which a vector is still verified.
SLACK = 1.5
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096


def _normal(x: float) -> float:
    from math import erf, sqrt

    return erf(x / sqrt(2))


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 5):
        self.vectors = vectors
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        values = (vectors @ self.lines).T
        self.order = np.argsort(values, axis=1).astype(np.int32)
        self.values = np.take_along_axis(values, self.order, axis=1)
        share = _normal(WIDTH)
        self.least = lines * share - SLACK * np.sqrt(lines * share * (1 - share))

    def search(self, query: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of about the `nearest` nearest vectors, and of all others verified."""
        n = len(self.vectors)
        at = query @ self.lines
        distance = np.full(n, np.nan)
        # Start a little below the distances of vectors that have the closest values on the lines.
        middle = [int(np.searchsorted(v, x)) for v, x in zip(self.values, at)]
        some = np.unique(np.concatenate([o[max(0, m - 1):m + 1] for o, m in zip(self.order, middle)]))
        distance[some] = np.sqrt(((self.vectors[some] - query) ** 2).sum(1))
        radius = max(START * np.sort(distance[some])[min(nearest, len(some)) - 1], 1e-9)
        low = high = np.array(middle)
        counts = np.zeros(n, np.int32)
        while True:
            new_low = np.array([np.searchsorted(v, x - WIDTH * radius) for v, x in zip(self.values, at)])
            new_high = np.array([np.searchsorted(v, x + WIDTH * radius, "right") for v, x in zip(self.values, at)])
            new_low, new_high = np.minimum(new_low, low), np.maximum(new_high, high)
            grown = np.concatenate([part for o, a, b, c, d in zip(self.order, new_low, low, high, new_high)
                                    for part in (o[a:b], o[c:d])])
            counts += np.bincount(grown, minlength=n).astype(np.int32)
            low, high = new_low, new_high
            verify = np.flatnonzero((counts >= self.least) & np.isnan(distance))
            distance[verify] = np.sqrt(((self.vectors[verify] - query) ** 2).sum(1))
            found = np.flatnonzero(~np.isnan(distance))
            if len(found) == n:
                break
            if len(found) >= nearest and np.partition(distance[found], nearest - 1)[nearest - 1] <= radius:
                break
            radius *= GROWTH
        return found, distance[found]


def _block_search(nearest: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(vectors) and len(queries):
            size = len(vectors.column("vector")[0])
            read = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().astype(float).reshape(-1, size)
            index = CollisionIndex(read(vectors))
            ids = vectors.column("vec_id").to_numpy()
            for query_id, query in zip(queries.column("vec_id").to_numpy(), read(queries)):
                rows, distance = index.search(query, nearest + 1)
                keep = ids[rows] != query_id
                rows, distance = ids[rows[keep]], distance[keep]
                best = np.lexsort((rows, distance))[:nearest]
                for column, values in zip(out, (np.full(len(best), query_id), rows[best], distance[best])):
                    column.append(values)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table([pa.array(np.concatenate(c) if c else np.zeros(0, k)) for c, k in zip(out, kinds)],
                        names=["query_id", "vec_id", "score"])

    return search


def usable(vector) -> F.Column:
    """True for a vector without null, infinite or NaN components and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The vectors with the smallest Euclidean distance to each query.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and `score`, the distance in double precision; ties go to the smaller
    vec_id. A query's own vec_id is no neighbour of it. Queries with fewer
    candidates get all of them.

    Rows with a null id, and vectors that are null, zero or hold null or
    non-finite components, take no part. Only vectors of equal length are
    compared. Repeated rows count once.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                .select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).distinct()
                .withColumn("length", F.size("vector")))

    vectors, queries = clean(vectors), clean(queries)
    blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    mine = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("block", mine(blocks)).withColumn("query_block", every(query_blocks))
    right = queries.withColumn("query_block", mine(query_blocks)).withColumn("block", every(blocks))
    keys = ["length", "block", "query_block"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(_block_search(nearest), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
