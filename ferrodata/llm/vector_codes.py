"""Compress vectors to one short code per part, by integer k-means that skips most distances.

Vectors are cut into equal parts, and each part is named by the nearest entry of
its part's codebook. All arithmetic is on integers, so every run gives the same codes.

Between rounds only a few distances change enough to matter. So each part keeps
its closest entries with a lower bound on the distance to each, in order, and one
outer bound for all other entries. When entries move, the bounds shrink by as
much. An entry whose bound still lies beyond the distance to the part's own entry
is skipped. The rest are uncertain and measured in whole numbers. How many
entries are kept is fitted to how many the last round needed.

The bounds are stored with the vectors after each round, so a lost executor
repeats its share of one round only. The driver holds the codebooks and nothing
that grows with the vectors.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrodata.session import fits_broadcast, work_path, write_and_read

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Integer components are held within this size, so that distances stay exact.
LARGEST = 1 << 23
# Closest entries kept with a bound of their own: at first, and at least.
CLOSEST = 16
LEAST_CLOSEST = 4
# Share of parts that the kept entries should settle in the next round.
SETTLED = 0.99
ROWS_AT_ONCE = 4_096

STATE = "vec_id long, label string, vector binary, closest binary, bounds binary, depth binary, code binary, error long"


class Bounds(NamedTuple):
    """What is known of some parts: closest entries, lower bounds of these and of all others."""

    closest: np.ndarray
    lower: np.ndarray
    outer: np.ndarray


def squared_distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each entry."""
    peak = max(int(np.abs(vectors).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Floating-point products are fast, and exact up to 2**53.
    kind = np.float64 if 4 * vectors.shape[1] * peak * peak < 1 << 53 else np.int64
    x, c = vectors.astype(kind), entries.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)


def _between(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to the entry beside it."""
    return ((vectors - entries) ** 2).sum(1)


def measure_all(vectors: np.ndarray, entries: np.ndarray, keep: int) -> tuple[Bounds, np.ndarray]:
    """Bounds and smallest squared distances from all distances; ties go to the lower entry."""
    squares = squared_distances(vectors, entries)
    order = np.argsort(squares, axis=1, kind="stable")
    found = np.take_along_axis(squares, order, 1)
    far = np.sqrt(found[:, keep]) if keep < len(entries) else np.full(len(vectors), np.inf)
    return Bounds(order[:, :keep], np.sqrt(found[:, :keep]), far), found[:, 0]


def measure_uncertain(vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray,
                      known: Bounds) -> tuple[Bounds, np.ndarray, np.ndarray]:
    """The new nearest entries after each entry moved by `moved`.

    Returns new bounds with the nearest entry first, the squared distances to it,
    and how many kept entries each part needed (one more than are kept, if all
    distances had to be measured).
    """
    keep = known.closest.shape[1]
    closest = known.closest
    lower = known.lower - moved[closest]
    outer = known.outer - moved.max(initial=0)
    own = _between(vectors, entries[closest[:, 0]])
    reach = np.sqrt(own) * (1 + 1e-9)
    lower[:, 0] = np.sqrt(own)
    squares = np.full(closest.shape, np.iinfo(np.int64).max)
    squares[:, 0] = own
    row, place = np.nonzero(lower[:, 1:] <= reach[:, None])
    place += 1
    squares[row, place] = _between(vectors[row], entries[closest[row, place]])
    lower[row, place] = np.sqrt(squares[row, place])
    depth = np.ones(len(vectors), np.int64)
    np.maximum.at(depth, row, place + 1)

    best = squares.min(1)
    winner = np.where(squares == best[:, None], closest, len(entries)).min(1)
    order = np.argsort(np.where(closest == winner[:, None], -np.inf, lower), axis=1, kind="stable")
    closest, lower = np.take_along_axis(closest, order, 1), np.take_along_axis(lower, order, 1)

    open_rows = np.flatnonzero(outer <= reach)
    if len(open_rows):
        fresh, best[open_rows] = measure_all(vectors[open_rows], entries, keep)
        closest[open_rows], lower[open_rows], outer[open_rows] = fresh
        depth[open_rows] = keep + 1
    return Bounds(closest, lower, outer), best, depth


def _matrix(column: pa.Array, kind, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)


def _rounded_down(bounds: np.ndarray) -> np.ndarray:
    return np.nextafter(bounds.astype(np.float32), np.float32(-np.inf))


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _assign(codebooks: np.ndarray, moved: np.ndarray | None, keep: int, kept_before: int):
    """Task side of one round: the nearest entry of every part. Without `moved`, all distances are measured."""
    parts, entries, width = codebooks.shape

    def some_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = len(batch)
        vectors = _matrix(batch.column("vector"), "<i4", n).reshape(n, parts, width).astype(np.int64)
        if moved is not None:
            closest = _matrix(batch.column("closest"), "<u2", n).reshape(n, parts, kept_before)[:, :, :keep].astype(int)
            stored = _matrix(batch.column("bounds"), "<f4", n).reshape(n, parts, kept_before + 1).astype(float)
            # An entry no longer kept joins the others, whose bound falls to the least of theirs.
            lower, outer = stored[:, :, :keep], stored[:, :, keep:].min(2)
        out = [np.zeros((n, parts, keep), "<u2"), np.zeros((n, parts, keep + 1), "<f4"),
               np.zeros((n, parts), "<u2"), np.zeros((n, parts), np.uint8)]
        error = np.zeros(n, np.int64)
        for p in range(parts):
            if moved is None:
                bounds, best = measure_all(vectors[:, p], codebooks[p], keep)
                depth = np.full(n, keep + 1)
            else:
                bounds, best, depth = measure_uncertain(vectors[:, p], codebooks[p], moved[p],
                                                        Bounds(closest[:, p], lower[:, p], outer[:, p]))
            out[0][:, p] = bounds.closest
            out[1][:, p] = _rounded_down(np.column_stack([bounds.lower, bounds.outer]))
            out[2][:, p] = depth
            out[3][:, p] = bounds.closest[:, 0]
            error += best
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("vec_id", "label", "vector")), *map(_binary, out), pa.array(error)],
            ["vec_id", "label", "vector", "closest", "bounds", "depth", "code", "error"])

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                yield some_rows(batch.slice(at, ROWS_AT_ONCE))

    return run


def _sums(parts: int, entries: int, width: int, deepest: int):
    """Task side: per part and entry, how many vectors chose it and the sum of their parts.

    Rows with a null entry count instead how many parts needed `depth` entries.
    """

    def run(batches):
        counts = np.zeros((parts, entries), np.int64)
        sums = np.zeros((parts, entries, width), np.int64)
        depths = np.zeros(deepest + 1, np.int64)
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            vectors = _matrix(batch.column("vector"), "<i4", n).reshape(n, parts, width)
            codes = _matrix(batch.column("code"), np.uint8, n)
            depths += np.bincount(_matrix(batch.column("depth"), "<u2", n).ravel(), minlength=deepest + 1)
            for p in range(parts):
                counts[p] += np.bincount(codes[:, p], minlength=entries)
                for i in range(width):
                    # Sums of a batch stay below 2**53, so they are exact.
                    sums[p, :, i] += np.bincount(codes[:, p], vectors[:, p, i], entries).astype(np.int64)
        part, entry = np.nonzero(counts)
        depth = np.flatnonzero(depths)
        none = [None] * len(depth)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*part.tolist(), *none], pa.int32()), pa.array([*entry.tolist(), *none], pa.int32()),
             pa.array([*[None] * len(part), *depth.tolist()], pa.int32()),
             pa.array([*counts[part, entry].tolist(), *depths[depth].tolist()], pa.int64()),
             pa.array([*sums[part, entry].tolist(), *none], pa.list_(pa.int64()))],
            ["part", "entry", "depth", "n", "sums"])

    return run


def _next_codebooks(state: DataFrame, codebooks: np.ndarray, keep: int) -> tuple[np.ndarray, int]:
    """The codebooks moved to the means of their parts, and how many closest entries to keep."""
    parts, entries, width = codebooks.shape
    found = (state.select("vector", "code", "depth")
             .mapInArrow(_sums(parts, entries, width, keep + 1), "part int, entry int, depth int, n long, sums array<long>")
             .groupBy("part", "entry", "depth")
             .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
             .collect())
    moved = codebooks.copy()
    depths = np.zeros(keep + 2, np.int64)
    for row in found:
        if row.depth is not None:
            depths[row.depth] = row.n
        else:
            moved[row.part, row.entry] = [total // row.n for total in row.sums]
    enough = int(np.searchsorted(np.cumsum(depths), SETTLED * depths.sum()))
    return moved, min(keep, max(LEAST_CLOSEST, enough))


def _integers(vector):
    """The vector's components times SCALE, rounded down, as little-endian 32-bit numbers."""

    @F.arrow_udf("binary")
    def integers(vectors: pa.Array) -> pa.Array:
        values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
        return _binary(np.clip(values, -LARGEST, LARGEST).astype("<i4").reshape(len(vectors), -1))

    return integers(vector)


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Code the vectors of `vectors` (vec_id, embedding, label) by their nearest codebook entries.

    Returns a table of vec_id, label, `code` (one byte per part) and `error` (squared
    distance to the coded vector, in units of 1/SCALE), and the codebooks as integers
    by part, entry and position. Each codebook starts from the vectors with the
    smallest vec_id; at most 256 `entries` fit a code. Other columns are ignored.

    Vectors that are null, empty or hold null or non-finite components take no part,
    nor do those of another length than the first one's. If the length is no multiple
    of `parts`, the last part is filled up with zeros. With fewer vectors than entries,
    all are entries. Repeated rows are coded alike, each with a row of its own. Rows
    without vec_id come last. Components beyond 8192 count as 8192. No vectors give an
    empty table and empty codebooks.
    """
    spark = vectors.sparkSession
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    first = F.asc_nulls_last("vec_id")
    usable = (vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & fine)
              .select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding"))
    leading = usable.orderBy(first, "embedding").select(F.size("embedding").alias("n")).first()
    length = leading.n if leading else parts
    filled = F.concat("embedding", F.array_repeat(F.lit(0).cast("double"), -length % parts))
    state = (usable.where(F.size("embedding") == length)
             .select("vec_id", "label", _integers(filled).alias("vector")))
    start = usable.where(F.size("embedding") == length).orderBy(first, "embedding").limit(entries)
    rows = [np.frombuffer(r.vector, "<i4") for r in start.select(_integers(filled).alias("vector")).collect()]
    width = -(-length // parts)
    codebooks = np.array(rows, np.int64).reshape(len(rows), parts, width).transpose(1, 0, 2)

    keep = before = min(CLOSEST, len(rows))
    moved = None
    for number in range(rounds + 1):
        state = write_and_read(state.mapInArrow(_assign(codebooks, moved, keep, before), STATE),
                               work_path(spark, f"vector-codes-{number}"))
        if number < rounds and len(rows):
            before = keep
            # A first round that measured everything says nothing yet about how many entries are needed.
            after, fitted = _next_codebooks(state, codebooks, keep)
            keep = fitted if number else keep
            moved = np.sqrt(((after - codebooks) ** 2).sum(2))
            codebooks = after
    return state.select("vec_id", "label", "code", "error"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add `label_error`, the errors summed over all rows with the same label; rows without one count together."""
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    side = F.broadcast(totals) if fits_broadcast(totals) else totals
    return coded.join(side, F.col("label").eqNullSafe(F.col("of_label")), "left").drop("of_label")
