"""Document fingerprints that can be added, subtracted and compared.

Every paragraph becomes a wide vector, and a document's fingerprint is their sum
with each lane taken modulo a power of two. So the order of the paragraphs does
not matter, and a paragraph is inserted or deleted by adding or subtracting its
vector, without the rest of the text.

The first lanes hold 64-bit hashes of whole paragraphs: they tell whether two
documents have the same paragraphs. The other lanes hold signed counts of the
paragraph's 8-byte windows, modulo 2**32: they also sum up, and their angle shows
how much text two documents share.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ferrodata.llm.words import mixed, pieces, split_words

EXACT_LANES = 8
COUNT_LANES = 128
WINDOW = 8
PIECE_BYTES = 1 << 18
_BREAKS = np.zeros(256, bool)
_BREAKS[10] = True
_SALTS = np.random.default_rng(31).integers(1, 2**63, EXACT_LANES, dtype=np.uint64)


def vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The exact lanes (64 bits) and count lanes (32 bits) of each text."""
    exact, counts = [np.zeros((0, EXACT_LANES), np.uint64)], [np.zeros((0, COUNT_LANES), np.int32)]
    for _, data, offsets in pieces(column, PIECE_BYTES):
        n = len(offsets) - 1
        found = split_words(data, offsets, _BREAKS)
        bounds = np.searchsorted(found.rows, np.arange(n + 1))
        sums = np.zeros((len(found.hashes) + 1, EXACT_LANES), np.uint64)
        np.cumsum(mixed(found.hashes[:, None] ^ _SALTS), axis=0, out=sums[1:])
        exact.append(sums[bounds[1:]] - sums[bounds[:-1]])

        # Windows that lie within one paragraph; a shorter paragraph is its own window.
        long = found.ends - found.starts >= WINDOW
        step = np.zeros(len(data) + 1, np.int8)
        step[found.starts[long]] += 1
        step[found.ends[long] - WINDOW + 1] -= 1
        at = np.flatnonzero(np.cumsum(step[:-1], dtype=np.int8))
        padded = np.append(data, np.zeros(WINDOW, np.uint8))
        seen = np.ndarray((len(data),), "<u8", padded, strides=(1,))[at]
        lanes = (seen * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)
        rows = np.repeat(np.arange(n), np.diff(offsets))[at]
        size = 2 * COUNT_LANES
        places = np.concatenate([rows * size + lanes.astype(np.int64),
                                 found.rows[~long] * size + (found.hashes[~long] >> np.uint64(56)).astype(np.int64)])
        held = np.bincount(places, minlength=n * size).reshape(n, 2, COUNT_LANES)
        counts.append((held[:, 0] - held[:, 1]).astype(np.int32))
    return np.vstack(exact), np.vstack(counts)


def written(exact: np.ndarray, counts: np.ndarray) -> list[str]:
    """Fingerprints as text."""
    return [base64.b64encode(a.astype("<u8").tobytes() + b.astype("<i4").tobytes()).decode()
            for a, b in zip(exact, counts)]


def read(prints: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Undo `written`."""
    raw = np.frombuffer(b"".join(map(base64.b64decode, prints)), np.uint8)
    raw = raw.reshape(len(prints), EXACT_LANES * 8 + COUNT_LANES * 4)
    return (np.ascontiguousarray(raw[:, :EXACT_LANES * 8]).view("<u8"),
            np.ascontiguousarray(raw[:, EXACT_LANES * 8:]).view("<i4"))


@arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text. Null counts as empty; empty paragraphs do not count."""
    return pa.array(written(*vectors(texts)), pa.string())


def _combined(sign: int):
    @arrow_udf(T.StringType())
    def combine(one: pa.Array, two: pa.Array) -> pa.Array:
        (a, b), (c, d) = read(one.to_pylist()), read(two.to_pylist())
        return pa.array(written(a + c, b + d) if sign > 0 else written(a - c, b - d), pa.string())

    return combine


inserted = _combined(1)
"""Fingerprint of a document after the paragraphs of another fingerprint are added."""

deleted = _combined(-1)
"""Fingerprint of a document after the paragraphs of another fingerprint are taken out."""


@arrow_udf(T.DoubleType())
def likeness(one: pa.Array, two: pa.Array) -> pa.Array:
    """How much text two fingerprints share, from 0 to 1; null if either is null."""
    both = pc.and_(one.is_valid(), two.is_valid())
    (a, b), (c, d) = read(one.filter(both).to_pylist()), read(two.filter(both).to_pylist())
    b, d = b.astype(float), d.astype(float)
    size = np.sqrt((b**2).sum(1) * (d**2).sum(1))
    alike = np.clip((b * d).sum(1) / np.maximum(size, 1e-9), 0, 1)
    alike[(a == c).all(1)] = 1
    out = np.full(len(one), np.nan)
    out[both.to_numpy(zero_copy_only=False)] = alike
    return pa.array(out, mask=np.isnan(out))
