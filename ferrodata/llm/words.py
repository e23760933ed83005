"""Words, shingles and rolling hashes over whole Arrow columns of text.

Everything works on the UTF-8 bytes of many documents at once, so the cost per
character is a few array operations and no Python object is made per word.
Hashes are Rabin-Karp polynomials modulo 2**64 over random byte codes. The
codes are drawn from a fixed seed, so all tasks and all runs agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that ends a word: space, tab, newline, vertical tab, form feed, return.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
# Every ASCII character but letters and digits, for words without punctuation.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

PIECE_BYTES = 1 << 18
PIECE_ROWS = 4096


class Words(NamedTuple):
    """Words of several texts: hash, row of the text, first and end byte."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about `limit` bytes.

    Yields the first row, the bytes, and the offsets of the texts in them. A
    null is an empty text. A text longer than the limit is a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + PIECE_ROWS, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64, for i below 2**bits."""
    up = np.full(1 << bits, BASE, np.uint64)
    down = np.full(1 << bits, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of each span `codes[start:end]`, wherever the span lies."""
    up, down = _powers(max(16, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def split_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES,
                lower: bool = False) -> Words:
    """All words of the texts: the longest runs of bytes that are no breaks."""
    gap = breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    beyond = np.ones(1, bool)
    starts = np.flatnonzero(~gap & (edge[:-1] | np.concatenate([beyond, gap[:-1]])))
    ends = np.flatnonzero(~gap & (edge[1:] | np.concatenate([gap[1:], beyond]))) + 1
    codes = (LOWER_CODES if lower else BYTE_CODES)[data]
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(span_hashes(codes, starts, ends), rows, starts, ends)


def window_hashes(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of `width` consecutive words of one text, with its first word."""
    starts = np.arange(max(0, len(hashes) - width + 1))
    starts = starts[rows[starts] == rows[starts + width - 1]]
    return span_hashes(hashes, starts, starts + width), starts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct `width`-word shingle hashes of each text, A-Z in lower case.

    A text of fewer words has its whole word sequence as its only shingle; one
    without words has an empty set.
    """
    found = split_words(data, offsets, lower=True)
    shingles, firsts = window_hashes(found.hashes, found.rows, width)
    bounds = np.searchsorted(found.rows, np.arange(len(offsets)))
    cuts = np.searchsorted(firsts, bounds)
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < width))
    whole = dict(zip(short.tolist(), span_hashes(found.hashes, bounds[short], bounds[short + 1])
                     + np.diff(bounds)[short].astype(np.uint64)))
    for row in range(len(offsets) - 1):
        if row in whole:
            yield np.array([whole[row]], np.uint64)
        else:
            yield np.unique(shingles[cuts[row]:cuts[row + 1]])
