"""Remove passages that already stand in an earlier document.

Every window of `width` consecutive words gets a Rabin-Karp hash. Windows whose
words also start in a document with a smaller id are repeats, and overlapping
repeats merge into maximal intervals of words to remove.

Rows per window would be many times the corpus, so windows travel packed: each
task first settles the repeats among its own documents, and then sends one
compressed record per hash bucket with the windows of the earliest document
only. However often a passage occurs, a bucket holds it once per sending block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ferrodata.llm.words import pieces, split_words, window_hashes

WIDTH = 13
# Words whose repeats a task settles before it sends them on.
BLOCK_WORDS = 250_000
# Bytes of text whose windows meet in one part, about.
PART_BYTES = 8 << 20


def pack(values: np.ndarray) -> bytes:
    """Compress small non-negative integers, one byte plane after the other."""
    return zlib.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Undo `pack`."""
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel().astype(np.int64)


def _groups(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id among the equal hashes, for each element."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.minimum.reduceat(ids[order], firsts)
    out = np.empty_like(ids)
    out[order] = np.repeat(least, np.diff(np.append(firsts, len(hashes))))
    return out


def _marks(ids: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """One row per document: its repeated windows' first words."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    cuts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else []
    for a, b in zip(cuts, np.append(cuts[1:], len(ids)).astype(int)):
        yield int(ids[a]), places[a:b].astype("<i4").tobytes()


def _packed_windows(width: int, buckets: int):
    """Task side: settle repeats within a block, pack the rest by bucket."""
    columns = ["bucket", "doc_id", "windows", "ids", "places"]

    def flush(hashes, ids, places):
        hashes, ids, places = map(np.concatenate, (hashes, ids, places))
        if not len(hashes):
            return
        order = np.argsort(ids, kind="stable")
        hashes, ids, places = hashes[order], ids[order], places[order]
        repeat = _groups(hashes, ids) != ids
        rows = [(doc % buckets, doc, None, None, at) for doc, at in _marks(ids[repeat], places[repeat])]
        hashes, ids, places = hashes[~repeat], ids[~repeat], places[~repeat]
        bucket = (hashes % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for k in range(buckets):
            part = order[cuts[k]:cuts[k + 1]]
            if len(part):
                step = np.diff(ids[part], prepend=0)
                step[0] = 0
                rise = np.where(step > 0, places[part], np.diff(places[part], prepend=0))
                rows.append((k, int(ids[part[0]]), hashes[part].tobytes(), pack(step), pack(rise)))
        for at in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows[at:at + 1000]), (
                    pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], columns)

    def run(batches):
        held, size = ([], [], []), 0
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in pieces(batch.column(1)):
                found = split_words(data, offsets)
                hashes, starts = window_hashes(found.hashes, found.rows, width)
                rows = found.rows[starts]
                begins = np.searchsorted(found.rows, np.arange(len(offsets)))
                for kept, more in zip(held, (hashes, doc_ids[first + rows], starts - begins[rows])):
                    kept.append(more)
                size += len(hashes)
                if size >= BLOCK_WORDS:
                    yield from flush(*held)
                    held, size = ([], [], []), 0
        if size:
            yield from flush(*held)
        # The worker lives on; what it no longer uses goes back to the machine.
        pa.default_memory_pool().release_unused()

    return run


def _bucket_repeats(parts: int):
    """Bucket side: find windows of different blocks that are equal, and pack them by document."""

    def find(group: pd.DataFrame) -> pd.DataFrame:
        ids, places = _repeats(group)
        part = ids % parts
        order = np.lexsort((places, ids, part))
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        rows = [(k, ids[order[a:b]].tobytes(), places[order[a:b]].astype("<i4").tobytes())
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pd.DataFrame(rows, columns=["part", "ids", "places"])

    return find


def _by_document(group: pd.DataFrame) -> pd.DataFrame:
    """One row per document with all its repeated windows."""
    ids = np.frombuffer(b"".join(group["ids"]), np.int64)
    places = np.frombuffer(b"".join(group["places"]), "<i4")
    return pd.DataFrame(_marks(ids, places), columns=["doc_id", "places"])


def _repeats(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    settled = group["windows"].isna()
    known = [np.frombuffer(x, "<i4") for x in group["places"][settled]]
    rows = [(np.repeat(group["doc_id"][settled].to_numpy(np.int64), [len(x) for x in known]), np.concatenate([*known, []]))]
    hashes, ids, places = [], [], []
    for row in group[~settled].itertuples():
        step, rise = unpack(row.ids), unpack(row.places)
        total = np.cumsum(rise)
        new = np.flatnonzero(step > 0)
        base = np.zeros(len(step), np.int64)
        base[new] = np.diff(np.concatenate([[0], total[new] - rise[new]]))
        hashes.append(np.frombuffer(row.windows, np.uint64))
        ids.append(row.doc_id + np.cumsum(step))
        places.append(total - np.cumsum(base))
    if hashes:
        hashes, ids, places = map(np.concatenate, (hashes, ids, places))
        repeat = _groups(hashes, ids) != ids
        rows.append((ids[repeat], places[repeat]))
    return np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]).astype(np.int64)


def repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Windows of `docs` (doc_id, text) that also start in a document with a smaller id.

    Returns one row per document that has any: doc_id and `places`, the first words
    of these windows as little-endian 32-bit numbers.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    buckets = 3 * parts
    packed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _packed_windows(width, buckets),
        "bucket int, doc_id long, windows binary, ids binary, places binary")
    return (packed.groupBy("bucket").applyInPandas(_bucket_repeats(parts), "part int, ids binary, places binary")
            .groupBy("part").applyInPandas(_by_document, "doc_id long, places binary"))


def _cut(width: int):
    @arrow_udf("struct<kept_text string, n_words bigint, n_removed bigint, removed array<struct<start:int,end:int>>>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept, totals, removed, spans = [], [], [], []
        for text, found in zip(texts, places):
            words = text.as_py().encode().split() if text.is_valid else []
            ranges = []
            gone = 0
            if found.is_valid and len(words):
                at = np.unique(np.frombuffer(found.as_py(), "<i4"))
                at = at[at + width <= len(words)]
                breaks = np.flatnonzero(np.diff(at) > width)
                ranges = list(zip(at[np.append(0, breaks + 1)].tolist(),
                                  (at[np.append(breaks, -1)] + width).tolist())) if len(at) else []
                left, last = [], 0
                for start, end in ranges:
                    left += words[last:start]
                    gone += end - start
                    last = end
                totals.append(len(words))
                words = left + words[last:]
            else:
                totals.append(len(words))
            kept.append(b" ".join(words).decode())
            removed.append(gone)
            spans.append([{"start": a, "end": b} for a, b in ranges])
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            ["kept_text", "n_words", "n_removed", "removed"])

    return cut


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut from each document the passages that earlier documents hold.

    `docs` has doc_id (integer), text and any other columns, which stay. Added
    (and replaced, if the input has them): `kept_text`, the remaining words
    joined by single spaces; `n_words`; `n_removed`; `removed`, the maximal word
    intervals cut out, end exclusive. Words are runs without ASCII white space.

    Repeats are judged on the input, not on what is left. A passage repeated
    within one document only stays. Texts that are null or shorter than a
    window lose nothing. Rows without doc_id take no part and keep their text.
    Copies of a row lose the same words; if two rows share an id but not the
    text, the intervals found in either are cut from both.
    """
    found = repeated_windows(docs, width).select(F.col("doc_id").alias("_repeats_id"), F.col("places").alias("_repeats_at"))
    joined = docs.join(found.hint("shuffle_hash"), docs["doc_id"] == found["_repeats_id"], "left")
    joined = joined.withColumn("_repeats_cut", _cut(width)("text", "_repeats_at"))
    added = ["kept_text", "n_words", "n_removed", "removed"]
    return joined.select(*[docs[c] for c in docs.columns if c not in added],
                         *[F.col("_repeats_cut")[c].alias(c) for c in added])
