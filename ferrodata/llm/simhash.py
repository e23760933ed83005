"""Find near copies by the Hamming distance of SimHash fingerprints.

A fingerprint holds the majority bit of all shingle hashes of a text, so similar
texts differ in few bits. Documents link when their fingerprints do.

Equal fingerprints are one node. Two nodes within the allowed distance agree on
some parts of their bits, so only nodes that agree there meet. Where they meet, each
has a row of distances to reference fingerprints (pivots), computed once. By the
triangle inequality no such distance can differ by more than the pair's own, so the
rows discard a pair by their greatest difference; the survivors are verified.

A meeting point hands over one link per node, not one per pair: nodes already
tied to each other are not compared again. So thousands of near copies cost little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ferrodata.llm.components import connected_components, look_up
from ferrodata.session import shared_dir

WIDTH = 3
MOST_BITS = 2
SEED = 42
PIVOTS = np.random.default_rng(13).integers(0, 2**64, 16, np.uint64)
SPACE = re.compile(rb"[\x20\x09-\x0D]")
TEXT_BYTES_AT_ONCE = 1 << 20
PAIRS_AT_ONCE = 1 << 20
# Nodes that meet in one task, about.
NODES_AT_ONCE = 500_000


def _shingles(text: bytes, width: int) -> Iterator[list[bytes]]:
    """All runs of `width` words, joined by spaces, some at a time. Fewer words are one shingle."""
    at, held, found = 0, [], False
    while at < len(text):
        cut = SPACE.search(text, at + TEXT_BYTES_AT_ONCE)
        end = cut.start() if cut else len(text)
        words = held + text[at:end].split()
        if len(words) >= width:
            found = True
            yield list(map(b" ".join, zip(*(words[i:] for i in range(width)))))
        held = words[max(0, len(words) - width + 1):]
        at = end
    if held and not found:
        yield [b" ".join(held)]


def majority_bits(text: str | None, width: int = WIDTH) -> int:
    """The SimHash fingerprint of a text, A-Z in lower case; 0 without words."""
    total, ones = 0, np.zeros(64, np.int64)
    for some in _shingles((text or "").encode().lower(), width):
        hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in some], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(some)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(width: int = WIDTH):
    """Column function: the fingerprint of a text as a signed 64-bit number."""

    @arrow_udf("bigint")
    def bits(texts: pa.Array) -> pa.Array:
        found = np.array([majority_bits(text.as_py(), width) for text in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return bits


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def meeting_masks(most_bits: int) -> list[int]:
    """Bit masks such that two fingerprints within `most_bits` agree on all bits of one mask."""
    edges = np.linspace(0, 64, most_bits + 4).astype(int)
    parts = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [sum(some) for some in combinations(parts, 3)]


def _tie(label: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Give linked nodes, and all that have their labels, the smallest label among them."""
    while len(one):
        low = np.minimum(label[one], label[two])
        lower = np.arange(len(label))
        np.minimum.at(lower, label[one], low)
        np.minimum.at(lower, label[two], low)
        label = lower[label]
        open_pairs = label[one] != label[two]
        one, two = one[open_pairs], two[open_pairs]
    return label


def near_groups(bits: np.ndarray, blocks: np.ndarray, most_bits: int) -> np.ndarray:
    """For each fingerprint, the first one that is linked to it by steps within its block.

    `blocks` is sorted. A step is a pair of at most `most_bits` differing bits.
    """
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    # Within a block, by distance to the first pivot: partners are close behind.
    order = np.lexsort((table[:, 0], blocks))
    table, bits = table[order], bits[order]
    place = np.cumsum(np.concatenate([[0], blocks[1:] != blocks[:-1]])) * 128 + table[:, 0]
    width = np.searchsorted(place, place + most_bits, "right") - np.arange(len(bits)) - 1
    reach = np.cumsum(width)
    label = np.arange(len(bits))
    start = 0
    while start < len(bits):
        done = reach[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(reach, done + PAIRS_AT_ONCE, "right")))
        count = width[start:stop]
        one = np.repeat(np.arange(start, stop), count)
        two = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)
        for keep in (lambda a, b: label[a] != label[b],
                     lambda a, b: np.abs(table[a] - table[b]).max(1, initial=0) <= most_bits,
                     lambda a, b: np.bitwise_count(bits[a] ^ bits[b]) <= most_bits):
            near = keep(one, two)
            one, two = one[near], two[near]
        label = _tie(label, one, two)
        start = stop
    out = np.empty(len(bits), np.int64)
    out[order] = order[label]
    return out


def _links(masks: list[int], most_bits: int):
    """Task side: links between the nodes that meet in one task."""
    of_mask = np.array(masks, np.uint64)

    def find(group: pa.Table) -> pa.Table:
        mask, node = (group.column(c).to_numpy() for c in ("mask", "node"))
        bits = group.column("bits").to_numpy().view(np.uint64)
        shared = bits & of_mask[mask]
        order = np.lexsort((shared, mask))
        mask, node, bits, shared = mask[order], node[order], bits[order], shared[order]
        new = np.concatenate([[True], (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])])
        blocks = np.cumsum(new)
        # Most nodes meet nobody.
        several = np.bincount(blocks)[blocks] > 1
        node = node[several]
        first = near_groups(bits[several], blocks[several], most_bits)
        linked = first != np.arange(len(first))
        return pa.table([node[linked], node[first[linked]]], names=["a", "b"])

    return find


def near_copies(docs: DataFrame, width: int = WIDTH, most_bits: int = MOST_BITS) -> DataFrame:
    """Group the documents of `docs` (integer doc_id, text) by chains of near fingerprints.

    Returns one row per input row: doc_id, `bits` (the fingerprint as a signed 64-bit
    number) and `component_id`, the smallest doc_id reachable over documents whose
    fingerprints differ in at most `most_bits` bits. A shingle is `width` words in
    a row, A-Z in lower case; repeats count.

    A text with fewer words is one shingle. Texts that are null or without words have
    fingerprint 0 and link like any other. Rows without doc_id take no part and
    have a null component. Repeated rows are equal documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    members = docs.select(F.col("doc_id").cast("long"), fingerprint(width)("text").alias("bits")).checkpoint()
    nodes = (members.where("doc_id is not null").groupBy("bits")
             .agg(F.min("doc_id").alias("node"), F.count("*").alias("n")).checkpoint())

    masks = meeting_masks(most_bits)
    meeting = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("shared"))
                        for i, m in enumerate(masks)])
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), nodes.count() * len(masks) // NODES_AT_ONCE)
    links = (nodes.select("node", "bits", F.explode(meeting).alias("at"))
             .select("node", "bits", "at.mask", F.pmod(F.xxhash64("at.mask", "at.shared"), F.lit(tasks)).alias("task"))
             .groupBy("task").applyInArrow(_links(masks, most_bits), "a long, b long"))
    groups = connected_components(links)

    named = (nodes.join(groups, "node", "left")
             .select("bits", F.coalesce("component", "node").alias("component_id"), "n").checkpoint())
    return (look_up(members.where("doc_id is not null"), named, "bits", members.count())
            .unionByName(members.where("doc_id is null").withColumn("component_id", F.lit(None).cast("long")))
            .select("doc_id", "bits", "component_id"))
