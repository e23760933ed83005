"""Link documents whose word shingles overlap, and find the groups they form.

An exact set similarity join on Jaccard similarity, with the relations between
sets used to skip work:

- Shingles have one global order, the frequent ones last. Two similar sets must
  share a shingle among the first few of each (their prefixes), so only prefixes
  enter the index lists.
- Within a list, sets lie in blocks by size. Blocks too far away in size are
  skipped whole, and positions in the prefix rule out further pairs.
- Equal sets are one node. Every set first goes to the strongest hub of its lists:
  the set with the most widely shared shingles, such as the original of many near
  copies. Sets similar to the hub take over its answers, and only the others
  are compared further. So thousands of near copies never become all their pairs.

Across hubs, the lists give the pairs that are left. Each is checked on the full
texts, so no link between groups is lost and none is guessed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ferrodata.llm.components import connected_components, look_up
from ferrodata.llm.words import mixed, pieces, shingle_sets
from ferrodata.session import maybe_broadcast, shared_dir

WIDTH = 5
PERCENT = 80
# Most shingles kept in the frequency order (8 bytes each are broadcast).
FREQUENT_SHINGLES = 1 << 18
# Sets whose copies a task leaves out of the index; more copies only cost time.
SETS_REMEMBERED = 200_000
# Index entries that a task hands over in one batch.
ENTRIES_AT_ONCE = 1 << 17
# Each step doubles how far a set may be from its strongest hub; hubs farther off stay apart.
HUB_STEPS = 3
# Sets compared around a hub in one piece; larger clusters are cut, each piece with the hub.
CLUSTER_PIECE = 4_096
# Entries of an index list that are paired in one piece; longer lists are cut.
LIST_PIECE = 20_000
PAIRS_AT_ONCE = 500_000
# Documents, or entries of index lists, that are compared in one task, about.
ROWS_A_TASK = 20_000
ENTRIES_A_TASK = 1_000_000


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, data, offsets in pieces(column):
        yield from shingle_sets(data, offsets, width)


def _key(found: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return np.array([found.sum(), mixed(found ^ np.uint64(0x5BD1E995)).sum()], np.uint64).tobytes()


def set_keys(width: int):
    """Column function: (n_shingles, key) of a text; equal sets have equal keys."""

    @arrow_udf("struct<n_shingles bigint, key binary>")
    def keys(texts: pa.Array) -> pa.Array:
        sizes, out = [], []
        for found in _sets(texts, width):
            sizes.append(len(found))
            out.append(_key(found))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(out, pa.binary())],
                                          ["n_shingles", "key"])

    return keys


def frequent_shingles(docs: DataFrame, width: int, most: int) -> np.ndarray:
    """The shingles found in most documents, rarest first: at most `most` of them.

    Every batch of documents is counted, and the shingles that repeat in it are
    summed over all batches. A shingle missed here costs time
    in the join but changes no result.
    """

    def count(batches):
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *_sets(batch.column(0), width)])
            found.sort()
            # Every shingle once less than it occurs, so only those that repeat.
            hashes, again = np.unique(found[1:][found[1:] == found[:-1]], return_counts=True)
            if len(hashes) > most:
                keep = np.argpartition(again, -most)[-most:]
                hashes, again = hashes[keep], again[keep]
            if len(hashes):
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(again.astype(np.int64) + 1)],
                                                 ["shingle", "documents"])

    counts = (docs.select("text").mapInArrow(count, "shingle long, documents long")
              .groupBy("shingle").agg(F.sum("documents").alias("documents")).checkpoint())
    # Find the count that at most `most` shingles reach before any is gathered.
    level = F.floor(F.log2("documents") * 16)
    total, least = 0, None
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect():
        total += row.n
        if total > most:
            break
        least = row.level
    if least is None:
        return np.zeros(0, np.uint64)
    rows = counts.where(level >= least).orderBy(F.desc("documents"), "shingle").select("shingle").toPandas()
    return rows["shingle"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def _prefixes(width: int, percent: int, frequent: np.ndarray):
    """Task side: the prefix entries of each distinct set."""
    order = np.argsort(frequent)
    known = frequent[order]

    def entries(columns: list[list[np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                          ["shingle", "doc_id", "size", "place"])

    def run(batches):
        seen: set[bytes] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            out: list[list[np.ndarray]] = [[], [], [], []]
            held = 0
            for row, found in enumerate(_sets(batch.column(1), width)):
                n = len(found)
                key = _key(found)
                if not n or key in seen:
                    continue
                if len(seen) < SETS_REMEMBERED:
                    seen.add(key)
                if len(known):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    common = known[at] == found
                    ranked = np.flatnonzero(common)
                    found = np.concatenate([found[~common], found[ranked[np.argsort(order[at[ranked]])]]])
                prefix = found[:n - -(-n * percent // 100) + 1]
                for column, values in zip(out, (
                        prefix.view(np.int64), np.full(len(prefix), ids[row]),
                        np.full(len(prefix), n, np.int32), np.arange(len(prefix), dtype=np.int32))):
                    column.append(values)
                held += len(prefix)
                if held >= ENTRIES_AT_ONCE:
                    yield entries(out)
                    out, held = [[], [], [], []], 0
            if held:
                yield entries(out)
        # The worker lives on; what it no longer uses goes back to the machine.
        pa.default_memory_pool().release_unused()

    return run


def _least_overlap(percent: int, a, b):
    """Shingles that sets of `a` and `b` shingles must share, times (100 + percent)."""
    return percent * (a + b)


def _cross_pairs(percent: int):
    """Pairs of one index list whose sets belong to different groups so far."""

    def pairs(group: pa.Table) -> pa.Table:
        group = group.sort_by([("shingle", "ascending"), ("piece", "ascending"), ("size", "ascending")])
        shingle, piece, side, node, size, before, ahead, label, cluster = (group.column(c).to_numpy() for c in (
            "shingle", "piece", "side", "node", "size", "before", "ahead", "component", "cluster"))
        new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (piece[1:] != piece[:-1])])
        lists = np.cumsum(new) - 1
        # All but the largest group of a list look for partners among the rest.
        order = np.lexsort((label, lists))
        edge = np.flatnonzero(np.concatenate(
            [[True], (lists[order][1:] != lists[order][:-1]) | (label[order][1:] != label[order][:-1])]))
        counts = np.diff(np.append(edge, len(order)))
        held = lists[order[edge]]
        by_size = np.lexsort((counts, held))
        largest = by_size[np.flatnonzero(np.append(held[by_size][1:] != held[by_size][:-1], True))]
        seeks = np.ones(len(order), bool)
        for k in largest:
            seeks[order[edge[k]:edge[k] + counts[k]]] = False
        seekers = np.flatnonzero(seeks)
        key = lists * (1 << 32) + size
        low = np.searchsorted(key, lists[seekers] * (1 << 32) + -(-size[seekers] * percent // 100))
        high = np.searchsorted(key, lists[seekers] * (1 << 32) + size[seekers] * 100 // percent, "right")
        found = []
        reach = np.cumsum(high - low)
        start = 0
        while start < len(seekers):
            stop = max(start + 1, int(np.searchsorted(reach, (reach[start - 1] if start else 0) + PAIRS_AT_ONCE)))
            width = (high - low)[start:stop]
            one = np.repeat(seekers[start:stop], width)
            two = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + np.repeat(low[start:stop], width)
            keep = ((label[one] != label[two]) & (cluster[one] != cluster[two]) & (~seeks[two] | (one < two))
                    & ((side[one] != side[two]) | (side[one] == 2)))
            one, two = one[keep], two[keep]
            # A common shingle is in both prefixes, or behind the prefix that ends first in the global order.
            behind = -(-np.maximum(size[one], size[two]) * percent // 100) - 1
            most = np.minimum(before[one], before[two]) + np.minimum(ahead[one], ahead[two]) + behind
            keep = most * (100 + percent) >= _least_overlap(percent, size[one], size[two])
            one, two = one[keep], two[keep]
            swap = node[one] > node[two]
            one, two = np.where(swap, two, one), np.where(swap, one, two)
            found.append((node[one], node[two], size[one], size[two]))
            start = stop
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        table = pa.table(columns, names=_PAIR).group_by(_PAIR).aggregate([([], "count_all")])
        return table.select([*_PAIR, "count_all"]).rename_columns([*_PAIR, "met"])

    return pairs


_PAIR = ["a", "b", "size_a", "size_b"]


def _shared(width: int):
    @arrow_udf("bigint")
    def shared(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(x, y, assume_unique=True))
                         for x, y in zip(_sets(one, width), _sets(two, width))], pa.int64())

    return shared


def _similar_pairs(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar, given how many prefix shingles each was met in."""
    rest = F.greatest(*[F.ceil(F.col(c) * percent / 100) - 1 for c in ("size_a", "size_b")])
    least = _least_overlap(percent, F.col("size_a"), F.col("size_b"))
    likely = (pairs.groupBy("a", "b", "size_a", "size_b")
              .agg(F.sum("met").alias("met")).where((F.col("met") + rest) * (100 + percent) >= least)
              .select("a", "b", "size_a", "size_b").checkpoint())
    needed = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    texts = docs.join(maybe_broadcast(needed), "doc_id", "left_semi")
    both = (likely.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return (both.withColumn("shared", _shared(width)("text_a", "text_b"))
            .where(F.col("shared") * (100 + percent) >= least).select("a", "b"))


def _cluster_labels(width: int, percent: int):
    """Within each cluster, group the sets by chains of similarity."""

    def around(ids: np.ndarray, hub: int, sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(x) for x in sets])
        ends = np.cumsum(sizes)
        _, token = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(token, kind="stable")
        owner = np.repeat(np.arange(len(sets)), sizes)[order]
        lists = np.concatenate([[0], np.cumsum(np.bincount(token))])
        label = np.arange(len(sets))
        centre = int(np.flatnonzero(ids == hub)[0])
        for one in [centre, *range(len(sets))]:
            if one != centre and label[one] == label[centre]:
                continue
            mine = token[ends[one] - sizes[one]:ends[one]]
            width = lists[mine + 1] - lists[mine]
            at = np.arange(width.sum()) + np.repeat(lists[mine] - np.cumsum(width) + width, width)
            shared = np.bincount(owner[at], minlength=len(sets))
            near = label[shared * (100 + percent) >= _least_overlap(percent, sizes[one], sizes)]
            label[np.isin(label, near)] = near.min()
        out = np.zeros(len(sets), np.int64)
        for value in np.unique(label):
            out[label == value] = hub if value == label[centre] else ids[label == value].min()
        return out

    def labels(group: pa.Table) -> pa.Table:
        group = group.sort_by("cluster")
        cluster, hub, node = (group.column(c).to_numpy() for c in ("cluster", "hub", "node"))
        sets = list(_sets(group.column("text").combine_chunks(), width))
        cuts = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1], [True]]))
        out = np.concatenate([around(node[a:b], hub[a], sets[a:b]) for a, b in zip(cuts, cuts[1:])])
        keep = node != hub
        return pa.table([node[keep], out[keep], cluster[keep]], names=["node", "component", "cluster"])

    return labels


def _near_hubs(lists: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare each set with others around its hub: (node, component, cluster).

    All pairs within a cluster are settled: they are in one component, or not similar.
    """
    lengths = lists.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = lists.join(lengths, "shingle")
    weight = shared.groupBy("node").agg((F.sum("n") / F.first("size")).alias("weight"))
    leading = (shared.join(weight, "node").groupBy("shingle").agg(F.max(F.struct("weight", "node")).alias("top")))
    chosen = (shared.join(leading, "shingle").groupBy("node").agg(F.max("top").alias("top"))
              .select("node", F.col("top.node").alias("hub")).where("node <> hub"))
    # A hub may itself belong to a stronger one; then its sets go there too.
    for _ in range(HUB_STEPS):
        further = chosen.select(F.col("node").alias("hub"), F.col("hub").alias("stronger"))
        chosen = (chosen.join(further, "hub", "left")
                  .select("node", F.coalesce("stronger", "hub").alias("hub")).checkpoint())
    hubs = chosen.groupBy("hub").agg(F.ceil(F.count("*") / CLUSTER_PIECE).cast("int").alias("cuts"))
    name = F.when(F.col("cuts") == 1, F.col("hub")).otherwise(F.xxhash64("hub", "cut")).alias("cluster")
    members = (chosen.join(hubs.select(F.col("hub").alias("node")), "node", "left_anti").join(hubs, "hub")
               .withColumn("cut", F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int")).select("node", "hub", name))
    centres = (hubs.withColumn("cut", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
               .select(F.col("hub").alias("node"), "hub", name))
    compared = members.union(centres).checkpoint()
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), compared.count() // ROWS_A_TASK)
    return (docs.withColumnRenamed("doc_id", "node").join(maybe_broadcast(compared), "node")
            .groupBy(F.pmod(F.xxhash64("cluster"), F.lit(buckets)).alias("bucket"))
            .applyInArrow(_cluster_labels(width, percent), "node long, component long, cluster long"))


def similar_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group the documents of `docs` (integer doc_id, text) by chains of similarity.

    Two documents link when the shingle sets A and B have
    100 * |A and B| >= percent * |A or B|. Returns one row per input row:
    doc_id, `n_shingles` (set size) and `component_id`, the smallest doc_id
    reachable by links. Words are runs without ASCII white space, A-Z in lower
    case; a text shorter than a shingle is one shingle.

    A text that is null or has no words has an empty set and links with
    nothing. Rows without doc_id take no part and have a null component.
    Repeated rows are equal documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    members = (docs.withColumn("found", set_keys(width)("text"))
               .select("doc_id", "found.n_shingles", "found.key").checkpoint())
    full = members.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("key").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")).checkpoint()
    total = members.count()
    nodes = look_up(full, classes, "key", total).select("doc_id", "node").distinct()

    known = docs.where("doc_id is not null")
    frequent = frequent_shingles(known, width, FREQUENT_SHINGLES)
    entries = known.mapInArrow(_prefixes(width, percent, frequent),
                               "shingle long, doc_id long, size int, place int")
    met = (entries.withColumn("total", F.count("*").over(Window.partitionBy("shingle")))
           .where("total > 1").drop("total"))
    # Only shingles that other prefixes hold too can be in both prefixes of a pair. `before` counts
    # those ahead of this one in the prefix, `ahead` those from this one on.
    of_set = Window.partitionBy("node")
    lists = (met.join(nodes, "doc_id").drop("doc_id").distinct()
             .withColumn("before", F.row_number().over(of_set.orderBy("place")) - 1)
             .withColumn("ahead", F.count("*").over(of_set) - F.col("before"))
             .select("shingle", "node", "size", "before", "ahead").checkpoint())
    labels = _near_hubs(lists, docs, width, percent).checkpoint()

    # Then only pairs of sets that are not in one group yet.
    labelled = (lists.join(labels, "node", "left")
                .withColumn("component", F.coalesce("component", "node"))
                .withColumn("cluster", F.coalesce("cluster", "node")))
    open_lists = (labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                  F.min("cluster").alias("first"), F.max("cluster").alias("last"),
                                                  F.count("*").alias("n")).where("low < high and first < last"))
    cuts = F.ceil(F.col("n") / LIST_PIECE).cast("int")
    mine = F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int")
    pieces_of = (labelled.join(open_lists.select("shingle", cuts.alias("cuts")), "shingle")
                 .withColumn("mine", mine)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
                 .select("shingle", "node", "size", "before", "ahead", "component", "cluster",
                         (F.least("mine", "other") * F.col("cuts") + F.greatest("mine", "other")).alias("piece"),
                         F.when(F.col("mine") == F.col("other"), 2).when(F.col("mine") < F.col("other"), 0)
                         .otherwise(1).alias("side")))
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), lists.count() // ENTRIES_A_TASK)
    cross = (pieces_of.groupBy(F.pmod(F.xxhash64("shingle", "piece"), F.lit(buckets)).alias("bucket"))
             .applyInArrow(_cross_pairs(percent), ", ".join(f"{c} long" for c in [*_PAIR, "met"])))
    links = labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(
        _similar_pairs(cross, docs, width, percent))
    groups = connected_components(links)

    named = (classes.join(groups, "node", "left")
             .select("key", F.coalesce("component", "node").alias("component_id"), "n").checkpoint())
    alone = members.where("n_shingles = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    return look_up(full, named, "key", total).unionByName(alone).select("doc_id", "n_shingles", "component_id")
