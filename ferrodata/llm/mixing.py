"""Mix sources to target weights, in blocks of equal length.

Each source's documents follow one another as one stream of words, cut into
blocks of fixed length. The output is a row of shards with a fixed number of
block slots. Each shard draws how many of its slots go to each source: a
multinomial draw, conditional on the totals over all shards meeting the targets.
A source's n-th slot takes the n-th block of a pseudorandom permutation of its
blocks, with a new permutation for every pass. Slots and blocks then meet in a
join on the block index. Every shard works out its own share from the seed, so
nothing is drawn in order and reruns agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ferrodata.functions.ordered import running_sums
from ferrodata.llm.words import mixed
from ferrodata.session import shared_dir

BLOCK_WORDS = 32
SHARD_SLOTS = 1 << 16
MOST_PASSES = 3
WEIGHTS = (5, 2, 1)
# From this many slots on, a draw takes the normal distribution that the exact one then equals to the last digits.
NORMAL_SLOTS = 1_000_000_000
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: list[float], most_passes: int = MOST_PASSES) -> list[float]:
    """Share the total size by weight, but no source gets over `most_passes` times its own size.

    What a capped source leaves is shared again by weight among the others.
    """
    out = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] > most_passes * sizes[i] * total}
        if not over:
            for i in open_:
                out[i] = left * weights[i] / total
            break
        for i in over:
            out[i] = float(most_passes * sizes[i])
        left -= sum(out[i] for i in over)
        open_ -= over
    return out


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where each index goes in a pseudorandom permutation of 0..size-1 that `seed` names.

    A four-round Feistel cipher on the next even number of bits, repeated for
    indexes that land outside.
    """
    half = np.maximum(1, -(-np.ceil(np.log2(np.maximum(size, 2) + 1)).astype(np.int64) // 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, size, seed = index.astype(np.uint64), size.astype(np.uint64), seed.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = value[todo] >> h, value[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mixed(right ^ mixed(seed[todo] + np.uint64(turn))) & m)
        value[todo] = left << h | right
        todo = todo[value[todo] >= size[todo]]
    return value.astype(np.int64)


def drawn(held: np.ndarray, want: int, random: np.random.Generator) -> np.ndarray:
    """How many slots each source gets if `want` of all slots that are held are taken at random."""
    if held.sum() < NORMAL_SLOTS:
        return random.multivariate_hypergeometric(held, want, method="marginals")
    out, left = np.zeros_like(held), int(held.sum())
    for i, mine in enumerate(held.tolist()):
        # Source by source: `want` slots are still to be taken from the `left` of this and all later sources.
        share = mine / left if left else 0.0
        spread = np.sqrt(want * share * (1 - share) * (left - want) / max(left - 1, 1))
        out[i] = min(max(round(random.normal(want * share, spread)), want - (left - mine), 0), mine, want)
        want, left = want - int(out[i]), left - mine
    return out


def shard_counts(shard: int, shards: int, slots: int, totals: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of each source lie before a shard, and how many in it.

    Halves the range of shards again and again; each half's share is drawn from
    what its range holds, with a seed named by the range.
    """
    before, low, high, held = np.zeros_like(totals), 0, shards, totals
    while high - low > 1:
        middle = (low + high) // 2
        want = min((middle - low) * slots, int(held.sum()))
        first = drawn(held, want, np.random.default_rng([seed, low, high]))
        if shard < middle:
            held, high = first, middle
        else:
            before, held, low = before + first, held - first, middle
    return before, held


def _slots(shards: int, slots: int, totals: np.ndarray, blocks: np.ndarray, seed: int):
    names = ["shard", "slot", "source_no", "block", "pass"]

    def run(batches):
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                before, held = shard_counts(shard, shards, slots, totals, seed)
                source = np.repeat(np.arange(len(totals)), held)
                nth = np.arange(len(source)) - np.repeat(np.cumsum(held) - held, held) + before[source]
                np.random.default_rng([seed, shard]).shuffle(order := np.arange(len(source)))
                turn = nth // blocks[source]
                block = permuted(nth % blocks[source], blocks[source], source * 1000 + turn + seed * 1_000_003)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (np.full(len(source), shard), order, source, block, turn)], names)

    return run


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
                shard_slots: int = SHARD_SLOTS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Mix `docs` (doc_id, source, text) so that sources meet their target shares.

    Sources in code point order, null last, get `weights` in turn. Returns two
    tables:

    - sizes, one row per input row: doc_id, source, `size` (words), `source_size`
      and `target` of its source in words;
    - pieces, what the output holds: shard, slot, doc_id, `first` word, `words`,
      and `pass`, from 0, the how-manieth reading of the source.

    The output has as many words as the input, and no document is read more than
    three times. Null and empty texts have no words and are in no piece. Rows
    with equal doc_id are pieces of one document; rows without one are mixed too.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = sized.checkpoint()
    # One row per source.
    known = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted((x for x in known if x is not None)) + [None] * (None in known)
    sizes = [known[x] for x in names]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(names))])
    blocks = np.array([-(-n // block_words) for n in sizes], np.int64)
    totals = np.array([0 if not n else int(goal // n) * b + round(goal % n / block_words)
                       for n, goal, b in zip(sizes, goals, blocks)], np.int64)
    sources = spark.createDataFrame(
        [(i, name, size, goal) for i, (name, size, goal) in enumerate(zip(names, sizes, goals))],
        "source_no long, name string, source_size long, target double")
    sized = (sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
             .select("doc_id", "source", "size", "source_size", "target", "source_no"))

    placed = running_sums(sized.where("size > 0").select("doc_id", "size", "source_no"), ["source_no"], ["doc_id", "size"],
                          {"end": F.col("size")})
    begin = F.col("end") - F.col("size")
    held = (placed.withColumn("block", F.explode(F.sequence(F.floor(begin / block_words), F.floor((F.col("end") - 1) / block_words))))
            .withColumn("first", F.greatest(F.col("block") * block_words - begin, F.lit(0)))
            .select("source_no", "block", "doc_id", "first",
                    (F.least((F.col("block") + 1) * block_words - begin, F.col("size")) - F.col("first")).alias("words")))
    shards = max(1, -(-int(totals.sum()) // shard_slots))
    slots = (spark.range(0, shards, 1, min(shards, 10_000))
             .mapInArrow(_slots(shards, shard_slots, totals, np.maximum(blocks, 1), seed),
                         "shard long, slot long, source_no long, block long, pass long"))
    # Spark takes the slots for as small as the range they come from; they grow with the input, so both sides shuffle.
    pieces = slots.hint("merge").join(held, ["source_no", "block"]).select("shard", "slot", "doc_id", "first", "words", "pass")
    return sized.drop("source_no"), pieces


@arrow_udf(T.StringType())
def taken_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The words of a text that lie in its spans (first, words), or the text as it is if all do."""
    out = []
    for text, held in zip(texts.to_pylist(), spans.to_pylist()):
        words = (text or "").encode().split()
        held = sorted((s["first"], s["words"]) for s in held or [])
        if sum(n for _, n in held) < len(words):
            text = b" ".join(w for first, n in held for w in words[first:first + n]).decode()
        out.append(text)
    return pa.array(out, pa.string())
