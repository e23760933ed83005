"""Find toxic passages by maximum-scoring segments of term log-odds.

Terms that toxic documents use far more than clean ones get a positive score,
their log-odds with a Dirichlet prior. All other words cost a little. One
linear scan then finds every maximal segment whose terms outweigh the words
between them. Segment scores follow an extreme-value law in clean text, so each
passage has an expected count there; that turns passages of short and of long
documents into comparable evidence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ferrodata.llm.sampling import bounded_sample
from ferrodata.llm.words import NOT_ALPHANUMERIC, pieces, split_words
from ferrodata.session import shared_dir

# Labelled documents that a fit reads at most.
LABELLED_ROWS = 60_000
# Documents that the prior adds to a term of average frequency; others get more or fewer in proportion.
PRIOR_COUNT = 1.0
WORD_COST = 0.3


class ToxicityModel(NamedTuple):
    """Term hashes in order, their scores, and the extreme-value law of clean text."""

    terms: np.ndarray
    scores: np.ndarray
    decay: float
    rate: float
    prior: float


def _term_counts(batches):
    """Documents of either kind that hold each term, and its uses in clean ones; the null term stands for all words."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False)
        for first, data, offsets in pieces(batch.column(1)):
            words = split_words(data, offsets, NOT_ALPHANUMERIC, lower=True)
            pairs, uses = np.unique(np.rec.fromarrays([words.hashes.view(np.int64), words.rows]), return_counts=True)
            label = toxic[first + pairs.f1].astype(np.int64)
            terms, at = np.unique(pairs.f0, return_inverse=True)
            sums = [np.bincount(at, x, len(terms)).astype(np.int64) for x in (label, 1 - label, uses * (1 - label))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*terms.tolist(), None], pa.int64()),
                 *[pa.array(np.append(x, total)) for x, total in zip(sums, (0, 0, sums[2].sum()))]],
                ["term", "toxic", "clean", "uses"])


def _decay(chances: np.ndarray, scores: np.ndarray, cost: float) -> float:
    """The positive root of sum(chance * exp(decay * score)) = 1, the other words costing `cost`."""
    low, high = 0.0, 1.0
    grown = lambda x: (chances * np.exp(np.minimum(x * scores, 700))).sum() + (1 - chances.sum()) * np.exp(-x * cost)
    while grown(high) < 1:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if grown(middle) < 1 else (low, middle)
    return high


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS,
                 cost: float = WORD_COST) -> ToxicityModel:
    """Learn toxic terms from `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    Counts the documents of either kind that hold each term, over at most about
    `rows` labelled documents. The log-odds have a Dirichlet prior: either kind
    starts with the same pseudo-counts, shared out as all documents use the terms. A term is toxic if its log-odds
    stand out from what chance gives among so many terms. Without toxic or clean labels, or
    without such a term, every text gets the share of toxic labels as its score.
    """
    shared_dir(docs.sparkSession)
    known = bounded_sample(labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic"),
                           "doc_id", rows, "toxic")
    toxic, total = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    prior = (toxic + 1) / (total + 2)
    counts = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("toxic", "text")
              .mapInArrow(_term_counts, "term long, toxic long, clean long, uses long")
              .groupBy("term").agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "uses")])
              .where("toxic + clean > 1 or term is null")).checkpoint()
    seen, clean_words, *held = counts.agg(
        F.count("term"), F.max(F.when(F.col("term").isNull(), F.col("uses"))),
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("toxic", "clean")]).first()
    prior_total = PRIOR_COUNT * seen
    usual = prior_total * (F.col("toxic") + F.col("clean")) / sum(held)
    odds = lambda c, total: F.log((F.col(c) + usual) / (total + prior_total - F.col(c)))
    scored = (counts.where("term is not null").withColumn("score", odds("toxic", held[0]) - odds("clean", held[1]))
              .withColumn("z", F.col("score") / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))))
    least = np.sqrt(2 * np.log(max(seen, 2))) * 0.8
    kept = scored.where((F.col("z") >= least) & (F.col("score") > 1)).toPandas()
    if kept.empty:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0, 1.0, prior)
    terms = kept["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    scores = kept["score"].to_numpy(float)[order]
    # The chance that a word of a clean document is the term.
    chances = (kept["uses"].to_numpy(float)[order] + 0.1) / (clean_words + 1)
    decay = _decay(chances, scores, cost)
    return ToxicityModel(terms[order], scores, decay, 1 - np.exp(-decay * cost), prior)


def segments(places: np.ndarray, scores: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, given the words that score above zero.

    `places` are their word positions; each word between them costs `cost`.
    Returns (first word, last word, score). Linear in the number of scores, after
    Ruzzo and Tompa: segments are kept with the running sum before and after
    them, and a new one joins earlier ones it can only gain from. Each also keeps
    the place of the last segment that begins at a lower sum, so no search passes
    the same segments twice.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= cost * (place - last - 1)
        start, before = place, total
        total += score
        last = place
        lower = len(kept) - 1
        while lower >= 0 and kept[lower][2] >= before:
            lower = kept[lower][4]
        while lower >= 0 and kept[lower][3] < total:
            joined = lower
            start, _, before, _, lower = kept[joined]
            del kept[joined:]
        kept.append((start, place, before, total, lower))
    return [(a, b, after - before) for a, b, before, after, _ in kept]


def toxicity(model: ToxicityModel, cost: float = WORD_COST):
    """Column function: score and toxic passages of a text.

    `score` is the probability of toxicity (0 to 1). `passages` lists each
    passage unlikely to occur in clean text, as byte positions in the UTF-8 text
    with its expected count there. Null and empty texts have none.
    """

    @arrow_udf("struct<score double, passages array<struct<start int, end int, expected double>>>")
    def find(texts: pa.Array) -> pa.Array:
        scores, passages = np.full(len(texts), model.prior), [[] for _ in range(len(texts))]
        few = np.zeros(1 << 16, bool)
        few[(model.terms & np.uint64(0xFFFF)).astype(np.int64)] = True
        for first, data, offsets in pieces(texts) if len(model.terms) else ():
            words = split_words(data, offsets, NOT_ALPHANUMERIC, lower=True)
            hits = np.flatnonzero(few[(words.hashes & np.uint64(0xFFFF)).astype(np.int64)])
            at = np.minimum(np.searchsorted(model.terms, words.hashes[hits]), len(model.terms) - 1)
            exact = model.terms[at] == words.hashes[hits]
            hits, at = hits[exact], at[exact]
            begins = np.searchsorted(words.rows, np.arange(len(offsets)))
            rows = words.rows[hits]
            for row in np.unique(rows).tolist():
                mine = slice(*np.searchsorted(rows, [row, row + 1]))
                n = begins[row + 1] - begins[row]
                evidence = 0.0
                for a, b, score in segments(hits[mine] - begins[row], model.scores[at[mine]], cost):
                    gain = model.decay * score - np.log(model.rate * n)
                    if gain > 0:
                        evidence += gain
                        passages[first + row].append({
                            "start": int(words.starts[begins[row] + a] - offsets[row]),
                            "end": int(words.ends[begins[row] + b] - offsets[row]), "expected": float(np.exp(-gain))})
                chance = -np.expm1(-np.exp(-evidence)) if evidence else 1.0
                scores[first + row] = model.prior / (model.prior + (1 - model.prior) * chance)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("expected", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(passages, kind)], ["score", "passages"])

    return find
