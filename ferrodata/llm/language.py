"""Identify languages from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
1- to 3-grams. It is trained with follow-the-regularised-leader steps, whose L1
part leaves most weights at exactly zero and whose L2 part keeps the rest small
(an elastic net). A temperature fitted on held-back texts makes the scores
honest probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ferrodata.llm.sampling import drawn

BITS = 15
ORDERS = 3
# Texts of each language that a fit collects at most, as n-gram counts.
ROWS_PER_LANGUAGE = 800
PIECE = 1 << 18
# Brings the n-gram shares of an ordinary text to about unit length.
GAIN = 10.0
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Language names, one weight per n-gram and language (IDF included), and biases."""

    names: list[str]
    weights: np.ndarray
    bias: np.ndarray


def _grams(texts: list[str | None]):
    """Yield (first text, n-gram buckets, text of each) for runs of whole texts."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last] or "") <= PIECE):
            size += len(texts[last] or "")
            last += 1
        lowered = [f" {(x or '').lower()} " for x in texts[first:last]]
        codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        rows = np.repeat(np.arange(last - first), [len(x) for x in lowered])
        hashed, buckets, owners = np.zeros(len(codes), np.uint32), [], []
        for order in range(ORDERS):
            n = len(codes) - order
            if n <= 0:
                break
            hashed = (hashed[:n] * np.uint32(0x01000193)) ^ (codes[order:] * np.uint32(0x9E3779B1) + np.uint32(order))
            inside = rows[:n] == rows[order:]
            buckets.append(((hashed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS))[inside])
            owners.append(rows[:n][inside])
        yield first, buckets, owners, last - first
        first = last


def _document_counts(batches):
    """Documents that hold each n-gram, counted per task."""
    held, documents = np.zeros(1 << BITS, np.int64), 0
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for _, buckets, owners, n in _grams(texts):
            cuts = [np.searchsorted(o, np.arange(n + 1)) for o in owners]
            for row in range(n):
                seen = np.zeros(1 << BITS, bool)
                for b, c in zip(buckets, cuts):
                    seen[b[c[row]:c[row + 1]]] = True
                held += seen
        documents += len(texts)
    if documents:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, 1 << BITS)), pa.array(np.append(documents, held))],
                                         ["gram", "documents"])


@arrow_udf(T.StructType().add("grams", T.ArrayType(T.IntegerType())).add("counts", T.ArrayType(T.IntegerType())))
def _counted(texts: pa.Array) -> pa.Array:
    grams, counts = [], []
    for text in texts.to_pylist():
        found = [x for _, b, _, _ in _grams([text]) for x in b]
        g, c = np.unique(np.concatenate(found), return_counts=True)
        grams.append(g.astype(np.int32))
        counts.append(c.astype(np.int32))
    return pa.StructArray.from_arrays([pa.array(grams, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                                      ["grams", "counts"])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3, rate: float = 0.5,
          l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Follow-the-regularised-leader weights, (n-grams + bias) x classes.

    `rows` holds the n-grams, their values and the class of each text.
    """
    size = (1 << BITS) + 1
    pulls, squares, weights = np.zeros((size, classes)), np.zeros((size, classes)), np.zeros((size, classes))
    random = np.random.default_rng(11)
    for _ in range(epochs):
        for at in random.permutation(len(rows)):
            grams, values, label = rows[at]
            pull, square = pulls[grams], squares[grams]
            now = np.where(np.abs(pull) > l1, -(pull - np.sign(pull) * l1) / ((1 + np.sqrt(square)) / rate + l2), 0)
            error = _softmax(values @ now)
            error[label] -= 1
            slope = values[:, None] * error
            grown = square + slope**2
            pulls[grams] = pull + slope - (np.sqrt(grown) - np.sqrt(square)) / rate * now
            squares[grams] = grown
    weights = np.where(np.abs(pulls) > l1, -(pulls - np.sign(pulls) * l1) / ((1 + np.sqrt(squares)) / rate + l2), 0)
    return weights


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the smallest log loss on held-back texts."""
    tried = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit_language(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages in `docs` (doc_id, text, lang); rows without lang or text are left out.

    Document frequencies cover all these texts. The regression is fitted on at
    most about `rows_per_language` texts of each language. Without any rows the
    model knows no language, and every text is `und`.
    """
    docs = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    frequency = np.zeros((1 << BITS) + 1)
    for r in (docs.select("text").mapInArrow(_document_counts, "gram long, documents long")
              .groupBy("gram").agg(F.sum("documents").alias("documents")).toPandas().itertuples()):
        frequency[r.gram + 1] = r.documents
    idf = np.log((1 + frequency[0]) / (1 + frequency[1:])) + 1
    shares = F.create_map(*[x for name in names
                            for x in (F.lit(name), F.lit(min(1.0, rows_per_language / sizes[name])))])
    sample = (docs.where(drawn(F.col("doc_id"), shares[F.col("lang")], "language"))
              .select("doc_id", "lang", _counted("text").alias("found"))
              .select("doc_id", "lang", "found.*").toPandas().sort_values(["doc_id", "lang"]))
    rows = []
    for r in sample.itertuples():
        grams, counts = np.array(r.grams, int), np.array(r.counts, float)
        values = GAIN * counts / counts.sum() * idf[grams]
        rows.append((np.append(grams, 1 << BITS), np.append(values, 0.1), names.index(r.lang)))
    back = rows[::5]
    weights = train([x for i, x in enumerate(rows) if i % 5] or rows, len(names))
    divisor = temperature(np.array([v @ weights[g] for g, v, _ in back]), np.array([c for _, _, c in back]))
    return LanguageModel(names, (GAIN * idf[:, None] * weights[:-1] / divisor).astype(np.float32),
                         0.1 * weights[-1] / divisor)


def language(model: LanguageModel):
    """Column function: `lang` and `score` (0 to 1) of a text.

    A text that is null or holds no letter is `und` with score 0.
    """

    @arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        found = np.zeros((len(texts), len(model.names)))
        for first, buckets, owners, n in _grams(texts.to_pylist()) if model.names else ():
            total = np.zeros(n)
            for bucket, owner in zip(buckets, owners):
                cuts = np.searchsorted(owner, np.arange(n + 1))
                some = np.flatnonzero(np.diff(cuts))
                if len(some):
                    found[first + some] += np.add.reduceat(model.weights[bucket], cuts[some], axis=0)
                total += np.diff(cuts)
            found[first:first + n] = found[first:first + n] / total[:, None] + model.bias
        if not model.names:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))],
                                              ["lang", "score"])
        chances = _softmax(found)
        best = chances.argmax(1)
        return pa.StructArray.from_arrays(
            [pa.array([model.names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], pa.string()),
             pa.array(np.where(lettered, chances.max(1), 0.0))], ["lang", "score"])

    return predict
