"""Score text quality by positive-unlabelled learning.

Trusted good texts are the positives. All other web text is unlabelled: a mix of
good and bad. With an estimate of the share of good text (the class prior), the
risk on bad text follows from the two samples without one text known to be bad.
The non-negative estimator keeps that difference from going below zero, which
stops the model from overfitting the positives.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ferrodata.llm.sampling import bounded_sample
from ferrodata.llm.words import pieces, split_words

# Texts that a fit collects at most, as one short row of numbers each.
POSITIVE_ROWS = 6_000
UNLABELLED_ROWS = 12_000

# Byte classes: one for each ASCII sign, and one each for what is alike.
_CLASSES = np.zeros(256, np.int64)
_SIGNS = [i for i in range(33, 127) if not chr(i).isalnum()]
_CLASSES[_SIGNS] = np.arange(len(_SIGNS)) + 7
_CLASSES[[i for i in range(128) if chr(i).islower()]] = 1
_CLASSES[[i for i in range(128) if chr(i).isupper()]] = 2
_CLASSES[[i for i in range(128) if chr(i).isdigit()]] = 3
_CLASSES[32] = 4
_CLASSES[10] = 5
_CLASSES[128:] = 6
_KINDS = 7 + len(_SIGNS)


class QualityModel(NamedTuple):
    """A linear model over text profiles."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float


def profiles(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of byte classes, word lengths, repetition."""
    out = []
    for _, data, offsets in pieces(column):
        n = len(offsets) - 1
        sizes = np.diff(offsets)
        rows = np.repeat(np.arange(n), sizes)
        kinds = np.bincount(rows * _KINDS + _CLASSES[data], minlength=n * _KINDS).reshape(n, _KINDS)
        words = split_words(data, offsets, lower=True)
        count = np.bincount(words.rows, minlength=n)
        shares = [np.sqrt(kinds / np.maximum(sizes, 1)[:, None])]
        for back in (1, 2):
            same = (words.hashes[back:] == words.hashes[:-back]) & (words.rows[back:] == words.rows[:-back])
            shares.append((np.bincount(words.rows[back:][same], minlength=n) / np.maximum(count, 1))[:, None])
        shares.append(np.log1p(sizes / np.maximum(count, 1))[:, None])
        shares.append(np.log1p(count)[:, None])
        out.append(np.hstack(shares))
    return np.vstack(out) if out else np.zeros((0, _KINDS + 4))


@arrow_udf(T.ArrayType(T.DoubleType()))
def _profile(texts: pa.Array) -> pa.Array:
    return pa.array(list(profiles(texts)), pa.list_(pa.float64()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 40,
                  batch: int = 512, rate: float = 0.02, decay: float = 1e-3) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk with logistic loss.

    The last column of both samples is the constant 1. Where the estimated risk
    on bad text is negative for a batch, the step goes the other way.
    """
    random = np.random.default_rng(7)
    weights = np.zeros(positive.shape[1])
    first, second, steps = np.zeros_like(weights), np.zeros_like(weights), 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(unlabelled)), -(-len(unlabelled) // batch)):
            good, mixed = positive[random.integers(0, len(positive), batch)], unlabelled[rows]
            at_good, at_mixed = good @ weights, mixed @ weights
            bad_risk = np.logaddexp(0, at_mixed).mean() - prior * np.logaddexp(0, at_good).mean()
            bad_slope = (_sigmoid(at_mixed) @ mixed / len(mixed) - prior * (_sigmoid(at_good) @ good) / len(good))
            good_slope = -prior * (_sigmoid(-at_good) @ good) / len(good)
            slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
            slope = slope + decay * weights
            steps += 1
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope**2
            weights = weights - rate * (first / (1 - 0.9**steps)) / (np.sqrt(second / (1 - 0.999**steps)) + 1e-8)
    return weights


def class_prior(labels: DataFrame, label: str) -> float:
    """Estimate the share of good text from audited rows, kept off 0 and 1."""
    good, total = labels.where(F.col(label).isNotNull()).agg(F.sum(F.col(label).cast("long")), F.count("*")).first()
    return ((good or 0) + 1) / (total + 2)


def fit_quality(docs: DataFrame, positives: DataFrame, prior: float, positive_rows: int = POSITIVE_ROWS,
                unlabelled_rows: int = UNLABELLED_ROWS) -> QualityModel:
    """Fit on the texts of `docs` (doc_id, text), the trusted ones named by `positives` (doc_id).

    Reads the texts once and collects at most about `positive_rows` +
    `unlabelled_rows` profiles. Without any positives, every text scores `prior`.
    """
    good = bounded_sample(positives.select("doc_id").dropna().distinct(), "doc_id", positive_rows, "good")
    web = bounded_sample(docs.select("doc_id").dropna().distinct(), "doc_id", unlabelled_rows, "web")
    picked = good.withColumn("trusted", F.lit(True)).union(web.withColumn("trusted", F.lit(False)))
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("trusted", _profile("text").alias("profile")).toPandas())
    table = np.array(rows["profile"].tolist(), float).reshape(len(rows), _KINDS + 4)
    trusted = rows["trusted"].to_numpy(bool)
    mean, scale = (table.mean(0), table.std(0) + 1e-3) if len(table) else (np.zeros(_KINDS + 4), np.ones(_KINDS + 4))
    table = np.hstack([np.clip((table - mean) / scale, -8, 8), np.ones((len(table), 1))])
    if trusted.any() and not trusted.all():
        weights = minimise_risk(table[trusted], table[~trusted], prior)
    else:
        weights = np.append(np.zeros(len(mean)), np.log(prior / (1 - prior)))
    return QualityModel(mean, scale, weights, prior)


def quality_score(model: QualityModel):
    """Column function: the probability that a text is good. Null counts as empty text."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.clip((profiles(texts) - model.mean) / model.scale, -8, 8)
        return pa.array(_sigmoid(table @ model.weights[:-1] + model.weights[-1]))

    return score
