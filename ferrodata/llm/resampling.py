"""Draw the documents that most resemble a target collection.

Every run of one or two words is a feature, hashed into a fixed number of
buckets. A bucket's gain is the logarithm of how much likelier it is in the target
than in the raw documents, and a document's weight is the mean gain of its
features. Adding repeatable Gumbel noise to the weights and taking the highest
scores draws documents without replacement in proportion to their likeness.

Texts are worked on in whole Arrow columns: lower-cased, split and
dictionary-encoded once. Longer features come from shifting the dictionary indices,
so only distinct word pairs are ever hashed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ferrodata.functions.ordered import running_sums
from ferrodata.session import shared_dir

# Every ASCII character but letters and digits ends a word; other letters are lower-cased before.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST = 2
PERCENT = 25
LEAST_WORDS = 20
SEED = 7
TEXT_BYTES_AT_ONCE = 1 << 20


def _runs(texts: pa.Array) -> Iterator[pa.Array]:
    """The column in slices of about TEXT_BYTES_AT_ONCE; a longer text is a slice of its own."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + TEXT_BYTES_AT_ONCE, "right")))
        yield texts.slice(first, last - first)
        first = last


def hashed_features(texts: pa.Array, longest: int = LONGEST, buckets: int = BUCKETS) -> tuple[np.ndarray, ...]:
    """Bucket and row of every feature, and the number of words of every row.

    Features are all runs of 1 to `longest` consecutive words, joined by one space.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BREAKS)
    flat, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(flat, "")
    coded = flat.filter(real).dictionary_encode()
    rows = rows.filter(real).to_numpy()
    words = [word.encode() for word in coded.dictionary.to_pylist()]
    codes = [crc32(word) for word in words]
    spaced = [b" " + word for word in words]

    word = coded.indices.to_numpy().astype(np.int64)
    found, owners = [np.array(codes, np.int64)[word]], [rows]
    run = word
    for more in range(1, longest):
        starts = np.flatnonzero(rows[more:] == rows[:len(rows) - more])
        pairs = pa.array(run[starts] * len(words) + word[starts + more]).dictionary_encode()
        codes = [crc32(spaced[pair % len(words)], codes[pair // len(words)]) for pair in pairs.dictionary.to_pylist()]
        run = np.zeros(len(word), np.int64)
        run[starts] = pairs.indices.to_numpy()
        found.append(np.array(codes, np.int64)[run[starts]])
        owners.append(rows[starts])
    return np.concatenate(found) % buckets, np.concatenate(owners), np.bincount(rows, minlength=len(texts))


def bucket_counts(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts of `docs` fall into each bucket."""

    def count(batches):
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in _runs(batch.column(0)):
                held += np.bincount(hashed_features(texts, longest, buckets)[0], minlength=buckets)
        full = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(held[full])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in (docs.select("text").mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[row.bucket] = row.n
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in `target` to that in `raw`, one added to every count."""
    size, wanted = int(raw.sum()) + len(raw), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log(float(t + 1) * size / (float(s + 1) * wanted)))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def likeness(gains: np.ndarray, longest: int = LONGEST):
    """Column function: (n_words, n_features, weight) of a text under the buckets' gains."""

    @arrow_udf("struct<n_words bigint, n_features bigint, weight bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[], [], []]
        for some in _runs(texts):
            bucket, row, words = hashed_features(some, longest, len(gains))
            order = np.argsort(row, kind="stable")
            features = np.bincount(row, minlength=len(some))
            sums = np.concatenate([[0], np.cumsum(gains[bucket[order]])])
            ends = np.cumsum(features)
            for column, values in zip(columns, (words, features,
                                                (sums[ends] - sums[ends - features]) // np.maximum(features, 1))):
                column.append(values)
        arrays = [pa.array(np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int64)) for c in columns]
        return pa.StructArray.from_arrays(arrays, ["n_words", "n_features", "weight"])

    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """Draw `percent` of the documents of `docs` (doc_id, text), likelier the more they resemble `target` (text).

    Returns one row per input row: doc_id, n_features, weight, score, and `rank` from
    1 for the drawn ones, highest score first, ties to the smaller doc_id. Only
    documents of at least `least_words` words are drawn. The noise depends on
    `seed` and doc_id alone, so a repeated run draws the same documents.

    Texts that are null or without words have no features and weight 0. Rows without
    doc_id count in the statistics but have no score and are not drawn. Repeated
    rows are documents of their own with equal scores. If either table is empty, its
    counts are zero. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256),
                               1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    weighed = (docs.select("doc_id", likeness(gains, longest)("text").alias("found")).select("doc_id", "found.*")
               .withColumn("score", F.col("weight") + noise).checkpoint())
    able = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    most = weighed.where(able).count() * percent // 100
    ranked = running_sums(weighed.where(able).withColumn("down", -F.col("score")), [], ["down", "doc_id"],
                          {"rank": F.lit(1)}).drop("down")
    others = weighed.where(~able).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= most, F.col("rank")).alias("rank"))
