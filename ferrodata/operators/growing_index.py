"""A blinded index that grows as documents arrive.

The index is a folder with three tables, and every delivery of documents adds to each:

  entries  label, payload   one row per new pair of term and document
  counts   label, payload   per term of the delivery, how many places are taken by then
  tags     xtag             one keyed tag per new pair

Labels, payloads and tags are made as in `blind_index`. A delivery first drops the
pairs whose tags are stored already, so repeated documents add nothing. The rest are
numbered from each term's stored count on. Only the small keyed tables are read for
this, never an earlier delivery's documents.

Nothing is ever rewritten. Tags are stored last, so a delivery that was stopped is
simply run again: it takes new places, and a search names each document once.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrodata.functions import keyed
from ferrodata.operators import search
from ferrodata.operators.blind_index import PROBE_CHUNK, IndexKeys, SearchToken, with_term_keys
from ferrodata.session import maybe_broadcast, work_path, write_and_read

ROWS = "label binary, payload binary"
TAGS = "xtag binary"


def _stored(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """One of the index's tables; empty before the first delivery."""
    try:
        return spark.read.schema(schema).parquet(os.path.join(store, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _add(rows: DataFrame, store: str, name: str) -> None:
    rows.write.mode("append").parquet(os.path.join(store, name))


def _number(text) -> Column:
    return F.encode(text.cast("string"), "UTF-8")


def _opened(payload, key) -> Column:
    """The payload's text; never null, so that no filter moves the decryption ahead of the join."""
    return F.coalesce(F.aes_decrypt(payload, key, F.lit("GCM")).cast("string"), F.lit(""))


def extend_index(corpus: DataFrame, keys: IndexKeys, store: str) -> None:
    """Add the documents of `corpus` (path, text) to the index in the folder `store`.

    Files that share a base name are one document, also if they come in different
    deliveries. Documents delivered again add nothing. One delivery is added at a time.
    """
    spark = corpus.sparkSession
    postings = search.distinct_postings(corpus)
    terms = with_term_keys(postings.select("term").distinct(), keys)
    terms = keyed.with_padded_keys(keyed.with_padded_keys(terms, "k1", "k1"), "xtrap", "x")
    terms = terms.withColumn("count_label", keyed.hmac_padded_keys(F.col("k1_ipad"), F.col("k1_opad"), F.lit(b"n")))
    terms = write_and_read(terms.drop("k1", "xtrap"), work_path(spark, "index-terms"))

    tagged = postings.join(maybe_broadcast(terms.select("term", "x_ipad", "x_opad")), "term").select(
        "term", "doc_id",
        keyed.hmac_padded_keys(F.col("x_ipad"), F.col("x_opad"), F.encode("doc_id", "UTF-8")).alias("xtag"))
    known = _stored(spark, store, "tags", TAGS)
    new = write_and_read(tagged.join(known, "xtag", "left_anti"), work_path(spark, "index-new"))

    counts = _stored(spark, store, "counts", ROWS).select(F.col("label").alias("count_label"), "payload")
    before = (terms.join(counts, "count_label").select("term", _opened("payload", F.col("k2")).cast("long").alias("n"))
              .groupBy("term").agg(F.max("n").alias("n_before")))
    added = new.groupBy("term").agg(F.count("*").alias("n_added"))
    totals = (terms.join(added, "term").join(before, "term", "left")
              .withColumn("n_before", F.coalesce("n_before", F.lit(0))))
    totals = write_and_read(totals.select("term", "k1_ipad", "k1_opad", "k2", "count_label", "n_before", "n_added"),
                            work_path(spark, "index-totals"))

    place = _number(F.col("n_before") + F.col("c"))
    entries = search.number_postings(new.select("term", "doc_id")).join(maybe_broadcast(totals), "term").select(
        keyed.hmac_padded_keys(F.col("k1_ipad"), F.col("k1_opad"), F.concat(F.lit(b"p"), place)).alias("label"),
        F.aes_encrypt(F.encode("doc_id", "UTF-8"), F.col("k2"), F.lit("GCM")).alias("payload"))
    tallies = totals.select(
        F.col("count_label").alias("label"),
        F.aes_encrypt(_number(F.col("n_before") + F.col("n_added")), F.col("k2"), F.lit("GCM")).alias("payload"))
    for name, rows in (("counts", tallies), ("entries", entries), ("tags", new.select("xtag"))):
        _add(rows, store, name)


def search_terms(spark: SparkSession, store: str, tokens: dict[str, SearchToken]) -> DataFrame:
    """The documents of several terms: rows (term, doc_id), from the stored index and the terms' tokens alone.

    Terms that the index does not hold give no rows. All terms share one pass over the index.
    """
    rows = [(term, *keyed.padded_key_literals(t.label_key), t.payload_key) for term, t in tokens.items()]
    wanted = spark.createDataFrame(rows, "term string, ipad binary, opad binary, k2 binary")
    label = lambda text: keyed.hmac_padded_keys(F.col("ipad"), F.col("opad"), text)
    counts = _stored(spark, store, "counts", ROWS)
    sizes = (counts.join(F.broadcast(wanted.withColumn("label", label(F.lit(b"n")))), "label")
             .groupBy("term", "ipad", "opad", "k2").agg(F.max(_opened("payload", F.col("k2")).cast("long")).alias("n")))
    chunks = sizes.withColumn("chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("n") - 1) / PROBE_CHUNK).cast("long")))).repartition("term", "chunk")
    probes = chunks.withColumn("c", F.explode(F.sequence(
        F.col("chunk") * PROBE_CHUNK, F.least(F.col("n"), (F.col("chunk") + 1) * PROBE_CHUNK) - 1)))
    labels = probes.select("term", "k2", label(F.concat(F.lit(b"p"), _number(F.col("c")))).alias("label"))
    entries = _stored(spark, store, "entries", ROWS)
    return entries.join(labels, "label").select("term", _opened("payload", F.col("k2")).alias("doc_id")).distinct()
