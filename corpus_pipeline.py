"""Prepare a document corpus for training, stage by stage.

Documents (doc_id, text, lang, source, n_chars) pass a quality filter, near-copy
removal, removal of repeated passages, and source mixing; what is left is packed
into training sequences. Each stage is a function of (spark, docs, tables_dir) and
works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrodata.llm import mixing, packing, quality
from ferrodata.llm.repeated_passages import remove_repeated_passages
from ferrodata.llm.similar_documents import similar_groups
from ferrodata.session import maybe_broadcast, table, work_path, write_and_read

LEAST_QUALITY = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose quality score is below `LEAST_QUALITY`.

    The classifier learns from the documents that the `labels` table calls good,
    and from all documents as unlabelled text.
    """
    labels = table(spark, tables_dir, "labels")
    model = quality.fit_quality(docs, labels.where("quality = 1"), quality.class_prior(labels, "quality"))
    return docs.where(quality.quality_score(model)("text") >= LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Documents without words or without doc_id are in no group and stay.
    """
    copies = similar_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(maybe_broadcast(copies), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds. Texts that lose nothing stay as they are."""
    cut = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out sources to their target weights.

    A document comes back once for each pass over its source that took any of its
    words, with the words taken. Documents without words or doc_id are not taken.
    """
    _, pieces = mixing.mix_sources(docs)
    taken = (pieces.where("doc_id is not null").groupBy("doc_id", "pass")
             .agg(F.collect_list(F.struct("first", "words")).alias("spans"))
             .select(F.col("doc_id").alias("taken_id"), "spans"))
    mixed = docs.join(taken, F.col("doc_id") == F.col("taken_id"))
    return (mixed.withColumn("text", mixing.taken_text("text", "spans"))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token pieces into sequences; the vocabulary is in the folder TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return packing.pack(packing.token_pieces(docs, vocabulary))


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, each on the stored result of the one before."""
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, tables_dir), work_path(spark, f"corpus-{number}"))
    return docs
