"""Ready-made jobs over a folder of tables, one function per operator.

Each takes (spark, tables_dir), reads `<tables_dir>/<table>.parquet`, applies
the operator with production settings to the whole table and returns one row per
document, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrodata.llm import language as lang
from ferrodata.llm import packing
from ferrodata.llm import quality as qual
from ferrodata.llm import toxicity as tox
from ferrodata.llm.mixing import mix_sources
from ferrodata.llm.neighbours import nearest_vectors
from ferrodata.llm.repeated_passages import remove_repeated_passages
from ferrodata.llm.resampling import resample
from ferrodata.llm.sampling import fold
from ferrodata.llm.simhash import near_copies
from ferrodata.llm.similar_documents import similar_groups
from ferrodata.llm.vector_codes import codebook_digest, encode_vectors, with_label_error
from ferrodata.session import table


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; one fifth of the labels is held out of the fit."""
    docs = table(spark, tables_dir, "documents")
    learned = fold(F.col("doc_id"), 5) != 0
    labels = table(spark, tables_dir, "labels").where(learned)
    model = qual.fit_quality(docs.where(learned), labels.where("quality = 1"), qual.class_prior(labels, "quality"))
    return docs.select("doc_id", (~learned).alias("held_out"), qual.quality_score(model)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity and list its toxic passages; one third of the labels is held out."""
    docs = table(spark, tables_dir, "documents")
    learned = fold(F.col("doc_id"), 3) != 1
    model = tox.fit_toxicity(docs, table(spark, tables_dir, "labels").where(learned))
    return (docs.select("doc_id", (~learned).alias("held_out"), tox.toxicity(model)("text").alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                    "found.passages"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify every document's language; one third of the documents is held out of the fit."""
    docs = table(spark, tables_dir, "documents")
    learned = fold(F.col("doc_id"), 3) != 1
    model = lang.fit_language(docs.where(learned))
    return (docs.select("doc_id", (~learned).alias("held_out"), lang.language(model)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; give each document's word counts and a digest of what is left."""
    found = remove_repeated_passages(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), "removed")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share four fifths of their five-word shingles."""
    return similar_groups(table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2048 tokens.

    The vocabulary files are looked up in the folder TOKENIZER_DIR.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return packing.pack(packing.token_pieces(table(spark, tables_dir, "documents"), vocabulary))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to source weights 5, 2 and 1 in turn; count the words taken from each."""
    sizes, pieces = mix_sources(table(spark, tables_dir, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (sizes.join(taken, "doc_id", "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code every usable embedding in four bytes; give its error, that of its label, and a digest of the codebooks."""
    coded, codebooks = encode_vectors(table(spark, tables_dir, "embeddings"))
    return with_label_error(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, likelier the more they resemble the benchmark texts."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits."""
    found = near_copies(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
