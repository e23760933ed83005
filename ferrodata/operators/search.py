"""Plain text search over a corpus: tokens, postings, the inverted index, lines.

Documents: one row per corpus file (path, text). A document is named by its
base name, the path after the last '/'; files sharing a base name form one
document. Tokens: the text split at every space and newline; empty tokens
from adjacent separators are dropped; case, punctuation, tabs, carriage
returns and non-ASCII letters are kept, so 'Word,' and 'word' differ.

Lines: the text split at '\\n' only. A '\\r' before it stays in the line and a
final '\\n' adds no empty line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrodata.functions.ordered import running_sums

TOKEN_SEPARATORS = "[ \\n]"
# Occurrences of one token that are ranked in one piece.
RANKS_AT_ONCE = 100_000


def doc_id(path: Column) -> Column:
    """The base name: the path after its last '/'."""
    return F.substring_index(path, "/", -1)


def tokens(text: Column) -> Column:
    """Array of the non-empty tokens of a text."""
    return F.filter(F.split(text, TOKEN_SEPARATORS), lambda t: t != "")


def tokenize(corpus: DataFrame) -> DataFrame:
    """One row per token occurrence: path, doc_id, token."""
    return corpus.select("path", doc_id(F.col("path")).alias("doc_id"),
                         F.explode(tokens(F.col("text"))).alias("token"))


def distinct_postings(corpus: DataFrame) -> DataFrame:
    """Distinct (term, doc_id) pairs.

    Each file first drops its own repeated tokens (array_distinct, no
    shuffle); the distinct across files that share a base name then shuffles
    on (term, doc_id), which is never a hot key.
    """
    per_file = corpus.select(doc_id(F.col("path")).alias("doc_id"),
                             F.explode(F.array_distinct(tokens(F.col("text")))).alias("term"))
    return per_file.distinct().select("term", "doc_id")


def documents(corpus: DataFrame) -> DataFrame:
    """Distinct doc_id of the corpus, documents without tokens included."""
    return corpus.select(doc_id(F.col("path")).alias("doc_id")).distinct()


def inverted_index(postings: DataFrame) -> DataFrame:
    """One row per term: n_docs and docs, its documents in code-point order."""
    return (postings.groupBy("term")
            .agg(F.sort_array(F.collect_list("doc_id")).alias("docs"))
            .select("term", F.size("docs").cast("long").alias("n_docs"), "docs"))


def number_postings(postings: DataFrame) -> DataFrame:
    """Add c: the 0-based place of doc_id among its term's documents.

    A very common term is spread over several tasks by range partitioning
    (see ferrodata.functions.ordered), so no task holds a whole hot term.
    """
    counted = running_sums(postings, ["term"], ["doc_id"], {"c": F.lit(1)})
    return counted.withColumn("c", F.col("c") - 1).select("term", "doc_id", "c")


def sorted_tokens(corpus: DataFrame, k: int | None = None) -> DataFrame:
    """Token occurrences in descending code-point order with a 1-based rank; with k, only the first k.

    Equal tokens have consecutive ranks, so only distinct tokens are sorted, each with
    its count. The occurrences are written out afterwards, a common token in pieces.
    """
    counts = tokenize(corpus).groupBy("token").agg(F.count("*").alias("n"))
    last = running_sums(counts.withColumn("_all", F.lit(0)), ["_all"], [F.col("token").desc()], {"last": F.col("n")})
    spans = last.select("token", (F.col("last") - F.col("n")).alias("before"), "last")
    if k is not None:
        spans = spans.where(F.col("before") < k).withColumn("last", F.least("last", F.lit(k).cast("long")))
    steps = F.sequence("before", F.col("last") - 1, F.lit(RANKS_AT_ONCE).cast("long"))
    pieces = spans.select("token", "last", F.explode(steps).alias("before")).repartition("token", "before")
    upto = F.least(F.col("last"), F.col("before") + RANKS_AT_ONCE)
    return pieces.select(F.explode(F.sequence(F.col("before") + 1, upto)).alias("rank"), "token")


def lines(corpus: DataFrame) -> DataFrame:
    """One row per line: path, line_no (0-based within the file), value."""
    text = F.col("text")
    body = F.regexp_replace(text, "\\n\\z", "")
    parts = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, "\\n", -1))
    return corpus.select("path", F.posexplode(parts).alias("line_no", "value")) \
        .withColumn("line_no", F.col("line_no").cast("long"))


def lines_containing(lines_df: DataFrame, literal: str) -> DataFrame:
    """Lines holding `literal` as a case-sensitive substring (no regex meaning)."""
    return lines_df.where(F.col("value").contains(F.lit(literal)))


def distinct_lines_with_both(lines_df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct line texts holding both literals: one scan, then a distinct."""
    both = F.col("value").contains(F.lit(a)) & F.col("value").contains(F.lit(b))
    return lines_df.where(both).select("value").distinct()


def line_counts(lines_df: DataFrame, a: str, b: str) -> DataFrame:
    """with_a, with_b (every line, repeats included) and with_both (distinct texts)."""
    none = F.lit(None).cast("long")
    counts = lines_df.agg(F.count_if(F.col("value").contains(F.lit(a))).alias("with_a"),
                          F.count_if(F.col("value").contains(F.lit(b))).alias("with_b"),
                          none.alias("with_both"))
    both = distinct_lines_with_both(lines_df, a, b).agg(
        none.alias("with_a"), none.alias("with_b"), F.count(F.lit(1)).alias("with_both"))
    # Two one-row results merged into one row.
    return counts.unionByName(both).agg(*[F.max(c).alias(c) for c in ("with_a", "with_b", "with_both")])


def match_counts(corpus: DataFrame, literal: str) -> DataFrame:
    """n_lines holding `literal` and n_tokens of the whole corpus, one row."""
    none = F.lit(None).cast("long")
    n_lines = lines_containing(lines(corpus), literal).agg(
        F.count(F.lit(1)).alias("n_lines"), none.alias("n_tokens"))
    n_tokens = corpus.agg(none.alias("n_lines"),
                          F.sum(F.size(tokens(F.col("text")))).cast("long").alias("n_tokens"))
    merged = n_lines.unionByName(n_tokens).agg(F.max("n_lines").alias("n_lines"),
                                               F.max("n_tokens").alias("n_tokens"))
    return merged.select("n_lines", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))
