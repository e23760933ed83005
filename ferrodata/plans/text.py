"""Corpus and search jobs over the `text_files` table (path, text).

The *_job functions read a corpus folder instead (see ferrodata.sources),
store what they build and answer searches from the stored tables only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrodata.operators import blind_index as bi
from ferrodata.operators import growing_index, search
from ferrodata.session import table, work_path, write_and_read
from ferrodata.sources import files

EXAMPLE_FORMULA = ("and", ("or", "from", "con", "Le"), ("not", ("and", "with", "this")))


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "text_files").select("path", "text")


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence of every document."""
    return search.tokenize(_corpus(spark, tables_dir))


def distinct_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (term, doc_id) pairs."""
    return search.distinct_postings(_corpus(spark, tables_dir))


def build_inverted_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inverted index: each term's sorted documents. Stored long-form
    (term, doc_id) partitioned by a hash of the term, returned as lists."""
    postings = search.distinct_postings(_corpus(spark, tables_dir))
    path = out_dir or work_path(spark, "inverted_index")
    # Each shard's rows are brought together first, so it gets few files.
    sharded = postings.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(64))).hint("rebalance", "shard")
    stored = write_and_read(sharded, path, partition_by=["shard"])
    return search.inverted_index(stored.drop("shard"))


def sort_tokens(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """All token occurrences in descending order, duplicates kept, ranked."""
    return search.sorted_tokens(_corpus(spark, tables_dir), k)


def count_matches(spark: SparkSession, tables_dir: str, literal: str = "from") -> DataFrame:
    """Lines holding a literal, and all token occurrences, counted."""
    return search.match_counts(_corpus(spark, tables_dir), literal)


def filter_contains(spark: SparkSession, tables_dir: str, literal: str = "from") -> DataFrame:
    """Lines holding a literal (case-sensitive substring)."""
    return search.lines_containing(search.lines(_corpus(spark, tables_dir)), literal)


def intersect_line_search(spark: SparkSession, tables_dir: str, a: str = "from", b: str = "with") -> DataFrame:
    """Distinct lines holding both literals."""
    return search.distinct_lines_with_both(search.lines(_corpus(spark, tables_dir)), a, b)


def number_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term's documents numbered from 0 in doc_id order."""
    return search.number_postings(search.distinct_postings(_corpus(spark, tables_dir)))


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = _corpus(spark, tables_dir)
    return bi.postings_with_all(search.distinct_postings(corpus), search.documents(corpus))


def build_blind_index(spark: SparkSession, tables_dir: str, keys: bi.IndexKeys | None = None) -> DataFrame:
    """The blinded index (label, payload) of the corpus under the caller's keys."""
    return bi.build_blind_index(_postings(spark, tables_dir), keys or bi.IndexKeys.generate())


def build_cross_tags(spark: SparkSession, tables_dir: str, keys: bi.IndexKeys | None = None) -> DataFrame:
    """One keyed membership tag per distinct (term, document)."""
    return bi.build_cross_tags(_postings(spark, tables_dir), keys or bi.IndexKeys.generate())


def store_index(postings: DataFrame, keys: bi.IndexKeys, root: str,
                cross_tags: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """Build the index (and cross tags) and store them below `root`; return the stored copies."""
    index = write_and_read(bi.in_label_order(bi.build_blind_index(postings, keys)), f"{root}/index")
    xtags = None
    if cross_tags:
        xtags = write_and_read(bi.build_cross_tags(postings, keys), f"{root}/xtags")
    return index, xtags


def _index(spark: SparkSession, tables_dir: str, keys: bi.IndexKeys, store_dir: str | None,
           cross_tags: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """The index stored in `store_dir`, or a new one of the corpus if no folder is named."""
    if store_dir is None:
        return store_index(_postings(spark, tables_dir), keys, work_path(spark, "blind_index"), cross_tags)
    return spark.read.parquet(f"{store_dir}/index"), spark.read.parquet(f"{store_dir}/xtags") if cross_tags else None


def search_keyword(spark: SparkSession, tables_dir: str, term: str = "from",
                   keys: bi.IndexKeys | None = None, store_dir: str | None = None) -> DataFrame:
    """Documents of one term, via a stored blinded index and the term's token.

    `store_dir` names an index that `store_index` made with the same `keys`; without it,
    the corpus is indexed first. The same holds for the other searches.
    """
    keys = keys or bi.IndexKeys.generate()
    index, _ = _index(spark, tables_dir, keys, store_dir, cross_tags=False)
    return bi.search_keyword(index, bi.search_token(keys, term))


def search_all_keywords(spark: SparkSession, tables_dir: str, terms=("from", "with"),
                        keys: bi.IndexKeys | None = None, store_dir: str | None = None) -> DataFrame:
    """Documents holding every term, via the blinded index and cross tags."""
    keys = keys or bi.IndexKeys.generate()
    index, xtags = _index(spark, tables_dir, keys, store_dir)
    return conjunctive_search(index, xtags, keys, list(terms))


def conjunctive_search(index: DataFrame, xtags: DataFrame, keys: bi.IndexKeys, terms: list[str]) -> DataFrame:
    """AND search; the term with the fewest documents seeds the candidates."""
    terms = list(dict.fromkeys(terms))
    tokens = [bi.search_token(keys, t) for t in terms]
    seed = bi.cheapest_first(index, tokens)
    return bi.search_all_keywords(index, xtags, tokens, [bi.cross_token(keys, t) for t in terms], seed)


def search_boolean(spark: SparkSession, tables_dir: str, formula=EXAMPLE_FORMULA,
                   keys: bi.IndexKeys | None = None, store_dir: str | None = None) -> DataFrame:
    """Documents satisfying an AND / OR / NOT formula, via the blinded index."""
    keys = keys or bi.IndexKeys.generate()
    index, xtags = _index(spark, tables_dir, keys, store_dir)
    return bi.search_boolean(index, xtags, formula, lambda t: bi.search_token(keys, t),
                             lambda t: bi.cross_token(keys, t))


def extend_blind_index(spark: SparkSession, deliveries: list[DataFrame], terms: list[str], keys: bi.IndexKeys,
                       store_dir: str) -> DataFrame:
    """Add deliveries of documents (path, text) to a stored index one by one, then look up several terms in it."""
    for corpus in deliveries:
        growing_index.extend_index(corpus, keys, store_dir)
    return growing_index.search_terms(spark, store_dir, {t: bi.search_token(keys, t) for t in terms})


def _folder_postings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    # Opening many small files takes longest, so they are read once for all parts of the index.
    corpus = write_and_read(files.scan_corpus(spark, corpus_dir).select("path", "text"), work_path(spark, "corpus_texts"))
    postings = bi.postings_with_all(search.distinct_postings(corpus), search.documents(corpus))
    # The numbering, the term keys and the cross tags all read them, so repeats are dropped once.
    return write_and_read(postings, work_path(spark, "corpus_postings"))


def keyword_search_job(spark: SparkSession, corpus_dir: str, term: str, keys: bi.IndexKeys,
                       store_dir: str) -> DataFrame:
    """Index a corpus folder, store the index, answer one term from the store."""
    index, _ = store_index(_folder_postings(spark, corpus_dir), keys, store_dir, cross_tags=False)
    return bi.search_keyword(index, bi.search_token(keys, term))


def conjunctive_search_job(spark: SparkSession, corpus_dir: str, terms: list[str], keys: bi.IndexKeys,
                           store_dir: str) -> DataFrame:
    """Index a corpus folder with cross tags, store both, answer an AND search."""
    index, xtags = store_index(_folder_postings(spark, corpus_dir), keys, store_dir)
    return conjunctive_search(index, xtags, keys, terms)


def boolean_search_job(spark: SparkSession, corpus_dir: str, formula, keys: bi.IndexKeys,
                       store_dir: str) -> DataFrame:
    """Index a corpus folder with cross tags, store both, answer a Boolean formula."""
    index, xtags = store_index(_folder_postings(spark, corpus_dir), keys, store_dir)
    return bi.search_boolean(index, xtags, formula, lambda t: bi.search_token(keys, t),
                             lambda t: bi.cross_token(keys, t))


def line_search_job(spark: SparkSession, pattern: str, a: str, b: str) -> DataFrame:
    """Count lines holding a, lines holding b, and distinct lines holding both,
    over every text file matching a path pattern."""
    return search.line_counts(files.scan_text_lines(spark, pattern), a, b)


# Reference SQL (DuckDB) over the tables registered as views by name.
_DOCS_SQL = """
WITH toks AS (
  SELECT path, regexp_replace(path, '^.*/', '') AS doc_id, unnest(regexp_split_to_array(text, '[ \\n]')) AS token
  FROM text_files)"""

TOKEN_OCCURRENCES_SQL = _DOCS_SQL + """
SELECT path, doc_id, token FROM toks WHERE token <> ''
"""

TERM_DOCUMENT_PAIRS_SQL = _DOCS_SQL + """
SELECT DISTINCT token AS term, doc_id FROM toks WHERE token <> ''
"""

TERM_DOCUMENT_LISTS_SQL = _DOCS_SQL + """
SELECT term, count(*) AS n_docs, list_sort(list(doc_id)) AS docs
FROM (SELECT DISTINCT token AS term, doc_id FROM toks WHERE token <> '') GROUP BY term
"""

NUMBERED_TERM_DOCUMENTS_SQL = _DOCS_SQL + """
SELECT term, doc_id, row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1 AS c
FROM (SELECT DISTINCT token AS term, doc_id FROM toks WHERE token <> '')
"""

TOKENS_DESCENDING_SQL = _DOCS_SQL + """
SELECT row_number() OVER (ORDER BY token DESC) AS rank, token FROM toks WHERE token <> ''
"""

_LINES_SQL = """
WITH f AS (SELECT path, CASE WHEN text = '' THEN [] ELSE string_split(regexp_replace(text, '\\n$', ''), chr(10)) END AS arr
           FROM text_files),
lines AS (SELECT path, i - 1 AS line_no, arr[i] AS value FROM f, range(1, len(arr) + 1) t(i))"""

LINES_WITH_FROM_SQL = _LINES_SQL + """
SELECT path, line_no, value FROM lines WHERE contains(value, 'from')
"""

DISTINCT_LINES_WITH_FROM_AND_WITH_SQL = _LINES_SQL + """
SELECT DISTINCT value FROM lines WHERE contains(value, 'from') AND contains(value, 'with')
"""

LINE_AND_TOKEN_COUNTS_SQL = _LINES_SQL + """
SELECT (SELECT count(*) FROM lines WHERE contains(value, 'from')) AS n_lines,
       (SELECT count(*) FROM (SELECT unnest(regexp_split_to_array(text, '[ \\n]')) AS t FROM text_files) WHERE t <> '')
         AS n_tokens
"""

DOCUMENTS_WITH_FROM_SQL = TERM_DOCUMENT_PAIRS_SQL.replace(
    "SELECT DISTINCT token AS term, doc_id FROM toks WHERE token <> ''",
    "SELECT DISTINCT doc_id FROM toks WHERE token = 'from'")

DOCUMENTS_WITH_FROM_AND_WITH_SQL = _DOCS_SQL + """
SELECT doc_id FROM toks WHERE token = 'from'
INTERSECT
SELECT doc_id FROM toks WHERE token = 'with'
"""

DOCUMENTS_MATCHING_EXAMPLE_FORMULA_SQL = _DOCS_SQL + """
, present AS (SELECT doc_id, list(DISTINCT token) AS t FROM toks WHERE token <> '' GROUP BY doc_id)
SELECT doc_id FROM present
WHERE (list_contains(t, 'from') OR list_contains(t, 'con') OR list_contains(t, 'Le'))
  AND NOT (list_contains(t, 'with') AND list_contains(t, 'this'))
"""

CORPUS_DOCUMENTS_SQL = "SELECT regexp_replace(path, '^.*/', '') AS doc_id, path, text FROM text_files"

CORPUS_LINES_SQL = _LINES_SQL + """
SELECT path, line_no, value FROM lines
"""

LINE_SEARCH_COUNTS_SQL = _LINES_SQL + """
SELECT count(*) FILTER (WHERE contains(value, 'test2')) AS with_a,
       count(*) FILTER (WHERE contains(value, '2019-03-15')) AS with_b,
       (SELECT count(DISTINCT value) FROM lines WHERE contains(value, 'test2') AND contains(value, '2019-03-15'))
         AS with_both
FROM lines
"""
