"""Readers for raw inputs: text corpora, logger / ride / survey / clock CSV,
JSON feeds and MediaWiki dumps.

File names: Hadoop paths cannot hold ':', so corpus files whose names hold
':' (or '%') are stored with those two characters percent-encoded as '%3A'
and '%25'. Readers decode them, and report `path` as the location below the
folder that was scanned, starting with '/'.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrodata.operators.records import trimmed
from ferrodata.operators.search import lines
from ferrodata.session import work_path, write_and_read

# A logger run file name holds a match of this pattern (case-sensitive).
RUN_FILE_PATTERN = r"[0-9]{1,4}_(.*?)_(.*?)_ALLOUT(.*?).CSV"
# A path glob that lets all such files through, so that no other file is listed or gives the header.
RUN_FILE_GLOB = "*[0-9]_*_*_ALLOUT*?CSV*"


def encode_file_name(name: str) -> str:
    """The on-disk form of a logical file name ('%' and ':' percent-encoded)."""
    return name.replace("%", "%25").replace(":", "%3A")


def _decoded_path(uri: Column) -> Column:
    """Logical path from `_metadata.file_path`: undo the URI encoding, then ours."""
    on_disk = F.url_decode(F.regexp_replace(uri, "\\+", "%2B"))
    return F.replace(F.replace(on_disk, F.lit("%3A"), F.lit(":")), F.lit("%25"), F.lit("%"))


def _relative(path: Column, root: str) -> Column:
    """The part of `path` below the folder `root` (with a leading '/')."""
    root_abs = os.path.abspath(root).rstrip("/")
    return F.regexp_replace(path, "^.*?\\Q" + root_abs + "\\E(?=/)", "")


def _file_columns(df: DataFrame, root: str) -> DataFrame:
    logical = _decoded_path(F.col("_metadata.file_path"))
    return df.withColumn("path", _relative(logical, root)).withColumn(
        "file_name", F.substring_index(F.col("path"), "/", -1))


def _folder_reader(spark: SparkSession, glob: str | None):
    reader = spark.read.option("recursiveFileLookup", "true")
    return reader.option("pathGlobFilter", glob) if glob else reader


def _whole_files(spark: SparkSession, root: str, glob: str | None) -> DataFrame:
    """The files below `root` that hold anything, one row each, read by few tasks.

    Spark gives a task only 32 small files, so a folder of very many would need a task for
    every 32. Here up to 32 such tasks are one, with at least four for each core.
    """
    found = _folder_reader(spark, glob).format("binaryFile").load(root)
    least = 4 * spark.sparkContext.defaultParallelism
    return found.select("*", "_metadata").coalesce(max(least, found.rdd.getNumPartitions() // 32))


def _with_text(found: DataFrame, root: str) -> DataFrame:
    """path, file_name and text of whole files."""
    return _file_columns(found, root).select("path", "file_name", F.col("content").cast("string").alias("text"))


def _empty_files(found: DataFrame, root: str) -> DataFrame:
    """The files that hold nothing, which Spark's readers pass over: path, file_name, empty text.

    They are those of the folder's listing that a reader of names alone, which opens no file, does not return.
    """
    # A local file's name starts with file:/ in one place and with file:/// in the other.
    named = lambda uri: F.regexp_replace(uri, "^([^:/]+:)/+", "$1/").alias("file")
    names = pa.table({"uri": pa.array(found.inputFiles(), pa.string())})
    listed = found.sparkSession.createDataFrame(names).select(named(F.col("uri")))
    empty = listed.join(found.select(named(F.col("_metadata.file_path"))), "file", "left_anti")
    path = _relative(_decoded_path(F.col("file")), root)
    return empty.select(path.alias("path"), F.substring_index(path, "/", -1).alias("file_name"), F.lit("").alias("text"))


def scan_corpus(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One row per file below `root`, empty files included: doc_id (base name), path, text (whole content)."""
    found = _whole_files(spark, root, glob)
    every = _with_text(found, root).unionByName(_empty_files(found, root))
    return every.select(F.col("file_name").alias("doc_id"), "path", "text")


def scan_text_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One row per line of every file below `root` (matching `glob` if given).

    Lines split at '\\n'; a '\\r' stays in its line; a trailing '\\n' adds no
    empty line. line_no counts from 0 within the file. Each file is read
    whole, so numbering needs no shuffle.
    """
    return lines(_with_text(_whole_files(spark, root, glob), root))


def _csv(spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE",
         glob: str | None = None, quote_all: bool = False) -> DataFrame:
    reader = (spark.read.schema(schema).option("header", "true").option("mode", mode)
              .option("recursiveFileLookup", "true")
              .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(path).select("*", "_metadata")


def _with_file_name(df: DataFrame) -> DataFrame:
    logical = _decoded_path(F.col("_metadata.file_path"))
    return df.withColumn("file_name", F.substring_index(logical, "/", -1)).drop("_metadata")


RIDE_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType())]
    + [T.StructField(n, T.DoubleType()) for n in ("time", "speed")]
    + [T.StructField("load_empty", T.IntegerType())]
    + [T.StructField(n, T.DoubleType()) for n in ("km", "lat", "lon")]
    + [T.StructField("track", T.IntegerType())]
    + [T.StructField(n, T.DoubleType()) for n in (
        "snd1", "snd2", "snd3", "snd4", "coupler_force", "lateral_accelerometer", "acc_left",
        "acc_right", "bounce_front", "bounce_rear", "rock_front", "rock_rear")])


def scan_rides(spark: SparkSession, path: str) -> DataFrame:
    """Ride CSV files (header dropped per file) cast by position; a malformed
    number fails the job."""
    df = _with_file_name(_csv(spark, path, RIDE_SCHEMA, mode="FAILFAST"))
    return df.select("file_name", *[f.name for f in RIDE_SCHEMA.fields])


# Logger CSV layout: a line counter, then the logger channels in file order.
LOGGER_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType()), T.StructField("i_segment", T.LongType())]
    + [T.StructField(n, T.DoubleType()) for n in (
        "recorded_track_km", "somat_time", "kmh", "car_orient", "eorl", "min_snd", "max_snd", "rock", "bounce",
        "min_cfa", "max_cfa", "acc_r3", "acc_r4")]
    + [T.StructField("recorded_track_name", T.StringType()), T.StructField("direction", T.StringType())]
    + [T.StructField(n, T.DoubleType()) for n in (
        "min_cfb", "max_cfb", "latacc", "max_bounce", "pipe_a", "pipe_b", "gps_lat", "gps_lon")])

# Clock-log CSV layout: fifteen text columns read by position.
CLOCK_SCHEMA = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(15)])

SURVEY_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("track_km", T.DoubleType()),
    T.StructField("track_code", T.IntegerType()), T.StructField("track_name", T.StringType()),
    T.StructField("sub_track_code", T.IntegerType()), T.StructField("sub_track_name", T.StringType())])


def scan_track_points(spark: SparkSession, path: str) -> DataFrame:
    """The survey CSV cast by position; names keep their trailing spaces."""
    df = (spark.read.schema(SURVEY_SCHEMA).option("header", "true").option("mode", "FAILFAST")
          .option("ignoreTrailingWhiteSpace", "false").option("ignoreLeadingWhiteSpace", "false")
          .csv(path))
    return df


def scan_clock_log(spark: SparkSession, path: str, row_no_position: int | None = 1) -> DataFrame:
    """Clock-log CSV files: somat_time at position 0, UTC parts at 10 to 14.

    Values may hold parentheses, which are removed before the cast. The line
    counter row_no is read from `row_no_position` when the files carry one.
    """
    names = [f"_c{i}" for i in range(15)]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = _with_file_name(_csv(spark, path, schema, mode="PERMISSIVE"))

    def num(c: str) -> Column:
        return F.translate(F.col(c), "()", "").cast("double")

    parts = ["somat_time", "utc_month", "utc_day", "utc_hour", "utc_minute", "utc_second"]
    cols = [num("_c0").alias("somat_time")] + [num(f"_c{10 + k}").alias(parts[1 + k]) for k in range(5)]
    row_no = F.translate(F.col(f"_c{row_no_position}"), "()", "").cast("long") if row_no_position is not None \
        else F.lit(None).cast("long")
    return raw.select("file_name", row_no.alias("row_no"), *cols)


def scan_run_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the CSV files whose names hold a logger run pattern, with the
    name's three groups. Other files in the folder are never read."""
    raw = (spark.read.option("header", "true").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", RUN_FILE_GLOB).option("inferSchema", "false").csv(root).select("*", "_metadata"))
    named = _with_file_name(raw)
    pattern = RUN_FILE_PATTERN
    kept = named.where(F.col("file_name").rlike(pattern))
    return kept.select("*",
                       F.regexp_extract("file_name", pattern, 1).alias("name_date"),
                       F.regexp_extract("file_name", pattern, 2).alias("name_time"),
                       F.regexp_extract("file_name", pattern, 3).alias("name_suffix"))


def _numbered(raw: DataFrame, first: dict[str, Column] | None = None) -> DataFrame:
    """Rows just read from files, with seq: the 0-based place of a row in its file.

    Positions come from the scan itself: monotonically_increasing_id() grows
    along each file split, and per-split counts (a small table, stored once) give
    each split's offset within its file. A large file is numbered by many tasks.
    `first` names values of a file's first row that are added to all its rows.
    """
    spark, split = raw.sparkSession, ["file_path", "file_block_start"]
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = raw.groupBy(*split).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"),
        *[F.min_by(value, "_id").alias(name) for name, value in (first or {}).items()])
    in_file = Window.partitionBy("file_path").orderBy("file_block_start")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    splits = splits.select(*split, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                           *[F.first(name).over(upto).alias(name) for name in first or {}])
    numbered = raw.join(write_and_read(splits, work_path(spark, "file_splits")), split)
    return numbered.withColumn("seq", F.col("_id") + F.col("_shift")).drop("_id", "_shift", "file_block_start")


def number_file_rows(spark: SparkSession, root: str, glob: str | None = None,
                     name_pattern: str | None = None) -> DataFrame:
    """Rows of CSV files with seq: the 0-based place of the line among its
    file's data lines, in file order."""
    raw = _folder_reader(spark, glob).option("header", "true").csv(root).select(
        "*", "_metadata.file_path", "_metadata.file_block_start")
    base = F.substring_index(_decoded_path(F.col("file_path")), "/", -1)
    if name_pattern:
        raw = raw.where(base.rlike(name_pattern))
    return _numbered(raw).select(
        base.alias("file_name"), "seq", *[c for c in raw.columns if c not in ("file_path", "file_block_start")])


def scan_header_csv(spark: SparkSession, root: str) -> DataFrame:
    """CSV files of any layout as (file_name, line_index, fields): each data line as
    a map from its file's header names to trimmed text, zipped so the shorter
    of header and row decides. Values are never cast. A value in double quotes
    may hold commas and doubled quotes, but no line break.

    Files are read line by line, a large one by many tasks.
    """
    raw = _folder_reader(spark, None).option("lineSep", "\n").text(root).select(
        F.regexp_replace("value", "\\r\\z", "").alias("line"), "_metadata.file_path", "_metadata.file_block_start")
    data = _numbered(raw, {"names": _csv_values(F.col("line"))}).where("seq > 0")
    data = data.withColumn("vals", _csv_values(F.col("line")))
    n = F.least(F.size("names"), F.size("vals"))
    fields = F.map_from_arrays(F.slice("names", 1, n), F.slice("vals", 1, n))
    return data.select(F.substring_index(_decoded_path(F.col("file_path")), "/", -1).alias("file_name"),
                       (F.col("seq") - 1).cast("int").alias("line_index"), fields.alias("fields"))


def _csv_values(line: Column) -> Column:
    """The trimmed values of one CSV line, without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',\s*("(?:[^"]++|"")*+"|[^,]*)'), 1)
    return F.transform(found, lambda v: trimmed(F.when(
        v.rlike(r'(?s)^".*"\z'), F.replace(F.regexp_replace(v, r'^"|"\z', ""), F.lit('""'), F.lit('"'))).otherwise(v)))


def scan_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON-lines files read by a schema, one row per object.

    A line holding a top-level array gives one row per element. Missing or
    unconvertible fields are null. Empty lines give nothing; a malformed
    line gives one row with every field null and the line in `corrupt`.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = lines.where(F.trim(F.col("value"), F.lit(" \t\r\n")) != "")
    kind = F.schema_of_variant(F.try_parse_json(F.col("value")))
    items = (F.when(kind.startswith("ARRAY"), F.from_json("value", T.ArrayType(schema)))
             .when(kind.startswith("OBJECT"), F.array(F.from_json("value", schema))))
    parsed = lines.select(items.alias("items"), F.when(items.isNull(), F.col("value")).alias("corrupt"))
    rows = parsed.select(F.explode_outer("items").alias("r"), "corrupt")
    return rows.select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields], "corrupt")


def scan_wiki_pages(spark: SparkSession, path: str) -> DataFrame:
    """A MediaWiki XML dump as one row per <page>: page_id, revision_id,
    title, redirect, text (entities decoded; null when empty or absent)."""
    revision = T.StructType([T.StructField("id", T.LongType()), T.StructField("timestamp", T.StringType()),
                             T.StructField("text", T.StringType())])
    schema = T.StructType([
        T.StructField("title", T.StringType()), T.StructField("ns", T.LongType()),
        T.StructField("id", T.LongType()), T.StructField("redirect", T.StringType()),
        T.StructField("revision", revision)])
    pages = (spark.read.option("rowTag", "page").option("nullValue", "\u0000")
             .option("ignoreSurroundingSpaces", "false")
             .schema(schema).xml(path))
    text = F.col("revision.text")
    return pages.select(F.col("id").alias("page_id"), F.col("revision.id").alias("revision_id"),
                        "title", F.col("redirect").isNotNull().alias("redirect"),
                        F.when(text != "", text).alias("text"))
