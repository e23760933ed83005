"""Conversion and storage jobs: logger files to JSON documents, the document
store, saved results, SQL over rides and JSON lakes, and wiki text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrodata.functions.ordered import running_sums
from ferrodata.operators import clock, matching, records
from ferrodata.session import table, work_path, write_and_read
from ferrodata.sources import files, sinks

CHUNK_RECORDS = 40_000


def project_sensor_records(spark: SparkSession, logger_dir: str) -> DataFrame:
    """Logger rows as sensor-feed records: recorded km and name dropped,
    direction padding kept, one trailing '.' removed from LATACC's text."""
    raw = (spark.read.option("header", "true").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", files.RUN_FILE_GLOB).option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(logger_dir).select("*", "_metadata"))
    raw = raw.where(F.col("_metadata.file_name").rlike(files.RUN_FILE_PATTERN))
    named = raw.withColumn("file_name", F.col("_metadata.file_name")).drop("_metadata")
    return named.select(
        "file_name", F.col("row_no").cast("long").alias("row_no"),
        F.col("i_segment").cast("long").alias("i_segment"),
        F.col("somat_time").cast("double").alias("somat_time"),
        "direction", records.strip_trailing_dot(F.col("latacc")).alias("latacc_text"),
        F.col("gps_lat").cast("double").alias("gps_lat"), F.col("gps_lon").cast("double").alias("gps_lon"))


def batch_convert_run_files(spark: SparkSession, logger_dir: str, survey: DataFrame, out_dir: str,
                            chunk: int | None = None) -> DataFrame:
    """Every run file in a folder as one JSON array of track-matched records.

    Objects are keyed by the file's header names with each value the trimmed
    text as a JSON string, plus TrackKm and TrackName ('NULL' when
    unmatched). Arrays are written one text file per run file, or per `chunk`
    rows of it. Returns file_name, n_records, json.
    """
    rows = files.number_file_rows(spark, logger_dir, files.RUN_FILE_GLOB, name_pattern=files.RUN_FILE_PATTERN)
    header = [c for c in rows.columns if c not in ("file_name", "seq")]
    typed = rows.withColumn("_lat", F.col("gps_lat").try_cast("double")).withColumn(
        "_lon", F.col("gps_lon").try_cast("double"))
    matched = matching.match_track(typed, survey, lat="_lat", lon="_lon")
    fields = [F.coalesce(records.trimmed(F.col(c)), F.lit("")).alias(c) for c in header]
    fields += [F.coalesce(F.col("track_km").cast("string"), F.lit("NULL")).alias("TrackKm"),
               F.coalesce(F.col("track_name"), F.lit("NULL")).alias("TrackName")]
    docs = matched.select("file_name", "seq", F.to_json(F.struct(*fields)).alias("json"))
    arrays = sinks.json_arrays(docs, group="file_name", order=["seq"], chunk=chunk)
    return sinks.write_json_arrays(arrays, out_dir).select("file_name", "n_records", "json")


def convert_logger_to_json_lines(spark: SparkSession, tables_dir: str, out_dir: str,
                                 max_records: int = CHUNK_RECORDS) -> DataFrame:
    """Logger rows re-packed as 22-field sensor records into JSON-lines files
    of at most max_records lines (the last partial file included)."""
    readings = table(spark, tables_dir, "logger_readings")
    recs = readings.select("file_name", "row_no", records.sensor_record(readings).alias("json"))
    sinks.write_json_lines(recs, out_dir, max_records, ["file_name", "row_no"])
    return recs


def write_json_chunks(spark: SparkSession, tables_dir: str, out_dir: str,
                      max_records: int = CHUNK_RECORDS) -> DataFrame:
    """Sensor records written as JSON-lines files of at most max_records lines;
    one row per file written with its record count."""
    readings = table(spark, tables_dir, "logger_readings")
    recs = readings.select("file_name", "row_no", records.sensor_record(readings).alias("json"))
    return sinks.write_json_lines(recs, out_dir, max_records, ["file_name", "row_no"])


def write_json_array(spark: SparkSession, tables_dir: str, out_dir: str,
                     chunk: int | None = None) -> DataFrame:
    """Each logger file's rows as one JSON array, in row order, written as a text
    file; with `chunk`, as arrays of at most that many rows."""
    readings = table(spark, tables_dir, "logger_readings")
    docs = records.records_to_json(readings, ["file_name", "row_no"], trim=False)
    arrays = sinks.json_arrays(docs, chunk=chunk)
    return sinks.write_json_arrays(arrays, out_dir)


def write_json_envelope(spark: SparkSession, tables_dir: str, out_dir: str,
                        chunk: int | None = None) -> DataFrame:
    """Each file's UTC-labelled readings in a {"data":[{"0":{...},...}]}
    envelope keyed by 0-based row position, one text file per file."""
    labelled = clock.label_utc_time(clock.join_clock(
        table(spark, tables_dir, "logger_readings"), table(spark, tables_dir, "clock_log")))
    rows = labelled.select("file_name", "row_no", "run", "somat_time", "utc_time")
    docs = rows.select("file_name", "row_no", F.to_json(F.struct(*rows.columns), records.JSON_OPTIONS).alias("json"))
    env = sinks.json_envelopes(docs, chunk=chunk)
    sinks.write_text_files(env, out_dir, ["file_name", "chunk_no"])
    return env.select("file_name", "n_records", "json")


def sql_over_rides(spark: SparkSession, tables_dir: str, track: int = 18,
                   query: str | None = None) -> DataFrame:
    """Register the ride table as the view `rides` and run the track filter
    (or the caller's SQL over the view)."""
    table(spark, tables_dir, "ride_records").createOrReplaceTempView("rides")
    if query is not None:
        return spark.sql(query)
    return spark.sql("SELECT * FROM rides WHERE track = :track", args={"track": int(track)})


def write_query_result(spark: SparkSession, tables_dir: str, out_dir: str, track: int = 18) -> DataFrame:
    """Save the ride track-filter result in place of any earlier copy."""
    result = sql_over_rides(spark, tables_dir, track).select("file_name", "row_no", "track", "speed")
    return sinks.save_result(result, out_dir)


def sql_over_json(spark: SparkSession, json_dir: str,
                  query: str = "SELECT Direction, count(*) AS n FROM sensor_lake GROUP BY Direction",
                  view: str = "sensor_lake") -> DataFrame:
    """Run SQL over a folder of JSON records whose schema Spark infers."""
    spark.read.option("recursiveFileLookup", "true").json(json_dir).createOrReplaceTempView(view)
    return spark.sql(query)


def write_document_store(spark: SparkSession, tables_dir: str, store: str, batches: int = 3,
                         fmt: str = "parquet") -> DataFrame:
    """Append match_track rows to the store in `batches` batches (by file),
    then read the store back. Re-running a batch replaces it."""
    rows = matching.match_columns(matching.match_track(
        table(spark, tables_dir, "logger_readings"), table(spark, tables_dir, "track_points")))
    rows = rows.select("file_name", "row_no", "match_status", "point_number", "track_km", "track_name")
    part = F.pmod(F.xxhash64("file_name"), F.lit(batches))
    # Matched once; each batch then reads its own part.
    rows = write_and_read(rows.withColumn("part", part), work_path(spark, "matches"), partition_by=["part"])
    for b in range(batches):
        sinks.append_batch(rows.where(F.col("part") == b).drop("part"), store, b, fmt)
    return sinks.read_store(spark, store, fmt)


def wiki_text_extract(spark: SparkSession, dump_path: str, out_dir: str) -> DataFrame:
    """Page texts of a MediaWiki dump written as a corpus folder, one file per
    page; returns page_id, title, text. Pages that share page and revision id
    have files of their own, told apart by `copy`."""
    pages = files.scan_wiki_pages(spark, dump_path).where(F.col("text").isNotNull())
    page = F.xxhash64("page_id", "revision_id").alias("page")
    texts = running_sums(pages.select("page_id", "revision_id", "text", page), ["page"], ["text"], {"copy": F.lit(1)})
    sinks.write_text_files(texts, out_dir, ["page_id", "revision_id", "copy"], text_col="text")
    return pages.select("page_id", "title", "text")


# Reference SQL (DuckDB) over the tables registered as views by name.
RIDES_ON_TRACK_18_SQL = "SELECT * FROM ride_records WHERE track = 18"


def records_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logger row as one JSON object of its columns (strings trimmed)."""
    return records.records_to_json(table(spark, tables_dir, "logger_readings"), ["file_name", "row_no"])


def extract_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor line's position from whichever field shape it uses, with a status."""
    return records.extract_position(table(spark, tables_dir, "sensor_messages"))


def infer_json_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged schema of the sensor feed: one row per field path."""
    return records.infer_json_schema(table(spark, tables_dir, "sensor_messages").select("value"))

_SHAPE_SQL = [("GPSLat", "$.GPSLat", "$.GPSLon"), ("latitude", "$.latitude", "$.longitude"),
              ("gps.GPSLat", "$.gps.GPSLat", "$.gps.GPSLon"), ("gps.latitude", "$.gps.latitude", "$.gps.longitude"),
              ("gps.lat", "$.gps.lat", "$.gps.lng")]


def _num_sql(path: str) -> str:
    return f"TRY_CAST(json_extract_string(jv, '{path}') AS DOUBLE)"


def _case_sql(pick) -> str:
    return "CASE " + " ".join(f"WHEN {_num_sql(a)} IS NOT NULL AND {_num_sql(b)} IS NOT NULL THEN {pick(n, a, b)}"
                              for n, a, b in _SHAPE_SQL) + " END"


SENSOR_POSITIONS_SQL = f"""
WITH l AS (SELECT file_name, line_no, TRY_CAST(value AS JSON) AS j0
           FROM sensor_messages WHERE trim(value, ' ' || chr(9) || chr(13) || chr(10)) <> ''),
j AS (SELECT file_name, line_no, coalesce(json_type(j0) = 'OBJECT', false) AS obj,
             CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS jv FROM l),
s AS (SELECT file_name, line_no, obj,
             coalesce(json_type(jv, '$.gps') = 'OBJECT' AND json_array_length(json_keys(jv, '$.gps')) = 0, false)
               AS gps_empty,
             {_case_sql(lambda n, a, b: repr(n))} AS shape,
             {_case_sql(lambda n, a, b: _num_sql(a))} AS lat,
             {_case_sql(lambda n, a, b: _num_sql(b))} AS lon
      FROM j)
SELECT file_name, line_no, shape,
       CASE WHEN NOT obj THEN 'malformed' WHEN shape IS NOT NULL THEN 'ok'
            WHEN gps_empty THEN 'empty_gps' ELSE 'no_position' END AS status,
       lat, lon
FROM s
"""

# The file readers return the tables they were written from.
RIDE_TABLE_SQL = "SELECT * FROM ride_records"
SURVEY_TABLE_SQL = "SELECT * FROM track_points"
CLOCK_TABLE_SQL = """
SELECT file_name, row_no, somat_time, utc_month, utc_day, utc_hour, utc_minute, utc_second FROM clock_log
"""
FILE_ROW_NUMBERS_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY row_no) - 1 AS seq, row_no FROM logger_readings
"""
RUN_FILE_NAME_PARTS_SQL = r"""
SELECT file_name, row_no,
       regexp_extract(file_name, '[0-9]{1,4}_(.*?)_(.*?)_ALLOUT(.*?).CSV', 1) AS name_date,
       regexp_extract(file_name, '[0-9]{1,4}_(.*?)_(.*?)_ALLOUT(.*?).CSV', 2) AS name_time,
       regexp_extract(file_name, '[0-9]{1,4}_(.*?)_(.*?)_ALLOUT(.*?).CSV', 3) AS name_suffix
FROM logger_readings
"""
SENSOR_LINE_TEXTS_SQL = "SELECT value FROM sensor_messages"
SAVED_RIDES_ON_TRACK_18_SQL = "SELECT file_name, row_no, track, speed FROM ride_records WHERE track = 18"
