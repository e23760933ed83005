"""Structured Streaming forms of the telemetry jobs.

All streams read files that land in a folder. Each start_* function starts a
query and returns it; `trigger` is passed to writeStream.trigger (for
example {"processingTime": "1 second"} or {"availableNow": True}), and the
checkpoint folder makes a restarted query continue where it stopped.

Sinks are idempotent: file sinks are exactly-once through the checkpoint,
and foreachBatch writers overwrite the folder of their own batch id, so a
batch replayed after a failure replaces its output instead of adding to it.
The survey index and clock tables are static sides of stream-static joins.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from ferrodata.operators import accuracy, clock, matching, records
from ferrodata.sources import files, sinks

STORED_STATUSES = ("matched", "no_cell")


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def file_lines(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream of (file_name, line_no, value): every line of every new file.

    `folder` may be a glob such as 'landing/*' to watch subfolders. Each file
    is read whole, so a line's number is its place in the file.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.text(folder, wholetext=True).select("value", F.col("_metadata.file_name").alias("file_name"))
    body = F.regexp_replace("value", "\\n\\z", "")
    parts = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\\n", -1))
    return raw.select("file_name", F.posexplode(parts).alias("line_no", "value")).withColumn(
        "line_no", F.col("line_no").cast("long"))


def classify_sensor_lines(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Match sensor lines to the track and rebuild their records.

    Blank lines get status 'empty'. Others: 'malformed' (not a JSON object),
    'no_fix' (no position pair, gps {} or a null / NaN coordinate), else
    as the track match ('invalid', 'no_cell', 'matched'). record is the
    object with TrackKM and TrackName set from the match (null when
    unmatched), replacing any such keys; other fields are kept.
    """
    v = records.parsed(F.col("value"))
    shaped = lines.withColumn("_v", v)
    _, pos_status, lat, lon = records.position_columns(F.col("_v"))
    shaped = shaped.withColumn("lat", lat).withColumn("lon", lon).withColumn("_pos", pos_status)
    matched = matching.match_to_cells(shaped, index, lat="lat", lon="lon")
    status = (F.when(records.is_blank(F.col("value")), F.lit("empty"))
              .when(F.col("_pos") == "malformed", F.lit("malformed"))
              .when(F.col("_pos") != "ok", F.lit("no_fix"))
              .otherwise(F.col("match_status")))
    fields = F.map_filter(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"),
                          lambda k, _: ~k.isin("TrackKM", "TrackName"))
    body = F.to_json(fields)
    added = F.to_json(F.struct(F.col("track_km").alias("TrackKM"), F.col("track_name").alias("TrackName")),
                      records.JSON_OPTIONS)
    inner = F.expr("substring(_added, 2, length(_added) - 2)")
    record = F.when(F.size(fields) > 0,
                    F.concat(F.expr("substring(_body, 1, length(_body) - 1)"), F.lit(","), inner, F.lit("}"))
                    ).otherwise(F.col("_added"))
    out = matched.withColumn("match_status", status).withColumn("_body", body).withColumn("_added", added)
    return out.withColumn("record", F.when(F.col("_v").isNotNull(), record)).select(
        "file_name", "line_no", "lat", "lon", "cell", "match_status", "point_number", "track_km",
        "track_name", "distance_km", "record")


def start_match_json(spark: SparkSession, in_dir: str, index: DataFrame, store_dir: str, reject_dir: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """New sensor JSON lines, matched and appended to the store (Parquet);
    malformed lines also go to the reject output. Blank lines are dropped."""
    rows = classify_sensor_lines(file_lines(spark, in_dir), index)

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("match_status") != "empty")
        sinks.append_batch(kept, store_dir, batch_id)
        sinks.append_batch(kept.where(F.col("match_status") == "malformed"), reject_dir, batch_id)

    return _trigger(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                    trigger).start()


def start_match_nested(spark: SparkSession, in_dir: str, index: DataFrame, store_dir: str, reject_dir: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store lines with a usable position (matched or no_cell); send the rest,
    with their status, to the reject output."""
    rows = classify_sensor_lines(file_lines(spark, in_dir), index).drop("record")

    def write(batch: DataFrame, batch_id: int) -> None:
        good = F.col("match_status").isin(*STORED_STATUSES)
        sinks.append_batch(batch.where(good), store_dir, batch_id)
        sinks.append_batch(batch.where(~good).select("file_name", "line_no", "match_status"),
                           reject_dir, batch_id)

    return _trigger(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                    trigger).start()


def logger_stream(spark: SparkSession, in_dir: str, schema: T.StructType,
                  max_files: int | None = None) -> DataFrame:
    """Stream of logger CSV rows read by position with a declared schema; the
    header of every file is dropped. Only run files are read."""
    reader = (spark.readStream.schema(schema).option("header", "true")
              .option("pathGlobFilter", "*ALLOUT*.CSV").option("recursiveFileLookup", "true"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.csv(in_dir).withColumn("file_name", F.col("_metadata.file_name"))
    return rows.where(F.col("file_name").rlike(files.RUN_FILE_PATTERN))


def _batch_time(spark: SparkSession, marker_dir: str, batch_id: int) -> str:
    """The batch's processing time, fixed the first time the batch runs.

    It is kept in a one-line marker table so that a replayed batch reuses it
    and writes to the same folder.
    """
    path = os.path.join(marker_dir, str(batch_id))
    try:
        marker = spark.read.text(path).first()
    except AnalysisException:
        marker = None
    # A marker without a line is left by a run that was stopped while writing it.
    if marker:
        return marker[0]
    stamp = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H-%M-%S-%fZ")
    spark.range(0, 1, 1, 1).select(F.lit(stamp).alias("value")).write.mode("overwrite").text(path)
    return stamp


def start_match_csv(spark: SparkSession, in_dir: str, index: DataFrame, lake_dir: str, checkpoint: str,
                    schema: T.StructType, trigger: dict | None = None) -> StreamingQuery:
    """New logger CSV files, matched; each micro-batch is written to its own
    lake folder named by the batch's processing time."""
    rows = logger_stream(spark, in_dir, schema)
    matched = matching.match_to_cells(rows, index)
    out = matched.select(*matching.MATCH_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        stamp = _batch_time(spark, lake_dir + "_batch_times", batch_id)
        batch_time = F.to_timestamp(F.lit(stamp), "yyyy-MM-dd'T'HH-mm-ss-SSSSSS'Z'")
        (batch.withColumn("batch_time", batch_time)
         .write.mode("overwrite").parquet(os.path.join(lake_dir, f"batch={stamp}")))

    return _trigger(out.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                    trigger).start()


def read_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(lake_dir)


ENVELOPE_FIELDS = "struct<file_name:string,row_no:bigint,run:string,somat_time:double,utc_time:string>"


def start_join_clock(spark: SparkSession, in_dir: str, clock_log: DataFrame, out_dir: str, checkpoint: str,
                     schema: T.StructType, trigger: dict | None = None) -> StreamingQuery:
    """New logger rows labelled with UTC time from their run's clock log,
    written per batch and file as {"data":[{"0":{...},...}]} envelopes."""
    rows = logger_stream(spark, in_dir, schema)
    labelled = clock.label_utc_time(clock.join_clock(rows, clock_log))
    out = labelled.select("file_name", "row_no", "run", "somat_time", "utc_time")

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select("file_name", "row_no",
                            F.to_json(F.struct(*out.columns), records.JSON_OPTIONS).alias("json"))
        env = sinks.json_envelopes(docs).withColumn("batch_id", F.lit(batch_id))
        (env.select("batch_id", "file_name", "chunk_no", F.col("json").alias("value"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "file_name", "chunk_no").text(out_dir))

    return _trigger(out.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                    trigger).start()


def read_envelopes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of every written envelope."""
    env = spark.read.text(out_dir)
    parsed = F.from_json("value", f"struct<data:array<map<string,{ENVELOPE_FIELDS}>>>")
    entries = env.select(F.explode(parsed["data"]).alias("m")).select(F.explode("m").alias("k", "r"))
    return entries.select("r.*")


def store_lookups(survey: DataFrame, clock_log: DataFrame, folder: str) -> None:
    """Store the cell index and the clock times that every batch of `start_enrich` looks up."""
    index = matching.build_cell_index(matching.usable_points(survey))
    index.write.mode("errorifexists").parquet(os.path.join(folder, "cells"))
    clock.clock_by_time(clock_log).write.mode("errorifexists").parquet(os.path.join(folder, "times"))


def start_enrich(spark: SparkSession, in_dir: str, lookups: str, out_dir: str, checkpoint: str,
                 schema: T.StructType, trigger: dict | None = None) -> StreamingQuery:
    """New logger rows with their track match and UTC label, added to the enriched table.

    `lookups` is the folder filled by `store_lookups`; batches and restarts share it.
    Each row is placed by itself, so the table does not depend on how rows fall into
    batches. A batch that runs again replaces its own rows. Read the table with `sinks.read_store`.
    """
    index, times = (spark.read.parquet(os.path.join(lookups, name)) for name in ("cells", "times"))
    matched = matching.match_to_cells(logger_stream(spark, in_dir, schema), index)
    out = clock.label_utc_time(clock.join_times(matched, times)).select(
        "file_name", "row_no", "run", "somat_time", "utc_time", "match_status", "point_number", "track_km",
        "track_name", "distance_km")

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, out_dir, batch_id)

    return _trigger(out.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                    trigger).start()


def start_match_accuracy(spark: SparkSession, in_dir: str, index: DataFrame, out_dir: str, checkpoint: str,
                         schema: T.StructType, trigger: dict | None = None) -> StreamingQuery:
    """Per-file matched and wrong counts kept in streaming state; after every
    batch the current counts replace the result table."""
    rows = logger_stream(spark, in_dir, schema)
    matched = matching.match_to_cells(rows, index)
    counts = matched.groupBy("file_name").agg(
        F.count_if(accuracy.is_matched()).alias("matched"), F.count_if(accuracy.is_wrong()).alias("wrong"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("error_rate", F.when(F.col("matched") > 0, F.col("wrong") / F.col("matched")))
         .write.mode("overwrite").parquet(out_dir))

    return _trigger(counts.writeStream.outputMode("complete").foreachBatch(write)
                    .option("checkpointLocation", checkpoint), trigger).start()


def start_spool(spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Land every raw line (empty lines included) into text files, one set per trigger."""
    lines = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n").text(in_dir)
    return _trigger(lines.writeStream.format("text").option("path", out_dir)
                    .option("checkpointLocation", checkpoint), trigger).start()


def start_lines(spark: SparkSession, source: str, out_dir: str, checkpoint: str, fmt: str = "text",
                options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """A checkpointed line stream from a folder (fmt 'text') or a feed the
    user names (e.g. fmt 'socket' with host and port options), stored as Parquet."""
    defaults = {"lineSep": "\n"} if fmt == "text" else {}
    reader = spark.readStream.format(fmt).options(**{**defaults, **(options or {})})
    lines = reader.load(source) if fmt == "text" else reader.load()
    return _trigger(lines.select("value").writeStream.format("parquet").option("path", out_dir)
                    .option("checkpointLocation", checkpoint), trigger).start()


def start_merge_feeds(spark: SparkSession, feeds: dict[str, str], out_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Merge several line feeds (name -> folder) into one stream tagged with
    the feed each line came from."""
    tagged = None
    for name, folder in sorted(feeds.items()):
        one = file_lines(spark, folder).withColumn("feed", F.lit(name))
        tagged = one if tagged is None else tagged.unionByName(one)
    return _trigger(tagged.select("feed", "file_name", "line_no", "value").writeStream.format("parquet")
                    .option("path", out_dir).option("checkpointLocation", checkpoint), trigger).start()


CLOCK_FILE = "_gpsCL.CSV"


def start_pair_runs(spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str,
                    logger_schema: T.StructType, clock_schema: T.StructType,
                    row_no_position: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Pair logger files with their run's clock log whatever order they land in.

    Every batch stores its arrived rows (by run), then recomputes the UTC
    labels of just the runs it touched from all rows stored so far, and
    overwrites those runs' output. A run whose other file is missing
    produces nothing until that file arrives.
    """
    files_stream = spark.readStream.option("pathGlobFilter", "*.CSV").text(in_dir, wholetext=True)
    raw = files_stream.select("value", F.col("_metadata.file_name").alias("file_name"))
    arrived_dir = os.path.join(out_dir, "_arrived")
    result_dir = os.path.join(out_dir, "result")
    logger_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in logger_schema.fields)
    clock_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in clock_schema.fields)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_name", F.posexplode(
            F.split(F.regexp_replace("value", "\\r?\\n\\z", ""), "\\r?\\n", -1)).alias("pos", "line"))
        lines = matching.with_run(lines.where(F.col("pos") > 0))
        is_clock = F.col("file_name").endswith(CLOCK_FILE)
        log_rows = lines.where(~is_clock).select("file_name", "run", F.from_csv("line", logger_ddl).alias("r"))
        clk_rows = lines.where(is_clock).select("file_name", "run", F.from_csv("line", clock_ddl).alias("r"))
        sinks.append_batch(log_rows.select("file_name", "run", "r.*"), os.path.join(arrived_dir, "logger"), batch_id)
        clk = clk_rows.select("file_name", "run", "r.*")
        sinks.append_batch(clk, os.path.join(arrived_dir, "clock"), batch_id)
        touched = lines.select("run").distinct()
        keys = [T.StructField("file_name", T.StringType()), T.StructField("run", T.StringType())]
        stored_log = sinks.read_store(spark, os.path.join(arrived_dir, "logger"),
                                      schema=T.StructType(keys + logger_schema.fields)).join(touched, "run", "left_semi")
        stored_clk = sinks.read_store(spark, os.path.join(arrived_dir, "clock"),
                                      schema=T.StructType(keys + clock_schema.fields)).join(touched, "run", "left_semi")
        stored_clk = stored_clk.select(
            "file_name", F.translate(F.col(f"_c{row_no_position}"), "()", "").cast("long").alias("row_no"),
            *[F.translate(F.col(f"_c{i}"), "()", "").cast("double").alias(n) for i, n in
              [(0, "somat_time"), (10, "utc_month"), (11, "utc_day"), (12, "utc_hour"),
               (13, "utc_minute"), (14, "utc_second")]])
        paired = clock.pair_run_files(stored_log.drop("run"), stored_clk).drop("clock_file")
        labelled = clock.label_utc_time(clock.join_clock(paired.drop("run"), stored_clk))
        out = labelled.select("run", "file_name", "row_no", "somat_time", "utc_time")
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run").parquet(result_dir))

    return _trigger(raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                    trigger).start()


def read_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "result"))

