"""A stored table of matched readings that follows the track survey.

When the survey changes, only readings in cells whose points changed can match
otherwise. So the store keeps the cell index its matches were made with. An update
compares it with the new survey's index, cell by cell, and matches again only the
readings of cells that differ.

The readings lie in parts by area (the first geohash letters of their cell). An update
writes the parts of affected areas anew under the next version and leaves all files
as they are. A version counts once its index is stored, which comes last; a stopped
update is simply run again. Of each area, the latest version is the current one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrodata.operators.matching import MATCH_COLUMNS, build_cell_index, match_to_cells, usable_points
from ferrodata.session import maybe_broadcast, work_path, write_and_read

AREA_LETTERS = 5
MATCHES = ("file_name string, row_no long, gps_lat double, gps_lon double, cell string, match_status string, "
           "point_number long, track_km double, track_name string, distance_km double, changed boolean, "
           "version int, area string")
INDEX = ("cell string, candidates array<struct<number:bigint,lat:double,lon:double,track_km:double,track_name:string>>, "
         "version int")


def _table(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(store, name))


def _area(cell) -> Column:
    """The part of a reading; those without a cell share one that no survey changes."""
    return F.coalesce(F.substring(cell, 1, AREA_LETTERS), F.lit("none"))


def _write(matched: DataFrame, index: DataFrame, store: str, version: int) -> None:
    rows = matched.select(*MATCH_COLUMNS, "changed", F.lit(version).alias("version"), _area(F.col("cell")).alias("area"))
    # Even parts: small areas share a task, and an area with very many readings gets several.
    (rows.hint("rebalance", "area").write.mode("append").partitionBy("version", "area")
     .parquet(os.path.join(store, "matches")))
    (index.select("cell", "candidates", F.lit(version).alias("version")).write.mode("append").partitionBy("version")
     .parquet(os.path.join(store, "index")))


def store_matches(readings: DataFrame, survey: DataFrame, store: str) -> None:
    """Match readings to the survey and start a store in the new folder `store`."""
    index = write_and_read(build_cell_index(usable_points(survey)), work_path(readings.sparkSession, "cell-index"))
    _write(match_to_cells(readings, index).withColumn("changed", F.lit(False)), index, store, 0)


def _versions(spark: SparkSession, store: str) -> DataFrame:
    """The finished versions of the store."""
    return _table(spark, store, "index", INDEX).select("version").distinct()


def _current(spark: SparkSession, store: str) -> DataFrame:
    rows = _table(spark, store, "matches", MATCHES)
    latest = (rows.join(F.broadcast(_versions(spark, store)), "version", "left_semi")
              .groupBy("area").agg(F.max("version").alias("version")))
    return rows.join(maybe_broadcast(latest), ["area", "version"], "left_semi")


def read_matches(spark: SparkSession, store: str) -> DataFrame:
    """Every stored reading with its current match."""
    return _current(spark, store).select(*MATCH_COLUMNS)


def rematch(spark: SparkSession, store: str, survey: DataFrame) -> DataFrame:
    """Bring the store up to date with `survey`, and return every stored reading with its match.

    `changed` is true where this update gave another match_status or point_number. An
    area that the survey changed is written anew; the others are not even read for the
    update. With an unchanged survey nothing is written.
    """
    index = write_and_read(build_cell_index(usable_points(survey)), work_path(spark, "cell-index"))
    version = _versions(spark, store).agg(F.max("version")).first()[0]
    before = _table(spark, store, "index", INDEX).where(F.col("version") == version)
    cells = (index.select("cell", F.col("candidates").alias("now"))
             .join(before.select("cell", F.col("candidates").alias("then")), "cell", "full")
             .where(~F.col("now").eqNullSafe(F.col("then"))).select("cell"))
    cells = write_and_read(cells, work_path(spark, "changed-cells"))
    current = _current(spark, store)
    if cells.isEmpty():
        return current.select(*MATCH_COLUMNS, F.lit(False).alias("changed"))

    areas = maybe_broadcast(cells.select(_area(F.col("cell")).alias("area")).distinct())
    affected = current.join(areas, "area", "left_semi")
    cells = maybe_broadcast(cells)
    again = match_to_cells(affected.join(cells, "cell", "left_semi").select(
        "file_name", "row_no", "gps_lat", "gps_lon", F.col("match_status").alias("old_status"),
        F.col("point_number").alias("old_point")), index)
    same = F.col("match_status").eqNullSafe(F.col("old_status")) & F.col("point_number").eqNullSafe(F.col("old_point"))
    kept = affected.join(cells, "cell", "left_anti").withColumn("changed", F.lit(False))
    # A stopped update may have left files; its version number is not used again.
    started = _table(spark, store, "matches", MATCHES).agg(F.max("version")).first()[0]
    update = max(version, started) + 1
    _write(again.withColumn("changed", ~same).select(*MATCH_COLUMNS, "changed").unionByName(
        kept.select(*MATCH_COLUMNS, "changed")), index, store, update)
    return _current(spark, store).select(
        *MATCH_COLUMNS, (F.col("changed") & (F.col("version") == update)).alias("changed"))
