"""Find the stretches of surveyed track that no logger has measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrodata.functions import geo
from ferrodata.functions.ordered import running_sums
from ferrodata.operators.matching import usable_points
from ferrodata.session import maybe_broadcast

LINE = ["track_code", "sub_track_code"]


def with_coverage(points: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `covered`: 1 if some reading lies in the point's geohash-8 cell, else 0.

    The readings are reduced to their distinct cells before they move.
    """
    seen = (geo.with_geohash_code(readings.select("gps_lat", "gps_lon"), "gps_lat", "gps_lon", "cell_code")
            .where(geo.valid_position(F.col("gps_lat"), F.col("gps_lon"))).select("cell_code").distinct()
            .withColumn("covered", F.lit(1)))
    coded = geo.with_geohash_code(points, "lat", "lon", "cell_code")
    return coded.join(maybe_broadcast(seen), "cell_code", "left").withColumn("covered", F.coalesce("covered", F.lit(0)))


def coverage_gaps(survey: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per longest unbroken sequence of survey points without a reading in their cell.

    Points follow each other by number along each line (track_code and
    sub_track_code). Returns the line, first_point, last_point, n_points, and from_km
    and to_km, the least and greatest track_km. Points without a usable position,
    or at (0, 0), are left out and break no sequence.

    Uncovered points belong together if equally many covered ones come before them.
    That count runs over slices of a line, so a gap may span any number of tasks.
    """
    points = usable_points(survey).where(~((F.col("lat") == 0) & (F.col("lon") == 0)))
    counted = running_sums(with_coverage(points, readings).select(*LINE, "number", "track_km", "covered"),
                           LINE, ["number"], {"before": F.col("covered")})
    km = F.when(~F.isnan("track_km"), F.col("track_km"))
    return (counted.where("covered = 0").groupBy(*LINE, "before")
            .agg(F.min("number").alias("first_point"), F.max("number").alias("last_point"),
                 F.count("*").alias("n_points"), F.min(km).alias("from_km"), F.max(km).alias("to_km"))
            .drop("before"))
