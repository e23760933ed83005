"""Place logger readings on the surveyed track.

The survey is a fixed table of track points. Grouping its usable points by
precision-8 geohash gives the cell index: one row per occupied cell with a
short, sorted candidate list. A reading is matched against the candidates of
its own cell only; the cell is an ordinary equi-join key, so the index is
broadcast when its row count is checked to be small and shuffled otherwise,
and the readings are never shuffled in the broadcast case.

match_status of a reading:
  no_fix   - latitude or longitude null or NaN
  invalid  - outside [-90, 90] x [-180, 180]
  no_cell  - no usable survey point in the reading's cell
  matched  - nearest candidate by haversine distance, ties to the lowest number
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrodata.functions import geo
from ferrodata.session import BROADCAST_MAX_ROWS, fits_broadcast, maybe_broadcast

SURVEY_COLUMNS = ["number", "lat", "lon", "track_km", "track_code", "track_name",
                  "sub_track_code", "sub_track_name"]

MATCH_COLUMNS = ["file_name", "row_no", "gps_lat", "gps_lon", "cell", "match_status",
                 "point_number", "track_km", "track_name", "distance_km"]


def usable_points(survey: DataFrame) -> DataFrame:
    """Distinct survey rows whose position is valid (repeated rows once)."""
    return (survey.select(*SURVEY_COLUMNS)
            .where(geo.valid_position(F.col("lat"), F.col("lon")))
            .distinct())


def build_cell_index(points: DataFrame, precision: int = geo.CELL_PRECISION) -> DataFrame:
    """One row per occupied cell: cell_code, cell, n_points, candidates.

    candidates is sorted by point number and holds only the fields a match
    needs, so the broadcast stays small.
    """
    coded = geo.with_geohash_code(points, "lat", "lon", "cell_code", precision)
    cand = F.struct("number", "lat", "lon", "track_km", "track_name")
    return (coded.groupBy("cell_code")
            .agg(F.sort_array(F.collect_list(cand)).alias("candidates"))
            .select("cell_code",
                    geo.code_to_geohash(F.col("cell_code"), precision).alias("cell"),
                    F.size("candidates").cast("long").alias("n_points"),
                    "candidates"))


def cell_index_table(index: DataFrame) -> DataFrame:
    """The index as (cell, n_points, points): the candidates' numbers."""
    return index.select("cell", "n_points",
                        F.transform("candidates", lambda p: p["number"]).alias("points"))


def _status(lat: Column, lon: Column, has_match: Column) -> Column:
    return (F.when(~geo.has_fix(lat, lon), F.lit("no_fix"))
            .when(~geo.valid_position(lat, lon), F.lit("invalid"))
            .when(~has_match, F.lit("no_cell"))
            .otherwise(F.lit("matched")))


def match_to_cells(readings: DataFrame, index: DataFrame, lat: str = "gps_lat",
                   lon: str = "gps_lon", broadcast_max_rows: int = BROADCAST_MAX_ROWS,
                   broadcast_index: bool | None = None) -> DataFrame:
    """Add cell, match_status, point_number, track_km, track_name, distance_km.

    Every input row gives exactly one output row. `broadcast_index` forces
    the join strategy; by default the index is broadcast when its row count
    is at most `broadcast_max_rows`.
    """
    coded = geo.with_geohash_code(readings, lat, lon, "_cell_code", geo.CELL_PRECISION)
    if broadcast_index is None:
        side = maybe_broadcast(index, broadcast_max_rows)
    else:
        side = F.broadcast(index) if broadcast_index else index
    side = side.select(F.col("cell_code").alias("_cell_code"), F.col("candidates").alias("_cands"))
    joined = coded.join(side, "_cell_code", "left")
    rlat, rlon = F.col(lat), F.col(lon)
    best = F.array_min(F.transform(
        "_cands",
        lambda p: F.struct(geo.haversine_km(rlat, rlon, p["lat"], p["lon"]).alias("d"),
                           p["number"].alias("number"), p["track_km"].alias("track_km"),
                           p["track_name"].alias("track_name"))))
    out = joined.withColumn("_best", best)
    matched = F.col("_best").isNotNull()
    return (out
            .withColumn("cell", geo.code_to_geohash(F.col("_cell_code"), geo.CELL_PRECISION))
            .withColumn("match_status", _status(rlat, rlon, matched))
            .withColumn("point_number", F.col("_best.number"))
            .withColumn("track_km", F.col("_best.track_km"))
            .withColumn("track_name", F.col("_best.track_name"))
            .withColumn("distance_km", F.col("_best.d"))
            .drop("_cell_code", "_cands", "_best"))


def match_track(readings: DataFrame, survey: DataFrame, **kwargs) -> DataFrame:
    """match_to_cells over the index built from `survey`; keeps reading columns.

    The index never has more rows than the survey, so unless the caller
    decides, the broadcast is chosen by a bounded row count of the raw
    survey, which avoids building the index once just to count it.
    """
    index = build_cell_index(usable_points(survey))
    if kwargs.get("broadcast_index") is None:
        kwargs["broadcast_index"] = fits_broadcast(survey, kwargs.pop("broadcast_max_rows", BROADCAST_MAX_ROWS))
    return match_to_cells(readings, index, **kwargs)


def match_columns(matched: DataFrame) -> DataFrame:
    return matched.select(*MATCH_COLUMNS)


def geocode_survey(survey: DataFrame, precision: int = geo.MAX_PRECISION) -> DataFrame:
    """Distinct usable survey rows plus geo_code, the geohash of `precision`."""
    return geo.with_geohash(usable_points(survey), "lat", "lon", "geo_code", precision)


def invalid_survey_rows(survey: DataFrame) -> DataFrame:
    """Survey rows that cannot serve as track points, with the first reason.

    no_position (null or NaN coordinate), out_of_range, or repeated (an
    extra copy of an identical row; one copy of each group passes).
    """
    lat, lon = F.col("lat"), F.col("lon")
    reason = (F.when(~geo.has_fix(lat, lon), F.lit("no_position"))
              .when(~geo.valid_position(lat, lon), F.lit("out_of_range")))
    bad = survey.select("number", reason.alias("reason")).where(F.col("reason").isNotNull())
    # Copies of a valid row: count each group once with a partial aggregate,
    # then emit count - 1 rows for it.
    copies = (survey.select(*SURVEY_COLUMNS)
              .where(geo.valid_position(lat, lon))
              .groupBy(*SURVEY_COLUMNS).count()
              .where(F.col("count") > 1)
              .select("number", F.explode(F.sequence(F.lit(2), F.col("count"))).alias("_k"))
              .select("number", F.lit("repeated").alias("reason")))
    return bad.unionByName(copies)


def locate_cells(points: DataFrame, precision: int = geo.CELL_PRECISION) -> DataFrame:
    """Distinct cells of the usable points, with centre and half sizes."""
    cells = geo.with_geohash(points, "lat", "lon", "cell", precision).select("cell").distinct()
    return geo.with_cell_box(cells, "cell", precision).select("cell", "center_lat", "center_lon",
                                                   "lat_err", "lon_err")


def filter_geohash_prefix(lookup: DataFrame, prefix: str) -> DataFrame:
    """Rows of a geocoded lookup whose geo_code starts with `prefix` (case-sensitive)."""
    return lookup.where(F.col("geo_code").startswith(F.lit(prefix)))


def rank_nearby_points(points: DataFrame, lat: float, lon: float, k: int = 20) -> DataFrame:
    """The k points of the probe's precision-8 cell nearest to the probe.

    Only the probe's cell is read: the probe's cell code is computed as a
    one-row frame and semi-joined, so no full ordering of the survey occurs.
    """
    spark = points.sparkSession
    probe = spark.createDataFrame([(float(lat), float(lon))], "plat double, plon double")
    probe = geo.with_geohash_code(probe, "plat", "plon", "cell_code")
    coded = geo.with_geohash_code(points, "lat", "lon", "cell_code")
    near = coded.join(F.broadcast(probe), "cell_code", "inner")
    ranked = near.select(
        "number", "track_name", "track_km",
        geo.haversine_km(F.col("plat"), F.col("plon"), F.col("lat"), F.col("lon")).alias("distance_km"))
    top = ranked.orderBy("distance_km", "number").limit(k)
    # At most k rows remain, so a global window here is cheap.
    return top.select(
        F.row_number().over(Window.orderBy("distance_km", "number")).cast("int").alias("rank"),
        "number", "track_name", "track_km", "distance_km")


def points_within(spark, points_view: str, lat: float, lon: float, radius_km: float,
                  function_name: str = "distance_km") -> DataFrame:
    """SQL over a registered view: points within `radius_km`, ranked by distance.

    The distance function is registered for SQL, so users can write the same
    query by hand. The rank is computed over the filtered rows only.
    """
    geo.register_distance_function(spark, function_name)
    return spark.sql(
        f"""
        SELECT CAST(row_number() OVER (ORDER BY distance_km, number) AS BIGINT) AS rank,
               number, distance_km
        FROM (SELECT number, {function_name}(:plat, :plon, lat, lon) AS distance_km
              FROM {points_view}) d
        WHERE distance_km <= :radius
        """,
        args={"plat": float(lat), "plon": float(lon), "radius": float(radius_km)},
    )


def join_exact_position(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Left join readings to survey points at exactly the same position.

    Several points at one position: the lowest number wins. The survey side
    is first reduced to one row per position, so the join never multiplies
    readings.
    """
    best = (points.where(geo.has_fix(F.col("lat"), F.col("lon")))
            .groupBy("lat", "lon")
            .agg(F.min(F.struct("number", "track_km", "track_name")).alias("p")))
    side = maybe_broadcast(best).select(
        F.col("lat").alias("gps_lat"), F.col("lon").alias("gps_lon"), "p")
    # Spark's join treats NaN as equal to NaN, so exclude NaN keys explicitly.
    keyed = readings.withColumn(
        "_key_ok", geo.has_fix(F.col("gps_lat"), F.col("gps_lon")))
    joined = keyed.join(side, (keyed["gps_lat"] == side["gps_lat"]) & (keyed["gps_lon"] == side["gps_lon"])
                        & keyed["_key_ok"], "left")
    return joined.select(keyed["file_name"], keyed["row_no"], F.col("p.number").alias("number"),
                         F.col("p.track_km").alias("track_km"), F.col("p.track_name").alias("track_name"))


def with_run(df: DataFrame, file_col: str = "file_name", out: str = "run") -> DataFrame:
    """Add the run: the first three '_'-separated fields of the file name."""
    return df.withColumn(out, F.substring_index(F.col(file_col), "_", 3))
