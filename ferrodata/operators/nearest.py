"""Exact nearest survey point over the whole survey, across cell borders.

The in-cell match ignores closer points in neighbouring cells. To find the
true nearest point without pairing every reading with every point, we
search a geohash hierarchy (branch and bound):

1. A neighbourhood index lists, for each cell, the points of the 3x3 block
   around it. One broadcast equi-join gives every reading the nearest point
   of its block; the reading is settled when that distance is below a lower
   bound on the distance to anything outside the block.
2. The rest are reduced to distinct positions (a position repeated by a
   third of all readings is then one row). Each position starts with the
   occupied level-1 cells and descends through coarser-to-finer levels. At
   each level a cell is kept only if a lower bound of the distance to its box
   is not above the best upper bound, the distance to a real point inside
   one of the candidate cells.
3. The points of the kept finest cells are measured exactly; the nearest
   (ties to the lowest number) is joined back to the readings.

The bounds are conservative (they never exceed a true distance), so the
result equals a brute-force scan; they only decide how much is pruned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrodata.functions import geo
from ferrodata.operators import matching
from ferrodata.session import BROADCAST_MAX_ROWS, fits_broadcast

# Coarse-to-fine geohash levels visited by the search; the last is the cell level.
SEARCH_LEVELS = (1, 3, 5, 7, geo.CELL_PRECISION)
# Relative slack on lower bounds, so float rounding can only keep extra cells.
_SLACK = 1e-9
_R = geo.EARTH_RADIUS_KM


def _lon_gap_bound(lat: Column, gap_deg: Column) -> Column:
    """Lower bound (km) of the distance to any point whose longitude differs
    by at least `gap_deg` (0..180) from that of a point at `lat`.

    For a gap up to 90 degrees the point-to-meridian distance
    asin(cos(lat) sin(gap)) applies; beyond 90 degrees, or near a pole, the
    distance to the nearest pole, pi/2 - |lat|, bounds it.
    """
    to_pole = F.lit(math.pi / 2) - F.abs(F.radians(lat))
    meridian = F.asin(F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(F.radians(gap_deg))))
    return F.lit(_R) * F.when(gap_deg <= 90.0, F.least(meridian, to_pole)).otherwise(to_pole)


def _box_lower_bound(lat: Column, lon: Column, lat_lo: Column, lat_hi: Column,
                     lon_lo: Column, lon_hi: Column) -> Column:
    """Lower bound (km) of the distance from (lat, lon) to any point of a box."""
    dlat = F.greatest(lat_lo - lat, lat - lat_hi, F.lit(0.0))
    inside_lon = lon.between(lon_lo, lon_hi)
    west = F.pmod(lon_lo - lon, F.lit(360.0))
    east = F.pmod(lon - lon_hi, F.lit(360.0))
    gap = F.when(inside_lon, F.lit(0.0)).otherwise(F.least(west, east))
    lat_bound = F.lit(_R) * F.radians(dlat)
    lon_bound = F.when(gap > 0, _lon_gap_bound(lat, gap)).otherwise(F.lit(0.0))
    return F.greatest(lat_bound, lon_bound)


def _outside_cell_bound(lat: Column, lon: Column, lat_lo: Column, lat_hi: Column,
                        lon_lo: Column, lon_hi: Column) -> Column:
    """Lower bound (km) of the distance from a point in a box to anything outside it."""
    return F.least(
        F.lit(_R) * F.radians(lat - lat_lo),
        F.lit(_R) * F.radians(lat_hi - lat),
        _lon_gap_bound(lat, F.least(lon - lon_lo, lon_hi - lon)),
    )


def _with_box(df: DataFrame, code_col: str, level: int) -> DataFrame:
    """Add lat_lo, lat_hi, lon_lo, lon_hi of the geohash cell in code_col."""
    df = df.withColumn("_box", geo.code_cell_box(F.col(code_col), level))
    df = df.select("*", *[F.col(f"_box.{c}").alias(c) for c in ("center_lat", "center_lon", "lat_err", "lon_err")])
    return (df.withColumn("lat_lo", F.col("center_lat") - F.col("lat_err"))
            .withColumn("lat_hi", F.col("center_lat") + F.col("lat_err"))
            .withColumn("lon_lo", F.col("center_lon") - F.col("lon_err"))
            .withColumn("lon_hi", F.col("center_lon") + F.col("lon_err"))
            .drop("_box", "center_lat", "center_lon", "lat_err", "lon_err"))


def _level_cells(points8: DataFrame, level: int) -> DataFrame:
    """Occupied cells of one level: code, parent code, box and a member point."""
    shift = 5 * (geo.CELL_PRECISION - level)
    cells = (points8.withColumn("code", F.shiftright("cell_code", shift))
             .groupBy("code")
             .agg(F.min(F.struct("number", "lat", "lon")).alias("rep")))
    cells = _with_box(cells, "code", level)
    return cells.select("code", "lat_lo", "lat_hi", "lon_lo", "lon_hi",
                        F.col("rep.lat").alias("rep_lat"), F.col("rep.lon").alias("rep_lon"))


def _prune(pairs: DataFrame) -> DataFrame:
    """Keep the (position, cell) pairs whose cell may hold the nearest point."""
    plat, plon = F.col("plat"), F.col("plon")
    scored = (pairs
              .withColumn("lb", _box_lower_bound(plat, plon, F.col("lat_lo"), F.col("lat_hi"),
                                                 F.col("lon_lo"), F.col("lon_hi")))
              .withColumn("ub", geo.haversine_km(plat, plon, F.col("rep_lat"), F.col("rep_lon"))))
    best = F.min("ub").over(Window.partitionBy("plat", "plon"))
    scored = scored.withColumn("best_ub", F.least(best, F.col("ub_in")))
    # The best bound so far travels down to the next level as ub_in.
    return scored.where(F.col("lb") * (1 - _SLACK) <= F.col("best_ub")).select(
        "plat", "plon", F.col("best_ub").alias("ub_in"), "code")


def _side(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def nearest_points(positions: DataFrame, points: DataFrame, small_survey: bool | None = None) -> DataFrame:
    """Nearest usable survey point for each distinct (plat, plon).

    positions: distinct valid positions with an upper bound ub_in (km;
    null means none). Returns plat, plon, point_number, track_name,
    distance_km. small_survey says whether tables derived from the survey
    (all at most nine times its size) may be broadcast; by default the
    survey's row count decides.
    """
    if small_survey is None:
        small_survey = fits_broadcast(points, BROADCAST_MAX_ROWS // 9)
    points8 = geo.with_geohash_code(points, "lat", "lon", "cell_code")
    levels = list(SEARCH_LEVELS)
    tables = {lv: _side(_level_cells(points8, lv), small_survey) for lv in levels}

    pos = positions.withColumn("ub_in", F.coalesce(F.col("ub_in"), F.lit(float("inf"))))
    first = tables[levels[0]]
    # Seed: every code of the first level (32 at level 1) joined to the occupied ones.
    last_code = 2 ** (5 * levels[0]) - 1
    seeds = pos.withColumn("code", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last_code).cast("long"))))
    frontier = _prune(seeds.join(first, "code"))
    for parent, child in zip(levels, levels[1:]):
        shift = 5 * (child - parent)
        kids = tables[child].withColumn("parent", F.shiftright("code", shift))
        step = (frontier.select("plat", "plon", "ub_in", F.col("code").alias("parent"))
                .join(kids, "parent"))
        frontier = _prune(step)

    cell_points = points8.select(F.col("cell_code").alias("code"), "number", "lat", "lon", "track_name")
    cand = frontier.select("plat", "plon", "code").join(_side(cell_points, small_survey), "code")
    scored = cand.select(
        "plat", "plon",
        F.struct(geo.haversine_km(F.col("plat"), F.col("plon"), F.col("lat"), F.col("lon")).alias("d"),
                 "number", "track_name").alias("c"))
    best = scored.groupBy("plat", "plon").agg(F.min("c").alias("c"))
    return best.select("plat", "plon", F.col("c.number").alias("point_number"),
                       F.col("c.track_name").alias("track_name"), F.col("c.d").alias("distance_km"))


def _with_axes(df: DataFrame, lat: str, lon: str, precision: int) -> DataFrame:
    """Add cx, cy: the cell's longitude and latitude indexes at `precision`
    (a cell is identified by the pair; no bit interleave is needed)."""
    lon_bits, lat_bits = geo._bits(precision)
    return (df.withColumn("cx", geo._axis_index(F.col(lon), 360.0, lon_bits).cast("long"))
            .withColumn("cy", geo._axis_index(F.col(lat), 180.0, lat_bits).cast("long")))


def neighbourhood_index(points: DataFrame, precision: int = geo.CELL_PRECISION) -> DataFrame:
    """For every cell next to an occupied one: the points of its 3x3 block.

    Each point is copied into the keys (cx, cy) of the nine cells around its
    own (longitude wraps; latitude stops at the poles), so a reading finds
    all points of its 3x3 block with one equi-join on its own cell. The
    table grows with the survey only (at most nine times the cell index).
    """
    lon_bits, lat_bits = geo._bits(precision)
    coded = _with_axes(points, "lat", "lon", precision)
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                      for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    moved = coded.select("number", "lat", "lon", "track_name", "cx", "cy", F.explode(steps).alias("s"))
    moved = (moved.withColumn("kx", F.pmod(F.col("cx") + F.col("s.dx"), F.lit(2 ** lon_bits)))
             .withColumn("ky", F.col("cy") + F.col("s.dy"))
             .where(F.col("ky").between(0, 2 ** lat_bits - 1)))
    cand = F.struct("number", "lat", "lon", "track_name")
    return moved.groupBy(F.col("kx").alias("cx"), F.col("ky").alias("cy")).agg(
        F.sort_array(F.collect_list(cand)).alias("cands"))


def true_nearest(readings: DataFrame, survey: DataFrame, with_cell_match: bool = False) -> DataFrame:
    """Nearest usable survey point of every reading with a valid position.

    Returns file_name, row_no, point_number, track_name, distance_km and, if asked
    for, the in-cell match (cell_point, cell_distance_km) for comparisons.
    """
    points = matching.usable_points(survey)
    # Every table below is derived from the survey and at most nine times
    # its size, so one row count decides how all of them are joined.
    small = fits_broadcast(survey, BROADCAST_MAX_ROWS // 9)
    needed = readings.select("file_name", "row_no", "gps_lat", "gps_lon")
    cell_match = []
    if with_cell_match:
        needed = matching.match_track(needed, survey, broadcast_index=small).select(
            *needed.columns, F.col("point_number").alias("cell_point"), F.col("distance_km").alias("cell_distance_km"))
        cell_match = ["cell_point", "cell_distance_km"]
    valid = needed.where(geo.valid_position(F.col("gps_lat"), F.col("gps_lon")))
    valid = _with_axes(valid, "gps_lat", "gps_lon", geo.CELL_PRECISION)
    hood = _side(neighbourhood_index(points), small)
    valid = valid.join(hood, ["cx", "cy"], "left")
    plat, plon = F.col("gps_lat"), F.col("gps_lon")
    best = F.array_min(F.transform(
        "cands", lambda p: F.struct(geo.haversine_km(plat, plon, p["lat"], p["lon"]).alias("d"),
                                    p["number"].alias("number"), p["track_name"].alias("track_name"))))
    lon_bits, lat_bits = geo._bits(geo.CELL_PRECISION)
    w, h = 360.0 / 2 ** lon_bits, 180.0 / 2 ** lat_bits
    # The 3x3 block around the reading's cell: one more cell on every side.
    lon_lo = F.col("cx") * w - 180.0 - w
    lat_lo = F.col("cy") * h - 90.0 - h
    bound = _outside_cell_bound(plat, plon, lat_lo, lat_lo + 3 * h, lon_lo, lon_lo + 3 * w)
    valid = valid.withColumn("_best", best)
    settled_flag = F.coalesce(F.col("_best.d") < bound * (1 - _SLACK), F.lit(False))
    valid = valid.withColumn("_settled", settled_flag).drop("cands", "cx", "cy")

    open_rows = valid.where(~F.col("_settled"))
    positions = (open_rows.groupBy(F.col("gps_lat").alias("plat"), F.col("gps_lon").alias("plon"))
                 .agg(F.min("_best.d").alias("ub_in")))
    found = nearest_points(positions, points, small)
    found = found.select(
        F.col("plat").alias("gps_lat"), F.col("plon").alias("gps_lon"),
        F.col("point_number").alias("n_point"), F.col("track_name").alias("n_track"),
        F.col("distance_km").alias("n_dist"))
    # One pass over the readings: settled rows keep their block's nearest
    # point, the others take the search result for their position (a small
    # table; adaptive execution broadcasts it, or splits hot positions if it
    # must shuffle). Whether a row is settled depends on its position only,
    # so settled rows never meet a search result.
    joined = valid.join(found, ["gps_lat", "gps_lon"], "left")
    settled = F.col("_settled")
    return joined.select(
        "file_name", "row_no",
        F.when(settled, F.col("_best.number")).otherwise(F.col("n_point")).alias("point_number"),
        F.when(settled, F.col("_best.track_name")).otherwise(F.col("n_track")).alias("track_name"),
        F.when(settled, F.col("_best.d")).otherwise(F.col("n_dist")).alias("distance_km"),
        *cell_match)


def cell_border_misses(readings: DataFrame, survey: DataFrame) -> DataFrame:
    """Readings whose in-cell match is not their true nearest point.

    Includes valid readings whose cell holds no point. extra_km is the
    in-cell distance minus the true nearest distance (null for no_cell).
    """
    both = true_nearest(readings, survey, with_cell_match=True)
    return both.where(F.col("cell_point").isNull() | (F.col("cell_point") != F.col("point_number"))).select(
        "file_name", "row_no", "cell_point", F.col("point_number").alias("nearest_point"),
        (F.col("cell_distance_km") - F.col("distance_km")).alias("extra_km"))
