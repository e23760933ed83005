"""Telemetry jobs over a folder of Parquet tables.

Each job takes the session and the folder holding the tables
(track_points, logger_readings, clock_log, ...) and returns a DataFrame.
Jobs that store a result take an output folder; when it is omitted they
use a new folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrodata.functions import geo
from ferrodata.operators import accuracy, clock, matching, nearest
from ferrodata.session import maybe_broadcast, table, work_path, write_and_read

READING_KEYS = ["file_name", "row_no"]


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "logger_readings")


def _survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "track_points")


def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reading columns plus the in-cell match columns."""
    return matching.match_track(_readings(spark, tables_dir), _survey(spark, tables_dir))


def match_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest surveyed track point of each reading, inside its geohash-8 cell."""
    return matching.match_columns(_matched(spark, tables_dir))


def build_cell_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied geohash-8 cells of the usable survey, with their point numbers."""
    points = matching.usable_points(_survey(spark, tables_dir))
    return matching.cell_index_table(matching.build_cell_index(points))


def geocode_table(spark: SparkSession, tables_dir: str, precision: int = geo.MAX_PRECISION,
                  out_dir: str | None = None) -> DataFrame:
    """Survey rows with a geohash, stored sorted by geo_code and read back."""
    coded = matching.geocode_survey(_survey(spark, tables_dir), precision)
    path = out_dir or work_path(spark, "survey_lookup")
    return write_and_read(coded.orderBy("geo_code"), path)


def geocode_survey_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the precision-12 lookup that matching jobs load, plus a reject table.

    `<out>/lookup` holds the usable rows sorted by geo_code; `<out>/rejected`
    holds the survey rows that have no usable position, with the reason.
    """
    survey = _survey(spark, tables_dir)
    root = out_dir or work_path(spark, "survey_store")
    rejected = matching.invalid_survey_rows(survey).where(F.col("reason") != "repeated")
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    coded = matching.geocode_survey(survey, geo.MAX_PRECISION)
    return write_and_read(coded.orderBy("geo_code"), f"{root}/lookup")


def locate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre and half-size of every occupied geohash-8 cell."""
    return matching.locate_cells(matching.usable_points(_survey(spark, tables_dir)))


def measure_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance between each matched reading and its survey point."""
    matched = _matched(spark, tables_dir).where(F.col("match_status") == "matched")
    pts = matching.usable_points(_survey(spark, tables_dir)).select(
        F.col("number").alias("point_number"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    joined = matched.join(maybe_broadcast(pts), "point_number")
    return joined.select("file_name", "row_no", "point_number",
                         geo.haversine_km(F.col("gps_lat"), F.col("gps_lon"),
                                          F.col("p_lat"), F.col("p_lon")).alias("distance_km"))


def filter_geohash_prefix(spark: SparkSession, tables_dir: str, prefix: str = "qeux",
                          out_dir: str | None = None) -> DataFrame:
    """Stored survey lookup rows whose geo_code starts with `prefix`."""
    lookup = geocode_table(spark, tables_dir, out_dir=out_dir)
    return matching.filter_geohash_prefix(lookup, prefix).select(
        "number", "lat", "lon", "track_name", "geo_code")


def rank_nearby_points(spark: SparkSession, tables_dir: str, lat: float = -22.52958422,
                       lon: float = 118.90767694, k: int = 20) -> DataFrame:
    """Up to k survey points of the probe's cell, nearest first."""
    points = matching.usable_points(_survey(spark, tables_dir))
    return matching.rank_nearby_points(points, lat, lon, k)


def sql_distance_query(spark: SparkSession, tables_dir: str, lat: float = -22.5295,
                       lon: float = 118.9079, radius_km: float = 0.5) -> DataFrame:
    """SQL with a registered distance function: points within a radius, ranked."""
    matching.usable_points(_survey(spark, tables_dir)).createOrReplaceTempView("survey_points")
    return matching.points_within(spark, "survey_points", lat, lon, radius_km)


def validate_survey(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Survey rows failing a check, quarantined in their own stored table."""
    bad = matching.invalid_survey_rows(_survey(spark, tables_dir))
    return write_and_read(bad, out_dir or work_path(spark, "survey_quarantine"))


def join_exact_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey km and name for readings lying exactly on a survey point."""
    return matching.join_exact_position(_readings(spark, tables_dir), _survey(spark, tables_dir))


def true_nearest_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest usable survey point over the whole survey, for valid readings."""
    found = nearest.true_nearest(_readings(spark, tables_dir), _survey(spark, tables_dir))
    return found.select("file_name", "row_no", "point_number", "track_name", "distance_km")


def cell_border_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose in-cell match is not the true nearest survey point."""
    return nearest.cell_border_misses(_readings(spark, tables_dir), _survey(spark, tables_dir))


def match_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched readings and those on another track than the logger recorded."""
    return accuracy.accuracy_overall(_matched(spark, tables_dir))


def match_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """match_accuracy per logger file."""
    return accuracy.accuracy_by_file(_matched(spark, tables_dir))


def match_status_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per run and match status."""
    return accuracy.status_by_run(_matched(spark, tables_dir))


def running_match_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched readings beside their survey point, with per-file running error tallies."""
    points = matching.usable_points(_survey(spark, tables_dir))
    return accuracy.running_errors(_matched(spark, tables_dir), points)


def join_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the UTC parts of their run's clock log at the same logger time."""
    joined = clock.join_clock(_readings(spark, tables_dir), table(spark, tables_dir, "clock_log"))
    return joined.select("file_name", "row_no", "run", "somat_time", *clock.UTC_PARTS)


def label_utc_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the year-less UTC label 'M-d H:m:s'."""
    joined = clock.label_utc_time(join_clock(spark, tables_dir))
    return joined.select("file_name", "row_no", "run", "somat_time", "utc_time")


def pair_run_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logger rows of runs that have a clock log, with that clock file."""
    paired = clock.pair_run_files(_readings(spark, tables_dir), table(spark, tables_dir, "clock_log"))
    return paired.select("file_name", "row_no", "run", "clock_file")


def enrich_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Track match and UTC label of every reading, stored as one table."""
    matched = _matched(spark, tables_dir)
    labelled = clock.label_utc_time(clock.join_clock(matched, table(spark, tables_dir, "clock_log")))
    out = labelled.select("file_name", "row_no", "run", "somat_time", "utc_time", "match_status",
                          "point_number", "track_km", "track_name", "distance_km")
    return write_and_read(out, out_dir or work_path(spark, "enriched_readings"))


def sample_head(spark: SparkSession, tables_dir: str, n: int = 50_000) -> DataFrame:
    """The first n readings in file and row order (a fixed-size extract)."""
    rows = _readings(spark, tables_dir).select("file_name", "row_no", "somat_time", "gps_lat", "gps_lon")
    return rows.orderBy("file_name", "row_no").limit(n)


def _stored_matches(spark: SparkSession, tables_dir: str, store_dir: str | None) -> DataFrame:
    """The document store in `store_dir`, or a new one filled with the track matches."""
    if store_dir:
        return spark.read.parquet(store_dir)
    return write_and_read(match_track(spark, tables_dir), work_path(spark, "document_store"))


def find_one(spark: SparkSession, tables_dir: str, field: str = "track_name",
             value: str = "NBWL", store_dir: str | None = None) -> DataFrame:
    """At most one stored enriched reading whose `field` equals `value` exactly."""
    stored = _stored_matches(spark, tables_dir, store_dir)
    hit = stored.where(F.col(field) == F.lit(value)).orderBy("file_name", "row_no").limit(1)
    return hit.select("file_name", "row_no", "match_status", "track_name")


def unmatched_records(store: DataFrame) -> DataFrame:
    """Stored readings that were not placed on a track.

    The stored match_status decides; rows without one (legacy stores) count
    as unmatched when track_km is null or the text 'NULL'. A matched reading
    whose survey point lacks a km value stays matched.
    """
    km = F.col("track_km")
    legacy = km.isNull() | (km.cast("string") == F.lit("NULL"))
    if "match_status" not in store.columns:
        return store.where(legacy)
    return store.where(F.coalesce(F.col("match_status") != F.lit("matched"), legacy))


def filter_unmatched(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored enriched readings that were not placed on a track, with their status."""
    stored = _stored_matches(spark, tables_dir, store_dir)
    return unmatched_records(stored).select("file_name", "row_no", "match_status")


# Reference SQL (DuckDB) over the tables registered as views by name. The
# geohash-8 cell is computed the same way: longitude and latitude indexes of
# 20 bits each (exact border correction), interleaved longitude first.
_USABLE_POINTS_SQL = """
    SELECT DISTINCT number, lat, lon, track_km, track_code, track_name, sub_track_code, sub_track_name
    FROM track_points
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"""


def _axis_sql(v: str, span: int, bits: int = 20) -> str:
    cells, half = 2 ** bits, 2 ** (bits - 1)
    g = f"floor({v} * {cells} / {span})"
    return (f"least(greatest(CASE WHEN {g} * {span} / {cells} > {v} THEN {g} - 1 "
            f"WHEN ({g} + 1) * {span} / {cells} <= {v} THEN {g} + 1 ELSE {g} END + {half}, 0), {cells - 1})::BIGINT")


def _code_sql(bits: int) -> str:
    """Interleave xi and yi (bits each, longitude first) into one BIGINT."""
    return (f"list_sum([(((xi >> ({bits - 1} - i)) & 1) << ({2 * bits - 1} - 2 * i)) | "
            f"(((yi >> ({bits - 1} - i)) & 1) << ({2 * bits - 2} - 2 * i)) FOR i IN range({bits})])::BIGINT")


def _text_sql(code: str, chars: int) -> str:
    return (f"array_to_string([substr('0123456789bcdefghjkmnpqrstuvwxyz', "
            f"(({code} >> ({5 * chars - 5} - 5 * j)) & 31)::INTEGER + 1, 1) FOR j IN range({chars})], '')")


_CELL_CODE_SQL = ("list_sum([(((xi >> (19 - i)) & 1) << (39 - 2 * i)) | (((yi >> (19 - i)) & 1) << (38 - 2 * i)) "
                  "FOR i IN range(20)])::BIGINT")
_CELL_TEXT_SQL = ("array_to_string([substr('0123456789bcdefghjkmnpqrstuvwxyz', "
                  "((cell_code >> (35 - 5 * j)) & 31)::INTEGER + 1, 1) FOR j IN range(8)], '')")
_HAVERSINE_SQL = ("6371.0 * 2 * atan2(sqrt(pow(sin(radians(p.lat - r.gps_lat) / 2), 2) + cos(radians(r.gps_lat)) "
                  "* cos(radians(p.lat)) * pow(sin(radians(p.lon - r.gps_lon) / 2), 2)), sqrt(1 - (pow(sin(radians("
                  "p.lat - r.gps_lat) / 2), 2) + cos(radians(r.gps_lat)) * cos(radians(p.lat)) * pow(sin(radians("
                  "p.lon - r.gps_lon) / 2), 2))))")

_MATCHED_CTE = f"""
WITH pts AS ({_USABLE_POINTS_SQL}),
pxy AS (SELECT *, {_axis_sql('lon', 360)} AS xi, {_axis_sql('lat', 180)} AS yi FROM pts),
pcell AS (SELECT *, {_CELL_CODE_SQL} AS cell_code FROM pxy),
r0 AS (SELECT row_number() OVER () AS rid, file_name, row_no, gps_lat, gps_lon, recorded_track_name, somat_time,
              gps_lat IS NOT NULL AND gps_lon IS NOT NULL AND NOT isnan(gps_lat) AND NOT isnan(gps_lon) AS fix,
              gps_lat IS NOT NULL AND gps_lon IS NOT NULL AND NOT isnan(gps_lat) AND NOT isnan(gps_lon)
                AND gps_lat BETWEEN -90 AND 90 AND gps_lon BETWEEN -180 AND 180 AS ok
       FROM logger_readings),
rxy AS (SELECT *, CASE WHEN ok THEN {_axis_sql('gps_lon', 360)} END AS xi,
                  CASE WHEN ok THEN {_axis_sql('gps_lat', 180)} END AS yi FROM r0),
r AS (SELECT *, CASE WHEN ok THEN {_CELL_CODE_SQL} END AS cell_code FROM rxy),
best AS (SELECT r.rid, arg_min(p.number, ({_HAVERSINE_SQL}, p.number)) AS point_number,
                min({_HAVERSINE_SQL}) AS distance_km
         FROM r JOIN pcell p ON r.cell_code = p.cell_code GROUP BY r.rid),
matched AS (
  SELECT r.file_name, r.row_no, r.gps_lat, r.gps_lon, r.recorded_track_name, r.somat_time,
         CASE WHEN r.ok THEN {_CELL_TEXT_SQL.replace('cell_code', 'r.cell_code')} END AS cell,
         CASE WHEN NOT r.fix THEN 'no_fix' WHEN NOT r.ok THEN 'invalid'
              WHEN b.point_number IS NULL THEN 'no_cell' ELSE 'matched' END AS match_status,
         b.point_number, p.track_km, p.track_name, b.distance_km, p.lat AS point_lat, p.lon AS point_lon,
         b.point_number IS NOT NULL AND (r.recorded_track_name IS NULL OR r.recorded_track_name <> p.track_name)
           AS wrong
  FROM r LEFT JOIN best b ON r.rid = b.rid
  LEFT JOIN (SELECT DISTINCT number, track_km, track_name, lat, lon FROM pts) p ON p.number = b.point_number)
"""

READINGS_ON_TRACK_SQL = _MATCHED_CTE + """
SELECT file_name, row_no, gps_lat, gps_lon, cell, match_status, point_number, track_km, track_name, distance_km
FROM matched
"""

MATCHED_AND_WRONG_SQL = _MATCHED_CTE + """
SELECT count(*) FILTER (WHERE match_status = 'matched') AS matched, count(*) FILTER (WHERE wrong) AS wrong,
       CASE WHEN count(*) FILTER (WHERE match_status = 'matched') > 0
            THEN count(*) FILTER (WHERE wrong) / count(*) FILTER (WHERE match_status = 'matched') END AS error_rate
FROM matched
"""

MATCHED_AND_WRONG_BY_FILE_SQL = _MATCHED_CTE + """
SELECT file_name, count(*) FILTER (WHERE match_status = 'matched') AS matched, count(*) FILTER (WHERE wrong) AS wrong,
       CASE WHEN count(*) FILTER (WHERE match_status = 'matched') > 0
            THEN count(*) FILTER (WHERE wrong) / count(*) FILTER (WHERE match_status = 'matched') END AS error_rate
FROM matched GROUP BY file_name
"""

STATUS_COUNTS_BY_RUN_SQL = _MATCHED_CTE + """
SELECT split_part(file_name, '_', 1) || '_' || split_part(file_name, '_', 2) || '_' || split_part(file_name, '_', 3)
         AS run, match_status, count(*) AS n
FROM matched GROUP BY ALL
"""

UNMATCHED_READINGS_SQL = _MATCHED_CTE + """
SELECT file_name, row_no, match_status FROM matched WHERE match_status <> 'matched'
"""

MATCHED_DISTANCES_SQL = _MATCHED_CTE + """
SELECT file_name, row_no, point_number, distance_km FROM matched WHERE match_status = 'matched'
"""

RUNNING_ERROR_TALLIES_SQL = _MATCHED_CTE + """
SELECT file_name, row_no, gps_lat, gps_lon, point_lat, point_lon, recorded_track_name, track_name,
       sum(wrong::INTEGER) OVER w AS errors_so_far, count(*) OVER w AS matched_so_far
FROM matched WHERE match_status = 'matched'
WINDOW w AS (PARTITION BY file_name ORDER BY row_no, wrong ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CELL_INDEX_SQL = f"""
WITH pts AS ({_USABLE_POINTS_SQL}),
pxy AS (SELECT *, {_axis_sql('lon', 360)} AS xi, {_axis_sql('lat', 180)} AS yi FROM pts),
pcell AS (SELECT *, {_CELL_CODE_SQL} AS cell_code FROM pxy)
SELECT {_CELL_TEXT_SQL} AS cell, count(*) AS n_points, list_sort(list(number)) AS points
FROM pcell GROUP BY cell_code
"""

NEAREST_POINT_OVERALL_SQL = f"""
WITH p AS ({_USABLE_POINTS_SQL}),
r AS (SELECT file_name, row_no, gps_lat, gps_lon FROM logger_readings
      WHERE gps_lat IS NOT NULL AND gps_lon IS NOT NULL AND NOT isnan(gps_lat) AND NOT isnan(gps_lon)
        AND gps_lat BETWEEN -90 AND 90 AND gps_lon BETWEEN -180 AND 180),
pos AS (SELECT DISTINCT gps_lat, gps_lon FROM r),
best AS (SELECT r.gps_lat, r.gps_lon, arg_min(p.number, ({_HAVERSINE_SQL}, p.number)) AS point_number,
                min({_HAVERSINE_SQL}) AS distance_km
         FROM pos r, p GROUP BY r.gps_lat, r.gps_lon)
SELECT r.file_name, r.row_no, b.point_number, t.track_name, b.distance_km
FROM r JOIN best b USING (gps_lat, gps_lon)
JOIN (SELECT DISTINCT number, track_name FROM p) t ON t.number = b.point_number
"""

_CLOCK_SQL = """
WITH c AS (
  SELECT split_part(file_name, '_', 1) || '_' || split_part(file_name, '_', 2) || '_' || split_part(file_name, '_', 3) AS run,
         somat_time, arg_min(struct_pack(utc_month, utc_day, utc_hour, utc_minute, utc_second), row_no) AS p
  FROM clock_log WHERE NOT isnan(somat_time) GROUP BY ALL),
r AS (SELECT file_name, row_no, somat_time,
             split_part(file_name, '_', 1) || '_' || split_part(file_name, '_', 2) || '_' || split_part(file_name, '_', 3) AS run
      FROM logger_readings)"""

READINGS_WITH_CLOCK_PARTS_SQL = _CLOCK_SQL + """
SELECT r.file_name, r.row_no, r.run, r.somat_time, c.p.utc_month AS utc_month, c.p.utc_day AS utc_day,
       c.p.utc_hour AS utc_hour, c.p.utc_minute AS utc_minute, c.p.utc_second AS utc_second
FROM r LEFT JOIN c ON r.run = c.run AND r.somat_time = c.somat_time
"""

READINGS_WITH_UTC_LABEL_SQL = _CLOCK_SQL + """
SELECT r.file_name, r.row_no, r.run, r.somat_time,
       round_even(c.p.utc_month, 0)::BIGINT || '-' || round_even(c.p.utc_day, 0)::BIGINT || ' ' ||
       round_even(c.p.utc_hour, 0)::BIGINT || ':' || round_even(c.p.utc_minute, 0)::BIGINT || ':' ||
       round_even(c.p.utc_second, 0)::BIGINT AS utc_time
FROM r LEFT JOIN c ON r.run = c.run AND r.somat_time = c.somat_time
"""

RUNS_WITH_CLOCK_LOG_SQL = """
WITH c AS (SELECT split_part(file_name, '_', 1) || '_' || split_part(file_name, '_', 2) || '_' || split_part(file_name, '_', 3) AS run,
                  min(file_name) AS clock_file FROM clock_log GROUP BY 1)
SELECT l.file_name, l.row_no, c.run, c.clock_file
FROM logger_readings l JOIN c
  ON split_part(l.file_name, '_', 1) || '_' || split_part(l.file_name, '_', 2) || '_' || split_part(l.file_name, '_', 3) = c.run
"""

SURVEY_ROW_PROBLEMS_SQL = """
WITH bad AS (
  SELECT number, CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN 'no_position'
                      WHEN NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) THEN 'out_of_range' END AS reason
  FROM track_points),
groups AS (
  SELECT number, count(*) AS n FROM track_points
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  GROUP BY number, lat, lon, track_km, track_code, track_name, sub_track_code, sub_track_name)
SELECT number, reason FROM bad WHERE reason IS NOT NULL
UNION ALL
SELECT number, 'repeated' FROM groups, range(n - 1)
"""

READINGS_ON_EXACT_SURVEY_POINT_SQL = """
WITH p AS (SELECT lat, lon, arg_min(struct_pack(number, track_km, track_name), number) AS s
           FROM track_points WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
           GROUP BY lat, lon)
SELECT r.file_name, r.row_no, p.s.number AS number, p.s.track_km AS track_km, p.s.track_name AS track_name
FROM logger_readings r LEFT JOIN p ON r.gps_lat = p.lat AND r.gps_lon = p.lon
  AND NOT isnan(r.gps_lat) AND NOT isnan(r.gps_lon)
"""

FIRST_READINGS_SQL = """
SELECT file_name, row_no, somat_time, gps_lat, gps_lon FROM logger_readings ORDER BY file_name, row_no LIMIT 50000
"""

ENRICHED_READINGS_SQL = _MATCHED_CTE + """,
c AS (
  SELECT split_part(file_name, '_', 1) || '_' || split_part(file_name, '_', 2) || '_' || split_part(file_name, '_', 3) AS run,
         somat_time, arg_min(struct_pack(utc_month, utc_day, utc_hour, utc_minute, utc_second), row_no) AS p
  FROM clock_log WHERE NOT isnan(somat_time) GROUP BY ALL),
m AS (SELECT *, split_part(file_name, '_', 1) || '_' || split_part(file_name, '_', 2) || '_' ||
                split_part(file_name, '_', 3) AS run FROM matched)
SELECT m.file_name, m.row_no, m.run, m.somat_time,
       round_even(c.p.utc_month, 0)::BIGINT || '-' || round_even(c.p.utc_day, 0)::BIGINT || ' ' ||
       round_even(c.p.utc_hour, 0)::BIGINT || ':' || round_even(c.p.utc_minute, 0)::BIGINT || ':' ||
       round_even(c.p.utc_second, 0)::BIGINT AS utc_time,
       m.match_status, m.point_number, m.track_km, m.track_name, m.distance_km
FROM m LEFT JOIN c ON m.run = c.run AND m.somat_time = c.somat_time
"""


SURVEY_LOOKUP_SQL = f"""
WITH pts AS ({_USABLE_POINTS_SQL}),
pxy AS (SELECT *, {_axis_sql('lon', 360, 30)} AS xi, {_axis_sql('lat', 180, 30)} AS yi FROM pts),
pc AS (SELECT *, {_code_sql(30)} AS code FROM pxy)
SELECT number, lat, lon, track_km, track_code, track_name, sub_track_code, sub_track_name,
       {_text_sql('code', 12)} AS geo_code
FROM pc
"""

SURVEY_LOOKUP_QEUX_SQL = f"""
SELECT number, lat, lon, track_name, geo_code FROM ({SURVEY_LOOKUP_SQL}) WHERE starts_with(geo_code, 'qeux')
"""

CELL_CENTRES_SQL = f"""
WITH pts AS ({_USABLE_POINTS_SQL}),
pxy AS (SELECT DISTINCT {_axis_sql('lon', 360)} AS xi, {_axis_sql('lat', 180)} AS yi FROM pts),
pc AS (SELECT *, {_CELL_CODE_SQL} AS cell_code FROM pxy)
SELECT {_CELL_TEXT_SQL} AS cell,
       yi * (180.0 / 1048576) - 90 + (180.0 / 1048576) / 2 AS center_lat,
       xi * (360.0 / 1048576) - 180 + (360.0 / 1048576) / 2 AS center_lon,
       (180.0 / 1048576) / 2 AS lat_err, (360.0 / 1048576) / 2 AS lon_err
FROM pc
"""

_PROBE_HAVERSINE_SQL = _HAVERSINE_SQL.replace("r.gps_lat", "q.plat").replace("r.gps_lon", "q.plon")

POINTS_NEAREST_PROBE_IN_CELL_SQL = f"""
WITH pts AS ({_USABLE_POINTS_SQL}),
q AS (SELECT -22.52958422::DOUBLE AS plat, 118.90767694::DOUBLE AS plon),
qc AS (SELECT {_axis_sql('plon', 360)} AS qx, {_axis_sql('plat', 180)} AS qy FROM q),
p AS (SELECT *, {_axis_sql('lon', 360)} AS xi, {_axis_sql('lat', 180)} AS yi FROM pts),
c AS (SELECT p.number, p.track_name, p.track_km, {_PROBE_HAVERSINE_SQL} AS distance_km
      FROM p, qc, q WHERE p.xi = qc.qx AND p.yi = qc.qy)
SELECT * FROM (SELECT row_number() OVER (ORDER BY distance_km, number)::INTEGER AS rank, number, track_name,
                      track_km, distance_km FROM c) WHERE rank <= 20
"""

POINTS_WITHIN_HALF_KM_SQL = f"""
WITH p AS ({_USABLE_POINTS_SQL}),
q AS (SELECT -22.5295::DOUBLE AS plat, 118.9079::DOUBLE AS plon),
d AS (SELECT p.number, {_PROBE_HAVERSINE_SQL} AS distance_km FROM p, q)
SELECT row_number() OVER (ORDER BY distance_km, number) AS rank, number, distance_km FROM d WHERE distance_km <= 0.5
"""

FIRST_NBWL_READING_SQL = _MATCHED_CTE + """
SELECT file_name, row_no, match_status, track_name FROM matched WHERE track_name = 'NBWL'
ORDER BY file_name, row_no LIMIT 1
"""

STORED_MATCHES_SQL = _MATCHED_CTE + """
SELECT file_name, row_no, match_status, point_number, track_km, track_name FROM matched
"""

STORED_MATCHES_READ_BACK_SQL = _MATCHED_CTE + """
SELECT file_name, row_no, match_status, track_km, track_name FROM matched
"""

PAIRED_READINGS_WITH_UTC_LABEL_SQL = f"""
SELECT * FROM ({READINGS_WITH_UTC_LABEL_SQL}) l
WHERE l.run IN (SELECT split_part(file_name, '_', 1) || '_' || split_part(file_name, '_', 2) || '_' ||
                       split_part(file_name, '_', 3) FROM clock_log)
"""

# Repeated readings are exact copies, so both sides are compared on distinct
# (file_name, row_no) and the copies are counted back in at the end.
CELL_BORDER_MISSES_SQL = f"""
WITH m AS (SELECT DISTINCT file_name, row_no, match_status, point_number, distance_km FROM ({READINGS_ON_TRACK_SQL})),
n AS (SELECT DISTINCT file_name, row_no, point_number, distance_km FROM ({NEAREST_POINT_OVERALL_SQL}))
SELECT m.file_name, m.row_no, m.point_number AS cell_point, n.point_number AS nearest_point,
       m.distance_km - n.distance_km AS extra_km
FROM m JOIN n USING (file_name, row_no) JOIN (SELECT file_name, row_no FROM logger_readings) k USING (file_name, row_no)
WHERE m.point_number IS NULL OR m.point_number <> n.point_number
"""
