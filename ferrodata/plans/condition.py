"""Reports over all runs: loggers whose odometer drifts, and rough kilometres of track."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrodata.functions.ordered import running_sums
from ferrodata.operators import matching
from ferrodata.plans.telemetry import READINGS_ON_TRACK_SQL
from ferrodata.session import maybe_broadcast, table, work_path, write_and_read

CHANNELS = {"rock": "rock", "bounce": "max_bounce", "latacc": "latacc"}


def _placed(readings: DataFrame, survey: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct readings with their run and match; those at (0, 0) count as unmatched."""
    needed = readings.select("file_name", "row_no", "gps_lat", "gps_lon", *columns).distinct()
    placed = matching.with_run(matching.match_track(needed, survey))
    return placed.withColumn("on_track", (F.col("match_status") == "matched")
                             & ~((F.col("gps_lat") == 0) & (F.col("gps_lon") == 0)))


def _quantiles(rows: DataFrame, groups: list[str], value: str, ties: list[str],
               shares: dict[str, float]) -> DataFrame:
    """Exact quantiles per group, between neighbours by linear interpolation, and `n`.

    Ranks come from running counts, so a very large group is spread over many tasks.
    """
    ranked = running_sums(rows, groups, [value, *ties], {"place": F.lit(1)})
    sizes = rows.groupBy(*groups).agg(F.count("*").alias("n"))
    ranked = ranked.join(maybe_broadcast(sizes), groups)

    def at(share: float):
        exact = (F.col("n") - 1) * share
        low, high = (F.max(F.when(F.col("place") - 1 == end(exact), F.col(value))) for end in (F.floor, F.ceil))
        return low + (high - low) * F.max(exact - F.floor(exact))

    return ranked.groupBy(*groups).agg(F.max("n").alias("n"), *[at(s).alias(name) for name, s in shares.items()])


def km_drift(readings: DataFrame, survey: DataFrame) -> DataFrame:
    """Per run, how the recorded track km departs from the matched survey km.

    `drift_km` is the median difference after the run's midpoint in logger time
    minus that up to it. Runs without a difference have n 0 and nulls.
    """
    difference = F.col("recorded_track_km") - F.col("track_km")
    found = (_placed(readings, survey, ["recorded_track_km", "somat_time"])
             .where("on_track").withColumn("km", difference).where(F.col("km").isNotNull() & ~F.isnan("km"))
             .select("run", "file_name", "row_no", "somat_time", "km"))
    # Matched once; the midpoints, ranks and sizes below all read the differences.
    found = write_and_read(found, work_path(readings.sparkSession, "km_differences"))
    middle = found.groupBy("run").agg(((F.min("somat_time") + F.max("somat_time")) / 2).alias("middle"))
    half = F.when(F.col("somat_time") <= F.col("middle"), "early").otherwise("late")
    parts = (found.join(maybe_broadcast(middle), "run")
             .select("run", "file_name", "row_no", "km", F.explode(F.array(F.lit("all"), half)).alias("part")))
    shares = {"min_km": 0.0, "p05_km": 0.05, "p50_km": 0.5, "p95_km": 0.95, "max_km": 1.0}
    stats = _quantiles(parts, ["run", "part"], "km", ["file_name", "row_no"], shares)
    of = lambda part, name: F.max(F.when(F.col("part") == part, F.col(name)))
    by_run = stats.groupBy("run").agg(
        of("all", "n").alias("n"), *[F.round(of("all", c), 6).alias(c) for c in shares],
        F.round(of("late", "p50_km") - of("early", "p50_km"), 6).alias("drift_km"))
    runs = matching.with_run(readings.select("file_name")).select("run").distinct()
    return runs.join(by_run, "run", "left").select(
        "run", F.coalesce("n", F.lit(0)).cast("long").alias("n"), *shares, "drift_km")


def track_condition(readings: DataFrame, survey: DataFrame) -> DataFrame:
    """How vehicles respond on each kilometre of track, over all runs.

    A run's peak is its greatest absolute value in the section. `peak_*` is the
    greatest of these, `usual_*` their median: rough track has a high median,
    a single bad run only a high peak. Null and NaN values are ignored.
    """
    points = survey.groupBy(F.col("number").alias("point_number")).agg(
        F.min("track_code").alias("track_code"), F.min("sub_track_code").alias("sub_track_code"))
    km = F.when(~F.isnan("track_km"), F.floor("track_km")).cast("long")
    section = ["track_code", "sub_track_code", "km"]
    rows = (_placed(readings, survey, ["kmh", *CHANNELS.values()]).where("on_track")
            .join(maybe_broadcast(points), "point_number").withColumn("km", km))
    real = lambda c: F.when(~F.isnan(c), F.col(c))
    runs = rows.groupBy(*section, "run").agg(
        F.count("*").alias("n"), F.sum(real("kmh")).alias("kmh"), F.count(real("kmh")).alias("n_kmh"),
        *[F.max(F.abs(real(c))).alias(name) for name, c in CHANNELS.items()])
    return runs.groupBy(*section).agg(
        F.sum("n").alias("n_readings"), F.count("*").alias("n_runs"),
        F.try_divide(F.sum("kmh"), F.sum("n_kmh")).alias("mean_kmh"),
        *[F.max(c).alias(f"peak_{c}") for c in CHANNELS], *[F.median(c).alias(f"usual_{c}") for c in CHANNELS])


def track_km_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, how the logger's odometer departs from the survey."""
    return km_drift(table(spark, tables_dir, "logger_readings"), table(spark, tables_dir, "track_points"))


def track_condition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle response on each kilometre of track, over all runs."""
    return track_condition(table(spark, tables_dir, "logger_readings"), table(spark, tables_dir, "track_points"))


# Reference SQL (DuckDB) over the tables registered as views by name.
_PLACED_SQL = f"""
WITH m AS (SELECT DISTINCT file_name, row_no, point_number, track_km FROM ({READINGS_ON_TRACK_SQL})
           WHERE match_status = 'matched' AND NOT (gps_lat = 0 AND gps_lon = 0)),
l AS (SELECT DISTINCT * FROM logger_readings),
r AS (SELECT l.*, m.point_number, m.track_km, array_to_string(string_split(file_name, '_')[1:3], '_') AS run
      FROM l JOIN m USING (file_name, row_no))"""

KM_DRIFT_BY_RUN_SQL = _PLACED_SQL + """,
d AS (SELECT run, somat_time, recorded_track_km - track_km AS km FROM r
      WHERE recorded_track_km - track_km IS NOT NULL AND NOT isnan(recorded_track_km - track_km)),
h AS (SELECT *, somat_time <= (min(somat_time) OVER w + max(somat_time) OVER w) / 2 AS early
      FROM d WINDOW w AS (PARTITION BY run)),
runs AS (SELECT DISTINCT array_to_string(string_split(file_name, '_')[1:3], '_') AS run FROM logger_readings)
SELECT run, count(km) AS n, round(min(km), 6), round(quantile_cont(km, 0.05), 6), round(quantile_cont(km, 0.5), 6),
       round(quantile_cont(km, 0.95), 6), round(max(km), 6),
       round(quantile_cont(km, 0.5) FILTER (WHERE NOT early) - quantile_cont(km, 0.5) FILTER (WHERE early), 6)
FROM runs LEFT JOIN h USING (run) GROUP BY run
"""

TRACK_CONDITION_SQL = _PLACED_SQL + """,
p AS (SELECT DISTINCT number AS point_number, track_code, sub_track_code FROM track_points),
s AS (SELECT track_code, sub_track_code, CASE WHEN NOT isnan(track_km) THEN floor(track_km)::BIGINT END AS km, run,
             CASE WHEN NOT isnan(kmh) THEN kmh END AS kmh, CASE WHEN NOT isnan(rock) THEN abs(rock) END AS rock,
             CASE WHEN NOT isnan(max_bounce) THEN abs(max_bounce) END AS bounce,
             CASE WHEN NOT isnan(latacc) THEN abs(latacc) END AS latacc
      FROM r JOIN p USING (point_number)),
u AS (SELECT track_code, sub_track_code, km, run, count(*) AS n, sum(kmh) AS kmh, count(kmh) AS n_kmh,
             max(rock) AS rock, max(bounce) AS bounce, max(latacc) AS latacc FROM s GROUP BY ALL)
SELECT track_code, sub_track_code, km, sum(n)::BIGINT, count(*), sum(kmh) / nullif(sum(n_kmh), 0),
       max(rock), max(bounce), max(latacc), median(rock), median(bounce), median(latacc)
FROM u GROUP BY track_code, sub_track_code, km
"""
