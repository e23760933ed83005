"""Align logger clock time with UTC.

Each run has a clock log mapping logger time (somat_time) to UTC parts. A
reading takes the parts of the clock row with exactly the same somat_time
in the same run; where the log repeats a time, its lowest row_no wins. The
log is first reduced to one row per (run, somat_time) with a partial
aggregate, so the left join that follows can never multiply readings.

Where a reading's exact time is not in the log, `timestamp_readings` counts on
from the last clock row before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrodata.functions.ordered import with_latest_mark
from ferrodata.operators.matching import with_run

UTC_PARTS = ["utc_month", "utc_day", "utc_hour", "utc_minute", "utc_second"]


def clock_by_time(clock_log: DataFrame) -> DataFrame:
    """One row per (run, somat_time): the UTC parts of the lowest row_no.

    NaN logger times are dropped: they equal nothing under exact matching.
    """
    parts = F.struct("row_no", *UTC_PARTS)
    reduced = (with_run(clock_log)
               .where(~F.isnan("somat_time"))
               .groupBy("run", "somat_time")
               .agg(F.min(parts).alias("p")))
    return reduced.select("run", "somat_time", *[F.col(f"p.{c}").alias(c) for c in UTC_PARTS])


def join_clock(readings: DataFrame, clock_log: DataFrame) -> DataFrame:
    """Readings with run and UTC parts (null where the run's log lacks the time)."""
    return join_times(readings, clock_by_time(clock_log))


def join_times(readings: DataFrame, times: DataFrame) -> DataFrame:
    """`join_clock` with the log already reduced by `clock_by_time`, for jobs that share it."""
    return with_run(readings).join(times, ["run", "somat_time"], "left")


def utc_label(month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    """'M-d H:m:s', each part rounded half to even, unpadded, without carry.

    So 59.5 seconds gives 60 and 2.5 gives 2. Null when any part is null
    (or NaN, which has no whole-number form).
    """
    def part(c: Column) -> Column:
        return F.when(~F.isnan(c), F.bround(c, 0)).try_cast("long").cast("string")

    return F.concat(part(month), F.lit("-"), part(day), F.lit(" "), part(hour), F.lit(":"),
                    part(minute), F.lit(":"), part(second))


def label_utc_time(joined: DataFrame) -> DataFrame:
    """Add utc_time to rows that carry the five UTC parts."""
    return joined.withColumn("utc_time", utc_label(*[F.col(c) for c in UTC_PARTS]))


def pair_run_files(readings: DataFrame, clock_log: DataFrame) -> DataFrame:
    """Logger rows of runs that have a clock log, with the run and clock file.

    A run with several clock files pairs with the lowest file name, so a
    reading row is never repeated.
    """
    files = (with_run(clock_log).groupBy("run").agg(F.min("file_name").alias("clock_file")))
    return with_run(readings).join(files, "run", "inner")


def _run_date(run: Column) -> Column:
    """The run's date, from the second '_'-separated field of its name (yyyymmdd); null if that is no date."""
    text = F.split(run, "_", 3)[1]
    part = lambda start, length: F.substring(text, start, length).try_cast("int")
    zero = F.lit(0)
    found = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), zero, zero, zero, F.lit("UTC"))
    return F.when(text.rlike("^[0-9]{8}$"), found)


def clock_moments(clock_log: DataFrame) -> DataFrame:
    """The usable clock rows: run, somat_time, and `moment` with the full minute in microseconds since 1970 and seconds.

    A row is usable if its parts form a real date and time in the year of its run. The
    log holds no year, so a January row of a December run lies in the next year and a
    December row of a January run in the previous one. Where a run repeats a
    somat_time, the lowest row_no of its usable rows wins.
    """
    month, day, hour, minute, second = (F.col(c) for c in UTC_PARTS)
    whole = lambda c: F.when(c == F.floor(c), c).try_cast("int")
    date = _run_date(F.col("run"))
    turn = (F.when((F.month("date") == 12) & (month == 1), 1).when((F.month("date") == 1) & (month == 12), -1)
            .otherwise(0))
    start = F.try_make_timestamp(F.year("date") + turn, whole(month), whole(day), whole(hour), whole(minute),
                                 F.lit(0), F.lit("UTC"))
    usable = (with_run(clock_log).withColumn("date", date.cast("timestamp"))
              .withColumn("minute_us", F.unix_micros(start))
              .where(F.col("minute_us").isNotNull() & (second >= 0) & (second < 60) & ~F.isnan("somat_time")))
    return (usable.groupBy("run", "somat_time").agg(F.min(F.struct("row_no", "minute_us", "utc_second")).alias("p"))
            .select("run", "somat_time", F.struct(F.col("somat_time").alias("at"), "p.minute_us",
                                                  F.col("p.utc_second").alias("second")).alias("moment")))


def timestamp_readings(readings: DataFrame, clock_log: DataFrame) -> DataFrame:
    """Readings with run, `utc_at`, their absolute time, and `gap_s`, the logger seconds since the clock row used.

    The clock row is the run's last usable one that is not after the reading, or its
    first for readings before that; the logger clock carries on from there. Both
    columns are null without a usable clock row or a date in the run's name.
    """
    timed = with_latest_mark(with_run(readings), clock_moments(clock_log), "run", "somat_time", "moment",
                             ties=["file_name", "row_no"])
    gap = F.when(~F.isnan("somat_time"), F.col("somat_time") - F.col("moment.at"))
    micros = F.col("moment.minute_us") + F.round((F.col("moment.second") + gap) * 1e6).try_cast("long")
    return timed.withColumn("gap_s", gap).withColumn("utc_at", F.timestamp_micros(micros)).drop("moment")
