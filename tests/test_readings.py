"""Reading times and coverage gaps against plain searches over small built rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from ferrodata.functions.ordered import with_latest_mark
from ferrodata.operators import clock, coverage

CLOCK = ("file_name string, row_no long, somat_time double, utc_month double, utc_day double, utc_hour double, "
         "utc_minute double, utc_second double")
READINGS = "file_name string, row_no long, somat_time double"


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_mark_equals_plain_search(spark, partitions):
    """One group holds most rows, so it spans many slices; some slices hold no mark."""
    rng = random.Random(partitions)
    marks = [("big", float(t), t) for t in rng.sample(range(100, 900), 9)] + [("b", 5.0, 1)]
    rows = [(rng.choice(["big", "big", "big", "b", "none"]), float(rng.randrange(1000)), i) for i in range(500)]
    got = with_latest_mark(spark.createDataFrame(rows, "g string, t double, i int"),
                           spark.createDataFrame(marks, "g string, t double, m int"), "g", "t", "m", ["i"], partitions)
    assert got.columns == ["g", "t", "i", "m"]

    def plain(group, at):
        mine = sorted((t, m) for g, t, m in marks if g == group)
        return max([x for x in mine if x[0] <= at], default=mine[0] if mine else (0, None))[1]

    assert sorted(map(tuple, got.collect())) == sorted(((g, t, i, plain(g, t)) for g, t, i in rows))


def _times(spark, clock_rows, readings):
    timed = clock.timestamp_readings(spark.createDataFrame(readings, READINGS), spark.createDataFrame(clock_rows, CLOCK))
    rows = timed.selectExpr("row_no", "unix_micros(utc_at) us", "gap_s").collect()
    return {r.row_no: (r.us and datetime(1970, 1, 1) + timedelta(microseconds=r.us), r.gap_s) for r in rows}


def test_reading_times_with_gaps_and_rows_before_the_first_clock_row(spark):
    log = [("7_20190304_0612_gpsCL.CSV", 5, 100.0, 3.0, 4.0, 6.0, 12.0, 17.5),
           ("7_20190304_0612_gpsCL.CSV", 2, 100.0, 3.0, 4.0, 6.0, 12.0, 10.25),
           ("7_20190304_0612_gpsCL.CSV", 1, 100.0, 3.0, 4.0, 6.0, 12.0, None),
           ("7_20190304_0612_gpsCL.CSV", 6, 160.0, 3.0, 4.0, 6.0, 13.0, 12.0),
           ("7_20190304_0612_gpsCL.CSV", 7, 150.0, 2.0, 30.0, 6.0, 13.0, 0.0),
           ("7_20190304_0612_gpsCL.CSV", 8, 151.0, 3.0, 4.0, 6.0, 13.0, 60.0),
           ("7_20190304_0612_gpsCL.CSV", 9, 152.0, 3.5, 4.0, 6.0, 13.0, 0.0)]
    name = "7_20190304_0612_ALLOUT.CSV"
    got = _times(spark, log, [(name, 1, 90.0), (name, 2, 100.0), (name, 3, 159.5), (name, 4, 100_000.0),
                              ("8_20190304_0612_ALLOUT.CSV", 5, 100.0), (name, 6, float("nan"))])
    start = datetime(2019, 3, 4, 6, 12, 10, 250_000)
    assert got == {1: (start - timedelta(seconds=10), -10.0), 2: (start, 0.0),
                   3: (start + timedelta(seconds=59.5), 59.5),
                   4: (datetime(2019, 3, 4, 6, 13, 12) + timedelta(seconds=99_840), 99_840.0),
                   5: (None, None), 6: (None, None)}


def test_reading_times_over_new_year(spark):
    log = [("1_20181231_2350_gpsCL.CSV", 0, 0.0, 12.0, 31.0, 23.0, 59.0, 58.0),
           ("1_20181231_2350_gpsCL.CSV", 1, 3.0, 1.0, 1.0, 0.0, 0.0, 1.0),
           ("2_20190101_0005_gpsCL.CSV", 0, 0.0, 12.0, 31.0, 23.0, 59.0, 59.0),
           ("3_20191399_0005_gpsCL.CSV", 0, 0.0, 12.0, 31.0, 23.0, 59.0, 59.0)]
    got = _times(spark, log, [("1_20181231_2350_ALLOUT.CSV", 1, 2.5), ("1_20181231_2350_ALLOUT.CSV", 2, 4.0),
                              ("2_20190101_0005_ALLOUT.CSV", 3, 1.0), ("3_20191399_0005_ALLOUT.CSV", 4, 1.0)])
    assert got == {1: (datetime(2019, 1, 1, 0, 0, 0, 500_000), 2.5), 2: (datetime(2019, 1, 1, 0, 0, 2), 1.0),
                   3: (datetime(2019, 1, 1), 1.0), 4: (None, None)}


SURVEY = ("number long, lat double, lon double, track_km double, track_code int, track_name string, "
          "sub_track_code int, sub_track_name string")


def test_gaps_add_up_to_all_uncovered_points(spark):
    """Points 0.01 degrees apart have cells of their own, so a reading covers one point."""
    rng = random.Random(3)
    points = [(n, -22.0 - n / 100, 118.0 + n // 150, n / 10 if n % 9 else None, n // 150, "T", 1, None)
              for n in range(300)]
    covered = set(rng.sample(range(150), 12))
    odd = [(1000, None, 118.0, 1.0, 0, "T", 1, None), (70_000, 0.0, 0.0, 1.0, 0, "T", 1, None), points[4], points[4]]
    readings = [(points[n][1], points[n][2]) for n in covered] * 3 + [(None, 1.0), (float("nan"), 2.0), (95.0, 2.0)]
    want, run = [], []
    for n in [*range(300), None]:
        if run and (n is None or n in covered or n == 150):
            km = [points[i][3] for i in run if points[i][3] is not None]
            want.append((run[0] // 150, 1, run[0], run[-1], len(run), min(km, default=None), max(km, default=None)))
            run = []
        if n is not None and n not in covered:
            run.append(n)
    got = coverage.coverage_gaps(spark.createDataFrame(points + odd, SURVEY),
                                 spark.createDataFrame(readings, "gps_lat double, gps_lon double"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == want
    assert sum(r[4] for r in want) == 300 - len(covered)
