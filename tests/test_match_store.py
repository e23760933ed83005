"""A store of matches follows the survey, whatever changed in it."""

from __future__ import annotations

import pytest

from ferrodata.operators import match_store, matching

SURVEY = ("number long, lat double, lon double, track_km double, track_code int, track_name string, "
          "sub_track_code int, sub_track_name string")


def survey_of(spark, points):
    return spark.createDataFrame([(n, lat, lon, km, 1, "T", 1, None) for n, lat, lon, km in points], SURVEY)


# Far apart, so each point has a cell and an area of its own.
OLD = [(n, -20.0 - n, 118.0, float(n)) for n in range(8)]
STEP = 0.00002
NEW = [(0, -20.0, 118.0, 0.0),                                      # as before
       (1, -21.0, 118.0, 77.0),                                     # the same point with a corrected km
       (2, -22.0, 118.0, 2.0), (20, -22.0 - STEP, 118.0, 2.1),      # a nearer point beside it
       (40, -24.0, 118.0, 4.0),                                     # renumbered; point 3 is gone
       *OLD[5:], (90, -50.0, 118.0, 9.0)]                           # a new stretch


@pytest.fixture
def readings(spark):
    rows = [("f", n, -20.0 - n - STEP, 118.0) for n in range(8)] + [
        ("f", 90, -50.0, 118.0), ("f", 91, None, 118.0), ("f", 92, 95.0, 118.0), ("f", 93, -60.0, 118.0),
        ("f", 2, -22.0 - STEP, 118.0)]
    return spark.createDataFrame(rows, "file_name string, row_no long, gps_lat double, gps_lon double")


def rows(df):
    return sorted(map(str, df.select(*matching.MATCH_COLUMNS).collect()))


def test_update_equals_match_on_new_survey(spark, scratch, readings):
    store = f"{scratch}/store"
    match_store.store_matches(readings, survey_of(spark, OLD), store)
    assert rows(match_store.read_matches(spark, store)) == rows(matching.match_track(readings, survey_of(spark, OLD)))

    got = match_store.rematch(spark, store, survey_of(spark, NEW))
    want = rows(matching.match_track(readings, survey_of(spark, NEW)))
    assert rows(got) == want == rows(match_store.read_matches(spark, store))
    assert sorted(r.row_no for r in got.where("changed").collect()) == [2, 2, 3, 4, 90]
    # Only the readings of changed areas were written again.
    again = spark.read.parquet(f"{store}/matches").where("version = 1")
    assert sorted(r.row_no for r in again.collect()) == [1, 2, 2, 3, 4, 90]

    files = len(spark.read.parquet(f"{store}/matches").inputFiles())
    twice = match_store.rematch(spark, store, survey_of(spark, NEW))
    assert rows(twice) == want and twice.where("changed").count() == 0
    assert len(spark.read.parquet(f"{store}/matches").inputFiles()) == files
    assert rows(match_store.rematch(spark, store, survey_of(spark, OLD))) == rows(
        matching.match_track(readings, survey_of(spark, OLD)))


def test_stopped_update_is_run_again(spark, scratch, readings):
    store = f"{scratch}/store"
    match_store.store_matches(readings, survey_of(spark, OLD), store)
    # Matches of version 1 without an index, as an update leaves them that was stopped.
    (spark.read.parquet(f"{store}/matches").where("row_no = 3").drop("version")
     .write.partitionBy("area").parquet(f"{store}/matches/version=1"))
    assert rows(match_store.read_matches(spark, store)) == rows(matching.match_track(readings, survey_of(spark, OLD)))
    got = match_store.rematch(spark, store, survey_of(spark, NEW))
    assert rows(got) == rows(matching.match_track(readings, survey_of(spark, NEW)))
