"""Unit tests on small inputs built here, including odd rows."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from ferrodata.functions import geo
from ferrodata.functions.ordered import running_sums
from ferrodata.operators import clock, matching, nearest, search
from ferrodata.plans import telemetry
from ferrodata.sources import files

GEOHASH_CASES = [
    (57.64911, 10.40744, "u4pruydqqvj8"),
    (42.6, -5.6, "ezs42e44yx96"),
    (0.0, 0.0, "s00000000000"),
    (-1e-20, -1e-20, "7zzzzzzzzzzz"),
    (90.0, 180.0, "zzzzzzzzzzzz"),
    (-90.0, -180.0, "000000000000"),
    (-20.60475627, 117.16774825, "qs76f1nbw7j3"),
]


def test_geohash_known_values_and_prefix_law(spark):
    df = spark.createDataFrame(GEOHASH_CASES, "lat double, lon double, want string")
    for p in (1, 5, 8, 12):
        df = geo.with_geohash(df, "lat", "lon", f"h{p}", p)
    for row in df.collect():
        assert row.h12 == row.want
        for p in (1, 5, 8):
            assert row[f"h{p}"] == row.want[:p]


def test_geohash_invalid_positions_give_null(spark):
    rows = [(None, 1.0), (float("nan"), 1.0), (91.0, 0.0), (0.0, -180.5)]
    df = geo.with_geohash(spark.createDataFrame(rows, "lat double, lon double"), "lat", "lon", "h", 8)
    assert [r.h for r in df.collect()] == [None] * 4


def test_cell_centre_reencodes_to_its_cell(spark):
    df = spark.createDataFrame(GEOHASH_CASES, "lat double, lon double, want string")
    df = geo.with_cell_box(geo.with_geohash(df, "lat", "lon", "cell", 8), "cell", 8)
    df = geo.with_geohash(df, "center_lat", "center_lon", "again", 8)
    assert all(r.cell == r.again for r in df.collect())
    bad = spark.createDataFrame([("",), ("abc",), ("u4pruydA",), ("u4pruyda",)], "cell string")
    boxes = geo.with_cell_box(bad, "cell", 8).collect()
    assert [r.center_lat for r in boxes] == [None, None, None, None]


def test_haversine_reference_distance(spark):
    d = spark.range(1).select(geo.haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert abs(d - 111.194927) < 1e-6


def _survey(spark, rows):
    return spark.createDataFrame(
        [(n, lat, lon, float(n), 1, name, 0, "S") for n, lat, lon, name in rows],
        "number long, lat double, lon double, track_km double, track_code int, track_name string, "
        "sub_track_code int, sub_track_name string")


def _readings(spark, rows):
    return spark.createDataFrame(rows, "file_name string, row_no long, gps_lat double, gps_lon double")


def test_match_rules_ties_statuses_and_repeats(spark):
    # Two points equidistant from the first reading: the lower number wins.
    survey = _survey(spark, [(7, 10.00001, 20.0, "A"), (3, 9.99999, 20.0, "B"), (3, 9.99999, 20.0, "B"),
                             (9, None, None, "X"), (11, 0.0, 0.0, "Z")])
    readings = _readings(spark, [("f", 0, 10.0, 20.0), ("f", 0, 10.0, 20.0), ("f", 1, None, 1.0),
                                 ("f", 2, float("nan"), 1.0), ("f", 3, 95.0, 1.0), ("f", 4, -45.0, -45.0),
                                 ("f", 5, 0.0, 0.0)])
    out = {(r.row_no, r.match_status, r.point_number) for r in
           matching.match_columns(matching.match_track(readings, survey)).collect()}
    assert (0, "matched", 3) in out
    assert (1, "no_fix", None) in out and (2, "no_fix", None) in out
    assert (3, "invalid", None) in out and (4, "no_cell", None) in out
    assert (5, "matched", 11) in out
    assert matching.match_track(readings, survey).count() == 7


def test_true_nearest_equals_brute_force(spark):
    import itertools
    pts = [(i, 10 + 0.0001 * (i % 7), 20 + 0.00013 * i, f"T{i % 3}") for i in range(60)]
    pts.append((100, -33.0, 151.0, "far"))
    survey = _survey(spark, pts)
    probes = [(a, b) for a, b in itertools.product([10.00005, 10.0004, 9.99], [20.0001, 20.004, 20.2])]
    probes += [(0.0, 0.0), (-33.01, 151.0), (89.9, 179.9)]
    readings = _readings(spark, [("f", i, a, b) for i, (a, b) in enumerate(probes)])
    got = {r.row_no: (r.point_number, r.distance_km) for r in nearest.true_nearest(readings, survey).collect()}
    import math

    def hav(a, b, c, d):
        x = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(math.radians(a)) * math.cos(
            math.radians(c)) * math.sin(math.radians(d - b) / 2) ** 2
        return 6371 * 2 * math.atan2(math.sqrt(x), math.sqrt(1 - x))

    for i, (a, b) in enumerate(probes):
        want = min((hav(a, b, la, lo), n) for n, la, lo, _ in pts)
        assert got[i][0] == want[1]
        assert abs(got[i][1] - want[0]) < 1e-9


def test_utc_label_rounds_half_to_even_without_carry(spark):
    df = spark.createDataFrame([(6.0, 17.0, 21.0, 5.0, 59.5), (1.0, 2.0, 3.0, 4.0, 2.5), (1.0, 2.0, 3.0, 4.0, None)],
                               "m double, d double, h double, mi double, s double")
    got = [r[0] for r in df.select(clock.utc_label(*[F.col(c) for c in df.columns])).collect()]
    assert got == ["6-17 21:5:60", "1-2 3:4:2", None]


def test_clock_join_lowest_row_wins_and_letter_prefix_kept(spark):
    readings = spark.createDataFrame([("tf1_20190101_0000_X_ALLOUTE.CSV", 0, 5.0), ("tf1_20190101_0000_X_ALLOUTE.CSV", 1, 6.0)],
                                     "file_name string, row_no long, somat_time double")
    log = spark.createDataFrame(
        [("tf1_20190101_0000_gpsCL.CSV", 9, 5.0, 1.0, 1.0, 1.0, 1.0, 9.0),
         ("tf1_20190101_0000_gpsCL.CSV", 2, 5.0, 1.0, 1.0, 1.0, 1.0, 2.0)],
        "file_name string, row_no long, somat_time double, utc_month double, utc_day double, "
        "utc_hour double, utc_minute double, utc_second double")
    out = {r.row_no: (r.run, r.utc_second) for r in clock.join_clock(readings, log).collect()}
    assert out == {0: ("tf1_20190101_0000", 2.0), 1: ("tf1_20190101_0000", None)}


# Made-up documents for the search tests; ids hold ':' and the same base
# name appears in two folders.
CORPUS = [("/a/d:1", "from with x"), ("/b/d:1", "Le"), ("/a/d2", "from  y\nthis"), ("/b/d3", "with this"),
          ("/c/d4", "nothing here\r\n"), ("/c/d5", "From, with"), ("/c/empty", "")]


def test_lines_keep_carriage_returns_and_drop_final_newline(spark):
    df = spark.createDataFrame([("p", "a\r\nb\n\nc\n"), ("q", ""), ("r", "\n")], "path string, text string")
    got = sorted((r.path, r.line_no, r.value) for r in search.lines(df).collect())
    assert got == [("p", 0, "a\r"), ("p", 1, "b"), ("p", 2, ""), ("p", 3, "c"), ("r", 0, "")]


def test_corpus_folder_round_trip_with_colon_names(spark, scratch):
    for path, text in CORPUS:
        folder, base = os.path.split(path)
        os.makedirs(scratch + folder, exist_ok=True)
        with open(os.path.join(scratch + folder, files.encode_file_name(base)), "w", newline="") as fh:
            fh.write(text)
    got = sorted((r.doc_id, r.path, r.text) for r in files.scan_corpus(spark, scratch).collect())
    assert got == sorted((p.rsplit("/", 1)[1], p, t) for p, t in CORPUS)


def test_search_leaves_the_store_as_it_is(spark, scratch):
    store = f"{scratch}/store"
    spark.createDataFrame([("f", 1, "matched", "NBWL", 1.0), ("f", 2, "no_cell", None, None)],
                          "file_name string, row_no long, match_status string, track_name string, track_km double"
                          ).write.parquet(store)
    files_before = sorted(os.listdir(store))
    assert [r.row_no for r in telemetry.find_one(spark, "unused", store_dir=store).collect()] == [1]
    assert [r.row_no for r in telemetry.filter_unmatched(spark, "unused", store_dir=store).collect()] == [2]
    assert sorted(os.listdir(store)) == files_before


@pytest.mark.parametrize("k", [None, 0, 7, 1000])
def test_sorted_tokens_with_one_common_token(spark, monkeypatch, k):
    monkeypatch.setattr(search, "RANKS_AT_ONCE", 10)
    texts = [("a", "b " * 45 + "a z"), ("c", "b\nZ é"), ("e", "")]
    got = search.sorted_tokens(spark.createDataFrame(texts, "path string, text string"), k).orderBy("rank").collect()
    want = ["é", "z", *["b"] * 46, "a", "Z"]
    assert [(r["rank"], r.token) for r in got] == list(enumerate(want, 1))[:k]


def test_running_sums_with_one_hot_group(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, k long").repartition(7)
    out = running_sums(df, ["g"], ["k"], {"n": F.lit(1)}, num_partitions=6)
    got = {(r.g, r.k): r.n for r in out.collect()}
    assert all(got[(g, k)] == k + 1 for g, k in rows)


@pytest.mark.parametrize("name", ["match_track", "label_utc_time", "search_keyword"])
def test_no_python_udf_or_cartesian_product_in_plans(spark, sf001, name):
    from ferrodata.plans import telemetry, text
    job = {"match_track": telemetry.match_track, "label_utc_time": telemetry.label_utc_time,
           "search_keyword": text.search_keyword}[name]
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_other_files_in_the_folder_change_no_run_file(spark, scratch):
    # Both files are made up for the test; the clock log is the larger one.
    with open(f"{scratch}/731_20190304_0612_KRTE_ALLOUTE.CSV", "w") as out:
        out.write("row_no,kmh\n1,60\n2,61\n")
    with open(f"{scratch}/731_20190304_0612_gpsCL.CSV", "w") as out:
        out.write("SomatTime,x\n" + "1,2\n" * 5000)
    rows = files.scan_run_files(spark, scratch).orderBy("row_no").collect()
    assert [(r.row_no, r.kmh, r.name_date, r.name_suffix) for r in rows] == [
        ("1", "60", "20190304", "E"), ("2", "61", "20190304", "E")]


def test_header_csv_reads_quotes_and_equal_base_names(spark, scratch):
    for folder, text in [("a", 'x,y\n"p,q", r \n,"say ""hi"""\n'), ("b", "z\n1,2\n")]:
        os.makedirs(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/f.csv", "w") as out:
            out.write(text)
    rows = sorted((r.line_index, sorted(r.fields.items())) for r in files.scan_header_csv(spark, scratch).collect())
    assert rows == [(0, [("x", "p,q"), ("y", "r")]), (0, [("z", "1")]), (1, [("x", ""), ("y", 'say "hi"')])]
