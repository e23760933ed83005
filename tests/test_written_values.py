"""Values of the files that conversion jobs read and write.

All feed lines, wiki pages and logger rows built here are made up for the tests.
"""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ferrodata.operators import search
from ferrodata.plans import conversion, text
from ferrodata.session import table
from ferrodata.sources import files

PAGE = """<page><title>{}</title><ns>0</ns><id>{}</id>{}<revision><id>{}</id>
<timestamp>2019-01-01T00:00:00Z</timestamp>{}</revision></page>"""


def _write(folder: str, name: str, content: str) -> str:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(content)
    return folder


@pytest.fixture
def dump(scratch):
    pages = [("A &amp; B", 1, "", 10, "<text>[[x]] &lt;b&gt;\nnext  </text>"), ("A", 1, "", 11, "<text>newer</text>"),
             ("Twice", 2, "", 20, "<text>same</text>"), ("Twice", 2, "", 20, "<text>same</text>"),
             ("Moved", 3, '<redirect title="A" />', 30, "<text>#REDIRECT [[A]]</text>"), ("Empty", 4, "", 40, "<text />")]
    return _write(scratch, "dump.xml", "<mediawiki>" + "\n".join(PAGE.format(*p) for p in pages) + "</mediawiki>")


def test_wiki_pages(spark, dump):
    got = sorted((r.page_id, r.revision_id, r.title, r.redirect, r.text) for r in files.scan_wiki_pages(spark, dump).collect()
                 if r.page_id != 4)
    assert got == [(1, 10, "A & B", False, "[[x]] <b>\nnext  "), (1, 11, "A", False, "newer"),
                   (2, 20, "Twice", False, "same"), (2, 20, "Twice", False, "same"),
                   (3, 30, "Moved", True, "#REDIRECT [[A]]")]


def test_every_wiki_page_has_a_file(spark, dump):
    out = os.path.join(dump, "texts")
    rows = conversion.wiki_text_extract(spark, os.path.join(dump, "dump.xml"), out).collect()
    want = sorted(["[[x]] <b>\nnext  ", "newer", "same", "same", "#REDIRECT [[A]]"])
    assert sorted(r.text for r in rows) == want
    found = []
    for name in glob.glob(f"{out}/**/part-*", recursive=True):
        with open(name, encoding="utf-8") as file:
            found.append(file.read().removesuffix("\n"))
    assert sorted(found) == want


def test_json_lines_by_schema_and_by_sql(spark, scratch):
    lines = ['{"Direction": "N ", "kmh": 1.5}', '[{"Direction": "S", "kmh": 2}, {"kmh": null}]', "", '{"Direction": "N "}', '{"kmh":']
    _write(scratch, "feed.json", "\n".join(lines))
    schema = T.StructType([T.StructField("Direction", T.StringType()), T.StructField("kmh", T.DoubleType())])
    got = sorted(map(tuple, files.scan_json(spark, scratch, schema).collect()), key=repr)
    assert got == sorted([("N ", 1.5, None), ("S", 2.0, None), (None, None, None), ("N ", None, None),
                          (None, None, '{"kmh":')], key=repr)
    query = "SELECT Direction, count(*) AS n FROM feed WHERE Direction IS NOT NULL GROUP BY Direction"
    assert {r.Direction: r.n for r in conversion.sql_over_json(spark, scratch, query, "feed").collect()} == {"N ": 2, "S": 1}


def test_sensor_records_of_a_logger_file(spark, scratch):
    _write(scratch, "12_20190101_0900_AB_ALLOUTX.CSV",
           "row_no,i_segment,somat_time,direction,latacc,gps_lat,gps_lon\n0,7,1.25,N         ,0.,-20.5,118.25\n1,8,1.5,,1.5,,\n")
    got = sorted(map(tuple, conversion.project_sensor_records(spark, scratch).collect()))
    name = "12_20190101_0900_AB_ALLOUTX.CSV"
    assert got == [(name, 0, 7, 1.25, "N         ", "0", -20.5, 118.25), (name, 1, 8, 1.5, None, "1.5", None, None)]


@pytest.mark.parametrize("job", [conversion.write_json_chunks, conversion.convert_logger_to_json_lines])
def test_json_line_files_hold_every_reading(spark, sf001, scratch, job):
    out = os.path.join(scratch, "lines")
    rows = job(spark, sf001, out, 1000).collect()
    readings = table(spark, sf001, "logger_readings").select("i_segment", "somat_time", "direction", "gps_lat").collect()
    sizes, found = {}, []
    for name in glob.glob(f"{out}/part-*"):
        with open(name, encoding="utf-8") as file:
            part = [json.loads(line) for line in file]
        sizes[os.path.basename(name)] = len(part)
        found += [(r["iSegment"], r["SomatTime"], r["Direction"], r["GPSLat"]) for r in part]
    assert max(sizes.values()) <= 1000
    plain = lambda rows: sorted((repr(tuple(None if str(x) in ("nan", "NaN") else x for x in r)) for r in rows))
    assert plain(found) == plain(readings)
    if job is conversion.write_json_chunks:
        assert {r.out_file: r.n_records for r in rows} == {k: n for k, n in sizes.items() if n}


def test_json_envelopes_number_rows_from_zero(spark, sf001, scratch):
    got = conversion.write_json_envelope(spark, sf001, os.path.join(scratch, "envelopes")).collect()
    readings = table(spark, sf001, "logger_readings").groupBy("file_name").agg(F.sort_array(F.collect_list("row_no")).alias("rows"))
    want = {r.file_name: r.rows for r in readings.collect()}
    assert {r.file_name for r in got} == set(want)
    for r in got:
        (data,) = json.loads(r.json)["data"]
        assert r.n_records == len(want[r.file_name])
        assert [data[str(i)]["row_no"] for i in range(r.n_records)] == want[r.file_name]


def test_search_jobs_store_their_postings_once(spark, tmp_path):
    # Made-up documents; one is empty.
    for name, words in (("a.txt", "from here from"), ("b.txt", "here"), ("c.txt", "")):
        (tmp_path / name).write_text(words)
    postings = text._folder_postings(spark, str(tmp_path))
    assert sorted(map(tuple, postings.collect())) == [
        (" ", "a.txt"), (" ", "b.txt"), (" ", "c.txt"), ("from", "a.txt"), ("here", "a.txt"), ("here", "b.txt")]
    assert "Aggregate" not in postings._jdf.queryExecution().toString()


def test_a_batch_keeps_its_time_and_needs_no_python_for_it(spark, tmp_path, monkeypatch):
    from ferrodata.streaming import streams
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    first = streams._batch_time(spark, str(tmp_path), 0)
    assert first == streams._batch_time(spark, str(tmp_path), 0) != streams._batch_time(spark, str(tmp_path), 1)
