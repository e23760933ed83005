"""Jobs read their input once and split large files among tasks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from ferrodata.plans import condition, conversion, text
from ferrodata.session import table
from ferrodata.sources import files


def test_large_csv_is_read_by_many_tasks(spark, scratch):
    with open(f"{scratch}/a.csv", "w", newline="") as fh:
        fh.write("n, name\r\n" + "".join(f'{i},"x, ""{i}"""\r\n' for i in range(5000)) + "\r\n7")
    with open(f"{scratch}/b.csv", "w") as fh:
        fh.write("other\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = files.scan_header_csv(spark, scratch).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({r.task for r in rows}) > 1
    got = {r.line_index: r.fields for r in rows}
    assert len(rows) == len(got) == 5002
    assert all(got[i] == {"n": str(i), "name": f'x, "{i}"'} for i in range(5000))
    assert (got[5000], got[5001]) == ({"n": ""}, {"n": "7"})


def _sources(df):
    return {os.path.dirname(name.removeprefix("file://")) for name in df.inputFiles()}


@pytest.mark.parametrize("chunk", [None, 1000])
def test_json_arrays_are_returned_from_the_written_files(spark, sf001, scratch, chunk):
    arrays = conversion.write_json_array(spark, sf001, f"{scratch}/out", chunk)
    assert all(name.startswith(f"{scratch}/out/") for name in _sources(arrays))
    readings = table(spark, sf001, "logger_readings")
    assert arrays.agg(F.sum("n_records")).first()[0] == readings.count()
    kept = arrays.select("file_name", "chunk_no", F.posexplode(F.from_json("json", "array<struct<row_no:long>>")))
    numbers = [r[0] for r in kept.orderBy("file_name", "chunk_no", "pos").select("col.row_no").collect()]
    assert numbers == [r[0] for r in readings.orderBy("file_name", "row_no").select("row_no").collect()]


def test_converted_run_files_are_returned_from_the_written_files(spark, sf001, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/1_20190304_0612_A_ALLOUTE.CSV", "w") as fh:
        fh.write('row_no,gps_lat,gps_lon,note\n0,0,0,"a, b"\n1,,,\n')
    docs = conversion.batch_convert_run_files(spark, f"{scratch}/in", table(spark, sf001, "track_points"), f"{scratch}/out")
    assert all(name.startswith(f"{scratch}/out/") for name in _sources(docs))
    row = docs.first()
    assert row.n_records == 2 and not row.json.endswith("\n")
    notes = docs.select(F.from_json("json", "array<struct<note:string>>")["note"]).first()[0]
    assert notes == ["a, b", ""]


def test_readings_are_matched_once_for_the_drift(spark, sf001):
    drift = condition.track_km_drift(spark, sf001)
    # The survey is only needed for the match.
    assert not any("track_points" in name for name in drift.inputFiles())


def test_corpus_of_many_small_files_is_read_by_few_tasks(spark, scratch):
    for i in range(600):
        with open(f"{scratch}/d{i}", "w") as fh:
            fh.write("" if i % 100 == 0 else f"text {i}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        whole = files._whole_files(spark, scratch, None)
        tasks = whole.rdd.getNumPartitions()
        docs = {r.doc_id: r.text for r in files.scan_corpus(spark, scratch).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks <= 4 * spark.sparkContext.defaultParallelism < 594
    assert docs == {f"d{i}": "" if i % 100 == 0 else f"text {i}" for i in range(600)}
