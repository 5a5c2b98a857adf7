"""Usable readings, sensor outages and depth logs."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from borehole import jobs
from borehole.operators import las, readings
from borehole.plans import cleanup, depthlog

from .conftest import assert_same_rows

CASES = [
    ("telemetry_cleanup", readings.TELEMETRY_CLEANUP_SQL),
    ("sensor_outages", readings.SENSOR_OUTAGES_SQL),
    ("depth_log", depthlog.DEPTH_LOG_SQL),
]

VALUES = "wellbore_id bigint, record_id int, idx_id bigint, mnemonic string, value double, value_str string"


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, root), duck, sql)


def test_unusable_readings_are_set_apart(spark):
    index = spark.createDataFrame([(7, 1, 1), (7, 1, 2)], "wellbore_id bigint, record_id int, id bigint")
    nan = float("nan")
    rows = [(7, 1, 1, "A", 5.0, None), (7, 1, 1, "A", None, "x"), (7, 1, 1, "B", 0.0, None), (7, 1, 1, "B", -0.0, None),
            (7, 1, 1, "C", nan, None), (7, 1, 1, "C", nan, None), (7, 1, 2, "A", nan, None), (7, 1, 2, "A", 1.0, None),
            (7, 1, 2, "D", None, None), (7, 1, 3, "A", 1.0, None), (7, 1, 3, "A", 1.0, None), (7, 1, None, "A", 1.0, None)]
    values = spark.createDataFrame(rows, VALUES)
    out = tempfile.mkdtemp(prefix="cleanup-")
    got = {(r.idx_id, r.mnemonic): (r.value, r.rows, r.verdict) for r in cleanup.clean_telemetry(index, values, out).collect()}
    assert math.isnan(got.pop((1, "C"))[0])
    assert got == {(1, "A"): (5.0, 2, "clean"), (1, "B"): (0.0, 2, "clean"), (2, "A"): (None, 2, "conflict"),
                   (2, "D"): (None, 1, "clean"), (3, "A"): (1.0, 2, "orphan"), (None, "A"): (1.0, 1, "orphan")}
    apart = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert sorted(map(str, apart)) == sorted(str(r) for r in values.collect() if r.idx_id != 1 and r.mnemonic != "D")
    clean = spark.read.parquet(os.path.join(out, "values"))
    again = cleanup.clean_telemetry(index, clean, tempfile.mkdtemp(prefix="cleanup-"))
    assert again.where("verdict <> 'clean' or rows <> 1").isEmpty()
    assert sorted(map(str, again.select(clean.columns).collect())) == sorted(map(str, clean.collect()))


@pytest.mark.parametrize("bucket", [1, 3, 10_000])
def test_outages_over_bucket_borders(spark, bucket):
    given = {"A": {3, 4, 8}, "B": {1, 2, 9, 10}, "C": {5}}
    index = spark.range(1, 11).selectExpr(
        "7L wellbore_id", "1 record_id", "id", "timestamp_ntz'2024-01-01' + make_dt_interval(0, 12 * id) date")
    values = spark.createDataFrame([(7, 1, n, m, 0.0, None) for m, ns in given.items() for n in ns for _ in "ab"], VALUES)
    found = readings.sensor_outages(index, values, bucket=bucket).collect()
    dates = {r.id: r.date for r in index.collect()}
    assert sorted((r.mnemonic, r.from_id, r.samples) for r in found) == [
        ("A", 1, 2), ("A", 5, 3), ("A", 9, 2), ("B", 3, 6), ("C", 1, 4), ("C", 6, 5)]
    assert all(r.from_date == dates[r.from_id] and r.until == dates.get(r.from_id + r.samples) for r in found)


def test_depth_log_files_read_back(spark, root):
    t = jobs.Tables(spark, root)
    log = depthlog.depth_log(t.telemetry_index, t.telemetry_values).cache()
    out = tempfile.mkdtemp(prefix="depth-log-")
    depthlog.write_las(log, out)
    files = depthlog.read_las_files(spark, out)
    assert files.count() == log.select("wellbore_id").distinct().count()
    samples = las.LasBatch(files, t.channel_catalog, t.wells).samples
    tops = samples.where("curve = 'DEPT'").select("path", "line_no", F.col("value").alias("top"))
    got = samples.where("curve <> 'DEPT' and value is not null").join(tops, ["path", "line_no"]).select(
        F.regexp_extract("path", "wellbore_id=([0-9]+)", 1).cast("bigint"), "top", "curve", "value")
    want = log.select("wellbore_id", "top", "mnemonic", "mean_value")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
