"""Tables stored in either layout, and values at the edge of what columns hold.

All log rows and file names here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from borehole import jobs
from borehole.functions import columns
from borehole.operators import sessions


@pytest.mark.parametrize("job", [jobs.las_index_rows])
def test_loaded_ids_follow_the_stored_ones_without_gaps(spark, root, job):
    stored = jobs.high_water_ids(spark, root).select("wellbore_id", "record_id", F.col("max_id").alias("stored"))
    got = (job(spark, root).groupBy("wellbore_id", "record_id")
           .agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count_distinct("id").alias("ids"), F.count("*").alias("n"))
           .join(stored, ["wellbore_id", "record_id"], "left").collect())
    assert got
    for r in got:
        assert r.lo == (r.stored or 0) + 1 and r.ids == r.n == r.hi - r.lo + 1


def test_codes_print_as_plain_decimals(spark):
    df = spark.createDataFrame([(v,) for v in (0.0001, 12345678.5, 3.0, 1711537789.0, -2.25, None)], "v double")
    assert [r[0] for r in df.select(columns.code_text("v")).collect()] == [
        "0.0001", "12345678.5", "3", "1711537789", "-2.25", None]
