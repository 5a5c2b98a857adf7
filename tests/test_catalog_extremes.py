"""Catalog operators and the extremes report against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from borehole import jobs


def test_backfill_day_equals_report(spark, root):
    """A backfilled day equals the report computed with that as_of."""
    back = jobs.extremes_backfill(spark, root).filter(
        F.col("as_of") == F.lit("2024-04-01 00:00:00").cast("timestamp_ntz")).drop("as_of")
    report = jobs.extremes_report(spark, root)
    assert sorted(back.collect(), key=str) == sorted(report.collect(), key=str)
