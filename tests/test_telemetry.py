"""Telemetry operators against reference SQL over the whole sf0.01 tables."""

from __future__ import annotations

import pytest

from borehole import jobs
from borehole.operators import telemetry as tel

from .conftest import assert_same_rows

CASES = [
    ("sample_rows", tel.SAMPLE_ROWS_SQL),
    ("window_values", tel.WINDOW_VALUES_SQL),
    ("local_sample_times", tel.LOCAL_SAMPLE_TIMES_SQL),
    ("filled_channel_grid", tel.FILLED_CHANNEL_GRID_SQL),
    ("sample_activity", tel.SAMPLE_ACTIVITY_SQL),
    ("activity_extremes_observed", tel.ACTIVITY_EXTREMES_OBSERVED_SQL),
    ("wide_samples", tel.WIDE_SAMPLES_SQL),
    ("long_samples", tel.LONG_SAMPLES_SQL),
    ("available_records", tel.AVAILABLE_RECORDS_SQL),
    ("curve_extents", tel.CURVE_EXTENTS_SQL),
    ("high_water_ids", tel.HIGH_WATER_IDS_SQL),
    ("pivot_key_violations", tel.PIVOT_KEY_VIOLATIONS_SQL),
    ("export_key_violations", tel.EXPORT_KEY_VIOLATIONS_SQL),
    ("flagged_readings", tel.FLAGGED_READINGS_SQL),
    ("channel_coverage", tel.CHANNEL_COVERAGE_SQL),
    ("backfilled_samples", tel.BACKFILLED_SAMPLES_SQL),
    ("orphan_values", tel.ORPHAN_VALUES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, root), duck, sql)
