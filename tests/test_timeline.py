"""Time balance, record alignment, sync times and closing reports."""

from __future__ import annotations

from datetime import datetime

import pytest
from borehole.operators import timeline


def test_activity_lasts_over_midnight(spark):
    index = spark.createDataFrame(
        [(7, 1, 1, datetime(2024, 1, 1, 23)), (7, 1, 2, datetime(2024, 1, 3, 1)), (7, 1, 3, None)],
        "wellbore_id bigint, record_id int, id bigint, date timestamp_ntz")
    values = spark.createDataFrame([(7, 1, 1, "ACTC", 5.0), (7, 1, 1, "ACTC", 3.0)],
                                   "wellbore_id bigint, record_id int, idx_id bigint, mnemonic string, value double")
    codes = spark.createDataFrame([(3, "drilling")], "id int, name_ru string")
    rows = timeline.activity_time_balance(index, values, codes).orderBy("day").collect()
    assert [(r.activity, r.seconds) for r in rows] == [("drilling", 3600.0), ("drilling", 86400.0), ("drilling", 3600.0)]
