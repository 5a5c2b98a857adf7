"""Footage for requests against trying every segment for each of them."""

from __future__ import annotations

from borehole.functions import columns as C
from borehole.operators.sessions import epoch_seconds


def test_dates_in_mixed_forms(spark):
    texts = ["2024-02-01", "1706745600", "1706745600123", " 2024-02-01 08:00:00", "2024-02-01T11:00:00+03:00",
             "2024-02-01T08:00:00Z", "2024-02-01T08:00:00.750"]
    rows = spark.createDataFrame([(t,) for t in [*texts, None, "", "soon"]], "t string")
    got = {r.t: r.s for r in rows.select("t", C.mixed_epoch_seconds("t").alias("s")).collect()}
    assert got == {t: epoch_seconds(t) for t in texts} | dict.fromkeys([None, "", "soon"])
