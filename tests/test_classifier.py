"""Held-out accuracy of the activity classifier on the stored sf0.01 tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from borehole import jobs
from borehole.operators import classifier


def test_beats_majority_code_by_ten_points(spark, root):
    out = jobs.rig_activity_classifier(spark, root).cache()
    n = out.count()
    assert n > 0
    acc = out.filter(F.col("actual_code") == F.col("predicted_code")).count() / n
    majority = out.groupBy("actual_code").count().agg(F.max("count")).collect()[0][0] / n
    assert acc >= majority + 0.10
    known = {r.id for r in spark.read.parquet(f"{root}/activity_codes.parquet").collect()}
    assert {r.predicted_code for r in out.select("predicted_code").distinct().collect()} <= known


def test_same_seed_same_predictions(spark, root):
    a = jobs.rig_activity_classifier(spark, root).collect()
    b = jobs.rig_activity_classifier(spark, root).collect()
    assert sorted(a) == sorted(b)


def test_codes_may_be_large(spark):
    rows = [(1, i, datetime(2024, 1, 1 + i % 20), 150.0 if i % 2 else 7.0, float(i % 2)) for i in range(80)]
    samples = spark.createDataFrame(rows, "wellbore_id long, id long, date timestamp_ntz, label double, f_x double")
    out = classifier.train_and_predict(samples, datetime(2024, 1, 15), trees=5, depth=2).collect()
    assert len(out) == 24 and all(r.actual_code == r.predicted_code for r in out)
