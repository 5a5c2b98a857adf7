"""Incremental file jobs: results across several batches and a restart equal the
one-shot computation over the same rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from borehole import jobs


def _land(df, folder, name, parts, key):
    """Write ``df`` as ``parts`` files ordered by ``key`` into ``folder``."""
    ordered = df.orderBy(*key).withColumn("_n", F.monotonically_increasing_id())
    bounds = ordered.approxQuantile("_n", [i / parts for i in range(1, parts)], 0.0)
    edges = [-1] + bounds + [float("inf")]
    paths = []
    for i in range(parts):
        chunk = ordered.filter((F.col("_n") > edges[i]) & (F.col("_n") <= edges[i + 1])).drop("_n")
        tmp = tempfile.mkdtemp(dir=folder)
        chunk.coalesce(1).write.parquet(os.path.join(tmp, "out"))
        part = [f for f in os.listdir(os.path.join(tmp, "out")) if f.endswith(".parquet")][0]
        paths.append((os.path.join(tmp, "out", part), os.path.join(folder, f"{name}_{i}.parquet")))
    return paths


def test_las_stream_in_one_batch_equals_append_load(spark, root):
    got = jobs.las_ingest_stream(spark, root)
    want = jobs.las_ingest(spark, root)
    assert sorted(got.collect()) == sorted(want.collect())


def test_many_shards_share_the_folders_of_a_batch(spark, tmp_path):
    from borehole.streaming import extremes as se
    index = spark.range(300).selectExpr("1L as id", "id as wellbore_id", "1 as record_id", "timestamp_ntz'2024-01-01 00:00:00' as date",
                                        "2.5D as depth")
    values = spark.range(300).selectExpr("id as wellbore_id", "1 as record_id", "1L as idx_id", "'HKLA' as mnemonic",
                                         "double(id) as value", "string(null) as value_str")
    se.extremes_batch(se.tagged_streams(index, values), 0, str(tmp_path))
    assert 1 < len(list((tmp_path / "values" / "batch_id=0").rglob("*.parquet"))) <= se.FOLDERS
    assert sorted(r.min_value for r in se.current_extremes(spark, str(tmp_path)).collect()) == list(range(300))
