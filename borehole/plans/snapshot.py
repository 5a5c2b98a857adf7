"""Telemetry shards as tables partitioned by wellbore and record.

Reports filter on the shard key, so partitioned storage lets the scan read
only the shards a report needs.  Partitions are replaced whole on a rerun, so
a restarted load never duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borehole import schemas
from borehole.sources.folders import write_partitions

SHARD = ["wellbore_id", "record_id"]


def write_partitioned(df: DataFrame, schema, path: str) -> None:
    """Check ``df`` against ``schema`` and write it partitioned by shard."""
    write_partitions(schemas.conform(df, schema), SHARD, path)


def snapshot_load(index: DataFrame, values: DataFrame, out_dir: str) -> DataFrame:
    """Store both telemetry tables by shard and report what each shard holds."""
    spark = index.sparkSession
    idx_path = os.path.join(out_dir, "telemetry_index")
    val_path = os.path.join(out_dir, "telemetry_values")
    write_partitioned(index, schemas.TELEMETRY_INDEX, idx_path)
    write_partitioned(values, schemas.TELEMETRY_VALUES, val_path)
    stored_idx = spark.read.schema(schemas.TELEMETRY_INDEX).parquet(idx_path)
    stored_val = spark.read.schema(schemas.TELEMETRY_VALUES).parquet(val_path)

    def stats(df, name, id_col):
        return df.groupBy(*SHARD).agg(
            F.count(F.lit(1)).alias("rows"), F.min(id_col).alias("min_id"),
            F.max(id_col).alias("max_id")).select(
            F.lit(name).alias("source_table"),
            F.col("wellbore_id").cast("bigint").alias("wellbore_id"),
            F.col("record_id").cast("int").alias("record_id"), "rows", "min_id", "max_id")

    return stats(stored_idx, "telemetry_index", "id").unionByName(
        stats(stored_val, "telemetry_values", "idx_id"))


TELEMETRY_SNAPSHOT_LOAD_SQL = """
SELECT 'telemetry_index' AS source_table, wellbore_id, record_id, count(*) AS rows,
  min(id) AS min_id, max(id) AS max_id FROM telemetry_index GROUP BY wellbore_id, record_id
UNION ALL
SELECT 'telemetry_values', wellbore_id, record_id, count(*), min(idx_id), max(idx_id)
FROM telemetry_values GROUP BY wellbore_id, record_id
"""
