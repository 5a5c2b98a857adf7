"""Running per-activity extremes while telemetry samples and readings stream in.

A reading may arrive before or after its index row, and a sample's ACTC
reading may arrive after its other readings, which moves those readings to
another activity group.  Minima and maxima cannot be retracted, so each
micro-batch stores its arrivals and recomputes the extremes of the shards it
touched from everything stored for them.  Shards are dealt into a fixed number
of folders, so their number doesn't multiply the files of a batch; the scan is
pruned to the folders of the touched shards.  The current result of a shard is
the one from the latest batch that touched it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borehole import schemas
from borehole.operators import telemetry as tel
from borehole.streaming.common import exists, read_all, run_until_caught_up

SHARD = tel.SHARD
#: Folders into which a batch deals its shards.
FOLDERS = 64
TOUCHED = T.StructType([T.StructField("wellbore_id", T.LongType()),
                        T.StructField("record_id", T.IntegerType())])
RESULT = T.StructType([
    T.StructField("wellbore_id", T.LongType()), T.StructField("record_id", T.IntegerType()),
    T.StructField("code", T.DoubleType()), T.StructField("mnemonic", T.StringType()),
    T.StructField("min_value", T.DoubleType()), T.StructField("max_value", T.DoubleType()),
    T.StructField("readings", T.LongType()), T.StructField("min_id", T.LongType()),
    T.StructField("date_min", T.TimestampNTZType()), T.StructField("max_id", T.LongType()),
    T.StructField("date_max", T.TimestampNTZType())])


def tagged_streams(index_stream: DataFrame, values_stream: DataFrame) -> DataFrame:
    """Both telemetry streams as one, with a ``kind`` column telling them apart."""
    i = index_stream.withColumn("kind", F.lit("index"))
    v = values_stream.withColumn("kind", F.lit("values"))
    return i.unionByName(v, allowMissingColumns=True)


def _folder() -> Column:
    return F.pmod(F.xxhash64(*SHARD), F.lit(FOLDERS)).cast("int").alias("folder")


def _stored(spark: SparkSession, table: str, schema: T.StructType, upto: int) -> DataFrame:
    if not exists(spark, table):
        return spark.createDataFrame([], schema).withColumn("folder", _folder())
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("folder", T.IntegerType())])
    return (spark.read.schema(full).parquet(table)
            .filter(F.col("batch_id") <= upto).drop("batch_id"))


def extremes_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    b = batch.cache()
    idx = b.filter(F.col("kind") == "index").select(*[f.name for f in schemas.TELEMETRY_INDEX])
    vals = b.filter(F.col("kind") == "values").select(
        *[f.name for f in schemas.TELEMETRY_VALUES])
    for df, name, sample_id in ((idx, "index", "id"), (vals, "values", "idx_id")):
        (df.select("*", _folder()).repartition("folder", F.floor(F.col(sample_id) / tel.TASK_IDS))
         .sortWithinPartitions("folder", *SHARD).write.mode("overwrite").partitionBy("folder")
         .parquet(os.path.join(out_dir, name, f"batch_id={batch_id}")))
    touched = b.select(*SHARD).distinct()
    touched.write.mode("overwrite").parquet(os.path.join(out_dir, "touched",
                                                         f"batch_id={batch_id}"))
    all_idx = _stored(spark, os.path.join(out_dir, "index"), schemas.TELEMETRY_INDEX, batch_id)
    all_vals = _stored(spark, os.path.join(out_dir, "values"), schemas.TELEMETRY_VALUES, batch_id)
    keys = spark.read.parquet(os.path.join(out_dir, "touched", f"batch_id={batch_id}"))
    keys = keys.select("*", _folder())
    mine = lambda rows: rows.join(keys, [*SHARD, "folder"], "left_semi").drop("folder")
    result = tel.activity_extremes_observed(mine(all_idx), mine(all_vals))
    result.write.mode("overwrite").parquet(os.path.join(out_dir, "results",
                                                        f"batch_id={batch_id}"))
    b.unpersist()


def current_extremes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per shard, the extremes written by the latest batch that touched it."""
    touched = read_all(spark, os.path.join(out_dir, "touched"), TOUCHED)
    latest = touched.groupBy(*SHARD).agg(F.max("batch_id").alias("batch_id"))
    results = read_all(spark, os.path.join(out_dir, "results"), RESULT)
    return results.join(latest, SHARD + ["batch_id"], "left_semi").drop("batch_id")


def run_extremes(index_stream: DataFrame, values_stream: DataFrame, out_dir: str) -> DataFrame:
    """Process both streams until caught up; return the current extremes."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        extremes_batch(batch, batch_id, out_dir)

    run_until_caught_up(tagged_streams(index_stream, values_stream), handle,
                        os.path.join(out_dir, "_checkpoint"))
    return current_extremes(index_stream.sparkSession, out_dir)



