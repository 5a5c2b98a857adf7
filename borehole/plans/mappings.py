"""Curve mappings of LAS files as text that an operator can edit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_mapping_draft(draft: DataFrame, out_dir: str, sep: str = "|") -> None:
    """Save the proposed mapping per file as separated text with a header.

    Making a file takes longer than filling it, so files are dealt to a fixed
    number of tasks, which Spark doesn't merge for their small size.
    """
    tasks = draft.sparkSession.sparkContext.defaultParallelism
    (draft.withColumn("file", F.regexp_replace(F.col("path"), "[^A-Za-z0-9_.-]", "_"))
     .repartition(tasks, "file").sortWithinPartitions("position")
     .write.mode("overwrite").option("sep", sep).option("header", "true")
     .partitionBy("file").csv(out_dir))


def read_mapping_draft(spark: SparkSession, out_dir: str, sep: str = "|") -> DataFrame:
    """Read a saved mapping back with the same separator; blank cells are null."""
    df = spark.read.option("sep", sep).option("header", "true").csv(out_dir)
    return df.select(*[F.nullif(F.trim(F.col(c)), F.lit("")).alias(c) for c in df.columns])
