"""Writers for the datasets the jobs hand to people and downstream systems.

Every writer produces partitioned Parquet, CSV or JSON from Spark tasks, so
no dataset passes through the Spark driver.  Folders are replaced as a whole, or
per partition where a rerun must not touch other partitions.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borehole.operators import las, portal, telemetry
from borehole.session import materialize


def write_usage_report(report: DataFrame, users: DataFrame, groups: DataFrame,
                       out_dir: str) -> None:
    """The usage report as three datasets: user directory, video matrix, login matrix.

    Matrix cells are H:MM:SS text, one column per month in calendar order
    plus a total.
    """
    portal.user_directory(users, groups).write.mode("overwrite").parquet(
        os.path.join(out_dir, "users"))
    portal.usage_matrix(report, "video").write.mode("overwrite").parquet(
        os.path.join(out_dir, "video"))
    portal.usage_matrix(report, "login").write.mode("overwrite").parquet(
        os.path.join(out_dir, "login"))


def write_quarantine(quarantined: DataFrame, log: DataFrame, path: str) -> None:
    """Quarantined log rows, with their full content and reason, as their own table."""
    rows = log.join(quarantined.select("seq", "reason"), "seq", "inner")
    rows.write.mode("overwrite").parquet(path)


def replaced_values(batch: las.LasBatch, stored_values: DataFrame) -> DataFrame:
    """The readings after a replace-mode load: loaded ones, and stored ones under other keys."""
    loaded = materialize(batch.value_rows(batch.index_rows(None)))
    return las.replace_snapshot(stored_values, loaded.withColumn("value_str", F.lit(None).cast("string")),
                                ["wellbore_id", "record_id", "idx_id", "mnemonic"])


def replace_load(batch: las.LasBatch, stored_index: DataFrame, stored_values: DataFrame, out_dir: str) -> str:
    """Write index, values and extents after a replace-mode load as one snapshot, then switch to it.

    A snapshot is a new folder below ``out_dir``.  Readers find it through the
    list of finished snapshots, to which it is added last, so they never see
    half a load.  Returns its name.
    """
    name = f"snapshot-{uuid.uuid4().hex}"
    folder = os.path.join(out_dir, name)
    shard = ["wellbore_id", "record_id"]
    rows = batch.index_rows(None).select(stored_index.columns)
    las.replace_snapshot(stored_index, rows, [*shard, "id"]).write.parquet(os.path.join(folder, "telemetry_index"))
    replaced_values(batch, stored_values).write.parquet(os.path.join(folder, "telemetry_values"))
    spark = stored_index.sparkSession
    index, values = (spark.read.parquet(os.path.join(folder, t)) for t in ("telemetry_index", "telemetry_values"))
    telemetry.curve_extents(index, values).write.parquet(os.path.join(folder, "curve_extents"))
    spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("finished")).write.mode("append").parquet(
        os.path.join(out_dir, "snapshots"))
    return name


def current_snapshot(spark: SparkSession, out_dir: str) -> str:
    """Folder of the newest finished snapshot."""
    newest = spark.read.parquet(os.path.join(out_dir, "snapshots")).agg(F.max_by("name", "finished")).first()[0]
    return os.path.join(out_dir, newest)
