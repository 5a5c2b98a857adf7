"""Telemetry tables that grow by LAS loads, each file stored once.

Every load writes its rows to folders of its own and adds itself to the ledger
last.  Readers only see loads in the ledger, and a load that was stopped midway
is written over by the next run, so it may be repeated at any time.  Rows are
partitioned by wellbore and record: reports for some wells read only theirs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borehole import schemas
from borehole.operators import las, telemetry
from borehole.plans.mappings import read_mapping_draft, write_mapping_draft
from borehole.session import materialize
from borehole.sources.folders import write_partitions
from borehole.streaming.common import exists

SHARD = ["wellbore_id", "record_id"]
LEDGER = ("path string, wellbore_id bigint, record_id int, first_id bigint, last_id bigint, index_rows bigint, "
          "value_rows bigint, load int")


class TelemetryLoads:
    """The stored telemetry tables together with what LAS loads have added to them under ``folder``."""

    def __init__(self, index: DataFrame, values: DataFrame, folder: str):
        self.spark, self.folder = index.sparkSession, folder
        self.first_index, self.first_values = index, values

    def _read(self, name: str, schema: T.StructType | str) -> DataFrame:
        """Rows of the finished loads."""
        path = os.path.join(self.folder, name)
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _added(self, name: str, first: DataFrame) -> DataFrame:
        schema = T.StructType([*first.schema.fields, T.StructField("load", T.IntegerType())])
        return self._read(name, schema).where(F.col("load") <= self.last_load()).drop("load")

    def ledger(self) -> DataFrame:
        """One row per loaded file and record it fills; a file without data lines has one without a record."""
        return self._read("ledger", LEDGER)

    def last_load(self) -> int:
        return self.ledger().agg(F.max("load")).first()[0] or 0

    def index(self) -> DataFrame:
        return self.first_index.unionByName(self._added("telemetry_index", self.first_index))

    def loaded_values(self) -> DataFrame:
        """The readings that loads have added."""
        return self._added("telemetry_values", self.first_values)

    def values(self) -> DataFrame:
        return self.first_values.unionByName(self.loaded_values())

    def extents(self) -> DataFrame:
        """Date and depth bounds of each shard that a load touched, as of its latest load."""
        schema = T.StructType([*telemetry.curve_extents(self.first_index, self.first_values).schema.fields,
                               T.StructField("load", T.IntegerType())])
        found = self._read("curve_extents", schema).where(F.col("load") <= self.last_load())
        latest = found.groupBy(*SHARD).agg(F.max("load").alias("load"))
        return found.join(latest, [*SHARD, "load"], "left_semi").drop("load")

    def new_files(self, files: DataFrame, catalog: DataFrame, wells: DataFrame) -> las.LasBatch:
        """The files that no earlier load has stored, parsed."""
        return las.LasBatch(files.join(self.ledger().select("path"), "path", "left_anti"), catalog, wells)

    def confirm(self, batch: las.LasBatch, mapping: DataFrame) -> None:
        """Load ``batch`` by the mapping that an operator has confirmed.

        The mapping is saved per file, and what is read back decides, so the folder documents the load.
        """
        path = os.path.join(self.folder, "mappings", f"load={self.last_load() + 1}")
        write_mapping_draft(mapping, path)
        batch.confirm(read_mapping_draft(self.spark, path))

    def append(self, batch: las.LasBatch) -> int | None:
        """Store the accepted files of ``batch`` from ``new_files``; returns the load's number, None without any.

        Also writes the rejected files, unit mismatches and the curve extents of the shards touched.
        """
        load = self.last_load() + 1

        def write(name: str, rows: DataFrame) -> None:
            rows.write.mode("overwrite").parquet(os.path.join(self.folder, name, f"load={load}"))

        def write_shards(name: str, rows: DataFrame) -> None:
            path = os.path.join(self.folder, name, f"load={load}")
            # clears what a stopped load has left
            self.spark.createDataFrame([], rows.schema).write.mode("overwrite").partitionBy(*SHARD).parquet(path)
            write_partitions(rows, SHARD, path)

        write("rejects", batch.rejected())
        accepted = materialize(batch.accepted())
        if accepted.isEmpty():
            return None
        write("unit_mismatches", las.unit_mismatches(batch.draft))
        rows = materialize(batch.index_rows(las.high_water(self.index())))
        values = materialize(batch.value_rows(rows).withColumn("value_str", F.lit(None).cast("string")))
        names = lambda schema: [f.name for f in schema]
        index = rows.select(names(schemas.TELEMETRY_INDEX))
        write_shards("telemetry_index", index)
        write_shards("telemetry_values", values.select(names(schemas.TELEMETRY_VALUES)))
        touched = materialize(index.select(*SHARD).distinct())
        mine = lambda table: table.join(touched, SHARD, "left_semi")
        write("curve_extents", telemetry.curve_extents(
            mine(self.index()).unionByName(index), mine(self.values()).unionByName(values.select(self.first_values.columns))))

        written = values.groupBy(*SHARD, F.col("idx_id").alias("id")).agg(F.count("*").alias("n"))
        per_file = rows.join(written, [*SHARD, "id"], "left").groupBy("path", "record_id").agg(
            F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("index_rows"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("value_rows"))
        write("ledger", accepted.join(per_file, "path", "left").select(LEDGER_COLUMNS))
        return load


LEDGER_COLUMNS = [part.split()[0] for part in LEDGER.split(", ")][:-1]


def load_history(loads: TelemetryLoads) -> DataFrame:
    """What each load added per file and record, and how many samples the shard holds now."""
    stored = loads.index().groupBy(*SHARD).agg(F.count("*").alias("stored_rows"))
    return (loads.ledger().where("index_rows > 0").join(stored, SHARD)
            .select("path", *SHARD, F.col("load").alias("run"), "first_id", "last_id", "index_rows", "value_rows", "stored_rows"))
