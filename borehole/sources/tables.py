"""Access to the stored tables of one deployment.

A deployment keeps each table as Parquet under one root folder
(``<root>/<table>.parquet``).  Reads are lazy, so filters and projections of a
job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from borehole import schemas


class Tables:
    """Lazy handles on the tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        schema = schemas.TABLES.get(name)
        return schemas.conform(df, schema) if schema is not None else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)
