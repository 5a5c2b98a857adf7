"""Clean copies of the readings table, with the unusable rows set apart."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame

from borehole.operators.readings import READING, reading_verdicts


def clean_telemetry(index: DataFrame, values: DataFrame, out_dir: str) -> DataFrame:
    """Writes the tables ``values``, ``quarantine`` and ``verdicts`` into ``out_dir`` and returns the last.

    ``values`` has one row per sample and channel.  ``quarantine`` holds every
    stored row of unknown samples and of conflicting readings as it was.
    """
    spark, path = values.sparkSession, os.path.join(out_dir, "verdicts")
    found = reading_verdicts(index, values)
    found.write.mode("overwrite").parquet(path)
    verdicts = spark.read.schema(found.schema).parquet(path)
    verdicts.where("verdict = 'clean'").select(*READING, "value", "value_str").write.mode("overwrite").parquet(
        os.path.join(out_dir, "values"))
    unusable = verdicts.where("verdict <> 'clean'").select(*READING)
    same = reduce(Column.__and__, (values[c].eqNullSafe(unusable[c]) for c in READING))
    values.join(unusable, same, "left_semi").write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return verdicts
