"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borehole.session import job_dir, ship_package

#: ASCII white space; everything else belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and continue from the stored copy.

    Unlike a checkpoint this computes ``df`` a single time and keeps it
    compressed.  The folder is new for every call; expire it with the other
    working data of the session.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, a null text as an empty one."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def beside(docs: DataFrame, *columns: Column) -> DataFrame:
    """The rows of ``docs`` as one column ``row`` with ``columns`` beside it, so that names can't clash."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """Back to the columns of ``docs``, some of them ``changed``; new names come last."""
    kept = [changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns]
    return rows.select(*kept, *(column.alias(name) for name, column in changed.items() if name not in docs.columns))


def by_batch(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str, rows: int = 1 << 20) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``, at most ``rows`` at a time; it returns the columns of ``schema``."""
    ship_package(df.sparkSession)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                yield pa.RecordBatch.from_pydict(function(batch.slice(at, rows)), schema=arrow)
        pa.default_memory_pool().release_unused()  # the worker lives on and may serve other work next

    return df.mapInArrow(run, schema)


def held_out_fold(fold: int, folds: int = 5) -> Column:
    """True for the documents that the hash of their id sets aside for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
