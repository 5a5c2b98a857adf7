"""Tables kept in a relational database, read through JDBC.

Deployments that still hold their telemetry, catalog and portal tables in a
database read them here instead of from Parquet.  ``read_table`` loads a table
or the result of a query; ``scan_id_ranges`` reads a large table as many
parallel id ranges, so no single task (or database cursor) carries the whole
table; ``JdbcTables`` offers the same handles as :class:`~borehole.sources.tables.Tables`.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession

from borehole import schemas

_QUERY = re.compile(r"^\s*(select|with)\b", re.IGNORECASE)


def quote_column(url: str, column: str) -> str:
    """``column`` quoted for the database behind ``url`` (backticks for MySQL and MariaDB)."""
    q = "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
    return f"{q}{column}{q}"


def source_option(table_or_query: str) -> str:
    """The JDBC reader option for ``table_or_query``: ``query`` for a query, else ``dbtable``."""
    return "query" if _QUERY.match(table_or_query) else "dbtable"


def read_table(spark: SparkSession, url: str, table_or_query: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Load a database table, or the result of a ``SELECT``/``WITH`` query.

    Filters and projections applied to the result are pushed into the
    database by Spark's JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.option(source_option(table_or_query), table_or_query).load()


def id_bounds(spark: SparkSession, url: str, table: str, column: str = "id",
              properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest ``column`` value of ``table``, computed by the database."""
    c = quote_column(url, column)
    row = read_table(spark, url,
                     f"SELECT MIN({c}) AS lo, MAX({c}) AS hi FROM {table}",
                     properties).first()
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    return (None if lo is None else int(lo)), (None if hi is None else int(hi))


def scan_id_ranges(spark: SparkSession, url: str, table: str, column: str = "id",
                   step: int = 5000, properties: dict[str, str] | None = None,
                   max_partitions: int | None = None) -> DataFrame:
    """Read ``table`` in parallel ranges of about ``step`` values of ``column``.

    Each range is one partition and one database query, so the table is
    never streamed through a single task.  ``max_partitions`` bounds the
    number of concurrent queries by widening the ranges; every row is still
    read, since Spark leaves the first and last range open-ended (rows below
    or above the bounds and rows with a null ``column`` land in them).
    """
    lo, hi = id_bounds(spark, url, table, column, properties)
    if lo is None:
        return read_table(spark, url, table, properties)
    parts = max(1, math.ceil((hi - lo + 1) / step))
    if max_partitions is not None:
        parts = min(parts, max(1, max_partitions))
    props = dict(properties or {})
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=parts, properties=props)


def conform_columns(df: DataFrame, name: str) -> DataFrame:
    """``df`` with lower-case column names, conformed to the declared schema of ``name``.

    Databases may fold unquoted column names to upper case; the declared
    schemas use lower case.
    """
    df = df.select(*[df[f"`{c}`"].alias(c.lower()) for c in df.columns])
    schema = schemas.TABLES.get(name)
    return schemas.conform(df, schema) if schema is not None else df


class JdbcTables:
    """Lazy handles on the stored tables of a database, conformed to the declared schemas.

    ``names`` maps a table name to the database's name for it (for example an
    upper-case or schema-qualified name); unmapped names are used as given.
    Tables listed in ``ranged`` are read with :func:`scan_id_ranges` on their sample id.
    """

    def __init__(self, spark: SparkSession, url: str,
                 properties: dict[str, str] | None = None,
                 names: dict[str, str] | None = None,
                 ranged: tuple[str, ...] = (), step: int = 5000):
        self.spark = spark
        self.url = url
        self.properties = {"preferTimestampNTZ": "true", **(properties or {})}
        self.names = dict(names or {})
        self.ranged = set(ranged)
        self.step = step

    def read(self, name: str) -> DataFrame:
        table = self.names.get(name, name)
        if name in self.ranged:
            column = "idx_id" if name == "telemetry_values" else "id"
            df = scan_id_ranges(self.spark, self.url, table, column, self.step, self.properties)
        else:
            df = read_table(self.spark, self.url, table, self.properties)
        return conform_columns(df, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)
