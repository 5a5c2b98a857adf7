"""Depth logs: what the sensors showed while each stretch of hole was drilled.

Time records hold a sample every few seconds, whether the bit drills, trips or
stands.  Customers want readings by depth, so only samples that reach new depth
count, and their readings are summed up per interval of hole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borehole.functions import columns as C
from borehole.operators.las import MARKER
from borehole.operators.telemetry import by_sample
from borehole.operators.timeline import GENERAL

INTERVAL = 10
NO_VALUE = "-32768.00"


def new_hole(index: DataFrame) -> DataFrame:
    """General samples deeper than every earlier one of their wellbore.

    Depth is followed within a day; what earlier days reached comes from a table with one row per day.
    """
    samples = (index.where((F.col("record_id") == GENERAL) & F.col("date").isNotNull() & ~F.isnan("depth"))
               .select("wellbore_id", "id", "date", "depth", F.to_date("date").alias("day")).where("depth is not null"))
    earlier = Window.partitionBy("wellbore_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    reached = samples.groupBy("wellbore_id", "day").agg(F.max("depth").alias("deepest")).select(
        "wellbore_id", "day", F.max("deepest").over(earlier).alias("reached"))
    inside = (Window.partitionBy("wellbore_id", "day").orderBy("date", "id", "depth")
              .rowsBetween(Window.unboundedPreceding, -1))
    deepest = F.greatest("inside", "reached")
    return (samples.withColumn("inside", F.max("depth").over(inside)).join(reached, ["wellbore_id", "day"])
            .where(deepest.isNull() | (F.col("depth") > deepest)).select("wellbore_id", "id", "date", "depth"))


def depth_log(index: DataFrame, values: DataFrame, interval: float = INTERVAL) -> DataFrame:
    """Readings of each channel per ``interval`` metres of new hole, from ``top`` downwards.

    A sample with several values of a channel counts with the lowest.
    """
    measured = values.where((F.col("record_id") == GENERAL) & ~F.col("mnemonic").isin(*C.STATE_CHANNELS)
                            & F.col("value").isNotNull() & ~F.isnan("value"))
    top = (F.floor(F.col("depth") / interval) * interval).cast("double")
    readings = (by_sample(measured, ("wellbore_id",)).select("wellbore_id", F.col("idx_id").alias("id"), "mnemonic", "value")
                .join(new_hole(index), ["wellbore_id", "id"])
                .groupBy("wellbore_id", "id", "date", top.alias("top"), "mnemonic").agg(F.min("value").alias("value")))
    return readings.groupBy("wellbore_id", "top", "mnemonic").agg(
        F.count("*").alias("samples"), F.avg("value").alias("mean_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.min("date").alias("date_from"), F.max("date").alias("date_to"))


def las_texts(log: DataFrame) -> DataFrame:
    """One LAS text per wellbore: the tops as ``DEPT`` and a curve of means per channel.

    A text has a line per interval, so its size is bounded by the depth of the hole.
    """
    lines = log.groupBy("wellbore_id", "top").agg(
        F.map_from_entries(F.collect_list(F.struct("mnemonic", "mean_value"))).alias("means"))
    bores = log.groupBy("wellbore_id").agg(F.array_sort(F.collect_set("mnemonic")).alias("curves"))
    cells = F.transform("curves", lambda c: F.coalesce(F.col("means")[c].cast("string"), F.lit(NO_VALUE)))
    rows = lines.join(bores, "wellbore_id").groupBy("wellbore_id", "curves").agg(F.array_sort(F.collect_list(
        F.struct("top", F.concat_ws(" ", F.col("top").cast("string"), cells).alias("line")))).alias("rows"))
    head = F.array(*map(F.lit, (f"# {MARKER}", "~Version", "VERS. 2.0 : LAS 2.0", "WRAP. NO : one line per depth", "~Well",
                                f"NULL. {NO_VALUE} : no value")))
    return rows.select("wellbore_id", F.array_join(F.concat(
        head, F.array(F.concat(F.lit("WELL. "), F.col("wellbore_id").cast("string"), F.lit(" : wellbore")), F.lit("~Curve"),
                      F.lit("DEPT.M : top of the interval")),
        F.transform("curves", lambda c: F.concat(c, F.lit(". : mean"))), F.array(F.lit("~ASCII")),
        F.transform("rows", lambda r: r.line)), "\n").alias("text"))


def write_las(log: DataFrame, out_dir: str) -> None:
    """One LAS file per wellbore, each in a folder of its own named by the wellbore."""
    las_texts(log).write.mode("overwrite").partitionBy("wellbore_id").text(out_dir)


def read_las_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files below ``folder`` in the form that the LAS operators take."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
            .withColumn("modification_time", F.col("modificationTime").cast("timestamp_ntz"))
            .select("path", "modification_time", "length", "content"))


# Reference SQL (DuckDB, over the stored tables as views), used by the tests.

DEPTH_LOG_SQL = """
WITH s AS (
  SELECT wellbore_id, id, date, depth, max(depth) OVER (
    PARTITION BY wellbore_id ORDER BY date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM telemetry_index WHERE record_id = 1 AND date IS NOT NULL AND depth IS NOT NULL AND NOT isnan(depth)),
r AS (
  SELECT s.wellbore_id, s.id, s.date, 10.0 * floor(s.depth / 10) AS top, v.mnemonic, min(v.value) AS value
  FROM s JOIN telemetry_values v ON v.wellbore_id = s.wellbore_id AND v.record_id = 1 AND v.idx_id = s.id
  WHERE (reached IS NULL OR s.depth > reached) AND v.value IS NOT NULL AND NOT isnan(v.value)
    AND v.mnemonic NOT IN ('ACTC', 'ACTC2', 'DBTM', 'DMEA', 'DRTM')
  GROUP BY ALL)
SELECT wellbore_id, CAST(top AS DOUBLE) AS top, mnemonic, count(*) AS samples, avg(value) AS mean_value,
  min(value) AS min_value, max(value) AS max_value, min(date) AS date_from, max(date) AS date_to
FROM r GROUP BY ALL
"""
