"""The state of stored readings: which can be used, and where sensors were silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borehole.functions.ordering import with_ordinal
from borehole.operators.telemetry import SHARD, TIME_RECORDS, in_records
from borehole.session import materialize

READING = [*SHARD, "idx_id", "mnemonic"]


def reading_verdicts(index: DataFrame, values: DataFrame) -> DataFrame:
    """One row per sample and channel with its only value, and whether it can be used.

    ``verdict`` is "orphan" where the sample is unknown, "conflict" where the
    stored values differ, "clean" otherwise.  Nulls don't conflict with values.
    The grouping reuses the partitioning of the join, so readings move once.
    """
    known = index.select(*SHARD, F.col("id").alias("idx_id")).distinct().withColumn("known", F.lit(True))
    differ = F.coalesce(F.min("value") != F.max("value"), F.lit(False))
    return values.join(known, [*SHARD, "idx_id"], "left").groupBy(*READING).agg(
        F.when(~differ, F.min("value")).alias("value"), F.min("value_str").alias("value_str"),
        F.count("*").alias("rows"),
        F.when(F.max("known").isNull(), "orphan").when(differ, "conflict").otherwise("clean").alias("verdict"))


def sensor_outages(index: DataFrame, values: DataFrame, records=TIME_RECORDS, bucket: int = 10_000) -> DataFrame:
    """Runs of samples without a reading of a channel that the shard has at other times.

    Samples are numbered per shard, and an outage is a gap between the numbers
    of two readings.  Gaps are found inside buckets of ``bucket`` samples, and
    between buckets from the first and last reading of each, so one channel of
    a large shard is spread over many tasks.
    """
    samples = in_records(index, records).where("date is not null").select(*SHARD, "id", "date")
    samples = materialize(with_ordinal(samples, ["date", "id"], F.to_date("date"), tuple(SHARD), "n"))
    readings = in_records(values, records).where("value is not null").select(*SHARD, F.col("idx_id").alias("id"), "mnemonic")
    channel = [*SHARD, "mnemonic"]
    seen = (readings.join(samples, [*SHARD, "id"]).groupBy(*channel, F.floor(F.col("n") / bucket).alias("bucket"))
            .agg(F.array_sort(F.collect_set(F.struct("n", "date"))).alias("seen")))
    seen = materialize(seen.withColumn("first", F.get("seen", F.lit(0))).withColumn("last", F.element_at("seen", -1)["n"]))

    def gap(after, until_n, until):
        return F.struct((after + 1).alias("from_n"), (until_n - after - 1).alias("samples"), until.alias("until"))

    pairs = F.size("seen") - 1
    inside = F.zip_with(F.slice("seen", F.lit(1), pairs), F.slice("seen", F.lit(2), pairs), lambda a, b: gap(a.n, b.n, b.date))
    order = Window.partitionBy(*channel).orderBy("bucket")
    totals = samples.groupBy(*SHARD).agg(F.max("n").alias("total"))
    ends = seen.select(*channel, "first", "last", F.coalesce(F.lag("last").over(order), F.lit(0)).alias("before"),
                       F.lead("last").over(order).isNull().alias("final")).join(totals, SHARD)
    after_last = F.when(F.col("final"), gap(F.col("last"), F.col("total") + 1, F.lit(None).cast("timestamp_ntz")))
    between = F.array(gap(F.col("before"), F.col("first.n"), F.col("first.date")), after_last)
    gaps = (seen.select(*channel, F.inline(F.filter(inside, lambda g: g.samples > 0)))
            .unionByName(ends.select(*channel, F.inline(F.filter(between, lambda g: g.samples > 0)))))
    begins = samples.select(*SHARD, F.col("n").alias("from_n"), F.col("id").alias("from_id"), F.col("date").alias("from_date"))
    return gaps.join(begins, [*SHARD, "from_n"]).select(*channel, "from_id", "from_date", "samples", "until")


# Reference SQL (DuckDB, over the stored tables as views), used by the tests.

TELEMETRY_CLEANUP_SQL = """
SELECT v.wellbore_id, v.record_id, v.idx_id, v.mnemonic,
  CASE WHEN count(DISTINCT value) = 1 THEN min(value) END AS value, min(value_str) AS value_str, count(*) AS rows,
  CASE WHEN max(i.id) IS NULL THEN 'orphan' WHEN count(DISTINCT value) > 1 THEN 'conflict' ELSE 'clean' END AS verdict
FROM telemetry_values v LEFT JOIN (SELECT DISTINCT wellbore_id, record_id, id FROM telemetry_index) i
  ON i.wellbore_id = v.wellbore_id AND i.record_id = v.record_id AND i.id = v.idx_id
GROUP BY ALL
"""

SENSOR_OUTAGES_SQL = """
WITH s AS (
  SELECT wellbore_id, record_id, id, date,
    row_number() OVER (PARTITION BY wellbore_id, record_id ORDER BY date, id) AS n
  FROM telemetry_index WHERE record_id IN (1, 11, 12) AND date IS NOT NULL),
r AS (
  SELECT DISTINCT s.wellbore_id, s.record_id, v.mnemonic, s.n FROM telemetry_values v JOIN s
    ON v.wellbore_id = s.wellbore_id AND v.record_id = s.record_id AND v.idx_id = s.id WHERE v.value IS NOT NULL),
g AS (
  SELECT s.*, c.mnemonic, r.n IS NOT NULL AS given
  FROM s JOIN (SELECT DISTINCT wellbore_id, record_id, mnemonic FROM r) c USING (wellbore_id, record_id)
  LEFT JOIN r USING (wellbore_id, record_id, mnemonic, n)),
i AS (
  SELECT *, count(*) FILTER (given) OVER (PARTITION BY wellbore_id, record_id, mnemonic ORDER BY n) AS run FROM g),
o AS (
  SELECT wellbore_id, record_id, mnemonic, arg_min(id, n) AS from_id, min(date) AS from_date, count(*) AS samples,
    max(n) + 1 AS n
  FROM i WHERE NOT given GROUP BY wellbore_id, record_id, mnemonic, run)
SELECT o.wellbore_id, o.record_id, o.mnemonic, from_id, from_date, samples, s.date AS until
FROM o LEFT JOIN s USING (wellbore_id, record_id, n)
"""
