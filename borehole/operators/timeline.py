"""Operators along a wellbore's time axis: how long states last and which
samples of other records are in force at a moment.

Samples are ordered within one UTC day at a time; what a day needs from its
neighbours comes from a small table with one row per wellbore and day.  A
wellbore that holds much of the telemetry is thus spread over its days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borehole.operators.telemetry import SHARD, decode_activity

GENERAL, TANK, GAS = 1, 11, 12
#: The main reading of each time record: rate of penetration, tank volume, total gas.
MAIN_CHANNELS = {GENERAL: "ROPA", TANK: "TVT", GAS: "GASA"}


def _day(instant: str | Column) -> Column:
    return F.date_trunc("DAY", instant).cast("timestamp_ntz")


def with_next_date(samples: DataFrame) -> DataFrame:
    """Add ``next_date``, the date of the wellbore's next sample in (date, id) order, null for the last."""
    days = samples.withColumn("day", _day("date"))
    following = days.groupBy("wellbore_id", "day").agg(F.min("date").alias("first")).select(
        "wellbore_id", "day", F.lead("first").over(Window.partitionBy("wellbore_id").orderBy("day")).alias("later"))
    inside = F.lead("date").over(Window.partitionBy("wellbore_id", "day").orderBy("date", "id"))
    return (days.withColumn("inside", inside).join(following, ["wellbore_id", "day"])
            .withColumn("next_date", F.coalesce("inside", "later")).drop("day", "inside", "later"))


def activity_time_balance(index: DataFrame, values: DataFrame, activity_codes: DataFrame) -> DataFrame:
    """Seconds that each wellbore spent in each rig activity on each UTC day.

    A general sample's activity lasts until the next sample; its code is the
    lowest ACTC reading, 0 where that is absent or null.
    """
    samples = index.where((F.col("record_id") == GENERAL) & F.col("date").isNotNull()).select("wellbore_id", "id", "date")
    codes = (values.where((F.col("record_id") == GENERAL) & (F.col("mnemonic") == "ACTC"))
             .groupBy("wellbore_id", F.col("idx_id").alias("id")).agg(F.min(F.coalesce("value", F.lit(0.0))).alias("code")))
    lasting = (with_next_date(samples).where("next_date > date").join(codes, ["wellbore_id", "id"], "left")
               .withColumn("code", F.coalesce("code", F.lit(0.0)))
               .withColumn("from", F.explode(F.sequence(_day("date"), _day("next_date"), F.expr("INTERVAL 1 DAY")))))
    end = F.least("next_date", F.timestamp_add("DAY", F.lit(1), F.col("from")))
    micros = F.timestamp_diff("MICROSECOND", F.greatest("date", "from"), end)
    per_code = lasting.groupBy("wellbore_id", F.col("from").cast("date").alias("day"), "code").agg(F.sum(micros).alias("us"))
    return (decode_activity(per_code, activity_codes).groupBy("wellbore_id", "day", "activity")
            .agg((F.sum("us") / 1e6).alias("seconds")).where("seconds > 0"))


def record_alignment(index: DataFrame, values: DataFrame) -> DataFrame:
    """Each general sample with the latest tank and gas samples dated at or before it.

    Among equal dates the highest id counts.  Each sample brings the lowest
    non-null value of its record's main channel along, so that no sample in
    force for long has to be looked up once more for everything it covers.
    """
    main = reduce(Column.__or__, ((F.col("record_id") == r) & (F.col("mnemonic") == m) for r, m in MAIN_CHANNELS.items()))
    readings = values.where(main).groupBy(*SHARD, F.col("idx_id").alias("id")).agg(F.min("value").alias("reading"))
    samples = (index.where(F.col("record_id").isin(*MAIN_CHANNELS) & F.col("date").isNotNull())
               .select(*SHARD, "id", "date").join(readings, [*SHARD, "id"], "left")
               .withColumn("day", _day("date")).withColumn("sample", F.struct("date", "id", "reading")))
    latest = {name: F.max(F.when(F.col("record_id") == record, F.col("sample"))) for name, record in (("tank", TANK), ("gas", GAS))}
    before = Window.partitionBy("wellbore_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = samples.groupBy("wellbore_id", "day").agg(*(c.alias(name) for name, c in latest.items())).select(
        "wellbore_id", "day", *(F.max(name).over(before).alias(f"{name}_before") for name in latest))
    # the frame goes by date, so it holds every sample of the same instant
    so_far = Window.partitionBy("wellbore_id", "day").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (samples.select("*", *(c.over(so_far).alias(name) for name, c in latest.items()))
              .where(F.col("record_id") == GENERAL).join(carried, ["wellbore_id", "day"])
              .withColumns({name: F.coalesce(name, f"{name}_before") for name in latest}))
    return placed.select(
        "wellbore_id", "id", "date", F.col("tank.id").alias("tank_id"), F.col("tank.date").alias("tank_date"),
        F.col("gas.id").alias("gas_id"), F.col("gas.date").alias("gas_date"), F.col("reading").alias("rop"),
        F.col("tank.reading").alias("tank_volume"), F.col("gas.reading").alias("total_gas"))


# Reference SQL (DuckDB, over the stored tables as views), used by the tests.

ACTIVITY_TIME_BALANCE_SQL = """
WITH s AS (
  SELECT wellbore_id, id, date, lead(date) OVER (PARTITION BY wellbore_id ORDER BY date, id) AS until
  FROM telemetry_index WHERE record_id = 1 AND date IS NOT NULL),
c AS (
  SELECT wellbore_id, idx_id, min(coalesce(value, 0.0)) AS code FROM telemetry_values
  WHERE record_id = 1 AND mnemonic = 'ACTC' GROUP BY ALL),
p AS (
  SELECT s.wellbore_id, coalesce(c.code, 0.0) AS code, s.date, s.until,
    unnest(generate_series(date_trunc('day', s.date)::TIMESTAMP, s.until, INTERVAL 1 DAY)) AS d
  FROM s LEFT JOIN c ON c.wellbore_id = s.wellbore_id AND c.idx_id = s.id WHERE s.until > s.date)
SELECT wellbore_id, CAST(d AS DATE) AS day,
  coalesce(a.name_ru, CASE WHEN code = floor(code) THEN CAST(CAST(floor(code) AS BIGINT) AS VARCHAR)
                      ELSE CAST(code AS VARCHAR) END) AS activity,
  sum(epoch_us(least(until, d + INTERVAL 1 DAY)) - epoch_us(greatest(date, d))) / 1e6 AS seconds
FROM p LEFT JOIN activity_codes a ON CAST(a.id AS DOUBLE) = code
GROUP BY ALL HAVING seconds > 0
"""

RECORD_ALIGNMENT_SQL = """
WITH r AS (
  SELECT wellbore_id, record_id, idx_id, mnemonic, min(value) AS value FROM telemetry_values GROUP BY ALL),
o AS (
  SELECT wellbore_id, record_id, date, max(id) AS id FROM telemetry_index
  WHERE record_id IN (11, 12) AND date IS NOT NULL GROUP BY ALL),
g AS (SELECT wellbore_id, id, date FROM telemetry_index WHERE record_id = 1 AND date IS NOT NULL),
t AS (
  SELECT g.*, o.id AS tank_id, o.date AS tank_date
  FROM g ASOF LEFT JOIN (SELECT * FROM o WHERE record_id = 11) o ON g.wellbore_id = o.wellbore_id AND g.date >= o.date),
b AS (
  SELECT t.*, o.id AS gas_id, o.date AS gas_date
  FROM t ASOF LEFT JOIN (SELECT * FROM o WHERE record_id = 12) o ON t.wellbore_id = o.wellbore_id AND t.date >= o.date)
SELECT b.*, x.value AS rop, y.value AS tank_volume, z.value AS total_gas FROM b
LEFT JOIN r x ON x.wellbore_id = b.wellbore_id AND x.record_id = 1 AND x.idx_id = b.id AND x.mnemonic = 'ROPA'
LEFT JOIN r y ON y.wellbore_id = b.wellbore_id AND y.record_id = 11 AND y.idx_id = b.tank_id AND y.mnemonic = 'TVT'
LEFT JOIN r z ON z.wellbore_id = b.wellbore_id AND z.record_id = 12 AND z.idx_id = b.gas_id AND z.mnemonic = 'GASA'
"""
