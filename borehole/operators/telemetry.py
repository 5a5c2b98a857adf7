"""Operators over the telemetry shards.

``telemetry_index`` holds one row per sample instant of a shard, and
``telemetry_values`` one entity-attribute-value row per channel reading.  A
shard is keyed by ``(wellbore_id, record_id)`` (``SHARD`` below); sample ids
are unique only inside a shard, so every join carries the shard key.

Scale notes: the joins below are equi-joins on the shard key plus the sample
id, which spreads a hot wellbore over all partitions.  Aggregations use only
algebraic aggregates (min, max, min_by, count, sum), so Spark combines them
map-side before the shuffle and a hot shard never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borehole.functions import columns as C
from borehole.functions.ordering import with_prior_max

SHARD = ["wellbore_id", "record_id"]
TIME_RECORDS = (1, 11, 12)
DEPTH_RECORDS = (2, 8, 13)
ALL_RECORDS = (1, 2, 8, 11, 12, 13)


def window_bounds(as_of: datetime, days: int) -> tuple[Column, Column]:
    lo = as_of - timedelta(days=days)
    return (F.lit(lo.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"),
            F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))


def in_records(df: DataFrame, records) -> DataFrame:
    return df if records is None else df.filter(F.col("record_id").isin(list(records)))


# --------------------------------------------------------------------------
# Joins of readings to samples
# --------------------------------------------------------------------------

# Readings that one task joins and groups, about.
TASK_READINGS = 1 << 20
# Sample ids of a shard that one task writes.
TASK_IDS = 100_000


def by_sample(values: DataFrame, shard: tuple[str, ...] = tuple(SHARD)) -> DataFrame:
    """Readings dealt out by sample over as many tasks as their number asks for.

    A task's memory then stays the same however long the tables grow.
    """
    parts = max(values.sparkSession.sparkContext.defaultParallelism, -(-values.count() // TASK_READINGS))
    return values.repartition(parts, *shard, "idx_id")


def sample_rows(index: DataFrame, values: DataFrame) -> DataFrame:
    """Readings with the date and depth of their sample (inner join)."""
    idx = index.select(*SHARD, F.col("id").alias("idx_id"), "date", "depth")
    return (by_sample(values).join(idx, SHARD + ["idx_id"], "inner")
            .select(*SHARD, "idx_id", "mnemonic", "value", "value_str", "date", "depth"))


def window_index(index: DataFrame, as_of: datetime, days: int = 14,
                 records=TIME_RECORDS) -> DataFrame:
    """Index rows of the requested records stored in ``[as_of - days, as_of]``."""
    lo, hi = window_bounds(as_of, days)
    return in_records(index, records).filter(F.col("date").between(lo, hi))


def window_values(index: DataFrame, values: DataFrame, as_of: datetime,
                  days: int = 14, records=TIME_RECORDS) -> DataFrame:
    """Value rows whose sample was stored in the trailing window (semi-join).

    The window is applied to the stored UTC date before any clock correction,
    so it is pushed to the index scan.
    """
    keys = (window_index(index, as_of, days, records)
            .select(*SHARD, F.col("id").alias("idx_id")))
    return (in_records(values, records)
            .join(keys, SHARD + ["idx_id"], "left_semi")
            .select(*SHARD, "idx_id", "mnemonic", "value", "value_str"))


def local_sample_times(index: DataFrame, wells: DataFrame) -> DataFrame:
    """Sample instants of each well's current wellbore in well-local time."""
    w = wells.filter(F.col("wellbore_id").isNotNull()).select(
        F.col("id").alias("well_id"), "wellbore_id", "logs_offset", "timeshift")
    return (index.join(w, "wellbore_id", "inner")
            .select("well_id", "wellbore_id", "record_id", "id", "date",
                    C.well_local_time("date", "logs_offset", "timeshift").alias("local_date")))


# --------------------------------------------------------------------------
# Activity and gap filling
# --------------------------------------------------------------------------

def windowed_samples(index: DataFrame, values: DataFrame, as_of: datetime,
                     days: int = 14, records=TIME_RECORDS) -> DataFrame:
    """Readings of window samples joined to their sample: K, id, date, mnemonic, value."""
    idx = window_index(index, as_of, days, records).select(*SHARD, "id", "date")
    vals = in_records(values, records).select(
        *SHARD, F.col("idx_id").alias("id"), "mnemonic", "value")
    return vals.join(idx, SHARD + ["id"], "inner")


def per_sample_readings(readings: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per sample with the distinct (mnemonic, value) pairs it carries.

    ``readings`` has SHARD, ``keys``, id, date, mnemonic, value.  When the
    readings come from a join on (shard, id), the grouping reuses that join's
    partitioning, so it adds no shuffle.
    """
    part = SHARD + list(keys)
    return readings.groupBy(*part, "id", "date").agg(
        F.collect_set(F.struct("mnemonic", "value")).alias("rd"))


def shard_channels(samples: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The channel list of each shard (one small row per shard), from per-sample rows.

    Built from the grouped samples, so the readings are scanned and joined
    once; the partial aggregation keeps one row per shard and channel per task.
    """
    part = SHARD + list(keys)
    names = F.explode(F.transform("rd", lambda r: r["mnemonic"]))
    return (samples.select(*part, names.alias("mnemonic"))
            .groupBy(*part).agg(F.collect_set("mnemonic").alias("chs")))


def channel_values(rd: Column, mnemonic: Column, fill: float | None) -> tuple[Column, Column]:
    """Distinct values of one channel in a sample's pairs, and whether it had none.

    A null reading or a missing channel gives ``fill``; with ``fill`` None
    they give nothing.
    """
    mine = F.filter(rd, lambda r: r["mnemonic"] == mnemonic)
    missing = F.size(mine) == 0
    if fill is None:
        vals = F.filter(F.transform(mine, lambda r: r["value"]), lambda v: v.isNotNull())
        return F.array_distinct(vals), missing
    vals = F.array_distinct(F.transform(mine, lambda r: F.coalesce(r["value"], F.lit(fill))))
    return F.when(missing, F.array(F.lit(float(fill)))).otherwise(vals), missing


def filled_grid_from(readings: DataFrame, fill: float | None = 0.0,
                     keys: tuple[str, ...] = ()) -> DataFrame:
    """Give every sample a reading of every channel its shard shows.

    ``readings`` has SHARD, ``keys``, id, date, mnemonic, value (one row per
    value row).  Returns one row per sample, channel and distinct reading,
    with ``filled`` true where the sample had no value row of that channel;
    null readings become ``fill`` too.  With ``fill`` None, gaps and null
    readings are left out instead.

    Readings are grouped per sample once; the shard's channel list (one small
    row per shard) is joined on and exploded, so the grid never needs a join
    keyed by channel.  It is at most samples x channels rows, which the
    readings table already approaches.
    """
    part = SHARD + list(keys)
    samples = per_sample_readings(readings, keys)
    grid = samples.join(shard_channels(samples, keys), part, "inner")
    cells = grid.select(*part, "id", "date", "rd", F.explode("chs").alias("mnemonic"))
    vals, missing = channel_values(F.col("rd"), F.col("mnemonic"), fill)
    return cells.select(*part, "id", "date", "mnemonic", F.explode(vals).alias("value"),
                        missing.alias("filled"))


def filled_channel_grid(index: DataFrame, values: DataFrame, as_of: datetime,
                        days: int = 14, records=TIME_RECORDS,
                        fill: float = 0.0) -> DataFrame:
    """Gap-filled readings of the window samples, missing ones as ``fill``."""
    readings = windowed_samples(index, values, as_of, days, records)
    return filled_grid_from(readings, fill).select(
        *SHARD, "id", "mnemonic", "value", "filled")


def decode_activity(codes: DataFrame, activity_codes: DataFrame) -> DataFrame:
    """Attach the activity label to ``code``; unknown codes become their text.

    The dictionary is small; Spark's size-checked automatic broadcast picks
    the join, so no hint is forced on it.
    """
    names = activity_codes.select(F.col("id").cast("double").alias("code"),
                                  F.col("name_ru").alias("label"))
    return (codes.join(names, "code", "left")
            .withColumn("activity", F.coalesce(F.col("label"), C.code_text("code")))
            .drop("label"))


def sample_codes(sample_keys: DataFrame, actc: DataFrame) -> DataFrame:
    """Distinct ACTC codes per sample; absent or null readings count as 0.

    ``sample_keys``: SHARD, id (distinct).  ``actc``: SHARD, id, value of the
    ACTC rows.
    """
    codes = actc.select(*SHARD, "id", F.coalesce("value", F.lit(0.0)).alias("code"))
    joined = sample_keys.join(codes, SHARD + ["id"], "left")
    return joined.select(*SHARD, "id", F.coalesce("code", F.lit(0.0)).alias("code")).distinct()


def sample_activity(index: DataFrame, values: DataFrame,
                    activity_codes: DataFrame) -> DataFrame:
    """Activity label of each sample that has readings, per distinct ACTC value."""
    vals = by_sample(values).select(*SHARD, F.col("idx_id").alias("id"), "mnemonic", "value")
    keyed = vals.join(index.select(*SHARD, "id").distinct(), SHARD + ["id"], "left_semi")
    samples = keyed.select(*SHARD, "id").distinct()
    actc = keyed.filter(F.col("mnemonic") == "ACTC")
    coded = sample_codes(samples, actc)
    return decode_activity(coded, activity_codes).select(*SHARD, "id", "code", "activity")


# --------------------------------------------------------------------------
# Extremes
# --------------------------------------------------------------------------

def activity_extremes(readings: DataFrame, group: list[str]) -> DataFrame:
    """Per group: min, max and the lowest sample id reaching each.

    ``readings`` carries ``group`` columns, ``id``, ``value`` and ``date``.  One
    aggregation: ``min_by``/``max_by`` over (value, id) structs pick the
    lowest id among the rows reaching the extreme, and combine map-side.
    """
    r = readings.filter(F.col("value").isNotNull())
    lo = F.min_by(F.struct("id", "date"), F.struct("value", "id"))
    hi = F.min_by(F.struct("id", "date"), F.struct((-F.col("value")).alias("v"), "id"))
    return (r.groupBy(*group)
            .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.count(F.lit(1)).alias("readings"), lo.alias("lo"), hi.alias("hi"))
            .select(*group, "min_value", "max_value", "readings",
                    F.col("lo.id").alias("min_id"), F.col("lo.date").alias("date_min"),
                    F.col("hi.id").alias("max_id"), F.col("hi.date").alias("date_max")))


def merged_extremes(parts: DataFrame, group: list[str]) -> DataFrame:
    """The extremes per ``group`` from those of parts of its readings, as ``activity_extremes`` returns them."""
    lo = F.min_by(F.struct("min_id", "date_min"), F.struct("min_value", "min_id"))
    hi = F.min_by(F.struct("max_id", "date_max"), F.struct((-F.col("max_value")).alias("v"), "max_id"))
    return (parts.groupBy(*group)
            .agg(F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
                 F.sum("readings").alias("readings"), lo.alias("lo"), hi.alias("hi"))
            .select(*group, "min_value", "max_value", "readings", "lo.*", "hi.*"))


def activity_extremes_observed(index: DataFrame, values: DataFrame) -> DataFrame:
    """Lifetime extremes per shard, ACTC code and channel, without gap filling.

    A sample's code is its lowest ACTC reading (0 when absent or null).
    """
    readings = sample_rows(index, values).withColumnRenamed("idx_id", "id")
    code = (readings.filter(F.col("mnemonic") == "ACTC")
            .groupBy(*SHARD, "id")
            .agg(F.min(F.coalesce("value", F.lit(0.0))).alias("actc")))
    measured = readings.filter(~F.col("mnemonic").isin(list(C.STATE_CHANNELS)))
    coded = (measured.join(code, SHARD + ["id"], "left")
             .withColumn("code", F.coalesce("actc", F.lit(0.0))))
    out = activity_extremes(coded, SHARD + ["code", "mnemonic"])
    return out.select(*SHARD, "code", "mnemonic", "min_value", "max_value", "readings",
                      "min_id", "date_min", "max_id", "date_max")


# --------------------------------------------------------------------------
# Reshaping
# --------------------------------------------------------------------------

WIDE_CHANNELS = ("ACTC", "DMEA", "HKLA", "WOBA", "RPMA", "SPPA")


def wide_samples(index: DataFrame, values: DataFrame, record_id: int = 1,
                 channels=WIDE_CHANNELS) -> DataFrame:
    """One row per sample of a record, one column per chosen channel.

    The pivot values are a fixed list, so no extra job collects them.  Two
    different readings of one channel keep the largest and set ``conflict``.
    """
    idx = index.filter(F.col("record_id") == record_id).select(
        "wellbore_id", "record_id", "id", "date", "depth").dropDuplicates(SHARD + ["id"])
    vals = values.filter(F.col("record_id") == record_id).select(
        "wellbore_id", "record_id", F.col("idx_id").alias("id"), "mnemonic", "value")
    joined = vals.join(idx, SHARD + ["id"], "inner")
    chosen = list(channels)
    aggs = []
    conflicts = []
    for ch in chosen:
        is_ch = F.col("mnemonic") == ch
        aggs.append(F.max(F.when(is_ch, F.col("value"))).alias(ch))
        # two different readings <=> smallest and largest differ; no distinct aggregate
        conflicts.append(F.coalesce(F.min(F.when(is_ch, F.col("value")))
                                    != F.max(F.when(is_ch, F.col("value"))), F.lit(False)))
    conflict_any = conflicts[0]
    for c in conflicts[1:]:
        conflict_any = conflict_any | c
    out = (joined.groupBy("wellbore_id", "id", "date", "depth")
           .agg(*aggs, conflict_any.alias("conflict")))
    return out.select("wellbore_id", "id", "date", "depth", *chosen, "conflict")


def long_samples(wide: DataFrame, channels=WIDE_CHANNELS) -> DataFrame:
    """Wide sample rows back to one row per sample and channel reading.

    Date and depth stay the sample's index; every chosen channel, the depth
    reading ``DMEA`` included, becomes a ``(mnemonic, value)`` row.  Empty
    cells give no row, so wide and long forms hold the same readings.
    """
    chosen = [c for c in channels if c in wide.columns]
    rows = wide.unpivot(["wellbore_id", "id", "date", "depth"], chosen, "mnemonic", "value")
    return rows.filter(F.col("value").isNotNull())


# --------------------------------------------------------------------------
# Shard bookkeeping
# --------------------------------------------------------------------------

def available_records(index: DataFrame, wells: DataFrame, as_of: datetime,
                      days: int = 14, records=TIME_RECORDS) -> DataFrame:
    """Per well and requested record: window sample count and availability.

    Every record is checked on its own; the record list is expanded per well
    with ``explode`` of a literal array, so no join is needed for it.
    """
    counts = (window_index(index, as_of, days, records)
              .groupBy(*SHARD).agg(F.count(F.lit(1)).alias("samples")))
    grid = wells.select(F.col("id").alias("well_id"), "wellbore_id",
                        F.explode(record_list(records)).alias("record_id"))
    out = grid.join(counts, SHARD, "left")
    samples = F.coalesce(F.col("samples"), F.lit(0)).cast("bigint")
    return out.select("well_id", "wellbore_id", "record_id", samples.alias("samples"),
                      (samples > 0).alias("available"))


def record_list(records) -> Column:
    return F.array(*[F.lit(int(r)) for r in records])


def curve_extents(index: DataFrame, values: DataFrame) -> DataFrame:
    """Date and depth bounds of each shard, repeated for each channel it holds."""
    bounds = index.groupBy(*SHARD).agg(
        F.min("date").alias("date_min"), F.max("date").alias("date_max"),
        F.min("depth").alias("depth_min"), F.max("depth").alias("depth_max"))
    channels = values.select(*SHARD, "mnemonic").distinct()
    return (channels.join(bounds, SHARD, "left")
            .select(*SHARD, "mnemonic", "date_min", "date_max", "depth_min", "depth_max"))


def high_water_ids(index: DataFrame, wells: DataFrame, records=ALL_RECORDS) -> DataFrame:
    """Highest stored sample id and row count per wellbore and record (0 when empty)."""
    stats = index.groupBy(*SHARD).agg(F.max("id").alias("max_id"),
                                      F.count(F.lit(1)).alias("rows"))
    bores = (wells.select("wellbore_id").filter(F.col("wellbore_id").isNotNull())
             .unionByName(index.select("wellbore_id")).distinct())
    grid = bores.select("wellbore_id", F.explode(record_list(records)).alias("record_id"))
    out = grid.join(stats, SHARD, "left")
    return out.select(*SHARD, F.coalesce("max_id", F.lit(0)).cast("bigint").alias("max_id"),
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def pivot_key_violations(values: DataFrame) -> DataFrame:
    """Sample-channel keys stored more than once."""
    key = SHARD + ["idx_id", "mnemonic"]
    g = values.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.col("value").isNull()).alias("has_null"))
    return (g.filter(F.col("rows") > 1)
            .select(*key, "rows", "distinct_values", "has_null",
                    (F.col("distinct_values") > 1).alias("conflict")))


def export_candidates(index: DataFrame, values: DataFrame,
                      records=TIME_RECORDS, skip=("ACTC", "DMEA")) -> DataFrame:
    """Value rows of the time records joined to their sample, state channels left out."""
    vals = in_records(values, records).filter(~F.col("mnemonic").isin(list(skip)))
    return sample_rows(in_records(index, records), vals)


def export_key_violations(index: DataFrame, values: DataFrame) -> DataFrame:
    """Export rows with a null required field or a duplicate (wellbore, channel, date)."""
    cand = export_candidates(index, values).select(
        *SHARD, "idx_id", "mnemonic", "date", "depth", "value")
    is_null = F.col("date").isNull() | F.col("depth").isNull() | F.col("value").isNull()
    nulls = cand.filter(is_null).withColumn("reason", F.lit("null"))
    ok = cand.filter(~is_null)
    dup_keys = (ok.groupBy("wellbore_id", "mnemonic", "date").count()
                .filter(F.col("count") > 1).drop("count"))
    dups = (ok.join(dup_keys, ["wellbore_id", "mnemonic", "date"], "left_semi")
            .withColumn("reason", F.lit("duplicate")))
    return nulls.unionByName(dups).select(
        *SHARD, "idx_id", "mnemonic", "date", "depth", "value", "reason")


def flagged_readings(values: DataFrame, high: float = C.HIGH_READING) -> DataFrame:
    """Per shard and channel: readings, spikes above ``high``, zeros, largest value."""
    v = values.filter(~F.col("mnemonic").isin(list(C.STATE_CHANNELS)))
    g = v.groupBy(*SHARD, "mnemonic").agg(
        F.count("value").alias("readings"),
        F.count(F.when(F.col("value") > F.lit(high), True)).alias("high"),
        F.count(F.when(F.col("value") == 0, True)).alias("zero"),
        F.max("value").alias("max_value"))
    return g.filter(F.col("readings") > 0)


def channel_coverage(index: DataFrame, values: DataFrame) -> DataFrame:
    """Share of a shard's samples that carry a non-null reading of each channel."""
    matched = by_sample(values).join(
        index.select(*SHARD, F.col("id").alias("idx_id")).distinct(),
        SHARD + ["idx_id"], "left_semi")
    per_sample = matched.groupBy(*SHARD, "idx_id", "mnemonic").agg(
        F.count("value").alias("nonnull"))
    samples = matched.select(*SHARD, "idx_id").distinct().groupBy(*SHARD).agg(
        F.count(F.lit(1)).alias("samples"))
    per_channel = per_sample.groupBy(*SHARD, "mnemonic").agg(
        F.count(F.when(F.col("nonnull") > 0, True)).alias("with_reading"),
        F.count(F.when(F.col("nonnull") == 0, True)).alias("null_readings"))
    out = per_channel.join(samples, SHARD, "inner")
    return out.select(*SHARD, "mnemonic", "samples", "with_reading", "null_readings",
                      (F.col("with_reading") / F.col("samples")).alias("coverage"))


def backfilled_samples(index: DataFrame, bucket_ids: int = 100_000) -> DataFrame:
    """Index rows whose date is older than a row with a lower id in the shard.

    The running maximum of date in id order is taken per id bucket and
    carried across buckets through the small table of bucket maxima, so a
    shard holding much of the fleet's samples is spread over many tasks.
    """
    rows = index.filter(F.col("date").isNotNull()).select(*SHARD, "id", "date")
    with_prior = with_prior_max(rows, "id", "date", bucket_ids, "prior_max", tuple(SHARD))
    late = with_prior.filter(F.col("date") < F.col("prior_max"))
    return late.select(*SHARD, "id", "date", "prior_max",
                       F.timestamp_diff("SECOND", F.col("date"), F.col("prior_max"))
                       .alias("lag_s"))


def orphan_values(index: DataFrame, values: DataFrame) -> DataFrame:
    """Readings whose sample is missing from the index, per sample key."""
    keys = index.select(*SHARD, F.col("id").alias("idx_id"))
    orphans = values.join(keys, SHARD + ["idx_id"], "left_anti")
    return orphans.groupBy(*SHARD, "idx_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("mnemonic").alias("mnemonics"))


def channel_quantiles(values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 per shard and channel (mergeable sketches)."""
    v = values.filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    g = v.groupBy(*SHARD, "mnemonic").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(*SHARD, "mnemonic", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the stored tables as views), used by the tests
# to check the operators above on whole tables.
# --------------------------------------------------------------------------

SAMPLE_ROWS_SQL = """
SELECT v.wellbore_id, v.record_id, v.idx_id, v.mnemonic, v.value, v.value_str, i.date, i.depth
FROM telemetry_values v JOIN telemetry_index i
  ON v.wellbore_id = i.wellbore_id AND v.record_id = i.record_id AND v.idx_id = i.id
"""

WINDOW_VALUES_SQL = """
SELECT v.wellbore_id, v.record_id, v.idx_id, v.mnemonic, v.value, v.value_str
FROM telemetry_values v
WHERE v.record_id IN (1, 11, 12) AND EXISTS (
  SELECT 1 FROM telemetry_index i
  WHERE i.wellbore_id = v.wellbore_id AND i.record_id = v.record_id AND i.id = v.idx_id
    AND i.date BETWEEN TIMESTAMP '2024-03-18 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00')
"""

LOCAL_SAMPLE_TIMES_SQL = """
SELECT w.id AS well_id, i.wellbore_id, i.record_id, i.id, i.date,
  CASE WHEN regexp_full_match(w.logs_offset, '[+-][0-9]{2}:[0-9]{2}') THEN
    i.date + to_seconds(
      (CASE WHEN substr(w.logs_offset, 1, 1) = '-' THEN -1 ELSE 1 END)
      * (CAST(substr(w.logs_offset, 2, 2) AS BIGINT) * 3600
         + CAST(substr(w.logs_offset, 5, 2) AS BIGINT) * 60)
      - w.timeshift) END AS local_date
FROM telemetry_index i JOIN wells w ON w.wellbore_id = i.wellbore_id
"""

FILLED_CHANNEL_GRID_SQL = """
WITH r AS (
  SELECT v.wellbore_id, v.record_id, i.id, v.mnemonic, v.value
  FROM telemetry_values v JOIN telemetry_index i
    ON v.wellbore_id = i.wellbore_id AND v.record_id = i.record_id AND v.idx_id = i.id
  WHERE v.record_id IN (1, 11, 12)
    AND i.date BETWEEN TIMESTAMP '2024-03-18 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'),
s AS (SELECT DISTINCT wellbore_id, record_id, id FROM r),
c AS (SELECT DISTINCT wellbore_id, record_id, mnemonic FROM r),
d AS (SELECT DISTINCT wellbore_id, record_id, id, mnemonic, value FROM r)
SELECT DISTINCT s.wellbore_id, s.record_id, s.id, c.mnemonic,
  coalesce(d.value, 0.0) AS value, d.id IS NULL AS filled
FROM s JOIN c USING (wellbore_id, record_id)
LEFT JOIN d ON d.wellbore_id = s.wellbore_id AND d.record_id = s.record_id
  AND d.id = s.id AND d.mnemonic = c.mnemonic
"""

SAMPLE_ACTIVITY_SQL = """
WITH s AS (
  SELECT DISTINCT v.wellbore_id, v.record_id, i.id
  FROM telemetry_values v JOIN telemetry_index i
    ON v.wellbore_id = i.wellbore_id AND v.record_id = i.record_id AND v.idx_id = i.id),
a AS (
  SELECT DISTINCT s.wellbore_id, s.record_id, s.id, coalesce(v.value, 0.0) AS code
  FROM s LEFT JOIN telemetry_values v
    ON v.wellbore_id = s.wellbore_id AND v.record_id = s.record_id AND v.idx_id = s.id
   AND v.mnemonic = 'ACTC')
SELECT a.wellbore_id, a.record_id, a.id, a.code,
  coalesce(c.name_ru, CASE WHEN a.code = floor(a.code)
    THEN CAST(CAST(floor(a.code) AS BIGINT) AS VARCHAR) ELSE CAST(a.code AS VARCHAR) END) AS activity
FROM a LEFT JOIN activity_codes c ON CAST(c.id AS DOUBLE) = a.code
"""

ACTIVITY_EXTREMES_OBSERVED_SQL = """
WITH r AS (
  SELECT v.wellbore_id, v.record_id, i.id, i.date, v.mnemonic, v.value
  FROM telemetry_values v JOIN telemetry_index i
    ON v.wellbore_id = i.wellbore_id AND v.record_id = i.record_id AND v.idx_id = i.id),
code AS (
  SELECT wellbore_id, record_id, id, min(coalesce(value, 0.0)) AS code
  FROM r WHERE mnemonic = 'ACTC' GROUP BY ALL),
m AS (
  SELECT r.*, coalesce(code.code, 0.0) AS code FROM r LEFT JOIN code USING (wellbore_id, record_id, id)
  WHERE r.mnemonic NOT IN ('ACTC', 'ACTC2', 'DBTM', 'DMEA', 'DRTM') AND r.value IS NOT NULL)
SELECT wellbore_id, record_id, code, mnemonic, min(value) AS min_value, max(value) AS max_value,
  count(*) AS readings,
  arg_min({'id': id, 'date': date}, (value, id)).id AS min_id,
  arg_min({'id': id, 'date': date}, (value, id)).date AS date_min,
  arg_min({'id': id, 'date': date}, (-value, id)).id AS max_id,
  arg_min({'id': id, 'date': date}, (-value, id)).date AS date_max
FROM m GROUP BY wellbore_id, record_id, code, mnemonic
"""

WIDE_SAMPLES_SQL = """
WITH r AS (
  SELECT i.wellbore_id, i.id, i.date, i.depth, v.mnemonic, v.value
  FROM telemetry_values v JOIN (SELECT DISTINCT * FROM telemetry_index WHERE record_id = 1) i
    ON v.wellbore_id = i.wellbore_id AND v.record_id = i.record_id AND v.idx_id = i.id
  WHERE v.record_id = 1)
SELECT wellbore_id, id, date, depth,
  max(value) FILTER (WHERE mnemonic = 'ACTC') AS ACTC,
  max(value) FILTER (WHERE mnemonic = 'DMEA') AS DMEA,
  max(value) FILTER (WHERE mnemonic = 'HKLA') AS HKLA,
  max(value) FILTER (WHERE mnemonic = 'WOBA') AS WOBA,
  max(value) FILTER (WHERE mnemonic = 'RPMA') AS RPMA,
  max(value) FILTER (WHERE mnemonic = 'SPPA') AS SPPA,
  coalesce(max(n) > 1, false) AS conflict
FROM (SELECT *, count(DISTINCT value) OVER (PARTITION BY wellbore_id, id, mnemonic) AS n0,
        CASE WHEN mnemonic IN ('ACTC', 'DMEA', 'HKLA', 'WOBA', 'RPMA', 'SPPA')
             THEN count(DISTINCT value) OVER (PARTITION BY wellbore_id, id, mnemonic) END AS n
      FROM r) t
GROUP BY wellbore_id, id, date, depth
"""

LONG_SAMPLES_SQL = """
SELECT i.wellbore_id, i.id, i.date, i.depth, v.mnemonic, max(v.value) AS value
FROM telemetry_values v JOIN (SELECT DISTINCT * FROM telemetry_index WHERE record_id = 1) i
  ON v.wellbore_id = i.wellbore_id AND v.record_id = i.record_id AND v.idx_id = i.id
WHERE v.record_id = 1 AND v.mnemonic IN ('ACTC', 'DMEA', 'HKLA', 'WOBA', 'RPMA', 'SPPA')
GROUP BY i.wellbore_id, i.id, i.date, i.depth, v.mnemonic
HAVING max(v.value) IS NOT NULL
"""

AVAILABLE_RECORDS_SQL = """
WITH c AS (
  SELECT wellbore_id, record_id, count(*) AS samples FROM telemetry_index
  WHERE record_id IN (1, 11, 12)
    AND date BETWEEN TIMESTAMP '2024-03-18 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
  GROUP BY ALL)
SELECT w.id AS well_id, w.wellbore_id, r.record_id, coalesce(c.samples, 0) AS samples,
  coalesce(c.samples, 0) > 0 AS available
FROM wells w CROSS JOIN (VALUES (1), (11), (12)) r(record_id)
LEFT JOIN c ON c.wellbore_id = w.wellbore_id AND c.record_id = r.record_id
"""

CURVE_EXTENTS_SQL = """
WITH b AS (
  SELECT wellbore_id, record_id, min(date) AS date_min, max(date) AS date_max,
    min(depth) AS depth_min, max(depth) AS depth_max FROM telemetry_index GROUP BY ALL)
SELECT c.wellbore_id, c.record_id, c.mnemonic, b.date_min, b.date_max, b.depth_min, b.depth_max
FROM (SELECT DISTINCT wellbore_id, record_id, mnemonic FROM telemetry_values) c
LEFT JOIN b USING (wellbore_id, record_id)
"""

HIGH_WATER_IDS_SQL = """
WITH bores AS (
  SELECT wellbore_id FROM wells WHERE wellbore_id IS NOT NULL
  UNION SELECT wellbore_id FROM telemetry_index),
s AS (SELECT wellbore_id, record_id, max(id) AS max_id, count(*) AS rows
      FROM telemetry_index GROUP BY ALL)
SELECT b.wellbore_id, r.record_id, coalesce(s.max_id, 0) AS max_id, coalesce(s.rows, 0) AS rows
FROM bores b CROSS JOIN (VALUES (1), (2), (8), (11), (12), (13)) r(record_id)
LEFT JOIN s ON s.wellbore_id = b.wellbore_id AND s.record_id = r.record_id
"""

PIVOT_KEY_VIOLATIONS_SQL = """
SELECT wellbore_id, record_id, idx_id, mnemonic, count(*) AS rows,
  count(DISTINCT value) AS distinct_values, bool_or(value IS NULL) AS has_null,
  count(DISTINCT value) > 1 AS conflict
FROM telemetry_values GROUP BY ALL HAVING count(*) > 1
"""

EXPORT_KEY_VIOLATIONS_SQL = """
WITH c AS (
  SELECT v.wellbore_id, v.record_id, v.idx_id, v.mnemonic, i.date, i.depth, v.value
  FROM telemetry_values v JOIN telemetry_index i
    ON v.wellbore_id = i.wellbore_id AND v.record_id = i.record_id AND v.idx_id = i.id
  WHERE v.record_id IN (1, 11, 12) AND v.mnemonic NOT IN ('ACTC', 'DMEA')),
ok AS (SELECT * FROM c WHERE date IS NOT NULL AND depth IS NOT NULL AND value IS NOT NULL)
SELECT *, 'null' AS reason FROM c
WHERE date IS NULL OR depth IS NULL OR value IS NULL
UNION ALL
SELECT *, 'duplicate' AS reason FROM ok
WHERE (wellbore_id, mnemonic, date) IN (
  SELECT (wellbore_id, mnemonic, date) FROM ok GROUP BY ALL HAVING count(*) > 1)
"""

FLAGGED_READINGS_SQL = """
SELECT wellbore_id, record_id, mnemonic, count(value) AS readings,
  count(*) FILTER (WHERE value > 5000) AS high, count(*) FILTER (WHERE value = 0) AS zero,
  max(value) AS max_value
FROM telemetry_values WHERE mnemonic NOT IN ('ACTC', 'ACTC2', 'DBTM', 'DMEA', 'DRTM')
GROUP BY ALL HAVING count(value) > 0
"""

CHANNEL_COVERAGE_SQL = """
WITH m AS (
  SELECT v.* FROM telemetry_values v
  WHERE EXISTS (SELECT 1 FROM telemetry_index i WHERE i.wellbore_id = v.wellbore_id
                AND i.record_id = v.record_id AND i.id = v.idx_id)),
ps AS (SELECT wellbore_id, record_id, idx_id, mnemonic, count(value) AS nn FROM m GROUP BY ALL),
s AS (SELECT wellbore_id, record_id, count(DISTINCT idx_id) AS samples FROM m GROUP BY ALL)
SELECT ps.wellbore_id, ps.record_id, ps.mnemonic, s.samples,
  count(*) FILTER (WHERE nn > 0) AS with_reading, count(*) FILTER (WHERE nn = 0) AS null_readings,
  count(*) FILTER (WHERE nn > 0) / s.samples AS coverage
FROM ps JOIN s USING (wellbore_id, record_id)
GROUP BY ps.wellbore_id, ps.record_id, ps.mnemonic, s.samples
"""

BACKFILLED_SAMPLES_SQL = """
WITH r AS (
  SELECT wellbore_id, record_id, id, date,
    max(date) OVER (PARTITION BY wellbore_id, record_id ORDER BY id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM telemetry_index WHERE date IS NOT NULL)
SELECT wellbore_id, record_id, id, date, prior_max,
  CAST(epoch(prior_max) - epoch(date) AS BIGINT) AS lag_s
FROM r WHERE date < prior_max
"""

ORPHAN_VALUES_SQL = """
SELECT wellbore_id, record_id, idx_id, count(*) AS rows, count(DISTINCT mnemonic) AS mnemonics
FROM telemetry_values v
WHERE NOT EXISTS (SELECT 1 FROM telemetry_index i WHERE i.wellbore_id = v.wellbore_id
                  AND i.record_id = v.record_id AND i.id = v.idx_id)
GROUP BY ALL
"""
