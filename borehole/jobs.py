"""Jobs bound to a folder of stored tables.

Each function takes a SparkSession and the folder that holds the tables
(``<root>/<table>.parquet``) and returns the job's result as a lazy
DataFrame, with the job's standard parameters.  The operators they call take
DataFrames and parameters, for use on any other source.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borehole.operators import archive as arc
from borehole.operators import catalog as cat
from borehole.operators import classifier
from borehole.operators import fleet
from borehole.operators import las
from borehole.operators import portal
from borehole.operators import readings
from borehole.operators import sessions as ses
from borehole.operators import telemetry as tel
from borehole.operators import timeline
from borehole.operators import viewing
from borehole.plans import cleanup
from borehole.plans import depthlog
from borehole.plans import export
from borehole.plans import extremes as ext
from borehole.plans import loads
from borehole.plans import outputs
from borehole.plans import snapshot
from borehole.session import job_dir, materialize
from borehole.streaming import common as stream_common
from borehole.streaming import extremes as stream_extremes
from borehole.streaming import files as stream_files
from borehole.streaming import sessions as stream_sessions
from borehole.sources.tables import Tables

# Standard report parameters: the report instant and its trailing window.
REPORT_AS_OF = datetime(2024, 4, 1)
REPORT_DAYS = 14
BACKFILL_FIRST = datetime(2024, 1, 15)
# Periods of the usage report, in the forms in which people ask for them.
REPORT_PERIODS = [("2024-01-15", "2024-02-15"), ("2024-02-01 08:00:00", "1709251200000"), (1706745600, 1711929600123)]
# A well is finished when it has not changed for this long.
FINISHED_AFTER = timedelta(hours=10)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ---------------------------------------------------------------- telemetry

def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.sample_rows(t.telemetry_index, t.telemetry_values)


def window_values(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.window_values(t.telemetry_index, t.telemetry_values, REPORT_AS_OF, REPORT_DAYS)


def local_sample_times(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.local_sample_times(t.telemetry_index, t.wells)


def filled_channel_grid(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.filled_channel_grid(t.telemetry_index, t.telemetry_values,
                                   REPORT_AS_OF, REPORT_DAYS)


def sample_activity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.sample_activity(t.telemetry_index, t.telemetry_values, t.activity_codes)


def activity_time_balance(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return timeline.activity_time_balance(t.telemetry_index, t.telemetry_values, t.activity_codes)


def record_alignment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return timeline.record_alignment(t.telemetry_index, t.telemetry_values)


def well_closing_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    finished = t.wells.filter(F.col("modified_date") < F.lit(REPORT_AS_OF - FINISHED_AFTER).cast("timestamp_ntz"))
    return ext.closing_report(t.telemetry_index, t.telemetry_values, finished, t.rig_sources, t.activity_codes,
                              t.channel_catalog, REPORT_DAYS)


def activity_extremes_observed(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.activity_extremes_observed(t.telemetry_index, t.telemetry_values)


def wide_samples(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.wide_samples(t.telemetry_index, t.telemetry_values)


def long_samples(spark: SparkSession, root: str) -> DataFrame:
    return tel.long_samples(wide_samples(spark, root))


def available_records(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.available_records(t.telemetry_index, t.wells, REPORT_AS_OF, REPORT_DAYS)


def curve_extents(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.curve_extents(t.telemetry_index, t.telemetry_values)


def high_water_ids(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.high_water_ids(t.telemetry_index, t.wells)


def pivot_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return tel.pivot_key_violations(_t(spark, root).telemetry_values)


def export_key_violations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.export_key_violations(t.telemetry_index, t.telemetry_values)


def flagged_readings(spark: SparkSession, root: str) -> DataFrame:
    return tel.flagged_readings(_t(spark, root).telemetry_values)


def channel_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.channel_coverage(t.telemetry_index, t.telemetry_values)


def backfilled_samples(spark: SparkSession, root: str) -> DataFrame:
    return tel.backfilled_samples(_t(spark, root).telemetry_index)


def orphan_values(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tel.orphan_values(t.telemetry_index, t.telemetry_values)


def telemetry_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Writes clean and unusable readings into a fresh folder and returns the verdict on each sample and channel."""
    t = _t(spark, root)
    return cleanup.clean_telemetry(t.telemetry_index, t.telemetry_values, job_dir(spark, "telemetry_cleanup"))


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return readings.sensor_outages(t.telemetry_index, t.telemetry_values)


def depth_log(spark: SparkSession, root: str) -> DataFrame:
    """Writes a LAS file per wellbore into a fresh folder and returns the rows behind them."""
    t = _t(spark, root)
    log = materialize(depthlog.depth_log(t.telemetry_index, t.telemetry_values))
    depthlog.write_las(log, job_dir(spark, "depth_log"))
    return log


def channel_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return tel.channel_quantiles(_t(spark, root).telemetry_values)


# ---------------------------------------------------------------- catalog and wells

def parameter_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.parameter_catalog(_t(spark, root).channel_catalog)


def well_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cat.well_profile(t.wells, t.rig_sources)


def well_lookup(spark: SparkSession, root: str) -> DataFrame:
    return cat.well_lookup(_t(spark, root).wells)


def report_names(spark: SparkSession, root: str) -> DataFrame:
    return cat.report_names(_t(spark, root).wells)


def active_devices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cat.active_devices(t.wells, t.rig_sources, REPORT_AS_OF)


def catalog_sheet(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_sheet(_t(spark, root).channel_catalog)


# ---------------------------------------------------------------- extremes report

def extremes_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ext.extremes_report(t.telemetry_index, t.telemetry_values, t.wells,
                               t.rig_sources, t.activity_codes, t.channel_catalog,
                               REPORT_AS_OF, REPORT_DAYS)


def extremes_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ext.extremes_matrix(extremes_report(spark, root))


def extremes_backfill(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ext.extremes_backfill(t.telemetry_index, t.telemetry_values, t.wells,
                                 t.rig_sources, t.activity_codes, t.channel_catalog,
                                 BACKFILL_FIRST, REPORT_AS_OF, REPORT_DAYS)


# ---------------------------------------------------------------- portal usage

SLICE_START = date(2024, 2, 1)
SLICE_STOP = date(2024, 3, 1)


def log_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ses.log_payloads(_t(spark, root).user_log)


def log_slice(spark: SparkSession, root: str) -> DataFrame:
    return portal.log_slice(_t(spark, root).user_log, SLICE_START, SLICE_STOP)


def log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return portal.log_quarantine(_t(spark, root).user_log)


def log_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return portal.log_event_counts(_t(spark, root).user_log)


def monthly_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return portal.monthly_active_users(_t(spark, root).user_log)


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return portal.user_directory(t.portal_users, t.user_groups)


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return ses.user_sessions(_t(spark, root).user_log)


def session_collisions(spark: SparkSession, root: str) -> DataFrame:
    return ses.session_collisions(_t(spark, root).user_log)


def routed_actions(spark: SparkSession, root: str) -> DataFrame:
    return ses.routed_actions(_t(spark, root).user_log)


def video_intervals(spark: SparkSession, root: str) -> DataFrame:
    return ses.video_intervals(_t(spark, root).user_log)


def camera_load(spark: SparkSession, root: str) -> DataFrame:
    return viewing.camera_load(_t(spark, root).user_log)


def well_attention(spark: SparkSession, root: str) -> DataFrame:
    return viewing.well_attention(_t(spark, root).user_log)


def monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    return ses.monthly_usage(_t(spark, root).user_log)


def period_usage(spark: SparkSession, root: str) -> DataFrame:
    return ses.period_usage(_t(spark, root).user_log, REPORT_PERIODS)


def session_events_without_token(spark: SparkSession, root: str) -> DataFrame:
    return ses.events_without_token(_t(spark, root).user_log)


def total_usage(spark: SparkSession, root: str) -> DataFrame:
    return ses.total_usage(_t(spark, root).user_log)


def usage_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return portal.usage_report(t.user_log, t.portal_users, t.user_groups)


def usage_matrix(spark: SparkSession, root: str) -> DataFrame:
    return portal.usage_matrix(usage_report(spark, root), "login")


def usage_by_group(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return portal.usage_by_group(t.user_log, t.portal_users, t.user_groups)


# ---------------------------------------------------------------- camera archive

# Stand-in free space of every video volume until volume readings are stored.
VOLUME_FREE_BYTES = 100 * 1024 * 1024
# Rig-time range of day requested for the streaming store.
SYNC_FROM = time(3, 30)
SYNC_TO = time(6, 0)


def segment_names(spark: SparkSession, root: str) -> DataFrame:
    return arc.segment_names(_t(spark, root).video_files)


def archive_days(spark: SparkSession, root: str) -> DataFrame:
    return arc.archive_days(_t(spark, root).video_files)


def oldest_archive_day(spark: SparkSession, root: str) -> DataFrame:
    return arc.oldest_archive_day(_t(spark, root).video_files)


def volume_usage(spark: SparkSession, root: str) -> DataFrame:
    return arc.volume_usage(_t(spark, root).video_files, VOLUME_FREE_BYTES)


def retention_plan(spark: SparkSession, root: str) -> DataFrame:
    return arc.retention_plan(_t(spark, root).video_files, VOLUME_FREE_BYTES)


def sync_segments(spark: SparkSession, root: str) -> DataFrame:
    return arc.sync_segments(_t(spark, root).video_files, SYNC_FROM, SYNC_TO)


def sync_grid(spark: SparkSession, root: str) -> DataFrame:
    return arc.sync_grid(_t(spark, root).video_files, SYNC_FROM, SYNC_TO)


def pending_segments(spark: SparkSession, root: str) -> DataFrame:
    return arc.pending_segments(_t(spark, root).video_files)


def archive_refile_plan(spark: SparkSession, root: str) -> DataFrame:
    return arc.archive_refile_plan(_t(spark, root).video_files, "move")


def archive_plan(spark: SparkSession, root: str) -> DataFrame:
    return arc.archive_plan(_t(spark, root).video_files, VOLUME_FREE_BYTES, SYNC_FROM, SYNC_TO)


# ---------------------------------------------------------------- server inventory

def server_inventory(spark: SparkSession, root: str) -> DataFrame:
    return fleet.server_inventory(_t(spark, root).server_sheet)


# ---------------------------------------------------------------- LAS well logs

def _las_batch(spark: SparkSession, root: str) -> las.LasBatch:
    t = _t(spark, root)
    return las.LasBatch(t.las_files, t.channel_catalog, t.wells)


def las_decode(spark: SparkSession, root: str) -> DataFrame:
    return las.las_decode(_t(spark, root).las_files)


def las_sections(spark: SparkSession, root: str) -> DataFrame:
    return _las_batch(spark, root).sections


def las_curves(spark: SparkSession, root: str) -> DataFrame:
    return _las_batch(spark, root).curves


def las_samples(spark: SparkSession, root: str) -> DataFrame:
    return _las_batch(spark, root).samples.drop("sentinel")


def las_mapping_draft(spark: SparkSession, root: str) -> DataFrame:
    return _las_batch(spark, root).draft


def unit_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return las.unit_mismatches(_las_batch(spark, root).draft)


def load_target_check(spark: SparkSession, root: str) -> DataFrame:
    return _las_batch(spark, root).targets


def las_depth_span(spark: SparkSession, root: str) -> DataFrame:
    return las.las_depth_span(_las_batch(spark, root).samples)


def las_count_checks(spark: SparkSession, root: str) -> DataFrame:
    return las.count_checks(_las_batch(spark, root))


def las_xml_payloads(spark: SparkSession, root: str) -> DataFrame:
    return las.xml_payloads(_las_batch(spark, root))


def las_index_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    batch = las.LasBatch(t.las_files, t.channel_catalog, t.wells)
    return batch.index_rows(las.high_water(t.telemetry_index))


def las_ingest(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    batch = las.LasBatch(t.las_files, t.channel_catalog, t.wells)
    rows = batch.index_rows(las.high_water(t.telemetry_index))
    return batch.value_rows(rows)


#: Files modified before this day are there for the first of the repeated loads.
FIRST_LOAD_BEFORE = "2024-03-01"


def las_repeat_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads the LAS files in three runs over a folder that grows once, into fresh tables."""
    t = _t(spark, root)
    store = loads.TelemetryLoads(t.telemetry_index, t.telemetry_values, job_dir(spark, "las_loads"))
    for files in (t.las_files.where(F.col("modification_time") < F.lit(FIRST_LOAD_BEFORE).cast("timestamp_ntz")),
                  t.las_files, t.las_files):
        store.append(store.new_files(files, t.channel_catalog, t.wells))
    return loads.load_history(store)


def las_replaced_values(spark: SparkSession, root: str) -> DataFrame:
    return outputs.replaced_values(_las_batch(spark, root), _t(spark, root).telemetry_values)


def las_ingest_replace(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    batch = las.LasBatch(t.las_files, t.channel_catalog, t.wells)
    loaded = batch.index_rows(None).select("wellbore_id", "record_id", "id", "date", "depth")
    return las.replace_snapshot(t.telemetry_index, loaded, ["wellbore_id", "record_id", "id"])


# ---------------------------------------------------------------- exports and storage

def telemetry_export(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return export.telemetry_export(t.telemetry_index, t.telemetry_values)


def chunked_csv_export(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return export.chunked_export(t.telemetry_index, t.telemetry_values)


def telemetry_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads the shards into a fresh folder under the work root and reports them."""
    t = _t(spark, root)
    return snapshot.snapshot_load(t.telemetry_index, t.telemetry_values,
                                  job_dir(spark, "telemetry_snapshot"))


# ---------------------------------------------------------------- activity classifier

CLASSIFIER_SPLIT = datetime(2024, 3, 1)


def rig_activity_classifier(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return classifier.rig_activity_classifier(t.telemetry_index, t.telemetry_values,
                                              t.activity_codes, CLASSIFIER_SPLIT)


# ---------------------------------------------------------------- incremental jobs

def _table_stream(spark: SparkSession, root: str, name: str):
    return stream_common.table_stream(spark, root, name, schemas_of(name))


def schemas_of(name: str):
    from borehole import schemas
    return schemas.TABLES[name]


def segment_ledger_stream(spark: SparkSession, root: str) -> DataFrame:
    """Runs the segment ledger over the inventory as a file stream, in a fresh job folder."""
    files = _table_stream(spark, root, "video_files")
    return stream_files.run_segment_ledger(files, job_dir(spark, "segment_ledger"))


def las_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Loads the LAS files as a file stream, in a fresh job folder."""
    t = _t(spark, root)
    files = _table_stream(spark, root, "las_files")
    return stream_files.run_las_ingest(files, t.telemetry_index, t.channel_catalog, t.wells,
                                       job_dir(spark, "las_ingest"))


def extremes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Runs the running extremes over both telemetry tables as streams, in a fresh folder."""
    return stream_extremes.run_extremes(_table_stream(spark, root, "telemetry_index"),
                                        _table_stream(spark, root, "telemetry_values"),
                                        job_dir(spark, "extremes_stream"))


def session_stream(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds sessions from the log read as a stream (24 h lateness), in a fresh folder."""
    log = _table_stream(spark, root, "user_log")
    return stream_sessions.run_sessions(log, job_dir(spark, "session_stream"))


def monthly_usage_stream(spark: SparkSession, root: str) -> DataFrame:
    """Monthly usage maintained from the log read as a stream, in a fresh folder."""
    out = job_dir(spark, "monthly_usage_stream")
    stream_sessions.run_sessions(_table_stream(spark, root, "user_log"), out)
    return stream_sessions.final_monthly(spark, out)
