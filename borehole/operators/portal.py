"""Portal users, groups and event-log checks around the usage report."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borehole.functions import columns as C
from borehole.functions.ordering import with_ordinal, with_prior_max
from borehole.operators import sessions as S
from borehole.session import materialize


def user_directory(users: DataFrame, groups: DataFrame) -> DataFrame:
    """Current (removed = 0) users with full name, group, contacts and login.

    ``row_no`` orders by group name (nulls first) then id.  The directory is
    a per-user table; the global numbering is a window over it.
    """
    g = groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    current = users.filter(F.col("removed") == 0).join(g, "group_id", "left")
    numbered = with_ordinal(current, ["id"], F.col("group_name"), name="row_no")
    return numbered.select(
        "row_no", "id",
        C.join_name_parts("last_name", "first_name", "patr_name").alias("full_name"),
        "group_name", "organization", "position", "email", F.col("name").alias("login"),
        "tel", F.lit(None).cast("string").alias("expedition"),
        F.lit(None).cast("string").alias("note"))


def report_full_name(users: DataFrame) -> Column:
    """Name parts joined, skipping null and blank parts, else the login."""
    return F.coalesce(C.join_name_parts_skip_blank("last_name", "first_name", "patr_name"),
                      F.col("name"))


def user_details(users: DataFrame, groups: DataFrame) -> DataFrame:
    """user_id, full_name, group_name, position, organization of every known user."""
    g = groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    return users.join(g, "group_id", "left").select(
        F.col("id").alias("user_id"), report_full_name(users).alias("full_name"),
        "group_name", "position", "organization")


def usage_report(log: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """Per user seen in the log and per month holding any session: seconds and totals.

    The month list is calendar-bounded, so it is gathered into one array by a
    scalar subquery and exploded per user instead of cross-joining tables.
    """
    monthly = materialize(S.monthly_usage(log))
    months = monthly.agg(F.sort_array(F.collect_set("month"))).scalar()
    seen = (S.usable_events(log).filter(F.col("user_id") > 0)
            .select("user_id").distinct())
    grid = seen.select("user_id", F.explode(months).alias("month"))
    cells = grid.join(monthly, ["user_id", "month"], "left").select(
        "user_id", "month", F.coalesce("login_s", F.lit(0)).cast("bigint").alias("login_s"),
        F.coalesce("video_s", F.lit(0)).cast("bigint").alias("video_s"))
    totals = monthly.groupBy("user_id").agg(F.sum("login_s").alias("total_login_s"),
                                            F.sum("video_s").alias("total_video_s"))
    details = user_details(users, groups)
    out = cells.join(totals, "user_id", "left").join(details, "user_id", "left")
    return out.select(
        "user_id", "month", "login_s", "video_s",
        F.coalesce("total_login_s", F.lit(0)).cast("bigint").alias("total_login_s"),
        F.coalesce("total_video_s", F.lit(0)).cast("bigint").alias("total_video_s"),
        "full_name", "group_name", "position", "organization")


def usage_matrix(report: DataFrame, measure: str = "login") -> DataFrame:
    """One row per user, one H:MM:SS column per month in calendar order, and a total.

    Months become columns, so their (calendar-bounded) list is collected.
    """
    months = sorted(r[0] for r in report.select("month").distinct().collect())
    labels = [m.strftime("%Y-%m") for m in months]
    cell = F.col(f"{measure}_s")
    keyed = report.withColumn("label", C.ts_text("month", "yyyy-MM"))
    wide = (keyed.groupBy("user_id", "full_name", "group_name", "position", "organization",
                          f"total_{measure}_s")
            .pivot("label", labels).agg(F.sum(cell)))
    cols = [C.format_duration(F.coalesce(F.col(f"`{m}`"), F.lit(0))).alias(m) for m in labels]
    return wide.select("user_id", "full_name", "group_name", "position", "organization",
                       *cols, C.format_duration(f"total_{measure}_s").alias("total"))


def usage_by_group(log: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """Monthly login and camera seconds summed per user group."""
    monthly = S.monthly_usage(log)
    g = groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    ug = users.select(F.col("id").alias("user_id"), "group_id").join(g, "group_id", "left")
    out = monthly.join(ug, "user_id", "left")
    return out.groupBy("group_name", "month").agg(
        F.count_distinct("user_id").alias("users"),
        F.sum("login_s").alias("login_s"), F.sum("video_s").alias("video_s"))


def monthly_active_users(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active users per month (HyperLogLog++), exact event count."""
    rows = log.filter((F.col("user_id") > 0) & ~F.col("event_id").isin(list(S.NOISE_EVENTS)))
    month = F.trunc(C.epoch_millis_to_ts("date").cast("date"), "month")
    return rows.groupBy(month.alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"),
        F.count(F.lit(1)).alias("events"))


def _day_ms(d: date) -> int:
    return int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp() * 1000)


def log_slice(log: DataFrame, start: date, stop: date, noise=S.NOISE_EVENTS) -> DataFrame:
    """Log rows in [start, stop] (date-only bounds are midnights), in replay order."""
    lo, hi = _day_ms(start), _day_ms(stop)
    rows = log.filter(F.col("date").between(lo, hi) & ~F.col("event_id").isin(list(noise)))
    hour = C.floor_div(F.col("date"), 3_600_000)
    out = with_ordinal(rows, ["date", "seq"], hour)
    return out.select("seq", "user_id", "event_id", "date", "wellbore_id", "data", "ord")


def log_quarantine(log: DataFrame) -> DataFrame:
    """Rows the session rebuild cannot use as intended, with the first matching reason."""
    ev, user, data = F.col("event_id"), F.col("user_id"), F.col("data")
    after_bang = F.expr("substr(data, instr(data, '!') + 1)")
    eq_in_rest = F.size(F.split(after_bang, "=", -1)) - 1
    dup = Window.partitionBy("user_id", "event_id", "date", "wellbore_id", "data").orderBy("seq")
    flagged = log.withColumn("_n", F.row_number().over(dup))
    reason = (F.when((ev != S.STOP) & (user <= 0), "bad_user")
              .when((ev == S.STOP) & (user != S.SERVER_USER), "bad_stop")
              .when(ev.isin(1, 2, 3, 4, 8) & (data.isNull() | (data == "")), "no_data")
              .when((ev == S.KILLED) & (F.size(F.split(data, "=", -1)) != 2), "bad_killed")
              .when((ev == S.ACTION) & ((F.instr(data, "!") == 0) | (eq_in_rest < 2)),
                    "bad_action")
              .when(F.col("_n") > 1, "repeat"))
    return (flagged.select("seq", "user_id", "event_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def log_event_counts(log: DataFrame, bucket_rows: int = 1_000_000) -> DataFrame:
    """Daily events per kind: volume, distinct users, seq range and late arrivals.

    A row is late when a row with a smaller seq has a later date.  The running
    maximum of date in seq order is computed per seq bucket and carried across
    buckets through the small table of bucket maxima, so no single task sees
    the whole log.
    """
    rows = log.select("seq", "user_id", "event_id", "date")
    with_prior = with_prior_max(rows, "seq", "date", bucket_rows, "_prior")
    day = C.epoch_millis_to_ts("date").cast("date")
    return (with_prior.groupBy(day.alias("day"), "event_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.when(F.col("_prior") > F.col("date"), True)).alias("late")))


# Reference SQL (DuckDB, over the stored tables as views), used by the tests.

USER_DIRECTORY_SQL = """
SELECT row_number() OVER (ORDER BY g.name ASC NULLS FIRST, u.id) AS row_no, u.id,
  concat_ws(' ', u.last_name, u.first_name, u.patr_name) AS full_name, g.name AS group_name,
  u.organization, u.position, u.email, u.name AS login, u.tel,
  CAST(NULL AS VARCHAR) AS expedition, CAST(NULL AS VARCHAR) AS note
FROM portal_users u LEFT JOIN user_groups g ON g.id = u.group_id
WHERE u.removed = 0
"""

LOG_SLICE_SQL = """
SELECT seq, user_id, event_id, date, wellbore_id, data,
  row_number() OVER (ORDER BY date, seq) AS ord
FROM user_log
WHERE date BETWEEN 1706745600000 AND 1709251200000 AND event_id NOT IN (5, 6, 9)
"""

LOG_QUARANTINE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, event_id, date, wellbore_id, data
                               ORDER BY seq) AS n FROM user_log)
SELECT seq, user_id, event_id,
  CASE WHEN event_id <> 7 AND user_id <= 0 THEN 'bad_user'
       WHEN event_id = 7 AND user_id <> -1 THEN 'bad_stop'
       WHEN event_id IN (1, 2, 3, 4, 8) AND (data IS NULL OR data = '') THEN 'no_data'
       WHEN event_id = 4 AND len(string_split(data, '=')) <> 2 THEN 'bad_killed'
       WHEN event_id = 8 AND (strpos(data, '!') = 0
            OR len(string_split(substr(data, strpos(data, '!') + 1), '=')) - 1 < 2)
         THEN 'bad_action'
       WHEN n > 1 THEN 'repeat' END AS reason
FROM r
WHERE reason IS NOT NULL
"""

LOG_EVENT_COUNTS_SQL = """
WITH r AS (
  SELECT *, max(date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    AS prior FROM user_log)
SELECT CAST(make_timestamp(date * 1000) AS DATE) AS day, event_id, count(*) AS events,
  count(DISTINCT user_id) AS users, min(seq) AS first_seq, max(seq) AS last_seq,
  count(*) FILTER (WHERE prior > date) AS late
FROM r GROUP BY ALL
"""

MONTHLY_ACTIVE_USERS_EXACT_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(date * 1000)) AS DATE) AS month,
  CAST(count(DISTINCT user_id) AS DOUBLE) AS users_est, count(*) AS events
FROM user_log WHERE user_id > 0 AND event_id NOT IN (5, 6, 9) GROUP BY ALL
"""
