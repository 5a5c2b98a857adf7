"""Portal sessions rebuilt from the user event log.

The log holds one row per portal event: logins, logouts, timeouts, killed
sessions, server restarts (``Stop`` from user -1) and user actions such as
opening or closing a camera form.  ``operators.replay`` finds the sessions in
it; here are the tables made from them.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borehole.functions import columns as C
from borehole.operators import replay as R
from borehole.operators.replay import ACTION, KILLED, LOGIN, LOGOUT, SERVER_USER, STOP, TIMEOUT
from borehole.session import materialize

# Names of the event ids of the portal log.
EVENT_NAMES = {1: "Login", 2: "Logout", 3: "Session timeout", 4: "Session killed",
               7: "Stop", 8: "User action"}
# Event ids the usage jobs ignore.
NOISE_EVENTS = (5, 6, 9)


def event_name(event_id: str | Column) -> Column:
    m = F.create_map(*[x for k, v in EVENT_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, C.col(event_id))


def parse_payload(log: DataFrame) -> DataFrame:
    """Split ``data`` into token, new_token, action_s, action and form by event kind."""
    data = F.col("data")
    ev = F.col("event_id")
    session_token = ev.isin(LOGIN, LOGOUT, TIMEOUT)
    has_eq = F.instr(data, "=") > 0
    has_bang = F.instr(data, "!") > 0
    rest = F.when(has_bang, F.expr("substr(data, instr(data, '!') + 1)"))
    parts = F.split(rest, "=", -1)
    form = F.when(rest.isNotNull(),
                  F.when(F.size(parts) > 2,
                         F.array_join(F.slice(parts, 3, F.size(parts) - 2), ""))
                  .otherwise(F.lit("")))
    first = F.get(parts, 0)
    return log.select(
        "*",
        event_name("event_id").alias("kind"),
        F.when(session_token, data)
         .when(ev == KILLED, F.substring_index(data, "=", 1))
         .when(ev == ACTION, F.substring_index(data, "!", 1)).alias("token"),
        F.when((ev == KILLED) & has_eq, F.expr("substr(data, instr(data, '=') + 1)"))
         .alias("new_token"),
        F.when((ev == ACTION) & first.rlike("^[0-9]+$"), first.try_cast("bigint")).alias("action_s"),
        F.when(ev == ACTION, F.get(parts, 1)).alias("action"),
        F.when(ev == ACTION, form).alias("form"))


def log_payloads(log: DataFrame) -> DataFrame:
    """Every log row with its payload split into its parts."""
    return parse_payload(log).select(
        "seq", "user_id", "event_id", "kind", C.epoch_millis_to_ts("date").alias("date_ts"),
        "token", "new_token", "action_s", "action", "form")


def usable_events(log: DataFrame, noise=NOISE_EVENTS) -> DataFrame:
    """Rows the replay uses: noise kinds and non-Stop rows of user <= 0 removed.

    Adds ``t``, the whole second of the event.
    """
    kept = log.filter(~F.col("event_id").isin(list(noise))
                      & ((F.col("event_id") == STOP) | (F.col("user_id") > 0)))
    return parse_payload(kept).withColumn("t", C.floor_div(F.col("date"), 1000))


def replayed_log(log: DataFrame, noise=NOISE_EVENTS) -> tuple[DataFrame, DataFrame]:
    """The usable events of users in their segments, and the sessions found in them (see ``operators.replay``)."""
    events = usable_events(log, noise).select(
        "user_id", "seq", "t", "event_id", "token", "action", "form", "wellbore_id")
    events = materialize(R.in_segments(events))
    return events, R.replay_sessions(events)


def token_timeline(log: DataFrame, noise=NOISE_EVENTS) -> DataFrame:
    """What happens to each session token of each user."""
    return R.timeline(*replayed_log(log, noise))


def _ts(c: str) -> Column:
    return C.epoch_seconds_to_ts(F.col(c))


def portal_sessions(log: DataFrame, noise=NOISE_EVENTS) -> DataFrame:
    """``user_sessions`` with the seconds ``start_s`` and ``last_s`` beside the timestamps."""
    kind, seconds = F.col("kind"), F.col("stop_t") - F.col("start_t")
    found = token_timeline(log, noise).where("opened").groupBy("user_id", "token").agg(
        F.max(F.when(kind == "open", F.col("t"))).alias("start_s"), F.max("t").alias("last_s"),
        F.coalesce(F.sum(F.when(kind == "close", seconds)), F.lit(0)).alias("login_s"),
        F.coalesce(F.sum(F.when(kind == "action", seconds)), F.lit(0)).alias("video_s"))
    return found.select("user_id", "token", _ts("start_s").alias("start"), _ts("last_s").alias("last"),
                        "login_s", "video_s", "start_s", "last_s")


def user_sessions(log: DataFrame) -> DataFrame:
    """Per user and opened token: latest start, last activity, login and camera seconds."""
    return portal_sessions(log).drop("start_s", "last_s")


def session_collisions(log: DataFrame) -> DataFrame:
    """Close events that matched no active session, with the token they block."""
    _, found = replayed_log(log)
    return found.where("event_id is not null").select(
        "seq", "user_id", _ts("t").alias("date"), event_name("event_id").alias("kind"), "token", "active_token")


def routed_actions(log: DataFrame) -> DataFrame:
    """User actions the replay applies, with the session credited."""
    return token_timeline(log).where("kind = 'action'").select(
        "seq", "user_id", _ts("t").alias("date"), "token", "action", "form", "late", "camera")


def video_intervals(log: DataFrame) -> DataFrame:
    """Banked camera-timer intervals of opened tokens."""
    return token_timeline(log).where("kind = 'action' and opened and stop_t is not null").select(
        "user_id", "token", _ts("start_t").alias("start"), _ts("stop_t").alias("stop"),
        (F.col("stop_t") - F.col("start_t")).alias("seconds"))


def events_without_token(log: DataFrame) -> DataFrame:
    """Session events whose payload is null, and what each does.

    A login ends any session and starts one without a token, which a logout or
    timeout without a token ends again.  All others change nothing.
    """
    events, found = replayed_log(log)
    unnamed = events.where(F.col("event_id").isin(LOGIN, LOGOUT, TIMEOUT, KILLED, ACTION) & F.col("token").isNull())
    closed = F.col("event_id").isin(LOGOUT, TIMEOUT) & F.col("logged_in") & F.col("active_token").isNull()
    # a login may begin a segment; the session that it ends is then in the one before
    ended = found.where("event_id is null").select(
        "user_id", F.col("stop_t").alias("t"), F.col("stop_seq").alias("seq"), F.lit(True).alias("ended"),
        F.col("token").alias("ended_token"))
    states = R.in_force(unnamed, found).join(ended, ["user_id", "t", "seq"], "left")
    return states.select(
        "seq", "user_id", _ts("t").alias("date"), event_name("event_id").alias("kind"),
        (F.col("logged_in") | F.col("ended").isNotNull()).alias("logged_in"),
        F.coalesce("active_token", "ended_token").alias("active_token"),
        F.when(F.col("event_id") == LOGIN, "opened").when(closed, "closed").otherwise("none").alias("effect"))


def session_month(start_s: str | Column, last_s: str | Column) -> Column:
    """Calendar month (first day) of the midpoint of a session."""
    mid = C.floor_div(C.col(start_s) + C.col(last_s), 2)
    return F.trunc(C.epoch_seconds_to_ts(mid).cast("date"), "month")


def monthly_from_sessions(sessions: DataFrame) -> DataFrame:
    return (sessions.withColumn("month", session_month("start_s", "last_s"))
            .groupBy("user_id", "month")
            .agg(F.sum("login_s").alias("login_s"), F.sum("video_s").alias("video_s"),
                 F.count(F.lit(1)).alias("sessions")))


def monthly_usage(log: DataFrame) -> DataFrame:
    """Login and camera seconds per user and month of each session's midpoint."""
    return monthly_from_sessions(portal_sessions(log))


def total_usage(log: DataFrame) -> DataFrame:
    """Per user: login and camera seconds over the whole log, also as text."""
    s = portal_sessions(log)
    g = s.groupBy("user_id").agg(F.sum("login_s").alias("login_s"),
                                 F.sum("video_s").alias("video_s"))
    return g.select("user_id", "login_s", "video_s",
                    C.format_duration("login_s").alias("login_text"),
                    C.format_duration("video_s").alias("video_text"))


def epoch_seconds(instant: int | float | str) -> int:
    """Epoch seconds of a date as people write it.

    Numbers and all-digit text are epoch seconds or finer; their first ten
    digits count.  Other text is an ISO date, with or without a time, in UTC.
    """
    text = str(instant).strip() if isinstance(instant, str) else str(int(instant))
    if text.isdecimal():
        return int(text[:10])
    moment = datetime.fromisoformat(text)
    return math.floor((moment if moment.tzinfo else moment.replace(tzinfo=UTC)).timestamp())


def period_usage(log: DataFrame, periods: list[tuple[int | float | str, int | float | str]]) -> DataFrame:
    """Sessions, login and camera seconds per user for each report period, numbered from 1.

    Each period is replayed from its own part of the log, bounds included: what
    came before is unknown, and open sessions end with the period's last event.
    Users without a session in a period count 0 there; those with noise events only are left out.
    """
    parts = []
    for number, (start, stop) in enumerate(((epoch_seconds(a), epoch_seconds(b)) for a, b in periods), 1):
        part = log.where(F.col("date").between(start * 1000, stop * 1000))
        used = user_sessions(part).groupBy("user_id").agg(
            F.count("*").alias("sessions"), F.sum("login_s").alias("login_s"), F.sum("video_s").alias("video_s"))
        seen = usable_events(part).where("user_id > 0").select("user_id").distinct()
        parts.append(seen.join(used, "user_id", "left").select(
            F.lit(number).alias("period"), C.epoch_seconds_to_ts(F.lit(start)).alias("start"),
            C.epoch_seconds_to_ts(F.lit(stop)).alias("stop"), "user_id",
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sessions", "login_s", "video_s"))))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, over the stored tables as views), used by the tests.

LOG_PAYLOADS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN event_id = 8 AND strpos(data, '!') > 0
                 THEN string_split(substr(data, strpos(data, '!') + 1), '=') END AS parts
  FROM user_log)
SELECT seq, user_id, event_id,
  CASE event_id WHEN 1 THEN 'Login' WHEN 2 THEN 'Logout' WHEN 3 THEN 'Session timeout'
    WHEN 4 THEN 'Session killed' WHEN 7 THEN 'Stop' WHEN 8 THEN 'User action' END AS kind,
  make_timestamp(date * 1000) AS date_ts,
  CASE WHEN event_id IN (1, 2, 3) THEN data
       WHEN event_id = 4 THEN split_part(data, '=', 1)
       WHEN event_id = 8 THEN split_part(data, '!', 1) END AS token,
  CASE WHEN event_id = 4 AND strpos(data, '=') > 0 THEN substr(data, strpos(data, '=') + 1)
    END AS new_token,
  CASE WHEN event_id = 8 AND regexp_full_match(parts[1], '[0-9]+') THEN CAST(parts[1] AS BIGINT)
    END AS action_s,
  CASE WHEN event_id = 8 THEN parts[2] END AS action,
  CASE WHEN event_id = 8 AND parts IS NOT NULL THEN array_to_string(parts[3:], '') END AS form
FROM p
"""
