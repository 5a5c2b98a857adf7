"""Replay of the portal's event log, in segments that run side by side.

At most one session of a user is open at a time, and a token that was closed
out of turn can't start a session while the user is logged out.  So each
session event depends on earlier ones.  But a login whose token was never
closed before starts a session in any case, and it ends whatever was open.
A user's log can be cut at such logins, and at server restarts: no segment
needs to know how the one before it ended.

What does cross the cuts is the blocking of tokens.  A first pass takes for
blocked only what was closed before its first login.  Then the segments in
which this proves wrong are replayed until nothing changes.  Few tokens are
closed out of turn and used again, so few segments are replayed twice.

Only logins and closes, a third of the log, pass through Python.  Actions are
matched to sessions with windows over segments and tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borehole.functions import columns as C
from borehole.session import materialize, ship_package

LOGIN, LOGOUT, TIMEOUT, KILLED, STOP, ACTION = 1, 2, 3, 4, 7, 8
SESSION_EVENTS = [LOGIN, LOGOUT, TIMEOUT, KILLED]
SERVER_USER = -1

#: Cuts are made at the first fitting login of each such span of seconds.
SPAN = 3600
LAST_SEQ = (1 << 63) - 1

FOUND = ("user_id long, end_t long, end_seq long, token string, t long, seq long, stop_t long, stop_seq long, "
         "event_id int, active_token string, logged_in boolean")


class Session:
    """Whether a user is logged in, with which token, and which tokens are blocked while logged out."""

    def __init__(self):
        self.since: tuple[int, int] | None = None
        self.token: str | None = None
        self.blocked: set[str] = set()

    def apply(self, event: int, token: str | None, moment: tuple[int, int], blocked: bool = False) -> tuple | None:
        """The session that an event ends, as ``(token, since, until)``, or the close out of turn that it is.

        A close out of turn is returned as ``(event, token, active token, logged in)``.  ``blocked`` tells that
        the token was blocked before this object began.  An event without a token names no session.
        """
        if event == LOGIN:
            if self.since is None and token is not None and (blocked or token in self.blocked):
                return None
            ended = self.close(moment)
            self.since, self.token = moment, token
            return ended
        if self.since is not None and token == self.token and (token is not None or event != KILLED):
            return self.close(moment)
        if token is None or event == KILLED and self.since is None:
            return None
        self.blocked.add(token)
        return event, token, self.token, self.since is not None

    def close(self, moment: tuple[int, int]) -> tuple | None:
        if self.since is None:
            return None
        ended = self.token, self.since, moment
        self.since = self.token = None
        return ended


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replays rows sorted by segment; only the open session and blocked tokens of one segment are held."""
    names = [part.split()[0] for part in FOUND.split(", ")]
    types = [pa.int64()] * 3 + [pa.string()] + [pa.int64()] * 4 + [pa.int32(), pa.string(), pa.bool_()]
    segment, session, out = None, Session(), []

    def keep(found: tuple | None, moment: tuple[int, int]) -> None:
        if found is None:
            return
        if len(found) == 3:
            token, since, until = found
            out.append((*segment, token, *since, *until, None, None, None))
        else:
            event, token, active, logged_in = found
            out.append((*segment, token, *moment, None, None, event, active, logged_in))

    def batch() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        done = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        out.clear()
        return done

    for rows in batches:
        for user, end_t, end_seq, t, seq, event, token, blocked in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            if segment != (user, end_t, end_seq):
                if segment:
                    keep(session.close(segment[1:]), segment[1:])
                segment, session = (user, end_t, end_seq), Session()
            keep(session.apply(event, token, (t, seq), blocked), (t, seq))
        yield batch()
    if segment:
        keep(session.close(segment[1:]), segment[1:])
        yield batch()


def _moment(t: str = "t", seq: str = "seq") -> Column:
    return F.struct(F.col(t).alias("t"), F.col(seq).alias("seq"))


def in_segments(events: DataFrame) -> DataFrame:
    """Events of users with the end of their segment, ``end_t`` and ``end_seq``.

    ``events`` has ``user_id, t, seq, event_id, token`` and more, restarts
    included.  Also adds ``blocked`` to session events: true for logins whose
    token was closed before its first login, when it can't have been active.
    """
    is_stop = (F.col("event_id") == STOP) & (F.col("user_id") == SERVER_USER)
    span = C.floor_div(F.col("t"), SPAN)
    # restarts are few and have no user: each event looks up its span's restarts and the next one after them
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = events.groupBy(span.alias("span")).agg(
        F.array_sort(F.collect_set(F.when(is_stop, _moment()))).alias("stops"), F.max("t").alias("t"))
    spans = spans.select("span", "stops", F.min(F.get("stops", F.lit(0))).over(later).alias("next_stop"),
                         F.max("t").over(Window.partitionBy()).alias("final_t"))
    restart = F.coalesce(F.get(F.filter("stops", lambda s: s > _moment()), F.lit(0)), F.col("next_stop"),
                         F.struct(F.col("final_t").alias("t"), F.lit(LAST_SEQ).alias("seq")))
    closes = F.col("event_id").isin(LOGOUT, TIMEOUT, KILLED)
    # rows without a token have nothing in common, so each is a group of its own
    token = Window.partitionBy("user_id", F.coalesce("token", F.concat(F.lit("\0"), F.col("seq").cast("string"))))
    first = lambda of: F.when(F.col("token").isNotNull(), F.min(F.when(of, _moment())).over(token))
    users = events.where("user_id > 0").withColumn("span", span)
    is_session = F.col("event_id").isin(SESSION_EVENTS)
    sessions = (users.where(is_session)
                .withColumn("closed", first(closes)).withColumn("out_of_turn", first(closes & (F.col("event_id") != KILLED)))
                .withColumn("login", first(F.col("event_id") == LOGIN)))
    sure = (F.col("event_id") == LOGIN) & F.coalesce(F.col("closed") > _moment(), F.lit(True))
    hours = (sessions.select("user_id", "span", F.when(sure, _moment()).alias("cut"))
             .unionByName(users.where(~is_session).select("user_id", "span"), allowMissingColumns=True)
             .groupBy("user_id", "span").agg(F.min("cut").alias("cut")))
    onward = Window.partitionBy("user_id").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("next_cut", F.min("cut").over(onward))
    cut = F.when(F.col("cut") > _moment(), F.col("cut")).otherwise(F.col("next_cut"))
    blocked = (F.col("event_id") == LOGIN) & F.coalesce(F.col("out_of_turn") < F.col("login"), F.lit(False))
    rows = sessions.withColumn("blocked", blocked).unionByName(users.where(~is_session), allowMissingColumns=True)
    ended = (rows.join(hours, ["user_id", "span"]).join(F.broadcast(spans), "span")  # one row for each hour of the log
             .withColumn("end", F.least(restart, cut)))
    return ended.select(*events.columns, "blocked", F.col("end.t").alias("end_t"), F.col("end.seq").alias("end_seq"))


def replay_sessions(events: DataFrame) -> DataFrame:
    """Sessions and closes out of turn of events from ``in_segments``, with the columns of ``FOUND``.

    A session runs from ``t, seq`` to ``stop_t, stop_seq`` and has no
    ``event_id``.  A close out of turn has one, and the token that was active.
    """
    ship_package(events.sparkSession)
    segment, login = ["user_id", "end_t", "end_seq"], ["user_id", "end_t", "end_seq", "t", "seq"]
    rows = events.where(F.col("event_id").isin(SESSION_EVENTS))

    def replayed(rows: DataFrame) -> DataFrame:
        return (rows.select(*login, "event_id", "token", "blocked").repartition(*segment)
                .sortWithinPartitions(*login).mapInArrow(_segments, FOUND))

    found, blocked = materialize(replayed(rows)), rows.where("blocked").select(login)
    while True:
        blocks = found.where("event_id is not null").groupBy("user_id", "token").agg(F.min(_moment()).alias("since"))
        now = materialize(rows.where(F.col("event_id") == LOGIN).join(blocks, ["user_id", "token"])
                          .where(F.col("since") < _moment()).select(login))
        differ = (now.withColumn("n", F.lit(1)).unionByName(blocked.withColumn("n", F.lit(-1)))
                  .groupBy(login).agg(F.sum("n").alias("n")).where("n <> 0"))
        changed = materialize(differ.select(segment).distinct())
        if changed.isEmpty():
            return found
        blocked = now
        again = rows.drop("blocked").join(changed, segment, "left_semi").join(
            blocked.withColumn("blocked", F.lit(True)), login, "left")
        found = materialize(found.join(changed, segment, "left_anti").unionByName(
            replayed(again.withColumn("blocked", F.coalesce("blocked", F.lit(False))))))


def in_force(events: DataFrame, found: DataFrame) -> DataFrame:
    """``events`` with ``logged_in`` and ``active_token`` as they were just before each event.

    A login that begins a segment finds nothing: what it ends lies in the segment before.
    """
    sessions = found.where("event_id is null").select(
        "user_id", "end_t", "end_seq", "t", "seq", F.lit(1).alias("after"),
        F.struct("token", _moment("stop_t", "stop_seq").alias("stop")).alias("session"))
    rows = events.withColumn("after", F.lit(0)).unionByName(sessions, allowMissingColumns=True)
    before = (Window.partitionBy("user_id", "end_t", "end_seq").orderBy("t", "seq", "after")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("session", F.last("session", ignorenulls=True).over(before)).where("after = 0")
    logged_in = F.coalesce(F.col("session.stop") >= _moment(), F.lit(False))
    return rows.select(*events.columns, logged_in.alias("logged_in"),
                       F.when(logged_in, F.col("session.token")).alias("active_token"))


def timeline(events: DataFrame, found: DataFrame) -> DataFrame:
    """What happens to each token, in order: ``open``, ``close`` and applied ``action`` rows.

    An action applies while its user is logged in, if its token ever had a
    session by then or was closed out of turn during one.  ``opened`` tells
    whether the token has a session at any time.  ``stop_t`` ends a session
    (``close`` rows) or the time a camera was watched (``action`` rows).
    """
    actions = in_force(events.where((F.col("event_id") == ACTION) & F.col("token").isNotNull()), found).where("logged_in")
    form = F.coalesce("form", F.lit(""))
    actions = actions.select("user_id", "token", "t", "seq", F.lit(1).alias("step"), F.lit("action").alias("kind"), "action",
                             form.alias("form"), (~F.col("token").eqNullSafe(F.col("active_token"))).alias("late"),
                             ((form == "") | form.startswith("Camera")).alias("camera"), "wellbore_id")
    ends = F.explode(F.array(
        F.struct(F.lit(2).alias("step"), F.lit("open").alias("kind"), _moment().alias("at"), F.lit(None).cast("long").alias("start_t")),
        F.struct(F.lit(0).alias("step"), F.lit("close").alias("kind"), _moment("stop_t", "stop_seq").alias("at"),
                 F.col("t").alias("start_t")))).alias("end")
    sessions = found.where("event_id is null and token is not null").select("user_id", "token", ends).select(
        "user_id", "token", "end.at.t", "end.at.seq", "end.step", "end.kind", "end.start_t")
    heard_of = found.where("logged_in and event_id is not null").select(
        "user_id", "token", "t", "seq", F.lit(1).alias("step"), F.lit("known").alias("kind"))
    rows = actions.unionByName(sessions, allowMissingColumns=True).unionByName(heard_of, allowMissingColumns=True)

    token = Window.partitionBy("user_id", "token")
    order = token.orderBy("t", "seq", "step")
    known = F.max(F.col("kind").isin("open", "known")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = (rows.withColumn("opened", F.max(F.col("kind") == "open").over(token)).withColumn("known", known)
            .where("kind <> 'known' and (kind <> 'action' or known)"))
    # a camera is watched from "fopen" until the next event that stops the timer
    timed = (F.col("kind") == "close") | F.coalesce(F.col("camera") & F.col("action").isin("fopen", "fclose"), F.lit(False))
    following = F.lead("t").over(Window.partitionBy("user_id", "token", "timed").orderBy("t", "seq", "step"))
    rows = rows.withColumn("timed", timed).withColumn("following", following)
    watched = F.when(F.col("timed") & (F.col("action") == "fopen"), F.col("following"))
    return rows.select("user_id", "token", "t", "seq", "kind", "action", "form", "late", "camera", "opened", "wellbore_id",
                       F.when(F.col("kind") == "close", F.col("start_t")).otherwise(F.col("t")).alias("start_t"),
                       F.when(F.col("kind") == "close", F.col("t")).otherwise(watched).alias("stop_t"))
