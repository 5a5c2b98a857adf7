"""Portal sessions kept current while the event log streams in.

Rows arrive in seq order.  A row dated more than ``lateness`` before the
highest date already read is dropped.  Each micro-batch:

1. drops late rows (a running maximum of date in seq order, carried over
   from the previous batch) and stores the kept rows;
2. marks as final every event before the cut ``highest date - lateness``
   (no earlier row can still arrive) and buffers the rest in the user's state;
3. replays, per user, the final events merged with the final server restarts
   through the same session machine as the batch job (``applyInPandas`` keyed
   by user; a user's group holds its buffered and new rows only);
4. writes updated session rows, updated monthly rows per user, and the new
   state; once a user is idle beyond the lateness, the totals move to a
   retired table and only the names of tokens stay in the state.

All tables are written per batch id with overwrite and the batch's meta row
last, so a batch replayed after a restart replaces its own output.  When the
input ends, ``flush`` closes open sessions at the greatest time read, in its
result only: more input may follow later.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borehole.functions import columns as C
from borehole.functions.ordering import with_prior_max
from borehole.operators import replay as R
from borehole.operators import sessions as S
from borehole.session import ship_package
from borehole.streaming.common import exists, read_all, run_until_caught_up, write_batch

DAY_MS = 86_400_000
META = T.StructType([T.StructField("high_date", T.LongType()),
                     T.StructField("final_t", T.LongType()),
                     T.StructField("pending_stops", T.StringType())])
STATE = T.StructType([T.StructField("user_id", T.LongType()),
                      T.StructField("state", T.StringType()),
                      T.StructField("buffer", T.StringType())])
SESSION_ROWS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("token", T.StringType()),
    T.StructField("start_s", T.LongType()), T.StructField("last_s", T.LongType()),
    T.StructField("login_s", T.LongType()), T.StructField("video_s", T.LongType())])
OUT = T.StructType([T.StructField("kind", T.StringType())] + list(STATE.fields)[1:]
                   + list(SESSION_ROWS.fields))
MONTHLY = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("month", T.DateType()),
    T.StructField("login_s", T.LongType()), T.StructField("video_s", T.LongType()),
    T.StructField("sessions", T.LongType())])


class SessionMachine:
    """One user's sessions with their totals, advanced event by event in (second, seq) order.

    The rules are those of ``operators.replay``; the state round-trips through
    ``to_dict`` and ``from_dict`` between micro-batches.
    """

    def __init__(self, user):
        self.user = user
        self.session = R.Session()
        # token -> [start, last, login_s, video_s, start of a running timer or None, opened]
        self.tokens = {}
        self.last_t = None

    def _bank(self, token, t):
        s = self.tokens[token]
        if s[4] is not None:
            s[3] += t - s[4]
            s[4] = None

    def _ended(self, found):
        if found is not None and len(found) == 3 and found[0] is not None:
            token, (since, _), (until, _) = found
            self._bank(token, until)
            self.tokens[token][1] = until
            self.tokens[token][2] += until - since

    def stop(self, t, seq=R.LAST_SEQ):
        """A server restart, or the end of the log."""
        self._ended(self.session.close((t, seq)))

    def apply(self, t, seq, event, token, action=None, form=None):
        self.last_t = t
        if event in R.SESSION_EVENTS:
            found = self.session.apply(event, token, (t, seq))
            if found is not None and len(found) == 4 and found[3]:
                self.tokens.setdefault(token, [0, 0, 0, 0, None, False])
            self._ended(found)
            if self.session.since == (t, seq) and token is not None:
                s = self.tokens.setdefault(token, [0, 0, 0, 0, None, False])
                s[0], s[1], s[5] = t, t, True
        elif event == R.ACTION and self.session.since is not None and token in self.tokens:
            if not form or form.startswith("Camera"):
                if action in ("fopen", "fclose"):
                    self._bank(token, t)
                if action == "fopen":
                    self.tokens[token][4] = t
            self.tokens[token][1] = t

    def rows(self):
        """``token, start, last, login_s, video_s`` of every opened token."""
        return [(token, *s[:4]) for token, s in self.tokens.items() if s[5]]

    def settle(self):
        """Forget the totals once they are stored; what blocks or names a token stays."""
        for s in self.tokens.values():
            s[2] = s[3] = 0

    def to_dict(self):
        return {"since": self.session.since, "token": self.session.token, "blocked": sorted(self.session.blocked),
                "tokens": self.tokens, "last_t": self.last_t}

    @classmethod
    def from_dict(cls, user, d):
        m = cls(user)
        m.session.since = d["since"] and tuple(d["since"])
        m.session.token, m.session.blocked = d["token"], set(d["blocked"])
        m.tokens, m.last_t = d["tokens"], d["last_t"]
        return m


def _latest_meta(spark: SparkSession, out_dir: str, before: int):
    table = os.path.join(out_dir, "meta")
    if not exists(spark, table):
        return None, None, None, []
    m = read_all(spark, table, META).filter(F.col("batch_id") < before)
    rows = m.orderBy(F.col("batch_id").desc()).limit(1).collect()
    if not rows:
        return None, None, None, []
    r = rows[0]
    return r.batch_id, r.high_date, r.final_t, json.loads(r.pending_stops)


def _state_of(spark: SparkSession, out_dir: str, batch_id) -> DataFrame:
    if batch_id is None:
        return spark.createDataFrame([], STATE)
    return spark.read.schema(STATE).parquet(os.path.join(out_dir, "state",
                                                         f"batch_id={batch_id}"))


def _replay_group(t_cut, final_stops, final_t, lateness_s, flush):
    stops = sorted((int(t), int(seq)) for t, seq in final_stops)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        user = int(pdf["user_id"].iloc[0])
        st = pdf[pdf["kind"] == "state"]
        if len(st):
            machine = SessionMachine.from_dict(user, json.loads(st["state"].iloc[0]))
            buffered = json.loads(st["buffer"].iloc[0])
        else:
            machine, buffered = SessionMachine(user), []
        ev = pdf[pdf["kind"] == "event"]
        events = buffered + [
            [int(r.t), int(r.seq), int(r.event_id), r.token, r.action, r.form]
            for r in ev.itertuples(index=False)]
        events.sort(key=lambda e: (e[0], e[1]))
        ready = [e for e in events if flush or e[0] < t_cut]
        rest = [e for e in events if not (flush or e[0] < t_cut)]
        merged = [(t, seq, None) for t, seq in stops] + [(e[0], e[1], e) for e in ready]
        merged.sort(key=lambda x: (x[0], x[1]))
        touched = bool(ready)
        for t, seq, e in merged:
            if e is None:
                touched = touched or machine.session.since is not None
                machine.stop(t, seq)
            else:
                machine.apply(e[0], e[1], e[2], e[3], e[4], e[5])
        out = []

        def sessions(kind, rows):
            for r in rows:
                out.append(dict(zip(("token", "start_s", "last_s", "login_s", "video_s"), r, strict=True),
                                kind=kind, user_id=user))

        def state():
            out.append({"kind": "state", "user_id": user, "state": json.dumps(machine.to_dict()), "buffer": json.dumps(rest)})

        if flush:
            if final_t is not None:
                machine.stop(final_t)
            sessions("final", machine.rows())
        elif machine.session.since is None and not rest and (machine.last_t is None or machine.last_t < t_cut - lateness_s):
            if any(s[2] or s[3] for s in machine.tokens.values()) or touched:
                sessions("retired", machine.rows())
                machine.settle()
            state()
        else:
            state()
            if touched:
                sessions("session", machine.rows())
        frame = pd.DataFrame(out, columns=[f.name for f in OUT.fields])
        for f in OUT.fields:
            kind = "Int64" if isinstance(f.dataType, T.LongType) else "object"
            frame[f.name] = frame[f.name].astype(kind)
        return frame

    return run


def _combine(rows: DataFrame) -> DataFrame:
    """Merge a user's session rows across retirements: totals add up, the latest
    row gives start and last."""
    latest = F.max_by(F.struct("start_s", "last_s"), F.struct("batch_id", "last_s"))
    return (rows.groupBy("user_id", "token")
            .agg(F.sum("login_s").alias("login_s"), F.sum("video_s").alias("video_s"),
                 latest.alias("l"))
            .select("user_id", "token", "l.start_s", "l.last_s",
                    F.col("login_s").cast("bigint").alias("login_s"),
                    F.col("video_s").cast("bigint").alias("video_s")))


def _monthly(sessions: DataFrame) -> DataFrame:
    return S.monthly_from_sessions(sessions).select(
        "user_id", "month", F.col("login_s").cast("bigint").alias("login_s"),
        F.col("video_s").cast("bigint").alias("video_s"), "sessions")


def session_batch(batch: DataFrame, batch_id: int, out_dir: str, lateness_ms: int = DAY_MS,
                  flush: bool = False) -> None:
    """Advance the sessions by one micro-batch of log rows (see the module notes)."""
    spark = batch.sparkSession
    prev_id, high, final_t, pending = _latest_meta(spark, out_dir, batch_id)
    rows = batch.select("seq", "user_id", "event_id", "date", "wellbore_id", "data")
    with_prior = with_prior_max(rows, "seq", "date", 1_000_000, "_prior")
    prior = F.greatest(F.col("_prior"), F.lit(high).cast("bigint"))
    kept = (with_prior.filter(prior.isNull() | (F.col("date") >= prior - F.lit(lateness_ms)))
            .drop("_prior").cache())
    write_batch(kept, os.path.join(out_dir, "kept"), batch_id)
    usable = S.usable_events(kept).cache()
    stats = (usable.agg(F.max("t").alias("t"),
                        F.collect_list(F.when((F.col("event_id") == S.STOP)
                                              & (F.col("user_id") == S.SERVER_USER),
                                              F.array("t", "seq"))).alias("stops"))
             .collect()[0])
    top = kept.agg(F.max("date")).collect()[0][0]
    highs = [x for x in (high, top) if x is not None]
    high_new = max(highs) if highs else None
    finals = [x for x in (final_t, stats.t) if x is not None]
    final_new = max(finals) if finals else None
    all_stops = sorted({(int(a), int(b)) for a, b in pending} |
                       {(int(a), int(b)) for a, b in stats.stops})
    t_cut = (high_new - lateness_ms) // 1000 if high_new is not None else 0
    final_stops = [s for s in all_stops if flush or s[0] < t_cut]
    still_pending = [s for s in all_stops if not (flush or s[0] < t_cut)]

    events = usable.filter(F.col("user_id") > 0).select(
        F.lit("event").alias("kind"), "user_id", F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("buffer"), "t", "seq", "event_id", "token", "action",
        "form")
    state = _state_of(spark, out_dir, prev_id).select(
        F.lit("state").alias("kind"), "user_id", "state", "buffer",
        *[F.lit(None).cast(tp).alias(n) for n, tp in (
            ("t", "bigint"), ("seq", "bigint"), ("event_id", "int"), ("token", "string"),
            ("action", "string"), ("form", "string"))])
    ship_package(spark)
    fn = _replay_group(t_cut, final_stops, final_new, lateness_ms // 1000, flush)
    out = (events.unionByName(state).groupBy("user_id").applyInPandas(fn, OUT)).cache()
    sess_cols = [f.name for f in SESSION_ROWS.fields]
    if flush:
        write_batch(out.filter(F.col("kind") == "final").select(*sess_cols),
                    os.path.join(out_dir, "final"), batch_id)
    else:
        write_batch(out.filter(F.col("kind") == "state").select("user_id", "state", "buffer"),
                    os.path.join(out_dir, "state"), batch_id)
        write_batch(out.filter(F.col("kind") == "session").select(*sess_cols),
                    os.path.join(out_dir, "updates"), batch_id)
        write_batch(out.filter(F.col("kind") == "retired").select(*sess_cols),
                    os.path.join(out_dir, "retired"), batch_id)
        touched = out.filter(F.col("kind").isin("session", "retired")).select("user_id").distinct()
        retired = read_all(spark, os.path.join(out_dir, "retired"), SESSION_ROWS).filter(
            F.col("batch_id") <= batch_id)
        current = (out.filter(F.col("kind") == "session").select(*sess_cols)
                   .withColumn("batch_id", F.lit(batch_id + 1).cast("bigint")))
        mine = retired.join(touched, "user_id", "left_semi").unionByName(current)
        write_batch(_monthly(_combine(mine)), os.path.join(out_dir, "monthly"), batch_id)
        meta = spark.createDataFrame(
            [(high_new, final_new, json.dumps(still_pending))], META)
        write_batch(meta, os.path.join(out_dir, "meta"), batch_id)
    for df in (out, usable, kept):
        df.unpersist()


def flush(spark: SparkSession, out_dir: str, lateness_ms: int = DAY_MS) -> None:
    """End of input: apply everything buffered and close open sessions at the end."""
    last, _, _, _ = _latest_meta(spark, out_dir, 1 << 62)
    empty = spark.createDataFrame([], "seq bigint, user_id bigint, event_id int, date bigint, "
                                      "wellbore_id bigint, data string")
    session_batch(empty, (last if last is not None else -1) + 1, out_dir, lateness_ms,
                  flush=True)


def final_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sessions after the input ended: retired rows merged with the flushed ones."""
    retired = read_all(spark, os.path.join(out_dir, "retired"), SESSION_ROWS)
    final = read_all(spark, os.path.join(out_dir, "final"), SESSION_ROWS)
    final = final.where(F.col("batch_id") == final.agg(F.max("batch_id")).scalar())  # each end of input covers all before it
    combined = _combine(retired.unionByName(final))
    return combined.select("user_id", "token", C.epoch_seconds_to_ts("start_s").alias("start"),
                           C.epoch_seconds_to_ts("last_s").alias("last"), "login_s", "video_s",
                           "start_s", "last_s")


def current_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    """The monthly table as upserted so far: each user's rows from its latest batch."""
    m = read_all(spark, os.path.join(out_dir, "monthly"), MONTHLY)
    latest = m.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return m.join(latest, ["user_id", "batch_id"], "left_semi").drop("batch_id")


def kept_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("seq", T.LongType()),
                           T.StructField("user_id", T.LongType()),
                           T.StructField("event_id", T.IntegerType()),
                           T.StructField("date", T.LongType()),
                           T.StructField("wellbore_id", T.LongType()),
                           T.StructField("data", T.StringType())])
    return read_all(spark, os.path.join(out_dir, "kept"), schema).drop("batch_id")


def run_sessions(log_stream: DataFrame, out_dir: str, lateness_ms: int = DAY_MS,
                 end_of_input: bool = True) -> DataFrame:
    """Process the log stream until caught up; with ``end_of_input`` close what is open.

    Returns the final sessions (or, without ``end_of_input``, the updates so far).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        session_batch(batch, batch_id, out_dir, lateness_ms)

    spark = log_stream.sparkSession
    run_until_caught_up(log_stream, handle, os.path.join(out_dir, "_checkpoint"))
    if end_of_input:
        flush(spark, out_dir, lateness_ms)
        return final_sessions(spark, out_dir).drop("start_s", "last_s")
    return read_all(spark, os.path.join(out_dir, "updates"), SESSION_ROWS)


def final_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly usage after the input ended."""
    return _monthly(final_sessions(spark, out_dir))
