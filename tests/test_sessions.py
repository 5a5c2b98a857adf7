"""Session rebuilding on hand-built logs with known outcomes.

Tokens, users and payloads below are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from borehole.operators import portal, replay
from borehole.operators import sessions as ses

from .conftest import data_dir

BASE = 1_704_844_800  # 2024-01-10 00:00:00 UTC
KIND = {"login": 1, "logout": 2, "timeout": 3, "killed": 4, "stop": 7, "open": 8,
        "close": 8, "other": 10}
LOG_SCHEMA = "seq bigint, user_id bigint, event_id int, date bigint, wellbore_id bigint, data string"


def make_log(spark, events, user=5, end=200):
    rows = []
    for n, (kind, token, sec) in enumerate(events, start=1):
        uid = -1 if kind == "stop" else user
        if kind == "open":
            data = f"{token}!0=fopen=Camera1"
        elif kind == "close":
            data = f"{token}!0=fclose=Camera1"
        elif kind == "stop":
            data = None
        else:
            data = token
        rows.append((n, uid, KIND[kind], (BASE + sec) * 1000 + 123, None, data))
    # another user's unrelated event marks the end of the whole log
    rows.append((len(rows) + 1, 99, 10, (BASE + end) * 1000, None, None))
    return spark.createDataFrame(rows, LOG_SCHEMA)


CASES = [
    ("plain", [("login", "a", 0), ("logout", "a", 100)], {"a": (100, 0)}),
    ("second login", [("login", "a", 0), ("login", "b", 40), ("timeout", "b", 100)],
     {"a": (40, 0), "b": (60, 0)}),
    ("logout stops the camera",
     [("login", "a", 0), ("open", "a", 10), ("close", "a", 30), ("open", "a", 50),
      ("logout", "a", 100)], {"a": (100, 70)}),
    ("double open", [("login", "a", 0), ("open", "a", 10), ("open", "a", 20),
                     ("close", "a", 50), ("logout", "a", 60)], {"a": (60, 40)}),
    ("logout before login", [("logout", "a", 0), ("login", "a", 10), ("logout", "a", 50)], {}),
    ("wrong token is blocked", [("login", "a", 0), ("logout", "b", 20), ("logout", "a", 50),
                                ("login", "b", 60)], {"a": (50, 0)}),
    ("no block while logged in", [("login", "a", 0), ("logout", "b", 10), ("login", "b", 20),
                                  ("logout", "b", 50)], {"a": (20, 0), "b": (30, 0)}),
    ("killed", [("login", "a", 0), ("killed", "a=b", 30), ("open", "b", 40)], {"a": (30, 0)}),
    ("server restart", [("login", "a", 0), ("open", "a", 10), ("stop", None, 25)],
     {"a": (25, 15)}),
    ("late actions", [("login", "a", 0), ("login", "b", 10), ("open", "a", 20),
                      ("close", "a", 50), ("logout", "b", 60)], {"a": (10, 30), "b": (50, 0)}),
    ("unknown token", [("login", "a", 0), ("open", "z", 10), ("close", "z", 20),
                       ("logout", "a", 30)], {"a": (30, 0)}),
    ("reused token", [("login", "a", 0), ("logout", "a", 10), ("login", "a", 50),
                      ("logout", "a", 70)], {"a": (30, 0)}),
    ("never closed", [("login", "a", 0)], {"a": (200, 0)}),
]


@pytest.mark.parametrize("events,expected", [(c[1], c[2]) for c in CASES],
                         ids=[c[0] for c in CASES])
def test_session_totals(spark, events, expected):
    log = make_log(spark, events)
    got = {r.token: (r.login_s, r.video_s)
           for r in ses.user_sessions(log).collect() if r.user_id == 5}
    assert got == expected


@pytest.mark.parametrize("events", [c[1] for c in CASES], ids=[c[0] for c in CASES])
def test_intervals_add_up_to_video_time(spark, events):
    log = make_log(spark, events)
    video = {r.token: r.video_s for r in ses.user_sessions(log).collect()}
    banked = {}
    for r in ses.video_intervals(log).collect():
        assert r.seconds >= 0
        banked[r.token] = banked.get(r.token, 0) + r.seconds
    for token, seconds in video.items():
        assert banked.get(token, 0) == seconds


def test_collisions_and_routing(spark):
    log = make_log(spark, [("login", "a", 0), ("logout", "b", 20), ("open", "b", 25),
                           ("logout", "a", 50), ("logout", "c", 60), ("killed", "d=e", 70)])
    coll = sorted((r.token, r.active_token, r.kind) for r in ses.session_collisions(log).collect())
    assert coll == [("b", "a", "Logout"), ("c", None, "Logout")]
    routed = [(r.token, r.late, r.camera) for r in ses.routed_actions(log).collect()]
    assert routed == [("b", True, True)]


def test_session_counts_in_month_of_midpoint(spark):
    jan31 = 1_706_742_000  # 2024-01-31 23:00:00 UTC
    rows = [(1, 5, 1, jan31 * 1000, None, "a"), (2, 5, 2, (jan31 + 14_400) * 1000, None, "a")]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    (m,) = ses.monthly_usage(log).collect()
    assert str(m.month) == "2024-02-01" and m.login_s == 14_400 and m.sessions == 1


def test_duration_text(spark):
    from borehole.functions import columns as C
    df = spark.createDataFrame([(0,), (3661,), (86400,), (180000,)], "s bigint")
    got = [r[0] for r in df.select(C.format_duration("s")).collect()]
    assert got == ["0:00:00", "1:01:01", "1 day, 0:00:00", "2 days, 2:00:00"]


def test_usage_report_zero_fills_every_user_month(spark):
    log = make_log(spark, [("login", "a", 0), ("logout", "a", 100)])
    users = spark.createDataFrame(
        [(5, "u5", " ", "Ivanov", None, None, 1, "eng", "org")],
        "id bigint, name string, last_name string, first_name string, patr_name string, "
        "removed int, group_id int, position string, organization string")
    groups = spark.createDataFrame([(1, 1, "Ops")], "id int, network_id int, name string")
    rows = {r.user_id: r for r in portal.usage_report(log, users, groups).collect()}
    assert rows[5].login_s == 100 and rows[5].full_name == "Ivanov"
    assert rows[99].login_s == 0 and rows[99].full_name is None


NO_TOKEN = ("no token",)


def _plain_replay(rows, unnamed=None):
    """The session rules applied to the whole log in one loop (independent check).

    ``unnamed`` takes up what events without a token do, by ``seq``.
    """
    kept = [r for r in rows if r["event_id"] not in (5, 6, 9)
            and (r["event_id"] == 7 or r["user_id"] > 0)]
    kept.sort(key=lambda r: (r["date"] // 1000, r["seq"]))
    users = {}
    for r in kept:
        t, uid, ev, data = r["date"] // 1000, r["user_id"], r["event_id"], r["data"]
        if ev == 7 and uid == -1:
            for u in users.values():
                if u["active"] is not None:
                    _plain_close(u, u["active"], t)
            continue
        if uid <= 0:
            continue
        u = users.setdefault(uid, {"active": None, "blocked": set(), "s": {}})
        if data is None and ev in (1, 2, 3, 4, 8):
            logged_in, active = u["active"] is not None, u["active"]
            effect = "none"
            if ev == 1:
                if logged_in:
                    _plain_close(u, active, t)
                u["active"], effect = NO_TOKEN, "opened"
                u["s"][NO_TOKEN] = {"login": 0, "video": 0, "timer": None, "opened": False, "start": t}
            elif ev in (2, 3) and active == NO_TOKEN:
                _plain_close(u, active, t)
                effect = "closed"
            if unnamed is not None:
                unnamed[r["seq"]] = (logged_in, None if active == NO_TOKEN else active, effect)
            continue
        if ev == 1:
            if u["active"] is not None:
                _plain_close(u, u["active"], t)
            elif data in u["blocked"]:
                continue
            s = u["s"].setdefault(data, {"login": 0, "video": 0, "timer": None, "opened": False})
            s.update(start=t, last=t, opened=True)
            u["active"] = data
        elif ev in (2, 3, 4):
            tok = data.split("=", 1)[0] if ev == 4 else data
            if u["active"] is None:
                if ev != 4:
                    u["blocked"].add(tok)
            elif tok == u["active"]:
                _plain_close(u, tok, t)
            else:
                u["blocked"].add(tok)
                u["s"].setdefault(tok, {"login": 0, "video": 0, "timer": None, "opened": False,
                                        "start": 0, "last": 0})
        elif ev == 8 and u["active"] is not None:
            tok, _, rest = data.partition("!")
            if tok not in u["s"]:
                continue
            parts = rest.split("=") if "!" in data else []
            action = parts[1] if len(parts) > 1 else None
            form = "".join(parts[2:])
            s = u["s"][tok]
            if form == "" or form.startswith("Camera"):
                if action in ("fopen", "fclose") and s["timer"] is not None:
                    s["video"] += t - s["timer"]
                    s["timer"] = None
                if action == "fopen":
                    s["timer"] = t
            s["last"] = t
    end = max(r["date"] // 1000 for r in kept)
    out = {}
    for uid, u in users.items():
        if u["active"] is not None:
            _plain_close(u, u["active"], end)
        for tok, s in u["s"].items():
            if s["opened"]:
                out[(uid, tok)] = (s["start"], s["last"], s["login"], s["video"])
    return out


def _plain_close(u, tok, t):
    s = u["s"][tok]
    if s["timer"] is not None:
        s["video"] += t - s["timer"]
        s["timer"] = None
    s["last"] = t
    s["login"] += t - s["start"]
    u["active"] = None


def _same_as_plain_loop(log):
    from borehole.functions import columns as C
    unnamed = {}
    want = _plain_replay([r.asDict() for r in log.collect()], unnamed)
    got = {(r.user_id, r.token): (r.start_s, r.last_s, r.login_s, r.video_s) for r in
           ses.user_sessions(log).select(
               "user_id", "token", C.ts_to_epoch_seconds("start").alias("start_s"),
               C.ts_to_epoch_seconds("last").alias("last_s"), "login_s", "video_s").collect()}
    assert got == want
    found = {r.seq: (r.logged_in, r.active_token, r.effect) for r in ses.events_without_token(log).collect()}
    assert found == unnamed
    return want, unnamed


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_replay_matches_plain_loop_on_stored_log(spark, tables):
    _, unnamed = _same_as_plain_loop(spark.read.parquet(f"{data_dir(tables)}/user_log.parquet"))
    assert bool(unnamed) == (tables == "odd")


def test_replay_matches_plain_loop_on_tangled_logs(spark, monkeypatch):
    """Few tokens, used again and again by few users, with restarts and events without a token."""
    monkeypatch.setattr(replay, "SPAN", 7)
    rng = random.Random(5)
    for tokens in ("abc", "abcdefghijklmnopqrstuvwxyz"):
        rows = []
        for seq in range(3000):
            kind = rng.choices((1, 2, 3, 4, 7, 8, 5), (6, 4, 2, 2, 0.1, 8, 0.3))[0]
            token = rng.choice(tokens)
            data = {4: f"{token}=x", 7: None, 8: f"{token}!0={rng.choice(['fopen', 'fclose', 'click'])}={rng.choice(['', 'Camera1', 'Map'])}"}
            rows.append((seq, -1 if kind == 7 else rng.choice((5, 5, 5, 6, 0)), kind, (BASE + seq // 3 - rng.randint(0, 2)) * 1000,
                         None, None if rng.random() < 0.04 else data.get(kind, token)))
        want, _ = _same_as_plain_loop(spark.createDataFrame(rows, LOG_SCHEMA))
        assert len(want) > len(tokens)


def test_log_of_one_user_is_cut(spark):
    log = spark.read.parquet(f"{data_dir()}/user_log.parquet")
    busiest = log.groupBy("user_id").count().orderBy("count", ascending=False).first()
    events, _ = ses.replayed_log(log.where(f"user_id = {busiest.user_id}"))
    segments = events.groupBy("end_t", "end_seq").count().collect()
    assert len(segments) > 50 and max(r["count"] for r in segments) < busiest["count"] / 20


def test_empty_log(spark):
    empty = spark.createDataFrame([], LOG_SCHEMA)
    for job in (ses.user_sessions, ses.session_collisions, ses.routed_actions, ses.video_intervals, ses.events_without_token):
        assert job(empty).count() == 0


def test_dates_in_mixed_forms():
    from borehole.operators.sessions import epoch_seconds

    assert epoch_seconds("2024-02-01") == epoch_seconds("1706745600") == epoch_seconds(1706745600123) == 1706745600
    assert epoch_seconds("2024-02-01 08:00:00") == epoch_seconds("2024-02-01T11:00:00+03:00") == 1706745600 + 8 * 3600


def test_period_usage_replays_each_period_alone(spark, root):
    from pyspark.sql import functions as F

    from borehole import jobs
    from borehole.operators import sessions

    log = jobs.Tables(spark, root).user_log
    both = sessions.period_usage(log, [("2024-01-15", "2024-02-15"), ("2023-12-01", "2024-05-01")]).cache()
    whole = {r.user_id: (r.login_s, r.video_s) for r in jobs.total_usage(spark, root).collect()}
    users = {r.user_id for r in log.where("user_id > 0 and event_id not in (5, 6, 9)").select("user_id").distinct().collect()}
    got = {r.user_id: (r.login_s, r.video_s) for r in both.where("period = 2").collect()}
    assert got == {u: whole.get(u, (0, 0)) for u in users}
    lo, hi = 1705276800000, 1707955200000
    part = sessions.user_sessions(log.where(F.col("date").between(lo, hi)))
    assert both.where("period = 1").agg(F.sum("sessions")).first()[0] == part.count()
