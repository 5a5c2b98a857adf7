"""Camera load and views of wellbores.  Tokens and users are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, date, datetime

from borehole import jobs
from borehole.operators import viewing

from .test_sessions import BASE, LOG_SCHEMA


def _second(moment: datetime) -> int:
    return int(moment.replace(tzinfo=UTC).timestamp())


def test_camera_load_counts_every_second(spark, root):
    running, users = Counter(), defaultdict(set)
    for r in jobs.video_intervals(spark, root).collect():
        for t in range(_second(r.start), _second(r.stop)):
            running[t] += 1
            users[t // 3600].add(r.user_id)
    want = {hour: [0, len(who), 0, 0] for hour, who in users.items()}
    for t in sorted(running):
        row = want[t // 3600]
        row[0] += running[t]
        if running[t] > row[2]:
            row[2:] = running[t], t
    got = {_second(r.hour) // 3600: [r.watch_s, r.users, r.peak, _second(r.peak_at)] for r in jobs.camera_load(spark, root).collect()}
    assert got == want


def test_views_end_with_the_next_action_or_the_session(spark):
    rows = [(5, 1, 0, None, "a"), (5, 8, 10, 71, "a!0=open=Chart"), (5, 8, 20, None, "a!0=click=Chart"),
            (5, 8, 40, 72, "a!0=open=Chart"), (5, 8, 40, 72, "a!0=open=Chart"), (5, 1, 100, None, "b"),
            (5, 8, 110, 71, "a!0=open=Chart"),  # late: session "b" is active
            (5, 8, 130, 71, "b!0=open=Chart"), (5, 2, 150, None, "b"), (5, 8, 160, 71, "b!0=open=Chart"),
            (6, 1, 0, None, "c"), (6, 8, 50, 71, "c!0=open=Chart"), (-1, 7, 60, None, None)]
    log = spark.createDataFrame([(n, user, event, (BASE + t) * 1000, bore, data)
                                 for n, (user, event, t, bore, data) in enumerate(rows)], LOG_SCHEMA)
    # the restart at second 60 ends both users' sessions, so "b" is the next one of user 5
    got = {(r.wellbore_id, r.month): (r.views, r.users, r.seconds) for r in viewing.well_attention(log).collect()}
    assert got == {(71, date(2024, 1, 1)): (3, 2, 30 + 20 + 10), (72, date(2024, 1, 1)): (2, 1, 20)}


def test_views_are_shorter_than_sessions(spark, root):
    seen = jobs.well_attention(spark, root).agg({"seconds": "sum"}).scalar()
    logged_in = jobs.user_sessions(spark, root).agg({"login_s": "sum"}).scalar()
    assert spark.range(1).select((seen <= logged_in) & (seen > 0)).first()[0]
