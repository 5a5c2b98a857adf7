"""Portal, archive, export and storage jobs against reference SQL on sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from borehole import jobs
from borehole.operators import portal

from .conftest import rows_of_duck


def test_active_users_within_two_percent(spark, root, duck):
    got = {r.month: (r.users_est, r.events)
           for r in jobs.monthly_active_users_approx(spark, root).collect()}
    want = rows_of_duck(duck, portal.MONTHLY_ACTIVE_USERS_EXACT_SQL,
                        ["month", "users_est", "events"])
    assert len(got) == len(want)
    for month, users, events in want:
        est, n = got[month]
        assert n == events and abs(est - users) <= 0.02 * users


def test_quantiles_within_rank_tolerance(spark, root, duck):
    got = jobs.channel_quantiles_approx(spark, root).filter(F.col("n") >= 20).limit(40).collect()
    for r in got:
        vals = [v[0] for v in duck.sql(
            f"SELECT value FROM telemetry_values WHERE wellbore_id = {r.wellbore_id} "
            f"AND record_id = {r.record_id} AND mnemonic = '{r.mnemonic}' "
            f"AND value IS NOT NULL ORDER BY value").fetchall()]
        n = len(vals)
        assert n == r.n

        def exact(q):
            import math
            q = min(max(q, 0.0), 1.0)
            return vals[max(math.ceil(q * n), 1) - 1]

        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert exact(q - 0.01) <= v <= exact(q + 0.01)
