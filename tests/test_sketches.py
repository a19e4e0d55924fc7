"""Estimates against brute force on the sf0.1 tables, within the bounds they promise."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from forgepulse.plans import dashboard
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("repositories", "popular_referrers_snapshot", "traffic_views_daily"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_distinct_referrers_within_bounds(spark, folder, duck):
    exact = dict(duck.execute(
        "SELECT r.owner, count(DISTINCT s.referrer) FROM popular_referrers_snapshot s "
        "JOIN repositories r ON r.id = s.repository_id GROUP BY 1").fetchall())
    got = dict(rows_of(dashboard.approx_distinct_referrers(spark, folder)))
    assert set(got) == set(exact)
    errors = [abs(got[o] - n) / n for o, n in exact.items()]
    assert all(got[o] == n for o, n in exact.items() if n < 100)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_view_quantiles_are_column_values_near_the_rank(spark, folder, duck):
    counts = {}
    for owner, repo, c in duck.execute(
            "SELECT r.owner, r.repo, v.count FROM traffic_views_daily v JOIN repositories r ON r.id = v.repository_id"
    ).fetchall():
        counts.setdefault((owner, repo), []).append(c)
    got = {(r[0], r[1]): r[2:] for r in rows_of(dashboard.approx_views_quantiles(spark, folder))}
    assert set(got) == set(counts)
    for key, values in counts.items():
        values.sort()
        n = len(values)
        n_days, p50, p90 = got[key]
        assert n_days == n
        for q, v in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(r - target) <= slack for r in ranks), (key, q, v)


def test_top_referrers_exact_totals(spark, folder, duck):
    exact = duck.execute(
        "SELECT referrer, sum(count) AS t FROM popular_referrers_snapshot GROUP BY 1 ORDER BY t DESC, referrer LIMIT 10"
    ).fetchall()
    got = rows_of(dashboard.approx_top_referrers(spark, folder))
    assert [(r[1], r[2]) for r in got] == [(a, int(b)) for a, b in exact]
    assert [r[0] for r in got] == list(range(1, len(got) + 1))
