"""A small hand-worked archive: expected figures follow from the definitions of each query."""

from __future__ import annotations

import pytest

from forgepulse.operators import events, snapshots, traffic
from tests.builders import d, table
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def archive(spark):
    repos = table(spark, "repositories", [
        {"id": 1, "owner": "acme", "repo": "alpha", "stargazers_count": 3},
        {"id": 2, "owner": "acme", "repo": "beta"},
        {"id": 3, "owner": "acme", "repo": "idle"}])
    views = table(spark, "traffic_views_daily", [
        {"repository_id": i, "day_utc": d(day), "count": c, "uniques": u, "source_run_id": 1}
        for i, day, c, u in [(1, "01-01", 10, 4), (1, "01-07", 5, 2), (1, "01-08", 7, 3), (1, "01-14", 20, 9),
                             (2, "01-03", 8, 8), (2, "01-10", 0, 0)]])
    clones = table(spark, "traffic_clones_daily", [
        {"repository_id": i, "day_utc": d(day), "count": c, "uniques": u, "source_run_id": 1}
        for i, day, c, u in [(1, "01-08", 2, 1), (1, "01-09", 3, 3), (2, "01-03", 1, 1)]])
    referrers = table(spark, "popular_referrers_snapshot", [
        {"repository_id": i, "snapshot_date_utc": d(day), "referrer": r, "count": c, "uniques": u}
        for i, day, r, c, u in [(1, "01-13", "news", 5, 3), (1, "01-14", "news", 9, 2),
                                (1, "01-14", "forum", 4, 4), (2, "01-13", "forum", 6, 1)]])
    paths = table(spark, "popular_paths_snapshot", [
        {"repository_id": i, "snapshot_date_utc": d(day), "path": p, "count": c, "uniques": u}
        for i, day, p, c, u in [(1, "01-12", "/readme", 7, 5), (1, "01-13", "/readme", 8, 5),
                                (2, "01-13", "/docs", 2, 2)]])
    ev = table(spark, "promotion_events", [
        {"id": i, "event_time_utc": t, "owner": "acme", "repo": "alpha", "event_type": "post",
         "platform": "blog", "title": f"event {i}", "trail_days": n}
        for i, t, n in [(1, "2024-01-07T10:00:00+00:00", 3), (2, "2024-01-05T08:00:00+00:00", 3),
                        (3, "2024-02-01T00:00:00+00:00", 3), (4, "2024-01-09T23:30:00-05:00", 0)]])
    return dict(repos=repos, views=views, clones=clones, referrers=referrers, paths=paths, events=ev)


def test_history_bounds(archive):
    assert rows_of(traffic.history_bounds(archive["views"], archive["clones"])) == [("2024-01-01", "2024-01-14", 7)]


def test_totals(archive):
    a = archive
    all_time = rows_of(traffic.totals_by_repo(a["repos"], a["views"], a["clones"], d("01-14"), 365))
    assert all_time == [("acme", "alpha", 42, 18, 5, 4), ("acme", "beta", 8, 8, 1, 1), ("acme", "idle", 0, 0, 0, 0)]
    week = rows_of(traffic.totals_by_repo(a["repos"], a["views"], a["clones"], d("01-14"), 7))
    assert week == [("acme", "alpha", 27, 12, 5, 4), ("acme", "beta", 0, 0, 0, 0), ("acme", "idle", 0, 0, 0, 0)]
    assert rows_of(traffic.series_totals(a["repos"], a["views"], a["clones"])) == [(50, 26, 6, 5)]


def test_daily_series(archive):
    a = archive
    rows = rows_of(traffic.daily_series(a["repos"], a["views"], a["clones"]))
    assert [r[1] for r in rows].count("alpha") == 5 and [r[1] for r in rows].count("beta") == 2
    assert ("acme", "alpha", "2024-01-09", 0, 0, 3, 3) in rows


def test_latest_referrers_are_table_wide(archive):
    rows = rows_of(snapshots.latest_snapshot(archive["referrers"], archive["repos"], "referrer"))
    assert [(r[1], r[3], r[4]) for r in rows] == [("alpha", "news", 9), ("alpha", "forum", 4)]


def test_first_seen_and_highlights(archive):
    fs = rows_of(snapshots.first_seen(snapshots.source_history(archive["referrers"], "referrer"), archive["repos"], "referrer"))
    assert sorted(fs) == [
        ("acme", "alpha", "forum", "2024-01-14", "2024-01-14", 1, 4, 4, 4, 4),
        ("acme", "alpha", "news", "2024-01-13", "2024-01-14", 2, 9, 3, 14, 5),
        ("acme", "beta", "forum", "2024-01-13", "2024-01-13", 1, 6, 1, 6, 1)]
    hl = rows_of(snapshots.propagation_highlights(
        snapshots.source_history(archive["referrers"], "referrer"), snapshots.source_history(archive["paths"], "path"), archive["repos"]))
    assert [(r[1], r[2], r[3], r[6]) for r in hl] == [
        ("alpha", "new_referrer", "forum", "2024-01-14"), ("beta", "new_path", "/docs", "2024-01-13")]


def test_velocity_and_profile(archive):
    a = archive
    v = {r[1]: r for r in rows_of(traffic.repo_velocity(a["repos"], a["views"], a["clones"]))}
    assert set(v) == {"alpha", "beta"}
    assert v["alpha"][3:] == (27, 15, 5, 0, 12, 5, 17, "rising")
    assert v["beta"][2:] == ("2024-01-10", 0, 8, 0, 1, -8, -1, -9, "falling")
    p = {r[1]: r for r in rows_of(traffic.repo_profile(a["repos"], a["views"], a["clones"], a["events"]))}
    assert p["alpha"][15:18] == (5, "2024-01-14", 4) and p["alpha"][18] == 3
    assert p["beta"][15:18] == (2, "2024-01-03", 0)


def test_events_and_trails(archive):
    a = archive
    win = rows_of(events.events_in_window(a["events"], a["repos"], a["views"], a["clones"]).select("id"))
    assert sorted(win) == [(1,), (2,), (4,)]
    trails = {r[2]: r for r in rows_of(events.event_trails_by_repo(a["events"], a["repos"], a["views"], a["clones"]))}
    assert set(trails) == {1, 4}
    assert trails[1][3:6] == ("2024-01-07", "2024-01-14", "2024-01-10")
    assert trails[4][3:5] == ("2024-01-09", "2024-01-09")


def test_rank_numbers_top_k_only(archive):
    a = archive
    profile = traffic.repo_profile(a["repos"], a["views"], a["clones"], a["events"])
    ranked = rows_of(traffic.rank_repositories(profile, search="ALP", mode="velocity", k=8))
    assert ranked == [(1, "acme", "alpha", 17, 27, 42, 5, "#1 by velocity")]
    by_name = rows_of(traffic.rank_repositories(profile, mode="name", k=1))
    assert by_name == [(1, "acme", "alpha", 17, 27, 42, 5, "featured")]


def test_name_and_owner_filters(archive):
    refs, repos = archive["referrers"], archive["repos"]
    assert len(rows_of(snapshots.first_seen(snapshots.source_history(refs, "referrer"), repos, "referrer", repo="alpha"))) == 2
    assert len(rows_of(snapshots.first_seen(snapshots.source_history(refs, "referrer"), repos, "referrer", owner="acme"))) == 3
    assert rows_of(snapshots.first_seen(snapshots.source_history(refs, "referrer"), repos, "referrer", repo="alpha", owner="someone-else")) == []
    # The latest date is found before the filter: beta has no rows on it.
    assert rows_of(snapshots.latest_snapshot(refs, repos, "referrer", repo="beta")) == []
