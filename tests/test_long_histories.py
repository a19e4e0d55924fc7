"""Histories across renames, days without an answer, and windows that must not overlap."""

from __future__ import annotations

import datetime as dt
import json

from forgepulse.operators import growth, history
from forgepulse.sources import schemas


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def landed(spark, rows):
    """Responses (id, run_id, repo, endpoint, date, body) of one made-up owner."""
    schema = schemas.schema("landed_responses")
    full = [dict.fromkeys(schema.names) | {
        "id": i, "run_id": run, "owner": "ann", "repo": repo, "endpoint": endpoint, "url": "u",
        "status_code": 200 if body is not None else 500, "body": None if body is None else json.dumps(body),
        "fetched_at_utc": dt.datetime.fromisoformat(f"{date}T12:00:00+00:00")} for i, run, repo, endpoint, date, body in rows]
    return spark.createDataFrame([tuple(r[n] for n in schema.names) for r in full], schema)


def empty(spark, *names):
    return [spark.createDataFrame([], schemas.schema(n)) for n in names]


def views(*counts):
    return {"views": [{"timestamp": f"{d}T00:00:00Z", "count": n, "uniques": 1} for d, n in counts]}


def test_renamed_repository_keeps_one_history(spark):
    rows = landed(spark, [
        (1, 1, "old", "repo", "2024-01-02", {"id": 7}), (2, 1, "old", "views", "2024-01-02", views(("2024-01-01", 5))),
        (3, 2, "new", "repo", "2024-01-03", {"id": 7}),
        (4, 2, "new", "views", "2024-01-03", views(("2024-01-01", 6), ("2024-01-02", 2))),
        # The old name now stands for another repository.
        (5, 3, "old", "repo", "2024-01-04", {"id": 8}), (6, 3, "old", "views", "2024-01-04", views(("2024-01-01", 9))),
        (7, 3, "unknown", "repo", "2024-01-04", {"id": "7"}), (8, 3, "unknown", "views", "2024-01-04", views(("2024-01-01", 1)))])
    writes = history.identified_writes(rows, *empty(spark, "repositories", "traffic_views_daily", "traffic_clones_daily"))
    got = {(r.upstream_id, r.day_utc, r["count"], r.repo) for r in history.continuous_history(writes).collect()}
    assert got == {(7, day("2024-01-01"), 6, "new"), (7, day("2024-01-02"), 2, "new"), (8, day("2024-01-01"), 9, "old")}
    assert [r.repo for r in writes.filter("upstream_id is null").collect()] == ["unknown"]


def test_days_are_final_partial_or_uncovered(spark):
    rows = landed(spark, [(1, 1, "a", "views", "2024-01-20", views()), (2, 2, "a", "views", "2024-02-10", None),
                          (3, 3, "a", "views", "2024-02-12", {"views": "none"}), (4, 4, "a", "views", "2024-02-20", views()),
                          (5, 1, "b", "clones", "2024-01-20", None)])
    got = history.history_coverage(rows, *empty(
        spark, "repositories", "collection_runs", "traffic_views_daily", "traffic_clones_daily")).collect()
    assert sorted((r.repo, str(r.first_day), str(r.last_day), r.days, r.state) for r in got) == [
        ("a", "2024-01-06", "2024-01-19", 14, "final"), ("a", "2024-01-20", "2024-01-20", 1, "partial"),
        ("a", "2024-01-21", "2024-02-05", 16, "uncovered"), ("a", "2024-02-06", "2024-02-19", 14, "final"),
        ("a", "2024-02-20", "2024-02-20", 1, "partial"), ("b", "2024-01-06", "2024-01-20", 15, "uncovered")]


def test_snapshot_windows_never_overlap(spark):
    dates = ["2024-03-01", "2024-03-17", "2024-03-18", "2024-03-31", "2024-04-01"]
    rows = spark.createDataFrame([(1, day(d)) for d in dates] + [(2, day("2024-01-01"))], "repository_id long, snapshot_date_utc date")
    got = {(r.repository_id, str(r.window_end)) for r in growth.snapshot_windows(rows).collect()}
    assert got == {(1, "2024-04-01"), (1, "2024-03-18"), (1, "2024-03-01"), (2, "2024-01-01")}


def test_correlation_ignores_the_scale_of_counts(spark):
    repositories = empty(spark, "repositories")[0].unionByName(
        spark.createDataFrame([(1, "ann", "a")], "id long, owner string, repo string"), allowMissingColumns=True)
    dates = [day(f"2024-01-0{n}") for n in range(1, 5)]
    schema = "repository_id long, snapshot_date_utc date, {} string, count long"
    referrers = [(1, d, r, n * k) for r, k in (("x", 1), ("y", 1000)) for d, n in zip(dates, (1, 3, 2, 5), strict=True)]
    paths = [(1, d, "/p", n) for d, n in zip(dates, (10, 5, 7, 1), strict=True)] + [(1, dates[0], "/once", 4)]
    got = {(r.referrer, r.path): (r.days, r.correlation) for r in growth.referrer_path_correlation(
        repositories, spark.createDataFrame(referrers, schema.format("referrer")),
        spark.createDataFrame(paths, schema.format("path"))).collect()}
    assert got["x", "/p"] == got["y", "/p"] and got["x", "/p"][0] == 4 and -1 <= got["x", "/p"][1] < -0.95
    assert got["x", "/once"] == (1, None)
