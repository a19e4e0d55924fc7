"""Each repository's report holds what its own filtered report would."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from forgepulse.operators import snapshots
from forgepulse.plans import report
from tests.builders import d, write_archive


@pytest.fixture
def archive(spark, tmp_path):
    """Made up: two owners with a repository of the same name, one of them busy."""
    paths = [{"repository_id": 1, "snapshot_date_utc": d("02-09"), "path": f"/p{i}", "count": 100 + i, "uniques": 1}
             for i in range(30)] + [
        {"repository_id": 2, "snapshot_date_utc": d("02-09"), "path": "/small", "count": 1, "uniques": 1}]
    return write_archive(spark, str(tmp_path / "archive"), {
        "repositories": [{"id": 1, "owner": "busy", "repo": "notes"}, {"id": 2, "owner": "quiet", "repo": "notes"}],
        "popular_paths_snapshot": paths,
        "traffic_views_daily": [{"repository_id": 1, "day_utc": d("02-09"), "count": 5, "uniques": 2},
                                {"repository_id": 1, "day_utc": d("01-01"), "count": 5, "uniques": 2}],
        "promotion_events": [{"id": 1, "owner": "quiet", "repo": "notes", "event_time_utc": "2024-02-01"},
                             {"id": 2, "owner": "quiet", "repo": "unknown", "event_time_utc": "2024-02-01"}]})


def test_reports_keep_owners_apart(spark, archive, tmp_path):
    out = str(tmp_path / "out")
    rows = {(r.owner, r.section): r.row_count for r in report.repository_reports(
        spark, archive, dt.date(2024, 2, 9), out_dir=out).collect()}
    assert len(rows) == 2 * len(report.REPOSITORY_SECTIONS)
    assert {k: n for k, n in rows.items() if n} == {
        ("busy", "daily_series"): 1, ("quiet", "promotion_events"): 1,
        **{(owner, s): n for owner, n in (("busy", 25), ("quiet", 1)) for s in
           ("latest_popular_paths", "path_timeline", "path_first_seen", "propagation_highlights")}}
    [job] = os.listdir(f"{out}/repository_reports")
    assert spark.read.json(f"{out}/repository_reports/{job}/header").count() == 2


def test_reports_reject_empty_windows(spark, archive):
    with pytest.raises(ValueError):
        report.repository_reports(spark, archive, dt.date(2024, 2, 9), limit=0)


def test_host_rollup_ignores_case(spark, archive):
    repositories = spark.read.parquet(f"{archive}/repositories.parquet")
    rows = spark.createDataFrame([(1, d("02-08"), "Blog.example", 2, 1), (1, d("02-08"), "blog.example", 3, 1),
                                  (2, d("02-09"), "BLOG.example", 4, 4), (9, d("02-09"), "blog.example", 50, 4)],
                                 "repository_id long, snapshot_date_utc date, referrer string, count long, uniques long")
    [r] = snapshots.referrer_host_rollup(rows, repositories).collect()
    assert (r.host, r.spellings, r.repositories, r.days_seen, r.peak_count, r.total_count) == (
        "blog.example", 3, 2, 2, 5, 9)
