"""Whole jobs on the smallest tables: what they write agrees with the operators they compose."""

from __future__ import annotations

import os
import tempfile
from forgepulse.plans import edits, report
from forgepulse.sources.tables import Archive
from tests.conftest import rows_of


def test_event_edit_job_keeps_old_table(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="edits-")
    before = sorted(rows_of(Archive(spark, base).events))
    outcomes = edits.event_edit_job(spark, base, out_dir=out)
    assert outcomes.count() == Archive(spark, base).event_changes.count()
    assert sorted(rows_of(Archive(spark, base).events)) == before


def test_summary_report_counts_match_sections(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="report-")
    counts = dict(rows_of(report.summary_report(spark, base, out_dir=out)))
    assert set(counts) == set(report.SECTIONS)
    a = Archive(spark, base)
    parts = report.sections(a, "2024-02-09", 14, 25)
    for name in ("daily_series", "promotion_events", "repositories", "latest_run"):
        assert counts[name] == parts[name].count()
    job = os.path.join(out, "summary_report", os.listdir(os.path.join(out, "summary_report"))[0])
    header = spark.read.json(os.path.join(job, "header")).first()
    assert header["scope"] == "summary" and header["window_days"] == 14
    try:
        report.sections(a, "2024-02-09", 0, 25)
        raise AssertionError("days below 1 must be rejected")
    except ValueError:
        pass


def test_repo_report_filters_sections(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="repo-report-")
    a = Archive(spark, base)
    name = a.repositories.orderBy("id").first()["repo"]
    counts = dict(rows_of(report.repo_report(spark, base, out_dir=out)))
    assert counts["repositories"] == counts["totals_by_repo"] == counts["recent_failures"] == 0
    assert counts["repository_stars"] == a.repositories.count()
    assert counts["history_bounds"] == 1
    named = report.sections(a, "2024-02-09", 14, 25, name)
    assert counts["promotion_events"] == named["promotion_events"].count()
    assert counts["daily_series"] == named["daily_series"].count() > 0
    job = os.path.join(out, "repo_report", os.listdir(os.path.join(out, "repo_report"))[0])
    header = spark.read.json(os.path.join(job, "header")).first()
    assert header["scope"] == "repo" and header["repo"] == name
    series = spark.read.json(os.path.join(job, "daily_series"))
    assert series.columns == sorted(series.columns)
    assert {r["repo"] for r in series.select("repo").distinct().collect()} == {name}
