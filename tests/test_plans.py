"""Physical plans: filters reach the scan, top-k stays top-k, no Python runs per row."""

from __future__ import annotations

import os
import re

import pytest

from forgepulse.plans import collection, dashboard

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    dashboard.totals_by_repo, dashboard.daily_series, dashboard.repo_profile, dashboard.weekly_momentum,
    dashboard.referrer_first_seen, dashboard.propagation_highlights, dashboard.fork_tree,
    collection.normalize_views, collection.detect_changes, collection.run_ledger,
    collection.collection_worklist])
def test_no_python_evaluation(job, spark, data_dir):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_window_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(dashboard.totals_by_repo(spark, os.path.join(data_dir, "sf0.01")))
    assert "GreaterThanOrEqual(day_utc,2024-01-27)" in plan
    assert "ReadSchema: struct<repository_id:bigint,day_utc:date,count:bigint,uniques:bigint>" in plan


def test_limited_reports_are_top_k(spark, data_dir):
    for job in (dashboard.latest_paths, dashboard.referrer_timeline, dashboard.path_first_seen):
        assert "TakeOrderedAndProject" in _plan(job(spark, os.path.join(data_dir, "sf0.01")))


def test_per_repository_top_k_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(dashboard.top_k_per_repo(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_latest_date_is_a_pushed_runtime_filter(spark, data_dir):
    plan = _plan(dashboard.latest_referrers(spark, os.path.join(data_dir, "sf0.01")))
    assert "EqualTo(snapshot_date_utc,ScalarSubquery" in plan


@pytest.mark.parametrize("job", [
    collection.classify_responses, collection.discover_repositories, collection.discovery_snapshots,
    collection.normalize_views, collection.normalize_clones, collection.normalize_paths, collection.normalize_referrers,
    collection.normalize_metadata, collection.normalize_forks, collection.repository_attributes, collection.apply_renames,
    collection.rename_history, collection.recent_failures, collection.endpoint_failure_rates, collection.collection_worklist,
    collection.detect_changes, collection.run_ledger])
def test_no_response_body_is_shuffled(job, spark, data_dir):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled
    moved = {column.split("#")[0] for columns in shuffled for column in columns.split(", ")}
    assert not moved & {"body", "response_json", "e", "v"}
