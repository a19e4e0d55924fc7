"""The repository registry: new ids, attributes, renames, backfill sources and name history."""

from __future__ import annotations

import datetime as dt

from forgepulse.operators import registry
from forgepulse.plans import dashboard
from tests.builders import landed, table
from tests.conftest import rows_of


def _repos(spark):
    return table(spark, "repositories", [
        {"id": 1, "owner": "acme", "repo": "old", "upstream_id": 100, "created_at_utc": dt.datetime(2024, 1, 1)},
        {"id": 2, "owner": "acme", "repo": "taken", "upstream_id": 200, "created_at_utc": dt.datetime(2024, 1, 1)},
        {"id": 3, "owner": "acme", "repo": "stay", "upstream_id": 300, "created_at_utc": dt.datetime(2024, 1, 1)},
        {"id": 4, "owner": "acme", "repo": "bare", "created_at_utc": dt.datetime(2024, 1, 1)}])


def _obj(uid, owner, name, **extra):
    # A made-up repository object in the shape the upstream API returns.
    return {"id": uid, "name": name, "full_name": f"{owner}/{name}", "owner": {"login": owner}, **extra}


def test_renames_match_by_upstream_id_and_refuse_taken_names(spark):
    l = landed(spark, [
        {"id": 1, "run_id": 1, "repo": "old", "endpoint": "repo", "body": _obj(100, "acme", "old")},
        {"id": 2, "run_id": 2, "repo": "old", "endpoint": "repo", "body": _obj(100, "acme", "new")},
        {"id": 3, "run_id": 2, "repo": "stay", "endpoint": "repo", "body": _obj(300, "acme", "taken")},
        {"id": 4, "run_id": 2, "repo": "bare", "endpoint": "repo", "body": _obj(999, "acme", "other")},
    ])
    got = sorted(rows_of(registry.apply_renames(l, _repos(spark))))
    assert got == [(1, "acme", "old", "acme", "new", "renamed"), (2, "acme", "taken", "acme", "taken", "unchanged"),
                   (3, "acme", "stay", "acme", "stay", "conflict")]


def test_attributes_latest_run_and_response_over_listing(spark):
    l = landed(spark, [
        {"id": 1, "run_id": 1, "repo": "old", "endpoint": "repo",
         "body": _obj(100, "acme", "old", stargazers_count=5, forks_count=0, forks=2, private=True)},
        {"id": 2, "run_id": 2, "repo": None, "endpoint": "discover_repos",
         "body": [_obj(100, "acme", "old", stargazers_count=6), _obj(500, "ACME", "elsewhere")]},
        {"id": 3, "run_id": 2, "repo": "old", "endpoint": "repo", "body": _obj(100, "acme", "old", stargazers_count=7)},
        {"id": 4, "run_id": 3, "repo": None, "endpoint": "discover_repos", "body": [_obj(600, "acme", "fresh")]},
    ])
    got = {r[1]: r for r in rows_of(registry.repository_attributes(l, _repos(spark)))}
    assert set(got) == {"old", "taken", "stay", "bare", "fresh"}
    assert got["old"][2] == 100 and got["old"][12] == 7 and got["old"][4] is False
    assert got["fresh"][2] == 600 and got["fresh"][12] == 0
    assert got["taken"][2] == 200 and got["taken"][3] is None


def test_backfill_prefers_responses_and_flags_bad_bodies(spark):
    l = landed(spark, [
        {"id": 1, "run_id": 1, "repo": "old", "endpoint": "repo", "body": _obj(100, "acme", "old")},
        {"id": 2, "run_id": 9, "repo": None, "endpoint": "discover_repos", "body": [_obj(101, "acme", "old")]},
        {"id": 3, "run_id": 2, "repo": "taken", "endpoint": "repo", "body": "[1, 2]"},
        {"id": 4, "run_id": 3, "repo": None, "endpoint": "discover_repos", "body": [_obj(300, "acme", "stay")]},
        {"id": 5, "run_id": 3, "repo": "bare", "endpoint": "repo", "status_code": 500, "body": "oops"},
    ])
    got = sorted(rows_of(registry.backfill_metadata(l, _repos(spark))))
    assert got == [("acme", "old", "repo_response", 1, 100), ("acme", "stay", "discovery", 4, 300),
                   ("acme", "taken", "error", 3, None)]


def test_register_new_pairs_above_stored_ids(spark):
    runs = table(spark, "collection_runs", [
        {"id": 1, "collected_at_utc": dt.datetime(2024, 2, 1), "owner": "acme"},
        {"id": 2, "collected_at_utc": dt.datetime(2024, 2, 2), "owner": "acme"}])
    l = landed(spark, [
        {"id": 10, "run_id": 2, "repo": "zeta", "endpoint": "views", "body": "{}"},
        {"id": 11, "run_id": 1, "repo": "zeta", "endpoint": "repo", "body": "{}"},
        {"id": 12, "run_id": 2, "repo": "old", "endpoint": "repo", "body": "{}"},
        {"id": 13, "run_id": 2, "repo": "Zeta", "endpoint": "repo", "body": "{}"}])
    got = {r[2]: r for r in rows_of(registry.register_repositories(l, _repos(spark), runs))}
    assert got["old"][3] is False and got["old"][0] == 1
    assert got["zeta"][3] is True and got["zeta"][5] == 1 and got["zeta"][4] == "2024-02-01T00:00:00"
    assert got["Zeta"][3] is True and got["Zeta"][0] > 4 and got["Zeta"][0] != got["zeta"][0]


def test_rename_history(spark):
    l = landed(spark, [
        {"id": 1, "run_id": 1, "repo": "a", "endpoint": "repo", "body": _obj(7, "acme", "a")},
        {"id": 2, "run_id": 2, "repo": "a", "endpoint": "repo", "body": _obj(7, "acme", "b")},
        {"id": 3, "run_id": 3, "repo": None, "endpoint": "discover_repos", "body": [_obj(7, "acme", "b")]},
        {"id": 4, "run_id": 4, "repo": "b", "endpoint": "repo", "body": _obj(7, "acme", "a")},
    ])
    assert rows_of(registry.rename_history(l)) == [(7, "acme/a", "acme/a", 2, 4)]


def test_one_claim_on_a_name_takes_effect(spark):
    outcomes = spark.createDataFrame([(1, "acme", "new", "renamed"), (2, "acme", "new", "renamed"), (3, "acme", "held", "renamed"),
                                      (4, "acme", "old", "unchanged")], "id long, new_owner string, new_repo string, outcome string")
    held = spark.createDataFrame([(9, "acme", "held")], "id long, owner string, repo string")
    assert rows_of(registry.effective_renames(outcomes, held).select("id", "new_repo")) == [(1, "new")]


def test_windows_over_an_empty_archive_are_empty(spark, tmp_path):
    assert dashboard.totals_by_repo(spark, str(tmp_path)).count() == 0
    assert dashboard.daily_series(spark, str(tmp_path)).count() == 0
