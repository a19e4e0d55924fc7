"""Each query with a DuckDB statement returns the same rows as that statement (sf0.01)."""

from __future__ import annotations

import json
import os
from importlib import resources

import duckdb
import pytest

from forgepulse.plans import collection, dashboard, edits
from tests.conftest import normalize, rows_of

SQL_DIR = resources.files("forgepulse.plans") / "sql"
STATEMENTS = sorted(f.name.removesuffix(".sql") for f in SQL_DIR.iterdir() if f.name.endswith(".sql"))
# Queries whose last column is JSON text: compared as parsed values, not bytes.
RAW_JSON = {"discovery_snapshots"}
TABLES = ("tracked_repo_lines", "repositories", "traffic_views_daily", "traffic_clones_daily", "popular_paths_snapshot",
          "popular_referrers_snapshot", "repository_metadata_snapshots", "repository_forks",
          "promotion_events", "collection_runs", "landed_responses", "event_changes", "catchup_responses")


def _job(name):
    for module in (dashboard, collection, edits):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_statement(name, spark, tables):
    folder, duck = tables
    sql = (SQL_DIR / f"{name}.sql").read_text()
    expected = [tuple(normalize(v) for v in r) for r in duck.execute(sql).fetchall()]
    got = rows_of(_job(name)(spark, folder))
    if name in RAW_JSON:
        def canonical(text):
            return json.dumps(json.loads(text), sort_keys=True)
        expected = [r[:-1] + (canonical(r[-1]),) for r in expected]
        got = [r[:-1] + (canonical(r[-1]),) for r in got]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    if "ORDER BY" in sql.upper().rsplit(")", 1)[-1]:
        assert got == expected, "row order differs"
