"""Fork lineage: roots, depths and subtree sizes by pointer jumping."""

from __future__ import annotations

import os
from importlib import resources

import duckdb

from forgepulse.operators import catalog
from forgepulse.plans import dashboard
from tests.builders import table
from tests.conftest import rows_of


def test_matches_recursive_walk(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    con = duckdb.connect()
    for t in ("repositories", "repository_forks"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    sql = (resources.files("forgepulse.plans") / "sql" / "fork_lineage.sql").read_text()
    expected = sorted(map(repr, [tuple(r) for r in con.execute(sql).fetchall()]))
    got = sorted(map(repr, rows_of(dashboard.fork_lineage(spark, folder))))
    assert got == expected and len(got) > 0


def test_chain_second_parent_and_cycle(spark):
    names = {1: "a", 2: "b", 3: "c", 4: "d", 5: "x", 6: "y", 7: "lonely"}
    repos = table(spark, "repositories", [{"id": i, "owner": "o", "repo": n} for i, n in names.items()])
    edges = [(1, "o/b"), (2, "o/c"), (3, "o/d"), (4, "o/c"), (5, "o/y"), (6, "o/x"), (1, "o/unregistered")]
    forks = table(spark, "repository_forks", [
        {"id": k, "repository_id": p, "fork_full_name": f, "fork_owner": "o", "fork_repo": f[2:]}
        for k, (p, f) in enumerate(edges)])
    got = {r[0]: r[3:] for r in rows_of(catalog.fork_lineage(forks, repos))}
    # c has parents b and d; the smaller id (b) wins, so a -> b -> c -> d is a chain.
    assert got == {1: (None, 1, 0, 3), 2: (1, 1, 1, 2), 3: (2, 1, 2, 1), 4: (3, 1, 3, 0),
                   5: (6, None, None, 1), 6: (5, None, None, 1)}


def test_long_chain_and_tree_below_a_cycle(spark):
    # 1 to 40 are a chain; 50, 51 and 52 a cycle; 60 to 66 a chain below 51, with 70 beside it below 60.
    parents = {k: k - 1 for k in range(2, 41)} | {51: 50, 52: 51, 50: 52, 60: 51, 70: 60} | {k: k - 1 for k in range(61, 67)}
    repos = table(spark, "repositories", [{"id": i, "owner": "o", "repo": f"r{i}"} for i in {*parents, *parents.values()}])
    forks = table(spark, "repository_forks", [{"id": c, "repository_id": p, "fork_full_name": f"o/r{c}"} for c, p in parents.items()])
    got = {r[0]: r[4:] for r in rows_of(catalog.fork_lineage(forks, repos))}
    assert got == ({k: (1, k - 1, 40 - k) for k in range(1, 41)} | {k: (None, None, 10) for k in (50, 51, 52)}
                   | {60: (None, None, 7), 70: (None, None, 0)} | {k: (None, None, 66 - k) for k in range(61, 67)})


def test_statement_counts_below_cycles():
    con = duckdb.connect()
    con.execute("CREATE TABLE repositories AS SELECT i AS id, 'o' AS owner, 'r' || i AS repo FROM range(1, 5) t(i)")
    con.execute("CREATE TABLE repository_forks AS SELECT * FROM (VALUES (1, 'o/r2'), (2, 'o/r1'), (2, 'o/r3'), (3, 'o/r4')) "
                "t(repository_id, fork_full_name)")
    sql = (resources.files("forgepulse.plans") / "sql" / "fork_lineage.sql").read_text()
    assert {r[0]: r[-1] for r in con.execute(sql).fetchall()} == {1: 3, 2: 3, 3: 1, 4: 0}
