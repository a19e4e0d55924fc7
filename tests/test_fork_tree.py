"""Forks grouped under their repository, most recently pushed first."""

from __future__ import annotations

import datetime as dt

from forgepulse.operators import catalog
from tests.builders import table
from tests.conftest import rows_of


def test_children_are_ordered_and_dated(spark):
    repos = table(spark, "repositories", [{"id": 1, "owner": "o", "repo": "a"}, {"id": 2, "owner": "o", "repo": "no-forks"}])
    forks = table(spark, "repository_forks", [
        {"id": k, "repository_id": 1, "fork_full_name": name, "pushed_at": pushed, "fork_created_at": created, "stargazers_count": k}
        for k, (name, pushed, created) in enumerate([
            ("z/a", None, dt.datetime(2024, 1, 5)), ("b/a", None, None), ("c/a", dt.datetime(2024, 1, 7), None),
            ("d/a", dt.datetime(2024, 1, 9), None), ("e/a", dt.datetime(2024, 1, 7), None)])])
    [(owner, repo, count, children)] = rows_of(catalog.fork_tree(forks, repos, "https://x.example"))
    assert (owner, repo, count) == ("o", "a", 5)
    assert list(children) == [("d/a", "https://x.example/d/a", "unknown", "2024-01-09", 3), ("c/a", "https://x.example/c/a", "unknown", "2024-01-07", 2),
                              ("e/a", "https://x.example/e/a", "unknown", "2024-01-07", 4), ("b/a", "https://x.example/b/a", "unknown", "unknown", 1),
                              ("z/a", "https://x.example/z/a", "2024-01-05", "unknown", 0)]
