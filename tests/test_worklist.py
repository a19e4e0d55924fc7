"""The request worklist: configured names first (cleaned), then discovered names, six endpoints."""

from __future__ import annotations

from forgepulse.operators import discovery
from tests.builders import landed, table
from tests.conftest import rows_of


def test_configured_then_discovered_names(spark):
    # Made-up configuration lines: Unicode padding, a comment, a blank line and a repeat.
    lines = table(spark, "tracked_repo_lines", [
        {"line_id": 1, "owner": "acme", "line_no": 1, "raw_line": "# tracked for acme"},
        {"line_id": 2, "owner": "acme", "line_no": 2, "raw_line": "\u00a0beta\t"},
        {"line_id": 3, "owner": "acme", "line_no": 3, "raw_line": "   "},
        {"line_id": 4, "owner": "acme", "line_no": 4, "raw_line": "alpha"},
        {"line_id": 5, "owner": "acme", "line_no": 5, "raw_line": "beta"},
        {"line_id": 6, "owner": "other", "line_no": 1, "raw_line": "zeta"}])
    # A made-up listing page: the run owner's repositories plus one of another owner.
    page = [{"id": 1, "name": "gamma", "owner": {"login": "acme"}},
            {"id": 2, "name": "alpha", "owner": {"login": "acme"}},
            {"id": 3, "name": "delta", "owner": {"login": "ACME"}}, 7]
    l = landed(spark, [{"id": 10, "run_id": 4, "repo": None, "endpoint": "discover_repos", "body": page}])
    got = rows_of(discovery.collection_worklist(l, lines).filter("endpoint = 'repo'").orderBy("position"))
    assert got == [(4, "acme", "beta", 1, "repo"), (4, "acme", "alpha", 2, "repo"), (4, "acme", "gamma", 3, "repo")]
    assert discovery.collection_worklist(l, lines).count() == 18
