"""Normalisation of dirty payloads: skipped elements, rejects, counters and error texts."""

from __future__ import annotations

from forgepulse.operators import normalize, responses
from tests.builders import landed, table
from tests.conftest import rows_of

# A made-up views body with the kinds of damage the upstream produces.
DIRTY_VIEWS = {"views": [
    {"timestamp": "2024-01-01T00:00:00Z", "count": 3, "uniques": 2},
    7,
    {"timestamp": 5, "count": 1},
    {"timestamp": "2024-01-02T00:00:00Z", "count": None},
    {"timestamp": "2024-01-01T00:00:00Z", "count": "4", "uniques": 1},
    {"timestamp": "2024-01-03T00:00:00Z", "count": "x"},
]}


def test_wrong_shapes_give_nothing(spark):
    l = landed(spark, [
        {"repo": "a", "endpoint": "views", "body": [{"timestamp": "2024-01-01", "count": 1}]},
        {"repo": "a", "endpoint": "popular_paths", "body": {"path": "/x", "count": 1}},
        {"repo": "a", "endpoint": "popular_referrers", "body": "not json at all"},
        {"repo": "a", "endpoint": "repo", "body": [1, 2]},
    ])
    assert normalize.normalize_views(l).count() == 0
    assert normalize.normalize_paths(l).count() == 0
    assert normalize.normalize_referrers(l).count() == 0
    assert normalize.normalize_metadata(l).count() == 0


def test_snapshots_and_counters(spark):
    l = landed(spark, [
        {"id": 1, "repo": "a", "endpoint": "popular_paths", "body": [
            {"path": "/a", "count": "2", "uniques": 1}, {"path": "/b", "title": "B", "count": 1},
            {"title": "no path"}, {"path": "/c", "count": 1.5}]},
        {"id": 2, "repo": "a", "endpoint": "popular_referrers", "body": [
            {"referrer": "News.example", "count": 3, "uniques": None}, {"referrer": 7}]},
        {"id": 3, "repo": "a", "endpoint": "repo", "body": {
            "stargazers_count": 5, "watchers_count": "5", "forks_count": 0, "forks": 4, "open_issues_count": None}},
        {"id": 4, "repo": "b", "endpoint": "repo", "body": {"stargazers_count": "n/a"}},
    ])
    paths = rows_of(normalize.normalize_paths(l).select("pos", "path", "title", "count", "uniques").orderBy("pos"))
    assert paths == [(0, "/a", None, 2, 1), (1, "/b", "B", 1, 0)]
    refs = rows_of(normalize.normalize_referrers(l).select("referrer", "count", "uniques"))
    assert refs == [("News.example", 3, 0)]
    meta = rows_of(normalize.normalize_metadata(l).select(
        "repo", "stargazers_count", "watchers_count", "subscribers_count", "forks_count", "open_issues_count"))
    assert meta == [("a", 5, 5, 0, 4, 0)]
    reasons = sorted(rows_of(normalize.quarantine_rejects(l).select("id", "pos", "reason")))
    assert reasons == [(1, 3, "unreadable count"), (4, -1, "unreadable stargazers_count")]


def test_only_the_highest_id_of_a_request_counts(spark):
    l = landed(spark, [
        {"id": 1, "repo": "a", "endpoint": "views", "body": {"views": [{"timestamp": "2024-01-01", "count": 9}]}},
        {"id": 2, "repo": "a", "endpoint": "views", "status_code": 500, "body": ""},
        {"id": 2, "repo": "a", "endpoint": "views", "status_code": 500, "body": ""},
    ])
    assert normalize.normalize_views(l).count() == 0
    raw = rows_of(responses.archive_responses(l).select("id", "ok", "error"))
    assert raw == [(1, False, "HTTP 500")]


def test_error_texts(spark):
    l = landed(spark, [
        {"id": 1, "status_code": 404, "body": {"message": "Not Found"}, "endpoint": "repo", "repo": "a"},
        {"id": 2, "status_code": 502, "body": "<html>Bad Gateway</html>", "endpoint": "repo", "repo": "a"},
        {"id": 3, "status_code": 503, "body": {"message": ""}, "endpoint": "repo", "repo": "a"},
        {"id": 4, "status_code": 500, "body": "", "endpoint": "repo", "repo": "a"},
        {"id": 5, "status_code": None, "transport_error": "timeout", "endpoint": "repo", "repo": "a"},
        {"id": 6, "status_code": None, "transport_error": "[Errno 111] Connection refused", "endpoint": "repo", "repo": "a"},
        {"id": 7, "status_code": 200, "body": "", "endpoint": "repo", "repo": "a"},
    ])
    got = sorted(rows_of(responses.classify_responses(l)))
    assert got == [
        (1, False, "HTTP 404: Not Found", False), (2, False, "HTTP 502: non-JSON error body", False),
        (3, False, "HTTP 503", False), (4, False, "HTTP 500", True), (5, False, "Timeout", True),
        (6, False, "URL error: [Errno 111] Connection refused", True), (7, True, None, True)]
