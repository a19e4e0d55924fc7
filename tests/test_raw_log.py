"""The raw log keeps every response: its JSON is the body's value with keys sorted (round trip)."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from forgepulse.operators import responses
from forgepulse.sources.tables import Archive


def test_response_json_round_trips(spark, data_dir):
    a = Archive(spark, os.path.join(data_dir, "sf0.001"))
    raw = responses.archive_responses(a.landed)
    last = responses.counted(a.landed.filter(F.col("endpoint") != "discover_repos")).select(
        F.col("first_id").alias("id"), "body")
    rows = raw.join(last, "id").select("id", "response_json", "body").collect()
    assert len(rows) == raw.count() > 0
    for r in rows:
        try:
            value = json.loads(r["body"]) if r["body"] else None
        except json.JSONDecodeError:
            value = None
        if value is None:
            assert r["response_json"] is None or r["response_json"] == "null"
            continue
        assert json.loads(r["response_json"]) == value
        assert r["response_json"] == json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_first_id_and_last_row(spark):
    from tests.builders import landed
    # Made-up landed rows: a timed-out attempt, its retry landed twice, and a listing page.
    l = landed(spark, [
        {"id": 5, "repo": "a", "endpoint": "views", "status_code": None, "transport_error": "timeout"},
        {"id": 9, "repo": "a", "endpoint": "views", "body": {"b": 1, "a": [2, {"d": 1, "c": 0}]}},
        {"id": 9, "repo": "a", "endpoint": "views", "body": {"b": 1, "a": [2, {"d": 1, "c": 0}]}},
        {"id": 7, "repo": None, "endpoint": "discover_repos", "body": []},
    ])
    got = [tuple(r) for r in responses.archive_responses(l).select("id", "ok", "error", "response_json").collect()]
    assert got == [(5, True, None, '{"a":[2,{"c":0,"d":1}],"b":1}')]
