"""Validation and application of promotion-event changes."""

from __future__ import annotations

import datetime as dt

import pytest

from forgepulse.operators import events
from tests.builders import table
from tests.conftest import rows_of

OWNER = "default-owner"


def change(seq, op, id=None, **fields):
    row = {"change_seq": seq, "submitted_at_utc": dt.datetime(2024, 3, 1, 12, 0, seq), "op": op, "id": id}
    row.update(fields)
    return row


FULL = dict(repo="alpha", event_type="post", platform="blog", title="Launch")


@pytest.fixture
def stored(spark):
    return table(spark, "promotion_events", [
        {"id": 1, "event_time_utc": "2024-01-01T00:00:00+00:00", "owner": "acme", "repo": "alpha",
         "event_type": "post", "platform": "blog", "location": "feed", "title": "First", "trail_days": 5,
         "created_at_utc": dt.datetime(2024, 1, 1), "updated_at_utc": dt.datetime(2024, 1, 2)},
        {"id": 2, "event_time_utc": "2024-01-03T00:00:00+00:00", "owner": "acme", "repo": "beta",
         "event_type": "talk", "platform": "conf", "title": "Second", "trail_days": 3,
         "created_at_utc": dt.datetime(2024, 1, 3), "updated_at_utc": None}])


def test_validation_reasons(spark):
    # Made-up submissions covering each rule.
    ch = table(spark, "event_changes", [
        change(1, " insert ", **FULL, trail_days="0"),
        change(2, "insert", **FULL, trail_days="365"),
        change(3, "insert", **FULL, trail_days="366"),
        change(4, "insert", **FULL, trail_days="-1"),
        change(5, "insert", **FULL, trail_days="three"),
        change(6, "insert", **{**FULL, "title": "\t\t"}),
        change(7, "Insert", **FULL),
        change(8, "patch", id="x"),
        change(9, "delete"),
        change(10, "upsert", id=" 0 ", **{**FULL, "repo": " ", "platform": None}),
        change(11, "patch", id="7", trail_days=" 4\n"),
    ])
    got = dict((r[0], r[2]) for r in rows_of(events.validate_events(ch)))
    assert got == {1: None, 2: None, 3: "trail_days must be between 0 and 365",
                   4: "trail_days must be between 0 and 365", 5: "invalid trail_days",
                   6: "missing required field: title", 7: "unknown op", 8: "invalid id", 9: "invalid id",
                   10: "missing required field: repo", 11: None}


def test_apply_in_change_order(spark, stored):
    ch = table(spark, "event_changes", [
        change(1, "patch", id="1", title="  First, edited  ", notes=None),
        change(2, "patch", id="1"),
        change(3, "upsert", id="2", **FULL),
        change(4, "delete", id="1"),
        change(5, "patch", id="1", title="too late"),
        change(6, "delete", id="1"),
        change(7, "insert", **FULL, owner=None, trail_days=None),
        change(8, "upsert", id="99", **FULL),
        change(9, "bogus"),
    ])
    table_, outcomes = events.edit_outcomes(stored, ch, OWNER)
    out = {r[0]: (r[1], r[2]) for r in rows_of(outcomes)}
    new_id = out[7][1]
    assert out == {1: ("updated", 1), 2: ("updated", 1), 3: ("updated", 2), 4: ("deleted", 1),
                   5: ("not_found", 1), 6: ("not_found", 1), 7: ("inserted", new_id),
                   8: ("not_found", 99), 9: ("invalid", None)}
    assert new_id > 2
    rows = {r[0]: r for r in rows_of(table_)}
    assert set(rows) == {2, new_id}
    # The upsert replaced every editable field: omitted optional text is NULL, defaults reapplied.
    assert rows[2][1:12] == ("2024-03-01T12:00:03+00:00", OWNER, "alpha", "post", "blog", None, None,
                             "Launch", None, None, 3)
    assert rows[2][12:] == ("2024-01-03T00:00:00", "2024-03-01T12:00:03")
    assert rows[new_id][2] == OWNER and rows[new_id][11] == 3
    assert rows[new_id][12] == rows[new_id][13] == "2024-03-01T12:00:07"


def test_patches_never_clear_and_empty_patch_keeps_timestamp(spark, stored):
    ch = table(spark, "event_changes", [
        change(1, "patch", id="1", location=" "),
        change(2, "patch", id="1", trail_days="9"),
        change(3, "patch", id="1", location="hall", title=None),
        change(4, "delete", id="2"),
    ])
    rows = {r[0]: r for r in rows_of(events.patch_events(stored, ch, OWNER))}
    assert set(rows) == {1, 2}
    assert rows[1][6] == "hall" and rows[1][8] == "First" and rows[1][11] == 9
    assert rows[1][13] == "2024-03-01T12:00:03"
    assert rows[2][13] is None


def test_delete_reports_existence(spark, stored):
    ch = table(spark, "event_changes", [change(1, "delete", id="2"), change(2, "delete", id="2"),
                                        change(3, "delete", id="5")])
    remaining, report = events.delete_events(stored, ch, OWNER)
    assert sorted(rows_of(report)) == [(1, 2, True), (2, 2, False), (3, 5, False)]
    assert rows_of(remaining.select("id")) == [(1,)]


def test_insert_then_upsert_of_the_new_id(spark, stored):
    ch = table(spark, "event_changes", [
        change(1, "insert", **FULL), change(2, "upsert", id="3", **{**FULL, "title": "Again"}),
        change(3, "patch", id="3", location="hall")])
    rows = {r["id"]: r for r in events.apply_event_changes(stored, ch, OWNER).collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[3]["title"], rows[3]["location"]) == ("Again", "hall")
    assert (rows[3]["created_at_utc"].second, rows[3]["updated_at_utc"].second) == (1, 3)


def test_insert_and_upsert_results(spark, stored):
    ch = table(spark, "event_changes", [
        change(1, "insert", **FULL, location=" feed ", trail_days=" 7"), change(2, "upsert", id="0", **FULL),
        change(3, "upsert", id="2", **FULL), change(4, "upsert", id="88", **FULL)])
    new = sorted(rows_of(events.insert_events(stored, ch, OWNER).select(
        "change_seq", "id", "owner", "repo", "location", "trail_days")))
    assert new == [(1, 3, OWNER, "alpha", "feed", 7), (2, 4, OWNER, "alpha", None, 3)]
    rows = {r["id"]: r for r in events.upsert_events(stored, ch, OWNER).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["title"], rows[2]["title"], rows[2]["owner"], rows[2]["trail_days"]) == ("First", "Launch", OWNER, 3)
