"""What the ingest publishes: files by day, update times of runs, and responses that come twice."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from forgepulse.operators import events, snapshots
from forgepulse.plans import collection, dashboard, ingest
from forgepulse.sources import sinks
from forgepulse.sources.tables import Archive
from tests.builders import landed, table
from tests.conftest import rows_of


def archive(spark, folder, **tables) -> str:
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_files_cover_few_days(spark, tmp_path):
    size = "spark.sql.adaptive.coalescePartitions.enabled"  # the test's files are too small to stay apart otherwise
    days = spark.range(60_000).select(
        (F.col("id") % 1000).alias("repository_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.hash("id") % 180 + 180).cast("int")).alias("day_utc"), F.col("id").alias("count"))
    spark.conf.set(size, "false")
    try:
        sinks.write_by_day(days, str(tmp_path / "t"))
    finally:
        spark.conf.unset(size)
    spans = []
    for file in glob.glob(str(tmp_path / "t" / "*.parquet")):
        meta = pq.ParquetFile(file).metadata
        stats = [meta.row_group(g).column(1).statistics for g in range(meta.num_row_groups)]
        spans += [(s.min, s.max) for s in stats]
    assert len(spans) > 1
    hit = [s for s in spans if s[1] >= dt.date(2024, 12, 12)]
    assert len(hit) < len(spans) and sorted(rows_of(spark.read.parquet(str(tmp_path / "t")))) == sorted(rows_of(days))


def test_only_requested_repositories_count_as_updated(spark, tmp_path):
    old, run_time = dt.datetime(2023, 5, 1), dt.datetime(2024, 2, 1, 9, 15)
    base = archive(
        spark, tmp_path / "in",
        landed_responses=landed(spark, [{"id": 1, "run_id": 7, "repo": "asked", "endpoint": "views", "body": {"views": []}},
                                        {"id": 2, "run_id": 7, "repo": "fresh", "endpoint": "views", "status_code": 404, "body": "no"}]),
        collection_runs=table(spark, "collection_runs", [{"id": 7, "owner": "acme", "status": "running", "collected_at_utc": run_time}]),
        repositories=table(spark, "repositories", [
            {"id": 1, "owner": "acme", "repo": "asked", "created_at_utc": old, "updated_at_utc": old},
            {"id": 2, "owner": "acme", "repo": "idle", "created_at_utc": old, "updated_at_utc": old}]))
    tables = []
    for attempt in ("one", "two"):
        ingest.publish(spark, Archive(spark, base), ingest.read_facts(Archive(spark, base).landed), str(tmp_path / attempt))
        tables.append(sorted(rows_of(spark.read.parquet(str(tmp_path / attempt / "repositories.parquet")).select("repo", "updated_at_utc"))))
    assert tables[0] == tables[1] == [("asked", run_time.isoformat()), ("fresh", run_time.isoformat()), ("idle", old.isoformat())]


def test_raw_log_keeps_one_row_per_request(spark, tmp_path):
    """A second run into the log brings the same responses, and a retry on the next day for one of them."""
    first = [{"id": i, "repo": f"r{i}", "endpoint": "views", "body": {"views": []}, "fetched_at_utc": dt.datetime(2024, 1, i, 9)} for i in (1, 2, 3)]
    retry = {"id": 9, "repo": "r2", "endpoint": "views", "status_code": 500, "body": "down", "fetched_at_utc": dt.datetime(2024, 1, 3, 1)}
    log = str(tmp_path / "log")
    one = archive(spark, tmp_path / "a", landed_responses=landed(spark, first))
    two = archive(spark, tmp_path / "b", landed_responses=landed(spark, [first[0], retry]))
    before = rows_of(collection.archive_responses(spark, one, log))
    assert sorted(rows_of(collection.archive_responses(spark, one, log))) == sorted(before)
    got = collection.archive_responses(spark, two, log).select("repo", "id", "ok", F.day("fetched_at_utc"))
    assert sorted(rows_of(got)) == [("r1", 1, True, 1), ("r2", 2, False, 3), ("r3", 3, True, 3)]


def test_two_claims_on_a_free_name(spark, tmp_path):
    """Both repositories answer under one new name; the rebuilt table gives it to one of them."""
    obj = {"id": 5, "name": "new", "full_name": "acme/new", "owner": {"login": "acme"}}
    base = archive(
        spark, tmp_path / "in",
        landed_responses=landed(spark, [{"id": i, "repo": repo, "endpoint": "repo", "body": obj} for i, repo in ((1, "a"), (2, "b"))]),
        repositories=table(spark, "repositories", [{"id": i, "owner": "acme", "repo": repo} for i, repo in ((1, "a"), (2, "b"))]))
    collection.backfill_metadata(spark, base, str(tmp_path / "out"))
    (written,) = glob.glob(str(tmp_path / "out" / "backfill_metadata" / "*" / "repositories.parquet"))
    assert sorted(rows_of(spark.read.parquet(written).select("id", "repo"))) == [(1, "new"), (2, "b")]


def test_reports_read_the_stored_history(spark, data_dir):
    """After restatements, first-seen reports over a published archive equal those computed from its snapshots."""
    out = tempfile.mkdtemp(prefix="history-")
    ingest.daily_ingest(spark, os.path.join(data_dir, "odd"), out)
    (new,) = glob.glob(f"{out}/daily_ingest/*")
    a = Archive(spark, new)
    for kind, snap in (("path", a.paths), ("referrer", a.referrers)):
        assert sorted(rows_of(snapshots.archived_history(a, kind))) == sorted(rows_of(snapshots.source_history(snap, kind))) != []
    read = dashboard.path_first_seen(spark, new).inputFiles()
    assert any("source_history" in f for f in read) and not any("popular_paths" in f for f in read)


def test_event_ids_do_not_depend_on_other_changes(spark):
    stored = table(spark, "promotion_events", [{"id": 10, "owner": "acme", "repo": "a", "title": "old"}])
    changes = [{"change_seq": seq, "op": "insert", "repo": "a", "event_type": "post", "platform": "x", "title": f"t{seq}",
                "submitted_at_utc": dt.datetime(2024, 1, 1)} for seq in (3, 5)]
    ids = [{r["title"]: r["id"] for r in events.apply_event_changes(stored, table(spark, "event_changes", some), "acme").collect()}
           for some in (changes[1:], changes)]
    assert ids[0]["t5"] == ids[1]["t5"] == 15
