"""Streams end with the same rows as their batch counterparts, across file splits and a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from forgepulse.operators import events
from forgepulse.sources import schemas
from forgepulse.sources.tables import Archive
from forgepulse.streaming import daily_traffic, event_changes, first_seen, ingest
from tests.builders import landed, table
from tests.conftest import rows_of


def _split(df, folder, key, parts, reverse=False):
    """Write ``df`` as ``parts`` files under ``folder``, one file per range of ``key``, in order."""
    os.makedirs(folder, exist_ok=True)
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    order = list(range(parts))
    if reverse:
        order.reverse()
    for n, i in enumerate(order):
        part = df.filter((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"staging-{n}"))
        staged = [f for f in os.listdir(os.path.join(folder, f"staging-{n}")) if f.endswith(".parquet")]
        os.replace(os.path.join(folder, f"staging-{n}", staged[0]), os.path.join(folder, f"part-{n:03d}.parquet"))
    return folder


def _move_in(src_folder, dst_folder, names):
    os.makedirs(dst_folder, exist_ok=True)
    for name in names:
        os.replace(os.path.join(src_folder, name), os.path.join(dst_folder, name))


def test_long_responses_stream_whole(spark):
    """Made-up bodies with more elements than an Arrow batch holds; a retry lands first."""
    days = [{"timestamp": f"{1990 + i // 336}-{i // 28 % 12 + 1:02d}-{i % 28 + 1:02d}T00:00:00Z", "count": i, "uniques": 1}
            for i in range(11_000)]
    rows = landed(spark, [{"id": 2, "repo": "long", "endpoint": "views", "body": {"views": days}},
                          {"id": 1, "repo": "long", "endpoint": "views", "body": {"views": days[:5]}},
                          {"id": 3, "run_id": 2, "repo": "long", "endpoint": "views",
                           "body": {"views": [{"timestamp": "1990-01-01", "count": 7, "uniques": 2}]}}])
    work = tempfile.mkdtemp(prefix="stream-long-")
    rows.repartition(3, "id").write.parquet(f"{work}/in")
    daily_traffic.run(spark, f"{work}/in", f"{work}/state", f"{work}/checkpoint", max_files=1)
    got = daily_traffic.result(spark, f"{work}/state")
    assert got.count() == 11_000 and got.agg(F.sum("count")).first()[0] == sum(range(11_000)) + 7


def test_stream_first_seen_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    a = Archive(spark, base)
    work = tempfile.mkdtemp(prefix="stream-first-seen-")
    # Newest dates first, so old dates arrive late.
    for name, df in (("referrers", a.referrers), ("paths", a.paths)):
        _split(df.withColumn("_k", F.unix_date("snapshot_date_utc")), f"{work}/{name}-all", "_k", 2, reverse=True)
    for name in ("referrers", "paths"):
        _move_in(f"{work}/{name}-all", f"{work}/{name}", ["part-000.parquet"])
    first_seen.run(spark, f"{work}/referrers", f"{work}/paths", f"{work}/state", f"{work}/checkpoint", max_files=1)
    for name in ("referrers", "paths"):
        _move_in(f"{work}/{name}-all", f"{work}/{name}", ["part-001.parquet"])
    first_seen.run(spark, f"{work}/referrers", f"{work}/paths", f"{work}/state", f"{work}/checkpoint", max_files=1)
    got = sorted(rows_of(first_seen.result(spark, f"{work}/state", a.repositories)))
    both = (a.referrers.select("repository_id", F.lit("referrer").alias("kind"), F.col("referrer").alias("subject"),
                               "snapshot_date_utc")
            .unionByName(a.paths.select("repository_id", F.lit("path").alias("kind"),
                                        F.col("path").alias("subject"), "snapshot_date_utc")))
    latest = both.groupBy("kind").agg(F.max("snapshot_date_utc").alias("latest"))
    g = both.groupBy("repository_id", "kind", "subject").agg(
        F.min("snapshot_date_utc").alias("f"), F.max("snapshot_date_utc").alias("l")).join(latest, "kind")
    expected = sorted(rows_of(g.join(a.repositories.select(F.col("id").alias("repository_id"), "owner", "repo"),
                                     "repository_id").select("owner", "repo", "kind", "subject", "f", "l",
                                                             (F.col("f") == F.col("latest")))))
    assert got == expected and len(got) > 0


def test_stream_event_changes_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    a = Archive(spark, base)
    work = tempfile.mkdtemp(prefix="stream-events-")
    _split(a.event_changes, f"{work}/all", "change_seq", 3, reverse=True)
    inbox = f"{work}/inbox"
    _move_in(f"{work}/all", inbox, ["part-000.parquet"])
    event_changes.run(spark, inbox, f"{work}/out", f"{work}/checkpoint", max_files=1)
    _move_in(f"{work}/all", inbox, ["part-001.parquet", "part-002.parquet"])
    event_changes.run(spark, inbox, f"{work}/out", f"{work}/checkpoint", max_files=1)
    stored_max = a.events.agg(F.max("id")).first()[0]

    def content(df):
        cols = [c for c in schemas.columns("promotion_events") if c != "id"]
        keyed = df.select(F.when(F.col("id") > stored_max, None).otherwise(F.col("id")).alias("id"), *cols)
        return sorted(map(repr, rows_of(keyed)))

    got = content(event_changes.result(spark, base, f"{work}/out", "hollowpine-labs"))
    expected = content(events.apply_event_changes(a.events, a.event_changes, "hollowpine-labs"))
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_ingest_archive_equals_daily_ingest(spark, data_dir, scale):
    from forgepulse.plans.ingest import daily_ingest

    base = os.path.join(data_dir, scale)
    a = Archive(spark, base)
    work = tempfile.mkdtemp(prefix="stream-archive-")
    daily_ingest(spark, base, out_dir=f"{work}/batch")
    batch_dir = os.path.join(work, "batch", "daily_ingest", os.listdir(os.path.join(work, "batch", "daily_ingest"))[0])
    _split(a.landed, f"{work}/all", "id", 3, reverse=True)
    inbox = f"{work}/inbox"
    _move_in(f"{work}/all", inbox, ["part-000.parquet"])
    ingest.run(spark, inbox, f"{work}/out", f"{work}/checkpoint", max_files=1)
    _move_in(f"{work}/all", inbox, ["part-001.parquet", "part-002.parquet"])
    ingest.run(spark, inbox, f"{work}/out", f"{work}/checkpoint", max_files=1)
    ingest.finish(spark, base, f"{work}/out")
    stream_dir = f"{work}/out/archive"
    for table in ("traffic_views_daily.parquet", "traffic_clones_daily.parquet", "popular_paths_snapshot.parquet",
                  "popular_referrers_snapshot.parquet", "repository_metadata_snapshots.parquet",
                  "repository_forks.parquet", "repositories.parquet", "raw_api_responses", "quarantine_rejects",
                  "run_statuses", "collection_runs.parquet"):
        got = spark.read.parquet(os.path.join(stream_dir, table))
        want = spark.read.parquet(os.path.join(batch_dir, table))
        assert sorted(map(repr, rows_of(got.select(*want.columns)))) == sorted(map(repr, rows_of(want))), table
