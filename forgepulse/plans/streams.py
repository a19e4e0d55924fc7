"""Streaming jobs over an archive directory: each runs its stream to completion and returns the
final result. Output and checkpoints go to a fresh folder under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.plans import settings
from forgepulse.sources import sinks
from forgepulse.sources.tables import Archive
from forgepulse.streaming import daily_traffic, event_changes, first_seen, ingest, run_ledger


def _path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_first_seen(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = sinks.fresh_location(spark, "stream_first_seen", out_dir)
    first_seen.run(spark, _path(base_dir, "popular_referrers_snapshot"),
                   _path(base_dir, "popular_paths_snapshot"), f"{out}/state", f"{out}/checkpoint")
    return first_seen.result(spark, f"{out}/state", Archive(spark, base_dir).repositories)


def stream_daily_traffic(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = sinks.fresh_location(spark, "stream_daily_traffic", out_dir)
    daily_traffic.run(spark, _path(base_dir, "landed_responses"), f"{out}/state", f"{out}/checkpoint")
    return daily_traffic.result(spark, f"{out}/state")


def stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = sinks.fresh_location(spark, "stream_ingest", out_dir)
    ingest.run(spark, _path(base_dir, "landed_responses"), out, f"{out}/checkpoint")
    ingest.finish(spark, base_dir, out)
    return ingest.published_daily(spark, out)


def stream_event_changes(spark: SparkSession, base_dir: str, default_owner: str = settings.DEFAULT_OWNER,
                         out_dir: str | None = None) -> DataFrame:
    out = sinks.fresh_location(spark, "stream_event_changes", out_dir)
    event_changes.run(spark, _path(base_dir, "event_changes"), out, f"{out}/checkpoint")
    return event_changes.result(spark, base_dir, out, default_owner)


def stream_run_ledger(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The status of every run, late runs included, from both tables of responses read as one stream."""
    a = Archive(spark, base_dir)
    out = sinks.fresh_location(spark, "stream_run_ledger", out_dir)
    runs = a.runs.unionByName(a.table("catchup_runs"))
    landed = [_path(base_dir, name) for name in ("landed_responses", "catchup_responses")]
    run_ledger.run(spark, a, runs, landed, out, f"{out}/checkpoint")
    return run_ledger.result(spark, a, runs, out)
