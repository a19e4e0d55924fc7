"""Promotion-event edit jobs: validate a batch of changes, apply it, write the new table.

The old events table is never modified; every job writes the new table to a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import events
from forgepulse.plans import settings
from forgepulse.sources import sinks
from forgepulse.sources.tables import Archive


def validate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.validate_events(Archive(spark, base_dir).event_changes)


def insert_events(spark: SparkSession, base_dir: str, default_owner: str = settings.DEFAULT_OWNER) -> DataFrame:
    a = Archive(spark, base_dir)
    return events.insert_events(a.events, a.event_changes, default_owner)


def patch_events(spark: SparkSession, base_dir: str, default_owner: str = settings.DEFAULT_OWNER) -> DataFrame:
    a = Archive(spark, base_dir)
    return events.patch_events(a.events, a.event_changes, default_owner)


def upsert_events(spark: SparkSession, base_dir: str, default_owner: str = settings.DEFAULT_OWNER) -> DataFrame:
    a = Archive(spark, base_dir)
    return events.upsert_events(a.events, a.event_changes, default_owner)


def delete_events(spark: SparkSession, base_dir: str, default_owner: str = settings.DEFAULT_OWNER,
                  out_dir: str | None = None) -> DataFrame:
    """Hard-delete events; writes the remaining events and reports whether each target existed."""
    a = Archive(spark, base_dir)
    table, report = events.delete_events(a.events, a.event_changes, default_owner)
    out = sinks.fresh_location(spark, "delete_events", out_dir)
    sinks.write_parquet(table, f"{out}/promotion_events.parquet")
    return sinks.materialize(report, spark, f"{out}/report")


def apply_event_changes(spark: SparkSession, base_dir: str, default_owner: str = settings.DEFAULT_OWNER,
                        out_dir: str | None = None) -> DataFrame:
    """The events table after all valid changes, written to a fresh location."""
    a = Archive(spark, base_dir)
    table = events.apply_event_changes(a.events, a.event_changes, default_owner)
    return sinks.materialize(table, spark,
                             f"{sinks.fresh_location(spark, 'promotion_events', out_dir)}/promotion_events.parquet")


def event_edit_job(spark: SparkSession, base_dir: str, default_owner: str = settings.DEFAULT_OWNER,
                   out_dir: str | None = None) -> DataFrame:
    """Validate and apply a batch of changes; write rejects, the new table and outcomes."""
    a = Archive(spark, base_dir)
    out = sinks.fresh_location(spark, "event_edit_job", out_dir)
    sinks.write_parquet(events.cleaned_changes(a.event_changes).filter("reject_reason is not null")
                        .select("change_seq", "op", "id_text", "reject_reason"), f"{out}/rejected_changes")
    table, outcomes = events.edit_outcomes(a.events, a.event_changes, default_owner)
    sinks.write_parquet(table, f"{out}/promotion_events.parquet")
    return sinks.materialize(outcomes, spark, f"{out}/outcomes")
