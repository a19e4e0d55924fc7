"""Explicit schemas of the archive tables and of the raw inputs.

Every table is read with one of these schemas, never inferred, so that a missing or extra column is
caught at the scan and Parquet column pruning works from the first plan.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

LINEAGE = "source_run_id BIGINT, updated_at_utc TIMESTAMP"

REPOSITORY_ATTRIBUTES = (
    "upstream_id BIGINT, full_name STRING, private BOOLEAN, fork BOOLEAN, archived BOOLEAN, "
    "disabled BOOLEAN, default_branch STRING, html_url STRING, pushed_at TIMESTAMP, "
    "upstream_updated_at TIMESTAMP, stargazers_count BIGINT, watchers_count BIGINT, "
    "subscribers_count BIGINT, forks_count BIGINT"
)

EVENT_FIELDS = (
    "event_time_utc", "owner", "repo", "event_type", "platform", "location", "url", "title",
    "notes", "framework", "trail_days",
)

DDL = {
    "landed_responses": (
        "id BIGINT, run_id BIGINT, owner STRING, repo STRING, endpoint STRING, url STRING, "
        "status_code INT, body STRING, transport_error STRING, fetched_at_utc TIMESTAMP"
    ),
    "collection_runs": (
        "id BIGINT, run_uuid STRING, collected_at_utc TIMESTAMP, owner STRING, dry_run BOOLEAN, "
        "status STRING, created_at_utc TIMESTAMP"
    ),
    "repositories": (
        f"id BIGINT, owner STRING, repo STRING, {REPOSITORY_ATTRIBUTES}, "
        "created_at_utc TIMESTAMP, updated_at_utc TIMESTAMP"
    ),
    "traffic_views_daily": f"repository_id BIGINT, day_utc DATE, count BIGINT, uniques BIGINT, {LINEAGE}",
    "traffic_clones_daily": f"repository_id BIGINT, day_utc DATE, count BIGINT, uniques BIGINT, {LINEAGE}",
    "popular_paths_snapshot": (
        "repository_id BIGINT, snapshot_date_utc DATE, path STRING, title STRING, count BIGINT, "
        f"uniques BIGINT, {LINEAGE}"
    ),
    "popular_referrers_snapshot": (
        "repository_id BIGINT, snapshot_date_utc DATE, referrer STRING, count BIGINT, "
        f"uniques BIGINT, {LINEAGE}"
    ),
    "source_history": (
        "kind STRING, repository_id BIGINT, subject STRING, first_seen_date DATE, last_seen_date DATE, days_seen BIGINT, "
        "peak_count BIGINT, peak_uniques BIGINT, total_count BIGINT, total_uniques BIGINT"
    ),
    "repository_metadata_snapshots": (
        "repository_id BIGINT, snapshot_date_utc DATE, stargazers_count BIGINT, "
        "watchers_count BIGINT, subscribers_count BIGINT, forks_count BIGINT, "
        f"open_issues_count BIGINT, {LINEAGE}"
    ),
    "repository_forks": (
        "id BIGINT, repository_id BIGINT, fork_full_name STRING, fork_owner STRING, "
        "fork_repo STRING, fork_created_at TIMESTAMP, default_branch STRING, html_url STRING, "
        "pushed_at TIMESTAMP, stargazers_count BIGINT, collected_at_utc TIMESTAMP"
    ),
    "promotion_events": (
        "id BIGINT, event_time_utc STRING, owner STRING, repo STRING, event_type STRING, "
        "platform STRING, location STRING, url STRING, title STRING, notes STRING, "
        "framework STRING, trail_days INT, created_at_utc TIMESTAMP, updated_at_utc TIMESTAMP"
    ),
    "event_changes": (
        "change_seq BIGINT, submitted_at_utc TIMESTAMP, op STRING, id STRING, "
        "event_time_utc STRING, owner STRING, repo STRING, event_type STRING, platform STRING, "
        "location STRING, url STRING, title STRING, notes STRING, framework STRING, "
        "trail_days STRING"
    ),
    "tracked_repo_lines": "line_id BIGINT, owner STRING, line_no INT, raw_line STRING",
}

# Late runs of a day and their responses come as tables of their own, in the same form.
DDL |= {"catchup_responses": DDL["landed_responses"], "catchup_runs": DDL["collection_runs"]}

ARCHIVE_TABLES = tuple(DDL)


def schema(name: str) -> StructType:
    """The ``StructType`` of an archive table or raw input."""
    return StructType.fromDDL(DDL[name])


def columns(name: str) -> list[str]:
    return [f.name for f in schema(name).fields]
