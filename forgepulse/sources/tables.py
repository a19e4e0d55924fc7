"""Reading the archive: one Parquet table per name under a base directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources import schemas, sinks


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Days in the archive are UTC days and the collector's timestamps are UTC instants; every
    ``to_date`` and ``date_format`` in the engine assumes this zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with the table's explicit schema.

    A table that does not exist yet (a fresh archive has no events or metadata snapshots) reads
    as an empty DataFrame with the right schema instead of failing.
    """
    found = stored_table(spark, base_dir, name)
    return spark.createDataFrame([], schemas.schema(name)) if found is None else found


def stored_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The table as ``read_table`` scans it, or None if the archive has no such table."""
    return sinks.read_if_present(spark, f"{base_dir.rstrip('/')}/{name}.parquet", schemas.schema(name))


class Archive:
    """Lazy handles on the archive tables of one base directory.

    Each property is a scan with an explicit schema; nothing is read until an action runs, so a
    query that touches two tables reads only those two, and only the columns it selects.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        use_utc(spark)
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def landed(self) -> DataFrame:
        return self.table("landed_responses")

    @cached_property
    def runs(self) -> DataFrame:
        return self.table("collection_runs")

    @cached_property
    def repositories(self) -> DataFrame:
        return self.table("repositories")

    @cached_property
    def views(self) -> DataFrame:
        return self.table("traffic_views_daily")

    @cached_property
    def clones(self) -> DataFrame:
        return self.table("traffic_clones_daily")

    @cached_property
    def paths(self) -> DataFrame:
        return self.table("popular_paths_snapshot")

    @cached_property
    def referrers(self) -> DataFrame:
        return self.table("popular_referrers_snapshot")

    @cached_property
    def metadata(self) -> DataFrame:
        return self.table("repository_metadata_snapshots")

    @cached_property
    def forks(self) -> DataFrame:
        return self.table("repository_forks")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("promotion_events")

    @cached_property
    def event_changes(self) -> DataFrame:
        return self.table("event_changes")

    @cached_property
    def tracked_lines(self) -> DataFrame:
        return self.table("tracked_repo_lines")
