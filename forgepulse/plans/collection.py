"""Jobs over the landed API responses: audit, normalisation, merges and the repository registry.

Jobs that produce a table write it to a fresh folder (see ``forgepulse.sources.sinks``) and
return what they wrote, read back, so the returned DataFrame starts from a durable table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators import audit, discovery, history, ledger, merge, normalize, registry, responses
from forgepulse.sources import sinks
from forgepulse.sources.schemas import columns
from forgepulse.sources.tables import Archive


def classify_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.classify_responses(Archive(spark, base_dir).landed)


def archive_responses(spark: SparkSession, base_dir: str, raw_log_dir: str | None = None) -> DataFrame:
    """Merge the landed responses into the raw log, partitioned by fetch date.

    Only the dates of these responses, and of earlier attempts at their requests, are written again.
    """
    new = responses.log_entries(Archive(spark, base_dir).landed)
    path = raw_log_dir or sinks.fresh_location(spark, "raw_api_responses")
    stored = sinks.read_if_present(spark, path, new.schema)
    if stored is None:
        sinks.write_parquet(new, path, ["fetch_date"])
    else:
        new = new.checkpoint()
        dates = new.select("fetch_date").union(
            stored.join(new.select(*responses.REQUEST_KEY), [*responses.REQUEST_KEY], "left_semi").select("fetch_date")).distinct()
        touched = stored.filter(F.col("fetch_date").isin([r["fetch_date"] for r in dates.collect()]))
        sinks.replace_partitions(responses.merge_log(touched, new).checkpoint(), path, ["fetch_date"])
    return spark.read.schema(new.schema).parquet(path).filter("not superseded").select(*responses.RAW_LOG_COLUMNS)


def endpoint_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.endpoint_failure_rates(
        responses.archive_responses(Archive(spark, base_dir).landed))


def recent_failures(spark: SparkSession, base_dir: str, limit: int = 25) -> DataFrame:
    a = Archive(spark, base_dir)
    return responses.recent_failures(responses.archive_responses(a.landed), a.runs, limit)


def discover_repositories(spark: SparkSession, base_dir: str) -> DataFrame:
    return discovery.discover_repositories(Archive(spark, base_dir).landed)


def discovery_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return discovery.discovery_snapshots(Archive(spark, base_dir).landed)


def collection_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return discovery.collection_worklist(a.landed, a.tracked_lines)


def collection_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return discovery.collection_coverage(a.landed, a.tracked_lines)


def listing_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return discovery.listing_changes(a.landed, a.runs)


def normalize_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.normalize_views(Archive(spark, base_dir).landed)


def normalize_clones(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.normalize_clones(Archive(spark, base_dir).landed)


def normalize_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.normalize_paths(Archive(spark, base_dir).landed)


def normalize_referrers(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.normalize_referrers(Archive(spark, base_dir).landed)


def normalize_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.normalize_metadata(Archive(spark, base_dir).landed)


def normalize_forks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fork lists merged into the stored fork edges."""
    a = Archive(spark, base_dir)
    return merge.merge_forks(a.landed, a.repositories, a.forks)


def quarantine_rejects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unreadable elements and responses, written to their own table."""
    rejects = normalize.quarantine_rejects(Archive(spark, base_dir).landed)
    return sinks.materialize(rejects, spark, sinks.fresh_location(spark, "quarantine_rejects", out_dir))


def detect_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return merge.detect_changes(a.landed, a.repositories, a.views, a.clones)


def restatement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restatement audit; the daily elements are parsed once and checkpointed for its two uses."""
    a = Archive(spark, base_dir)
    elements = normalize.daily_elements(a.landed).checkpoint(eager=True)
    return merge.restatement_summary(a.landed, a.repositories, a.views, a.clones, elements)


def _ids(registry_rows: DataFrame) -> DataFrame:
    return registry_rows.select(F.col("id").alias("repository_id"), "owner", "repo")


def merge_daily_traffic(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge landed views and clones into new daily tables (with lineage columns)."""
    a = Archive(spark, base_dir)
    out = sinks.fresh_location(spark, "merge_daily_traffic", out_dir)
    merged = sinks.materialize(
        merge.merge_daily_traffic(a.landed, a.repositories, a.views, a.clones, lineage=True),
        spark, f"{out}/merged")
    ids = _ids(registry.register_repositories(a.landed, a.repositories, a.runs))
    writes = {}
    for kind, table in merge.KINDS.items():
        rows = merged.filter(F.col("kind") == kind).join(ids, ["owner", "repo"]).select(
            "repository_id", "day_utc", "count", "uniques", "source_run_id", "updated_at_utc")
        writes[table] = lambda rows=rows, table=table: sinks.write_parquet(rows, f"{out}/{table}.parquet")
    sinks.run_concurrently(writes)
    return merged.drop("updated_at_utc")


def merge_popular_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge landed paths and referrers (and counter snapshots) into new snapshot tables."""
    a = Archive(spark, base_dir)
    out = sinks.fresh_location(spark, "merge_popular_snapshots", out_dir)
    merged = sinks.materialize(
        merge.merge_popular_snapshots(a.landed, a.repositories, a.paths, a.referrers, lineage=True),
        spark, f"{out}/merged")
    ids = _ids(registry.register_repositories(a.landed, a.repositories, a.runs))
    for kind, table, subject in (("path", "popular_paths_snapshot", "path"),
                                 ("referrer", "popular_referrers_snapshot", "referrer")):
        extra = ["title"] if kind == "path" else []
        rows = merged.filter(F.col("kind") == kind).join(ids, ["owner", "repo"]).select(
            "repository_id", "snapshot_date_utc", F.col("subject").alias(subject), *extra,
            "count", "uniques", "source_run_id", "updated_at_utc")
        sinks.write_parquet(rows, f"{out}/{table}.parquet")
    meta = merge.merge_metadata(a.landed, a.repositories, a.metadata).join(ids, ["owner", "repo"])
    sinks.write_parquet(meta.select("repository_id", "snapshot_date_utc", *merge.METADATA_VALUES),
                        f"{out}/repository_metadata_snapshots.parquet")
    return merged.drop("updated_at_utc")


def register_repositories(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register requested names and persist the assigned ids, so a replay keeps them."""
    a = Archive(spark, base_dir)
    rows = registry.register_repositories(a.landed, a.repositories, a.runs)
    return sinks.materialize(rows, spark, sinks.fresh_location(spark, "repository_registry", out_dir))


def repository_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return registry.repository_attributes(a.landed, a.repositories)


def apply_renames(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return registry.apply_renames(a.landed, a.repositories)


def backfill_metadata(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose each repository's rebuild source, then rebuild attributes and apply renames from it.

    Writes the rebuilt repositories table; returns the chosen source per repository.
    """
    a = Archive(spark, base_dir)
    out = sinks.fresh_location(spark, "backfill_metadata", out_dir)
    chosen = sinks.materialize(registry.backfill_sources(a.landed, a.repositories), spark, f"{out}/sources")
    rebuilt = chosen.filter(F.col("source") != "error")
    repos = a.repositories
    table = (repos.join(rebuilt.select("owner", "repo", "reported_owner", "reported_name", F.lit(True).alias("_rebuilt"),
                                       *[F.col(c).alias(f"_n_{c}") for c in registry.ATTRIBUTES]),
                        ["owner", "repo"], "left")
             .select("id", "owner", "repo", *[
                 F.when(F.col("_rebuilt"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
                 for c in registry.ATTRIBUTES], "created_at_utc", "updated_at_utc", "reported_owner", "reported_name"))
    proposals = table.filter(F.col("reported_owner").isNotNull() & F.col("reported_name").isNotNull()).select(
        "id", F.col("reported_owner").alias("_owner"), F.col("reported_name").alias("_repo"))
    renames = registry.effective_renames(registry.rename_outcomes(table, proposals), table)
    table = (table.join(renames, "id", "left")
             .withColumn("owner", F.coalesce("new_owner", "owner")).withColumn("repo", F.coalesce("new_repo", "repo")))
    sinks.write_parquet(table.select(*columns("repositories")), f"{out}/repositories.parquet")
    return chosen.select("owner", "repo", "source", "source_id", "upstream_id")


def rename_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.rename_history(Archive(spark, base_dir).landed)


def run_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return ledger.run_ledger(a.landed, a.runs, a.repositories, a.views, a.clones)


def registry_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deleted, renamed, re-created and unregistered repositories, by each owner's latest listing."""
    a = Archive(spark, base_dir)
    landed = a.landed.unionByName(a.table("catchup_responses"))
    return registry.reconcile(discovery.discover_repositories(landed).checkpoint(eager=True), a.repositories)


def archive_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the archive's keys and references; the offending rows are written by table and check."""
    a = Archive(spark, base_dir)
    tables = {name: a.table(name) for name in audit.KEYS}
    out = sinks.fresh_location(spark, "archive_audit", out_dir)
    return audit.audit_counts(tables, sinks.materialize(audit.offending_rows(tables), spark, out))


def continuous_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one daily history per upstream repository across its renames, views and clones together.

    Writes whose name never had a known upstream id are set aside in ``unplaced``.
    """
    a = Archive(spark, base_dir)
    out = sinks.fresh_location(spark, "continuous_history", out_dir)
    writes = history.identified_writes(a.landed, a.repositories, a.views, a.clones).checkpoint()
    unplaced = writes.filter(F.col("upstream_id").isNull()).drop("upstream_id", "rank")
    sinks.write_parquet(unplaced, f"{out}/unplaced")
    return sinks.materialize(history.continuous_history(writes), spark, f"{out}/history")


def history_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which days of each repository's traffic history are final, partial or uncovered."""
    a = Archive(spark, base_dir)
    landed = a.landed.unionByName(a.table("catchup_responses"))
    return history.history_coverage(landed, a.repositories, a.runs, a.views, a.clones)
