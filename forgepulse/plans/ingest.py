"""The ingest job: landed responses in, a new archive and final run statuses out.

Landed responses are staged once, partitioned by endpoint, so that each normaliser scans only its own
partition. Their facts (typed elements of their bodies) are read there, and only these narrow rows are
shuffled. Daily and snapshot facts, by far the most, are stored as they were read; each use of them spreads
them by repository once, together with the stored rows that they meet. ``publish`` turns facts into an archive: it registers unseen repositories, applies renames and
updates attributes; merges views, clones, paths, referrers, counter snapshots and fork edges into new
tables; stores when each path and referrer was first seen; keeps the raw log and the rejects; and gives every open run its final status. Every table is
written to a fresh folder, never over a table that was read.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators import ledger, merge, normalize, registry, responses, snapshots
from forgepulse.operators.facts import SERIES, Facts, counted_facts, ranked_objects, read_facts
from forgepulse.sources import schemas, sinks
from forgepulse.sources.schemas import columns
from forgepulse.sources.tables import Archive, read_table

#: Folder of the merged daily traffic by repository name, beside the published tables.
MERGED_DAILY = "merged_daily"
SNAPSHOTS = {"path": "popular_paths_snapshot", "referrer": "popular_referrers_snapshot"}


def stage(spark: SparkSession, landed: DataFrame, path: str) -> DataFrame:
    """``landed`` written once, a partition per endpoint, and read back."""
    sinks.write_parquet(landed, path, ["endpoint"])
    return spark.read.schema(schemas.schema("landed_responses")).parquet(path)


def new_fork_id(base: int):
    """Id of a new fork edge from its first landed element: response id and list position.

    A body is under 2 GB and a fork in it over 16 bytes, so a position has 27 bits at most.
    """
    return base + F.shiftleft(F.col("_origin.rid").cast("bigint"), 27) + F.col("_origin.pos") + 1


def repositories_table(a: Archive, registered: DataFrame, counted: Facts) -> DataFrame:
    """The registry with current names and attributes. A repository counts as updated when a run last asked for it."""
    attributes = registry.repository_attributes(None, a.repositories, ranked_objects(counted))
    renames = registry.effective_renames(registry.apply_renames(None, a.repositories, counted.objects), registered)
    runs = a.runs.select(F.col("id").alias("run_id"), "collected_at_utc")
    asked = counted.log.filter(F.col("repo").isNotNull()).select("owner", "repo", "run_id").join(runs, "run_id").groupBy(
        "owner", "repo").agg(F.max("collected_at_utc").alias("_asked"))
    return (registered.join(attributes, ["owner", "repo"], "left").join(asked, ["owner", "repo"], "left")
            .join(a.repositories.select("id", F.col("updated_at_utc").alias("_stored")), "id", "left")
            .join(renames.select("id", "new_owner", "new_repo"), "id", "left")
            .withColumn("owner", F.coalesce("new_owner", "owner"))
            .withColumn("repo", F.coalesce("new_repo", "repo"))
            .withColumn("updated_at_utc", F.coalesce("_asked", "_stored", "created_at_utc"))
            .select(*columns("repositories")))


def publish(spark: SparkSession, a: Archive, facts: Facts, out: str) -> DataFrame:
    """Write the archive that ``a`` becomes with ``facts`` under ``out``; return the final run statuses."""
    partitions = responses.repository_partitions(facts.log)
    found = counted_facts(facts, partitions)
    series = {kind: getattr(found, kind) for kind in SERIES}
    steps = {kind: (lambda df=df: df.checkpoint(eager=True)) for kind, df in found.items().items() if kind not in ("log", *SERIES)}
    steps["registry"] = lambda: sinks.materialize(registry.register_repositories(facts.log, a.repositories, a.runs),
                                                  spark, f"{out}/repository_registry")
    done = sinks.run_concurrently(steps)
    registered = done.pop("registry")
    found = Facts(log=facts.log, **series, **done)
    ids = registered.select(F.col("id").alias("repository_id"), "owner", "repo")

    # Merged rows are stored before they are written by day: finding the ranges of days reads them twice.
    daily = merge.merge_daily_traffic(None, a.repositories, a.views, a.clones, lineage=True, elements=found.daily,
                                      partitions=partitions)
    snaps = merge.merge_popular_snapshots(None, a.repositories, a.paths, a.referrers, lineage=True,
                                          path_elements=found.paths, referrer_elements=found.referrers,
                                          partitions=partitions)
    meta = merge.merge_metadata(None, a.repositories, a.metadata, found.metadata)
    merged = sinks.run_concurrently({
        "daily": lambda: sinks.materialize(daily, spark, f"{out}/{MERGED_DAILY}").join(ids, ["owner", "repo"]).checkpoint(eager=True),
        "snaps": lambda: sinks.materialize(snaps.join(ids, ["owner", "repo"]), spark, f"{out}/merged_snapshots"),
        "meta": lambda: meta.join(ids, ["owner", "repo"]).checkpoint(eager=True)})
    by_day = {table: merged["daily"].filter(F.col("kind") == kind) for kind, table in merge.KINDS.items()}
    for kind, table in SNAPSHOTS.items():
        by_day[table] = merged["snaps"].filter(F.col("kind") == kind).withColumnRenamed("subject", kind)
    by_day["repository_metadata_snapshots"] = merged["meta"]
    writes = {table: (lambda rows=rows, table=table: sinks.write_by_day(rows.select(*columns(table)), f"{out}/{table}.parquet"))
              for table, rows in by_day.items()}

    histories = [snapshots.source_history(by_day[table], kind).withColumn("kind", F.lit(kind)) for kind, table in SNAPSHOTS.items()]
    history = histories[0].unionByName(histories[1]).select(*columns("source_history"))
    forks = merge.merge_forks(None, a.repositories, a.forks, with_origin=True, elements=found.forks).join(ids, ["owner", "repo"])
    base = a.forks.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    forks = forks.join(a.forks.select("repository_id", "fork_full_name", "id"), ["repository_id", "fork_full_name"],
                       "left").withColumn("id", F.coalesce("id", new_fork_id(base)))
    raw = responses.archive_responses(facts.log).withColumn("fetch_date", F.to_date("fetched_at_utc"))
    rejects = normalize.quarantine_rejects(None, [facts.daily, facts.paths, facts.referrers, facts.forks, facts.metadata])
    statuses = ledger.run_statuses(facts.log, a.runs, a.repositories, a.views, a.clones, found.daily, found.forks, partitions)
    writes |= {
        "history": lambda: sinks.write_parquet(history, f"{out}/source_history.parquet"),
        "raw": lambda: sinks.write_parquet(raw, f"{out}/raw_api_responses", ["fetch_date"]),
        "rejects": lambda: sinks.write_parquet(rejects, f"{out}/quarantine_rejects"),
        "repositories": lambda: sinks.write_parquet(repositories_table(a, registered, found), f"{out}/repositories.parquet"),
        "forks": lambda: sinks.write_parquet(forks.select(*columns("repository_forks")), f"{out}/repository_forks.parquet"),
        "statuses": lambda: sinks.materialize(statuses, spark, f"{out}/run_statuses"),
    }
    statuses = sinks.run_concurrently(writes)["statuses"]
    runs = (a.runs.join(statuses.select(F.col("run_id").alias("id"), F.col("status").alias("_final")), "id", "left")
            .withColumn("status", F.coalesce("_final", "status")))
    sinks.write_parquet(runs.select(*columns("collection_runs")), f"{out}/collection_runs.parquet")
    return statuses


def daily_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every landed response into a new archive; return the final status of each open run."""
    a = Archive(spark, base_dir)
    out = sinks.fresh_location(spark, "daily_ingest", out_dir)
    landed = stage(spark, read_table(spark, base_dir, "landed_responses"), f"{out}/staged_responses")
    facts = read_facts(landed)
    stored = sinks.run_concurrently({kind: (lambda kind=kind: sinks.materialize(getattr(facts, kind), spark, f"{out}/facts/{kind}"))
                                     for kind in SERIES})
    return publish(spark, a, replace(facts, **stored), out)
