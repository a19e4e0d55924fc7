"""The report job: seventeen sections over the archive, exported as JSON datasets.

Each section is a lazy plan from ``forgepulse.plans.dashboard``; the job writes each one as a
JSON dataset (sorted keys, explicit nulls) plus a one-row header, and returns the row count of
every section read back from what was written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators import catalog, events, responses, snapshots, traffic
from forgepulse.plans import settings
from forgepulse.sources import sinks
from forgepulse.sources.tables import Archive

SECTIONS = ("latest_run", "history_bounds", "repositories", "totals_by_repo", "daily_series",
            "latest_popular_paths", "latest_popular_referrers", "promotion_events", "recent_failures",
            "referrer_timeline", "path_timeline", "metadata_timeline", "referrer_first_seen",
            "path_first_seen", "propagation_highlights", "repository_stars", "repository_forks")


#: Sections that depend on the repository.
REPOSITORY_SECTIONS = ("daily_series", "latest_popular_paths", "latest_popular_referrers", "promotion_events",
                       "referrer_timeline", "path_timeline", "metadata_timeline", "referrer_first_seen",
                       "path_first_seen", "propagation_highlights", "repository_forks")


def sections(a: Archive, as_of, days: int, limit: int, repo: str | None = None,
             each: bool = False) -> dict[str, DataFrame]:
    """The report's sections as lazy DataFrames. With ``repo``, the repository-wide sections are
    empty and latest run, history bounds and stars stay unfiltered. With ``each``, limits apply to
    every repository on its own."""
    if days < 1 or limit < 1:
        raise ValueError("days and limit must be at least 1")
    r, v, c = a.repositories, a.views, a.clones
    raw = responses.archive_responses(a.landed)
    out = {
        "latest_run": catalog.latest_run(a.runs),
        "history_bounds": traffic.history_bounds(v, c),
        "repositories": traffic.repository_inventory(r, v, c, as_of, days),
        "totals_by_repo": traffic.totals_by_repo(r, v, c, as_of, days),
        "daily_series": traffic.daily_series(r, v, c, as_of, days, repo),
        "latest_popular_paths": snapshots.latest_snapshot(a.paths, r, "path", repo, limit, each=each),
        "latest_popular_referrers": snapshots.latest_snapshot(a.referrers, r, "referrer", repo, limit, each=each),
        "promotion_events": events.list_events(a.events, None, repo, None),
        "recent_failures": responses.recent_failures(raw, a.runs, limit),
        "referrer_timeline": snapshots.timeline(a.referrers, r, "referrer", repo, limit, each=each),
        "path_timeline": snapshots.timeline(a.paths, r, "path", repo, limit, each=each),
        "metadata_timeline": snapshots.metadata_timeline(a.metadata, r, repo, limit, each=each),
        "referrer_first_seen": snapshots.first_seen(snapshots.archived_history(a, "referrer"), r, "referrer", repo, limit, each=each),
        "path_first_seen": snapshots.first_seen(snapshots.archived_history(a, "path"), r, "path", repo, limit, each=each),
        "propagation_highlights": snapshots.propagation_highlights(snapshots.archived_history(a, "referrer"), snapshots.archived_history(a, "path"), r, repo, limit, each=each),
        "repository_stars": catalog.repository_stars(r),
        "repository_forks": catalog.repository_fork_list(a.forks, r, repo),
    }
    if repo is not None:
        for name in ("repositories", "totals_by_repo", "recent_failures"):
            out[name] = out[name].limit(0)
    return out


def export_report(spark: SparkSession, a: Archive, out: str, as_of, days: int, limit: int,
                  repo: str | None, source: str) -> DataFrame:
    parts = sections(a, as_of, days, limit, repo)
    header = spark.createDataFrame(
        [(dt.datetime.now(dt.timezone.utc).replace(microsecond=0).isoformat(), source,
          "repo" if repo is not None else "summary", repo, days)],
        "generated_at_utc string, source string, scope string, repo string, window_days int")
    sinks.write_json_dataset(header, f"{out}/header")

    def export(name: str) -> int:
        # The row count is observed while the dataset is written: no second pass over it.
        seen = Observation(name)
        sinks.write_json_dataset(parts[name].observe(seen, F.count(F.lit(1)).alias("rows")), f"{out}/{name}")
        return seen.get["rows"]

    counts = sinks.run_concurrently({name: (lambda name=name: export(name)) for name in SECTIONS})
    return spark.createDataFrame([(name, int(counts[name])) for name in SECTIONS],
                                 "section string, row_count bigint")


def summary_report(spark: SparkSession, base_dir: str, as_of=None, days: int = settings.WINDOW_DAYS,
                   limit: int = settings.REPORT_LIMIT, out_dir: str | None = None) -> DataFrame:
    a = Archive(spark, base_dir)
    as_of = as_of or traffic.latest_day(a.views, a.clones)
    out = sinks.fresh_location(spark, "summary_report", out_dir)
    return export_report(spark, a, out, as_of, days, limit, None, base_dir)


def repo_report(spark: SparkSession, base_dir: str, repo: str | None = None, as_of=None,
                days: int = settings.WINDOW_DAYS, limit: int = settings.REPORT_LIMIT,
                out_dir: str | None = None) -> DataFrame:
    """The report for one repository name (all owners of that name); by default the name of the
    first registered repository."""
    a = Archive(spark, base_dir)
    if repo is None:
        first = a.repositories.orderBy("id").select("repo").first()
        repo = first["repo"] if first else ""
    as_of = as_of or traffic.latest_day(a.views, a.clones)
    out = sinks.fresh_location(spark, "repo_report", out_dir)
    return export_report(spark, a, out, as_of, days, limit, repo, base_dir)


def repository_reports(spark: SparkSession, base_dir: str, as_of=None, days: int = settings.WINDOW_DAYS,
                       limit: int = settings.REPORT_LIMIT, out_dir: str | None = None) -> DataFrame:
    """The report of every registered repository in one job; returns the rows of each one's sections.

    A section is one JSON dataset whose rows carry ``owner`` and ``repo``, so a repository's report is
    a filter on both. Sections that hold for all repositories are written once, headers per repository.
    """
    a = Archive(spark, base_dir)
    as_of = as_of or traffic.latest_day(a.views, a.clones)
    parts = sections(a, as_of, days, limit, each=True)
    parts["promotion_events"] = parts["promotion_events"].join(a.repositories, ["owner", "repo"], "left_semi")
    parts = {name: parts[name].drop("rank") for name in
             (*REPOSITORY_SECTIONS, "latest_run", "history_bounds", "repository_stars")}
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0).isoformat()
    parts["header"] = a.repositories.select(
        F.lit(now).alias("generated_at_utc"), F.lit(base_dir).alias("source"), F.lit("repo").alias("scope"), "owner",
        "repo", F.lit(days).alias("window_days"))
    out = sinks.fresh_location(spark, "repository_reports", out_dir)
    sinks.run_concurrently({name: (lambda df=df, name=name: sinks.write_json_dataset(df, f"{out}/{name}"))
                            for name, df in parts.items()})
    written = reduce(DataFrame.unionByName, [
        spark.read.schema("owner string, repo string").json(f"{out}/{name}").withColumn("section", F.lit(name))
        for name in REPOSITORY_SECTIONS])
    counts = written.groupBy("owner", "repo", "section").agg(F.count("*").alias("row_count"))
    every = a.repositories.select("owner", "repo", F.explode(F.array(*map(F.lit, REPOSITORY_SECTIONS))).alias("section"))
    return every.join(counts, ["owner", "repo", "section"], "left").select(
        "owner", "repo", "section", F.coalesce("row_count", F.lit(0)).alias("row_count"))
