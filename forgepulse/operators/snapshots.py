"""Popular paths and referrers, and the daily counter snapshots.

Paths and referrers share one implementation over a ``subject`` column. "Latest" always means
the table-wide latest snapshot date, found before any repository filter, so a repository that
missed that day has no latest rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.operators.traffic import registered
from forgepulse.sources.tables import Archive, stored_table

def _named(snap: DataFrame, repositories: DataFrame, repo: str | None = None,
           owner: str | None = None) -> DataFrame:
    """Snapshot rows of registered repositories with ``owner`` and ``repo`` (optionally one name,
    one owner, or both: a name alone matches it under every owner)."""
    return snap.join(registered(repositories, repo, owner), "repository_id")


def latest_rows(snap: DataFrame) -> DataFrame:
    """Rows on the table's latest snapshot date (a scalar subquery, evaluated once)."""
    latest = snap.select(F.max("snapshot_date_utc")).scalar()
    return snap.filter(F.col("snapshot_date_utc") == latest)


def _columns(subject: str) -> list[str]:
    return ["path", "title"] if subject == "path" else ["referrer"]


def _first_rows(rows: DataFrame, order: list, limit: int | None, each: bool) -> DataFrame:
    """The first ``limit`` rows in ``order``; with ``each``, those of every repository, numbered by ``rank``."""
    if each:
        per_repository = Window.partitionBy("owner", "repo").orderBy(*order)
        return rows.withColumn("rank", F.row_number().over(per_repository)).filter(F.col("rank") <= limit)
    out = rows.orderBy(*order)
    return out.limit(limit) if limit else out


def latest_snapshot(snap, repositories, subject: str, repo=None, limit: int | None = 25, owner=None,
                    each: bool = False) -> DataFrame:
    """The strongest subjects on the latest date. Order: count, uniques (desc), repo, owner, subject."""
    rows = _named(latest_rows(snap), repositories, repo, owner)
    out = rows.select("owner", "repo", "snapshot_date_utc", *_columns(subject), "count", "uniques")
    return _first_rows(out, [F.desc("count"), F.desc("uniques"), "repo", "owner", subject], limit, each)


def timeline(snap, repositories, subject: str, repo=None, limit: int | None = 25, owner=None,
             each: bool = False) -> DataFrame:
    """Snapshot rows over all dates, newest and strongest first."""
    rows = _named(snap, repositories, repo, owner)
    out = rows.select("owner", "repo", "snapshot_date_utc", *_columns(subject), "count", "uniques")
    return _first_rows(out, [F.desc("snapshot_date_utc"), F.desc("count"), F.desc("uniques"),
                             "repo", "owner", subject], limit, each)


def source_history(snap: DataFrame, subject: str) -> DataFrame:
    """When each ``subject`` first and last appeared per repository, with peaks and totals.

    Totals add overlapping rolling windows again, as the upstream reports them. The ingest stores this
    per archive (table ``source_history``), so reports needn't read all snapshots.
    """
    return snap.groupBy("repository_id", F.col(subject).alias("subject")).agg(
        F.min("snapshot_date_utc").alias("first_seen_date"),
        F.max("snapshot_date_utc").alias("last_seen_date"),
        F.count_distinct("snapshot_date_utc").alias("days_seen"),
        F.max("count").alias("peak_count"),
        F.max("uniques").alias("peak_uniques"),
        F.sum("count").cast("bigint").alias("total_count"),
        F.sum("uniques").cast("bigint").alias("total_uniques"),
    )


def archived_history(a: Archive, subject: str) -> DataFrame:
    """The ``source_history`` that the ingest stored with the archive, else computed from its snapshots."""
    stored = stored_table(a.spark, a.base_dir, "source_history")
    if stored is not None:
        return stored.filter(F.col("kind") == subject).drop("kind")
    return source_history(a.paths if subject == "path" else a.referrers, subject)


def first_seen(history, repositories, subject: str, repo=None, limit: int | None = 25, owner=None,
               each: bool = False) -> DataFrame:
    """The ``source_history`` of registered repositories, newest arrivals first."""
    out = _named(history, repositories, repo, owner).withColumnRenamed("subject", subject).select(
        "owner", "repo", subject, "first_seen_date", "last_seen_date", "days_seen", "peak_count",
        "peak_uniques", "total_count", "total_uniques")
    return _first_rows(out, [F.desc("first_seen_date"), F.desc("peak_count"), F.desc("total_count"),
                             "repo", "owner", subject], limit, each)


def new_on_latest(history: DataFrame) -> DataFrame:
    """Subjects on the latest date of all that the same repository never had before.

    A subject is new exactly when its first date for the repository is the latest date, so its history
    answers this without an anti-join of latest rows against all others.
    """
    latest = history.select(F.max("last_seen_date")).scalar()
    return history.filter(F.col("first_seen_date") == latest).select(
        "repository_id", "subject", F.col("first_seen_date").alias("snapshot_date_utc"),
        F.col("peak_count").alias("count"), F.col("peak_uniques").alias("uniques"))


def propagation_highlights(referrers, paths, repositories, repo=None, limit: int | None = 25,
                           owner=None, each: bool = False) -> DataFrame:
    """New referrers and paths on each table's latest date, from the ``source_history`` of either; one
    order and limit over both."""
    both = (new_on_latest(referrers).withColumn("highlight_type", F.lit("new_referrer"))
            .unionByName(new_on_latest(paths).withColumn("highlight_type", F.lit("new_path"))))
    out = _named(both, repositories, repo, owner).select(
        "owner", "repo", "highlight_type", "subject", "count", "uniques", "snapshot_date_utc")
    return _first_rows(out, [F.desc("snapshot_date_utc"), F.desc("count"), F.desc("uniques"),
                             "highlight_type", "repo", "owner", "subject"], limit, each)


def top_k_per_repo(referrers, repositories, timeline_k: int = 40, latest_k: int = 20) -> DataFrame:
    """Per repository, its first rows of the referrer timeline and of the latest referrers.

    Ranked with ``row_number`` per repository on unlimited input, so a busy repository never
    crowds out a small one; Spark plans the filter as a per-group limit (``WindowGroupLimit``)
    that also runs before the shuffle.
    """
    rows = _named(referrers, repositories)
    per_repo = Window.partitionBy("repository_id")
    tl = rows.withColumn("rank", F.row_number().over(per_repo.orderBy(
        F.desc("snapshot_date_utc"), F.desc("count"), F.desc("uniques"), "referrer")))
    tl = tl.filter(F.col("rank") <= timeline_k).withColumn("section", F.lit("referrer_timeline"))
    lt = _named(latest_rows(referrers), repositories)
    lt = lt.withColumn("rank", F.row_number().over(per_repo.orderBy(
        F.desc("count"), F.desc("uniques"), "referrer")))
    lt = lt.filter(F.col("rank") <= latest_k).withColumn("section", F.lit("latest_referrers"))
    cols = ["section", "owner", "repo", F.col("rank").cast("int").alias("rank"),
            "snapshot_date_utc", "referrer", "count", "uniques"]
    return tl.select(*cols).unionByName(lt.select(*cols))


METADATA_COUNTERS = ("stargazers_count", "watchers_count", "subscribers_count", "forks_count",
                     "open_issues_count")


def metadata_timeline(metadata, repositories, repo=None, limit: int | None = 25, owner=None,
                      each: bool = False) -> DataFrame:
    rows = _named(metadata, repositories, repo, owner)
    out = rows.select("snapshot_date_utc", "owner", "repo", *METADATA_COUNTERS)
    return _first_rows(out, [F.desc("snapshot_date_utc"), "repo", "owner"], limit, each)


def stargazer_growth(metadata, repositories) -> DataFrame:
    """Change of stars, forks and subscribers since each repository's previous snapshot."""
    rows = _named(metadata, repositories)
    w = Window.partitionBy("repository_id").orderBy("snapshot_date_utc")
    prev = {c: F.lag(c).over(w) for c in ("stargazers_count", "forks_count", "subscribers_count",
                                          "snapshot_date_utc")}
    return rows.select(
        "owner", "repo", "snapshot_date_utc", "stargazers_count",
        (F.col("stargazers_count") - prev["stargazers_count"]).alias("star_delta"),
        (F.col("forks_count") - prev["forks_count"]).alias("fork_delta"),
        (F.col("subscribers_count") - prev["subscribers_count"]).alias("subscriber_delta"),
        F.datediff(F.col("snapshot_date_utc"), prev["snapshot_date_utc"]).cast("int").alias("days_since_previous"),
    )


def dashboard_tables(paths, metadata, repositories, referrer_history, path_history) -> DataFrame:
    """The first rows of six report tables for every repository, so none crowds another out.

    The histories are those of ``source_history``.
    """
    none = F.lit(None).cast("bigint")

    def section(name: str, rows: DataFrame, day: str, subject: str | None, count: str = "count",
                uniques: str = "uniques") -> DataFrame:
        counters = ("stargazers_count", "forks_count", "watchers_count", "open_issues_count")
        figures = [F.lit(None).cast("string"), none, none] if subject is None else map(F.col, (subject, count, uniques))
        return rows.select(
            F.lit(name).alias("section"), "owner", "repo", F.col("rank").cast("int").alias("rank"), F.col(day).alias("day"),
            *[c.alias(n) for c, n in zip(figures, ("subject", "count", "uniques"), strict=True)],
            *[(F.col(c) if subject is None else none).alias(c) for c in counters])

    def seen(history: DataFrame, subject: str) -> DataFrame:
        return section(f"{subject}_first_seen", first_seen(history, repositories, subject, limit=40, each=True),
                       "first_seen_date", subject, "peak_count", "peak_uniques")

    day = "snapshot_date_utc"
    return reduce(DataFrame.unionByName, [
        section("latest_paths", latest_snapshot(paths, repositories, "path", limit=40, each=True), day, "path"),
        section("path_timeline", timeline(paths, repositories, "path", limit=40, each=True), day, "path"),
        section("metadata_timeline", metadata_timeline(metadata, repositories, limit=60, each=True), day, None),
        seen(referrer_history, "referrer"), seen(path_history, "path"),
        section("propagation_highlights",
                propagation_highlights(referrer_history, path_history, repositories, limit=40, each=True), day, "subject")])


def referrer_host_rollup(referrers, repositories) -> DataFrame:
    """Referrers per host, whatever their case, over all repositories and dates.

    Sums per host and date come first, so the last step sees a row per date of even the busiest host.
    """
    rows = _named(referrers, repositories).withColumn("host", F.lower("referrer"))
    days = rows.groupBy("host", "snapshot_date_utc").agg(F.sum("count").alias("count"), F.sum("uniques").alias("uniques"))
    totals = days.groupBy("host").agg(
        F.min("snapshot_date_utc").alias("first_seen_date"), F.max("snapshot_date_utc").alias("last_seen_date"),
        F.count("*").alias("days_seen"), F.max("count").alias("peak_count"),
        F.sum("count").alias("total_count"), F.sum("uniques").alias("total_uniques"))
    spread = rows.groupBy("host").agg(F.count_distinct("referrer").alias("spellings"),
                                      F.count_distinct("repository_id").alias("repositories"))
    return spread.join(totals, "host")
