"""Dashboard and report queries over the stored archive, one function per dataset.

Windowed queries take ``as_of``; by default it is the archive's latest stored traffic day, so a
report over a finished archive is reproducible instead of depending on the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import catalog, events, growth, promotion, sketches, snapshots, traffic
from forgepulse.plans import settings
from forgepulse.sources.tables import Archive


def _as_of(a: Archive, as_of):
    return as_of or traffic.latest_day(a.views, a.clones)


def latest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.latest_run(Archive(spark, base_dir).runs)


def history_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.history_bounds(a.views, a.clones)


def repository_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.repository_catalog(Archive(spark, base_dir).repositories)


def repository_inventory(spark: SparkSession, base_dir: str, as_of=None,
                         days: int = settings.WINDOW_DAYS) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.repository_inventory(a.repositories, a.views, a.clones, _as_of(a, as_of), days)


def totals_by_repo(spark: SparkSession, base_dir: str, as_of=None,
                   days: int = settings.WINDOW_DAYS) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.totals_by_repo(a.repositories, a.views, a.clones, _as_of(a, as_of), days)


def owner_totals(spark: SparkSession, base_dir: str, as_of=None,
                 days: int = settings.WINDOW_DAYS) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.owner_totals(a.repositories, a.views, a.clones, _as_of(a, as_of), days)


def daily_series(spark: SparkSession, base_dir: str, as_of=None, days: int = settings.WINDOW_DAYS,
                 repo: str | None = None, owner=None) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.daily_series(a.repositories, a.views, a.clones, _as_of(a, as_of), days, repo, owner)


def latest_paths(spark: SparkSession, base_dir: str, repo=None, limit=settings.REPORT_LIMIT, owner=None) -> DataFrame:
    a = Archive(spark, base_dir)
    return snapshots.latest_snapshot(a.paths, a.repositories, "path", repo, limit, owner)


def latest_referrers(spark: SparkSession, base_dir: str, repo=None, limit=settings.REPORT_LIMIT, owner=None) -> DataFrame:
    a = Archive(spark, base_dir)
    return snapshots.latest_snapshot(a.referrers, a.repositories, "referrer", repo, limit, owner)


def promotion_event_list(spark: SparkSession, base_dir: str, repo=None, limit=None) -> DataFrame:
    return events.list_events(Archive(spark, base_dir).events, None, repo, limit)


def list_events(spark: SparkSession, base_dir: str, owner=settings.DEFAULT_OWNER, repo=None,
                limit=settings.EVENT_LIST_LIMIT) -> DataFrame:
    return events.list_events(Archive(spark, base_dir).events, owner, repo, limit)


def referrer_timeline(spark: SparkSession, base_dir: str, repo=None, limit=settings.REPORT_LIMIT, owner=None) -> DataFrame:
    a = Archive(spark, base_dir)
    return snapshots.timeline(a.referrers, a.repositories, "referrer", repo, limit, owner)


def path_timeline(spark: SparkSession, base_dir: str, repo=None, limit=settings.REPORT_LIMIT, owner=None) -> DataFrame:
    a = Archive(spark, base_dir)
    return snapshots.timeline(a.paths, a.repositories, "path", repo, limit, owner)


def metadata_timeline(spark: SparkSession, base_dir: str, repo=None, limit=settings.REPORT_LIMIT, owner=None) -> DataFrame:
    a = Archive(spark, base_dir)
    return snapshots.metadata_timeline(a.metadata, a.repositories, repo, limit, owner)


def referrer_first_seen(spark: SparkSession, base_dir: str, repo=None, limit=settings.REPORT_LIMIT, owner=None) -> DataFrame:
    a = Archive(spark, base_dir)
    return snapshots.first_seen(snapshots.archived_history(a, "referrer"), a.repositories, "referrer", repo, limit, owner)


def path_first_seen(spark: SparkSession, base_dir: str, repo=None, limit=settings.REPORT_LIMIT, owner=None) -> DataFrame:
    a = Archive(spark, base_dir)
    return snapshots.first_seen(snapshots.archived_history(a, "path"), a.repositories, "path", repo, limit, owner)


def propagation_highlights(spark: SparkSession, base_dir: str, repo=None,
                           limit=settings.REPORT_LIMIT, owner=None) -> DataFrame:
    a = Archive(spark, base_dir)
    return snapshots.propagation_highlights(snapshots.archived_history(a, "referrer"), snapshots.archived_history(a, "path"), a.repositories, repo, limit, owner)


def top_k_per_repo(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return snapshots.top_k_per_repo(a.referrers, a.repositories)


def stargazer_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return snapshots.stargazer_growth(a.metadata, a.repositories)


def repository_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.repository_stars(Archive(spark, base_dir).repositories)


def repository_fork_list(spark: SparkSession, base_dir: str, repo=None, owner=None) -> DataFrame:
    a = Archive(spark, base_dir)
    return catalog.repository_fork_list(a.forks, a.repositories, repo, owner)


def fork_links(spark: SparkSession, base_dir: str, site: str = settings.SITE) -> DataFrame:
    a = Archive(spark, base_dir)
    return catalog.fork_links(a.forks, a.repositories, site).drop("pushed_at")


def fork_tree(spark: SparkSession, base_dir: str, site: str = settings.SITE) -> DataFrame:
    a = Archive(spark, base_dir)
    return catalog.fork_tree(a.forks, a.repositories, site)


def fork_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return catalog.fork_lineage(a.forks, a.repositories)


def trailing_window(spark: SparkSession, base_dir: str, n: int = 14) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.trailing_window(a.repositories, a.views, a.clones, n)


def portfolio_series(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.portfolio_series(a.repositories, a.views, a.clones)


def series_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.series_totals(a.repositories, a.views, a.clones)


def series_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.series_extent(a.repositories, a.views, a.clones)


def repo_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.repo_velocity(a.repositories, a.views, a.clones)


def repo_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.repo_profile(a.repositories, a.views, a.clones, a.events)


def rank_repositories(spark: SparkSession, base_dir: str, search: str = "", mode: str = "velocity",
                      k: int = 8) -> DataFrame:
    a = Archive(spark, base_dir)
    profile = traffic.repo_profile(a.repositories, a.views, a.clones, a.events)
    return traffic.rank_repositories(profile, search, mode, k)


def calendar_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.calendar_spine(a.repositories, a.views, a.clones)


def weekly_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.weekly_momentum(a.repositories, a.views, a.clones)


def repo_names(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return traffic.repo_names(a.repositories, a.views, a.clones)


def events_in_window(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return events.events_in_window(a.events, a.repositories, a.views, a.clones).select(
        "owner", "repo", "id", "event_day")


def event_trails(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return events.event_trails(a.events, a.repositories, a.views, a.clones)


def event_trails_by_repo(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return events.event_trails_by_repo(a.events, a.repositories, a.views, a.clones)


def approx_distinct_referrers(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return sketches.approx_distinct_referrers(a.referrers, a.repositories)


def approx_views_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return sketches.approx_views_quantiles(a.views, a.repositories)


def approx_top_referrers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_top_referrers(Archive(spark, base_dir).referrers)


def event_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return events.event_lift(a.events, a.repositories, a.views, a.clones)


def chart_selections(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return events.chart_selections(a.events, a.repositories, a.views, a.clones)


def dashboard_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    histories = [snapshots.archived_history(a, kind) for kind in ("referrer", "path")]
    return snapshots.dashboard_tables(a.paths, a.metadata, a.repositories, *histories)


def referrer_host_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return snapshots.referrer_host_rollup(a.referrers, a.repositories)


def campaign_report(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return promotion.campaign_report(a.events, a.repositories, a.views, a.clones)


def spike_investigation(spark: SparkSession, base_dir: str) -> DataFrame:
    a = Archive(spark, base_dir)
    return promotion.spike_investigation(a.repositories, a.views, a.clones, a.events, a.referrers, a.paths, a.forks,
                                         a.metadata)


def monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each repository's attention turned into, month by month."""
    a = Archive(spark, base_dir)
    histories = [snapshots.archived_history(a, kind) for kind in ("referrer", "path")]
    return growth.monthly_growth(a.repositories, a.views, a.clones, a.metadata, a.forks, *histories, a.events)


def traffic_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each repository's views came from, without counting overlapping snapshots twice."""
    a = Archive(spark, base_dir)
    return growth.traffic_attribution(a.repositories, a.referrers, a.views, a.events)


def referrer_path_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which referrers bring visitors to which pages."""
    a = Archive(spark, base_dir)
    return growth.referrer_path_correlation(a.repositories, a.referrers, a.paths)
