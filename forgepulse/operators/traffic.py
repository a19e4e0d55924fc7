"""Daily traffic: the views/clones series and everything the dashboard derives from it.

The series is built once per query as a union of the two daily tables aggregated by
``(repository_id, day_utc)``, hash-partitioned by ``repository_id``. Every later step that works
per repository (windows, joins to the dimension, per-repository sums) reuses that partitioning,
so a query over the series shuffles the fact rows once.

The four measures are ``views``, ``unique_viewers``, ``clones`` and ``unique_cloners``. "Unique"
totals are sums of daily uniques, not distinct people.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.dates import window_start
from forgepulse.functions.ranking import ordinal_within

MEASURES = ("views", "unique_viewers", "clones", "unique_cloners")


def registered(repositories: DataFrame, repo: str | None = None, owner: str | None = None) -> DataFrame:
    """``repository_id, owner, repo`` of registered repositories, optionally filtered by name."""
    r = repositories.select(F.col("id").alias("repository_id"), "owner", "repo")
    if repo:
        r = r.filter(F.col("repo") == repo)
    if owner:
        r = r.filter(F.col("owner") == owner)
    return r


def daily_rows(views: DataFrame, clones: DataFrame, since: dt.date | None = None) -> DataFrame:
    """The rows of both daily tables with all four measures, those of the other table NULL."""
    none = F.lit(None).cast("bigint")
    v = views.select("repository_id", "day_utc", F.col("count").alias("views"),
                     F.col("uniques").alias("unique_viewers"),
                     none.alias("clones"), none.alias("unique_cloners"))
    c = clones.select("repository_id", "day_utc", none.alias("views"), none.alias("unique_viewers"),
                      F.col("count").alias("clones"), F.col("uniques").alias("unique_cloners"))
    both = v.unionByName(c)
    return both if since is None else both.filter(F.col("day_utc") >= F.lit(since))


def series(
    repositories: DataFrame,
    views: DataFrame,
    clones: DataFrame,
    since: dt.date | None = None,
    repo: str | None = None,
    owner: str | None = None,
) -> DataFrame:
    """One row per registered repository and day with a views or clones row.

    Columns: ``repository_id, owner, repo, day_utc`` and the four measures, the missing side as 0.
    Stored zero rows count as days. ``since`` keeps days on or after it.
    """
    # Copies of one key carry equal values, so max() both merges the two sides and tolerates them.
    daily = (
        daily_rows(views, clones, since)
        .repartition("repository_id")
        .groupBy("repository_id", "day_utc")
        .agg(*[F.coalesce(F.max(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES])
    )
    return daily.join(registered(repositories, repo, owner), "repository_id")


def daily_series(repositories, views, clones, as_of=None, days: int | None = None,
                 repo: str | None = None, owner: str | None = None) -> DataFrame:
    """Daily views and clones per repository for each day in either table, in the window."""
    since = window_start(as_of, days) if days else None
    return (series(repositories, views, clones, since, repo, owner)
            .select("owner", "repo", "day_utc", *MEASURES)
            .orderBy("repo", "owner", "day_utc"))


def history_bounds(views: DataFrame, clones: DataFrame) -> DataFrame:
    """``first_day, last_day, stored_days`` over the stored days of both tables; one row."""
    days = views.select("day_utc").unionByName(clones.select("day_utc")).distinct()
    return days.agg(
        F.min("day_utc").alias("first_day"),
        F.max("day_utc").alias("last_day"),
        F.count("day_utc").alias("stored_days"),
    )


def latest_day(views: DataFrame, clones: DataFrame):
    """The latest stored traffic day, as a Python date (one scalar to the driver).

    An archive without traffic gives the first day of all, so windows are empty instead of failing.
    """
    return history_bounds(views, clones).first()["last_day"] or dt.date(1970, 1, 1)


COUNTERS = ("stargazers_count", "watchers_count", "subscribers_count", "forks_count")


def catalog_columns(repositories: DataFrame) -> DataFrame:
    """The dimension as listed: counters with NULL as 0, plus ``stars`` and ``forks`` aliases."""
    counters = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in COUNTERS}
    return repositories.select(
        "id", "owner", "repo", "upstream_id", "full_name", "private", "fork", "archived",
        "disabled", "default_branch", "html_url", "pushed_at", "upstream_updated_at",
        *[counters[c].alias(c) for c in COUNTERS], "updated_at_utc",
        counters["stargazers_count"].alias("stars"), counters["forks_count"].alias("forks"),
    )


def _window_sums(facts: DataFrame, since: dt.date, count_name: str, uniques_name: str) -> DataFrame:
    return (facts.filter(F.col("day_utc") >= F.lit(since))
            .groupBy("repository_id")
            .agg(F.sum("count").alias(count_name), F.sum("uniques").alias(uniques_name),
                 F.lit(True).alias(f"has_{count_name}")))


def window_totals(repositories, views, clones, as_of, days: int) -> DataFrame:
    """Catalog columns plus the four measures summed over the window, idle repositories as 0.

    Each daily table is aggregated to one row per repository before the joins (partial
    aggregation happens map-side), so the joins see one row per repository, never a fan-out.
    """
    since = window_start(as_of, days)
    vs = _window_sums(views, since, "views", "unique_viewers")
    cs = _window_sums(clones, since, "clones", "unique_cloners")
    cat = catalog_columns(repositories)
    out = (cat.join(vs.withColumnRenamed("repository_id", "id"), "id", "left")
              .join(cs.withColumnRenamed("repository_id", "id"), "id", "left"))
    return out.select(
        *cat.columns,
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
        (F.coalesce(F.col("has_views"), F.lit(False)) | F.coalesce(F.col("has_clones"), F.lit(False))).alias("active"),
    )


def repository_inventory(repositories, views, clones, as_of, days: int = 14) -> DataFrame:
    t = window_totals(repositories, views, clones, as_of, days)
    return (t.drop("active")
            .orderBy(F.desc("views"), F.desc("clones"), "repo", "owner", "id"))


def totals_by_repo(repositories, views, clones, as_of, days: int = 14) -> DataFrame:
    t = window_totals(repositories, views, clones, as_of, days)
    return (t.select("owner", "repo", *MEASURES)
            .orderBy(F.desc("views"), F.desc("clones"), "repo", "owner"))


def owner_totals(repositories, views, clones, as_of, days: int = 14) -> DataFrame:
    """Per owner: registered and active repository counts and the window totals."""
    t = window_totals(repositories, views, clones, as_of, days)
    return t.groupBy("owner").agg(
        F.count("*").alias("repositories"),
        F.count(F.when(F.col("active"), True)).alias("active_repositories"),
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
    )


def trailing_window(repositories, views, clones, n: int = 14) -> DataFrame:
    """Each repository's series cut to ``n`` calendar days ending on its own last series day."""
    s = series(repositories, views, clones)
    last = F.max("day_utc").over(Window.partitionBy("repository_id"))
    return (s.withColumn("_last", last)
            .filter(F.col("day_utc") >= F.date_sub(F.col("_last"), n - 1))
            .select("owner", "repo", "day_utc", *MEASURES))


def portfolio_series(repositories, views, clones) -> DataFrame:
    """Daily measures summed across all registered repositories. Order: day.

    A key has one row per table, so the scans are summed per day at once, without a series per repository.
    """
    rows = daily_rows(views, clones).join(registered(repositories), "repository_id", "left_semi")
    return (rows.groupBy("day_utc").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES])
            .orderBy("day_utc"))


def series_totals(repositories, views, clones) -> DataFrame:
    s = daily_rows(views, clones).join(registered(repositories), "repository_id", "left_semi")
    return s.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES])


def series_extent(repositories, views, clones) -> DataFrame:
    """First day, last day and the highest daily views or clones of the portfolio, at least 1."""
    p = portfolio_series(repositories, views, clones)
    return p.agg(
        F.min("day_utc").alias("first_day"),
        F.max("day_utc").alias("last_day"),
        F.greatest(F.lit(1), F.coalesce(F.max("views"), F.lit(1)),
                   F.coalesce(F.max("clones"), F.lit(1))).cast("bigint").alias("y_max"),
    )


def _sum_if(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, F.col(value)).otherwise(0)).cast("bigint")


VELOCITY_COLUMNS = ("owner", "repo", "last_day", "last7_views", "prev7_views", "last7_clones",
                    "prev7_clones", "views_delta", "clones_delta", "velocity_score", "trend")


def _profile_base(repositories, views, clones) -> DataFrame:
    """Per repository with series rows: momentum and all-time figures in one aggregation."""
    s = series(repositories, views, clones)
    s = s.withColumn("last_day", F.max("day_utc").over(Window.partitionBy("repository_id")))
    age = F.datediff(F.col("last_day"), F.col("day_utc"))
    last7, prev7 = age.between(0, 6), age.between(7, 13)
    active = (F.col("views") > 0) | (F.col("clones") > 0)
    g = s.groupBy("repository_id", "owner", "repo", "last_day").agg(
        _sum_if(last7, "views").alias("last7_views"),
        _sum_if(prev7, "views").alias("prev7_views"),
        _sum_if(last7, "clones").alias("last7_clones"),
        _sum_if(prev7, "clones").alias("prev7_clones"),
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
        F.count("*").alias("series_days"),
        F.max(F.when(active, F.col("day_utc"))).alias("last_active_day"),
    )
    score = (F.col("last7_views") - F.col("prev7_views")) + (F.col("last7_clones") - F.col("prev7_clones"))
    return g.select(
        "*",
        (F.col("last7_views") - F.col("prev7_views")).alias("views_delta"),
        (F.col("last7_clones") - F.col("prev7_clones")).alias("clones_delta"),
        score.alias("velocity_score"),
        F.when(score > 0, "rising").when(score < 0, "falling").otherwise("flat").alias("trend"),
    )


def repo_velocity(repositories, views, clones) -> DataFrame:
    """Last seven days against the seven before, anchored on each repository's last series day."""
    return _profile_base(repositories, views, clones).select(*VELOCITY_COLUMNS)


PROFILE_COLUMNS = VELOCITY_COLUMNS + MEASURES + (
    "series_days", "last_active_day", "event_count", "stars", "forks", "watchers",
    "full_name", "html_url")


def repo_profile(repositories, views, clones, events) -> DataFrame:
    """Momentum, all-time traffic, activity, event count and headline counters per repository."""
    base = _profile_base(repositories, views, clones)
    counts = events.groupBy("owner", "repo").agg(F.count("*").alias("event_count"))
    attrs = repositories.select(
        F.col("id").alias("repository_id"),
        F.coalesce("stargazers_count", F.lit(0)).cast("bigint").alias("stars"),
        F.coalesce("forks_count", F.lit(0)).cast("bigint").alias("forks"),
        F.coalesce("watchers_count", F.lit(0)).cast("bigint").alias("watchers"),
        "full_name", "html_url")
    out = (base.join(attrs, "repository_id", "left")
               .join(counts, ["owner", "repo"], "left")
               .withColumn("event_count", F.coalesce("event_count", F.lit(0)).cast("bigint")))
    return out.select(*PROFILE_COLUMNS)


RANK_MODES = ("views", "clones", "velocity", "name")


def rank_repositories(profile: DataFrame, search: str = "", mode: str = "velocity", k: int = 8) -> DataFrame:
    """Rank repositories for the dashboard cards after a case-insensitive name search.

    The global order is a top-k (``TakeOrderedAndProject``); the rank is numbered on the k rows
    only, so no window ever runs over the whole table.
    """
    if mode not in RANK_MODES:
        raise ValueError(f"mode must be one of {RANK_MODES}")
    rows = profile
    if search:
        rows = rows.filter(F.lower("repo").contains(search.lower()))
    by_mode = {
        "views": [F.desc("views")],
        "clones": [F.desc("clones")],
        "velocity": [F.desc("velocity_score"), F.desc("last7_views")],
        "name": [],
    }[mode]
    order = by_mode + [F.lower("repo"), F.col("repo"), F.col("owner")]
    top = rows.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    label = F.lit("featured") if mode == "name" else F.concat(F.lit("#"), F.col("rank"), F.lit(f" by {mode}"))
    return ranked.select("rank", "owner", "repo", "velocity_score", "last7_views", "views", "clones",
                         label.alias("label")).orderBy("rank")


def calendar_spine(repositories, views, clones) -> DataFrame:
    """Every day between each repository's first and last series day, absent days as zeros.

    Each row fills the days up to the repository's next one, so the series is neither read nor joined again.
    """
    following = F.lead("day_utc").over(Window.partitionBy("repository_id").orderBy("day_utc"))
    s = series(repositories, views, clones).withColumn("_until", F.coalesce(F.date_sub(following, 1), F.col("day_utc")))
    days = s.select("owner", "repo", F.col("day_utc").alias("_stored"), *MEASURES,
                    F.explode(F.sequence("day_utc", "_until", F.expr("interval 1 day"))).alias("day_utc"))
    filled = F.col("day_utc") != F.col("_stored")
    return days.select("owner", "repo", "day_utc", *[F.when(filled, 0).otherwise(F.col(m)).cast("bigint").alias(m) for m in MEASURES],
                       filled.alias("filled"))


def weekly_momentum(repositories, views, clones) -> DataFrame:
    """Week-over-week views and clones per repository and Monday-started week, ranked per week."""
    s = series(repositories, views, clones).withColumn(
        "week_start", F.date_trunc("week", F.col("day_utc")).cast("date"))
    weekly = s.groupBy("repository_id", "owner", "repo", "week_start").agg(
        F.sum("views").cast("bigint").alias("week_views"),
        F.sum("clones").cast("bigint").alias("week_clones"))
    # The previous calendar week is the previous row of the repository only if it is 7 days
    # earlier; the window reuses the series' partitioning by repository (no second pass).
    by_repo = Window.partitionBy("repository_id").orderBy("week_start")
    is_prev = F.lag("week_start").over(by_repo) == F.date_sub("week_start", 7)
    w = weekly.select(
        "owner", "repo", "week_start", "week_views", "week_clones",
        F.when(is_prev, F.lag("week_views").over(by_repo)).otherwise(0).cast("bigint").alias("prev_week_views"),
        F.when(is_prev, F.lag("week_clones").over(by_repo)).otherwise(0).cast("bigint").alias("prev_week_clones"))
    w = w.withColumn("views_change", F.col("week_views") - F.col("prev_week_views"))
    order = [F.desc("week_views"), F.desc("week_clones"), F.col("repo"), F.col("owner")]
    # A week holds every repository active in it, so the rank is numbered without a per-week task.
    return ordinal_within(w, ["week_start"], order, "rank")


def repo_names(repositories, views, clones) -> DataFrame:
    """Distinct repository names of the series, in binary order."""
    rows = daily_rows(views, clones).select("repository_id").join(registered(repositories), "repository_id")
    return rows.select("repo").distinct().orderBy("repo")
