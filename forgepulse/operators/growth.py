"""What attention a repository got over its whole life, where it came from and what became of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.dates import day_prefix
from forgepulse.operators.events import DEFAULT_TRAIL_DAYS
from forgepulse.operators.traffic import MEASURES, registered, series

#: Days that a referrer snapshot sums up, its own date included.
SNAPSHOT_DAYS = 14


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def monthly_growth(repositories, views, clones, metadata, forks, referrer_history, path_history, events) -> DataFrame:
    """One row per repository and month of its series, quiet months included, from views to stars and forks.

    Every table is first summed per repository and month. ``stars_gained`` compares with the last earlier
    month that has a counter snapshot, also one from before the series. The histories are ``source_history``.
    """
    key = ["repository_id", "month"]

    def monthly(rows: DataFrame, day: Column | str, name: str) -> DataFrame:
        dated = rows.select("repository_id", _month(day).alias("month")).filter("month is not null")
        return dated.groupBy(*key).agg(F.count("*").alias(name))

    traffic = (series(repositories, views, clones).groupBy("repository_id", _month("day_utc").alias("month"))
               .agg(*[F.sum(m).alias(m) for m in MEASURES]))
    following = F.lead("month").over(Window.partitionBy("repository_id").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    spanned = traffic.withColumn("_until", until).select(
        "repository_id", F.col("month").alias("_stored"), *MEASURES,
        F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("month"))
    stored = F.col("month") == F.col("_stored")
    spanned = spanned.select(*key, *[F.when(stored, F.col(m)).otherwise(0).alias(m) for m in MEASURES],
                             F.lit(True).alias("_spanned"))
    stars = metadata.groupBy("repository_id", _month("snapshot_date_utc").alias("month")).agg(
        F.max_by("stargazers_count", "snapshot_date_utc").alias("stars"))
    promoted = events.join(registered(repositories), ["owner", "repo"])
    parts = [spanned, stars, monthly(forks, F.to_date("fork_created_at"), "new_forks"),
             monthly(referrer_history, "first_seen_date", "new_referrers"),
             monthly(path_history, "first_seen_date", "new_paths"),
             monthly(promoted, day_prefix("event_time_utc"), "promotions")]
    counts = [*MEASURES, "new_forks", "new_referrers", "new_paths", "promotions"]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*key).agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts], F.max("stars").alias("stars"),
        F.max("_spanned").alias("_spanned"))
    earlier = Window.partitionBy("repository_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    gained = F.col("stars") - F.last("stars", ignorenulls=True).over(earlier)
    return merged.withColumn("stars_gained", gained).filter("_spanned").join(registered(repositories), "repository_id").select(
        "owner", "repo", "month", *MEASURES,
        F.when(F.col("views") != 0, F.col("clones") / F.col("views")).alias("clones_per_view"),
        "stars", "stars_gained", "new_forks", "new_referrers", "new_paths", "promotions")


def snapshot_windows(referrers: DataFrame) -> DataFrame:
    """``repository_id, window_end``: each repository's latest snapshot date, and again the latest one at
    least 14 days before the date chosen last, so that no two snapshots count the same day."""
    dates = referrers.groupBy("repository_id").agg(
        F.sort_array(F.collect_set("snapshot_date_utc"), asc=False).alias("dates"))

    def choose(ends: Column, date: Column) -> Column:
        last = F.try_element_at(ends, F.lit(-1))
        return F.when(last.isNull() | (date <= F.date_sub(last, SNAPSHOT_DAYS)), F.concat(ends, F.array(date))).otherwise(ends)

    ends = F.aggregate("dates", F.array().cast("array<date>"), choose)
    return dates.select("repository_id", F.explode(ends).alias("window_end"))


def traffic_attribution(repositories, referrers, views, events) -> DataFrame:
    """Views per repository, window and referrer, beside the window's stored views and its promotions.

    Days lead from views and from promotion trails to their window, so neither is compared with all windows.
    """
    windows = snapshot_windows(referrers.join(registered(repositories), "repository_id", "left_semi"))
    first = F.date_sub("window_end", SNAPSHOT_DAYS - 1)
    days = windows.select("repository_id", "window_end", F.explode(F.sequence(first, F.col("window_end"))).alias("day_utc"))
    window = ["repository_id", "window_end"]
    seen = (days.join(views.select("repository_id", "day_utc", "count"), ["repository_id", "day_utc"])
            .groupBy(*window).agg(F.sum("count").alias("window_views")))

    url = F.col("url")
    host = F.when(url.contains("://"), F.lower(F.regexp_extract(url, "://([^/?#:]*)", 1)))
    starts = day_prefix("event_time_utc")
    ends = F.date_add(starts, F.coalesce("trail_days", F.lit(DEFAULT_TRAIL_DAYS)))
    spans = windows.groupBy("repository_id").agg(
        F.date_sub(F.min("window_end"), SNAPSHOT_DAYS - 1).alias("_first"), F.max("window_end").alias("_last"))
    trails = (events.join(registered(repositories), ["owner", "repo"])
              .select("repository_id", "id", host.alias("_host"), starts.alias("_starts"), ends.alias("_ends"))
              .join(spans, "repository_id").filter("_host is not null and _starts <= _ends")
              .select("repository_id", "id", "_host", F.greatest("_starts", "_first").alias("_from"),
                      F.least("_ends", "_last").alias("_to")).filter("_from <= _to")
              .select("repository_id", "id", "_host", F.explode(F.sequence("_from", "_to")).alias("day_utc")))
    promoted = (trails.join(days, ["repository_id", "day_utc"]).groupBy(*window, "_host")
                .agg(F.count_distinct("id").alias("promotions")))

    sources = referrers.withColumnRenamed("snapshot_date_utc", "window_end").join(windows, window, "left_semi")
    listed = F.sum("count").over(Window.partitionBy(*window))
    views_then = F.coalesce("window_views", F.lit(0)).cast("long")
    return (sources.select(*window, "referrer", "count", listed.alias("_listed"), F.lower("referrer").alias("_host"))
            .join(seen, window, "left").join(promoted, [*window, "_host"], "left")
            .join(registered(repositories), "repository_id")
            .select("owner", "repo", "window_end", "referrer", F.col("count").alias("referred_views"),
                    views_then.alias("window_views"), (views_then - F.col("_listed")).alias("unattributed_views"),
                    F.coalesce("promotions", F.lit(0)).alias("promotions")))


def referrer_path_correlation(repositories, referrers, paths) -> DataFrame:
    """How closely the counts of each referrer and path of a repository move together, over the dates that
    list both; null if either count never changes.

    A snapshot lists few subjects, but their pairs outnumber them. Both sides are therefore placed by
    repository, and pairs are formed and summed there without another shuffle.
    """
    key = ["repository_id", "snapshot_date_utc"]
    known = registered(repositories)
    r = referrers.select(*key, "referrer", F.col("count").cast("double").alias("_r")).repartition("repository_id")
    p = paths.select(*key, "path", F.col("count").cast("double").alias("_p")).repartition("repository_id")
    varied = (F.min("_r") < F.max("_r")) & (F.min("_p") < F.max("_p"))
    correlation = F.try_divide(F.covar_pop("_r", "_p"), F.stddev_pop("_r") * F.stddev_pop("_p"))
    # Adding 0 turns a negative zero into zero.
    pairs = r.join(p, key).groupBy("repository_id", "referrer", "path").agg(
        F.count("*").alias("days"), F.when(varied, F.round(correlation, 6) + F.lit(0.0)).alias("correlation"))
    return pairs.join(known, "repository_id").select("owner", "repo", "referrer", "path", "days", "correlation")
