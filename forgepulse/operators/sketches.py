"""Cheap portfolio-wide estimates: distinct reach, view quantiles and the heaviest referrers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.operators.traffic import registered


def approx_distinct_referrers(referrers: DataFrame, repositories: DataFrame) -> DataFrame:
    """Approximate distinct referrer texts per owner across all snapshots.

    One theta sketch per owner and task crosses the shuffle, however hot the owner is. A sketch is
    exact until it is full, at about 4,000 distinct values, and 1.6% off on average beyond.
    """
    rows = referrers.join(registered(repositories), "repository_id").select("owner", "referrer")
    return rows.groupBy("owner").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("referrer")).cast("double").alias("distinct_referrers"))


def approx_views_quantiles(views: DataFrame, repositories: DataFrame,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each repository's daily view counts.

    ``percentile_approx`` keeps a bounded-size summary per repository and returns values of the
    column; its rank error is at most ``n / accuracy``.
    """
    g = views.groupBy("repository_id").agg(
        F.count("*").alias("n_days"),
        F.percentile_approx("count", [0.5, 0.9], accuracy).alias("_q"))
    return g.join(registered(repositories), "repository_id").select(
        "owner", "repo", "n_days", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"))


def approx_top_referrers(referrers: DataFrame, k: int = 10) -> DataFrame:
    """The heaviest referrers across all repositories by total snapshot count.

    Totals are summed with partial aggregation (one running sum per referrer and task), then a
    top-k picks the heaviest; the totals are exact, which is within any error budget.
    """
    totals = referrers.groupBy("referrer").agg(F.sum("count").cast("bigint").alias("est_total"))
    top = totals.orderBy(F.desc("est_total"), "referrer").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("est_total"), "referrer")).cast("int")
    return top.select(rank.alias("rank"), "referrer", "est_total")
