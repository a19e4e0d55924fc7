"""Runs, the repository dimension, stars and the fork graph."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.traffic import catalog_columns, registered


def latest_run(runs: DataFrame) -> DataFrame:
    """The run with the highest id, whatever its status (a top-1, not a sort)."""
    return runs.orderBy(F.desc("id")).limit(1)


def repository_catalog(repositories: DataFrame) -> DataFrame:
    return catalog_columns(repositories).orderBy("owner", "repo", "id")


def repository_stars(repositories: DataFrame) -> DataFrame:
    return repositories.select(
        "owner", "repo",
        F.coalesce("stargazers_count", F.lit(0)).cast("bigint").alias("stars"),
        F.coalesce("watchers_count", F.lit(0)).cast("bigint").alias("watchers"),
        F.coalesce("subscribers_count", F.lit(0)).cast("bigint").alias("subscribers"),
    ).orderBy(F.desc("stars"), "owner", "repo")


FORK_COLUMNS = ("owner", "repo", "fork_full_name", "fork_owner", "fork_repo", "fork_created_at",
                "default_branch", "html_url", "pushed_at", "stargazers_count")


def _fork_rows(forks: DataFrame, repositories: DataFrame, repo: str | None = None,
               owner: str | None = None) -> DataFrame:
    rows = forks.join(registered(repositories, repo, owner), "repository_id")
    return rows.withColumn("stargazers_count", F.coalesce("stargazers_count", F.lit(0)).cast("bigint"))


def repository_fork_list(forks, repositories, repo=None, owner=None) -> DataFrame:
    """Direct forks of registered repositories, most recently pushed first (NULLs last)."""
    return (_fork_rows(forks, repositories, repo, owner).select(*FORK_COLUMNS)
            .orderBy(F.desc_nulls_last("pushed_at"), "owner", "repo", "fork_full_name"))


def _nonempty(c: str):
    return F.when(F.length(F.col(c)) > 0, F.col(c))


def fork_links(forks, repositories, site: str = "https://forge.example") -> DataFrame:
    """Display name, link and days of each fork as the fork table shows them."""
    rows = _fork_rows(forks, repositories)
    pair = F.when(_nonempty("fork_owner").isNotNull() & _nonempty("fork_repo").isNotNull(),
                  F.concat_ws("/", "fork_owner", "fork_repo"))
    url = F.coalesce(
        _nonempty("html_url"),
        F.when(_nonempty("fork_full_name").isNotNull(), F.concat(F.lit(site + "/"), "fork_full_name")),
        F.when(pair.isNotNull(), F.concat(F.lit(site + "/"), pair)),
        F.lit(""),
    )
    display = F.coalesce(_nonempty("fork_full_name"),
                         F.concat(F.coalesce("fork_owner", F.lit("")), F.lit("/"),
                                  F.coalesce("fork_repo", F.lit(""))))
    return rows.select(
        "owner", "repo", "fork_full_name", display.alias("display_name"), url.alias("url"),
        F.to_date("fork_created_at").alias("created_day"), F.to_date("pushed_at").alias("pushed_day"),
        "stargazers_count", "pushed_at")


def fork_tree(forks, repositories, site: str = "https://forge.example") -> DataFrame:
    """Each repository's direct forks as one ordered child list (one level).

    Children are gathered with ``collect_list`` per repository and ordered with ``array_sort`` on
    a leading sort key, so no global sort is needed; one list holds one repository's forks.
    """
    links = fork_links(forks, repositories, site)

    def day_text(c: str):
        return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit("unknown"))

    child = F.struct(
        F.col("pushed_at").isNull().alias("k1"),
        (-F.unix_micros("pushed_at")).alias("k2"),
        F.col("fork_full_name").alias("k3"),
        F.struct(
            F.col("display_name"), F.col("url"), day_text("created_day").alias("created"),
            day_text("pushed_day").alias("pushed"), F.col("stargazers_count"),
        ).alias("c"),
    )
    g = links.groupBy("owner", "repo").agg(F.array_sort(F.collect_list(child)).alias("_kids"))
    return g.select(
        "owner", "repo", F.size("_kids").cast("bigint").alias("fork_count"),
        F.transform("_kids", lambda x: x["c"]).alias("children"))


def fork_lineage(forks: DataFrame, repositories: DataFrame, checkpoint=None) -> DataFrame:
    """Root ancestor, depth and descendant count over fork edges between registered repositories.

    An edge links a repository to a registered repository whose ``owner/repo`` is one of its
    fork names; a repository with several parents takes the smallest parent id. Every round doubles
    the distance that ``up`` reaches, and adds the subtrees found at that distance, so rounds grow
    with the logarithm of the longest chain. Repositories on or below a cycle have no root or depth;
    those on one have all others of the cycle, and all below it, as descendants. ``checkpoint``
    (``DataFrame -> DataFrame``) cuts the lineage between rounds; by default
    ``DataFrame.checkpoint`` in the session's shared checkpoint folder.
    """
    cut = checkpoint or (lambda df: df.checkpoint(eager=True))
    repos = registered(repositories).select(
        F.col("repository_id").alias("id"), "owner", "repo",
        F.concat_ws("/", "owner", "repo").alias("full"))
    edges = (forks.select(F.col("repository_id").alias("parent_id"), "fork_full_name")
             .join(repos.select(F.col("id").alias("parent_id")), "parent_id", "left_semi")
             .join(repos.select(F.col("id").alias("child_id"), F.col("full").alias("fork_full_name")),
                   "fork_full_name")
             .groupBy("child_id").agg(F.min("parent_id").alias("parent_id")))
    nodes = (edges.select(F.col("child_id").alias("id"))
             .unionByName(edges.select(F.col("parent_id").alias("id"))).distinct())
    is_root = F.col("parent_id").isNull()
    # low: the least id on the way up to, but not including, up.
    state = cut(nodes.join(edges.withColumnRenamed("child_id", "id"), "id", "left").select(
        "id", "parent_id", F.col("parent_id").alias("up"), F.when(is_root, F.col("id")).alias("root_id"),
        F.when(is_root, F.lit(0)).alias("depth"), F.lit(1).cast("bigint").alias("size"), F.col("id").alias("low")))
    reach, before, left = 1, None, state.where("up is not null").count()
    while left and not (left == before and reach >= left):
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("root_id").alias("_root"),
                             F.col("depth").alias("_depth"), F.col("low").alias("_low"))
        below = state.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("_size"))
        state = cut(state.join(above, "up", "left").join(below, "id", "left").select(
            "id", "parent_id", F.col("_up").alias("up"), F.coalesce("root_id", "_root").alias("root_id"),
            F.coalesce("depth", F.col("_depth") + reach).alias("depth"),
            (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"), F.least("low", "_low").alias("low")))
        reach, before, left = 2 * reach, left, state.where("up is not null").count()
    # What still has an ancestor ends on a cycle, and only repositories on a cycle are reached from afar.
    circling = state.where("up is not null")
    on_cycle = circling.select(F.col("up").alias("id")).distinct().join(state.select("id", "low"), "id")
    sizes = (circling.select("up").join(on_cycle.withColumnRenamed("id", "up"), "up")
             .groupBy("low").agg(F.count("*").alias("_all")))
    return (state.drop("low").join(on_cycle.join(sizes, "low").select("id", "_all"), "id", "left")
            .join(repos.select("id", "owner", "repo"), "id")
            .select("id", "owner", "repo", "parent_id", "root_id", "depth",
                    (F.coalesce("_all", "size") - 1).cast("bigint").alias("descendants")))
