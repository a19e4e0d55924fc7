"""The repository dimension: registering requested names, attributes, renames and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.operators import discovery
from forgepulse.operators.normalize import read_objects
from forgepulse.operators.responses import newest_elements

ATTRIBUTES = ("upstream_id", "full_name", "private", "fork", "archived", "disabled", "default_branch",
              "html_url", "pushed_at", "upstream_updated_at", "stargazers_count", "watchers_count",
              "subscribers_count", "forks_count")


def register_repositories(landed: DataFrame, repositories: DataFrame, runs: DataFrame) -> DataFrame:
    """Every stored repository plus every requested owner/repository pair not yet registered.

    New pairs get ids above every stored id without a global sort:
    ``max(stored id) + first landed id of the pair``. Landed ids are positive and unique per
    request, so ids are distinct, and they do not depend on which other responses are processed
    with them: a replay, or an incremental run over part of the landing, assigns the same ids.
    """
    requested = landed.filter(F.col("repo").isNotNull()).select("owner", "repo", "id", "run_id")
    r = runs.select(F.col("id").alias("run_id"), "collected_at_utc")
    first = requested.join(r, "run_id", "left").groupBy("owner", "repo").agg(
        F.min("id").alias("_first_landed"),
        F.min(F.struct("collected_at_utc", "run_id")).alias("_first_run"))
    new = first.join(repositories.select("owner", "repo"), ["owner", "repo"], "left_anti")
    base = repositories.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    known = repositories.select("id", "owner", "repo", F.lit(False).alias("is_new"), "created_at_utc",
                                F.lit(None).cast("bigint").alias("first_run_id"))
    fresh = new.select(
        (base + F.col("_first_landed")).alias("id"), "owner", "repo",
        F.lit(True).alias("is_new"), F.col("_first_run.collected_at_utc").alias("created_at_utc"),
        F.col("_first_run.run_id").alias("first_run_id"))
    return known.unionByName(fresh)


OBJECT_COLUMNS = ("owner", "repo", "run_id", "id", "pos", *ATTRIBUTES, "reported_owner", "reported_name")


def repository_objects(landed: DataFrame) -> DataFrame:
    """The fields of every repository object per requested name: ``repo`` responses and listing objects,
    ranked by run, then source (the ``repo`` response beats the listing), then id."""
    return ranked_objects(newest_elements(read_objects(landed)), discovery.discovered(landed))


def ranked_objects(responses: DataFrame, listed: DataFrame) -> DataFrame:
    listed = listed.withColumn("id", F.col("page_id"))
    both = (responses.select(*OBJECT_COLUMNS, F.lit(1).alias("tier"))
            .unionByName(listed.select(*OBJECT_COLUMNS, F.lit(0).alias("tier"))))
    return both.withColumn("rank", F.struct("run_id", "tier", "id", "pos"))


def latest_attributes(objects: DataFrame) -> DataFrame:
    """``owner, repo`` and the fourteen attributes of each name's latest repository object."""
    latest = objects.filter(F.col("repo").isNotNull()).groupBy("owner", "repo").agg(F.max_by(F.struct(*ATTRIBUTES), "rank").alias("_a"))
    return latest.select("owner", "repo", "_a.*")


def repository_attributes(landed: DataFrame | None, repositories: DataFrame, objects: DataFrame | None = None) -> DataFrame:
    """Stored repositories and new names with attributes overwritten from the latest object.

    Without a landed source the stored values stay; otherwise all fourteen are overwritten, NULL
    included. ``objects`` are those of ``landed``, if the caller already has them.
    """
    latest = latest_attributes(repository_objects(landed) if objects is None else objects).withColumn("_src", F.lit(True))
    stored = repositories.select("owner", "repo", *ATTRIBUTES)
    j = stored.join(latest.select("owner", "repo", "_src", *[F.col(a).alias(f"_n_{a}") for a in ATTRIBUTES]),
                    ["owner", "repo"], "full_outer")
    return j.select("owner", "repo", *[
        F.when(F.col("_src"), F.col(f"_n_{a}")).otherwise(F.col(a)).alias(a) for a in ATTRIBUTES])


def rename_outcomes(subjects: DataFrame, proposals: DataFrame, registered: DataFrame | None = None) -> DataFrame:
    """Decide proposed names for ``subjects``: ``proposals`` has ``id, _owner, _repo``.

    ``unchanged`` without a proposal or when it equals the current pair; ``conflict`` when the
    pair belongs to another repository of ``registered`` (default: the subjects); else
    ``renamed``. The id and history stay.
    """
    registered = subjects if registered is None else registered
    j = subjects.select("id", "owner", "repo").join(proposals, "id", "left")
    taken = registered.select(F.col("id").alias("_other_id"), F.col("owner").alias("_owner"),
                                F.col("repo").alias("_repo"))
    j = j.join(taken, ["_owner", "_repo"], "left")
    same = F.col("_owner").isNull() | ((F.col("_owner") == F.col("owner")) & (F.col("_repo") == F.col("repo")))
    outcome = (F.when(same, "unchanged")
               .when(F.col("_other_id").isNotNull() & (F.col("_other_id") != F.col("id")), "conflict")
               .otherwise("renamed"))
    j = j.withColumn("outcome", outcome)
    renamed = F.col("outcome") == "renamed"
    return j.select("id", "owner", "repo",
                    F.when(renamed, F.col("_owner")).otherwise(F.col("owner")).alias("new_owner"),
                    F.when(renamed, F.col("_repo")).otherwise(F.col("repo")).alias("new_repo"),
                    "outcome")


def named_objects(objects: DataFrame) -> DataFrame:
    """Objects that tell their upstream id and their full name."""
    return objects.filter(F.col("upstream_id").isNotNull() & F.col("reported_owner").isNotNull() & F.col("reported_name").isNotNull())


def apply_renames(landed: DataFrame | None, repositories: DataFrame, responses: DataFrame | None = None) -> DataFrame:
    """Upstream renames matched by upstream id; a rename onto another repository's name is refused.

    ``responses`` are the objects of the ``repo`` responses, if the caller already has them.
    """
    obs = named_objects(newest_elements(read_objects(landed)) if responses is None else responses)
    latest = obs.groupBy("upstream_id").agg(
        F.max_by(F.struct("reported_owner", "reported_name"), F.struct("run_id", "id")).alias("_n"))
    with_upstream = repositories.filter(F.col("upstream_id").isNotNull())
    proposals = with_upstream.select("id", "upstream_id").join(latest, "upstream_id").select(
        "id", F.col("_n.reported_owner").alias("_owner"), F.col("_n.reported_name").alias("_repo"))
    return rename_outcomes(with_upstream, proposals, repositories)


def effective_renames(outcomes: DataFrame, registered: DataFrame) -> DataFrame:
    """``id, new_owner, new_repo`` of the renames that a table can take over.

    A name that ``registered`` holds by now is left to its owner, and of several claims on a free
    name the one with the least id takes effect, so no pair of owner and name occurs twice.
    """
    taken = registered.select(F.col("owner").alias("new_owner"), F.col("repo").alias("new_repo"))
    free = outcomes.filter(F.col("outcome") == "renamed").join(taken, ["new_owner", "new_repo"], "left_anti")
    return free.groupBy("new_owner", "new_repo").agg(F.min("id").alias("id"))


def backfill_sources(landed: DataFrame, repositories: DataFrame) -> DataFrame:
    """Per stored repository, the object to rebuild its attributes from, with the object's fields.

    The highest-id successful ``repo`` response with a body wins; only repositories without one
    fall back to their highest-id kept listing object, however recent. A chosen body that is not
    a JSON object gives source ``error``.
    """
    fields = (*ATTRIBUTES, "reported_owner", "reported_name")
    best = read_objects(landed).filter("has_body").groupBy("owner", "repo").agg(
        F.max_by(F.struct("id", "shaped", *fields), "id").alias("_b"))
    best = best.select("owner", "repo", F.col("_b.id").alias("source_id"),
                       F.when(F.col("_b.shaped"), "repo_response").otherwise("error").alias("source"), *[f"_b.{f}" for f in fields])
    lst = discovery.kept_objects(discovery.read_listings(landed)).groupBy("owner", "repo").agg(
        F.max_by(F.struct("page_id", *fields), F.struct("page_id", "pos")).alias("_d"))
    lst = lst.select("owner", "repo", F.col("_d.page_id").alias("source_id"), F.lit("discovery").alias("source"),
                     *[f"_d.{f}" for f in fields])
    lst = lst.join(best.select("owner", "repo"), ["owner", "repo"], "left_anti")
    return best.unionByName(lst).join(repositories.select("owner", "repo"), ["owner", "repo"], "left_semi")


def backfill_metadata(landed: DataFrame, repositories: DataFrame) -> DataFrame:
    return backfill_sources(landed, repositories).select("owner", "repo", "source", "source_id", "upstream_id")


def rename_history(landed: DataFrame) -> DataFrame:
    """Each upstream repository's names over time, from the names its objects reported."""
    obs = named_objects(repository_objects(landed)).select(
        "run_id", "id", "pos", "upstream_id", F.concat_ws("/", "reported_owner", "reported_name").alias("name"))
    w = Window.partitionBy("upstream_id").orderBy("run_id", "id", "pos")
    prev = F.lag("name").over(w)
    obs = obs.withColumn("_renamed", prev.isNotNull() & (prev != F.col("name")))
    order = F.struct("run_id", "id", "pos")
    return obs.groupBy("upstream_id").agg(
        F.min_by("name", order).alias("first_name"),
        F.max_by("name", order).alias("last_name"),
        F.count(F.when(F.col("_renamed"), True)).alias("renames"),
        F.max_by("run_id", order).alias("last_run_id"))


def reconcile(listings: DataFrame, repositories: DataFrame) -> DataFrame:
    """Registered repositories against each owner's latest listing, with the ``state`` of every name.

    ``listings`` holds ``run_id, owner, repo, upstream_id`` of each run's listing. Owners without one
    are left out. A name that only one side has is a rename if the other side knows its upstream id.
    """
    latest = listings.groupBy("owner").agg(F.max("run_id").alias("run_id"))
    listed = listings.join(latest, ["owner", "run_id"]).select("owner", "repo", F.col("upstream_id").alias("listed_id"))
    known = repositories.join(latest, "owner", "left_semi").select("owner", "repo", F.col("upstream_id").alias("registered_id"))

    def ids(rows: DataFrame, column: str, found: str) -> DataFrame:
        return rows.select("owner", F.col(column).alias("_id"), F.lit(True).alias(found)).distinct()

    names = (listed.withColumn("_listed", F.lit(True))
             .join(known.withColumn("_known", F.lit(True)), ["owner", "repo"], "full_outer")
             .withColumn("_id", F.coalesce("listed_id", "registered_id"))
             .join(ids(listed, "listed_id", "_id_listed"), ["owner", "_id"], "left")
             .join(ids(known, "registered_id", "_id_known"), ["owner", "_id"], "left"))
    state = (F.when(F.col("_listed") & F.col("_known"),
                    F.when(F.col("listed_id") != F.col("registered_id"), "recreated").otherwise("present"))
             .when(F.col("_listed"), F.when(F.col("_id_known"), "renamed_to").otherwise("unregistered"))
             .otherwise(F.when(F.col("_id_listed"), "renamed_from").otherwise("missing")))
    return names.select("owner", "repo", "listed_id", "registered_id", state.alias("state"))
