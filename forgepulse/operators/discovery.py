"""Repository discovery and the request worklist of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.functions import payload
from forgepulse.functions.ranking import ordinal_within
from forgepulse.functions.text import strip
from forgepulse.operators.normalize import object_fields
from forgepulse.operators.responses import DISCOVERY, REPOSITORY_ENDPOINTS, succeeded


LISTED_COLUMNS = ("run_id", "owner", "page_id", "pos", "fetched_at_utc")


def read_listings(landed: DataFrame) -> DataFrame:
    """Every listing element with the fields of its object, read before any shuffle.

    ``keep`` marks objects whose ``owner.login`` equals the run's owner exactly and whose ``name`` is a
    non-empty string. A page without elements leaves one row that isn't kept; ``listed`` is false on
    pages that failed or are not a JSON list. Copies of a page repeat its elements.
    """
    pages = landed.filter(F.col("endpoint") == DISCOVERY).select(
        "run_id", "owner", F.col("id").alias("page_id"), "fetched_at_utc",
        F.when(succeeded() & payload.text_is_list("body"), payload.parse("body")).alias("v"))
    el = pages.select("run_id", "owner", "page_id", "fetched_at_utc", F.col("v").isNotNull().alias("listed"),
                      F.posexplode_outer(payload.elements(F.col("v"))).alias("pos", "e"))
    e = F.col("e")
    keep = payload.is_object(e) & (payload.string(e, "$.owner.login") == F.col("owner")) & payload.nonempty_string(e, "$.name").isNotNull()
    return el.select(*LISTED_COLUMNS, "listed", F.coalesce(keep, F.lit(False)).alias("keep"),
                     *object_fields(e), payload.sorted_json(e).alias("raw_json")).withColumn("repo", F.col("reported_name"))


def kept_objects(listings: DataFrame) -> DataFrame:
    """Kept objects of the runs whose listing succeeded: one bad page fails its run."""
    failed = listings.filter(~F.col("listed")).select("run_id").distinct()
    return listings.filter("keep").join(failed, "run_id", "left_anti").drop("keep", "listed")


def discovered(landed: DataFrame) -> DataFrame:
    """The kept listing objects, the last one per run and name (page id, then list position)."""
    return last_listed(kept_objects(read_listings(landed)))


def last_listed(kept: DataFrame) -> DataFrame:
    w = Window.partitionBy("run_id", "repo").orderBy(F.desc("page_id"), F.desc("pos"))
    return kept.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def discover_repositories(landed: DataFrame) -> DataFrame:
    return discovered(landed).select("run_id", "owner", "repo", "upstream_id")


def discovery_snapshots(landed: DataFrame) -> DataFrame:
    """Descriptive fields and the raw object of each repository discovered in each run."""
    return discovered(landed).select(
        "run_id", "owner", "repo", "upstream_id", "full_name", "private", "fork", "archived", "disabled", "default_branch",
        "html_url", "pushed_at", "upstream_updated_at", F.col("fetched_at_utc").alias("discovered_at_utc"), "raw_json")


def configured_names(tracked_lines: DataFrame) -> DataFrame:
    """``owner, line_no, repo`` of configured names: stripped, no blanks, no ``#`` comments."""
    name = strip("raw_line")
    return (tracked_lines.select("owner", "line_no", name.alias("repo"))
            .filter((F.length("repo") > 0) & ~F.col("repo").startswith("#")))


def endpoints_frame(spark: SparkSession) -> DataFrame:
    """The six per-repository endpoints as a constant six-row frame."""
    return spark.createDataFrame([(e,) for e in REPOSITORY_ENDPOINTS], "endpoint string")


def collection_worklist(landed: DataFrame, tracked_lines: DataFrame) -> DataFrame:
    """Requests each run should make: configured names, then discovered names, six endpoints each.

    Runs are those whose listing kept at least one object. A name keeps its first occurrence
    (configured before discovered, then line, page and list order); ``position`` numbers the kept
    names of a run.
    """
    objs = kept_objects(read_listings(landed))
    runs = objs.select("run_id", "owner").distinct()
    cfg = runs.join(configured_names(tracked_lines), "owner").select(
        "run_id", "owner", "repo",
        F.struct(F.lit(0).alias("src"), F.col("line_no").cast("bigint").alias("o1"), F.lit(0).alias("o2")).alias("_o"))
    disc = objs.select("run_id", "owner", "repo", F.struct(
        F.lit(1).alias("src"), F.col("page_id").alias("o1"), F.col("pos").cast("int").alias("o2")).alias("_o"))
    names = cfg.unionByName(disc).groupBy("run_id", "owner", "repo").agg(F.min("_o").alias("_o"))
    # One run of a large owner lists many names; number them without a per-run task.
    names = ordinal_within(names, ["run_id"], [F.col("_o"), F.col("repo")], "position").select(
        "run_id", "owner", "repo", "position")
    eps = endpoints_frame(landed.sparkSession)
    return names.crossJoin(F.broadcast(eps)).select("run_id", "owner", "repo", "position", "endpoint")


def collection_coverage(landed: DataFrame, tracked_lines: DataFrame) -> DataFrame:
    """Per run: expected, landed, missing and unexpected (repository, endpoint) requests."""
    expected = collection_worklist(landed, tracked_lines).select(
        "run_id", "repo", "endpoint", F.lit(True).alias("_exp"))
    got = (landed.filter(F.col("repo").isNotNull()).select("run_id", "repo", "endpoint").distinct()
           .withColumn("_got", F.lit(True)))
    j = expected.join(got, ["run_id", "repo", "endpoint"], "full_outer")
    exp, land = F.coalesce("_exp", F.lit(False)), F.coalesce("_got", F.lit(False))
    return j.groupBy("run_id").agg(
        F.count(F.when(exp, True)).alias("expected"),
        F.count(F.when(land, True)).alias("landed"),
        F.count(F.when(exp & ~land, True)).alias("missing"),
        F.count(F.when(land & ~exp, True)).alias("unexpected"))


def listing_changes(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Names added to or removed from an owner's listing between consecutive counted runs."""
    names = discovered(landed).select("run_id", "repo")
    counted_runs = (names.select("run_id").distinct()
                    .join(runs.select(F.col("id").alias("run_id"), "owner", "collected_at_utc"), "run_id"))
    w = Window.partitionBy("owner").orderBy("collected_at_utc", "run_id")
    pairs = (counted_runs.withColumn("prev_run_id", F.lag("run_id").over(w))
             .filter(F.col("prev_run_id").isNotNull()).select("run_id", "owner", "prev_run_id"))
    cur = pairs.join(names, "run_id")
    prev = pairs.join(names.withColumnRenamed("run_id", "prev_run_id"), "prev_run_id")
    added = cur.join(names.withColumnRenamed("run_id", "prev_run_id"), ["prev_run_id", "repo"], "left_anti")
    removed = prev.join(names, ["run_id", "repo"], "left_anti")
    return (added.select("run_id", "owner", "repo", F.lit("added").alias("change"))
            .unionByName(removed.select("run_id", "owner", "repo", F.lit("removed").alias("change"))))
