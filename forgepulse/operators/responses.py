"""Landed API responses: counting, classifying and archiving them as the raw log.

A request may land more than once (an exact copy, or a retry within the same run). Exact copies
share an id; of the rows for one run, owner, repository and endpoint only the highest id counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions import payload

REPOSITORY_ENDPOINTS = ("repo", "clones", "views", "popular_paths", "popular_referrers", "forks")
DISCOVERY = "discover_repos"
REQUEST_KEY = ("run_id", "owner", "repo", "endpoint")


def succeeded(status: Column | str = "status_code") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.between(200, 299), F.lit(False))


def counted(landed: DataFrame, endpoints: tuple[str, ...] | None = None) -> DataFrame:
    """The counted response of each request: the highest id per run, owner, repository, endpoint.

    Adds ``ok`` and ``first_id`` (the smallest landed id of the request; kept if the input already
    carries it, so counting already-counted rows keeps the original first id). Both windows share
    one shuffle on the request key.
    """
    rows = landed if endpoints is None else landed.filter(F.col("endpoint").isin(*endpoints))
    key = Window.partitionBy(*REQUEST_KEY)
    if "first_id" not in rows.columns:
        rows = rows.withColumn("first_id", F.min("id").over(key))
    w = key.orderBy(F.desc("id"))
    return (rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
            .withColumn("ok", succeeded()))


def error_text(status: Column, body: Column, transport_error: Column) -> Column:
    """The error the collector records for a failed response; NULL on success."""
    parsed = payload.parse(body)
    message = F.when(payload.text_is_object(body), payload.nonempty_string(parsed, "$.message"))
    http = F.concat(F.lit("HTTP "), status.cast("string"))
    non_json = (F.length(body) > 0) & parsed.isNull()
    return (
        F.when(succeeded(status), F.lit(None).cast("string"))
        .when(status.isNotNull(),
              F.when(message.isNotNull(), F.concat(http, F.lit(": "), message))
              .when(non_json, F.concat(http, F.lit(": non-JSON error body")))
              .otherwise(http))
        .when(transport_error == "timeout", F.lit("Timeout"))
        .otherwise(F.concat(F.lit("URL error: "), F.coalesce(transport_error, F.lit(""))))
    )


def classify_responses(landed: DataFrame) -> DataFrame:
    """``id, ok, error, body_empty`` per distinct landed id."""
    return landed.select(
        "id", succeeded().alias("ok"),
        error_text(F.col("status_code"), F.col("body"), F.col("transport_error")).alias("error"),
        (F.coalesce(F.length("body"), F.lit(0)) == 0).alias("body_empty")).dropDuplicates(["id"])


def read_log(landed: DataFrame) -> DataFrame:
    """Every landed response as the raw log holds it, superseded ones included, and whether a listing page
    is a readable list (``listed``). Rows that were read before stay as they are.

    Bodies are read here, before any shuffle: a query that needs no ``response_json`` moves none.
    """
    if "listed" in landed.columns:
        return landed
    page, parsed = F.col("endpoint") == DISCOVERY, payload.parse("body")
    return landed.select(
        "id", *REQUEST_KEY, "url", "status_code", succeeded().alias("ok"),
        error_text(F.col("status_code"), F.col("body"), F.col("transport_error")).alias("error"),
        F.when(~page, payload.sorted_json(parsed)).alias("response_json"), "fetched_at_utc",
        (page & succeeded() & payload.text_is_list("body") & parsed.isNotNull()).alias("listed"))


def repository_partitions(landed: DataFrame) -> int:
    """Over how many partitions the rows read from ``landed`` are spread by repository.

    It follows the number of the scan's tasks, so a partition holds what a quarter of one of them reads,
    however much has landed.
    """
    return 4 * max(1, landed.select("id").rdd.getNumPartitions())


def by_repository(rows: DataFrame, partitions: int | None) -> DataFrame:
    """``rows`` with each repository's in one of ``partitions``, if given.

    Frames that are spread alike meet without another shuffle, in whatever is grouped or joined by
    repository and more.
    """
    return rows.repartition(partitions, "owner", "repo") if partitions else rows


def newest_elements(elements: DataFrame, partitions: int | None = None) -> DataFrame:
    """Of the elements read from all responses, those of each request's counted response, copies once.

    ``elements`` has the request's columns, ``id``, ``pos`` and ``shaped``: whether the row holds an element.
    A response without elements is there as a row without one, so that it supersedes earlier attempts.
    ``partitions`` spreads them by repository (``by_repository``), which suits short lists.
    """
    elements = by_repository(elements, partitions)
    newest_first = Window.partitionBy(*REQUEST_KEY).orderBy(F.desc("id"), "pos")
    copy = (F.lag("id").over(newest_first) == F.col("id")) & (F.lag("pos").over(newest_first) == F.col("pos"))
    ranked = elements.withColumns({"_counted": F.first("id").over(newest_first), "_copy": F.coalesce(copy, F.lit(False))})
    return ranked.filter((F.col("id") == F.col("_counted")) & ~F.col("_copy") & F.col("shaped")).drop("_counted", "_copy", "shaped")


RAW_LOG_COLUMNS = ("id", "run_id", "owner", "repo", "endpoint", "url", "status_code", "ok", "error",
                   "response_json", "fetched_at_utc")


def archive_responses(landed: DataFrame) -> DataFrame:
    """The raw log: one row per run, owner, repository and endpoint (discovery pages excluded).

    ``id`` is the first landed id of the request and the other columns come from the last one;
    ``response_json`` is the body re-serialised with sorted keys (NULL when not JSON).
    """
    last = counted(read_log(landed).filter(F.col("endpoint") != DISCOVERY))
    return last.withColumn("id", F.col("first_id")).select(*RAW_LOG_COLUMNS)


def log_entries(landed: DataFrame) -> DataFrame:
    """The raw log's rows as they are stored: with the id of the response they hold and its fetch date."""
    last = counted(read_log(landed).filter(F.col("endpoint") != DISCOVERY)).withColumn("response_id", F.col("id"))
    return last.withColumn("id", F.col("first_id")).select(
        *RAW_LOG_COLUMNS, "response_id", F.lit(False).alias("superseded"), F.to_date("fetched_at_utc").alias("fetch_date"))


def merge_log(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored log rows and new ones, one per request: the response with the highest id, under the first id.

    If the response that counts now was fetched on another date, its predecessor stays as a row that is
    marked ``superseded`` and has no JSON, so that a date's rows are replaced even if no other is left.
    """
    both = stored.unionByName(new)
    request = Window.partitionBy(*REQUEST_KEY)
    newest_first = request.orderBy(F.desc("response_id"), "superseded", "fetch_date")
    both = both.withColumns({"id": F.min("id").over(request), "_rn": F.row_number().over(newest_first),
                             "_date": F.first("fetch_date").over(newest_first)})
    old = (F.col("_rn") > 1)
    return (both.filter(~old | (F.col("fetch_date") != F.col("_date")))
            .withColumn("superseded", F.col("superseded") | old)
            .withColumn("response_json", F.when(~F.col("superseded"), F.col("response_json"))).drop("_rn", "_date"))


def endpoint_failure_rates(raw_log: DataFrame) -> DataFrame:
    """Requests, failures and failure rate per endpoint and UTC fetch day."""
    failed = ~F.col("ok")
    return raw_log.groupBy("endpoint", F.to_date("fetched_at_utc").alias("fetch_day")).agg(
        F.count("*").alias("requests"),
        F.count(F.when(failed, True)).alias("failures"),
        F.count(F.when(failed & F.col("status_code").isNotNull(), True)).alias("http_failures"),
        F.count(F.when(failed & F.col("status_code").isNull(), True)).alias("transport_failures"),
    ).withColumn("failure_rate", F.col("failures") / F.col("requests"))


def recent_failures(raw_log: DataFrame, runs: DataFrame, limit: int | None = 25) -> DataFrame:
    """The most recent failed requests, with the run's collection time."""
    failed = raw_log.filter(~F.col("ok"))
    r = runs.select(F.col("id").alias("run_id"), "collected_at_utc")
    out = failed.join(r, "run_id").select(
        F.col("id").alias("response_id"), "run_id", "collected_at_utc", "owner", "repo", "endpoint",
        "status_code", "error").orderBy(F.desc("response_id"))
    return out.limit(limit) if limit else out
