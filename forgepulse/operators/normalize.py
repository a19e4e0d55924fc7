"""Normalising successful responses into archive rows.

Reading and selecting are apart. A reader turns every landed response of its endpoints into typed
elements where it lies, so bodies never travel; a response without elements leaves one row that isn't
``shaped``. ``newest_elements`` then keeps, of these narrow rows, the elements of each request's counted
response. Elements carry a ``reason``: those without one are the normalised rows, the others are rejects
(unreadable elements the collector would have failed the whole run on). Elements of the wrong shape (not
an object, no subject, a timestamp of the wrong type) are skipped and appear in neither. The 0-based list
position of an element orders every write together with the run and response ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions import payload
from forgepulse.functions.dates import day_prefix
from forgepulse.operators.responses import newest_elements, succeeded

RESPONSE = ("id", "run_id", "owner", "repo", "endpoint", "fetched_at_utc")


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """The first failed check's text, else NULL."""
    out = None
    for ok, text in checks:
        out = F.when(~ok, F.lit(text)) if out is None else out.when(~ok, F.lit(text))
    return out


def _listed(landed: DataFrame, endpoints: tuple[str, ...], elements: Column) -> DataFrame:
    """The elements ``e`` of each successful response's list at their ``pos``."""
    rows = landed.filter(F.col("endpoint").isin(*endpoints))
    return rows.select(*RESPONSE, F.posexplode_outer(F.when(succeeded(), elements)).alias("pos", "e"))


def read_daily(landed: DataFrame) -> DataFrame:
    """Elements of ``views`` and ``clones`` bodies (an object with a list under that name)."""
    body = payload.parse("body")
    days = F.when(F.col("endpoint") == "views", payload.elements(body, "$.views")).otherwise(payload.elements(body, "$.clones"))
    e = F.col("e")
    ts = payload.string(e, "$.timestamp")
    count, count_ok = payload.counter(e, "$.count")
    uniques, uniques_ok = payload.counter(e, "$.uniques")
    day = day_prefix(ts)
    return _listed(landed, ("views", "clones"), days).select(
        *RESPONSE, "pos", F.col("endpoint").alias("kind"), (payload.is_object(e) & ts.isNotNull()).alias("shaped"),
        day.alias("day_utc"), count.alias("count"), uniques.alias("uniques"),
        _reason([(day.isNotNull(), "unreadable timestamp"), (count_ok, "unreadable count"),
                 (uniques_ok, "unreadable uniques")]).alias("reason"))


DAILY_COLUMNS = ("id", "run_id", "owner", "repo", "pos", "day_utc", "count", "uniques")


def daily_elements(landed: DataFrame) -> DataFrame:
    """Elements of both daily endpoints with ``kind`` (``views`` or ``clones``) and ``reason``."""
    return newest_elements(read_daily(landed))


def normalize_daily(landed: DataFrame, kind: str) -> DataFrame:
    return daily_elements(landed.filter(F.col("endpoint") == kind)).filter(F.col("reason").isNull()).select(*DAILY_COLUMNS)


def normalize_views(landed: DataFrame) -> DataFrame:
    return normalize_daily(landed, "views")


def normalize_clones(landed: DataFrame) -> DataFrame:
    return normalize_daily(landed, "clones")


def read_snapshots(landed: DataFrame, subject: str) -> DataFrame:
    """Elements of popular-paths (``subject='path'``) or popular-referrers bodies (a JSON list)."""
    endpoint = "popular_paths" if subject == "path" else "popular_referrers"
    e = F.col("e")
    value = payload.string(e, f"$.{subject}")
    count, count_ok = payload.counter(e, "$.count")
    uniques, uniques_ok = payload.counter(e, "$.uniques")
    extra = [payload.string(e, "$.title").alias("title")] if subject == "path" else []
    return _listed(landed, (endpoint,), payload.elements(payload.parse("body"))).select(
        *RESPONSE, "pos", (payload.is_object(e) & value.isNotNull()).alias("shaped"),
        F.to_date("fetched_at_utc").alias("snapshot_date_utc"), value.alias(subject), *extra,
        count.alias("count"), uniques.alias("uniques"),
        _reason([(count_ok, "unreadable count"), (uniques_ok, "unreadable uniques")]).alias("reason"))


def snapshot_elements(landed: DataFrame, subject: str) -> DataFrame:
    return newest_elements(read_snapshots(landed, subject))


def normalize_paths(landed: DataFrame) -> DataFrame:
    return snapshot_elements(landed, "path").filter(F.col("reason").isNull()).select(
        "id", "run_id", "owner", "repo", "pos", "snapshot_date_utc", "path", "title", "count", "uniques")


def normalize_referrers(landed: DataFrame) -> DataFrame:
    return snapshot_elements(landed, "referrer").filter(F.col("reason").isNull()).select(
        "id", "run_id", "owner", "repo", "pos", "snapshot_date_utc", "referrer", "count", "uniques")


METADATA_COUNTERS = ("stargazers_count", "watchers_count", "subscribers_count", "open_issues_count")


def forks_count(v: Column) -> Column:
    """``forks_count`` when above 0, else ``forks``, else 0 (a junk value counts as missing)."""
    fc, _ = payload.counter(v, "$.forks_count")
    fk, _ = payload.counter(v, "$.forks")
    return F.when(fc > 0, fc).otherwise(F.coalesce(fk, F.lit(0)))


def _objects(landed: DataFrame) -> DataFrame:
    """The repository object ``e`` of each ``repo`` response, null unless it succeeded with one, and
    whether it succeeded with any body (``has_body``)."""
    readable = succeeded() & payload.text_is_object("body")
    return landed.filter(F.col("endpoint") == "repo").select(
        *RESPONSE, F.lit(-1).alias("pos"), (succeeded() & (F.coalesce(F.length("body"), F.lit(0)) > 0)).alias("has_body"),
        F.when(readable, payload.parse("body")).alias("e"))


def read_metadata(landed: DataFrame) -> DataFrame:
    """Daily counters of ``repo`` responses whose body is a JSON object."""
    reads = {c: payload.counter(F.col("e"), f"$.{c}") for c in METADATA_COUNTERS}
    return _objects(landed).select(
        *RESPONSE, "pos", F.col("e").isNotNull().alias("shaped"), F.to_date("fetched_at_utc").alias("snapshot_date_utc"),
        *[reads[c][0].alias(c) for c in METADATA_COUNTERS], forks_count(F.col("e")).alias("forks_count"),
        _reason([(reads[c][1], f"unreadable {c}") for c in METADATA_COUNTERS]).alias("reason"))


def metadata_elements(landed: DataFrame) -> DataFrame:
    return newest_elements(read_metadata(landed))


def normalize_metadata(landed: DataFrame) -> DataFrame:
    return metadata_elements(landed).filter(F.col("reason").isNull()).select(
        "id", "run_id", "owner", "repo", "snapshot_date_utc", "stargazers_count", "watchers_count",
        "subscribers_count", "forks_count", "open_issues_count")


def object_fields(v: Column) -> list[Column]:
    """What a repository object says: the fourteen attributes and the owner and name it reports."""
    return [
        payload.integer(v, "$.id").alias("upstream_id"),
        payload.string(v, "$.full_name").alias("full_name"),
        *[payload.flag(v, f"$.{f}").alias(f) for f in ("private", "fork", "archived", "disabled")],
        payload.string(v, "$.default_branch").alias("default_branch"),
        payload.string(v, "$.html_url").alias("html_url"),
        payload.instant(v, "$.pushed_at").alias("pushed_at"),
        payload.instant(v, "$.updated_at").alias("upstream_updated_at"),
        *[payload.counter(v, f"$.{c}")[0].alias(c) for c in ("stargazers_count", "watchers_count", "subscribers_count")],
        forks_count(v).alias("forks_count"),
        payload.nonempty_string(v, "$.owner.login").alias("reported_owner"),
        payload.nonempty_string(v, "$.name").alias("reported_name"),
    ]


def read_objects(landed: DataFrame) -> DataFrame:
    """Fields of the object in each ``repo`` response, and whether the response had a body (``has_body``)."""
    return _objects(landed).select(*RESPONSE, "pos", "has_body", F.col("e").isNotNull().alias("shaped"), *object_fields(F.col("e")))


def read_identities(landed: DataFrame) -> DataFrame:
    """The upstream id in each ``repo`` response's object, null unless it is a JSON integer."""
    return _objects(landed).select(*RESPONSE, "pos", F.col("e").isNotNull().alias("shaped"),
                                   payload.json_integer(F.col("e"), "$.id").alias("upstream_id"))


def read_forks(landed: DataFrame) -> DataFrame:
    """Elements of ``forks`` bodies (a JSON list of fork objects)."""
    e = F.col("e")
    full_name, name = payload.string(e, "$.full_name"), payload.string(e, "$.name")
    login = payload.string(e, "$.owner.login")
    stars, stars_ok = payload.counter(e, "$.stargazers_count")
    return _listed(landed, ("forks",), payload.elements(payload.parse("body"))).select(
        *RESPONSE, "pos", payload.is_object(e).alias("shaped"), full_name.alias("fork_full_name"), login.alias("fork_owner"),
        name.alias("fork_repo"), payload.instant(e, "$.created_at").alias("fork_created_at"),
        payload.string(e, "$.default_branch").alias("default_branch"),
        payload.string(e, "$.html_url").alias("html_url"),
        payload.instant(e, "$.pushed_at").alias("pushed_at"),
        stars.alias("stargazers_count"), F.col("fetched_at_utc").alias("collected_at_utc"),
        _reason([(full_name.isNotNull(), "missing full_name"), (name.isNotNull(), "missing name"),
                 (login.isNotNull(), "missing owner.login"),
                 (stars_ok, "unreadable stargazers_count")]).alias("reason"))


def fork_elements(landed: DataFrame) -> DataFrame:
    return newest_elements(read_forks(landed))


def quarantine_rejects(landed: DataFrame, parts: list[DataFrame] | None = None) -> DataFrame:
    """Every element or response the normalisers could not read, with the failed field.

    ``parts`` are the elements as the readers give them, if the caller already has them. Besides the rejects,
    only the first row of each response is looked at further: it tells which response counts.
    """
    if parts is None:
        parts = [read_daily(landed), read_snapshots(landed, "path"), read_snapshots(landed, "referrer"),
                 read_forks(landed), read_metadata(landed)]
    rejected = F.col("shaped") & F.col("reason").isNotNull()
    rows = [p.filter(F.coalesce(F.col("pos"), F.lit(0)).isin(-1, 0) | rejected).select(
        *RESPONSE, "pos", "reason", rejected.alias("shaped")) for p in parts]
    return newest_elements(reduce(DataFrame.unionByName, rows)).select("id", "pos", "endpoint", "run_id", "reason")
