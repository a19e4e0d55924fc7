"""Long histories: one unbroken daily series per upstream repository, and which of its days are known.

Stored tables know repositories by name. Names change, and a day without a row may have had no traffic
or no answer. Both jobs here go back to the responses to tell these apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions import payload
from forgepulse.operators import normalize
from forgepulse.operators.merge import landed_rank, merge_latest
from forgepulse.operators.responses import counted, newest_elements
from forgepulse.operators.traffic import registered

NAME = ["owner", "repo"]
#: An answer holds its own date, still running, and the 14 days before.
ANSWER_DAYS = 14


def identity_changes(landed: DataFrame) -> DataFrame:
    """Per name, ``changes``: the runs from which on it stood for another upstream repository, in order.

    Only changes are kept, so a name's list grows with its renames and not with its runs.
    """
    said = newest_elements(normalize.read_identities(landed)).filter(F.col("upstream_id").isNotNull())
    before = F.lag("upstream_id").over(Window.partitionBy(*NAME).orderBy("run_id"))
    changed = said.withColumn("_before", before).filter(~F.col("_before").eqNullSafe(F.col("upstream_id")))
    return changed.groupBy(*NAME).agg(F.sort_array(F.collect_list(F.struct("run_id", "upstream_id"))).alias("changes"))


def identified_writes(landed: DataFrame, repositories: DataFrame, views: DataFrame, clones: DataFrame) -> DataFrame:
    """Stored and landed daily writes with the ``upstream_id`` that their name stood for at their run.

    That is what the name's last response up to the run said, else the registered id, else what its first
    later response said; null if none of these is known. Writes meet one row per name, never each other.
    """
    parts = []
    for kind, stored in (("views", views), ("clones", clones)):
        rank = F.struct(F.col("source_run_id").alias("run"), F.lit(0).alias("tier"),
                        F.col("repository_id").alias("rid"), F.lit(0).alias("pos"))
        parts.append(stored.join(registered(repositories), "repository_id").select(
            F.lit(kind).alias("kind"), *NAME, "day_utc", "count", "uniques", "source_run_id", rank.alias("rank")))
    elements = normalize.daily_elements(landed).filter(F.col("reason").isNull())
    parts.append(elements.select("kind", *NAME, "day_utc", "count", "uniques", F.col("run_id").alias("source_run_id"),
                                 landed_rank().alias("rank")))
    writes = parts[0].unionByName(parts[1]).unionByName(parts[2])
    names = repositories.groupBy(*NAME).agg(F.max("upstream_id").alias("_registered")).join(
        identity_changes(landed), NAME, "full")
    known = F.filter("changes", lambda c: c["run_id"] <= F.col("source_run_id"))
    upstream = F.coalesce(F.try_element_at(known, F.lit(-1))["upstream_id"], F.col("_registered"),
                          F.try_element_at("changes", F.lit(1))["upstream_id"])
    return writes.join(names, NAME, "left").withColumn("upstream_id", upstream).drop("_registered", "changes")


def continuous_history(identified: DataFrame) -> DataFrame:
    """The winning write per upstream repository, kind and day, of writes that have an ``upstream_id``.

    Counts are replaced, never added, so a repository that answered under two names counts once.
    """
    return merge_latest(identified.filter(F.col("upstream_id").isNotNull()), ["upstream_id", "kind", "day_utc"],
                        ["count", "uniques", "source_run_id", *NAME])


def _requests(landed: DataFrame) -> DataFrame:
    """Dates of the daily endpoints' requests, and whether each was answered with a list."""
    body = payload.parse("body")
    kinds = ("views", "clones")
    days = F.when(F.col("endpoint") == "views", payload.elements(body, "$.views")).otherwise(payload.elements(body, "$.clones"))
    rows = landed.filter(F.col("endpoint").isin(*kinds)).select(
        "id", "run_id", *NAME, "endpoint", "status_code", "fetched_at_utc", days.isNotNull().alias("listed"))
    return counted(rows).select(F.col("endpoint").alias("kind"), *NAME, F.to_date("fetched_at_utc").alias("date"),
                                (F.col("ok") & F.col("listed")).alias("answered"))


def _stored_answers(kind: str, stored: DataFrame, repositories: DataFrame, runs: DataFrame) -> DataFrame:
    """Dates of the runs that wrote a repository's stored rows; each proves an answer."""
    dates = runs.select(F.col("id").alias("source_run_id"), F.to_date("collected_at_utc").alias("date"))
    return (stored.select("repository_id", "source_run_id").distinct().join(dates, "source_run_id")
            .join(registered(repositories), "repository_id")
            .select(F.lit(kind).alias("kind"), *NAME, "date", F.lit(True).alias("answered")))


def history_coverage(landed: DataFrame, repositories: DataFrame, runs: DataFrame, views: DataFrame,
                     clones: DataFrame) -> DataFrame:
    """Stretches of days per kind and name that are ``final``, ``partial`` or ``uncovered``.

    A day is final once an answer of a later date holds it, and partial if only one of its own date does.
    Each date with a request settles the days since the one before it, so days are never listed singly.
    """
    key = ["kind", *NAME]
    dates = (_requests(landed).unionByName(_stored_answers("views", views, repositories, runs))
             .unionByName(_stored_answers("clones", clones, repositories, runs))
             .groupBy(*key, "date").agg(F.max("answered").alias("answered")))
    by_date = Window.partitionBy(*key).orderBy("date")
    answer = F.when(F.col("answered"), F.col("date"))
    dates = dates.withColumns({
        "_from": F.coalesce(F.date_add(F.lag("date").over(by_date), 1), F.date_sub("date", ANSWER_DAYS)),
        "_answer": F.min(answer).over(by_date.rowsBetween(0, Window.unboundedFollowing)),
        "_later": F.min(answer).over(by_date.rowsBetween(1, Window.unboundedFollowing))})

    def stretch(first: Column, last: Column, state: Column) -> Column:
        return F.struct(first.alias("first_day"), last.alias("last_day"), state.alias("state"))

    eve, start = F.date_sub("date", 1), F.col("_from")
    held = F.coalesce(F.date_sub("_answer", ANSWER_DAYS), F.col("date"))
    own = (F.when(F.date_sub("_later", ANSWER_DAYS) <= F.col("date"), "final")
           .when(F.col("answered"), "partial").otherwise("uncovered"))
    stretches = dates.select(*key, F.inline(F.array(
        stretch(start, F.least(eve, F.date_sub(held, 1)), F.lit("uncovered")),
        stretch(F.greatest(start, held), eve, F.lit("final")),
        stretch(F.col("date"), F.col("date"), own)))).filter("first_day <= last_day")
    by_day = Window.partitionBy(*key).orderBy("first_day")
    new = (~F.lag("state").over(by_day).eqNullSafe(F.col("state"))).cast("int")
    joined = stretches.withColumn("_new", new).withColumn("_stretch", F.sum("_new").over(by_day))
    out = joined.groupBy(*key, "_stretch", "state").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    return out.select(*key, "first_day", "last_day",
                      (F.datediff("last_day", "first_day") + 1).cast("long").alias("days"), "state")
