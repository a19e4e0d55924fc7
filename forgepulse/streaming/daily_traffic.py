"""The newest views and clones value per repository and day, from a stream of landed responses.

Only the counted response of a request (the highest id per run, owner, repository and endpoint)
may contribute, and a retry can land in a later micro-batch than the attempt it supersedes. A
streaming aggregate keeps, per request, the success flag and daily elements of its highest-id
response so far; this state is as large as one response. Each batch writes the requests it changed.
When the result is read, the last write of each request counts, and per day the element latest by
run, response id and position wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions import payload
from forgepulse.functions.dates import day_prefix
from forgepulse.operators.responses import succeeded
from forgepulse.sources import sinks
from forgepulse.sources.tables import use_utc
from forgepulse.streaming.sources import batch_folder, start_with_state_partitions, table_stream

REQUEST = ["kind", "owner", "repo", "run_id"]


def response_elements(landed: DataFrame) -> DataFrame:
    """One row per views or clones response with its readable daily elements, none if it failed."""
    r = landed.filter(F.col("endpoint").isin("views", "clones")).select(
        F.col("endpoint").alias("kind"), "owner", "repo", "run_id", "id", succeeded().alias("ok"),
        payload.parse("body").alias("v"))

    def element(e, pos):
        count, count_ok = payload.counter(e, "$.count")
        uniques, uniques_ok = payload.counter(e, "$.uniques")
        day = day_prefix(payload.string(e, "$.timestamp"))
        valid = payload.is_object(e) & day.isNotNull() & count_ok & uniques_ok
        return F.struct(F.coalesce(valid, F.lit(False)).alias("valid"), pos.alias("pos"), day.alias("day_utc"),
                        count.alias("count"), uniques.alias("uniques"))

    listed = F.when(F.col("kind") == "views", payload.elements(F.col("v"), "$.views")) \
              .otherwise(payload.elements(F.col("v"), "$.clones"))
    days = F.filter(F.transform(listed, element), lambda e: e["valid"])
    return r.select(*REQUEST, "id", F.when(F.col("ok"), days).alias("days"))


def run(spark: SparkSession, landed_path: str, state_dir: str, checkpoint: str,
        max_files: int | None = None, state_partitions: int | None = None):
    """Process everything available now; returns the finished ``StreamingQuery``.

    Every batch writes the current state of each request it touched.
    """
    use_utc(spark)
    el = response_elements(table_stream(spark, landed_path, "landed_responses", max_files))
    out = el.groupBy(*REQUEST).agg(F.max_by(F.struct("id", "days"), "id").alias("latest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_parquet(batch, batch_folder(state_dir, batch_id))

    writer = (out.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    q = start_with_state_partitions(spark, writer, state_partitions)
    q.awaitTermination()
    return q


def result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per kind, repository and day, the latest element of all requests."""
    rows = spark.read.parquet(state_dir)
    requests = rows.groupBy(*REQUEST).agg(F.max_by("latest", "batch_id").alias("latest"))
    days = requests.select(*REQUEST, F.col("latest.id").alias("id"), F.inline("latest.days"))
    newest = days.groupBy("kind", "owner", "repo", "day_utc").agg(F.max_by(
        F.struct("count", "uniques", F.col("run_id").alias("source_run_id")), F.struct("run_id", "id", "pos")).alias("v"))
    return newest.select("kind", "owner", "repo", "day_utc", "v.*")
