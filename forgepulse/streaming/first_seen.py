"""First and last appearance of every referrer and path, maintained as snapshots stream in.

A streaming ``groupBy(repository_id, kind, subject).agg(min, max)`` in update mode keeps one
small state row per subject (no watermark: a late row of an old date still moves the minimum).
Each micro-batch writes the changed state rows to its own folder; the current state is, per key,
the row of the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.operators.traffic import registered
from forgepulse.sources import sinks
from forgepulse.sources.tables import use_utc
from forgepulse.streaming.sources import batch_folder, start_with_state_partitions, table_stream

KEY = ["repository_id", "kind", "subject"]


def run(spark: SparkSession, referrers_path: str, paths_path: str, state_dir: str, checkpoint: str,
        max_files: int | None = None, state_partitions: int | None = None):
    """Process everything available now; returns the finished ``StreamingQuery``."""
    use_utc(spark)
    r = table_stream(spark, referrers_path, "popular_referrers_snapshot", max_files).select(
        "repository_id", F.lit("referrer").alias("kind"), F.col("referrer").alias("subject"),
        "snapshot_date_utc")
    p = table_stream(spark, paths_path, "popular_paths_snapshot", max_files).select(
        "repository_id", F.lit("path").alias("kind"), F.col("path").alias("subject"), "snapshot_date_utc")
    agg = r.unionByName(p).groupBy(*KEY).agg(
        F.min("snapshot_date_utc").alias("first_seen_date"),
        F.max("snapshot_date_utc").alias("last_seen_date"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_parquet(batch, batch_folder(state_dir, batch_id))

    writer = (agg.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    q = start_with_state_partitions(spark, writer, state_partitions)
    q.awaitTermination()
    return q


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per key, the state row written by the latest batch."""
    rows = spark.read.parquet(state_dir)
    w = Window.partitionBy(*KEY).orderBy(F.desc("batch_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")


def result(spark: SparkSession, state_dir: str, repositories: DataFrame) -> DataFrame:
    """Registered repositories' subjects, flagged new when first seen on the kind's latest date."""
    state = current_state(spark, state_dir)
    latest = state.groupBy("kind").agg(F.max("last_seen_date").alias("_latest"))
    out = state.join(F.broadcast(latest), "kind").join(registered(repositories), "repository_id")
    return out.select("owner", "repo", "kind", "subject", "first_seen_date", "last_seen_date",
                      (F.col("first_seen_date") == F.col("_latest")).alias("is_new"))
