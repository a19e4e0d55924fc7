"""Promotion-event changes collected as they arrive on a stream.

Files arrive in any order, so a change may land after a later one. Each micro-batch therefore keeps
its changes in a folder of its own, which a repeated batch writes again, and its cost depends on the
new changes only. The events table is the stored table with all changes received so far, applied in
``change_seq`` order by the rules of the batch edit job; ids of new events depend on the stored
table and ``change_seq`` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import events
from forgepulse.sources import sinks
from forgepulse.sources.schemas import schema
from forgepulse.sources.tables import Archive
from forgepulse.streaming.sources import batch_folder, committed_batches, table_stream


def run(spark: SparkSession, changes_path: str, out_dir: str, checkpoint: str, max_files: int | None = None):
    """Process everything available now; returns the finished ``StreamingQuery``."""
    stream = table_stream(spark, changes_path, "event_changes", max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_parquet(batch, batch_folder(f"{out_dir}/changes", batch_id))

    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def received(spark: SparkSession, out_dir: str) -> DataFrame:
    """All changes of completed batches, each once."""
    root = f"{out_dir}/changes"
    folders = [batch_folder(root, b) for b in committed_batches(spark, root)]
    if not folders:
        return spark.createDataFrame([], schema("event_changes"))
    return spark.read.schema(schema("event_changes")).parquet(*folders).dropDuplicates(["change_seq"])


def result(spark: SparkSession, base_dir: str, out_dir: str, default_owner: str) -> DataFrame:
    """The events table after everything received so far."""
    return events.apply_event_changes(Archive(spark, base_dir).events, received(spark, out_dir), default_owner)
