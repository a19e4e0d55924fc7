"""The ingest job run incrementally on landed responses read as a file stream.

A micro-batch stages its own responses and writes their facts to folders of its own
(``facts/<kind>/batch_id=N``): typed rows, read response by response without any shuffle. It never reads
or writes what landed before, so its work follows the new data alone. A batch that is processed again
rewrites its folders with the same rows.

``finish`` publishes the archive from the stored archive and all facts so far, by the same steps as the
batch job. Copies, retries and late files need no order: ids in the facts tell which response counts.
A later run starts from the published archive with facts of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import merge
from forgepulse.operators.facts import KINDS, Facts, read_facts
from forgepulse.operators.responses import newest_elements, repository_partitions
from forgepulse.plans.ingest import MERGED_DAILY, publish, stage
from forgepulse.sources import schemas, sinks
from forgepulse.sources.tables import Archive, use_utc
from forgepulse.streaming.sources import batch_folder, table_stream


def _process(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    landed = stage(spark, batch, batch_folder(f"{out_dir}/landed", batch_id))
    sinks.run_concurrently({kind: (lambda df=df, kind=kind: sinks.write_parquet(df, batch_folder(f"{out_dir}/facts/{kind}", batch_id)))
                            for kind, df in read_facts(landed).items().items()})


def run(spark: SparkSession, landed_path: str, out_dir: str, checkpoint: str, max_files: int | None = None):
    """Process everything available now; returns the finished ``StreamingQuery``."""
    use_utc(spark)
    stream = table_stream(spark, landed_path, "landed_responses", max_files)
    q = (stream.writeStream.foreachBatch(lambda batch, batch_id: _process(spark, batch, batch_id, out_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def facts_so_far(spark: SparkSession, out_dir: str) -> Facts:
    """The facts of every batch; none before the first one."""
    nothing = read_facts(spark.createDataFrame([], schemas.schema("landed_responses")))
    return Facts(**{kind: spark.read.schema(getattr(nothing, kind).schema).parquet(f"{out_dir}/facts/{kind}") for kind in KINDS})


def result(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The merged daily traffic after everything streamed so far."""
    a = Archive(spark, base_dir)
    facts = facts_so_far(spark, out_dir)
    partitions = repository_partitions(facts.log)
    return merge.merge_daily_traffic(None, a.repositories, a.views, a.clones, partitions=partitions,
                                     elements=newest_elements(facts.daily, partitions))


def finish(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Publish the new archive under ``<out_dir>/archive``; returns the final run statuses."""
    return publish(spark, Archive(spark, base_dir), facts_so_far(spark, out_dir), f"{out_dir}/archive")


def published_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged daily traffic as ``finish`` stored it."""
    return spark.read.parquet(f"{out_dir}/archive/{MERGED_DAILY}").drop("updated_at_utc")
