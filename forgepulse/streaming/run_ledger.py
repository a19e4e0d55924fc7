"""Every run's status, kept current while its responses stream in.

A micro-batch leaves only what statuses need: each response without its body, the daily elements, and which
forks were readable. Then
the statuses of the owners in the batch are worked out again and written. Responses may arrive in any
order and more than once: copies and superseded attempts are told apart when the facts are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import ledger, normalize, responses
from forgepulse.sources import sinks
from forgepulse.sources.tables import Archive, use_utc
from forgepulse.streaming.sources import batch_folder, table_stream

LOGGED = ("id", "run_id", "owner", "repo", "endpoint", "status_code", "ok", "listed")


def _write_facts(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    facts = {
        "responses": responses.read_log(batch).select(*LOGGED),
        "elements": normalize.read_daily(batch),
        "forks": normalize.read_forks(batch).select(*normalize.RESPONSE, "pos", "shaped", "reason"),
    }
    sinks.run_concurrently({name: (lambda df=df, name=name: sinks.write_parquet(
        df, batch_folder(f"{out_dir}/{name}", batch_id))) for name, df in facts.items()})


def result(spark: SparkSession, a: Archive, runs: DataFrame, out_dir: str, owners: DataFrame | None = None) -> DataFrame:
    """The ledger of ``runs`` after everything streamed so far; with ``owners``, from their responses only."""

    def facts(name: str) -> DataFrame:
        rows = spark.read.parquet(f"{out_dir}/{name}").drop("batch_id")
        return rows if owners is None else rows.join(owners, "owner", "left_semi")

    elements, forks = (responses.newest_elements(facts(name)) for name in ("elements", "forks"))
    return ledger.run_ledger(facts("responses"), runs, a.repositories, a.views, a.clones, elements, forks)


def run(spark: SparkSession, a: Archive, runs: DataFrame, landed_paths: list[str], out_dir: str, checkpoint: str,
        max_files: int | None = None):
    """Process everything available now at all ``landed_paths``; returns the finished ``StreamingQuery``.

    ``<out_dir>/statuses`` gets the statuses that each batch changed.
    """
    use_utc(spark)
    stream = table_stream(spark, landed_paths[0], "landed_responses", max_files)
    for path in landed_paths[1:]:
        stream = stream.unionByName(table_stream(spark, path, "landed_responses", max_files))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        _write_facts(batch, batch_id, out_dir)
        owners = batch.select("owner").distinct()
        current = result(spark, a, runs.join(owners, "owner", "left_semi"), out_dir, owners)
        sinks.write_parquet(current, batch_folder(f"{out_dir}/statuses", batch_id))

    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q
