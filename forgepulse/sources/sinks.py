"""Where jobs write, and how.

Jobs never write over a table they read. Each run writes to a fresh folder under the shared folder
that the cluster names in ``spark.checkpoint.dir`` (or under an output folder the caller passes),
so a retried task or a re-run job can overwrite its own output without touching its inputs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their output"
        )
    return configured.rstrip("/")


def fresh_location(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new, unused folder for one run of ``job``."""
    root = (out_dir or f"{shared_dir(spark)}/forgepulse").rstrip("/")
    return f"{root}/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table; ``overwrite`` makes a retry of the same write idempotent."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_by_day(df: DataFrame, path: str) -> None:
    """Write a table of dated rows so that each file, and each row group in it, covers few days.

    A filter on days then skips most of the table. Ranges also follow the repository, so one busy day
    spreads over several files. ``df`` is read twice, once to find the ranges.
    """
    order = [c for c in ("day_utc", "snapshot_date_utc", "repository_id") if c in df.columns]
    write_parquet(df.repartitionByRange(*order).sortWithinPartitions(*order), path)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` in place of the partitions that it has rows for; all others stay.

    ``df`` has to be stored already (for example checkpointed) if it was read from ``path``.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def write_json_dataset(df: DataFrame, path: str) -> None:
    """Export a dataset as JSON lines with sorted keys and explicit nulls."""
    (df.select(*sorted(df.columns)).write.mode("overwrite")
     .option("ignoreNullFields", "false").json(path))


def materialize(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage at a durable table."""
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(tasks: dict[str, Callable[[], object]], max_workers: int = 4) -> dict:
    """Run independent Spark actions (for example the writes of one job) as concurrent jobs.

    Each task is submitted from its own thread; the scheduler interleaves their stages, so small
    writes no longer wait for each other. Results by name; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
