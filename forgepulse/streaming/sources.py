"""File stream sources for archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources import schemas


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` at ``path`` (a folder of files, or one file)."""
    reader = spark.readStream.schema(schemas.schema(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent)


def archive_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, f"{base_dir.rstrip('/')}/{name}.parquet", name, max_files)


def batch_folder(root: str, batch_id: int) -> str:
    """The folder a micro-batch owns; rewriting it on a retry replaces the same rows."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batch folders under ``root`` whose write completed (they hold ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    ids = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def start_with_state_partitions(spark: SparkSession, writer, partitions: int | None = None):
    """Start a stateful streaming query with ``partitions`` state partitions.

    The number of state partitions is fixed when a query first starts (the checkpoint keeps it
    across restarts) and comes from ``spark.sql.shuffle.partitions``. By default it is set to the
    cluster's default parallelism for the start only, so the state is spread over every core
    without paying for hundreds of near-empty state partitions per micro-batch.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)
