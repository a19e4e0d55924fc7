"""Positions within groups that stay parallel when one group holds a large share of the rows.

``row_number().over(Window.partitionBy(group))`` sorts each group in a single task. Here the rows
are range-partitioned on ``(group, order)`` instead, so a big group is spread over many partitions
of similar size. Inside each partition the rows are sorted and numbered; a small table of row
counts per (partition, group) gives every partition the number of rows of its group that sit in
earlier partitions, and the position is that offset plus the local number. The count table has
at most one row per partition and group slice, so its size is bounded by the number of
partitions plus the number of groups. The numbered rows are checkpointed (one eager job) so that
the counts and the numbering come from the same materialised partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def ordinal_within(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "rank",
                   partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row in its group under ``order``.

    ``order`` must be a total order within each group (end it with the row's key), so that the
    numbering is deterministic and a recomputed partition numbers its rows the same way.
    """
    keys = [F.col(c) for c in group_cols] + order
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    numbered = ranged.sortWithinPartitions(*keys).withColumn("_mid", F.monotonically_increasing_id())
    # Range bounds are sampled, so two separate computations of this exchange could split the rows
    # differently; the numbered rows are checkpointed once and both uses below read the same copy.
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).checkpoint(eager=True)
    slices = numbered.groupBy("_pid", *group_cols).agg(
        F.min("_mid").alias("_first_mid"), F.count("*").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = numbered.join(slices.drop("_n"), ["_pid", *group_cols])
    position = F.col("_offset") + (F.col("_mid") - F.col("_first_mid")) + 1
    return out.select(*df.columns, position.cast("int").alias(name))
