"""Mixing sources to target weights: which documents a training mix takes, and how often.

Every document has a fixed place between 0 and 2^60, the hash of its key. A source takes all its
documents as often as its target holds its size, and once more those whose place lies below a
threshold, so a larger target always takes a superset. The threshold comes from sums of sizes by
source and leading bits of the place: the bucket in which the sums reach the target is split by its
next bits, all others are settled. Nothing is sorted, and only bucket sums are shuffled.

A null source is a source of its own, and a null size counts as 0. Rows that share a key share a
place and are taken together. A source without a weight, or without any size, takes nothing. An empty
table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.columns import attach

#: Bits of a place, and how many of them each histogram tells apart.
PLACE_BITS, STEP = 60, 12
#: Sources up to which their figures, some 50 bytes each, are sent to every task.
FEW_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("bigint")


def fill_targets(sources: DataFrame, share: float, repeats: float) -> DataFrame:
    """``sources`` (source, weight, source_size) with the ``target`` of each.

    All targets together are ``share`` times all sizes and lie in proportion to the weights, but none
    exceeds ``repeats`` times its source's size: what is cut goes to the others by weight. So there is
    one level for all, and a source's target is its weight times the level, or its limit. A rising
    level reaches the limits one by one; the right level is the highest that the rest of the total
    gives to the sources not yet cut.
    """
    limit, weighted = repeats * F.col("source_size"), F.col("weight") > 0
    order = Window.orderBy(F.try_divide(limit, F.col("weight")), "source")
    total = share * F.sum("source_size").over(Window.partitionBy())
    before = F.sum(F.when(weighted, limit)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.max("_level").over(Window.partitionBy())
    target = F.when(weighted, F.least(limit, F.col("weight") * level)).otherwise(0)
    return (sources.withColumn("_level", F.try_divide(total - F.coalesce(before, F.lit(0)), weights))
            .withColumn("target", target.cast("double")).drop("_level"))


def mix_sources(df: DataFrame, weights: DataFrame, share: float = 1.5, repeats: float = 2,
                size: str = "size", source: str = "source", key: str = "doc_id") -> DataFrame:
    """``df`` with ``source_size``, the source's ``target`` and ``taken``: how much of the row's size
    the mix takes, repeats counted.

    weights: ``source, weight``, one row per source. share: size of the mix against all of ``df``.
    repeats: how often a source may be taken at most. ``df`` is read a few times, so pass a stored
    table if its sizes are costly. What a source takes misses its target by half a document at most.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`")), 64 - PLACE_BITS)
    amount = F.coalesce(F.col(f"`{size}`").cast("bigint"), F.lit(0))
    rows = df.select(F.col(f"`{source}`").alias("source"), place.alias("place"), amount.alias("amount"))

    def histogram(part: DataFrame, shift: int) -> DataFrame:
        return part.groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(
            F.sum("amount").alias("amount"), F.count("*").alias("documents"), F.max("place").alias("last"))

    shift = PLACE_BITS - STEP
    sums = histogram(rows, shift).checkpoint()
    sizes = sums.groupBy("source").agg(F.sum("amount").alias("source_size"))
    named = weights.select(F.col("source").alias("_name"), F.col("weight").cast("double"))
    weighted = sizes.join(named, F.col("source").eqNullSafe(F.col("_name")), "left").drop("_name")
    targets = fill_targets(weighted.fillna(0, ["weight"]), share, repeats).checkpoint()
    few = targets.count() <= FEW_SOURCES

    def beside(left: DataFrame, figures: DataFrame, name: str = "source") -> DataFrame:
        """``left`` with the figures of each row's source, which ``_mix_source`` names."""
        same = F.col(f"`{name}`").eqNullSafe(F.col("_mix_source"))
        return left.join(F.broadcast(figures) if few else figures, same, "left").drop("_mix_source")

    named_source = F.col("source").alias("_mix_source")
    full = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    missing = targets.select(named_source, (F.col("target") - full * F.col("source_size")).alias("missing"))
    while True:
        before = F.sum("amount").over(Window.partitionBy("source").orderBy("bucket")) - F.col("amount")
        edges = (beside(sums, missing).withColumn("before", before)
                 .where("before < missing and missing <= before + amount")
                 .withColumn("missing", F.col("missing") - F.col("before")).checkpoint())
        if shift == 0 or not edges.where("documents > 1").head(1):
            break
        edge = edges.select(named_source, F.col("bucket").alias("edge"))
        rows = beside(rows, edge).where(F.shiftright("place", shift) == F.col("edge")).drop("edge")
        missing = edges.select(named_source, "missing")
        shift -= STEP
        sums = histogram(rows, shift)
    # The document on the edge is taken if that brings its source nearer to the target.
    end = F.col("last") + F.when(2 * F.col("missing") >= F.col("amount"), 1).otherwise(0)
    figures = beside(targets, edges.select(named_source, end.alias("end"))).select(
        named_source, F.struct("source_size", "target", full.alias("full"), "end").alias("_mix"))
    once_more = F.when(place < F.col("_mix.end"), amount).otherwise(0)
    result = F.struct(F.col("_mix.source_size").alias("source_size"), F.col("_mix.target").alias("target"),
                      (amount * F.col("_mix.full") + once_more).cast("bigint").alias("taken"))
    return attach(beside(df, figures, source), result, ["source_size", "target", "taken"]).drop("_mix")
