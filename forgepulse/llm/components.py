"""Connected components of a graph that is given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.sources import sinks


def components(links: DataFrame) -> DataFrame:
    """``id`` and the least id of its component as ``root``, for ids in links of ``a`` and ``b``.

    Each round, every id takes the least root among its neighbours' and its own, and then its root's
    root, so chains shrink by half. Rounds are written to the shared folder, which cuts the lineage.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = sinks.materialize(both, spark, sinks.fresh_location(spark, "links"))
    roots = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("root"))
    roots = sinks.materialize(roots, spark, sinks.fresh_location(spark, "components"))
    while True:
        near = both.join(roots, both["b"] == roots["id"]).groupBy("a").agg(F.min("root").alias("near"))
        upper = roots.select(F.col("id").alias("root"), F.col("root").alias("upper"))
        new = (roots.join(near, roots["id"] == near["a"]).join(upper, "root", "left")
               .select("id", "root", F.least("root", "near", "upper").alias("new")))
        new = sinks.materialize(new, spark, sinks.fresh_location(spark, "components"))
        roots = new.select("id", F.col("new").alias("root"))
        if new.where("new <> root").isEmpty():
            return roots
