"""Positions within groups numbered without one task per group equal row_number()."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from forgepulse.functions.ranking import ordinal_within


def test_ordinal_matches_row_number_with_a_hot_group(spark):
    # Made-up rows: group 0 holds two thirds of them, with ties on the score.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 7).otherwise(F.lit(0)).alias("g"),
        (F.col("id") % 11).alias("score"), F.col("id").alias("key"))
    order = [F.desc("score"), F.col("key")]
    got = ordinal_within(df, ["g"], order, "pos", partitions=16)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int"))
    assert got.columns == ["g", "score", "key", "pos"]
    assert sorted(got.collect()) == sorted(want.collect())
