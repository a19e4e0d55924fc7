"""Bringing archive files written before later columns existed to the current schema.

Files are read per folder with their own schema, so a column that is missing from an old file can
be told apart from a NULL stored in a current one. Added columns take the defaults the archive
has always used: counters 0, ``trail_days`` 3, everything else NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.sources import schemas

COUNTER_DEFAULTS = {"stargazers_count": 0, "watchers_count": 0, "subscribers_count": 0,
                    "forks_count": 0, "trail_days": 3}


def conform(df: DataFrame, name: str) -> DataFrame:
    """``df`` with table ``name``'s current columns, in order; added columns get their defaults."""
    target = schemas.schema(name)
    present = set(df.columns)
    cols = []
    for f in target.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            default = COUNTER_DEFAULTS.get(f.name)
            cols.append(F.lit(default).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_conformed(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Read old and current files of one table together, conformed to the current schema."""
    if not paths:
        return spark.createDataFrame([], schemas.schema(name))
    parts = [conform(spark.read.parquet(p), name) for p in paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
