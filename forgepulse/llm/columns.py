"""Small helpers on columns that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, result: Column, fields: list[str]) -> DataFrame:
    """``df`` with the fields of a struct column as columns of their own.

    A field replaces an input column of the same name (in any letter case), so tables that already
    carry such a column don't end up with two.
    """
    taken = {f.lower() for f in fields}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    inner = df.select(*kept, result.alias("_result"))
    return inner.select(*[F.col(f"`{c}`") for c in inner.columns if c != "_result"],
                        *[F.col("_result")[f].alias(f) for f in fields])


def text_key(text: str = "text") -> Column:
    """A 128-bit key of a text's content; equal texts share it, and null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))))
