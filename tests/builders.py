"""Small made-up archives and landed responses for tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources import schemas

T0 = dt.datetime(2024, 1, 15, 9, 15)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of table ``name`` from partial rows (missing columns are NULL)."""
    cols = schemas.columns(name)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.schema(name))


def landed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Landed responses; ``body`` may be given as a Python value and is serialised to JSON."""
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("id", i + 1)
        r.setdefault("run_id", 1)
        r.setdefault("owner", "acme")
        r.setdefault("url", "https://api.forge.example/x")
        r.setdefault("status_code", 200)
        r.setdefault("fetched_at_utc", T0)
        if "body" in r and not isinstance(r["body"], str) and r["body"] is not None:
            r["body"] = json.dumps(r["body"])
        out.append(r)
    return table(spark, "landed_responses", out)


def write_archive(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write an archive folder with one Parquet table per name (absent tables read as empty)."""
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def d(month_day: str) -> dt.date:
    """A 2024 day from ``MM-DD``."""
    return dt.date.fromisoformat(f"2024-{month_day}")
