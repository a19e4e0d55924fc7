"""Checks of the archive's keys and references, which plain files don't enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = {
    "collection_runs": ["run_uuid"],
    "repositories": ["owner", "repo"],
    "traffic_views_daily": ["repository_id", "day_utc"],
    "traffic_clones_daily": ["repository_id", "day_utc"],
    "popular_paths_snapshot": ["repository_id", "snapshot_date_utc", "path"],
    "popular_referrers_snapshot": ["repository_id", "snapshot_date_utc", "referrer"],
    "repository_metadata_snapshots": ["repository_id", "snapshot_date_utc"],
    "repository_forks": ["repository_id", "fork_full_name"],
}
#: Per check, the column that refers to a row and the table whose ``id`` it names.
REFERENCES = {"unknown_repository": ("repository_id", "repositories"),
              "unknown_run": ("source_run_id", "collection_runs")}


def checks(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """Each table with the checks that apply to it."""
    return [(t, c) for t in KEYS for c in ("duplicate_key", *REFERENCES)
            if c == "duplicate_key" or REFERENCES[c][0] in tables[t].columns]


def offending_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``check_name`` and the row as JSON, for each row and check that it breaks.

    All rows that share a key are listed. A NULL reference names no row, so it is listed too.
    """

    def broken(table: str, check: str) -> DataFrame:
        rows = tables[table]
        if check == "duplicate_key":
            key = F.struct(*KEYS[table])
            repeated = rows.groupBy(key.alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1")
            found = rows.join(repeated, key == F.col("_key"), "left_semi")
        else:
            column, target = REFERENCES[check]
            found = rows.join(tables[target].select(F.col("id").alias(column)), column, "left_anti")
        return found.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                            F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row_json"))

    return reduce(DataFrame.unionByName, [broken(t, c) for t, c in checks(tables)])


def audit_counts(tables: dict[str, DataFrame], offending: DataFrame) -> DataFrame:
    """Rows and violations of every table and check, also where nothing is wrong."""
    spark = offending.sparkSession
    sizes = reduce(DataFrame.unionByName, [
        tables[t].agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(t)) for t in KEYS])
    found = offending.groupBy("table_name", "check_name").agg(F.count("*").alias("violations"))
    return (spark.createDataFrame(checks(tables), "table_name string, check_name string")
            .join(sizes, "table_name").join(found, ["table_name", "check_name"], "left")
            .select("table_name", "check_name", "row_count", F.coalesce("violations", F.lit(0)).alias("violations")))
