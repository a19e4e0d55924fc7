"""Old archive files read with the current schema and the archive's defaults."""

from __future__ import annotations

import datetime as dt
import tempfile

from forgepulse.sources import schemas
from forgepulse.sources.conform import read_conformed
from tests.builders import table
from tests.conftest import rows_of


def test_old_and_current_files_read_together(spark):
    folder = tempfile.mkdtemp(prefix="conform-")
    created = dt.datetime(2024, 1, 1)
    current = table(spark, "repositories", [
        {"id": 1, "owner": "o", "repo": "new", "stargazers_count": None, "full_name": "o/new",
         "created_at_utc": created, "updated_at_utc": created}])
    # A made-up file written before the attribute and counter columns existed.
    old = spark.createDataFrame([(2, "o", "old", created)], "id bigint, owner string, repo string, created_at_utc timestamp")
    current.write.parquet(f"{folder}/current")
    old.write.parquet(f"{folder}/old")
    got = {r[0]: r for r in rows_of(read_conformed(spark, [f"{folder}/old", f"{folder}/current"], "repositories"))}
    names = schemas.columns("repositories")
    old_row = dict(zip(names, got[2]))
    assert old_row["stargazers_count"] == old_row["watchers_count"] == old_row["forks_count"] == 0
    assert old_row["subscribers_count"] == 0 and old_row["full_name"] is None and old_row["private"] is None
    new_row = dict(zip(names, got[1]))
    assert new_row["stargazers_count"] is None and new_row["full_name"] == "o/new"


def test_event_trail_days_default(spark):
    folder = tempfile.mkdtemp(prefix="conform-events-")
    # A made-up event file without framework, trail_days and updated_at_utc.
    spark.createDataFrame([(5, "2024-01-01", "o", "r", "post", "blog", "T", dt.datetime(2024, 1, 1))],
                          "id bigint, event_time_utc string, owner string, repo string, event_type string, "
                          "platform string, title string, created_at_utc timestamp").write.parquet(f"{folder}/old")
    (r,) = rows_of(read_conformed(spark, [f"{folder}/old"], "promotion_events"))
    row = dict(zip(schemas.columns("promotion_events"), r))
    assert row["trail_days"] == 3 and row["framework"] is None and row["updated_at_utc"] is None
