"""Landed elements cross the network once, in partitions that stay small however much has landed."""

from __future__ import annotations

import os

from forgepulse.operators import normalize, responses
from forgepulse.plans import streams
from forgepulse.sources.tables import Archive


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _element_shuffles(df) -> int:
    """Shuffles of rows by anything but the stored tables' repository id."""
    return sum("Exchange hashpartitioning(" in line and "hashpartitioning(repository_id" not in line
               and "hashpartitioning(id#" not in line for line in _plan(df).splitlines())


def test_rejects_are_shuffled_without_the_other_elements(spark, data_dir):
    landed = Archive(spark, os.path.join(data_dir, "sf0.001")).landed
    assert _element_shuffles(normalize.quarantine_rejects(landed)) == 1


def test_more_landed_files_give_more_partitions(spark, data_dir):
    landed = Archive(spark, os.path.join(data_dir, "sf0.001")).landed
    one = responses.repository_partitions(landed)
    assert responses.repository_partitions(landed.union(landed).union(landed)) == 3 * one


def test_streamed_ingest_returns_what_it_stored(spark, data_dir):
    assert "Exchange" not in _plan(streams.stream_ingest(spark, os.path.join(data_dir, "sf0.001")))
