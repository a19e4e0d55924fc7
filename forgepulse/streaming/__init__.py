"""Structured Streaming versions of the incremental jobs.

All of them read Parquet files as they land (``readStream`` with an explicit schema), keep their
progress in a checkpoint folder, and write every micro-batch idempotently (a batch writes its own
folder with ``overwrite``), so a stop and restart neither loses nor double-counts anything. No
watermark is used: the upstream restates old days, and a late restatement must still win.
"""
