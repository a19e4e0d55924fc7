"""Day and instant helpers. All of them assume a UTC session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_prefix(c: Column | str) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``, without any zone conversion; else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def iso_utc_text(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss+00:00``, the collector's text form."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def window_start(as_of: str | dt.date, days: int) -> dt.date:
    """First day of a window of ``days`` days ending on ``as_of``: ``as_of - (days - 1)``."""
    if days < 1:
        raise ValueError("days must be at least 1")
    return as_date(as_of) - dt.timedelta(days=days - 1)
