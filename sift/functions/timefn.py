"""Time helpers for naive (``timestamp_ntz``) columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3.6e9


def to_datetime(value) -> dt.datetime:
    """Parses ``YYYY-MM-DD HH:MM:SS`` (or passes a datetime through)."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal; constant-folded, so comparisons with it reach the Parquet scan."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def hours_since(ts: Column | str, anchor) -> Column:
    """Signed fractional hours from ``anchor`` to ``ts`` (negative before the anchor)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", ntz(anchor), ts) / F.lit(MICROS_PER_HOUR)


def lookback(ts: Column | str, anchor, hours: float, closed: bool = False) -> Column:
    """``anchor - hours <= ts < anchor``, or ``<= anchor`` when ``closed``; bounds are literals."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    end = to_datetime(anchor)
    start = end - dt.timedelta(hours=hours)
    upper = ts <= ntz(end) if closed else ts < ntz(end)
    return (ts >= ntz(start)) & upper
