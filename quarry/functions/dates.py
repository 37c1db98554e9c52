"""Calendar dates of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp.

    ``to_date`` uses the session time zone; counting whole days since the epoch does not.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column | str) -> Column:
    """The UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))


def utc_year_range(ts: Column | str, first_year: int, last_year: int) -> Column:
    """True for timestamps within the UTC calendar years ``first_year`` to ``last_year``.

    The bounds are timestamp literals, so Parquet scans receive the filter as a pushed range.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    start = datetime(first_year, 1, 1, tzinfo=timezone.utc)
    end = datetime(last_year + 1, 1, 1, tzinfo=timezone.utc)
    return (ts >= F.lit(start)) & (ts < F.lit(end))
