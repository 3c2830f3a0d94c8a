"""Run times, lookback windows and cutoffs.

A run never reads the clock: ``as_of`` is passed in, and every bound is computed once on the
driver and handed to Catalyst as a literal, so hour filters reach the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc


def as_utc(value: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime (naive means UTC) or an ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def truncate_hour(value: datetime) -> datetime:
    value = as_utc(value)
    return value.replace(minute=0, second=0, microsecond=0)


def hour_window(as_of: datetime | str, hours: int) -> tuple[datetime, datetime]:
    """Bounds of the lookback window: the hour folder of ``as_of`` and the ``hours - 1`` before it.

    A folder ``h`` belongs to the window when ``start <= h <= as_of``.  The arithmetic is on
    instants, so day, month and year boundaries need no special case.
    """
    if hours < 1:
        raise ValueError("hours must be at least 1")
    as_of = as_utc(as_of)
    return truncate_hour(as_of) - timedelta(hours=hours - 1), as_of


def in_hour_window(hour: Column | str, as_of: datetime | str, hours: int) -> Column:
    start, end = hour_window(as_of, hours)
    col = F.col(hour) if isinstance(hour, str) else hour
    return (col >= F.lit(start)) & (col <= F.lit(end))


def days_before(as_of: datetime | str, days: float) -> datetime:
    return as_utc(as_of) - timedelta(days=days)


def run_times(first: datetime | str, last: datetime | str, every_hours: int) -> list[datetime]:
    """Scheduled run times from ``first`` to ``last`` inclusive."""
    first, last = as_utc(first), as_utc(last)
    runs, current = [], first
    while current <= last:
        runs.append(current)
        current += timedelta(hours=every_hours)
    return runs


#: Timestamps hold microseconds in 64 bits.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def epoch_millis_text(text: Column) -> Column:
    """Epoch milliseconds written as a decimal number to a timestamp.

    0, junk, NULL and numbers beyond the range of timestamps give NULL.
    """
    number = F.when(text.rlike(r"\A[0-9]+([.][0-9]+)?\z"), text.try_cast("decimal(38,6)"))
    millis = F.when(number <= MAX_EPOCH_MILLIS, F.floor(number).cast("bigint"))
    return F.when(millis != 0, F.timestamp_millis(millis))
