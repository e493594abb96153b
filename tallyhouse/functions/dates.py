"""Helpers for timestamps and UTC calendar periods."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Timestamp resolution.
TICK = timedelta(microseconds=1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are treated as UTC, not local time."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a UTC literal column."""
    return F.lit(as_utc(timestamp))


def in_time_range(
    column: str, start: datetime | None, end: datetime | None = None
) -> Column:
    """Check whether ``column`` is in ``[start, end)``. None leaves that side unbounded."""
    start_filter = F.col(column) >= timestamp_literal(start) if start else F.lit(True)
    return (
        start_filter & (F.col(column) < timestamp_literal(end)) if end else start_filter
    )


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // TICK


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds, as returned by Spark's ``unix_micros``, to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def month_start(timestamp: datetime, months_back: int = 0) -> date:
    """Return the first day of the UTC month ``months_back`` months before ``timestamp``."""
    timestamp = as_utc(timestamp)
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 - months_back, 12)
    return date(year, month + 1, 1)


def event_date() -> Column:
    """Return the UTC date of ``event_time``, aliased as ``event_date``."""
    return F.to_date("event_time").alias("event_date")


def truncate_to_week(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the Monday of its week."""
    return F.trunc(timestamp, "week")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return F.trunc(timestamp, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def time_bucket_start(epoch_micros: Column, width: timedelta) -> Column:
    """Floor ``epoch_micros`` to the start of its half-open bucket of ``width``, in microseconds."""
    return epoch_micros - F.pmod(epoch_micros, F.lit(micros(width)))
