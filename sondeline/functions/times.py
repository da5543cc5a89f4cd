"""Timestamp arithmetic with microsecond precision, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sondeline.functions import ColumnOrName

EPOCH = datetime.fromtimestamp(0, UTC)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for time windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def floor_time(timestamp: ColumnOrName, bucket_width: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(bucket_width)))
    )


def shift_time(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by an offset, which may be negative."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_units(microseconds: Column, unit: timedelta) -> Column:
    """Convert microseconds to the given unit, keeping the fractional part."""
    return microseconds / to_micros(unit)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def to_local_time(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a timestamp to wall-clock time in the given time zone, truncated to whole seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_ntz)
