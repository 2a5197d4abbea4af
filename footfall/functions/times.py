"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // MILLISECOND} milliseconds"


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def floor_timestamp(timestamp: Column | str, unit: timedelta) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other fixed interval."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(unit)))
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``."""
    return F.unix_millis(end) - F.unix_millis(start)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(86_400)) / 3_600).cast("int")


def format_hour(timestamp: Column | str) -> Column:
    """Format a timestamp as its UTC date and hour, such as ``2024-01-30 07:00``."""
    return F.format_string(
        "%s %02d:00", to_utc_date(timestamp).cast("string"), hour_of_day(timestamp)
    )


def parse_file_hour(file_name: Column | str) -> Column:
    """Parse a log file's ``YYYYMMDD-HH0000.gz`` suffix as a timestamp, or null if invalid."""
    suffix = F.right(file_name, F.lit(len("YYYYMMDD-HH0000.gz")))
    year, month, day, hour = (
        suffix.substr(start, length).cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2), (10, 2))
    )
    return F.when(
        suffix.rlike(r"\A[0-9]{8}-[0-9]{2}0000\.gz\z"),
        F.try_make_timestamp(year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC")),
    )
