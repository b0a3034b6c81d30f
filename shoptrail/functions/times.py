"""Strict timestamp and date parsing, and date part extraction in UTC.

Date parts are derived from epoch seconds, so they are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    get,
    lit,
    pmod,
    substring,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Weekdays are numbered from Monday = 0. The names are the display labels used in reports.
SATURDAY = 5
WEEKDAY_NAMES = ["周一", "周二", "周三", "周四", "周五", "周六", "周日"]

# Night hours are 17:00 through 06:59.
FIRST_NIGHT_HOUR = 17
LAST_NIGHT_HOUR = 6

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def is_valid_event_time(text: Column) -> Column:
    """Check whether ``text`` is a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss UTC`` format."""
    is_valid_date = substring(text, 1, 10).try_cast("date").isNotNull()
    return is_valid_date & text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN} UTC\z")


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def utc_hour(time: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(time), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(
        floor(unix_seconds(time) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def format_utc_timestamp(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")


def format_utc_file_timestamp(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss_SSSSSS`` in UTC, for use in a file name."""
    microseconds = pmod(unix_micros(time), lit(1_000_000))
    return format_string(
        "%s_%06d", translate(format_utc_timestamp(time), " -:", "_"), microseconds
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Return the elapsed minutes from ``start`` to ``end``, without rounding."""
    return (unix_micros(end) - unix_micros(start)) / 60_000_000


def is_weekend(weekday: Column) -> Column:
    """Check whether ``weekday`` is Saturday or Sunday."""
    return weekday >= SATURDAY


def is_night(hour: Column) -> Column:
    """Check whether ``hour`` falls within night hours."""
    return (hour <= LAST_NIGHT_HOUR) | (hour >= FIRST_NIGHT_HOUR)


def weekday_name(weekday: Column) -> Column:
    """Return the display name of a weekday."""
    return get(lit(WEEKDAY_NAMES), weekday)
