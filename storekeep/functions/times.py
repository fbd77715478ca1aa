"""Conversions between epoch milliseconds, timestamps, dates and strings. The time zone is always an argument."""

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)

from storekeep.functions.numbers import integer_divide

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The scheduler's sentinel for a timestamp that is not set yet.
UNSET_TIME = -1

# Epoch millisecond bounds for the years 1 to 9999.
_FIRST_MS = -62_135_596_800_000
_LAST_MS = 253_402_300_799_999


def midnight_ms(day: date, zone: str = "UTC") -> int:
    """Return the start of ``day`` in ``zone`` as epoch milliseconds."""
    return int(datetime.combine(day, time(), ZoneInfo(zone)).timestamp()) * 1000


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a datetime's wall-clock time, discarding its time zone."""
    return lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def epoch_ms_to_local(ms: Column, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to local time in ``zone``. Returns null outside the years 1 to 9999."""
    utc = when(
        ms.between(_FIRST_MS, _LAST_MS),
        timestamp_add("MILLISECOND", ms, start_of_day(date(1970, 1, 1))),
    )
    return utc if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc)


def instant_to_local(instant: Column, zone: str = "UTC") -> Column:
    """Convert a time-zone-aware timestamp to local time in ``zone``, regardless of the session time zone."""
    utc = timestamp_add(
        "MICROSECOND", unix_micros(instant), start_of_day(date(1970, 1, 1))
    )
    return utc if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc)


def utc_to_instant(utc_timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware timestamp."""
    return timestamp_seconds(
        (utc_timestamp - start_of_day(date(1970, 1, 1))).cast("decimal(18,6)")
    )


def to_epoch_ms(utc_timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch milliseconds, rounding down."""
    seconds = (utc_timestamp - start_of_day(date(1970, 1, 1))).cast("decimal(18,6)")
    return floor(seconds * 1000).cast("bigint")


def epoch_ms_to_date(ms: Column, zone: str = "UTC") -> Column:
    """Convert non-negative epoch milliseconds to a date in ``zone``."""
    if zone == "UTC":
        return date_from_unix_date(integer_divide(ms, DAY_MS).try_cast("int"))
    return epoch_ms_to_local(ms, zone).cast("date")


def readable(ms: Column, zone: str = "UTC") -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss``."""
    return substring(epoch_ms_to_local(ms, zone).cast("string"), 1, 19)


def readable_end(ms: Column, zone: str = "UTC") -> Column:
    """Format a run's end time like :func:`readable`, preserving the ``-1`` sentinel for unfinished runs."""
    return when(ms == UNSET_TIME, str(UNSET_TIME)).otherwise(readable(ms, zone))


def day_key(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``, as used in partition and backup directory names."""
    return replace(day.cast("string"), lit("-"))


def parse_day_key(text: Column) -> Column:
    """Parse a strict eight-digit ``yyyyMMdd`` date. Returns null for other formats and invalid dates."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Returns null for other formats and invalid dates."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_moment(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp. Returns null for other formats and invalid timestamps."""
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
