"""Timestamp parsing and bucketing in UTC, independent of the session and system time zones."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"


def parse_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as a timestamp, returning null if it is invalid.

    Also accepts a `T` separator, fractional seconds and a zone offset, which defaults to UTC.
    """
    text_with_zone = when(
        text.rlike(_TIMESTAMP_PATTERN + r"\z"), concat(text, lit("Z"))
    ).when(text.rlike(_TIMESTAMP_PATTERN + r"(Z|[+-]\d\d:\d\d)\z"), text)
    return text_with_zone.try_cast("timestamp")


def periods_since_epoch(time: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of length `period_micros` since the Unix epoch."""
    return call_function("div", _floor_micros(time, period_micros), lit(period_micros))


def utc_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(time, MICROS_PER_HOUR))


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(periods_since_epoch(time, MICROS_PER_DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(time), "month")


def utc_week(time: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(time), "week")


def utc_hour_of_day(time: Column | str) -> Column:
    return pmod(periods_since_epoch(time, MICROS_PER_HOUR), lit(24)).cast("int")


def to_utc_timestamp_ntz(time: Column | str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` holding its UTC wall-clock time."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("microsecond", unix_micros(time), epoch)


def local_date(time: Column | str, time_zone: str) -> Column:
    """Return the date in the given time zone, accounting for daylight saving time."""
    return utc_date(from_utc_timestamp(time, time_zone))


def utc_timestamp_at_hour(date: Column | str, hour_of_day: Column) -> Column:
    """Return the timestamp at the start of the given hour on a UTC date."""
    return timestamp_micros(
        (unix_date(date).cast("long") * 24 + hour_of_day) * MICROS_PER_HOUR
    )


def utc_midnight(date: datetime.date) -> Column:
    """Return the start of a UTC date as a literal that can be pushed down to the Parquet scan."""
    return lit(datetime.datetime.combine(date, datetime.time(), datetime.UTC))


def _floor_micros(time: Column | str, period_micros: int) -> Column:
    micros = unix_micros(time)
    return micros - pmod(micros, lit(period_micros))
