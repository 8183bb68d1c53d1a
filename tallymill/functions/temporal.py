"""Date and time helpers for timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    format_string,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from tallymill.functions.names import ColumnLike, column

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
QUARTER_HOUR = timedelta(minutes=15)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_EPOCH = datetime(1970, 1, 1)
_ISO_SECONDS = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def timestamp_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create a day-time interval literal with whole-second precision."""
    return make_dt_interval(days=lit(duration.days), secs=lit(duration.seconds))


def parse_iso_timestamp(text: ColumnLike) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm:ss`` timestamp, returning null for other formats and invalid dates."""
    return when(
        column(text).rlike(_ISO_SECONDS), column(text).try_cast("timestamp_ntz")
    )


def to_utc_instant(timestamp: ColumnLike) -> Column:
    """Interpret a naive timestamp as a UTC instant, since watermarks require an instant."""
    return timestamp_micros(
        (
            (column(timestamp) - timestamp_literal(_EPOCH)).cast("decimal(18,6)")
            * 1_000_000
        ).cast("long")
    )


def from_utc_instant(instant: ColumnLike) -> Column:
    """Convert an instant to a naive UTC timestamp. Inverse of :func:`to_utc_instant`."""
    return timestamp_add(
        "MICROSECOND", unix_micros(column(instant)), timestamp_literal(_EPOCH)
    )


def in_time_range(
    timestamp: ColumnLike, start: date | datetime, end: date | datetime
) -> Column:
    """Check whether ``start <= timestamp < end``."""
    return (column(timestamp) >= timestamp_literal(start)) & (
        column(timestamp) < timestamp_literal(end)
    )


def duration_seconds(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast("double")


def time_window(timestamp: ColumnLike, interval: timedelta) -> Column:
    """Return the ``start`` and ``end`` of the timestamp's tumbling window. Spark drops rows with null timestamps."""
    return window(column(timestamp), f"{interval.total_seconds()} seconds")


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def since_epoch(value: date | datetime) -> timedelta:
    """Return the time elapsed since the Unix epoch. Dates are treated as midnight."""
    return datetime.fromisoformat(value.isoformat()) - _EPOCH


def floor_time(timestamp: datetime, interval: timedelta) -> datetime:
    """Round a Python datetime down to the start of its tumbling window."""
    return timestamp - since_epoch(timestamp) % interval


def format_time_of_day(timestamp: ColumnLike) -> Column:
    """Format the time of day as ``HH:mm``."""
    return format_string(
        "%02d:%02d", hour(column(timestamp)), minute(column(timestamp))
    )


def in_weekly_slot(
    timestamp: ColumnLike, weekday: str, start: time, end: time
) -> Column:
    """Check whether the timestamp falls on ``weekday`` within ``[start, end)``, at minute precision."""
    timestamp = column(timestamp)
    start_minute, end_minute = (
        60 * bound.hour + bound.minute for bound in (start, end)
    )
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    return (F.weekday(timestamp) == WEEKDAYS.index(weekday)) & minute_of_day.between(
        start_minute, end_minute - 1
    )


def calendar_parts(timestamp: ColumnLike) -> dict[str, Column]:
    """Extract calendar fields, keyed by name. Monday is day 0 of the week."""
    timestamp = column(timestamp)
    return {
        "day_of_month": dayofmonth(timestamp),
        "month_of_year": month(timestamp),
        "hour_of_day": hour(timestamp),
        "day_of_week": F.weekday(timestamp),
    }
