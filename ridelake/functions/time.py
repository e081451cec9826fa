"""Time arithmetic on trip and event columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def trip_duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Minute boundaries crossed between pickup and drop-off.

    Both ends are truncated to the minute first, so 10:00:59 to 10:01:00
    is one minute.  Negative when the drop-off is earlier.
    """
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", pickup), F.date_trunc("minute", dropoff)
    )


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def trip_duration_hours(pickup: Column, dropoff: Column) -> Column:
    """Duration in whole seconds divided by 3600.0."""
    return duration_seconds(pickup, dropoff) / F.lit(3600.0)


def trip_date(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def next_month_start(ts: Column) -> Column:
    """First day of the following month, as a date."""
    return F.add_months(month_start(ts), 1)


def to_epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds; a zone-less time is read as UTC (session zone)."""
    return F.unix_millis(ts.cast("timestamp"))


def from_epoch_millis(ms: Column) -> Column:
    """UTC instant of epoch milliseconds."""
    return F.timestamp_millis(ms)


def parse_event_time(text: Column, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Timestamp from text; unreadable text gives NULL instead of failing."""
    return F.try_to_timestamp(text, F.lit(fmt))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a date, datetime or ISO text.

    Comparing a TIMESTAMP_NTZ column with this literal needs no cast on the
    column side, so the comparison is pushed into the Parquet scan.
    """
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
