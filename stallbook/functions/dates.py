"""Date and time expressions. Timestamps are interpreted in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of the month, a cheaper grouping key than a formatted string."""
    return F.trunc(date_col, "month")


def report_period(date_col: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year zero, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def shift_month(day: date, months: int) -> date:
    """Add `months` to a date and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def completion_days() -> Column:
    """Return the days from order creation to completion; negative if the dates are reversed."""
    return F.datediff("order_completion_date", "order_created_date")


def median_days(days: Column | str, weight: Column | str | int = 1) -> Column:
    """Compute the exact, interpolated median. The aggregation buffer holds one counter per distinct value."""
    return F.percentile(days, 0.5, weight).cast("decimal(10,1)")


def full_years_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of full years between two dates; negative if `end` precedes `start`.

    In non-leap years, the anniversary of 29 February falls on 1 March.
    """

    def to_yyyymmdd(date_col: Column | str) -> Column:
        return (
            F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
        )

    return ((to_yyyymmdd(end) - to_yyyymmdd(start)) / 10_000).cast("int")


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return ((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - EPOCH) // timedelta(
        microseconds=1
    )


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is identical across tasks, retries and time zones."""
    return F.timestamp_micros(F.lit(to_micros(dt)))
