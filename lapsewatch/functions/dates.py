"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def periods_since_epoch(micros: Column, period_micros: int) -> Column:
    """Return the index of the period containing a timestamp, using exact integer arithmetic."""
    period = lit(period_micros)
    return call_function("div", micros - pmod(micros, period), period)


def utc_day(timestamp: Column | str) -> Column:
    days = periods_since_epoch(unix_micros(timestamp), MICROS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def in_utc_date_range(
    timestamp_col: str, first: date | None = None, last: date | None = None
) -> Column:
    """Build a filter for dates ``first`` to ``last`` inclusive that supports predicate pushdown."""
    predicate = lit(True)
    if first is not None:
        predicate &= col(timestamp_col) >= datetime.combine(
            first, time.min, timezone.utc
        )
    if last is not None:
        predicate &= col(timestamp_col) <= datetime.combine(
            last, time.max, timezone.utc
        )
    return predicate


def truncate_to_seconds(timestamp: Column | str) -> Column:
    return timestamp_seconds(unix_seconds(timestamp))


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(12 * day.year + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_starts(first: date, last: date) -> list[date]:
    """Return the first day of each month, from the month of ``first`` through that of ``last``."""
    num_months = 12 * (last.year - first.year) + last.month - first.month + 1
    return [month_start(first, offset) for offset in range(num_months)]
