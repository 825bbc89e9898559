"""Date and timestamp arithmetic with configurable units."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    make_interval,
    minute,
    month,
    quarter,
    second,
    substring,
    translate,
    unix_date,
    year,
)

from tidemark.functions.columns import ColumnOrName, as_column

# Maps each unit to a `make_interval` field and a multiplier.
_UNITS = {
    "year": ("years", 1),
    "quarter": ("months", 3),
    "month": ("months", 1),
    "week": ("weeks", 1),
    "day": ("days", 1),
    "hour": ("hours", 1),
    "minute": ("mins", 1),
    "second": ("secs", 1),
}
_SUB_DAY_UNITS = ("hour", "minute", "second")


def _validate_unit(unit: str) -> None:
    if unit not in _UNITS:
        raise ValueError(f"unit must be one of {list(_UNITS)}, not {unit!r}")


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching how the tables store it."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def datetime_literal(value: date) -> Column:
    """Build a date or UTC `timestamp_ntz` literal, independent of system and session time zones."""
    if not isinstance(value, datetime):
        return lit(value.isoformat()).cast("date")
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def add_periods(start: ColumnOrName, unit: str, count: Column | int) -> Column:
    """Add `count` units to `start`, clamping to the last day of the target month if needed.

    Dates keep their type unless the unit is shorter than a day.
    """
    _validate_unit(unit)
    field, multiplier = _UNITS[unit]
    start_col = (
        as_column(start).cast("timestamp_ntz")
        if unit in _SUB_DAY_UNITS
        else as_column(start)
    )
    return start_col + make_interval(**{field: (lit(count) * multiplier).cast("int")})


def count_period_boundaries(
    start: ColumnOrName, end: ColumnOrName, unit: str
) -> Column:
    """Count the `unit` boundaries crossed between `start` and `end`; weeks begin on Monday.

    January 31 to February 1 crosses one month boundary, although less than a month elapses.
    """
    _validate_unit(unit)

    def get_period_index(timestamp: ColumnOrName) -> Column:
        epoch_day = unix_date(as_column(timestamp).cast("date")).cast("bigint")
        epoch_minute = (epoch_day * 24 + hour(timestamp)) * 60 + minute(timestamp)
        return {
            "year": year(timestamp),
            "quarter": year(timestamp) * 4 + quarter(timestamp),
            "month": year(timestamp) * 12 + month(timestamp),
            "week": floor((epoch_day + 3) / 7),
            "day": epoch_day,
            "hour": floor(epoch_minute / 60),
            "minute": epoch_minute,
            "second": epoch_minute * 60 + second(timestamp),
        }[unit]

    return (get_period_index(end) - get_period_index(start)).cast("bigint")


def format_compact_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a `timestamp_ntz` as yyyyMMdd_HHmmss, independent of the session time zone."""
    return translate(substring(as_column(timestamp).cast("string"), 1, 19), " -:", "_")
