"""Date arithmetic on local timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    month,
    monthname,
    quarter,
    trunc,
    weekofyear,
    year,
)

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def timestamp_ntz_literal(value: datetime | date | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret a ``datetime`` in the system time zone."""
    return lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date | None) -> Column:
    """Build a ``date`` literal that keeps its type when null."""
    return lit(None if value is None else value.isoformat()).cast("date")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``: 23:00 to 01:00 the next day is 0."""
    return (end - start).cast("interval day").cast("long")


def calendar_year(timestamp: Column | str) -> Column:
    return year(timestamp).cast("long")


def month_name(timestamp: Column | str) -> Column:
    """Return the abbreviated month name, ``Jan`` to ``Dec``."""
    return monthname(timestamp)


def month_start(timestamp: Column | str) -> Column:
    return trunc(timestamp, "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return trunc(timestamp, "week")


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential index that increments with each calendar month."""
    return calendar_year(timestamp) * 12 + month(timestamp)


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the reporting period columns for a timestamp.

    The ISO week is paired with the calendar year to match the published reports: 2018-12-31 is week 1 of 2018.
    """
    return {
        "order_year": calendar_year(timestamp),
        "quarter_no": quarter(timestamp).cast("long"),
        "month_no": month(timestamp).cast("long"),
        "month_name": month_name(timestamp),
        "week_no": weekofyear(timestamp).cast("long"),
    }
