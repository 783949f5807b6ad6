"""Turning date text into calendar dates, years and months without failing on bad text.

Every helper returns NULL for text that does not denote a real calendar day, so that a
session running with ANSI mode on never raises on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with a 4-digit year and 1-2 digit month and day.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Day/month/year with 1-2 digit day and month and a 4-digit year.
DMY_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_as_column(c).cast("string"), r"^\s+|\s+$", "")


def _checked_date(text: Column, shape: str, pattern: str) -> Column:
    parsed = F.try_to_date(text, pattern)
    return F.when(text.rlike(shape) & (F.year(parsed) >= 1), parsed)


def iso_date(c: Column | str) -> Column:
    """DATE for text written year-month-day, ignoring surrounding white space; else NULL."""
    return _checked_date(strip_blanks(c), ISO_DATE_SHAPE, "yyyy-M-d")


def date_with_format(c: Column | str, shape: str = DMY_DATE_SHAPE, pattern: str = "d/M/yyyy") -> Column:
    """DATE for text that as a whole fits ``shape`` and parses with ``pattern``; else NULL."""
    return _checked_date(_as_column(c).cast("string"), shape, pattern)


def year_of(date: Column) -> Column:
    return F.year(date).cast("int")


def month_of(date: Column) -> Column:
    return F.month(date).cast("int")


def utc_month_start(ts: Column | str) -> Column:
    """First day (DATE) of the UTC calendar month of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_micros(_as_column(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")
