"""Date expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def month_start(col: Column | str) -> Column:
    """First day of the month of a date (a date, not a timestamp)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def year_start(col: Column | str) -> Column:
    """1 January of the year of a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "year")


def as_of_column(as_of: _dt.date | str | None) -> Column:
    """The as-of date as a literal column; the session's current date when None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def as_of_timestamp(at: _dt.datetime | str | None) -> Column:
    """An instant as a literal column; the current timestamp when None."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, str):
        return F.lit(at).cast("timestamp")
    return F.lit(at)


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def parse_iso_date(col: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text after stripping white space.

    Anything else, or a day that does not exist in the calendar, gives null:
    a bare year, ``dd/MM/yyyy``, an empty string or ``2024-02-30``.
    """
    text = strip_white_space(col)
    return F.when(text.rlike(ISO_DATE_PATTERN),
                  F.try_to_date(text, "yyyy-MM-dd"))
