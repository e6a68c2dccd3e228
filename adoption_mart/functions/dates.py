"""Date windows of the download snapshot.

A snapshot taken on date ``as_of`` counts two windows, both inclusive at
both ends: the last four weeks (``as_of - 28 days`` .. ``as_of``, 29 dates)
and the last calendar year (``as_of`` minus one year .. ``as_of``; 29
February maps to 28 February, so 366 or 367 dates).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_WINDOW_DAYS = 28
YEAR_WINDOW_MONTHS = 12


def as_date(value) -> Column:
    """A date literal from a ``date`` or ISO text; a Column passes through.

    ``None`` means today (UTC, as the session clock reads it).
    """
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def event_date(ts: Column | str) -> Column:
    """The UTC calendar date of an event timestamp (session zone is UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_start(as_of) -> Column:
    """First date of the four-week window ending on ``as_of``."""
    return F.date_sub(as_date(as_of), MONTH_WINDOW_DAYS)


def year_start(as_of) -> Column:
    """First date of the one-calendar-year window ending on ``as_of``."""
    return F.add_months(as_date(as_of), -YEAR_WINDOW_MONTHS)


def minus_weeks(day, weeks: int) -> Column:
    return F.date_sub(as_date(day), 7 * weeks)


def minus_years(day, years: int) -> Column:
    return F.add_months(as_date(day), -12 * years)


def in_window(day: Column, start: Column, end: Column) -> Column:
    """Inclusive range test; NULL dates are never inside."""
    return day.between(start, end)


def in_last_month(day: Column, as_of) -> Column:
    return in_window(day, month_start(as_of), as_date(as_of))


def in_last_year(day: Column, as_of) -> Column:
    return in_window(day, year_start(as_of), as_date(as_of))
