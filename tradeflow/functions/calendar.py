"""Day and week labels used to group and filter the analytic questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_label(day: Column) -> Column:
    """A date as 'YYYY-MM-DD'."""
    return F.date_format(day, "yyyy-MM-dd")


def week_label(day: Column) -> Column:
    """'YYYY-WW' where WW counts the Mondays from 1 January through the day,
    so the days before a year's first Monday fall in week 00 (strftime %W)."""
    week = F.floor((F.dayofyear(day) + 6 - F.weekday(day)) / 7)
    return F.format_string("%04d-%02d", F.year(day), week.cast("int"))


def week_label_of(day: dt.date) -> str:
    """The same label for a Python date, for bounds given as parameters."""
    return day.strftime("%Y-%W")


def week_start(day: Column) -> Column:
    """The Monday on or before the day."""
    return F.date_sub(day, F.weekday(day))


def week_end(day: Column) -> Column:
    """The Sunday on or after the day."""
    return F.date_add(day, 6 - F.weekday(day))


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO 'YYYY-MM-DD' string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def days_between(facts, lo: dt.date | None, hi: dt.date | None, day_col: str = "accepted_on"):
    """Keep rows whose day lies in [lo, hi] (either bound may be open).

    When the table also carries its ``year`` and ``month`` partition
    columns, the same bounds are stated on them, so a table published in
    year-month folders is pruned to the months of the range before any file
    is opened; the day predicate itself reaches the Parquet reader.
    """
    cond = F.lit(True)
    month_key = (F.col("year") * 100 + F.col("month")) if {"year", "month"} <= set(facts.columns) else None
    if lo is not None:
        cond = cond & (F.col(day_col) >= F.lit(lo))
        if month_key is not None:
            cond = cond & (month_key >= lo.year * 100 + lo.month)
    if hi is not None:
        cond = cond & (F.col(day_col) <= F.lit(hi))
        if month_key is not None:
            cond = cond & (month_key <= hi.year * 100 + hi.month)
    return facts.where(cond)
