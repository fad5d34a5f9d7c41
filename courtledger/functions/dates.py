"""Date and year expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?=[ T]|\z)"


def text_to_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring any suffix that starts with a space or ``T``. Return null if invalid."""
    return F.regexp_extract(text, _LEADING_DATE_PATTERN, 0).try_cast("date")


def month_index(date: Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date) * 12 + F.month(date)


def year_span(first_year: Column, last_year: Column) -> Column:
    """Return the number of years from ``first_year`` to ``last_year``, or 0 if either is null."""
    return F.zeroifnull(last_year - first_year)


def activity_status(last_year: Column, as_of_year: int | None = None) -> Column:
    """Return ``'active'`` if ``last_year`` equals ``as_of_year`` (default: the current year), else ``'retired'``."""
    year = F.year(F.current_date()) if as_of_year is None else F.lit(as_of_year)
    return F.when(last_year == year, "active").otherwise("retired")
