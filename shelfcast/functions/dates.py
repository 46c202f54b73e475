"""Date expressions. Sale timestamps are in local time, so none of these depends on a time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trunc, when

# Matches a date in year 1 or later, with an optional time and up to six fractional-second digits.
_SALE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?\z"


def parse_sale_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[( |T)HH:mm:ss[.ffffff]]``. Return null for other formats and invalid dates."""
    return when(text.rlike(_SALE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def month_start(moment: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(moment.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def date_literal(day: date | None) -> Column:
    """Return a literal column that has date type even when it is null."""
    return lit(day and day.isoformat()).cast("date")


def shift_month(day: date, months: int) -> date:
    """Add ``months``, which may be negative, to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date | None, step: int = 1) -> list[date]:
    """Return every ``step``-th month start from ``start`` through ``end``, or an empty list if ``end`` is None."""
    if end is None:
        return []
    month_diff = (end.year - start.year) * 12 + end.month - start.month
    return [
        shift_month(start, offset)
        for offset in range(0 if start.day == 1 else 1, month_diff + 1, step)
    ]
