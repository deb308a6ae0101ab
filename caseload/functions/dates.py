"""Date expressions for surveillance reports."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(value: date | datetime) -> Column:
    """Build a date or `timestamp_ntz` literal.

    Plain `F.lit` shifts timestamps by time zone and rejects early years.
    """
    data_type = "timestamp_ntz" if isinstance(value, datetime) else "date"
    return F.lit(value.isoformat()).cast(data_type)


def week_start(date_col: Column | str) -> Column:
    """Return the start of the epidemiological week: the Sunday on or before the date."""
    return F.date_sub(date_col, F.dayofweek(date_col) - 1)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of epidemiological weeks from the week of `start` to that of `end`."""
    return (F.datediff(week_start(end), week_start(start)) / 7).cast("int")
