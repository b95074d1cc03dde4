"""Expressions for dates and `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.sql_text import aliased_columns, quoted


def parse_strict_date(column: str) -> Column:
    """Parse a string column as a strict yyyy-MM-dd date, returning null for malformed or invalid dates."""
    text = quoted(column)
    return F.expr(
        rf"IF({text} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({text} AS date), NULL)"
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the 24-hour periods from `start` to `end`, rounding down. Dates are treated as midnight."""
    start = start.cast("timestamp_ntz")
    end = end.cast("timestamp_ntz")
    calendar_days = F.datediff(end.cast("date"), start.cast("date"))
    is_last_day_partial = end - start < F.make_dt_interval(calendar_days)
    return calendar_days - is_last_day_partial.cast("bigint")


def calendar_features(column: str, as_of: dt.date) -> list[Column]:
    """Return year, month, `year_month`, weekday name, and the years and months before `as_of`, ignoring the day."""
    date_expr = f"date({quoted(column)})"
    year_diff = f"({as_of.year} - year({date_expr}))"
    return aliased_columns(
        year=f"year({date_expr})",
        month=f"month({date_expr})",
        year_month=f"concat(year({date_expr}), '_', month({date_expr}))",
        day_name=f"date_format({date_expr}, 'EEEE')",
        year_diff=year_diff,
        month_diff=f"12 * {year_diff} + {as_of.month} - month({date_expr})",
    )
