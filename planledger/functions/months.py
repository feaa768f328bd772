"""Accounting months as yyyy-MM labels and sequential month indexes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return months since the start of year 0, so consecutive months differ by 1 across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def label_of_month_number(month_index: Column | str) -> Column:
    """Format a `month_number` result as yyyy-MM."""
    return month_label(F.add_months(F.expr("date'0000-01-01'"), month_index))
