"""Brazilian display formats. Rounding is half-even, and nulls are displayed as zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format_number(number: Column | str, pattern: str) -> Column:
    return F.call_function(
        "format_number", F.coalesce(number, F.lit(0)), F.lit(pattern)
    )


def _format_brazilian(number: Column | str, pattern: str) -> Column:
    return F.translate(_format_number(number, pattern), ",.", ".,")


def format_money(amount: Column | str) -> Column:
    """Format a monetary amount, e.g. `R$ 1.234,56`."""
    return F.concat(F.lit("R$ "), _format_brazilian(amount, "#,##0.00"))


def format_percent(percent: Column | str) -> Column:
    """Format a percentage, e.g. `1234,6%`."""
    return F.concat(_format_brazilian(percent, "0.0"), F.lit("%"))


def format_count(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. `1.234`."""
    return _format_brazilian(count, "#,##0")


def format_fraction(fraction: Column) -> Column:
    """Format a fraction with a dot as the decimal separator, e.g. `0.164`."""
    # The double nearest to 0.0005 is just above the rounding midpoint, but Java's formatter treats it as a tie.
    return _format_number(
        F.when(F.abs(fraction) == 0.0005, fraction * 2).otherwise(fraction), "0.000"
    )
