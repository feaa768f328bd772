"""Strict parsers from strings to the fact table's column types. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from planledger.schema import MONEY, MONEY_MEASURES

# Spark's casts accept padding, partial dates and trailing characters, so validate the format before casting.
_NUMBER = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,3})?\z"
_COUNT = r"\A[+-]?\d++(\.0*+|(\.\d*+)?[eE][+-]?\d{1,2})?\z"
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?"

# Excel serial dates count days from one of two epochs. The 1900 date system also counts the
# nonexistent leap day 29 February 1900.
_EPOCH_1900 = "date'1899-12-30'"
_DAYS_TO_1904 = 1462
_PHANTOM_LEAP_DAY = 60
_MAX_DATE_SERIAL = 2_958_465


def parse_money(text: Column) -> Column:
    """Parse an amount with a dot as the decimal separator, rounding to cents with ties away from zero."""
    return F.when(text.rlike(_NUMBER), text.try_cast(MONEY))


def parse_count(text: Column) -> Column:
    """Parse a 32-bit integer. Accepts `12.0` but not `12.5`."""
    number = text.try_cast("double")
    return F.when(text.rlike(_COUNT) & (number % 1 == 0), number.try_cast("int"))


def parse_number(column_name: str, text: Column) -> Column:
    """Parse `text` as money or a count, depending on the target fact table column."""
    return parse_money(text) if column_name in MONEY_MEASURES else parse_count(text)


def parse_date(text: Column, *, allow_time: bool = False) -> Column:
    """Parse a valid yyyy-MM-dd date. With `allow_time`, accept and discard a trailing time component."""
    pattern = rf"{_DATE}({_TIME})?\z" if allow_time else rf"{_DATE}\z"
    return F.when(text.rlike(pattern), text.try_cast("date"))


def parse_serial_date(serial: Column, is_1904: Column) -> Column:
    """Convert an Excel serial number in the 1900 or 1904 date system to a date."""
    days = (
        F.when(is_1904, F.when(serial >= 0, serial + _DAYS_TO_1904))
        .when(serial >= _PHANTOM_LEAP_DAY + 1, serial)
        .when((serial >= 1) & (serial < _PHANTOM_LEAP_DAY), serial + 1)
    )
    return F.when(
        days < _MAX_DATE_SERIAL + 1, F.date_add(F.expr(_EPOCH_1900), days.cast("int"))
    )
