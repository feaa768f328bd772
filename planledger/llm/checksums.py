"""Check digit validators implemented as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from planledger.llm.matches import bind


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits from `value`."""
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_values(number: Column) -> Column:
    return F.regexp_extract_all(number, F.lit("[0-9]"), 0).cast("array<bigint>")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def passes_luhn(value: Column) -> Column:
    """Validate a payment card checksum: after doubling every second digit from the right, the digit sum ends in 0."""
    reversed_digits = F.reverse(_digit_values(value))
    terms = F.transform(reversed_digits, lambda digit, i: digit * (i % 2 + 1))
    return (
        _array_sum(
            F.transform(terms, lambda term: F.when(term > 9, term - 9).otherwise(term))
        )
        % 10
        == 0
    )


def passes_mod97(value: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and expect 1 mod 97."""
    rotated = F.regexp_replace(
        F.regexp_replace(value, "[^0-9A-Za-z]", ""), "^(.{4})(.*)$", "$2$1"
    )
    numbers = F.transform(
        F.regexp_extract_all(rotated, F.lit("."), 0),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def passes_cpf(value: Column) -> Column:
    """Validate a Brazilian taxpayer number (CPF): 11 digits, not all equal, ending in two mod-11 check digits."""

    def compute_check_digit(digits: Column, count: int) -> Column:
        return (
            _array_sum(
                F.transform(
                    F.slice(digits, 1, count), lambda digit, i: digit * (count + 1 - i)
                )
            )
            * 10
            % 11
            % 10
        )

    def is_valid(digits: Column) -> Column:
        checksum_ok = (compute_check_digit(digits, 9) == F.get(digits, 9)) & (
            compute_check_digit(digits, 10) == F.get(digits, 10)
        )
        return (
            (F.size(digits) == 11)
            & (F.size(F.array_distinct(digits)) > 1)
            & checksum_ok
        )

    return bind(_digit_values(value), is_valid)
