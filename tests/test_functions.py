import random
import sys
from decimal import Decimal
from fractions import Fraction
from math import floor

import pyarrow as pa
from pyspark.sql import functions as F

from planledger.functions.formats import (
    format_count,
    format_fraction,
    format_money,
    format_percent,
)
from planledger.functions.indicators import COST_CHANGE
from planledger.functions.ratio import Ratio
from planledger.functions.text import WHITE_SPACE, normalized
from tests.compare import values

MONEY_TOTAL = pa.decimal128(25, 2)


def single_column_df(spark, items, arrow_type=None):
    return spark.createDataFrame(pa.table({"x": pa.array(items, arrow_type)}))


def round_half_away_from_zero(value: Fraction, scale: int) -> float:
    unscaled = floor(abs(value) * 10**scale + Fraction(1, 2))
    return float(Fraction(unscaled if value >= 0 else -unscaled, 10**scale))


def test_rounding_and_thresholds_match_exact_fractions(spark):
    rng = random.Random(2)
    divisors = [
        sign * Decimal(text)
        for text in ("0.08", "0.40", "1.60", "100.10", "2000", "7", "31415926535.89")
        for sign in (1, -1)
    ]
    pairs = [
        (Decimal(rng.randint(-(10**5), 10**5)) / 100, rng.choice(divisors))
        for _ in range(3000)
    ]
    pairs += [
        (Decimal("90.09"), Decimal("100.10")),
        (Decimal("1004999999999999999.99"), Decimal(10**20)),
    ]
    table = pa.table(
        {
            name: pa.array(column_values, MONEY_TOTAL)
            for name, column_values in zip("nd", zip(*pairs))
        }
    )
    ratio = Ratio("n", "d").percent()

    actual = values(
        spark.createDataFrame(table),
        ratio.rounded(1),
        ratio.rounded(2),
        ratio.exceeds(90),
        ratio.exceeds(12.5),
    )
    exact = [Fraction(n) / Fraction(d) * 100 for n, d in pairs]
    assert actual == [
        (
            round_half_away_from_zero(x, 1),
            round_half_away_from_zero(x, 2),
            x > 90,
            x > Fraction(25, 2),
        )
        for x in exact
    ]


def test_undefined_ratio_is_null_and_or_zero_applies_only_to_zero_denominator(spark):
    df = spark.sql("SELECT * FROM VALUES (1.00, 0), (NULL, 1), (1.00, NULL) AS t(n, d)")
    ratio = Ratio("n", "d")
    assert set(values(df, ratio.value(), ratio.rounded(2), ratio.exceeds(0))) == {
        (None, None, None)
    }
    assert values(df, ratio.or_zero().value()) == [(0.0,), (None,), (None,)]


def test_extreme_totals_do_not_overflow(spark):
    assert values(
        spark.range(1), Ratio("9999999999999.99", "0.01").percent().rounded(4)
    ) == [(9.99999999999999e16,)]
    large_totals_df = spark.sql(
        "SELECT cast(1.1e17BD AS decimal(25,2)) AS total_custo, cast(1e17BD AS decimal(25,2)) AS previous_custo, "
        "123456789012345 AS total_vidas, 123456789012345 AS previous_vidas"
    )
    assert values(large_totals_df, COST_CHANGE.exceeds(10), COST_CHANGE.exceeds(9)) == [
        (False, True)
    ]


def test_equal_ratios_sort_as_ties(spark):
    equal_ratios = [
        Ratio("90.09", "100.10"),
        Ratio("9.00", "10.00"),
        Ratio("0.27", "0.30"),
    ]
    assert (
        len(
            set(
                values(spark.range(1), *(ratio.of_cents() for ratio in equal_ratios))[0]
            )
        )
        == 1
    )


def test_whitespace_matches_python_except_separator_control_characters():
    python_whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_normalization_only_trims_and_uppercases(spark):
    texts = [
        f"{WHITE_SPACE}são  paulo{WHITE_SPACE}",
        "weiß",
        "a\N{COMBINING TILDE}",
        "a\xa0b",
        " \t",
        "",
        "007",
    ]
    assert values(single_column_df(spark, [*texts, None]), normalized("x")) == [
        (text.strip().upper(),) for text in texts
    ] + [(None,)]


def test_ratio_formatting_matches_python(spark):
    numbers = [n / d for d in (4, 20, 2000, 4000, -2000, 7) for n in range(300)] + [
        1234.56,
        1e12 + 0.25,
    ]
    actual = values(
        single_column_df(spark, numbers),
        format_percent("x"),
        format_fraction(F.col("x")),
    )
    assert actual == [
        (f"{number:.1f}%".replace(".", ","), f"{number:.3f}") for number in numbers
    ]


def test_money_and_counts_use_brazilian_number_format(spark):
    amounts_df = single_column_df(
        spark,
        [Decimal("1234.56"), Decimal("-0.50"), Decimal("12345678901234567.89"), None],
        MONEY_TOTAL,
    )
    assert values(amounts_df, format_money("x")) == [
        ("R$ 1.234,56",),
        ("R$ -0,50",),
        ("R$ 12.345.678.901.234.567,89",),
        ("R$ 0,00",),
    ]
    assert values(
        single_column_df(spark, [1234, -1234567, None]), format_count("x")
    ) == [("1.234",), ("-1.234.567",), ("0",)]
