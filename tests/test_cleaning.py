from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from planledger.operators.cleaning import clean_fact, conform
from planledger.sources.tables import read_sheet
from tests.builders import row, sheet_df
from tests.compare import assert_same_rows, values


def test_drops_only_rows_with_zero_revenue_and_cost(spark):
    amounts = {
        "gone": (0, 0),
        "a": (0, None),
        "b": (None, 0),
        "c": (None, None),
        "d": (0, 1),
        "e": (-1, 1),
    }
    df = sheet_df(
        spark,
        *(
            row(name, receita=revenue, custo=cost)
            for name, (revenue, cost) in amounts.items()
        ),
    )
    assert values(clean_fact(df), "produto") == [("A",), ("B",), ("C",), ("D",), ("E",)]


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_fact(read_sheet(spark, awkward_dir))
    assert_same_rows(values(clean_fact(cleaned_df)), values(cleaned_df))


def test_headers_are_case_insensitive_and_extra_columns_pass_through(spark):
    df = sheet_df(spark, row()).withColumn("Nota", F.lit("x"))
    uppercase_df = df.toDF(*map(str.upper, df.columns))
    assert conform(uppercase_df).columns[-1] == "nota"
    assert values(clean_fact(uppercase_df)) == values(
        clean_fact(sheet_df(spark, row()))
    )


def test_rejects_missing_padded_or_duplicate_headers(spark):
    df = sheet_df(spark, row())
    with pytest.raises(ValueError, match="lacks the columns uf, custo"):
        clean_fact(df.drop("uf").withColumnRenamed("custo", "custo "))
    with pytest.raises(ValueError, match="repeats the columns uf"):
        clean_fact(df.select("*", F.lit("RJ").alias("UF")))


@pytest.mark.parametrize(
    ("column", "sql", "expected"),
    [
        ("periodo", "'2024-03-05 10:00:00'", date(2024, 3, 5)),
        ("periodo", "timestamp_ntz'2024-03-05 23:59:59'", date(2024, 3, 5)),
        ("periodo", "' '", None),
        ("vidas", "12.0D", 12),
        ("vidas", "2e7D", 20_000_000),
        ("vidas", "double('NaN')", None),
        ("custo", "10.005D", Decimal("10.01")),
        ("custo", "'7'", Decimal("7.00")),
        ("produto", "40016", "40016"),
    ],
)
def test_casts_columns_to_schema_types(spark, column, sql, expected):
    assert values(
        clean_fact(sheet_df(spark, row()).withColumn(column, F.expr(sql))), column
    ) == [(expected,)]


@pytest.mark.parametrize(
    ("column", "sql"),
    [
        ("periodo", "'soon'"),
        ("vidas", "12.5"),
        ("vidas", "3000000000"),
        ("custo", "1e13"),
    ],
)
def test_invalid_cast_fails_job(spark, column, sql):
    with pytest.raises(PySparkException, match=f"{column} does not fit"):
        clean_fact(sheet_df(spark, row()).withColumn(column, F.expr(sql))).collect()


def test_supports_custom_date_format(spark):
    df = sheet_df(spark, row()).withColumn("periodo", F.lit("05/03/2024"))
    assert values(
        clean_fact(df, period_format="dd/MM/yyyy"), "ano", "mes", "ano_mes"
    ) == [(2024, 3, "2024-03")]
