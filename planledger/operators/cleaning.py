"""Clean raw sheet rows into the standard fact schema. Cleaning is one narrow stage with no shuffle."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.indicators import ROW
from planledger.functions.months import month_label
from planledger.functions.parsing import parse_date, parse_number
from planledger.functions.text import normalized
from planledger.schema import (
    COLUMN_TYPES,
    FACT_COLUMNS,
    MEASURES,
    SHEET_COLUMNS,
    TEXT_COLUMNS,
)

_ROW_KPI_BASE_COLUMNS = (*SHEET_COLUMNS, "ano", "mes", "ano_mes")
_ROW_KPIS = {
    "vidas_safe": "nullif(vidas, 0)",
    "receita_safe": "nullif(receita, 0)",
    **{name: ratio.sql() for name, ratio in ROW.by_column().items()},
}
ROW_KPI_COLUMNS = (*_ROW_KPI_BASE_COLUMNS, *_ROW_KPIS)


def normalize_headers(sheet: DataFrame) -> DataFrame:
    """Lowercase the column names without trimming them, and check that each required column appears exactly once."""
    names = [name.lower() for name in sheet.columns]
    name_counts = Counter(names)
    if missing := [name for name in SHEET_COLUMNS if not name_counts[name]]:
        raise ValueError(f"the sheet lacks the columns {', '.join(missing)}")
    if duplicates := [name for name in SHEET_COLUMNS if name_counts[name] > 1]:
        raise ValueError(f"the sheet repeats the columns {', '.join(duplicates)}")
    return sheet if names == sheet.columns else sheet.toDF(*names)


def _blank_to_null(column: str) -> Column:
    """Cast the column to a trimmed string, replacing blanks and NaN with null."""
    text = F.trim(F.col(column).cast("string"))
    return F.when(~text.isin("", "NaN"), text)


def _parsed_or_raise(column: str, text: Column, parsed: Column) -> Column:
    parse_error = F.raise_error(
        F.concat(F.lit(f"{column} does not fit {COLUMN_TYPES[column]}: "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def parse_period(sheet: DataFrame, period_format: str | None = None) -> DataFrame:
    """Parse `periodo` as a date. Blank values become null; any other unparseable value fails the job."""
    dtype = dict(sheet.dtypes)["periodo"]
    if dtype == "date":
        return sheet
    if dtype.startswith("timestamp"):
        return sheet.withColumn("periodo", F.to_date("periodo"))
    text = _blank_to_null("periodo")
    parsed = (
        F.try_to_date(text, period_format)
        if period_format
        else parse_date(text, allow_time=True)
    )
    return sheet.withColumn("periodo", _parsed_or_raise("periodo", text, parsed))


def _find_mistyped_measures(sheet: DataFrame) -> list[str]:
    dtypes = {name.lower(): dtype for name, dtype in sheet.dtypes}
    return [name for name in MEASURES if dtypes[name] != COLUMN_TYPES[name]]


def type_measures(sheet: DataFrame) -> DataFrame:
    """Cast measures to the fact schema's types. Fractional counts or overflowing amounts fail the job on evaluation."""
    text_exprs = {name: _blank_to_null(name) for name in _find_mistyped_measures(sheet)}
    typed_exprs = {
        name: _parsed_or_raise(name, text, parse_number(name, text))
        for name, text in text_exprs.items()
    }
    return sheet.withColumns(typed_exprs) if typed_exprs else sheet


def verify_measures(sheet: DataFrame) -> None:
    """Eagerly validate that measures can be cast to the fact schema's types. Correctly typed columns aren't scanned."""
    typed_df = type_measures(normalize_headers(sheet))
    if cast_columns := _find_mistyped_measures(sheet):
        typed_df.agg(*map(F.max, cast_columns)).first()


def conform(sheet: DataFrame, period_format: str | None = None) -> DataFrame:
    """Convert a sheet from any source to the standard column names and types. Extra columns pass through."""
    return type_measures(parse_period(normalize_headers(sheet), period_format))


def add_calendar(df: DataFrame) -> DataFrame:
    """Derive `ano`, `mes` and `ano_mes` from `periodo`."""
    return df.withColumns(
        {
            "ano": F.year("periodo"),
            "mes": F.month("periodo"),
            "ano_mes": month_label("periodo"),
        }
    )


def normalize_text(df: DataFrame, missing_text: str | None = None) -> DataFrame:
    """Trim and uppercase the six text columns, filling nulls with `missing_text` if provided."""
    text_exprs = {name: normalized(name) for name in TEXT_COLUMNS}
    if missing_text is not None:
        text_exprs = {
            name: F.coalesce(text, F.lit(missing_text))
            for name, text in text_exprs.items()
        }
    return df.withColumns(text_exprs)


def is_inactive() -> Column:
    """Return whether revenue and cost are both zero. A null amount is treated as unknown, not zero."""
    return F.expr("receita <=> 0 AND custo <=> 0")


def drop_inactive_rows(df: DataFrame) -> DataFrame:
    """Drop rows with zero revenue and zero cost. This also excludes their lives, which raises the per-life KPIs."""
    return df.filter(~is_inactive())


def standardize(
    sheet: DataFrame,
    *,
    missing_text: str | None = None,
    period_format: str | None = None,
) -> DataFrame:
    """Apply all value-level cleaning steps without dropping any rows or columns."""
    return normalize_text(add_calendar(conform(sheet, period_format)), missing_text)


def clean_fact(
    sheet: DataFrame,
    *,
    missing_text: str | None = None,
    period_format: str | None = None,
) -> DataFrame:
    """Build the fifteen-column fact table. Duplicate rows and rows with a null period are allowed and retained."""
    standardized_df = standardize(
        sheet, missing_text=missing_text, period_format=period_format
    )
    return drop_inactive_rows(standardized_df).select(*FACT_COLUMNS)


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null accounting period."""
    return df.filter("periodo IS NOT NULL")


def row_kpis(fact: DataFrame) -> DataFrame:
    """Return each fact row with its five KPIs and their denominators, with zero denominators replaced by null."""
    return fact.selectExpr(
        *_ROW_KPI_BASE_COLUMNS, *(f"{sql} AS {name}" for name, sql in _ROW_KPIS.items())
    )


def cleaning_audit(sheet: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows read, removed and kept, and the lives removed with inactive rows."""
    return conform(sheet).agg(
        F.count("*").alias("rows_read"),
        F.count_if(is_inactive()).alias("rows_removed"),
        F.count_if(~is_inactive()).alias("rows_kept"),
        F.coalesce(F.sum(F.when(is_inactive(), F.col("vidas"))), F.lit(0)).alias(
            "lives_removed"
        ),
    )
