"""Individual cleaning steps and the full cleaning pipeline, applied to the sheet in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from planledger.operators import cleaning
from planledger.operators.ranking import assign_ids_by_month
from planledger.schema import MISSING_TEXT
from planledger.sources.tables import read_sheet


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year, month and year-month columns derived from each sheet row's period."""
    return cleaning.add_calendar(cleaning.conform(read_sheet(spark, data_dir)))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the sheet's text columns."""
    return cleaning.normalize_text(cleaning.conform(read_sheet(spark, data_dir)))


def normalize_text_stringified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the sheet's text columns, filling missing values with NAN."""
    return cleaning.normalize_text(
        cleaning.conform(read_sheet(spark, data_dir)), MISSING_TEXT
    )


def drop_inactive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sheet rows whose revenue and cost are both 0."""
    return cleaning.drop_inactive_rows(cleaning.conform(read_sheet(spark, data_dir)))


def clean_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sheet and return the standard fifteen-column fact table."""
    return cleaning.clean_fact(read_sheet(spark, data_dir))


def row_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add five KPIs to each cleaned row, for drilling down by city and contract."""
    return cleaning.row_kpis(clean_fact(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and covered lives removed by cleaning."""
    return cleaning.cleaning_audit(read_sheet(spark, data_dir))


def assign_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows that have a date, with consecutive, deterministic ids."""
    return assign_ids_by_month(cleaning.filter_dated_rows(clean_fact(spark, data_dir)))
