"""Run each streaming job on all available input in a data directory using scratch storage, and return its output."""

from pyspark.sql import DataFrame, SparkSession

from planledger.operators.kpis import MAIN_TOTALS
from planledger.reports import checks
from planledger.runtime import new_temp_path
from planledger.sources.tables import SENT_LINES, WORKBOOKS, read_fact, table_path
from planledger.streaming import ingest, runner, summaries


def _read_sent_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner.stream_sent_lines(spark, table_path(data_dir, SENT_LINES))


def stream_workbook_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks as a stream and return control totals per file and month."""
    workbook_stream = runner.stream_workbooks(spark, table_path(data_dir, WORKBOOKS))
    ingested_df = ingest.ingest_workbooks(
        workbook_stream, new_temp_path(spark, "stream")
    ).result()
    totals_df = checks.control_totals(ingested_df, "arquivo", "ano_mes")
    return totals_df.select(
        "arquivo", "ano_mes", "total_linhas", "products", *MAIN_TOTALS
    )


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the valid new lines, write them exactly once and return the stored rows."""
    return ingest.ingest_new_lines(
        _read_sent_lines_stream(spark, data_dir), new_temp_path(spark, "stream")
    ).result()


def stream_regional_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the new lines into KPIs per month and region."""
    return summaries.regional_kpis(
        _read_sent_lines_stream(spark, data_dir), new_temp_path(spark, "stream")
    ).result()


def stream_cost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost-per-life alerts that are active after combining the fact table with the new lines."""
    job = summaries.cost_alerts(
        _read_sent_lines_stream(spark, data_dir),
        read_fact(spark, data_dir),
        new_temp_path(spark, "stream"),
    )
    return job.result()


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's contract-type summary with all corrections applied."""
    job = summaries.corrected_totals(
        _read_sent_lines_stream(spark, data_dir),
        read_fact(spark, data_dir),
        new_temp_path(spark, "stream"),
    )
    return job.result()


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, redeliveries, corrections and late arrivals per day and state."""
    return summaries.arrival_monitor(
        _read_sent_lines_stream(spark, data_dir), new_temp_path(spark, "stream")
    ).result()
