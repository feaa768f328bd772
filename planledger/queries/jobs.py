"""Run the load, maintenance and publishing jobs on a data directory using scratch storage, and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.indicators import TOTAL
from planledger.operators.cleaning import ROW_KPI_COLUMNS
from planledger.operators.kpis import MAIN_TOTALS, TOTALS
from planledger.operators.versions import VERSION_COLUMNS
from planledger.plans import (
    loads,
    maintenance,
    monthly_close,
    publishing,
    repairs,
    star_schema,
    version_history,
)
from planledger.reports import archive, checks
from planledger.runtime import new_temp_path
from planledger.schema import FACT_COLUMNS, SEGMENT_KEYS, STORED_FACT_COLUMNS
from planledger.sources import csv_import, csv_records, id_journal, workbooks
from planledger.sources.csv_export import read_fact_csv
from planledger.sources.jdbc import Database
from planledger.sources.json_datasets import read_archive, read_fields
from planledger.sources.tables import (
    CSV_FILES,
    FACT,
    SHEET,
    WORKBOOKS,
    read_fact,
    read_sent_lines,
    read_sheet,
    table_path,
)
from planledger.sources.warehouse import FACT_COLUMNS_DDL, Warehouse

SAMPLE_LOOKUPS = {
    "periodo": "periodo BETWEEN date'2024-03-10' AND date'2024-04-01'",
    "ano_mes": "ano_mes = '2025-02'",
    "produto": "produto = 'TAVURÃ ESSENCIAL'",
    "regiao": "regiao = 'NORTE'",
    "tipo": "tipo = 'INDIVIDUAL'",
}


def _create_scratch_warehouse(
    spark: SparkSession, data_dir: str, columns: str | None = None
) -> Warehouse:
    """Copy the fact table from `data_dir` into a new scratch warehouse, for jobs that modify it."""
    warehouse = Warehouse.trial(spark)
    warehouse.fact.copy_from(read_fact(spark, data_dir), columns)
    return warehouse


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks as typed sheet rows, with the source file and line number for lineage."""
    return loads.land_workbooks(table_path(data_dir, WORKBOOKS), Warehouse.trial(spark))


def workbook_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which workbooks can be loaded, with rejection reasons for the rest."""
    return workbooks.ingest_report(
        workbooks.read_workbooks(spark, table_path(data_dir, WORKBOOKS))
    )


def workbooks_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks into the fact table and return it with row-level KPIs."""
    warehouse = Warehouse.trial(spark)
    loads.load_workbooks(table_path(data_dir, WORKBOOKS), warehouse)
    return warehouse.fact.read().select(*ROW_KPI_COLUMNS)


def csv_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV record that would cause the import to fail."""
    return csv_import.find_load_errors(
        csv_records.read_records(spark, table_path(data_dir, CSV_FILES))
    )


def load_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV files and return the typed fact table."""
    warehouse = Warehouse.trial(spark)
    loads.load_csv_files(table_path(data_dir, CSV_FILES), warehouse)
    return warehouse.fact.read().select(*FACT_COLUMNS)


def enforce_fact_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each table constraint in the cleaned sheet; any violation blocks the load."""
    return loads.load_if_valid(read_sheet(spark, data_dir), Warehouse.trial(spark))


def replace_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload the fact table from the sheet and return monthly control totals."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    loads.replace_fact(read_sheet(spark, data_dir), warehouse)
    return checks.control_totals(warehouse.fact.read(), "ano_mes")


def rebuild_serving_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sheet-to-CSV-to-table pipeline and return loaded and quarantined row counts with the BI trend."""
    warehouse = Warehouse.trial(spark)
    loads.rebuild_serving_layer(read_sheet(spark, data_dir), warehouse)
    return checks.load_summary(
        warehouse.fact.read(), warehouse.read_aside(loads.REJECTED_ROWS)
    )


def fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a lookup-optimized copy of the fact table by date, month, product, region and contract type."""
    matches_df = loads.store_for_lookups(
        read_fact(spark, data_dir), Warehouse.trial(spark)
    ).look_up(SAMPLE_LOOKUPS)
    return matches_df.select(
        "lookup",
        "id",
        "periodo",
        "ano_mes",
        "tipo",
        "regiao",
        "produto",
        "vidas",
        "receita",
        "custo",
    )


def upsert_fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the submitted corrections and return the updated fact table."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    maintenance.merge_corrections(read_sent_lines(spark, data_dir), warehouse)
    return warehouse.fact.read().select(*STORED_FACT_COLUMNS)


def append_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new and late-arriving lines to the fact table and return each month's totals and additions."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    previous_max_id = warehouse.fact.max_id()
    maintenance.append_new_lines(read_sent_lines(spark, data_dir), warehouse)
    return checks.appended_rows_summary(warehouse.fact.read(), previous_max_id)


def reload_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the months present in the sheet and return control totals for all months, flagging those reloaded."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    reloaded_months = maintenance.reload_months(
        read_sheet(spark, data_dir), warehouse
    ).months
    totals_df = checks.control_totals(warehouse.fact.read(), "ano_mes")
    return totals_df.select(
        "ano_mes",
        F.col("ano_mes").isin(reloaded_months).alias("reloaded"),
        "total_linhas",
        *MAIN_TOTALS
    )


def run_monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a monthly close and return the origin and final status of every id the typed fact table held during it."""
    warehouse = _create_scratch_warehouse(spark, data_dir, FACT_COLUMNS_DDL)
    monthly_close.close_month(
        read_sent_lines(spark, data_dir), read_sheet(spark, data_dir), warehouse
    )
    return id_journal.register(warehouse.fact)


def keep_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each fact row with its validity interval (SCD Type 2)."""
    fact_df = read_fact(spark, data_dir)
    lines_df = read_sent_lines(spark, data_dir)
    return (
        version_history.store_history(lines_df, fact_df, Warehouse.trial(spark))
        .read()
        .select(*VERSION_COLUMNS)
    )


def conform_fact_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform fact rows to one spelling per name, one region per state and null for missing text; list changed columns."""
    conformed_table = repairs.store_conformed_fact(
        read_fact(spark, data_dir), Warehouse.trial(spark)
    )
    return conformed_table.read().select(*STORED_FACT_COLUMNS, "changed")


def refresh_indicators_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored segment totals with the new lines and return the result."""
    warehouse = Warehouse.trial(spark)
    maintenance.store_segment_totals(read_fact(spark, data_dir), warehouse)
    totals_df = maintenance.add_to_segment_totals(
        read_sent_lines(spark, data_dir), warehouse
    ).read()
    return totals_df.select(
        *SEGMENT_KEYS, *TOTALS, TOTAL.loss_ratio.value().alias("sinistralidade_pct")
    )


def export_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned sheet to CSV and read it back."""
    output_dir, _ = publishing.export_csv(
        read_sheet(spark, data_dir), new_temp_path(spark, "export")
    )
    return read_fact_csv(spark, output_dir)


def export_dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard datasets to JSON and read them back field by field."""
    output_dir = publishing.export_dashboard(
        read_sheet(spark, data_dir), SHEET, new_temp_path(spark, "export")
    )
    return read_fields(spark, output_dir)


def archive_dashboard_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one dashboard snapshot per month and summarize the archived records."""
    output_dir = publishing.archive_dashboard(
        read_sheet(spark, data_dir), SHEET, new_temp_path(spark, "export")
    )
    return archive.summarize_records(read_archive(spark, output_dir))


def refresh_bi_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the eight stored BI charts and return their data points."""
    points_df = publishing.refresh_charts(
        read_fact(spark, data_dir), new_temp_path(spark, "export")
    )
    return points_df.select("chart", "ano_mes", "label", "value")


def run_indicator_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight KPI reports and return the row count and month coverage of each."""
    return publishing.store_reports(
        read_fact(spark, data_dir), new_temp_path(spark, "export")
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return it denormalized to one row per id."""
    output_dir = star_schema.build_star_schema(
        read_fact(spark, data_dir), new_temp_path(spark, "export")
    )
    return star_schema.read_star(spark, output_dir)


def publish_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table to the session's scratch database; return its row count and earliest monthly loss ratios."""
    return publishing.publish_to_database(
        read_fact(spark, data_dir), Database.trial(spark), FACT
    )
