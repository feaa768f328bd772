"""Warehouse load jobs.

A full load overwrites all of its outputs, so rerunning it after an interruption neither loses nor duplicates
rows. Rejected input is stored with the rejection reason under the warehouse's `quarantine` folder.
"""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from planledger.operators.cleaning import (
    clean_fact,
    cleaning_audit,
    row_kpis,
    verify_measures,
)
from planledger.operators.constraints import (
    PERIOD_RULES,
    TABLE_RULES,
    invalid_rows,
    build_validation_report,
    split_duplicate_ids,
    valid_rows,
)
from planledger.operators.ranking import assign_ids_by_month
from planledger.reports import checks
from planledger.runtime import checkpoint, map_concurrently, run_concurrently
from planledger.schema import CALENDAR_COLUMNS
from planledger.sources import csv_import, csv_records
from planledger.sources.csv_export import read_fact_csv, write_fact_csv
from planledger.sources.monthly_table import MonthlyTable, cluster_for_lookups
from planledger.sources.staging import StagedChanges
from planledger.sources.storage import claim_output_folder
from planledger.sources.tables import SHEET
from planledger.sources.warehouse import FACT_COLUMNS_DDL, Warehouse
from planledger.sources.workbooks import parse_workbooks, read_workbooks

log = logging.getLogger(__name__)

LOOKUP_TABLE = "fato_consulta"

REJECTED_WORKBOOKS = "workbooks"
REJECTED_CSV_FILES = "csv_files"
REJECTED_ROWS = "rows"
REJECTED_FEED_ROWS = "feed_rows"


class UnbalancedLoadError(RuntimeError):
    """Raised when a load's input and output row counts do not reconcile, indicating lost or duplicated rows."""


@dataclass(frozen=True)
class LoadReport:
    """A load's counts by outcome, plus small sample reports on the loaded table."""

    counts: dict[str, int]
    checks: dict[str, DataFrame] = field(default_factory=dict)


def _build_load_report(
    warehouse: Warehouse, counts: dict[str, int], **samples: DataFrame
) -> LoadReport:
    """Count the stored fact rows and materialize the sample reports, so later writes cannot change the results."""
    outputs = {"stored": checks.row_count(warehouse.fact.read()), **samples}
    results = dict(
        zip(outputs, map_concurrently(warehouse.spark, checkpoint, outputs.values()))
    )
    counts = counts | {"rows_stored": results.pop("stored").first()[0]}
    log.info("loaded %s: %s", warehouse.fact.name, counts)
    return LoadReport(counts, results)


def land_workbooks(location: str, warehouse: Warehouse) -> DataFrame:
    """Write the rows from a folder of workbooks as typed, uncleaned Parquet, and return them."""
    rows, rejected_files = parse_workbooks(read_workbooks(warehouse.spark, location))
    output_path = claim_output_folder(
        warehouse.spark, warehouse.folder, f"{SHEET}.parquet"
    )
    run_concurrently(
        warehouse.spark,
        lambda: rows.write.parquet(output_path, mode="overwrite"),
        lambda: warehouse.set_aside(REJECTED_WORKBOOKS, rejected_files),
    )
    return warehouse.spark.read.schema(rows.schema).parquet(output_path)


def load_workbooks(location: str, warehouse: Warehouse) -> LoadReport:
    """Overwrite the fact table with cleaned rows from a folder of workbooks, including row-level KPIs."""
    rows, rejected_files = parse_workbooks(read_workbooks(warehouse.spark, location))
    audit, *_ = run_concurrently(
        warehouse.spark,
        lambda: cleaning_audit(rows).first(),
        lambda: warehouse.set_aside(REJECTED_WORKBOOKS, rejected_files),
        lambda: warehouse.replace_fact(row_kpis(clean_fact(rows))),
    )
    fact = warehouse.fact.read()
    counts = {
        "files_refused": rejected_files.count(),
        "rows_read": audit.rows_read,
        "rows_removed": audit.rows_removed,
    }
    samples = {
        "top_segments": checks.top_segments(fact),
        "contract_types": checks.contract_types(fact),
    }
    return _build_load_report(warehouse, counts, **samples)


def load_csv_files(location: str, warehouse: Warehouse) -> LoadReport:
    """Recreate the typed fact table from a folder of CSV files. A file with any bad record is rejected entirely."""
    rows, rejected_files = csv_import.parse_records(
        csv_records.read_records(warehouse.spark, location)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.set_aside(REJECTED_CSV_FILES, rejected_files),
        lambda: warehouse.replace_typed_fact(rows),
    )
    first_months = checks.first_months(warehouse.fact.read())
    return _build_load_report(
        warehouse, {"files_refused": rejected_files.count()}, first_months=first_months
    )


def replace_fact(sheet: DataFrame, warehouse: Warehouse) -> LoadReport:
    """Overwrite the fact table with a newer extract. Rows without a period are quarantined."""
    fact = clean_fact(sheet)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.set_aside(REJECTED_ROWS, invalid_rows(fact, PERIOD_RULES)),
        lambda: warehouse.replace_fact(valid_rows(fact, PERIOD_RULES)),
    )
    return _build_load_report(
        warehouse, {"rows_quarantined": warehouse.read_aside(REJECTED_ROWS).count()}
    )


def load_if_valid(sheet: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load an extract into the typed fact table only if every row is valid. Return the violation count per rule."""
    verify_measures(sheet)
    fact = clean_fact(sheet)
    row_count, _ = run_concurrently(
        warehouse.spark,
        fact.count,
        lambda: warehouse.set_aside(REJECTED_ROWS, invalid_rows(fact)),
    )
    report = checkpoint(
        build_validation_report(warehouse.read_aside(REJECTED_ROWS), row_count)
    )
    if report.first().load_allowed:
        warehouse.replace_typed_fact(fact)
    else:
        log.warning(
            "%s was left as it is, because the extract breaks its constraints",
            warehouse.fact.name,
        )
    return report


def store_for_lookups(fact: DataFrame, warehouse: Warehouse) -> MonthlyTable:
    """Write a copy of the fact table clustered for lookups by date, month, product, region and contract type."""
    table = warehouse.table(LOOKUP_TABLE)
    table.replace(cluster_for_lookups(fact))
    return table


def _assign_ids_and_append(rows: DataFrame, changes: StagedChanges) -> None:
    """Assign ids and append the rows, unless a batch with the same fingerprint was already appended."""
    _, digest = checks.fingerprint(rows)
    changes.append(
        assign_ids_by_month(rows, after=changes.last_id()), name=f"feed_{digest}"
    )


def load_feed(feed: DataFrame, warehouse: Warehouse) -> None:
    """Append rows to the typed fact table by column name, creating the table if it does not exist.

    Missing measure columns default to 0, while explicit nulls are preserved. Rows whose id already exists are
    skipped, rows with duplicate ids are rejected, and a feed without ids is assigned the next available ones.
    The load is idempotent.
    """
    if missing_cols := [name for name in CALENDAR_COLUMNS if name not in feed.columns]:
        raise ValueError(f"the feed lacks the columns {', '.join(missing_cols)}")
    table = warehouse.fact
    table.create_if_absent(FACT_COLUMNS_DDL)
    changes = StagedChanges.resume(table)
    rules = [rule for rule in TABLE_RULES if rule.column in feed.columns]
    rows, rejected_rows = valid_rows(feed, rules), invalid_rows(feed, rules)
    if "id" in feed.columns:
        rows, duplicate_id_rows = split_duplicate_ids(rows)
        rejected_rows = rejected_rows.unionByName(duplicate_id_rows)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.add_aside(REJECTED_FEED_ROWS, rejected_rows),
        lambda: (
            table.append_new_ids(rows)
            if "id" in feed.columns
            else _assign_ids_and_append(rows, changes)
        ),
    )
    warehouse.define_views()


def rebuild_serving_layer(sheet: DataFrame, warehouse: Warehouse) -> LoadReport:
    """Run the main pipeline: clean the sheet, export it as CSV, and load the export into the typed fact table."""
    spark = warehouse.spark
    export_path = claim_output_folder(spark, warehouse.folder, "fact_csv")
    audit, _ = run_concurrently(
        spark,
        lambda: cleaning_audit(sheet).first(),
        lambda: write_fact_csv(clean_fact(sheet), export_path),
    )
    exported_rows = read_fact_csv(spark, export_path)
    run_concurrently(
        spark,
        lambda: warehouse.set_aside(REJECTED_ROWS, invalid_rows(exported_rows)),
        lambda: warehouse.replace_typed_fact(valid_rows(exported_rows)),
    )
    quarantined_count = warehouse.read_aside(REJECTED_ROWS).count()
    counts = {
        "rows_read": audit.rows_read,
        "rows_removed": audit.rows_removed,
        "rows_quarantined": quarantined_count,
    }
    report = _build_load_report(warehouse, counts)
    if (
        audit.rows_read
        != audit.rows_removed + quarantined_count + report.counts["rows_stored"]
    ):
        raise UnbalancedLoadError(f"the row counts don't add up: {report.counts}")
    return report
