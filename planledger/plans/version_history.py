"""SCD Type 2 history of the fact table, so that reports from before a correction can be reproduced."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from planledger.operators.constraints import invalid_rows, valid_rows
from planledger.operators.sent_lines import extract_corrections
from planledger.operators.versions import (
    get_fact_as_of,
    find_overlapping_versions,
    build_row_versions,
)
from planledger.runtime import run_concurrently
from planledger.sources.monthly_table import MonthlyTable, partition_by_month
from planledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HISTORY_TABLE = "fato_historico"
REJECTED_VERSIONS = "versions"


class OverlappingVersionsError(RuntimeError):
    """Two versions of the same id have overlapping validity intervals."""


def store_history(
    lines: DataFrame, fact: DataFrame, warehouse: Warehouse
) -> MonthlyTable:
    """Rebuild the row version history from a loaded fact table and all lines sent since the load.

    The job is idempotent: duplicate lines, input order and reruns do not affect the result.
    """
    corrections_df = extract_corrections(lines)
    table = warehouse.table(HISTORY_TABLE)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.set_aside(
            REJECTED_VERSIONS, invalid_rows(corrections_df).distinct()
        ),
        lambda: table.replace(
            partition_by_month(build_row_versions(fact, valid_rows(corrections_df)))
        ),
    )
    if overlap := find_overlapping_versions(
        table.read().filter("version > 1 OR valid_to IS NOT NULL")
    ).first():
        raise OverlappingVersionsError(
            f"version {overlap.version} of the id {overlap.id} overlaps another"
        )
    log.info("stored the versions of the fact's rows in %s", table.name)
    return table


def fact_as_of(warehouse: Warehouse, moment: datetime) -> DataFrame:
    """Read the fact rows that were valid at `moment` from the history table."""
    return get_fact_as_of(warehouse.table(HISTORY_TABLE).read(), moment)
