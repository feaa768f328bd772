"""Build a conformed copy of the fact table for reporting, with a log of every change."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.operators.conforming import conform_dimensions
from planledger.operators.kpis import sum_measures
from planledger.plans.loads import UnbalancedLoadError
from planledger.runtime import map_concurrently, run_concurrently
from planledger.sources.monthly_table import MonthlyTable, partition_by_month
from planledger.sources.storage import claim_output_folder
from planledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CONFORMED_TABLE = "fato_conforme"
CHANGE_LOG = "fato_conforme_log"


def _collect_monthly_totals(fact: DataFrame) -> set[tuple]:
    return set(sum_measures(fact, ["ano", "mes"], F.count("*")).collect())


def store_conformed_fact(fact: DataFrame, warehouse: Warehouse) -> MonthlyTable:
    """Write the fact table with canonical name spellings and one region per state, and log each changed value.

    The source is not modified. The `changed` column lists the columns in which a row differs from the source.
    """
    spark = warehouse.spark
    table = warehouse.table(CONFORMED_TABLE)
    conformed_df = conform_dimensions(fact)
    output_df = conformed_df.withColumn(
        "changed", F.array_join("changes.column", ",")
    ).drop("changes")
    log_folder = claim_output_folder(spark, warehouse.folder, CHANGE_LOG)
    run_concurrently(
        spark,
        lambda: table.replace(partition_by_month(output_df)),
        lambda: conformed_df.select("id", F.inline("changes")).write.parquet(
            log_folder, mode="overwrite"
        ),
    )
    source_totals, target_totals = map_concurrently(
        spark, _collect_monthly_totals, [fact, table.read()]
    )
    if source_totals != target_totals:
        raise UnbalancedLoadError(
            f"repairing the texts changed monthly figures: {source_totals ^ target_totals}"
        )
    log.info("stored the repaired fact as %s", table.name)
    return table
