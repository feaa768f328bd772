"""End-to-end monthly close job for the typed fact table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from planledger.plans import maintenance
from planledger.plans.loads import UnbalancedLoadError
from planledger.sources.staging import StagedChanges
from planledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StageCounts(NamedTuple):
    """Row counts for one stage of the close: before it ran, added, removed, and stored afterwards."""

    before: int
    added: int
    removed: int
    stored: int


def close_month(
    lines: DataFrame, extract: DataFrame, warehouse: Warehouse
) -> dict[str, StageCounts]:
    """Merge corrections, append new lines and reload the extract's months, reconciling row counts after each stage.

    Ids are never reused, and `id_journal.register` reports the final status of each. Every stage is idempotent,
    so rerunning after an interruption completes the close with the same rows and ids.
    """

    def merge() -> tuple[int, int]:
        counts = maintenance.merge_corrections(lines, warehouse, journal=True)
        return counts.inserted, counts.deleted

    def append() -> tuple[int, int]:
        return maintenance.append_new_lines(lines, warehouse, journal=True), 0

    def reload() -> tuple[int, int]:
        counts = maintenance.reload_months(extract, warehouse, journal=True)
        return counts.added, counts.removed

    StagedChanges.resume(warehouse.fact)
    report = {}
    row_count = warehouse.fact.read().count()
    for stage in (merge, append, reload):
        counts = report[stage.__name__] = StageCounts(
            row_count, *stage(), stored=warehouse.fact.read().count()
        )
        if counts.before + counts.added - counts.removed != counts.stored:
            raise UnbalancedLoadError(
                f"the row counts of the stage {stage.__name__} don't add up: {counts}"
            )
        row_count = counts.stored
    warehouse.define_views()
    log.info("closed the month on %s: %s", warehouse.fact.name, report)
    return report
