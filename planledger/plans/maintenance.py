"""Incremental maintenance of the fact table. Each job rewrites only the affected month partitions."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.operators.cleaning import (
    ROW_KPI_COLUMNS,
    drop_inactive_rows,
    is_inactive,
    row_kpis,
    standardize,
)
from planledger.operators.constraints import (
    CLEANED_ROW_RULES,
    PERIOD_RULES,
    invalid_rows,
    valid_rows,
)
from planledger.operators.id_filter import mark_candidates
from planledger.operators.kpis import segment_totals
from planledger.operators.ranking import assign_ids_by_month
from planledger.operators.sent_lines import (
    extract_corrections,
    get_latest_corrections,
    extract_new_lines,
)
from planledger.reports.checks import fingerprint
from planledger.runtime import (
    BROADCAST_LIMIT_BYTES,
    checkpoint,
    run_concurrently,
    measure_text_bytes,
)
from planledger.schema import FACT_COLUMNS, SEGMENT_KEYS, STORED_FACT_COLUMNS
from planledger.sources import id_journal
from planledger.sources.monthly_table import MonthlyTable, partition_by_month, in_months
from planledger.sources.staging import StagedChanges, distinct_months
from planledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_CORRECTIONS = "corrections"
REJECTED_NEW_LINES = "new_lines"
REJECTED_EXTRACT_ROWS = "extract_rows"
SEGMENT_TOTALS = "totais_segmento"

_LINE_MATCH_CONDITION = "taken.linha_id = sent.linha_id"
_SUPERSEDED_CONDITION = "taken.id = sent.id AND (taken.enviado_em, taken.linha_id) >= (sent.enviado_em, sent.linha_id)"
_WINNER_KEY_BYTES = 16


class MergeCounts(NamedTuple):
    """The number of rows updated, inserted and deleted by a merge."""

    updated: int
    inserted: int
    deleted: int


class ReloadResult(NamedTuple):
    """The months covered by an extract and the number of rows added and removed by reloading them."""

    months: set[str]
    added: int
    removed: int


def _resume_staged_changes(warehouse: Warehouse) -> StagedChanges:
    if "id" not in warehouse.fact.read().columns:
        raise ValueError(
            f"{warehouse.fact.name} has no ids; sent lines can only be applied to the typed fact"
        )
    return StagedChanges.resume(warehouse.fact)


def _get_corrections_to_apply(
    lines: DataFrame, changes: StagedChanges, warehouse: Warehouse
) -> DataFrame:
    """Return the latest valid correction per id with a `deletes` flag, unless already applied or superseded."""
    corrections = extract_corrections(lines)
    replaced_ids = id_journal.replaced_ids(changes)
    latest = changes.unless_taken(
        get_latest_corrections(valid_rows(corrections)), _SUPERSEDED_CONDITION
    )
    stale = latest.join(replaced_ids, "id", "left_semi").withColumn(
        "reason", F.lit("the row was replaced by a reload")
    )
    pending_corrections, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(
            latest.join(replaced_ids, "id", "left_anti").withColumn(
                "deletes", is_inactive()
            )
        ),
        lambda: warehouse.add_aside(
            REJECTED_CORRECTIONS,
            invalid_rows(corrections).distinct().unionByName(stale),
        ),
    )
    return pending_corrections


def merge_corrections(
    lines: DataFrame, warehouse: Warehouse, *, journal: bool = False
) -> MergeCounts:
    """Upsert the latest valid correction for each id, or delete the row if the correction is inactive.

    Applied corrections are tracked, so an older correction that arrives out of order is ignored.
    With `journal`, this and the other jobs record added ids and removed rows in the `id_journal`.
    """
    changes = _resume_staged_changes(warehouse)
    corrections = _get_corrections_to_apply(lines, changes, warehouse)
    count_aggs = (F.count("*").alias("rows"), F.count_if("deletes").alias("deletions"))
    source_stats = corrections.agg(
        *count_aggs, F.expr("collect_set(ano_mes) FILTER (WHERE NOT deletes) AS months")
    ).first()
    if not source_stats.rows:
        return MergeCounts(0, 0, 0)

    can_broadcast = source_stats.rows * _WINNER_KEY_BYTES <= BROADCAST_LIMIT_BYTES
    corrected_ids = (F.broadcast(corrections) if can_broadcast else corrections).select(
        "id", "deletes"
    )
    fact = warehouse.fact.read()
    fact = (
        fact.withColumn("candidate", F.lit(True))
        if can_broadcast
        else mark_candidates(fact, corrected_ids)
    )
    candidates, non_candidates = (
        fact.filter(predicate).drop("candidate")
        for predicate in ("candidate", "NOT candidate")
    )
    match_aggs = (
        F.collect_set(F.struct("ano_mes")).alias("months"),
        F.max("id").alias("last_id"),
    )
    match_stats = (
        candidates.join(corrected_ids, "id").agg(*count_aggs, *match_aggs).first()
    )
    if match_stats.deletions:
        changes.retire_ids(match_stats.last_id)

    months = {*source_stats.months, *(month for (month,) in match_stats.months)}
    candidates = candidates.filter(in_months(months))
    non_candidates = non_candidates.filter(in_months(months))
    unchanged = candidates.join(corrected_ids, "id", "left_anti")
    upserts = corrections.filter("NOT deletes").select(*STORED_FACT_COLUMNS)
    # After a broadcast join, the unchanged rows are still clustered by month as read, so they need no shuffle.
    merged = (
        unchanged.unionByName(partition_by_month(upserts))
        if can_broadcast
        else partition_by_month(unchanged.unionByName(upserts))
    )
    records = {"lines": corrections.select("linha_id", "enviado_em", "id")}
    if journal:
        matched = candidates.join(corrected_ids, "id")
        records |= id_journal.added(
            changes, upserts.join(matched, "id", "left_anti"), "correction"
        )
        records |= id_journal.removed(changes, matched.filter("deletes"), "deleted")
    changes.replace_months(non_candidates.unionByName(merged), months, **records)

    updated_count = match_stats.rows - match_stats.deletions
    counts = MergeCounts(
        updated_count,
        inserted=source_stats.rows - source_stats.deletions - updated_count,
        deleted=match_stats.deletions,
    )
    log.info("merged corrections into %s: %s", warehouse.fact.name, counts)
    return counts


def _get_unprocessed_valid_lines(
    lines: DataFrame, changes: StagedChanges, warehouse: Warehouse
) -> DataFrame:
    unprocessed_lines = checkpoint(
        changes.unless_taken(extract_new_lines(lines), _LINE_MATCH_CONDITION)
    )
    warehouse.add_aside(REJECTED_NEW_LINES, invalid_rows(unprocessed_lines))
    return valid_rows(unprocessed_lines)


def append_new_lines(
    lines: DataFrame, warehouse: Warehouse, *, journal: bool = False
) -> int:
    """Append valid, unprocessed new lines with previously unused ids. Return the number of rows appended."""
    changes = _resume_staged_changes(warehouse)
    new_lines = _get_unprocessed_valid_lines(lines, changes, warehouse)
    if added_count := new_lines.count():
        rows_with_ids = assign_ids_by_month(new_lines, after=changes.last_id())
        records = id_journal.journal_all_added(changes, "line") if journal else {}
        changes.append(rows_with_ids, lines=new_lines.select("linha_id"), **records)
    log.info("appended %d lines to %s", added_count, warehouse.fact.name)
    return added_count


def reload_months(
    sheet: DataFrame, warehouse: Warehouse, *, journal: bool = False
) -> ReloadResult:
    """Overwrite the month partitions covered by an extract, leaving other months unchanged.

    A month counts as covered even if cleaning removes all its rows. Rows without a period are quarantined, as are rows
    that violate the table's length constraints, if any. New rows get previously unused ids. Reloading an extract that
    still matches the stored rows exactly is a no-op and preserves their ids.
    """
    table = warehouse.fact
    changes = (
        _resume_staged_changes(warehouse) if journal else StagedChanges.resume(table)
    )
    rules = CLEANED_ROW_RULES if table.limits_lengths() else PERIOD_RULES
    rows = standardize(sheet).select(*FACT_COLUMNS)
    new_rows = valid_rows(drop_inactive_rows(rows), rules)
    months, (added_count, digest), _ = run_concurrently(
        warehouse.spark,
        lambda: distinct_months(valid_rows(rows, PERIOD_RULES)),
        lambda: fingerprint(new_rows),
        lambda: warehouse.add_aside(
            REJECTED_EXTRACT_ROWS, invalid_rows(drop_inactive_rows(rows), rules)
        ),
    )
    existing_rows = table.read().filter(in_months(months))
    prefix = f"reload_{digest}_"
    already_loaded = any(name.startswith(prefix) for name in changes.names())
    if not months or (
        already_loaded
        and fingerprint(existing_rows.select(*FACT_COLUMNS)) == (added_count, digest)
    ):
        return ReloadResult(months, 0, 0)

    if "id" in existing_rows.columns:
        changes.retire_ids(last_id := changes.last_id())
        partitioned = assign_ids_by_month(new_rows, after=last_id)
    else:
        partitioned = partition_by_month(
            row_kpis(new_rows)
            if set(existing_rows.columns) == set(ROW_KPI_COLUMNS)
            else new_rows
        )
    result = ReloadResult(months, added_count, existing_rows.count())
    records = {}
    if journal:
        records = id_journal.journal_all_added(changes, "extract") | id_journal.removed(
            changes, existing_rows, "replaced"
        )
    changes.replace_months(partitioned, months, prefix=prefix, **records)
    log.info(
        "reloaded %d months of %s: %d rows for %d",
        len(months),
        table.name,
        result.added,
        result.removed,
    )
    return result


def compact_fact(
    warehouse: Warehouse, *, file_bytes: int = 16 * 2**20, spare_files: int = 4
) -> set[str | None]:
    """Compact month partitions that appends have fragmented into many small files, and return those months.

    Late-arriving lines add a file to each affected month, increasing file-open overhead on every scan.
    The log of processed lines is also compacted. Rows and ids are unchanged.
    """
    changes = StagedChanges.resume(warehouse.fact)
    if months := warehouse.fact.scattered_months(file_bytes, spare_files):
        changes.replace_months(
            partition_by_month(warehouse.fact.read().filter(in_months(months))), months
        )
    changes.fold_taken_lines()
    log.info("compacted %d months of %s", len(months), warehouse.fact.name)
    return months


def store_segment_totals(fact: DataFrame, warehouse: Warehouse) -> MonthlyTable:
    """Materialize the main view's segment totals as the baseline for `add_to_segment_totals`."""
    table = warehouse.table(SEGMENT_TOTALS)
    table.replace(partition_by_month(segment_totals(fact)))
    return table


def _merge_segment_totals(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Sum two sets of segment totals, partitioned by month. If few segments change, only those are shuffled."""
    segment_key = F.struct(*SEGMENT_KEYS)
    changed_keys = added.select(segment_key.alias("changed"))
    if measure_text_bytes(changed_keys) > BROADCAST_LIMIT_BYTES:
        return partition_by_month(segment_totals(stored.unionByName(added)))
    matched, unchanged = (
        stored.join(F.broadcast(changed_keys), segment_key == F.col("changed"), how)
        for how in ("left_semi", "left_anti")
    )
    return unchanged.unionByName(
        partition_by_month(segment_totals(matched.unionByName(added)))
    )


def add_to_segment_totals(lines: DataFrame, warehouse: Warehouse) -> MonthlyTable:
    """Incrementally add valid, unprocessed new lines to the stored totals without reading the fact table."""
    table = warehouse.table(SEGMENT_TOTALS)
    changes = StagedChanges.resume(table)
    new_lines = _get_unprocessed_valid_lines(lines, changes, warehouse)
    delta_totals = checkpoint(segment_totals(new_lines))
    if months := distinct_months(delta_totals):
        merged_totals = _merge_segment_totals(
            table.read().filter(in_months(months)), delta_totals
        )
        changes.replace_months(
            merged_totals, months, lines=new_lines.select("linha_id")
        )
    log.info("refreshed %d months of %s", len(months), table.name)
    return table
