"""Tests for load and maintenance jobs: quarantining, partition-level writes and crash recovery."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from planledger.operators.cleaning import row_kpis
from planledger.operators.kpis import segment_totals
from planledger.plans import loads, maintenance, publishing
from planledger.reports.quality import fact_integrity
from planledger.sources.monthly_table import MonthlyTable
from planledger.sources.staging import StagedChanges
from planledger.sources.storage import claim_output_folder
from planledger.sources.tables import read_fact
from planledger.sources.warehouse import Warehouse
from tests.builders import fact, sent_line, lines_df, row, sheet_df, write_files
from tests.compare import assert_same_rows, values

INITIAL_ROWS = [
    row("A", "2024-01"),
    row("B", "2024-01"),
    row("C", "2024-02"),
    row("D", "2024-03"),
]


class SimulatedCrash(Exception):
    """Raised to simulate the job's process crashing."""


@pytest.fixture
def loaded(spark, warehouse) -> Warehouse:
    warehouse.replace_fact(fact(spark, *INITIAL_ROWS))
    return warehouse


def get_table_path(table: MonthlyTable) -> Path:
    return Path(urlparse(table.location).path)


def list_partition_files(table: MonthlyTable, month: str) -> set[str]:
    return {
        path.name for path in get_table_path(table).glob(f"ano_mes={month}/*.parquet")
    }


def reopen_in_new_database(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse folder under a catalog database that has no metadata for it."""
    return Warehouse(warehouse.spark, warehouse.folder, f"{warehouse.database}_again")


def stored(warehouse: Warehouse, *columns: str) -> list[tuple]:
    return sorted(values(warehouse.fact.read(), *columns))


def test_full_reload_overwrites_entire_table(spark, loaded):
    report = loads.replace_fact(
        sheet_df(spark, row("new", "2024-03"), row("undated", None)), loaded
    )
    assert stored(reopen_in_new_database(loaded), "ano_mes", "produto") == [
        ("2024-03", "NEW")
    ]
    assert values(spark.table("vw_indicadores"), "produto") == [("NEW",)]
    assert values(loaded.read_aside(loads.REJECTED_ROWS), "produto", "reason") == [
        ("UNDATED", "periodo is missing")
    ]
    assert report.counts == {"rows_quarantined": 1, "rows_stored": 1}


def test_failed_reload_preserves_existing_table(spark, loaded, tmp_path):
    sheet_df(spark, row()).withColumn("vidas", F.lit("many")).write.parquet(
        str(tmp_path / "sheet")
    )
    with pytest.raises(PySparkException, match="vidas does not fit"):
        loads.replace_fact(spark.read.parquet(str(tmp_path / "sheet")), loaded)
    assert loaded.fact.read().count() == len(INITIAL_ROWS)


def test_does_not_overwrite_folder_not_created_by_library(spark, tmp_path):
    for name in ("fato_assistencial", "dashboard"):
        write_files(tmp_path / name, {"notes.txt": "someone else's"})
    with pytest.raises(FileExistsError):
        loads.replace_fact(
            sheet_df(spark, row()), Warehouse(spark, str(tmp_path), "unused")
        )
    with pytest.raises(FileExistsError):
        publishing.export_dashboard(sheet_df(spark, row()), "sheet", str(tmp_path))
    assert len(list(tmp_path.glob("*/notes.txt"))) == 2


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_output_folder_name_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="can't be the name"):
        claim_output_folder(spark, str(tmp_path), name)


def test_does_not_modify_same_named_table_at_another_location(spark, loaded, tmp_path):
    other_warehouse = Warehouse(spark, str(tmp_path), loaded.database)
    for job in (loads.replace_fact, maintenance.reload_months):
        with pytest.raises(ValueError, match="is not the table at"):
            job(sheet_df(spark, row()), other_warehouse)
    assert loaded.fact.read().count() == len(INITIAL_ROWS)


def test_lookup_files_are_sorted_for_data_skipping(spark, awkward_dir, warehouse):
    table = loads.store_for_lookups(read_fact(spark, awkward_dir), warehouse)
    sort_keys = [(name, "ascending") for name in ("regiao", "tipo", "produto")]
    arrow_tables = [
        pq.ParquetFile(path).read([name for name, _ in sort_keys])
        for path in get_table_path(table).glob("*/*.parquet")
    ]
    assert arrow_tables and all(
        rows == rows.sort_by(sort_keys, null_placement="at_start")
        for rows in arrow_tables
    )


def test_any_rule_violation_blocks_validated_load(spark, loaded):
    report_df = loads.load_if_valid(
        sheet_df(spark, row(), row("x" * 121, None), row(uf="sß")), loaded
    )
    assert {
        rule for rule, count in values(report_df, "rule", "violations") if count
    } == {"periodo", "uf", "produto"}
    assert sorted(values(loaded.read_aside(loads.REJECTED_ROWS), "reason")) == [
        ("periodo is missing; produto is longer than 120 characters",),
        ("uf is longer than 2 characters",),
    ]
    assert loaded.fact.read().count() == len(INITIAL_ROWS)

    assert set(
        values(
            loads.load_if_valid(sheet_df(spark, row("x" * 120)), loaded), "load_allowed"
        )
    ) == {(True,)}
    assert stored(loaded, "produto") == [("X" * 120,)]


def test_validated_load_checks_measures_even_when_blocked(spark, warehouse, tmp_path):
    overflow_expr = F.expr("if(produto = 'ALFA', 1e13, 1)")
    sheet_df(spark, row(), row("undated", None)).withColumn(
        "usuarios", overflow_expr
    ).write.parquet(str(tmp_path / "sheet"))
    with pytest.raises(PySparkException, match="usuarios does not fit"):
        loads.load_if_valid(spark.read.parquet(str(tmp_path / "sheet")), warehouse)


def test_feed_load_is_idempotent_and_defaults_missing_measures_but_keeps_nulls(
    spark, warehouse
):
    full_df = fact(
        spark, row("FULL", usuarios=None), row("LONG", uf="XYZ"), row("UNDATED", None)
    )
    loads.load_feed(full_df, warehouse)
    reopened = reopen_in_new_database(warehouse)
    partial_df = fact(spark, row("PARTIAL", "2024-02", vidas=None)).drop(
        "id", "usuarios", "cidade"
    )
    for feed_df in (full_df, *[partial_df.select(*reversed(partial_df.columns))] * 2):
        loads.load_feed(feed_df, reopened)

    assert stored(reopened, "id", "produto", "vidas", "usuarios") == [
        (1, "FULL", 50, None),
        (2, "PARTIAL", None, 0),
    ]
    assert sorted(values(reopened.read_aside(loads.REJECTED_FEED_ROWS), "produto")) == [
        ("LONG",),
        ("UNDATED",),
    ]
    assert spark.table("vw_indicadores").count() == 2
    with pytest.raises(ValueError, match="lacks the columns ano_mes"):
        loads.load_feed(partial_df.drop("ano_mes"), reopened)


def test_feed_rows_with_duplicate_ids_are_rejected(spark, warehouse):
    feed_df = fact(
        spark,
        row("ONE", id=7),
        row("OTHER", id=7),
        row("SOUND", id=8),
        row("LONG", id=8, uf="XYZ"),
    )
    assert dict(values(fact_integrity(feed_df).filter("violations > 0"))) == {
        "id is repeated": 4,
        "uf is longer than 2 characters": 1,
    }
    loads.load_feed(feed_df, warehouse)
    assert stored(warehouse, "id", "produto") == [(8, "SOUND")]
    assert dict(
        values(warehouse.read_aside(loads.REJECTED_FEED_ROWS), "produto", "reason")
    ) == {
        "ONE": "id is repeated",
        "OTHER": "id is repeated",
        "LONG": "uf is longer than 2 characters",
    }


def test_typed_table_enforces_string_length(spark, warehouse):
    warehouse.replace_typed_fact(fact(spark, row()))
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        warehouse.fact.append(fact(spark, row(uf="XYZ")))


def test_rebuild_reconciles_row_counts_and_recovers_from_crash(
    spark, warehouse, monkeypatch
):
    source_df = sheet_df(
        spark, row(), row(), row(receita=0, custo=0), row(uf="xyz"), row(periodo=None)
    )

    def crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "define_views", crash)
        loads.rebuild_serving_layer(source_df, warehouse)
    report = loads.rebuild_serving_layer(source_df, warehouse)
    assert report.counts == {
        "rows_read": 5,
        "rows_removed": 1,
        "rows_quarantined": 2,
        "rows_stored": 2,
    }
    assert len(set(stored(warehouse, "id"))) == 2

    monkeypatch.setattr(loads, "valid_rows", lambda df: df.limit(0))
    with pytest.raises(loads.UnbalancedLoadError):
        loads.rebuild_serving_layer(source_df, warehouse)


CORRECTIONS = [
    sent_line(9, row("older", "2024-01"), replaces=1, sent="2024-05-01 00:00"),
    sent_line(1, row("same time", "2024-01"), replaces=1),
    sent_line(2, row("moved", "2024-04", vidas=None), replaces=1),
    sent_line(3, row("invalid", None), replaces=1, sent="2024-07-01 00:00"),
    sent_line(4, row("deleted", "2024-02", receita=0, custo=0), replaces=3),
    sent_line(5, row("inserted", "2024-01"), replaces=77),
    sent_line(6, row("never there", "2024-01", receita=0, custo=0), replaces=88),
    sent_line(7, row("a new line", "2024-03")),
]
EXPECTED_CORRECTED_ROWS = [
    (1, "2024-04", "MOVED", None),
    (2, "2024-01", "B", 50),
    (4, "2024-03", "D", 50),
    (77, "2024-01", "INSERTED", 50),
]


def test_merge_rewrites_only_affected_partitions_and_can_empty_one(spark, loaded):
    march_files = list_partition_files(loaded.fact, "2024-03")
    assert maintenance.merge_corrections(
        lines_df(spark, *CORRECTIONS, *CORRECTIONS), loaded
    ) == (1, 1, 1)
    maintenance.merge_corrections(lines_df(spark, *CORRECTIONS), loaded)

    assert (
        stored(reopen_in_new_database(loaded), "id", "ano_mes", "produto", "vidas")
        == EXPECTED_CORRECTED_ROWS
    )
    assert list_partition_files(loaded.fact, "2024-03") == march_files
    assert values(
        loaded.read_aside(maintenance.REJECTED_CORRECTIONS), "linha_id", "reason"
    ) == [(3, "periodo is missing")]
    assert spark.table("vw_indicadores").count() == len(EXPECTED_CORRECTED_ROWS)


def test_empty_partition_value_is_rejected_in_feeds_and_correctable_if_stored(
    spark, warehouse
):
    fact_df = fact(spark, row("UNLABELLED", ano_mes=""), row("B"))
    loads.load_feed(fact_df, warehouse)
    assert values(warehouse.read_aside(loads.REJECTED_FEED_ROWS), "reason") == [
        ("ano_mes is missing",)
    ]

    warehouse.replace_fact(fact_df)
    assert maintenance.merge_corrections(
        lines_df(spark, sent_line(1, row("a"), replaces=1)), warehouse
    ) == (1, 0, 0)
    assert stored(warehouse, "id", "ano_mes", "produto") == [
        (1, "2024-01", "A"),
        (2, "2024-01", "B"),
    ]


def test_merge_gives_same_result_without_broadcast(spark, loaded, monkeypatch):
    monkeypatch.setattr(maintenance, "BROADCAST_LIMIT_BYTES", 0)
    assert maintenance.merge_corrections(lines_df(spark, *CORRECTIONS), loaded) == (
        1,
        1,
        1,
    )
    assert (
        stored(loaded, "id", "ano_mes", "produto", "vidas") == EXPECTED_CORRECTED_ROWS
    )


def test_merge_ignores_stale_corrections_in_later_run(spark, loaded):
    maintenance.merge_corrections(lines_df(spark, *CORRECTIONS), loaded)
    stale_corrections = [
        sent_line(20 + fact_id, row("stale"), replaces=fact_id, sent="2024-01-01 00:00")
        for fact_id in (1, 3)
    ]
    assert maintenance.merge_corrections(
        lines_df(spark, *stale_corrections), loaded
    ) == (0, 0, 0)
    assert (
        stored(loaded, "id", "ano_mes", "produto", "vidas") == EXPECTED_CORRECTED_ROWS
    )


def test_merge_recovers_from_crash_during_partition_overwrite(
    spark, loaded, monkeypatch
):
    def delete_partition_then_crash(table, *_, **__):
        shutil.rmtree(get_table_path(table) / "ano_mes=2024-01")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(MonthlyTable, "replace_months", delete_partition_then_crash)
        maintenance.merge_corrections(lines_df(spark, *CORRECTIONS), loaded)
    reopened = reopen_in_new_database(loaded)
    maintenance.merge_corrections(lines_df(spark, *CORRECTIONS), reopened)
    assert (
        stored(reopened, "id", "ano_mes", "produto", "vidas") == EXPECTED_CORRECTED_ROWS
    )


NEW_LINES = [
    sent_line(1, row("late", "2024-01")),
    sent_line(1, row("late", "2024-01")),
    sent_line(2, row("late", "2024-01")),
    sent_line(3, row("new", "2024-05")),
    sent_line(4, row("inactive", receita=0, custo=0)),
    sent_line(5, row("invalid", uf="xyz")),
    sent_line(6, row("a correction"), replaces=1),
]


def assert_lines_were_appended_once(warehouse: Warehouse) -> None:
    ids, products = zip(*stored(warehouse, "id", "produto"))
    assert ids == tuple(range(1, 8))
    assert products[:4] == ("A", "B", "C", "D") and sorted(products[4:]) == [
        "LATE",
        "LATE",
        "NEW",
    ]


def test_append_deduplicates_overlapping_batches(spark, loaded):
    january_files = list_partition_files(loaded.fact, "2024-01")
    appended_counts = [
        maintenance.append_new_lines(lines_df(spark, *batch), loaded)
        for batch in (NEW_LINES[:2], NEW_LINES, NEW_LINES)
    ]
    assert appended_counts == [1, 2, 0]
    assert_lines_were_appended_once(loaded)
    assert january_files < list_partition_files(loaded.fact, "2024-01")
    assert values(loaded.read_aside(maintenance.REJECTED_NEW_LINES), "linha_id") == [
        (5,)
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_keeps_dedup_state(
    spark, loaded
):
    maintenance.append_new_lines(lines_df(spark, *NEW_LINES), loaded)
    rows_before = stored(loaded)
    february_files = list_partition_files(loaded.fact, "2024-02")
    assert maintenance.compact_fact(loaded) == set()
    assert maintenance.compact_fact(loaded, spare_files=0) == {"2024-01"}
    assert (
        len(list_partition_files(loaded.fact, "2024-01")) == 1
        and list_partition_files(loaded.fact, "2024-02") == february_files
    )
    assert maintenance.append_new_lines(lines_df(spark, *NEW_LINES), loaded) == 0
    assert stored(loaded) == rows_before

    loaded.replace_fact(fact(spark))
    assert maintenance.compact_fact(loaded, spare_files=0) == set()


def test_compaction_merges_processed_line_ids_into_one_file(spark, loaded):
    for i in (1, 2, 3):
        maintenance.append_new_lines(lines_df(spark, NEW_LINES[i]), loaded)
        maintenance.compact_fact(loaded)
    processed_ids_df = StagedChanges.resume(loaded.fact).records(
        "lines", "linha_id bigint"
    )
    assert (
        sorted(values(processed_ids_df)) == [(1,), (2,), (3,)]
        and len(processed_ids_df.inputFiles()) == 1
    )


@pytest.mark.parametrize(
    "progress", ["nothing written", "one month committed", "tasks done but no commit"]
)
def test_append_retry_after_crash_creates_no_duplicates(
    spark, loaded, monkeypatch, progress
):
    def crash_during_append(table, df):
        if progress == "one month committed":
            df.filter("ano_mes = '2024-05'").write.partitionBy("ano_mes").parquet(
                table.location, mode="append"
            )
        elif progress == "tasks done but no commit":
            df.write.partitionBy("ano_mes").parquet(
                f"{table.location}/_temporary/0/task_0"
            )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(MonthlyTable, "append", crash_during_append)
        maintenance.append_new_lines(lines_df(spark, *NEW_LINES), loaded)
    maintenance.append_new_lines(lines_df(spark, *NEW_LINES), loaded)
    assert_lines_were_appended_once(loaded)


def test_reload_months_can_empty_a_partition_and_preserves_others(spark, loaded):
    january_files = list_partition_files(loaded.fact, "2024-01")
    extract_df = sheet_df(
        spark,
        row("idle", "2024-02", receita=0, custo=0),
        *[row("new", "2024-03-09")] * 2,
        row("undated", None),
    )
    for _ in range(2):
        assert maintenance.reload_months(extract_df, loaded).months == {
            "2024-02",
            "2024-03",
        }
        assert stored(loaded, "id", "produto") == [
            (1, "A"),
            (2, "B"),
            (5, "NEW"),
            (6, "NEW"),
        ]
    assert list_partition_files(loaded.fact, "2024-01") == january_files
    assert values(loaded.read_aside(maintenance.REJECTED_EXTRACT_ROWS), "produto") == [
        ("UNDATED",)
    ]


def test_earlier_extract_can_be_reloaded_over_later_one(spark, loaded):
    for product in ("first", "second", "first"):
        maintenance.reload_months(sheet_df(spark, row(product, "2024-03")), loaded)
    assert stored(loaded, "id", "produto")[-2:] == [(3, "C"), (7, "FIRST")]


def test_fact_with_row_kpis_supports_month_reload_but_rejects_append(spark, warehouse):
    warehouse.replace_fact(row_kpis(fact(spark, *INITIAL_ROWS)))
    maintenance.reload_months(
        sheet_df(spark, row("new", "2024-01", custo=500)), warehouse
    )
    assert stored(warehouse, "produto", "sinistralidade_pct") == [
        ("C", 80.0),
        ("D", 80.0),
        ("NEW", 50.0),
    ]
    with pytest.raises(ValueError, match="has no ids"):
        maintenance.append_new_lines(lines_df(spark, *NEW_LINES), warehouse)


def test_segment_totals_count_each_line_exactly_once_after_crash(
    spark, warehouse, monkeypatch
):
    maintenance.store_segment_totals(fact(spark, *INITIAL_ROWS), warehouse)
    original_replace_months = MonthlyTable.replace_months

    def replace_then_crash(*args, **kwargs):
        original_replace_months(*args, **kwargs)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(MonthlyTable, "replace_months", replace_then_crash)
        maintenance.add_to_segment_totals(lines_df(spark, *NEW_LINES[:2]), warehouse)
    for _ in range(2):
        table = maintenance.add_to_segment_totals(
            lines_df(spark, *NEW_LINES), warehouse
        )

    expected_df = segment_totals(
        fact(spark, *INITIAL_ROWS, row("LATE"), row("LATE"), row("NEW", "2024-05"))
    )
    assert_same_rows(values(table.read(), *expected_df.columns), values(expected_df))


def test_segment_totals_update_gives_same_result_without_broadcast(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(maintenance, "BROADCAST_LIMIT_BYTES", 0)
    maintenance.store_segment_totals(fact(spark, *INITIAL_ROWS), warehouse)
    table = maintenance.add_to_segment_totals(lines_df(spark, *NEW_LINES), warehouse)
    expected_df = segment_totals(
        fact(spark, *INITIAL_ROWS, row("LATE"), row("LATE"), row("NEW", "2024-05"))
    )
    assert_same_rows(values(table.read(), *expected_df.columns), values(expected_df))
