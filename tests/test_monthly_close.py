"""Test the monthly close on the typed fact table, including that an ID is never reused for a different row."""

import pytest

from planledger.plans import loads, maintenance
from planledger.plans.monthly_close import close_month
from planledger.queries import jobs
from planledger.queries import sql_parts as sql
from planledger.reports.quality import fact_integrity
from planledger.schema import FACT_COLUMNS
from planledger.sources.id_journal import register
from planledger.sources.monthly_table import partition_by_month
from planledger.sources.staging import StagedChanges
from planledger.sources.tables import read_sent_lines, read_sheet
from planledger.sources.warehouse import FACT_COLUMNS_DDL, Warehouse
from tests.builders import fact, sent_line, lines_df, row, sheet_df
from tests.compare import assert_same_rows, run_sql, values
from tests.test_warehouse_jobs import SimulatedCrash, reopen_in_new_database, stored

SAMPLE_SENT_LINES = [
    sent_line(1, row("fixed", "2024-01"), replaces=1),
    sent_line(2, row(receita=0, custo=0), replaces=9),
    sent_line(3, row("inserted", "2024-02"), replaces=5),
    sent_line(4, row("late", "2024-01")),
    sent_line(5, row("early", "2024-02")),
]
EXTRACT_ROWS = [
    row("closing", "2024-02"),
    row("overlong", "2024-02", uf="xyz"),
    row("undated", None),
]
EXPECTED_REGISTER = [
    (1, "loaded", None, "live", "FIXED"),
    (2, "loaded", None, "replaced", "B"),
    (5, "correction", None, "replaced", "INSERTED"),
    (9, "loaded", None, "deleted", "LAST"),
    (10, "line", 4, "live", "LATE"),
    (11, "line", 5, "replaced", "EARLY"),
    (12, "extract", None, "live", "CLOSING"),
]


@pytest.fixture
def typed(spark, warehouse) -> Warehouse:
    warehouse.fact.replace(
        partition_by_month(
            fact(spark, row("A"), row("B", "2024-02"), row("LAST", id=9))
        ),
        FACT_COLUMNS_DDL,
    )
    return warehouse


def collect_register_rows(warehouse: Warehouse) -> list[tuple]:
    return sorted(
        values(register(warehouse.fact), "id", "origin", "linha_id", "state", "produto")
    )


def test_close_assigns_same_ids_after_crash_in_every_stage(spark, typed, monkeypatch):
    original_apply = StagedChanges._apply

    def crash_unless_resuming(staged_changes, change, resuming=False):
        if not resuming:
            raise SimulatedCrash
        original_apply(staged_changes, change, resuming)

    monkeypatch.setattr(StagedChanges, "_apply", crash_unless_resuming)
    for _ in range(3):
        with pytest.raises(SimulatedCrash):
            close_month(
                lines_df(spark, *reversed(SAMPLE_SENT_LINES)),
                sheet_df(spark, *EXTRACT_ROWS),
                typed,
            )
    reopened = reopen_in_new_database(typed)
    assert set(
        close_month(
            lines_df(spark, *SAMPLE_SENT_LINES),
            sheet_df(spark, *EXTRACT_ROWS),
            reopened,
        ).values()
    ) == {(3, 0, 0, 3)}
    assert collect_register_rows(reopened) == EXPECTED_REGISTER


def test_close_reconciles_row_counts_and_next_close_does_not_reuse_ids(spark, typed):
    report = close_month(
        lines_df(spark, *SAMPLE_SENT_LINES), sheet_df(spark, *EXTRACT_ROWS), typed
    )
    assert report == {
        "merge": (3, 1, 1, 3),
        "append": (3, 2, 0, 5),
        "reload": (5, 1, 3, 3),
    }
    assert collect_register_rows(typed) == EXPECTED_REGISTER
    assert sorted(values(spark.table("vw_indicadores"), "produto")) == [
        ("CLOSING",),
        ("FIXED",),
        ("LATE",),
    ]
    assert typed.read_aside(maintenance.REJECTED_EXTRACT_ROWS).count() == 2

    next_batch = [
        sent_line(6, row("revived"), replaces=9),
        sent_line(7, row("stale"), replaces=2),
        sent_line(8, row("next")),
    ]
    close_month(
        lines_df(
            spark, *next_batch, sent_line(9, row(receita=0, custo=0), replaces=12)
        ),
        sheet_df(spark),
        typed,
    )
    assert stored(typed, "id", "produto") == [
        (1, "FIXED"),
        (9, "REVIVED"),
        (10, "LATE"),
        (13, "NEXT"),
    ]
    assert [entry for entry in collect_register_rows(typed) if entry[0] == 9] == [
        (9, "loaded", None, "live", "REVIVED")
    ]
    assert values(typed.read_aside(maintenance.REJECTED_CORRECTIONS), "linha_id") == [
        (7,)
    ]


def test_deleted_id_is_not_reused_for_new_line(spark, typed):
    maintenance.merge_corrections(lines_df(spark, SAMPLE_SENT_LINES[1]), typed)
    maintenance.append_new_lines(
        lines_df(spark, SAMPLE_SENT_LINES[3]), reopen_in_new_database(typed)
    )
    assert stored(reopen_in_new_database(typed), "id", "produto") == [
        (1, "A"),
        (2, "B"),
        (10, "LATE"),
    ]


def test_close_fails_on_stage_row_count_mismatch(spark, typed, monkeypatch):
    monkeypatch.setattr(maintenance, "append_new_lines", lambda *_, **__: 1)
    with pytest.raises(loads.UnbalancedLoadError, match="append"):
        close_month(lines_df(spark), sheet_df(spark), typed)


def test_documented_workflow_runs_on_sample_tables(spark, data_dir, warehouse):
    extract_df = read_sheet(spark, data_dir)
    sent_lines_df = read_sent_lines(spark, data_dir)
    loads.rebuild_serving_layer(extract_df, warehouse)
    maintenance.merge_corrections(sent_lines_df, warehouse)
    maintenance.append_new_lines(sent_lines_df, warehouse)
    assert maintenance.reload_months(extract_df, warehouse).added
    maintenance.compact_fact(warehouse)
    assert values(fact_integrity(warehouse.fact.read()).filter("violations > 0")) == []


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_register_matches_sql_except_for_generated_ids(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    reference_sql = f"""
        WITH before_reload AS (
            SELECT *, if(id IN (SELECT id FROM fato_assistencial), 'loaded', 'correction') AS origin
            FROM {sql.CORRECTED_FACT} UNION ALL BY NAME SELECT *, 'line' AS origin FROM {sql.NEW_LINES}
        )
        SELECT id, origin, linha_id, state, {sql.FACT_COLUMNS} FROM (
            SELECT *, if(ano_mes IN (SELECT {sql.PERIOD_MONTH} FROM base_bruta), 'replaced', 'live') AS state
            FROM before_reload
            UNION ALL BY NAME SELECT *, 'loaded' AS origin, 'deleted' AS state
            FROM fato_assistencial ANTI JOIN before_reload USING (id)
            UNION ALL BY NAME SELECT *, 'extract' AS origin, 'live' AS state FROM {sql.CLEANED_ROWS} WHERE {sql.VALID}
        )"""
    actual = values(
        jobs.run_monthly_close(spark, input_dir),
        "id",
        "origin",
        "linha_id",
        "state",
        *FACT_COLUMNS,
    )
    stage_by_origin = {"loaded": 0, "correction": 0, "line": 1, "extract": 2}
    without_new_ids = [
        (None if stage_by_origin[item[1]] else item[0], *item[1:]) for item in actual
    ]
    assert_same_rows(without_new_ids, run_sql(input_dir, reference_sql)[1])
    stages_in_id_order = [
        stage
        for _, stage in sorted(
            {item[0]: stage_by_origin[item[1]] for item in actual}.items()
        )
    ]
    assert len(stages_in_id_order) == len(actual) and stages_in_id_order == sorted(
        stages_in_id_order
    )
