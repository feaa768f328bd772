import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from planledger.plans import loads
from planledger.queries import cleaning_sql, jobs, streams
from planledger.reports import checks
from planledger.schema import SHEET_COLUMNS
from planledger.sources import workbooks
from tests.builders import files_table, row, write_files
from tests.compare import assert_same_rows, run_sql, values
from tests.workbook_writer import HEADERS, RawCellXml, build_workbook


def create_binary_files_df(spark, files: dict[str, bytes]):
    return spark.createDataFrame(files_table(files, pa.binary()))


@pytest.fixture
def awkward_workbooks(awkward_dir, tmp_path) -> str:
    """Write the edge-case sheet rows to workbooks in varying formats and return the folder path."""
    rows = pq.read_table(f"{awkward_dir}/base_bruta.parquet").to_pylist()
    shifted_headers = [f"extra {i}" for i in range(20)] + [
        header.title() for header in reversed(HEADERS)
    ]
    files = {
        "a.xlsx": build_workbook(rows[:400]),
        "cópia 100% + b.xlsx": build_workbook(rows[400:800], inline=True, is_1904=True),
        "C.XLSX": build_workbook(rows[800:], headers=shifted_headers),
        "other_sheet.xlsx": build_workbook(rows[:5], sheet="dados"),
        "notes.txt": b"not a workbook",
    }
    return write_files(tmp_path / "in", files)


def test_land_workbooks_round_trips_rows(awkward_workbooks, awkward_dir, warehouse):
    landed_df = loads.land_workbooks(awkward_workbooks, warehouse)
    assert_same_rows(
        values(landed_df, *SHEET_COLUMNS),
        run_sql(awkward_dir, "SELECT * FROM base_bruta")[1],
    )
    assert {name for (name,) in values(landed_df, "arquivo")} == {
        "a.xlsx",
        "cópia 100% + b.xlsx",
        "C.XLSX",
    }
    assert values(warehouse.read_aside(loads.REJECTED_WORKBOOKS)) == [
        ("other_sheet.xlsx", "no_sheet", None)
    ]


def test_load_workbooks_is_idempotent_and_produces_views_and_checks(
    spark, awkward_workbooks, awkward_dir, warehouse
):
    loads.load_workbooks(awkward_workbooks, warehouse)
    report = loads.load_workbooks(awkward_workbooks, warehouse)

    columns, expected = run_sql(awkward_dir, cleaning_sql.ROW_KPIS)
    assert_same_rows(values(warehouse.fact.read(), *columns), expected)
    removed_count = 1260 - len(expected)
    assert report.counts == {
        "files_refused": 1,
        "rows_read": 1260,
        "rows_removed": removed_count,
        "rows_stored": len(expected),
    }
    assert {name: check_df.count() for name, check_df in report.checks.items()} == {
        "top_segments": 5,
        "contract_types": 10,
    }
    total_lives = warehouse.fact.read().selectExpr("sum(vidas)").first()[0]
    for view in (
        "vw_indicadores",
        "vw_resumo_regional",
        f"{warehouse.database}.vw_tipo_contrato",
    ):
        assert (
            spark.sql(f"SELECT sum(total_vidas) FROM {view}").first()[0] == total_lives
        )


@pytest.mark.parametrize("piece_bytes", [100, 3000])
def test_chunked_parsing_matches_unchunked_parsing(spark, monkeypatch, piece_bytes):
    rows = [row(f"product {i}", vidas=i) for i in range(60)]
    files = {
        "shared": build_workbook([*rows, {}, *rows]),
        "inline": build_workbook(rows, inline=True, is_1904=True),
        "no addresses": build_workbook(rows, addresses=False),
        "late bad cell": build_workbook(
            [*rows, row(vidas="x"), *rows], addresses=False
        ),
        "cut short": build_workbook(rows, cut_short=True),
        "no header": build_workbook(rows, headers=HEADERS[1:]),
    }
    unchunked = [
        values(df)
        for df in workbooks.parse_workbooks(create_binary_files_df(spark, files))
    ]
    assert (
        len(unchunked[0]) == 240 and ("late bad cell", "bad_cell", 62) in unchunked[1]
    )

    monkeypatch.setattr(workbooks, "PIECE_BYTES", piece_bytes)
    for df, expected in zip(
        workbooks.parse_workbooks(create_binary_files_df(spark, files)), unchunked
    ):
        assert_same_rows(values(df), expected)


@pytest.mark.parametrize("piece_bytes", [100, 3000, workbooks.PIECE_BYTES])
def test_equivalent_xml_parses_identically_at_any_chunk_size(
    spark, monkeypatch, piece_bytes
):
    xml_transforms = {
        "attribute": lambda xml: xml.replace("<v>", '<v xml:space="preserve">'),
        "character data": lambda xml: xml.replace("<v>", "<v><![CDATA[").replace(
            "</v>", "]]></v >"
        ),
        "reference": lambda xml: xml.replace("<v>1", "<v>&#49;"),
        "comment": lambda xml: xml.replace(
            "</c>", '</c><!-- </row><row r="9"> -->'
        ).replace(' r="', ' r = "'),
    }
    rows = [row(f"product {i}") for i in range(40)]
    files = {
        name: build_workbook(rows, respell=transform)
        for name, transform in xml_transforms.items()
    }
    monkeypatch.setattr(workbooks, "PIECE_BYTES", piece_bytes)
    assert_same_rows(
        values(
            workbooks.parse_workbooks(create_binary_files_df(spark, files)).rows,
            "arquivo",
            "linha",
            "produto",
        ),
        [(name, i + 2, f"product {i}") for name in files for i in range(40)],
    )


def test_cells_are_cast_to_column_types(spark):
    cases = [
        ("periodo", 45292.99, date(2024, 1, 1)),
        ("periodo", 59, date(1900, 2, 28)),
        ("periodo", "2024-02-29 23:30:00", date(2024, 2, 29)),
        ("periodo", RawCellXml('t="d"><v>2024-03-05T00:00:00Z</v>'), date(2024, 3, 5)),
        ("periodo", RawCellXml('s="1">'), None),
        ("produto", 40016, "40016"),
        ("produto", " 007\t", " 007\t"),
        (
            "produto",
            RawCellXml(
                't="inlineStr"><is><r><rPr/><t>TAV</t></r><r><t>URÃ</t></r><rPh><t>x</t></rPh></is>'
            ),
            "TAVURÃ",
        ),
        ("produto", RawCellXml('t="str"><f>A1</f><v>FORMULA</v>'), "FORMULA"),
        ("produto", "A_x000D_B", "A\rB"),
        ("vidas", 12.0, 12),
        ("vidas", RawCellXml("><v>1E3</v>"), 1000),
        ("vidas", -(2**31), -(2**31)),
        ("receita", 10.005, Decimal("10.01")),
        ("receita", -10.005, Decimal("-10.01")),
        ("receita", 99716.10000000003, Decimal("99716.10")),
        ("receita", 1e-05, Decimal("0.00")),
        ("custo", 9999999999999.99, Decimal("9999999999999.99")),
    ]
    content = build_workbook([row() | {column: cell} for column, cell, _ in cases])
    parsed_df, rejected_df = workbooks.parse_workbooks(
        create_binary_files_df(spark, {"a": content})
    )
    assert rejected_df.collect() == []
    parsed_rows = parsed_df.orderBy("linha").collect()
    assert [actual[column] for actual, (column, _, _) in zip(parsed_rows, cases)] == [
        expected for _, _, expected in cases
    ]


def test_workbook_with_any_invalid_cell_is_rejected(spark):
    invalid_cells = [
        *(
            ("periodo", cell)
            for cell in (
                "2025-02-30",
                "01/02/2025",
                "2025-1-1",
                "2025-01-01 x",
                "45292",
                60,
                -1,
                1e12,
            )
        ),
        *(
            ("vidas", cell)
            for cell in (12.5, "12", 2**31, RawCellXml('t="b"><v>1</v>'))
        ),
        *(
            ("receita", cell)
            for cell in (
                "n/d",
                1e13,
                RawCellXml("><v>9999999999999.995</v>"),
                RawCellXml('t="e"><v>#DIV/0!</v>'),
            )
        ),
    ]
    files = {
        f"{column} {cell!r}": build_workbook([row(), row() | {column: cell}])
        for column, cell in invalid_cells
    }
    parsed_df, rejected_df = workbooks.parse_workbooks(
        create_binary_files_df(spark, files)
    )
    assert parsed_df.collect() == []
    assert_same_rows(values(rejected_df), [(name, "bad_cell", 3) for name in files])


def test_ingest_report_returns_first_matching_status(spark):
    valid_workbook = build_workbook(
        [row(), {}, {"nota": "only an extra cell"}, row()], headers=[*HEADERS, "nota"]
    )
    # The corrupt files are synthetic test data.
    files = {
        "sound": valid_workbook,
        "sound again": valid_workbook,
        "header only": build_workbook([]),
        "empty": b"",
        "half a zip": valid_workbook[: len(valid_workbook) // 2],
        "broken xml": build_workbook([row(vidas="x")], cut_short=True),
        "sheet in capitals": build_workbook([row()], sheet="BASE"),
        "padded header": build_workbook(
            [row(vidas="x")], headers=[*HEADERS[:-1], "PROCEDIMENTOS "]
        ),
        "bad cells": build_workbook([row(), row(vidas="x"), row(vidas=0.5)]),
    }
    assert_same_rows(
        values(workbooks.ingest_report(create_binary_files_df(spark, files))),
        [
            ("sound", "ok", 2, None, None),
            ("sound again", "ok", 2, None, "sound"),
            ("header only", "ok", 0, None, None),
            ("empty", "unreadable", None, None, None),
            ("half a zip", "unreadable", None, None, None),
            ("broken xml", "unreadable", None, None, None),
            ("sheet in capitals", "no_sheet", None, None, None),
            ("padded header", "missing_column", None, None, None),
            ("bad cells", "bad_cell", 3, 3, None),
        ],
    )


def test_corrupt_files_do_not_fail_the_job(spark):
    # Each file is a valid workbook with one byte deliberately corrupted.
    valid_workbook = build_workbook([row()])
    rng = random.Random(1)
    files = {
        f"{offset}": valid_workbook[:offset]
        + rng.randbytes(1)
        + valid_workbook[offset + 1 :]
        for offset in range(len(valid_workbook))
    }
    statuses = values(
        workbooks.ingest_report(create_binary_files_df(spark, files)), "status"
    )
    assert len(statuses) == len(files) and set(statuses) == {("ok",), ("unreadable",)}


def test_ingest_report_includes_empty_and_hidden_files(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "vazio + ç%.xlsx": b"",
            "são +.xlsx": build_workbook([]),
            "_b.xlsx": build_workbook([]),
        },
    )
    report_df = workbooks.ingest_report(workbooks.read_workbooks(spark, folder))
    assert dict(values(report_df, "arquivo", "status")) == {
        "vazio + ç%.xlsx": "unreadable",
        "são +.xlsx": "ok",
        "_b.xlsx": "hidden_name",
    }


def test_strict_read_raises_on_invalid_workbook(spark, tmp_path):
    folder = write_files(tmp_path, {"a.xlsx": build_workbook([row()], sheet="dados")})
    with pytest.raises(ValueError, match="a.xlsx.*no_sheet"):
        workbooks.read_workbooks_strict(spark, folder)


def test_workbook_queries_are_consistent_on_sample_archive(spark, data_dir):
    report_df = jobs.workbook_intake_report(spark, data_dir)
    assert {status for (status,) in values(report_df, "status")} >= {
        "ok",
        "unreadable",
        "bad_cell",
    }
    row_counts_df = jobs.ingest_workbooks(spark, data_dir).groupBy("arquivo").count()
    assert_same_rows(
        values(row_counts_df),
        values(
            report_df.filter("status = 'ok' AND data_rows > 0"), "arquivo", "data_rows"
        ),
    )

    total_columns = ("total_linhas", "total_vidas", "total_receita", "total_custo")
    batch_totals_df = checks.control_totals(
        jobs.workbooks_to_warehouse(spark, data_dir), "ano_mes"
    )
    stream_totals_df = (
        streams.stream_workbook_folder(spark, data_dir)
        .groupBy("ano_mes")
        .sum(*total_columns)
    )
    assert_same_rows(
        values(stream_totals_df), values(batch_totals_df, "ano_mes", *total_columns)
    )
