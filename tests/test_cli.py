import re
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from planledger.cli import main
from planledger.history import read_history
from planledger.queries.catalog import QUERIES
from tests.builders import (
    fact_table,
    sent_line,
    lines_table,
    row,
    sheet_table,
    write_files,
)
from tests.compare import values
from tests.workbook_writer import build_workbook


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


def test_list_shows_queries_and_help_shows_commands(run, capsys):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "merge-corrections" in capsys.readouterr().out


def test_docs_list_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE) == list(QUERIES)


def test_workbook_export_csv_load_and_reports_end_to_end(spark, run, tmp_path):
    write_files(
        tmp_path,
        {
            "fechamento.xlsx": build_workbook(
                [row(" alfa", custo=1234), row("idle", receita=0, custo=0)]
            )
        },
    )
    warehouse_args = (
        "--warehouse",
        tmp_path / "warehouse",
        "--database",
        f"test_{uuid.uuid4().hex}",
    )

    run("export-csv", tmp_path / "fechamento.xlsx", "--output", tmp_path)
    assert "123.4" in run("load-csv", tmp_path / "fact_csv", *warehouse_args)
    pq.write_table(
        lines_table([sent_line(1, row("alfa", custo=766))]), tmp_path / "lines.parquet"
    )
    run("append-lines", tmp_path / "lines.parquet", *warehouse_args)
    assert "ALFA 100.0" in run(
        "sql",
        "SELECT produto || ' ' || sinistralidade_pct FROM vw_indicadores",
        *warehouse_args,
    )
    assert "cost_increases" in run(
        "reports", tmp_path / "warehouse" / "fato_assistencial", "--output", tmp_path
    )

    run("export-dashboard", tmp_path / "fechamento.xlsx", "--output", tmp_path)
    metadata_df = spark.read.json(str(tmp_path / "dashboard" / "dataset=meta"))
    assert values(metadata_df, "latestMonth", "generatedFrom") == [
        ("2024-01", "fechamento.xlsx")
    ]


def test_named_queries_and_streams_run(spark, run, awkward_dir, tmp_path):
    assert "1270" in run("query", "check_row_count", "--data", awkward_dir)
    run(
        "query",
        "check_row_count",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "count",
    )
    assert values(spark.read.parquet(str(tmp_path / "count"))) == [(1270,)]
    assert "redelivered" in run(
        "watch-arrivals",
        f"{awkward_dir}/remessas.parquet",
        "--output",
        tmp_path / "monitor",
    )


def test_verify_validates_warehouse_and_history_lists_completed_jobs(
    spark, run, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    warehouse_args = (
        "--warehouse",
        warehouse_dir,
        "--database",
        f"test_{uuid.uuid4().hex}",
    )
    pq.write_table(sheet_table([row(), row(uf="xyz")]), tmp_path / "flawed.parquet")
    pq.write_table(sheet_table([row()]), tmp_path / "sound.parquet")
    with pytest.raises(FileNotFoundError):
        run("load-csv", tmp_path / "missing", *warehouse_args)
    assert not warehouse_dir.exists()

    run("replace", tmp_path / "flawed.parquet", *warehouse_args)
    with pytest.raises(SystemExit, match="uf is longer than 2 characters: 1 rows"):
        run("verify", *warehouse_args)
    run("reload-months", tmp_path / "sound.parquet", *warehouse_args)
    run("compact", *warehouse_args)
    assert "is sound" in run("verify", *warehouse_args)

    assert values(read_history(spark, str(warehouse_dir)), "job") == [
        ("compact",),
        ("reload-months",),
        ("replace",),
    ]
    assert "'rows_stored': 2" in run("history", warehouse_dir)


def test_thresholds_can_be_set_per_run(spark, run, tmp_path):
    pq.write_table(
        fact_table([row(custo=800), row(periodo="2024-02", custo=840)]),
        tmp_path / "fact.parquet",
    )
    run(
        "reports",
        tmp_path / "fact.parquet",
        "--output",
        tmp_path,
        "--min-lives",
        51,
        "--rise-pct",
        4.5,
    )
    assert (
        spark.read.parquet(str(tmp_path / "reports" / "low_volume_segments")).count()
        == 2
    )
    assert values(
        spark.read.parquet(str(tmp_path / "reports" / "cost_increases")), "variacao_pct"
    ) == [(5.0,)]


def test_month_close_versioning_and_archive_commands(spark, run, tmp_path):
    warehouse_args = (
        "--warehouse",
        tmp_path / "warehouse",
        "--database",
        f"test_{uuid.uuid4().hex}",
    )
    fact_path, lines_path, extract_path = (
        tmp_path / f"{name}.parquet" for name in ("fact", "lines", "extract")
    )
    pq.write_table(fact_table([row("BEFORE")]), fact_path)
    pq.write_table(
        lines_table([sent_line(1, row("after"), replaces=1, sent="2024-06-01")]),
        lines_path,
    )
    pq.write_table(sheet_table([row("closing", "2024-02")]), extract_path)

    run("load-feed", fact_path, *warehouse_args)
    run("close-month", lines_path, "--extract", extract_path, *warehouse_args)
    assert "AFTER CLOSING" in run(
        "sql",
        "SELECT min(produto) || ' ' || max(produto) FROM vw_indicadores",
        *warehouse_args,
    )
    run("keep-versions", lines_path, "--fact", fact_path, *warehouse_args)
    assert "BEFORE" in run("as-of", "2024-05-31T23:59", *warehouse_args)
    run("archive-dashboard", extract_path, "--output", tmp_path)
    assert (tmp_path / "dashboard_archive" / "snapshot=2024-02").is_dir()
