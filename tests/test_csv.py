"""Tests for CSV import and export. The malformed records are synthetic."""

import csv
import io
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from planledger.plans import loads, publishing
from planledger.queries import jobs
from planledger.runtime import session_settings
from planledger.schema import (
    CALENDAR_COLUMNS,
    FACT_COLUMNS,
    MONEY_MEASURES,
    TEXT_LIMITS,
)
from planledger.sources import csv_import, csv_records
from planledger.sources.csv_export import read_fact_csv, write_fact_csv
from tests.builders import fact, files_table, row, sheet_df, write_files
from tests.compare import assert_same_rows, values

HEADER = ",".join(FACT_COLUMNS)
_VALID_FIELDS = dict(
    zip(
        FACT_COLUMNS,
        "2025-01-01,2025,1,2025-01,COLETIVO,V,C,SP,SUL,ALFA,10,100.00,80.00,2,3".split(
            ","
        ),
    )
)


def csv_record(**overrides: str) -> str:
    return ",".join((_VALID_FIELDS | overrides).values())


def csv_file(*records: str, end: str = "\n") -> str:
    return end.join([HEADER, *records]) + end


def records_df(spark, files: dict[str, str]):
    return csv_records.split_files(
        spark.createDataFrame(files_table(files, pa.string()))
    )


def reference_parse_field(column: str, text: str):
    """Parse a field with the Python standard library, raising ValueError if it is invalid."""
    if not text and column not in CALENDAR_COLUMNS:
        return None
    if column in TEXT_LIMITS and 0 < len(text) <= TEXT_LIMITS[column]:
        return text
    if column == "periodo":
        return date.fromisoformat(text)
    if column not in TEXT_LIMITS and re.fullmatch(r"-?\d+(\.\d+)?", text):
        number = Decimal(text)
        if (
            column in MONEY_MEASURES
            and abs(rounded := number.quantize(Decimal("0.01"), ROUND_HALF_UP)) < 10**13
        ):
            return rounded
        if (
            column not in MONEY_MEASURES
            and number == int(number)
            and -(2**31) <= number < 2**31
        ):
            return int(number)
    raise ValueError(column)


def reference_validate_record(fields: list[str]) -> tuple | str:
    """Return the parsed row, or an error code: "shape" for a wrong field count, else the first invalid column."""
    if len(fields) != len(FACT_COLUMNS):
        return "shape"
    parsed = []
    for column, text in zip(FACT_COLUMNS, fields):
        try:
            parsed.append(reference_parse_field(column, text))
        except ValueError:
            return column
    return tuple(parsed)


def test_sample_file_validation_matches_python_reference(spark, data_dir):
    expected_errors, expected_rows = [], []
    for file in pq.read_table(f"{data_dir}/arquivos_csv.parquet").to_pylist():
        results = [
            reference_validate_record(fields)
            for fields in list(csv.reader(io.StringIO(file["conteudo"], newline="")))[
                1:
            ]
        ]
        file_errors = [
            (file["arquivo"], n, result)
            for n, result in enumerate(results, 1)
            if isinstance(result, str)
        ]
        expected_errors += file_errors
        expected_rows += [] if file_errors else results
    assert expected_errors and expected_rows
    assert_same_rows(values(jobs.csv_load_errors(spark, data_dir)), expected_errors)
    assert_same_rows(values(jobs.load_fact_csv(spark, data_dir)), expected_rows)


def test_reports_each_invalid_record_without_affecting_others(spark):
    cases = [
        (csv_record(produto='"TWO\nLINES"'), None),
        (csv_record() + ",", "shape"),
        ("", "shape"),
        (csv_record(produto='STRAY " QUOTE'), "shape"),
        (csv_record(produto='"CLOSED" EARLY'), "shape"),
        *(
            (csv_record(periodo=text), "periodo")
            for text in (
                "",
                "2025-02-30",
                "2025-1-1",
                "2025-01-01 00:00:00",
                "0000-01-01",
            )
        ),
        (csv_record(ano='""'), "ano"),
        (csv_record(ano_mes="2025-011"), "ano_mes"),
        (csv_record(uf="SP ", vidas="x"), "uf"),
        (csv_record(produto="\U0001d400" * 120), None),
        (csv_record(produto='"' + '""' * 100_000 + '"'), "produto"),
        *(
            (csv_record(vidas=text), "vidas")
            for text in ("12.5", "2147483648", " 1", "1" * 50, '"1\n"')
        ),
        *(
            (csv_record(custo=text), "custo")
            for text in ('"1.234,56"', "9999999999999.995", "NaN", "1d")
        ),
        (csv_record(produto='"NEVER CLOSED') + "\n" + csv_record(), "shape"),
    ]
    errors_df = csv_import.find_load_errors(
        records_df(spark, {"a": csv_file(*(text for text, _ in cases))})
    )
    assert_same_rows(
        values(errors_df),
        [("a", number, error) for number, (_, error) in enumerate(cases, 1) if error],
    )


def test_parses_valid_fields_and_preserves_text(spark):
    files = {
        "crlf": csv_file(
            csv_record(
                produto='" A, ""B""\r\n\\"',
                vidas="12.0",
                receita="0.005",
                custo="-0.005",
            ),
            end="\r\n",
        ),
        "unended": csv_file(
            csv_record(produto="007", vidas="", receita='""', custo='"1.5"')
        ).rstrip(),
        "header only": HEADER,
        "empty": "",
    }
    valid_df, rejected_df = csv_import.parse_records(records_df(spark, files))
    assert rejected_df.collect() == []
    assert_same_rows(
        values(valid_df, "produto", "vidas", "receita", "custo", "procedimentos"),
        [
            (' A, "B"\r\n\\', 12, Decimal("0.01"), Decimal("-0.01"), 3),
            ("007", None, None, Decimal("1.50"), 3),
        ],
    )


def test_block_and_whole_file_reads_yield_same_records(spark, tmp_path):
    rng = random.Random(3)
    files = {
        f"{n}.csv": "".join(
            rng.choices(['"', ",", "\n", "\r\n", "ã", '"\n', ',"'], k=1500)
        )
        for n in range(6)
    }
    files["long field.csv"] = csv_file(
        csv_record(), csv_record(produto='"' + "line\n" * 300 + '"'), csv_record()
    )
    input_dir = write_files(tmp_path, files)

    def collect_records(**options) -> list[tuple]:
        records = values(csv_records.read_records(spark, input_dir, **options))
        return [(name, number, text.rstrip("\n")) for name, number, text in records]

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        assert_same_rows(collect_records(whole_file_bytes=0), collect_records())


def test_unclosed_quote_in_large_file_yields_one_invalid_record(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "a.csv": csv_file(
                csv_record(), csv_record(produto='"OPEN'), *[csv_record()] * 12_000
            )
        },
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        errors = values(
            csv_import.find_load_errors(
                csv_records.read_records(spark, input_dir, whole_file_bytes=1000)
            )
        )
    assert errors == [("a.csv", 2, "shape")]


@pytest.mark.parametrize("whole_file_bytes", [0, 10**9], ids=["in blocks", "whole"])
def test_long_record_and_malformed_header_errors_are_independent_of_file_size(
    spark, tmp_path, whole_file_bytes
):
    long_field = '"' + 'a ""line""\n' * 10_050 + '"'
    files = {
        "long field.csv": csv_file(
            csv_record(produto=long_field), csv_record(vidas="x")
        ),
        "long number.csv": csv_file(csv_record(cidade='"A\nB\nC"', custo=long_field)),
        "long and wide.csv": csv_file(csv_record(produto=long_field) + ","),
        "all fields broken.csv": csv_file(
            ",".join(['"a\nb"'] * 15), ",".join(['"a\nb"'] * 40)
        ),
        "open header.csv": '"' + csv_file(csv_record(), csv_record()),
        "header on two lines.csv": csv_file(csv_record()).replace(
            "produto", '"pro\nduto"'
        ),
        "_hidden.csv": csv_file(csv_record()),
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        records = csv_records.read_records(
            spark, write_files(tmp_path, files), whole_file_bytes=whole_file_bytes
        )
        assert sorted(values(csv_import.find_load_errors(records))) == [
            ("_hidden.csv", 0, "hidden_name"),
            ("all fields broken.csv", 1, "periodo"),
            ("all fields broken.csv", 2, "shape"),
            ("long and wide.csv", 1, "shape"),
            ("long field.csv", 1, "produto"),
            ("long field.csv", 2, "vidas"),
            ("long number.csv", 1, "custo"),
            ("open header.csv", 0, "shape"),
        ]
        assert values(csv_import.parse_records(records).rows, "arquivo") == [
            ("header on two lines.csv",)
        ]


def test_load_rejects_entire_invalid_files_and_is_idempotent(tmp_path, warehouse):
    valid_csv = csv_file(csv_record(), csv_record())
    input_dir = write_files(
        tmp_path,
        {
            "a.csv": valid_csv,
            "a cópia.csv": valid_csv,
            "b.csv": csv_file(csv_record(), csv_record(uf="XYZ"), "?"),
        },
    )
    loads.load_csv_files(input_dir, warehouse)
    report = loads.load_csv_files(input_dir, warehouse)

    assert report.counts == {"files_refused": 1, "rows_stored": 4}
    assert values(report.checks["first_months"]) == [("2025-01", 80.0)]
    assert len(set(values(warehouse.fact.read(), "id"))) == 4
    assert values(warehouse.read_aside(loads.REJECTED_CSV_FILES)) == [
        ("b.csv", 2, 2, "uf")
    ]

    with pytest.raises(FileNotFoundError):
        loads.load_csv_files(f"{input_dir}/missing", warehouse)
    assert warehouse.fact.read().count() == 4


def test_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices('",\\\n\r \t#ã0\U0001d400N', k=rng.randint(1, 6)))
        for _ in range(2000)
    ]
    original_df = fact(
        spark, *(row(text, tipo=text) for text in [*texts, "x" * 5000])
    ).select(*FACT_COLUMNS)

    assert write_fact_csv(original_df, str(tmp_path / "out")) == 2001
    assert_same_rows(
        values(read_fact_csv(spark, str(tmp_path / "out"))), values(original_df)
    )
    errors_df = csv_import.find_load_errors(
        csv_records.read_records(spark, str(tmp_path / "out"))
    )
    assert values(errors_df, "problem") == [("tipo",)]


def test_export_writes_standard_csv_and_overwrites_only_previous_export(
    spark, tmp_path
):
    (tmp_path / "keep.txt").write_text("not ours")
    publishing.export_csv(sheet_df(spark, row("old")), str(tmp_path))
    output_dir, rows_written = publishing.export_csv(
        sheet_df(spark, row('a "b", ç', vidas=None, uf=" ", tipo=None)), str(tmp_path)
    )

    text = "".join(
        path.read_text(encoding="utf-8") for path in Path(output_dir).glob("*.csv")
    )
    assert text == csv_file(
        '2024-01-01,2024,1,2024-01,NAN,HOSPITALAR,VILA NOVA,,SUDESTE,"A ""B"", Ç",,1000.00,800.00,10,20'
    )
    assert rows_written == 1
    assert (tmp_path / "keep.txt").exists()
