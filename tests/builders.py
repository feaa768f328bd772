"""Builders for small test tables. Columns that a test doesn't specify get default values."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from planledger.schema import (
    COLUMN_TYPES,
    MONEY,
    SENT_LINE_COLUMNS,
    SHEET_COLUMNS,
    STORED_FACT_COLUMNS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(15, 2),
}

_DEFAULT_VALUES = {
    "tipo": "COLETIVO",
    "vertical": "HOSPITALAR",
    "cidade": "VILA NOVA",
    "uf": "SP",
    "regiao": "SUDESTE",
    "usuarios": 10,
    "procedimentos": 20,
}


def row(
    produto="ALFA", periodo="2024-01", vidas=50, receita=1000, custo=800, **others
) -> dict:
    """Build a sheet row. A `periodo` given as YYYY-MM defaults to the first day of that month."""
    period_date = date.fromisoformat((periodo + "-01")[:10]) if periodo else None
    amounts = {
        name: None if value is None else Decimal(str(value))
        for name, value in (("receita", receita), ("custo", custo))
    }
    return (
        _DEFAULT_VALUES
        | {"produto": produto, "periodo": period_date, "vidas": vidas}
        | amounts
        | others
    )


def sent_line(
    linha_id: int,
    record: dict,
    *,
    replaces: int | None = None,
    sent: str = "2024-06-01 12:00",
) -> dict:
    """Build a sent line from the sheet row `record`."""
    return record | {
        "linha_id": linha_id,
        "fato_id": replaces,
        "enviado_em": datetime.fromisoformat(sent),
    }


def _table(rows: list[dict], columns: tuple[str, ...]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[COLUMN_TYPES[name]]) for name in columns])
    )


def sheet_table(rows) -> pa.Table:
    return _table(list(rows), SHEET_COLUMNS)


def lines_table(rows) -> pa.Table:
    return _table(list(rows), SENT_LINE_COLUMNS)


def fact_table(rows) -> pa.Table:
    """Build a fact table, adding calendar fields and sequential ids from 1 unless a row already has them."""

    def to_fact_row(row_id: int, record: dict) -> dict:
        period = record["periodo"]
        calendar_fields = (
            {"ano": period.year, "mes": period.month, "ano_mes": f"{period:%Y-%m}"}
            if period
            else {}
        )
        return {"id": row_id} | calendar_fields | record

    return _table(
        [to_fact_row(row_id, record) for row_id, record in enumerate(rows, start=1)],
        STORED_FACT_COLUMNS,
    )


def files_table(files: dict, content_type: pa.DataType) -> pa.Table:
    return pa.table(
        {
            "arquivo": pa.array(list(files), pa.string()),
            "conteudo": pa.array(list(files.values()), content_type),
        }
    )


def sheet_df(spark, *rows):
    return spark.createDataFrame(sheet_table(rows))


def fact(spark, *rows):
    return spark.createDataFrame(fact_table(rows))


def lines_df(spark, *rows):
    return spark.createDataFrame(lines_table(rows))


def write_tables(folder: Path, sheet_rows=(), fact_rows=(), sent_lines=()) -> str:
    """Write every input table to `folder` as Parquet, leaving the raw file tables empty."""
    tables = {
        "base_bruta": sheet_table(sheet_rows),
        "fato_assistencial": fact_table(fact_rows),
        "remessas": lines_table(sent_lines),
        "planilhas": files_table({}, pa.binary()),
        "arquivos_csv": files_table({}, pa.string()),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes | str]) -> str:
    """Write raw input files to `folder`."""
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)
