"""Parse workbooks into typed sheet rows. Any error rejects the entire workbook, so it contributes no rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from planledger.functions.parsing import parse_date, parse_number, parse_serial_date
from planledger.runtime import checkpoint, prepare_lookup_join, target_parallelism
from planledger.schema import MEASURES, SHEET_COLUMNS
from planledger.sources import xlsx
from planledger.sources.files import (
    IngestResult,
    list_skipped_files,
    read_files,
    exclude_rejected_files,
)

EXTENSION = "xlsx"
SHEET_NAME = "base"

# Approximate XML size of each sheet chunk. Chunking lets many tasks parse a large workbook in parallel.
PIECE_BYTES = 2**18

OK = "ok"
BAD_CELL = "bad_cell"
REJECTION_SCHEMA = "arquivo string, status string, first_bad_row int"


def read_workbooks(spark: SparkSession, location: str) -> DataFrame:
    """Read the workbook files from a folder or an archive table."""
    return read_files(spark, location, EXTENSION).unionByName(
        list_skipped_files(spark, location, EXTENSION)
    )


def _parse_cell(column: str) -> Column:
    text = F.col(f"{column}_cell")
    is_number = F.expr(f"numeric & {1 << SHEET_COLUMNS.index(column)} <> 0")
    if column == "periodo":
        from_serial = parse_serial_date(text.try_cast("double"), F.col("is_1904"))
        return F.when(is_number, from_serial).otherwise(
            parse_date(text, allow_time=True)
        )
    return F.when(is_number, parse_number(column, text)) if column in MEASURES else text


def _parse_records(files: DataFrame, sheet_name: str) -> DataFrame:
    """Return typed data rows, flagged if a cell fails to parse, plus at least one status record per file."""
    split_sheets = partial(
        xlsx.cut_sheets, sheet_name=sheet_name, piece_bytes=PIECE_BYTES
    )
    chunks = files.select("arquivo", "conteudo").mapInArrow(
        split_sheets, from_arrow_schema(xlsx.CHUNK_SCHEMA)
    )
    repartitioned = chunks.repartition(
        target_parallelism(files.sparkSession), "arquivo", "rows_before"
    )
    parse_chunks = partial(
        xlsx.read_pieces,
        sheet_name=sheet_name,
        piece_bytes=PIECE_BYTES,
        headers=SHEET_COLUMNS,
    )
    cells = repartitioned.mapInArrow(
        parse_chunks, from_arrow_schema(xlsx.record_schema(SHEET_COLUMNS))
    )
    typed = cells.withColumns({column: _parse_cell(column) for column in SHEET_COLUMNS})
    bad_cell_condition = " OR ".join(
        f"({column}_cell <> '' AND {column} IS NULL)"
        for column in ("periodo", *MEASURES)
    )
    return typed.selectExpr(
        "arquivo",
        "linha",
        *SHEET_COLUMNS,
        "fault",
        f"{bad_cell_condition} AS has_bad_cell",
    )


def _file_statuses(records: DataFrame) -> DataFrame:
    file_stats = records.groupBy("arquivo").agg(
        F.max("fault").alias("fault"),
        F.count("linha").alias("data_rows"),
        F.expr("min(linha) FILTER (WHERE has_bad_cell) AS first_bad_row"),
    )
    return file_stats.selectExpr(
        "arquivo",
        f"coalesce(fault, if(first_bad_row IS NULL, '{OK}', '{BAD_CELL}')) AS status",
        "if(fault IS NULL, data_rows, NULL) AS data_rows",
        "if(fault IS NULL, first_bad_row, NULL) AS first_bad_row",
    )


def parse_workbooks(files: DataFrame, sheet_name: str = SHEET_NAME) -> IngestResult:
    """Parse workbooks, unzipping each once. Rows include their file (`arquivo`) and sheet row number (`linha`)."""
    records = checkpoint(_parse_records(files, sheet_name))
    rejected_files = _file_statuses(
        records.where("fault IS NOT NULL OR has_bad_cell")
    ).drop("data_rows")
    return exclude_rejected_files(
        records.where("linha IS NOT NULL").select("arquivo", "linha", *SHEET_COLUMNS),
        rejected_files,
    )


def read_workbooks_strict(spark: SparkSession, location: str) -> DataFrame:
    """Read the sheet rows of all workbooks, raising `ValueError` if any workbook is rejected."""
    rows, rejected_files = parse_workbooks(read_workbooks(spark, location))
    if rejection := rejected_files.first():
        raise ValueError(
            f"the workbook {rejection.arquivo} can't be read: {rejection.status}"
        )
    return rows


def ingest_report(files: DataFrame, sheet_name: str = SHEET_NAME) -> DataFrame:
    """Build a report for senders showing which workbooks are valid, why others are rejected, and which are duplicates."""
    digests = checkpoint(
        files.select("arquivo", F.sha2("conteudo", 256).alias("digest"))
    )
    originals = prepare_lookup_join(
        digests.groupBy("digest").agg(F.min("arquivo").alias("original"))
    )
    duplicate_info = digests.join(originals, "digest").select(
        "arquivo", F.nullif("original", "arquivo").alias("copy_of")
    )
    return _file_statuses(_parse_records(files, sheet_name)).join(
        duplicate_info, "arquivo", "left"
    )
