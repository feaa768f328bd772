"""Streaming ingestion of workbooks and sent lines with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from planledger.operators.cleaning import drop_inactive_rows, standardize
from planledger.operators.constraints import invalid_rows, valid_rows
from planledger.operators.sent_lines import extract_new_lines
from planledger.runtime import run_concurrently
from planledger.schema import FACT_COLUMNS, ddl
from planledger.sources.workbooks import REJECTION_SCHEMA, parse_workbooks
from planledger.streaming.runner import FileStream, RunningJob, start
from planledger.streaming.sinks import BatchLog


def ingest_workbooks(
    files: FileStream, folder: str, *, every: str | None = None
) -> RunningJob:
    """Append the cleaned rows of incoming workbooks to `rows`, and record rejected workbooks in `quarantine`."""
    spark = files.stream.sparkSession
    columns = ("arquivo", "linha", *FACT_COLUMNS)
    table = BatchLog(
        spark, folder, "rows", StructType.fromDDL(ddl(*columns)), "ano_mes"
    )
    quarantine = BatchLog(
        spark, folder, "quarantine", StructType.fromDDL(REJECTION_SCHEMA)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_skipped_files = files.passed_over().join(
            quarantine.before(batch_id), "arquivo", "left_anti"
        )
        rows, rejected_files = parse_workbooks(batch_df.unionByName(new_skipped_files))
        run_concurrently(
            spark,
            lambda: table.write(
                drop_inactive_rows(standardize(rows)).select(*columns), batch_id
            ),
            lambda: quarantine.write(rejected_files, batch_id),
        )

    return RunningJob(start(files.stream, write_batch, folder, every), table.read)


def ingest_new_lines(
    lines: DataFrame, folder: str, *, every: str | None = None
) -> RunningJob:
    """Append each cleaned new line to `rows`, or to `quarantine` with the reason if it is invalid."""
    spark = lines.sparkSession
    new_lines = extract_new_lines(lines)
    table = BatchLog(spark, folder, "rows", new_lines.schema, "ano_mes")
    quarantine = BatchLog(spark, folder, "quarantine", invalid_rows(new_lines).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            table.write(valid_rows(batch_df), batch_id)
            quarantine.write(invalid_rows(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    return RunningJob(start(new_lines, write_batch, folder, every), table.read)
