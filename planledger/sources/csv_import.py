"""Parse CSV records into typed fact rows, with validation as strict as a database import."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.evaluation import with_pushdown_barrier
from planledger.functions.parsing import parse_date, parse_number
from planledger.runtime import checkpoint
from planledger.schema import CALENDAR_COLUMNS, FACT_COLUMNS, TEXT_LIMITS
from planledger.sources.csv_records import OPEN_QUOTED_PATTERN
from planledger.sources.files import HIDDEN_NAME, IngestResult, exclude_rejected_files

MALFORMED_RECORD = "shape"

_VALID_FIELD_PATTERN = rf'(?:{OPEN_QUOTED_PATTERN}"|[^",\r\n]*+)'
_VALID_RECORD_PATTERN = rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN}){{{len(FACT_COLUMNS) - 1}}}+\r?\n?\z"
_FIELD_CONTENT_PATTERN = r',"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,\r\n]*+)"?+'


def _extract_fields() -> Column:
    """Split a record into fields and strip their outer quotes. Return null if the quoting or field count is invalid."""
    record = F.col("record")
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_CONTENT_PATTERN), 1
    )
    unquoted_fields = F.split(F.rtrim(record, F.lit("\r\n")), ",")
    return F.when(
        record.rlike(_VALID_RECORD_PATTERN),
        F.when(record.contains('"'), quoted_fields).otherwise(unquoted_fields),
    )


def _parse_field(column: str) -> Column:
    field_sql = f"fields[{FACT_COLUMNS.index(column)}]"
    if column in TEXT_LIMITS:
        unescaped_sql = f"""replace({field_sql}, '""', '"')"""
        return F.expr(
            f"if(length({unescaped_sql}) BETWEEN 1 AND {TEXT_LIMITS[column]}, {unescaped_sql}, NULL)"
        )
    return (
        parse_date(F.expr(field_sql))
        if column == "periodo"
        else parse_number(column, F.expr(field_sql))
    )


def _validate_records(records_df: DataFrame) -> DataFrame:
    """Parse each record and set `problem` to `hidden_name`, `shape`, the first invalid column, or null if valid."""
    typed_df = records_df.withColumn("fields", _extract_fields()).withColumns(
        {column: _parse_field(column) for column in FACT_COLUMNS}
    )
    field_checks = " ".join(
        f"WHEN {column} IS NULL AND ({column in CALENDAR_COLUMNS} OR fields[{index}] <> '') THEN '{column}'"
        for index, column in enumerate(FACT_COLUMNS)
    )
    record_checks = f"WHEN record IS NULL THEN '{HIDDEN_NAME}' WHEN fields IS NULL THEN '{MALFORMED_RECORD}'"
    problem = F.expr(
        f"CASE {record_checks} WHEN record_no = 0 THEN NULL {field_checks} END"
    )
    return typed_df.select(
        "arquivo",
        "record_no",
        *FACT_COLUMNS,
        with_pushdown_barrier(problem).alias("problem"),
    )


def find_load_errors(records_df: DataFrame) -> DataFrame:
    """Return every record that would fail the import, so they can all be fixed at once."""
    return (
        _validate_records(records_df)
        .filter("problem IS NOT NULL")
        .select("arquivo", "record_no", "problem")
    )


def parse_records(records_df: DataFrame) -> IngestResult:
    """Parse records into fact rows, rejecting any file with an invalid record. Empty fields become null, never 0."""
    validated_df = checkpoint(_validate_records(records_df))
    rejected_df = (
        validated_df.filter("problem IS NOT NULL")
        .groupBy("arquivo")
        .agg(
            F.count("*").alias("bad_records"),
            F.min("record_no").alias("first_bad_record"),
            F.min_by("problem", "record_no").alias("problem"),
        )
    )
    return exclude_rejected_files(
        validated_df.filter("record_no > 0").drop("problem"), rejected_df
    )
