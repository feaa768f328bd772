"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from planledger.schema import SENT_LINE_COLUMNS, STORED_FACT_COLUMNS, ddl

SHEET = "base_bruta"
FACT = "fato_assistencial"
SENT_LINES = "remessas"
WORKBOOKS = "planilhas"
CSV_FILES = "arquivos_csv"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sheet rows with their stored schema, which is validated during cleaning."""
    return spark.read.parquet(table_path(data_dir, SHEET))


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded fact table."""
    return spark.read.schema(ddl(*STORED_FACT_COLUMNS)).parquet(
        table_path(data_dir, FACT)
    )


def read_sent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the new and corrected lines that branches sent after the fact table was loaded."""
    return spark.read.schema(ddl(*SENT_LINE_COLUMNS)).parquet(
        table_path(data_dir, SENT_LINES)
    )
