"""Fifteen-column CSV export for database loaders: UTF-8, header row, quotes escaped by doubling, nulls as empty fields."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from planledger.schema import FACT_COLUMNS, ddl

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted line breaks make a file unsplittable, so cap each file at a size that a single task can handle.
_RECORDS_PER_FILE = 2_000_000


def write_fact_csv(fact: DataFrame, path: str) -> int:
    """Write the fact table as CSV part files, overwriting any previous export, and return the row count."""
    observation = Observation()
    observed = fact.select(*FACT_COLUMNS).observe(
        observation, F.count("*").alias("rows")
    )
    observed.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path, mode="overwrite")
    return observation.get["rows"]


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export, failing on the first malformed record. For third-party files, see `csv_import`."""
    return (
        spark.read.schema(ddl(*FACT_COLUMNS))
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
