"""A warehouse: a catalog database and a folder holding the fact table, its views and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.operators.views import VIEWS, View
from planledger.runtime import map_concurrently, new_temp_path
from planledger.schema import (
    CALENDAR_COLUMNS,
    COLUMN_TYPES,
    FACT_COLUMNS,
    MEASURES,
    STORED_FACT_COLUMNS,
    TEXT_LIMITS,
)
from planledger.sources import storage
from planledger.sources.monthly_table import MonthlyTable, partition_by_month
from planledger.sources.tables import FACT


def _column_ddl(name: str) -> str:
    data_type = (
        f"varchar({TEXT_LIMITS[name]})" if name in TEXT_LIMITS else COLUMN_TYPES[name]
    )
    if name in MEASURES:
        return f"{name} {data_type} DEFAULT 0"
    return (
        f"{name} {data_type} NOT NULL"
        if name in ("id", *CALENDAR_COLUMNS)
        else f"{name} {data_type}"
    )


# A Parquet table enforces lengths and defaults but not NOT NULL, so load jobs validate rows themselves.
FACT_COLUMNS_DDL = ", ".join(map(_column_ddl, STORED_FACT_COLUMNS))


class Warehouse:
    """Manages the fact table, its views and the quarantine. Nothing is created until a job loads data."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str = "default",
        fact_table: str = FACT,
    ):
        self.spark = spark
        self.folder = storage.absolute_path(spark, folder)
        self.database = database
        self._quarantine = f"{self.folder}/quarantine"
        self.fact = self.table(fact_table)

    @classmethod
    def trial(cls, spark: SparkSession) -> Warehouse:
        """Return an empty temporary warehouse in the shared folder, to run a job without affecting a live one."""
        folder = new_temp_path(spark, "planledger_trial")
        return cls(spark, folder, database=folder.rpartition("/")[2])

    def table(self, name: str) -> MonthlyTable:
        """Return a handle to a month-partitioned table in this warehouse. The table may not exist yet."""
        return MonthlyTable(self.spark, self.folder, self.database, name)

    def define_views(self) -> None:
        """Create or replace the three catalog views, plus temporary views with their unqualified names."""

        def create_view(view: View) -> None:
            qualified_name = f"{self.database}.{view.name}"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {qualified_name} AS {view.definition(self.fact.name)}"
            )
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {view.name} AS SELECT * FROM {qualified_name}"
            )

        self.fact.register()
        map_concurrently(self.spark, create_view, VIEWS)

    def replace_fact(self, df: DataFrame) -> None:
        """Overwrite the fact table with `df`, regardless of its schema, and recreate the views."""
        self.fact.replace(partition_by_month(df))
        self.define_views()

    def replace_typed_fact(self, valid_df: DataFrame) -> None:
        """Recreate the typed fact table and its views from rows that satisfy the table's constraints.

        Ids are unique but not consecutive. They are generated in the write tasks, which avoids a shuffle
        and keeps them unique across task retries.
        """
        with_ids = partition_by_month(valid_df.select(*FACT_COLUMNS)).selectExpr(
            "monotonically_increasing_id() + 1 AS id", "*"
        )
        self.fact.replace(with_ids, FACT_COLUMNS_DDL)
        self.define_views()

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Overwrite the quarantine table `name` with the rows rejected by a full load."""
        rejected_df.write.parquet(
            storage.claim_output_folder(self.spark, self._quarantine, name),
            mode="overwrite",
        )

    def add_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Append the rows rejected by an incremental load to the quarantine table `name`. Reruns are idempotent."""
        folder = storage.claim_output_folder(self.spark, self._quarantine, name)
        if storage.exists(self.spark, folder):
            existing_df = (
                self.spark.read.schema(rejected_df.schema)
                .parquet(folder)
                .distinct()
                .select(F.struct("*").alias("kept"))
            )
            rejected_df = rejected_df.join(
                existing_df,
                F.struct(*rejected_df.columns) == F.col("kept"),
                "left_anti",
            )
        rejected_df.write.parquet(folder, mode="append")

    def read_aside(self, name: str) -> DataFrame:
        """Read the rows quarantined under `name`, with their rejection reasons."""
        return self.spark.read.parquet(f"{self._quarantine}/{name}", mergeSchema=True)
