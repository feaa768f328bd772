"""An external Parquet table in the catalog, partitioned by accounting month."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.runtime import session_settings
from planledger.sources import storage
from planledger.sources.files import BINARY_FILE_SCHEMA

MONTH_COLUMN = "ano_mes"

# Keeping one writer open per month lets a task skip the sort before the write, which could spill to disk.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "36"}


def partition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to limit the number of output files. Adaptive execution splits large months across tasks."""
    return df.hint("rebalance", MONTH_COLUMN)


def cluster_for_lookups(df: DataFrame) -> DataFrame:
    """Cluster rows so that file and page statistics enable data skipping in place of indexes.

    Within a month, each file covers a narrow range of regions, contract types and products. `id` is the last
    range partitioning key, so a skewed product can be split across as many files as needed.
    """
    sort_columns = (MONTH_COLUMN, "regiao", "tipo", "produto", "periodo")
    return df.repartitionByRange(*sort_columns, "id").sortWithinPartitions(
        *sort_columns
    )


def in_months(months: Collection[str | None]) -> Column:
    """Return a predicate matching rows in `months`. None selects the default partition for null and empty values."""
    matches_month = F.col(MONTH_COLUMN).isin([month for month in months if month])
    return matches_month | F.isnull(MONTH_COLUMN) if None in months else matches_month


def sql_string(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class MonthlyTable:
    """The catalog table `database`.`table`, stored at `folder`/`table`.

    Write methods expect input already partitioned by month, e.g. by `partition_by_month`; otherwise every task
    would write a file for every month. Only one job may write to a table at a time.
    """

    spark: SparkSession
    folder: str
    database: str
    table: str

    @property
    def name(self) -> str:
        return f"{self.database}.{self.table}"

    @property
    def location(self) -> str:
        return f"{self.folder}/{self.table}"

    def register(self) -> None:
        """Add a table written by an earlier session to the catalog, unless it is already registered."""
        if not self._is_in_catalog():
            if not storage.exists(self.spark, self._definition):
                raise FileNotFoundError(f"no table has been loaded at {self.location}")
            self._create(storage.read_text(self.spark, self._definition))

    def read(self) -> DataFrame:
        self.register()
        return self.spark.table(self.name)

    def look_up(self, conditions: dict[str, str]) -> DataFrame:
        """Return the rows matching each named SQL condition, with the condition's name in the `lookup` column.

        Each lookup is a separate scan, so it can prune partitions, files and pages independently.
        """
        df = self.read()
        matched_dfs = (
            df.filter(condition).withColumn("lookup", F.lit(name))
            for name, condition in conditions.items()
        )
        return reduce(DataFrame.unionByName, matched_dfs)

    def create_if_absent(self, schema_ddl: str) -> None:
        """Create the table with the given schema if it doesn't exist. Existing rows are preserved."""
        storage.claim_output_folder(self.spark, self.folder, self.table)
        if not storage.exists(self.spark, self._definition):
            storage.write_text(self.spark, self._definition, schema_ddl)
        self.register()

    def replace(self, partitioned_df: DataFrame, schema_ddl: str | None = None) -> None:
        """Overwrite the table's data and schema, removing all existing partitions.

        The partitioning shuffle reads all input before the write starts, so a failure in the input leaves
        the existing table intact.
        """
        schema_ddl = schema_ddl or ", ".join(
            f"{column} {dtype}" for column, dtype in partitioned_df.dtypes
        )
        was_in_catalog = self._is_in_catalog()
        writer = partitioned_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(MONTH_COLUMN).parquet(
            storage.claim_output_folder(self.spark, self.folder, self.table)
        )
        storage.write_text(self.spark, self._definition, schema_ddl)
        if was_in_catalog:
            self.spark.sql(f"DROP TABLE {self.name}")
        self._create(schema_ddl)

    def copy_from(self, source_df: DataFrame, schema_ddl: str | None = None) -> None:
        """Initialize the table from a stored table without a shuffle. Each task writes one file per month it reads.

        A failure in the input leaves no table behind, so use `replace` for a table that is already in use.
        """
        with session_settings(self.spark, _UNSORTED_WRITE_SETTINGS):
            self.replace(source_df, schema_ddl)

    def append(self, partitioned_df: DataFrame) -> None:
        """Append rows, matching columns by name. Missing columns get their default values."""
        with session_settings(self.spark, _UNSORTED_WRITE_SETTINGS):
            self.spark.sql(
                f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}",
                rows=partitioned_df,
            )

    def replace_months(
        self, partitioned_df: DataFrame, emptied: Collection[str | None] = ()
    ) -> None:
        """Overwrite the month partitions present in `partitioned_df` and truncate those in `emptied`. Others are unchanged."""
        columns = self.read().columns
        with session_settings(self.spark, _UNSORTED_WRITE_SETTINGS):
            partitioned_df.select(*columns).write.insertInto(self.name, overwrite=True)
        null_literals = ", ".join(
            "NULL" for column in columns if column != MONTH_COLUMN
        )
        for month in emptied:
            partition_spec = (
                f"{MONTH_COLUMN} = {sql_string(month) if month else 'NULL'}"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {null_literals} LIMIT 0"
            )

    def append_new_ids(self, df: DataFrame) -> None:
        """Append the rows whose `id` isn't in the table. Idempotent, so it is safe to retry after an interruption."""
        # An interrupted append can leave task output that the next commit picks up, and new partitions that are
        # missing from the catalog. Make both visible first, or their rows would be duplicated.
        if storage.exists(self.spark, f"{self.location}/_temporary"):
            self.append(self.read().limit(0))
        self.spark.catalog.recoverPartitions(self.name)
        existing_df = self.read()
        self.append(
            partition_by_month(
                df if existing_df.isEmpty() else df.join(existing_df, "id", "left_anti")
            )
        )

    def limits_lengths(self) -> bool:
        """Return whether the table declares varchar length limits and therefore rejects longer values."""
        return "varchar" in storage.read_text(self.spark, self._definition)

    def max_id(self) -> int:
        """Return the maximum stored id, or 0 for an empty table."""
        return self.read().agg(F.max("id")).first()[0] or 0

    def scattered_months(
        self, target_file_bytes: int, max_excess_files: int
    ) -> set[str | None]:
        """Return the months whose file count exceeds what `target_file_bytes` requires by more than `max_excess_files`."""
        if self.read().isEmpty():
            return set()
        files_df = self.spark.read.load(
            self.location,
            format="binaryFile",
            schema=f"{BINARY_FILE_SCHEMA}, {MONTH_COLUMN} string",
        )
        months_df = files_df.groupBy(MONTH_COLUMN).agg(
            (F.count("*") - F.ceil(F.sum("length") / target_file_bytes)).alias("spare")
        )
        return {
            row[MONTH_COLUMN]
            for row in months_df.filter(F.col("spare") > max_excess_files).collect()
        }

    @property
    def _definition(self) -> str:
        return f"{self.location}/_columns.sql"

    @property
    def _comment(self) -> str:
        return f"Kept by planledger at {self.location}"

    def _is_in_catalog(self) -> bool:
        """Return whether this table is registered. Raise if a different table has the same name, to avoid modifying it."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        if self.spark.catalog.getTable(self.name).description != self._comment:
            raise ValueError(
                f"the catalog's {self.name} is not the table at {self.location}; choose another database"
            )
        return True

    def _create(self, schema_ddl: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_string(self.folder)}"
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema_ddl}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({MONTH_COLUMN}) LOCATION {sql_string(self.location)} COMMENT {sql_string(self._comment)}"
        )
        self.spark.catalog.recoverPartitions(self.name)
