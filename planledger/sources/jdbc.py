"""Copy the fact table to a relational database over JDBC for a BI tool."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.runtime import is_local_mode

log = logging.getLogger(__name__)

TRIAL_URL_SETTING = "spark.planledger.trial.jdbc.url"
_EMBEDDED_URL = "jdbc:derby:memory:planledger_trial;create=true"

_ROWS_PER_REQUEST = 10_000
_ATTEMPTS = 3


class IncompleteCopyError(RuntimeError):
    """Raised when the target table's row count doesn't match the source."""


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, credentials and maximum concurrent connections."""

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def trial(cls, spark: SparkSession) -> Database:
        """Return the scratch database set in the session config. In local mode, default to Spark's embedded Derby."""
        url = spark.conf.get(TRIAL_URL_SETTING, None)
        if not url and not is_local_mode(spark):
            raise RuntimeError(
                f"set {TRIAL_URL_SETTING} to a database that all executors can reach"
            )
        return cls(url) if url else cls(_EMBEDDED_URL)

    def count(self, spark: SparkSession, table: str) -> int:
        """Count the rows in `table`, pushing the aggregation down to the database."""
        count_df = spark.read.jdbc(
            self.url,
            f"(SELECT COUNT(*) AS n FROM {table}) counted",
            properties=self.properties,
        )
        return int(count_df.first()[0])

    def monthly_money(self, spark: SparkSession, table: str) -> DataFrame:
        """Sum `receita` and `custo` by `ano_mes` in a copied fact table, pushing the aggregation down to the database."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        columns = spark.read.jdbc(self.url, table, properties=self.properties).columns
        quoted_columns = {
            column.lower(): dialect.quoteIdentifier(column) for column in columns
        }
        # Text may be stored as a CLOB, which can't be used in GROUP BY. Every database can cast it to CHAR.
        month_sql = f"CAST({quoted_columns['ano_mes']} AS CHAR(254))"
        revenue_sql, cost_sql = (
            f"SUM(CAST({quoted_columns[column]} AS DECIMAL(25, 2)))"
            for column in ("receita", "custo")
        )
        query = f"(SELECT {month_sql} AS m, {revenue_sql} AS r, {cost_sql} AS c FROM {table} GROUP BY {month_sql}) summed"
        totals_df = spark.read.jdbc(self.url, query, properties=self.properties).toDF(
            "ano_mes", "receita", "custo"
        )
        return totals_df.withColumn("ano_mes", F.rtrim("ano_mes"))

    def read(
        self, spark: SparkSession, table: str, first_id: int, last_id: int
    ) -> DataFrame:
        """Read all of `table` in parallel, partitioned into one id range per connection."""
        reader = spark.read.option("fetchsize", _ROWS_PER_REQUEST)
        return reader.jdbc(
            self.url,
            table,
            "id",
            first_id,
            last_id,
            self.connections,
            properties=self.properties,
        )


def _overwrite(fact: DataFrame, database: Database, table: str) -> None:
    # Truncate instead of dropping to preserve the table's indexes, dependent views and grants.
    writer = fact.write.options(
        truncate=True, batchsize=_ROWS_PER_REQUEST, numPartitions=database.connections
    )
    writer.jdbc(database.url, table, mode="overwrite", properties=database.properties)


def copy_fact(fact: DataFrame, database: Database, table: str) -> tuple[DataFrame, int]:
    """Overwrite `table` with `fact`, and return the copy and its row count.

    Each task writes in one transaction, but if an executor is lost just after a commit, the task is retried
    and duplicates its rows. If this only shows up as a row count mismatch, the whole copy is retried. Any database
    error, including a duplicate primary key, fails the job immediately.
    """
    spark = fact.sparkSession
    source_count, min_id, max_id = fact.agg(
        F.count("*"), F.min("id"), F.max("id")
    ).first()
    for _ in range(_ATTEMPTS):
        _overwrite(fact, database, table)
        target_count = database.count(spark, table)
        if target_count == source_count:
            log.info("published %d rows to %s", source_count, table)
            return database.read(spark, table, min_id or 0, max_id or 0), target_count
        log.warning("%s holds %d rows instead of %d", table, target_count, source_count)
    raise IncompleteCopyError(
        f"{table} holds {target_count} rows instead of {source_count}"
    )
