"""Look up rows of a large table by id without a full scan or shuffle in every micro-batch."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.runtime import (
    BROADCAST_LIMIT_BYTES,
    empty_dataframe,
    target_parallelism,
)
from planledger.sources import storage
from planledger.sources.monthly_table import sql_string

_ID_BYTES = 8

# Ids that differ only in this many low-order bits map to the same bucket.
RANGE_BITS = 16


def id_bucket(parts: int) -> Column:
    """Hash id ranges into `parts` buckets. Rows loaded together stay colocated, and gaps in the ids don't matter."""
    return F.pmod(F.xxhash64(F.shiftright("id", RANGE_BITS)), F.lit(parts))


class IdLookup:
    """Looks up records by id in `rows`, which must not change while the lookup is in use.

    Small id sets are broadcast and joined to only the matching partitions of a copy of `rows`, which the first such
    batch writes under `parent`. Larger id sets would shuffle the whole table in every batch, so the first such batch
    materializes it as a bucketed table, and later batches shuffle only their ids.
    """

    def __init__(self, rows: DataFrame, parent: str, name: str, parts: int = 1):
        self.rows = rows
        self.part = id_bucket(parts).alias("part")
        self.spark = rows.sparkSession
        self.folder = storage.absolute_path(
            self.spark, storage.claim_output_folder(self.spark, parent, name)
        )
        self.parts_folder = storage.claim_output_folder(
            self.spark, parent, f"{name}_range"
        )

    def find(self, ids: DataFrame) -> DataFrame:
        """Return the rows whose `id` is in `ids`, which is expected to be deduplicated."""
        if ids.count() * _ID_BYTES <= BROADCAST_LIMIT_BYTES:
            return self._parts_with(ids).join(F.broadcast(ids), "id", "left_semi")
        return self._bucketed().join(ids.hint("shuffle_hash"), "id", "left_semi")

    def _parts_with(self, ids: DataFrame) -> DataFrame:
        if not storage.exists(self.spark, f"{self.parts_folder}/_stored"):
            sorted_df = (
                self.rows.select("*", self.part)
                .hint("rebalance", "part")
                .sortWithinPartitions("part", "id")
            )
            writer = sorted_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(self.parts_folder, mode="overwrite", partitionBy="part")
            storage.write_text(self.spark, f"{self.parts_folder}/_stored")
        buckets, min_id, max_id = ids.agg(
            F.collect_set(self.part), F.min("id"), F.max("id")
        ).first()
        candidate_folders = (f"{self.parts_folder}/part={bucket}" for bucket in buckets)
        if not (
            folders := [
                folder
                for folder in candidate_folders
                if storage.exists(self.spark, folder)
            ]
        ):
            return empty_dataframe(self.spark, self.rows.schema)
        pruned_df = self.spark.read.schema(self.rows.schema).parquet(
            *folders, recursiveFileLookup=True
        )
        return pruned_df.filter(F.col("id").between(min_id, max_id))

    def _bucketed(self) -> DataFrame:
        table = (
            f"planledger_by_id_{hashlib.sha256(self.folder.encode()).hexdigest()[:32]}"
        )
        marker = f"{self.folder}/_buckets"
        if not storage.list_children(self.spark, marker):
            num_buckets = target_parallelism(self.spark)
            writer = self.rows.repartition(num_buckets, "id").write.bucketBy(
                num_buckets, "id"
            )
            writer.saveAsTable(
                table, format="parquet", mode="overwrite", path=self.folder
            )
            storage.write_text(self.spark, f"{marker}/{num_buckets}")
        # The files outlive an in-memory catalog, so a later session has to register the table again.
        (num_buckets,) = storage.list_children(self.spark, marker)
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self.rows.dtypes
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet "
            f"CLUSTERED BY (id) INTO {num_buckets} BUCKETS LOCATION {sql_string(self.folder)}"
        )
        return self.spark.table(table)
