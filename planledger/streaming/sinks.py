"""Idempotent Parquet sinks for `foreachBatch`: replaying a batch leaves the output unchanged."""

import json
from collections.abc import Callable, Collection
from contextlib import suppress
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planledger.runtime import checkpoint, empty_dataframe
from planledger.sources import storage

BEFORE_FIRST_BATCH = -1

# Target bucket size: roughly how many rows a batch must read or rewrite for each affected key.
ROWS_PER_PART = 2_000_000

_SUMMARY = "summary"
_SLOTS = ("a", "b")


class CheckpointMismatchError(RuntimeError):
    """Raised when a sink and its streaming checkpoint are inconsistent, meaning one of them has lost data."""


class BatchLog:
    """A table with one `batch` partition per micro-batch. A replayed batch overwrites its own partition."""

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        name: str,
        schema: StructType,
        *partition_by: str,
    ):
        self.spark = spark
        self.folder = storage.claim_output_folder(spark, parent, name)
        self.schema = schema
        self.partition_by = partition_by

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write `rows` to the partition for `batch_id`."""
        if storage.exists(self.spark, f"{self.folder}/batch={batch_id + 1}"):
            raise CheckpointMismatchError(
                f"{self.folder} is already past batch {batch_id}; start afresh in a new folder"
            )
        folder = f"{self.folder}/batch={batch_id}"
        writer = rows.hint("rebalance", *self.partition_by).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(folder, mode="overwrite", partitionBy=list(self.partition_by))

    def before(self, batch_id: int) -> DataFrame:
        """Read the rows of all batches before `batch_id`."""
        if not storage.exists(self.spark, self.folder):
            return empty_dataframe(self.spark, self.schema)
        with_batch_id = self.spark.read.schema(
            f"{self.schema.toDDL()}, batch bigint"
        ).parquet(self.folder)
        return with_batch_id.filter(F.col("batch") < batch_id).select(
            *self.schema.names
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches written so far."""
        if not storage.exists(self.spark, self.folder):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder)
            .select(*self.schema.names)
        )


def _committed_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Return the paths of the committed versions, keyed by batch id."""
    slot_paths = (f"{folder}/{slot}" for slot in storage.list_children(spark, folder))
    return {
        int(name): path
        for path in slot_paths
        for name in storage.list_children(spark, f"{path}/_batch")
    }


def _other_slot(slot: str | None) -> str:
    return _SLOTS[1] if slot == _SLOTS[0] else _SLOTS[0]


def _write_version(rows: DataFrame, slot: str, batch_id: int) -> None:
    rows.write.parquet(slot, mode="overwrite")
    storage.write_text(rows.sparkSession, f"{slot}/_batch/{batch_id}")


def _reject_stale_batch(versions: dict[int, str], batch_id: int) -> None:
    if (latest := max(versions, default=batch_id)) > batch_id:
        raise CheckpointMismatchError(
            f"{versions[latest]} is already past batch {batch_id}; start afresh in a new folder"
        )


def read_summary(spark: SparkSession, job_folder: str) -> DataFrame:
    """Read the current summary of the streaming job in `job_folder`. Works from any session."""
    folder = f"{job_folder}/{_SUMMARY}"
    if manifest := _read_manifest(spark, folder):
        return _read_buckets(spark, folder, manifest)
    versions = _committed_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no summary has been stored in {job_folder} yet")
    return spark.read.parquet(versions[max(versions)])


class SummaryTable:
    """A table that is fully replaced by each batch.

    Versions alternate between two folders, and a commit marker written last records each folder's batch id. The
    current version therefore stays readable, by users and by the batch itself, while the next is written.
    """

    def __init__(self, spark: SparkSession, parent: str, schema: StructType):
        self.spark = spark
        self.folder = storage.claim_output_folder(spark, parent, _SUMMARY)
        self.schema = schema

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(_committed_versions(self.spark, self.folder))

    def batch(self) -> int:
        """Return the last committed batch id, or `BEFORE_FIRST_BATCH` if there is none."""
        return max(
            _committed_versions(self.spark, self.folder), default=BEFORE_FIRST_BATCH
        )

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none has been published."""
        versions = _committed_versions(self.spark, self.folder)
        if not versions:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(versions[max(versions)])

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        """Publish `rows` as the current version, unless this batch is already committed."""
        versions = _committed_versions(self.spark, self.folder)
        _reject_stale_batch(versions, batch_id)
        if batch_id in versions:
            # Spark commits a batch's state only when the batch is consumed, so consume replayed batches too.
            rows.write.format("noop").mode("overwrite").save()
            return
        current_path = versions.get(max(versions, default=None))
        _write_version(
            rows,
            min({f"{self.folder}/{slot}" for slot in _SLOTS} - {current_path}),
            batch_id,
        )


def _read_manifest(spark: SparkSession, folder: str) -> dict | None:
    """Read the newer of a bucketed table's two manifests, ignoring any truncated by an interrupted write."""
    manifests = []
    for slot in storage.list_children(spark, f"{folder}/_manifests"):
        with suppress(json.JSONDecodeError):
            manifests.append(
                json.loads(storage.read_text(spark, f"{folder}/_manifests/{slot}"))
                | {"slot": slot}
            )
    return max(manifests, key=itemgetter("batch"), default=None)


def _read_buckets(
    spark: SparkSession,
    folder: str,
    manifest: dict,
    parts: Collection[int] | None = None,
) -> DataFrame:
    schema = StructType.fromJson(manifest["schema"])
    slots = manifest["slots"]
    selected_buckets = slots if parts is None else slots.keys() & set(map(str, parts))
    folders = [
        f"{folder}/part={bucket}/slot={slots[bucket]}" for bucket in selected_buckets
    ]
    return (
        spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
        if folders
        else empty_dataframe(spark, schema)
    )


class BucketedTable:
    """A table split into numbered buckets, so that a batch reads and rewrites only the buckets it affects.

    `part` computes each row's bucket. A bucket's versions alternate between two folders, and a manifest written last
    records which are current. The current version stays readable while the next is written, and no cleanup is needed.
    """

    def __init__(
        self, spark: SparkSession, parent: str, part: Column, name: str = _SUMMARY
    ):
        self.spark = spark
        self.folder = storage.claim_output_folder(spark, parent, name)
        self.part = part

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return _read_manifest(self.spark, self.folder) is not None

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct bucket numbers of `rows`."""
        return {bucket for (bucket,) in rows.select(self.part).distinct().collect()}

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the buckets in `parts`, or of all buckets by default."""
        if not (manifest := _read_manifest(self.spark, self.folder)):
            raise CheckpointMismatchError(
                f"{self.folder} has no version; start afresh in a new folder"
            )
        return _read_buckets(self.spark, self.folder, manifest, parts)

    def publish(
        self, rows: DataFrame, batch_id: int, parts: Collection[int] = ()
    ) -> None:
        """Overwrite the buckets present in `rows` and clear the others in `parts`. Skip an already committed batch."""
        current_manifest = _read_manifest(self.spark, self.folder) or {
            "batch": batch_id - 1,
            "slots": {},
            "slot": _SLOTS[1],
        }
        _reject_stale_batch({current_manifest["batch"]: self.folder}, batch_id)
        if current_manifest["batch"] == batch_id:
            return
        if current_manifest["batch"] < batch_id - 1:
            raise CheckpointMismatchError(
                f"{self.folder} lacks batch {current_manifest['batch'] + 1}; start afresh in a new folder"
            )

        rows, slots = checkpoint(rows), current_manifest["slots"]
        updated_slots = {
            str(bucket): _other_slot(slots.get(str(bucket)))
            for bucket in self.parts_of(rows)
        }
        in_first_slot = F.col("part").isin(
            [int(bucket) for bucket, slot in updated_slots.items() if slot == _SLOTS[0]]
        )
        output_df = rows.withColumn("part", self.part).withColumn(
            "slot", F.when(in_first_slot, _SLOTS[0]).otherwise(_SLOTS[1])
        )
        writer = output_df.hint("rebalance", "part").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder, mode="overwrite", partitionBy=["part", "slot"])

        retained_slots = {
            bucket: slot for bucket, slot in slots.items() if int(bucket) not in parts
        }
        new_manifest = {
            "batch": batch_id,
            "schema": rows.schema.jsonValue(),
            "slots": retained_slots | updated_slots,
        }
        storage.write_text(
            self.spark,
            f"{self.folder}/_manifests/{_other_slot(current_manifest['slot'])}",
            json.dumps(new_manifest),
        )


def resolve_bucket_count(
    spark: SparkSession, job_folder: str, rows: Callable[[], int]
) -> int:
    """Return the bucket count for a job's tables. The first run derives it from the row count `rows()` and persists it."""
    marker = f"{job_folder}/_parts"
    if not storage.list_children(spark, marker):
        storage.write_text(spark, f"{marker}/{rows() // ROWS_PER_PART + 1}")
    return int(storage.list_children(spark, marker)[0])
