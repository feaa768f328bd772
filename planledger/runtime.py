"""Spark runtime utilities: shared storage, checkpointing, size-checked broadcasts and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

BROADCAST_LIMIT_BYTES = 16 * 2**20

_MAX_CONCURRENT_ACTIONS = 8
_TEXT_BYTES_SQL = "sum(octet_length(string(struct(*))))"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where executors share the driver's filesystem."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="planledger-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}_{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the checkpoint directory so that they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(
    rows: DataFrame, metric_sql: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and compute an SQL aggregate in the same pass. A null aggregate is returned as 0."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, F.expr(metric_sql).alias("value"))
    )
    return checkpointed, observation.get["value"] or 0


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def measure_text_bytes(rows: DataFrame) -> int:
    """Return the total size of `rows` in bytes when cast to strings."""
    return rows.selectExpr(_TEXT_BYTES_SQL).first()[0] or 0


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the limit; larger inputs fall back to a shuffle join."""
    return F.broadcast(rows) if size_bytes <= BROADCAST_LIMIT_BYTES else rows


def prepare_lookup_join(rows: DataFrame) -> DataFrame:
    """Prepare per-group aggregates to be joined back to potentially skewed data.

    The aggregates are checkpointed, measured and broadcast if small. Larger ones still need the checkpoint: adaptive
    query execution (AQE) splits a skewed join partition only when neither side is the direct output of an aggregation.
    """
    return broadcast_if_small(*checkpoint_with_metric(rows, _TEXT_BYTES_SQL))


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully use the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_count_for_rows(rows: DataFrame, rows_per_task: int) -> int:
    """Count `rows` and return a task count that limits each task to roughly `rows_per_task` rows.

    AQE sizes partitions by compressed bytes, a poor proxy for the number of groups a task must hold.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() // rows_per_task + 1,
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark actions concurrently so that small ones don't leave executors idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run a job's independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
