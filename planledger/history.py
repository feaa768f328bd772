"""Persistent audit trail of the jobs that wrote to a folder, for tracing a value to its load after logs expire."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.sources import storage

_RUNS_PATH = "_history/runs"
_SCHEMA = "started timestamp, seconds double, job string, input string, messages array<string>"


class _MessageCollector(logging.Handler):
    def __init__(self):
        super().__init__()
        self.texts: list[str] = []

    def emit(self, record: logging.LogRecord) -> None:
        self.texts.append(record.getMessage())


@contextmanager
def recorded(
    spark: SparkSession, folder: str, job: str, source: str | None
) -> Iterator[None]:
    """Write a run record to `folder` if the block succeeds, including the counts the library logged during it."""
    logger = logging.getLogger(__package__)
    collector = _MessageCollector()
    started_at = datetime.now(UTC)
    logger.addHandler(collector)
    try:
        yield
    finally:
        logger.removeHandler(collector)
    seconds = round((datetime.now(UTC) - started_at).total_seconds(), 1)
    run = {
        "started": started_at.isoformat(),
        "seconds": seconds,
        "job": job,
        "input": source,
        "messages": collector.texts,
    }
    storage.write_text(
        spark, f"{folder}/{_RUNS_PATH}/{uuid.uuid4().hex}.json", json.dumps(run)
    )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the completed job runs for a warehouse or output folder, most recent first."""
    storage.require_exists(spark, f"{folder}/{_RUNS_PATH}")
    return spark.read.json(f"{folder}/{_RUNS_PATH}", _SCHEMA).orderBy(F.desc("started"))
