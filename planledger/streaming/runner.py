"""Stream readers for the input feeds and helpers for starting streaming queries."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from planledger.runtime import session_settings
from planledger.schema import SENT_LINE_COLUMNS, ddl
from planledger.sources import workbooks
from planledger.sources.files import list_skipped_files, stream_files, stream_path

_BYTES_PER_BATCH = 32 * 2**30

# Moved or synced files keep their modification time. By default Spark ignores files a week older than the newest.
_ANY_FILE_AGE = "365000d"

# State holds every line id ever seen and would outgrow the heap, so use RocksDB unless the session sets a provider.
_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RunningJob(NamedTuple):
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


class FileStream(NamedTuple):
    """A stream of input files and a function that lists the files in its folder that the file source skips."""

    stream: DataFrame
    passed_over: Callable[[], DataFrame]


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _ANY_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)


def stream_sent_lines(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream sent lines from the Parquet files at `location`."""
    return (
        _stream_reader(spark, files_per_batch)
        .schema(ddl(*SENT_LINE_COLUMNS))
        .parquet(stream_path(spark, location))
    )


def stream_workbooks(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> FileStream:
    """Stream workbooks from a folder or an archive table."""
    stream = stream_files(
        spark, _stream_reader(spark, files_per_batch), location, workbooks.EXTENSION
    )
    return FileStream(
        stream, lambda: list_skipped_files(spark, location, workbooks.EXTENSION)
    )


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` for each micro-batch of `stream`.

    It runs at `trigger_interval`, such as `1 minute`. Without an interval, it processes the available data and stops.
    """

    def write_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries disable adaptive query execution, but the jobs in `write_batch` need it to handle skew.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, batch_id)

    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        write_batch_with_aqe
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with session_settings(
        spark,
        {} if spark.conf.get(_STATE_PROVIDER_SETTING, None) else _ROCKSDB_SETTINGS,
    ):
        return writer.option("checkpointLocation", f"{folder}/progress").start()
