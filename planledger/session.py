"""SparkSession setup for the CLI and tests."""

from pyspark.sql import SparkSession

from planledger.runtime import is_local_mode

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits oversized month partitions on write and skewed partitions in joins.
    "spark.sql.adaptive.enabled": "true",
    # A long-running stream would otherwise keep the checkpoints of all its batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("planledger").config(
        map=_DEFAULTS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark) and not spark.conf.get(_SHUFFLE_PARTITIONS, None):
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
