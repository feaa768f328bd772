"""File listing and marker file utilities built on the session's Hadoop FileSystem configuration."""

import re

from pyspark.sql import DataFrame, SparkSession

_OWNERSHIP_MARKERS = "_planledger"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative one against its own directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if the input `path` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"the input {path} does not exist")


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files matching a glob. Pattern matching happens in the file system client."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().getName()
        for status in fs.globStatus(hadoop_path) or ()
        if status.isFile()
    ]


def listed_paths(df: DataFrame) -> DataFrame:
    """Return the input file paths of `df` in a `value` column, without transferring the listing to Python."""
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toList()
    listing = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def claim_output_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Reserve the folder `name` under `parent` for output that each job run overwrites, and return its path.

    The first run writes an ownership marker in `parent`. An existing folder without that marker was not
    created by this library, so `FileExistsError` is raised to avoid overwriting it.
    """
    if not re.fullmatch(r"\w[\w.]*", name):
        raise ValueError(f"{name!r} can't be the name of an output")
    parent = parent.rstrip("/")
    folder = f"{parent}/{name}"
    marker = f"{parent}/{_OWNERSHIP_MARKERS}/{name}"
    if not exists(spark, marker):
        if exists(spark, folder):
            raise FileExistsError(
                f"{folder} was not made by planledger and is left as it is"
            )
        write_text(spark, marker)
    return folder
