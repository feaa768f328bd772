"""Read input files as rows of file name (`arquivo`) and content (`conteudo`).

A location is either a directory of individual files or, if it ends in `.parquet`, an archive table that stores
many files in those two columns. An archive avoids the cost of listing millions of small files.
"""

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from planledger.runtime import broadcast_if_small, checkpoint, measure_text_bytes
from planledger.sources import storage

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Rejection reason for files whose names start with an underscore or a dot. Spark treats them as metadata and skips them.
HIDDEN_NAME = "hidden_name"


def is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def extension_glob(extension: str) -> str:
    """Return a case-insensitive glob for file names with `extension`."""
    return "*." + "".join(f"[{letter.lower()}{letter.upper()}]" for letter in extension)


def file_name(encoded_name_sql: str = "_metadata.file_name") -> Column:
    """Return the decoded name of a row's source file. Spark reports it URL-encoded."""
    return F.expr(f"url_decode(replace({encoded_name_sql}, '+', '%2B')) AS arquivo")


def stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file `path` to a glob, since file streams reject a file path but accept a pattern matching it."""
    if not storage.is_file(spark, path):
        return path
    parent_dir, separator, name = path.rpartition("/")
    return parent_dir + separator + "{" + re.sub(r"([^\w.-])", r"\\\1", name) + "}"


def _read_binary_files(
    reader: DataFrameReader | DataStreamReader, path: str, extension: str
) -> DataFrame:
    return reader.load(
        path,
        format="binaryFile",
        schema=BINARY_FILE_SCHEMA,
        pathGlobFilter=extension_glob(extension),
    )


def read_files(
    spark: SparkSession,
    location: str,
    extension: str,
    content_type: str = "binary",
    *,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read the files at `location`, skipping unarchived files over `max_bytes`. Fail fast if `location` is missing."""
    storage.require_exists(spark, location)
    if is_archive(location):
        return spark.read.schema(f"arquivo string, conteudo {content_type}").parquet(
            location
        )
    files_df = _read_binary_files(spark.read, location, extension)
    if max_bytes is not None:
        files_df = files_df.filter(F.col("length") <= max_bytes)
    return files_df.select(
        file_name(), F.col("content").cast(content_type).alias("conteudo")
    )


def list_hidden_files(spark: SparkSession, location: str, extension: str) -> DataFrame:
    """Return the name (`arquivo`) of each unarchived hidden file at `location`. See `HIDDEN_NAME`."""
    pattern = (
        location
        if storage.is_file(spark, location)
        else f"{location}/[_.]{extension_glob(extension)}"
    )
    names = (
        []
        if is_archive(location)
        else [name for name in storage.glob_names(spark, pattern) if name[0] in "_."]
    )
    return spark.createDataFrame(pa.table({"arquivo": pa.array(names, pa.string())}))


def list_skipped_files(spark: SparkSession, location: str, extension: str) -> DataFrame:
    """Return the unarchived files that Spark silently skips: empty files, and hidden files (with null content)."""
    hidden_df = list_hidden_files(spark, location, extension).withColumn(
        "conteudo", F.lit(None).cast("binary")
    )
    if is_archive(location):
        return hidden_df
    files_df = _read_binary_files(spark.read, location, extension)
    listed_df = storage.listed_paths(files_df).select(
        file_name("substring_index(value, '/', -1)")
    )
    empty_files_df = listed_df.join(
        files_df.select(file_name()), "arquivo", "left_anti"
    )
    return hidden_df.unionByName(empty_files_df.withColumn("conteudo", F.lit(b"")))


def stream_files(
    spark: SparkSession, reader: DataStreamReader, location: str, extension: str
) -> DataFrame:
    """Stream files as they arrive at `location`, except those reported by `list_skipped_files`."""
    storage.require_exists(spark, location)
    path = stream_path(spark, location)
    if is_archive(location):
        return reader.schema("arquivo string, conteudo binary").parquet(path)
    return _read_binary_files(reader, path, extension).select(
        file_name(), F.col("content").alias("conteudo")
    )


class IngestResult(NamedTuple):
    """The rows from accepted files, and one row per rejected file."""

    rows: DataFrame
    refused: DataFrame


def exclude_rejected_files(df: DataFrame, rejected_df: DataFrame) -> IngestResult:
    """Drop all rows from rejected files. If the list of names is small, broadcast it to avoid a shuffle."""
    rejected_df = checkpoint(rejected_df)
    names_df = rejected_df.select("arquivo")
    return IngestResult(
        df.join(
            broadcast_if_small(names_df, measure_text_bytes(names_df)),
            "arquivo",
            "left_anti",
        ),
        rejected_df,
    )
