"""Read and write named, ordered datasets as JSON Lines, with one directory per dataset.

Accented characters are not escaped and null fields are kept. A large dataset spans several files, so each record starts
with its `position`. An empty dataset is an empty file. The manifest is written last and marks the snapshot as complete.
"""

from collections.abc import Collection, Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.operators.ranking import with_position
from planledger.runtime import map_concurrently
from planledger.sources import storage

_MANIFEST_FILE = "_datasets"
_POSITION_COLUMNS = ("snapshot", "position")


def _to_json_records(datasets: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    def serialize_dataset(name: str, df: DataFrame) -> DataFrame:
        record = F.to_json(
            F.struct(*df.drop(*_POSITION_COLUMNS).columns),
            {"ignoreNullFields": "false"},
        )
        position_columns = [
            column for column in _POSITION_COLUMNS if column in df.columns
        ]
        return df.select(
            *position_columns, F.lit(name).alias("dataset"), record.alias("record")
        )

    return reduce(
        DataFrame.unionByName, (serialize_dataset(name, df) for name, df in datasets)
    )


def _write_lines(records_df: DataFrame, output_dir: str, *levels: str) -> None:
    sorted_df = records_df.sortWithinPartitions(*levels, "position")
    lines_df = sorted_df.selectExpr(
        *levels, """concat('{"position":', position, ',', substring(record, 2))"""
    )
    lines_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*levels).text(output_dir)


def _mark_complete(
    spark: SparkSession, snapshot_dir: str, names: Collection[str]
) -> None:
    for empty_partition in {f"dataset={name}" for name in names} - set(
        storage.list_children(spark, snapshot_dir)
    ):
        storage.write_text(spark, f"{snapshot_dir}/{empty_partition}/part-empty.txt")
    storage.write_text(spark, f"{snapshot_dir}/{_MANIFEST_FILE}", "\n".join(names))


def write_datasets(datasets: dict[str, DataFrame], snapshot_dir: str) -> None:
    """Overwrite the snapshot in `snapshot_dir`. Each dataset must have a `position` column or already be sorted."""
    numbered_dfs = [
        _to_json_records([item])
        for item in datasets.items()
        if "position" in item[1].columns
    ]
    if unnumbered_datasets := [
        item for item in datasets.items() if "position" not in item[1].columns
    ]:
        numbered_dfs.append(
            with_position(_to_json_records(unnumbered_datasets), "dataset")
        )
    _write_lines(reduce(DataFrame.unionByName, numbered_dfs), snapshot_dir, "dataset")
    _mark_complete(numbered_dfs[0].sparkSession, snapshot_dir, datasets)


def write_archive(
    datasets: dict[str, DataFrame], snapshots: Collection[str], archive_dir: str
) -> None:
    """Overwrite the archive with one subdirectory per snapshot. Every row must have a `snapshot` and a `position`."""
    records_df = _to_json_records(datasets.items())
    spark = records_df.sparkSession
    _write_lines(records_df, archive_dir, "snapshot", "dataset")
    map_concurrently(
        spark,
        lambda snapshot: _mark_complete(
            spark, f"{archive_dir}/snapshot={snapshot}", datasets
        ),
        snapshots,
    )


def dataset_names(spark: SparkSession, snapshot_dir: str) -> list[str]:
    """Return the dataset names in a snapshot's manifest. Fail if the write didn't complete or a dataset is missing."""
    storage.require_exists(spark, f"{snapshot_dir}/{_MANIFEST_FILE}")
    names = storage.read_text(spark, f"{snapshot_dir}/{_MANIFEST_FILE}").split("\n")
    if missing_partitions := {f"dataset={name}" for name in names} - set(
        storage.list_children(spark, snapshot_dir)
    ):
        raise FileNotFoundError(
            f"the snapshot {snapshot_dir} lacks {', '.join(sorted(missing_partitions))}"
        )
    return names


def _partition_value(column: str) -> Column:
    return F.regexp_extract("_metadata.file_path", f".*/{column}=([^/]+)/", 1).alias(
        column
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each JSON `record` with its `snapshot`, `dataset` and `position`. An empty dataset yields one row at position 0."""
    snapshots = [
        name
        for name in storage.list_children(spark, archive_dir)
        if name.startswith("snapshot=")
    ]
    names = map_concurrently(
        spark,
        lambda snapshot: dataset_names(spark, f"{archive_dir}/{snapshot}"),
        snapshots,
    )
    manifests = {
        "snapshot": pa.array(
            [snapshot.removeprefix("snapshot=") for snapshot in snapshots], pa.string()
        ),
        "names": pa.array(names, pa.list_(pa.string())),
    }
    manifests_df = spark.createDataFrame(pa.table(manifests)).select(
        "snapshot", F.explode("names").alias("dataset")
    )
    records_df = spark.read.text(archive_dir, recursiveFileLookup=True).select(
        _partition_value("snapshot"),
        _partition_value("dataset"),
        F.regexp_extract("value", r"\d+", 0).cast("bigint").alias("position"),
        F.col("value").alias("record"),
    )
    empty_datasets_df = manifests_df.subtract(
        records_df.select("snapshot", "dataset").distinct()
    ).withColumn("position", F.lit(0))
    return records_df.unionByName(empty_datasets_df, allowMissingColumns=True)


def read_fields(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read a snapshot as one row per dataset, record and field, with numeric and text values in separate columns."""
    lines_df = spark.read.text(
        [
            f"{snapshot_dir}/dataset={name}"
            for name in dataset_names(spark, snapshot_dir)
        ]
    )
    records_df = lines_df.select(
        _partition_value("dataset"),
        F.parse_json("value").cast("map<string, variant>").alias("record"),
    )
    fields_df = records_df.selectExpr(
        "dataset",
        "bigint(record.position) AS position",
        "explode(record) AS (field, value)",
    )
    is_text = "schema_of_variant(value) IN ('STRING', 'BOOLEAN')"
    return fields_df.filter("field <> 'position'").selectExpr(
        "dataset",
        "position",
        "field",
        f"if({is_text}, NULL, double(value)) AS number_value",
        f"if({is_text}, string(value), NULL) AS text_value",
    )
