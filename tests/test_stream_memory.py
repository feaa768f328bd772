"""Tests that long-running streams keep their state compact and that per-batch work scales with batch size."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from planledger.streaming import lookup, sinks, summaries
from tests.builders import fact, sent_line, lines_table, row
from tests.compare import values
from tests.test_streaming import FileStreamSource


@pytest.fixture
def by_last_digit(spark, tmp_path) -> sinks.BucketedTable:
    table = sinks.BucketedTable(spark, str(tmp_path), F.col("id") % 10)
    table.publish(spark.range(3), sinks.BEFORE_FIRST_BATCH)
    return table


def test_bucketed_table_publish_is_idempotent_with_bounded_directory_count(
    spark, tmp_path, by_last_digit
):
    for batch_id in (0, 1, 1, 2, 3, 3):
        by_last_digit.publish(
            by_last_digit.read([1]).selectExpr("id + 10 AS id"), batch_id, parts=[1, 2]
        )
        assert sorted(values(sinks.read_summary(spark, str(tmp_path)))) == [
            (0,),
            (11 + 10 * batch_id,),
        ]
    assert len(list(tmp_path.glob("summary/part=*/slot=*"))) == 3 + 1


def test_truncated_manifest_falls_back_to_previous_version(
    spark, tmp_path, by_last_digit
):
    by_last_digit.publish(spark.range(11, 12), 0)
    (tmp_path / "summary" / "_manifests" / "b").write_text("")
    assert sorted(values(by_last_digit.read())) == [(0,), (1,), (2,)]


def test_bucketed_table_rejects_out_of_sequence_batch_ids(spark, by_last_digit):
    for batch_id in (0, 1):
        by_last_digit.publish(spark.range(1), batch_id)
    with pytest.raises(sinks.CheckpointMismatchError, match="already past batch 0"):
        by_last_digit.publish(spark.range(1), 0)
    with pytest.raises(sinks.CheckpointMismatchError, match="lacks batch 2"):
        by_last_digit.publish(spark.range(1), 3)


def get_partition_by_file(output_dir: Path) -> dict[Path, str]:
    return {
        path: re.search(r"part=(\d+)", str(path))[1]
        for path in output_dir.glob("*/part=*/**/*.parquet")
    }


@pytest.mark.parametrize(
    ("job", "replaces", "column", "expected"),
    [
        pytest.param(
            summaries.cost_alerts, None, "variacao_pct", 39 * 25 + 100, id="alerts"
        ),
        pytest.param(
            summaries.corrected_totals,
            1,
            "total_custo",
            40 * 1800 - 600,
            id="corrections",
        ),
    ],
)
def test_single_row_batch_reads_and_rewrites_only_affected_partition(
    spark, tmp_path, monkeypatch, job, replaces, column, expected
):
    monkeypatch.setattr(sinks, "ROWS_PER_PART", 20)
    monkeypatch.setattr(lookup, "RANGE_BITS", 2)
    costs = (("2024-01", 800), ("2024-02", 1000))
    history_df = fact(
        spark,
        *(row(f"P{i}", month, custo=cost) for i in range(40) for month, cost in costs),
    )
    feed = FileStreamSource(spark, tmp_path / "feed")
    output_dir = tmp_path / "out"

    def run_batch(line_id: int):
        line = sent_line(
            line_id, row("P0", "2024-02", None, None, 200), replaces=replaces
        )
        stream_job = job(feed.deliver(lines_table([line])), history_df, str(output_dir))
        stream_job.query.awaitTermination()
        return stream_job

    run_batch(1)
    files_before = get_partition_by_file(output_dir)
    run_batch(2)
    (affected_partition,) = {
        partition
        for path, partition in get_partition_by_file(output_dir).items()
        if path not in files_before
    }
    unaffected_files = {
        path: path.read_bytes()
        for path, partition in files_before.items()
        if partition != affected_partition
    }
    for path, content in unaffected_files.items():
        # Deliberately corrupt the other partitions so the batch fails if it reads any of them.
        path.write_bytes(bytes(len(content)))
    completed_job = run_batch(3)
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert len(unaffected_files) >= 3
    assert completed_job.read().agg(F.sum(column)).first()[0] == expected


def test_large_id_lookup_reuses_bucketed_files_after_table_is_dropped(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    source_df = spark.range(100).selectExpr("id", "id * 2 AS doubled")
    ids_df = spark.range(98, 105)
    tables_before = set(values(spark.sql("SHOW TABLES"), "tableName"))
    assert sorted(
        values(lookup.IdLookup(source_df, str(tmp_path), "copy").find(ids_df))
    ) == [(98, 196), (99, 198)]

    bucket_files = set(tmp_path.glob("copy/*.parquet"))
    ((table_name,),) = (
        set(values(spark.sql("SHOW TABLES"), "tableName")) - tables_before
    )
    spark.sql(f"DROP TABLE {table_name}")
    matched_df = lookup.IdLookup(source_df, str(tmp_path), "copy").find(ids_df)
    matched_df.explain()
    assert len(re.findall(r"- Exchange ", capsys.readouterr().out)) == 1
    assert sorted(values(matched_df)) == [(98, 196), (99, 198)]
    assert set(tmp_path.glob("copy/*.parquet")) == bucket_files
