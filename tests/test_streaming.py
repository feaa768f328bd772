"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

import os
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from planledger.queries import streams_sql
from planledger.sources.tables import read_fact
from planledger.streaming import ingest, lookup, sinks, summaries
from planledger.streaming.runner import stream_sent_lines, stream_workbooks
from planledger.streaming.sinks import read_summary
from tests.builders import fact, sent_line, lines_table, row, write_files
from tests.compare import assert_matches_sql, values
from tests.workbook_writer import build_workbook


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class FileStreamSource:
    """A streaming source directory that receives submitted lines as one Parquet file per delivery."""

    def __init__(self, spark, source_dir: Path):
        self.spark, self.folder = spark, source_dir
        source_dir.mkdir()

    def deliver(self, table):
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return self.stream()

    def stream(self):
        return stream_sent_lines(self.spark, str(self.folder), files_per_batch=1)


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "feed")


@pytest.mark.parametrize(
    ("job", "needs_fact", "sql"),
    [
        pytest.param(
            ingest.ingest_new_lines, False, streams_sql.STREAM_FACT_INGEST, id="ingest"
        ),
        pytest.param(
            summaries.regional_kpis,
            False,
            streams_sql.STREAM_REGIONAL_KPIS,
            id="regions",
        ),
        pytest.param(
            summaries.arrival_monitor,
            False,
            streams_sql.STREAM_ARRIVAL_MONITOR,
            id="arrivals",
        ),
        pytest.param(
            summaries.cost_alerts, True, streams_sql.STREAM_COST_ALERTS, id="alerts"
        ),
        pytest.param(
            summaries.corrected_totals,
            True,
            streams_sql.STREAM_CORRECTED_TOTALS,
            id="corrections",
        ),
    ],
)
def test_stream_matches_batch_query_after_restart_and_replay(
    spark, awkward_dir, feed, tmp_path, job, needs_fact, sql
):
    lines = pq.read_table(f"{awkward_dir}/remessas.parquet")
    extra_args = [read_fact(spark, awkward_dir)] if needs_fact else []
    output_dir = tmp_path / "out"

    feed.deliver(lines[:200])
    job(feed.deliver(lines[200:400]), *extra_args, str(output_dir)).result()
    delete_last_commit(output_dir)
    feed.deliver(lines[400:745])
    assert_matches_sql(
        job(feed.deliver(lines[745:]), *extra_args, str(output_dir)).result(),
        awkward_dir,
        sql,
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            summaries.cost_alerts, streams_sql.STREAM_COST_ALERTS, id="alerts"
        ),
        pytest.param(
            summaries.corrected_totals,
            streams_sql.STREAM_CORRECTED_TOTALS,
            id="corrections",
        ),
    ],
)
def test_stream_matches_batch_query_with_many_partitions_and_no_broadcast(
    spark, awkward_dir, feed, tmp_path, monkeypatch, job, sql
):
    monkeypatch.setattr(sinks, "ROWS_PER_PART", 100)
    monkeypatch.setattr(lookup, "RANGE_BITS", 4)
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    lines = pq.read_table(f"{awkward_dir}/remessas.parquet")
    fact_df = read_fact(spark, awkward_dir)

    feed.deliver(lines[:250])
    job(feed.deliver(lines[250:500]), fact_df, str(tmp_path / "out")).result()
    delete_last_commit(tmp_path / "out")
    assert_matches_sql(
        job(feed.deliver(lines[500:]), fact_df, str(tmp_path / "out")).result(),
        awkward_dir,
        sql,
    )


@pytest.mark.parametrize("job", [ingest.ingest_new_lines, summaries.regional_kpis])
def test_job_with_missing_checkpoint_fails_without_modifying_output(
    feed, tmp_path, job
):
    feed.deliver(lines_table([sent_line(1, row())]))
    completed_job = job(
        feed.deliver(lines_table([sent_line(2, row())])), str(tmp_path / "out")
    )
    rows_before = values(completed_job.result())

    shutil.rmtree(tmp_path / "out" / "progress")
    with pytest.raises(StreamingQueryException, match="already past batch 0"):
        job(feed.stream(), str(tmp_path / "out")).result()
    assert sorted(values(completed_job.read())) == sorted(rows_before)


def test_cost_alert_is_raised_updated_and_cleared(spark, feed, tmp_path):
    history_df = fact(
        spark,
        row("A", "2024-01", 100, custo=1000),
        row(None, "2024-01", custo=100),
        row(None, "2024-02", custo=200),
    )

    def run_cost_alerts(line: dict) -> dict:
        job = summaries.cost_alerts(
            feed.deliver(lines_table([line])), history_df, str(tmp_path / "out")
        )
        return {
            product: round(change_pct)
            for product, change_pct in values(job.result(), "produto", "variacao_pct")
        }

    assert run_cost_alerts(sent_line(1, row("a", "2024-02", 100, custo=1500))) == {
        "A": 50,
        None: 100,
    }
    assert run_cost_alerts(sent_line(2, row("a", "2024-01", None, None, 250))) == {
        "A": 20,
        None: 100,
    }
    assert run_cost_alerts(sent_line(3, row("a", "2024-01", None, None, 250))) == {
        None: 100
    }


def test_late_arriving_correction_does_not_overwrite_newer_one(spark, feed, tmp_path):
    history_df = fact(spark, row(vidas=10))

    def apply_correction(line: dict) -> list[tuple]:
        job = summaries.corrected_totals(
            feed.deliver(lines_table([line])), history_df, str(tmp_path / "out")
        )
        return values(job.result(), "ano_mes", "total_linhas", "total_vidas")

    assert apply_correction(
        sent_line(1, row("a", "2024-02", 20), replaces=1, sent="2024-06-02 00:00")
    ) == [("2024-02", 1, 20)]
    assert apply_correction(
        sent_line(2, row("a", "2024-03", 30), replaces=1, sent="2024-06-01 00:00")
    ) == [("2024-02", 1, 20)]
    assert (
        apply_correction(
            sent_line(3, row(receita=0, custo=0), replaces=1, sent="2024-06-04 00:00")
        )
        == []
    )
    assert (
        apply_correction(
            sent_line(4, row("a", "2024-03", 30), replaces=1, sent="2024-06-03 00:00")
        )
        == []
    )


def test_invalid_lines_are_quarantined_once(spark, feed, tmp_path):
    lines = lines_table([sent_line(1, row()), sent_line(2, row(uf="xyz"))])
    feed.deliver(lines)
    assert values(
        ingest.ingest_new_lines(feed.deliver(lines), str(tmp_path / "out")).result(),
        "linha_id",
    ) == [(1,)]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert values(quarantine_df, "linha_id", "reason") == [
        (2, "uf is longer than 2 characters")
    ]


def test_heavily_duplicated_line_is_deduplicated_before_state_store(feed, tmp_path):
    lines = lines_table([sent_line(1, row())] * 20_000 + [sent_line(2, row())])
    job = ingest.ingest_new_lines(feed.deliver(lines), str(tmp_path / "out"))
    assert sorted(values(job.result(), "linha_id")) == [(1,), (2,)]
    assert (
        job.query.lastProgress.stateOperators[0].customMetrics[
            "numDroppedDuplicateRows"
        ]
        < 10
    )


def test_running_job_processes_lines_as_they_arrive(spark, feed, tmp_path):
    job = summaries.regional_kpis(
        feed.stream(), str(tmp_path / "out"), every="100 milliseconds"
    )
    try:
        assert job.read().collect() == []
        for line_id in (1, 2):
            feed.deliver(lines_table([sent_line(line_id, row(vidas=10))]))
            job.query.processAllAvailable()
            assert values(job.read(), "total_vidas") == [(10 * line_id,)]
            assert values(
                read_summary(spark.newSession(), str(tmp_path / "out"))
            ) == values(job.read())
    finally:
        job.query.stop()


def test_workbooks_load_exactly_once_and_invalid_workbook_does_not_fail_stream(
    spark, tmp_path
):
    workbook_bytes = build_workbook(
        [row("a"), row("undated", None), row("idle", receita=0, custo=0)]
    )
    output_dir = tmp_path / "out"

    def ingest_files(files: dict[str, bytes]):
        stream_df = stream_workbooks(
            spark, write_files(tmp_path / "in", files), files_per_batch=1
        )
        return ingest.ingest_workbooks(stream_df, str(output_dir)).result()

    ingest_files(
        {"first.xlsx": workbook_bytes, "faulty.xlsx": build_workbook([row(vidas="x")])}
    )
    delete_last_commit(output_dir)
    result_df = ingest_files({"first cópia.xlsx": workbook_bytes})

    file_names = ("first cópia.xlsx", "first.xlsx")
    assert sorted(values(result_df, "arquivo", "produto")) == [
        (name, product) for name in file_names for product in ("A", "UNDATED")
    ]
    assert values(
        spark.read.parquet(str(output_dir / "quarantine")), "arquivo", "status"
    ) == [("faulty.xlsx", "bad_cell")]


def backdate_file(path: Path) -> None:
    """Backdate a file by one year to simulate a move or sync that preserves its modification time."""
    one_year_ago = time.time() - 365 * 86_400
    os.utime(path, (one_year_ago, one_year_ago))


def test_lines_file_with_old_modification_time_loads_exactly_once(feed, tmp_path):
    ingest.ingest_new_lines(
        feed.deliver(lines_table([sent_line(1, row())])), str(tmp_path / "out")
    ).result()
    feed.deliver(lines_table([sent_line(2, row())]))
    backdate_file(feed.folder / "1.parquet")
    for _ in range(2):
        result_df = ingest.ingest_new_lines(
            feed.stream(), str(tmp_path / "out")
        ).result()
        assert sorted(values(result_df, "linha_id")) == [(1,), (2,)]


def test_every_incoming_workbook_is_loaded_or_quarantined_once(spark, tmp_path):
    def run_ingest():
        return ingest.ingest_workbooks(
            stream_workbooks(spark, str(tmp_path / "in")), str(tmp_path / "out")
        ).result()

    write_files(
        tmp_path / "in",
        {"new.xlsx": build_workbook([row()]), "_hidden.xlsx": build_workbook([row()])},
    )
    run_ingest()
    write_files(tmp_path / "in", {"empty.xlsx": b""})
    run_ingest()
    write_files(tmp_path / "in", {"old.xlsx": build_workbook([row()])})
    backdate_file(tmp_path / "in" / "old.xlsx")
    assert sorted(values(run_ingest(), "arquivo")) == [("new.xlsx",), ("old.xlsx",)]
    assert sorted(
        values(
            spark.read.parquet(str(tmp_path / "out" / "quarantine")),
            "batch",
            "arquivo",
            "status",
        )
    ) == [
        (0, "_hidden.xlsx", "hidden_name"),
        (1, "empty.xlsx", "unreadable"),
    ]
