import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from planledger.functions.months import month_label
from planledger.plans import publishing
from planledger.reports.archive import summarize_records
from planledger.sources.json_datasets import read_archive
from planledger.sources.tables import read_sheet
from tests.builders import row, sheet_df
from tests.compare import values


def stored_records(snapshot_dir: Path) -> dict[str, list]:
    def read_records(dataset_dir: Path) -> list:
        lines = (
            line
            for part_file in dataset_dir.glob("part-*")
            for line in part_file.read_bytes().splitlines()
        )
        return sorted(
            (list(json.loads(line).items()) for line in lines),
            key=lambda fields: fields[0],
        )

    return {
        dataset_dir.name: read_records(dataset_dir)
        for dataset_dir in snapshot_dir.glob("dataset=*")
    }


def test_snapshot_matches_dashboard_as_of_its_month(spark, awkward_dir, tmp_path):
    df = read_sheet(spark, awkward_dir)
    snapshots = sorted(
        Path(publishing.archive_dashboard(df, "sheet", str(tmp_path))).glob(
            "snapshot=*"
        )
    )
    for snapshot in (snapshots[0], snapshots[len(snapshots) // 2], snapshots[-1]):
        as_of_df = df.filter(
            month_label("periodo") <= F.lit(snapshot.name.removeprefix("snapshot="))
        )
        expected = stored_records(
            Path(publishing.export_dashboard(as_of_df, "sheet", str(tmp_path)))
        )
        assert stored_records(snapshot) == expected and len(expected) == 10


def test_read_archive_accepts_empty_dataset_and_raises_on_missing_dataset(
    spark, tmp_path
):
    archive_dir = publishing.archive_dashboard(
        sheet_df(spark, row("a"), row("a", "2024-02", custo=1200)), "x", str(tmp_path)
    )
    alerts_df = (
        summarize_records(read_archive(spark, archive_dir))
        .filter("dataset = 'costAlerts'")
        .drop("dataset")
    )
    assert sorted(values(alerts_df)) == [
        ("2024-01", 0, *[None] * 5),
        ("2024-02", 1, "A", "2024-02", 50, 120.0, 50.0),
    ]

    shutil.rmtree(Path(archive_dir) / "snapshot=2024-01" / "dataset=costAlerts")
    with pytest.raises(FileNotFoundError, match="costAlerts"):
        read_archive(spark, archive_dir)
