"""Restartable changes that read from and write to the same table.

An interrupted merge can't simply be rerun, because it would read partially overwritten partitions.
Each change is therefore written in full to a staging area and marked as staged before it is applied.
The next job on the table completes any pending staged change before starting its own.

A change can include journal records, such as the sent lines it ingested, which take effect as soon as it is staged.
All of this is stored in the table's `_changes` directory, which readers ignore and a full reload replaces.
"""

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.runtime import map_concurrently, empty_dataframe
from planledger.schema import ddl
from planledger.sources import storage
from planledger.sources.monthly_table import MONTH_COLUMN, MonthlyTable

_TRACKED_COLUMNS = ("linha_id", "enviado_em", "id")
_COMPACTION_PREFIX = "fold_"

# Rows to journal with a change, or a function that derives them from the staged rows to avoid recomputation.
Record = DataFrame | Callable[[DataFrame], DataFrame]


def distinct_months(df: DataFrame) -> set[str]:
    """Return the distinct months in `df`. Their cardinality is low, so they are safe to collect."""
    return {row[MONTH_COLUMN] for row in df.select(MONTH_COLUMN).distinct().collect()}


class StagedChanges:
    """Stages and applies changes to one table, and tracks the sent lines they ingested."""

    def __init__(self, table: MonthlyTable):
        self._table = table
        self._spark = table.spark
        self._folder = f"{table.location}/_changes"

    @classmethod
    def resume(cls, table: MonthlyTable) -> "StagedChanges":
        """Open `table` for changes, first completing any interrupted change."""
        table.register()
        changes = cls(table)
        for change_id in changes._marked("staged") - changes._marked("applied"):
            changes._apply(change_id, resuming=True)
        return changes

    def names(self) -> set[str]:
        """Return the names of all changes staged so far."""
        return self._marked("staged")

    def records(self, record_type: str, schema: str) -> DataFrame:
        """Read the journal records of `record_type` from all changes staged so far."""
        paths = [
            f"{self._folder}/{record_type}/{change_id}"
            for change_id in self._recorded(record_type)
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self._spark, schema)
        )

    def retire_ids(self, max_id: int) -> None:
        """Record a high-water mark so ids up to `max_id` aren't reused. Call before a change removes any of them."""
        storage.write_text(self._spark, f"{self._folder}/retired/{max_id}")

    def last_id(self) -> int:
        """Return the highest id the table has held since its last full load. New ids continue after it."""
        return max([self._table.max_id(), *map(int, self._marked("retired"))])

    def unless_taken(self, lines_df: DataFrame, join_condition: str) -> DataFrame:
        """Anti-join `lines_df` (alias `sent`) with previously ingested lines (alias `taken`) on a SQL condition."""
        ingested_df = self.records("lines", ddl(*_TRACKED_COLUMNS))
        return lines_df.alias("sent").join(
            ingested_df.alias("taken"), F.expr(join_condition), "left_anti"
        )

    def fold_taken_lines(self) -> None:
        """Compact the lines ingested so far into one directory, which supersedes the per-change directories."""
        if len(source_change_ids := self._recorded("lines")) > 1:
            change_id = _COMPACTION_PREFIX + uuid.uuid4().hex
            self.records("lines", ddl(*_TRACKED_COLUMNS)).hint(
                "rebalance"
            ).write.parquet(f"{self._folder}/lines/{change_id}")
            storage.write_text(
                self._spark,
                f"{self._folder}/lines/{change_id}/_parts.json",
                json.dumps(sorted(source_change_ids)),
            )
            for state in ("applied", "staged"):
                storage.write_text(self._spark, f"{self._folder}/{state}/{change_id}")

    def append(
        self, partitioned_df: DataFrame, *, name: str | None = None, **records: Record
    ) -> None:
        """Append rows with new ids and journal `records` by type. Idempotent for a given `name`.

        The rows may include `linha_id` for use in the journal records; it isn't written to the table.
        """
        change_id = name or uuid.uuid4().hex
        if change_id not in self.names():
            self._stage(change_id, partitioned_df, records, months=None)
            self._apply(change_id)

    def replace_months(
        self,
        partitioned_df: DataFrame,
        months: Collection[str | None],
        *,
        prefix: str = "",
        **records: Record,
    ) -> None:
        """Overwrite the `months` partitions with `partitioned_df`, in a change whose name starts with `prefix`."""
        change_id = prefix + uuid.uuid4().hex
        self._stage(change_id, partitioned_df, records, list(months))
        self._apply(change_id)

    def _marked(self, state: str) -> set[str]:
        return set(storage.list_children(self._spark, f"{self._folder}/{state}"))

    def _recorded(self, record_type: str) -> set[str]:
        """Return the changes with records of `record_type` that haven't been superseded by a compaction."""
        change_ids = self._marked(record_type) & self.names()
        manifest_paths = (
            f"{self._folder}/{record_type}/{change_id}/_parts.json"
            for change_id in change_ids
            if change_id.startswith(_COMPACTION_PREFIX)
        )
        return change_ids.difference(
            *(
                json.loads(storage.read_text(self._spark, path))
                for path in manifest_paths
            )
        )

    def _write(self, outputs: dict[str, DataFrame]) -> None:
        def write_output(name: str) -> None:
            outputs[name].write.parquet(
                f"{self._folder}/{name}", mode="overwrite", compression="zstd"
            )

        map_concurrently(self._spark, write_output, outputs)

    def _stage(
        self,
        change_id: str,
        df: DataFrame,
        records: dict[str, Record],
        months: list | None,
    ) -> None:
        records_by_path = {
            f"{record_type}/{change_id}": record
            for record_type, record in records.items()
        }
        dfs_by_path = {
            path: record
            for path, record in records_by_path.items()
            if isinstance(record, DataFrame)
        }
        self._write({"rows": df} | dfs_by_path)
        staged_df = self._spark.read.schema(df.schema).parquet(f"{self._folder}/rows")
        self._write(
            {
                path: derive(staged_df)
                for path, derive in records_by_path.items()
                if path not in dfs_by_path
            }
        )
        storage.write_text(
            self._spark, f"{self._folder}/months.json", json.dumps(months)
        )
        storage.write_text(self._spark, f"{self._folder}/staged/{change_id}")

    def _apply(self, change_id: str, resuming: bool = False) -> None:
        staged_df = self._spark.read.parquet(f"{self._folder}/rows").drop("linha_id")
        months = json.loads(
            storage.read_text(self._spark, f"{self._folder}/months.json")
        )
        if months is not None:
            self._table.replace_months(
                staged_df, emptied=set(months) - distinct_months(staged_df)
            )
        elif resuming:
            self._table.append_new_ids(staged_df)
        else:
            self._table.append(staged_df)
        storage.write_text(self._spark, f"{self._folder}/applied/{change_id}")
