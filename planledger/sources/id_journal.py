"""Track the origin and state of fact table ids in a journal stored with the table's staged changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.operators.id_filter import mark_candidates
from planledger.runtime import task_count_for_rows
from planledger.schema import FACT_COLUMNS, STORED_FACT_COLUMNS, ddl
from planledger.sources.monthly_table import MonthlyTable
from planledger.sources.staging import Record, StagedChanges

_ADDED_SCHEMA = f"{ddl('id', 'linha_id')}, origin string, change_no int"
_REMOVED_SCHEMA = f"{ddl(*STORED_FACT_COLUMNS)}, state string, change_no int"

_IDS_PER_TASK = 1_000_000


def _with_next_change_no(changes: StagedChanges, df: DataFrame) -> DataFrame:
    return df.withColumn("change_no", F.lit(len(changes.names())))


def added(changes: StagedChanges, df: DataFrame, origin: str) -> dict[str, DataFrame]:
    """Build the journal record for the ids that the next change adds, including `linha_id` if present."""
    ids_df = df.select(
        *(column for column in ("id", "linha_id") if column in df.columns),
        F.lit(origin).alias("origin"),
    )
    return {"added": _with_next_change_no(changes, ids_df)}


def journal_all_added(changes: StagedChanges, origin: str) -> dict[str, Record]:
    """Journal all rows of the next change as `added`, reading ids from the staged rows to avoid recomputing them."""
    return {"added": lambda staged_df: added(changes, staged_df, origin)["added"]}


def removed(changes: StagedChanges, df: DataFrame, state: str) -> dict[str, DataFrame]:
    """Build the journal record holding the full rows that the next change removes."""
    return {
        "removed": _with_next_change_no(
            changes, df.select(*STORED_FACT_COLUMNS, F.lit(state).alias("state"))
        )
    }


def replaced_ids(changes: StagedChanges) -> DataFrame:
    """Return the ids of rows replaced by an extract. Correcting one of them would double-count its values."""
    return (
        changes.records("removed", _REMOVED_SCHEMA)
        .filter("state = 'replaced'")
        .select("id")
    )


def _origin_by_id_range(additions_df: DataFrame) -> Column:
    """Infer the origin from `id`, given that each append or reload assigns one contiguous id range."""
    assigned_ids_df = additions_df.filter("origin IN ('line', 'extract')")
    origin = F.when(F.isnull("id"), "loaded")
    for _, origin_name, min_id, max_id in (
        assigned_ids_df.groupBy("change_no", "origin")
        .agg(F.min("id"), F.max("id"))
        .collect()
    ):
        origin = origin.when(F.col("id").between(min_id, max_id), origin_name)
    return origin.otherwise("loaded")


def _irregular_ids(events_df: DataFrame, inferred_origin: Column) -> DataFrame:
    """Return the ids that aren't a single live or removed row matching `inferred_origin`, excluding appended lines."""
    # Partition adjacent ids together so the shuffle data compresses better.
    ids_df = events_df.filter(inferred_origin != "line").selectExpr(
        "id div 1024 AS block", "id", "origin = 'extract' AS reloaded"
    )
    partitioned_df = ids_df.repartition(
        task_count_for_rows(events_df, _IDS_PER_TASK), "block"
    )
    counts_df = partitioned_df.groupBy("block", "id").agg(
        F.count_if(F.isnull("reloaded")).alias("held"),
        F.count("reloaded").alias("additions"),
        F.count_if("reloaded").alias("reloads"),
    )
    has_origin_mismatch = F.col("reloads") != (inferred_origin == "extract").cast("int")
    return counts_df.filter(
        F.expr("held <> 1 OR additions <> reloads") | has_origin_mismatch
    ).select("id")


def _summarize_id_events(events_df: DataFrame) -> DataFrame:
    """Return each id's origin from its first event, and its state and values from its latest event with a state."""
    summary_df = events_df.groupBy("id").agg(
        F.min_by(
            F.struct(F.expr("coalesce(origin, 'loaded') AS origin"), "linha_id"),
            "change_no",
        ).alias("first"),
        F.max_by(
            F.struct("state", *FACT_COLUMNS),
            F.when(F.isnotnull("state"), F.col("change_no")),
        ).alias("last"),
    )
    return summary_df.select("id", "first.*", "last.*")


def register(table: MonthlyTable) -> DataFrame:
    """Return one row per id in the table or its journal, with its latest stored values.

    `origin` is `correction`, `line` (with `linha_id`), `extract`, or `loaded` for an id that predates the journal.
    `state` is `live`, `deleted` by a correction, or `replaced` by a reload.

    Most ids have a single row, from the initial load or an extract, which needs no shuffle. Full rows are shuffled
    only for appended lines and for ids with additional history, which are found by an id-only scan.
    """
    changes = StagedChanges.resume(table)
    live_df = _with_next_change_no(
        changes, table.read().withColumn("state", F.lit("live"))
    )
    versions_df = live_df.unionByName(
        changes.records("removed", _REMOVED_SCHEMA), allowMissingColumns=True
    )
    additions_df = changes.records("added", _ADDED_SCHEMA)
    events_df = versions_df.unionByName(additions_df, allowMissingColumns=True)
    inferred_origin = _origin_by_id_range(additions_df)

    flagged_df = mark_candidates(events_df, _irregular_ids(events_df, inferred_origin))
    has_history = F.col("candidate") | (inferred_origin == "line")
    passthrough_df = flagged_df.filter(~has_history & F.isnotnull("state")).withColumn(
        "origin", inferred_origin
    )
    summary_df = _summarize_id_events(flagged_df.filter(has_history))
    return summary_df.unionByName(passthrough_df.select(*summary_df.columns))
