"""Build the version history (SCD Type 2) of each fact row from submitted corrections.

Events are sorted with range partitioning and joined to adjacent events by position, so an id with many corrections
is distributed across tasks. Uncorrected rows are never sorted.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.operators.cleaning import is_inactive
from planledger.operators.ranking import with_position, with_running_total
from planledger.runtime import checkpoint, prepare_lookup_join
from planledger.schema import FACT_COLUMNS, SHEET_COLUMNS, STORED_FACT_COLUMNS

VERSION_COLUMNS = ("id", "version", "valid_from", "valid_to", "linha_id", *FACT_COLUMNS)


def _build_version_events(valid_corrections: DataFrame) -> DataFrame:
    """Keep the line with the highest `linha_id` per id and submission time, and flag whether it `opens` a version."""
    payload = F.struct("linha_id", *FACT_COLUMNS, (~is_inactive()).alias("opens"))
    grouped = valid_corrections.groupBy("id", F.col("enviado_em").alias("valid_from"))
    return grouped.agg(F.max_by(payload, "linha_id").alias("line")).select(
        "id", "valid_from", "line.*"
    )


def _drop_unchanged_events(events: DataFrame) -> DataFrame:
    """Return, in order, the events that change an id's content. A deleted id has null content."""
    sorted_events = with_position(events.orderBy("id", F.asc_nulls_first("valid_from")))
    content = F.when(F.col("opens"), F.struct(*SHEET_COLUMNS))
    previous = sorted_events.select(
        "id", (F.col("position") + 1).alias("position"), content.alias("previous")
    )
    changes = sorted_events.join(previous, ["id", "position"], "left").filter(
        ~content.eqNullSafe(F.col("previous"))
    )
    return checkpoint(changes.drop("previous")).orderBy("position").drop("position")


def build_row_versions(fact: DataFrame, valid_corrections: DataFrame) -> DataFrame:
    """Return one row per version of each id, numbered from 1, with its `valid_from` and `valid_to` timestamps.

    Each `fact` row is version 1, with a null `valid_from`. An inactive correction only closes the current version,
    one with unchanged content is a no-op, and any other closes the current version and opens the next.
    """
    correction_events = checkpoint(_build_version_events(valid_corrections))
    corrected_ids = prepare_lookup_join(correction_events.select("id").distinct())
    initial_events = fact.withColumn("opens", F.lit(True))
    events = correction_events.unionByName(
        initial_events.join(corrected_ids, "id", "left_semi"), allowMissingColumns=True
    )
    changes = checkpoint(
        with_running_total(
            _drop_unchanged_events(events).withColumn("opens", F.expr("int(opens)")),
            "opens",
        )
    )

    end_times = changes.selectExpr(
        "id", "position - 1 AS position", "valid_from AS valid_to"
    )
    version_offsets = prepare_lookup_join(
        changes.groupBy("id").agg(F.min("running_total").alias("first"))
    )
    intervals = (
        changes.filter("opens = 1")
        .join(end_times, ["id", "position"], "left")
        .join(version_offsets, "id")
    )
    versions = intervals.withColumn("version", F.expr("int(running_total - first + 1)"))
    uncorrected_rows = fact.join(corrected_ids, "id", "left_anti").withColumn(
        "version", F.lit(1)
    )
    return versions.unionByName(uncorrected_rows, allowMissingColumns=True).select(
        *VERSION_COLUMNS
    )


def find_overlapping_versions(versions: DataFrame) -> DataFrame:
    """Return versions whose validity interval is empty, inverted or starts before the id's previous version ends."""
    previous = versions.selectExpr(
        "id", "version + 1 AS version", "valid_to AS previous_end"
    )
    joined = versions.join(
        previous.filter("previous_end IS NOT NULL"), ["id", "version"], "left"
    )
    return joined.filter(
        "valid_from >= valid_to OR (version > 1 AND NOT coalesce(previous_end <= valid_from, false))"
    )


def get_fact_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the fact table at `as_of`, including corrections submitted at exactly that time."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.col("valid_from") <= as_of_ts
    has_ended = F.col("valid_to") <= as_of_ts
    is_effective = (F.isnull("valid_from") | has_started) & (
        F.isnull("valid_to") | ~has_ended
    )
    return versions.filter(is_effective).select(*STORED_FACT_COLUMNS)
