"""Constraints on the typed fact table, validated per row so that invalid rows can be retained with a reason."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.evaluation import with_pushdown_barrier
from planledger.runtime import prepare_lookup_join
from planledger.schema import CALENDAR_COLUMNS, TEXT_COLUMNS, TEXT_LIMITS


class Rule(NamedTuple):
    """A column constraint: a SQL predicate that is true on violation (never null), and a message for the sender."""

    column: str
    broken_sql: str
    reason: str


def _not_null_rule(column: str) -> Rule:
    # Treat empty strings as null, because an empty month label would be stored as null.
    value_sql = f"nullif({column}, '')" if column in TEXT_LIMITS else column
    return Rule(column, f"{value_sql} IS NULL", f"{column} is missing")


def _max_length_rule(column: str) -> Rule:
    limit = TEXT_LIMITS[column]
    return Rule(
        column,
        f"coalesce(length({column}), 0) > {limit}",
        f"{column} is longer than {limit} characters",
    )


PERIOD_RULES = (_not_null_rule("periodo"),)

# Cleaning derives the other calendar fields from the period, so cleaned rows need no rules for them.
CLEANED_ROW_RULES = (*PERIOD_RULES, *map(_max_length_rule, TEXT_COLUMNS))
TABLE_RULES = (
    *map(_not_null_rule, ("id", *CALENDAR_COLUMNS)),
    *map(_max_length_rule, TEXT_LIMITS),
)


def _any_violation_sql(rules: Sequence[Rule]) -> str:
    return " OR ".join(rule.broken_sql for rule in rules)


def _filter_by_violation(
    df: DataFrame, rules: Sequence[Rule], keep_invalid: bool
) -> DataFrame:
    has_violation = F.expr(_any_violation_sql(rules))
    if any(rule.column in TEXT_COLUMNS for rule in rules):
        has_violation = with_pushdown_barrier(has_violation)
    return (
        df.withColumn("_broken", has_violation)
        .filter("_broken" if keep_invalid else "NOT _broken")
        .drop("_broken")
    )


def valid_rows(df: DataFrame, rules: Sequence[Rule] = CLEANED_ROW_RULES) -> DataFrame:
    """Return the rows that satisfy all rules."""
    return _filter_by_violation(df, rules, False)


def invalid_rows(df: DataFrame, rules: Sequence[Rule] = CLEANED_ROW_RULES) -> DataFrame:
    """Return the rows that violate any rule, with a `reason` column listing every violation."""
    reasons = (F.when(F.expr(rule.broken_sql), rule.reason) for rule in rules)
    return _filter_by_violation(df, rules, True).withColumn(
        "reason", F.concat_ws("; ", *reasons)
    )


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return each duplicated non-null `id` with its row count as `copies`."""
    return (
        df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def split_duplicate_ids(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by unique and duplicate id, adding a `reason` to the duplicates. Only the id column is aggregated."""
    duplicate_ids = prepare_lookup_join(find_duplicate_ids(df).select("id"))
    unique_df, duplicate_df = (
        df.join(duplicate_ids, "id", join_type)
        for join_type in ("left_anti", "left_semi")
    )
    return unique_df, duplicate_df.withColumn("reason", F.lit("id is repeated"))


def build_validation_report(
    invalid_df: DataFrame, rows_checked: int, rules: Sequence[Rule] = CLEANED_ROW_RULES
) -> DataFrame:
    """Return one row per rule with its violation count in `invalid_df` and whether the checked rows may be loaded."""
    counts = (
        F.expr(
            f"struct('{rule.column}' AS rule, count_if({rule.broken_sql}) AS violations)"
        )
        for rule in rules
    )
    summary_df = invalid_df.agg(
        F.array(*counts).alias("counts"), F.expr("count(*) = 0 AS load_allowed")
    )
    return summary_df.select(
        F.inline("counts"),
        F.lit(rows_checked).cast("bigint").alias("rows_checked"),
        "load_allowed",
    )
