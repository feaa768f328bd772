"""Data quality checks that list fact table issues affecting the reports, so senders and operators can fix them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.months import month_label
from planledger.functions.text import (
    fold_accents_and_whitespace,
    is_present,
    normalized,
)
from planledger.operators.cleaning import is_inactive
from planledger.operators.constraints import TABLE_RULES, find_duplicate_ids
from planledger.operators.kpis import MAIN_TOTALS, sum_measures
from planledger.runtime import checkpoint, prepare_lookup_join
from planledger.schema import TEXT_COLUMNS

_ANOMALIES = {
    "missing_measure": "vidas IS NULL OR receita IS NULL OR custo IS NULL OR usuarios IS NULL OR procedimentos IS NULL",
    "negative_measure": "least(vidas, receita, custo, usuarios, procedimentos) < 0",
    "more_users_than_lives": "usuarios > vidas",
    "cost_without_revenue": "custo > 0 AND coalesce(receita, 0) = 0",
    "cost_without_lives": "custo > 0 AND coalesce(vidas, 0) = 0",
}


def _find_mode_mismatches(
    totals: DataFrame, group_key: str, value_column: str
) -> DataFrame:
    """Return rows of the checkpointed `totals` that differ from their group's mode, added as `usual_<value_column>`."""
    mode_column = f"usual_{value_column}"
    modes = totals.groupBy(group_key).agg(
        F.expr(
            f"min_by({value_column}, struct(-total_linhas, {value_column})) AS {mode_column}"
        )
    )
    return totals.join(prepare_lookup_join(modes), group_key).filter(
        f"{value_column} <> {mode_column}"
    )


def spelling_variants(fact: DataFrame, column: str = "produto") -> DataFrame:
    """Find a name's less frequent accent or whitespace variants, which split its totals and time series."""
    spellings = sum_measures(
        fact.filter(f"{column} IS NOT NULL"),
        [column],
        F.count("*").alias("total_linhas"),
    )
    variants = _find_mode_mismatches(
        checkpoint(spellings.withColumn("folded", fold_accents_and_whitespace(column))),
        "folded",
        column,
    )
    return variants.select(column, f"usual_{column}", "total_linhas", *MAIN_TOTALS)


def region_mismatches(fact: DataFrame) -> DataFrame:
    """Summarize rows whose region differs from their state's most frequent one, which distorts regional reports.

    Rows with a missing state or region, however it is represented, do not count as mismatches.
    """
    totals = sum_measures(fact, ["uf", "regiao"], F.count("*").alias("total_linhas"))
    state_regions = checkpoint(totals).filter(is_present("uf") & is_present("regiao"))
    return _find_mode_mismatches(state_regions, "uf", "regiao").select(
        "uf", "regiao", "usual_regiao", "total_linhas", *MAIN_TOTALS
    )


def measure_anomalies(fact: DataFrame) -> DataFrame:
    """Count rows with missing, negative or inconsistent measures per month."""
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _ANOMALIES.items()
    )
    return fact.groupBy("ano_mes").agg(F.count("*").alias("total_linhas"), *counts)


def fact_integrity(fact: DataFrame) -> DataFrame:
    """Count the rows that violate each table constraint or cleaning rule.

    Parquet enforces neither primary key nor NOT NULL constraints, so this check is needed when other tools also
    write to the table. The result has one row per `flaw`; for a valid table, `violations` is 0 in every row.
    """
    calendar_exprs = {
        "ano": F.year("periodo"),
        "mes": F.month("periodo"),
        "ano_mes": month_label("periodo"),
    }
    violation_conditions = {
        **{
            rule.reason: F.expr(rule.broken_sql)
            for rule in TABLE_RULES
            if rule.column in fact.columns
        },
        **{
            f"{name} disagrees with periodo": F.col(name) != expected
            for name, expected in calendar_exprs.items()
        },
        **{
            f"{name} is not stripped and upper-case": F.col(name) != normalized(name)
            for name in TEXT_COLUMNS
        },
        "receita and custo are both 0": is_inactive(),
    }
    counts = fact.agg(
        *(
            F.count_if(condition).alias(reason)
            for reason, condition in violation_conditions.items()
        )
    )
    report = counts.unpivot([], None, "flaw", "violations")
    if "id" not in fact.columns:
        return report
    return report.union(
        find_duplicate_ids(fact).selectExpr(
            "'id is repeated'", "coalesce(sum(copies), 0)"
        )
    )
