"""Completeness, reconciliation and sanity checks to review before and after a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.indicators import TOTAL
from planledger.functions.months import label_of_month_number, month_label, month_number
from planledger.operators.kpis import monthly_totals, segment_totals, sum_measures
from planledger.operators.periods import latest_period, product_window
from planledger.operators.ranking import top_n
from planledger.reports.indicators import rounded_indicators
from planledger.schema import COLUMN_TYPES, FACT_COLUMNS

_COMPARED_MEASURES = ("vidas", "receita", "custo")


def top_segments(fact: DataFrame, *, min_lives: int = 10, count: int = 5) -> DataFrame:
    """Return the latest month's top segments by loss ratio, among those with at least `min_lives` lives."""
    eligible = segment_totals(latest_period(fact)).filter(
        F.col("total_vidas") >= min_lives
    )
    report = eligible.select(
        "produto", "ano_mes", *rounded_indicators("sinistralidade_pct")
    )
    return top_n(
        report,
        [F.desc_nulls_last("sinistralidade_pct"), F.asc_nulls_last("produto")],
        count,
    )


def contract_types(fact: DataFrame, *, count: int = 10) -> DataFrame:
    """Return the first `count` rows of the summary by month and contract type."""
    ratios = rounded_indicators("sinistralidade_pct", "receita_media_por_vida")
    report = monthly_totals(fact, "tipo").select("tipo", "ano_mes", *ratios)
    return top_n(report, [F.asc_nulls_last("ano_mes"), F.asc_nulls_last("tipo")], count)


def row_count(fact: DataFrame) -> DataFrame:
    """Return the row count as `total_linhas`."""
    return fact.agg(F.count("*").alias("total_linhas"))


def fingerprint(df: DataFrame) -> tuple[int, str]:
    """Return the row count and a checksum that is independent of row order and partitioning."""
    count, checksum = df.agg(
        F.count("*"), F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
    ).first()
    return count, f"{count}_{checksum}"


def first_months(fact: DataFrame, *, count: int = 5) -> DataFrame:
    """Return the portfolio's loss ratio for the earliest `count` months."""
    earliest = monthly_totals(fact).orderBy(F.asc_nulls_last("ano_mes")).limit(count)
    return earliest.select(
        "ano_mes", TOTAL.loss_ratio.rounded(2).alias("sinistralidade_pct")
    )


def control_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Return row counts, distinct product counts and totals per group, to reconcile with the sender's figures."""
    return sum_measures(
        fact,
        keys,
        F.count("*").alias("total_linhas"),
        F.count_distinct("produto").alias("products"),
    )


def load_summary(loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return monthly counts of loaded and quarantined rows, with lives and ratios for the loaded rows."""
    combined = loaded.withColumn("loaded", F.lit(True)).unionByName(
        quarantined.select("ano_mes"), allowMissingColumns=True
    )
    counts = (
        F.expr("count(loaded) AS loaded_rows"),
        F.expr("count_if(loaded IS NULL) AS quarantined_rows"),
    )
    return sum_measures(combined, ["ano_mes"], *counts).select(
        "ano_mes",
        "loaded_rows",
        "quarantined_rows",
        "total_vidas",
        TOTAL.loss_ratio.rounded(2).alias("sinistralidade_pct"),
        TOTAL.margin.rounded(2).alias("margem_pct"),
    )


def appended_rows_summary(fact: DataFrame, previous_max_id: int) -> DataFrame:
    """Return the monthly row count and cost appended after `previous_max_id`, with the current totals."""
    is_new = F.col("id") > previous_max_id
    return sum_measures(
        fact.select("id", "ano_mes", *_COMPARED_MEASURES),
        ["ano_mes"],
        F.count_if(~is_new).alias("rows_before"),
        F.count_if(is_new).alias("rows_added"),
        F.coalesce(F.sum(F.when(is_new, F.col("custo"))), F.lit(0)).alias(
            "custo_added"
        ),
        zero_fill=True,
    )


def find_duplicate_rows(fact: DataFrame) -> DataFrame:
    """Find rows duplicated under different ids, and how much the duplicates inflate the totals."""
    groups = fact.groupBy(*FACT_COLUMNS).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    excess_exprs = (
        f"cast({name} * (copies - 1) AS {COLUMN_TYPES['total_' + name]}) AS extra_{name}"
        for name in _COMPARED_MEASURES
    )
    return groups.filter("copies > 1").selectExpr(
        "first_id", "ano_mes", "produto", "copies", *excess_exprs
    )


def missing_product_months(fact: DataFrame) -> DataFrame:
    """Find gaps in each product's monthly series. Month-over-month alerts silently skip these gaps."""
    product_months = fact.select(
        "produto", month_number("periodo").alias("month")
    ).distinct()
    gaps = product_months.withColumn(
        "before", F.lag("month").over(product_window("month"))
    ).filter("month - before > 1")
    return gaps.select(
        "produto",
        label_of_month_number(F.col("before") + 1).alias("first_missing"),
        label_of_month_number(F.col("month") - 1).alias("last_missing"),
        F.expr("month - before - 1 AS months_missing"),
    )


def reload_differences(existing: DataFrame, extract: DataFrame) -> DataFrame:
    """Return the product-months that replacing `existing` with a cleaned, dated `extract` would add, remove or change.

    Both inputs are unioned and aggregated together, which avoids a join and lets null products match each other.
    """

    def prefix_measures(fact: DataFrame, prefix: str) -> DataFrame:
        measures = (
            F.expr(f"coalesce({name}, 0) AS {prefix}_{name}")
            for name in _COMPARED_MEASURES
        )
        return fact.select(
            "produto", month_label("periodo").alias("ano_mes"), *measures
        )

    measure_columns = [
        f"{prefix}_{name}" for name in _COMPARED_MEASURES for prefix in ("old", "new")
    ]
    combined = prefix_measures(existing, "old").unionByName(
        prefix_measures(extract, "new"), allowMissingColumns=True
    )
    totals = combined.groupBy("produto", "ano_mes").agg(
        *(F.sum(name).alias(name) for name in measure_columns)
    )
    differences = totals.filter(
        " OR ".join(f"NOT (old_{name} <=> new_{name})" for name in _COMPARED_MEASURES)
    )
    status = "CASE WHEN old_vidas IS NULL THEN 'added' WHEN new_vidas IS NULL THEN 'removed' ELSE 'changed' END"
    return differences.selectExpr(
        "produto", "ano_mes", f"{status} AS status", *measure_columns
    )
