"""Cohort analysis of market performance by entry month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planledger.functions.indicators import Indicators
from planledger.functions.months import label_of_month_number, month_number
from planledger.functions.ratio import Ratio
from planledger.operators.kpis import MAIN_TOTALS, sum_measures
from planledger.operators.periods import calendar_totals
from planledger.schema import MISSING_TEXT

MARKET = ("produto", "uf", "cidade")


def _cohort_monthly_totals(fact: DataFrame) -> DataFrame:
    """Aggregate totals and active `markets` by month and cohort (`entered`, a market's first month with lives)."""
    valid = fact.filter(
        " AND ".join(f"{name} NOT IN ('', '{MISSING_TEXT}')" for name in MARKET)
    )
    entry_month = F.min(F.when(F.col("total_vidas") > 0, F.col("month"))).over(
        Window.partitionBy(*MARKET)
    )
    since_entry = (
        calendar_totals(valid, *MARKET)
        .withColumn("entered", entry_month)
        .filter("month >= entered")
    )
    return sum_measures(
        since_entry,
        ["entered", "month"],
        F.expr("count_if(total_vidas > 0) AS markets"),
    )


def entry_cohort_performance(fact: DataFrame) -> DataFrame:
    """Return one row per cohort and calendar month, from entry to the table's latest month, zero-filling gaps.

    A market is a product in a city. `lives_index` is the cohort's lives as a percentage of its lives at entry, and
    `cumulative_pct` is its cumulative loss ratio. `opening` flags the cohort of the table's first month, whose
    markets may predate the data.
    """
    first_month, last_month = (
        fact.agg(month_number(agg_fn("periodo"))).scalar() for agg_fn in (F.min, F.max)
    )
    window = Window.partitionBy("entered").orderBy("month")
    spans = _cohort_monthly_totals(fact).withColumn(
        "until", F.coalesce(F.lead("month").over(window) - 1, last_month)
    )
    gap_filled = spans.withColumn(
        "shown", F.explode(F.sequence("month", "until"))
    ).selectExpr(
        "entered",
        "shown AS month",
        *(
            f"if(shown = month, {name}, 0) AS {name}"
            for name in ("markets", *MAIN_TOTALS)
        ),
    )
    running_totals = gap_filled.withColumns(
        {
            "entry_vidas": F.first("total_vidas").over(window),
            "running_receita": F.sum("total_receita").over(window),
            "running_custo": F.sum("total_custo").over(window),
        }
    )
    return running_totals.select(
        label_of_month_number("entered").alias("cohort"),
        label_of_month_number("month").alias("ano_mes"),
        F.expr("month - entered AS age"),
        (F.col("entered") == first_month).alias("opening"),
        "markets",
        *MAIN_TOTALS,
        Ratio("total_vidas", "entry_vidas").percent().value().alias("lives_index"),
        Indicators("running_").loss_ratio.value().alias("cumulative_pct"),
    )
