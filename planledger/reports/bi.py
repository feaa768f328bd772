"""Datasets for the BI charts. Undefined ratios stay null and sort first so that they are easy to spot."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.indicators import COST_CHANGE, TOTAL
from planledger.functions.ratio import Ratio
from planledger.operators.kpis import (
    TOTALS,
    MonthlyGrains,
    is_deficit,
    monthly_totals,
    with_indicators,
)
from planledger.operators.periods import is_cost_spike, latest_period, with_previous
from planledger.operators.ranking import top_n, with_position
from planledger.thresholds import COST_RISE_PCT, MIN_LIVES

TOP_PRODUCTS = 12
CHARTS = range(1, 9)


def _loss_ratio() -> Column:
    return TOTAL.loss_ratio.rounded(2).alias("sinistralidade_pct")


def _margin() -> Column:
    return TOTAL.margin.rounded(2).alias("margem_pct")


def _loss_ratio_order(tiebreaker: str) -> list[Column]:
    return [F.desc_nulls_first("sinistralidade_pct"), F.asc_nulls_last(tiebreaker)]


def _top_products_by_loss_ratio(
    products: DataFrame, min_lives: int, count: int
) -> DataFrame:
    eligible = products.filter(F.col("total_vidas") >= min_lives)
    return top_n(
        eligible.select("*", _loss_ratio()), _loss_ratio_order("produto"), count
    )


def monthly_evolution(df: DataFrame) -> DataFrame:
    """Return the portfolio's loss ratio and margin by month."""
    months = monthly_totals(df).select(
        F.col("ano_mes").alias("competencia"), _loss_ratio(), _margin()
    )
    return months.orderBy(F.asc_nulls_last("competencia"))


def top_products(
    df: DataFrame, *, min_lives: int = MIN_LIVES, count: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the latest month's top products by loss ratio, among those with at least `min_lives` lives."""
    ranked = _top_products_by_loss_ratio(
        monthly_totals(latest_period(df), "produto"), min_lives, count
    )
    return ranked.select(
        "position", "produto", F.col("total_vidas").alias("vidas"), "sinistralidade_pct"
    )


def regional_latest(df: DataFrame) -> DataFrame:
    """Rank regions by loss ratio in the latest month."""
    regions = monthly_totals(latest_period(df), "regiao")
    report = regions.select(
        "regiao", F.col("total_vidas").alias("vidas"), _loss_ratio(), _margin()
    )
    return with_position(report.orderBy(*_loss_ratio_order("regiao"))).withColumn(
        "position", F.expr("int(position)")
    )


def _select_chart_points(
    chart_id: int, totals: DataFrame, label_column: str | None, metric: Ratio
) -> DataFrame:
    label = F.col(label_column) if label_column else F.lit(None).cast("string")
    point_columns = (
        F.lit(chart_id).alias("chart"),
        "ano_mes",
        label.alias("label"),
        metric.value().alias("value"),
    )
    return totals.select(*point_columns, *TOTALS)


def chart_points(
    grains: MonthlyGrains,
    *,
    rise_pct: float = COST_RISE_PCT,
    min_lives: int = MIN_LIVES
) -> DataFrame:
    """Return the data points for all eight charts, each with its plotted `value`, totals and five indicators.

    Charts: 1 latest-month portfolio, 2 portfolio trend, 3 cost per life by contract type, 4 top products by loss
    ratio with at least `min_lives` lives, 5 regions, 6 loss-making products, 7 cost spikes in any month,
    8 low-volume products.
    """
    latest = grains.latest()
    chart_specs = [
        (latest.portfolio, None, TOTAL.loss_ratio),
        (grains.portfolio, None, TOTAL.loss_ratio),
        (latest.contracts, "tipo", TOTAL.cost_per_life),
        (
            _top_products_by_loss_ratio(latest.products, min_lives, TOP_PRODUCTS),
            "produto",
            TOTAL.loss_ratio,
        ),
        (latest.regions, "regiao", TOTAL.loss_ratio),
        (latest.products.filter(is_deficit()), "produto", TOTAL.loss_ratio),
        (
            with_previous(grains.products).filter(is_cost_spike(rise_pct, min_lives)),
            "produto",
            COST_CHANGE,
        ),
        (
            latest.products.filter(F.col("total_vidas") < min_lives),
            "produto",
            TOTAL.loss_ratio,
        ),
    ]
    points = (
        _select_chart_points(chart_id, *spec)
        for chart_id, spec in zip(CHARTS, chart_specs, strict=True)
    )
    return with_indicators(reduce(DataFrame.unionByName, points))
