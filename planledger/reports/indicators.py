"""Indicator reports across all months.

Undefined ratios stay null. Filters use exact values while sorting uses the rounded display values,
so a loss ratio of 100.04 counts as a deficit even though it displays as 100.0. Segment reports include only
product and month from the segment key, so that pair is not unique.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planledger.functions.indicators import COST_CHANGE, LIVES_GROWTH, PREVIOUS, TOTAL
from planledger.operators.kpis import MAIN_TOTALS, is_deficit, monthly_totals
from planledger.operators.periods import product_calendar, with_previous
from planledger.thresholds import COST_RISE_PCT, HIGH_LOSS_PCT, MIN_LIVES

# Decimal places displayed for each indicator.
_DECIMAL_PLACES = {
    "receita_media_por_vida": 2,
    "custo_medio_por_vida": 2,
    "sinistralidade_pct": 1,
    "margem_operacional_pct": 1,
    "frequencia_utilizacao": 4,
}


def rounded_indicators(*indicators: str) -> list[Column]:
    """Return the named indicator columns, computed from totals and rounded to their display precision."""
    return [
        TOTAL.by_column()[name].rounded(_DECIMAL_PLACES[name]).alias(name)
        for name in indicators
    ]


def _loss_ratio_order(*tiebreakers: str) -> list[Column]:
    return [
        F.desc_nulls_last("sinistralidade_pct"),
        *map(F.asc_nulls_last, tiebreakers),
    ]


def base_indicators(segments: DataFrame) -> DataFrame:
    """Return lives and all five indicators for every segment."""
    report = segments.select(
        "ano_mes", "produto", "total_vidas", *rounded_indicators(*_DECIMAL_PLACES)
    )
    return report.orderBy("ano_mes", *_loss_ratio_order("produto"))


def low_volume_segments(
    segments: DataFrame, *, min_lives: int = MIN_LIVES
) -> DataFrame:
    """Return segments with too few lives for a reliable loss ratio, smallest first."""
    low_volume = segments.filter(F.col("total_vidas") < min_lives).filter(
        TOTAL.loss_ratio.value().isNotNull()
    )
    report = low_volume.select(
        "produto", "ano_mes", "total_vidas", *rounded_indicators("sinistralidade_pct")
    )
    return report.orderBy("total_vidas", *_loss_ratio_order("ano_mes", "produto"))


def deficit_segments(segments: DataFrame) -> DataFrame:
    """Return loss-making segments, highest loss ratio first."""
    ratios = rounded_indicators("sinistralidade_pct", "margem_operacional_pct")
    report = segments.filter(is_deficit()).select(
        "produto", "ano_mes", *MAIN_TOTALS, *ratios
    )
    return report.orderBy(*_loss_ratio_order("ano_mes", "produto"))


def regional_performance(df: DataFrame) -> DataFrame:
    """Rank regions by loss ratio within each month. Accepts fact rows or segments."""
    ratios = [
        *rounded_indicators("sinistralidade_pct"),
        TOTAL.margin.rounded(1).alias("margem_pct"),
    ]
    report = monthly_totals(df, "regiao").select(
        "regiao", "ano_mes", *MAIN_TOTALS, *ratios
    )
    return report.orderBy("ano_mes", *_loss_ratio_order("regiao"))


def contract_comparison(df: DataFrame) -> DataFrame:
    """Compare group and individual contracts by month. Accepts fact rows or segments."""
    ratios = rounded_indicators(
        "receita_media_por_vida",
        "custo_medio_por_vida",
        "sinistralidade_pct",
        "frequencia_utilizacao",
    )
    report = monthly_totals(df, "tipo").select(
        "tipo", "ano_mes", "total_vidas", *ratios
    )
    return report.orderBy("ano_mes", F.asc_nulls_last("tipo"))


def _product_financials(
    fact: DataFrame, keys: tuple[str, str], loss_ratio: Column
) -> DataFrame:
    return product_calendar(fact, zero_fill=False).select(
        *keys,
        F.col("total_receita").alias("receita_total"),
        F.col("total_custo").alias("custo_total"),
        loss_ratio.alias("sinistralidade_pct"),
    )


def product_loss_ratio(fact: DataFrame) -> DataFrame:
    """Build the main report: unrounded loss ratio by `periodo` month and product, highest first within each month."""
    report = _product_financials(
        fact, ("ano_mes", "produto"), TOTAL.loss_ratio.of_cents()
    )
    return report.orderBy("ano_mes", *_loss_ratio_order("produto"))


def product_loss_ratio_rounded(fact: DataFrame) -> DataFrame:
    """Build the published version of `product_loss_ratio`: two decimal places, sorted by month and product."""
    report = _product_financials(
        fact, ("produto", "ano_mes"), TOTAL.loss_ratio.rounded(2)
    )
    return report.orderBy("ano_mes", F.asc_nulls_last("produto"))


def _repartition_and_sort(df: DataFrame, *order: Column | str) -> DataFrame:
    """Rebalance and sort the small, filtered output of a window function.

    A global sort reads its input twice, first to sample it. Shuffling these few rows is cheaper than recomputing the window.
    """
    return df.hint("rebalance", "produto", "ano_mes").orderBy(*order)


def cost_increases(df: DataFrame, *, rise_pct: float = COST_RISE_PCT) -> DataFrame:
    """Return every product-month whose cost per life rose by more than `rise_pct`, with no minimum number of lives."""
    increases = with_previous(monthly_totals(df, "produto")).filter(
        COST_CHANGE.exceeds(rise_pct)
    )
    report = increases.select(
        "produto",
        "ano_mes",
        TOTAL.cost_per_life.rounded(2).alias("custo_por_vida"),
        PREVIOUS.cost_per_life.rounded(2).alias("custo_mes_anterior"),
        COST_CHANGE.rounded(1).alias("variacao_pct"),
    )
    return _repartition_and_sort(
        report, F.desc("variacao_pct"), "ano_mes", F.asc_nulls_last("produto")
    )


def _with_preceding_lives(segments: DataFrame, predicate: Column) -> DataFrame:
    """Return segments matching `predicate`, with `previous_vidas` lagged per product in month and key order.

    The lag runs in two stages to avoid processing all of a product's segments in one task. It is computed within
    each product-month, then each month's first segment takes its value from the previous month's last segment.
    """
    month_window = Window.partitionBy("produto", "ano_mes").orderBy(
        *map(F.asc_nulls_last, ("tipo", "vertical", "regiao", "uf", "ano", "mes"))
    )
    full_month_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = segments.withColumns(
        {
            "opens_month": F.row_number().over(month_window) == 1,
            "lives_before": F.lag("total_vidas").over(month_window),
            "closing_lives": F.last("total_vidas").over(full_month_window),
        }
    )
    # Each month's first segment goes to one window partition per product; the rest stay partitioned by month.
    month_partition_key = F.when(~F.col("opens_month"), F.col("ano_mes"))
    cross_month_window = Window.partitionBy(
        "produto", "opens_month", month_partition_key
    ).orderBy(F.asc_nulls_last("ano_mes"))
    cross_month_lag = F.when(
        F.col("opens_month"), F.lag("closing_lives").over(cross_month_window)
    )
    candidates = lagged.filter(F.col("opens_month") | predicate)
    return candidates.withColumn(
        "previous_vidas", cross_month_lag.otherwise(F.col("lives_before"))
    ).filter(predicate)


def growth_with_high_loss(
    segments: DataFrame, *, loss_pct: float = HIGH_LOSS_PCT
) -> DataFrame:
    """Return high-loss segments with more lives than the product's preceding segment.

    The preceding segment may belong to the same month. For month-over-month growth,
    see `dashboard.growth_alerts`.
    """
    high_loss = _with_preceding_lives(segments, TOTAL.loss_ratio.exceeds(loss_pct))
    report = high_loss.filter("total_vidas > previous_vidas").select(
        "produto",
        "ano_mes",
        "total_vidas",
        F.col("previous_vidas").alias("vidas_anterior"),
        LIVES_GROWTH.rounded(1).alias("crescimento_vidas_pct"),
        *rounded_indicators("sinistralidade_pct"),
    )
    return _repartition_and_sort(report, *_loss_ratio_order("ano_mes", "produto"))
