"""Datasets for the static dashboard.

The dashboard displays no nulls: missing text becomes NAN, and missing measures and undefined ratios become 0.
Values are only rounded during formatting. Each dataset takes zero-filled monthly totals at its grain;
parameters named `latest_*` must contain only the latest month.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.formats import (
    format_count,
    format_fraction,
    format_money,
    format_percent,
)
from planledger.functions.indicators import COST_CHANGE, LIVES_GROWTH, PREVIOUS, TOTAL
from planledger.functions.ratio import Ratio
from planledger.operators.cleaning import clean_fact, filter_dated_rows
from planledger.operators.kpis import (
    TOTALS,
    MonthlyGrains,
    flag_deficit,
    is_deficit,
    monthly_totals,
    with_indicators,
)
from planledger.operators.periods import (
    is_cost_spike,
    is_risky_growth,
    latest_month,
    with_previous,
)
from planledger.operators.ranking import top_n
from planledger.schema import MISSING_TEXT
from planledger.thresholds import COST_RISE_PCT, HIGH_LOSS_PCT, MIN_LIVES, Thresholds

ALERT_ROWS = 10
CHART_PRODUCTS = 12

# KPI cards in display order: (label, formatted value column, caption).
_CARDS = (
    ("Vidas", "vidas_fmt", "Competencia %s"),
    ("Receita total", "receita_fmt", "Premios/receitas no periodo"),
    ("Custo total", "custo_fmt", "Eventos assistenciais"),
    ("Sinistralidade", "sinistralidade_fmt", "Custo / Receita"),
    ("Margem operacional", "margem_fmt", "(Receita - Custo) / Receita"),
    ("Frequencia", "frequencia_fmt", "Usuarios / Vidas"),
)


class Ranking(NamedTuple):
    """Candidate rows and sort order for a top-N query."""

    rows: DataFrame
    order: list[Column]


def dashboard_fact(sheet: DataFrame) -> DataFrame:
    """Build the dashboard's fact table by cleaning the sheet and dropping undated rows."""
    return filter_dated_rows(clean_fact(sheet, missing_text=MISSING_TEXT))


def sheet_totals(sheet: DataFrame, *keys: str) -> DataFrame:
    """Aggregate raw sheet rows into zero-filled totals by month and `keys`."""
    return monthly_totals(dashboard_fact(sheet), *keys, zero_fill=True)


def kpi_table(totals: DataFrame) -> DataFrame:
    """Add the five indicators to `totals`. Equal loss ratios produce identical doubles so that they sort as ties."""
    loss_ratio = TOTAL.loss_ratio.or_zero().of_cents()
    return with_indicators(totals, zero_fill=True).withColumn(
        "sinistralidade_pct", loss_ratio
    )


def format_kpi_table(totals: DataFrame, *keys: str) -> DataFrame:
    """Select `keys`, followed by lives, monetary amounts and ratios formatted for the Brazilian locale."""
    # Subtract in double precision too, so that the last digit matches what a spreadsheet shows.
    margin = Ratio(
        "double(total_receita) - double(total_custo)", "total_receita"
    ).percent()
    return totals.select(
        *keys,
        format_count("total_vidas").alias("vidas_fmt"),
        format_money("total_receita").alias("receita_fmt"),
        format_money("total_custo").alias("custo_fmt"),
        format_percent(TOTAL.loss_ratio.value()).alias("sinistralidade_fmt"),
        format_percent(margin.value()).alias("margem_fmt"),
        format_fraction(TOTAL.utilisation.value()).alias("frequencia_fmt"),
    )


def loss_ratio_order(*tiebreakers: str) -> list[Column]:
    """Return sort expressions for loss ratio descending, then `tiebreakers` ascending."""
    return [F.desc("sinistralidade_pct"), *map(F.asc, tiebreakers)]


def meta(portfolio: DataFrame, source_name: str) -> DataFrame:
    """Return the latest month and the source name, or no rows if there are no months."""
    latest = portfolio.agg(F.max("ano_mes").alias("latestMonth")).filter(
        "latestMonth IS NOT NULL"
    )
    return latest.withColumn("generatedFrom", F.lit(source_name))


def monthly_cards(portfolio: DataFrame) -> DataFrame:
    """Return the six formatted KPI cards for each month."""
    card_structs = (
        F.struct(
            F.lit(position),
            F.lit(label),
            F.col(value_column).alias("value"),
            F.format_string(hint, "ano_mes"),
        )
        for position, (label, value_column, hint) in enumerate(_CARDS, start=1)
    )
    exploded = format_kpi_table(portfolio, "ano_mes").select(
        "ano_mes", F.inline(F.array(*card_structs))
    )
    return exploded.toDF("ano_mes", "position", "label", "value", "hint")


def cards(portfolio: DataFrame) -> DataFrame:
    """Return the six formatted KPI cards for the latest month."""
    return monthly_cards(portfolio.orderBy(F.desc("ano_mes")).limit(1)).drop("ano_mes")


def monthly(portfolio: DataFrame) -> DataFrame:
    """Return the portfolio's totals and indicators, sorted by month."""
    return kpi_table(portfolio).orderBy("ano_mes")


def region_latest(latest_regions: DataFrame) -> DataFrame:
    """Return the latest month's KPIs by region, highest loss ratio first."""
    return kpi_table(latest_regions).orderBy(*loss_ratio_order("regiao"))


def contract_latest(latest_contracts: DataFrame) -> DataFrame:
    """Return the latest month's KPIs by contract type."""
    return kpi_table(latest_contracts).orderBy("tipo")


def product_latest(latest_products: DataFrame) -> DataFrame:
    """Return the latest month's KPIs and deficit flag by product, highest loss ratio first."""
    return flag_deficit(kpi_table(latest_products)).orderBy(
        *loss_ratio_order("produto")
    )


def deficit_products(latest_products: DataFrame) -> DataFrame:
    """Return all loss-making products in the latest month, highest loss ratio first."""
    return product_latest(latest_products.filter(is_deficit()))


def rank_low_lives_products(products: DataFrame, min_lives: int) -> Ranking:
    """Build the ranking of products with too few lives for a reliable loss ratio."""
    low_volume = flag_deficit(
        kpi_table(products.filter(F.col("total_vidas") < min_lives))
    )
    return Ranking(low_volume, [F.asc("total_vidas"), *loss_ratio_order("produto")])


def low_lives(
    latest_products: DataFrame, *, min_lives: int = MIN_LIVES, count: int = ALERT_ROWS
) -> DataFrame:
    """Return the latest month's smallest products, among those with too few lives for a reliable loss ratio."""
    return top_n(*rank_low_lives_products(latest_products, min_lives), count)


def top_products(
    latest_products: DataFrame,
    *,
    min_lives: int = MIN_LIVES,
    count: int = CHART_PRODUCTS
) -> DataFrame:
    """Return the latest month's top products by loss ratio, among those with at least `min_lives` lives.

    The result is sorted ascending because the bar chart is drawn bottom-up.
    """
    highest_loss = product_latest(
        latest_products.filter(F.col("total_vidas") >= min_lives)
    ).limit(count)
    return top_n(highest_loss, [F.asc("sinistralidade_pct"), F.desc("produto")], count)


def _alert_table(series: DataFrame, *extra_columns: Column) -> DataFrame:
    return kpi_table(series).select(
        "ano_mes",
        "produto",
        *TOTALS,
        *TOTAL.by_column(),
        PREVIOUS.cost_per_life.or_zero().value().alias("custo_mes_anterior"),
        COST_CHANGE.of_cents().alias("variacao_custo_pct"),
        *extra_columns,
    )


def rank_cost_increases(
    products: DataFrame, rise_pct: float, min_lives: int
) -> Ranking:
    """Build the ranking of product-months with a cost-per-life spike, excluding low-volume products."""
    spikes = _alert_table(
        with_previous(products).filter(is_cost_spike(rise_pct, min_lives))
    )
    return Ranking(
        spikes, [F.desc("variacao_custo_pct"), F.asc("ano_mes"), F.asc("produto")]
    )


def rank_high_loss_growth(products: DataFrame, loss_pct: float) -> Ranking:
    """Build the ranking of product-months with growth in lives and a high loss ratio."""
    risky_growth = _alert_table(
        with_previous(products).filter(is_risky_growth(loss_pct)),
        F.col("previous_vidas").alias("vidas_anterior"),
        LIVES_GROWTH.value().alias("crescimento_vidas_pct"),
    )
    return Ranking(risky_growth, loss_ratio_order("ano_mes", "produto"))


def cost_alerts(
    products: DataFrame,
    *,
    rise_pct: float = COST_RISE_PCT,
    min_lives: int = MIN_LIVES,
    count: int = ALERT_ROWS
) -> DataFrame:
    """Return the largest monthly cost-per-life spikes across all months, excluding low-volume products."""
    return top_n(*rank_cost_increases(products, rise_pct, min_lives), count)


def growth_alerts(
    products: DataFrame, *, loss_pct: float = HIGH_LOSS_PCT, count: int = ALERT_ROWS
) -> DataFrame:
    """Return the top high-loss product-months with growth in lives, ranked by loss ratio across all months."""
    return top_n(*rank_high_loss_growth(products, loss_pct), count)


def watchlist(products: DataFrame, *, min_lives: int = MIN_LIVES) -> DataFrame:
    """Return the latest month's products that trigger any of the four alerts, with one flag column per alert."""
    alerts = {
        "deficitario": is_deficit(),
        "low_volume": F.col("total_vidas") < min_lives,
        "cost_spike": is_cost_spike(min_lives=min_lives),
        "risky_growth": is_risky_growth(),
    }
    latest = with_previous(products).filter(F.col("ano_mes") == latest_month(products))
    flagged = latest.select(
        "produto",
        "ano_mes",
        "total_vidas",
        TOTAL.loss_ratio.or_zero().value().alias("sinistralidade_pct"),
        *(
            F.coalesce(condition, F.lit(False)).alias(name)
            for name, condition in alerts.items()
        ),
    )
    return flagged.filter(" OR ".join(alerts))


def build_datasets(
    grains: MonthlyGrains, source_name: str, thresholds: Thresholds = Thresholds()
) -> dict[str, DataFrame]:
    """Build all ten datasets, each sorted for display and keyed by the name that the dashboard page expects."""
    latest = grains.latest()
    return {
        "meta": meta(latest.portfolio, source_name),
        "cards": cards(latest.portfolio),
        "monthly": monthly(grains.portfolio),
        "productLatest": product_latest(latest.products),
        "regionLatest": region_latest(latest.regions),
        "typeLatest": contract_latest(latest.contracts),
        "deficitProducts": deficit_products(latest.products),
        "lowLives": low_lives(latest.products, min_lives=thresholds.min_lives),
        "costAlerts": cost_alerts(
            grains.products,
            rise_pct=thresholds.rise_pct,
            min_lives=thresholds.min_lives,
        ),
        "growthAlerts": growth_alerts(grains.products, loss_pct=thresholds.loss_pct),
    }
