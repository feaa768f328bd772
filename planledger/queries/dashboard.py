"""Dashboard tables and datasets, computed directly from the sheet in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from planledger.operators import kpis
from planledger.operators.periods import trailing_months
from planledger.reports import dashboard, trends
from planledger.sources.tables import SHEET, read_sheet


def _read_dashboard_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_fact(read_sheet(spark, data_dir))


def _read_totals(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return dashboard.sheet_totals(read_sheet(spark, data_dir), *keys)


def _read_latest_totals(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return kpis.monthly_totals(
        trailing_months(_read_dashboard_fact(spark, data_dir), 1), key, zero_fill=True
    )


def aggregate_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and KPIs by month, state and city."""
    return kpis.aggregate_kpis(
        _read_dashboard_fact(spark, data_dir),
        ["ano_mes", "uf", "cidade"],
        zero_fill=True,
    )


def product_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals and KPIs per product, from which all alerts are derived."""
    return dashboard.kpi_table(_read_totals(spark, data_dir, "produto"))


def region_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals and KPIs per region."""
    return dashboard.kpi_table(_read_totals(spark, data_dir, "regiao"))


def contract_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals and KPIs per contract type."""
    return dashboard.kpi_table(_read_totals(spark, data_dir, "tipo"))


def lives_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly covered lives and their growth for each product."""
    return trends.lives_trend(_read_dashboard_fact(spark, data_dir))


def format_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the monthly product KPI table for display in the Brazilian locale."""
    return dashboard.format_kpi_table(
        _read_totals(spark, data_dir, "produto"), "ano_mes", "produto"
    )


def dash_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard metadata: latest month and source name."""
    return dashboard.meta(_read_dashboard_fact(spark, data_dir), SHEET)


def dash_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six headline KPI cards for the latest month."""
    return dashboard.cards(_read_totals(spark, data_dir))


def dash_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's monthly time series."""
    return dashboard.monthly(_read_totals(spark, data_dir))


def dash_product_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products in the latest month, with a deficit flag."""
    return dashboard.product_latest(_read_latest_totals(spark, data_dir, "produto"))


def dash_region_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regions in the latest month."""
    return dashboard.region_latest(_read_latest_totals(spark, data_dir, "regiao"))


def dash_contract_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare contract types in the latest month."""
    return dashboard.contract_latest(_read_latest_totals(spark, data_dir, "tipo"))


def dash_deficit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loss-making products in the latest month."""
    return dashboard.deficit_products(_read_latest_totals(spark, data_dir, "produto"))


def dash_low_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the fewest covered lives in the latest month."""
    return dashboard.low_lives(_read_latest_totals(spark, data_dir, "produto"))


def dash_cost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest monthly increases in cost per life among products meeting the minimum lives threshold."""
    return dashboard.cost_alerts(_read_totals(spark, data_dir, "produto"))


def dash_growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten worst product-months with growth in covered lives and a loss ratio above 90%."""
    return dashboard.growth_alerts(_read_totals(spark, data_dir, "produto"))


def dash_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's twelve worst products meeting the minimum lives threshold, in chart order."""
    return dashboard.top_products(_read_latest_totals(spark, data_dir, "produto"))


def product_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's products with all four alert flags."""
    return dashboard.watchlist(_read_totals(spark, data_dir, "produto"))
