"""Views, KPI reports, BI charts and data quality checks over the fact table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from planledger.operators import kpis, periods, views
from planledger.operators.cleaning import clean_fact, filter_dated_rows
from planledger.reports import bi, checks, indicators, quality, trends
from planledger.sources.tables import read_fact, read_sheet


def _read_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.segment_totals(read_fact(spark, data_dir))


def view_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `vw_indicadores`: five totals and five KPIs per month and segment."""
    return views.SEGMENT_VIEW.register(read_fact(spark, data_dir))


def view_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `vw_resumo_regional`: totals, loss ratio and margin per month and region."""
    return views.REGIONAL_VIEW.register(read_fact(spark, data_dir))


def view_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `vw_tipo_contrato`: totals and ratios per month and contract type."""
    return views.CONTRACT_VIEW.register(read_fact(spark, data_dir))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all three views and query their monthly totals with Spark SQL; the totals must match across views."""
    views.register_views(read_fact(spark, data_dir))
    sum_exprs = ", ".join(f"sum({column}) AS {column}" for column in kpis.MAIN_TOTALS)
    queries = (
        f"SELECT '{view.name}' AS view_name, ano_mes, count(*) AS row_count, {sum_exprs} FROM {view.name} GROUP BY ano_mes"
        for view in views.VIEWS
    )
    return spark.sql(" UNION ALL ".join(queries))


def reaggregate_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up segment totals by month, line of business and state, and recompute the ratios."""
    return kpis.aggregate_kpis(
        _read_segment_totals(spark, data_dir), ["ano_mes", "vertical", "uf"]
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of monthly totals and ratios over product, region and contract type."""
    return kpis.kpi_cube(read_fact(spark, data_dir))


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows for the latest month."""
    return periods.latest_period(read_fact(spark, data_dir))


def flag_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per month and product, flagging those that made a loss."""
    return kpis.flag_deficit(kpis.monthly_totals(read_fact(spark, data_dir), "produto"))


def cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly cost per life with the previous value and percentage change."""
    return trends.cost_trend(read_fact(spark, data_dir))


def base_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return covered lives and the five rounded KPIs for each segment."""
    return indicators.base_indicators(_read_segment_totals(spark, data_dir))


def low_volume_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments with too few covered lives for a reliable loss ratio."""
    return indicators.low_volume_segments(_read_segment_totals(spark, data_dir))


def deficit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss-making segments across all months, ordered by descending loss ratio."""
    return indicators.deficit_segments(_read_segment_totals(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by loss ratio within each month."""
    return indicators.regional_performance(read_fact(spark, data_dir))


def contract_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly KPIs for group and individual contracts."""
    return indicators.contract_comparison(read_fact(spark, data_dir))


def product_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: loss ratio per product and month."""
    return indicators.product_loss_ratio(read_fact(spark, data_dir))


def product_loss_ratio_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product loss ratios rounded to two decimal places, ordered by month and product name."""
    return indicators.product_loss_ratio_rounded(read_fact(spark, data_dir))


def cost_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product-months whose cost per life increased by more than 10%."""
    return indicators.cost_increases(read_fact(spark, data_dir))


def growth_with_high_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments with a loss ratio above 90% and more covered lives than the product's preceding segment."""
    return indicators.growth_with_high_loss(_read_segment_totals(spark, data_dir))


def bi_monthly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's loss ratio and margin by month."""
    return bi.monthly_evolution(read_fact(spark, data_dir))


def bi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 products with the highest loss ratio in the latest month, excluding low-volume products."""
    return bi.top_products(read_fact(spark, data_dir))


def bi_regional_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by loss ratio in the latest month."""
    return bi.regional_latest(read_fact(spark, data_dir))


def check_top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five segments with the highest loss ratio in the latest month."""
    return checks.top_segments(read_fact(spark, data_dir))


def check_contract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the contract-type summary."""
    return checks.contract_types(read_fact(spark, data_dir))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count."""
    return checks.row_count(read_fact(spark, data_dir))


def check_first_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss ratio for each of the first five months."""
    return checks.first_months(read_fact(spark, data_dir))


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows and how much they inflate the totals."""
    return checks.find_duplicate_rows(read_fact(spark, data_dir))


def missing_product_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each product's monthly time series."""
    return checks.missing_product_months(read_fact(spark, data_dir))


def reload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-months that reloading the fact table from the sheet would add, remove or change."""
    return checks.reload_differences(
        read_fact(spark, data_dir),
        filter_dated_rows(clean_fact(read_sheet(spark, data_dir))),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names that differ from a more frequent spelling only in accents or whitespace."""
    return quality.spelling_variants(read_fact(spark, data_dir))


def region_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report covered lives, revenue and cost recorded outside their state's most frequent region."""
    return quality.region_mismatches(read_fact(spark, data_dir))


def measure_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month with missing, negative or mutually inconsistent measures."""
    return quality.measure_anomalies(read_fact(spark, data_dir))


def fact_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate the primary key, table constraints or cleaning rules."""
    return quality.fact_integrity(read_fact(spark, data_dir))
