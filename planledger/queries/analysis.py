"""Follow-up analyses over the fact table in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from planledger.analysis import (
    actions,
    cohorts,
    comparisons,
    costs,
    deficits,
    growth,
    reliability,
    results,
)
from planledger.sources.tables import read_fact, read_sent_lines


def moving_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's three-month rolling loss ratio, with a reliability flag based on covered lives."""
    return reliability.moving_loss_ratio(read_fact(spark, data_dir))


def cost_outlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a product's cost per life is an outlier."""
    return reliability.cost_outlier_months(read_fact(spark, data_dir))


def credibility_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend product and portfolio loss ratios using volume-based credibility weights."""
    return reliability.credibility_loss_ratio(read_fact(spark, data_dir))


def recurring_deficit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive deficit months for products meeting the minimum lives threshold."""
    return deficits.recurring_deficit_runs(read_fact(spark, data_dir))


def hidden_deficits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loss-making product-months whose revenue is missing, zero or negative."""
    return deficits.hidden_deficits(read_fact(spark, data_dir))


def structural_or_one_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify product deficits over the trailing 12 months as structural or one-off (caused by a single month)."""
    return deficits.classify_deficits(read_fact(spark, data_dir))


def price_adjustment_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium increase each product and contract type needs to reach a 90% loss ratio."""
    return deficits.price_adjustment_needed(read_fact(spark, data_dir))


def loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loss-making product-city pairs over the trailing 12 months, with their cumulative share of the loss."""
    return deficits.loss_concentration(read_fact(spark, data_dir))


def growth_sources_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the growth in covered lives of high-loss products by region."""
    return growth.growth_sources_by_region(read_fact(spark, data_dir))


def new_lives_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile new lives in growing, high-loss products by contract, line of business and location, with utilization."""
    return growth.new_lives_risk_profile(read_fact(spark, data_dir))


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each cost alert into utilization frequency, procedures per user and unit cost."""
    return costs.cost_change_drivers(read_fact(spark, data_dir))


def year_over_year_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's year-over-year growth in cost and premium per life."""
    return costs.year_over_year_drift(read_fact(spark, data_dir))


def loss_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's loss ratio trend over the trailing 12 months as worsening, improving or steady."""
    return reliability.loss_ratio_trend(read_fact(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of cost per life by month and region."""
    return costs.approx_cost_quantiles(read_fact(spark, data_dir))


def regional_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each region's price, utilization and size against the portfolio."""
    return comparisons.regional_diagnosis(read_fact(spark, data_dir))


def mix_adjusted_contract_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare group and individual contracts, adjusted for product and region mix."""
    return comparisons.mix_adjusted_contract_comparison(read_fact(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of products, cities and markets by region and month."""
    return comparisons.approx_distinct_coverage(read_fact(spark, data_dir))


def portfolio_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an action per product and region, with supporting metrics."""
    return actions.portfolio_action_plan(read_fact(spark, data_dir))


def alert_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often deficits and cost increases persist into the next month, by product size."""
    return reliability.alert_persistence(read_fact(spark, data_dir))


def margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month margin change into volume, price, cost and product turnover effects."""
    return results.margin_bridge(read_fact(spark, data_dir))


def late_cost_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each month's cost and loss ratio develop with late-arriving lines."""
    return results.late_cost_development(
        read_fact(spark, data_dir), read_sent_lines(spark, data_dir)
    )


def regional_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each region's loss ratio trend over the trailing 12 months as worsening, improving or steady."""
    return reliability.loss_ratio_trend(read_fact(spark, data_dir), "regiao")


def high_cost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether high-cost outlier rows explain a growing product's high loss ratio."""
    return growth.high_cost_events(read_fact(spark, data_dir))


def sales_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank consistently profitable combinations of product, region and contract type by margin per life."""
    return actions.sales_priorities(read_fact(spark, data_dir))


def entry_cohort_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention of lives and cumulative loss ratio for each monthly market-entry cohort, by cohort age."""
    return cohorts.entry_cohort_performance(read_fact(spark, data_dir))
