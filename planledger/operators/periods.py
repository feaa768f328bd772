"""Filters and time series over accounting periods.

Window functions here run over totals, not fact rows. Each product has one row per month regardless of
its fact row count, so hot products do not skew the window partitions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from planledger.functions.indicators import COST_CHANGE, TOTAL
from planledger.functions.months import label_of_month_number, month_number
from planledger.operators.kpis import sum_measures
from planledger.schema import MEASURES
from planledger.thresholds import COST_RISE_PCT, HIGH_LOSS_PCT, MIN_LIVES


def latest_month(rows: DataFrame) -> Column:
    """Return the table's maximum `ano_mes` as a scalar subquery that allows partition pruning."""
    return rows.agg(F.max("ano_mes")).scalar()


def latest_period(rows: DataFrame, month: str | None = None) -> DataFrame:
    """Filter to the latest month of the whole table, not of each product. Pass `month` to skip the lookup."""
    return rows.filter(F.col("ano_mes") == (month or latest_month(rows)))


def trailing_months(fact: DataFrame, num_months: int = 12) -> DataFrame:
    """Filter to the last `num_months` calendar months, ending with the latest month in the data.

    The pass that computes the start date also finds the minimum `ano_mes` in range, used for partition pruning.
    """
    max_dates = fact.groupBy("ano_mes").agg(F.max("periodo").alias("end"))
    start_date = F.add_months(
        F.trunc(F.max("end").over(Window.partitionBy()), "month"), 1 - num_months
    )
    recent_months = max_dates.withColumn("day", start_date).filter("end >= day")
    cutoff = recent_months.agg(
        F.struct(F.min("day").alias("day"), F.min("ano_mes").alias("label"))
    ).scalar()
    return fact.filter(F.isnull("ano_mes") | (F.col("ano_mes") >= cutoff.label)).filter(
        F.col("periodo") >= cutoff.day
    )


def calendar_totals(fact: DataFrame, *keys: str, zero_fill: bool = True) -> DataFrame:
    """Sum measures by `keys` and month of `periodo`, output as both a sequential `month` index and `ano_mes`."""
    totals = sum_measures(
        fact, [*keys, month_number("periodo").alias("month")], zero_fill=zero_fill
    )
    return totals.withColumn("ano_mes", label_of_month_number("month"))


def product_calendar(fact: DataFrame, *, zero_fill: bool = True) -> DataFrame:
    """Compute `calendar_totals` per product."""
    return calendar_totals(fact, "produto", zero_fill=zero_fill)


def product_window(order_col: str = "ano_mes") -> WindowSpec:
    """Return a window partitioned by product and ordered by `order_col`."""
    return Window.partitionBy("produto").orderBy(order_col)


def with_previous(product_months: DataFrame) -> DataFrame:
    """Add `previous_month` and `previous_X` from the product's previous available month, skipping gaps."""
    measures = [name for name in MEASURES if f"total_{name}" in product_months.columns]
    lag_sources = {"previous_month": "ano_mes"} | {
        f"previous_{name}": f"total_{name}" for name in measures
    }
    window = product_window()
    return product_months.withColumns(
        {name: F.lag(source).over(window) for name, source in lag_sources.items()}
    )


def is_cost_spike(
    increase_pct: float = COST_RISE_PCT, min_lives: int = MIN_LIVES
) -> Column:
    """Match products with at least `min_lives` whose cost per life rose over `increase_pct`. Requires `with_previous`."""
    return (F.col("total_vidas") >= min_lives) & COST_CHANGE.exceeds(increase_pct)


def is_risky_growth(loss_pct: float = HIGH_LOSS_PCT) -> Column:
    """Match products whose lives grew from a positive base with a high loss ratio. Requires `with_previous`."""
    return F.expr(
        "total_vidas > previous_vidas AND previous_vidas > 0"
    ) & TOTAL.loss_ratio.exceeds(loss_pct)
