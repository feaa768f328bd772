"""Aggregate totals and KPIs at any grain.

A KPI is always a ratio of sums, never a mean of ratios. Monetary values are summed as decimals, so totals do not
depend on partitioning. Sums use map-side partial aggregation, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.indicators import TOTAL
from planledger.runtime import checkpoint, task_count_for_rows
from planledger.schema import COLUMN_TYPES, MEASURES, SEGMENT_KEYS
from planledger.thresholds import DEFICIT_PCT

TOTALS = tuple(f"total_{name}" for name in MEASURES)
MAIN_TOTALS = ("total_vidas", "total_receita", "total_custo")

_CUBE_ROWS_PER_TASK = 250_000


def _measure_sum_exprs(rows: DataFrame, zero_fill: bool) -> list[Column]:
    sum_exprs = []
    for measure_col, total_col in zip(MEASURES, TOTALS):
        source_col = total_col if total_col in rows.columns else measure_col
        if source_col in rows.columns:
            sum_sql = (
                f"coalesce(sum({source_col}), 0)" if zero_fill else f"sum({source_col})"
            )
            sum_exprs.append(
                F.expr(f"cast({sum_sql} AS {COLUMN_TYPES[total_col]}) AS {total_col}")
            )
    return sum_exprs


def sum_measures(
    rows: DataFrame,
    keys: Sequence[Column | str],
    *extra_aggs: Column,
    zero_fill: bool = False,
) -> DataFrame:
    """Group by `keys` and sum each measure X into `total_X`, placed after any `extra_aggs` columns.

    `rows` may be fact rows or finer-grained totals. An all-null sum is null, or 0 with `zero_fill`.
    """
    return rows.groupBy(*keys).agg(*extra_aggs, *_measure_sum_exprs(rows, zero_fill))


def with_indicators(totals: DataFrame, *, zero_fill: bool = False) -> DataFrame:
    """Add the five unrounded KPI columns. Division by zero yields null, or 0 with `zero_fill`."""
    ratios = {
        name: ratio.or_zero() if zero_fill else ratio
        for name, ratio in TOTAL.by_column().items()
    }
    return totals.withColumns({name: ratio.value() for name, ratio in ratios.items()})


def aggregate_kpis(
    rows: DataFrame, keys: Sequence[Column | str], *, zero_fill: bool = False
) -> DataFrame:
    """Compute the five totals and five KPIs per group from fact rows or finer-grained totals."""
    return with_indicators(
        sum_measures(rows, keys, zero_fill=zero_fill), zero_fill=zero_fill
    )


def monthly_totals(rows: DataFrame, *keys: str, zero_fill: bool = False) -> DataFrame:
    """Sum measures by `ano_mes` and `keys`. Covered lives are a monthly snapshot, so this is their natural grain."""
    return sum_measures(rows, ["ano_mes", *keys], zero_fill=zero_fill)


def segment_totals(fact: DataFrame) -> DataFrame:
    """Sum measures by month, contract type, line of business, region, state and product."""
    return sum_measures(fact, SEGMENT_KEYS)


def is_deficit() -> Column:
    """Return a predicate for totals with a loss ratio above 100%, equivalent to a negative margin.

    Rows with cost but zero, null or negative revenue do not match; see
    `analysis.deficits.hidden_deficits` for those.
    """
    return F.coalesce(TOTAL.loss_ratio.exceeds(DEFICIT_PCT), F.lit(False))


def flag_deficit(totals: DataFrame) -> DataFrame:
    """Add the non-null `deficitario` flag."""
    return totals.withColumn("deficitario", is_deficit())


class MonthlyGrains(NamedTuple):
    """Monthly totals at the four grains used by the charts."""

    portfolio: DataFrame
    products: DataFrame
    regions: DataFrame
    contracts: DataFrame

    def latest(self) -> "MonthlyGrains":
        """Filter every grain to the latest month, which is computed only once."""
        latest_month = self.contracts.agg(F.max("ano_mes")).first()[0]
        return MonthlyGrains(
            *(totals.filter(F.col("ano_mes") == latest_month) for totals in self)
        )


def _materialize_grains(
    rows: DataFrame, grains: Sequence[tuple[str, ...]], zero_fill: bool
) -> list[DataFrame]:
    """Compute monthly totals for several disjoint sets of grouping keys in one pass and checkpoint them."""
    keys = [key for grain in grains for key in grain]
    grain_label = F.concat_ws(
        ",", *(F.when(F.grouping(key) == 0, key) for key in keys)
    ).alias("grain")
    grouped = rows.groupingSets(
        [("ano_mes", *grain) for grain in grains], "ano_mes", *keys
    )
    totals = checkpoint(grouped.agg(grain_label, *_measure_sum_exprs(rows, zero_fill)))
    return [
        totals.filter(F.col("grain") == ",".join(grain)).select(
            "ano_mes", *grain, *TOTALS
        )
        for grain in grains
    ]


def snapshot_grains(fact: DataFrame, *, zero_fill: bool = False) -> MonthlyGrains:
    """Compute all four grains in one scan, so downstream outputs share a consistent snapshot of the fact table."""
    products, markets = _materialize_grains(
        fact, [("produto",), ("regiao", "tipo")], zero_fill
    )
    # Checkpoint the small, coarse aggregates separately so reading them does not scan the product totals.
    portfolio, regions, contracts = _materialize_grains(
        markets, [(), ("regiao",), ("tipo",)], zero_fill
    )
    return MonthlyGrains(portfolio, products, regions, contracts)


def _aggregate_cube_levels(totals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate monthly totals by `keys`, region and contract type into cube levels 0 to 3.

    Unlike grouping sets, this avoids a shuffle if the input is already partitioned by month and `keys`.
    """
    exploded = totals.withColumn("level", F.explode(F.lit([0, 1, 2, 3])))
    masked_dims = {
        name: F.expr(f"if(level & {bit} = 0, {name}, NULL)")
        for name, bit in (("regiao", 2), ("tipo", 1))
    }
    return monthly_totals(
        exploded.withColumns(masked_dims), *keys, "level", *masked_dims
    )


def kpi_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of monthly totals and ratios over product, region and contract type.

    `level` is a bitmask of the rolled-up dimensions (product = 4, region = 2, contract type = 1) that distinguishes
    subtotals from null dimension values. The eight levels are expanded from pre-aggregated totals, not fact rows.

    The four product-grain levels have about as many groups as there are fact rows. Each product-month is aggregated
    within one task, and the task count scales with the input, so the number of groups per task stays bounded.
    """
    dimensions = ("produto", "regiao", "tipo")
    base_totals = monthly_totals(fact, *dimensions).repartition(
        task_count_for_rows(fact, _CUBE_ROWS_PER_TASK), "ano_mes", "produto"
    )
    all_products = _aggregate_cube_levels(
        monthly_totals(fact, "regiao", "tipo")
    ).withColumn("level", F.col("level") + 4)
    cube = _aggregate_cube_levels(base_totals, "produto").unionByName(
        all_products, allowMissingColumns=True
    )
    return cube.select(
        "level",
        "ano_mes",
        *dimensions,
        *MAIN_TOTALS,
        TOTAL.cost_per_life.value().alias("custo_medio_por_vida"),
        TOTAL.loss_ratio.value().alias("sinistralidade_pct"),
    )
