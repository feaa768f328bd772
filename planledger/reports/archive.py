"""Monthly point-in-time snapshots of the dashboard datasets, computed for all months in one pass.

No dataset depends on future months, so every snapshot can be built from the same monthly totals as the latest one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planledger.operators.kpis import MonthlyGrains, flag_deficit
from planledger.operators.ranking import with_position
from planledger.reports import dashboard
from planledger.reports.dashboard import (
    ALERT_ROWS,
    Ranking,
    kpi_table,
    loss_ratio_order,
)
from planledger.thresholds import Thresholds


def _with_month_snapshot(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot", F.col("ano_mes"))


def _explode_snapshots(df: DataFrame, months: Sequence[str]) -> DataFrame:
    snapshots = F.filter(
        F.lit(list(months)).cast("array<string>"),
        lambda month: month >= F.col("ano_mes"),
    )
    return df.withColumn("snapshot", F.explode(snapshots))


def _rank_within_snapshot(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a row number within each snapshot. Intended for small datasets or top-N queries."""
    return df.withColumn(
        "position", F.row_number().over(Window.partitionBy("snapshot").orderBy(*order))
    )


def _top_per_snapshot(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return _rank_within_snapshot(df, order).filter(F.col("position") <= ALERT_ROWS)


def _cumulative_top_per_snapshot(ranking: Ranking, months: Sequence[str]) -> DataFrame:
    """Return each snapshot's top N rows to date. Only rows in their own month's top N can qualify."""
    return _top_per_snapshot(
        _explode_snapshots(
            _top_per_snapshot(_with_month_snapshot(ranking.rows), ranking.order), months
        ),
        ranking.order,
    )


def _rank_all_products(products: DataFrame) -> DataFrame:
    return with_position(
        _with_month_snapshot(products).orderBy(
            "snapshot", *loss_ratio_order("produto")
        ),
        "snapshot",
    )


def datasets_by_snapshot(
    grains: MonthlyGrains,
    months: Sequence[str],
    source_name: str,
    thresholds: Thresholds = Thresholds(),
) -> dict[str, DataFrame]:
    """Build the ten `dashboard.build_datasets` datasets for each of `months`, with `snapshot` and `position` columns."""
    products = flag_deficit(kpi_table(grains.products))
    low_lives = dashboard.rank_low_lives_products(grains.products, thresholds.min_lives)
    cost_increases = dashboard.rank_cost_increases(
        grains.products, thresholds.rise_pct, thresholds.min_lives
    )
    meta = grains.portfolio.selectExpr(
        "ano_mes AS snapshot", "1 AS position", "ano_mes AS latestMonth"
    )
    return {
        "meta": meta.withColumn("generatedFrom", F.lit(source_name)),
        "cards": dashboard.monthly_cards(grains.portfolio).withColumnRenamed(
            "ano_mes", "snapshot"
        ),
        "monthly": _rank_within_snapshot(
            _explode_snapshots(kpi_table(grains.portfolio), months), ["ano_mes"]
        ),
        "productLatest": _rank_all_products(products),
        "regionLatest": _rank_within_snapshot(
            _with_month_snapshot(kpi_table(grains.regions)), loss_ratio_order("regiao")
        ),
        "typeLatest": _rank_within_snapshot(
            _with_month_snapshot(kpi_table(grains.contracts)), ["tipo"]
        ),
        "deficitProducts": _rank_all_products(products.filter("deficitario")),
        "lowLives": _top_per_snapshot(
            _with_month_snapshot(low_lives.rows), low_lives.order
        ),
        "costAlerts": _cumulative_top_per_snapshot(cost_increases, months),
        "growthAlerts": _cumulative_top_per_snapshot(
            dashboard.rank_high_loss_growth(grains.products, thresholds.loss_pct),
            months,
        ),
    }


def summarize_records(records: DataFrame) -> DataFrame:
    """Extract a `label` and the main metrics from each archived JSON `record`. Missing fields are null."""
    label_fields = ("produto", "regiao", "tipo", "value", "latestMonth")
    metrics_ddl = "ano_mes string, total_vidas bigint, sinistralidade_pct double, variacao_custo_pct double"
    fields = F.from_json(
        "record", ", ".join([*(f"{name} string" for name in label_fields), metrics_ddl])
    )
    parsed = records.withColumn("fields", fields)
    label = F.coalesce(*(f"fields.{name}" for name in label_fields)).alias("label")
    return parsed.select("snapshot", "dataset", "position", label, "fields.*").drop(
        *label_fields
    )
