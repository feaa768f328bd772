"""Expected cost per fact row, used to detect anomalies in the latest month.

Log cost per life is modelled as a monthly level plus one effect for each of several progressively finer
groupings. Each effect is the mean residual after the coarser effects, shrunk towards 0 where data is
sparse, so an unseen product or city falls back to the coarser groupings. Effects are stored as
DataFrames, fitted by aggregation and applied by joins, so their number is not limited by memory.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.indicators import ROW
from planledger.functions.months import month_number
from planledger.models.holdout import (
    MONTH_ANGLE,
    Predictions,
    held_out_month,
    report_predictions,
)
from planledger.runtime import checkpoint, prepare_lookup_join

_CELL_KEYS = ("produto", "vertical", "tipo", "uf", "cidade")
_GROUPINGS = (("vertical", "tipo"), ("uf",), ("produto",))

# A row's weight is the square root of its lives, decayed by this factor for each month of age.
_MONTHLY_DECAY = 0.9
# The total weight at which an effect is shrunk by half.
_HALF_WEIGHT_LIVES = 10.0
# Ridge penalties on the level, the trend and the two seasonal terms. They keep short-history forecasts near the mean.
_SHRINKAGE_PENALTIES = (0.0, 10.0, 0.5, 0.5)
# The trend is smoothly damped so that it adds at most this many months of change at any forecast horizon.
_TREND_REACH = 24.0


def _month_levels(history_df: DataFrame) -> tuple[dict[int, float], float | None]:
    """Return the weighted mean log cost per life by month, and the overall cost per life across all months."""
    monthly_df = history_df.groupBy("month").agg(
        F.expr(
            "sum(evidence * level) / sum(evidence) FILTER (WHERE level IS NOT NULL) AS level"
        ),
        F.sum("custo").alias("custo"),
        F.sum("vidas").alias("vidas"),
    )
    rows = sorted(monthly_df.collect())
    flat_rate = (
        float(sum(row.custo for row in rows)) / sum(row.vidas for row in rows)
        if rows
        else None
    )
    return {row.month: row.level for row in rows if row.level is not None}, flat_rate


def _forecast_level(levels: dict[int, float]) -> Column:
    """Extrapolate the monthly levels to each row's `month` using a damped trend and annual seasonality."""
    months = np.array(list(levels))
    last_month = max(levels)
    angles = months * MONTH_ANGLE
    design_matrix = np.column_stack(
        [np.ones(len(months)), months - last_month, np.sin(angles), np.cos(angles)]
    )
    penalised_gram = design_matrix.T @ design_matrix + np.diag(_SHRINKAGE_PENALTIES)
    intercept, trend, sin_coef, cos_coef = np.linalg.solve(
        penalised_gram, design_matrix.T @ list(levels.values())
    ).tolist()

    angle = F.col("month") * MONTH_ANGLE
    damped_horizon = _TREND_REACH * F.tanh((F.col("month") - last_month) / _TREND_REACH)
    return (
        intercept
        + trend * damped_horizon
        + sin_coef * F.sin(angle)
        + cos_coef * F.cos(angle)
    )


def _aggregate_cells(df: DataFrame, levels: dict[int, float]) -> DataFrame:
    """Sum each cell's `weight` and its weighted residuals from the monthly levels (`excess`).

    Holdout rows carry no weight, but their cells are included and flagged as `scored`.
    """
    map_entries = ", ".join(f"{month}, {level!r}D" for month, level in levels.items())
    residual = F.expr(f"level - map({map_entries})[month]")
    decay = F.pow(F.lit(_MONTHLY_DECAY), max(levels) - F.col("month"))
    weight = F.when(F.isnotnull("level"), F.col("evidence") * decay)
    return df.groupBy(*_CELL_KEYS).agg(
        F.coalesce(F.sum(weight), F.lit(0.0)).alias("weight"),
        F.coalesce(F.sum(weight * residual), F.lit(0.0)).alias("excess"),
        F.bool_or("held_out").alias("scored"),
    )


def _add_group_effect(cells: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    """Add the group's mean residual, shrunk towards 0, to each cell's `effect`."""
    keyed_df = checkpoint(cells).withColumn("members", F.struct(*group_keys))
    group_effect = F.expr(
        f"sum(excess - weight * effect) / (sum(weight) + {_HALF_WEIGHT_LIVES}D) AS step"
    )
    joined_df = keyed_df.join(
        prepare_lookup_join(keyed_df.groupBy("members").agg(group_effect)), "members"
    )
    return joined_df.withColumn("effect", F.expr("effect + step")).drop(
        "members", "step"
    )


def _fit_cell_effects(df: DataFrame, levels: dict[int, float]) -> DataFrame:
    """Return the total `effect` (group effects plus the cell-level effect) for each cell with rows to score."""
    cells = _aggregate_cells(df, levels).withColumn("effect", F.lit(0.0))
    for group_keys in _GROUPINGS:
        cells = _add_group_effect(cells, group_keys)
    cell_effect_sql = f"(excess - weight * effect) / (weight + {_HALF_WEIGHT_LIVES}D)"
    return cells.filter("scored").select(
        F.struct(*_CELL_KEYS).alias("cell"),
        F.expr(f"effect + {cell_effect_sql} AS effect"),
    )


def expected_row_cost(fact: DataFrame) -> Predictions:
    """Predict the cost of each eligible row in the latest month, with a flat cost per life as the baseline."""
    is_held_out = F.col("ano_mes") == held_out_month(fact)
    eligible_df = fact.filter("vidas > 0 AND custo >= 0").withColumns(
        {
            "held_out": is_held_out,
            "month": month_number("periodo"),
            "evidence": F.sqrt("vidas"),
            "level": F.when(~is_held_out, F.log(ROW.cost_per_life.value())),
        }
    )
    levels, flat_rate = _month_levels(eligible_df.filter("NOT held_out"))
    holdout_df = eligible_df.filter("held_out").withColumn(
        "flat_cost", F.col("vidas") * F.lit(flat_rate).cast("double")
    )
    if levels:
        holdout_df = holdout_df.withColumn("cell", F.struct(*_CELL_KEYS)).join(
            _fit_cell_effects(eligible_df, levels), "cell"
        )
        expected = F.round(
            F.col("vidas") * F.exp(_forecast_level(levels) + F.col("effect")), 2
        )
    else:
        expected = F.col("flat_cost")
    predictions = checkpoint(
        holdout_df.select(
            "id", "vidas", "custo", "flat_cost", expected.alias("expected_cost")
        )
    )
    errors = predictions.selectExpr(
        "sum(abs(expected_cost - custo)) AS expected_error",
        "sum(abs(flat_cost - custo)) AS flat_error",
    )
    return report_predictions("row cost model", predictions, errors.first().asDict())
