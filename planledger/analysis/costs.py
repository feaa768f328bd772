"""Drivers, trends and distribution of cost per life."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.indicators import PREVIOUS, TOTAL
from planledger.functions.ratio import Ratio
from planledger.operators.kpis import monthly_totals
from planledger.operators.periods import (
    is_cost_spike,
    product_calendar,
    product_window,
    with_previous,
)
from planledger.thresholds import COST_RISE_PCT, MIN_LIVES

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def cost_change_drivers(
    fact: DataFrame, *, rise_pct: float = COST_RISE_PCT, min_lives: int = MIN_LIVES
) -> DataFrame:
    """Decompose each cost spike into frequency, intensity (procedures per user) and unit cost factors."""
    spikes = with_previous(monthly_totals(fact, "produto", zero_fill=True)).filter(
        is_cost_spike(rise_pct, min_lives)
    )
    measures = ("vidas", "custo", "usuarios", "procedimentos")
    return spikes.filter(
        " AND ".join(f"total_{name} > 0 AND previous_{name} > 0" for name in measures)
    ).select(
        "produto",
        "ano_mes",
        "previous_month",
        TOTAL.cost_per_life.over(PREVIOUS.cost_per_life).value().alias("cost_factor"),
        TOTAL.utilisation.over(PREVIOUS.utilisation).value().alias("frequency_factor"),
        TOTAL.procedures_per_user.over(PREVIOUS.procedures_per_user)
        .value()
        .alias("intensity_factor"),
        TOTAL.cost_per_procedure.over(PREVIOUS.cost_per_procedure)
        .value()
        .alias("unit_cost_factor"),
    )


def year_over_year_drift(fact: DataFrame, *, min_lives: int = MIN_LIVES) -> DataFrame:
    """Compute growth in lives, premium and cost against the same month a year earlier, to control for seasonality."""
    eligible = product_calendar(fact).filter(F.col("total_vidas") >= min_lives)
    monthly = eligible.filter("total_receita > 0 AND total_custo > 0")
    prior_year_window = product_window("month").rangeBetween(-12, -12)
    with_prior_year = monthly.withColumns(
        {
            f"previous_{name}": F.max(f"total_{name}").over(prior_year_window)
            for name in ("vidas", "receita", "custo")
        }
    )
    return with_prior_year.filter("previous_vidas IS NOT NULL").select(
        "produto",
        "ano_mes",
        Ratio("total_vidas", "previous_vidas").value().alias("lives_factor"),
        TOTAL.revenue_per_life.over(PREVIOUS.revenue_per_life)
        .value()
        .alias("price_factor"),
        TOTAL.cost_per_life.over(PREVIOUS.cost_per_life).value().alias("cost_factor"),
        TOTAL.loss_ratio.over(PREVIOUS.loss_ratio).exceeds(1).alias("deteriorating"),
    )


def approx_cost_quantiles(fact: DataFrame, *, accuracy: int = 2_000) -> DataFrame:
    """Estimate the p50, p90 and p99 of row-level cost per life by month and region.

    Each task builds a partial sketch. The rank error is at most 1/`accuracy` of the group size.
    """
    quantiles = F.percentile_approx(
        Ratio("custo", "vidas").value(), list(_QUANTILES.values()), accuracy
    )
    grouped = fact.filter("vidas > 0 AND custo IS NOT NULL").groupBy(
        "ano_mes", "regiao"
    )
    return grouped.agg(F.count("*").alias("n"), quantiles.alias("q")).selectExpr(
        "ano_mes",
        "regiao",
        "n",
        *(f"q[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
    )
