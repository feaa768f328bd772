"""Statistical reliability of product metrics: smoothing, outliers, trends, alert persistence and credibility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planledger.functions.indicators import COST_CHANGE, PREVIOUS, TOTAL, Indicators
from planledger.functions.ratio import Ratio
from planledger.operators.kpis import is_deficit, monthly_totals, sum_measures
from planledger.operators.periods import (
    calendar_totals,
    product_calendar,
    product_window,
    trailing_months,
    with_previous,
)
from planledger.runtime import checkpoint
from planledger.thresholds import COST_RISE_PCT, DEFICIT_PCT, MIN_LIVES


def moving_loss_ratio(
    fact: DataFrame, *, months: int = 3, min_lives: int = MIN_LIVES
) -> DataFrame:
    """Compute each product's rolling loss ratio; `reliable` requires `min_lives` in every calendar month covered."""
    window = product_window("month").rangeBetween(1 - months, 0)
    rolling_totals = product_calendar(fact).withColumns(
        {
            "months_present": F.count("*").over(window).cast("int"),
            "moving_receita": F.sum("total_receita").over(window),
            "moving_custo": F.sum("total_custo").over(window),
            "reliable": F.count_if(F.col("total_vidas") >= min_lives).over(window)
            == months,
        }
    )
    return rolling_totals.select(
        "produto",
        "ano_mes",
        "total_vidas",
        "months_present",
        TOTAL.loss_ratio.value().alias("sinistralidade_pct"),
        Indicators("moving_").loss_ratio.value().alias("moving_pct"),
        "reliable",
    )


def cost_outlier_months(
    fact: DataFrame, *, min_months: int = 6, fence: float = 1.5
) -> DataFrame:
    """Find months whose cost per life is more than `fence` IQRs outside the product's quartiles (Tukey's fences)."""
    # Quartiles of integer cents are multiples of 0.25, which doubles represent exactly, so the bounds are exact too.
    covered = monthly_totals(fact, "produto", zero_fill=True).filter("total_vidas > 0")
    window = Window.partitionBy("produto")
    monthly = covered.select(
        "produto", "ano_mes", TOTAL.cost_per_life.units(2).alias("cents")
    ).withColumns(
        {
            "months": F.count("*").over(window),
            "q": F.percentile("cents", [0.25, 0.75]).over(window),
        }
    )
    cents = F.col("cents")
    q1 = F.col("q")[0]
    q3 = F.col("q")[1]
    outlier_side = F.when(cents > q3 + fence * (q3 - q1), "high").when(
        cents < q1 - fence * (q3 - q1), "low"
    )
    classified = monthly.filter(F.col("months") >= min_months).withColumn(
        "side", outlier_side
    )
    return classified.filter("side IS NOT NULL").selectExpr(
        "produto",
        "ano_mes",
        "cents / 100 AS custo_por_vida",
        "q[0] / 100 AS q1",
        "q[1] / 100 AS q3",
        "side",
    )


def loss_ratio_trend(
    fact: DataFrame, by: str = "produto", *, months: int = 12, min_months: int = 6
) -> DataFrame:
    """Fit a linear trend to the loss ratio for each value of `by` (product by default).

    `points_per_month` is the least-squares slope over the trailing months with positive revenue. `verdict` is
    `worsening` or `improving` if the slope is more than two standard errors from zero, and `steady` otherwise.
    """
    revenue_months = calendar_totals(trailing_months(fact, months), by).filter(
        "total_receita > 0"
    )
    grouped = revenue_months.withColumn("ratio", TOTAL.loss_ratio.of_cents()).groupBy(
        by
    )
    fitted = grouped.agg(
        F.expr("int(count(*)) AS months"),
        F.expr("regr_slope(ratio, month) AS points_per_month"),
        F.expr("if(min(ratio) = max(ratio), 0, regr_r2(ratio, month)) AS explained"),
    )
    is_significant = "explained * (months - 2) > 4 * (1 - explained)"
    verdict = f"if({is_significant}, if(points_per_month > 0, 'worsening', 'improving'), 'steady') AS verdict"
    return fitted.filter(F.col("months") >= min_months).selectExpr(
        by, "months", "points_per_month", verdict
    )


def alert_persistence(
    fact: DataFrame, *, size_bands: Sequence[int] = (1, 10, MIN_LIVES, 100, 1000)
) -> DataFrame:
    """Measure how often deficit and cost rise alerts persist into the product's next month, by size band.

    Supports the choice of a minimum lives threshold: alerts that rarely persist are mostly noise. `min_lives` is each
    band's lower bound. A cost rise persists if cost per life still exceeds its pre-rise baseline by the threshold.
    """
    series = with_previous(monthly_totals(fact, "produto", zero_fill=True)).withColumns(
        {
            f"next_{name}": F.lead(f"total_{name}").over(product_window())
            for name in ("vidas", "receita", "custo")
        }
    )
    next_month = Indicators("next_")
    change_from_baseline = next_month.cost_per_life.over(
        PREVIOUS.cost_per_life
    ).change()
    alerts = {
        "deficit": (is_deficit(), next_month.loss_ratio.exceeds(DEFICIT_PCT)),
        "cost_rise": (
            COST_CHANGE.exceeds(COST_RISE_PCT),
            change_from_baseline.exceeds(COST_RISE_PCT),
        ),
    }
    outcomes = (
        F.struct(
            F.lit(name).alias("alert"),
            raised.alias("raised"),
            persisted.alias("lasted"),
        )
        for name, (raised, persisted) in alerts.items()
    )
    band = F.array_max(
        F.array(*(F.when(F.col("total_vidas") >= start, start) for start in size_bands))
    )
    evaluated = series.filter("next_vidas IS NOT NULL").select(
        band.alias("min_lives"), F.inline(F.array(*outcomes))
    )
    grouped = evaluated.filter("raised AND min_lives IS NOT NULL").groupBy(
        "alert", "min_lives"
    )
    return grouped.agg(
        F.count("*").alias("alerts"), F.count_if("lasted").alias("lasted")
    ).withColumn("lasted_pct", Ratio("lasted", "alerts").percent().value())


def _credibility_constants(products: DataFrame) -> tuple[float | None, float | None]:
    """Return the portfolio loss ratio and the constant k (revenue at 50% credibility, or None for zero credibility)."""
    agg_exprs = (
        F.count("*").alias("products"),
        F.sum("months").alias("months"),
        F.sum("scatter").alias("scatter"),
    )
    portfolio = (
        sum_measures(products, [], *agg_exprs)
        .withColumn("mean", TOTAL.loss_ratio.of_cents())
        .first()
    )
    if portfolio.products < 2 or portfolio.months == portfolio.products:
        return portfolio.mean, None
    weight = F.col("total_receita").cast("double")
    other_weight = (F.lit(portfolio.total_receita) - F.col("total_receita")).cast(
        "double"
    )
    between_ss, cross_weight = products.agg(
        F.sum(weight * (F.col("own_pct") - portfolio.mean) ** 2),
        F.sum(weight * other_weight),
    ).first()
    within_var = portfolio.scatter / (portfolio.months - portfolio.products)
    between_var = (between_ss - (portfolio.products - 1) * within_var) / (
        cross_weight / float(portfolio.total_receita)
    )
    return portfolio.mean, within_var / between_var if between_var > 0 else None


def credibility_loss_ratio(fact: DataFrame) -> DataFrame:
    """Blend each product's loss ratio with the portfolio's using revenue-weighted Buhlmann-Straub credibility."""
    monthly = monthly_totals(
        fact.select("ano_mes", "produto", "receita", "custo"), "produto", zero_fill=True
    )
    window = Window.partitionBy("produto")
    revenue_months = monthly.filter("total_receita > 0").withColumns(
        {
            f"own_{name}": F.sum(f"total_{name}").over(window)
            for name in ("receita", "custo")
        }
    )
    deviation = TOTAL.loss_ratio.of_cents() - Indicators("own_").loss_ratio.of_cents()
    within_ss = F.sum(F.expr("double(total_receita)") * deviation**2).alias("scatter")
    totals = sum_measures(
        revenue_months, ["produto"], F.count("*").alias("months"), within_ss
    )
    products = checkpoint(totals.withColumn("own_pct", TOTAL.loss_ratio.of_cents()))

    portfolio_mean, credibility_k = _credibility_constants(products)
    weight = F.expr("double(total_receita)")
    credibility_col = F.col("credibility")
    credibility_expr = (
        F.lit(0.0) if credibility_k is None else weight / (weight + credibility_k)
    )
    return products.select(
        "produto", "total_receita", "own_pct", credibility_expr.alias("credibility")
    ).withColumn(
        "blended_pct",
        credibility_col * F.col("own_pct")
        + (1 - credibility_col) * F.lit(portfolio_mean),
    )
