"""Deficit analysis: loss concentration, duration and required premium adjustments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.indicators import TOTAL, Indicators
from planledger.functions.months import label_of_month_number, month_number
from planledger.functions.ratio import Ratio
from planledger.operators.kpis import MAIN_TOTALS, sum_measures
from planledger.operators.periods import (
    product_calendar,
    product_window,
    trailing_months,
)
from planledger.operators.ranking import with_running_total
from planledger.schema import MONEY_TOTAL
from planledger.thresholds import HIGH_LOSS_PCT, MIN_LIVES

_LOSS = f"cast(total_custo - total_receita AS {MONEY_TOTAL}) AS loss"


def recurring_deficit_runs(
    fact: DataFrame, *, min_months: int = 3, min_lives: int = MIN_LIVES
) -> DataFrame:
    """Find runs of consecutive calendar months in which a product with at least `min_lives` was in deficit."""
    deficits = product_calendar(fact).filter(F.col("total_vidas") >= min_lives)
    deficits = deficits.filter("total_receita > 0 AND total_custo > total_receita")
    run_id = F.col("month") - F.row_number().over(product_window("month"))
    runs = (
        deficits.select("produto", "month", F.expr(_LOSS), run_id.alias("run"))
        .groupBy("produto", "run")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            F.sum("loss").cast(MONEY_TOTAL).alias("loss"),
        )
    )
    latest_month = fact.agg(month_number(F.max("periodo"))).scalar()
    return runs.select(
        "produto",
        label_of_month_number("first").alias("first_month"),
        label_of_month_number("last").alias("last_month"),
        F.expr("last - first + 1 AS months"),
        "loss",
        (F.col("last") == latest_month).alias("ongoing"),
    ).filter(F.col("months") >= min_months)


def hidden_deficits(fact: DataFrame) -> DataFrame:
    """Find loss-making product-months that the loss ratio misses because revenue is null, zero or negative."""
    monthly = sum_measures(
        fact,
        ["produto", "ano_mes"],
        F.count("receita").alias("revenues"),
        zero_fill=True,
    )
    cause = (
        F.when(F.col("revenues") == 0, "missing_revenue")
        .when(F.col("total_receita") < 0, "negative_revenue")
        .otherwise("zero_revenue")
    )
    deficits = monthly.filter("total_receita <= 0 AND total_custo > total_receita")
    return deficits.select(
        "produto", "ano_mes", *MAIN_TOTALS, F.expr(_LOSS), cause.alias("cause")
    )


def classify_deficits(fact: DataFrame, *, months: int = 12) -> DataFrame:
    """Classify a product's trailing deficit as `structural` if it persists without the worst month, else `one_off`."""
    margin_sort_key = F.expr("struct(total_receita - total_custo, month)")
    product_totals = sum_measures(
        product_calendar(trailing_months(fact, months)),
        ["produto"],
        F.expr("int(count(*)) AS months"),
        F.expr("int(count_if(total_custo > total_receita)) AS deficit_months"),
        F.min_by(
            F.struct("ano_mes", "total_receita", "total_custo"), margin_sort_key
        ).alias("worst"),
    )
    deficits = product_totals.filter(
        "total_receita > 0 AND total_custo > total_receita"
    ).withColumns(
        {
            f"rest_{name}": F.expr(f"total_{name} - worst.total_{name}")
            for name in ("receita", "custo")
        }
    )
    return deficits.select(
        "produto",
        "months",
        "deficit_months",
        F.col("worst.ano_mes").alias("worst_month"),
        TOTAL.loss_ratio.value().alias("sinistralidade_pct"),
        Indicators("rest_").loss_ratio.value().alias("without_worst_pct"),
        F.expr("if(rest_custo > rest_receita, 'structural', 'one_off') AS verdict"),
    )


def premium_increase(target_pct: float) -> Ratio:
    """Return the percentage revenue increase needed to reach the target loss ratio at constant cost."""
    return Ratio("total_custo * 100", f"total_receita * {target_pct}BD").change()


def price_adjustment_needed(
    fact: DataFrame,
    *,
    target_pct: float = HIGH_LOSS_PCT,
    months: int = 12,
    min_lives: int = MIN_LIVES,
) -> DataFrame:
    """Compute the premium increase needed to reach `target_pct` per product and contract type with enough lives."""
    month_count = F.count_distinct(month_number("periodo")).alias("months")
    totals = sum_measures(
        trailing_months(fact, months), ["produto", "tipo"], month_count, zero_fill=True
    )
    eligible = totals.filter(
        F.col("total_vidas") >= F.col("months") * min_lives
    ).filter("total_receita > 0")
    return eligible.filter(TOTAL.loss_ratio.exceeds(target_pct)).select(
        "produto",
        "tipo",
        F.col("total_vidas").alias("member_months"),
        "total_receita",
        "total_custo",
        TOTAL.loss_ratio.value().alias("sinistralidade_pct"),
        premium_increase(target_pct).value().alias("increase_pct"),
        (TOTAL.cost_per_life.value() * 100 / target_pct).alias("needed_per_life"),
    )


def loss_concentration(fact: DataFrame, *, months: int = 12) -> DataFrame:
    """Rank loss-making product-city pairs by descending loss, with their cumulative share of total losses."""
    keys = ("produto", "uf", "cidade")
    totals = sum_measures(trailing_months(fact, months), keys, zero_fill=True)
    losses = totals.selectExpr(*keys, _LOSS).filter("loss > 0")
    ranked = with_running_total(
        losses.orderBy(F.desc("loss"), *map(F.asc_nulls_last, keys)), "loss"
    )
    return ranked.select(
        "position",
        *keys,
        "loss",
        F.col("running_total").cast(MONEY_TOTAL).alias("cumulative_loss"),
        Ratio("running_total", "grand_total").percent().value().alias("cumulative_pct"),
    )
