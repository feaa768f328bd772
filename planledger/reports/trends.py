"""Month-over-month trends per product. The previous month is the most recent earlier month with data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.indicators import COST_CHANGE, LIVES_GROWTH, PREVIOUS, TOTAL
from planledger.operators.kpis import monthly_totals
from planledger.operators.periods import is_cost_spike, with_previous
from planledger.thresholds import COST_RISE_PCT, MIN_LIVES

_COST_COLUMNS = (
    f"{TOTAL.cost_per_life.sql()} AS custo_por_vida",
    f"{PREVIOUS.cost_per_life.sql()} AS custo_mes_anterior",
    f"{COST_CHANGE.sql()} AS variacao_pct",
)


def cost_trend(df: DataFrame) -> DataFrame:
    """Return monthly cost per life with its previous value and percentage change."""
    return with_previous(monthly_totals(df, "produto")).selectExpr(
        "produto", "ano_mes", *_COST_COLUMNS
    )


def cost_spikes(
    df: DataFrame, *, rise_pct: float = COST_RISE_PCT, min_lives: int = MIN_LIVES
) -> DataFrame:
    """Return all monthly cost-per-life spikes, excluding low-volume products. Null measures count as 0."""
    series = with_previous(monthly_totals(df, "produto", zero_fill=True))
    spikes = series.filter(is_cost_spike(rise_pct, min_lives))
    return spikes.selectExpr("produto", "ano_mes", "total_vidas", *_COST_COLUMNS)


def lives_trend(df: DataFrame) -> DataFrame:
    """Return monthly covered lives with the previous count and percentage growth. Null lives count as 0."""
    return with_previous(monthly_totals(df, "produto", zero_fill=True)).select(
        "produto",
        "ano_mes",
        "total_vidas",
        F.col("previous_vidas").alias("vidas_anterior"),
        LIVES_GROWTH.value().alias("crescimento_vidas_pct"),
    )
