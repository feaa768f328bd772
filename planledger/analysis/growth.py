"""Growth sources and cost drivers for products that gain lives at a high loss ratio."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.indicators import PREVIOUS, ROW, TOTAL, Indicators
from planledger.functions.ratio import Ratio
from planledger.operators.kpis import MAIN_TOTALS, TOTALS, monthly_totals, sum_measures
from planledger.operators.periods import is_risky_growth, product_window, with_previous
from planledger.runtime import prepare_lookup_join
from planledger.schema import MEASURES, MONEY_TOTAL
from planledger.thresholds import HIGH_LOSS_PCT

PROFILE_DIMENSIONS = ("tipo", "vertical", "regiao", "uf")

_RISKY_MONTH_COLUMNS = (
    "produto",
    "ano_mes",
    "previous_month",
    "product_vidas",
    "product_custo",
    "product_gain",
)


def _product_totals_at_offset(offset: int) -> Column:
    """Return product-level totals `offset` observed months after the current row, plus the preceding month's lives."""
    target_window = product_window("step").rangeBetween(offset, offset)
    previous_window = product_window("step").rangeBetween(offset - 1, offset - 1)
    return F.struct(
        F.max("ano_mes").over(target_window).alias("ano_mes"),
        F.max("ano_mes").over(previous_window).alias("previous_month"),
        *(F.sum(total).over(target_window).alias(total) for total in MAIN_TOTALS),
        F.sum("total_vidas").over(previous_window).alias("previous_vidas"),
    )


def growth_sources_by_region(
    fact: DataFrame, *, loss_pct: float = HIGH_LOSS_PCT
) -> DataFrame:
    """Compute each region's share of a risky product's gain in lives. Regions that lost lives have negative shares.

    Each regional total is emitted twice: for its own month and as the baseline for the product's next month. This
    avoids an outer join for regions present in only one of them, and needs just one shuffle after the first aggregate.
    """
    regional_totals = monthly_totals(fact, "produto", "regiao", zero_fill=True)
    with_product_totals = regional_totals.withColumn(
        "step", F.dense_rank().over(product_window())
    ).select(
        "produto",
        "regiao",
        F.col("ano_mes").alias("month"),
        F.col("total_vidas").alias("lives"),
        F.array(_product_totals_at_offset(0), _product_totals_at_offset(1)).alias(
            "compared_in"
        ),
    )
    risky_months = with_product_totals.select("*", F.inline("compared_in")).filter(
        is_risky_growth(loss_pct)
    )
    changes = risky_months.groupBy(
        "produto", "ano_mes", "regiao", "previous_month"
    ).agg(
        F.expr("sum(if(month = ano_mes, lives, 0)) AS vidas"),
        F.expr("sum(if(month = ano_mes, 0, lives)) AS vidas_anterior"),
        F.expr("max(total_vidas - previous_vidas) AS gain"),
    )
    return changes.withColumn(
        "share_pct", Ratio("vidas - vidas_anterior", "gain").percent().value()
    ).drop("gain")


def _risky_month_breakdown(
    fact: DataFrame, dimensions: Sequence[str], loss_pct: float
) -> DataFrame:
    """Return totals by `dimensions` for each risky product-month and its previous month, distinguished by `month`.

    Uses a join rather than a window partitioned by product, because caller-supplied dimensions can have
    arbitrarily high cardinality.
    """
    risky_months = with_previous(
        monthly_totals(fact, "produto", zero_fill=True)
    ).filter(is_risky_growth(loss_pct))
    comparison_months = risky_months.selectExpr(
        "produto",
        "ano_mes",
        "previous_month",
        "total_vidas AS product_vidas",
        "total_custo AS product_custo",
        "total_vidas - previous_vidas AS product_gain",
        "explode(array(ano_mes, previous_month)) AS month",
    )
    segment_totals = monthly_totals(fact, "produto", *dimensions, zero_fill=True)
    renamed_totals = segment_totals.withColumnsRenamed(
        {"produto": "part_product", "ano_mes": "part_month"}
    )
    return comparison_months.join(
        renamed_totals, F.expr("produto <=> part_product AND month = part_month")
    )


def new_lives_risk_profile(
    fact: DataFrame,
    dimensions: Sequence[str] = PROFILE_DIMENSIONS,
    *,
    loss_pct: float = HIGH_LOSS_PCT,
) -> DataFrame:
    """Profile a risky product's new lives: one row per `dimension` and `value` that gained lives.

    The standard fact table has no member attributes, so the default dimensions are contract type, line of business
    and location. Any other column of `fact` can be used, such as age band, sales channel, waiting period
    or provider. `cost_per_new_life` is incremental cost divided by incremental lives. `cost_index` compares the
    segment's cost per life with the product's, so values above 100 indicate growth in higher-cost segments.
    """
    segment_totals = _risky_month_breakdown(fact, dimensions, loss_pct)
    stringified = segment_totals.withColumns(
        {name: F.col(name).cast("string") for name in dimensions}
    )
    unpivoted = stringified.unpivot(
        [*_RISKY_MONTH_COLUMNS, "month", *TOTALS],
        list(dimensions),
        "dimension",
        "value",
    )
    month_over_month = unpivoted.groupBy(
        *_RISKY_MONTH_COLUMNS, "dimension", "value"
    ).agg(
        *(
            F.expr(f"sum(if(month = ano_mes, total_{name}, 0)) AS total_{name}")
            for name in MEASURES
        ),
        *(
            F.expr(f"sum(if(month = ano_mes, 0, total_{name})) AS previous_{name}")
            for name in MEASURES
        ),
    )
    new_lives = "total_vidas - previous_vidas"
    metrics = {
        "share_pct": Ratio(new_lives, "product_gain").percent(),
        "sinistralidade_pct": TOTAL.loss_ratio,
        "sinistralidade_anterior_pct": PREVIOUS.loss_ratio,
        "frequencia_utilizacao": TOTAL.utilisation,
        "procedures_per_user": TOTAL.procedures_per_user,
        "cost_per_procedure": TOTAL.cost_per_procedure,
        "revenue_per_new_life": Ratio("total_receita - previous_receita", new_lives),
        "cost_per_new_life": Ratio("total_custo - previous_custo", new_lives),
        "cost_index": TOTAL.cost_per_life.over(
            Indicators("product_").cost_per_life
        ).percent(),
    }
    return month_over_month.filter(f"{new_lives} > 0").selectExpr(
        "produto",
        "ano_mes",
        "previous_month",
        "dimension",
        "value",
        "total_vidas AS vidas",
        f"{new_lives} AS new_lives",
        *(f"{ratio.sql()} AS {name}" for name, ratio in metrics.items()),
    )


def high_cost_events(
    fact: DataFrame, *, loss_pct: float = HIGH_LOSS_PCT, multiple: float = 3
) -> DataFrame:
    """Attribute each risky product-month's loss ratio to either high-cost events or broadly high costs.

    A row is an event if its cost per life exceeds `multiple` times the product's previous-month value, which must be
    positive. `cause` is `events` if the remaining rows have revenue and a loss ratio within `loss_pct`, which calls
    for case management or reinsurance. Otherwise it is `broad`, indicating a pricing or plan design problem.
    """
    risky_months = with_previous(
        monthly_totals(fact, "produto", zero_fill=True)
    ).filter(is_risky_growth(loss_pct))
    baseline = risky_months.selectExpr(
        "produto AS risky", "ano_mes AS risky_month", "previous_vidas", "previous_custo"
    )
    joined = fact.join(
        prepare_lookup_join(baseline),
        F.expr("produto <=> risky AND ano_mes = risky_month"),
    )
    is_high_cost = ROW.cost_per_life.over(PREVIOUS.cost_per_life).exceeds(multiple)
    monthly = sum_measures(
        joined.withColumn(
            "is_event",
            F.coalesce(
                F.expr("vidas > 0 AND previous_custo > 0") & is_high_cost, F.lit(False)
            ),
        ),
        ["produto", "ano_mes"],
        F.count("*").alias("total_linhas"),
        F.count_if("is_event").alias("events"),
        *(
            F.expr(f"sum(if(is_event, 0, coalesce({name}, 0))) AS rest_{name}")
            for name in ("receita", "custo")
        ),
        zero_fill=True,
    )
    base_ratio = Indicators("rest_").loss_ratio
    return monthly.select(
        "produto",
        "ano_mes",
        "total_linhas",
        "events",
        F.expr("total_custo - rest_custo").cast(MONEY_TOTAL).alias("event_cost"),
        TOTAL.loss_ratio.value().alias("sinistralidade_pct"),
        base_ratio.value().alias("without_events_pct"),
        F.when((F.col("rest_receita") > 0) & ~base_ratio.exceeds(loss_pct), "events")
        .otherwise("broad")
        .alias("cause"),
    )
