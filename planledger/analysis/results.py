"""Monthly margin decomposition and cost development from late-arriving records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planledger.functions.indicators import Indicators
from planledger.functions.months import label_of_month_number, month_label, month_number
from planledger.functions.ratio import Ratio
from planledger.operators.constraints import valid_rows
from planledger.operators.kpis import sum_measures
from planledger.operators.periods import product_calendar
from planledger.operators.sent_lines import extract_new_lines
from planledger.schema import MONEY_TOTAL


def _with_previous_month(fact: DataFrame) -> DataFrame:
    """Pair each product's monthly totals with the previous calendar month's, zero-filling whichever is missing."""
    measures = ("vidas", "receita", "custo")
    exploded = product_calendar(fact).withColumn(
        "ahead", F.expr("explode(array(0, 1))")
    )
    return exploded.groupBy("produto", F.expr("month + ahead AS month")).agg(
        F.expr("bool_or(ahead = 0) AS is_present"),
        F.expr("bool_or(ahead = 1) AS was_present"),
        *(
            F.expr(f"sum(if(ahead = 0, total_{name}, 0)) AS total_{name}")
            for name in measures
        ),
        *(
            F.expr(f"sum(if(ahead = 1, total_{name}, 0)) AS previous_{name}")
            for name in measures
        ),
    )


def margin_bridge(fact: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in margin (revenue minus cost) into four additive effects.

    Products with lives in both months contribute the volume (change in lives at the previous month's margin), price
    (change in premium per life) and cost (change in cost per life) effects. The turnover effect covers products that
    entered, exited or had no lives.
    """
    margin_change = "total_receita - total_custo - previous_receita + previous_custo"
    effects = {
        "volume_effect": Ratio(
            "(total_vidas - previous_vidas) * (previous_receita - previous_custo)",
            "previous_vidas",
        ),
        "price_effect": Ratio(
            "total_receita * previous_vidas - previous_receita * total_vidas",
            "previous_vidas",
        ),
        "cost_effect": Ratio(
            "previous_custo * total_vidas - total_custo * previous_vidas",
            "previous_vidas",
        ),
    }
    is_continuing = "total_vidas > 0 AND previous_vidas > 0"
    monthly = (
        _with_previous_month(fact)
        .groupBy("month")
        .agg(
            F.expr("bool_or(is_present) AND bool_or(was_present) AS comparable"),
            F.expr(f"cast(sum({margin_change}) AS {MONEY_TOTAL}) AS result_change"),
            *(
                F.expr(f"sum(if({is_continuing}, {effect.sql()}, 0)) AS {name}")
                for name, effect in effects.items()
            ),
            F.expr(
                f"double(sum(if({is_continuing}, 0, {margin_change}))) AS turnover_effect"
            ),
        )
    )
    label = label_of_month_number("month").alias("ano_mes")
    return monthly.filter("comparable").select(
        label, "result_change", *effects, "turnover_effect"
    )


def late_cost_development(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Track each month's cumulative cost as late records arrive, to show how incomplete recent loss ratios are.

    Returns one row per month and `months_late`, the lag in calendar months from period to submission. Totals from
    `fact` come first, with a null lag. The loss ratio and `completion_pct` are cumulative up to each lag.
    """
    reporting_lag = (month_number("enviado_em") - month_number("periodo")).alias(
        "months_late"
    )
    common_cols = (month_label("periodo").alias("ano_mes"), "receita", "custo")
    submitted = valid_rows(extract_new_lines(lines, "enviado_em")).select(
        *common_cols, reporting_lag
    )
    combined = fact.select(*common_cols).unionByName(
        submitted, allowMissingColumns=True
    )

    month_window = Window.partitionBy("ano_mes")
    cumulative_window = month_window.orderBy(F.asc_nulls_first("months_late"))
    running_totals = sum_measures(
        combined, ["ano_mes", "months_late"], zero_fill=True
    ).withColumns(
        {
            "known_receita": F.sum("total_receita").over(cumulative_window),
            "known_custo": F.sum("total_custo").over(cumulative_window),
            "final_custo": F.sum("total_custo").over(month_window),
        }
    )
    return running_totals.select(
        "ano_mes",
        "months_late",
        F.col("total_custo").alias("custo_added"),
        Indicators("known_").loss_ratio.value().alias("sinistralidade_pct"),
        Ratio("known_custo", "final_custo").percent().value().alias("completion_pct"),
    )
