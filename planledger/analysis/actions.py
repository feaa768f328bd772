"""Recommended actions per product and region, and sales priority rankings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.analysis.deficits import premium_increase
from planledger.functions.indicators import TOTAL
from planledger.functions.months import month_number
from planledger.functions.ratio import Ratio
from planledger.operators.kpis import MAIN_TOTALS, sum_measures
from planledger.operators.periods import calendar_totals, trailing_months
from planledger.operators.ranking import with_position
from planledger.runtime import checkpoint, prepare_lookup_join
from planledger.thresholds import HIGH_LOSS_PCT, MIN_LIVES


class ActionPolicy(NamedTuple):
    """Loss ratio (in percent), peer index and size thresholds that determine the recommended action."""

    expand_up_to_pct: float = 70
    target_pct: float = HIGH_LOSS_PCT
    withdraw_above_pct: float = 150
    excess_index: float = 110
    min_lives: int = MIN_LIVES


def _with_peer_benchmarks(fact: DataFrame) -> DataFrame:
    """Aggregate by product and region, adding expected revenue, procedures and cost at peer-group rates.

    Peer groups are keyed by region, line of business and contract type, so that a hospital plan, for example,
    isn't benchmarked against a cheaper dental plan.
    """
    month = month_number("periodo")
    peer_group = F.struct("regiao", "vertical", "tipo").alias("peers")
    month_bounds = (F.min(month).alias("first"), F.max(month).alias("last"))
    segment_totals = checkpoint(
        sum_measures(fact, ["produto", peer_group], *month_bounds)
    )
    latest_month = segment_totals.agg(F.max("last")).first()[0]
    peer_rates = sum_measures(segment_totals, ["peers"]).select(
        "peers",
        TOTAL.revenue_per_life.value().alias("peer_price"),
        TOTAL.procedures_per_life.value().alias("peer_use"),
        TOTAL.cost_per_procedure.value().alias("peer_unit_cost"),
    )
    return sum_measures(
        segment_totals.join(prepare_lookup_join(peer_rates), "peers"),
        ["produto", F.col("peers.regiao").alias("regiao")],
        F.expr("max(last) - min(first) + 1 AS months"),
        (F.max("last") == latest_month).alias("is_current"),
        F.expr("count(total_custo) > 0 AS has_cost"),
        F.expr("sum(total_vidas * peer_price) AS expected_revenue"),
        F.expr("sum(total_vidas * peer_use) AS expected_procedures"),
        F.expr("sum(total_procedimentos * peer_unit_cost) AS expected_cost"),
        zero_fill=True,
    )


def _recommended_action(policy: ActionPolicy) -> Column:
    high_use = F.col("use_index") > policy.excess_index
    high_unit_cost = F.col("unit_cost_index") > policy.excess_index
    insufficient_data = (F.col("total_vidas") < F.col("months") * policy.min_lives) | (
        F.col("total_receita") <= 0
    )
    return (
        F.when(~F.col("is_current"), "inactive")
        .when(insufficient_data | ~F.col("has_cost"), "monitor")
        .when(~TOTAL.loss_ratio.exceeds(policy.expand_up_to_pct), "expand")
        .when(~TOTAL.loss_ratio.exceeds(policy.target_pct), "maintain")
        .when(TOTAL.loss_ratio.exceeds(policy.withdraw_above_pct), "withdraw")
        .when(high_use & high_unit_cost, "redesign")
        .when(high_use, "manage_use")
        .when(high_unit_cost, "renegotiate_network")
        .otherwise("reprice")
    )


def portfolio_action_plan(
    fact: DataFrame, policy: ActionPolicy = ActionPolicy(), *, months: int = 12
) -> DataFrame:
    """Recommend an `action` per product and region, with supporting metrics for the trailing `months`.

    A loss ratio within target gives `expand` or `maintain`; one above the withdrawal threshold gives `withdraw`.
    In between, the action depends on the peer comparison: `manage_use` for high procedures per life,
    `renegotiate_network` for high unit cost, `redesign` for both, and `reprice` for neither. Too few lives, no
    revenue or no known cost gives `monitor`. Offers with no rows in the latest month are `inactive`.
    """
    metrics = {
        "sinistralidade_pct": TOTAL.loss_ratio,
        "increase_pct": premium_increase(policy.target_pct),
        "price_index": Ratio("total_receita", "expected_revenue").percent(),
        "use_index": Ratio("total_procedimentos", "expected_procedures").percent(),
        "unit_cost_index": Ratio("total_custo", "expected_cost").percent(),
    }
    totals = _with_peer_benchmarks(trailing_months(fact, months))
    with_metrics = totals.withColumns(
        {name: ratio.value() for name, ratio in metrics.items()}
    )
    return with_metrics.select(
        "produto",
        "regiao",
        _recommended_action(policy).alias("action"),
        "months",
        F.col("total_vidas").alias("member_months"),
        "total_receita",
        "total_custo",
        *metrics,
    )


def sales_priorities(
    fact: DataFrame,
    *,
    months: int = 12,
    min_months: int = 6,
    sound_share: float = 0.75,
    loss_pct: float = HIGH_LOSS_PCT,
    min_lives: int = MIN_LIVES,
) -> DataFrame:
    """Rank offers (product, region and contract type) by monthly margin per life.

    An offer qualifies if it is active in the latest month, is profitable, and has at least `min_months` of history,
    of which more than `sound_share` had enough lives, positive revenue and a loss ratio within `loss_pct`.
    Months with null cost are excluded from both the history and the margin.
    """
    offer_keys = ("produto", "regiao", "tipo")
    has_min_volume = (F.col("total_vidas") >= min_lives) & (F.col("total_receita") > 0)
    monthly = calendar_totals(
        trailing_months(fact, months), *offer_keys, zero_fill=False
    )
    offers = sum_measures(
        monthly.withColumns(
            {
                name: F.when(F.isnotnull("total_custo"), F.col(name))
                for name in MAIN_TOTALS
            }
        ),
        offer_keys,
        F.expr("int(count(total_custo)) AS months"),
        F.count_if(has_min_volume & ~TOTAL.loss_ratio.exceeds(loss_pct))
        .cast("int")
        .alias("sound_months"),
        F.max("month").alias("last"),
    )
    active = offers.filter(
        F.col("last") == fact.agg(month_number(F.max("periodo"))).scalar()
    )
    eligible = active.filter(
        (F.col("months") >= min_months)
        & Ratio("sound_months", "months").exceeds(sound_share)
    )
    profitable = eligible.filter(
        "total_vidas > 0 AND total_receita > total_custo"
    ).select(
        *offer_keys,
        "months",
        "sound_months",
        F.col("total_vidas").alias("member_months"),
        TOTAL.loss_ratio.value().alias("sinistralidade_pct"),
        Ratio("total_receita - total_custo", "total_vidas")
        .rounded(2)
        .alias("margin_per_life"),
    )
    return with_position(
        profitable.orderBy(
            F.desc("margin_per_life"), *map(F.asc_nulls_last, offer_keys)
        )
    )
