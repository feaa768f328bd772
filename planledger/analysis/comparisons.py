"""Normalised comparisons across regions and contract types."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planledger.functions.indicators import TOTAL, Indicators
from planledger.functions.ratio import Ratio
from planledger.operators.kpis import monthly_totals
from planledger.schema import MEASURES

CONTRACT_TYPES = ("COLETIVO", "INDIVIDUAL")

# A theta sketch with 2^13 entries is exact up to that cardinality, with about 1% error above it.
_SKETCH_BITS = 13


def regional_diagnosis(fact: DataFrame) -> DataFrame:
    """Index each region's lives, price, cost, utilisation and loss ratio against the monthly portfolio (base 100).

    Totals are not zero-filled: all-null sums stay null, as do the indexes derived from them.
    """
    month_window = Window.partitionBy("ano_mes")
    portfolio = Indicators("month_")
    month_totals = {
        f"month_{name}": F.sum(f"total_{name}").over(month_window) for name in MEASURES
    }
    regional_totals = monthly_totals(fact, "regiao").withColumns(month_totals)
    indexes = {
        "lives_share_pct": Ratio("total_vidas", "month_vidas"),
        "price_index": TOTAL.revenue_per_life.over(portfolio.revenue_per_life),
        "cost_index": TOTAL.cost_per_life.over(portfolio.cost_per_life),
        "use_index": TOTAL.utilisation.over(portfolio.utilisation),
        "loss_index": TOTAL.loss_ratio.over(portfolio.loss_ratio),
    }
    index_cols = (
        ratio.percent().value().alias(name) for name, ratio in indexes.items()
    )
    return regional_totals.select("ano_mes", "regiao", *index_cols)


def mix_adjusted_contract_comparison(fact: DataFrame) -> DataFrame:
    """Compare group and individual contracts after reweighting both to the same product and region mix.

    Only strata where both contract types have lives are included, each weighted by its combined lives.
    """
    agg_exprs = (
        F.expr(
            f"coalesce(sum({name}) FILTER (WHERE tipo = '{contract_type}'), 0) AS {contract_type}_{name}"
        )
        for contract_type in CONTRACT_TYPES
        for name in ("vidas", "receita", "custo")
    )
    strata = (
        fact.filter(F.col("tipo").isin(*CONTRACT_TYPES))
        .groupBy("ano_mes", "produto", "regiao")
        .agg(*agg_exprs)
    )
    lives_cols = [f"{contract_type}_vidas" for contract_type in CONTRACT_TYPES]
    common_strata = strata.filter(F.least(*lives_cols) > 0).withColumn(
        "weight", F.expr(" + ".join(lives_cols))
    )

    def build_weighted_metrics(contract_type: str) -> Column:
        indicators = Indicators(f"{contract_type}_")
        return F.struct(
            F.lit(contract_type).alias("tipo"),
            F.count("*").alias("strata"),
            F.sum(f"{contract_type}_vidas").alias("total_vidas"),
            F.expr(
                f"sum(weight * {indicators.revenue_per_life.sql()}) / sum(weight) AS receita_por_vida"
            ),
            F.expr(
                f"sum(weight * {indicators.cost_per_life.sql()}) / sum(weight) AS custo_por_vida"
            ),
        )

    monthly = common_strata.groupBy("ano_mes").agg(
        F.array(*map(build_weighted_metrics, CONTRACT_TYPES)).alias("types")
    )
    loss_ratio = Ratio("custo_por_vida", "receita_por_vida").percent()
    return monthly.select("ano_mes", F.inline("types")).withColumn(
        "sinistralidade_pct", loss_ratio.value()
    )


def _approx_distinct_count(*columns: str) -> Column:
    all_non_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    return F.theta_sketch_estimate(
        F.theta_sketch_agg(F.when(all_non_null, F.xxhash64(*columns)), _SKETCH_BITS)
    )


def approx_distinct_coverage(fact: DataFrame) -> DataFrame:
    """Estimate distinct products, cities and product-city pairs with covered lives, by month and region.

    Only one sketch per task and group is shuffled, rather than the distinct values. A theta sketch depends
    only on the set of values, so duplicates and row order don't affect the estimates.
    """
    return (
        fact.filter("vidas > 0")
        .groupBy("ano_mes", "regiao")
        .agg(
            F.sum("vidas").alias("total_vidas"),
            _approx_distinct_count("produto").alias("products"),
            _approx_distinct_count("uf", "cidade").alias("cities"),
            _approx_distinct_count("produto", "uf", "cidade").alias("markets"),
        )
    )
