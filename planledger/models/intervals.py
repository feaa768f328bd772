"""Bootstrap confidence intervals for product loss ratios."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.indicators import TOTAL
from planledger.operators.kpis import monthly_totals, sum_measures

_PRODUCTS_PER_BATCH = 1_000
_SCHEMA = "produto string, months int, sinistralidade_pct double, low_pct double, high_pct double"


def _draw_resample_counts(num_months: int, resamples: int) -> np.ndarray:
    """Return how often each month (row) is drawn in each resample (column). Deterministic for the same arguments."""
    rng = np.random.default_rng(num_months)
    return rng.multinomial(
        num_months, np.full(num_months, 1 / num_months), resamples
    ).T.astype(float)


def _bootstrap(
    batches: Iterator[pd.DataFrame], levels: tuple[float, float], resamples: int
) -> Iterator[pd.DataFrame]:
    """Compute bootstrap intervals for many products at once using matrix multiplication.

    Sums of whole cents are exact in doubles, so the result doesn't depend on how products are partitioned.
    """
    for products in batches:
        bounds = np.empty((len(products), 2))
        for num_months, row_indices in products.groupby("months").indices.items():
            resample_counts = _draw_resample_counts(num_months, resamples)
            for chunk in np.array_split(
                row_indices, len(row_indices) // _PRODUCTS_PER_BATCH + 1
            ):
                costs = np.stack(products["costs"].to_numpy()[chunk]) @ resample_counts
                revenues = (
                    np.stack(products["revenues"].to_numpy()[chunk]) @ resample_counts
                )
                bounds[chunk] = np.quantile(
                    costs / revenues * 100, levels, axis=1, method="inverted_cdf"
                ).T
        yield products.drop(columns=["costs", "revenues"]).assign(
            low_pct=bounds[:, 0], high_pct=bounds[:, 1]
        )


def loss_ratio_interval(
    fact: DataFrame,
    *,
    confidence: float = 0.9,
    min_months: int = 6,
    resamples: int = 2_000,
) -> DataFrame:
    """Compute a confidence interval for each product's loss ratio by resampling its months with positive revenue.

    Each product is pre-aggregated to one row of monthly totals before it is sent to Python, regardless of how many
    fact rows it has.
    """
    revenue_months = monthly_totals(fact, "produto", zero_fill=True).where(
        "total_receita > 0"
    )
    in_cents = F.expr(
        "struct(ano_mes, double(total_custo * 100) AS costs, double(total_receita * 100) AS revenues)"
    )
    products = sum_measures(
        revenue_months,
        ["produto"],
        F.expr("int(count(*)) AS months"),
        F.sort_array(F.collect_list(in_cents)).alias("series"),
    )
    series = products.where(F.col("months") >= min_months).select(
        "produto",
        "months",
        TOTAL.loss_ratio.value().alias("sinistralidade_pct"),
        "series.costs",
        "series.revenues",
    )
    tail_prob = (1 - confidence) / 2
    return series.mapInPandas(
        partial(_bootstrap, levels=(tail_prob, 1 - tail_prob), resamples=resamples),
        _SCHEMA,
    )
