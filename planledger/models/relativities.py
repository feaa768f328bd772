"""Cost relativities: cost per life as a product factor times a region factor times a contract factor.

Factors are fitted by the method of marginal totals: fitted cost sums to actual cost for every product,
region and contract type. This is equivalent to maximising a Poisson likelihood. The product factor has a
closed form given the other two, so product data stays on the executors and Newton's method solves only for
the few region and contract factors, in a handful of scans. Scan cost scales with the size of the cell data,
and memory grows only with the square of the number of regions and contract types.
"""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planledger.operators.kpis import sum_measures
from planledger.runtime import broadcast_if_small, checkpoint

log = logging.getLogger(__name__)

FACTORS = ("produto", "regiao", "tipo")

_MAX_ITERATIONS = 500
# Step size limit for a log factor. The limit doubles after each accepted step and resets after an overshoot.
_FIRST_REACH, _MAX_REACH = 2.0, 64.0
_EPSILON = 1e-12

_FITTED_PER_LIFE = " * ".join(f"{name}_factor" for name in FACTORS)


class ConvergenceError(RuntimeError):
    """Raised when the factors fail to converge within the tolerance."""


class Relativities(NamedTuple):
    """Fit result: cells with their three factors, iteration count and maximum relative error in the marginal totals."""

    cells: DataFrame
    rounds: int
    imbalance: float

    def fitted(self) -> DataFrame:
        """Return each cell's lives, actual cost and fitted cost per life."""
        fitted_sql = f"{_FITTED_PER_LIFE} AS fitted_per_life"
        return self.cells.selectExpr(
            *FACTORS, "total_vidas AS member_months", "total_custo", fitted_sql
        )

    def factors(self) -> DataFrame:
        """Return one row per `dimension` and `value`, with its `factor`."""
        stack_args = ", ".join(f"'{name}', {name}, {name}_factor" for name in FACTORS)
        unpivoted_df = self.cells.selectExpr(
            f"stack(3, {stack_args}) AS (dimension, value, factor)"
        )
        return unpivoted_df.groupBy("dimension", "value").agg(
            F.max("factor").alias("factor")
        )


def _add_overlap(
    overlap: np.ndarray,
    product_idx: np.ndarray,
    level_idx: np.ndarray,
    share: np.ndarray,
) -> None:
    """Add the outer product of each product's per-level shares to the upper triangle of `overlap`, in place."""
    keys, inverse_idx = np.unique(
        product_idx * len(overlap) + level_idx, return_inverse=True
    )
    (product_idx, level_idx), share = np.divmod(keys, len(overlap)), np.bincount(
        inverse_idx, share
    )
    left = right = np.arange(len(keys))
    while len(left):
        np.add.at(
            overlap, (level_idx[left], level_idx[right]), share[left] * share[right]
        )
        has_next_level = np.append(product_idx, -1)[right + 1] == product_idx[left]
        left = left[has_next_level]
        right = right[has_next_level] + 1


def _compute_partition_terms(
    batches: Iterator[pa.RecordBatch], logs: np.ndarray, levels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's non-zero contributions to the log-likelihood, fitted cost per market and curvature."""
    rates = np.exp(logs[levels].sum(axis=1))
    likelihood = 0.0
    fitted = np.zeros(len(levels))
    overlap = np.zeros((len(logs), len(logs)))
    for batch in batches:
        cost = batch["cost"].to_numpy()
        market_idx = batch["markets"].flatten().to_numpy()
        product_idx = batch["markets"].value_parent_indices().to_numpy()
        weighted_lives = batch["lives"].flatten().to_numpy() * rates[market_idx]
        total_weighted_lives = np.bincount(product_idx, weighted_lives)
        share = weighted_lives / total_weighted_lives[product_idx]
        likelihood -= cost @ np.log(total_weighted_lives)
        fitted += np.bincount(market_idx, cost[product_idx] * share, len(levels))
        _add_overlap(
            overlap,
            product_idx.repeat(2),
            levels[market_idx].ravel(),
            (np.sqrt(cost[product_idx]) * share).repeat(2),
        )
    terms = np.concatenate([[likelihood], fitted, overlap.ravel()])
    yield pa.record_batch({"slot": np.flatnonzero(terms), "term": terms[terms != 0]})


class _SolverState(NamedTuple):
    """Log factors with their log-likelihood, gradient (actual minus fitted cost) and curvature (negative Hessian)."""

    logs: np.ndarray
    likelihood: float
    gap: np.ndarray
    curvature: np.ndarray


def _sum_by_level(levels: np.ndarray, market_values: np.ndarray) -> np.ndarray:
    return np.bincount(levels.ravel(), market_values.repeat(2))


def _evaluate_likelihood(
    products: DataFrame, levels: np.ndarray, actual: np.ndarray, logs: np.ndarray
) -> _SolverState:
    """Compute the solver state in one scan of the products.

    A market is a (region, contract type) pair; `levels` holds each market's two indices into `logs`.
    """
    partition_terms = products.mapInArrow(
        partial(_compute_partition_terms, logs=logs, levels=levels),
        "slot bigint, term double",
    )
    indices, sums = partition_terms.groupBy("slot").sum("term").toArrow().columns
    terms = np.bincount(indices, sums, 1 + len(levels) + len(logs) ** 2)
    (likelihood,), fitted, overlap = np.split(terms, [1, 1 + len(levels)])
    upper = np.diag(_sum_by_level(levels, fitted)) - overlap.reshape(
        len(logs), len(logs)
    )
    upper[levels[:, 0], levels[:, 1]] += fitted
    return _SolverState(
        logs,
        likelihood + actual @ logs,
        actual - _sum_by_level(levels, fitted),
        upper + np.triu(upper, 1).T,
    )


def _newton_step(
    state: _SolverState, actual: np.ndarray, max_step: float
) -> np.ndarray:
    scale = actual**-0.5
    # Factors are identifiable only up to a common scale, so the Hessian is singular without a small ridge term.
    curvature = state.curvature * np.outer(scale, scale) + _EPSILON * np.eye(len(scale))
    step = np.linalg.solve(curvature, state.gap * scale) * scale
    return step * max_step / max(max_step, np.abs(step).max())


def _solve_newton(
    products: DataFrame, levels: np.ndarray, actual: np.ndarray, tolerance: float
) -> tuple[np.ndarray, int, float]:
    """Return the log factors that reproduce the `actual` costs, the iteration count and the remaining imbalance."""
    best_state = None
    logs = np.zeros(len(actual))
    max_step = _FIRST_REACH
    for iteration in range(1, _MAX_ITERATIONS + 1):
        state = _evaluate_likelihood(products, levels, actual, logs)
        imbalance = float(np.abs(state.gap / actual).max())
        if imbalance <= tolerance:
            return logs, iteration, imbalance
        overshot = (
            best_state
            and state.likelihood
            < best_state.likelihood - _EPSILON * abs(best_state.likelihood)
        )
        if overshot:
            logs = (best_state.logs + logs) / 2
            max_step = _FIRST_REACH
        else:
            best_state = state
            logs = logs + _newton_step(state, actual, max_step)
            max_step = min(2 * max_step, _MAX_REACH)
    raise ConvergenceError(
        f"an imbalance of {imbalance:.2g} is left after {_MAX_ITERATIONS} rounds"
    )


def _with_market_columns(
    cells: DataFrame, markets: pd.DataFrame, **columns: np.ndarray
) -> DataFrame:
    lookup = pa.Table.from_pandas(markets[["regiao", "tipo"]].assign(**columns))
    return cells.join(
        broadcast_if_small(cells.sparkSession.createDataFrame(lookup), lookup.nbytes),
        ["regiao", "tipo"],
    )


def _fit_relativities(
    cells: DataFrame, markets: pd.DataFrame, tolerance: float
) -> Relativities:
    indexed_cells = _with_market_columns(cells, markets, market=np.arange(len(markets)))
    grouped_df = indexed_cells.groupBy("produto").agg(
        F.expr("double(sum(total_custo)) AS cost"),
        F.expr("collect_list(struct(market, total_vidas)) AS spread"),
    )
    products = checkpoint(
        grouped_df.selectExpr(
            "cost", "spread.market AS markets", "spread.total_vidas AS lives"
        )
    )

    region_codes, contract_codes = (
        pd.factorize(markets[name])[0] for name in ("regiao", "tipo")
    )
    levels = np.column_stack([region_codes, contract_codes + region_codes.max() + 1])
    logs, iterations, imbalance = _solve_newton(
        products, levels, _sum_by_level(levels, markets["cost"].to_numpy()), tolerance
    )
    region_factors, contract_factors = np.exp(logs[levels]).T

    cells_with_factors = _with_market_columns(
        cells, markets, regiao_factor=region_factors, tipo_factor=contract_factors
    )
    product_window = Window.partitionBy("produto")
    total_weighted_lives = F.sum(
        F.expr("total_vidas * regiao_factor * tipo_factor")
    ).over(product_window)
    fitted_cells = cells_with_factors.withColumn(
        "produto_factor",
        F.sum("total_custo").over(product_window) / total_weighted_lives,
    )
    return Relativities(fitted_cells, iterations, imbalance)


def fit_cost_relativities(fact: DataFrame, *, tolerance: float = 1e-8) -> Relativities:
    """Fit relativities on the (product, region, contract type) cells with positive lives and cost."""
    valid_df = fact.select(*FACTORS, "vidas", "custo").dropna(subset=list(FACTORS))
    cells = checkpoint(
        sum_measures(valid_df, FACTORS).where("total_vidas > 0 AND total_custo > 0")
    )
    market_costs = cells.groupBy("regiao", "tipo").agg(
        F.expr("double(sum(total_custo)) AS cost")
    )
    markets = pd.DataFrame(sorted(market_costs.collect()), columns=market_costs.columns)
    if markets.empty:
        return Relativities(
            cells.withColumns({f"{name}_factor": F.lit(1.0) for name in FACTORS}),
            0,
            0.0,
        )
    fit = _fit_relativities(cells, markets, tolerance)
    log.info(
        "balanced the cost relativities in %d rounds, to within %.2g",
        fit.rounds,
        fit.imbalance,
    )
    return fit
