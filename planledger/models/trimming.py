"""Typical cost per life by product, computed by iteratively removing high-cost outliers (sigma clipping).

Trimming only removes a product's highest values and needs just three aggregates of the rest. Each pass
therefore reduces a product to those aggregates and a bounded upper tail, then runs as many iterations as
possible within the tail. If the cutoff falls below the tail, the product gets another pass over the values
within that cutoff. The result is exact, and no task holds more than the tail of a skewed product.
"""

from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from planledger.functions.indicators import ROW
from planledger.runtime import broadcast_if_small, checkpoint, measure_text_bytes
from planledger.schema import MONEY_TOTAL

_NUM_SLICES = 64
_TAIL_PER_SLICE = 2_000
_NO_FLOOR = -(2**63)
_TRIM_RESULT_TYPE = pa.struct(
    {"ceiling": pa.int64(), "rounds": pa.int32(), "settled": pa.bool_()}
)


def _trim_batch(
    sums: pa.Array, floor: pa.Array, tails: pa.Array, tail_counts: pa.Array, sigmas: int
) -> pa.Array:
    """Trim a batch of products and return each one's cutoff, iteration count and convergence flag.

    `sums` holds each product's row count, sum and sum of squares; the sums can overflow 64 bits. `tails` holds the
    distinct tail values in ascending order, with frequencies in `tail_counts`. `floor` is the highest value outside
    the tail, if any.
    """
    row_counts, totals, sum_squares = (
        np.array([int(value) for value in sums.flatten().to_pylist()], object)
        .reshape(-1, 3)
        .T
    )
    values = tails.flatten().to_numpy()
    counts = tail_counts.flatten().to_numpy()
    product_idx = tails.value_parent_indices().to_numpy()
    floors = floor.fill_null(_NO_FLOOR).to_numpy()
    cutoffs = values[np.cumsum(tails.value_lengths()) - 1]
    iterations = np.zeros(len(tails), np.int32)
    active = np.arange(len(tails))
    while len(active):
        scaled_margin = np.frompyfunc(isqrt, 1, 1)(
            sigmas**2 * (row_counts[active] * sum_squares[active] - totals[active] ** 2)
        )
        cutoffs[active] = np.minimum(
            cutoffs[active], (totals[active] + scaled_margin) // row_counts[active]
        )
        is_outlier = values > cutoffs[product_idx]
        for power, power_sums in enumerate((row_counts, totals, sum_squares)):
            np.subtract.at(
                power_sums,
                product_idx[is_outlier],
                counts[is_outlier].astype(object)
                * values[is_outlier].astype(object) ** power,
            )
        has_outliers = np.bincount(product_idx[is_outlier], minlength=len(tails)) > 0
        iterations[active] += (has_outliers | (floors > cutoffs))[active]
        still_active = has_outliers & (floors <= cutoffs)
        keep_mask = ~is_outlier & still_active[product_idx]
        active = np.flatnonzero(still_active)
        values = values[keep_mask]
        counts = counts[keep_mask]
        product_idx = product_idx[keep_mask]
    return pa.StructArray.from_arrays(
        [cutoffs, iterations, floors <= cutoffs], fields=list(_TRIM_RESULT_TYPE)
    )


def _trim_result_column(sigmas: int) -> Column:
    @F.arrow_udf(from_arrow_type(_TRIM_RESULT_TYPE))
    def trim_udf(
        sums: pa.Array, floor: pa.Array, values: pa.Array, counts: pa.Array
    ) -> pa.Array:
        return _trim_batch(sums, floor, values, counts, sigmas)

    return trim_udf(
        F.array("rows", "total", "squares"), "floor", "tail.cents", "tail.rows"
    )


def _run_trim_pass(levels: DataFrame, sigmas: int, tail_per_slice: int) -> DataFrame:
    """Run one trimming pass and return each product's cutoff, iteration count, and input and removed totals."""
    cost_desc_window = Window.partitionBy(
        "produto", F.pmod(F.xxhash64("cents"), F.lit(_NUM_SLICES))
    ).orderBy(F.desc("cents"))
    flagged_df = levels.withColumn(
        "in_tail", F.row_number().over(cost_desc_window) <= tail_per_slice
    )
    product_stats = flagged_df.groupBy("produto").agg(
        *(F.sum(name).alias(name) for name in ("rows", "custo", "vidas")),
        F.expr("sum(1BD * cents * rows) AS total"),
        F.expr("sum(1BD * cents * cents * rows) AS squares"),
        F.expr("max(cents) FILTER (WHERE NOT in_tail) AS floor"),
        F.expr(
            "sort_array(collect_list(struct(cents, rows, custo, vidas)) FILTER (WHERE in_tail)) AS tail"
        ),
    )
    trim_results = product_stats.withColumn("outcome", _trim_result_column(sigmas))
    with_outliers_df = trim_results.withColumn(
        "cut", F.expr("filter(tail, level -> level.cents > outcome.ceiling)")
    )
    removed_total_exprs = (
        f"aggregate(cut.{name}, cast(0 AS {dtype}), (sum, part) -> cast(sum + part AS {dtype})) AS cut_{name}"
        for name, dtype in (
            ("rows", "bigint"),
            ("custo", MONEY_TOTAL),
            ("vidas", "bigint"),
        )
    )
    return with_outliers_df.selectExpr(
        "produto", "outcome.*", "rows", "custo", "vidas", *removed_total_exprs
    )


def trimmed_cost_level(
    fact: DataFrame, *, sigmas: int = 3, tail_per_slice: int = _TAIL_PER_SLICE
) -> DataFrame:
    """Compute each product's cost per life after iteratively removing outliers until none remain.

    An outlier is a row whose cost per life is more than `sigmas` standard deviations above its product's mean.
    """
    eligible_df = fact.where("vidas > 0 AND custo IS NOT NULL")
    levels = eligible_df.groupBy(
        "produto", ROW.cost_per_life.units(2).alias("cents")
    ).agg(
        F.count("*").alias("rows"),
        F.sum("custo").alias("custo"),
        F.sum("vidas").alias("vidas"),
    )
    pass_results = []
    while True:
        pass_results.append(checkpoint(_run_trim_pass(levels, sigmas, tail_per_slice)))
        unconverged_df = (
            pass_results[-1]
            .where("NOT settled")
            .selectExpr("produto AS unsettled", "ceiling")
        )
        if not (size_bytes := measure_text_bytes(unconverged_df)):
            break
        join_condition = F.expr("produto <=> unsettled AND cents <= ceiling")
        levels = checkpoint(
            levels.join(
                broadcast_if_small(unconverged_df, size_bytes),
                join_condition,
                "left_semi",
            )
        )

    by_product = reduce(DataFrame.unionByName, pass_results).groupBy("produto")
    return by_product.agg(
        F.expr("int(sum(rounds)) AS rounds"),
        F.expr("max(rows) AS all_rows"),
        F.expr("max_by(custo, rows) AS all_custo"),
        *(
            F.expr(f"max({name} - cut_{name}) FILTER (WHERE settled) AS {name}")
            for name in ("rows", "custo", "vidas")
        ),
    ).selectExpr(
        "produto",
        "rounds",
        "rows AS rows_kept",
        "all_rows - rows AS rows_removed",
        f"cast(all_custo - custo AS {MONEY_TOTAL}) AS custo_removed",
        f"{ROW.cost_per_life.sql()} AS custo_por_vida",
    )
