"""Compute row numbers, running totals and contiguous ids without moving a whole table to a single partition.

Rows are split into ordered slices (sort partitions or hash buckets), numbered within each, and offset by the totals
of the preceding slices. Only the offsets are broadcast: one per task, or more if a size check shows that they fit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planledger.functions.months import month_number
from planledger.runtime import broadcast_if_small, checkpoint, target_parallelism

_SLICES_PER_TASK = 4
_MAX_SLICE_BITS = 14
_OFFSET_BYTES = 16
_MIN_ROWS_PER_TASK = 10_000

# A hash slice exceeding twice the average size by this many rows is skewed by rows with identical numeric values.
_SKEW_THRESHOLD_ROWS = 100_000


def _sum_preceding_slices(value_col: str, *within: str) -> Column:
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))


def top_n(rows: DataFrame, order_cols: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows by `order_cols` with a 1-based `position` prepended. Each task keeps only `n` rows."""
    position = F.row_number().over(Window.orderBy(*order_cols))
    return rows.orderBy(*order_cols).limit(n).select(position.alias("position"), "*")


def _materialize_slices(sorted_df: DataFrame) -> DataFrame:
    """Checkpoint a sorted DataFrame with each row's partition id and a sequence number within that partition.

    Spark resamples range partition boundaries each time a sort runs, so offsets and rows must both be read
    from the same checkpoint.
    """
    index_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(index_cols))


def with_position(sorted_df: DataFrame, *within: str) -> DataFrame:
    """Prepend a 1-based `position` column to a sorted DataFrame of any size.

    For a union of a few sorted inputs, `within` names the columns that identify each input, and each is numbered from 1.
    """
    rows = _materialize_slices(sorted_df)
    keys = ["_slice", *within]
    slices = rows.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    offsets = slices.select(
        *keys,
        (_sum_preceding_slices("_rows", *within) - F.col("_first") + 1).alias("_shift"),
    )
    return rows.join(F.broadcast(offsets), keys).select(
        F.expr("_serial + _shift AS position"), *sorted_df.columns
    )


def with_running_total(sorted_df: DataFrame, value_col: str) -> DataFrame:
    """Add `position` and the `running_total` and `grand_total` of `value_col` to a sorted DataFrame of any size."""
    rows = _materialize_slices(sorted_df)
    slices = rows.groupBy("_slice").agg(
        F.count("*").alias("_rows"), F.sum(value_col).alias("_amount")
    )
    offsets = slices.select(
        "_slice",
        _sum_preceding_slices("_rows").alias("_rows_before"),
        _sum_preceding_slices("_amount").alias("_amount_before"),
        F.sum("_amount").over(Window.partitionBy()).alias("grand_total"),
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.join(F.broadcast(offsets), "_slice").select(
        (F.col("_rows_before") + F.count("*").over(running_window)).alias("position"),
        *sorted_df.columns,
        (F.col("_amount_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        "grand_total",
    )


def assign_ids_by_month(fact: DataFrame, *, after: int = 0) -> DataFrame:
    """Assign contiguous ids in month order. The output is clustered by month, so writing needs no second shuffle."""
    return assign_ids(fact, after=after, within=month_number("periodo"))


def assign_ids(
    rows: DataFrame,
    *,
    after: int = 0,
    within: Column | None = None,
    crowded_rows: int = _SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Prepend an `id` column from `after` + 1 to `after` + N for N rows, giving each task an equal id range.

    Rows are ordered by `within` (an optional low-cardinality integer), then by a hash, then by their column values.
    Ids are therefore independent of row order, file splits and cluster size, and hot products and months spread evenly.
    The hash excludes string columns, so the pass that counts rows per slice does not have to read or clean them.
    """
    columns = rows.columns
    max_tasks = target_parallelism(rows.sparkSession)
    slice_bits = min((max_tasks * _SLICES_PER_TASK).bit_length(), _MAX_SLICE_BITS)
    hashed = _hashed(rows, F.lit(0) if within is None else within, slice_bits)
    slices = checkpoint(_compute_slice_offsets(hashed, slice_bits, crowded_rows))
    stats = slices.first()
    if stats is None:
        return rows.select(F.lit(after).cast("bigint").alias("id"), *columns)

    def join_offsets(offsets: DataFrame) -> DataFrame:
        return hashed.join(
            broadcast_if_small(offsets, stats.slices * _OFFSET_BYTES), "_slice"
        )

    num_tasks = min(max_tasks, stats.ordinary_rows // _MIN_ROWS_PER_TASK + 1)
    task_expr = (
        f"int(_ordinary_before div {stats.ordinary_rows // num_tasks + 1}) AS _task"
    )
    non_skewed = join_offsets(
        slices.filter("NOT _crowded").selectExpr("_slice", "_before", task_expr)
    )
    # Hashes compress poorly, so recompute them after the shuffle, where `_before` identifies each slice.
    slice_window = Window.partitionBy("_before", "_task").orderBy(
        _row_hash(rows), *columns
    )
    position = F.col("_before") + F.count("*").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rows_with_ids = non_skewed.repartitionById(num_tasks, "_task").select(
        (position + after).alias("id"), *columns
    )
    if not stats.any_crowded:
        return rows_with_ids

    # A skewed slice would overload one task. Count duplicates before the shuffle, then range-partition the distinct rows.
    skewed = join_offsets(
        slices.filter("_crowded").select("_slice", "_ordinary_before")
    )
    order_cols = ["_group", "_hash", *columns]
    duplicate_counts = skewed.groupBy("_ordinary_before", *order_cols).agg(
        F.count("*").alias("_copies")
    )
    last_id = F.col("_ordinary_before") + F.col("running_total") + after
    id_ranges = with_running_total(
        duplicate_counts.orderBy(*order_cols), "_copies"
    ).withColumn("_last", last_id)
    return rows_with_ids.unionByName(
        _explode_id_ranges(id_ranges, crowded_rows).select("id", *columns)
    )


def _row_hash(rows: DataFrame) -> Column:
    hash_cols = [
        name for name, dtype in rows.dtypes if dtype != "string"
    ] or rows.columns
    return F.xxhash64(*hash_cols)


def _hashed(rows: DataFrame, group_key: Column, slice_bits: int) -> DataFrame:
    """Assign each row to one of its group's 2^`slice_bits` slices, ordered by `_group` and `_hash`."""
    keyed = rows.withColumns(
        {
            "_group": F.coalesce(group_key, F.lit(-1)).cast("bigint"),
            "_hash": _row_hash(rows),
        }
    )
    return keyed.withColumn(
        "_slice",
        F.shiftleft("_group", slice_bits) + F.shiftright("_hash", 64 - slice_bits),
    )


def _compute_slice_offsets(
    hashed: DataFrame, slice_bits: int, crowded_rows: int
) -> DataFrame:
    """Compute each slice's skew flag and row offsets (overall and non-skewed only), plus global statistics."""
    slice_sizes = hashed.groupBy("_group", "_slice").agg(F.count("*").alias("_rows"))
    avg_size = (
        F.sum("_rows").over(Window.orderBy("_group").rangeBetween(0, 0)) / 2**slice_bits
    )
    flagged_slices = slice_sizes.withColumn(
        "_crowded", F.col("_rows") > 2 * avg_size + crowded_rows
    )
    global_window = Window.partitionBy()
    return flagged_slices.withColumn(
        "_ordinary", F.expr("if(_crowded, 0, _rows)")
    ).select(
        "_slice",
        "_crowded",
        _sum_preceding_slices("_rows").alias("_before"),
        _sum_preceding_slices("_ordinary").alias("_ordinary_before"),
        F.count("*").over(global_window).alias("slices"),
        F.sum("_ordinary").over(global_window).alias("ordinary_rows"),
        F.max("_crowded").over(global_window).alias("any_crowded"),
    )


def _explode_id_ranges(id_ranges: DataFrame, chunk_size: int) -> DataFrame:
    """Explode each row into `_copies` ids ending at `_last`, distributing long ranges across tasks in chunks."""
    starts = F.sequence(F.expr("_last - _copies + 1"), "_last", F.lit(chunk_size))
    chunks = id_ranges.withColumn("_start", F.explode(starts)).repartition(
        target_parallelism(id_ranges.sparkSession), "_start"
    )
    return chunks.withColumn(
        "id",
        F.explode(
            F.sequence("_start", F.least(F.col("_start") + chunk_size - 1, "_last"))
        ),
    )
