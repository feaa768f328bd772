"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

Each vector is assigned to a cell. A query probes cells nearest first, and their entries are reranked by exact
distance. The probe count is calibrated against brute-force search on a sample of the vectors, so clustered data needs
few probes and unclustered data gets as many as the target recall requires.

Cells are concatenated and split into equal-sized shards, so small cells share a shard and a large cell spans many.
Each task processes one shard together with a bounded block of the queries that probe it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from planledger.llm.batches import as_matrix
from planledger.llm.corpus import bounded_sample
from planledger.llm.multi_index import Codebooks
from planledger.runtime import checkpoint, prepare_lookup_join, target_parallelism

MAX_TRAINING_VECTORS = 32_768
CALIBRATION_QUERIES = 256
MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 8
_MIN_CENTROIDS = 16
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)


@dataclass(frozen=True, eq=False)
class MultiIndex:
    """Indexed `entries` (`vec_id`, `vector`, `cell`), cell sizes, and the number of cells to probe (`depth`)."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    depth: int


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select `vec_id` and a double-precision `vector` from rows with a non-null id and a finite, non-zero vector."""
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _prepare_queries(embeddings: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _select_valid_vectors(embeddings).where(
        F.size("vector") == dimensions
    )
    return valid_vectors.groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min("vector").alias("query")
    )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges [start, end)."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)


def _rerank(
    entries: pa.Table, queries: pa.Table, count: int, dimensions: int
) -> pa.Table:
    """Return the `count` nearest entries for each query, restricted to its `cells` if that column is present."""
    entries = entries.sort_by("cell")
    result_batches = []
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = as_matrix(entries["vector"], dimensions)
    query_vectors = as_matrix(queries["query"], dimensions)
    for query_index, query_id in enumerate(queries["query_id"].to_numpy()):
        if "cells" in queries.column_names:
            probed_cells = queries["cells"][query_index].values.to_numpy()
            candidates = _concat_ranges(
                np.searchsorted(cells, probed_cells),
                np.searchsorted(cells, probed_cells, side="right"),
            )
        else:
            candidates = np.arange(len(ids))
        candidates = candidates[ids[candidates] != query_id]
        scores = np.sqrt(
            ((vectors[candidates] - query_vectors[query_index]) ** 2).sum(axis=1)
        )
        shortlist = np.flatnonzero(scores <= np.sort(scores)[:count].max(initial=0))
        top_k = shortlist[
            np.lexsort((ids[candidates[shortlist]], scores[shortlist]))[:count]
        ]
        columns = [
            np.full(len(top_k), query_id),
            ids[candidates[top_k]],
            scores[top_k],
            cells[candidates[top_k]],
        ]
        result_batches.append(pa.record_batch(columns, schema=_RESULT_SCHEMA))
    return pa.Table.from_batches(result_batches, _RESULT_SCHEMA).combine_chunks()


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).where(F.col("rank") <= count)


def _brute_force_search(index: MultiIndex, queries: pa.Table, count: int) -> DataFrame:
    """Find exact neighbours by sending a bounded set of queries to every partition, without shuffling the entries."""
    dimensions = index.codebooks.dimensions

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(pa.table(batch), queries, count, dimensions).to_batches()

    return _select_top_k(
        index.entries.mapInArrow(search_batches, from_arrow_schema(_RESULT_SCHEMA)),
        count,
    )


def _calibrate_probe_count(
    index: MultiIndex, sample: pa.Table, recall: float, count: int
) -> int:
    """Estimate how many cells a query must probe to reach the target `recall` of its `count` true neighbours."""
    query_vectors = dict(
        zip(
            sample["vec_id"].to_pylist(),
            as_matrix(sample["vector"], index.codebooks.dimensions),
        )
    )
    ground_truth = _brute_force_search(
        index,
        pa.table(
            {"query_id": list(query_vectors), "query": list(query_vectors.values())}
        ),
        count,
    )
    depths = [
        index.codebooks.depth_of(query_vectors[neighbour.query_id], neighbour.cell)
        for neighbour in ground_truth.collect()
    ]
    return int(np.quantile(depths, recall, method="higher")) if depths else index.depth


def build_index(
    embeddings: DataFrame,
    *,
    recall: float = 0.98,
    count: int = 10,
    num_centroids: int | None = None,
    max_training_vectors: int = MAX_TRAINING_VECTORS,
    seed: int = 1,
) -> MultiIndex:
    """Index all valid rows (`vec_id`, `embedding`), targeting the given `recall` of the `count` true neighbours.

    The codebooks are fitted on at most `max_training_vectors` rows, and the first `CALIBRATION_QUERIES` of them are
    searched by brute force to calibrate the probe count. `num_centroids` is per codebook, and by default scales with
    the square root of the row count.

    A row is skipped if its id or vector is null, if its vector is empty, zero or contains a null or non-finite value,
    or if its dimension isn't the most common one. Duplicate rows are indexed separately. Other columns are ignored.
    """
    vectors = _select_valid_vectors(embeddings)
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, num_vectors = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    vectors = vectors.where(F.size("vector") == dimensions)
    sample = bounded_sample(
        vectors, max_training_vectors, seed, row_count=num_vectors
    ).toArrow()
    num_centroids = num_centroids or min(
        max(math.isqrt(num_vectors // _ENTRIES_PER_CELL), _MIN_CENTROIDS), MAX_CENTROIDS
    )
    codebooks = Codebooks.fit(
        as_matrix(sample["vector"], dimensions) if num_vectors else np.zeros((1, 1)),
        num_centroids,
        seed,
    )

    @F.arrow_udf("int")
    def assign_cell(values: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(as_matrix(values, dimensions)), pa.int32())

    entries = checkpoint(vectors.withColumn("cell", assign_cell("vector")))
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    nonempty_cells, sizes = entries.groupBy("cell").count().toArrow().columns
    cell_sizes[nonempty_cells.to_numpy()] = sizes.to_numpy()
    index = MultiIndex(entries, codebooks, cell_sizes, depth=codebooks.cell_count)
    if recall >= 1 or not num_vectors:
        return index
    return replace(
        index,
        depth=_calibrate_probe_count(
            index, sample.slice(0, CALIBRATION_QUERIES), recall, count
        ),
    )


def _assign_shards(index: MultiIndex, rows_per_shard: int) -> DataFrame:
    """Assign each entry a `shard` based on a pseudo-random offset within its cell."""
    sizes = index.cell_sizes
    ends = np.cumsum(index.cell_sizes)

    @F.arrow_udf("bigint")
    def compute_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            (ends[cells.to_numpy()] - 1 - hashes.to_numpy() % sizes[cells.to_numpy()])
            // rows_per_shard
        )

    hashed_entries = index.entries.withColumn(
        "draw", F.xxhash64(F.monotonically_increasing_id())
    )
    return hashed_entries.withColumn("shard", compute_shard("cell", "draw")).drop(
        "draw"
    )


def _route_queries_to_shards(
    index: MultiIndex, queries: DataFrame, rows_per_shard: int
) -> DataFrame:
    """Return one row per query and probed `shard`, with the `cells` to probe in that shard."""
    codebooks = index.codebooks
    depth = index.depth
    sizes = index.cell_sizes
    ends = np.cumsum(index.cell_sizes)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_index, query_vector in enumerate(
                as_matrix(batch["query"], codebooks.dimensions)
            ):
                cells = np.sort(
                    np.fromiter(
                        islice(codebooks.traverse(query_vector), depth), np.int32
                    )
                )
                cells = cells[sizes[cells] > 0]
                first_shard = (ends[cells] - sizes[cells]) // rows_per_shard
                last_shard = (ends[cells] - 1) // rows_per_shard
                shards, counts = np.unique(
                    _concat_ranges(first_shard, last_shard + 1), return_counts=True
                )
                shard_cells = pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(counts)),
                    cells.repeat(last_shard + 1 - first_shard),
                )
                query_rows = batch.take(np.full(len(shards), query_index))
                yield query_rows.append_column("shard", pa.array(shards)).append_column(
                    "cells", shard_cells
                )

    return queries.mapInArrow(
        route_batches,
        "query_id bigint, query array<double>, shard bigint, cells array<int>",
    )


def _search(
    index: MultiIndex, queries: DataFrame, count: int, group_rows: int
) -> DataFrame:
    dimensions = index.codebooks.dimensions
    num_tasks = target_parallelism(queries.sparkSession)
    rows_per_shard = min(group_rows, int(index.cell_sizes.sum()) // num_tasks + 1)
    probes = checkpoint(
        _route_queries_to_shards(
            index, queries.repartition(num_tasks, "query_id"), rows_per_shard
        )
    )
    block_counts = prepare_lookup_join(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / group_rows).alias("blocks"))
    )
    salted_probes = probes.join(block_counts, "shard").withColumn(
        "block", F.pmod(F.xxhash64("query_id"), "blocks")
    )
    entries = _assign_shards(index, rows_per_shard).join(
        block_counts.toDF("shard", "copies"), "shard"
    )
    replicated_entries = entries.withColumn(
        "block", F.expr("explode(sequence(0L, copies - 1))")
    )

    def rerank_group(shard_entries: pa.Table, block_queries: pa.Table) -> pa.Table:
        return _rerank(shard_entries, block_queries, count, dimensions)

    cogrouped = replicated_entries.groupBy("shard", "block").cogroup(
        salted_probes.groupBy("shard", "block")
    )
    return _select_top_k(
        cogrouped.applyInArrow(rerank_group, from_arrow_schema(_RESULT_SCHEMA)), count
    ).drop("cell")


def nearest_neighbours(
    index: MultiIndex, queries: DataFrame, *, count: int = 10, group_rows: int = 8192
) -> DataFrame:
    """Find `count` approximate nearest neighbours for each query (`vec_id`, `embedding`).

    Returns `query_id`, `rank`, `vec_id` and `score`, the exact Euclidean distance. Ties are broken by the smaller id,
    and entries with the query's own id are excluded. A query whose probed cells contain too few entries falls back to
    exhaustive search, so it gets `count` neighbours if that many exist. `group_rows` is the approximate limit on both
    the entries and the queries that a task holds at once.

    Queries are validated as in `build_index`; for duplicate ids, the lexicographically smallest vector is used. The
    result is empty if the index is empty or there are no valid queries.
    """
    queries = checkpoint(_prepare_queries(queries, index.codebooks.dimensions))
    results = checkpoint(_search(index, queries, count, group_rows))
    incomplete_queries = checkpoint(
        queries.join(results.where(F.col("rank") == count), "query_id", "left_anti")
    )
    if not incomplete_queries.count():
        return results
    exhaustive_results = _search(
        replace(index, depth=index.codebooks.cell_count),
        incomplete_queries,
        count,
        group_rows,
    )
    return results.join(incomplete_queries, "query_id", "left_anti").unionByName(
        exhaustive_results
    )


def measure_recall(
    index: MultiIndex, queries: DataFrame, *, count: int = 10, max_queries: int = 1024
) -> float:
    """Return recall at `count` for a sample of `queries`, or 1 if there are no true neighbours."""
    sampled_queries = checkpoint(
        bounded_sample(
            _prepare_queries(queries, index.codebooks.dimensions), max_queries
        )
    )
    results = nearest_neighbours(
        index, sampled_queries.toDF("vec_id", "embedding"), count=count
    )
    ground_truth = checkpoint(
        _brute_force_search(index, sampled_queries.toArrow(), count)
    )
    num_missed = ground_truth.join(results, ["query_id", "vec_id"], "left_anti").count()
    return 1 - num_missed / max(ground_truth.count(), 1)
