import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from planledger.llm.multi_index import Codebooks
from planledger.llm.neighbours import build_index, measure_recall, nearest_neighbours
from tests.compare import assert_same_rows, values
from tests.llm.builders import with_clashing_columns


def embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int = 10
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1)).tolist()
        nearest = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_traversal_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(1)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    cells = list(codebooks.traverse(query))
    centroids = np.array(
        [
            np.append(codebooks.first[cell // 5], codebooks.second[cell % 5])
            for cell in cells
        ]
    )
    distances = np.linalg.norm(centroids - query, axis=1).tolist()
    assert codebooks.cells(centroids).tolist() == cells
    assert len(set(cells)) == len(cells) == 35 and distances == sorted(distances)
    assert [codebooks.depth_of(query, cell) for cell in cells] == list(range(1, 36))


@pytest.mark.parametrize(
    ("spread", "most_visited"), [(0, 0.9), (6, 0.1)], ids=["shapeless", "clustered"]
)
def test_probe_depth_adapts_to_data_and_meets_target_recall(
    spark, spread, most_visited
):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(4000, 24))
        + spread * rng.normal(size=(20, 24))[np.arange(4000) // 200]
    )
    df = embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(df, max_training_vectors=1500)
    queries_df = df.filter("vec_id % 50 = 0")
    actual_recall = recall(
        values(nearest_neighbours(index, queries_df)),
        brute_force_neighbours(vectors, range(0, 4000, 50)),
    )
    assert actual_recall >= 0.95 and measure_recall(index, queries_df) == pytest.approx(
        actual_recall
    )
    assert (
        index.entries.count() == 4000
        and index.depth < most_visited * index.codebooks.cell_count
    )


def test_exact_search_is_unaffected_by_sharding_blocking_and_duplicates(spark):
    vectors = np.random.default_rng(3).integers(1, 5, size=(600, 5)) + 1e6
    vectors[::3] = vectors[0]
    df = embeddings_df(spark, enumerate(vectors.tolist())).repartition(3)
    neighbours_df = nearest_neighbours(
        build_index(df, recall=1), df.filter("vec_id % 10 = 0"), group_rows=25
    )
    assert_same_rows(
        values(neighbours_df), brute_force_neighbours(vectors, range(0, 600, 10))
    )


def test_search_expands_when_probed_cells_have_too_few_entries(spark):
    vectors = np.random.default_rng(4).normal(size=(40, 4))
    df = embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(replace(build_index(df), depth=1), df)
    assert_same_rows(values(neighbours_df), brute_force_neighbours(vectors, range(40)))


def test_ignores_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [4.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, start=2),
    ]
    df = with_clashing_columns(embeddings_df(spark, rows))
    assert sorted(values(nearest_neighbours(build_index(df), df))) == [
        (0, 1, 1, 5),
        (1, 1, 0, 5),
        (1, 2, 0, 5),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [2.0])]], ids=["empty", "one vector of one dimension"]
)
def test_returns_no_rows_without_candidates(spark, rows):
    df = embeddings_df(spark, rows)
    assert nearest_neighbours(build_index(df), df).collect() == []
