import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from planledger.llm.mixing import (
    Mixture,
    assign_cyclic_weights,
    mix_sources,
    compute_repetitions,
    water_fill,
)
from tests.compare import assert_same_rows, values
from tests.llm.builders import documents_df, with_clashing_columns

MIXTURE = Mixture(budget=1.5, max_epochs=2)


def weights(spark, *rows: tuple):
    return spark.createDataFrame(rows, "source string, weight double")


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        pytest.param(0.05, [25, 50 / 3, 25 / 3, 0, 0], id="no source is clamped"),
        pytest.param(0.25, [100, 100, 50, 0, 0], id="one is"),
        pytest.param(0.5, [100, 200, 200, 0, 0], id="its excess clamps the next"),
        pytest.param(3.0, [100, 200, 1500, 0, 0], id="all are"),
        pytest.param(0.0, [0] * 5, id="no budget"),
    ],
)
def test_water_fill_redistributes_excess_by_weight_within_source_caps(
    spark, budget, expected
):
    rows = [(50, 3.0), (100, 2.0), (750, 1.0), (0, 9.0), (100, 0.0)]
    targets = water_fill(
        spark.createDataFrame(rows, "source_size bigint, weight double"),
        Mixture(budget, 2),
    )
    assert [target for (target,) in values(targets, "target")] == pytest.approx(
        expected
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = documents_df(
        spark,
        *((0, "", None, source) for source in ("é", None, "a", "s10", "s2", "Z", "a")),
    )
    assert dict(values(assign_cyclic_weights(docs, (3, 1, 2)))) == {
        "Z": 3,
        "a": 1,
        "s10": 2,
        "s2": 3,
        "é": 1,
        None: 2,
    }


@pytest.mark.usefixtures("no_broadcasts")
def test_each_source_meets_its_target_within_half_a_document_under_any_partitioning(
    spark,
):
    rng = random.Random(1)
    sources = rng.choices(["hot", "small", "rare", None], weights=(30, 8, 1, 8), k=3000)
    docs = documents_df(
        spark,
        *(
            (n, "w " * rng.randint(1, 40), None, source)
            for n, source in enumerate(sources)
        ),
    )
    weights_df = weights(
        spark, ("hot", 8.0), ("small", 0.5), ("rare", 2.0), (None, 2.5)
    )
    plan = compute_repetitions(docs, weights_df, MIXTURE)

    per_source = values(
        plan.groupBy("source", "target").agg(
            F.sum("taken"), F.max("copies") - F.min("copies")
        )
    )
    assert all(
        abs(sampled_size - target) <= 20 and spread <= 1
        for _, target, sampled_size, spread in per_source
    )
    assert sum(row[1] for row in per_source) == pytest.approx(
        1.5 * plan.agg(F.sum("size")).first()[0]
    )
    assert {copies for (copies,) in values(plan, "copies")} == {0, 1, 2}
    assert_same_rows(
        values(compute_repetitions(docs.repartition(7), weights_df, MIXTURE)),
        values(plan),
    )
    assert set(
        values(compute_repetitions(docs, weights_df, Mixture(1.5, 2, seed=2)))
    ) != set(values(plan))
    actual_copies = Counter(
        doc_id for (doc_id,) in values(mix_sources(docs, weights_df, MIXTURE), "doc_id")
    )
    assert actual_copies == Counter(dict(values(plan, "doc_id", "copies")))


def test_short_documents_compensate_for_long_document_at_sampling_cutoff(spark):
    sizes = [3000, *[10] * 300]
    rows = [
        (n, f"{source} " * size, None, source)
        for source in "abcdefgh"
        for n, size in enumerate(sizes)
    ]
    docs = documents_df(spark, *rows)
    weights_df = weights(spark, *((source, 1.0) for source in "abcdefgh"))
    plan = compute_repetitions(docs, weights_df, MIXTURE)

    assert set(
        values(plan.groupBy("source", "target").sum("taken").drop("source"))
    ) == {(9000.0, 9000)}
    assert set(values(plan.filter("doc_id = 0"), "copies")) == {(1,), (2,)}
    planned_copies = {
        (doc_id, source): copies
        for doc_id, source, copies in values(plan, "doc_id", "source", "copies")
    }
    assert (
        Counter(values(mix_sources(docs, weights_df, MIXTURE), "doc_id", "source"))
        == planned_copies
    )


@pytest.mark.parametrize(("budget", "copies"), [(1.4, 1), (1.6, 2)])
def test_single_document_repetitions_round_to_nearest_integer(spark, budget, copies):
    docs = documents_df(spark, (1, "w " * 100, None, "a"))
    assert values(
        compute_repetitions(docs, weights(spark, ("a", 1.0)), Mixture(budget)), "copies"
    ) == [(copies,)]


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        *[(1, None, None, "blank"), (2, " \t", None, "blank")],
        *[
            (None, "a\u00a0b c", None, "a"),
            (4, "w " * 99_996, None, "a"),
            *[(5, "twice", None, "a")] * 2,
        ],
        *[(6, "unlisted", None, "b"), (7, "negative", None, "c")],
    ]
    docs = with_clashing_columns(documents_df(spark, *rows))
    weights_df = weights(
        spark,
        ("blank", 1.0),
        ("a", 1.0),
        ("a", 1.0),
        ("c", -1.0),
        ("c", float("nan")),
        ("gone", 5.0),
    )
    assert_same_rows(
        values(
            compute_repetitions(docs, weights_df, Mixture(budget=5)),
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
        ),
        [
            *[
                (1, 0, 0, 0.0, 0),
                (2, 0, 0, 0.0, 0),
                (6, 1, 1, 0.0, 0),
                (7, 1, 1, 0.0, 0),
            ],
            *[
                (doc_id, size, 100_000, 2e5, 2 * size)
                for doc_id, size in [(None, 2), (4, 99_996), (5, 1), (5, 1)]
            ],
        ],
    )
    assert_same_rows(
        values(mix_sources(docs, weights_df, Mixture(budget=5))),
        values(docs.filter("source = 'a'")) * 2,
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents_df(spark)
    assert (
        compute_repetitions(docs, assign_cyclic_weights(docs, [1])).collect()
        == mix_sources(docs, weights(spark)).collect()
        == []
    )
