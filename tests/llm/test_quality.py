"""Tests for the quality classifier. Low-quality examples are generated by corrupting prose."""

import random

import numpy as np
import pytest

from planledger.llm.positive_unlabelled import (
    estimate_prior,
    minimise_risk,
    non_negative_risk,
    sigmoid,
)
from planledger.llm.quality import fit_quality_model, quality_features, score_quality
from planledger.llm.text_shape import FEATURES, extract_shape_features
from planledger.runtime import checkpoint
from tests.compare import values
from tests.llm.builders import (
    documents_df,
    documents_from_texts,
    random_prose,
    with_clashing_columns,
)

CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:1] * 60),
)


def mixed_texts(seed: int, count: int) -> list[str]:
    """Generate random prose, corrupting the first three of every ten texts."""
    rng = random.Random(seed)
    texts = (random_prose(rng, rng.randint(2, 30)) for _ in range(count))
    return [
        CORRUPTIONS[n % 10](text) if n % 10 < 3 else text
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def features(spark):
    return checkpoint(
        quality_features(documents_from_texts(spark, mixed_texts(1, 3000)))
    )


@pytest.fixture(scope="module")
def model(features):
    return fit_quality_model(
        features.filter("doc_id % 10 > 6"), features, block_rows=2000
    )


def test_features_match_hand_computed_values():
    actual = dict(
        zip(FEATURES, extract_shape_features(["Go go go NOW!\n| 42\n| 42"])[0])
    )
    expected = {
        "capitals": 4 / 23,
        "stuttered_words": 1 / 8,
        "shouted_words": 1 / 8,
        "words_without_letters": 4 / 8,
    }
    expected |= {
        "distinct_words": 5 / 8,
        "repeated_lines": 1 / 3,
        "finished_lines": 1 / 3,
        "words_with_signs": 3 / 8,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("prior", [0.2, 0.85])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(1)

    def sample_features(labels: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [rng.normal(4 * labels - 2), rng.normal(0 * labels), np.ones(len(labels))]
        )

    labels = rng.random(8000) < prior
    positives = sample_features(np.ones(4000))
    unlabelled = sample_features(labels)
    estimated_prior = estimate_prior(positives, unlabelled)
    weights = minimise_risk(positives, unlabelled, estimated_prior)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert ((sigmoid(unlabelled @ weights) > 0.5) == labels).mean() > 0.96
    assert (
        0 <= non_negative_risk(weights, positives, unlabelled, estimated_prior) < 0.06
    )


def test_negative_class_risk_stays_non_negative():
    rng = np.random.default_rng(2)
    positives = rng.normal(size=(20, 200))
    unlabelled = rng.normal(size=(60, 200))
    weights = minimise_risk(positives, unlabelled, 0.5)
    assert (
        sigmoid(unlabelled @ weights).mean() - 0.5 * sigmoid(positives @ weights).mean()
        > -0.02
    )


def test_classifies_held_out_clean_and_corrupted_texts(spark, model):
    scores = values(
        score_quality(
            quality_features(documents_from_texts(spark, mixed_texts(2, 500))), model
        )
    )
    assert (
        np.mean([(score >= 0.3) == (doc_id % 10 >= 3) for doc_id, score in scores])
        > 0.99
    )
    assert model.prior == pytest.approx(0.7, abs=0.05)


def test_model_is_independent_of_partitioning(features, model):
    repartitioned_df = features.repartition(5)
    assert (
        fit_quality_model(
            repartitioned_df.filter("doc_id % 10 > 6"),
            repartitioned_df,
            block_rows=2000,
        )
        == model
    )


def test_handles_edge_case_rows(spark, model):
    prose = random_prose(random.Random(3), 10)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, prose + " buy" * 500_000),
        *[(None, prose)] * 2,
        (5, "😀"),
    ]
    scores = values(
        score_quality(
            quality_features(with_clashing_columns(documents_df(spark, *rows))), model
        )
    )
    assert scores[:3] == [(1, 0.0), (2, 0.0), (3, 0.0)] and scores[4] == scores[5]
    assert scores[3][1] < 0.3 < scores[4][1] <= 1 and 0 <= scores[6][1] <= 1


def test_score_falls_back_to_prior_without_training_rows(spark, features):
    empty_df = quality_features(documents_df(spark))
    assert score_quality(
        features, fit_quality_model(empty_df, features, prior=0.8)
    ).first().score == pytest.approx(0.8)
    assert (
        score_quality(empty_df, fit_quality_model(empty_df, empty_df)).collect() == []
    )
