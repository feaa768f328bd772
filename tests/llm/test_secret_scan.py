"""Tests for secret scanning. All credentials are synthetic test values and grant no access."""

import random
import string
from hashlib import sha256

import numpy as np
import pytest

from planledger.llm.forest import fit_forest
from planledger.llm.secret_scan import (
    DICTIONARY,
    find_secrets,
    fit_secret_filter,
    find_secret_candidates,
)
from tests.compare import values
from tests.llm.builders import (
    documents_df,
    documents_from_texts,
    random_prose,
    with_clashing_columns,
)


def random_key(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 48))
    )


def labelled_rows(seed: int, count: int) -> list[tuple]:
    """Generate rows where every fourth has a secret. Negatives differ in variable name, value or file path."""
    rng = random.Random(seed)
    templates = [
        lambda: (f'api_key = "{random_key(rng)}"', "src/client.py"),
        lambda: (f'checksum = "{random_key(rng)}"', "src/client.py"),
        lambda: (f'api_key = "{"_".join(rng.sample(DICTIONARY, 5))}"', "src/client.py"),
        lambda: (f'api_key = "{random_key(rng)}"', "tests/client.py"),
    ]
    lines = (templates[doc_id % 4]() for doc_id in range(count))
    return [
        (doc_id, f"{random_prose(rng, 2)}\n{line}\n", None, path)
        for doc_id, (line, path) in enumerate(lines)
    ]


def labelled_findings(spark, seed: int):
    candidates_df = find_secret_candidates(
        documents_df(spark, *labelled_rows(seed, 800)), path="source"
    )
    return candidates_df.selectExpr(
        "*", "if(doc_id < 20, NULL, doc_id % 4 = 0) AS is_secret"
    )


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_filter(labelled_findings(spark, 1), max_findings=600)


def test_candidates_are_long_tokens_and_assigned_values(spark):
    text = f"😀 pwd='p4ss!w0rd' \"not assigned\" {'A1' * 10}== {'b' * 19} X=n0t-r3al db://me:m4de.up!@host"
    candidates = values(
        find_secret_candidates(documents_from_texts(spark, [text])),
        "start",
        "end",
        "value",
    )
    assert [value for *_, value in candidates] == [
        "p4ss!w0rd",
        "A1" * 10 + "==",
        "n0t-r3al",
        "m4de.up!",
    ]
    assert all(text[start:end] == value for start, end, value in candidates)


def test_forest_filters_held_out_false_positives(spark, forest):
    secrets_df = find_secrets(
        documents_df(spark, *labelled_rows(2, 400)), forest, path="source"
    )
    assert (
        len(
            {doc_id for (doc_id,) in values(secrets_df, "doc_id")}
            ^ set(range(0, 400, 4))
        )
        <= 2
    )


def test_forest_is_independent_of_partitioning(spark, forest):
    assert (
        fit_secret_filter(labelled_findings(spark, 1).repartition(5), max_findings=600)
        == forest
    )


def test_forest_compiled_to_sql_predicts_two_feature_rule(spark):
    grid_df = spark.range(400).selectExpr(
        "double(id % 20) - 9.5 AS x", "(id div 20) / 1e5 AS y"
    )
    training_df = grid_df.selectExpr("double(x < 0 AND y > 5e-5) AS label", "x", "y")
    labels, votes = np.array(
        values(training_df, "label", fit_forest(training_df, max_rows=400).votes())
    ).T
    assert (labels == (votes > 0.5)).all()
    with pytest.raises(ValueError, match="both labels"):
        fit_forest(training_df.filter("label = 1"), max_rows=400)


def test_handles_edge_case_rows(spark, forest):
    key = random_key(random.Random(3))
    line = f'token = "{key}"'
    long_text = f"{'é ' * 300_000}{'a' * 300_000} {line}"
    docs_df = with_clashing_columns(
        documents_df(spark, (1, None), (2, ""), (3, long_text), *[(None, line)] * 2)
    )
    actual = values(find_secrets(docs_df, forest, path="source").drop("score"))
    masked = (key[:3] + "...", sha256(key.encode()).hexdigest())
    assert actual == [
        (3, long_text.index(key), len(long_text) - 1, *masked),
        *[(None, 9, 9 + len(key), *masked)] * 2,
    ]
    assert find_secrets(documents_df(spark), forest).collect() == []
