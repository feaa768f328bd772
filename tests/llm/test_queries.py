"""Check the corpus queries on the sample tables against reference SQL, brute-force results or held-out labels."""

import re
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from planledger.llm import queries, queries_sql
from planledger.llm.__main__ import main
from tests.compare import assert_matches_sql, assert_same_rows, values
from tests.llm import test_near_dedup, test_neighbours, test_pii
from tests.llm.test_bpe import library_encoding


@pytest.fixture(scope="module")
def docs(data_dir) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_exact_duplicates(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir),
        data_dir,
        queries_sql.EXACT_DUPLICATES,
    )


def test_near_duplicates(spark, data_dir, docs):
    expected = test_near_dedup.brute_force_dedup(list(docs.text), 2)
    assert_same_rows(values(queries.near_duplicates(spark, data_dir)), expected)


def test_byte_pair_round_trip(spark, data_dir, docs):
    encoded = zip(
        docs.index, docs.text, library_encoding().encode_ordinary_batch(list(docs.text))
    )
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(values(queries.byte_pair_round_trip(spark, data_dir)), expected)


def test_document_languages(spark, data_dir, docs):
    held_out = values(
        queries.document_languages(spark, data_dir).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        len(held_out) > 250
        and np.mean([docs.lang[doc_id] == lang for doc_id, lang in held_out]) > 0.98
    )


def test_source_mixture(spark, data_dir, docs):
    mix = (
        queries.source_mixture(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(mix["size"]) == [len(text.encode().split()) for text in docs.text]
    sources = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (abs(sources.taken - sources.target) <= sources["size"] / 2).all() and (
        mix.taken <= 2 * mix["size"]
    ).all()


def test_personal_data_matches_reference_without_python_udfs_or_shuffle(
    spark, data_dir, docs, capsys
):
    expected = []
    for doc_id, spans in docs.text.map(test_pii.by_plain_patterns).items():
        counts = [
            sum(span[0] == kind for span in spans) for kind in test_pii.REFERENCE_RULES
        ]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, digest(serialised_spans), serialised_spans))
    result_df = queries.personal_data(spark, data_dir)
    assert_same_rows(values(result_df), expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_quality_scores(spark, data_dir):
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    held_out = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .toPandas()
        .merge(labels)
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_nearest_embeddings(spark, data_root):
    dataset_dir = data_root / "sf0.1"
    vectors = np.stack(
        pd.read_parquet(dataset_dir / "embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    ).astype(float)
    expected = test_neighbours.brute_force_neighbours(
        vectors, range(0, len(vectors), 100)
    )
    assert (
        test_neighbours.recall(
            values(queries.nearest_embeddings(spark, str(dataset_dir))), expected
        )
        >= 0.9
    )


def test_cli_writes_query_result(spark, data_dir, tmp_path):
    main(
        ["training_windows", "--data", data_dir, "--output", str(tmp_path / "windows")]
    )
    conversation_ids = set(pd.read_parquet(f"{data_dir}/conversations.parquet").conv_id)
    assert set(pd.read_parquet(tmp_path / "windows").conv_id) == conversation_ids
