import random
from collections import Counter

import corpus_pipeline
from tests.compare import values
from tests.llm.builders import documents_df, random_prose, with_clashing_columns
from tests.llm.test_bpe import library_encoding


def run(spark, tmp_path, docs_df):
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    return corpus_pipeline.run(spark, str(tmp_path))


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(1)
    texts = [random_prose(rng, 30) for _ in range(40)]
    clean_rows = [
        (n, text, "en", "rare" if n < 10 else None) for n, text in enumerate(texts)
    ]
    unknown_language_rows = [
        (100, None, "en", "rare"),
        (101, "1234 ...", None, None),
        (102, "日本語の文章です", None, None),
    ]
    duplicates = [
        clean_rows[0],
        (103, texts[1].replace(" ", ""), "en", None),
        (104, texts[2] + " One more.", "en", None),
    ]
    result_df = run(
        spark,
        tmp_path,
        with_clashing_columns(
            documents_df(spark, *clean_rows, *unknown_language_rows, *duplicates)
        ),
    )

    rows = values(result_df, "doc_id", "token_ids", "round_trip")
    doc_counts = Counter(doc_id for doc_id, *_ in rows)
    assert doc_counts.keys() == set(range(40))
    assert {doc_counts[n] for n in range(10)} == {2} and {
        doc_counts[n] for n in range(10, 40)
    } == {1, 2}
    assert all(
        round_trip_ok and ids == library_encoding().encode_ordinary(texts[doc_id])
        for doc_id, ids, round_trip_ok in rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, documents_df(spark)).collect() == []
