import random
import re
from collections import Counter

import numpy as np
import pytest

from planledger.llm.language_id import (
    Encoder,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.compare import values
from tests.llm.builders import (
    documents_df,
    documents_from_texts,
    random_prose,
    with_clashing_columns,
)

# Syllables used to generate text in three synthetic languages.
SYLLABLES = {
    "aa": "th er on an re ing ed",
    "bb": "sch ei un ge er ü keit",
    "cc": "на по ст ра ко ть",
}


def labelled_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=(8, 1, 1), k=count)
    texts = [
        random_prose(rng, rng.randint(1, 5), syllables=SYLLABLES[lang])
        for lang in languages
    ]
    return list(zip(range(count), texts, languages))


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(0, None, "aa"), (0, "unlabelled", None)]
    return fit_language_model(
        with_clashing_columns(
            documents_df(spark, *labelled_rows(1, 300), *invalid_rows)
        )
    )


def test_profile_is_sum_of_bound_and_rotated_letter_vectors():
    encoder = Encoder(dimensions=256)
    texts = [
        "Aa, aa aa; b1ç",
        "",
        "42",
        "x",
        random_prose(random.Random(1), 300),
        "日本語 😀 日本",
    ]

    def compute_reference_profile(text: str) -> np.ndarray:
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        profile = np.zeros(256)
        for trigram, count in Counter(
            normalized[i : i + 3] for i in range(len(normalized) - 2)
        ).items():
            vectors = [
                1 - 2.0 * np.unpackbits(encoder.letter_bits(letter))
                for letter in trigram
            ]
            profile += count.bit_length() * np.prod(
                [np.roll(v, 8 * pos) for pos, v in enumerate(vectors)], axis=0
            )
        return profile

    assert (
        encoder.profiles(texts)
        == np.stack([compute_reference_profile(text) for text in texts])
    ).all()
    assert not encoder.profiles([""]).any()


def test_predicts_language_of_held_out_texts(spark, model):
    rows = labelled_rows(2, 300)
    predictions = dict(
        values(
            identify_languages(documents_df(spark, *rows).drop("lang"), model),
            "doc_id",
            "lang_pred",
        )
    )
    assert np.mean([predictions[doc_id] == lang for doc_id, _, lang in rows]) > 0.99


def test_model_is_independent_of_partitioning(spark, model):
    refitted = fit_language_model(
        documents_df(spark, *labelled_rows(1, 300)).repartition(5)
    )
    assert (
        refitted.languages == model.languages
        and (refitted.prototypes == model.prototypes).all()
    )


def test_handles_edge_case_texts(spark, model):
    long_mixed_text = (
        "th er on "
        + "1 " * 400_000
        + random_prose(random.Random(3), 50, syllables=SYLLABLES["cc"])
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "12 !? 😀"),
        (4, long_mixed_text),
        (5, "the thing"),
        (5, "the thing"),
    ]
    predictions = values(
        identify_languages(with_clashing_columns(documents_df(spark, *rows)), model)
    )
    assert predictions[:3] == [(1, "und", 0.0), (2, "und", 0.0), (None, "und", 0.0)]
    assert [row[1] for row in predictions[3:]] == ["cc", "aa", "aa"] and predictions[
        4
    ] == predictions[5]
    assert all(0 < score <= 1 for *_, score in predictions[3:])


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    tied_model = fit_language_model(
        documents_df(spark, (1, "same", "zz"), (2, "same", "yy"))
    )
    assert values(
        identify_languages(documents_from_texts(spark, ["same"]), tied_model)
    ) == [(0, "yy", 1.0)]
    empty_model = fit_language_model(documents_df(spark))
    assert values(
        identify_languages(documents_from_texts(spark, ["same"]), empty_model)
    ) == [(0, "und", 0.0)]
    assert values(
        filter_by_language(
            documents_from_texts(spark, ["same", "1", None]), empty_model
        ),
        "text",
    ) == [("same",)]
    assert identify_languages(documents_df(spark), tied_model).collect() == []


def test_filtering_drops_unknown_scripts_and_unwanted_languages(spark, model):
    docs = with_clashing_columns(
        documents_from_texts(
            spark, ["thering onan", "посткоть нара", "日本語の文章です", "123", None]
        )
    )
    assert values(filter_by_language(docs, model)) == values(docs)[:2]
    assert values(
        filter_by_language(docs, model, languages=["cc", "und"], min_score=0.2),
        "doc_id",
    ) == [(1,)]
