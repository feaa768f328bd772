import random
from fractions import Fraction
from itertools import combinations

import pytest

from planledger.llm import near_dedup
from planledger.llm.components import connected_components, merge_components
from planledger.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from planledger.llm.prefix_filter import find_cross_component_candidates
from tests.compare import assert_same_rows, values
from tests.llm.builders import (
    documents_df,
    documents_from_texts,
    with_clashing_columns,
    random_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")
WORD_PAIRS = SimilarityConfig(shingle_words=2)


def is_linked(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def brute_force_dedup(texts: list[str | None], size: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, 1))
            if words
        }
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        similar_sizes = (
            0.79 * len(shingles[left])
            < len(shingles[right])
            < 1.26 * len(shingles[left])
        )
        if (
            similar_sizes
            and labels[left] != labels[right]
            and is_linked(shingles[left], shingles[right])
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"edit{rng.getrandbits(32)}"
    return edited


def borderline_texts() -> list[str]:
    """Generate near-duplicates around the threshold, a chain of successive edits, and texts with shared boilerplate."""
    rng = random.Random(1)
    original = random_words(rng, 120)
    boilerplate = random_words(rng, 60)
    chain = [random_words(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([1, 2, 4])))
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 9)) for _ in range(120)
    ]
    with_boilerplate = [
        boilerplate + random_words(rng, rng.randint(3, 30)) for _ in range(120)
    ]
    near_duplicates = [
        apply_random_edits(rng, text, 1) for text in with_boilerplate[:30]
    ]
    texts = [
        " ".join(text)
        for text in [
            *variants,
            *chain,
            *with_boilerplate,
            *near_duplicates,
            *variants[:10],
        ]
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force(spark, size):
    texts = borderline_texts()
    groups_df = near_duplicate_groups(
        documents_from_texts(spark, texts).repartition(3),
        SimilarityConfig(shingle_words=size),
    )
    assert_same_rows(values(groups_df, *COLUMNS), brute_force_dedup(texts, size))


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_edges_missed_by_hub_pairing(spark, monkeypatch):
    pairs_with_hubs = near_dedup._pairs_with_hubs
    texts = borderline_texts()
    monkeypatch.setattr(
        near_dedup,
        "_pairs_with_hubs",
        lambda buckets: pairs_with_hubs(buckets.filter("size = 2")),
    )
    groups_df = near_duplicate_groups(documents_from_texts(spark, texts), WORD_PAIRS)
    assert_same_rows(values(groups_df, *COLUMNS), brute_force_dedup(texts, 2))


def test_handles_edge_case_texts_and_exact_threshold(spark):
    words = random_words(random.Random(2), 150_000)
    texts = [
        None,
        "",
        " \n",
        "",
        "one",
        "ONE\t",
        "É x",
        "é x",
        "a b c d e",
        "a b c d e f",
        "g h i j",
        "g h i j k",
    ]
    texts += [
        " ".join(words),
        " ".join(words[:140_000]),
        " ".join(words[:75_000] + words[:75_000:-1]),
    ]
    actual = values(
        near_duplicate_groups(
            with_clashing_columns(documents_from_texts(spark, texts)), WORD_PAIRS
        ),
        *COLUMNS,
    )
    assert_same_rows(actual, brute_force_dedup(texts, 2))
    assert sorted(doc_id for doc_id, *_, kept in actual if not kept) == [5, 9, 13]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A b c"),
        (7, "a b  c"),
        (7, "other"),
        (None, "alone"),
        (None, None),
    ]
    docs_df = with_clashing_columns(documents_df(spark, *rows))
    assert_same_rows(
        values(near_duplicate_groups(docs_df), "doc_id", "component_id", "kept"),
        [
            (5, 5, True),
            (5, 5, True),
            (None, 5, False),
            (7, 5, False),
            (7, 7, True),
            *[(None, None, True)] * 2,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(values(deduplicated_df, "doc_id", "text"), [rows[0], *rows[4:]])


@pytest.mark.parametrize("texts", [[], ["no", "two alike"]])
def test_handles_input_without_duplicates(spark, texts):
    assert_same_rows(
        values(near_duplicate_groups(documents_from_texts(spark, texts)), *COLUMNS),
        brute_force_dedup(texts, 5),
    )


def test_rejects_threshold_too_low_for_sketch():
    with pytest.raises(ValueError, match="would miss links"):
        SimilarityConfig(threshold=0.5)


def test_prefix_filter_has_no_false_negatives(spark):
    rng = random.Random(3)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(200)]
    rows = [
        (node, node % 40 if node % 3 else 0, list(members))
        for node, members in enumerate(sets)
    ]
    df = spark.createDataFrame(
        rows, "node bigint, component bigint, members array<bigint>"
    )
    candidates = {
        tuple(sorted(pair))
        for pair in values(find_cross_component_candidates(df, Fraction(4, 5)))
    }
    cross_pairs = {
        (a, b) for a, b in combinations(range(len(sets)), 2) if rows[a][1] != rows[b][1]
    }
    assert (
        {pair for pair in cross_pairs if is_linked(sets[pair[0]], sets[pair[1]])}
        <= candidates
        <= cross_pairs
    )


def test_boilerplate_alone_yields_no_candidates(spark):
    members_expr = (
        "concat(sequence(-80L, -1L), sequence(id * 11, id * 11 + 10)) AS members"
    )
    df = spark.range(2000).selectExpr("id AS node", "id AS component", members_expr)
    assert find_cross_component_candidates(df, Fraction(4, 5)).count() == 0


def test_random_subsets_of_one_document_yield_few_candidates(spark):
    rng = random.Random(4)
    rows = [(node, node, rng.sample(range(150), 120)) for node in range(300)]
    df = spark.createDataFrame(
        rows, "node bigint, component bigint, members array<bigint>"
    )
    assert find_cross_component_candidates(df, Fraction(4, 5)).count() < len(rows)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain_edges = spark.range(300).selectExpr("id AS left", "id + 1 AS right")
    star_edges = spark.range(1001, 6000).selectExpr("id AS left", "1000L AS right")

    def get_component_sizes(components) -> list[int]:
        return sorted(
            size for (size,) in values(components.groupBy("component").count(), "count")
        )

    components = connected_components(chain_edges.union(star_edges))
    assert get_component_sizes(components) == [301, 5000]
    new_edges = spark.createDataFrame(
        [(7, 1500), (-1, -2), (3, 4)], "left bigint, right bigint"
    )
    assert get_component_sizes(merge_components(components, new_edges)) == [2, 5301]
