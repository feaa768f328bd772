import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from planledger.llm.exact_dedup import (
    content_chunks,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.compare import assert_same_rows, values
from tests.llm.builders import (
    documents_df,
    documents_from_texts,
    random_prose,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return [
        (
            member[-1],
            min(members)[-1],
            len(members),
            rank == 0,
            sha256(text.encode()).hexdigest(),
        )
        for text, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]


def test_duplicate_groups_match_brute_force_on_edge_cases(spark):
    long_text = random_prose(random.Random(1), 20_000)
    rows = [
        *enumerate(
            ["a b", "ab", "a\tb", " a\r\n\x0b\x0cb", "A b", "a\u00a0b", None, "", " \n"]
        ),
        *enumerate(
            [
                long_text,
                long_text.replace(" ", "\n"),
                long_text + "x",
                long_text[::-1],
                "x" * 50_000,
                "x" * 50_001,
            ],
            start=10,
        ),
        *[(20, "é😀 "), (21, "é😀"), (19, " é😀"), (None, "é😀 "), (None, "alone")],
        *[(30, "same id"), (31, "repeated")],
        *[(30, "repeated")] * 40,
    ]
    groups = exact_duplicate_groups(with_clashing_columns(documents_df(spark, *rows)))
    assert_same_rows(values(groups, *COLUMNS), brute_force_dedup(rows))


@pytest.mark.usefixtures("no_broadcasts")
def test_chunk_fingerprint_collisions_do_not_cause_false_duplicates(spark):
    rng = random.Random(2)
    rows = list(
        enumerate(
            "".join(rng.choices(["abcd", "dcba", "é ", "x"], k=4)) for _ in range(400)
        )
    )
    groups = exact_duplicate_groups(
        documents_df(spark, *rows), min_bytes=4, max_bytes=4, fingerprint_bits=1
    )
    assert_same_rows(values(groups, *COLUMNS), brute_force_dedup(rows))


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    text = random_prose(
        random.Random(3), 2000, syllables="an ber çi do él fa гу 日 jo ka"
    )
    chunked = values(
        documents_from_texts(spark, [text, "inserted " + text]),
        content_chunks(F.col("text"), 64, 2048),
    )
    (original,), (shifted,) = chunked
    assert "".join(original).encode("latin-1").decode() == text
    assert all(64 <= len(chunk) <= 2048 for chunk in original[:-1])
    assert len(set(original) & set(shifted)) > 0.9 * len(original) > 50


def test_dedup_preserves_columns_and_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b", "en"),
        (2, "ab", "en"),
        (3, "c", "fr"),
        (3, "c", "de"),
        (None, "d", None),
        (None, "e", None),
    ]
    docs = with_clashing_columns(documents_df(spark, *rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        values(deduplicated, "doc_id", "text", "lang"), [rows[0], *rows[3:]]
    )
    assert set(values(deduplicated, "row_key", "kept", "document")) == {("theirs",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert (
        exact_duplicate_groups(documents_df(spark)).collect()
        == drop_exact_duplicates(documents_df(spark)).collect()
        == []
    )
