import base64
import os
import random
import sys
from functools import cache
from itertools import batched

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from planledger.llm import bpe, pair_merging
from tests.compare import assert_same_rows, values
from tests.llm.builders import documents_df, random_prose, with_clashing_columns

EDGE_CASE_TEXTS = [
    "",
    "it's  they'll've\n\n  I'M  ",
    "<|endoftext|> 12345678901234567890",
    "a\x00b\x1c\x1f \x85\u00a0\u2028\u3000 \ufeff\u180e x",
    "ação 日本語 😀👩‍👩‍👧 e\u0301 ٣²Ⅷ",
    "a" * 1023,
    "a" * 20_001,
    "!?" * 3000 + " " * 3000 + "日" * 2000,
]


@cache
def library_encoding(name: str = bpe.DEFAULT_RANKS_FILE) -> tiktoken.Encoding:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", [bpe.DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_tiktoken_on_edge_cases(name):
    tokenizer = bpe.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert tokenizer.encode(EDGE_CASE_TEXTS).to_pylist() == library_encoding(
        name
    ).encode_ordinary_batch(EDGE_CASE_TEXTS)


def test_pretokenization_matches_tiktoken_for_every_code_point(tokenizer):
    # After a letter or digit, 's is a single pre-token. After a symbol, the apostrophe is grouped with the symbol.
    probes = (
        f"{chr(code_point)}'s"
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    for text in map("".join, batched(probes, 2**14)):
        assert tokenizer.encode([text]).to_pylist() == [
            library_encoding().encode_ordinary(text)
        ], ascii(text[0])


@settings(deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text(st.characters(exclude_categories=["Cs"])) | st.text("ab t'sé\n1.")
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(tokenizer, texts):
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == [
        library_encoding().encode_ordinary(text) for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(
    "widest", [0, pair_merging.WIDEST_MATRIX], ids=["heap", "matrix"]
)
def test_merges_lowest_rank_first_with_leftmost_tie_break(monkeypatch, widest):
    monkeypatch.setattr(pair_merging, "WIDEST_MATRIX", widest)
    ranks = {bytes([value]): value for value in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
        b"bcd": 259,
    }
    merged = pair_merging.BpeMerger(ranks).merge(
        [b"aaa", b"abc", b"z", b"abcdab", b"aaaaa"]
    )
    assert merged.to_pylist() == [
        [257, 97],
        [97, 256],
        [122],
        [97, 259, 258],
        [257, 257, 97],
    ]


def test_dataframe_round_trips_without_truncation(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (9, random_prose(random.Random(1), 45_000)),
        (1, EDGE_CASE_TEXTS[1]),
    ]
    docs = with_clashing_columns(documents_df(spark, *rows))
    result = bpe.decode(
        bpe.encode(docs, tokenizer, keep=["doc_id", "a.b", "c`d", "n_tokens"]),
        tokenizer,
    )
    assert result.columns == [
        "doc_id",
        "a.b",
        "c`d",
        "token_ids",
        "n_tokens",
        "decoded",
    ]
    expected_ids = [library_encoding().encode_ordinary(text or "") for _, text in rows]
    expected = [
        (doc_id, ids, len(ids), (text or "").encode())
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    assert_same_rows(
        values(result, "doc_id", "token_ids", "n_tokens", "decoded"), expected
    )


def test_invalid_bytes_are_encoded_as_the_replacement_character(spark, tokenizer):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert values(bpe.encode(docs, tokenizer, decode_again=True), "decoded") == [
        ("a\ufffd".encode(),)
    ]


def test_unknown_ids_decode_to_null(spark, tokenizer):
    rows = [(ids,) for ids in (None, [], [64], [64, None], [-1], [10**6])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>").coalesce(1), tokenizer
    )
    assert values(decoded, "decoded") == [
        (None,),
        (b"",),
        (b"a",),
        (None,),
        (None,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(documents_df(spark), tokenizer), tokenizer).collect()
        == []
    )
