"""Tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256
from itertools import compress

import pytest
from pyspark.sql import functions as F

from planledger.llm.chat import (
    WindowBudget,
    format_conversations,
    audit_windows,
    with_token_mask,
)
from planledger.llm.chat_template import TURN_END, TURN_START, parse_turns, unescape
from tests.compare import assert_same_rows, values
from tests.llm.builders import with_clashing_columns, random_words
from tests.llm.test_bpe import library_encoding


def table(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def expected_digests(conv_id: int | str | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    targets = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(targets),
        sha256(targets.encode()).hexdigest(),
    )


def read_back_digests(windows) -> list[tuple]:
    return values(
        audit_windows(windows),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    )


def test_spans_respect_token_budget_and_history_limits():
    budget = WindowBudget(tokens=12, history_tokens=5, history_turns=2)
    spans = list(budget.spans([4, 1, 2, 2, 3, 3, 9, 30, 1], start=0, reserved=2))
    assert spans == [(0, 0, 4), (2, 4, 6), (6, 6, 7), (7, 7, 8), (8, 8, 9)]


def test_short_conversation_fits_in_one_window(spark, tokenizer):
    rows = [
        (1, 2, "assistant", "ok😀"),
        (1, 0, "system", "be brief"),
        (1, 1, "user", r"\### </turn>"),
    ]
    (window,) = format_conversations(table(spark, rows), tokenizer).collect()
    escaped = r"\\#\#\# <\/turn>"
    assert (
        window.text
        == f"### system: be brief</turn>\n### user: {escaped}</turn>\n### assistant: ok😀</turn>\n"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == ["ok😀"]


def test_loss_mask_covers_new_assistant_tokens(spark, tokenizer):
    rows = [
        (1, 0, "user", "日本語?"),
        (1, 1, "assistant", "é ok"),
        (1, 2, "assistant", None),
        (1, 3, "assistant", "no"),
    ]
    window = with_token_mask(
        format_conversations(table(spark, rows), tokenizer), tokenizer
    ).first()
    assert window.token_ids == library_encoding().encode_ordinary(window.text)
    assert (
        library_encoding().decode(list(compress(window.token_ids, window.loss_mask)))
        == " é ok no"
    )


@pytest.mark.parametrize(
    "segment_turns", [7, 1024], ids=["shared by tasks", "in one task"]
)
def test_windows_fit_budget_keep_system_turn_and_mask_each_target_once(
    spark, tokenizer, segment_turns
):
    rng = random.Random(1)
    dialogue = [
        (("user", "assistant")[n % 2], " ".join(random_words(rng, rng.randint(0, 9))))
        for n in range(90)
    ]
    conversations = {
        1: [("system", "be brief"), *dialogue],
        2: dialogue,
        3: dialogue[:3],
    }
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    budget = WindowBudget(
        tokens=150, history_tokens=60, history_turns=2, segment_turns=segment_turns
    )
    windows = format_conversations(
        table(spark, rng.sample(rows, len(rows))), tokenizer, budget
    )

    for window in windows.collect():
        turns, window_turns = conversations[window.conv_id], parse_turns(window.text)
        repeated_turns, new_turns = (
            window_turns[: window.repeated_turns],
            window_turns[window.repeated_turns :],
        )
        assert (
            window.n_tokens
            == len(library_encoding().encode_ordinary(window.text))
            <= budget.tokens
        )
        assert (
            new_turns == turns[window.first_turn : window.first_turn + len(new_turns)]
        )
        assert (window_turns[0] == ("system", "be brief")) == (window.conv_id == 1)
        history = [turn for turn in repeated_turns if turn[0] != "system"]
        assert history == turns[window.first_turn - len(history) : window.first_turn]
        assert len(history) in ((1, 2) if window.first_turn else (0,))
        targets = [unescape(window.text[start:end]) for start, end in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
    assert_same_rows(
        read_back_digests(windows),
        [expected_digests(*conversation) for conversation in conversations.items()],
    )


def test_delimiters_inside_turns_are_escaped_and_round_trip(spark, tokenizer):
    rng = random.Random(2)
    fragments = [
        "\\",
        "#",
        "### ",
        ":",
        " ",
        "<",
        "/turn>",
        TURN_END,
        "\n",
        "\r",
        "$0",
        "assistant",
    ]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in "rt")
        for _ in range(600)
    ]
    rows = [(conv_id, 0, *turn) for conv_id, turn in enumerate(turns)]
    for conv_id, text in values(
        format_conversations(table(spark, rows), tokenizer), "conv_id", "text"
    ):
        assert text.count(TURN_START) == text.count(TURN_END.strip()) == 1
        assert parse_turns(text) == [turns[conv_id]]


def test_handles_null_duplicate_and_oversized_turns(spark, tokenizer):
    long_text = "word " * 100_000
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 0, None, None),
            (1, 5, "user", "b"),
            (1, 5, "user", "a"),
        ],
        *[(1, 6, "assistant", "twice")] * 2,
        *[(None, 0, "assistant", "no id"), (2, 0, "system", "only")],
        *[
            (3, 0, "system", "s"),
            (3, 1, "user", "q"),
            (3, 2, "assistant", long_text),
            (3, 3, "system", "late"),
        ],
    ]
    windows = format_conversations(with_clashing_columns(table(spark, rows)), tokenizer)
    expected = {
        1: [
            ("", ""),
            ("user", "a"),
            ("user", "b"),
            *[("assistant", "twice")] * 2,
            ("user", "last"),
        ],
        None: [("assistant", "no id")],
        2: [("system", "only")],
        3: [row[2:] for row in rows[-4:]],
    }
    assert_same_rows(
        read_back_digests(windows),
        [expected_digests(*conversation) for conversation in expected.items()],
    )
    assert values(
        windows.filter("n_tokens > 2048"), "conv_id", "first_turn", "repeated_turns"
    ) == [(3, 2, 1)]


def test_supports_string_conversation_ids(spark, tokenizer):
    turns_df = table(spark, [(1, 0, "assistant", "ok")]).withColumn(
        "conv_id", F.lit("first")
    )
    assert read_back_digests(format_conversations(turns_df, tokenizer)) == [
        expected_digests("first", [("assistant", "ok")])
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert read_back_digests(format_conversations(table(spark, []), tokenizer)) == []
