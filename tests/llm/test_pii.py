"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import random
import re

import pytest

from planledger.llm.pii import find_personal_data, redact_personal_data
from tests.compare import values
from tests.llm.builders import documents_df, documents_from_texts, with_clashing_columns


def digits_of(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = digits_of(value)
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(digits_of(value)) <= 15,
    ),
}


def by_plain_patterns(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_pii_spans(spark, texts: list[str]) -> list[list]:
    return [
        spans
        for (spans,) in values(
            find_personal_data(documents_from_texts(spark, texts)), "spans"
        )
    ]


def test_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"@@..--  +()a07é😀\n\x00\x01",
        "a@b.c",
        "1.2.3.4",
        "256",
        "000",
        "4111 1111 1111 1111",
        "+49 30 123456",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in find_pii_spans(spark, texts)
    ]
    assert actual == [by_plain_patterns(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == REFERENCE_RULES.keys()


def test_validates_additional_pii_types_by_checksum_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "GB82WEST12345698765432, BE68 5390 0754 7034 EUR": [
            ("iban", "GB82WEST12345698765432"),
            ("iban", "BE68 5390 0754 7034"),
        ],
        "DE88 3704 0044 0532 0130 00": [],
        "529.982.247-25 529.982.247-26 111.111.111-11": [("cpf", "529.982.247-25")],
        "SSN: 078-05-1120": [("ssn", "078-05-1120")],
        "part 078-05-1120": [],
        "ssn 666-05-1120": [],
        "Amex 3782 822463 10005": [("short_card", "3782 822463 10005")],
        "Amex 3782 822463 10006": [],
        "discard 3782 822463 10005": [],
        "call (202) 555-0143": [("local_phone", "(202) 555-0143")],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143")],
        "lot 202-555-0143": [],
    }
    actual = find_pii_spans(spark, list(cases))
    assert {
        text: [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in zip(cases, actual)
    } == cases


def test_context_words_adjust_score_without_dropping_always_reported_spans(spark):
    actual = find_pii_spans(
        spark,
        [
            "version 10.1.2.3",
            "10.1.2.3",
            "10.1.2.3 is the HOST",
            f"host {'x' * 60} 10.1.2.3",
        ],
    )
    assert [span.score for (span,) in actual] == pytest.approx([0.3, 0.6, 0.95, 0.6])


def test_pathological_inputs_avoid_quadratic_time_and_stack_overflow(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 250_000,
        "x@y" + ".z" * 250_000,
        "é a@b.c" * 30_000,
    ]
    *empty_results, (long_email_span,), repeated_spans = find_pii_spans(spark, texts)
    assert empty_results == [[], [], []] and long_email_span.end == len(texts[3])
    assert [span[:3] for span in repeated_spans] == by_plain_patterns(texts[4])


def test_redaction_replaces_overlapping_spans_once_and_preserves_other_data(spark):
    cases = {
        "😀 a@b.c\n1.2.3.4": "😀 [email]\n[ip]",
        "x a@1.2.3.4.org y": "x [email] y",
        "1.2.3.4+49 30 123456!": "[ip][phone]!",
        "é a@b.c" * 20_000: "é [email]" * 20_000,
        "nothing": "nothing",
        None: None,
    }
    redacted_df = redact_personal_data(
        with_clashing_columns(documents_from_texts(spark, cases))
    )
    assert values(redacted_df, "text", "spans") == [
        (text, "theirs") for text in cases.values()
    ]


def test_handles_edge_case_rows(spark):
    docs_df = with_clashing_columns(
        documents_df(spark, (1, None), (2, ""), *[(None, "a@b.c")] * 2)
    )
    assert values(find_personal_data(docs_df)) == [
        (1, []),
        (2, []),
        *[(None, [("email", 0, 5, 0.85)])] * 2,
    ]
    assert find_personal_data(documents_df(spark)).collect() == []
