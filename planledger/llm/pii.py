"""PII detection using only built-in Spark functions, with no shuffle.

For each PII type, a regular expression finds candidate spans, a validator checks them, and context words raise or
lower their score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.llm.checksums import (
    extract_digits,
    passes_cpf,
    passes_luhn,
    passes_mod97,
)
from planledger.llm.corpus import text_or_empty
from planledger.llm.matches import any_word_pattern, bind, find_matches, replace_spans

MIN_SCORE = 0.5

_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.3

# Words indicating that the following number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
    "pedido",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    A match of `pattern` that passes `valid` gets the base `score`, boosted if any of `context_words` is nearby. If
    `always_reported` is set, spans bypass the score threshold. `needs` is a single-character pattern that every match
    must contain, used as a prefilter to skip most texts.
    """

    kind: str
    pattern: str
    score: float
    context_words: tuple[str, ...]
    valid: Callable[[Column], Column] = lambda value: F.lit(True)
    always_reported: bool = False
    needs: str = "[0-9]"

    def spans(self, text: Column, min_score: float) -> Column:
        """Return the spans of this PII type in `text`, ordered by start offset."""
        valid_matches = F.filter(
            find_matches(text, self.pattern), lambda match: self.valid(match["value"])
        )
        scored = F.transform(valid_matches, lambda match: self._scored(match))
        return (
            scored
            if self.always_reported
            else F.filter(scored, lambda span: span["score"] >= min_score)
        )

    def _scored(self, match: Column) -> Column:
        is_boosted = F.concat_ws(" ", match["before"], match["after"]).rlike(
            any_word_pattern(self.context_words)
        )
        is_penalised = match["before"].rlike(any_word_pattern(_NEGATIVE_CONTEXT_WORDS))
        score = (
            self.score
            + _CONTEXT_BOOST * is_boosted.cast("int")
            - _CONTEXT_PENALTY * is_penalised.cast("int")
        )
        return F.struct(
            F.lit(self.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2).alias(
                "score"
            ),
        )


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(extract_digits(value)).between(min_digits, max_digits)


def _is_card(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: _has_digits(min_digits, max_digits)(value) & passes_luhn(value)


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


_DIGIT_RUN = r"[0-9](?:[\x20-]?[0-9])++"
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "carte",
    "karte",
    "tarjeta",
    "cartão",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
    "telefone",
    "celular",
)

# A match can only start at the beginning of a run of its leading characters, or where the previous match ended.
# Anchoring there and using possessive quantifiers finds the same spans as the naive patterns, in linear time and
# without deep recursion.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        context_words=("email", "mail", "contact", "courriel", "correo", "contato"),
        always_reported=True,
        needs="@",
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        context_words=("ip", "ipv4", "address", "host", "client", "login"),
        valid=_is_ip_address,
        always_reported=True,
    ),
    Recognizer(
        kind="card",
        pattern=_DIGIT_RUN,
        score=0.75,
        context_words=_CARD_WORDS,
        valid=_is_card(16, 19),
        always_reported=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.6,
        context_words=_PHONE_WORDS,
        valid=_has_digits(8, 15),
        always_reported=True,
    ),
    Recognizer(
        kind="iban",
        pattern=r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})??(?! ?[0-9]|[A-Za-z])",
        score=0.8,
        context_words=("iban", "account", "bank", "konto", "compte", "cuenta", "conta"),
        valid=passes_mod97,
    ),
    Recognizer(
        kind="cpf",
        pattern=r"(?<![0-9.])[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}(?![0-9])",
        score=0.8,
        context_words=("cpf", "titular", "beneficiário"),
        valid=passes_cpf,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.3,
        context_words=("ssn", "social security"),
        valid=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
    ),
    Recognizer(
        kind="short_card",
        pattern=_DIGIT_RUN,
        score=0.3,
        context_words=_CARD_WORDS,
        valid=_is_card(13, 15),
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![0-9+(.-])(?<![0-9)] )(?:\([0-9]{2,3}\) ?|[0-9]{2,3}[ .-])[0-9]{3,5}[ .-][0-9]{4}(?![ .-]?[0-9])",
        score=0.3,
        context_words=_PHONE_WORDS,
    ),
)


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans (`kind`, `start`, `end`, `score`) in a non-null `text`, ordered by recognizer and start."""
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def build_spans(prefilter_hits: Column) -> Column:
        by_kind = [
            F.when(prefilter_hits[prefilters.index(r.needs)], r.spans(text, min_score))
            for r in recognizers
        ]
        return F.flatten(F.array_compact(F.array(*by_kind)))

    return bind(F.array(*map(text.rlike, prefilters)), build_spans)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the PII `spans` in the full `text` for each row of `docs`.

    Offsets are in code points, end exclusive. Matches are leftmost and non-overlapping within a PII type; a match that
    fails validation is dropped without a retry. Spans of different types may overlap. Null or empty text has no spans.
    Null and duplicate ids pass through, other columns are ignored, and empty input returns an empty result.
    """
    return docs.select(
        "doc_id",
        personal_data_spans(text_or_empty(), recognizers, min_score).alias("spans"),
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with `[kind]`, preserving nulls and all other columns."""
    spans = personal_data_spans(text_or_empty(), recognizers, min_score)
    return docs.withColumn(
        "text",
        bind(spans, lambda bound_spans: replace_spans(F.col("text"), bound_spans)),
    )
