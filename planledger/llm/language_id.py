"""Language identification using hyperdimensional computing.

Each letter maps to a random vector of +1 and -1. A trigram is encoded by rotating its letter vectors by position and
multiplying them (binding). A text's profile is the sum of its trigram vectors (bundling), and a language's prototype
is the sum of its texts' profiles. The predicted language is the one whose prototype has the highest cosine similarity.
"""

import hashlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.evaluation import with_pushdown_barrier
from planledger.llm.batches import (
    as_list_array,
    decode_utf8,
    limit_arrow_batches,
    slices,
)
from planledger.llm.corpus import unique_column_name, text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_NGRAM_SIZE = 3
_TEXTS_PER_BATCH = 192
_BYTES_PER_BATCH = 2**19
_NGRAMS_PER_BATCH = 256


def _encode_symbols(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the alphabet, the symbol ids and each symbol's text index. Runs of non-letters collapse to one space."""
    padded = [f" {text.lower()} " for text in texts]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    letters = [
        point
        for point in np.flatnonzero(np.bincount(code_points))
        if chr(point).isalpha()
    ]
    symbol_lookup = np.zeros(code_points.max() + 1, np.int32)
    symbol_lookup[letters] = np.arange(1, len(letters) + 1)
    symbols = symbol_lookup[code_points]
    keep_mask = np.append(True, (symbols[1:] | symbols[:-1]) > 0)
    keep_mask[np.cumsum(lengths) - lengths] = True
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int16), lengths)
    return [" ", *map(chr, letters)], symbols[keep_mask], text_ids[keep_mask]


@dataclass(frozen=True)
class Encoder:
    """Text profile encoder. Vectors are derived from the seed and letter, so no alphabet is stored or broadcast."""

    dimensions: int = 2048
    seed: int = 1

    def __post_init__(self) -> None:
        if self.dimensions <= 0 or self.dimensions % 8:
            raise ValueError("dimensions must be a positive multiple of 8")

    def letter_bits(self, letter: str) -> np.ndarray:
        """Return a letter's bit-packed vector. Set bits mean -1, so XOR multiplies; rolling one byte rotates by 8."""
        return np.frombuffer(
            hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
                self.dimensions // 8
            ),
            np.uint8,
        )

    def bundle(self, texts: list[str], group_ids: np.ndarray) -> np.ndarray:
        """Return the integer-valued sum of profiles per group. `group_ids` holds each text's zero-based group index.

        A trigram that occurs n times in a text has weight 1 + floor(log2 n), so repeated words don't dominate.
        """
        alphabet, symbols, text_ids = _encode_symbols(texts)
        shape = (len(alphabet),) * _NGRAM_SIZE
        n_positions = max(len(symbols) - _NGRAM_SIZE + 1, 0)
        keys = np.zeros(n_positions, np.int64)
        for offset in range(_NGRAM_SIZE):
            keys = keys * len(alphabet) + symbols[offset : offset + n_positions]
        within_one_text = text_ids[:n_positions] == text_ids[_NGRAM_SIZE - 1 :]
        keys, counts = np.unique(
            (keys * len(texts) + text_ids[:n_positions])[within_one_text],
            return_counts=True,
        )
        ngrams, columns = np.unique(keys // len(texts), return_inverse=True)
        rows = group_ids[keys % len(texts)]
        weights = np.frexp(counts)[1]

        letter_vectors = np.stack([self.letter_bits(letter) for letter in alphabet])
        rotated = [
            np.roll(letter_vectors, offset, axis=1) for offset in range(_NGRAM_SIZE)
        ]
        neg_sums = np.zeros((group_ids.max() + 1, self.dimensions))
        for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
            letter_ids = np.unravel_index(
                ngrams[start : start + _NGRAMS_PER_BATCH], shape
            )
            ngram_bits = np.bitwise_xor.reduce(
                [vectors[ids] for vectors, ids in zip(rotated, letter_ids)]
            )
            batch_slice = slice(
                *np.searchsorted(columns, [start, start + len(ngram_bits)])
            )
            flat_indices = (
                rows[batch_slice] * len(ngram_bits) + columns[batch_slice] - start
            )
            weight_matrix = np.bincount(
                flat_indices, weights[batch_slice], len(neg_sums) * len(ngram_bits)
            ).reshape(len(neg_sums), -1)
            neg_sums += weight_matrix.astype(np.float32) @ np.unpackbits(
                ngram_bits, axis=1
            ).astype(np.float32)
        return np.bincount(rows, weights, len(neg_sums))[:, None] - 2 * neg_sums

    def profiles(self, texts: list[str]) -> np.ndarray:
        """Return one profile per text. Texts without letters get a zero vector."""
        return self.bundle(texts, np.arange(len(texts)))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language classifier with one unit-length prototype per language. `languages` is sorted in ascending order."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Cosine similarity that unrelated text rarely reaches: three standard deviations of random noise."""
        return 3 / self.encoder.dimensions**0.5

    def _nearest(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        profiles = _normalize_rows(self.encoder.profiles(texts))
        for has_letters, similarities in zip(
            profiles.any(axis=1), (profiles @ self.prototypes.T).round(9)
        ):
            if has_letters and self.languages:
                yield self.languages[similarities.argmax()], max(
                    similarities.max(), 0.0
                )
            else:
                yield UNDETERMINED, 0.0

    def predict(self, text: Column) -> Column:
        """Predict the language of a non-null text column, returning a struct of `lang_pred` and `score`."""
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            batches = (
                decode_utf8(texts[row_slice].to_pylist())
                for row_slice in slices(texts, _BYTES_PER_BATCH, _TEXTS_PER_BATCH)
            )
            return pa.array(
                [
                    prediction
                    for batch in batches
                    for prediction in self._nearest(batch)
                ],
                result_type,
            )

        return predict_language(text.cast("binary"))


def fit_language_model(docs: DataFrame, encoder: Encoder = Encoder()) -> LanguageModel:
    """Fit one prototype per `lang` from the `text` of all labelled rows, including duplicates.

    Each task aggregates locally and shuffles one vector per language. The sums are integers, so the model doesn't
    depend on partitioning. Raises `ValueError` for more than `MAX_LANGUAGES` labels, which suggests bad input.
    """
    limit_arrow_batches(docs.sparkSession)
    labelled = docs.filter(F.col("lang").isNotNull())
    languages = tuple(
        sorted(
            row.lang
            for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    lang_to_id = {language: lang_id for lang_id, language in enumerate(languages)}

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for row_slice in slices(batch["text"], _BYTES_PER_BATCH, _TEXTS_PER_BATCH):
                labels = [
                    lang_to_id[language]
                    for language in batch["lang"][row_slice].to_pylist()
                ]
                lang_ids, group_ids = np.unique(labels, return_inverse=True)
                for lang_id, vector in zip(
                    lang_ids,
                    encoder.bundle(
                        decode_utf8(batch["text"][row_slice].to_pylist()), group_ids
                    ),
                ):
                    sums[int(lang_id)] += vector.astype(np.int64)
        if sums:
            yield pa.record_batch(
                {
                    "language": list(sums),
                    "sums": as_list_array(np.stack(list(sums.values()))),
                }
            )

    texts = labelled.select("lang", text_or_empty().cast("binary").alias("text"))
    partial_sums = texts.mapInArrow(
        compute_partial_sums, "language bigint, sums array<bigint>"
    )
    exploded = partial_sums.select(
        "language", F.posexplode("sums").alias("dimension", "value")
    )
    totals = (
        exploded.groupBy("language", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    prototypes = np.zeros((len(languages), encoder.dimensions))
    prototypes[totals["language"].to_numpy(), totals["dimension"].to_numpy()] = totals[
        "value"
    ].to_numpy()
    return LanguageModel(encoder, languages, _normalize_rows(prototypes))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language using only its full `text`.

    Returns `doc_id`, `lang_pred` and `score`, a cosine similarity in [0, 1]. Null texts and texts without letters get
    `und` with score 0, as do all texts if the model has no languages. Ties go to the first language in sort order.
    Null and duplicate ids pass through, other columns are ignored, and empty input returns an empty result.
    """
    limit_arrow_batches(docs.sparkSession)
    return docs.select(
        "doc_id", model.predict(text_or_empty()).alias("nearest")
    ).select("doc_id", "nearest.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Collection[str] | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` with a score of at least `min_score`, preserving all columns.

    `languages` defaults to all of the model's languages, and `min_score` to `model.chance_score`. If the model has no
    languages and `languages` is None, only texts without letters are dropped. No shuffle is required.
    """
    if not model.languages and languages is None:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    limit_arrow_batches(docs.sparkSession)
    pred_col = unique_column_name(docs, "nearest")
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_confident = F.col(pred_col)["score"] >= (
        model.chance_score if min_score is None else min_score
    )
    scored = docs.withColumn(
        pred_col, with_pushdown_barrier(model.predict(text_or_empty()))
    )
    return scored.filter(
        F.col(pred_col)["lang_pred"].isin(sorted(allowed_languages)) & is_confident
    ).drop(pred_col)
