"""Language-agnostic document features for distinguishing prose from low-quality text."""

import math
import unicodedata
from collections import Counter
from operator import eq

import numpy as np

_CHAR_CLASSES = (
    "letters",
    "capitals",
    "digits",
    "spaces",
    "sentence_marks",
    "other_signs",
)

FEATURES = (
    *_CHAR_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "words_without_letters",
    "words_with_signs",
    "shouted_words",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "repeated_lines",
    "finished_lines",
)

# Common sentence punctuation and sentence terminators.
_SENTENCE_MARKS = ".,;:?'\"’“”«»()-、。，"
_SENTENCE_ENDS = tuple('.?!"”»。')
_MAX_SHORT_WORD_LENGTH = 3

_LETTER, _CAPITAL, _DIGIT, _SPACE, _MARK, _SIGN = range(len(_CHAR_CLASSES))


def _classify_char(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _SENTENCE_MARKS:
        return _MARK
    category = unicodedata.category(character)
    return (
        _CAPITAL
        if category == "Lu"
        else {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SIGN)
    )


def _compute_feature_vector(text: str, char_classes: np.ndarray) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    in_word = char_classes != _SPACE
    word_starts = np.flatnonzero(in_word & ~np.append(False, in_word[:-1]))
    word_lengths = (
        np.flatnonzero(in_word & ~np.append(in_word[1:], False)) - word_starts + 1
    )
    class_masks = np.bitwise_or.reduceat(np.uint8(1) << char_classes, word_starts)
    has_letter, has_capital, has_symbol = (
        (class_masks >> bit & 1).astype(bool) for bit in (_LETTER, _CAPITAL, _SIGN)
    )
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    return [
        *np.bincount(char_classes, minlength=len(_CHAR_CLASSES)) / len(text),
        math.log(len(words)),
        math.log(word_lengths.mean()),
        np.mean((word_lengths <= _MAX_SHORT_WORD_LENGTH) & (has_letter | has_capital)),
        np.mean(~(has_letter | has_capital)),
        np.mean(has_symbol),
        np.mean(has_capital & ~has_letter & (word_lengths > 1)),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    ]


def extract_shape_features(texts: list[str]) -> np.ndarray:
    """Return one row of `FEATURES` (character, word and line statistics) per text, all zeros if it has no words."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
    unique_code_points = np.flatnonzero(np.bincount(code_points, minlength=1))
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[unique_code_points] = [
        _classify_char(chr(code_point)) for code_point in unique_code_points
    ]
    char_classes = np.split(
        class_lookup[code_points], np.cumsum([len(text) for text in texts])
    )
    return np.array(
        [_compute_feature_vector(*pair) for pair in zip(texts, char_classes)],
        np.float32,
    ).reshape(-1, len(FEATURES))
