"""Text normalisation."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from planledger.schema import MISSING_TEXT

# Every character with Unicode's White_Space property, as inclusive ranges of code points.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(codepoint)
    for first, last in _WHITE_SPACE_RANGES
    for codepoint in range(first, last + 1)
)

# Translation table from precomposed accented Latin letters to their base letters.
_LATIN = [chr(codepoint) for codepoint in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
_ACCENTED = "".join(
    letter for letter in _LATIN if unicodedata.normalize("NFD", letter) != letter
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def normalized(column: str) -> Column:
    """Cast the column to string, then trim and uppercase it. Accents and internal whitespace are preserved."""
    text = f"string({column})"
    # Trimming a character set is slow, so skip it for strings that start and end with a visible ASCII character.
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND substring(binary({text}), -1) BETWEEN X'21' AND X'7E'"
    return F.expr(f"upper(if({is_trimmed}, {text}, btrim({text}, '{WHITE_SPACE}')))")


def fold_accents_and_whitespace(column: str) -> Column:
    """Strip precomposed and combining accents, collapse whitespace to single spaces, and trim."""
    unaccented = F.translate(
        F.regexp_replace(column, r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    return F.trim(F.regexp_replace(unaccented, r"(?U)\s+", " "))


def is_present(column: str) -> Column:
    """Return false for null, blank or the missing-text placeholder, and true otherwise. Never returns null."""
    return ~F.coalesce(fold_accents_and_whitespace(column), F.lit("")).isin(
        "", MISSING_TEXT
    )
