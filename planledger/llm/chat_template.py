r"""Chat template that renders each turn as `### role: text</turn>` followed by a newline.

In roles and text, a backslash escapes each backslash, each `#` that follows another `#`, and the `/` in `</turn>`.
Delimiters therefore never appear inside a turn, and removing the escape characters restores the original.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"

_ESCAPED_IN_TEXT = r"\\|(?<=#)#|(?<=<)/(?=turn>)"
_ESCAPED_IN_ROLE = _ESCAPED_IN_TEXT + "|(?<=:) "
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


def header(role: Column) -> Column:
    """Build the turn header for `role`."""
    return F.concat(
        F.lit(TURN_START),
        F.regexp_replace(role, _ESCAPED_IN_ROLE, r"\\$0"),
        F.lit(ROLE_END),
    )


def escape(text: Column) -> Column:
    """Escape `text` for use between a header and `TURN_END`."""
    return F.regexp_replace(text, _ESCAPED_IN_TEXT, r"\\$0")


def unescape(escaped: str) -> str:
    """Restore an escaped role or text to its original form."""
    return _ESCAPE.sub(r"\1", escaped)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into unescaped (role, text) pairs, one per turn."""
    parts = (
        turn.removeprefix(TURN_START).partition(ROLE_END)
        for turn in formatted.split(TURN_END)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, _, text in parts]
