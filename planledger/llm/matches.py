"""Find regex matches with their offsets and surrounding context, using only built-in Spark functions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48

# The first control character delimits matches. Existing occurrences in the text are replaced with the second.
_FENCE, _STAND_IN = "\x00", "\x01"
_BLOCK_SIZE = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often it is referenced, even inside array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def any_word_pattern(words: Iterable[str]) -> str:
    """Build a case-insensitive regex that matches any of `words` when not adjacent to another letter."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


def _cumulative_sums(start: Column, numbers: Column) -> Column:
    """Return running totals beginning with `start`. Each step copies the array, so use this only for short arrays."""
    return F.aggregate(
        numbers,
        F.array(start),
        lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n),
    )


def _exclusive_prefix_sums(numbers: Column) -> Column:
    """Compute the exclusive prefix sums of a non-empty array, block by block."""

    def scan_blocks(blocks: Column) -> Column:
        return bind(
            _cumulative_sums(
                F.lit(0),
                F.transform(
                    blocks,
                    lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b),
                ),
            ),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(
                    _cumulative_sums(offsets[i], block), 1, _BLOCK_SIZE
                ),
            ),
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(values, start, _BLOCK_SIZE)
        )

    return F.flatten(bind(bind(numbers, split_into_blocks), scan_blocks))


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of `pattern` in non-null `text` as an array of structs.

    Each struct has `start` and `end` (zero-based code point offsets, end exclusive), the matched `value`, and the
    context `before` and `after` it, up to `CONTEXT_CHARS` or the neighbouring match. The text is scanned a fixed
    number of times, regardless of the number of matches.
    """

    def build_matches(parts: Column, offsets: Column) -> Column:
        def build_match(i: Column) -> Column:
            return F.struct(
                offsets[i].alias("start"),
                offsets[i + 1].alias("end"),
                parts[i].alias("value"),
                F.right(parts[i - 1], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(parts[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        return F.transform(
            F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: i % 2 == 1),
            build_match,
        )

    def extract_matches(parts: Column) -> Column:
        return bind(
            _exclusive_prefix_sums(F.transform(parts, lambda part: F.length(part))),
            lambda offsets: build_matches(parts, offsets),
        )

    delimited = F.regexp_replace(
        F.replace(text, F.lit(_FENCE), F.lit(_STAND_IN)), pattern, f"{_FENCE}$0{_FENCE}"
    )
    return F.when(
        text.rlike(pattern), bind(F.split(delimited, _FENCE), extract_matches)
    ).otherwise(F.array())


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span (`kind`, `start`, `end`) with `[kind]`. Overlapping spans merge and use the first's kind."""

    def rebuild_text(characters: Column, sorted_spans: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        # Starts and ends are sorted independently, so the text between an end and the next start is outside all spans.
        def render_gap_and_label(span: Column, i: Column) -> Column:
            label = F.concat(F.lit("["), span["kind"], F.lit("]"))
            return F.when(
                span["start"] >= ends[i],
                F.concat(slice_text(ends[i], span["start"]), label),
            )

        suffix = slice_text(F.element_at(ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_gap_and_label), ""), suffix
        )

    # Slice a character array, because substring would rescan the text from the start for every span.
    prepared = F.struct(
        F.split(text, "").alias("characters"),
        F.array_sort(
            F.arrays_zip(spans["start"].alias("start"), spans["kind"].alias("kind"))
        ).alias("opened"),
        F.array_prepend(F.array_sort(spans["end"]), 0).alias("ends"),
    )
    replaced = bind(
        prepared,
        lambda fields: rebuild_text(
            fields["characters"], fields["opened"], fields["ends"]
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
