"""Format conversations as training windows that fit a token budget.

Window boundaries fall between turns and are chosen using prefix sums of token counts. Each window contains the
conversation's system turn, a limited history, and as many new turns as fit. The loss mask covers only the text of
new assistant turns, so each is a training target exactly once.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, batched, chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from planledger.llm.batches import limit_arrow_batches, slices
from planledger.llm.bpe import Tokenizer
from planledger.llm.chat_template import TURN_END, escape, header, parse_turns, unescape
from planledger.llm.corpus import text_or_empty
from planledger.operators.ranking import with_position
from planledger.runtime import prepare_lookup_join

SYSTEM, ASSISTANT = "system", "assistant"

_ROWS_PER_BATCH = 256
_WINDOW_SCHEMA = pa.schema(
    {
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits: `tokens` in total, with history capped at `history_tokens` and `history_turns`.

    A new window also starts every `segment_turns` turns, so long conversations can be split across tasks.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    segment_turns: int = 1024

    def __post_init__(self) -> None:
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.segment_turns
        ):
            raise ValueError(
                "a window needs at least one token, and its history must be shorter than a segment"
            )

    def spans(
        self, token_counts: list[int], start: int, reserved: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (history start, first new turn, exclusive end) indices for windows covering the turns from `start`."""
        prefix_sums = [0, *accumulate(token_counts)]
        capacity = self.tokens - reserved
        while start < len(token_counts):
            history_budget = max(
                min(self.history_tokens, capacity - token_counts[start]), 0
            )
            history_start = max(
                bisect_left(prefix_sums, prefix_sums[start] - history_budget),
                start - self.history_turns,
            )
            end = max(
                bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
                start + 1,
            )
            yield history_start, start, end
            start = end


class _Turn(NamedTuple):
    """A rendered turn. `copied` marks context from an earlier segment; `opens` marks a split conversation's system turn."""

    conv_id: int | str | None
    segment: int
    copied: bool
    opens: bool
    role: str
    header: str
    text: str
    tokens: int


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _split_long_conversations(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Segment long conversations with a distributed sort, copying the system turn and history into each segment."""
    # Sorting by source partition last lets range partitioning split a long run of identical rows.
    with_origin = turns.withColumn("origin", F.spark_partition_id())
    indexed = with_position(
        with_origin.orderBy("conversation", *_turn_order(), "origin")
    )
    extents = prepare_lookup_join(
        indexed.groupBy("conversation").agg(
            F.min("position").alias("first"), F.count("*").alias("n")
        )
    )
    index = F.col("position") - F.col("first")
    segment_size = budget.segment_turns
    is_system_turn = (index == 0) & (F.col("role") == SYSTEM)
    last_use = F.least(
        F.when(~is_system_turn, index + budget.history_turns), F.col("n") - 1
    )
    segments = F.sequence(index - index % segment_size, last_use, F.lit(segment_size))
    exploded = indexed.join(extents, "conversation").withColumn(
        "segment", F.explode(segments)
    )
    return exploded.select(
        *turns.columns,
        "segment",
        (F.col("segment") > index).alias("copied"),
        is_system_turn.alias("opens"),
    )


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add `segment`, the index of the segment's first turn. Short conversations form one segment and skip the sort."""
    turn_counts = turns.groupBy("conversation").count()
    long_conversations = prepare_lookup_join(
        turn_counts.where(F.col("count") > budget.segment_turns).drop("count")
    )
    unsplit = turns.withColumns(
        {
            "segment": F.lit(0).cast("bigint"),
            "copied": F.lit(False),
            "opens": F.lit(False),
        }
    )
    if long_conversations.isEmpty():
        return unsplit
    segmented = _split_long_conversations(
        turns.join(long_conversations, "conversation", "left_semi"), budget
    )
    return unsplit.join(long_conversations, "conversation", "left_anti").unionByName(
        segmented
    )


def _iter_turns_with_token_counts(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[_Turn]:
    for batch in batches:
        rendered = pc.binary_join_element_wise(
            batch["header"], batch["body"], TURN_END, ""
        )
        for row_slice in slices(rendered):
            texts = rendered[row_slice].to_pylist()
            token_counts = tokenizer.encode(texts).value_lengths().to_pylist()
            for fields, text, count in zip(
                batch[row_slice].drop_columns("body").to_pylist(), texts, token_counts
            ):
                yield _Turn(**fields, text=text, tokens=count)


def _build_window(
    context_turns: list[_Turn], new_turns: list[_Turn], first_turn: int
) -> dict:
    turns = context_turns + new_turns
    end_offsets = list(accumulate(len(turn.text) for turn in turns))[
        len(context_turns) :
    ]
    return {
        "conv_id": new_turns[0].conv_id,
        "first_turn": first_turn,
        "repeated_turns": len(context_turns),
        "text": "".join(turn.text for turn in turns),
        "n_tokens": sum(turn.tokens for turn in turns),
        "loss_spans": [
            {
                "start": end - len(turn.text) + len(turn.header),
                "end": end - len(TURN_END),
            }
            for turn, end in zip(new_turns, end_offsets)
            if turn.role == ASSISTANT
        ],
    }


def _iter_windows(segment: list[_Turn], budget: WindowBudget) -> Iterator[dict]:
    """Yield the windows for one segment. Copied turns must come first in `segment`."""
    head, first_turn = segment[0], segment[0].segment
    system_turns = (
        [head] if head.opens or (first_turn == 0 and head.role == SYSTEM) else []
    )
    turns = segment[len(system_turns) :]
    token_counts = [turn.tokens for turn in turns]
    n_copied = sum(turn.copied for turn in turns)
    spans = (
        budget.spans(token_counts, n_copied, sum(turn.tokens for turn in system_turns))
        if turns
        else [(0, 0, 0)]
    )
    for history_start, start, end in spans:
        context_turns = system_turns + turns[history_start:start]
        new_turns = turns[start:end]
        if first_turn == 0:
            context_turns, new_turns = [], context_turns + new_turns
        yield _build_window(context_turns, new_turns, first_turn)
        first_turn += len(new_turns)


def _map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    fields: pa.Schema,
) -> DataFrame:
    """Stream each partition through `partition_fn`. The output schema is the input's `conv_id` plus `fields`."""
    schema = fields.insert(
        0, pa.field("conv_id", to_arrow_type(df.schema["conv_id"].dataType))
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in batched(partition_fn(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(records), schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def format_conversations(
    turns: DataFrame, tokenizer: Tokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) as training windows, shuffling the text once.

    Output columns are `conv_id`, `first_turn` (number of turns introduced by earlier windows), `repeated_turns`
    (number of leading context-only turns), `text`, `n_tokens` and `loss_spans` (code point offsets, end exclusive).
    The first turn is treated as the system turn if it has that role. Turns are never truncated: one that doesn't fit
    alongside the system turn gets its own window, with `n_tokens` over the budget.

    Null text and roles are treated as empty strings. Null turn numbers sort last, and ties are broken by role, then
    text. Duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Other columns
    are ignored, and empty input returns an empty result.
    """

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        segments = groupby(
            _iter_turns_with_token_counts(batches, tokenizer),
            attrgetter("conv_id", "segment"),
        )
        return chain.from_iterable(
            _iter_windows(list(rows), budget) for _, rows in segments
        )

    limit_arrow_batches(turns.sparkSession)
    cleaned = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    partitioned = _assign_segments(cleaned, budget).repartition(
        "conversation", "segment"
    )
    copies_first = [F.desc("opens"), F.desc("copied")]
    ordered = partitioned.sortWithinPartitions(
        "conversation", "segment", *copies_first, *_turn_order()
    )
    template_cols = [
        header(F.col("role")).alias("header"),
        escape(F.col("text")).alias("body"),
    ]
    rendered = ordered.select(
        "conversation.conv_id", "segment", "copied", "opens", "role", *template_cols
    )
    return _map_partitions(rendered, build_windows, _WINDOW_SCHEMA)


def with_token_mask(windows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the training columns `token_ids` and `loss_mask`, which is true for tokens that overlap a loss span."""

    def build_loss_mask(text: str, ids: pa.Array, spans: list[dict]) -> np.ndarray:
        is_target = np.zeros(len(text), bool)
        for span in spans:
            is_target[span["start"] : span["end"]] = True
        is_char_start = np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10
        byte_mask = is_target[np.cumsum(is_char_start) - 1]
        token_lengths = tokenizer.byte_lengths(ids)
        return np.logical_or.reduceat(
            byte_mask, np.cumsum(token_lengths) - token_lengths
        )

    @F.arrow_udf("struct<token_ids: array<int>, loss_mask: array<boolean>>")
    def tokenize_with_mask(text_array: pa.Array, loss_spans: pa.Array) -> pa.Array:
        texts = text_array.to_pylist()
        ids = tokenizer.encode(texts)
        masks = map(
            build_loss_mask, texts, (row.values for row in ids), loss_spans.to_pylist()
        )
        return pa.StructArray.from_arrays(
            [ids, pa.array(masks, pa.list_(pa.bool_()))], ["token_ids", "loss_mask"]
        )

    return windows.withColumn(
        "tokens", tokenize_with_mask("text", "loss_spans")
    ).select(*windows.columns, "tokens.*")


def _digest_conversation(conv_id: int | str | None, windows: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        new_turns = parse_turns(window["text"])[window["repeated_turns"] :]
        targets = "".join(
            unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(targets.encode())
        for name, count in zip(
            counts, (len(new_turns), len(targets), len(window["text"]), 1)
        ):
            counts[name] += count
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the window text, for reconciliation with the source.

    `turns_sha256` hashes the role and text of all `n_turns` turns, with a newline after each role and each text.
    `loss_sha256` hashes the `loss_chars` unescaped code points covered by the loss mask. Hashing is sequential, so a
    single task streams each conversation one window at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row_slice in slices(batch["text"])
            for row in batch[row_slice].to_pylist()
        )
        return (
            _digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )

    ordered = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_partitions(ordered, compute_digests, _DIGEST_SCHEMA)
