"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary. No shuffle is required."""

import base64
import os
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.llm.batches import decode_utf8, map_texts
from planledger.llm.pair_merging import BpeMerger

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Matches pre-tokens: contractions, words, numbers, symbol runs and whitespace. Merges never cross their boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens bigint"
_LETTER_OR_DIGIT = regex.compile(r"[\p{L}\p{N}]")
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def _find_chars_unknown_to_arrow(texts: list[str]) -> list[str]:
    """Find characters that are alphanumeric in `regex` but not in Arrow, whose Unicode tables match tiktoken's."""
    unique_chars = "".join(set().union(*(text for text in texts if not text.isascii())))
    alnum_chars = pa.array(_LETTER_OR_DIGIT.findall(unique_chars), pa.string())
    return alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()


class Tokenizer:
    """A BPE tokenizer defined by token ranks and a split pattern. It is serialised with the task closure."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._merger = BpeMerger(ranks)
        self._pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Defaults to `DEFAULT_RANKS_FILE` in $TOKENIZER_DIR."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
        ) as ranks_file:
            entries = [line.split() for line in ranks_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def split(self, texts: list[str]) -> list[list[str]]:
        """Split each text into pre-tokens, treating newer Unicode characters as symbols to match other tokenizers."""
        replacements = str.maketrans(
            dict.fromkeys(_find_chars_unknown_to_arrow(texts), _REPLACEMENT_CHAR)
        )
        if not replacements:
            return [self._pattern.findall(text, concurrent=False) for text in texts]
        all_matches = (
            self._pattern.finditer(text.translate(replacements)) for text in texts
        )
        return [
            [text[match.start() : match.end()] for match in matches]
            for text, matches in zip(texts, all_matches)
        ]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token IDs, running BPE merges once per distinct pre-token in the batch."""
        split_texts = self.split(texts)
        pretokens = pa.array(
            list(chain.from_iterable(split_texts)), pa.binary()
        ).dictionary_encode()
        ids = self._merger.merge(pretokens.dictionary.to_pylist()).take(
            pretokens.indices
        )
        pretoken_offsets = np.cumsum([0, *map(len, split_texts)])
        return pa.ListArray.from_arrays(ids.offsets.take(pretoken_offsets), ids.values)

    def byte_lengths(self, ids: pa.Array) -> np.ndarray:
        """Return the byte length of each token. All `ids` must be in the vocabulary."""
        return pc.binary_length(self._tokens.take(ids)).to_numpy()

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes, or to null if the list is null or has a null or unknown ID."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0))).astype(
            np.int32
        )
        tokens = pa.ListArray.from_arrays(
            offsets,
            self._tokens.take(pc.if_else(in_range, flat_ids, None)),
            mask=ids.is_null(),
        )
        return pc.binary_join(tokens, b"")


def encode(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    *,
    keep: Sequence[str] = ("doc_id",),
    decode_again: bool = False,
) -> DataFrame:
    """Encode each row's full `text` and return the `keep` columns followed by `token_ids` and `n_tokens`.

    With `decode_again`, the IDs are also decoded to a binary `decoded` column in the same pass. There are no special
    tokens. Null or empty text produces no tokens, and invalid UTF-8 is encoded as the replacement character. Ties
    between pairs are merged leftmost first. Null and duplicate document IDs pass through, output columns replace any
    `keep` columns with the same name, and empty input produces an empty result.
    """

    def encode_batch(texts: list[bytes]) -> list[pa.Array]:
        ids = tokenizer.encode(decode_utf8(texts))
        columns = [ids, ids.value_lengths().cast(pa.int64())]
        return [*columns, tokenizer.decode(ids)] if decode_again else columns

    return map_texts(
        docs_df,
        encode_batch,
        f"{_ENCODED_SCHEMA}, decoded binary" if decode_again else _ENCODED_SCHEMA,
        keep,
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which is null for a null list or any null or unknown ID."""

    @F.arrow_udf("binary")
    def decode_tokens(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return df.withColumn("decoded", decode_tokens("token_ids"))
