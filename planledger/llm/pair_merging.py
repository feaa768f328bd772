"""Vectorized byte-pair encoding (BPE) merge loop for batches of text pieces.

Pieces of similar length are bucketed into a padded matrix of token ids, one per row. In each iteration, every row
merges its leftmost lowest-rank pair and shifts the remaining tokens left. Finished rows are removed from the matrix.
"""

import heapq

import numpy as np
import pyarrow as pa

# A matrix needs one iteration per merge, so its cost is quadratic in its width. Longer pieces use an equivalent
# heap-based merge.
WIDEST_MATRIX = 1024

_PAD = -1
_NO_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = np.iinfo(np.int64).min
_SLOTS_PER_PAIR = 4

# Fibonacci hashing: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """An open-addressing hash table mapping a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        left, right, merge_ranks = np.array(pairs, np.int32).reshape(-1, 3).T
        self._bits = (_SLOTS_PER_PAIR * len(pairs) + 1).bit_length()
        self._keys = np.full(2**self._bits, _EMPTY_SLOT)
        self._ranks = np.full(2**self._bits, _NO_RANK, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merge_ranks[inserted]
            keys = keys[~inserted]
            merge_ranks = merge_ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank, returning the int32 maximum for unknown pairs and pairs that include padding."""
        keys, slots = self._hashed(left, right)
        pending = np.flatnonzero(keys >= 0)
        ranks = np.full(len(keys), _NO_RANK, np.int32)
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            found = stored_keys == keys[pending]
            ranks[pending[found]] = self._ranks[slots[pending[found]]]
            pending = pending[~found & (stored_keys != _EMPTY_SLOT)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return ranks


class BpeMerger:
    """Encodes text pieces as token ids using a BPE rank table, where a token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)

    def merge(self, pieces: list[bytes]) -> pa.ListArray:
        """Return the token ids of each non-empty piece. Pieces already in the vocabulary skip merging."""
        piece_ids = np.array(
            [self._ranks.get(piece, _PAD) for piece in pieces], np.int32
        )
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        widths = np.where(
            piece_ids == _PAD, 2 ** np.frexp(lengths - 1)[1].astype(np.int64), 0
        )
        encoded_buckets = [_strip_padding(piece_ids[widths == 0, None])]
        for width in np.unique(widths[widths > 0]):
            rows = np.flatnonzero(widths == width)
            bucket = [pieces[row] for row in rows.tolist()]
            if width > WIDEST_MATRIX:
                encoded_buckets.append(
                    pa.array(
                        [self._merge_by_heap(piece) for piece in bucket],
                        pa.list_(pa.int32()),
                    )
                )
            else:
                ids = np.full((len(rows), width + 1), _PAD, np.int32)
                ids[np.arange(width + 1) < lengths[rows, None]] = self._byte_ids[
                    np.frombuffer(b"".join(bucket), "u1")
                ]
                encoded_buckets.append(_strip_padding(self._merge_matrix(ids)))
        return pa.concat_arrays(encoded_buckets).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to every row. The last column is padding, so index -1 safely wraps around to it."""
        merged = np.full_like(ids, _PAD)
        ranks = self._pairs.ranks(ids.ravel(), np.roll(ids.ravel(), -1)).reshape(
            ids.shape
        )
        original_rows = np.arange(len(ids))
        while True:
            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), positions]
            is_active = min_ranks != _NO_RANK
            merged[original_rows[~is_active], : ids.shape[1]] = ids[~is_active]
            if not is_active.any():
                return merged
            keep_mask = is_active[:, None] & (
                np.arange(ids.shape[1]) != positions[:, None] + 1
            )
            original_rows = original_rows[is_active]
            positions = positions[is_active]
            min_ranks = min_ranks[is_active]
            ids = ids[keep_mask].reshape(len(original_rows), -1)
            ranks = ranks[keep_mask].reshape(len(original_rows), -1)
            rows = np.arange(len(original_rows))
            ids[rows, positions] = min_ranks
            ranks[rows, positions - 1] = self._pairs.ranks(
                ids[rows, positions - 1], min_ranks
            )
            ranks[rows, positions] = self._pairs.ranks(
                min_ranks, ids[rows, positions + 1]
            )

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Merge one long piece using a min-heap.

        `ends` and `prev_starts` form a doubly linked list of tokens, indexed by start offset. A token merged into its
        predecessor is marked with an end of 0.
        """
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < size:
                if (rank := self._ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _strip_padding(ids: np.ndarray) -> pa.ListArray:
    is_token = ids != _PAD
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(is_token.sum(axis=1))).astype(np.int32), ids[is_token]
    )
