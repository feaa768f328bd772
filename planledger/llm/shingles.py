"""Word shingles (n-grams) of a text, as exact values and as hashes.

Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle size yields a single
shingle, and a text without words yields none.
"""

import numpy as np
import xxhash

# An odd multiplier (2^64 divided by the golden ratio) that makes shingle hashes sensitive to word order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of `size` consecutive words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle in `shingle_set`, sorted in ascending order."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    size = min(size, len(word_hashes))
    num_shingles = len(word_hashes) - size + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, size):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
