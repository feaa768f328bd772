"""SetSketch registers (Ertl, 2021): minima of exponential hashes, quantised to exponentially spaced levels.

Register i of a set is floor(1 - log_b(x)), where x is the minimum of its members' i-th hashes, drawn from an
exponential distribution. The register-wise maximum of two sketches is the sketch of the union. With b near 1, the
register collision probability of two sets approximates their Jaccard similarity. Each register takes two bytes.
"""

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np

REGISTER_DTYPE = np.dtype("<u2")

# The base b and the rate of the exponential hashes. With these values, 16 bits suffice for any practical set size.
_BASE = 1.001
_RATE = 20.0

_BLOCK_SIZE = 1024
_SEARCH_STEPS = 30
_EPSILON = 1e-300


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the registers of two sets into the registers of their union."""
    return np.maximum(left, right)


@dataclass(frozen=True)
class SetSketch:
    """A sketch of `bands` x `band_width` registers. The defaults miss 5 in a million pairs at similarity 0.8."""

    bands: int = 40
    band_width: int = 6
    seed: int = 1

    @property
    def size(self) -> int:
        return self.bands * self.band_width

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.size, dtype=np.uint32
            )
            | 1
        )

    def miss_chance(self, similarity: float) -> float:
        """Return an upper bound on the probability that two sets with this Jaccard similarity share no LSH band."""
        return (1 - similarity**self.band_width) ** self.bands

    def registers(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the registers for a set of 64-bit hashes. Large sets are sketched in blocks and merged."""
        blocks = (
            self._of_block(hashes[start : start + _BLOCK_SIZE])
            for start in range(0, len(hashes), _BLOCK_SIZE)
        )
        return reduce(merge, blocks, np.zeros(self.size, REGISTER_DTYPE))

    def _of_block(self, hashes: np.ndarray) -> np.ndarray:
        members = (hashes >> np.uint64(32)).astype(np.uint32) | 1
        min_uniform = np.multiply.outer(self._multipliers, members).min(axis=1) / 2**32
        min_exponential = -np.log1p(-min_uniform) / _RATE
        return np.maximum(1 - np.log(min_exponential) / np.log(_BASE), 0).astype(
            REGISTER_DTYPE
        )


class JointLikelihood:
    """The likelihood of a Jaccard similarity given the registers of two sets, vectorised with one pair per row.

    Uses the known set sizes and the number of registers greater on each side, as well as the number that are equal.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._counts = [
            (left > right).sum(axis=1),
            (left < right).sum(axis=1),
            (left == right).sum(axis=1),
        ]
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._greatest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of each pair at `similarity`."""
        left = self._left_share
        right = 1 - self._left_share
        p_greater = _prob_register_greater(left - right * similarity)
        p_less = _prob_register_greater(right - left * similarity)
        probs = (p_greater, p_less, 1 - p_greater - p_less)
        return sum(
            count * np.log(np.maximum(prob, _EPSILON))
            for count, prob in zip(self._counts, probs)
        )

    def most_likely(self) -> np.ndarray:
        """Find each pair's maximum-likelihood similarity by ternary search, since the log-likelihood is concave."""
        low = np.zeros_like(self._greatest)
        high = self._greatest
        for _ in range(_SEARCH_STEPS):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = self.log_at(mid_low) < self.log_at(mid_high)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        return (low + high) / 2


def _prob_register_greater(unique_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given the fraction of the union unique to that set."""
    return -np.log1p(-unique_fraction * (_BASE - 1) / _BASE) / np.log(_BASE)
