"""Codebooks and cell traversal for an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors with separate codebooks, and a pair of centroids defines a cell. K centroids
per codebook give K x K cells but need only 2K distance computations, because the squared distance to a cell is the
sum of the squared distances to its two centroids.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 4096


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids**2).sum(axis=1)
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(squared_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _k_means(
    points: np.ndarray, max_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to `max_centroids` centroids, deduplicating first so a repeated point attracts at most one."""
    points = np.unique(points, axis=0)
    centroids = rng.permutation(points)[:max_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Centroids for the `first` and `second` subvectors, which index the rows and columns of the cell grid."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, seed: int) -> "Codebooks":
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _k_means(subvectors, centroids, rng)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        rows, columns = map(
            _nearest, _split_subvectors(vectors), (self.first, self.second)
        )
        return rows * len(self.second) + columns

    def _distances(self, query: np.ndarray) -> list[np.ndarray]:
        return [
            ((codebook - subvector) ** 2).sum(axis=1)
            for codebook, subvector in zip(
                (self.first, self.second), _split_subvectors(query)
            )
        ]

    def depth_of(self, query: np.ndarray, cell: int) -> int:
        """Return the number of cells `traverse` must yield to guarantee that `cell` is included."""
        cell_distances = np.add.outer(*self._distances(query)).ravel()
        return int((cell_distances <= cell_distances[cell]).sum())

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids in order of increasing distance from `query`.

        With rows and columns sorted by distance, a cell is never nearer than the one to its left or above it. The
        heap therefore needs only the next cell of each started row and the first cell of the next row.
        """
        distances = self._distances(query)
        rows, columns = (
            np.argsort(values, kind="stable").tolist() for values in distances
        )
        row_distances, column_distances = (
            np.sort(values).tolist() for values in distances
        )
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
