"""Product quantiser for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook. A *cell* is a pair of centroids, one from each codebook.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_STEPS = 15


@dataclass(frozen=True)
class Quantiser:
    """Codebooks for the first and second subvectors, with one centroid per row."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Quantiser":
        """Run k-means on each half of the sample vectors, which must be in random order."""
        return cls(
            *(
                _fit_kmeans(subvectors, n_centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = _split_subvectors(vectors)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def distances(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the distance (negative inner product) from ``query`` to each of the cells."""
        first_distances, second_distances = self._centroid_distances(query)
        rows, columns = np.divmod(cells, len(self.second))
        return first_distances[rows] + second_distances[columns]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending distance from ``query``, i.e. by descending inner product.

        A cell's distance is the sum of its two centroid distances. The heap pairs each centroid of
        the first codebook with the nearest one of the second that it has not yet been paired with,
        so stopping early is cheap.
        """
        first_distances, second_distances = self._centroid_distances(query)
        order = np.argsort(second_distances, kind="stable")
        row_distances = first_distances.tolist()
        column_distances = second_distances[order].tolist()
        second_ids = order.tolist()
        n_columns = len(second_ids)
        heap = sorted(
            (distance + column_distances[0], row, 0)
            for row, distance in enumerate(row_distances)
        )
        while heap:
            _, row, column = heap[0]
            yield row * n_columns + second_ids[column]
            if (column := column + 1) < n_columns:
                heapq.heapreplace(
                    heap, (row_distances[row] + column_distances[column], row, column)
                )
            else:
                heapq.heappop(heap)

    def _centroid_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        split_index = self.first.shape[1]
        return -inner_products(self.first, query[:split_index]), -inner_products(
            self.second, query[split_index:]
        )


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return each row's inner product with ``query``. Unlike with matmul, equal rows always tie."""
    return np.einsum("ij,j->i", vectors, query)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    if len(points) == 0:
        return np.zeros((1, points.shape[1]))
    centroids = points[:n_centroids].copy()
    for _ in range(_KMEANS_STEPS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
