"""An inverted multi-index over unit vectors (Babenko and Lempitsky 2012).

Each half of a vector has its own k-means codebook, and a cell is a pair of codewords, so ``k`` centroids
per half form a grid of ``k * k`` cells. A vector's squared distance to a cell is the sum over its halves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_STEPS = 12
DISTANCES_PER_BATCH = 1 << 22
CALIBRATION_PAIRS = 4000


@dataclass(frozen=True)
class MultiIndex:
    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_centroids: int, rng: np.random.Generator
    ) -> MultiIndex:
        return cls(
            tuple(
                _kmeans(subvectors, n_centroids, rng)
                for subvectors in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.codebooks[0]) * len(self.codebooks[1])

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return one row per vector with its nearest cells sorted by distance; the first is its assigned cell."""
        batch_size = max(DISTANCES_PER_BATCH // max(map(len, self.codebooks)), 1)
        batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
        return np.vstack(
            [
                np.column_stack(list(self._traverse(batch, n_probes)))
                for batch in batches
            ]
        )

    def probes_for(
        self,
        sample: np.ndarray,
        min_cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Estimate the probes per vector needed to reach ``recall`` for pairs with similarity exactly ``min_cosine``.

        Calibration pairs are built by rotating sample vectors by that angle towards other sample vectors, so they
        differ along the directions in which the data varies. A pair is found if either probes the other's assigned cell.
        """
        anchors, targets = sample[
            rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))
        ]
        targets = targets + rng.normal(scale=1e-6, size=targets.shape)
        orthogonal = normalize_rows(
            targets - anchors * np.sum(anchors * targets, axis=1, keepdims=True)
        )
        rotated = min_cosine * anchors + np.sqrt(1 - min_cosine**2) * orthogonal
        n_probes = 8
        while recall < 1:
            anchor_cells, rotated_cells = (
                self.nearest_cells(vectors, n_probes) for vectors in (anchors, rotated)
            )
            hits = np.logical_or.accumulate(
                (anchor_cells == rotated_cells[:, :1])
                | (rotated_cells == anchor_cells[:, :1]),
                axis=1,
            )
            if len(qualifying_indices := np.flatnonzero(hits.mean(axis=0) >= recall)):
                return int(qualifying_indices[0]) + 1
            n_probes *= 4
        return self.n_cells

    def _traverse(self, vectors: np.ndarray, n_probes: int) -> Iterator[np.ndarray]:
        """Yield the next nearest cell for every vector, using a vectorized multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row, and the next
        cell is the nearest on that frontier. ``frontier`` holds the first unvisited column in each row.
        """
        (rows, row_distances), (columns, column_distances) = (
            _nearest_centroids(subvectors, codebook, n_probes)
            for subvectors, codebook in zip(
                np.array_split(vectors, 2, axis=1), self.codebooks
            )
        )
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = np.zeros_like(rows)
        vector_indices = np.arange(len(vectors))
        for _ in range(min(n_probes, self.n_cells)):
            row = np.argmin(
                row_distances + np.take_along_axis(column_distances, frontier, axis=1),
                axis=1,
            )
            yield rows[vector_indices, row] * len(self.codebooks[1]) + columns[
                vector_indices, frontier[vector_indices, row]
            ]
            frontier[vector_indices, row] += 1


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm, which does not affect ranking."""
    return np.sum(centroids**2, axis=1) - 2 * points @ centroids.T


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _distances(points, centroids)
    nearest = np.argpartition(distances, range(min(n, len(centroids))), axis=1)[:, :n]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run a few iterations of Lloyd's algorithm. Unconverged centroids need more probes but do not reduce recall."""
    centroids = np.unique(points[rng.permutation(len(points))[:k]], axis=0)
    batch_size = max(DISTANCES_PER_BATCH // len(centroids), 1)
    batches = np.split(points, range(batch_size, len(points), batch_size))
    for _ in range(KMEANS_STEPS):
        assignments = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids
