"""Ball index for large clusters of near-duplicate unit vectors.

By the triangle inequality, any two vectors within half the threshold angle of a centre are within the
threshold of each other. Links inside such a ball can therefore be counted without pairwise comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from coread.llm.batches import group_indices
from coread.llm.multi_index import normalize_rows

NO_BALL = -1
MAX_BALLS = 256
MIN_SAMPLED_MEMBERS = 8
# Well above cosine rounding error, so vectors at opposite ends of a ball's boundary are still linked.
BOUNDARY_MARGIN = 1e-9


@dataclass(frozen=True)
class BallIndex:
    """Up to ``MAX_BALLS`` ball ``centres``. ``rim`` is the minimum cosine similarity to a centre for membership."""

    centres: np.ndarray
    rim: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, cell_ids: np.ndarray, min_cosine: float
    ) -> BallIndex:
        """Look for a cluster in each of the most populated cells, given the sample vectors' ``cell_ids``.

        Missing a cluster loses no links; its members are compared pairwise like all other vectors.
        """
        boundary_cosine = math.sqrt((1 + min_cosine) / 2) + BOUNDARY_MARGIN
        centres = []
        is_unassigned = np.ones(len(sample), bool)
        for indices in sorted(
            (indices for _, indices in group_indices(cell_ids)), key=len, reverse=True
        )[:MAX_BALLS]:
            cell_vectors = sample[indices[is_unassigned[indices]]]
            if not len(cell_vectors):
                continue
            medoid = cell_vectors[np.argmax(cell_vectors @ cell_vectors.sum(axis=0))]
            (centre,) = normalize_rows(
                sample[sample @ medoid >= min_cosine].sum(axis=0, keepdims=True)
            )
            is_member = is_unassigned & (sample @ centre >= boundary_cosine)
            if np.count_nonzero(is_member) >= MIN_SAMPLED_MEMBERS:
                centres.append(centre)
                is_unassigned &= ~is_member
        return cls(
            np.reshape(centres, (len(centres), sample.shape[1])), boundary_cosine
        )

    def holding(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first ball containing each unit vector, or ``NO_BALL`` if there is none."""
        is_member = vectors @ self.centres.T >= self.rim
        return (
            np.column_stack([~is_member.any(axis=1), is_member]).argmax(axis=1)
            + NO_BALL
        )
