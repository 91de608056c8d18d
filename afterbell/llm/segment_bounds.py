"""Exact inner-product search over a block of integer vectors, pruned using segment statistics.

Over a segment of length m, the inner product of two vectors is m times the product of their means,
plus or minus at most m times the product of their standard deviations (Hwang, Han and Ahn, 2012).
Summing over the segments gives lower and upper bounds on the score. Shorter segments give tighter
bounds, so candidate pairs are pruned from coarse to fine, and only the remaining pairs are scored.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from afterbell.llm.arrays import top_k_per_group

# Exclusive bound on score magnitude, since every vector's squared norm is below this limit.
SCORE_LIMIT = 1 << 61

# Batch sizes double, so the pruning thresholds are already high when the large batches are scanned.
_FIRST_STEP, _LARGEST_STEP = 64, 1024
_COMPONENTS_PER_BATCH = 1 << 16


def segment_lengths(dim: int) -> list[int]:
    """Return descending segment lengths: powers of 4 from one covering the whole vector, then 2."""
    lengths = [4, 2]
    while lengths[0] < dim:
        lengths.insert(0, 4 * lengths[0])
    return lengths


class Summary(NamedTuple):
    """Each vector's segment ``means`` and standard ``deviations``, times sqrt(segment length)."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, length: int) -> "Summary":
        """Compute float32 statistics. An extra deviation widens the bounds for rounding error."""
        num_segments = -(-vectors.shape[1] // length)
        padded = np.pad(
            vectors.astype(float),
            ((0, 0), (0, num_segments * length - vectors.shape[1])),
        )
        segments = padded.reshape(len(vectors), num_segments, length) * np.sqrt(length)
        rounding_error = np.linalg.norm(padded, axis=1) * np.sqrt(
            (2 * num_segments + 8) * 2.0**-23
        )
        deviations = np.column_stack([segments.std(axis=2), rounding_error])
        return cls(
            segments.mean(axis=2).astype(np.float32), deviations.astype(np.float32)
        )

    def take(self, rows: np.ndarray) -> "Summary":
        """Return the summary of the vectors at the given row indices."""
        return Summary(self.means[rows], self.deviations[rows])

    def bounds(self, other: "Summary") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise inner products with ``other``."""
        centre = self.means @ other.means.T
        radius = self.deviations @ other.deviations.T
        return centre - radius, centre + radius


class SegmentIndex:
    """Integer ``vectors`` of the same dimension, with segment summaries from coarse to fine."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.levels = [
            Summary.of(vectors, length) for length in segment_lengths(vectors.shape[1])
        ]

    def _sift(
        self,
        queries: "SegmentIndex",
        rows: np.ndarray,
        candidate_mask: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and row indices of candidates whose bounds overlap the query's range."""
        query_idx = np.arange(len(candidate_mask))
        min_scores, max_scores = (
            limits.astype(np.float32)[:, None] for limits in (min_scores, max_scores)
        )
        for row_summary, query_summary in zip(self.levels, queries.levels):
            query_mask = candidate_mask.any(axis=1)
            row_mask = candidate_mask.any(axis=0)
            if not query_mask.all() or not row_mask.all():
                query_idx = query_idx[query_mask]
                rows = rows[row_mask]
                candidate_mask = candidate_mask[query_mask][:, row_mask]
            lower, upper = query_summary.take(query_idx).bounds(row_summary.take(rows))
            candidate_mask = (
                candidate_mask
                & (upper >= min_scores[query_idx])
                & (lower <= max_scores[query_idx])
            )
        query_pos, row_pos = np.nonzero(candidate_mask)
        return query_idx[query_pos], rows[row_pos]

    def _exact(
        self, queries: "SegmentIndex", query_idx: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute the exact integer inner product of each (query, row) pair."""
        scores = np.empty(len(rows), np.int64)
        batch_size = 1 + _COMPONENTS_PER_BATCH // max(self.vectors.shape[1], 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            pairs = queries.vectors.take(query_idx[batch], 0), self.vectors.take(
                rows[batch], 0
            )
            scores[batch] = np.einsum("ij,ij->i", *pairs)
        return scores

    def best_in_bands(
        self,
        queries: "SegmentIndex",
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
        rows: np.ndarray,
        eligible: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, band, row, score) arrays for the top ``k`` of ``rows`` in each score band.

        Band b of query q covers ``min_scores[q, b]`` to ``max_scores[q, b]``, inclusive. ``rows``
        must be sorted in ascending order, and ties go to the earlier row. ``eligible`` takes a
        batch of rows and returns a boolean query-by-row mask of the allowed pairs.
        """
        thresholds = min_scores.copy()
        num_bands = min_scores.shape[1]
        results = np.empty((3, 0), np.int64)
        for batch in _iter_growing_batches(rows):
            is_active = thresholds <= max_scores
            candidate_mask = eligible(batch) & is_active.any(axis=1)[:, None]
            query_min = thresholds.min(axis=1, where=is_active, initial=SCORE_LIMIT)
            query_max = max_scores.max(axis=1, where=is_active, initial=-SCORE_LIMIT)
            query_idx, row_idx = self._sift(
                queries, batch, candidate_mask, query_min, query_max
            )
            scores = self._exact(queries, query_idx, row_idx)

            passing_idx = np.flatnonzero(scores >= query_min[query_idx])
            query_idx = query_idx[passing_idx]
            row_idx = row_idx[passing_idx]
            scores = scores[passing_idx, None]
            pair, band = np.nonzero(
                (scores >= thresholds[query_idx]) & (scores <= max_scores[query_idx])
            )
            results = np.hstack(
                [
                    results,
                    [
                        query_idx[pair] * num_bands + band,
                        scores[pair, 0],
                        row_idx[pair],
                    ],
                ]
            )
            top_idx, ranks = top_k_per_group(*results, k)
            results = results[:, top_idx]
            # Once a band has k results, later rows must score strictly higher than the k-th.
            full_bands, kth_scores, _ = results[:, ranks == k - 1]
            thresholds.ravel()[full_bands] = kth_scores + 1
        return *np.divmod(results[0], num_bands), results[2], results[1]


def _iter_growing_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    start, size = 0, _FIRST_STEP
    while start < len(rows):
        yield rows[start : start + size]
        start = start + size
        size = min(2 * size, _LARGEST_STEP)
