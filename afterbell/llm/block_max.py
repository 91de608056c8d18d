"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

Rare terms have short posting lists, which are scanned in full. Posting lists of common terms are
split into blocks of examples, with the maximum weight stored per term and block. A block's best
rare-term score plus the contribution of those maxima is an upper bound on the query's cosine
similarity with any example in the block. A block is scored only if that bound reaches the current
top-k threshold (Chakrabarti et al., 2011).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from afterbell.llm.arrays import lengths_to_offsets, lengths_to_run_ids

# Weights are quantised to multiples of this, so their products sum exactly in any order.
WEIGHT_UNIT = 2.0**-24

# A term is common if it occurs in at least one in this many examples. Posting lists of the most
# common terms are stored as dense blocks, up to a total of _MAX_CELLS entries.
_COMMON_TERM_DIVISOR = 12
_MAX_CELLS = 1 << 23

_POSTING_DTYPE = np.dtype([("example", np.int32), ("weight", np.float32)])


class SparseRows(NamedTuple):
    """CSR matrix: ``bounds[r]:bounds[r + 1]`` spans a row's ``terms`` and positive ``weights``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of terms in each row."""
        return np.diff(self.bounds)

    def normalised(self) -> "SparseRows":
        """L2-normalise each row, rounding weights to positive multiples of ``WEIGHT_UNIT``."""
        row_ids = lengths_to_run_ids(self.sizes())
        scaled = self.weights / np.sqrt(np.bincount(row_ids, self.weights**2))[row_ids]
        return self._replace(
            weights=np.maximum(np.rint(scaled / WEIGHT_UNIT), 1) * WEIGHT_UNIT
        )


class Neighbours(NamedTuple):
    """Query-example matches, sorted by query, then descending cosine similarity, then example."""

    queries: np.ndarray
    examples: np.ndarray
    cosines: np.ndarray


class BlockMaxIndex:
    """Inverted index of normalised examples, with per-term document frequencies ``doc_freqs``.

    Examples are streamed as ``(terms, weights)`` pairs, so building the index takes no more memory
    than storing it. Upper bounds are tight when adjacent examples are similar.
    """

    def __init__(
        self,
        examples: Iterable[tuple[np.ndarray, np.ndarray]],
        num_examples: int,
        doc_freqs: np.ndarray,
        block_size: int = 256,
    ):
        common_terms = np.flatnonzero(
            doc_freqs * _COMMON_TERM_DIVISOR >= max(num_examples, block_size)
        )
        common_terms = common_terms[
            np.argsort(-doc_freqs[common_terms])[
                : _MAX_CELLS // (num_examples + block_size)
            ]
        ]
        self._common_numbers = np.full(len(doc_freqs), -1, np.int32)
        self._common_numbers[common_terms] = np.arange(len(common_terms))

        self._bounds = lengths_to_offsets(doc_freqs * (self._common_numbers < 0))
        self._postings, cursors = (
            np.empty(self._bounds[-1], _POSTING_DTYPE),
            self._bounds[:-1].copy(),
        )
        self._blocks = np.zeros(
            (-(-num_examples // block_size), len(common_terms), block_size), np.float32
        )
        for example_id, (terms, weights) in enumerate(examples):
            common_ids, (block, offset) = self._common_numbers[terms], divmod(
                example_id, block_size
            )
            self._blocks[block, common_ids[common_ids >= 0], offset] = weights[
                common_ids >= 0
            ]
            rare_terms = terms[common_ids < 0]
            self._postings["example"][cursors[rare_terms]] = example_id
            self._postings["weight"][cursors[rare_terms]] = weights[common_ids < 0]
            cursors[rare_terms] += 1
        self._maxima = self._blocks.max(axis=2).T.astype(float)

    def _split(self, queries: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's common-term weights and its rare-term score for every example."""
        num_blocks, num_terms, block_size = self._blocks.shape
        query_ids = lengths_to_run_ids(queries.sizes())
        common_ids = self._common_numbers[queries.terms]
        common_weights = np.zeros((len(queries.sizes()), num_terms))
        common_weights[query_ids[common_ids >= 0], common_ids[common_ids >= 0]] = (
            queries.weights[common_ids >= 0]
        )
        rare_scores = np.zeros((len(common_weights), num_blocks, block_size))
        packed = self._postings.view(np.int64)
        for scores, row_start, row_end in zip(
            rare_scores, queries.bounds, queries.bounds[1:]
        ):
            rare_idx = row_start + np.flatnonzero(common_ids[row_start:row_end] < 0)
            starts, stops = (
                self._bounds[queries.terms[rare_idx]],
                self._bounds[queries.terms[rare_idx] + 1],
            )
            posting_lists = [
                packed[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist())
            ]
            postings = np.frombuffer(b"".join(posting_lists), _POSTING_DTYPE)
            products = queries.weights[rare_idx].astype(float).repeat(stops - starts)
            products *= postings["weight"]
            np.add.at(scores.ravel(), postings["example"].astype(np.intp), products)
        return common_weights, rare_scores

    def _open(self, block: int, common_weights: np.ndarray) -> np.ndarray:
        """Compute the common-term scores of the given queries against one block's examples."""
        return common_weights @ self._blocks[block].astype(float)

    def nearest(self, queries: SparseRows, k: int) -> Neighbours:
        """Return the ``k`` nearest examples for each query, including any tied with the k-th.

        Examples that share no terms with the query are excluded.
        """
        common_weights, rare_scores = self._split(queries)
        upper_bounds = rare_scores.max(axis=2) + common_weights @ self._maxima
        is_best = upper_bounds == upper_bounds.max(axis=1, keepdims=True, initial=0)
        # Column 0 holds each query's k-th best score, the threshold for new neighbours.
        top_scores = np.full((len(common_weights), k), WEIGHT_UNIT**2)
        candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for pending in (is_best, ~is_best):
            for block in np.flatnonzero(pending.any(axis=0)):
                query_ids = np.flatnonzero(
                    pending[:, block] & (upper_bounds[:, block] >= top_scores[:, 0])
                )
                if not len(query_ids):
                    continue
                cosines = rare_scores[query_ids, block] + self._open(
                    block, common_weights[query_ids]
                )
                merged_scores = np.hstack([top_scores[query_ids], cosines])
                top_scores[query_ids] = np.partition(merged_scores, -k, axis=1)[:, -k:]
                rows, offsets = np.nonzero(cosines >= top_scores[query_ids, :1])
                candidates.append(
                    (
                        query_ids[rows],
                        block * rare_scores.shape[2] + offsets,
                        cosines[rows, offsets],
                    )
                )
        query_ids, example_ids, cosines = map(np.concatenate, zip(*candidates))
        top_idx = np.flatnonzero(cosines >= top_scores[query_ids, 0])
        top_idx = top_idx[
            np.lexsort([example_ids[top_idx], -cosines[top_idx], query_ids[top_idx]])
        ]
        return Neighbours(query_ids[top_idx], example_ids[top_idx], cosines[top_idx])
