"""A maximum-entropy language model with feature hashing and a hierarchical softmax.

A token's probability is the product of the branch probabilities on the path from the root of the
class tree to its leaf (Goodman, 2001). Classes are built by frequency, so a typical token needs
only a few small softmaxes, each normalized exactly. The logits at each node are its unigram log
odds plus one weight row per feature, selected by hashing the feature's context with the class
(Mikolov et al., 2011). With zero weights, this reduces to a unigram model with add-one smoothing.

Tokens are passed as ``records``: a matrix with one column per token, containing the token's leaf
followed by the codes of the three preceding tokens, most recent first.
"""

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np

from afterbell.llm.arrays import mix64

_BRANCH_BITS = 4
BRANCHES = 1 << _BRANCH_BITS

# Distances to the context tokens used by each feature: bigram, trigram and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))
CONTEXT_LENGTH = max(map(max, FEATURES))

# The features are highly correlated, so each takes a fraction of a full step. PRIOR is the strength
# of the prior on the weights, expressed as a pseudocount.
STEP_SIZE = 0.6
PRIOR = 3.0

CODE_BITS = 24
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Process records in chunks small enough for their arrays to stay in the CPU cache.
_CHUNK_SIZE = 1 << 12
_CACHE_LINE = 64


class ClassTree:
    """A Huffman tree built from leaf frequencies, with unigram ``odds`` for each class.

    The path to a leaf is a list of edges, each encoded as ``class * BRANCHES + branch``.
    """

    def __init__(self, frequencies: list[int]):
        heap = [(frequency, leaf, [leaf]) for leaf, frequency in enumerate(frequencies)]
        heapq.heapify(heap)
        class_odds, paths = [], [[] for _ in frequencies]
        # Only the rarest class may have fewer than BRANCHES children, which keeps the root full.
        num_children = min(len(heap), 2 + (len(heap) - 2) % (BRANCHES - 1))
        while len(heap) > 1 or not class_odds:
            children = [heapq.heappop(heap) for _ in range(num_children)]
            total = sum(frequency for frequency, _, _ in children)
            odds = np.zeros(BRANCHES, np.float32)
            for branch, (frequency, _, leaves) in enumerate(children):
                odds[branch] = frequency / total
                for leaf in leaves:
                    paths[leaf].append(len(class_odds) * BRANCHES + branch)
            class_odds.append(odds)
            subtree_leaves = [leaf for _, _, leaves in children for leaf in leaves]
            heapq.heappush(
                heap, (total, len(frequencies) + len(class_odds), subtree_leaves)
            )
            num_children = BRANCHES
        self.odds = np.array(class_odds)
        self.class_hashes = mix64(np.arange(1, len(class_odds) + 1, dtype=np.uint64))
        self.depths = np.array([len(path) for path in paths])
        self._depth_bits = int(self.depths.max() - 1).bit_length()
        self._paths = np.full((len(paths), 1 << self._depth_bits), -1, np.int32)
        self._paths[np.arange(1 << self._depth_bits) < self.depths[:, None]] = (
            np.concatenate(paths)
        )

    def steps(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened paths as parallel arrays of indices into ``leaves`` and edges."""
        padded_paths = self._paths.take(leaves, axis=0).ravel()
        positions = np.flatnonzero(padded_paths >= 0)
        return positions >> self._depth_bits, padded_paths.take(
            positions, mode="clip"
        ).astype(np.int64)


def _stretches(count: int) -> Iterator[slice]:
    chunk_size = 1 + count // (1 + count // _CHUNK_SIZE)
    return (slice(start, start + chunk_size) for start in range(0, count, chunk_size))


def _aligned_zeros(num_rows: int) -> np.ndarray:
    """Allocate zeroed, cache-line-aligned rows. With NumPy's default, a row can span two lines."""
    buffer = np.zeros((num_rows + 1) * BRANCHES, np.float32)
    return buffer[-buffer.ctypes.data % _CACHE_LINE // 4 :][
        : num_rows * BRANCHES
    ].reshape(num_rows, BRANCHES)


def _scatter_add_rows(
    totals: np.ndarray, rows: np.ndarray, updates: np.ndarray, scratch: np.ndarray
) -> None:
    """Compute ``np.add.at(totals, rows, updates)`` several times faster, overwriting ``scratch``.

    A single gather and scatter applies the last update for each row. Only the earlier updates for
    duplicate row indices are added individually, viewed as complex numbers to halve the additions.
    """
    row_dtype = f"V{totals[0].nbytes}"
    positions = np.arange(len(rows), dtype=scratch.dtype)
    sums = totals.take(rows, axis=0, mode="clip")
    sums += updates
    totals.view(row_dtype).put(rows, sums.view(row_dtype), mode="clip")
    scratch.put(rows, positions, mode="clip")
    duplicates = np.flatnonzero(scratch.take(rows, mode="clip") != positions)
    rows = rows[duplicates]
    complex_updates = updates.take(duplicates, axis=0).view(np.complex64)
    for column, values in zip(totals.view(np.complex64).T, complex_updates.T):
        np.add.at(column, rows, values)


class MaxentShard:
    """A model shard that predicts the next token for a subset of contexts.

    The number of rows in ``weights`` must be a power of two.
    """

    def __init__(self, tree: ClassTree, weights: np.ndarray):
        self._tree = tree
        self._shift = 65 - len(weights).bit_length()
        self._class_rows = (tree.class_hashes >> self._shift).view(np.int64)
        self.weights = weights.astype(np.float32)
        self._is_trained = self.weights.any()
        self._uses = np.zeros(len(weights), np.float32)
        # Cache exp(weights) to avoid an exponential per branch decision. Weight updates are
        # bounded, so the product of these factors cannot overflow.
        self._factors = np.exp(self.weights, out=_aligned_zeros(len(weights)))

    def _choices(self, records: np.ndarray) -> tuple:
        """Return each decision's record index, target branch, unnormalized odds and weight rows."""
        record_indices, edges = self._tree.steps(records[0])
        classes = edges >> _BRANCH_BITS
        class_rows = self._class_rows.take(classes)
        odds = self._tree.odds.take(classes, axis=0)
        feature_rows, factors = [], np.empty_like(odds)
        for feature_id, distances in enumerate(FEATURES, 1):
            context = np.uint64(feature_id)
            for distance in distances:
                context = context << CODE_BITS | records[distance]
            rows = (
                (context * HASH_MULTIPLIER >> self._shift)
                .view(np.int64)
                .take(record_indices, mode="clip")
            )
            feature_rows.append(np.bitwise_xor(rows, class_rows, out=rows))
            if self._is_trained:
                odds *= self._factors.take(rows, 0, factors, mode="clip")
        targets = np.arange(0, odds.size, BRANCHES) + (edges & BRANCHES - 1)
        return record_indices, targets, odds, feature_rows

    def log10_probabilities(self, records: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each record's leaf given its context."""
        log_probs = np.empty(records.shape[1])
        for chunk in _stretches(len(log_probs)):
            record_indices, targets, odds, _ = self._choices(records[:, chunk])
            log_probs[chunk] = np.bincount(
                record_indices, np.log(odds.take(targets) / np.einsum("ij->i", odds))
            )
        return log_probs / math.log(10)

    def take_step(self, batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> None:
        """Take one gradient ascent step on the log likelihood of ``(records, counts)`` batches.

        Each row's step is scaled by a curvature estimate based on its usage count. Older counts
        decay because they were observed under different weights. Including the gradient magnitude
        in the denominator bounds the step when a branch is badly mispredicted.
        """
        gradients = _aligned_zeros(len(self.weights))
        scratch = np.empty(len(self.weights), np.int32)
        for records, counts in batches:
            for chunk in _stretches(len(counts)):
                record_indices, targets, updates, feature_rows = self._choices(
                    records[:, chunk]
                )
                sample_weights = (
                    counts[chunk].astype(np.float32).take(record_indices, mode="clip")
                )
                # Gradients are observed minus expected branch counts. They sum to zero, so the last
                # can be derived from the others and its slot reused for the row's usage count.
                updates *= (-sample_weights / np.einsum("ij->i", updates))[:, None]
                np.add.at(updates.ravel(), targets, sample_weights)
                updates[:, -1] = sample_weights
                for rows in feature_rows:
                    _scatter_add_rows(gradients, rows, updates, scratch)
        self._uses, gradients[:, -1] = self._uses / 2 + gradients[:, -1], 0
        gradients[:, -1] = -np.einsum("ij->i", gradients)
        for chunk in _stretches(len(gradients)):
            curvature = (
                PRIOR
                + self._uses[chunk, None] / BRANCHES
                + np.abs(gradients[chunk]) * 0.5
            )
            self.weights[chunk] += STEP_SIZE * gradients[chunk] / curvature
            np.exp(self.weights[chunk], out=self._factors[chunk])
        self._is_trained = True
