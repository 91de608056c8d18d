"""A compressed FM-index over many short symbol sequences, with queries vectorized across patterns.

The Burrows-Wheeler transform (Ferragina and Manzini, 2000) is stored in a wavelet tree using about
1.5 log2(alphabet) bits per symbol; neither the text nor its suffix array is retained. Matching
statistics are computed by backward search, falling back to the enclosing longest common prefix
(LCP) interval on a mismatch (Ohlebusch, Gog and Kügel, 2010).
"""

import numpy as np

from afterbell.llm.arrays import lengths_to_offsets, lengths_to_run_ids


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & mask
        )


class WaveletTree:
    """A sequence stored as one bit vector per level, in the pointerless wavelet-matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) > 0
            self._levels.append(BitVector(bits))
            symbols = symbols[np.argsort(bits, kind="stable")]

    def last_to_first(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus equal ones before the position.

        Levels are sorted least significant bit first, so the final position equals that count.
        """
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            positions = np.where(
                symbols & (1 << level), bits.zeros + ones, positions - ones
            )
        return np.where(symbols >> len(self._levels), 0, positions)


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the LCP array of adjacent suffixes."""
    levels, ranks, num_distinct = [], text, 0
    while num_distinct < len(text):
        prefix_length = 1 << len(levels)
        levels.append(np.append(ranks, -1))
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        suffix_array = np.argsort(keys)
        ranks = np.empty_like(text)
        ranks[suffix_array] = lengths_to_offsets(np.diff(keys[suffix_array]) > 0)
        num_distinct = ranks[suffix_array[-1]] + 1
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


class _MinSegmentTree:
    """A min segment tree over small integers, for finding the nearest value below a limit."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << len(values).bit_length()
        downcast_values = values.astype(np.min_scalar_type(values.max()))
        levels = [np.pad(downcast_values, (0, self._leaves - len(values)))]
        while len(levels[0]) > 1:
            levels.insert(0, np.minimum(levels[0][::2], levels[0][1::2]))
        self._nodes = np.concatenate([levels[0], *levels])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._nodes[self._leaves + positions]

    def nearest_below(
        self, positions: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the index of the nearest value below each limit.

        The search starts at each position, inclusive, in the direction of ``step`` (1 or -1).
        """
        nodes = self._leaves + positions
        nearer_child = int(step < 0)
        while (should_skip := self._nodes[nodes] >= limits).any():
            nodes = nodes + step * should_skip
            nodes >>= should_skip & (nodes & 1 == nearer_child)
        while (is_internal := nodes < self._leaves).any():
            nodes = np.where(is_internal, 2 * nodes + nearer_child, nodes)
            nodes += step * (self._nodes[nodes] >= limits)
        return nodes - self._leaves


class FMIndex:
    """An FM-index over one or more sequences of positive symbols, delimited by ``offsets``.

    A sequence flagged as ``repeated`` counts twice, so duplicates do not need to be stored.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, repeated: np.ndarray):
        num_sequences = len(offsets) - 1
        # End each sequence with a unique separator so that no common prefix crosses a boundary.
        text = np.insert(
            symbols.astype(np.int64) + num_sequences,
            offsets[1:],
            np.arange(num_sequences),
        )
        suffix_array, lcp = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(
            np.maximum(text[suffix_array - 1] - num_sequences, 0).astype(np.int32)
        )
        self._common = _MinSegmentTree(np.pad(lcp, 1))
        self._repeated = BitVector(
            repeated[lengths_to_run_ids(np.diff(offsets) + 1)[suffix_array]]
        )

    def _occurrences(self, intervals: np.ndarray) -> np.ndarray:
        weighted = intervals + self._repeated.rank(intervals)
        return weighted[1] - weighted[0]

    def _enclosing(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the enclosing LCP interval and its prefix length for each match interval."""
        lengths = self._common[intervals].max(axis=0)
        limits = np.maximum(lengths, 1)
        starts = self._common.nearest_below(intervals[0], limits, -1)
        ends = self._common.nearest_below(intervals[1], limits, 1)
        return np.where(lengths > 0, [starts, ends], [[0], [self._size]]), lengths

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each pattern.

        A match must occur at least ``min_occurrences`` times in the index.
        """
        statistics = np.zeros(len(symbols), np.int64)
        cursors = offsets[1:] - 1
        lengths = np.zeros(len(offsets) - 1, np.int64)
        intervals = np.tile([[0], [self._size]], len(cursors))
        active = np.arange(len(cursors))
        while len(active := active[cursors[active] >= offsets[active]]):
            extended = self._transform.last_to_first(
                symbols[cursors[active]], intervals[:, active]
            )
            can_extend = self._occurrences(extended) >= min_occurrences
            intervals[:, active[can_extend]] = extended[:, can_extend]
            lengths[active[can_extend]] += 1
            is_resolved = can_extend | (lengths[active] == 0)
            resolved = active[is_resolved]
            unresolved = active[~is_resolved]
            statistics[cursors[resolved]] = lengths[resolved]
            cursors[resolved] -= 1
            intervals[:, unresolved], lengths[unresolved] = self._enclosing(
                intervals[:, unresolved]
            )
        return statistics
