"""Hamming search planning based on the general pigeonhole principle (Qin et al., 2018).

Partition the bits into m parts and assign each a threshold of at least -1, summing to d - m + 1.
Two fingerprints within Hamming distance d are then within the threshold on at least one part.
Thresholds can be chosen per fingerprint to avoid parts where it would probe hot keys.
"""

import math
from itertools import combinations

import numpy as np

BITS = 64

# Each histogram covers a group of at most this many bits of a part. Groups are assumed independent.
_GROUP_BITS = 16
# Shuffling and joining one probe costs about as much as verifying this many candidates.
_PROBE_COST = 10


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    octets = np.ascontiguousarray(fingerprints, "<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little")


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def cheapest_part_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the number of parts with the lowest estimated search cost.

    Fewer, wider parts need more probes but produce fewer false positives. Recall is unaffected.
    """

    def estimate_cost(parts: int) -> float:
        width = BITS // parts
        threshold_sum = max_distance - parts + 1
        num_probes = sum(
            _hamming_ball_size(width, (threshold_sum + part) // parts)
            for part in range(parts)
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, max(1, max_distance) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, parts: int
) -> list[list[int]]:
    """Partition the bits into equal-width parts, greedily adding the most correlated bit to each.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits set. Grouping correlated bits
    keeps the other parts selective, so threshold allocation can favor those parts.
    """
    joint_probs = cooccurrence / max(num_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev)) * (1 - np.eye(BITS))
    unassigned, grouped_bits = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, parts)):
        part_bits: list[int] = []
        while len(part_bits) < width:
            best_idx = (
                abs_correlation[np.ix_(unassigned, part_bits or unassigned)]
                .sum(axis=1)
                .argmax()
            )
            part_bits.append(unassigned.pop(best_idx))
        grouped_bits.append(part_bits)
    return grouped_bits


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's minimum-cost thresholds by dynamic programming over the parts.

    ``costs[part, fingerprint, t + 1]`` is the cost of threshold t, for t from -1 to the maximum
    distance. The result is indexed ``[part, fingerprint]``.
    """
    num_parts, num_fingerprints, num_choices = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        total_costs = np.full((num_fingerprints, num_choices, num_choices), np.inf)
        for choice in range(num_choices):
            total_costs[:, choice:, choice] = (
                min_costs[:, : num_choices - choice] + part_costs[:, choice, None]
            )
        min_costs = total_costs.min(axis=2)
        backpointers.append(total_costs.argmin(axis=2))
    allocations = np.full((num_parts, num_fingerprints), num_choices - 1)
    for part in range(num_parts - 1, 0, -1):
        allocations[part] = backpointers[part - 1][
            np.arange(num_fingerprints), allocations[0]
        ]
        allocations[0] -= allocations[part]
    return allocations - 1


def _project_bits(bits: np.ndarray, bit_indices: list[int]) -> np.ndarray:
    return bits[:, bit_indices] @ (1 << np.arange(len(bit_indices)))


class Partitioning:
    """An assignment of fingerprint bits to parts, and to histogram groups within each part."""

    def __init__(self, parts: list[list[int]]):
        self.parts = parts
        self.groups = [
            (part, group.tolist())
            for part, part_bits in enumerate(parts)
            for group in np.array_split(
                part_bits, math.ceil(len(part_bits) / _GROUP_BITS)
            )
        ]

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Pack each part's bits into an integer key, indexed ``[part, fingerprint]``."""
        bits = bit_matrix(fingerprints)
        return np.array([_project_bits(bits, part_bits) for part_bits in self.parts])

    def group_values(self, fingerprints: np.ndarray) -> np.ndarray:
        """Pack each group's bits into an integer, indexed ``[group, fingerprint]``."""
        bits = bit_matrix(fingerprints)
        return np.array(
            [_project_bits(bits, group_bits) for _, group_bits in self.groups]
        )


def _shares_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the fraction of fingerprints whose group is exactly d bits from each value.

    The result is indexed ``[value, d]``.
    """
    fractions = np.zeros((len(histogram), max_distance + 1))
    fractions[:, 0] = histogram / max(histogram.sum(), 1)
    for bit in range(len(histogram).bit_length() - 1):
        fractions[:, 1:] += fractions[np.arange(len(histogram)) ^ (1 << bit), :-1]
    return fractions


class ProbePlanner:
    """Selects the keys to probe for each fingerprint, using per-group histograms."""

    def __init__(
        self,
        partitioning: Partitioning,
        histograms: list[np.ndarray],
        max_distance: int,
    ):
        self._partitioning = partitioning
        self._distance = max_distance
        self._count = int(histograms[0].sum())
        self._shares = [
            _shares_by_distance(histogram, max_distance) for histogram in histograms
        ]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the thresholds that minimize the estimated candidate and probe cost.

        The result is indexed ``[part, fingerprint]``.
        """
        partitioning = self._partitioning
        radii = range(self._distance + 1)
        fractions = np.zeros((len(partitioning.parts), len(fingerprints), len(radii)))
        fractions[:, :, 0] = 1
        group_values = partitioning.group_values(fingerprints)
        for (part, _), lookup_table, values in zip(
            partitioning.groups, self._shares, group_values
        ):
            group_fractions = lookup_table[values]
            for radius in reversed(radii):
                convolution_terms = (
                    fractions[part, :, : radius + 1] * group_fractions[:, radius::-1]
                )
                fractions[part, :, radius] = convolution_terms.sum(axis=1)
        widths = map(len, partitioning.parts)
        probe_counts = np.array(
            [
                [_hamming_ball_size(width, radius) for radius in radii]
                for width in widths
            ]
        )
        costs = (
            self._count * fractions.cumsum(axis=2)
            + _PROBE_COST * probe_counts[:, None, :]
        )
        return allocate_thresholds(np.pad(costs, ((0, 0), (0, 0), (1, 0))))

    def probes(
        self, fingerprints: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return batches of ``(part, key, fingerprint)`` arrays for all keys within threshold."""
        keys = self._partitioning.keys(fingerprints)
        thresholds = self.thresholds(fingerprints)
        batches = []
        for part, part_bits in enumerate(self._partitioning.parts):
            for radius in range(thresholds[part].max(initial=-1) + 1):
                bit_subsets = combinations(range(len(part_bits)), radius)
                flip_masks = np.array(
                    [sum(1 << bit for bit in subset) for subset in bit_subsets],
                    np.uint64,
                )
                within_threshold = thresholds[part] >= radius
                probe_keys = (
                    keys[part, within_threshold, None] ^ flip_masks.view(np.int64)
                ).ravel()
                query_fingerprints = np.repeat(
                    fingerprints[within_threshold], len(flip_masks)
                )
                batches.append(
                    (np.full(len(probe_keys), part), probe_keys, query_fingerprints)
                )
        return batches
