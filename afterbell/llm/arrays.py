"""NumPy utilities for ragged arrays and 64-bit hashing."""

import numpy as np
import xxhash

SEED = 42

# The five primes of the XXH64 hash function.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)

_STRIPE_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths to the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions in ``range(size)`` covered by sorted, disjoint intervals."""
    boundaries = np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) & 1 == 1, np.diff(boundaries))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, tiebreakers: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each group's top ``k`` scores, lowest tiebreaker first."""
    order = np.lexsort([tiebreakers, -scores, groups])
    ranks = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return order[ranks < k], ranks[ranks < k]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche step, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 33)) * _PRIME_2
    values = (values ^ (values >> 29)) * _PRIME_3
    return values ^ (values >> 32)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` with XXH64, matching Spark's ``xxhash64`` but unsigned.

    Most words and shingles are shorter than one stripe. These take a vectorised path that is
    several times faster than one library call per slice.
    """
    lengths = ends - starts
    lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    acc = lengths.astype(np.uint64) + (_PRIME_5 + np.uint64(SEED))
    idx = np.flatnonzero(lengths >= 8)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        lane = _rotate_left(lanes[starts[idx] + offset] * _PRIME_2, 31) * _PRIME_1
        acc[idx] = _rotate_left(acc[idx] ^ lane, 27) * _PRIME_1 + _PRIME_4
        idx = idx[lengths[idx] >= offset + 16]
    tail = lanes[starts + (lengths & ~7)]
    idx = np.flatnonzero(lengths & 4 > 0)
    acc[idx] = (
        _rotate_left(acc[idx] ^ (tail[idx] & 0xFFFFFFFF) * _PRIME_1, 23) * _PRIME_2
        + _PRIME_3
    )
    tail[idx] >>= 32
    for offset in range(3):
        idx = np.flatnonzero(lengths & 3 > offset)
        acc[idx] = (
            _rotate_left(acc[idx] ^ (tail[idx] >> 8 * offset & 0xFF) * _PRIME_5, 11)
            * _PRIME_1
        )
    hashes = mix64(acc)
    idx = np.flatnonzero(lengths >= _STRIPE_BYTES)
    slices = zip(starts[idx].tolist(), ends[idx].tolist())
    hashes[idx] = [
        xxhash.xxh64_intdigest(data[start:end], SEED) for start, end in slices
    ]
    return hashes


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each ``hashes[start:end]`` from polynomial prefix sums."""
    inverse = np.uint64(pow(int(_PRIME_1), -1, 1 << 64))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), _PRIME_1)), out=sums[1:])
    return mix64(
        (sums[ends] - sums[starts]) * np.cumprod(np.full(len(sums), inverse))[starts]
    )
