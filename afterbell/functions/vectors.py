"""The matrix arithmetic that tasks run on one Arrow batch or tile of return profiles."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module with its tasks, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKETCH_BITS = 1024

# The stocks that lie near no pivot, or near one that has few others around it.
NO_PIVOT = -1

# Among this many sketches, comparing all pairs is cheaper than sorting them by keys.
_SMALL_TILE = 128

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_returns(calendar: np.ndarray, moves: pa.Array) -> np.ndarray:
    """One row per stock of its returns on all ``calendar`` dates, 0 where it has none.

    Rows are centred and of unit length, so that their dot products are Pearson correlations.
    """
    dates, returns = (
        field.to_numpy(zero_copy_only=False) for field in moves.flatten().flatten()
    )
    profiles = np.zeros((len(moves), len(calendar)))
    stock_no = np.repeat(np.arange(len(moves)), moves.value_lengths().to_numpy())
    profiles[stock_no, np.searchsorted(calendar, dates)] = returns
    profiles -= profiles.mean(axis=1, keepdims=True)
    return profiles / np.linalg.norm(profiles, axis=1, keepdims=True)


def project(calendar: np.ndarray, direction: np.ndarray, moves: pa.Array) -> pa.Array:
    """The dot product of each stock's unit profile with one direction."""
    return pa.array(normalize_returns(calendar, moves) @ direction)


class HashPlan(NamedTuple):
    """How many random lines make a bucket and how many tables there are, and the cells' widths."""

    tables: int
    lines: int
    bucket_width: float
    sketch_width: float


def _cells(profiles: np.ndarray, seed: int, lines: int, width: float) -> np.ndarray:
    """The cell that each profile falls into on some random lines, which the seed fixes."""
    rng = np.random.default_rng(seed)
    positions = profiles @ rng.standard_normal((profiles.shape[1], lines))
    return np.floor(positions / width + rng.random(lines)).astype(np.int64)


def hash_profiles(calendar: np.ndarray, plan: HashPlan, moves: pa.Array) -> pa.Array:
    """Each profile's ``buckets``, one per table, and a ``sketch`` of further cells' parities."""
    profiles = normalize_returns(calendar, moves)
    parities = _cells(profiles, 0, SKETCH_BITS, plan.sketch_width) & 1
    sketches = [row.tobytes() for row in np.packbits(parities, axis=1)]
    factors = np.random.default_rng(0).integers(1 << 62, size=plan.lines)
    buckets = [
        _cells(profiles, table, plan.lines, plan.bucket_width) @ factors + table
        for table in range(1, plan.tables + 1)
    ]
    return pa.StructArray.from_arrays(
        [
            pa.array(sketches, pa.binary()),
            _matrix_to_list_array(np.stack(buckets, axis=1)),
        ],
        names=["sketch", "buckets"],
    )


def place_by_pivots(
    calendar: np.ndarray, pivots: np.ndarray, threshold: float, moves: pa.Array
) -> pa.Array:
    """The ``pivot`` that a stock correlates with at the threshold, and those in its ``reach``.

    Angles obey the triangle inequality. A stock that is more than twice the threshold's angle from
    a pivot is therefore out of reach of every stock that belongs to the pivot.
    """
    correlations = normalize_returns(calendar, moves) @ pivots.T
    nearest = np.where(
        correlations.max(axis=1) >= threshold, correlations.argmax(axis=1), NO_PIVOT
    )
    in_reach = correlations >= np.cos(min(2 * np.arccos(threshold), np.pi)) - 1e-9
    offsets = np.append(0, in_reach.sum(axis=1).cumsum()).astype(np.int32)
    reach = pa.ListArray.from_arrays(offsets, np.nonzero(in_reach)[1])
    return pa.StructArray.from_arrays([nearest, reach], names=["pivot", "reach"])


class TileSearch(NamedTuple):
    """How a tile is searched for sketches that differ in at most ``max_differing`` bits.

    A pair at the threshold is to be found at the rate ``recall``. It agrees in a share
    ``near_agreement`` of its bits, and a usual pair in ``usual_agreement``.
    """

    max_differing: int
    recall: float
    near_agreement: float
    usual_agreement: float

    def cheapest_keys(self, stocks: int) -> tuple[int, int]:
        """The number of keys, and of sketch bits in each, that reach the recall with least work."""
        bits = np.arange(1, 33)
        keys = np.ceil(np.log1p(-self.recall) / np.log1p(-(self.near_agreement**bits)))
        best = np.argmin(keys * (1 + stocks * self.usual_agreement**bits / 2))
        return int(keys[best]), int(bits[best])


def _all_close_pairs(
    search: TileSearch, words: np.ndarray, blocks: np.ndarray
) -> Pairs:
    left, right = _split_tile_rows(blocks)
    differing = np.zeros((len(left), len(right)), np.int16)
    for own, other in zip(words[left].T, words[right].T):
        differing += np.bitwise_count(own[:, None] ^ other)
    rows, columns = np.nonzero(
        (differing <= search.max_differing) & (left[:, None] < right)
    )
    yield left[rows], right[columns]


def _hashed_close_pairs(
    search: TileSearch, words: np.ndarray, blocks: np.ndarray, seed: int
) -> Pairs:
    """The close pairs that agree in one of several random keys of sketch bits, each only once."""
    count, bits = search.cheapest_keys(len(words))
    octets = np.ascontiguousarray(words.view(np.uint8).T)
    keys = np.zeros((count, len(words)), np.uint32)
    for places in np.random.default_rng(seed).integers(SKETCH_BITS, size=(bits, count)):
        keys <<= 1
        keys |= (octets[places // 8] >> (places % 8).astype(np.uint8)[:, None]) & 1
    one_block = blocks.min() == blocks.max()
    for key_no, key in enumerate(keys):
        order = np.argsort(key)
        follows = np.append(key[order[1:]] == key[order[:-1]], False)
        # Equal keys are now neighbours, so the pairs that are ever further apart thin out.
        places, gap = np.flatnonzero(follows), 1
        while len(places):
            a, b = order[places], order[places + gap]
            differing = np.bitwise_count(
                words.take(a, axis=0) ^ words.take(b, axis=0)
            ).sum(axis=1)
            a, b = (side[differing <= search.max_differing] for side in (a, b))
            new = (keys[:key_no, a] != keys[:key_no, b]).all(axis=0)
            new &= one_block | (blocks[a] != blocks[b])
            yield a[new], b[new]
            places = places[follows[places + gap]]
            gap = gap + 1


def sketch_candidates(
    search: TileSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pairs ``a, b`` among each tile's ``members`` whose sketches differ in few enough bits."""
    for batch in batches:
        for pool, members in zip(batch["pool"].to_pylist(), batch["members"]):
            blocks, codes, sketches = members.values.flatten()
            words = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
                len(codes), -1
            )
            if search.recall == 1 or len(codes) <= _SMALL_TILE:
                found = _all_close_pairs(search, words, blocks.to_numpy())
            else:
                found = _hashed_close_pairs(search, words, blocks.to_numpy(), abs(pool))
            for a, b in found:
                if len(a):
                    yield pa.record_batch({"a": codes.take(a), "b": codes.take(b)})


def correlate(calendar: np.ndarray, moves: pa.Array, other_moves: pa.Array) -> pa.Array:
    """The exact correlation of the two profiles in each row."""
    products = normalize_returns(calendar, moves) * normalize_returns(
        calendar, other_moves
    )
    return pa.array(products.sum(axis=1).clip(-1, 1))


def _split_tile_rows(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a tile's lower and of its higher block, which may be one and the same."""
    return np.flatnonzero(blocks == blocks.min()), np.flatnonzero(
        blocks == blocks.max()
    )


def correlation_links(
    calendar: np.ndarray, threshold: float, tile: pa.Table
) -> pa.Table:
    """At most one link ``a, b`` per stock, connecting all that the tile's true pairs connect."""
    left, right = _split_tile_rows(tile["block"].to_numpy())
    if len(left) == len(tile) and tile["low"][0] != tile["high"][0]:
        right = right[:0]
    profiles = normalize_returns(calendar, tile["moves"].combine_chunks())
    rows, columns = np.nonzero(profiles[left] @ profiles[right].T >= threshold)
    first = left[rows]
    second = right[columns]
    stocks = np.arange(len(tile))
    roots = stocks.copy()
    while (apart := roots[first] != roots[second]).any():
        first = roots[first[apart]]
        second = roots[second[apart]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    linked, codes = roots != stocks, tile["stock_id"]
    return pa.table({"a": codes.take(stocks[linked]), "b": codes.take(roots[linked])})


def partial_gram(
    calendar: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The rows of a task's date-by-date Gram matrix, followed by the sum of its profiles."""
    total = None
    for batch in batches:
        profiles = normalize_returns(calendar, batch["moves"])
        part = np.vstack([profiles.T @ profiles, profiles.sum(axis=0)])
        total = part if total is None else total + part
    if total is not None:
        yield pa.record_batch(
            {"row_no": np.arange(len(total)), "cells": _matrix_to_list_array(total)}
        )
