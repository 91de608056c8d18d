"""One-permutation MinHash fingerprints for estimating the Jaccard similarity of shingle sets.

Each shingle is hashed once and assigned to one bin (Li, Owen and Zhang, 2012). Empty bins are
filled by optimal densification (Shrivastava, 2017), and only the lowest bits of each bin's
minimum are stored (Li and König, 2010). No shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    greatest,
    isnotnull,
    lit,
    sequence,
    shiftright,
    substring,
    when,
)

from afterbell.llm.arrays import hash_runs, mix64
from afterbell.llm.batches import map_text
from afterbell.llm.columns import utf8
from afterbell.llm.words import split_lowercase_words

_EMPTY = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints of ``bins`` values, ``bits`` bits each, from lowercased word shingles.

    A text shorter than the shingle size is treated as one shingle. Null texts and texts without
    words all get the fingerprint of the empty shingle, so they are similar only to each other.
    """

    bins: int = 256
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 32:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins * bits a multiple of 32"
            )

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.bins) >> 32).astype(np.int64)

    def _minima(self, texts: list[bytes]) -> np.ndarray:
        words = split_lowercase_words(texts)
        text_indices, starts, ends = words.shingles(self.shingle_words)
        hashes = hash_runs(words.hashes(), starts, ends)
        minima = np.full((len(texts), self.bins), _EMPTY, np.uint64)
        # Clear the top bit, which the bin implies, so no hash collides with the _EMPTY sentinel.
        np.minimum.at(
            minima.ravel(),
            text_indices * self.bins + self._bin_of(hashes),
            hashes << 1 >> 1,
        )
        minima[words.counts() == 0] = 0
        return minima

    def _densified(self, minima: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its pseudorandom probe sequence.

        All texts use the same probe sequences.
        """
        densified = minima.copy()
        text_indices, bins = np.nonzero(minima == _EMPTY)
        num_attempts = 0
        while len(text_indices):
            attempts = (
                num_attempts
                + 1
                + np.arange(min(self.bins, 1 + _PROBE_BATCH_SIZE // len(text_indices)))
            )
            probed_bins = self._bin_of(
                mix64((bins[:, None] << 32 | attempts).astype(np.uint64))
            )
            candidates = minima[text_indices[:, None], probed_bins]
            values = candidates[
                np.arange(len(text_indices)), (candidates != _EMPTY).argmax(axis=1)
            ]
            densified[text_indices, bins] = values
            text_indices = text_indices[values == _EMPTY]
            bins = bins[values == _EMPTY]
            num_attempts = attempts[-1]
        return densified

    def _fingerprints(self, texts: list[bytes]) -> pa.Array:
        # A short text fills many bins from one shingle. Salting each value by bin keeps random
        # collisions independent across those bins, as the bias correction assumes.
        salts = mix64(np.arange(1, self.bins + 1, dtype=np.uint64))
        values = mix64(self._densified(self._minima(texts)) ^ salts).astype(np.uint8)
        low_bits = np.unpackbits(values[:, :, None], axis=2)[:, :, 8 - self.bits :]
        packed = np.packbits(
            low_bits.reshape(len(texts), self.bins * self.bits), axis=1
        )
        return pa.array([row.tobytes() for row in packed], pa.binary())

    def fingerprint(self, text: str | Column) -> Column:
        """Compute the packed fingerprint of each value in a text column."""
        return map_text(utf8(text), "binary", self._fingerprints)

    def likeness(self, left: str | Column, right: str | Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        The estimate is corrected for random bin collisions, which have probability ``2 ** -bits``.
        """
        low_bit_mask = sum(1 << bit for bit in range(0, 32, self.bits))

        def read_uint32(fingerprint: str | Column, pos: Column) -> Column:
            return conv(F.hex(substring(fingerprint, pos, 4)), 16, 10).cast("long")

        def count_mismatched_bins(xor_chunk: Column) -> Column:
            any_bit = xor_chunk
            for shift in range(1, self.bits):
                any_bit = any_bit.bitwiseOR(shiftright(xor_chunk, shift))
            return bit_count(any_bit.bitwiseAND(low_bit_mask))

        positions = sequence(lit(1), lit(self.bins * self.bits // 8), lit(4))
        xor_chunks = F.transform(
            positions,
            lambda pos: read_uint32(left, pos).bitwiseXOR(read_uint32(right, pos)),
        )
        num_mismatches = aggregate(
            xor_chunks, lit(0), lambda acc, x: acc + count_mismatched_bins(x)
        )
        estimate = 1 - num_mismatches / (self.bins * (1 - 0.5**self.bits))
        return when(isnotnull(left) & isnotnull(right), greatest(estimate, lit(0.0)))

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add a binary ``fingerprint`` column computed from ``text``. Duplicate rows are preserved.

        Texts are never truncated, and empty input produces empty output. An existing
        ``fingerprint`` column is overwritten; other columns pass through.
        """
        return documents.withColumn("fingerprint", self.fingerprint("text"))

    def compare(self, df: DataFrame, *other_cols: str) -> DataFrame:
        """Add ``fingerprint``, plus ``<col>_fingerprint`` and ``near_<col>`` for ``other_cols``.

        ``near_<col>`` is the estimated Jaccard similarity (see ``likeness``) between that column
        and ``text``. Null text is treated as empty.
        """
        other_fingerprints = {
            f"{name}_fingerprint": self.fingerprint(name) for name in other_cols
        }
        similarities = {
            f"near_{name}": self.likeness("fingerprint", f"{name}_fingerprint")
            for name in other_cols
        }
        text_fingerprint = {"fingerprint": self.fingerprint("text")}
        return df.withColumns(text_fingerprint | other_fingerprints).withColumns(
            similarities
        )
