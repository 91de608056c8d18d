"""A Bloom filter over a column of 64-bit hashes, capped in size so it can always be broadcast."""

import numpy as np
from pyspark.sql import DataFrame

from afterbell.functions.sql import summarize

# Each hash sets five bits in one 64-bit word, each selected by six of the hash's upper bits.
_SHIFTS = range(34, 64, 6)
_HASHES_PER_CELL = 3
_MAX_CELLS = 1 << 23


class BloomFilter:
    """Membership test with no false negatives. At the 64 MB cap, more hashes add false positives."""

    def __init__(self, cells: np.ndarray):
        self._cells = cells

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        hashes = hashes.view(np.int64)
        words = self._cells[hashes & len(self._cells) - 1]
        present = np.ones(len(hashes), np.int64)
        for shift in _SHIFTS:
            present &= words >> (hashes >> shift & 63)
        return present.astype(bool)


def build_bloom_filter(df: DataFrame, column: str) -> BloomFilter:
    """Build a Bloom filter from a hash column on the executors, collecting only the bit array."""
    size = min(1 << (df.count() // _HASHES_PER_CELL).bit_length(), _MAX_CELLS)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))" for shift in _SHIFTS
    )
    word_table = summarize(
        df, [f"{column} & {size - 1} AS cell"], bits=f"bit_or({bitmask})"
    ).toArrow()
    words = np.zeros(size, np.int64)
    words[word_table["cell"].to_numpy()] = word_table["bits"].to_numpy()
    return BloomFilter(words)
