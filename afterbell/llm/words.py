"""Batch UTF-8 tokenization that stores words as offsets into one buffer, not as Python objects."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from afterbell.llm.arrays import (
    lengths_to_offsets,
    hash_slices,
    interval_mask,
    lengths_to_run_ids,
    concat_ranges,
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word i is ``data[starts[i]:ends[i]]``, and text t has words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_run_ids(self.counts())

    def hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)

    def spelled(self, start_word: int, end_word: int) -> list[bytes]:
        """Return the words in the range ``start_word:end_word`` as byte strings."""
        spans = zip(
            self.starts[start_word:end_word].tolist(),
            self.ends[start_word:end_word].tolist(),
        )
        return [self.data[start:stop] for start, stop in spans]

    def by_text(self) -> list[list[bytes]]:
        """Return the words grouped by text."""
        return [
            self.spelled(start, end) for start, end in zip(self.bounds, self.bounds[1:])
        ]

    def where(self, mask: np.ndarray) -> "Words":
        """Filter the words with a boolean mask."""
        return Words(
            self.data,
            self.starts[mask],
            self.ends[mask],
            lengths_to_offsets(mask)[self.bounds],
        )

    def single_spaced(self) -> "Words":
        """Copy the words into a compact buffer with exactly one space after each."""
        byte_mask = interval_mask(self.starts, self.ends + 1, len(self.data))
        data = np.frombuffer(self.data, np.uint8)[byte_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = ord(" ")
        return Words(data.tobytes(), offsets[:-1], offsets[1:] - 1, self.bounds)

    def joined(self, start_words: np.ndarray, end_words: np.ndarray) -> list[bytes]:
        """Join the words in each range ``start_words[i]:end_words[i]`` with single spaces."""
        spaced = self.single_spaced()
        offsets = np.append(spaced.starts, len(spaced.data))
        spans = zip(offsets[start_words].tolist(), offsets[end_words].tolist())
        return [spaced.data[start : max(start, stop - 1)] for start, stop in spans]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and end word indices of each ``size``-word shingle.

        A shorter text yields a single shingle, or none if it has no words.
        """
        counts = self.counts()
        shingle_counts = np.maximum(counts - size + 1, np.minimum(counts, 1))
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        return (
            lengths_to_run_ids(shingle_counts),
            starts,
            starts + np.repeat(np.minimum(counts, size), shingle_counts),
        )


def get_text_offsets(texts: Sequence[bytes]) -> np.ndarray:
    """Return each text's start offset in the buffer that ``Splitter`` builds from these texts."""
    return (
        lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))[:-1]
        + 1
    )


class Splitter:
    """Tokenizer that splits on inclusive byte ranges, optionally lowercasing ASCII first."""

    def __init__(self, *separators: tuple[int, int], lower: bool):
        self._is_word = bytes(
            not any(low <= byte <= high for low, high in separators)
            for byte in range(256)
        )
        self._lower = lower

    def __call__(self, texts: Sequence[bytes]) -> Words:
        data = b" ".join([b"", *texts, b""])
        data = data.lower() if self._lower else data
        is_word = np.frombuffer(data.translate(self._is_word), bool)
        edges = np.flatnonzero(is_word[1:] != is_word[:-1])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        bounds = np.append(
            np.searchsorted(starts, get_text_offsets(texts)), len(starts)
        )
        return Words(data, starts, ends, bounds)


# Separator ranges: ASCII whitespace, and all ASCII except digits and lowercase letters.
_WHITE_SPACE = ((0x09, 0x0D), (0x20, 0x20))
_NOT_ALPHANUMERIC = ((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

split_verbatim_words = Splitter(*_WHITE_SPACE, lower=False)
split_lowercase_words = Splitter(*_WHITE_SPACE, lower=True)
split_alphanumeric_words = Splitter(*_NOT_ALPHANUMERIC, lower=True)


class Vocabulary:
    """Maps distinct 64-bit keys, usually word hashes, to sequential IDs in input order."""

    def __init__(self, keys: np.ndarray):
        self._index = pd.Index(keys.view(np.int64))

    @classmethod
    def of_words(cls, words: Iterable[bytes]) -> "Vocabulary":
        """Build a vocabulary from the hashes of the given distinct words."""
        return cls(split_verbatim_words(list(words)).hashes())

    def __len__(self) -> int:
        return len(self._index)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the ID of each key, or -1 for out-of-vocabulary keys."""
        return self._index.get_indexer(keys.view(np.int64))
