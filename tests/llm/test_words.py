"""Test NumPy word splitting and hashing against regular expressions and the xxhash library."""

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.llm.arrays import hash_runs, hash_slices, interval_mask, merge_intervals
from afterbell.llm.words import (
    split_alphanumeric_words,
    split_lowercase_words,
    split_verbatim_words,
)
from tests.llm.texts import ascii_lower, plain_words, spaced_words

texts = st.lists(st.text("aZ9_@[`{é股 \t\n\x0b\x00\x1c ", max_size=30), max_size=5)
intervals = st.lists(st.tuples(st.integers(0, 80), st.integers(0, 70)), max_size=12)


@given(texts)
@settings(deadline=None)
def test_word_splitting_matches_regex_reference(batch):
    encoded = [text.encode() for text in batch]
    for split, reference in [
        (split_verbatim_words, spaced_words),
        (split_lowercase_words, lambda text: spaced_words(ascii_lower(text))),
        (split_alphanumeric_words, plain_words),
    ]:
        words = split(encoded)
        assert words.by_text() == [
            [word.encode() for word in reference(text)] for text in batch
        ]
        joined = words.joined(words.bounds[:-1], words.bounds[1:])
        assert joined == [" ".join(reference(text)).encode() for text in batch]


@given(st.binary(min_size=150, max_size=150), intervals)
@settings(deadline=None)
def test_slice_hashes_match_xxh64(data, slices):
    starts, lengths = np.array(slices, np.int64).reshape(-1, 2).T
    expected = [
        xxhash.xxh64_intdigest(data[start : start + size], 42) for start, size in slices
    ]
    assert hash_slices(data, starts, starts + lengths).tolist() == expected


def test_run_hashes_depend_on_content_and_order_but_not_position():
    hashes = split_verbatim_words([b"a b c x a b c b a c"]).hashes()
    original, duplicate, reordered = hash_runs(
        hashes, np.array([0, 4, 7]), np.array([3, 7, 10])
    )
    assert original == duplicate != reordered


@given(intervals)
@settings(deadline=None)
def test_merged_intervals_cover_the_same_positions(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_intervals(starts, starts + lengths + 1)
    covered = {pos for start, size in spans for pos in range(start, start + size + 1)}
    assert (
        set(np.flatnonzero(interval_mask(merged_starts, merged_ends, 200))) == covered
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()
