"""Tests for MinHash fingerprints against a reference implementation and exact Jaccard similarity."""

from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from afterbell.llm.minhash import MinHasher
from tests.llm.texts import (
    documents,
    ascii_lower,
    edge_case_documents,
    make_text,
    ngrams,
    spaced_words,
)


def jaccard(left, right):
    left_shingles, right_shingles = (
        set(ngrams(text.split(), 5)) for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def mix_hash(value):
    for shift, prime in ((33, 0xC2B2AE3D27D4EB4F), (29, 0x165667B19E3779F9), (32, 1)):
        value = (value ^ value >> shift) * prime % 2**64
    return value


def reference_fingerprint(text, bins, bits):
    """Return the low bits of each bin, computed one shingle and one probe at a time."""
    word_hashes = [
        xxh64_intdigest(word.encode(), 42) for word in spaced_words(ascii_lower(text))
    ]
    minima = {} if word_hashes else dict.fromkeys(range(bins), 0)
    for shingle in ngrams(word_hashes, min(5, len(word_hashes))) if word_hashes else []:
        shingle_hash = mix_hash(
            sum(h * 0x9E3779B185EBCA87**i for i, h in enumerate(shingle)) % 2**64
        )
        bin_id = (shingle_hash >> 32) * bins >> 32
        minima[bin_id] = min(minima.get(bin_id, 2**63), shingle_hash % 2**63)
    values = []
    for bin_id in range(bins):
        probes = (
            (mix_hash(bin_id << 32 | attempt) >> 32) * bins >> 32
            for attempt in count(1)
        )
        source_bin = (
            bin_id if bin_id in minima else next(filter(minima.__contains__, probes))
        )
        values.append(mix_hash(minima[source_bin] ^ mix_hash(bin_id + 1)) % 2**bits)
    return values


@pytest.mark.parametrize(("bins", "bits"), [(256, 8), (96, 1), (48, 2)])
def test_fingerprints_and_similarity_match_reference(spark, bins, bits):
    other_text = f"{make_text(909, 45)} {make_text(1, 15)}"
    corpus = documents(spark, edge_case_documents()).withColumn(
        "other", lit(other_text)
    )
    expected_other = reference_fingerprint(other_text, bins, bits)
    for row in MinHasher(bins, bits).compare(corpus, "other").collect():
        expected = reference_fingerprint(row.text, bins, bits)
        bit_string = "".join(
            f"{byte:08b}" for byte in row.fingerprint + row.other_fingerprint
        )
        assert bit_string == "".join(
            f"{value:0{bits}b}" for value in expected + expected_other
        )
        match_rate = np.mean(np.equal(expected, expected_other))
        assert row.near_other == pytest.approx(
            max(0, (match_rate - 0.5**bits) / (1 - 0.5**bits))
        )


@pytest.mark.parametrize(
    "hasher", [MinHasher(), MinHasher(bins=1024, bits=1), MinHasher(400, 2)]
)
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, hasher):
    cases = [
        (n_words, overlap)
        for n_words in (12, 150, 2000)
        for overlap in (0, 0.5, 0.9, 1)
    ]
    pairs = []
    for n_words, overlap in cases:
        n_shared = round(overlap * n_words)
        for seed in range(25):
            edited_text = f"{make_text(seed, n_shared)} {make_text(-99 - seed, n_words - n_shared)}"
            pairs.append((make_text(seed, n_words), edited_text))
    pairs_df = spark.createDataFrame(
        pa.table(list(zip(*pairs)), names=["one", "other"])
    )
    fingerprints_df = pairs_df.select(
        *(hasher.fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    estimates = np.array(
        fingerprints_df.select(hasher.likeness("one", "other")).collect()
    ).ravel()
    errors = (estimates - [jaccard(*pair) for pair in pairs]).reshape(len(cases), -1)
    assert np.abs(errors.mean(axis=1)).max() < 0.03
    assert np.abs(errors).max() < 0.2
    assert not errors[3::4].any()


def test_edge_case_fingerprints_are_full_length_and_depend_only_on_words(spark):
    corpus = documents(spark, [*edge_case_documents(), (1, " one\nTWO")])
    rows = MinHasher().transform(corpus).collect()
    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert len(rows) == corpus.count()
    assert {len(row.fingerprint) for row in rows} == {256}
    assert (
        fingerprints[900]
        == fingerprints[901]
        == fingerprints[902]
        != fingerprints[903]
        != fingerprints[904]
        == fingerprints[1]
    )
    assert len({bytes(row.fingerprint) for row in rows}) == len(rows) - 5
    assert MinHasher().transform(documents(spark, [])).collect() == []


def test_similarity_is_null_for_null_fingerprint(spark):
    similarity = MinHasher().likeness(lit(bytes(256)), lit(None).cast("binary"))
    assert spark.range(1).select(similarity).first()[0] is None


def test_fingerprint_size_must_be_word_aligned():
    with pytest.raises(ValueError, match="bits"):
        MinHasher(bins=10, bits=1)
