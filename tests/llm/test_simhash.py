"""Test SimHash connected components against brute force, and pigeonhole search planning."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from afterbell.llm import pigeonhole
from afterbell.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicates,
)
from tests.llm.texts import (
    documents,
    sort_rows,
    ascii_lower,
    edge_case_documents,
    make_text,
    ngrams,
    spaced_words,
)

BASE_WORDS = make_text(1, 1500).split()
CORPUS = [
    *((n, " ".join(BASE_WORDS[20 * n :])) for n in range(12)),
    *(
        (n, make_text(2, 80).upper() if n % 2 else make_text(2, 80))
        for n in range(20, 60)
    ),
    *((n, make_text(n, 100)) for n in range(60, 80)),
    (None, make_text(60, 100)),
    *edge_case_documents(),
]


def simhash(text):
    words = spaced_words(ascii_lower(text))
    shingles = ngrams(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def connected_components(nodes, edges):
    component = {node: frozenset([node]) for node in nodes}
    for u, v in edges:
        if v not in component[u]:
            component |= dict.fromkeys(
                component[u] | component[v], component[u] | component[v]
            )
    return component


def find_hamming_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in CORPUS]
    distinct = {fingerprint for _, fingerprint in doc_fingerprints}
    component = connected_components(distinct, find_hamming_pairs(distinct, 3))
    assert max(map(len, component.values())) > 2

    def get_component_id(fingerprint):
        ids = (
            doc_id
            for doc_id, fp in doc_fingerprints
            if fp in component[fingerprint] and doc_id is not None
        )
        return min(ids, default=None)

    return sort_rows(
        (doc_id, fp, get_component_id(fp)) for doc_id, fp in doc_fingerprints
    )


def test_components_match_brute_force(spark, expected):
    rows = find_near_duplicates(documents(spark, CORPUS)).collect()
    assert (
        sort_rows(
            (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in rows
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [(5, "a b c"), (5, "a b c"), (7, "A B C"), (None, "a  b c"), (5, "d e f g")]
    corpus = documents(
        spark, [*rows, (None, "h i j"), (None, "h i j"), (9, None), (8, " ")]
    )
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == [
        (None, "h i j"),
        (5, "a b c"),
        (5, "d e f g"),
        (8, " "),
    ]


@pytest.mark.parametrize(("distance", "parts"), [(3, None), (3, 2), (5, 4), (0, None)])
def test_search_is_exact_with_dense_clusters_and_correlated_bits(
    spark, distance, parts
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)] + [
        rng.getrandbits(24) for _ in range(40)
    ]
    flipped = (
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 5)))
        for centre in centres * 6 + centres[:1] * 300
    )
    fingerprints = np.array(sorted(set(flipped)), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = find_hamming_edges(
        fingerprints_df, distance, parts, bucket_size=8
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_hamming_pairs(fingerprints, distance)
    )


def test_threshold_allocation_has_lowest_cost_for_required_sum():
    costs = np.random.default_rng(1).random((3, 40, 5)).cumsum(axis=2)
    feasible = [
        alloc for alloc in itertools.product(range(-1, 4), repeat=3) if sum(alloc) == 1
    ]
    for query, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        total_costs = {
            alloc: costs[range(3), query, np.add(alloc, 1)].sum() for alloc in feasible
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_part_that_is_not_probed():
    rng = np.random.default_rng(2)
    mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = rng.integers(1 << 63, size=20_000) & ~mask | mask * rng.integers(
        2, size=20_000
    )
    bits = pigeonhole.bit_matrix(fingerprints).astype(float)
    layout = pigeonhole.Partitioning(
        pigeonhole.group_correlated_bits(bits.T @ bits, 20_000, 3)
    )
    assert set(range(0, 63, 3)) <= set(layout.parts[0])
    histograms = [
        np.bincount(values, minlength=1 << len(group))
        for values, (_, group) in zip(layout.group_values(fingerprints), layout.groups)
    ]
    thresholds = pigeonhole.ProbePlanner(layout, histograms, 3).thresholds(
        fingerprints[:50]
    )
    assert set(map(tuple, thresholds.T)) == {(-1, 1, 1)}


def test_part_count_decreases_as_corpus_grows():
    assert [pigeonhole.cheapest_part_count(n, 3) for n in (10**5, 10**10)] == [3, 2]


def test_empty_input_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
