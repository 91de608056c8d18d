"""Tests for segment score bounds and hard negative mining against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import expr, lit

from afterbell.llm.hard_negatives import mine_hard_negatives
from afterbell.llm.segment_bounds import SCORE_LIMIT, SegmentIndex
from tests.llm.texts import CLASHING_COLUMNS

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float32())}
)
EVERY_FIFTH_ID_FILTER = "vec_id % 5 = 0"

INVALID_ROWS = [
    (None, 1, [1.0] * 9),
    (1000, None, [1.0] * 9),
    (1005, 1, None),
    (1010, 1, [1.0, None]),
    (1015, 1, [math.nan, 1.0]),
    (1020, 2, [-math.inf]),
    (1025, 2, [3e38] * 9),
]


def embeddings(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "vector", "band", "rank", "x", "is_anchor"], lit("extra")
    )
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def brute_force(rows, positives=5, negatives=3, band=(50, 95)):
    vectors = {
        n: (label, [math.floor(256 * x) for x in vector]) for n, label, vector in rows
    }
    triples = []
    for anchor, (label, anchor_vec) in vectors.items():
        if anchor % 5 == 0:
            scores = {
                n: sum(a * b for a, b in zip(anchor_vec, vec))
                for n, (_, vec) in vectors.items()
            }
            ranked = sorted(vectors.keys() - {anchor}, key=lambda n: (-scores[n], n))
            negative_ids = [n for n in ranked if vectors[n][0] != label]
            for positive in [n for n in ranked if vectors[n][0] == label][:positives]:
                low, high = (percent * scores[positive] for percent in band)
                hard_negatives = [
                    n for n in negative_ids if low <= 100 * scores[n] <= high
                ][:negatives]
                triples += [
                    (anchor, positive, rank, n, scores[positive], scores[n])
                    for rank, n in enumerate(hard_negatives, 1)
                ]
    return sorted(triples)


def mine_triples(spark, rows, **options):
    triples = mine_hard_negatives(
        embeddings(spark, rows), expr(EVERY_FIFTH_ID_FILTER), **options
    )
    return sorted(map(tuple, triples.collect()))


@given(st.data(), st.integers(0, 70), st.sampled_from([2, 300, 10**8]))
@settings(deadline=None, max_examples=200)
def test_bounds_contain_exact_scores_at_every_level(data, dim, max_value):
    vectors = data.draw(
        arrays(np.int64, (4, dim), elements=st.integers(-max_value, max_value))
    )
    for level in SegmentIndex(vectors).levels:
        lower, upper = level.bounds(level)
        assert (lower <= vectors @ vectors.T).all() and (
            vectors @ vectors.T <= upper
        ).all()


def test_prunes_most_clustered_pairs_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-99, 99, (40, 64))
    vectors = centroids[np.arange(8000) % 40] + rng.integers(-9, 9, (8000, 64))
    index, scored_batches = SegmentIndex(vectors), []
    original_exact = index._exact
    monkeypatch.setattr(
        index,
        "_exact",
        lambda *args: scored_batches.append(args[2]) or original_exact(*args),
    )
    limits = np.full((50, 1), SCORE_LIMIT)
    *_, scores = index.best_in_bands(
        SegmentIndex(vectors[:50]),
        -limits,
        limits,
        3,
        np.arange(8000),
        lambda rows: rows >= 0,
    )
    assert (scores.reshape(50, 3) == -np.sort(-vectors[:50] @ vectors.T)[:, :3]).all()
    assert sum(map(len, scored_batches)) < 0.06 * 50 * 8000


@pytest.mark.parametrize(
    ("block_components", "options"),
    [
        (1 << 21, {}),
        (640, {}),
        (2400, {"positives": 2, "negatives": 7, "band": (-20, 100)}),
    ],
)
def test_triples_match_brute_force_with_ties_and_edge_cases(
    spark, block_components, options
):
    rng = np.random.default_rng(1)
    rows = [
        (n, n % 3, (rng.integers(-3, 4, 9) / 128).tolist()) for n in range(-50, 200)
    ]
    rows += [(n, n % 4, [0.5] * 9) for n in range(200, 330)]
    rows += [
        (400, 1, []),
        (405, 2, [0.0] * 9),
        (410, 0, [0.25] * 20),
        (415, 77, [1.0] * 9),
    ]
    rows += [(420, 88, [1.0] * 9), (421, 88, [-1.0] * 9), (2**63 - 1, 1, [2.0**20] * 9)]
    expected = brute_force(rows, **options)
    assert len(expected) > 500
    assert (
        mine_triples(
            spark, rows + INVALID_ROWS, block_components=block_components, **options
        )
        == expected
    )


def test_score_band_bounds_are_inclusive(spark):
    rows = [(0, 0, [1 / 256]), (1, 0, [200 / 256])]
    rows += [(score, 1, [score / 256]) for score in (99, 191)]
    rows += [(2, 1, [100 / 256]), (3, 1, [190 / 256])]
    assert mine_triples(spark, rows) == [(0, 1, 1, 3, 200, 190), (0, 1, 2, 2, 200, 100)]


def test_deduplicates_ids_by_keeping_smallest_vector(spark):
    rows = [(0, 0, [1.0]), (1, 0, [1.0]), (2, 1, [0.75])]
    assert mine_triples(spark, rows * 2 + [(2, 1, [0.875])]) == brute_force(rows)


@pytest.mark.parametrize(
    "rows", [[], INVALID_ROWS, [(1, 1, [1.0])], [(0, 1, []), (5, 1, [])]]
)
def test_returns_no_rows_when_no_triples_exist(spark, rows):
    assert mine_triples(spark, rows) == []
