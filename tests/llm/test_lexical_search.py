"""Tests for pipelined BM25 ranking against a brute-force reference."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from afterbell.llm import lexical_search, postings
from afterbell.llm.bloom import build_bloom_filter
from afterbell.llm.lexical_search import Bm25, rank_documents
from afterbell.llm.postings import build_index
from tests.llm.texts import documents, sort_rows, edge_case_documents, plain_words


def make_skewed_text(seed, n_words):
    """Generate text with a Zipf-like distribution: a few very common words and many rare ones."""
    rng = random.Random(seed)
    return " ".join(f"W{int(4000 ** rng.random())}," for _ in range(n_words))


CORPUS = [
    *((n, make_skewed_text(n, 5 + n % 90)) for n in range(600)),
    *((n, "a Copy of w1 and w3000") for n in range(2000, 1700, -1)),
    (None, "a copy of w1 and w3000"),
    (3000, "w2 " * 70_000),
    *edge_case_documents(),
]
ITEMS = [
    *((n, make_skewed_text(-n, 25)) for n in range(1, 12)),
    (20, "COPY copy, copy!"),
    (21, None),
    (22, "?!"),
    (23, "unheard"),
    (24, "one"),
    (24, "two"),
    (24, "two"),
    (None, "été 股票 snake_case"),
    (25, make_skewed_text(25, 30_000)),
]


def brute_force(corpus, items, top=50, saturation=20, b=50):
    term_freqs = [
        (n, Counter(plain_words(text))) for n, text in corpus if plain_words(text)
    ]
    n_docs = len(term_freqs)
    total_length = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    idf_ratios = {
        term: (2 * n_docs + 2) / (2 * count + 1) for term, count in doc_freqs.items()
    }
    idf = {term: math.floor(1000 * math.log(idf_ratios[term])) for term in idf_ratios}
    query_terms, rankings = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(plain_words(text))
    for item_id, terms in query_terms.items():
        scores = []
        for doc_id, counts in term_freqs:
            length_norm = saturation * (
                100 - b + b * counts.total() * n_docs // total_length
            )
            matches = ((idf[term], counts[term]) for term in terms & counts.keys())
            if score := sum(
                w * (10**9 * tf // (1000 * tf + length_norm)) for w, tf in matches
            ):
                scores.append((doc_id, score))
        scores.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        rankings += [
            (item_id, rank, *pair) for rank, pair in enumerate(scores[:top], 1)
        ]
    return sort_rows(rankings)


def collect_rankings(spark, corpus, items, **options):
    rankings_df = rank_documents(
        documents(spark, corpus), documents(spark, items, "item_id"), **options
    )
    return sort_rows(rankings_df.collect())


@pytest.mark.parametrize(
    "options", [{}, {"owners": 1}, {"owners": 5, "bundle_items": 4}]
)
def test_rankings_match_brute_force_for_any_shard_count_and_batch_size(spark, options):
    assert collect_rankings(spark, CORPUS, ITEMS, **options) == brute_force(
        CORPUS, ITEMS
    )


def test_rankings_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(postings, "_BLOCK_POSTINGS", 1)
    monkeypatch.setattr(lexical_search, "_BROADCAST_PAIRS", 0)
    assert collect_rankings(spark, CORPUS, ITEMS, top=3) == brute_force(
        CORPUS, ITEMS, top=3
    )


def test_full_index_is_reusable_across_queries_and_bm25_parameters(spark):
    index = build_index(documents(spark, CORPUS))
    for items in (ITEMS[:5], ITEMS[5:]):
        rankings_df = rank_documents(
            index, documents(spark, items, "item_id"), 7, Bm25(12, 75)
        )
        assert sort_rows(rankings_df.collect()) == brute_force(CORPUS, items, 7, 12, 75)


def test_term_in_every_document_is_split_into_blocks_and_scores_zero(spark):
    corpus = spark.range(0, 70_000, 1, 1).selectExpr(
        "id AS doc_id", "concat('the w', id) AS text"
    )
    index = build_index(corpus)
    assert index.postings.agg({"documents": "max"}).first()[0] < 20_000
    items = documents(spark, [(1, "the"), (2, "the w69999")], "item_id")
    assert [row[:3] for row in rank_documents(index, items).collect()] == [
        (2, 1, 69_999)
    ]


def test_plan_has_one_cogroup_per_shard_and_no_cross_join(spark):
    rankings_df = rank_documents(
        documents(spark, CORPUS), documents(spark, ITEMS, "item_id"), owners=4
    )
    plan = rankings_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FlatMapCoGroupsInArrow") == 4
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    ("corpus", "items"), [([], ITEMS), (CORPUS, []), ([(1, None)], ITEMS)]
)
def test_empty_input_returns_no_rankings(spark, corpus, items):
    assert collect_rankings(spark, corpus, items) == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    might_contain = build_bloom_filter(hashes_df.where("id < 5000"), "hash").admits(
        np.array([row.hash for row in hashes_df.collect()])
    )
    assert might_contain[:5000].all() and might_contain[5000:].mean() < 0.01
