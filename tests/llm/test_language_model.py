"""Tests for language model counts, reference scores, normalisation and held-out scoring."""

import heapq
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from afterbell.llm import language_model
from afterbell.llm.arrays import mix64
from afterbell.llm.language_model import (
    shard_bits_for,
    train_language_model,
    weight_rows_for,
)
from afterbell.llm.maxent import (
    PRIOR,
    HASH_MULTIPLIER,
    STEP_SIZE,
    ClassTree,
    MaxentShard,
)
from afterbell.llm.token_records import pack_matrix, unpack_matrix
from tests.llm.texts import (
    documents,
    sort_rows,
    ascii_lower,
    edge_case_documents,
    make_text,
    spaced_words,
)

SMALL_MODEL_OPTIONS = {
    "steps": 3,
    "shortlist": 60,
    "weight_rows": 4096,
    "shard_bits": 10,
    "head_size": 100,
}


def make_markov_text(seed, words=80):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    states = [rng.randrange(50)]
    while len(states) < words:
        states.append((7 * states[-1] + rng.choice([1, 2])) % 50)
    return " ".join(f"S{state}" for state in states)


def tokens(text):
    return [*spaced_words(ascii_lower(text)), None]


def mix_hash(value):
    return int(mix64(np.array([value], np.uint64))[0])


class ReferenceModel:
    """Reference model that stores all weights in one dict and processes one token at a time."""

    def __init__(self, texts, steps, shortlist, classes, shards, bits):
        self.counts = Counter(token for text in texts for token in self.hashes(text))
        ranked = sorted(self.counts, key=lambda token: (-self.counts[token], token))
        self.ranks = {token: rank for rank, token in enumerate(ranked)}
        self.shortlist = shortlist
        self.classes = classes
        self.shards = shards
        self.bits = bits
        self.masses = [0] * shortlist + [1] * classes
        for token, count in self.counts.items():
            self.masses[self.leaf(token)] += count + 1
        self.plant_tree()
        self.weights, row_counts = defaultdict(lambda: np.zeros(16)), Counter()
        for step in range(steps):
            gradients = defaultdict(lambda: np.zeros(16))
            row_counts = Counter({row: count / 2 for row, count in row_counts.items()})
            for text in (
                doc for doc in texts if self.signed(doc or "") % steps == step
            ):
                for branch, probs, rows in self.choices(text):
                    for row in rows:
                        gradients[row] += np.eye(16)[branch] - probs
                        row_counts[row] += 1
            for row, grad in gradients.items():
                self.weights[row] += (
                    STEP_SIZE * grad / (PRIOR + row_counts[row] / 16 + abs(grad) / 2)
                )

    @staticmethod
    def signed(text):
        return (xxh64_intdigest(text.encode(), 42) + 2**63) % 2**64 - 2**63

    def hashes(self, text):
        return [0 if token is None else self.signed(token) for token in tokens(text)]

    def leaf(self, token):
        rank = self.ranks.get(token, self.shortlist)
        return rank if rank < self.shortlist else self.shortlist + token % self.classes

    def code(self, token):
        return self.ranks.get(
            token, len(self.ranks) + token % (2**24 - len(self.ranks))
        )

    def plant_tree(self):
        nodes, self.parents, self.odds = (
            [(m, n) for n, m in enumerate(self.masses)],
            {},
            [],
        )
        while len(nodes) > 1:
            children = heapq.nsmallest(2 + (len(nodes) - 2) % 15, nodes)
            self.parents |= {
                node: (len(self.odds), i) for i, (_, node) in enumerate(children)
            }
            masses = [mass for mass, _ in children]
            nodes = [
                *set(nodes) - set(children),
                (sum(masses), len(self.masses) + len(self.odds)),
            ]
            self.odds.append(np.pad(masses, (0, 16 - len(masses))))

    def choices(self, text):
        history = [0, 0, 0, *self.hashes(text)]
        for prev3, prev2, prev1, token in zip(
            history, history[1:], history[2:], history[3:]
        ):
            shard = mix_hash(self.code(prev3) + 1)
            for context_token in (prev2, prev1):
                salt_buckets = (
                    1
                    + 4
                    * self.shards
                    * self.counts[context_token]
                    // self.counts.total()
                )
                shard = mix_hash(self.code(context_token) + 1) + shard % salt_buckets
            a, b, c = map(self.code, (prev1, prev2, prev3))
            contexts = [1 << 24 | a, (2 << 24 | a) << 24 | b, 3 << 24 | b, 4 << 24 | c]
            node, salt_buckets = self.leaf(token), int(
                HASH_MULTIPLIER
            )  # Reused for the hash multiplier.
            while node in self.parents:
                parent, branch = self.parents[node]
                hashes = (
                    context * salt_buckets % 2**64 ^ mix_hash(parent + 1)
                    for context in contexts
                )
                rows = [(shard % self.shards, h >> 64 - self.bits) for h in hashes]
                odds = self.odds[parent] * np.exp(
                    sum(self.weights[row] for row in rows)
                )
                yield branch, odds / odds.sum(), rows
                node = len(self.masses) + parent

    def score(self, text):
        in_class_probs = [
            (self.counts[t] + 1) / self.masses[self.leaf(t)] for t in self.hashes(text)
        ]
        return np.log10(
            [
                *in_class_probs,
                *(probs[branch] for branch, probs, _ in self.choices(text)),
            ]
        ).sum()


@pytest.fixture(scope="module")
def training():
    return [(n, make_markov_text(n)) for n in range(300)] + edge_case_documents()


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(documents(spark, training), **SMALL_MODEL_OPTIONS)


def test_counts_and_base_scores_are_exact_beyond_broadcast_vocabulary(
    spark, training, model
):
    counts = Counter(token for _, text in training for token in tokens(text))
    total = counts.total() + len(counts) + 1
    eval_docs = [
        *training[::50],
        *edge_case_documents(),
        (1000, "never seen s1 w5 never"),
    ]
    expected = sort_rows(
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            sum(math.log10((counts[token] + 1) / total) for token in tokens(text)),
        )
        for doc_id, text in eval_docs
    )
    rows = sort_rows(model.score(documents(spark, eval_docs)).collect())
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row[3] for row in rows] == pytest.approx(
        [row[3] for row in expected], rel=1e-11
    )
    assert all(-math.inf < row[4] < 0 for row in rows)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    held_out = [make_markov_text(seed) for seed in range(1000, 1010)]
    shuffled = [
        " ".join(random.Random(1).sample(text.split(), 80)) for text in held_out
    ]
    rows = sorted(
        model.score(documents(spark, enumerate(held_out + shuffled))).collect()
    )
    for row, shuffled_row in zip(rows[:10], rows[10:]):
        assert row.base_score == pytest.approx(shuffled_row.base_score)
        assert row.score > max(row.base_score, shuffled_row.score) + 0.5 * row.n_tokens


def test_shuffling_out_of_shortlist_words_lowers_score(spark):
    corpus = documents(spark, [(n, make_markov_text(n)) for n in range(300)])
    no_shortlist_model = train_language_model(
        corpus, **SMALL_MODEL_OPTIONS | {"shortlist": 0}
    )
    held_out = [make_markov_text(seed) for seed in range(1000, 1010)]
    shuffled = [
        " ".join(random.Random(1).sample(text.split(), 80)) for text in held_out
    ]
    rows = sorted(
        no_shortlist_model.score(
            documents(spark, enumerate(held_out + shuffled))
        ).collect()
    )
    for row, shuffled_row in zip(rows[:10], rows[10:]):
        assert row.score > shuffled_row.score + 0.5 * row.n_tokens


def test_scores_match_reference_regardless_of_blocks_and_replicas(spark, monkeypatch):
    texts = (
        [make_markov_text(n, 30) for n in range(25)]
        + ["the the the of the"] * 9
        + [None, "", "Once"]
    )
    eval_texts = [*texts[::4], make_markov_text(99, 30), "never seen s1 the never"]
    reference = ReferenceModel(
        texts, steps=3, shortlist=20, classes=7, shards=5, bits=6
    )
    monkeypatch.setattr(language_model, "_BYTES_PER_COPY", 100)
    options = {
        "shortlist": 20,
        "rare_classes": 7,
        "weight_rows": 5 * 64,
        "shard_bits": 6,
    }
    trained_model = train_language_model(
        documents(spark, enumerate(texts)), steps=3, **options
    )
    rows = sorted(
        trained_model.score(documents(spark, enumerate(eval_texts))).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference.score, eval_texts)), rel=1e-3
    )


def test_next_token_probabilities_sum_to_one(model):
    n_leaves = len(model.tree.depths)
    weights = sorted(model.weights.collect())
    records = np.array(
        [range(n_leaves), *([code] * n_leaves for code in (3, 0, 4))], np.uint32
    )
    (shard_id,) = set(model.lexicon.shards_of(records))
    shard_weights = np.frombuffer(weights[shard_id].data, "<f2").reshape(-1, 16)
    log_probs = MaxentShard(model.tree, shard_weights).log10_probabilities(records)
    assert shard_weights.any() and (10**log_probs).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 300])
def test_probabilities_stay_normalised_after_training_for_any_tree_size(leaves):
    rng = np.random.default_rng(0)
    tree = ClassTree([1 + 3000 // n for n in range(1, leaves + 1)])
    shard = MaxentShard(tree, np.zeros((256, 16)))
    for _ in range(3):
        shard.take_step(
            [(rng.integers(leaves, size=(4, 3000), dtype=np.uint32), np.ones(3000))]
        )
    records = np.array([range(leaves), *[[0] * leaves] * 3], np.uint32)
    assert (10 ** shard.log10_probabilities(records)).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_weight_rows_scale_with_token_count_and_shard_size_is_bounded(spark):
    corpus = documents(
        spark, [(n, make_markov_text(n, words=1000)) for n in range(300)]
    )
    trained_model = train_language_model(corpus, steps=1)
    assert (trained_model.lexicon.shards, trained_model.shard_bits) == (5, 16)
    assert weight_rows_for(0) == 1 << 17
    for n_tokens in (10**power for power in range(15)):
        assert n_tokens <= 16 * weight_rows_for(n_tokens)
        assert shard_bits_for(weight_rows_for(n_tokens)) <= 20


def test_frequent_words_and_bigrams_do_not_cause_shard_skew(spark):
    corpus = documents(
        spark, [(n, make_text(n, 100).replace(" ", " of the ")) for n in range(200)]
    )
    trained_model = train_language_model(
        corpus, steps=1, weight_rows=16 * 256, shard_bits=8
    )
    loads = [row.load for row in trained_model.weights.collect()]
    # Without salting, either hot word would give one shard over five times the average load.
    assert (
        sum(loads) == trained_model.train_tokens and max(loads) < 1.5 * sum(loads) / 16
    )


@pytest.mark.parametrize("columns", [1, 600])
def test_pack_matrix_round_trips(columns):
    matrix = np.random.default_rng(0).integers(
        2**32, size=(5, 2 * columns), dtype=np.uint32
    )
    assert (
        unpack_matrix(pack_matrix(matrix[:, columns:]), 5, columns)
        == matrix[:, columns:]
    ).all()


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    model = train_language_model(
        documents(spark, []), **SMALL_MODEL_OPTIONS | {"steps": 1}
    )
    assert sort_rows(model.score(documents(spark, [(1, "a b")])).collect()) == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert model.score(documents(spark, [])).collect() == []
