"""Test block-max search and toxicity scores against dense matrices, and check held-out accuracy.

The "insults" are synthetic placeholder words.
"""

import math
import random
from collections import Counter

import numpy as np
import pytest

from afterbell.llm.arrays import lengths_to_offsets, lengths_to_run_ids
from afterbell.llm.block_max import BlockMaxIndex, SparseRows
from afterbell.llm.toxicity import (
    EVIDENCE_HALF_SATURATION,
    MAX_TERM_BOOST,
    MIN_DISTANCE,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.texts import documents, edge_case_documents, plain_words

INSULTS = [f"Grr{letter}!" for letter in "abcdef"]


def to_sparse(matrix):
    rows, terms = np.nonzero(matrix)
    sizes = np.count_nonzero(matrix, axis=1)
    return SparseRows(
        lengths_to_offsets(sizes), terms, matrix[rows, terms]
    ).normalised()


def to_dense(rows):
    matrix = np.zeros((len(rows.sizes()), 60))
    matrix[lengths_to_run_ids(rows.sizes()), rows.terms] = rows.weights
    return matrix


def build_index(rows):
    examples = ((np.flatnonzero(row), row[row > 0]) for row in to_dense(rows))
    doc_freqs = np.bincount(rows.terms, minlength=60)
    return BlockMaxIndex(examples, len(rows.sizes()), doc_freqs, block_size=16)


def make_unit_vectors(rng, count):
    """Build unit vectors with a few rare terms and one of ten common terms, sorted by that term."""
    matrix = rng.integers(1, 3, (count, 60)) * (rng.random((count, 60)) < 0.02)
    matrix[range(count), np.sort(rng.integers(10, size=count))] += 6
    return to_sparse(matrix * 1.0)


def sample_skewed_words(seed, count):
    """Sample words from a Zipf-like distribution to mimic natural language."""
    rng = random.Random(seed)
    return [f"w{int(3000 ** rng.random())}" for _ in range(count)]


def made_up_text(doc_id):
    rng = random.Random(doc_id)
    words = sample_skewed_words(doc_id, rng.randrange(30, 300))
    insults = rng.choices(INSULTS, k=2 + len(words) // 40) if doc_id % 5 == 0 else []
    return " ".join(words + insults)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize("examples", [0, 3, 1000])
def test_nearest_neighbours_match_brute_force(examples):
    rng = np.random.default_rng(examples)
    indexed = make_unit_vectors(rng, examples)
    queries = make_unit_vectors(rng, 80)
    neighbours = build_index(indexed).nearest(queries, 5)
    assert list(zip(*neighbours)) == [
        (query, example, cosines[example])
        for query, cosines in enumerate(to_dense(queries) @ to_dense(indexed).T)
        for example in np.argsort(-cosines, kind="stable")
        if cosines[example] > 0 and (cosines > cosines[example]).sum() < 5
    ]


def test_most_blocks_are_skipped(monkeypatch):
    rng = np.random.default_rng(1)
    index = build_index(make_unit_vectors(rng, 1600))
    probes = []
    open_block = index._open
    monkeypatch.setattr(
        index,
        "_open",
        lambda block, queries: probes.extend(queries) or open_block(block, queries),
    )
    index.nearest(make_unit_vectors(rng, 50), 5)
    assert len(probes) < 0.12 * 50 * 100


class ReferenceModel:
    """Brute-force cosine k-NN model using dense vectors over the full training vocabulary."""

    def __init__(self, texts, examples):
        self.toxic = np.array([toxic for _, toxic in examples])
        word_sets = [set(plain_words(text)) for text, _ in examples]
        doc_freqs = Counter(word for text in texts for word in set(plain_words(text)))
        self.weights = {
            word: (1 + math.log((1 + len(texts)) / (1 + doc_freqs[word])))
            * self.emphasis(np.array([word in words for words in word_sets]))
            for word in set().union(*word_sets)
        }
        self.matrix = np.array([self.vector(text) for text, _ in examples])

    def emphasis(self, has_term):
        class_masks = (self.toxic, ~self.toxic)
        observed = np.array(
            [
                [(mask & in_class).sum() for in_class in class_masks]
                for mask in (has_term, ~has_term)
            ]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(has_term)
        g_statistic = (
            2
            * (
                observed[observed > 0]
                * np.log(observed[observed > 0] / expected[observed > 0])
            ).sum()
        )
        evidence = (
            g_statistic
            * observed[0, 0]
            / (has_term.sum() + 1)
            * (observed[0, 0] > expected[0, 0])
        )
        return 1 + MAX_TERM_BOOST * evidence / (evidence + EVIDENCE_HALF_SATURATION)

    def vector(self, text):
        counts = Counter(plain_words(text))
        vector = np.array(
            [counts[word] * weight for word, weight in self.weights.items()]
        )
        return vector / (np.linalg.norm(vector) or 1)

    def log_odds(self, cosines, base_rate):
        votes = {True: base_rate, False: 1 - base_rate}
        for cosine, toxic in zip(cosines[cosines > 0], self.toxic[cosines > 0]):
            top_k_share = (9 - (cosines > cosine + 1e-12).sum()) / np.isclose(
                cosines, cosine, 0
            ).sum()
            votes[toxic] += np.clip(top_k_share, 0, 1) / (1 - cosine + MIN_DISTANCE)
        return math.log(votes[True] / votes[False])


# Twenty non-toxic examples are equidistant from the text "tied", as are ten toxic ones.
EXAMPLES = [(made_up_text(n), n % 5 == 0) for n in range(70)]
EXAMPLES += [(f"tied own{n} tied", n % 3 == 0) for n in range(30)]
UNLABELLED = ["tied", "unheard of", None, *map(made_up_text, range(500, 530))]


def scores_by_text(spark, examples, **options):
    corpus = documents(spark, enumerate([*(text for text, _ in examples), *UNLABELLED]))
    labels_df = labels(
        spark, [(doc_id, int(toxic)) for doc_id, (_, toxic) in enumerate(examples)]
    )
    model = train_toxicity_model(corpus, labels_df, **options)
    return model, {row.text: row for row in score_toxicity(corpus, model).collect()}


def test_scores_and_evidence_match_dense_reference_model(spark):
    model, rows = scores_by_text(spark, EXAMPLES)
    reference = ReferenceModel(list(rows), EXAMPLES)
    assert len(model.examples.value.space.vocabulary) == len(reference.weights)
    for text, row in rows.items():
        cosines = reference.matrix @ reference.vector(text)
        margin = model.slope * reference.log_odds(cosines, 24 / 101) + model.intercept
        expected = 1 / (1 + math.exp(-margin)) if cosines.any() else 24 / 101
        assert row.toxicity == pytest.approx(expected, abs=1e-5)
        top_cosines = sorted(cosines[cosines > 0], reverse=True)[:3]
        assert [hit.cosine for hit in row.evidence] == pytest.approx(
            top_cosines, abs=1e-5
        )
        assert [cosines[hit.doc_id] for hit in row.evidence] == pytest.approx(
            top_cosines, abs=1e-5
        )


def test_sampled_model_scores_are_independent_of_doc_id_order(spark):
    toxic_first = sorted(EXAMPLES, key=lambda example: not example[1])
    (model, baseline), (_, renumbered) = (
        scores_by_text(spark, examples, max_labelled=80, max_examples=30)
        for examples in (EXAMPLES, toxic_first)
    )
    assert sorted(model.examples.value.toxic) == [False] * 15 + [True] * 15
    assert all(
        baseline[text].toxicity == renumbered[text].toxicity for text in baseline
    )


def test_classifies_held_out_texts_with_supporting_evidence(spark):
    duplicates = [(n, made_up_text(5)) for n in range(2000, 2300)]
    single_insult_doc = (3000, " ".join([*sample_skewed_words(1, 5000), INSULTS[0]]))
    rows = [
        *((n, made_up_text(n)) for n in range(800)),
        *duplicates,
        single_insult_doc,
        *edge_case_documents(),
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (n, 1) for n, _ in duplicates
    ]
    label_rows += [
        (None, 1),
        (601, None),
        (0, 0),
        (900, 0),
        (909, 0),
        (910, 0),
        (99_999, 1),
    ]
    corpus = documents(spark, rows)
    model = train_toxicity_model(corpus, labels(spark, label_rows), max_examples=800)
    scored_rows = score_toxicity(corpus, model).collect()

    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        is_toxic = "Grr" in (row.text or "") and row.doc_id != 3000
        assert row.toxicity == pytest.approx(float(is_toxic), abs=0.2)
        if row.doc_id in range(800):
            assert [example.toxic for example in row.evidence] == [is_toxic] * 3
    assert (
        len({row.toxicity for row in scored_rows if row.text == made_up_text(5)}) == 1
    )


def test_weakest_predictive_terms_contribute_in_large_vocabulary(spark):
    common_text = " ".join(f"grr{n}" for n in range(2100))
    rare_text = " ".join(INSULTS)
    # Interleave a unique word in each text so the texts are not grouped as near-duplicates.
    texts = [common_text] * 20 + [rare_text] * 10 + ["calm and kind words"] * 100
    rows = [(n, text.replace(" ", f" own{n} ")) for n, text in enumerate(texts)]
    labels_df = labels(spark, [(n, int(n < 30)) for n, _ in rows])
    model = train_toxicity_model(documents(spark, rows), labels_df)
    scored_df = score_toxicity(
        documents(spark, [(1, rare_text), (2, "kind words")]), model
    )
    assert [row.toxicity >= 0.5 for row in scored_df.orderBy("doc_id").collect()] == [
        True,
        False,
    ]
    assert len(model.examples.value.space.vocabulary) == 2100 + len(INSULTS) + 4 + len(
        rows
    )


@pytest.mark.parametrize(
    ("known", "toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_single_class_or_empty_labels_give_constant_prediction(spark, known, toxic):
    corpus = documents(spark, [(1, "some text"), (2, None)])
    model = train_toxicity_model(corpus, labels(spark, known))
    assert [row.toxicity >= 0.5 for row in score_toxicity(corpus, model).collect()] == [
        toxic
    ] * 2


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    model = train_toxicity_model(empty_df, labels(spark, [(1, 1)]))
    assert score_toxicity(empty_df, model).collect() == []
