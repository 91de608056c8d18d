"""Tests for the suffix automaton and span removal against brute-force n-gram matching."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.llm import decontamination
from afterbell.llm.decontamination import decontaminate
from afterbell.llm.suffix_automaton import WindowAutomaton
from tests.llm.texts import (
    documents,
    sort_rows,
    edge_case_documents,
    plain_words,
    make_text,
    ngrams,
)

sequences = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)

BENCHMARK_ITEMS = [
    (1, make_text(1, 30)),
    (10, make_text(1, 30)),
    (2, make_text(2, 12, vocabulary=2)),
    (3, "Two, Words"),
    (3, "Two, Words"),
    (4, "été"),
    (5, "?!"),
    (6, None),
    (None, "an item without id"),
]
CORPUS = [
    (1, f"{make_text(7, 5)}\n{make_text(1, 30).upper()}. {make_text(8, 5)}"),
    (2, make_text(1, 9)),
    (3, make_text(1, 10).replace(" ", " - ")),
    (4, make_text(4, 4000, vocabulary=2)),
    (5, "these end with two"),
    (6, "words begin these; two words, TWO WORDS"),
    (7, "An item without id."),
    *edge_case_documents(),
]


def brute_force(text, min_words, min_coverage):
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        if size := min(min_words, math.ceil(min_coverage * len(plain_words(item)))):
            item_ngrams = set(ngrams(plain_words(item), size))
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ngrams:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
    clean_words = [
        word for position, word in enumerate(words) if position not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        clean_words,
    )


@given(st.lists(st.tuples(sequences, st.integers(1, 5)), max_size=4), sequences)
@settings(deadline=None, max_examples=300)
def test_automaton_finds_longest_matches_and_windows(items, text):
    automaton = WindowAutomaton(
        [(n, words, size) for n, (words, size) in enumerate(items)]
    )
    for end, (state, length) in enumerate(automaton.longest_matches(text), 1):
        matches = [
            (label, size)
            for label, (words, _) in enumerate(items)
            for size in range(1, end + 1)
            if tuple(text[end - size : end]) in ngrams(words, size)
        ]
        assert length == max((size for _, size in matches), default=0)
        windows = automaton.windows(state, length)
        actual = {
            (label, size)
            for node, size in windows
            for label in automaton.labels(node, size)
        }
        assert actual == {
            (label, size) for label, size in matches if size == items[label][1]
        }


@pytest.mark.parametrize(
    ("min_words", "min_coverage", "automaton_bytes"),
    [(10, 1.0, 1 << 20), (13, 0.3, 200)],
)
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, min_words, min_coverage, automaton_bytes
):
    corpus = documents(spark, CORPUS)
    items = documents(spark, BENCHMARK_ITEMS, "item_id")
    rows = decontaminate(
        corpus, items, min_words, min_coverage, automaton_bytes
    ).collect()
    assert sort_rows(
        (row.doc_id, row.n_words, row.n_hit, row.item_ids, plain_words(row.clean_text))
        for row in rows
    ) == sort_rows(
        (n, *brute_force(text, min_words, min_coverage)) for n, text in CORPUS
    )
    assert all(
        row.n_hit == sum(end - start for start, end in row.spans) for row in rows
    )
    assert all(row.clean_text == (row.text or "") for row in rows if not row.n_hit)
    assert {row["passed.on"] for row in rows} == {"extra"}


def test_large_benchmark_builds_automata_on_executors_with_same_hits(
    spark, monkeypatch
):
    corpus = documents(spark, CORPUS)
    items = documents(spark, BENCHMARK_ITEMS, "item_id")
    columns = ["doc_id", "n_words", "n_hit", "spans", "item_ids", "clean_text"]
    expected = sort_rows(decontaminate(corpus, items).select(columns).collect())
    scan, matchers = decontamination._scan, []
    monkeypatch.setattr(
        decontamination,
        "_scan",
        lambda df, matcher: matchers.append(matcher) or scan(df, matcher),
    )
    actual = decontaminate(corpus, items, automaton_bytes=100)
    assert sort_rows(actual.select(columns).collect()) == expected
    assert [len(matcher._words) for matcher in matchers] == [0]


def test_large_benchmark_routes_complete_candidate_spans_to_automata(
    spark, monkeypatch
):
    find_candidates = decontamination._candidates
    captured = []
    monkeypatch.setattr(decontamination, "_STRETCH_BYTES", 100)
    monkeypatch.setattr(
        decontamination,
        "_candidates",
        lambda *args: captured.append(find_candidates(*args)) or captured[0],
    )
    rows = [
        (n, f"{make_text(7, n)} {make_text(1, 10 + n)} {make_text(8, 5)}")
        for n in range(21)
    ]
    items = documents(spark, BENCHMARK_ITEMS, "item_id")
    actual = decontaminate(documents(spark, rows), items, automaton_bytes=100).collect()
    assert sorted(row.stretch.decode() for row in captured[0].collect()) == [
        make_text(1, 10 + n) for n in range(21)
    ]
    assert all(row.spans == [(row.doc_id, 10 + 2 * row.doc_id)] for row in actual)


def test_large_benchmark_without_words_has_no_hits(spark):
    corpus = documents(spark, CORPUS[:2])
    items = documents(spark, [(1, "?!")], "item_id")
    actual = decontaminate(corpus, items, automaton_bytes=1)
    assert [row.n_hit for row in actual.collect()] == [0, 0]


def test_empty_tables_have_no_hits(spark):
    corpus = documents(spark, CORPUS[:2])
    items = documents(spark, BENCHMARK_ITEMS, "item_id")
    assert [row.n_hit for row in decontaminate(corpus, items.limit(0)).collect()] == [
        0,
        0,
    ]
    assert decontaminate(documents(spark, []), items).collect() == []
