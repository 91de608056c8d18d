"""Test the FM-index and repeated substring removal against brute-force n-gram counts."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.llm.arrays import lengths_to_offsets
from afterbell.llm.fm_index import FMIndex
from afterbell.llm.substrings import remove_repeated_substrings
from tests.llm.texts import (
    documents,
    sort_rows,
    edge_case_documents,
    make_text,
    ngrams,
    spaced_words,
)

PASSAGE = make_text(1, 55)
CORPUS = [
    *(
        (n, f"{make_text(n, n % 40)}\n{PASSAGE}\t{make_text(-n - 5000, 30)}")
        for n in range(1000, 1700)
    ),
    (1, f"{make_text(2, 35)} between {make_text(2, 35)}"),
    (2, make_text(3, 34)),
    (3, f"{make_text(3, 34)} one more"),
    (4, make_text(4, 35)),
    (5, make_text(4, 35).upper()),
    (6, "again " * 35),
    (7, "over " * 36),
    (8, "tick tock " * 500 + "end"),
    (9, make_text(9, 3000, vocabulary=2)),
    (10, make_text(10, 200)),
    (11, make_text(10, 200).replace(make_text(10, 100).split()[-1], "edited")),
    *edge_case_documents(),
]


def sequences(max_symbol):
    return st.lists(
        st.lists(st.integers(1, max_symbol), max_size=12), min_size=1, max_size=6
    )


def flatten_with_bounds(symbol_lists):
    symbols = np.array([symbol for seq in symbol_lists for symbol in seq], np.int64)
    return symbols, lengths_to_offsets(np.array([len(seq) for seq in symbol_lists]))


def brute_force(window):
    doc_words = [(doc_id, spaced_words(text)) for doc_id, text in CORPUS]
    counts = Counter(ngram for _, words in doc_words for ngram in ngrams(words, window))
    for doc_id, words in doc_words:
        starts = [
            start
            for start, ngram in enumerate(ngrams(words, window))
            if counts[ngram] > 1
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        kept_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(kept_words)


@given(sequences(3), sequences(4), st.integers(1, 3))
@settings(deadline=None, max_examples=300)
def test_matching_statistics_return_longest_match_with_min_count(
    indexed, patterns, min_count
):
    is_repeated = np.arange(len(indexed)) == 1
    corpus = indexed + indexed[1:2]

    def longest_match_length(suffix):
        prefixes = (tuple(suffix[:size]) for size in range(1, len(suffix) + 1))
        counts = (
            sum(ngrams(seq, len(prefix)).count(prefix) for seq in corpus)
            for prefix in prefixes
        )
        return sum(count >= min_count for count in counts)

    index = FMIndex(*flatten_with_bounds(indexed), is_repeated)
    assert index.matching_statistics(
        *flatten_with_bounds(patterns), min_count
    ).tolist() == [
        longest_match_length(pattern[start:])
        for pattern in patterns
        for start in range(len(pattern))
    ]


@pytest.mark.parametrize(("window", "shard_segments"), [(35, 50), (12, 100), (3, 4096)])
def test_removed_words_match_brute_force(spark, window, shard_segments):
    corpus = documents(spark, CORPUS)
    result = remove_repeated_substrings(
        corpus, window, True, shard_segments=shard_segments
    )
    rows = result.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sort_rows(rows) == sort_rows(brute_force(window))


def test_preserves_whitespace_and_passthrough_columns(spark):
    texts = [" Title\n\na b  c\nend ", "x\ta b c y a b c", "left\n alone", None]
    result = remove_repeated_substrings(documents(spark, enumerate(texts)), window=3)
    assert sort_rows(
        result.select("doc_id", "removed", "kept_text", "`passed.on`").collect()
    ) == [
        (0, [(1, 4)], " Title\n\n\nend ", "extra"),
        (1, [(1, 4), (5, 8)], "x\t y ", "extra"),
        (2, [], "left\n alone", "extra"),
        (3, [], "", "extra"),
    ]


def test_text_column_is_shuffled_only_once(spark, tmp_path, capsys):
    documents(spark, CORPUS[:50]).write.parquet(str(tmp_path / "texts"))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = remove_repeated_substrings(session.read.parquet(str(tmp_path / "texts")))
    deduplicated_df = result.select("doc_id", "kept_text")
    deduplicated_df.collect()
    deduplicated_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", final_plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
