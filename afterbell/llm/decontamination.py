"""Detect and remove benchmark passages from training documents.

Benchmark items are indexed in a generalized suffix automaton, and each document's words are
streamed through it. Documents are not shuffled, and the cost per word is independent of the number
of items.

A benchmark too large for one automaton is partitioned, and its automata are built on the executors.
Instead of broadcasting an automaton, candidate segments of the documents (the ``stretch`` column)
are then shuffled to the relevant partitions. Both paths use the same code to scan the segments and
track their longest matches.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod, sha2, unhex, xxhash64

from afterbell.functions.sql import summarize, unused_name
from afterbell.llm.arrays import (
    hash_runs,
    merge_intervals,
    lengths_to_run_ids,
    concat_ranges,
)
from afterbell.llm.batches import (
    with_text_columns,
    to_list_array,
    map_batches,
    map_cogroups,
    share,
    iter_text_slices,
)
from afterbell.llm.bloom import build_bloom_filter
from afterbell.llm.columns import utf8
from afterbell.llm.suffix_automaton import WindowAutomaton
from afterbell.llm.words import (
    Vocabulary,
    Words,
    split_alphanumeric_words,
    get_text_offsets,
)
from afterbell.operators.skew import salted_join
from afterbell.sources.scratch import materialize

_SPANS_TYPE = "array<struct<first_word: long, end_word: long>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>, clean_text string"

# Target bytes of candidate segments per task. Each task rebuilds its partition's automaton.
_STRETCH_BYTES = 16 << 20


class _ItemMatcher:
    """An automaton over benchmark items, with a prefilter that skips words that cannot match."""

    def __init__(
        self,
        items: Sequence[tuple[str | None, bytes]],
        min_words: int,
        min_coverage: float,
    ):
        words = split_alphanumeric_words([text for _, text in items])
        patterns = [
            (
                item_id,
                item_words,
                min(min_words, math.ceil(min_coverage * len(item_words))),
            )
            for (item_id, _), item_words in zip(items, words.by_text())
            if item_words
        ]
        self._automaton = WindowAutomaton(patterns)
        self._shortest = min((window_size for _, _, window_size in patterns), default=1)
        self._words = Vocabulary(np.unique(words.hashes()))
        self._pairs = Vocabulary(
            np.unique(self._pair_keys(self._words.numbers(words.hashes())))
        )

    @staticmethod
    def _pair_keys(word_ids: np.ndarray) -> np.ndarray:
        return word_ids[:-1] << 32 | word_ids[1:]

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Return the text index and word range of each segment long enough to contain a window.

        A match cannot span a bigram that occurs in no item, so the text is split at those bigrams
        into segments that the automaton can scan independently.
        """
        word_ids = self._words.numbers(words.hashes())
        continues_segment = np.zeros(len(words) + 1, bool)
        continues_segment[1 : len(words)] = (
            self._pairs.numbers(self._pair_keys(word_ids)) >= 0
        )
        continues_segment[words.bounds] = False
        offsets = np.flatnonzero(~continues_segment)
        eligible = np.flatnonzero(
            (np.diff(offsets) >= self._shortest) & (word_ids[offsets[:-1]] >= 0)
        )
        text_indices = (
            np.searchsorted(words.bounds, offsets[eligible], side="right") - 1
        )
        return zip(
            text_indices.tolist(),
            offsets[eligible].tolist(),
            offsets[eligible + 1].tolist(),
        )

    def matches(self, words: Words) -> Iterator[tuple[int, list[tuple[int, int]], set]]:
        """Yield the text index, matched word intervals and item ids for each matching segment."""
        automaton = self._automaton
        for text_index, start, end in self._stretches(words):
            intervals, windows = [], set()
            longest_matches = automaton.longest_matches(words.spelled(start, end))
            for stop, match in enumerate(
                longest_matches, start - int(words.bounds[text_index]) + 1
            ):
                for state, length in automaton.windows(*match):
                    intervals.append((stop - length, stop))
                    windows.add((state, length))
            if windows:
                yield text_index, intervals, set().union(
                    *(automaton.labels(*window) for window in windows)
                )


def _add_matches(
    matcher: _ItemMatcher, texts: list[bytes], spans: pa.Array, item_ids: pa.Array
):
    """Merge new matches into a batch's existing spans and item ids; return the result columns."""
    words = split_alphanumeric_words(texts)
    spans = [
        [tuple(span.values()) for span in row_spans] for row_spans in spans.to_pylist()
    ]
    item_ids = [set(ids) for ids in item_ids.to_pylist()]
    for text_index, intervals, labels in matcher.matches(words):
        spans[text_index] += intervals
        item_ids[text_index] |= labels - {None}

    hit_counts = np.zeros(len(texts), np.int64)
    clean_texts = list(texts)
    for text_index, text_offset in enumerate(get_text_offsets(texts)):
        if spans[text_index]:
            starts, ends = merge_intervals(*np.array(spans[text_index]).T)
            spans[text_index], hit_counts[text_index] = (
                list(zip(starts, ends)),
                (ends - starts).sum(),
            )
            byte_starts = words.starts[words.bounds[text_index] + starts] - text_offset
            byte_ends = words.ends[words.bounds[text_index] + ends - 1] - text_offset
            clean_ranges = zip([0, *byte_ends], [*byte_starts, None])
            clean_texts[text_index] = b"".join(
                texts[text_index][start:stop] for start, stop in clean_ranges
            )
    return (
        words.counts(),
        hit_counts,
        spans,
        [sorted(ids) for ids in item_ids],
        clean_texts,
    )


def _sliding_windows(
    words: Words, window_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of every word window, given each text's window size."""
    counts = np.maximum(words.counts() - window_sizes + 1, 0)
    text_indices = lengths_to_run_ids(counts)
    starts = concat_ranges(words.bounds[:-1], counts)
    return text_indices, starts, starts + window_sizes[text_indices]


def _build_window_routes(
    items: DataFrame, min_words: int, min_coverage: float
) -> DataFrame:
    """Build a lookup table of each window's ``hash`` and ``size`` and its item's ``part``."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for texts, partition_ids in iter_text_slices(batches):
            words = split_alphanumeric_words(texts)
            window_sizes = np.clip(
                np.ceil(min_coverage * words.counts()), 1, min_words
            ).astype(np.int64)
            text_indices, starts, ends = _sliding_windows(words, window_sizes)
            hashes = hash_runs(words.hashes(), starts, ends).view(np.int64)
            yield hashes, ends - starts, partition_ids.take(text_indices)

    schema = "hash long, size long, part long"
    windows = map_batches(items.select("text", "part"), schema, hash_windows)
    return materialize(windows.distinct(), "windows")


def _candidates(texts: DataFrame, routes: DataFrame) -> DataFrame:
    """Find candidate segments in ``text, digest`` rows by merging overlapping Bloom filter hits.

    Each row has the segment (``stretch``), its ``first_word``, the ``hashes`` of its windows, and a
    content hash (``key``).
    """
    (window_sizes,) = routes.selectExpr("collect_set(size)").first()
    broadcast_filter = share(texts.sparkSession, build_bloom_filter(routes, "hash"))

    def filter_windows(words: Words) -> Iterator[np.ndarray]:
        word_hashes = words.hashes()
        for size in window_sizes:
            _, starts, ends = _sliding_windows(
                words, np.full(len(words.counts()), size)
            )
            hashes = hash_runs(word_hashes, starts, ends).view(np.int64)
            if len(
                hit_indices := np.flatnonzero(broadcast_filter.value.admits(hashes))
            ):
                yield np.stack(
                    [starts[hit_indices], ends[hit_indices] - 1, hashes[hit_indices]]
                )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch_texts, digests in iter_text_slices(batches):
            if hits := list(
                filter_windows(words := split_alphanumeric_words(batch_texts))
            ):
                windows = np.hstack(hits)
                window_starts, last_words, hashes = windows[:, np.argsort(windows[0])]
                starts, last_words = merge_intervals(window_starts, last_words)
                text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
                hash_lists = to_list_array(
                    np.append(
                        np.searchsorted(window_starts, starts), len(window_starts)
                    ),
                    hashes,
                )
                segments = words.joined(starts, last_words + 1)
                yield digests.take(text_indices), starts - words.bounds[
                    text_indices
                ], segments, hash_lists

    schema = "digest binary, first_word long, stretch binary, hashes array<long>"
    candidates = map_batches(texts, schema, extract_segments)
    return materialize(
        candidates.withColumn("key", unhex(sha2("stretch", 256))), "stretches"
    )


def _match_by_partition(
    texts: DataFrame, items: DataFrame, min_words: int, min_coverage: float
) -> DataFrame:
    """Return unmerged ``spans`` and ``item_ids`` per ``digest``, using one automaton per ``part``.

    Segments are deduplicated, so each is scanned once per partition that has one of its windows.
    """

    def match_cogroup(group_items: pa.Table, segments: pa.Table) -> list:
        pairs = list(
            zip(group_items["item_id"].to_pylist(), group_items["text"].to_pylist())
        )
        matcher = _ItemMatcher(pairs, min_words, min_coverage)
        keys = segments["key"].to_pylist()
        match_rows = [
            (
                keys[index],
                list(zip(*merge_intervals(*np.array(intervals).T))),
                list(labels - {None}),
            )
            for index, intervals, labels in matcher.matches(
                split_alphanumeric_words(segments["stretch"].to_pylist())
            )
        ]
        return list(zip(*match_rows)) or [[]] * 3

    routes = _build_window_routes(items, min_words, min_coverage)
    candidates = _candidates(texts, routes)
    unique_segments = candidates.select("key", "stretch", "hashes").dropDuplicates(
        ["key"]
    )
    windows = unique_segments.selectExpr(
        "key", "explode(array_distinct(hashes)) AS hash"
    )
    segment_partitions = (
        salted_join(windows, routes, ["hash"], "key").select("key", "part").distinct()
    )
    routed_segments = materialize(
        unique_segments.select("key", "stretch").join(segment_partitions, "key"),
        "routed",
    )

    task_counts = summarize(
        routed_segments,
        ["part"],
        tasks=f"ceil(sum(length(stretch)) / {_STRETCH_BYTES})",
    )
    matches = map_cogroups(
        items.join(task_counts, "part").selectExpr(
            "*", "explode(sequence(0, tasks - 1)) AS task"
        ),
        salted_join(routed_segments, task_counts, ["part"], "key").selectExpr(
            "part AS part", "pmod(xxhash64(key), tasks) AS task", "key", "stretch"
        ),
        ["part", "task"],
        f"key binary, within {_SPANS_TYPE}, item_ids array<string>",
        match_cogroup,
    )
    document_matches = salted_join(
        candidates, matches, ["key"], "digest, first_word"
    ).selectExpr("digest", "first_word AS origin", "item_ids", "inline(within)")
    span_expr = (
        "struct(origin + first_word AS first_word, origin + end_word AS end_word)"
    )
    item_ids_expr = "array_distinct(flatten(collect_set(item_ids)))"
    return summarize(
        document_matches,
        ["digest"],
        spans=f"collect_set({span_expr})",
        item_ids=item_ids_expr,
    )


def _scan(documents: DataFrame, matcher: _ItemMatcher) -> DataFrame:
    broadcast_matcher = share(documents.sparkSession, matcher)
    inputs = utf8(), "spans", "item_ids"
    return with_text_columns(
        documents,
        _RESULT_SCHEMA,
        lambda *cols: _add_matches(broadcast_matcher.value, *cols),
        *inputs,
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Find and remove passages that documents share with a benchmark's ``item_id, text`` rows.

    Matching ignores ASCII case and ASCII punctuation. A shared passage matches if it is at least
    ``min_words`` long or covers ``min_coverage`` of its item. The added columns are ``n_words``;
    ``n_hit``, the number of matched words; ``spans``, the merged half-open word intervals; the
    distinct ``item_ids``, sorted as strings; and ``clean_text``, the text with the spans removed.

    Each automaton indexes about ``automaton_bytes`` of item text. If the benchmark fits in one, it
    is broadcast. A larger benchmark stays distributed and, regardless of its size, the documents
    are read twice and shuffled at most once; both reads must then return the same rows.

    Null texts are treated as empty, and an item with no words matches nothing. An item with a null
    id is removed but not listed, and all items that share a passage are listed. Items are
    deduplicated, while duplicate documents are preserved. An empty benchmark gives no matches.
    Texts are never truncated, and empty input gives empty output. Output columns replace existing
    columns of the same name; other columns pass through.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be at least 1, and min_coverage above 0 and at most 1"
        )
    items = benchmark.select(
        col("item_id").cast("string"), utf8().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    defaults = {
        "spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    if total_bytes <= automaton_bytes:
        collected_items = [(item_id, bytes(text)) for item_id, text in items.collect()]
        return _scan(
            documents.withColumns(defaults),
            _ItemMatcher(collected_items, min_words, min_coverage),
        )

    num_partitions = math.ceil(total_bytes / automaton_bytes)
    items = items.withColumn(
        "part", pmod(xxhash64("item_id", "text"), lit(num_partitions))
    )
    digest = unhex(sha2(utf8(), 256))
    texts = documents.select(utf8().alias("text"), digest.alias("digest"))
    matches = _match_by_partition(texts, items, min_words, min_coverage)
    join_key = unused_name("digest")
    matches = materialize(matches, "contamination").withColumnRenamed(
        "digest", join_key
    )
    joined = (
        documents.drop(*defaults)
        .withColumn(join_key, digest)
        .join(matches, join_key, "left")
        .drop(join_key)
    )
    annotated = joined.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )
    # With an empty matcher, the scan only merges the existing spans and removes them from the text.
    return _scan(annotated, _ItemMatcher([], min_words, min_coverage))
