"""Exact substring deduplication: remove long word sequences that are repeated in a corpus.

Querying every shard's index with every document would be quadratic, so data is sharded by content.
A window's anchor is its smallest n-gram hash (a minimizer), and consecutive windows with the same
anchor form a segment. Identical windows have the same anchor and so land in the same shard.

1. Count the anchors. A unique anchor cannot be part of a repeat, which filters out most text.
2. Locate the remaining segments. If many distinct segments share an anchor, each window becomes
   its own segment, anchored by the hash of the full window, to avoid hot shards.
3. Extract one copy of each distinct segment and partition the segments into shards by anchor.
4. Build each shard's FM-index, query it with the segments, and emit the intervals whose matching
   statistics are at least the window length.
5. Join the intervals back to every occurrence and remove them.

The texts are shuffled once, and Spark reuses that shuffle for steps 2, 3 and 5.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from afterbell.functions.sql import summarize, unused_name
from afterbell.llm.arrays import (
    lengths_to_offsets,
    hash_runs,
    hash_slices,
    interval_mask,
    merge_intervals,
    lengths_to_run_ids,
    concat_ranges,
)
from afterbell.llm.batches import (
    with_text_columns,
    to_list_array,
    map_batches,
    to_struct_array,
    iter_text_slices,
)
from afterbell.llm.columns import document_key, utf8
from afterbell.llm.fm_index import FMIndex
from afterbell.llm.words import Words, get_text_offsets, split_verbatim_words
from afterbell.operators.skew import salted_join
from afterbell.sources.scratch import materialize

_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<first_word: long, end_word: long>>, "
    "kept_text string"
)
_SEGMENT_KEY = ["anchor", "content"]


@dataclass(frozen=True)
class _Segments:
    """The segments of a batch of texts, stored as ordered word intervals."""

    words: Words
    word_hashes: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_segments(texts: list[bytes], window: int) -> _Segments:
    words = split_verbatim_words(texts)
    hashes = words.hashes()
    # N-grams must be long enough to rarely match by chance, but short enough for many windows to share.
    ngram_size = min(window, max(8, window // 4))
    positions = np.arange(max(0, len(words) - ngram_size + 1))
    ngram_hashes = hash_runs(hashes, positions, positions + ngram_size).view(np.int64)
    # Pack the position into the low 32 bits so the minimum also gives the argmin (leftmost on ties).
    minimizers = _sliding_minimum(
        ngram_hashes >> 32 << 32 | positions, window - ngram_size + 1
    )
    window_counts = np.maximum(words.counts() - window + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    anchor_positions = minimizers[window_starts] & 0xFFFFFFFF
    first_idx = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    last_idx = np.flatnonzero(np.diff(anchor_positions, append=-1))
    text_ids = lengths_to_run_ids(window_counts)[first_idx]
    anchors = ngram_hashes[anchor_positions[first_idx]]
    return _Segments(
        words,
        hashes,
        text_ids,
        window_starts[first_idx],
        window_starts[last_idx] + window,
        anchors,
    )


def _flatten_struct_lists(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    row_ids = lengths_to_run_ids(pc.list_value_length(column).fill_null(0).to_numpy())
    return row_ids, *(
        field.to_numpy(zero_copy_only=False) for field in column.flatten().flatten()
    )


def _find_shared_anchors(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return each document's segments with ``shared`` anchors as (index, hot-anchor flag) pairs."""

    def extract_anchors(batch: list[bytes]) -> list[pa.Array]:
        segments = _split_segments(batch, window)
        hash_buckets = (
            hash_runs(segments.word_hashes, segments.firsts, segments.ends) & 63
        ).astype(np.int8)
        bounds = np.searchsorted(segments.texts, np.arange(len(batch) + 1))
        return [
            to_list_array(
                bounds, to_struct_array(anchor=segments.anchors, flavour=hash_buckets)
            )
        ]

    schema = "anchors array<struct<anchor: long, flavour: byte>>"
    with_anchors = materialize(
        with_text_columns(texts, schema, extract_anchors, utf8()).drop("text"),
        "anchors",
    )
    anchors = with_anchors.selectExpr(
        "document", "posexplode(anchors) AS (number, each)"
    ).select("document", "number", "each.*")
    # Duplicates share a hash bucket (flavour). Filling all 64 takes a few hundred distinct segments.
    counts = summarize(
        anchors, ["anchor"], n="count(*)", flavours="bit_or(shiftleft(1L, flavour))"
    )
    shared = counts.where("n > 1").selectExpr(
        "anchor", f"n > {crowd} AND flavours = -1 AS crowded"
    )
    matched = salted_join(anchors, shared, ["anchor"], "document, number")
    return summarize(
        matched, ["document"], shared="collect_set(struct(number, crowded))"
    )


def _locate_shared_segments(
    texts: DataFrame, shared: DataFrame, window: int
) -> DataFrame:
    """Return the locations of shared segments, keyed by their ``anchor`` and ``content`` hashes."""

    def compute_locations(
        batch: list[bytes], shared_segments: pa.Array
    ) -> list[pa.Array]:
        segments = _split_segments(batch, window)
        text_ids, ordinals, is_hot = _flatten_struct_lists(shared_segments)
        segment_ids = np.searchsorted(segments.texts, text_ids) + ordinals
        split_counts = np.where(
            is_hot,
            segments.ends[segment_ids] - segments.firsts[segment_ids] - window + 1,
            1,
        )
        starts = concat_ranges(segments.firsts[segment_ids], split_counts)
        text_ids, segment_ids, is_hot = (
            np.repeat(arr, split_counts) for arr in (text_ids, segment_ids, is_hot)
        )
        ends = np.where(is_hot, starts + window, segments.ends[segment_ids])
        segment_hashes = hash_runs(segments.word_hashes, starts, ends).view(np.int64)
        normalized = segments.words.single_spaced()
        content_hashes = hash_slices(
            normalized.data, normalized.starts[starts], normalized.ends[ends - 1]
        )
        locations = to_struct_array(
            anchor=np.where(is_hot, segment_hashes, segments.anchors[segment_ids]),
            content=content_hashes.view(np.int64),
            offset=starts - normalized.bounds[text_ids],
            length=ends - starts,
        )
        return [
            to_list_array(
                np.searchsorted(text_ids, np.arange(len(batch) + 1)), locations
            )
        ]

    schema = (
        "places array<struct<anchor: long, content: long, offset: int, length: int>>"
    )
    with_locations = with_text_columns(
        texts.join(shared, "document"), schema, compute_locations, utf8(), "shared"
    )
    return with_locations.selectExpr("document", "inline(places)")


def _dedupe_segments(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the ``words`` of each distinct segment and whether it is ``repeated`` in full."""
    segments = summarize(
        locations,
        _SEGMENT_KEY,
        repeated="count(*) > 1",
        sample="min(struct(hash(document, content), document, offset, length))",
    )
    segments_by_document = summarize(
        segments,
        ["sample.document"],
        wanted="collect_list(struct(anchor, content, repeated, sample.offset, sample.length))",
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, segment_lists in iter_text_slices(batches):
            words = split_verbatim_words(batch)
            text_ids, anchors, content_hashes, repeated, offsets, lengths = (
                _flatten_struct_lists(segment_lists)
            )
            starts = words.bounds[text_ids] + offsets
            yield anchors, content_hashes, repeated, words.joined(
                starts, starts + lengths
            )

    sources = texts.join(segments_by_document, "document").select(
        utf8().alias("text"), "wanted"
    )
    return map_batches(
        sources,
        "anchor long, content long, repeated boolean, words binary",
        extract_segments,
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup segments into shards without splitting an anchor. Input must be sorted by anchor."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > shard_size:
            anchors = pending["anchor"].to_numpy()
            end = np.searchsorted(anchors, anchors[shard_size - 1], side="right")
            if end == len(pending):
                break
            yield pending[:end]
            pending = pending[end:]
    if pending:
        yield pending


def _find_repeats_in_shard(shard: pa.RecordBatch, window: int) -> tuple:
    """Return each segment's word intervals covered by windows that repeat within the shard."""
    word_lists = pc.split_pattern(shard["words"], b" ")
    symbols = word_lists.flatten().dictionary_encode().indices.to_numpy() + 1
    bounds = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    index = FMIndex(symbols, bounds, shard["repeated"].to_numpy(zero_copy_only=False))
    match_lengths = index.matching_statistics(symbols, bounds, min_occurrences=2)
    # Skip a match that is one word shorter than the previous match, which already contains it.
    starts = np.flatnonzero(
        (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    segment_ids = np.searchsorted(bounds, starts, side="right") - 1
    offsets = starts - bounds[segment_ids]
    return (
        *(shard[name].take(segment_ids) for name in _SEGMENT_KEY),
        offsets,
        offsets + match_lengths[starts],
    )


def _find_repeated_intervals(
    texts: DataFrame, window: int, shard_size: int
) -> DataFrame:
    """Return the unmerged ``intervals`` of repeated words for each document that has any."""
    locations = _locate_shared_segments(
        texts, _find_shared_anchors(texts, window, crowd=shard_size), window
    )
    partitioned = (
        _dedupe_segments(texts, locations)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    repeats = map_batches(
        partitioned,
        "anchor long, content long, first int, stop int",
        lambda batches: (
            _find_repeats_in_shard(shard, window)
            for shard in _iter_shards(batches, shard_size)
        ),
    )
    repeat_locations = salted_join(locations, repeats, _SEGMENT_KEY, "document, offset")
    interval_expr = "struct(offset + first AS first, offset + stop AS stop)"
    return summarize(
        repeat_locations, ["document"], intervals=f"collect_set({interval_expr})"
    )


def _remove_intervals(
    texts: list[bytes], intervals: pa.Array, single_spaced: bool
) -> tuple:
    """Remove the given word intervals from a batch of texts and return the result columns."""
    words = split_verbatim_words(texts)
    text_ids, starts, ends = _flatten_struct_lists(intervals)
    starts, ends = merge_intervals(text_ids << 32 | starts, text_ids << 32 | ends)
    text_ids = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF
    spans = to_struct_array(first_word=starts, end_word=ends)
    removed = to_list_array(np.searchsorted(text_ids, np.arange(len(texts) + 1)), spans)
    starts = words.bounds[text_ids] + starts
    ends = words.bounds[text_ids] + ends
    kept_words = words.where(~interval_mask(starts, ends, len(words)))
    if single_spaced:
        kept_texts = kept_words.joined(kept_words.bounds[:-1], kept_words.bounds[1:])
    else:
        cursors = get_text_offsets(texts).tolist()
        chunks = [[] for _ in texts]
        text_ends = [offset + len(text) for offset, text in zip(cursors, texts)]
        for text_id, start, stop in zip(
            text_ids, words.starts[starts], words.ends[ends - 1]
        ):
            chunks[text_id].append(words.data[cursors[text_id] : start])
            cursors[text_id] = stop
        tails = (
            words.data[cursor:text_end] for cursor, text_end in zip(cursors, text_ends)
        )
        kept_texts = [
            b"".join([*text_chunks, tail]) for text_chunks, tail in zip(chunks, tails)
        ]
    return words.counts(), words.counts() - kept_words.counts(), removed, kept_texts


def remove_repeated_substrings(
    documents: DataFrame,
    window: int = 35,
    single_spaced: bool = False,
    shard_segments: int = 4096,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first, both within and across documents. Adds the columns ``n_words``, ``n_removed``,
    ``removed`` (half-open word intervals) and ``kept_text``. ``kept_text`` preserves the original
    whitespace, or joins words with one space if ``single_spaced`` is set. ``shard_segments`` is the
    approximate number of segments per index, and anchors that exceed it are split. It does not
    affect the result.

    Null texts are treated as empty, and texts shorter than a window lose no words. Ids may be null
    or duplicated. Duplicate rows count as repeats, so the text is removed from both. Columns other
    than ``doc_id`` and ``text`` are passed through, but reading them costs a second shuffle of the
    texts. Texts are never truncated, empty input produces empty output, and input columns with the
    same name as a result column are overwritten.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    key_col = unused_name("document")
    intervals_col = unused_name("intervals")
    keyed = documents.withColumn(key_col, document_key())
    texts = keyed.select("text", col(key_col).alias("document"))
    intervals = _find_repeated_intervals(texts, window, shard_segments).toDF(
        key_col, intervals_col
    )
    # Take doc_id from the key so that this join reads the same two columns as the earlier joins.
    joined = keyed.join(intervals, key_col, "left").withColumn(
        "doc_id", col(key_col)["doc_id"]
    )
    result = with_text_columns(
        joined,
        _RESULT_SCHEMA,
        lambda *columns: _remove_intervals(*columns, single_spaced),
        utf8(),
        intervals_col,
    )
    return result.drop(key_col, intervals_col)
