"""Near-duplicate detection based on the Hamming distance between 64-bit SimHash fingerprints.

Fingerprints are deduplicated before comparison. Each distinct fingerprint is split into parts and
indexed by each part. Candidates are found by probing the keys planned by ``pigeonhole``, then
verified by Hamming distance. The search is exact, and matches are grouped by connected component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from afterbell.functions.sql import summarize, unused_name
from afterbell.llm.arrays import hash_slices
from afterbell.llm.batches import with_text_columns, map_batches, share
from afterbell.llm.columns import document_key, utf8
from afterbell.llm.pigeonhole import (
    BITS,
    Partitioning,
    ProbePlanner,
    bit_matrix,
    cheapest_part_count,
    group_correlated_bits,
)
from afterbell.llm.words import split_lowercase_words
from afterbell.operators.components import find_connected_components
from afterbell.operators.skew import salted_join
from afterbell.sources.scratch import materialize

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def compute_simhashes(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Return each text's SimHash, the bitwise strict majority of its shingles' XXH64 hashes."""
    words = split_lowercase_words(texts).single_spaced()
    text_ids, starts, ends = words.shingles(shingle_words)
    hashes = hash_slices(words.data, words.starts[starts], words.ends[ends - 1])
    bin_offsets = text_ids * 256
    shingle_counts = np.bincount(text_ids, minlength=len(texts))
    byte_histograms = [
        np.bincount(bin_offsets + octets, minlength=len(texts) * 256)
        .reshape(-1, 256)
        .astype(float)
        for octets in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in byte_histograms])
    majority = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return majority.view("<i8").ravel()


def _iter_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (batch["fingerprint"].to_numpy() for batch in batches)


def _partitioning(
    distinct_df: DataFrame, max_distance: int, parts: int | None
) -> Partitioning:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Append an always-set 65th bit so that the last cell holds the fingerprint count.
        pair_counts = np.zeros((BITS + 1, BITS + 1))
        for fingerprints in _iter_fingerprints(batches):
            bits = np.hstack(
                [bit_matrix(fingerprints), np.ones((len(fingerprints), 1))]
            )
            pair_counts += bits.T @ bits
        yield *np.nonzero(pair_counts), pair_counts[pair_counts > 0].astype(np.int64)

    partial_counts = map_batches(
        distinct_df, "one int, other int, n long", count_bit_pairs
    )
    pair_counts = np.zeros((BITS + 1, BITS + 1))
    for i, j, total in partial_counts.groupBy("one", "other").sum("n").collect():
        pair_counts[i, j] = total
    num_fingerprints = int(pair_counts[BITS, BITS])
    parts = parts or cheapest_part_count(num_fingerprints, max_distance)
    return Partitioning(
        group_correlated_bits(pair_counts[:BITS, :BITS], num_fingerprints, parts)
    )


def _build_probe_planner(
    distinct_df: DataFrame, layout: Partitioning, max_distance: int
) -> ProbePlanner:
    def extract_group_values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for fingerprints in _iter_fingerprints(batches):
            values = layout.group_values(fingerprints)
            yield np.repeat(np.arange(len(values)), len(fingerprints)), values.ravel()

    values = map_batches(distinct_df, "grouping int, value int", extract_group_values)
    histograms = [np.zeros(1 << len(bits)) for _, bits in layout.groups]
    for group, value, count in values.groupBy("grouping", "value").count().collect():
        histograms[group][value] = count
    return ProbePlanner(layout, histograms, max_distance)


def _buckets(
    distinct_df: DataFrame, layout: Partitioning, bucket_size: int
) -> DataFrame:
    """Collect fingerprints into ``members`` by part and key, splitting hot keys across rows."""

    def generate_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for fingerprints in _iter_fingerprints(batches):
            for part, keys in enumerate(layout.keys(fingerprints)):
                yield np.full(len(keys), part), keys, fingerprints

    entries = map_batches(
        distinct_df, "part int, key long, member long", generate_index_entries
    )
    slice_counts = summarize(
        entries, ["part", "key"], slices=f"ceil(count(*) / {bucket_size})"
    )
    joined = salted_join(
        entries, slice_counts.where("slices > 1"), ["part", "key"], "member", "left"
    )
    keys = ["part", "key", "pmod(xxhash64(member), slices) AS slice"]
    return summarize(joined, keys, members="collect_list(member)").drop("slice")


def _reduce_to_spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Reduce each batch to at most one edge per fingerprint while preserving connectivity."""
    for batch in batches:
        neighbours = batch["near"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        nodes, edges = np.unique(
            np.stack([sources, neighbours.flatten().to_numpy()]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        yield nodes[children], nodes[roots[children]]


def find_hamming_edges(
    distinct_df: DataFrame,
    max_distance: int,
    parts: int | None = None,
    bucket_size: int = 128,
) -> DataFrame:
    """Return edges ``one, other`` connecting distinct ``fingerprint`` values within the distance.

    The number of ``parts`` is derived from the fingerprint count by default. ``bucket_size`` is a
    soft limit on the members per index row. Neither setting affects the connected components.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    layout = _partitioning(distinct_df, max_distance, parts)
    planner = share(
        distinct_df.sparkSession,
        _build_probe_planner(distinct_df, layout, max_distance),
    )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for fingerprints in _iter_fingerprints(batches):
            yield from planner.value.probes(fingerprints)

    probes = map_batches(
        distinct_df, "part int, key long, fingerprint long", generate_probes
    )
    buckets = _buckets(distinct_df, layout, bucket_size)
    # Every pair is found in both directions, so keeping only the smaller neighbours is sufficient.
    is_near = (
        f"member < fingerprint AND bit_count(member ^ fingerprint) <= {max_distance}"
    )
    verified = salted_join(probes, buckets, ["part", "key"], "fingerprint").selectExpr(
        "fingerprint", f"filter(members, member -> {is_near}) AS near"
    )
    return map_batches(verified, "one long, other long", _reduce_to_spanning_edges)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and component's ``first`` document."""
    keyed = documents.select(document_key().alias("document"), "text")
    hashed = with_text_columns(
        keyed,
        "fingerprint long",
        lambda texts: [compute_simhashes(texts, shingle_words)],
        utf8(),
    )
    simhashes = materialize(hashed.drop("text"), "simhashes")
    first_expr = "min(struct(document.doc_id IS NULL AS unnamed, document))"
    distinct_df = materialize(
        summarize(simhashes, ["fingerprint"], first=first_expr), "distinct-simhashes"
    )

    roots = find_connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    )
    with_roots = distinct_df.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    representatives = summarize(
        with_roots, ["root"], first="min(first)", fingerprints="count(*)"
    )
    merged = representatives.where("fingerprints > 1").selectExpr(
        "root", "first AS first_of_all"
    )
    components = salted_join(
        with_roots, merged, ["root"], "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(first_of_all, first).document AS first")
    return salted_join(simhashes, components, ["fingerprint"], "document")


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each document.

    Texts are lowercased (A to Z) and split on ASCII whitespace. A text shorter than a shingle
    counts as one shingle. Documents match if their fingerprints differ in at most ``max_distance``
    bits, and ``component_id`` is the smallest id in the resulting connected component.

    Null and empty texts have fingerprint 0 and are matched normally. Rows with null or duplicate
    ids are preserved, and ids never cause a match. ``component_id`` is null only if every id in the
    component is null. Texts are never truncated, empty input produces empty output, and extra
    columns are ignored regardless of their names.
    """
    return _assign_components(documents, shingle_words, max_distance).selectExpr(
        "document.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``find_near_duplicates``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    key_col = unused_name("document")
    components = _assign_components(documents, shingle_words, max_distance)
    keys_to_keep = components.where("document = first").select(
        col("document").alias(key_col)
    )
    deduplicated = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(keys_to_keep, key_col, "left_semi").drop(key_col)
