"""Exact integer BM25 ranking with term-partitioned pipelined evaluation (Moffat et al., 2007).

Terms are partitioned by document frequency across a few pipeline stages (owners). Query items are
batched into bundles, and ``seat`` is an item's slot within its bundle. Each stage cogroups a bundle
with that stage's postings and passes the items' sparse score accumulators to the next. The rarest
terms come first, which keeps the shuffled accumulators small, and the last stage emits only the
top-k documents.

Posting lists stay partitioned by index block, and each block is scored separately. No group is
therefore larger than one bundle by one block, regardless of term skew or duplicates.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode

from afterbell.functions.sql import summarize
from afterbell.llm.arrays import lengths_to_offsets, top_k_per_group
from afterbell.llm.batches import to_binary_array, to_list_array, map_cogroups, map_text
from afterbell.llm.bloom import build_bloom_filter
from afterbell.llm.columns import utf8
from afterbell.llm.postings import COUNT, PLACE, InvertedIndex, build_index
from afterbell.llm.words import split_alphanumeric_words
from afterbell.operators.skew import salted_join
from afterbell.sources.scratch import materialize

_GROUP_KEYS = ["bundle", "block"]
_ACCUMULATOR_SCHEMA = "bundle int, block long, seat int, places binary, sums binary"
_CANDIDATE_SCHEMA = "bundle int, seat int, doc_id long, score long"

# Each owner's terms are up to this many times as frequent as the previous owner's.
_OWNER_SPAN = 16
# Maximum number of (item, term) pairs to broadcast, at about 30 bytes each.
_BROADCAST_PAIRS = 1 << 19


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: k1 in tenths (``saturation``) and b in percent (``length_percent``).

    Given N documents with L terms in total, a term with document frequency df has the weight
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of n terms has the relative length
    ``m = 100 - b + (b * n * N) div L``, and a term that occurs tf times in it contributes
    ``w * ((10**9 * tf) div (1000 * tf + saturation * m))``.
    """

    saturation: int = 20
    length_percent: int = 50

    def dampings(
        self, lengths: list[int], documents: int, total_length: int
    ) -> np.ndarray:
        """Return the length normalization term ``saturation * m`` for each document length."""
        b = self.length_percent
        relative_lengths = [
            100 - b + b * length * documents // max(total_length, 1)
            for length in lengths
        ]
        return self.saturation * np.array(relative_lengths, np.int64)


def _add_contributions(
    carried: pa.Table, owned: pa.Table, formula: Bm25, corpus: tuple[int, int]
) -> tuple[np.ndarray, pa.Array]:
    """Add one owner's contributions and return the slot-by-document scores and document ids."""
    directory, postings = (
        owned.filter(predicate(owned["weight"]))
        for predicate in (pc.is_null, pc.is_valid)
    )
    length_norms = formula.dampings(directory["lengths"][0].as_py(), *corpus)
    slots = [
        *carried["seat"].to_pylist(),
        pc.max(pc.list_flatten(postings["seats"])).as_py() or 0,
    ]
    scores = np.zeros((max(slots) + 1, len(length_norms)), np.int64)
    for row in carried.to_pylist():
        scores[row["seat"], np.frombuffer(row["places"], PLACE)] = np.frombuffer(
            row["sums"], "<i8"
        )
    for row in postings.select(["weight", "seats", "places", "counts"]).to_pylist():
        doc_indices = np.frombuffer(row["places"], PLACE).astype(np.int64)
        term_freqs = np.frombuffer(row["counts"], COUNT).astype(np.int64)
        contributions = row["weight"] * (
            10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])
        )
        for slot in row["seats"]:
            np.add.at(scores[slot], doc_indices, contributions)
    return scores, directory["doc_ids"][0].values


def _accumulate_scores(carried: pa.Table, owned: pa.Table, **scoring) -> list:
    """Return each slot's nonzero partial scores as ``_ACCUMULATOR_SCHEMA`` columns."""
    scores, _ = _add_contributions(carried, owned, **scoring)
    slots, doc_indices = np.nonzero(scores)
    unique_slots, doc_counts = np.unique(slots, return_counts=True)
    key_columns = (
        np.full(len(unique_slots), owned[name][0].as_py()) for name in _GROUP_KEYS
    )
    entries = doc_indices.astype(PLACE), scores[slots, doc_indices].astype("<i8")
    return [
        *key_columns,
        unique_slots,
        *(
            to_binary_array(lengths_to_offsets(doc_counts), values)
            for values in entries
        ),
    ]


def _select_top_candidates(
    carried: pa.Table, owned: pa.Table, top: int, **scoring
) -> list:
    """Return the block's ``top`` documents for each slot as ``_CANDIDATE_SCHEMA`` columns."""
    scores, doc_ids = _add_contributions(carried, owned, **scoring)
    kth = max(0, len(doc_ids) - top)
    thresholds = np.maximum(np.partition(scores, kth, axis=1)[:, kth], 1)
    slots, doc_indices = np.nonzero(scores >= thresholds[:, None])
    id_ranks = np.argsort(pc.sort_indices(doc_ids).to_numpy())
    top_indices, _ = top_k_per_group(
        slots, scores[slots, doc_indices], id_ranks[doc_indices], top
    )
    slots = slots[top_indices]
    doc_indices = doc_indices[top_indices]
    bundle_ids = np.full(len(slots), owned["bundle"][0].as_py())
    return [bundle_ids, slots, doc_ids.take(doc_indices), scores[slots, doc_indices]]


def _term_lists(texts: list[bytes]) -> pa.Array:
    words = split_alphanumeric_words(texts)
    return to_list_array(words.bounds, words.hashes().view(np.int64))


def _assign_item_slots(items: DataFrame, num_bundles: int) -> DataFrame:
    """Return each ``item_id`` with its distinct ``terms``, ``bundle`` and slot (``seat``)."""
    terms = explode(map_text(utf8(), "array<long>", _term_lists)).alias("term")
    item_terms = summarize(
        items.select("item_id", terms), ["item_id"], terms="collect_set(term)"
    )
    with_bundle = item_terms.selectExpr(
        "*", f"int(pmod(xxhash64(item_id), {num_bundles})) AS bundle"
    )
    slot_expr = "row_number() OVER (PARTITION BY bundle ORDER BY item_id) - 1"
    return materialize(with_bundle.selectExpr("*", f"{slot_expr} AS seat"), "items")


def _assign_posting_owners(
    index: InvertedIndex, query_terms: DataFrame, owners: int
) -> DataFrame:
    """Return the postings each ``bundle`` needs, with their ``owner``, ``weight`` and ``seats``."""
    doc_freqs = summarize(index.postings, ["term"], df="sum(documents)")
    slots_by_term = summarize(
        query_terms, ["term", "bundle"], seats="collect_list(seat)"
    )
    idf_expr = f"floor(1000 * ln({2 * index.documents + 2}D / (2D * df + 1)))"
    owner_expr = (
        f"greatest({owners - 1} - floor(log({_OWNER_SPAN}, {index.documents} / df)), 0)"
    )
    weighted_terms = slots_by_term.join(doc_freqs, "term").selectExpr(
        "term", "bundle", "seats", f"{idf_expr} AS weight", f"{owner_expr} AS owner"
    )
    terms = materialize(weighted_terms.where("weight > 0"), "terms")
    if query_terms.count() <= _BROADCAST_PAIRS:
        return index.postings.join(broadcast(terms), "term")
    return salted_join(index.postings, terms, ["term"], "block")


def rank_documents(
    corpus: DataFrame | InvertedIndex,
    items: DataFrame,
    top: int = 50,
    formula: Bm25 = Bm25(),
    owners: int = 3,
    bundle_items: int = 256,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's ``top`` documents.

    ``corpus`` is either a DataFrame of ``doc_id`` and ``text``, in which case only the query terms
    are indexed, or a prebuilt index reused across searches. A document's score sums the
    contributions of the item's distinct terms, which are identified by 64-bit hashes. Only positive
    scores are ranked, in descending order with ties broken by ascending id. ``owners`` and
    ``bundle_items`` do not affect the result.

    Texts are never truncated, and null text has no terms. Items with the same id, including null,
    are merged into one item with the union of their terms. Documents with null or duplicate ids are
    ranked like any other, with null ids last in a tie. Empty input gives no rows. Other columns are
    ignored regardless of their names.
    """
    if min(top, owners, bundle_items) < 1:
        raise ValueError("top, owners and bundle_items must be at least 1")
    num_bundles = max(1, math.ceil(items.count() / bundle_items))
    item_slots = _assign_item_slots(items, num_bundles)
    query_terms = item_slots.selectExpr("bundle", "seat", "explode(terms) AS term")
    is_indexed = isinstance(corpus, InvertedIndex)
    index = (
        corpus
        if is_indexed
        else build_index(corpus, build_bloom_filter(query_terms, "term"))
    )

    postings = _assign_posting_owners(index, query_terms, owners)
    all_bundles_expr = f"explode(sequence(0, {num_bundles - 1})) AS bundle"
    directories = index.directories.selectExpr("*", all_bundles_expr)
    scoring = {"formula": formula, "corpus": (index.documents, index.length)}

    def build_stage_input(owner: int) -> DataFrame:
        stage_postings = postings.where(f"owner = {owner}").drop(
            "term", "documents", "owner"
        )
        return stage_postings.unionByName(directories, allowMissingColumns=True)

    partial_scores = items.sparkSession.createDataFrame([], _ACCUMULATOR_SCHEMA).limit(
        0
    )
    accumulate = partial(_accumulate_scores, **scoring)
    select_top = partial(_select_top_candidates, top=top, **scoring)
    for owner in range(owners - 1):
        partial_scores = map_cogroups(
            partial_scores,
            build_stage_input(owner),
            _GROUP_KEYS,
            _ACCUMULATOR_SCHEMA,
            accumulate,
        )
    candidates = map_cogroups(
        partial_scores,
        build_stage_input(owners - 1),
        _GROUP_KEYS,
        _CANDIDATE_SCHEMA,
        select_top,
    )

    rank_expr = "row_number() OVER (PARTITION BY bundle, seat ORDER BY score DESC, doc_id NULLS LAST)"
    ranked = candidates.selectExpr("*", f"{rank_expr} AS rank").where(f"rank <= {top}")
    return ranked.join(item_slots, ["bundle", "seat"]).select(
        "item_id", "rank", "doc_id", "score"
    )
