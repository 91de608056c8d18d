"""Toxicity scoring with k-nearest neighbours (kNN) over exact TF-IDF cosine similarity.

Each term in the labelled examples is a dimension. With IDF alone, neighbours would match on topic
regardless of tone, so a term's IDF is boosted smoothly by the strength of its association with the
toxic label (supervised term weighting; Debole and Sebastiani, 2003).

The examples are a bounded sample. Their index is broadcast, so scored documents are never shuffled.
IDs are only used to join labels to texts; sampling and tie-breaking depend on the text content.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from afterbell.functions.sql import summarize
from afterbell.llm.arrays import (
    lengths_to_offsets,
    hash_runs,
    top_k_per_group,
    lengths_to_run_ids,
)
from afterbell.llm.batches import (
    with_text_columns,
    to_binary_array,
    to_list_array,
    map_batches,
    share,
    to_struct_array,
)
from afterbell.llm.block_max import BlockMaxIndex, Neighbours, SparseRows
from afterbell.llm.columns import utf8
from afterbell.llm.frequencies import inverse_document_frequencies, term_counts
from afterbell.llm.words import Vocabulary, split_alphanumeric_words
from afterbell.sources.scratch import materialize

_RESULT_SCHEMA = "toxicity double, evidence array<struct<doc_id: long, toxic: boolean, cosine: double>>"

# A term's IDF grows by up to MAX_TERM_BOOST times its value, and by half that at this evidence.
MAX_TERM_BOOST = 40
EVIDENCE_HALF_SATURATION = 25
# Added to distances so that an exact match gets a large but finite vote.
MIN_DISTANCE = 0.02

_MINHASH_SHINGLE_WORDS = 5
_TEXTS_PER_BATCH = 96
_TERM, _WEIGHT = np.dtype("<i4"), np.dtype("<f4")
# Example vectors are stored and fetched in partitions of this size.
_EXAMPLES_PER_PART = 400


@dataclass(frozen=True)
class TermSpace:
    """The vocabulary of the examples and each term's weight per occurrence."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def vectors(self, texts: list[bytes]) -> SparseRows:
        """Return an L2-normalised vector per text, or an empty one if it has no known terms."""
        text_ids, terms, counts = term_counts(
            split_alphanumeric_words(texts), self.vocabulary
        )
        offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        return SparseRows(offsets, terms, counts * self.weights[terms]).normalised()


def _fit_calibration(
    log_odds: np.ndarray, toxic: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit the Platt scaling slope and intercept, regularised towards identity for small samples.

    Labels are reweighted to the base rate because the sample may overrepresent one class.
    """
    positives, negatives = toxic.sum(), (~toxic).sum()
    params = identity = np.array([1.0, 0.0])
    if not positives or not negatives:
        return identity
    targets = np.where(toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.stack([log_odds, np.ones(len(log_odds))], axis=1)
    sample_weights = np.where(toxic, base_rate / positives, (1 - base_rate) / negatives)
    weighted = inputs.T * sample_weights * len(toxic)
    for _ in range(100):
        # The Jaakkola-Jordan curvature bound guarantees that every step reduces the loss.
        margins = np.maximum(np.abs(inputs @ params), 1e-6)
        curvature = weighted * (np.tanh(margins / 2) / (2 * margins)) @ inputs + np.eye(
            2
        )
        gradient = weighted @ (_sigmoid(inputs @ params) - targets) + params - identity
        params = params - np.linalg.solve(curvature, gradient)
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ExampleIndex:
    """The indexed examples and all other state a task needs for kNN scoring."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    base_rate: float
    neighbours: int

    def nearest(self, texts: list[bytes], k: int) -> Neighbours:
        """Find each text's nearest examples by calling ``BlockMaxIndex.nearest`` in batches."""

        def search_batches() -> Iterator[Neighbours]:
            for start in range(0, len(texts), _TEXTS_PER_BATCH):
                vectors = self.space.vectors(texts[start : start + _TEXTS_PER_BATCH])
                matches = self.index.nearest(vectors, k)
                yield matches._replace(queries=matches.queries + start)

        return Neighbours(*map(np.concatenate, zip(*search_batches())))

    def log_odds(self, matches: Neighbours, texts: int) -> np.ndarray:
        """Compute toxicity log odds from neighbour votes weighted by inverse cosine distance.

        One extra vote, split by the base rate, acts as a prior. Examples tied with the last
        neighbour share the remaining top-k slots equally.
        """
        queries, examples, cosines = matches
        at_cutoff = (
            cosines == cosines[np.searchsorted(queries, queries, side="right") - 1]
        )
        tied, nearer = (
            np.bincount(queries, mask)[queries] for mask in (at_cutoff, ~at_cutoff)
        )
        weights = np.where(
            at_cutoff, np.minimum((self.neighbours - nearer) / tied, 1), 1
        )
        votes = weights / (1 - np.minimum(cosines, 1) + MIN_DISTANCE)
        toxic = self.toxic[examples]
        toxic_votes, clean_votes = (
            np.bincount(queries, votes * mask, texts) for mask in (toxic, ~toxic)
        )
        return np.log(
            (toxic_votes + self.base_rate) / (clean_votes + 1 - self.base_rate)
        )

    def score(
        self, texts: list[bytes], slope: float, intercept: float, max_evidence: int
    ) -> tuple:
        """Return each text's calibrated probability and a list of its nearest examples."""
        queries, examples, cosines = matches = self.nearest(texts, self.neighbours)
        scores = _sigmoid(slope * self.log_odds(matches, len(texts)) + intercept)
        match_counts = np.bincount(queries, minlength=len(texts))
        is_evidence = (
            np.arange(len(queries)) - lengths_to_offsets(match_counts)[queries]
            < max_evidence
        )
        examples = examples[is_evidence]
        cosines = np.minimum(cosines[is_evidence], 1)
        entries = to_struct_array(
            doc_id=self.doc_ids[examples], toxic=self.toxic[examples], cosine=cosines
        )
        evidence = to_list_array(
            lengths_to_offsets(np.minimum(match_counts, max_evidence)), entries
        )
        return np.where(match_counts > 0, scores, self.base_rate), evidence


@dataclass(frozen=True)
class ToxicityModel:
    """The broadcast ``ExampleIndex`` and the calibration fitted to its leave-one-out log odds."""

    examples: Broadcast
    slope: float
    intercept: float


def _extract_text_features(texts: list[bytes]) -> list:
    """Return each text's MinHash, distinct word hashes and word counts.

    The MinHash is the smallest shingle hash, shared by exact duplicates and most near-duplicates.
    """
    words = split_alphanumeric_words(texts)
    hashes, (text_ids, starts, ends) = words.hashes(), words.shingles(
        _MINHASH_SHINGLE_WORDS
    )
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(minhashes, text_ids, hash_runs(hashes, starts, ends).view(np.int64))
    unique_hashes, term_ids = np.unique(hashes.view(np.int64), return_inverse=True)
    pairs, counts = np.unique(words.owners() << 32 | term_ids, return_counts=True)
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return [
        minhashes,
        to_list_array(offsets, unique_hashes[pairs & 0xFFFFFFFF]),
        to_list_array(offsets, counts),
    ]


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample labelled texts, deduplicated by MinHash and label so copies get no extra weight."""
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = summarize(valid_labels, ["doc_id"], toxic="bool_or(boolean(toxic))")
    texts = documents.select("doc_id", utf8().alias("text")).withColumn(
        "lot", xxhash64("text")
    )
    labelled_hashes = (
        texts.select("doc_id", "lot").distinct().join(doc_labels, "doc_id")
    )
    unique_hashes = summarize(labelled_hashes, ["lot", "toxic"], doc_id="min(doc_id)")
    sample_keys = broadcast(unique_hashes.orderBy("lot", "toxic").limit(sample_size))
    schema = "family long, words array<long>, counts array<int>"
    features = with_text_columns(
        texts.join(sample_keys, ["doc_id", "lot"]),
        schema,
        _extract_text_features,
        "text",
    )
    first_expr = "min_by(struct(lot, bigint(doc_id) AS doc_id, words, counts), lot)"
    deduplicated = summarize(features, ["family", "toxic"], first=first_expr)
    return materialize(deduplicated.select("first.*", "toxic"), "labelled")


def _compute_term_boosts(
    sample: DataFrame, num_toxic: int, num_clean: int
) -> DataFrame:
    """Compute an IDF multiplier above 1 (``emphasis``) per ``word`` overrepresented in toxic texts.

    A word's evidence is its likelihood-ratio statistic times the toxic fraction of its texts.
    """
    words = sample.selectExpr("toxic", "explode(words) AS word")
    counts = summarize(words, ["word"], t="count_if(toxic)", c="count_if(NOT toxic)")

    def log_likelihood(pos: str | int, neg: str | int) -> str:
        terms = (
            f"IF({n} > 0, ({n}) * ln(({n}) / ({pos} + {neg})), 0)" for n in (pos, neg)
        )
        return f"({' + '.join(terms)})"

    alt_log_likelihood = f"{log_likelihood('t', 'c')} + {log_likelihood(f'{num_toxic} - t', f'{num_clean} - c')}"
    evidence = f"2 * ({alt_log_likelihood} - {log_likelihood(num_toxic, num_clean)}) * t / (t + c + 1)"
    return (
        counts.where(f"t * {num_clean} > c * {num_toxic}")
        .selectExpr("word", f"{evidence} AS e")
        .selectExpr(
            "word",
            f"1 + {MAX_TERM_BOOST} * e / (e + {EVIDENCE_HALF_SATURATION}) AS emphasis",
        )
    )


def _build_term_space(
    documents: DataFrame, examples: DataFrame, term_boosts: DataFrame
) -> tuple[TermSpace, np.ndarray]:
    """Return the examples' term space and each term's document frequency among the examples."""
    words = examples.selectExpr("explode(words) AS word").groupBy("word").count()
    table = (
        words.join(term_boosts, "word", "left").fillna(1.0).toArrow().sort_by("word")
    )
    vocabulary = Vocabulary(table["word"].to_numpy())
    idf = inverse_document_frequencies(documents, vocabulary)
    return (
        TermSpace(vocabulary, idf * table["emphasis"].to_numpy()),
        table["count"].to_numpy(),
    )


def _decode_sparse_rows(terms: list[bytes], weights: list[bytes]) -> SparseRows:
    offsets = lengths_to_offsets([len(encoded) // _TERM.itemsize for encoded in terms])
    return SparseRows(
        offsets,
        np.frombuffer(b"".join(terms), _TERM),
        np.frombuffer(b"".join(weights), _WEIGHT),
    )


def _iter_column_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield each batch's columns in chunks of at most ``_TEXTS_PER_BATCH`` rows."""
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            yield batch[start : start + _TEXTS_PER_BATCH].columns


def _vectorize_examples(
    examples: DataFrame, space: TermSpace, doc_freqs: np.ndarray
) -> DataFrame:
    """Compute each example's ``terms``, ``weights`` and position in the index (``number``).

    Examples are sorted by anchor term, the one with the highest squared weight times document
    frequency. This places similar examples in the same index block.
    """
    broadcast_terms = share(examples.sparkSession, (space, doc_freqs))

    def vectorize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        term_space, freqs = broadcast_terms.value
        for text_hashes, doc_ids, toxic, words, counts in _iter_column_chunks(batches):
            offsets = lengths_to_offsets(words.value_lengths().to_numpy())
            terms = term_space.vocabulary.numbers(words.flatten().to_numpy())
            weights = counts.flatten().to_numpy() * term_space.weights[terms]
            rows = SparseRows(offsets, terms, weights).normalised()
            top_indices, _ = top_k_per_group(
                lengths_to_run_ids(rows.sizes()),
                rows.weights**2 * freqs[terms],
                terms,
                1,
            )
            anchors = np.zeros((2, len(text_hashes)))
            anchors[:, rows.sizes() > 0] = terms[top_indices], rows.weights[top_indices]
            encoded = terms.astype(_TERM), rows.weights.astype(_WEIGHT)
            yield text_hashes, doc_ids, toxic, *(
                to_binary_array(offsets, values) for values in encoded
            ), *anchors

    vectors = map_batches(
        examples.select("lot", "doc_id", "toxic", "words", "counts"),
        "lot long, doc_id long, toxic boolean, terms binary, weights binary,"
        " anchor double, strength double",
        vectorize_batches,
    )
    row_number_expr = (
        "row_number() OVER (ORDER BY anchor, strength, lot, toxic) - 1 AS number"
    )
    numbered = vectors.selectExpr(
        row_number_expr, "doc_id", "toxic", "terms", "weights"
    )
    return materialize(numbered, "examples")


def _compute_leave_one_out_log_odds(
    broadcast_index: Broadcast, vectors: DataFrame
) -> np.ndarray:
    """Compute each example's log odds on the executors, excluding it from its own neighbours."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        example_index = broadcast_index.value
        for example_ids, terms, weights in _iter_column_chunks(batches):
            rows = _decode_sparse_rows(terms.to_pylist(), weights.to_pylist())
            matches = example_index.index.nearest(rows, example_index.neighbours + 1)
            is_other = matches.examples != example_ids.to_numpy()[matches.queries]
            other_matches = Neighbours(*(values[is_other] for values in matches))
            yield example_ids, example_index.log_odds(other_matches, len(example_ids))

    scored = map_batches(
        vectors["number", "terms", "weights"], "number int, odds double", score_batches
    )
    return np.array([log_odds for _, log_odds in sorted(scored.collect())])


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    max_examples: int = 10_000,
    neighbours: int = 9,
) -> ToxicityModel:
    """Train a kNN toxicity model on the documents listed in ``labels`` (``doc_id, toxic``).

    Term boosts are estimated from up to ``max_labelled`` distinct texts, sampled by hash. Up to
    ``max_examples`` of those are indexed, with balanced classes where possible. The number of
    indexed examples bounds the data collected and broadcast, and scoring time grows with it. IDF is
    computed over all documents.

    Label rows with a null are dropped, an ID with conflicting labels is treated as toxic, and an ID
    with several texts applies its label to all of them.
    """
    sample = _sample_labelled_texts(documents, labels, max_labelled)
    num_toxic, num_clean = summarize(
        sample, [], t="count_if(toxic)", c="count_if(NOT toxic)"
    ).first()
    max_toxic = min(num_toxic, max(max_examples // 2, max_examples - num_clean))
    toxic_sample, clean_sample = (
        sample.where(condition).orderBy("lot").limit(max_rows)
        for condition, max_rows in (
            ("toxic", max_toxic),
            ("NOT toxic", max_examples - max_toxic),
        )
    )
    keys = toxic_sample.union(clean_sample).select("lot", "toxic")
    examples = sample.join(broadcast(keys), ["lot", "toxic"], "left_semi")
    space, doc_freqs = _build_term_space(
        documents, examples, _compute_term_boosts(sample, num_toxic, num_clean)
    )

    vectors = _vectorize_examples(examples, space, doc_freqs)
    metadata = np.array(
        sorted(vectors["number", "doc_id", "toxic"].collect()), np.int64
    )
    _, doc_ids, is_toxic = metadata.reshape(-1, 3).T
    partitioned = vectors.repartitionById(
        1 + len(metadata) // _EXAMPLES_PER_PART,
        expr(f"int(number DIV {_EXAMPLES_PER_PART})"),
    )
    sorted_rows = partitioned.sortWithinPartitions("number").toLocalIterator(
        prefetchPartitions=True
    )
    decoded_vectors = (
        _decode_sparse_rows([row.terms], [row.weights])[1:] for row in sorted_rows
    )
    index = BlockMaxIndex(decoded_vectors, len(metadata), doc_freqs)

    base_rate = max(num_toxic / (num_toxic + num_clean + 1), 1e-9)
    is_toxic = is_toxic.astype(bool)
    example_index = ExampleIndex(space, index, doc_ids, is_toxic, base_rate, neighbours)
    broadcast_index = share(documents.sparkSession, example_index)
    calibration = _fit_calibration(
        _compute_leave_one_out_log_odds(broadcast_index, partitioned),
        is_toxic,
        base_rate,
    )
    return ToxicityModel(broadcast_index, *calibration)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, max_evidence: int = 3
) -> DataFrame:
    """Add a ``toxicity`` probability and up to ``max_evidence`` nearest examples as ``evidence``.

    Scores depend only on the text, so identical texts get identical scores. Tied neighbours all
    vote. A text that shares no terms with any example, such as a null or empty one, gets no
    evidence and scores the toxic base rate, which is near 0 when there are no labels.

    Duplicate rows are preserved, texts are never truncated, and empty input gives empty output.
    Existing columns named like an output column are replaced; other columns pass through.
    """

    def score_batch(texts: list[bytes]) -> tuple:
        return model.examples.value.score(
            texts, model.slope, model.intercept, max_evidence
        )

    return with_text_columns(documents, _RESULT_SCHEMA, score_batch, utf8())
