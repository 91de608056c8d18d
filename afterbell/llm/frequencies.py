"""Term counts and corpus-wide inverse document frequencies (IDF) for a bounded vocabulary."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from afterbell.llm.batches import map_batches, iter_text_slices
from afterbell.llm.columns import utf8
from afterbell.llm.words import Vocabulary, Words, split_alphanumeric_words


def term_counts(
    words: Words, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, term ids and counts of in-vocabulary terms, sorted by text and term."""
    term_ids = vocabulary.numbers(words.hashes())
    in_vocab = np.flatnonzero(term_ids >= 0)
    pairs, counts = np.unique(
        words.owners()[in_vocab] << 32 | term_ids[in_vocab], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def inverse_document_frequencies(
    documents: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Return each term's smoothed IDF: ``1 + ln((1 + documents) / (1 + documents with the term))``.

    Texts are tokenized with ``split_alphanumeric_words``, and every document is counted. Each task
    emits at most one row per term, as does the final aggregation.
    """
    vocab_size = len(vocabulary)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for (texts,) in iter_text_slices(batches):
            _, term_ids, _ = term_counts(split_alphanumeric_words(texts), vocabulary)
            np.add.at(counts, term_ids, 1)
            counts[vocab_size] += len(texts)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        documents.select(utf8().alias("text")), "term int, n long", count_documents
    )
    doc_counts = np.zeros(vocab_size + 1)
    aggregated = partial_counts.groupBy("term").sum("n").toArrow()
    doc_counts[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return 1 + np.log((1 + doc_counts[vocab_size]) / (1 + doc_counts[:vocab_size]))
