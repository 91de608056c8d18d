"""An inverted index of a corpus as a Spark table, built in one pass without a shuffle.

Each task splits its documents into blocks. A block has one posting list row per term, with the
block-local document positions (``places``) and term frequencies (``counts``), and one directory row
with a null term, holding the ``doc_ids`` and document ``lengths``. Posting list length is bounded
by the block size, even for very frequent terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from afterbell.functions.sql import summarize
from afterbell.llm.arrays import lengths_to_offsets
from afterbell.llm.batches import to_binary_array, map_batches, share, iter_text_slices
from afterbell.llm.bloom import BloomFilter
from afterbell.llm.columns import utf8
from afterbell.llm.words import split_alphanumeric_words
from afterbell.sources.scratch import materialize

PLACE, COUNT = np.dtype("<u2"), np.dtype("<u4")

_SCHEMA = (
    "block long, term long, documents int, places binary, counts binary,"
    " doc_ids array<long>, lengths array<long>"
)
# Soft limits: a block is flushed after the text slice that reaches either one.
_BLOCK_DOCUMENTS = 1 << 14
_BLOCK_POSTINGS = 1 << 21


@dataclass(frozen=True)
class InvertedIndex:
    """Index blocks, the number of ``documents`` with any terms, and their total ``length``."""

    blocks: DataFrame
    documents: int
    length: int

    @property
    def postings(self) -> DataFrame:
        """The posting list rows. Terms are stored as 64-bit word hashes."""
        columns = ["block", "term", "documents", "places", "counts"]
        return self.blocks.where("term IS NOT NULL").select(*columns)

    @property
    def directories(self) -> DataFrame:
        """One row per block, with its document IDs and lengths."""
        return self.blocks.where("term IS NULL").select("block", "doc_ids", "lengths")


class _Block:
    """An in-memory buffer of postings for one index block."""

    def __init__(self) -> None:
        self.documents = self.postings = 0
        self._slices: list[tuple] = []

    def add(
        self, texts: list[bytes], doc_ids: pa.Array, wanted: BloomFilter | None
    ) -> None:
        words = split_alphanumeric_words(texts)
        term_ids, terms = pd.factorize(words.hashes().view(np.int64))
        pairs = words.owners() << 32 | term_ids
        pairs = pairs if wanted is None else pairs[wanted.admits(terms)[term_ids]]
        pairs, counts = np.unique(pairs, return_counts=True)
        doc_indices = ((pairs >> 32) + self.documents).astype(PLACE)
        entries = terms[pairs & 0xFFFFFFFF], doc_indices, counts.astype(COUNT)
        self._slices.append((*entries, words.counts(), doc_ids))
        self.documents += len(texts)
        self.postings += len(pairs)

    def rows(self, block_id: int) -> Iterator[list]:
        """Yield the directory row, then the posting list rows, each as a list of columns."""
        *columns, doc_ids = zip(*self._slices)
        terms, doc_indices, counts, lengths = map(np.concatenate, columns)
        directory_columns = [pa.concat_arrays(doc_ids).to_pylist()], [lengths]
        yield [
            [block_id],
            [None],
            [np.count_nonzero(lengths)],
            [None],
            [None],
            *directory_columns,
        ]

        term_ids, terms = pd.factorize(terms)
        order = np.sort(term_ids << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
        doc_freqs = np.bincount(term_ids)
        nulls = [None] * len(terms)
        posting_columns = (
            to_binary_array(lengths_to_offsets(doc_freqs), values[order])
            for values in (doc_indices, counts)
        )
        yield [
            np.full(len(terms), block_id),
            terms,
            doc_freqs,
            *posting_columns,
            nulls,
            nulls,
        ]


def build_index(
    documents: DataFrame, wanted: BloomFilter | None = None
) -> InvertedIndex:
    """Build a full-text index, optionally restricted to the term hashes in a Bloom filter.

    Text is split on ASCII whitespace and punctuation, and A to Z are lowercased. Null text has no
    terms. Each row is a separate document, even if its ``doc_id`` is null or duplicated.
    """
    shared_filter = share(documents.sparkSession, wanted)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        block = _Block()
        for texts, doc_ids in iter_text_slices(batches):
            block.add(texts, doc_ids, shared_filter.value)
            if block.documents >= _BLOCK_DOCUMENTS or block.postings >= _BLOCK_POSTINGS:
                yield from block.rows(next(block_ids))
                block = _Block()
        if block.documents:
            yield from block.rows(next(block_ids))

    texts = documents.select(utf8().alias("text"), documents["doc_id"].cast("long"))
    blocks = materialize(map_batches(texts, _SCHEMA, build_blocks), "postings")
    totals = summarize(
        blocks.where("term IS NULL"),
        [],
        documents="coalesce(sum(documents), 0)",
        length="coalesce(sum(aggregate(lengths, 0L, (sum, length) -> sum + length)), 0)",
    )
    return InvertedIndex(blocks, *totals.first())
