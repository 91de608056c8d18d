"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

Tokens are lowercased words plus one end-of-text marker per text, identified by their 64-bit hashes.
Exact token counts are stored in a Spark table. The most frequent tokens (the head), which are also
the only hot keys, are broadcast; the rest (the tail) are looked up with a join.

The weights grow with the corpus, so they are also stored in a Spark table, in shards of at most
64 MB. Instead of broadcasting the weights, packets of token records are shuffled to the shards,
once for training and once for scoring, and a task holds one shard at a time. See ``token_records``
for how records are routed to shards, and ``maxent`` for the model and its updates.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from afterbell.functions.sql import summarize
from afterbell.llm.arrays import lengths_to_offsets, lengths_to_run_ids
from afterbell.llm.batches import to_list_array, map_batches, share, iter_text_slices
from afterbell.llm.columns import utf8
from afterbell.llm.maxent import (
    BRANCHES,
    CONTEXT_LENGTH,
    HASH_MULTIPLIER,
    ClassTree,
    MaxentShard,
)
from afterbell.llm.token_records import (
    NUM_CODES,
    Lexicon,
    iter_groups,
    pack_matrix,
    find_run_starts,
    hash_tokens,
    unpack_matrix,
)
from afterbell.session import shuffle_partitions
from afterbell.sources.scratch import materialize, checkpoint_and_release_shuffle

_COUNT_BLOCK_TOKENS = 1 << 22
# Approximate number of tokens per block of texts. Each block sends one packet to each shard.
_BLOCK_TOKENS = 1 << 20
# Shards are stored in half precision, with this many weight rows per table row.
_STORED, _STORED_ROWS = np.dtype("<f2"), 1 << 12
# A shard that would score more bytes of text than this is replicated across additional tasks.
_BYTES_PER_COPY = 1 << 28

# Weight rows scale linearly with the token count, so the hash collision rate does not grow with the
# corpus. A small corpus repeats few contexts, so it gets extra rows by the count's square root.
_TOKENS_PER_ROW = 16
_ROWS_PER_ROOT = 512
_MIN_WEIGHT_ROWS = 1 << 17
_LEAST_SHARD_BITS, _MOST_SHARD_BITS = 16, 20

# Row kinds, in the order a scoring task reads them. A block's directory holds its partial scores.
_WEIGHTS, _RECORDS, _DIRECTORY = range(3)
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, tail array<long>"
)


def weight_rows_for(tokens: int) -> int:
    """Return the number of weight rows for the given training token count."""
    return max(
        _MIN_WEIGHT_ROWS,
        _ROWS_PER_ROOT * math.isqrt(tokens),
        -(-tokens // _TOKENS_PER_ROW),
    )


def shard_bits_for(rows: int) -> int:
    """Return log2 of the rows per shard. Shard size grows with the shard count, up to a cap."""
    return min(max(rows.bit_length() // 2 + 5, _LEAST_SHARD_BITS), _MOST_SHARD_BITS)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows lazily, so that only one packet of a batch is copied at a time."""
    for batch in batches:
        yield from (tuple(cell.as_py() for cell in row) for row in zip(*batch.columns))


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[list[tuple]]:
    """Yield blocks of whole texts, each a list of ``(tokens, lengths, *other_columns)`` slices."""
    block, num_tokens = [], 0
    for texts, *other_columns in iter_text_slices(batches):
        block.append((*hash_tokens(texts), *other_columns))
        if (num_tokens := num_tokens + len(block[-1][0])) >= size:
            yield block
            block, num_tokens = [], 0
    if block:
        yield block


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for block in _iter_token_blocks(batches, _COUNT_BLOCK_TOKENS):
        yield np.unique(
            np.concatenate([tokens for tokens, _ in block]), return_counts=True
        )


def _max_tail_count(counts: DataFrame, head_size: int) -> int:
    """Return the smallest count that at most ``head_size`` tokens exceed.

    Only the distinct counts are sorted, and N tokens have fewer than ``sqrt(2 * N)`` of them.
    """
    histogram = summarize(counts, ["n"], tokens="count(*)")
    ranked = histogram.selectExpr("n", "sum(tokens) OVER (ORDER BY n DESC) AS rank")
    return ranked.where(col("rank") > head_size).agg(F.max("n")).first()[0] or 0


def _rare_masses(
    counts: DataFrame, shortlist: np.ndarray, shortlist_masses: np.ndarray, classes: int
) -> np.ndarray:
    """Sum add-one smoothed counts outside the shortlist by class, plus 1 for an unseen token."""
    with_leaf = counts.withColumn("leaf", pmod("token", lit(classes)))
    leaf_sums = summarize(with_leaf, ["leaf"], mass="sum(n + 1)").toArrow()
    totals = np.ones(classes, np.int64)
    totals[leaf_sums["leaf"].to_numpy()] += leaf_sums["mass"].to_numpy()
    np.subtract.at(totals, shortlist % classes, shortlist_masses)
    return totals


def _approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort by the leading key bits that fit beside the index. Much faster than ``np.argsort``."""
    index_bits = len(keys).bit_length()
    dropped_bits = max(0, int(keys.max()).bit_length() + index_bits - 64)
    packed = keys >> dropped_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    return (np.sort(packed) & (1 << index_bits) - 1).view(np.int64)


def _build_training_packets(
    shared: Broadcast, steps: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Build one packet of deduplicated records and their counts per block, shard and step."""
    lexicon = shared.value

    def build_keyed_records(
        tokens: np.ndarray, lengths: np.ndarray, text_steps: pa.Array
    ) -> tuple:
        records, _ = lexicon.records(tokens, lengths)
        group_ids = lexicon.shards_of(records) * steps + np.repeat(
            text_steps.to_numpy(), lengths
        )
        # This sort key makes duplicates adjacent and clusters by previous word for compression.
        record_hashes = (
            (records[0] * HASH_MULTIPLIER + records[2]) * HASH_MULTIPLIER + records[3]
        ) * HASH_MULTIPLIER >> 50
        return (
            records,
            (group_ids.view(np.uint64) * NUM_CODES + records[1]) << 14 | record_hashes,
        )

    for block in _iter_token_blocks(batches, _BLOCK_TOKENS):
        records, sort_keys = map(
            np.hstack, zip(*(build_keyed_records(*text_slice) for text_slice in block))
        )
        order = _approximate_argsort(sort_keys)
        records, group_ids = (
            records.take(order, axis=1),
            (sort_keys[order] >> 14) // NUM_CODES,
        )
        run_starts = find_run_starts(group_ids, *records)
        run_lengths = np.diff(run_starts, append=len(group_ids)).astype(np.uint32)
        groups = iter_groups(
            group_ids[run_starts],
            np.vstack([records.take(run_starts, axis=1), run_lengths]),
        )
        yield tuple(
            zip(
                *(
                    (*divmod(group_id, steps), group.shape[1], pack_matrix(group))
                    for group_id, group in groups
                )
            )
        )


def _train_shards(
    shared: Broadcast, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Train each shard on its packets in step order and yield its weights."""

    def unpack_packets(
        packets: Iterable[tuple], token_counts: list[int]
    ) -> Iterator[tuple]:
        for *_, size, packed in packets:
            counted_records = unpack_matrix(packed, CONTEXT_LENGTH + 2, size)
            token_counts.append(int(counted_records[-1].sum()))
            yield counted_records[:-1], counted_records[-1]

    for shard_id, shard_rows in groupby(_iter_rows(batches), itemgetter(0)):
        shard, token_counts = (
            MaxentShard(shared.value, np.zeros((1 << bits, BRANCHES), np.float32)),
            [],
        )
        for _, packets in groupby(shard_rows, itemgetter(1)):
            shard.take_step(unpack_packets(packets, token_counts))
        for offset in range(0, len(shard.weights), _STORED_ROWS):
            weight_bytes = (
                shard.weights[offset : offset + _STORED_ROWS].astype(_STORED).tobytes()
            )
            yield [shard_id], [sum(token_counts)], [offset], [weight_bytes]


def _build_scoring_packets(
    shared: Broadcast, log_total: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Build each block's directory and per-shard record packets, with delta-encoded text indices.

    The directory's partial scores treat tokens outside the head as unseen; ``tail`` lists them.
    """
    lexicon, replica_counts = shared.value

    def prepare_slice(
        tokens: np.ndarray, lengths: np.ndarray, doc_ids: pa.Array
    ) -> tuple:
        (records, ranks), text_starts = (
            lexicon.records(tokens, lengths),
            lengths_to_offsets(lengths)[:-1],
        )
        known_counts = np.add.reduceat(ranks >= 0, text_starts, dtype=np.int64)
        log_masses = np.add.reduceat(lexicon.log10_masses[ranks], text_starts)
        partial_scores = {
            "doc_id": doc_ids,
            "n_tokens": lengths,
            "n_known": known_counts,
            "base_score": log_masses - lengths * log_total,
            "score": log_masses
            - np.add.reduceat(lexicon.log10_leaf_masses[records[0]], text_starts),
            "tail": to_list_array(
                lengths_to_offsets(lengths - known_counts), tokens[ranks < 0]
            ),
        }
        return records, lexicon.shards_of(records), pa.record_batch(partial_scores)

    block_ids = count(TaskContext.get().partitionId() << 32)
    for block_id, block in zip(block_ids, _iter_token_blocks(batches, _BLOCK_TOKENS)):
        records, shard_ids, partial_scores = zip(
            *(prepare_slice(*text_slice) for text_slice in block)
        )
        directory = pa.concat_batches(partial_scores)
        shard_ids = np.concatenate(shard_ids)
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(lexicon.shards)), kind="stable"
        )
        text_indices = lengths_to_run_ids(directory["n_tokens"].to_numpy()).astype(
            np.uint32
        )
        sorted_records = np.vstack([np.hstack(records), text_indices]).take(
            order, axis=1
        )
        rows = [(-1, block_id, _DIRECTORY, block_id, 0, _serialize_batch(directory))]
        for shard_id, shard_records in iter_groups(shard_ids[order], sorted_records):
            shard_records[-1, 1:] = np.diff(shard_records[-1])
            replica_id = sum(divmod(block_id, 1 << 32)) % replica_counts.get(
                shard_id, 1
            )
            rows.append(
                (
                    shard_id,
                    replica_id,
                    _RECORDS,
                    block_id,
                    shard_records.shape[1],
                    pack_matrix(shard_records),
                )
            )
        yield tuple(zip(*rows))


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _score_shards(
    shared: Broadcast, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Sum each packet's log probabilities by text. Directory rows pass through."""
    for _, replica_rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
        weights = np.zeros((1 << bits, BRANCHES), _STORED)
        for kind, rows in groupby(replica_rows, itemgetter(2)):
            if kind == _WEIGHTS:
                weights.ravel()[:] = np.frombuffer(
                    b"".join(row[-1] for row in rows), _STORED
                )
            elif kind == _DIRECTORY:
                yield from (
                    ([block_id], [kind], [size], [data])
                    for *_, block_id, size, data in rows
                )
            else:
                yield from _score_packets(MaxentShard(shared.value, weights), rows)


def _score_packets(shard: MaxentShard, packets: Iterable[tuple]) -> Iterator[tuple]:
    for *_, block_id, size, packed in packets:
        records = unpack_matrix(packed, CONTEXT_LENGTH + 2, size)
        text_starts = find_run_starts(np.cumsum(records[-1]))
        log_prob_sums = np.add.reduceat(
            shard.log10_probabilities(records[:-1]), text_starts
        )
        result = np.stack(
            [records[-1, text_starts], log_prob_sums.astype(np.float32).view(np.uint32)]
        )
        yield [block_id], [_RECORDS], [len(text_starts)], [pack_matrix(result)]


def _sum_block_scores(answers: pa.Table) -> pa.Table:
    """Return the block's directory with every shard's log probabilities added to its scores."""
    directory, *shard_results = answers.sort_by([("kind", "descending")]).to_pylist()
    partial_scores = pa.ipc.open_stream(directory["data"]).read_all()
    scores = partial_scores["score"].to_numpy().copy()
    for result in shard_results:
        index_deltas, log_prob_sums = unpack_matrix(result["data"], 2, result["size"])
        scores[np.cumsum(index_deltas)] += log_prob_sums.view(np.float32)
    return partial_scores.set_column(
        partial_scores.column_names.index("score"), "score", pa.array(scores)
    )


def _repartition_and_sort(
    rows: DataFrame, num_groups: int, group_expr: str, *sort_cols: str
) -> DataFrame:
    """Repartition by group id and sort within partitions for streaming. The sort may spill."""
    num_partitions = max(num_groups, shuffle_partitions(rows.sparkSession))
    partitioned = rows.repartitionById(
        num_partitions, expr(f"int(pmod({group_expr}, {num_partitions}))")
    )
    return partitioned.sortWithinPartitions("shard", *sort_cols)


@dataclass(frozen=True)
class LanguageModel:
    """The training token counts, split into a head and a tail, and the trained weights.

    Each row of ``weights`` holds a chunk of a ``shard``'s weight rows in ``data``, starting at
    offset ``first``. ``load`` is the number of tokens that the shard was trained on.
    """

    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    tail_counts: DataFrame
    tree: ClassTree
    shard_bits: int
    weights: DataFrame

    def _score_without_tail(self, documents: DataFrame) -> DataFrame:
        spark = documents.sparkSession
        texts = documents.select(utf8().alias("text"), "doc_id")
        total_bytes = texts.agg(F.sum(length("text") + 1)).first()[0] or 0
        replicas_per_token = total_bytes / _BYTES_PER_COPY / max(self.train_tokens, 1)
        with_replica_counts = self.weights.selectExpr(
            "*", f"1 + floor(load * {replicas_per_token!r}D) AS copies"
        )
        # Collects at most one row per shard to the driver.
        replica_counts = dict(
            with_replica_counts.where("copies > 1 AND first = 0")
            .select("shard", "copies")
            .collect()
        )
        weights = with_replica_counts.selectExpr(
            "shard",
            "explode(sequence(0, copies - 1))",
            str(_WEIGHTS),
            "first",
            "0",
            "data",
        )

        # Sort deterministically so that a retried task splits its texts into the same blocks.
        sorted_texts = texts.sortWithinPartitions(xxhash64("doc_id"), "text")
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        packets = map_batches(
            sorted_texts,
            "shard int, copy long, kind int, place long, size int, data binary",
            partial(
                _build_scoring_packets,
                share(spark, (self.lexicon, replica_counts)),
                log_total,
            ),
        )
        num_groups = (
            self.lexicon.shards + sum(replica_counts.values()) - len(replica_counts)
        )
        group_expr = "bigint(shard) + hash(copy)"
        shard_results = map_batches(
            _repartition_and_sort(
                packets.union(weights), num_groups, group_expr, "copy", "kind", "place"
            ),
            "block long, kind int, size int, data binary",
            partial(_score_shards, share(spark, self.tree), self.shard_bits),
        )
        schema = (
            f"{texts.select('doc_id').schema.toNullable().toDDL()}, {_SCORE_SCHEMA}"
        )
        return shard_results.groupBy("block").applyInArrow(_sum_block_scores, schema)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row per document, with only its ``doc_id`` and these columns:

        * ``n_tokens``, the token count, and ``n_known``, how many of them were seen in training;
        * ``base_score``, the text's log10 probability under an add-one smoothed unigram model;
        * ``score``, its log10 probability under this model, and the corresponding ``perplexity``.

        Null text is treated as empty and has only the end-of-text marker. Rows with null or
        duplicate ids are preserved. Texts are never truncated, empty input gives empty output, and
        other columns are ignored regardless of their names.
        """
        with_row_id = self._score_without_tail(documents).withColumn(
            "row", monotonically_increasing_id()
        )
        partial_scores = materialize(with_row_id, "scores")
        tail_tokens = partial_scores.select("row", explode("tail").alias("token"))
        # In both scores, a tail token's probability is proportional to its count plus one.
        known_tail_tokens = tail_tokens.join(self.tail_counts, "token")
        tail_adjustments = summarize(
            known_tail_tokens, ["row"], known="count(*)", gain="sum(log10(n + 1))"
        )
        scores = partial_scores.join(tail_adjustments, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(known, 0) AS n_known",
            "base_score + coalesce(gain, 0) AS base_score",
            "score + coalesce(gain, 0) AS score",
        )
        return scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def train_language_model(
    documents: DataFrame,
    steps: int = 6,
    shortlist: int = 1 << 14,
    weight_rows: int | None = None,
    head_size: int = 1 << 18,
    rare_classes: int = 1 << 16,
    shard_bits: int | None = None,
) -> LanguageModel:
    """Train for one epoch over all documents, with ``steps`` gradient updates per shard.

    Documents are assigned to steps by a hash of their text, so the model does not depend on row
    order or partitioning. The ``shortlist`` most frequent tokens are predicted individually from
    their context, and the rest through up to ``rare_classes`` hashed classes. In contexts, the
    ``head_size`` most frequent tokens are encoded by rank, and the rest by 24 bits of their hash.

    The model has at least ``weight_rows`` rows of 16 weights. The default is ``weight_rows_for`` of
    the token count, with no upper limit. Each shard has ``2 ** shard_bits`` rows.

    Ties in token count are broken by hash. Duplicate rows are each counted. With no documents,
    every text gets probability 1, consistent with add-one smoothing.
    """
    if steps < 1 or not shortlist <= head_size < NUM_CODES:
        raise ValueError(
            "steps must be at least 1, and head_size from the shortlist to 2 ** 24"
        )
    spark = documents.sparkSession
    texts = documents.select(utf8().alias("text"))
    partial_counts = map_batches(texts, "token long, n long", _partial_counts)
    counts = materialize(
        summarize(partial_counts, ["token"], n="sum(n)"), "token-counts"
    )
    total_tokens, vocab_size = summarize(
        counts, [], total="coalesce(sum(n), 0)", n="count(*)"
    ).first()
    in_head = col("n") > _max_tail_count(counts, head_size)
    sort_keys = [("n", "descending"), ("token", "ascending")]
    head_table = counts.where(in_head).toArrow().sort_by(sort_keys)
    tail_counts = counts.where(~in_head)
    head_tokens = head_table["token"].to_numpy()
    head_counts = head_table["n"].to_numpy()

    shortlist_tokens = head_tokens[:shortlist]
    shortlist_masses = head_counts[:shortlist] + 1
    num_classes = max(1, min(rare_classes, vocab_size - len(shortlist_tokens)))
    leaf_masses = np.concatenate(
        [
            shortlist_masses,
            _rare_masses(counts, shortlist_tokens, shortlist_masses, num_classes),
        ]
    )
    weight_rows = weight_rows or weight_rows_for(total_tokens)
    shard_bits = shard_bits or shard_bits_for(weight_rows)
    num_shards = math.ceil(weight_rows / 2**shard_bits)
    tree = ClassTree(leaf_masses.tolist())
    lexicon = Lexicon(
        head_tokens,
        head_counts,
        leaf_masses,
        len(shortlist_tokens),
        num_shards,
        total_tokens,
    )

    # Sort so that each block spans few steps, keeping packets large, and duplicates share a block.
    with_hash = texts.selectExpr("text", "xxhash64(text) AS hash")
    with_step = with_hash.selectExpr("*", f"pmod(hash, {steps}) AS step")
    packets = map_batches(
        with_step.sortWithinPartitions("step", "hash").drop("hash"),
        "shard int, step int, size int, data binary",
        partial(_build_training_packets, share(spark, lexicon), steps),
    )
    weights = map_batches(
        _repartition_and_sort(packets, num_shards, "shard", "step"),
        "shard int, load long, first long, data binary",
        partial(_train_shards, share(spark, tree), shard_bits),
    )
    return LanguageModel(
        total_tokens,
        vocab_size,
        lexicon,
        tail_counts,
        tree,
        shard_bits,
        checkpoint_and_release_shuffle(weights),
    )
