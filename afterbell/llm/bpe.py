"""Byte-level BPE encoding and decoding from a published rank file, compatible with tiktoken.

Merges are ordered by a bucket queue indexed by a hierarchical bitmap. Encoding a pre-token takes
near-linear time, even for a megabyte of one repeated letter, where rescanning for the best pair
would be quadratic. Texts are encoded within their partitions, without a shuffle.
"""

import base64
from array import array
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from afterbell.llm.arrays import lengths_to_offsets
from afterbell.llm.batches import with_text_columns, to_list_array, share
from afterbell.llm.columns import utf8

# The pre-tokenization pattern that the GPT-2 family of vocabularies was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points assigned as letters or digits after Unicode 16. The regex package recognizes them, but
# tiktoken treats them as symbols when splitting text.
_NEWER_LETTERS = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D "
    "107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F "
    "12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA "
    "18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 "
    "1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED "
    "1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
_NEWER_RANGES = [
    [int(end, 16) for end in span.split("-")] for span in _NEWER_LETTERS.split()
]
_SYMBOL = "\ufffd"

_MAX_CACHED_PIECES = 340_000
_MAX_CACHED_PIECE_LENGTH = 32


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line has a base64 token and its rank (the token id)."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class RankQueue:
    """A priority queue with one bucket of positions per merge rank, indexed by a two-level bitmap.

    Each leaf flags the non-empty buckets among 256 ranks, and the summary has one bit per leaf.
    Lower ranks map to higher bits, so two find-first-set operations give the lowest rank.
    """

    __slots__ = ("_buckets", "_leaves", "_summary", "_leaf_bits", "_summary_bits")

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[int]] = {}
        self._leaves = [0] * ((num_ranks >> 8) + 1)
        self._summary = 0
        self._leaf_bits = [1 << bit for bit in reversed(range(256))]
        self._summary_bits = [1 << bit for bit in reversed(range(len(self._leaves)))]

    def push(self, rank: int, position: int) -> None:
        """Add a position to the bucket for ``rank``."""
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
        else:
            self._buckets[rank], leaf = [position], rank >> 8
            self._leaves[leaf] |= self._leaf_bits[rank & 255]
            self._summary |= self._summary_bits[leaf]

    def drain(self, current_ranks: list[int | None]) -> Iterator[int]:
        """Pop and yield positions, ordered by rank and then position. Pushing meanwhile is allowed.

        Stale entries, whose rank no longer matches ``current_ranks``, are skipped.
        """
        buckets = self._buckets
        leaves = self._leaves
        leaf_count = len(self._leaves)
        while self._summary:
            leaf = leaf_count - self._summary.bit_length()
            bit = 256 - leaves[leaf].bit_length()
            bucket = buckets[rank := leaf * 256 + bit]
            position = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[leaf] = remaining_bits = leaves[leaf] - self._leaf_bits[bit]
                if not remaining_bits:
                    self._summary -= self._summary_bits[leaf]
            if current_ranks[position] == rank:
                yield position


def merge_bytes(piece: bytes, ranks: dict[bytes, int], queue: RankQueue) -> list[int]:
    """Encode a pre-token as ids by merging adjacent pairs, lowest rank first, then leftmost first.

    The parts form a linked list indexed by start offset. Queue entries are deleted lazily: an
    entry is skipped as stale if the rank of the pair at its position has changed.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    get_rank = ranks.get
    push = queue.push
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    pair_ranks: list[int | None] = [None] * size
    for left in range(size - 1):
        pair_ranks[left] = rank = get_rank(piece[left : left + 2])
        if rank is not None:
            push(rank, left)

    for left in queue.drain(pair_ranks):
        right = next_start[left]
        next_start[left] = end = next_start[right]
        prev_start[end], pair_ranks[right] = left, None
        pair_ranks[left] = new_rank = (
            get_rank(piece[left : next_start[end]]) if end < size else None
        )
        if new_rank is not None:
            push(new_rank, left)
        if left:
            prev = prev_start[left]
            pair_ranks[prev] = new_rank = get_rank(piece[prev:end])
            if new_rank is not None:
                push(new_rank, prev)

    ids, left = [], 0
    while left < size:
        ids.append(ranks[piece[left : next_start[left]]])
        left = next_start[left]
    return ids


class _PieceCache(dict):
    """A bounded cache from pre-tokens to packed token ids. Only short pre-tokens are stored."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)

    def __missing__(self, piece: str) -> bytes:
        packed = array(
            "I", merge_bytes(piece.encode(), self._ranks, self._queue)
        ).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                # Frequent pieces tend to be cached early, so evict the newest entries.
                for _ in range(_MAX_CACHED_PIECES // 8):
                    self.popitem()
            self[piece] = packed
        return packed


class BytePairCodec:
    """A BPE codec for a vocabulary and split pattern. Special tokens are treated as plain text."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        newer_ranges = (range(span[0], span[-1] + 1) for span in _NEWER_RANGES)
        self._as_symbols = dict.fromkeys(chain.from_iterable(newer_ranges), _SYMBOL)
        self._newer_starts = {
            chr(code_point).encode()[:2] for code_point in self._as_symbols
        }
        self._pieces = _PieceCache(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
        )

    def _split(self, data: bytes) -> list[str]:
        """Split a text into pre-tokens. A lead-byte check rules out newer letters in most texts."""
        text = data.decode(errors="replace")
        if not any(
            prefix[0] in data and prefix in data for prefix in self._newer_starts
        ):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(
            text.translate(self._as_symbols), concurrent=False
        )
        return [text[match.start() : match.end()] for match in matches]

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encode_piece = self._pieces.__getitem__
        packed = [b"".join(map(encode_piece, self._split(text))) for text in texts]
        counts = np.array([len(buffer) // 4 for buffer in packed], np.int64)
        return np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(counts)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode id lists to bytes. A null or unknown id gives null; a null list gives ``b""``."""
        ids = token_ids.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        return pc.binary_join(to_list_array(lengths_to_offsets(counts), tokens), b"")


def encode_texts(
    documents: DataFrame,
    codec: BytePairCodec,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's text, adding ``n_tokens`` and ``token_ids`` columns.

    The ids are an array or, with ``packed``, a binary value of little-endian unsigned 32-bit
    integers, the format that trainers read. ``round_trip`` also adds ``decoded``, the bytes that
    the ids decode to. Null texts produce no tokens, invalid UTF-8 is replaced with U+FFFD, and
    duplicate rows are preserved. Texts are never truncated, and empty input gives empty output.
    Output columns replace existing columns of the same name; other columns pass through.
    """
    broadcast_codec = share(documents.sparkSession, codec)

    def encode(texts: list[bytes]) -> list:
        ids, offsets = broadcast_codec.value.encode(texts)
        id_lists = to_list_array(offsets, ids)
        columns = [np.diff(offsets), id_lists]
        if packed:
            columns[1] = [
                row_ids.tobytes()
                for row_ids in np.split(ids.astype("<u4"), offsets[1:])[:-1]
            ]
        return (
            [*columns, broadcast_codec.value.decode(id_lists)]
            if round_trip
            else columns
        )

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return with_text_columns(
        documents, schema + (", decoded binary" if round_trip else ""), encode, utf8()
    )


def decode_tokens(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``decoded`` column by applying ``BytePairCodec.decode`` to the ``token_ids`` arrays."""
    broadcast_codec = share(df.sparkSession, codec)

    def decode(token_ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(token_ids)

    return df.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))
