"""Encode texts as compact token records and route each record to a shard of the model weights.

Records are sharded by the preceding token, so all continuations of a word are trained on one shard.
To avoid skew, records that follow a frequent word are salted across several shards by the second
context word, and by the third if the second is also frequent. Routing depends only on the context,
never on the target token, so the model's probabilities still sum to one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from afterbell.llm.arrays import mix64, lengths_to_run_ids
from afterbell.llm.maxent import CODE_BITS, CONTEXT_LENGTH
from afterbell.llm.words import Vocabulary, split_lowercase_words

END_TOKEN = 0

# Head (most frequent) tokens are encoded by rank. All others are hashed into the remaining codes.
NUM_CODES = 1 << CODE_BITS
# Salt a word's records until no shard gets over 1 / PARTS_PER_SHARD of an average load from it.
PARTS_PER_SHARD = 4

# Minimum column count at which each row's two low byte planes are compressed as separate frames.
_MIN_PLANE_SIZE = 512


def hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit token hashes of all texts and the token count per text."""
    words = split_lowercase_words(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], END_TOKEN)
    return tokens, words.counts() + 1


class Lexicon:
    """The most frequent tokens by rank, which is all a task needs to build and route records.

    The top ``shortlist`` tokens each have their own leaf. Every other token is hashed into a
    rare-token class and gets a share of that leaf proportional to its add-one smoothed count.
    """

    def __init__(
        self,
        head: np.ndarray,
        head_counts: np.ndarray,
        leaf_masses: np.ndarray,
        shortlist: int,
        shards: int,
        total: int,
    ):
        self.head = Vocabulary(head)
        self.shortlist = shortlist
        self.shards = shards
        self.log10_leaf_masses = np.log10(leaf_masses)
        # The last entry of each array below is the fallback for tokens outside the head.
        counts = np.append(head_counts, 0)
        self.log10_masses = np.log10(counts + 1)
        self._spreads = (
            1 + counts * (PARTS_PER_SHARD * shards / max(total, 1))
        ).astype(np.uint64)

    def _codes(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        codes = ranks.astype(np.uint32)
        rare_idx = np.flatnonzero(ranks < 0)
        codes[rare_idx] = len(self.head) + tokens[rare_idx] % (
            NUM_CODES - len(self.head)
        )
        return codes

    def records(
        self, tokens: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token records and ranks (-1 if unranked), left-padding texts with end tokens."""
        ranks = self.head.numbers(tokens)
        end_token = np.array([END_TOKEN])
        positions = np.arange(len(tokens)) + CONTEXT_LENGTH * (
            lengths_to_run_ids(counts) + 1
        )
        padded = np.repeat(
            self._codes(end_token, self.head.numbers(end_token)), positions[-1] + 1
        )
        padded[positions] = self._codes(tokens, ranks)
        records = np.stack(
            [padded[positions - lag] for lag in range(CONTEXT_LENGTH + 1)]
        )
        rare_idx = np.flatnonzero(records[0] >= self.shortlist)
        num_rare_classes = len(self.log10_leaf_masses) - self.shortlist
        records[0, rare_idx] = self.shortlist + tokens[rare_idx] % num_rare_classes
        return records, ranks

    def shards_of(self, records: np.ndarray) -> np.ndarray:
        """Return the shard id of each record, based on its context."""
        offsets = mix64(records[CONTEXT_LENGTH] + np.uint64(1))
        for codes in records[CONTEXT_LENGTH - 1 : 0 : -1]:
            offsets = mix64(codes + np.uint64(1)) + offsets % self._spreads.take(
                codes, mode="clip"
            )
        return (offsets % self.shards).astype(np.int64)


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of 32-bit values by byte plane. Small ranks take under two bytes each."""
    planes = np.ascontiguousarray(matrix[:, :, None].view(np.uint8).transpose(2, 0, 1))
    frames = (
        [*planes[0], *planes[1], planes[2:]]
        if matrix.shape[1] >= _MIN_PLANE_SIZE
        else [planes]
    )
    return b"".join(map(pa.Codec("zstd", 1).compress, frames))


def unpack_matrix(packed: bytes, num_rows: int, num_cols: int) -> np.ndarray:
    """Decompress the output of ``pack_matrix`` into an unsigned matrix of the given shape."""
    planes = np.frombuffer(
        pa.decompress(packed, 4 * num_rows * num_cols, "zstd"), np.uint8
    )
    byte0, byte1, byte2, byte3 = planes.reshape(4, num_rows, num_cols).astype(np.uint32)
    return byte0 | byte1 << 8 | byte2 << 16 | byte3 << 24


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run in which all keys stay constant."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def iter_groups(
    group_ids: np.ndarray, matrix: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over (group id, matrix columns) pairs. ``group_ids`` must be sorted."""
    starts = find_run_starts(group_ids)
    return zip(group_ids[starts].tolist(), np.split(matrix, starts[1:], axis=1))
