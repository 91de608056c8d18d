"""Join helpers for a large side with skewed keys or mostly unmatched rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from afterbell.functions.sql import summarize, unused_name
from afterbell.session import shuffle_partitions

# Sample 1 in N rows to detect hot keys. This affects only the salting, never the join result.
_SAMPLING_FACTOR = 32
# Salting this many keys per task limits any unsalted key to a small fraction of a task's rows.
_HOT_KEYS_PER_TASK = 16
# Bloom filter size in 64-bit words. The false positive rate is 6% with a million keys.
_FILTER_WORDS = 1 << 18


def _find_hot_keys(
    hashed: DataFrame, key: str, num_salts_col: str, spread_by: str
) -> DataFrame:
    """Return the most frequent key hashes, each with a salt count based on its frequency."""
    tasks = shuffle_partitions(hashed.sparkSession)
    sampled = hashed.where(f"pmod(xxhash64({spread_by}), {_SAMPLING_FACTOR}) = 0")
    counts = (
        sampled.groupBy(key)
        .count()
        .where("count > 1")
        .coalesce(1 + tasks // _SAMPLING_FACTOR)
    )
    hot_keys = counts.orderBy(desc("count"), key).limit(_HOT_KEYS_PER_TASK * tasks)
    return hot_keys.selectExpr(key, f"least(count, {tasks}) AS {num_salts_col}")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot keys by a hash of ``spread_by``.

    Each hot key gets up to one salt per shuffle partition, and only its lookup rows are replicated.
    The hot key list is broadcast; its size is bounded by the partition count. Detecting hot keys
    requires a second pass over ``rows``, which must therefore be deterministic.
    """
    key, num_salts, salt = map(unused_name, ("key", "salts", "salt"))
    rows, lookup = (df.withColumn(key, xxhash64(*on)) for df in (rows, lookup))
    hot_keys = broadcast(_find_hot_keys(rows, key, num_salts, spread_by))
    salted = rows.join(hot_keys, key, "left").withColumn(
        salt, expr(f"pmod(hash({spread_by}), coalesce({num_salts}, 1))")
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        salt, expr(f"explode(sequence(0, coalesce({num_salts}, 1) - 1))")
    )
    return (
        salted.drop(key, num_salts)
        .join(replicated.drop(key, num_salts), [*on, salt], how)
        .drop(salt)
    )


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
    """Return rows whose key is in the lookup, plus some false positives, without shuffling them.

    Each key sets one bit in a broadcast Bloom filter of bounded size. The join key columns must
    have the same types on both sides.
    """
    word_col, bits_col = map(unused_name, ("word", "bits"))
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {_FILTER_WORDS}) AS {word_col}"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter = broadcast(
        summarize(lookup, [word_index], **{bits_col: f"bit_or({bit_mask})"})
    )
    joined = rows.selectExpr("*", word_index).join(bloom_filter, word_col)
    return joined.where(f"({bits_col} & {bit_mask}) != 0").drop(word_col, bits_col)
