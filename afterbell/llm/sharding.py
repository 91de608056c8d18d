"""Shard assignment by hierarchical weighted hashing, using only Spark SQL.

Shards are grouped into racks, and racks into regions. Each row is routed from the root using
CRUSH-style straw2 selection (Weil et al., 2006): at each level, every child gets a weighted score
from a hash of its name and the row's key, and the highest score is selected. Scores are independent
of each other, so reweighting only moves rows into or out of a subtree whose weight changed.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    expr,
    from_json,
    lit,
    ln,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from afterbell.functions.sql import unused_name
from afterbell.llm.columns import with_struct_fields
from afterbell.session import shuffle_partitions

LEVELS = ("region", "rack", "shard")

# Slots are numbered per hash bucket. Cap the total bucket count, as their offsets are broadcast.
_MAX_PIECES = 1 << 20


@dataclass(frozen=True)
class Shard:
    """A shard's location and relative weight. A shard with weight 0 receives no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0

    @property
    def path(self) -> tuple[str, ...]:
        """The node names from root to leaf. Each generation of a region is a separate subtree."""
        return f"{self.region}@{self.generation}", self.rack, str(self.number)


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal that Spark parses once at planning time, regardless of size."""
    return from_json(lit(json.dumps(value)), schema)


def _straw2_select(children: Column, key_hash: Column) -> Column:
    """Select a child with probability proportional to its weight and return its node index."""

    def score_child(child: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(key_hash, child["name"]), 11)
        return struct(
            (ln((bits + 1) / 2.0**53) / child["weight"]).alias("s"), child["node"]
        )

    return array_max(transform(children, score_child))["node"]


@dataclass(frozen=True)
class ShardTree:
    """A shard topology. Placement is deterministic and independent of the order of ``shards``."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("every shard needs a number of its own")

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of equal-weight shards numbered from 0, filling racks and regions in order."""
        racks = [number // shards_per_rack for number in range(num_shards)]
        locations = (
            (f"region{rack // racks_per_region}", f"rack{rack}") for rack in racks
        )
        return cls(
            tuple(Shard(number, *location) for number, location in enumerate(locations))
        )

    def grown(self, *new_shards: Shard) -> "ShardTree":
        """Return a tree with shards added. Rows move only to the new shards, in any location.

        Increasing an existing rack's weight would also move rows to its existing shards. New shards
        therefore form a new generation, whose subtrees are scored separately at the root.
        """
        generation = 1 + max(shard.generation for shard in self.shards)
        return ShardTree(
            (
                *self.shards,
                *(replace(shard, generation=generation) for shard in new_shards),
            )
        )

    def reweighted(self, weights: Mapping[int, float]) -> "ShardTree":
        """Return a tree with updated weights, given as a mapping from shard number to weight."""
        if unknown := weights.keys() - {shard.number for shard in self.shards}:
            raise ValueError(f"no such shards: {sorted(unknown)}")
        shards = (
            replace(shard, weight=weights.get(shard.number, shard.weight))
            for shard in self.shards
        )
        return ShardTree(tuple(shards))

    def place(self, key: Column | str) -> Column:
        """Return the ``region``, ``rack`` and ``shard`` for a key, as a struct.

        The key is cast to string, so an ID's placement does not depend on its data type. Null is
        treated as a regular key.
        """
        key_hash = xxhash64((col(key) if isinstance(key, str) else key).cast("string"))
        subtrees = [
            sorted(
                (shard for shard in self.shards if shard.weight), key=lambda s: s.path
            )
        ]
        node = lit(0)
        for depth in range(1, len(LEVELS) + 1):
            branches, subtrees = _expand_subtrees(subtrees, depth)
            schema = "array<array<struct<node: int, name: string, weight: double>>>"
            node = _straw2_select(_nested_literal(branches, schema)[node], key_hash)
        leaves = [
            dict(zip(LEVELS, (leaf.region, leaf.rack, leaf.number)))
            for (leaf,) in subtrees
        ]
        return _nested_literal(
            leaves, "array<struct<region: string, rack: string, shard: int>>"
        )[node]


def _expand_subtrees(
    subtrees: list[list[Shard]], depth: int
) -> tuple[list[list[dict]], list[list[Shard]]]:
    """Return each subtree's children, and the shards under each child ordered by node index."""
    branches, child_subtrees = [], []
    for shards in subtrees:
        children = defaultdict(list)
        for shard in shards:
            children["/".join(shard.path[:depth])].append(shard)
        branches.append(
            [
                {
                    "node": node,
                    "name": name,
                    "weight": math.fsum(member.weight for member in members),
                }
                for node, (name, members) in enumerate(
                    children.items(), len(child_subtrees)
                )
            ]
        )
        child_subtrees += children.values()
    return branches, child_subtrees


def _content_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return xxhash64(*(f"`{name.replace('`', '``')}`" for name in hashable_cols))


def assign_shards(
    df: DataFrame,
    tree: ShardTree,
    key: str = "doc_id",
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based index per shard.

    The shard depends only on the key and the tree; ``key="text"`` co-locates identical texts. Slots
    are ordered by a hash of ``order_by``, giving each shard a reproducible pseudorandom order. Hash
    ranges are numbered by separate tasks, so a skewed shard or key is never sorted in a single
    task. If many rows share an ID, add another column to ``order_by``.

    Rows with null or duplicate IDs are preserved and get adjacent slots, ordered by a hash of the
    other columns. Text passes through whether long, null or empty. Empty input gives empty output,
    and existing columns with an output column's name are overwritten. The input must be
    deterministic, because a first pass counts rows using only the key and ``order_by``.
    """
    sort_hash_col, bucket_col, offset_col = map(
        unused_name, ("lot", "piece", "first_slot")
    )
    num_buckets = min(
        shuffle_partitions(df.sparkSession), -(-_MAX_PIECES // len(tree.shards))
    )
    hashed = df.withColumn(
        sort_hash_col, shiftrightunsigned(xxhash64(lit("slot"), *order_by), 2)
    )
    assigned = with_struct_fields(hashed, tree.place(key), LEVELS).withColumn(
        bucket_col, expr(f"{sort_hash_col} DIV {-(-(1 << 62) // num_buckets)}")
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    bucket_counts = assigned.groupBy("shard", bucket_col).count()
    bucket_offsets = bucket_counts.select(
        "shard", bucket_col, (running_count - col("count")).alias(offset_col)
    )
    bucket_window = Window.partitionBy("shard", bucket_col).orderBy(
        sort_hash_col, _content_hash(assigned.drop(bucket_col))
    )
    return (
        assigned.join(broadcast(bucket_offsets), ["shard", bucket_col], "left")
        .withColumn("slot", col(offset_col) + row_number().over(bucket_window) - 1)
        .drop(sort_hash_col, bucket_col, offset_col)
    )


def find_moved_rows(
    df: DataFrame, old_tree: ShardTree, new_tree: ShardTree, key: str = "doc_id"
) -> DataFrame:
    """Return rows whose shard differs between two trees, with ``from_shard`` and ``to_shard``."""
    assignments = struct(
        old_tree.place(key)["shard"].alias("old"),
        new_tree.place(key)["shard"].alias("new"),
    )
    return with_struct_fields(df, assignments, ["from_shard", "to_shard"]).where(
        "from_shard != to_shard"
    )


def write_shards(sharded: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write rows in slot order to a new directory, partitioned as ``region=/rack=/shard=/part=``.

    Each part is one Parquet file, so slot ``s`` is row ``s % rows_per_part`` of a known file. An
    existing ``part`` column is overwritten.
    """
    partition_cols = [*LEVELS, "part"]
    parts = sharded.withColumn("part", expr(f"slot DIV {rows_per_part}"))
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_parts.write.partitionBy(*partition_cols).parquet(path)
