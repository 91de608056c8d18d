"""Test shard assignment against a reference tree traversal, and row movement on rebalancing."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit, spark_partition_id

from afterbell.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    find_moved_rows,
    write_shards,
)
from tests.llm.texts import documents, sort_rows, edge_case_documents

UNBALANCED_TREE = ShardTree(
    (
        Shard(7, "east", "a", 3.0),
        Shard(0, "east", "a", 0.5),
        Shard(1, "east", "b"),
        Shard(2, "east", "b", 0.0),
        Shard(3, "wést \"'", "a", 2.0),
        Shard(4, "closed", "a", 0.0),
    )
).grown(Shard(9, "east", "a", 1.5))


def locate_shard(tree, key):
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)
    shards = [shard for shard in tree.shards if shard.weight]
    for depth in (1, 2, 3):
        scores = {}
        for path in {shard.path[:depth] for shard in shards}:
            draw = (xxhash.xxh64_intdigest("/".join(path).encode(), seed) >> 11) + 1
            weight = sum(shard.weight for shard in shards if shard.path[:depth] == path)
            scores[path] = math.log(draw / 2**53) / weight
        shards = [
            shard
            for shard in shards
            if shard.path[:depth] == max(scores, key=scores.get)
        ]
    return shards[0].region, shards[0].rack, shards[0].number


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(40_000).toDF("doc_id")


def count_shard_moves(df, old_tree, new_tree):
    counts = (
        find_moved_rows(df, old_tree, new_tree)
        .groupBy("from_shard", "to_shard")
        .count()
        .collect()
    )
    return {(source, target): count for source, target, count in counts}


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize(
    "tree", [ShardTree.regular(1), ShardTree.regular(16), UNBALANCED_TREE]
)
def test_shard_assignment_matches_reference_on_edge_cases(spark, tree):
    input_rows = [*((n**3, "copy") for n in range(-100, 200)), *edge_case_documents()]
    corpus = documents(spark, input_rows).withColumns(
        {"SHARD": create_map(), "slot": lit("old")}
    )
    rows = assign_shards(corpus.withColumn("tags", create_map()), tree).collect()
    assert sort_rows(
        (row.doc_id, row.text, row.region, row.rack, row.shard) for row in rows
    ) == (
        sort_rows(
            (doc_id, text, *locate_shard(tree, doc_id)) for doc_id, text in input_rows
        )
    )
    assert {row["passed.on"] for row in rows} == {"extra"}
    assert_contiguous_slots(rows)


def test_slots_are_independent_of_row_order_and_partitioning(spark):
    input_rows = [*((n, None) for n in range(300)), *edge_case_documents()]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    baseline, reordered = (
        assign_shards(corpus, UNBALANCED_TREE)
        .select("doc_id", "text", "shard", "slot")
        .collect()
        for corpus in (
            documents(spark, input_rows),
            documents(session, input_rows[::-1]).coalesce(1),
        )
    )
    assert sort_rows(baseline) == sort_rows(reordered)


def test_shard_sizes_are_proportional_to_weights(ids):
    sizes = dict(assign_shards(ids, UNBALANCED_TREE).groupBy("shard").count().collect())
    expected = {
        shard.number: 40_000 * shard.weight / 8
        for shard in UNBALANCED_TREE.shards
        if shard.weight
    }
    assert sizes == pytest.approx(expected, rel=0.06)


@pytest.mark.parametrize(
    "place", [("region0", "rack1"), ("region1", "new"), ("new", "new")]
)
def test_adding_shard_moves_only_its_share_of_rows(ids, place):
    tree = ShardTree.regular(16)
    moves = count_shard_moves(ids, tree, tree.grown(Shard(16, *place)))
    assert moves.keys() == {(source, 16) for source in range(16)}
    assert sum(moves.values()) == pytest.approx(40_000 / 17, rel=0.06)


def test_shifting_weight_within_subtree_moves_rows_only_within_it(ids):
    tree = ShardTree.regular(16)
    rack_moves = count_shard_moves(ids, tree, tree.reweighted({0: 0.0, 1: 2.0}))
    assert {shard for pair in rack_moves for shard in pair} == {0, 1, 2, 3}
    assert all(source == 0 or target == 1 for source, target in rack_moves)
    region_moves = count_shard_moves(ids, tree, tree.reweighted({0: 0.5, 7: 1.5}))
    assert {shard for pair in region_moves for shard in pair} == set(range(8))


def test_reducing_shard_weight_moves_no_rows_from_unchanged_regions(ids):
    tree = ShardTree.regular(24)
    assert {
        source for source, _ in count_shard_moves(ids, tree, tree.reweighted({9: 0.25}))
    } <= {*range(8, 16)}


def test_skewed_key_stays_in_one_shard_but_spans_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    text_expr = "IF(id < 2000, 'x', string(id)) AS text"
    corpus = session.range(3000).selectExpr("id AS doc_id", text_expr)
    sharded_df = assign_shards(corpus, ShardTree.regular(16), key="text")
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.shard for row in rows if row.text == "x"}) == 1
    assert max(Counter(row.task for row in rows if row.text == "x").values()) < 1100
    assert_contiguous_slots(rows)


def test_slot_maps_to_part_file_and_row_offset(spark, tmp_path):
    sharded_df = assign_shards(spark.range(100).toDF("doc_id"), ShardTree.regular(2))
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_part=20)
    for row in sharded_df.collect():
        partition_dir = (
            f"region=region0/rack=rack0/shard={row.shard}/part={row.slot // 20}"
        )
        (file,) = (tmp_path / "shards" / partition_dir).glob("*.parquet")
        assert (
            pq.ParquetFile(file).read()["doc_id"][row.slot % 20].as_py() == row.doc_id
        )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), UNBALANCED_TREE).collect() == []


@pytest.mark.parametrize(
    "weights", [{0: -1.0}, {0: math.nan}, {0: 0.0, 1: 0.0}, {2: 1.0}]
)
def test_rejects_invalid_layouts(weights):
    with pytest.raises(ValueError):
        ShardTree.regular(2).reweighted(weights)
    with pytest.raises(ValueError):
        ShardTree.regular(2).grown(Shard(1, "west", "a"))
