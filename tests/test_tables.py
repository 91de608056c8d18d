"""Tests for table write operations and the rows and files each one affects."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from afterbell.schemas import BAR_KEY, BAR_KEY_SCHEMA
from afterbell.sources.scratch import materialize, scratch_path
from afterbell.sources.tables import (
    GRAINS,
    DatePartitionedTable,
    StockBucketedTable,
    Table,
)
from tests.builders import data_files, make_df, values

COLUMNS = BAR_KEY_SCHEMA | {"close_price": "double"}
MAY = date(2023, 5, 31)
JUNE_3 = date(2024, 6, 3)
JUNE_4 = date(2024, 6, 4)
STORED_ROWS = [
    ("a", MAY, 1.0),
    ("a", JUNE_3, 2.0),
    ("a", JUNE_4, 3.0),
    ("b", JUNE_3, 4.0),
]


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(
        spark, COLUMNS, [dict(zip(COLUMNS, record)) for record in records]
    )


@pytest.fixture(params=GRAINS)
def table(request, spark, tmp_path, rows):
    table = DatePartitionedTable(
        spark, tmp_path / "closes", COLUMNS, BAR_KEY, grain=request.param
    )
    table.replace(rows(*STORED_ROWS))
    return table


def read_rows(table):
    return values(table.read(), *COLUMNS)


def may_partition_files(table):
    return {path for path in data_files(table.path) if "=2023-" in str(path)}


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    table = Table(spark, tmp_path / "absent", COLUMNS, BAR_KEY)
    assert dict(table.read().dtypes) == COLUMNS
    assert read_rows(table) == []


def test_replace_dates_preserves_other_dates(table, rows):
    may_files_before = may_partition_files(table)
    table.replace_dates(rows(("c", JUNE_3, 9.0), ("c", MAY, 9.0)), [JUNE_3])
    assert read_rows(table) == [("a", MAY, 1.0), ("a", JUNE_4, 3.0), ("c", JUNE_3, 9.0)]
    assert may_partition_files(table) == may_files_before


def test_replace_dates_with_empty_input_deletes_those_dates(table, rows):
    table.replace_dates(rows(), [MAY, JUNE_3])
    assert read_rows(table) == [("a", JUNE_4, 3.0)]


def test_replace_overwrites_all_rows(table, rows):
    table.replace(rows(("z", JUNE_4, 0.0)))
    assert read_rows(table) == [("z", JUNE_4, 0.0)]


def test_read_and_replace_ignore_non_partition_directories(table, rows):
    unrelated_file = Path(table.path, "notes", "todo.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    table.replace(rows())
    assert read_rows(table) == []
    assert unrelated_file.read_text() == "keep"


def test_upsert_replaces_by_key(table, rows):
    may_files_before = may_partition_files(table)
    table.upsert(rows(("b", JUNE_3, 8.0), ("c", JUNE_3, 9.0)))
    assert read_rows(table) == [
        *STORED_ROWS[:3],
        ("b", JUNE_3, 8.0),
        ("c", JUNE_3, 9.0),
    ]
    assert may_partition_files(table) == may_files_before


def test_append_new_adds_each_key_once(table, rows):
    for _ in range(2):
        table.append_new(rows(("b", JUNE_3, 8.0), ("c", JUNE_3, 9.0)))
    assert read_rows(table) == [*STORED_ROWS, ("c", JUNE_3, 9.0)]


def test_read_range_prunes_partitions(table):
    june_df = table.read_range(JUNE_4, JUNE_4)
    assert values(june_df, "close_price") == [3.0]
    assert not any("=2023-" in path for path in june_df.inputFiles())


def test_existing_table_keeps_partition_grain(spark, table):
    for requested in GRAINS:
        assert (
            DatePartitionedTable(
                spark, table.path, COLUMNS, BAR_KEY, grain=requested
            ).grain
            == table.grain
        )


def test_replace_dates_rewrites_only_target_day_partition_by_default(warehouse, rows):
    table = warehouse.dated_table("closes", COLUMNS)
    table.replace(rows(*STORED_ROWS))
    files_before = data_files(table.path)
    table.replace_dates(rows(("c", JUNE_3, 9.0)), [JUNE_3])
    assert {path.parent.name for path in files_before ^ data_files(table.path)} == {
        f"day={JUNE_3}"
    }


def test_dates_returns_sorted_distinct_dates(table):
    assert table.dates() == [MAY, JUNE_3, JUNE_4]


def test_bucketed_upsert_rewrites_only_affected_buckets(spark, tmp_path, rows):
    StockBucketedTable(spark, tmp_path, COLUMNS, BAR_KEY, buckets=16).replace(
        rows(*STORED_ROWS)
    )
    table = StockBucketedTable(spark, tmp_path, COLUMNS, BAR_KEY)
    files_before = data_files(tmp_path)
    table.upsert(rows(("b", JUNE_3, 8.0)))
    assert table.buckets == 16
    assert read_rows(table) == [*STORED_ROWS[:3], ("b", JUNE_3, 8.0)]
    assert len(files_before & data_files(tmp_path)) == 1


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().selectExpr(
        *BAR_KEY, "IF(stock_id = 'b', raise_error('lost executor'), 0D) AS close_price"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost executor"):
        table.replace(failing_df)
    assert read_rows(table) == STORED_ROWS


def test_append_does_not_commit_orphaned_task_files(table, rows):
    (file,) = may_partition_files(table)
    orphan_dir = (
        Path(table.path) / "_temporary/0/task_1_0001_m_000000" / file.parent.name
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(file, orphan_dir / "part-killed.parquet")
    table.append(rows(("c", JUNE_3, 9.0)))
    assert read_rows(table) == [*STORED_ROWS, ("c", JUNE_3, 9.0)]


@pytest.mark.parametrize(
    "write",
    [
        DatePartitionedTable.upsert,
        DatePartitionedTable.append_new,
        DatePartitionedTable.append,
    ],
)
def test_next_write_recovers_partition_after_interrupted_swap(table, rows, write):
    (file,) = may_partition_files(table)
    staging_dir = Path(table.path, ".spark-staging-killed")
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    file.parent.rename(staging_dir / file.parent.name)
    write(table, rows(("c", MAY, 9.0)))
    assert read_rows(table) == [*STORED_ROWS, ("c", MAY, 9.0)]


def test_unpartitioned_upsert_merges_with_existing_rows(spark, tmp_path, rows):
    table = Table(spark, tmp_path / "latest", COLUMNS, ["stock_id"])
    table.upsert(rows(("a", MAY, 1.0), ("b", MAY, 2.0)))
    table.upsert(rows(("b", JUNE_3, 3.0)))
    assert read_rows(table) == [("a", MAY, 1.0), ("b", JUNE_3, 3.0)]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    materialized_df = materialize(rows(*STORED_ROWS), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert values(materialized_df, *COLUMNS) == STORED_ROWS


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
