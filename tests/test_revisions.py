"""Tests for row-level revisions: files written, read consistency and recovery from failed writes."""

import random
import shutil
from datetime import date, timedelta
from itertools import count

import pytest

from afterbell.schemas import BAR_KEY, BAR_KEY_SCHEMA
from afterbell.sources import revisions
from afterbell.sources.filesystem import Folder
from afterbell.sources.revisions import RevisedTable
from afterbell.sources.tables import Table
from tests.builders import data_files, make_df, read_parquet_rows, values

COLUMNS = BAR_KEY_SCHEMA | {"close_price": "double"}
MAY, JUNE_3, JUNE_4, JULY = (
    date(2024, 6, 3) + timedelta(days) for days in (-3, 0, 1, 28)
)
STORED_CLOSES = {
    (stock_id, day): 1.0 for stock_id in "abcdefgh" for day in (MAY, JUNE_3, JUNE_4)
}


@pytest.fixture(scope="module")
def rows(spark):
    def make_closes_df(closes):
        return make_df(
            spark, COLUMNS, [dict(zip(COLUMNS, (*key, closes[key]))) for key in closes]
        )

    return make_closes_df


def create_table(spark, rows, path, grain="day"):
    table = RevisedTable(spark, path, COLUMNS, BAR_KEY, grain)
    table.replace(rows(STORED_CLOSES))
    return table


@pytest.fixture
def table(spark, rows, tmp_path):
    return create_table(spark, rows, tmp_path / "the closes")


def collect_closes(rows):
    records = values(rows, *COLUMNS)
    closes = {(stock_id, day): close for stock_id, day, close in records}
    assert len(closes) == len(records)
    return closes


def drop_keys(closes, *keys):
    return {key: close for key, close in closes.items() if key not in keys}


def test_upsert_writes_only_changed_rows_and_preserves_existing_files(table, rows):
    files_before = data_files(table.path)
    updates = {("a", MAY): 2.0, ("z", JUNE_3): 3.0}
    table.upsert(rows(updates), removed=rows({("b", JUNE_4): None}))
    assert collect_closes(table.read()) == drop_keys(
        STORED_CLOSES | updates, ("b", JUNE_4)
    )
    assert files_before < data_files(table.path)
    written_rows = read_parquet_rows(
        data_files(table.path) - files_before, "stock_id", "deleted"
    )
    assert written_rows == [("a", False), ("b", True), ("z", False)]
    assert values(
        table.changes(), "stock_id", "old.close_price", "new.close_price"
    ) == [
        ("a", 1.0, 2.0),
        ("b", 1.0, None),
        ("z", None, 3.0),
    ]


def test_changes_read_only_requested_columns(table, rows, capsys):
    table.upsert(rows({("a", MAY): 2.0}), removed=rows({("b", JUNE_4): None}))
    changes = table.changes("trade_date")
    assert values(changes, "stock_id", "new.trade_date") == [("a", MAY), ("b", None)]
    changes.explain("formatted")
    assert "close_price" not in capsys.readouterr().out


def test_noop_upsert_creates_no_revision(table, rows):
    files_before = data_files(table.path)
    table.upsert(rows({}), removed=rows({("a", JULY): None}))
    assert table.compact(0) == [] and table.changes().isEmpty()
    assert data_files(table.path) == files_before and not table.deltas.exists()


def test_new_partition_is_written_to_base_and_read_without_join(table, rows):
    table.upsert(rows({("a", MAY): 2.0, ("a", JULY): 3.0}))
    july_df = table.read_range(JULY)
    assert collect_closes(july_df) == {("a", JULY): 3.0} and table.dates() == [
        MAY,
        JUNE_3,
        JUNE_4,
        JULY,
    ]
    assert not any("_revisions" in path for path in july_df.inputFiles())
    assert collect_closes(table.read_dates([MAY]))["a", MAY] == 2.0


def test_read_snapshot_is_isolated_from_later_upserts(table, rows):
    table.upsert(rows({("a", MAY): 2.0}))
    snapshot = table.read().persist()
    table.upsert(rows({("a", MAY): 3.0}))
    assert (
        collect_closes(snapshot)["a", MAY],
        collect_closes(table.read())["a", MAY],
    ) == (2.0, 3.0)
    snapshot.unpersist()


def test_compaction_rewrites_only_partitions_with_high_delta_ratio(table, rows):
    updates = {("a", JUNE_3): 2.0, ("b", JUNE_3): 2.0, ("a", JUNE_4): 2.0}
    base_files = data_files(table.path)
    table.upsert(rows(updates))
    assert table.compact() == [JUNE_3]
    assert {path.parent.name for path in base_files - data_files(table.path)} == {
        f"day={JUNE_3}"
    }
    assert values(table.backlog(), "folder", "base_rows", "delta_rows") == [
        (JUNE_4, 8, 1)
    ]
    assert collect_closes(table.read()) == STORED_CLOSES | updates


def test_compaction_merges_small_revision_files(table, rows, monkeypatch):
    monkeypatch.setattr(revisions, "MOST_REVISIONS", 2)
    base_files = data_files(table.path)
    for close in (2.0, 3.0, 4.0):
        table.upsert(rows({("a", MAY): close}), removed=rows({("b", MAY): None}))
    assert table.compact(share=1) == []
    (merged_file,) = data_files(table.path) - base_files
    assert read_parquet_rows({merged_file}, "stock_id", "close_price") == [
        ("a", 4.0),
        ("b", None),
    ]
    table.upsert(rows({("a", MAY): 5.0}))
    assert collect_closes(table.read()) == drop_keys(
        STORED_CLOSES | {("a", MAY): 5.0}, ("b", MAY)
    )


@pytest.mark.parametrize("grain", ["day", "month"])
def test_mixed_write_sequence_matches_reference_dict(spark, rows, tmp_path, grain):
    table, expected = create_table(spark, rows, tmp_path, grain), dict(STORED_CLOSES)
    keys = [*STORED_CLOSES, *((stock_id, JULY) for stock_id in "abc")]
    rng = random.Random(3)
    operations = "upsert upsert append upsert dates upsert compact append upsert whole upsert".split()
    for close, operation in enumerate(operations, 2):
        updates = dict.fromkeys(rng.sample(keys, 12), float(close))
        if operation == "upsert":
            deletes = drop_keys(dict.fromkeys(rng.sample(keys, 12)), *updates)
            table.upsert(rows(updates), rows(deletes))
            expected = drop_keys(expected | updates, *deletes)
        elif operation == "append":
            table.append(rows(drop_keys(updates, *expected)))
            expected = updates | expected
        elif operation == "dates":
            table.replace_dates(table.read().where("stock_id < 'e'"), [MAY, JUNE_3])
            expected = {
                key: expected[key]
                for key in expected
                if key[0] < "e" or key[1] > JUNE_3
            }
        elif operation == "whole":
            table.replace(rows(expected := updates))
        else:
            table.compact()
        assert collect_closes(table.read()) == expected, operation


WRITE_OPERATIONS = {
    "upsert": lambda table, df: table.upsert(df, table.read().where("stock_id = 'c'")),
    "replace_dates": lambda table, df: table.replace_dates(df, [MAY, JUNE_3]),
    "compact": lambda table, df: table.compact(0),
}


@pytest.mark.parametrize("write", WRITE_OPERATIONS)
def test_writes_are_atomic_on_failure_at_any_step(
    spark, table, rows, monkeypatch, write
):
    table.upsert(
        rows({("a", MAY): 2.0, ("z", JUNE_3): 2.0}), rows({("b", JUNE_3): None})
    )
    updates_df = rows({("a", MAY): 9.0, ("b", JUNE_3): 9.0})
    old_rows = collect_closes(table.read())

    def copy_table(suffix):
        return RevisedTable(
            spark, shutil.copytree(table.path, table.path + suffix), COLUMNS, BAR_KEY
        )

    def inject_failure(method, steps_left):
        return lambda *args: method(*args) if next(steps_left, 0) else 1 / 0

    WRITE_OPERATIONS[write](reference_table := copy_table(" whole"), updates_df)
    new_rows = collect_closes(reference_table.read())
    for allowed_steps in count():
        interrupted_table, steps_left = copy_table(f" {allowed_steps}"), iter(
            [1] * allowed_steps
        )
        with monkeypatch.context() as patch:
            for cls, method_name in ((Table, "_writer"), (Folder, "move_to")):
                patch.setattr(
                    cls,
                    method_name,
                    inject_failure(getattr(cls, method_name), steps_left),
                )
            try:
                WRITE_OPERATIONS[write](interrupted_table, updates_df)
                break
            except ZeroDivisionError:
                assert collect_closes(interrupted_table.read()) in (old_rows, new_rows)
        WRITE_OPERATIONS[write](interrupted_table, updates_df)
        assert collect_closes(interrupted_table.read()) == new_rows
    assert allowed_steps >= 2


def test_later_upsert_does_not_commit_failed_revision(table, rows, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_to", lambda *_: 1 / 0)
        table.upsert(rows({("a", MAY): 2.0}))
    table.upsert(rows({("b", MAY): 3.0}))
    assert collect_closes(table.read()) == STORED_CLOSES | {("b", MAY): 3.0}
    table.compact(0)
    assert collect_closes(table.base.read()) == STORED_CLOSES | {("b", MAY): 3.0}
