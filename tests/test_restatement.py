"""Tests that stored indicators stay consistent as bars change and that rejected rows are logged."""

import math
import re
import shutil
from datetime import timedelta

import pytest

from afterbell.cli import main
from afterbell.operators.indicators import compute_indicator_rows
from afterbell.operators.securities import build_pushdown_filter
from afterbell.plans import maintenance
from afterbell.schemas import BAR_KEY, CORRECTIONS, FEED_FILES
from afterbell.sources.tables import DatePartitionedTable
from afterbell.sources.warehouse import Warehouse
from tests.builders import (
    RUN_DATE,
    make_bar,
    make_correction,
    make_csv_file,
    make_csv_line,
    data_files,
    make_df,
    assign_ids,
    read_parquet_rows,
    security,
    values,
    weekdays,
    write_export,
)
from tests.comparison import assert_same_rows

DAYS = weekdays(21)
MONDAY = RUN_DATE + timedelta(3)
CORRUPTED_DAY = DAYS[-3]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    bars = [
        make_bar(stock_id, day, 100.0) for stock_id in ("0050", "1101") for day in DAYS
    ]
    bars[-3] |= {"close_price": 1000.0}
    bars += [
        make_bar("old", RUN_DATE - timedelta(days_ago), 10.0 + days_ago)
        for days_ago in (421, 1, 0)
    ]
    return write_export(
        tmp_path_factory.mktemp("export"),
        price_bars=assign_ids("bar_id", bars),
        securities=[security(stock_id) for stock_id in ("0050", "1101", "old", "new")],
        feed_files=[
            make_csv_file(MONDAY, make_csv_line("0050", "1005"), make_csv_line("1101"))
            | {"file_id": 1}
        ],
    )


@pytest.fixture(scope="module")
def backfilled(spark, export, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("backfilled"))
    main(["init", "--data", export, "--warehouse", warehouse_dir])
    main(["backfill", "--warehouse", warehouse_dir])
    return warehouse_dir


@pytest.fixture
def filled(spark, backfilled, tmp_path):
    return Warehouse(spark, shutil.copytree(backfilled, tmp_path / "copy"))


def append_corrections(warehouse, *corrections):
    rows = assign_ids("correction_id", list(corrections))
    warehouse.corrections.append(make_df(warehouse.spark, CORRECTIONS, rows))


def assert_matches_backfill(warehouse):
    assert_same_rows(
        warehouse.indicators.read(), compute_indicator_rows(warehouse.bars.read())
    )
    assert warehouse.changed_bars.read().isEmpty()


def test_repair_command_restates_indicators(filled):
    main(["repair", "--warehouse", filled.root])
    assert values(filled.repairs.read(), *BAR_KEY) == [("1101", CORRUPTED_DAY)]
    assert_matches_backfill(filled)


def test_restatement_recovers_from_failure_after_bars_are_updated(filled, monkeypatch):
    oldest_date = RUN_DATE - timedelta(421)
    append_corrections(filled, make_correction("old", oldest_date, close_price=5.0))
    maintenance.apply_corrections(filled)
    files_before = data_files(filled.indicators.path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DatePartitionedTable, "append", lambda *_: 1 / 0)
        main(["correct", "--warehouse", filled.root])
    main(["correct", "--warehouse", filled.root])
    assert_matches_backfill(filled)
    files_after = data_files(filled.indicators.path)
    assert files_before < files_after
    assert read_parquet_rows(files_after - files_before, *BAR_KEY) == [
        ("old", oldest_date),
        ("old", oldest_date + timedelta(420)),
    ]


def test_small_restatement_pushes_down_stock_id_filter(spark, filled, capsys):
    bars = filled.bars.read()
    bars.where(build_pushdown_filter(bars.where("stock_id != 'old'"))).explain(
        "formatted"
    )
    assert re.search(
        r"PushedFilters: \[In\(stock_id, \[0050,1101\]", capsys.readouterr().out
    )
    assert (
        bars.where(build_pushdown_filter(bars, most_stocks=2)).count() == bars.count()
    )


def test_full_compaction_leaves_plain_parquet_with_same_rows(spark, filled):
    append_corrections(filled, make_correction("0050", DAYS[-2], close_price=150.0))
    main(["correct", "--warehouse", filled.root])
    main(["compact", "--all", "--warehouse", filled.root])
    for table in (filled.bars, filled.indicators):
        assert not data_files(table.deltas.path)
        assert_same_rows(spark.read.parquet(table.path).drop("day"), table.read())
    assert_matches_backfill(filled)


def test_restatement_inserts_and_deletes_rows_and_is_idempotent(filled):
    renamed = filled.indicators.read().replace("1101", "delisted")
    filled.indicators.replace_dates(renamed, DAYS[5:7])
    main(["restate", "--warehouse", filled.root])
    assert_matches_backfill(filled)
    files_after_first_run = data_files(filled.root)
    main(["restate", "--warehouse", filled.root])
    assert data_files(filled.root) == files_after_first_run
