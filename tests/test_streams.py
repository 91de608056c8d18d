"""Tests for streaming jobs with failures and late data. ``test_statements`` covers the happy path."""

from datetime import timedelta

import pytest

from afterbell.operators.bars import lookback_start
from afterbell.operators.indicators import compute_latest_indicator_rows
from afterbell.queries import streams
from afterbell.queries.statements import load_statement
from afterbell.schemas import (
    CORRECTIONS,
    ERROR_LOG,
    FEED_FILES,
    SECURITIES,
    STORED_BARS,
    to_ddl,
)
from afterbell.sources.export import read_table
from afterbell.streaming import files, indicators, monitoring, prices
from tests.builders import (
    RUN_DATE,
    local_datetime,
    make_bar,
    make_correction,
    data_files,
    make_df,
    assign_ids,
    read_parquet_rows,
    security,
    values,
    weekdays,
)
from tests.comparison import assert_same_rows

STREAMS = [name for name in vars(streams) if name.startswith("stream_")]


def make_skewed_bars():
    """Build five bars for each of 40 stocks, plus 200 duplicates of one bar key."""
    bars = [
        make_bar(str(stock_id), day, 100.0)
        for stock_id in range(40)
        for day in weekdays(5)
    ]
    return assign_ids("bar_id", bars + [make_bar("7", RUN_DATE, 1.0)] * 200)


def find_changed_partitions(files_before, warehouse):
    """Return the names of the tables and partitions whose files differ from ``files_before``."""
    partitions = {path.parent for path in files_before ^ data_files(warehouse.root)}
    return sorted({partition.parent.name for partition in partitions}), {
        partition.name for partition in partitions
    }


def test_indicator_stream_dedupes_state_and_updates_only_affected_bucket(
    spark, warehouse
):
    warehouse.securities.replace(
        make_df(spark, SECURITIES, [security(str(n)) for n in range(30)])
    )
    job = indicators.LatestIndicatorStream(warehouse)
    for batch_id in range(2):
        job.process(make_df(spark, STORED_BARS, make_skewed_bars()), batch_id)
    assert job.history.read().count() == 30 * 5

    files_before = data_files(warehouse.root)
    job.process(
        make_df(spark, STORED_BARS, [make_bar("7", RUN_DATE, 150.0, bar_id=1)]), 2
    )
    tables, partitions = find_changed_partitions(files_before, warehouse)
    assert (tables, len(partitions)) == (["indicator_inputs", "latest_indicators"], 1)
    updated_df = job.table.read().where("price_ma5 != 100")
    assert values(updated_df, "stock_id", "price_ma5") == [("7", 110)]


def test_daily_batch_of_all_stocks_reads_only_lookback_window(spark, warehouse):
    stock_ids, days = list("abcdef"), weekdays(700)
    bars = assign_ids(
        "bar_id",
        [
            make_bar(stock_id, day, 99.0 + day.day)
            for day in days
            for stock_id in stock_ids
        ],
    )
    warehouse.securities.replace(
        make_df(spark, SECURITIES, list(map(security, stock_ids)))
    )
    job = indicators.LatestIndicatorStream(warehouse, buckets=2, most_appends=2)
    job.process(make_df(spark, STORED_BARS, bars[: -4 * len(stock_ids)]), 0)
    for batch_id, day in enumerate(days[-4:], 1):
        batch_bars = [bar for bar in bars if bar["trade_date"] == day]
        job.process(make_df(spark, STORED_BARS, batch_bars), batch_id)
        history_files = data_files(job.history.path)
        assert len(history_files) <= 2 * 2
        assert min(read_parquet_rows(history_files, "trade_date"))[0] >= lookback_start(
            day
        ) - timedelta(1)
    assert min(read_parquet_rows(history_files, "trade_date"))[0] == lookback_start(
        RUN_DATE
    )
    assert_same_rows(
        job.table.read(),
        compute_latest_indicator_rows(make_df(spark, STORED_BARS, bars)),
    )


def test_correction_stream_dedupes_state_and_updates_only_affected_partition(
    spark, warehouse
):
    job = prices.CorrectionStream(warehouse)
    schema = STORED_BARS | CORRECTIONS
    corrections = assign_ids(
        "correction_id", [make_correction("1", day, volume=5.0) for day in weekdays(5)]
    )
    for batch_id in range(2):
        job.process(make_df(spark, schema, make_skewed_bars() + corrections), batch_id)
    assert job.bars.read().count() == 40 * 5

    files_before = data_files(warehouse.root)
    job.process(make_df(spark, schema, [make_bar("new", RUN_DATE, 9.0, bar_id=1)]), 2)
    assert find_changed_partitions(files_before, warehouse) == (
        ["bar_journal"],
        {f"day={RUN_DATE}"},
    )
    job.process(
        make_df(spark, schema, [make_correction("7", RUN_DATE, correction_id=1)]), 3
    )
    assert find_changed_partitions(files_before, warehouse)[1] == {f"day={RUN_DATE}"}
    assert values(
        job.table.read_dates([RUN_DATE]), "stock_id", "volume", "corrections"
    ) == [
        ("1", 5.0, 1),
        ("7", 1000.0, 1),
    ]


def test_late_error_merges_two_bursts_in_running_stream(spark, warehouse, tmp_path):
    input_dir = tmp_path / "errors"
    input_dir.mkdir()
    job = monitoring.ErrorBurstStream(warehouse)
    error_stream = spark.readStream.schema(to_ddl(ERROR_LOG)).parquet(str(input_dir))
    query = job.start(error_stream, interval="100 milliseconds")

    def ingest_and_get_burst_sizes(*minutes):
        rows = [
            {"log_time": local_datetime(RUN_DATE, minute=m), "table_name": "bars"}
            for m in minutes
        ]
        make_df(spark, ERROR_LOG, rows).coalesce(1).write.mode("append").parquet(
            str(input_dir)
        )
        query.processAllAvailable()
        return values(job.table.read(), "errors")

    try:
        assert ingest_and_get_burst_sizes(0, 20) == [1, 1]
        assert ingest_and_get_burst_sizes(10) == [3]
    finally:
        query.stop()
