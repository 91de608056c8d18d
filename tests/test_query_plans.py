"""Tests for the physical plan properties that queries need to run at scale."""

import re

import pytest

from afterbell.operators.bars import dedupe_bars, first_bars
from afterbell.operators.indicators import (
    INDICATOR_INPUTS,
    compute_daily_indicators,
    compute_indicator_rows,
)
from afterbell.operators.securities import keep_listed
from afterbell.operators.skew import salted_join
from afterbell.queries.catalog import all_queries
from afterbell.queries.statements import load_statement
from afterbell.sources.export import read_table, read_tables
from tests.builders import RUN_DATE
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def large(spark):
    """Session that simulates large tables by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan_text):
    """Return the partitioning columns of each hash shuffle, ordered from the scan upwards."""
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), \d+\),", plan_text)
    return [re.sub(r"#\w+", "", keys) for keys in reversed(exchanges)]


def test_daily_indicators_prune_scan_and_avoid_python_udfs(spark, odd_dir, plan):
    stored_bars, securities = read_tables(spark, odd_dir, "price_bars", "securities")
    df = compute_daily_indicators(
        first_bars(stored_bars, *INDICATOR_INPUTS), securities, RUN_DATE
    )
    plan_text = plan(df, "formatted")
    assert "GreaterThanOrEqual(trade_date,2023-10-20)" in plan_text
    assert not re.search("amount|remark|Arrow|Python", plan_text)
    security_shuffles = ["stock_id"]
    bar_shuffles = ["stock_id, trade_date", "stock_id"]
    assert shuffle_keys(plan(df)) == security_shuffles + bar_shuffles


@pytest.mark.parametrize(
    "name",
    [
        "price_moving_averages",
        "stochastic_kd",
        "macd",
        "finalize_indicators",
        "signal_crossovers",
        "overbought_streaks",
        "band_breakouts",
        "moving_average_rule_sweep",
        "rolling_highs_lows",
        "weekly_monthly_bars",
        "adjusted_closes",
        "carry_forward_closes",
        "clipped_return_outliers",
    ],
)
def test_per_stock_queries_shuffle_once_after_deduplication(spark, odd_dir, plan, name):
    df = all_queries()[name](spark, odd_dir)
    assert shuffle_keys(plan(df)) == ["stock_id, trade_date", "stock_id"]


@pytest.mark.parametrize(
    "drop_repeats", [dedupe_bars, lambda s: first_bars(s, *INDICATOR_INPUTS)]
)
def test_partial_deduplication_precedes_first_shuffle_with_large_security_master(
    large, odd_dir, plan, drop_repeats
):
    stored_bars, securities = read_tables(large, odd_dir, "price_bars", "securities")
    lines = plan(
        compute_indicator_rows(keep_listed(drop_repeats(stored_bars), securities))
    ).splitlines()
    scan_index = next(
        n for n, line in enumerate(lines) if "FileScan parquet [bar_id" in line
    )
    first_shuffle_index = max(n for n in range(scan_index) if "Exchange" in lines[n])
    assert shuffle_keys(lines[first_shuffle_index]) == ["stock_id, trade_date"]
    assert re.search(
        "partial_min_by|WindowGroupLimit.*Partial", lines[first_shuffle_index + 1]
    )


def test_top_movers_apply_partial_limit_before_shuffle(spark, odd_dir, plan):
    df = all_queries()["top_movers"](spark, odd_dir)
    assert re.search("WindowGroupLimit.*10, Partial", plan(df))


@pytest.mark.parametrize(
    ("name", "shuffles", "joins"),
    [("merge_indicators", 4, 0), ("relative_strength_rank", 4, 1)],
)
def test_shared_input_is_computed_once(large, odd_dir, plan, name, shuffles, joins):
    df = all_queries()[name](large, odd_dir)
    plan_text = plan(df)
    assert not any("price_bars" in path for path in df.inputFiles())
    assert (len(shuffle_keys(plan_text)), plan_text.count("Join")) == (shuffles, joins)
    assert "trade_date, band" not in shuffle_keys(plan_text)


def test_hot_key_salt_count_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined = salted_join(skewed_df, session.range(30_000).toDF("key"), ["key"], "id")
    partition_sizes = (
        joined.selectExpr("spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
        .value_counts()
    )
    assert partition_sizes.sum() == 30_000
    assert partition_sizes.max() < 3 * partition_sizes.mean()


def test_salted_join_spreads_hot_key_across_partitions(large, odd_dir):
    stored_bars = read_table(large, odd_dir, "price_bars")
    joined = salted_join(
        stored_bars, stored_bars.select("stock_id").distinct(), ["stock_id"], "bar_id"
    )
    row_partitions = (
        joined.selectExpr("stock_id", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    assert len(row_partitions) == stored_bars.count()
    assert (
        row_partitions[row_partitions.stock_id == "0050"]
        .task.value_counts(normalize=True)
        .max()
        < 0.5
    )


@pytest.mark.parametrize(
    "name",
    [
        "relative_strength_rank",
        "signal_screen",
        "screen_portfolio_backtest",
        "merge_indicators",
        "missing_summary",
        "daily_check_report",
        "load_accounting",
        "universe_history",
    ],
)
def test_results_match_sql_without_auto_broadcast_or_partition_coalescing(
    large, odd_dir, name
):
    assert_same_rows(
        all_queries()[name](large, odd_dir), run_sql(load_statement(name), odd_dir)
    )
