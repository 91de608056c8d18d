"""Edge-case tests for operators, using small inputs and hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest

from afterbell.functions.calendar import TradingCalendar
from afterbell.operators import (
    audits,
    completeness,
    corrections,
    deliveries,
    market,
    series,
    signals,
)
from afterbell.operators.errors import count_field_failures
from afterbell.operators.portfolio import backtest_screen, get_week_end_dates
from afterbell.operators.quotes import (
    convert_listed,
    convert_quotes,
    normalize_otc,
    select_rejected,
)
from afterbell.schemas import (
    CORRECTIONS,
    LISTED_MARKET,
    LISTED_QUOTES,
    OTC_MARKET,
    OTC_QUOTES,
    SECURITIES,
    STORED_BARS,
)
from tests.builders import (
    RUN_DATE,
    local_datetime,
    make_bar,
    make_correction,
    make_df,
    make_listed_quote,
    assign_ids,
    make_otc_quote,
    security,
    values,
    weekdays,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY = weekdays(5)
CLOSED_ON_WEDNESDAY = TradingCalendar((WEDNESDAY,))


@pytest.fixture
def stored(spark):
    return lambda *rows: make_df(spark, STORED_BARS, assign_ids("bar_id", list(rows)))


@pytest.fixture
def closes(stored):
    """Return a factory that builds weekday bars from each stock's closes, ending on the run date."""
    return lambda **closes_by_stock: stored(
        *(
            make_bar(code, day, float(close))
            for code, prices in closes_by_stock.items()
            for day, close in zip(weekdays(len(prices)), prices)
        )
    )


@pytest.fixture
def master(spark):
    rows = [
        security("a"),
        security("b"),
        security("b"),
        security("o", OTC_MARKET, industry=None),
    ]
    return make_df(spark, SECURITIES, rows)


def assert_rows(df, columns, *expected_rows):
    actual_rows = values(df, *columns.split())
    assert len(actual_rows) == len(expected_rows), actual_rows
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual == pytest.approx(expected)


def test_price_step_up_triggers_golden_then_death_crosses(closes):
    days = weekdays(60)
    crossovers = signals.find_crossovers(
        closes(a=[100] * 40 + [110] * 20, rising=range(1, 19))
    )
    assert_rows(
        crossovers.where(
            f"indicator IN ('ma', 'mtm', 'rsi') OR trade_date <= DATE'{days[40]}'"
        ),
        "trade_date indicator crossing",
        *((days[40], indicator, "golden") for indicator in ("kd", "ma", "macd", "mtm")),
        (days[49], "mtm", "death"),
        (days[59], "ma", "death"),
    )


def test_median_return_averages_middle_values_for_even_count(closes):
    last_closes = {"a": 99, "b": 110, "c": 121, "d": 165, "untraded": 0}
    bars = closes(
        **{
            code: [100] * 20 + [110] * 5 + [close]
            for code, close in last_closes.items()
        }
    )
    summary = signals.summarize_crossover_returns(bars).where("indicator = 'ma'")
    columns = "crossing horizon outcomes mean_return median_return win_rate"
    assert_rows(summary, columns, ("golden", 5, 4, 0.125, 0.05, 0.5))


def test_stochastic_streak_requires_three_bars_strictly_beyond_threshold(stored):
    cases = {"at 80": (80, 16), "above": (81, 15), "brief": (81, 14)}
    cases |= {"at 20": (20, 16), "below": (19, 16)}
    bars = (
        make_bar(code, day, float(close), low_price=0.0, high_price=100.0)
        for code, (close, bar_count) in cases.items()
        for day in weekdays(bar_count)
    )
    assert_rows(
        signals.find_stochastic_streaks(stored(*bars)),
        "stock_id start_date end_date state bars ongoing",
        ("above", WEDNESDAY, FRIDAY, "overbought", 3, True),
        ("below", TUESDAY, FRIDAY, "oversold", 4, True),
    )


def test_breakout_requires_more_than_twice_prior_volume(stored):
    cases = {
        "up": (120, 2001),
        "down": (80, 3000),
        "twice": (120, 2000),
        "untraded": (0, 9000),
    }
    baseline_bars = [
        make_bar(code, day, 100.0) for code in cases for day in weekdays(20, THURSDAY)
    ]
    latest_bars = [
        make_bar(code, FRIDAY, close, volume=volume)
        for code, (close, volume) in cases.items()
    ]
    assert_rows(
        signals.band_breakouts(stored(*baseline_bars, *latest_bars)),
        "stock_id side band volume_ratio",
        ("down", "down", 99 - 2 * math.sqrt(19), 3),
        ("up", "up", 101 + 2 * math.sqrt(19), 2.001),
    )


def test_moving_average_rule_accrues_returns_after_entry_through_exit_bar(closes):
    results = signals.sweep_average_rules(
        closes(a=[10, 10, 12, 15, 9, 9, 18]), spans=[1, 2]
    )
    assert_rows(
        results, "fast_bars slow_bars entries held_bars growth", (1, 2, 2, 2, 9 / 12)
    )


def test_backtest_applies_next_week_returns_to_friday_holdings(closes, master):
    bars = closes(
        a=[100] * 62 + [99, 100, 110] + [99] * 10, b=[50] * 75, o=range(1, 76)
    )
    periods = backtest_screen(bars, master, get_week_end_dates(bars))
    assert periods.count() == 14
    assert_rows(
        periods.where("holdings + sold > 0 OR equity != 100"),
        "end_date holdings bought sold period_return benchmark_return equity benchmark_equity",
        (FRIDAY - timedelta(7), 1, 1, 0, -0.1, -0.05, 90, 105 * 0.95),
        (FRIDAY, 0, 0, 1, 0, 0, 90, 105 * 0.95),
    )


def test_index_excludes_absolute_returns_above_25_percent(closes, master):
    bars = closes(a=[64, 80, 60, 76], b=[50, 37, 37], o=[1, 1.1])
    index = market.equal_weight_index(bars, master)
    assert_rows(
        index,
        "trade_date stocks mean_return index_level",
        (WEDNESDAY, 1, 0.25, 125),
        (THURSDAY, 1, -0.25, 93.75),
        (FRIDAY, 1, 0, 93.75),
    )


def test_turnover_groups_stocks_with_missing_or_duplicate_master_rows_as_unknown(
    closes, master
):
    assert_rows(
        market.compute_industry_turnover(
            closes(a=[2, 3], b=[2], stray=[1], o=[2]), master
        ),
        "grain market industry stocks amount_share",
        ("industry", "unknown", "unknown", 2, 0.3),
        ("industry", LISTED_MARKET, "chips", 1, 0.5),
        ("industry", OTC_MARKET, "unknown", 1, 0.2),
        ("market", "unknown", "all", 2, 0.3),
        ("market", LISTED_MARKET, "all", 1, 0.5),
        ("market", OTC_MARKET, "all", 1, 0.2),
        ("month", "all", "all", 4, 1),
    )


def test_breadth_ignores_first_bars_and_incomplete_ma20_windows(closes, master):
    breadth = market.compute_market_breadth(
        closes(a=[10] * 18 + [11, 12], b=[9, 8, 8]), master
    )
    assert_rows(
        breadth.where("stocks = 2"),
        "trade_date advances declines unchanged ad_line above_ma20",
        (WEDNESDAY, 0, 0, 1, 0, 0),
        (THURSDAY, 1, 1, 0, 0, 0),
        (FRIDAY, 1, 0, 1, 1, 1),
    )


def test_top_movers_ignore_float_error_and_break_ties_by_stock_id(closes):
    movers = market.top_movers(
        closes(b=[10, 11], a=[3, 3.3], B=[30, 33], flat=[40, 40]), places=2
    )
    assert_rows(
        movers.where(f"trade_date = DATE'{FRIDAY}'"),
        "board place stock_id metric",
        ("gainers", 1, "B", 0.1),
        ("gainers", 2, "a", 0.1),
        ("turnover", 1, "flat", 40_000),
        ("turnover", 2, "B", 33_000),
    )


def test_volatility_and_beta_require_twenty_returns(closes):
    assert_rows(
        market.compute_risk_profiles(
            closes(a=[100, 80] * 10 + [100], b=[80, 100] * 10)
        ),
        "stock_id return_count volatility beta max_drawdown",
        ("a", 20, 0.225 * math.sqrt(20 / 19 * 240), 1, 0.2),
        ("b", 19, None, None, 0.2),
    )


def test_52_week_window_looks_back_364_days(stored):
    history = {365: 99.0, 364: 20.0, 1: 10.0, 0: 20.0}
    bars = stored(
        *(
            make_bar("a", RUN_DATE - timedelta(days_ago), close)
            for days_ago, close in history.items()
        )
    )
    assert_rows(
        series.rolling_highs_lows(bars).where(f"trade_date >= DATE'{THURSDAY}'"),
        "trade_date high20 high52w low52w new_high new_low",
        (THURSDAY, None, 99, 20, False, True),
        (FRIDAY, None, 20, 10, False, False),
    )


def test_dividend_adjustment_requires_gap_above_half_cent_from_previous_trading_day(
    stored,
):
    bars = stored(
        make_bar("a", MONDAY, 100.0),
        make_bar("a", TUESDAY, 100.0, spread=0.0049),
        make_bar("a", WEDNESDAY, 7.0),
        make_bar("a", THURSDAY, 91.0, spread=1.0),
        make_bar("b", MONDAY, 50.0),
        make_bar("b", THURSDAY, 100.0),
        make_bar("b", FRIDAY, 100.0, spread=0.0051),
    )
    assert_rows(
        series.adjust_closes(bars, CLOSED_ON_WEDNESDAY),
        "stock_id trade_date factor adjusted_close",
        ("a", MONDAY, 1, 90),
        ("a", TUESDAY, 1, 90),
        ("a", THURSDAY, 0.9, 91),
        ("b", MONDAY, 1, 49.99745),
        ("b", THURSDAY, 1, 99.9949),
        ("b", FRIDAY, 0.999949, 100),
    )


def test_amplitude_and_forward_fill_use_last_traded_close(closes):
    bars = closes(a=[0, 40, 50, 0, 55])
    assert_rows(
        series.compute_amplitude_and_extent(bars).where("previous_close IS NOT NULL"),
        "trade_date previous_close amplitude extent",
        (WEDNESDAY, 40, 5, 25),
        (THURSDAY, 50, None, None),
        (FRIDAY, 50, 4, 10),
    )
    assert_rows(
        series.carry_forward_closes(bars, CLOSED_ON_WEDNESDAY),
        "trade_date close_price source_date carried",
        (TUESDAY, 40, TUESDAY, False),
        (THURSDAY, 50, WEDNESDAY, True),
        (FRIDAY, 55, FRIDAY, False),
    )


def test_weekly_rollup_spans_year_boundary(stored):
    bars = stored(
        make_bar("a", date(2024, 12, 31), 10.0), make_bar("a", date(2025, 1, 2), 20.0)
    )
    assert_rows(
        series.roll_up_bars(bars),
        "bar_period period_start open_price high_price low_price close_price volume bars",
        ("Monthly", date(2024, 12, 1), 10, 11, 9, 10, 1000, 1),
        ("Monthly", date(2025, 1, 1), 20, 21, 19, 20, 1000, 1),
        ("Weekly", date(2024, 12, 30), 10, 21, 9, 20, 2000, 2),
    )


def test_market_transfer_changes_volume_unit(stored):
    bars = stored(
        make_bar("a", MONDAY, 10.0, volume=1.0, spread=None, direction="+0.50 "),
        make_bar("a", TUESDAY, 0.0, volume=0.0, spread=None),
        make_bar("a", WEDNESDAY, 11.0, spread=1.0),
    )
    assert_rows(
        series.harmonize_units(bars),
        "trade_date market traded_shares price_change average_price",
        (MONDAY, "OTC", 1000, 0.5, 10),
        (TUESDAY, "OTC", 0, None, None),
        (WEDNESDAY, "TWSE", 1000, 1, 11),
    )
    columns = "trade_date previous_date from_market to_market volume_factor"
    assert_rows(
        series.find_market_transfers(bars),
        columns,
        (WEDNESDAY, MONDAY, "OTC", "TWSE", 1000),
    )


def test_point_in_time_cutoff_is_inclusive(spark, stored):
    cutoff = local_datetime(FRIDAY, 18)
    after_cutoff = local_datetime(FRIDAY, 18, 1)
    load_times = {"a": cutoff, "b": cutoff, "c": after_cutoff}
    issue_times = {"a": cutoff, "b": after_cutoff}
    bars = stored(
        *(
            make_bar(code, FRIDAY, 1.0, loaded_at=load_times[code])
            for code in load_times
        )
    )
    rows = [
        make_correction(code, FRIDAY, close_price=2.0, issued_at=issue_times[code])
        for code in issue_times
    ]
    corrections_df = make_df(spark, CORRECTIONS, assign_ids("correction_id", rows))
    snapshot = corrections.get_point_in_time_bars(bars, corrections_df, cutoff)
    assert_rows(
        snapshot, "stock_id close_price restated", ("a", 2, False), ("b", 1, True)
    )


def test_correction_audit_assigns_first_matching_outcome(spark, closes):
    corrections_by_outcome = {
        "no_key": make_correction(None, FRIDAY),
        "no_values": make_correction("absent", FRIDAY),
        "no_bar": make_correction("absent", FRIDAY, volume=1.0),
        "superseded": make_correction("a", FRIDAY, volume=1.0),
        "applied": make_correction("a", FRIDAY, volume=2.0, close_price=3.0),
        "no_change": make_correction("a", FRIDAY, close_price=10.0),
    }
    corrections_df = make_df(
        spark,
        CORRECTIONS,
        assign_ids("correction_id", list(corrections_by_outcome.values())),
    )
    audit_df = corrections.audit_corrections(closes(a=[10]), corrections_df)
    assert [
        row[1:]
        for row in values(audit_df, "correction_id", "outcome", "changed_fields")
    ] == [
        (outcome, "volume" if outcome == "applied" else "")
        for outcome in corrections_by_outcome
    ]


def test_quote_outcomes_count_each_quote_once(spark, master):
    listed_quotes = [
        make_listed_quote("x", **overrides)
        for overrides in ({"volume": "?"}, {"close_price": ""}, {})
    ]
    otc_quotes = [
        make_otc_quote("o", THURSDAY),
        make_otc_quote("o", THURSDAY, feed_date=FRIDAY),
        make_otc_quote("b"),
    ]
    converted_df = convert_quotes(
        make_df(spark, LISTED_QUOTES, assign_ids("quote_id", listed_quotes)),
        make_df(spark, OTC_QUOTES, assign_ids("quote_id", otc_quotes)),
    )
    assert_rows(
        deliveries.count_quote_outcomes(converted_df, master),
        "market feed_date received rejected unregistered repeated loaded zero_close",
        ("OTC", THURSDAY, 1, 0, 0, 0, 1, 0),
        ("OTC", FRIDAY, 2, 0, 1, 1, 0, 0),
        ("TWSE", FRIDAY, 3, 1, 0, 1, 1, 1),
    )


def test_limit_hits_use_only_previous_trading_day_limits(spark):
    last_closes = {
        "up": "55.50",
        "near": "55.49",
        "down": "45.45",
        "untraded": "----",
        "stale": "60",
    }
    quotes = [
        make_otc_quote(code, MONDAY if code == "stale" else TUESDAY)
        for code in last_closes
    ]
    quotes += [
        make_otc_quote(code, THURSDAY, close_price=close)
        for code, close in last_closes.items()
    ]
    normalized_df = normalize_otc(
        make_df(spark, OTC_QUOTES, assign_ids("quote_id", quotes))
    )
    hits = deliveries.find_limit_hits(normalized_df, CLOSED_ON_WEDNESDAY)
    assert_rows(
        hits, "stock_id side limit_price", ("down", "down", 45.45), ("up", "up", 55.5)
    )


def test_field_failures_exclude_empty_values_when_treated_as_zero(spark):
    raw_df = make_df(
        spark, LISTED_QUOTES, [make_listed_quote("a", volume="1,000", spread=None)]
    )
    error_log = select_rejected(convert_listed(raw_df)).withColumnRenamed(
        "received_at", "log_time"
    )
    assert values(count_field_failures(error_log, empty_is_zero=True), "field") == [
        "Volume"
    ]


def test_holidays_are_excluded_from_gaps_and_expected_dates(spark, stored):
    bars = stored(
        *(make_bar("a", day, 1.0) for day in (MONDAY, WEDNESDAY, FRIDAY)),
        *(make_bar("o", day, 1.0, spread=None) for day in (MONDAY, THURSDAY, FRIDAY)),
    )
    assert_rows(
        completeness.find_trading_gaps(bars, CLOSED_ON_WEDNESDAY),
        "stock_id gap_start gap_end missed_days",
        ("a", TUESDAY, THURSDAY, 2),
        ("o", TUESDAY, TUESDAY, 1),
    )
    load_log = spark.createDataFrame(
        [("TWSE", MONDAY), ("OTC", FRIDAY)], ["market", "trade_date"]
    )
    audit_df = completeness.audit_calendar(bars, load_log, CLOSED_ON_WEDNESDAY)
    statuses = [status for _, status in values(audit_df, "trade_date", "status")]
    assert statuses == ["ok", "missed", "unexpected", "partial", "unlogged"]


def test_audits_include_duplicate_rows(stored):
    invalid_bar = make_bar(
        "a", FRIDAY, 10.0, high_price=9.0, low_price=11.0, volume=0.0
    )
    bars = stored(
        make_bar("a", FRIDAY, 1.0),
        invalid_bar,
        make_bar("a", FRIDAY, 1.0),
        make_bar("b", FRIDAY, 2.0),
    )
    columns = "stock_id copies variants first_close last_close min_volume max_volume"
    assert_rows(
        audits.find_duplicate_conflicts(bars), columns, ("a", 3, 2, 1, 1, 0, 1000)
    )
    assert_rows(
        audits.audit_bars(bars),
        "bar_id problem",
        (7, "volume_without_price"),
        (17, "close_outside_range"),
        (17, "high_below_low"),
        (17, "open_outside_range"),
        (17, "volume_amount_mismatch"),
        (27, "volume_without_price"),
    )


def test_snapshot_is_stale_only_if_over_half_of_bars_are_unchanged(closes):
    assert_rows(
        audits.detect_stale_snapshots(closes(a=[1, 1, 1], b=[1, 2, 2], c=[3, 4])),
        "trade_date previous_date compared identical stale",
        (WEDNESDAY, None, 0, 0, False),
        (THURSDAY, WEDNESDAY, 2, 1, False),
        (FRIDAY, THURSDAY, 3, 2, True),
    )


def test_outlier_detection_finds_masked_outliers_and_ignores_exactly_three_sigma(
    closes,
):
    bars = closes(a=[100] * 12 + [110, 1100], exactly_three=[100] * 10 + [200])
    assert_rows(
        audits.find_return_outliers(bars),
        "stock_id trade_date daily_return round_no",
        ("a", THURSDAY, 0.1, 2),
        ("a", FRIDAY, 9, 1),
    )
