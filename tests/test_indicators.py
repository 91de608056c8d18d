"""Test indicators against known values, a pure-Python reference, and each other."""

import statistics
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.functions import indicators as definitions
from afterbell.functions import smoothing
from afterbell.operators.bars import first_bars
from afterbell.operators.indicators import (
    INDICATOR_INPUTS,
    compute_daily_indicators,
    compute_indicator_rows,
    last_indicators,
    with_indicators,
)
from afterbell.operators.securities import keep_listed
from afterbell.schemas import BARS, INDICATORS, SECURITIES
from afterbell.sources.export import read_tables
from tests.builders import RUN_DATE, make_bar, make_df, security, values, weekdays
from tests.comparison import assert_same_rows

# Indicator values for ``make_example_series`` at selected bars, computed with exact fractions.
EXAMPLE_BAR_NUMBERS = [7, 12, 13, 20, 33, 34, 60, 240]
EXPECTED_INDICATORS = {
    "price_ma5": [111.25, 112.7, 113.55, 107.5, 115.35, 114, 124.7, 161.5],
    "price_ma20": [None, None, None, 110.125, 113.375, 113.175, 121.475, 164.675],
    "price_ma60": [None, None, None, None, None, None, 115.775, 160.175],
    "price_ma240": [None, None, None, None, None, None, None, 138.079167],
    "bias20": [7.25, 0.49, 7.3, 3.52, -3.64, -4.13, 5.37, -0.41],
    "bias240": [7.25, 0.49, 7.3, 3.52, -2.88, -3.45, 10.56, 18.77],
    "mtm": [None, 6.5, 9.5, -3.5, 1.5, -12.5, 14.5, -6.5],
    "mtm_ma": [None, None, None, -1.7, 6.7, 4.6, 1, 0.4],
    "mtm_signal": [0, 0, 0, 0, 0, 0, 1, 0],
    "vol_ma10": [None, 1052, 1045, 1051, 1048, 1052, 1046, 1051],
    "vol_ma60": [None, None, None, None, None, None, 1050.5, 1050],
    "slow_k": [
        None,
        None,
        50.856209,
        37.719298,
        31.501098,
        14.361001,
        83.412698,
        18.357488,
    ],
    "slow_d": [
        None,
        None,
        54.058051,
        23.865971,
        53.477193,
        35.018006,
        68.412698,
        14.609867,
    ],
    "kd_signal": [0, 0, 0, 1, 0, 0, 1, 1],
    "macd": [None, None, None, None, None, 0.291045, 2.629645, 0.375021],
    "macd_signal": [None, None, None, None, None, 1.036053, 1.826429, 1.291851],
    "macd_hist": [None, None, None, None, None, -0.745009, 0.803216, -0.91683],
    "macd_color": [1, 1, 1, 1, 1, 0, 1, 0],
    "rsi6": [
        68.235294,
        53.721774,
        63.594533,
        61.411718,
        40.443354,
        39.378405,
        59.566007,
        50.127157,
    ],
    "rsi12": [
        None,
        None,
        62.162162,
        58.00908,
        47.482336,
        46.91124,
        56.430927,
        50.126816,
    ],
    "rsi_signal": [0, 0, 1, 1, 0, 0, 1, 1],
    "bb_upper": [
        None,
        None,
        None,
        120.840059,
        125.367185,
        125.350898,
        132.783072,
        176.092202,
    ],
    "bb_lower": [
        None,
        None,
        None,
        99.409941,
        101.382815,
        100.999102,
        110.166928,
        153.257798,
    ],
}


def make_example_series(code: str, length: int) -> list[dict]:
    rows = []
    for i in range(1, length + 1):
        close = 100 + i * i % 17 + i / 4
        high_low = {"high_price": close + 1 + i % 3, "low_price": close - 1 - i % 2}
        day = date(2024, 1, 1) + timedelta(i)
        rows.append(
            make_bar(code, day, close, volume=1000.0 + 10 * (7 * i % 11), **high_low)
        )
    return rows


def make_series_df(spark, closes: list[float], **overrides):
    rows = [
        make_bar("x", day, close, **overrides)
        for day, close in zip(weekdays(len(closes)), closes)
    ]
    return make_df(spark, BARS, rows)


def collect_by_date(df) -> list:
    return df.orderBy("trade_date").collect()


def reference_ema(series: list[float], span: int, alpha: float) -> list[float]:
    """Return the exponential moving averages, seeded with the mean of the first ``span`` values."""
    averages = [statistics.fmean(series[:span])] if len(series) >= span else []
    for value in series[span:]:
        averages.append(averages[-1] + (value - averages[-1]) * alpha)
    return averages


def test_with_indicators_matches_expected_values(spark):
    bars = make_df(spark, BARS, make_example_series("x", 260))
    rows = collect_by_date(with_indicators(bars, *definitions.stored_indicators()))
    for name, expected in EXPECTED_INDICATORS.items():
        assert [rows[n - 1][name] for n in EXAMPLE_BAR_NUMBERS] == pytest.approx(
            expected, abs=1e-6
        ), name


def test_last_indicators_matches_expected_values(spark):
    bars = make_df(
        spark,
        BARS,
        [row for n in EXAMPLE_BAR_NUMBERS for row in make_example_series(f"x{n}", n)],
    )
    rows = collect_by_date(last_indicators(bars, *definitions.stored_indicators()))
    for name, expected in EXPECTED_INDICATORS.items():
        assert [row[name] for row in rows] == pytest.approx(expected, abs=1e-6), name


@pytest.mark.parametrize("compute", [with_indicators, last_indicators])
@pytest.mark.parametrize(
    ("step", "expected"),
    [
        (0.0, {"mtm": 0, "macd": 0, "rsi6": 0, "slow_k": 50, "bias20": 0}),
        (0.1, {"mtm": 1, "macd": 0.7, "rsi6": 100, "rsi12": 100}),
        (-0.1, {"mtm": -1, "macd": -0.7, "rsi6": 0, "rsi12": 0}),
    ],
)
def test_linear_price_series_triggers_no_signals(spark, compute, step, expected):
    bars = make_series_df(spark, [33.33 + step * i for i in range(40)])
    last = collect_by_date(compute(bars, *definitions.stored_indicators()))[-1]
    assert {name: last[name] for name in expected} == pytest.approx(expected)
    assert (last.mtm_signal, last.kd_signal, last.rsi_signal, last.macd_color) == (
        0,
        0,
        0,
        1,
    )
    assert (last.bb_upper == last.bb_middle == last.bb_lower) == (step == 0)


def test_last_indicators_matches_full_history_for_custom_periods(spark):
    custom_indicators = [
        definitions.price_ma([1, 7, 30, 40]),
        definitions.bias([3, 100]),
        definitions.momentum(4, 2),
        definitions.stochastic_kd(5, 2, 4),
        definitions.macd(3, 8, 5),
        definitions.rsi(2, 14),
        definitions.bollinger(7, up=1.5, down=3),
    ]
    lengths = [1, 4, 5, 6, 8, 9, 11, 12, 15, 50]
    bars = make_df(
        spark, BARS, [row for n in lengths for row in make_example_series(f"x{n}", n)]
    )
    latest_df = last_indicators(bars, *custom_indicators)
    history_df = with_indicators(bars, *custom_indicators)
    assert_same_rows(
        history_df.join(latest_df, ["stock_id", "trade_date"], "left_semi"), latest_df
    )


def test_outlier_outside_window_does_not_affect_moving_average(spark):
    bars = make_series_df(spark, [1e18] + [0.1] * 240)
    last = collect_by_date(with_indicators(bars, definitions.price_ma()))[-1]
    assert last.price_ma240 == pytest.approx(0.1, abs=1e-12)


def test_backfill_matches_daily_runs(spark, odd_dir):
    raw_bars, securities = read_tables(spark, odd_dir, "price_bars", "securities")
    bars = first_bars(raw_bars.repartition(5), *INDICATOR_INPUTS)
    backfill_df = compute_indicator_rows(keep_listed(bars, securities))
    for day in (date(2023, 1, 10), date(2024, 11, 11), RUN_DATE):
        day_df = backfill_df.where(backfill_df.trade_date == day)
        assert_same_rows(day_df, compute_daily_indicators(bars, securities, day))


def test_lookback_is_limited_to_420_days(spark):
    days = [
        RUN_DATE - timedelta(421),
        RUN_DATE - timedelta(420),
        RUN_DATE,
        RUN_DATE + timedelta(3),
    ]
    bars = make_df(
        spark,
        BARS,
        [make_bar("x", d, c) for d, c in zip(days, [900.0, 10.0, 30.0, 900.0])],
    )
    df = compute_daily_indicators(
        bars, make_df(spark, SECURITIES, [security("x")] * 2), RUN_DATE
    )
    assert dict(df.dtypes) == INDICATORS
    assert values(df, "bias20", "price_ma5") == [(50.0, 0.0)]


def test_signals_are_computed_before_nulls_are_zero_filled(spark):
    last = collect_by_date(
        compute_indicator_rows(make_series_df(spark, [10.0 + i for i in range(8)]))
    )[-1]
    assert (last.rsi6, last.rsi12, last.rsi_signal) == (100, 0, 0)


@pytest.mark.parametrize(("compat", "colour"), [(False, 0), (True, 1)])
def test_compat_mode_keeps_macd_color_at_one(spark, compat, colour):
    last = collect_by_date(
        compute_indicator_rows(
            make_series_df(spark, [50.0] * 39 + [40.0]), compat=compat
        )
    )[-1]
    assert last.macd_hist < 0
    assert last.macd_color == colour


@pytest.mark.parametrize(
    "define", [lambda: definitions.price_ma([0]), lambda: definitions.macd(26, 12)]
)
def test_invalid_periods_raise_value_error(define):
    with pytest.raises(ValueError):
        define()


@settings(deadline=None, max_examples=60)
@given(
    histories=st.lists(
        st.lists(st.floats(0, 1e4), min_size=1, max_size=25), min_size=1, max_size=5
    ),
    batch_rows=st.integers(1, 30),
    lookback=st.none() | st.integers(0, 20),
)
def test_states_match_reference_for_any_batch_size(histories, batch_rows, lookback):
    rows = [
        {
            "bar_no": n + 1,
            "trade_date": RUN_DATE + timedelta(n),
            "close_price": c,
            "wanted": True,
        }
        for closes in histories
        for n, c in enumerate(closes)
    ]
    batches = iter(pa.Table.from_pylist(rows).to_batches(batch_rows))
    averages = [smoothing.MacdAverages(2, 4, 3), smoothing.RsiAverages(3)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(smoothing, "_CHUNK_BARS", 11)
        patch.setattr(smoothing, "_BATCH_HISTORIES", 3)
        if lookback is None:
            output = list(smoothing.continued_states(averages, False, batches))
        else:
            output = list(smoothing.restarted_states(averages, lookback, batches))
    states = pa.Table.from_batches(output)["state"].to_pylist()

    max_lag = 99 if lookback is None else lookback
    windows = [
        closes[max(0, n - max_lag) : n + 1]
        for closes in histories
        for n in range(len(closes))
    ]
    for state, closes in zip(states, windows, strict=True):
        macd_line = np.subtract(
            reference_ema(closes[2:], 2, 2 / 3), reference_ema(closes, 4, 2 / 5)
        )
        expected = {
            "ema_signal": reference_ema(list(macd_line), 3, 2 / 4),
            "loss3": reference_ema(list(np.maximum(-np.diff(closes), 0)), 3, 1 / 3),
            "bars_seen": [len(closes)],
            "close_total": [sum(closes)],
        }
        for name, series in expected.items():
            assert not series or state[name] == pytest.approx(series[-1], abs=1e-9)
