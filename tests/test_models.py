"""Tests for the ML models: scored rows, holdout accuracy and absence of look-ahead bias."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from afterbell.models.bad_bars import score_bad_bars
from afterbell.models.forecasts import forecast_direction, forecast_volume
from afterbell.operators.bars import dedupe_bars, priced_bars, select_as_of
from afterbell.queries import models
from afterbell.queries.statements import load_statement
from afterbell.schemas import BAR_KEY, BAR_VALUES
from afterbell.sources.export import read_table, read_tables
from tests.builders import (
    make_bar,
    make_correction,
    assign_ids,
    security,
    values,
    weekdays,
    write_export,
)
from tests.comparison import assert_same_rows, run_sql

SPLIT_DATE = models.DEFAULT_SPLIT_DATE


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Synthetic export with mean-reverting returns and volumes, plus corrupt, duplicate and no-trade bars."""
    rng = np.random.default_rng(8)
    rows, corrections = [], []
    for stock_id in ("0050", "50", "", "a", "A", "a "):
        close = 100.0
        daily_return = 0.0
        excess_log_volume = 0.0
        for day in weekdays(400):
            daily_return = rng.normal(-0.7 * daily_return, 0.01)
            excess_log_volume = rng.normal(-0.7 * excess_log_volume, 0.3)
            close = close * (1 + daily_return)
            volume = 1e4 * np.exp(excess_log_volume)
            row = make_bar(stock_id, day, close, volume=volume, amount=volume * close)
            anomaly_draw = rng.integers(100)
            if anomaly_draw < 3:
                column = ("open_price", "amount", "high_price")[anomaly_draw]
                corrections.append(
                    make_correction(stock_id, day, **{column: row[column]})
                )
                row[column] = 0.0
            elif anomaly_draw == 3:
                row |= dict.fromkeys(BAR_VALUES, 0.0)
            rows.append(row)
    rows += [row | {"close_price": 1.0} for row in rows[::9]]
    return write_export(
        tmp_path_factory.mktemp("planted"),
        price_bars=assign_ids("bar_id", rows),
        bar_corrections=assign_ids(
            "correction_id", [*corrections, make_correction(None, None)]
        ),
    )


def table(name, data_dir):
    return (
        run_sql(load_statement(name), data_dir)
        .to_pandas()
        .sort_values(BAR_KEY, ignore_index=True)
    )


def collect_predictions(query, spark, data_dir):
    return (
        query(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(BAR_KEY, ignore_index=True)
    )


def held_out(bars, min_prior_bars, target_col):
    """Return bars on or after the split date that have enough history and a next target value."""
    by_stock = bars.groupby("stock_id")
    bars = bars.assign(following=by_stock[target_col].shift(-1))
    is_holdout = (
        (by_stock.cumcount() >= min_prior_bars)
        & bars.following.notna()
        & (bars.trade_date >= SPLIT_DATE)
    )
    return bars[is_holdout].reset_index(drop=True)


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def mean_squared_error(actual, predicted):
    return ((actual - predicted) ** 2).mean()


def test_direction_probabilities_beat_base_rate(spark, data_dir):
    expected = held_out(table("priced_bars", data_dir), 33, "close_price")
    predictions = collect_predictions(models.next_day_direction_model, spark, data_dir)
    pd.testing.assert_frame_equal(predictions[BAR_KEY], expected[BAR_KEY])
    assert (predictions.went_up == (expected.following > expected.close_price)).all()
    assert predictions.up_probability.between(0, 1).all()
    if len(predictions) >= 5000:
        baseline_auc = roc_auc(predictions.went_up, expected.daily_return)
        assert (
            roc_auc(predictions.went_up, predictions.up_probability)
            > baseline_auc - 0.01
        )
        assert mean_squared_error(
            predictions.went_up, predictions.up_probability
        ) < predictions.went_up.var(ddof=0)


def test_volume_forecasts_beat_last_value_and_moving_average_baselines(spark, data_dir):
    traded = (
        table("first_bars", data_dir).query("volume > 0").eval("level = log(volume)")
    )
    traded["mean20"] = traded.groupby("stock_id")["level"].transform(
        lambda s: s.rolling(20).mean()
    )
    expected = held_out(traded, 59, "level")
    predictions = collect_predictions(models.volume_forecast_model, spark, data_dir)
    pd.testing.assert_frame_equal(predictions[BAR_KEY], expected[BAR_KEY])
    assert np.allclose(predictions.next_log_volume, expected.following)
    assert np.isfinite(predictions.forecast).all()
    if len(predictions) >= 5000:
        baseline_mse = min(
            mean_squared_error(expected.following, expected[c])
            for c in ("level", "mean20")
        )
        assert (
            mean_squared_error(expected.following, predictions.forecast)
            < 0.9 * baseline_mse
        )


@pytest.mark.parametrize(
    ("forecast", "score"),
    [(forecast_direction, "up_probability"), (forecast_volume, "forecast")],
)
def test_forecasts_have_no_lookahead_bias(spark, sample_dir, forecast, score):
    stored_bars = read_table(spark, sample_dir, "price_bars")
    bars = priced_bars(stored_bars, "high_price", "low_price", "volume")
    perturbed_bars = bars.selectExpr(
        "* EXCEPT (close_price, volume)",
        *(
            f"IF(trade_date > DATE'{SPLIT_DATE}', 1D, {c}) AS {c}"
            for c in ("close_price", "volume")
        ),
    )
    original_scores, perturbed_scores = (
        select_as_of(forecast(df, SPLIT_DATE), SPLIT_DATE)
        .select("stock_id", score)
        .toArrow()
        for df in (bars, perturbed_bars)
    )
    assert original_scores.num_rows > 0
    assert_same_rows(original_scores, perturbed_scores)


def test_bad_bar_detector_scores_corrected_bars_higher(spark, data_dir):
    bars = table("correct_bars", data_dir)
    expected = bars[bars.trade_date >= SPLIT_DATE].reset_index(drop=True)
    predictions = collect_predictions(models.bad_bar_detector, spark, data_dir)
    pd.testing.assert_frame_equal(
        predictions.drop(columns="suspicion"), expected[[*BAR_KEY, "corrected"]]
    )
    assert predictions.suspicion.between(0, 1).all()
    if predictions.corrected.sum() >= 15:
        assert roc_auc(predictions.corrected, predictions.suspicion) > 0.9


def test_holdout_corrections_do_not_leak_into_detector_training(spark, sample_dir):
    stored_bars, corrections = read_tables(
        spark, sample_dir, "price_bars", "bar_corrections"
    )
    holdout_corrections = corrections.where(corrections.trade_date >= SPLIT_DATE)
    scores = values(
        score_bad_bars(dedupe_bars(stored_bars), holdout_corrections, SPLIT_DATE),
        "suspicion",
    )
    assert len(set(scores)) == 1


def test_models_learn_synthetic_patterns(spark, planted_dir):
    direction_predictions = collect_predictions(
        models.next_day_direction_model, spark, planted_dir
    )
    assert (
        roc_auc(direction_predictions.went_up, direction_predictions.up_probability)
        > 0.75
    )
    volume_predictions = collect_predictions(
        models.volume_forecast_model, spark, planted_dir
    )
    actual = volume_predictions.next_log_volume
    assert mean_squared_error(actual, volume_predictions.forecast) < 0.65 * actual.var()
    bars = collect_predictions(models.bad_bar_detector, spark, planted_dir)
    assert bars.suspicion[bars.corrected].min() > bars.suspicion[~bars.corrected].max()


def test_models_without_training_examples_still_score(spark, odd_dir):
    for query in (models.next_day_direction_model, models.volume_forecast_model):
        predictions = (
            query(spark, odd_dir, split_date=date(2000, 1, 1)).toArrow().to_pandas()
        )
        assert len(predictions) > 0
        assert np.isfinite(predictions.iloc[:, -1]).all()


def test_stock_clusters_have_low_within_cluster_variance(spark, data_dir):
    returns = table("priced_bars", data_dir).query("abs(daily_return) <= 0.25")
    by_stock = returns.assign(money=np.log1p(returns.amount.clip(lower=0))).groupby(
        "stock_id"
    )
    expected = by_stock.agg(
        mean_return=("daily_return", "mean"),
        volatility=("daily_return", "std"),
        liquidity=("money", "mean"),
    )[by_stock.size() >= 60]
    result = models.stock_behaviour_clusters(spark, data_dir).toArrow().to_pandas()
    actual = result.set_index("stock_id").sort_index()
    pd.testing.assert_frame_equal(
        actual.drop(columns="cluster_no"), expected, rtol=1e-9
    )

    scaled_features = (expected - expected.mean()) / expected.std(ddof=0)
    centroids = scaled_features.groupby(actual.cluster_no).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == actual.cluster_no).mean() >= 0.95
    assert (
        distances[np.arange(len(actual)), actual.cluster_no].sum()
        <= 0.5 * scaled_features.size
    )


def label_synthetic_regimes(spark, output_dir, daily_volatility, stale_day=None):
    """Return regime labels by date for a synthetic 20-stock market with one corrupt close price."""
    rng = np.random.default_rng(6)
    days = weekdays(len(daily_volatility))
    closes = 100 * np.cumprod(
        1
        + rng.normal(0, daily_volatility)
        + rng.normal(0, daily_volatility, (20, 300)),
        axis=1,
    )
    closes[3, 20] *= 10
    if stale_day:
        closes[:, stale_day] = closes[:, stale_day - 1]
    rows = [
        make_bar(str(n), day, close)
        for n in range(20)
        for day, close in zip(days, closes[n])
    ]
    securities = [security(str(n)) for n in range(20)]
    holidays = [{"holiday_date": days[stale_day]}] if stale_day else []
    export_dir = write_export(
        output_dir,
        price_bars=assign_ids("bar_id", rows),
        securities=securities,
        market_holidays=holidays,
    )
    return dict(
        values(models.market_regimes(spark, export_dir), "trade_date", "regime")
    )


def test_regimes_detect_synthetic_high_volatility_periods(spark, tmp_path):
    is_volatile = np.isin(np.arange(300) // 50, [1, 4])
    labels = label_synthetic_regimes(
        spark, tmp_path, np.where(is_volatile, 0.025, 0.008)
    )
    assert list(labels) == weekdays(300)
    assert (
        np.mean([regime == "stormy" for regime in labels.values()] == is_volatile) > 0.9
    )


def test_regimes_label_constant_volatility_as_calm_and_skip_holidays(spark, tmp_path):
    days = weekdays(300)
    labels = label_synthetic_regimes(
        spark, tmp_path, np.full(300, 0.015), stale_day=100
    )
    assert labels == dict.fromkeys(days[:100] + days[101:], "calm")


def test_every_trading_day_has_regime_and_index_metrics(spark, data_dir):
    expected_sql = f"""
        WITH days AS (
            SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE
                AS trade_date
            FROM price_bars
        )
        SELECT trade_date, coalesce(stocks, 0) AS stocks, mean_return
        FROM days LEFT JOIN ({load_statement("equal_weight_index")}) USING (trade_date)
        WHERE isodow(trade_date) < 6
            AND trade_date NOT IN (SELECT holiday_date FROM market_holidays)
    """
    labelled = models.market_regimes(spark, data_dir).where(
        "regime IN ('calm', 'stormy')"
    )
    assert_same_rows(
        labelled["trade_date", "stocks", "mean_return"], run_sql(expected_sql, data_dir)
    )


def test_sample_regimes_persist_and_separate_volatility_as_well_as_monthly_baseline(
    spark, sample_dir
):
    regimes = (
        models.market_regimes(spark, sample_dir)
        .toArrow()
        .sort_by("trade_date")
        .to_pandas()
    )
    squared_returns = regimes.mean_return**2
    is_volatile = regimes.regime == "stormy"
    monthly_variance = squared_returns.groupby(
        pd.to_datetime(regimes.trade_date).dt.to_period("M")
    ).transform("mean")

    def volatility_ratio(mask):
        return np.sqrt(squared_returns[mask].mean() / squared_returns[~mask].mean())

    assert volatility_ratio(is_volatile) > 0.95 * volatility_ratio(
        monthly_variance > squared_returns.mean()
    )
    assert 0.1 < is_volatile.mean() < 0.9
    assert len(regimes) > 10 * (is_volatile != is_volatile.shift()).sum()


def test_sample_stormy_regime_has_higher_volatility_than_calm(spark, sample_dir):
    regimes = models.market_regimes(spark, sample_dir).toArrow().to_pandas()
    volatility = regimes.groupby("regime", dropna=False).volatility.mean()
    assert list(volatility.sort_values().index) == ["calm", "stormy"]


def test_flat_market_yields_single_cluster_and_regime(spark, tmp_path):
    rows = [make_bar(stock_id, day, 10.0) for stock_id in "ab" for day in weekdays(200)]
    export_dir = write_export(
        tmp_path, price_bars=assign_ids("bar_id", rows), securities=[security("a")]
    )
    assert values(models.stock_behaviour_clusters(spark, export_dir), "cluster_no") == [
        0,
        0,
    ]
    assert set(values(models.market_regimes(spark, export_dir), "regime")) == {"calm"}
    forecasts = values(models.volume_forecast_model(spark, export_dir), "forecast")
    assert forecasts == pytest.approx([np.log(1000)] * len(forecasts))
