"""Calm and stormy (high-volatility) market regimes, detected with a two-state hidden Markov model.

Spark aggregates the whole market to a few features per trading day. With only one row per day, the
result is small enough to collect, so the model is fitted in NumPy.
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from afterbell.functions.indicators import price_ma, stochastic_kd
from afterbell.functions.sql import date_in, exceeds, summarize, with_columns
from afterbell.operators.bars import MISPRINT_RETURN_THRESHOLD, with_returns
from afterbell.operators.indicators import with_indicators
from afterbell.operators.securities import keep_listed
from afterbell.sources.scratch import materialize

# Weight of each feature in the log-likelihood. Breadth is down-weighted because it is highly
# correlated with the mean return, and indicator levels because they are autocorrelated.
_FEATURE_WEIGHTS = {
    "mean_return": 1.0,
    "ln(nullif(volatility, 0))": 0.5,
    "net_advances": 0.25,
    "above_ma20_share": 0.02,
    "mean_slow_k": 0.02,
}

# The prior odds against a regime change on any given day.
_EXPECTED_REGIME_DAYS = 40
# A day starts as stormy if squared returns are above average in a centered window of this size.
_INIT_WINDOW_DAYS = 21
_MAX_ITERATIONS = 20


def compute_daily_market_features(
    priced_bars: DataFrame, securities: DataFrame
) -> DataFrame:
    """Aggregate the returns, volatility, breadth and indicator levels of listed stocks by date."""
    indicators = with_indicators(
        keep_listed(priced_bars, securities), price_ma([20]), stochastic_kd()
    )
    return_expr = (
        f"IF(abs(daily_return) <= {MISPRINT_RETURN_THRESHOLD}, daily_return, NULL)"
    )
    return summarize(
        with_columns(with_returns(indicators), move=return_expr),
        ["trade_date"],
        stocks="count(move)",
        mean_return="avg(move)",
        volatility="sqrt(avg(move * move))",
        net_advances="avg(signum(move))",
        above_ma20_share=f"avg(double({exceeds('close_price', 'price_ma20')}))",
        mean_slow_k="avg(IF(slow_k BETWEEN 0 AND 100, slow_k, NULL))",
    )


def _compute_log_likelihoods(
    features: np.ma.MaskedArray, state_mask: np.ndarray
) -> np.ndarray:
    """Return each day's weighted log-likelihood under Gaussians fitted to one state's days."""
    # Add one pseudo-observation of the overall variance to avoid overfitting a short regime.
    samples = features[state_mask]
    n_days = state_mask.sum()
    variances = (samples.var(axis=0) * n_days + features.var(axis=0)) / (n_days + 1)
    log_probs = (
        -(np.ma.log(variances) + (features - samples.mean(axis=0)) ** 2 / variances) / 2
    )
    return log_probs.filled(0) @ np.array(list(_FEATURE_WEIGHTS.values()))


def _viterbi_decode(log_probs: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the most likely two-state sequence (the Viterbi path) and its log-likelihood."""
    scores, switch_history = log_probs[0], []
    for day_log_probs in log_probs[1:]:
        switch_scores = scores[::-1] - math.log(_EXPECTED_REGIME_DAYS)
        switch_history.append(switch_scores > scores)
        scores = np.maximum(switch_scores, scores) + day_log_probs
    states = [int(scores.argmax())]
    for switches in reversed(switch_history):
        states.append(states[-1] ^ int(switches[states[-1]]))
    return np.array(states[::-1], bool), scores.max()


def _detect_stormy_days(features: np.ma.MaskedArray) -> np.ndarray:
    """Flag stormy days by Viterbi training. All are calm unless two states fit better than one."""
    all_calm = np.zeros(len(features), bool)
    sq_returns = features[:, 0].filled(0) ** 2
    if len(features) < _INIT_WINDOW_DAYS:
        return all_calm
    stormy = (
        np.convolve(sq_returns - sq_returns.mean(), np.ones(_INIT_WINDOW_DAYS), "same")
        > 0
    )
    for _ in range(_MAX_ITERATIONS):
        if stormy.all() or not stormy.any():
            return all_calm
        log_probs = np.column_stack(
            [_compute_log_likelihoods(features, mask) for mask in (~stormy, stormy)]
        )
        previous_stormy, (stormy, path_score) = stormy, _viterbi_decode(log_probs)
        if (stormy == previous_stormy).all():
            break
    if path_score - _compute_log_likelihoods(features, ~all_calm).sum() <= math.log(
        len(features)
    ):
        return all_calm
    return stormy if sq_returns[stormy].mean() > sq_returns[~stormy].mean() else ~stormy


def label_regimes(
    priced_bars: DataFrame, securities: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Return each trading day with its ``compute_daily_market_features`` columns and ``regime``.

    The regime is ``calm`` or ``stormy``. It is fitted on the full history, so it is descriptive,
    not predictive. A day without returns has 0 ``stocks`` and the regime of the surrounding days.
    """
    joined = trading_days.join(
        compute_daily_market_features(priced_bars, securities), "trade_date", "left"
    )
    daily_features = materialize(joined.fillna({"stocks": 0}), "market-days")
    rows = sorted(daily_features.selectExpr("trade_date", *_FEATURE_WEIGHTS).collect())
    features = np.array([row[1:] for row in rows], float).reshape(
        len(rows), len(_FEATURE_WEIGHTS)
    )
    is_stormy = _detect_stormy_days(np.ma.masked_invalid(features))
    stormy_expr = date_in(
        "trade_date", (row[0] for row, flag in zip(rows, is_stormy) if flag)
    )
    return with_columns(daily_features, regime=f"IF({stormy_expr}, 'stormy', 'calm')")
