"""Forecasts of each stock's next bar.

Features have no look-ahead. Models train on examples whose next bar is dated before the split date
and score bars dated on or after it, so no scored outcome leaks into training.
"""

from datetime import date

from pyspark.sql import DataFrame

from afterbell.functions.indicators import (
    bias,
    macd,
    moving_average,
    rsi,
    stochastic_kd,
)
from afterbell.functions.sql import date_literal, alias_exprs, with_columns
from afterbell.functions.windows import following, lag
from afterbell.models.linear import clip_feature, fit_least_squares, fit_logistic
from afterbell.operators.indicators import with_indicators
from afterbell.schemas import BAR_KEY
from afterbell.sources.scratch import materialize

# Each feature is scaled to roughly unit magnitude.
_DIRECTION_FEATURES = {
    "move": clip_feature("(close_price / close1 - 1) / 0.02", 3),
    "move_sign": "signum(close_price - close1)",
    "move_before": clip_feature("(close1 / close2 - 1) / 0.02", 3),
    "day_range": clip_feature("(high_price - low_price) / close_price / 0.01", 2),
    "stretch": clip_feature("bias20 / 5", 3),
    "stochastic": clip_feature("(slow_k - 50) / 25", 2),
    "strength": clip_feature("(rsi6 - 50) / 20", 3),
    "trend": clip_feature("macd_hist / close_price / 0.005", 3),
}

# The model predicts a residual from the median of the last three log volumes. Unlike a mean, the
# median ignores a single bad value and adapts quickly when a market transfer changes volume units.
_TYPICAL_LOG_VOLUME = (
    f"sort_array(array(log_volume, {lag('log_volume')}, {lag('log_volume', 2)}))[1]"
)
_VOLUME_SPANS = (1, 2, 5, 10, 20, 60)
_VOLUME_FEATURES = {
    f"excess{n}": clip_feature(f"level{n} - typical", 1.5) for n in _VOLUME_SPANS
}


def _split(
    examples: DataFrame, split_date: date, scratch_name: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the examples once and split them by date into training and test sets."""
    materialized = materialize(
        examples.where("warmed_up AND next_date IS NOT NULL"), scratch_name
    )
    cutoff = date_literal(split_date)
    return materialized.where(f"next_date < {cutoff}"), materialized.where(
        f"trade_date >= {cutoff}"
    )


def forecast_direction(priced: DataFrame, split_date: date) -> DataFrame:
    """Predict the probability that the next close is higher, for bars past the MACD warm-up."""
    with_lags_and_leads = with_columns(
        priced,
        close1=lag("close_price"),
        close2=lag("close_price", 2),
        next_date=following("trade_date"),
        went_up=f"{following('close_price')} > close_price",
    )
    examples = with_indicators(
        with_lags_and_leads, bias([20]), stochastic_kd(), rsi(), macd()
    ).selectExpr(
        *BAR_KEY,
        "next_date",
        "went_up",
        "macd_hist IS NOT NULL AS warmed_up",
        *alias_exprs(_DIRECTION_FEATURES),
    )
    training, test = _split(examples, split_date, "direction-examples")
    model = fit_logistic(training, list(_DIRECTION_FEATURES), "int(went_up)")
    return test.selectExpr(
        *BAR_KEY, "went_up", f"{model.probability()} AS up_probability"
    )


def forecast_volume(bars: DataFrame, split_date: date) -> DataFrame:
    """Predict the next traded bar's log volume once a stock has 60 traded bars of history."""
    traded = with_columns(bars.where("volume > 0"), log_volume="ln(volume)")
    with_averages = with_indicators(
        traded, moving_average("log_volume", "level", _VOLUME_SPANS)
    )
    examples = with_columns(with_averages, typical=_TYPICAL_LOG_VOLUME).selectExpr(
        *BAR_KEY,
        f"{following('trade_date')} AS next_date",
        f"{following('log_volume')} AS next_log_volume",
        "level60 IS NOT NULL AS warmed_up",
        "typical",
        *alias_exprs(_VOLUME_FEATURES),
    )
    training, test = _split(examples, split_date, "volume-examples")
    model = fit_least_squares(
        training, list(_VOLUME_FEATURES), "next_log_volume - typical"
    )
    forecast_expr = f"typical + {model.prediction()} AS forecast"
    return test.selectExpr(*BAR_KEY, "next_log_volume", forecast_expr)
