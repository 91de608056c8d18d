"""Indicator-based events and screens. All inputs must have one bar per stock and date."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame

from afterbell.functions.indicators import (
    PRICE_SPANS,
    bollinger,
    macd,
    momentum,
    price_ma,
    rsi,
    stochastic_kd,
    volume_ma,
)
from afterbell.functions.sql import (
    exceeds,
    labels_where,
    explode_variants,
    summarize,
    with_columns,
)
from afterbell.functions.windows import BAR_NO, following, lag, running
from afterbell.operators.bars import scan_history, select_as_of
from afterbell.operators.indicators import (
    last_indicators,
    with_current_and_previous,
    with_indicators,
)
from afterbell.operators.ranking import exact_median, with_place
from afterbell.operators.securities import keep_listed
from afterbell.schemas import BAR_KEY
from afterbell.sources.scratch import materialize

# The (fast, slow) columns of each crossover indicator.
CROSSING_LINES = {
    "kd": ("slow_k", "slow_d"),
    "macd": ("macd", "macd_signal"),
    "mtm": ("mtm", "mtm_ma"),
    "rsi": ("rsi6", "rsi12"),
    "ma": ("price_ma5", "price_ma20"),
}

_BULLISH_SIGNALS = {
    "kd": "kd_signal = 1",
    "macd": exceeds("macd_hist", 0),
    "mtm": "mtm_signal = 1",
    "rsi": "rsi_signal = 1",
    "trend": f"price_ma60 > 0 AND {exceeds('close_price', 'price_ma60')}",
}

# Square roots amplify floating-point error, so bands and average volumes use a wider tolerance.
_BAND_MARGIN = 1e-6


def with_signals(df: DataFrame) -> DataFrame:
    """Add the bullish ``signals`` and their count as ``score``. Requires indicators and a close."""
    bullish = f"array_compact({labels_where(_BULLISH_SIGNALS)})"
    return with_columns(df, bullish=bullish).selectExpr(
        *df.columns, "size(bullish) AS score", "array_join(bullish, ',') AS signals"
    )


def rank_by_signals(df: DataFrame) -> DataFrame:
    """Rank indicator rows per date by score, then amount. Requires the close and amount columns."""
    scored = with_signals(df).select(
        *BAR_KEY, "close_price", "amount", "score", "signals"
    )
    return with_place(
        scored, ["score", "amount"], tie_break="stock_id", within=["trade_date"]
    )


def screen_signals(bars: DataFrame, securities: DataFrame, as_of: date) -> DataFrame:
    """Rank listed stocks on a date by bullish signal count, then by traded amount."""
    history = keep_listed(scan_history(bars, as_of), securities)
    latest = last_indicators(
        history, stochastic_kd(), macd(), momentum(), rsi(), price_ma([60])
    )
    return rank_by_signals(select_as_of(latest, as_of)).drop("trade_date")


def _detect_crossings(bars: DataFrame, *extra_cols: str) -> DataFrame:
    above = {name: exceeds(fast, slow) for name, (fast, slow) in CROSSING_LINES.items()}
    # Reduce windowed indicators to flags first to minimize the data sent through the NumPy step.
    flags = with_indicators(
        bars, stochastic_kd(), momentum(), price_ma([5, 20])
    ).selectExpr(
        *dict.fromkeys([*BAR_KEY, "close_price", *extra_cols]),
        *(f"{above[name]} AS {name}_above" for name in ("kd", "mtm", "ma")),
        *(f"{lag(above[name])} AS {name}_was_above" for name in ("kd", "mtm", "ma")),
    )
    recursive_flags = {}
    for name in ("macd", "rsi"):
        fast, slow = CROSSING_LINES[name]
        recursive_flags[f"{name}_above"] = above[name]
        recursive_flags[f"{name}_was_above"] = exceeds(
            f"previous_{fast}", f"previous_{slow}"
        )
    unpivot_expr = explode_variants(
        {
            "indicator": f"'{name}'",
            "above": f"{name}_above",
            "was_above": f"{name}_was_above",
        }
        for name in CROSSING_LINES
    )
    return (
        with_columns(with_current_and_previous(flags, macd(), rsi()), **recursive_flags)
        .selectExpr(*BAR_KEY, *extra_cols, unpivot_expr)
        .where("above != was_above")
        .selectExpr(
            *BAR_KEY,
            "indicator",
            "IF(above, 'golden', 'death') AS crossing",
            *extra_cols,
        )
    )


def find_crossovers(bars: DataFrame) -> DataFrame:
    """Find bars where a fast line moves above its slow line (golden) or stops being above (death).

    Both lines must be non-null on the previous bar, so the end of the warm-up is not a crossover.
    """
    return _detect_crossings(bars, "close_price")


def summarize_crossover_returns(
    bars: DataFrame, horizons: Sequence[int] = (5, 20, 60)
) -> DataFrame:
    """Compute mean and median forward returns and the win rate per crossover type and horizon."""
    close = "IF(close_price > 0, close_price, NULL)"
    returns = {f"return{n}": f"{following(close, n)} / {close} - 1" for n in horizons}
    events = _detect_crossings(with_columns(bars, **returns), *returns)
    by_horizon = explode_variants(
        {"horizon": str(n), "outcome": f"return{n}"} for n in horizons
    )
    outcomes = (
        materialize(events.drop(*BAR_KEY), "crossings")
        .selectExpr("indicator", "crossing", by_horizon)
        .where("outcome IS NOT NULL")
    )
    group_cols = ["indicator", "crossing", "horizon"]
    stats = summarize(
        outcomes,
        group_cols,
        outcomes="count(*)",
        mean_return="avg(outcome)",
        win_rate="count_if(outcome > 0) / count(*)",
    )
    return stats.join(
        exact_median(outcomes, group_cols, "outcome"), group_cols
    ).selectExpr(
        *group_cols, "outcomes", "mean_return", "median AS median_return", "win_rate"
    )


def find_stochastic_streaks(
    bars: DataFrame, overbought: float = 80, oversold: float = 20, min_bars: int = 3
) -> DataFrame:
    """Find streaks of consecutive bars in which the slow K stays overbought or oversold."""
    state = f"""CASE WHEN {exceeds('slow_k', overbought)} THEN 'overbought'
                     WHEN {exceeds(str(oversold), 'slow_k')} THEN 'oversold' END"""
    boundaries = with_columns(
        with_columns(with_indicators(bars, stochastic_kd()), state=state),
        bar_no=BAR_NO,
        starts=f"state IS DISTINCT FROM {lag('state')}",
        ends=f"state IS DISTINCT FROM {following('state')}",
        ongoing=f"{following('trade_date')} IS NULL",
    ).where("state IS NOT NULL AND (starts OR ends)")
    streaks = with_columns(
        boundaries,
        start_date=running("max(IF(starts, trade_date, NULL))"),
        bars=f"bar_no + 1 - {running('max(IF(starts, bar_no, NULL))')}",
    )
    return streaks.where(f"ends AND bars >= {min_bars}").selectExpr(
        "stock_id", "start_date", "trade_date AS end_date", "state", "bars", "ongoing"
    )


def keep_outside_bands(df: DataFrame) -> DataFrame:
    """Filter to positive closes beyond ``bb_upper`` or ``bb_lower``, adding the side and band."""
    side = f"""CASE WHEN {exceeds('close_price', 'bb_upper', _BAND_MARGIN)} THEN 'up'
                    WHEN {exceeds('bb_lower', 'close_price', _BAND_MARGIN)} THEN 'down' END"""
    breakouts = with_columns(df, side=side).where(
        "close_price > 0 AND side IS NOT NULL"
    )
    return with_columns(breakouts, band="IF(side = 'up', bb_upper, bb_lower)")


def band_breakouts(bars: DataFrame, min_volume_ratio: float = 2) -> DataFrame:
    """Find Bollinger band breakouts with volume above a multiple of the prior 20-bar average."""
    avg_volume = lag(f"IF(vol_ma20 > {_BAND_MARGIN}, vol_ma20, NULL)")
    with_ratio = with_columns(
        with_indicators(bars, bollinger(), volume_ma([20])),
        volume_ratio=f"volume / {avg_volume}",
    )
    return keep_outside_bands(
        with_ratio.where(exceeds("volume_ratio", min_volume_ratio))
    ).select(*BAR_KEY, "side", "close_price", "band", "volume_ratio")


def sweep_average_rules(
    priced_bars: DataFrame, spans: Sequence[int] = PRICE_SPANS
) -> DataFrame:
    """Backtest a moving average crossover strategy for every stock and pair of spans.

    A position is held if fast was above slow on the previous bar. One aggregation scores all pairs.
    """
    pairs = {
        f"{fast}_{slow}": (fast, slow) for fast, slow in combinations(sorted(spans), 2)
    }
    signal_exprs = {
        f"on{pair}": f"{exceeds(f'price_ma{fast}', f'price_ma{slow}')} IS TRUE"
        for pair, (fast, slow) in pairs.items()
    }
    positions = with_columns(
        with_columns(with_indicators(priced_bars, price_ma(spans)), **signal_exprs),
        log_growth=f"ln(close_price / {lag('close_price')})",
        **{f"held{pair}": f"{lag(f'on{pair}')} IS TRUE" for pair in pairs},
    )
    scores = {
        f"score{pair}": f"""struct(
            {fast} AS fast_bars,
            {slow} AS slow_bars,
            count_if(on{pair} AND NOT held{pair}) AS entries,
            count_if(held{pair}) AS held_bars,
            exp(sum(IF(held{pair}, log_growth, 0D))) AS growth)"""
        for pair, (fast, slow) in pairs.items()
    }
    return summarize(positions, ["stock_id"], **scores).selectExpr(
        "stock_id", f"inline(array({', '.join(scores)}))"
    )
