"""Technical indicator definitions.

An indicator computes intermediate values over recent bars, such as a sum or a range, and derives
its output columns from them. Each intermediate is defined twice: with window functions to evaluate
every bar, and over ``history`` (an array of a stock's bars, latest first) to evaluate only the last
bar. Outputs are null until ``bars_seen`` reaches their warm-up period. Spans count bars, not days.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from afterbell.functions.smoothing import Averages, MacdAverages, RsiAverages
from afterbell.functions.sql import exceeds
from afterbell.functions.windows import lag, trailing, trailing_sum_steps

# Spans of the stored moving averages, in bars: from a trading week to a trading year.
PRICE_SPANS = (5, 10, 20, 60, 120, 240)
VOLUME_SPANS = (5, 10, 20, 60)
BIAS_SPANS = (20, 60, 240)

# Scale factor for closes whose squares overflow. A power of two, so scaling loses no precision.
_OVERFLOW_SCALE = f"{2.0**600!r}D"

# Successive projections, each a mapping from column name to SQL expression.
Steps = Sequence[dict[str, str]]


@dataclass(frozen=True)
class Indicator:
    """Output columns and the intermediate values or recursive averages they depend on."""

    outputs: dict[str, str]
    at_every_bar: Steps = ()
    at_last_bar: Steps = ()
    averages: Sequence[Averages] = ()


def merge_steps(sequences: Iterable[Steps]) -> Steps:
    """Merge independent step sequences by position to share projections and deduplicate columns."""
    return [
        {name: expression for step in steps for name, expression in step.items()}
        for steps in zip_longest(*sequences, fillvalue={})
    ]


def combine_indicators(indicators: Sequence[Indicator]) -> Indicator:
    """Combine several indicators into a single ``Indicator``."""
    return Indicator(
        {
            name: expr
            for indicator in indicators
            for name, expr in indicator.outputs.items()
        },
        merge_steps(indicator.at_every_bar for indicator in indicators),
        merge_steps(indicator.at_last_bar for indicator in indicators),
        [averages for indicator in indicators for averages in indicator.averages],
    )


def _require_positive(*spans: int) -> None:
    if not spans or min(spans) < 1:
        raise ValueError(f"spans must be positive numbers of bars, got {spans}")


def _null_before_bar(bar_no: int, expr: str) -> str:
    return f"IF(bars_seen >= {bar_no}, {expr}, NULL)"


def _above_flag(fast: str, slow: str) -> str:
    return f"IF({exceeds(fast, slow)}, 1, 0)"


def _array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (total, value) -> total + value)"


def _trailing_values(column: str, num_bars: int, offset: str = "0") -> str:
    """Build an array of a column's ``num_bars`` trailing values as of ``offset`` bars ago."""
    return f"slice(history, {offset} + 1, {num_bars}).{column}"


def _map_lags(num_bars: int, expr: str) -> str:
    """Build an array of ``expr`` evaluated at each lag ``back`` from 0 to ``num_bars - 1``."""
    return f"transform(sequence(0, {num_bars - 1}), back -> {expr})"


def _indicator_from_sums(
    column: str, spans: Sequence[int], outputs: dict[str, str]
) -> Indicator:
    _require_positive(*spans)
    return Indicator(
        outputs,
        merge_steps(trailing_sum_steps(column, span) for span in spans),
        [
            {
                f"{column}_sum{span}": _array_sum(_trailing_values(column, span))
                for span in spans
            }
        ],
    )


def moving_average(column: str, prefix: str, spans: Sequence[int]) -> Indicator:
    """Define ``<prefix><span>``: a column's moving average, null until the window is full."""
    means = {
        f"{prefix}{n}": _null_before_bar(n, f"{column}_sum{n} / {n}") for n in spans
    }
    return _indicator_from_sums(column, spans, means)


def price_ma(spans: Sequence[int] = PRICE_SPANS) -> Indicator:
    """Define ``price_ma<span>``: simple moving averages of the close."""
    return moving_average("close_price", "price_ma", spans)


def volume_ma(spans: Sequence[int] = VOLUME_SPANS) -> Indicator:
    """Define ``vol_ma<span>``: simple moving averages of the volume, in its stored unit."""
    return moving_average("volume", "vol_ma", spans)


def bias(spans: Sequence[int] = BIAS_SPANS) -> Indicator:
    """Define ``bias<span>``: percent deviation of the close from its moving average.

    The result is null if the average is 0. Partial windows use the available bars. Values are
    rounded half to even to two decimal places.
    """

    def percent_deviation(span: int) -> str:
        mean = f"(close_price_sum{span} / least(bars_seen, {span}))"
        # Adding zero normalizes -0.0 to 0.0.
        return f"rint(try_divide(close_price - {mean}, {mean}) * 100 * 100) / 100 + 0D"

    return _indicator_from_sums(
        "close_price", spans, {f"bias{span}": percent_deviation(span) for span in spans}
    )


def momentum(span: int = 10, ma_span: int = 10) -> Indicator:
    """Define ``mtm`` (change in close over a span), its moving average and an above-average flag."""
    _require_positive(span, ma_span)
    mtm = _null_before_bar(span + 1, "move")
    mtm_ma = _null_before_bar(span + ma_span, f"move_sum / {ma_span}")
    price_change = (
        f"get(history, back).close_price - get(history, back + {span}).close_price"
    )
    return Indicator(
        {"mtm": mtm, "mtm_ma": mtm_ma, "mtm_signal": _above_flag(mtm, mtm_ma)},
        at_every_bar=[
            {"move": f"close_price - {lag('close_price', span)}"},
            {"move_sum": trailing("sum(move)", ma_span)},
        ],
        at_last_bar=[
            {"moves": _map_lags(ma_span, price_change)},
            {"move": "moves[0]", "move_sum": _array_sum("moves")},
        ],
    )


def stochastic_kd(range_span: int = 9, k_span: int = 3, d_span: int = 3) -> Indicator:
    """Define the slow stochastic oscillator: the close's position in its recent high-low range.

    %K is smoothed once and %D twice, using simple moving averages. A zero-width range gives a fast
    %K of 0, and slow %K is null until %D has warmed up.
    """
    _require_positive(range_span, k_span, d_span)

    def fast_k(close: str, high: str, low: str) -> str:
        return f"coalesce(try_divide(100 * ({close} - {low}), {high} - {low}), 0D)"

    window_fast_k = fast_k(
        "close_price",
        trailing("max(high_price)", range_span),
        trailing("min(low_price)", range_span),
    )
    history_fast_k = fast_k(
        "get(history, back).close_price",
        f"array_max({_trailing_values('high_price', range_span, 'back')})",
        f"array_min({_trailing_values('low_price', range_span, 'back')})",
    )
    history_slow_k = f"{_array_sum(f'slice(fast_ks, back + 1, {k_span})')} / {k_span}"
    warm_up = range_span + k_span + d_span - 2
    k_line = _null_before_bar(warm_up, "k_line")
    d_line = _null_before_bar(warm_up, "d_line")
    return Indicator(
        {"slow_k": k_line, "slow_d": d_line, "kd_signal": _above_flag(k_line, d_line)},
        at_every_bar=[
            {"fast_k": window_fast_k},
            {"k_line": trailing("avg(fast_k)", k_span)},
            {"d_line": trailing("avg(k_line)", d_span)},
        ],
        at_last_bar=[
            {"fast_ks": _map_lags(k_span + d_span - 1, history_fast_k)},
            {"k_lines": _map_lags(d_span, history_slow_k)},
            {"k_line": "k_lines[0]", "d_line": f"{_array_sum('k_lines')} / {d_span}"},
        ],
    )


def macd(
    fast: int = 12, slow: int = 26, signal: int = 9, compat: bool = False
) -> Indicator:
    """Define the MACD line, signal line, histogram and color flag (0 for a negative histogram).

    All three series are null until the signal line has warmed up. ``compat`` always sets the color
    to 1, for appending to a legacy indicator table that uses that convention.
    """
    _require_positive(fast, slow, signal)
    if fast > slow:
        raise ValueError(
            f"the fast span {fast} must not be longer than the slow span {slow}"
        )
    warm_up = slow + signal - 1
    histogram = _null_before_bar(warm_up, "ema_fast - ema_slow - ema_signal")
    outputs = {
        "macd": _null_before_bar(warm_up, "ema_fast - ema_slow"),
        "macd_signal": _null_before_bar(warm_up, "ema_signal"),
        "macd_hist": histogram,
        "macd_color": "1" if compat else f"1 - {_above_flag('0', histogram)}",
    }
    return Indicator(outputs, averages=[MacdAverages(fast, slow, signal)])


def rsi(fast: int = 6, slow: int = 12) -> Indicator:
    """Define the fast and slow relative strength index (RSI) and a fast-above-slow flag.

    The RSI is 0 for a stock whose close has never changed.
    """
    _require_positive(fast, slow)
    lines = {
        f"rsi{n}": _null_before_bar(
            n + 1, f"coalesce(try_divide(100 * gain{n}, gain{n} + loss{n}), 0D)"
        )
        for n in (fast, slow)
    }
    flag = _above_flag(lines[f"rsi{fast}"], lines[f"rsi{slow}"])
    averages = [RsiAverages(span) for span in sorted({fast, slow})]
    return Indicator(lines | {"rsi_signal": flag}, averages=averages)


def bollinger(span: int = 20, up: float = 2.0, down: float = 2.0) -> Indicator:
    """Define Bollinger Bands, ``up`` and ``down`` population standard deviations from the mean."""
    mean = f"close_price_sum{span} / {span}"
    bands = {
        "bb_upper": _null_before_bar(span, f"{mean} + {up}D * deviation"),
        "bb_middle": _null_before_bar(span, mean),
        "bb_lower": _null_before_bar(span, f"{mean} - {down}D * deviation"),
    }
    # Centering on the latest close keeps the squares small, and exactly 0 for a constant price.
    offsets = f"transform({_trailing_values('close_price', span)}, close -> close - close_price)"

    def scaled_stddev(scale: str) -> str:
        mean_square = f"{_array_sum(f'transform(offsets, gap -> pow(gap / {scale}, 2))')} / {span}"
        variance = f"{mean_square} - pow({_array_sum('offsets')} / {scale} / {span}, 2)"
        return f"sqrt(greatest({variance}, 0D))"

    safe_stddev = {
        "deviation": f"IF(in_ones < double('inf'), in_ones, in_huge_units * {_OVERFLOW_SCALE})"
    }
    window_stddev = {
        "in_ones": trailing("stddev_pop(close_price)", span),
        "in_huge_units": trailing(f"stddev_pop(close_price / {_OVERFLOW_SCALE})", span),
    }
    history_stddev = {
        "in_ones": scaled_stddev("1D"),
        "in_huge_units": scaled_stddev(_OVERFLOW_SCALE),
    }
    stddev = Indicator(
        {},
        at_every_bar=[window_stddev, safe_stddev],
        at_last_bar=[{"offsets": offsets}, history_stddev, safe_stddev],
    )
    return combine_indicators(
        [_indicator_from_sums("close_price", [span], bands), stddev]
    )


def stored_indicators(compat: bool = False) -> list[Indicator]:
    """Return the indicators stored in the indicator table."""
    return [
        price_ma(),
        bias(),
        momentum(),
        volume_ma(),
        stochastic_kd(),
        macd(compat=compat),
        rsi(),
        bollinger(),
    ]
