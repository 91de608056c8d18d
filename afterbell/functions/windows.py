"""SQL window expressions over each stock's bars.

The input must have at most one bar per stock and date. This bounds each window partition by the
calendar length, regardless of duplicate deliveries. All expressions share one shuffle and sort.
"""

BY_STOCK = "PARTITION BY stock_id ORDER BY trade_date"
BAR_NO = f"row_number() OVER ({BY_STOCK})"

# Spark re-aggregates a sliding frame for every row, so long sums are built from short ones.
_BLOCK_BARS = 20


def lag(expr: str, offset: int = 1) -> str:
    """Return the value ``offset`` bars earlier, or null at the start of the history."""
    return f"lag({expr}, {offset}) OVER ({BY_STOCK})"


def following(expr: str, offset: int = 1) -> str:
    """Return the value ``offset`` bars later, or null at the end of the history."""
    return f"lead({expr}, {offset}) OVER ({BY_STOCK})"


def last_non_null_before(expr: str) -> str:
    """Return the latest non-null value before the current bar, with unbounded lookback."""
    return f"lag({expr}) IGNORE NULLS OVER ({BY_STOCK})"


def trailing(aggregate: str, num_bars: int) -> str:
    """Aggregate over a rolling window of ``num_bars`` bars (fewer at the start of the history)."""
    return f"{aggregate} OVER ({BY_STOCK} ROWS {num_bars - 1} PRECEDING)"


def running(aggregate: str) -> str:
    """Aggregate over all bars up to and including the current one."""
    return f"{aggregate} OVER ({BY_STOCK} ROWS UNBOUNDED PRECEDING)"


def over_full_history(aggregate: str) -> str:
    """Aggregate over all of the stock's bars, including those after the current one."""
    return f"{aggregate} OVER ({BY_STOCK} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def trailing_sum_steps(column: str, num_bars: int) -> list[dict[str, str]]:
    """Return the sequence of projections that computes the rolling sum ``<column>_sum<num_bars>``.

    A 240-bar sum adds twelve lagged 20-bar sums instead of 240 values. Unlike subtracting running
    totals, this confines the floating-point error from a huge bad value to the windows it is in.
    """
    output_col = f"{column}_sum{num_bars}"
    if num_bars <= _BLOCK_BARS or num_bars % _BLOCK_BARS:
        return [{output_col: trailing(f"sum({column})", num_bars)}]
    block_col = f"{column}_sum{_BLOCK_BARS}"
    lags = (
        f"lag({block_col}, {offset}, 0D) OVER ({BY_STOCK})"
        for offset in range(_BLOCK_BARS, num_bars, _BLOCK_BARS)
    )
    return [
        *trailing_sum_steps(column, _BLOCK_BARS),
        {output_col: " + ".join([block_col, *lags])},
    ]
