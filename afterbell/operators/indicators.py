"""Compute technical indicators for all stocks. Inputs must have one bar per stock and date.

Three entry points share the definitions in ``afterbell.functions.indicators``:

* ``with_indicators``: values for every bar, computed over the stock's full history;
* ``compute_latest_indicator_rows``: the table row for each stock's latest bar, for the daily job;
* ``compute_indicator_rows``: table rows for many bars, each computed over its own lookback window,
  for backfills.

Each shuffles the bars once, by stock, and a stock has at most one bar per calendar day.
"""

import sys
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from afterbell.functions.indicators import (
    BIAS_SPANS,
    Indicator,
    Steps,
    combine_indicators,
    macd,
    rsi,
    merge_steps,
    stored_indicators,
)
from afterbell.functions.smoothing import (
    FOLD_INPUTS,
    Averages,
    continued_states,
    restarted_states,
    state_columns,
)
from afterbell.functions.sql import (
    date_in,
    date_literal,
    alias_exprs,
    explode_variants,
    summarize,
    with_columns,
)
from afterbell.functions.windows import BAR_NO, running, over_full_history
from afterbell.operators.bars import lookback_start, scan_history, select_as_of
from afterbell.operators.corrections import correct_bars
from afterbell.operators.securities import keep_listed
from afterbell.operators.series import with_trailing_extremes
from afterbell.operators.skew import bloom_prefilter
from afterbell.schemas import BAR_KEY, HOLDINGS, INDICATORS, LOOKBACK_DAYS, to_ddl
from afterbell.sources.sizing import repartition_by_stock, estimate_num_partitions

# Bar columns required to compute the stored indicators.
INDICATOR_INPUTS = ["high_price", "low_price", "close_price", "volume"]

FLAGS = [
    name
    for name, dtype in INDICATORS.items()
    if dtype == "int" and name not in HOLDINGS
]

_RESUMABLE_INDICATORS = combine_indicators([macd(), rsi()])
RESUMABLE_LINES = ["macd", "macd_signal", "macd_hist", "rsi6", "rsi12"]
RESUMABLE_STATE = state_columns(_RESUMABLE_INDICATORS.averages)


def _apply_steps(df: DataFrame, steps: Steps) -> DataFrame:
    for step in steps:
        df = df.selectExpr("*", *alias_exprs(step))
    return df


def _with_states(
    bars: DataFrame,
    state_fn: Callable,
    averages: Sequence[Averages],
    state_names: Sequence[str] = ("state",),
) -> DataFrame:
    """Append the named state columns by applying ``state_fn`` to each stock's bars in date order.

    The row-number window keeps each stock in a single partition regardless of how the query is
    re-planned. It reuses the shuffle of upstream windows; downstream windows need another shuffle.
    """
    state_ddl = to_ddl(
        {name: f"struct<{to_ddl(state_columns(averages))}>" for name in state_names}
    )
    sorted_bars = with_columns(bars, bar_no=BAR_NO).sortWithinPartitions(*BAR_KEY)
    return sorted_bars.mapInArrow(
        state_fn, f"{to_ddl(dict(sorted_bars.dtypes))}, {state_ddl}"
    )


def with_indicators(bars: DataFrame, *indicators: Indicator) -> DataFrame:
    """Add indicator columns to every bar. Values are null during an indicator's warm-up period."""
    indicator = combine_indicators(indicators)
    if indicator.averages:
        state_fn = partial(continued_states, indicator.averages, False)
        prepared = _apply_steps(bars, indicator.at_every_bar)
        df = _with_states(prepared, state_fn, indicator.averages).select("*", "state.*")
    else:
        df = _apply_steps(
            bars, merge_steps([[{"bars_seen": BAR_NO}], indicator.at_every_bar])
        )
    return df.selectExpr(*bars.columns, *alias_exprs(indicator.outputs))


def with_current_and_previous(
    bars: DataFrame, *recursive_indicators: Indicator
) -> DataFrame:
    """Like ``with_indicators`` for MACD and RSI, adding ``previous_`` columns for the prior bar.

    This avoids the extra shuffle that a ``lag`` over the result would require.
    """
    indicator = combine_indicators(recursive_indicators)
    state_fn = partial(continued_states, indicator.averages, True)
    df = _with_states(bars, state_fn, indicator.averages, ["state", "previous_state"])
    for prefix in ("", "previous_"):
        outputs = {prefix + name: expr for name, expr in indicator.outputs.items()}
        df = df.select("*", f"{prefix}state.*").selectExpr(
            *df.columns, *alias_exprs(outputs)
        )
    return df.drop("state", "previous_state")


def compute_indicator_lines(bars: DataFrame, *indicators: Indicator) -> DataFrame:
    """Apply ``with_indicators`` and return only the key and indicator columns."""
    return with_indicators(bars, *indicators).select(
        *BAR_KEY, *combine_indicators(indicators).outputs
    )


def merge_indicators(base: DataFrame, *indicator_dfs: DataFrame) -> DataFrame:
    """Join separately stored indicator lines to bars. Not needed when using ``with_indicators``.

    Left-joins any number of DataFrames in a single shuffle by unioning them and aggregating to one
    row per stock and date.
    """
    unioned = base.selectExpr("*", "true AS in_base")
    for df in indicator_dfs:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    agg_exprs = {
        name: f"max({name})" for name in unioned.columns if name not in BAR_KEY
    }
    return summarize(unioned, BAR_KEY, **agg_exprs).where("in_base").drop("in_base")


def finalize_indicators(df: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Select the indicator table's columns in schema order, setting nulls and holdings to zero."""

    def build_output_expr(name: str, dtype: str) -> str:
        zero = f"CAST(0 AS {dtype})"
        return zero if name in HOLDINGS else f"coalesce({name}, {zero})"

    exprs = {
        name: build_output_expr(name, dtype)
        for name, dtype in INDICATORS.items()
        if name not in BAR_KEY
    }
    return df.selectExpr(*BAR_KEY, *alias_exprs(exprs), *carried)


def with_invalid_fields(
    df: DataFrame, max_abs_value: float = sys.float_info.max
) -> DataFrame:
    """Add ``bad_fields``, listing the indicator columns that are NaN or out of range for the table.

    Column names are comma-separated in schema order. The value is empty for a valid row.
    """
    # Spark treats NaN as greater than any number, so the range check also catches it.
    limit = f"{min(float(max_abs_value), sys.float_info.max)!r}D"
    fields = [name for name in INDICATORS if name not in BAR_KEY]
    abs_values = ", ".join(f"abs({name})" for name in fields)
    labels = ", ".join(f"'{name}'" for name in fields)
    # Use zip_with instead of a branch per field to keep the generated code for valid rows small.
    label_fn = f"(size, name) -> IF(size > {limit}, name, NULL)"
    invalid_names = (
        f"array_join(zip_with(array({abs_values}), array({labels}), {label_fn}), ',')"
    )
    return with_columns(
        df, bad_fields=f"IF(greatest({abs_values}) > {limit}, {invalid_names}, '')"
    )


def last_indicators(
    bars: DataFrame, *indicators: Indicator, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each stock's latest bar with indicators over its lookback, without a Python stage."""
    indicator = combine_indicators(indicators)
    value_cols = [name for name in bars.columns if name not in BAR_KEY]
    histories = summarize(
        bars,
        ["stock_id"],
        history=f"sort_array(collect_list(struct(trade_date, {', '.join(value_cols)})), false)",
        last_date="max(trade_date)",
    )
    lookback_expr = f"filter(history, bar -> datediff(last_date, bar.trade_date) <= {lookback_days})"
    latest_bars = histories.selectExpr(
        "stock_id",
        "last_date AS trade_date",
        *(f"history[0].{name} AS {name}" for name in value_cols),
        f"{lookback_expr} AS history",
    )
    fold_exprs = {"bars_seen": "size(history)"}
    field_exprs = {}
    for i, averages in enumerate(indicator.averages):
        fold_exprs[f"fold{i}"] = averages.folded()
        field_exprs |= {field: f"fold{i}.{field}" for field in averages.fields}
    prepared = _apply_steps(
        latest_bars, [*FOLD_INPUTS, fold_exprs, field_exprs, *indicator.at_last_bar]
    )
    return prepared.selectExpr(*bars.columns, *alias_exprs(indicator.outputs))


def compute_latest_indicator_rows(bars: DataFrame, compat: bool = False) -> DataFrame:
    """Compute the indicator table row for each stock's latest bar."""
    inputs = bars.select(*BAR_KEY, *INDICATOR_INPUTS)
    return finalize_indicators(last_indicators(inputs, *stored_indicators(compat)))


def compute_indicator_rows(
    bars: DataFrame,
    predicate: str = "true",
    compat: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Compute the indicator table row for every bar that matches the SQL ``predicate``.

    Each row matches what a daily run on its date would store: it uses only its own lookback window,
    and recursive averages are reinitialized at the start of that window. The ``carried`` columns
    are passed through after the indicator columns.
    """
    indicator = combine_indicators(stored_indicators(compat))
    flagged = bars.selectExpr(
        *BAR_KEY, *INDICATOR_INPUTS, *carried, f"({predicate}) IS TRUE AS wanted"
    )
    state_fn = partial(restarted_states, indicator.averages, LOOKBACK_DAYS)
    states = _with_states(
        _apply_steps(flagged, indicator.at_every_bar), state_fn, indicator.averages
    )
    # A window frame can start before the lookback. This only matters where partial spans are used.
    bounded_sums = {
        f"close_price_sum{span}": f"IF(bars_seen < {span}, close_total, close_price_sum{span})"
        for span in BIAS_SPANS
    }
    df = with_columns(states.select("*", "state.*"), **bounded_sums)
    return finalize_indicators(
        df.selectExpr("*", *alias_exprs(indicator.outputs)), carried
    )


def compute_daily_indicators(
    bars: DataFrame, securities: DataFrame, as_of: date, compat: bool = False
) -> DataFrame:
    """Compute the indicator table row for every listed stock that has a bar on ``as_of``."""
    history = keep_listed(scan_history(bars, as_of), securities)
    return select_as_of(compute_latest_indicator_rows(history, compat), as_of)


def compute_indicators_on_dates(
    bars: DataFrame, securities: DataFrame, dates: Sequence[date], compat: bool = False
) -> DataFrame:
    """Like ``compute_daily_indicators``, for one or more dates in a single pass over the bars."""
    start_date, end_date = min(dates), max(dates)
    if start_date == end_date:
        return compute_daily_indicators(bars, securities, start_date, compat)
    date_filter = f"trade_date BETWEEN {date_literal(lookback_start(start_date))} AND {date_literal(end_date)}"
    history = keep_listed(bars.where(date_filter), securities)
    return compute_indicator_rows(history, date_in("trade_date", dates), compat)


def recompute_after_corrections(
    bars: DataFrame, corrections: DataFrame, securities: DataFrame
) -> DataFrame:
    """Recompute indicator rows whose lookback has a corrected bar, ignoring no-op corrections."""
    stock_ids = keep_listed(corrections.select("stock_id").distinct(), securities)
    affected_bars = bars.join(stock_ids, "stock_id", "left_semi")
    corrected_bars = with_columns(
        correct_bars(affected_bars, corrections),
        last_change=running("max(IF(corrected, trade_date, NULL))"),
    )
    return compute_indicator_rows(
        corrected_bars, f"datediff(trade_date, last_change) <= {LOOKBACK_DAYS}"
    )


def with_affected_flag(
    df: DataFrame, changes: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``affected``, true for rows dated 0 to ``reach`` days after a change to their stock."""
    changes_by_stock = summarize(
        changes, ["stock_id"], changes="collect_set(struct(trade_date, reach))"
    )
    in_range = "datediff(trade_date, change.trade_date) BETWEEN 0 AND change.reach"
    is_affected = f"exists(changes, change -> {in_range}) IS TRUE"
    return with_columns(
        df.join(changes_by_stock, "stock_id", how), affected=is_affected
    ).drop("changes")


def recompute_after_changes(
    bars: DataFrame, changes: DataFrame, dates: Collection[date], compat: bool = False
) -> DataFrame:
    """Recompute indicator rows on ``dates`` up to ``reach`` days after a change to their stock."""
    num_partitions = estimate_num_partitions(bars)
    bars = bloom_prefilter(bars, changes, ["stock_id"])
    bars, changes = (
        df.repartition(num_partitions, "stock_id") for df in (bars, changes)
    )
    flagged = with_affected_flag(bars, changes, "inner")
    return compute_indicator_rows(
        flagged, f"affected AND {date_in('trade_date', dates)}", compat
    )


def find_changed_inputs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys of bars that were inserted or deleted, or whose indicator inputs changed."""
    inputs_struct = f"struct({', '.join(INDICATOR_INPUTS)})"
    old, new = (
        bars.selectExpr(*BAR_KEY, f"{inputs_struct} AS {name}")
        for name, bars in (("old", before), ("new", after))
    )
    return (
        old.join(new, BAR_KEY, "full")
        .where("old IS DISTINCT FROM new")
        .select(*BAR_KEY)
    )


def recompute_missing_or_stale_rows(
    bars: DataFrame, computed: DataFrame, securities: DataFrame
) -> DataFrame:
    """Recompute missing or stale indicator rows, starting from the earliest ``computed`` date.

    A row is stale if any bar in its lookback has a ``loaded_at`` after its latest ``computed_at``.
    """
    latest_runs = summarize(computed, BAR_KEY, computed_at="max(computed_at)")
    joined = (
        keep_listed(bars.join(latest_runs, BAR_KEY, "left"), securities)
        .withColumn("first_date", computed.selectExpr("min(trade_date)").scalar())
        .where(f"trade_date >= date_sub(first_date, {LOOKBACK_DAYS})")
    )
    reason = """CASE WHEN trade_date < first_date THEN NULL
                     WHEN computed_at IS NULL THEN 'missing'
                     WHEN greatest(loaded_at, last_load) > computed_at THEN 'stale' END"""
    load_times = with_trailing_extremes(
        repartition_by_stock(joined), "loaded_at", LOOKBACK_DAYS, last_load="max"
    )
    flagged = with_columns(
        with_columns(load_times, reason=reason), due=over_full_history("count(reason)")
    )
    return compute_indicator_rows(
        flagged.where("due > 0"), "reason IS NOT NULL", carried=["reason"]
    )


def resume_indicators(
    bars: DataFrame, saved_states: DataFrame | None = None
) -> DataFrame:
    """Compute full-history MACD and RSI lines and the updated ``RESUMABLE_STATE`` for each bar.

    ``saved_states`` holds each stock's state as of a date before all the input bars, and replaces
    the history up to that date. Stocks with no saved state start from the initial state.
    """
    df = bars.select(*BAR_KEY, "close_price")
    if saved_states is not None:
        state_structs = saved_states.selectExpr(
            "stock_id", f"struct({', '.join(RESUMABLE_STATE)}) AS saved"
        )
        df = df.join(state_structs, "stock_id", "left")
    state_fn = partial(continued_states, _RESUMABLE_INDICATORS.averages, False)
    line_exprs = {name: _RESUMABLE_INDICATORS.outputs[name] for name in RESUMABLE_LINES}
    states = _with_states(df, state_fn, _RESUMABLE_INDICATORS.averages).select(
        *BAR_KEY, "state.*"
    )
    return states.selectExpr("*", *alias_exprs(line_exprs))


def get_latest_states(*states: DataFrame) -> DataFrame:
    """Return each stock's ``RESUMABLE_STATE`` row with the highest ``bars_seen`` across inputs."""
    unioned = reduce(
        DataFrame.union, (df.select("stock_id", *RESUMABLE_STATE) for df in states)
    )
    return summarize(
        unioned, ["stock_id"], **{c: f"max_by({c}, bars_seen)" for c in RESUMABLE_STATE}
    )


def find_changed_flags(changes: DataFrame) -> DataFrame:
    """Return one row per ``flag`` that differs between the ``old`` and ``new`` indicator rows."""
    unpivot_expr = explode_variants(
        {"flag": f"'{flag}'", "old_value": f"old.{flag}", "new_value": f"new.{flag}"}
        for flag in FLAGS
    )
    return changes.selectExpr(*BAR_KEY, unpivot_expr).where("old_value != new_value")
