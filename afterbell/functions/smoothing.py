"""Recursive moving averages for MACD and RSI.

Each value depends on the previous one, which a window frame cannot express. A SQL ``aggregate``
computes only the final value of a series (``folded``). NumPy computes every value in a single pass
over time, vectorized across hundreds of stocks (``continued_states``, ``restarted_states``).
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Series per batch: enough to amortize NumPy's call overhead, few enough to fit in the CPU cache.
_BATCH_HISTORIES = 8192

# Approximate limits on the bars a task buffers in memory. Wide rows reach the byte limit first.
_CHUNK_BARS = 200_000
_CHUNK_BYTES = 8 << 20

# Input arrays for the SQL folds, in date order, derived from the latest-first ``history`` array.
FOLD_INPUTS = [
    {"closes": "reverse(history.close_price)"},
    {
        "changes": "transform(slice(closes, 2, size(closes)), (close, i) -> close - closes[i])"
    },
]

State = dict[str, np.ndarray]
Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _SeededEma:
    """An EMA seeded with the simple mean of ``seed_bars`` values starting at ``first_bar``.

    Both phases use the update ``average += (value - average) * weight``: a weight of 1/k for the
    k-th value gives the running mean. The state is therefore a single number, even during warm-up.
    """

    first_bar: int
    seed_bars: int
    weight: float

    @cached_property
    def _weights(self) -> np.ndarray:
        seed_weights = 1 / np.arange(1, self.seed_bars + 1)
        return np.concatenate([np.zeros(self.first_bar), seed_weights, [self.weight]])

    def step(
        self, average: np.ndarray, value: np.ndarray, bar_no: np.ndarray | int
    ) -> None:
        """Update each average in place with its next value."""
        average += (value - average) * self._weights.take(bar_no, mode="clip")

    def step_sql(self, average: str, value: str, bar_no: str | None = None) -> str:
        """Build the update as SQL. Omit ``bar_no`` for the much cheaper post-warm-up form."""
        weight = f"{self.weight}D"
        if bar_no:
            count = f"({bar_no} - {self.first_bar - 1})"
            weight = f"IF({count} > {self.seed_bars}, {weight}, IF({count} > 0, 1 / {count}, 0D))"
        return f"({average} + ({value} - {average}) * {weight})"


class MacdAverages:
    """The fast and slow EMAs of the close, and the signal EMA of their difference."""

    fields = ("ema_fast", "ema_slow", "ema_signal")

    def __init__(self, fast: int, slow: int, signal: int):
        self._fast = _SeededEma(slow - fast + 1, fast, 2 / (fast + 1))
        self._slow = _SeededEma(1, slow, 2 / (slow + 1))
        self._signal = _SeededEma(slow, signal, 2 / (signal + 1))

    def step(self, state: State, close: np.ndarray, bar_no: np.ndarray | int) -> None:
        """Update the state of each series in place with its next close."""
        fast, slow, signal = (state[field] for field in self.fields)
        self._fast.step(fast, close, bar_no)
        self._slow.step(slow, close, bar_no)
        self._signal.step(signal, fast - slow, bar_no)

    def folded(self) -> str:
        """Build a SQL expression that reduces ``closes`` to a struct of the final EMAs."""

        def merge_lambda(bar_no: str | None = None) -> str:
            fast = self._fast.step_sql("state.ema_fast", "close", bar_no)
            slow = self._slow.step_sql("state.ema_slow", "close", bar_no)
            signal = self._signal.step_sql(
                "state.ema_signal", f"({fast} - {slow})", bar_no
            )
            return (
                "(state, close) -> struct(state.bar_no + 1 AS bar_no,"
                f" {fast} AS ema_fast, {slow} AS ema_slow, {signal} AS ema_signal)"
            )

        warm_up = self._signal.first_bar + self._signal.seed_bars - 1
        initial = (
            "struct(1 AS bar_no, 0D AS ema_fast, 0D AS ema_slow, 0D AS ema_signal)"
        )
        seeded = f"aggregate(slice(closes, 1, {warm_up}), {initial}, {merge_lambda('state.bar_no')})"
        return f"aggregate(slice(closes, {warm_up + 1}, size(closes)), {seeded}, {merge_lambda()})"


class RsiAverages:
    """Wilder's average gain and average loss between consecutive closes."""

    def __init__(self, span: int):
        self.fields = (f"gain{span}", f"loss{span}")
        self._average = _SeededEma(2, span, 1 / span)

    def step(self, state: State, close: np.ndarray, bar_no: np.ndarray | int) -> None:
        """Update the state of each series in place with its next close."""
        change = close - state["last_close"]
        gain = np.maximum(change, 0)
        for field, value in zip(self.fields, (gain, gain - change)):
            self._average.step(state[field], value, bar_no)

    def folded(self) -> str:
        """Build a SQL struct of the final averages over ``changes``, valid only after warm-up."""
        span = self._average.seed_bars

        def smooth(expr: str) -> str:
            seed = f"aggregate(slice(changes, 1, {span}), 0D, (total, change) -> total + {expr})"
            merge = f"(average, change) -> {self._average.step_sql('average', expr)}"
            return f"aggregate(slice(changes, {span + 1}, size(changes)), {seed} / {span}, {merge})"

        gain = smooth("greatest(change, 0D)")
        loss = smooth("greatest(-change, 0D)")
        return f"struct({gain} AS {self.fields[0]}, {loss} AS {self.fields[1]})"


Averages = MacdAverages | RsiAverages


def state_columns(averages: Sequence[Averages]) -> dict[str, str]:
    """Return the names and Spark types of the state fields needed for incremental updates."""
    fields = [
        "last_close",
        "close_total",
        *(field for avg in averages for field in avg.fields),
    ]
    return {"bars_seen": "int", **dict.fromkeys(fields, "double")}


def _initial_state(averages: Sequence[Averages], size: int) -> State:
    return {
        name: np.zeros(size, np.int32 if spark_type == "int" else np.float64)
        for name, spark_type in state_columns(averages).items()
    }


def _advance_state(
    averages: Sequence[Averages],
    closes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    saved_state: State | None = None,
) -> State:
    """Compute the state after each span ``closes[start : end + 1]``.

    ``starts`` and ``ends`` must be sorted ascending. Spans with the same start share one series,
    which is initialized from ``saved_state`` if given and with zeros otherwise.
    """
    result = _initial_state(averages, len(ends))
    series_starts, first_span_indices = np.unique(starts, return_index=True)
    span_bounds = np.append(first_span_indices, len(ends))
    for offset in range(0, len(series_starts), _BATCH_HISTORIES):
        bounds = span_bounds[offset : offset + _BATCH_HISTORIES + 1]
        spans = slice(bounds[0], bounds[-1])
        span_lengths = ends[spans] - starts[spans] + 1
        series_lengths = span_lengths[bounds[1:] - bounds[0] - 1]
        series_order = np.argsort(-series_lengths)
        span_order = np.argsort(span_lengths)
        span_to_series = np.repeat(np.argsort(series_order), np.diff(bounds))
        batch = offset + series_order
        steps = np.arange(series_lengths.max() + 1)
        batch_starts, state = series_starts[batch], _initial_state(averages, len(batch))
        for name in saved_state or ():
            state[name][:] = saved_state[name][batch]
        # Series are sorted longest first, so those still active at any step form a prefix.
        active_counts = np.searchsorted(-series_lengths[series_order], -steps)
        ended_counts = np.searchsorted(span_lengths[span_order], steps, side="right")
        for step, count in enumerate(active_counts[:-1]):
            active = {name: values[:count] for name, values in state.items()}
            close = closes[batch_starts[:count] + step]
            active["bars_seen"] += 1
            for avg in averages:
                avg.step(
                    active, close, active["bars_seen"] if saved_state else step + 1
                )
            active["close_total"] += close
            active["last_close"][:] = close
            ending_spans = span_order[ended_counts[step] : ended_counts[step + 1]]
            row_indices = spans.start + ending_spans
            series_indices = span_to_series[ending_spans]
            for name, values in active.items():
                result[name][row_indices] = values[series_indices]
    return result


def _stock_bounds(bars: pa.Table) -> np.ndarray:
    """Return the start offset of each stock, followed by the total row count."""
    return np.append(np.flatnonzero(bars["bar_no"].to_numpy() == 1), len(bars))


def _chunk_by_stock(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches sorted by stock into chunks aligned to stock boundaries."""
    buffer, new_rows, new_bytes = [], 0, 0
    for batch in filter(len, batches):
        buffer.append(batch)
        new_rows += len(batch)
        new_bytes += batch.nbytes
        if new_rows >= _CHUNK_BARS or new_bytes >= _CHUNK_BYTES:
            bars = pa.Table.from_batches(buffer)
            last_start = _stock_bounds(bars)[-2]
            buffer = bars[last_start:].to_batches()
            new_rows = 0
            new_bytes = 0
            if last_start:
                yield bars[:last_start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _state_to_struct(state: State) -> pa.Array:
    return pa.StructArray.from_arrays(list(state.values()), names=list(state))


def continued_states(
    averages: Sequence[Averages], with_previous: bool, batches: Batches
) -> Batches:
    """Append the ``state`` after each bar. Input must be grouped by stock, in ``bar_no`` order.

    If a ``saved`` column is present, each stock resumes from that state. ``with_previous`` also
    appends ``previous_state``, the preceding row's state, which is null on a stock's first row.
    """
    for bars in _chunk_by_stock(batches):
        bounds = _stock_bounds(bars)
        saved_state = None
        if "saved" in bars.column_names:
            saved_structs = bars["saved"].take(bounds[:-1])
            saved_state = {
                name: pc.struct_field(saved_structs, name).fill_null(0).to_numpy()
                for name in state_columns(averages)
            }
        closes = bars["close_price"].to_numpy()
        starts = np.repeat(bounds[:-1], np.diff(bounds))
        states = _state_to_struct(
            _advance_state(averages, closes, starts, np.arange(len(bars)), saved_state)
        )
        bars = bars.append_column("state", states)
        if with_previous:
            row_indices = np.arange(len(bars))
            previous_indices = pa.array(
                row_indices - 1, mask=np.isin(row_indices, bounds)
            )
            bars = bars.append_column("previous_state", states.take(previous_indices))
        yield from bars.to_batches()


def restarted_states(
    averages: Sequence[Averages], lookback_days: int, batches: Batches
) -> Batches:
    """Yield the ``wanted`` bars, each with a ``state`` computed over a ``lookback_days`` window.

    Input must be grouped by stock, in ``bar_no`` order.
    """
    for bars in _chunk_by_stock(batches):
        lengths = np.diff(_stock_bounds(bars))
        stock_indices = np.repeat(np.arange(len(lengths)), lengths)
        # Pack (stock, date) into keys spaced widely by stock, so one search covers the whole chunk.
        sort_keys = (stock_indices << 34) + bars["trade_date"].to_numpy().astype(
            np.int64
        )
        ends = np.flatnonzero(bars["wanted"].to_numpy())
        starts = np.searchsorted(sort_keys, sort_keys[ends] - lookback_days)
        states = _advance_state(averages, bars["close_price"].to_numpy(), starts, ends)
        yield from bars.take(ends).append_column(
            "state", _state_to_struct(states)
        ).to_batches()
