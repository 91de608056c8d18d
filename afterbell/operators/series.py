"""Derived price series. All inputs must have one bar per stock and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, product

from afterbell.functions.calendar import TradingCalendar
from afterbell.functions.cells import number
from afterbell.functions.sql import explode_variants, summarize, with_columns
from afterbell.functions.windows import (
    BAR_NO,
    BY_STOCK,
    last_non_null_before,
    lag,
    trailing,
    over_full_history,
)
from afterbell.schemas import BAR_KEY, LISTED_FEED, OTC_FEED, SHARES_PER_LOT
from afterbell.sources.sizing import repartition_by_stock

# Bars have no market column, but only the listed feed populates ``spread``.
FROM_LISTED_FEED = "spread IS NOT NULL"
TRADED_SHARES = f"IF({FROM_LISTED_FEED}, volume, volume * {SHARES_PER_LOT})"
PRICE_CHANGE = f"coalesce(spread, {number('direction')})"

# A traded bar with neither a spread nor a direction is malformed, so its volume unit is unknown.
KNOWN_UNIT_SHARES = (
    f"IF({FROM_LISTED_FEED} OR direction IS NOT NULL, {TRADED_SHARES}, NULL)"
)

# Prices have two decimals, so smaller differences are floating-point error.
_HALF_CENT = 0.005

_YEAR_DAYS = 52 * 7


def harmonize_units(bars: DataFrame) -> DataFrame:
    """Normalize both markets to volume in shares and a single numeric price change."""
    return bars.selectExpr(
        *BAR_KEY,
        f"IF({FROM_LISTED_FEED}, '{LISTED_FEED}', '{OTC_FEED}') AS market",
        f"{TRADED_SHARES} AS traded_shares",
        f"{PRICE_CHANGE} AS price_change",
        f"try_divide(amount, {TRADED_SHARES}) AS average_price",
    )


def find_market_transfers(bars: DataFrame) -> DataFrame:
    """Return bars whose market differs from the stock's last known market.

    The stored volume switches between lots and shares at a transfer, so volume averages spanning
    that date mix the two units. ``volume_factor`` converts earlier volumes to the new unit.
    """
    market = f"""CASE WHEN {FROM_LISTED_FEED} THEN '{LISTED_FEED}'
                      WHEN direction IS NOT NULL THEN '{OTC_FEED}' END"""
    with_market = with_columns(bars, to_market=market).where("to_market IS NOT NULL")
    return with_market.selectExpr(
        *BAR_KEY,
        f"{lag('trade_date')} AS previous_date",
        f"{lag('to_market')} AS from_market",
        "to_market",
        f"IF(to_market = '{LISTED_FEED}', {SHARES_PER_LOT}, 1 / {SHARES_PER_LOT}) AS volume_factor",
    ).where("from_market != to_market")


def compute_amplitude_and_extent(bars: DataFrame) -> DataFrame:
    """Compute the daily range and price change as percentages of the previous positive close."""
    base_price = "IF(close_price > 0, previous_close, NULL)"
    valid_close = "IF(close_price > 0, close_price, NULL)"
    return with_columns(
        bars, previous_close=last_non_null_before(valid_close)
    ).selectExpr(
        *BAR_KEY,
        "previous_close",
        f"100 * (high_price - low_price) / {base_price} AS amplitude",
        f"100 * (close_price - previous_close) / {base_price} AS extent",
    )


def carry_forward_closes(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Forward-fill closes over trading days from a stock's first positive close to its last bar.

    Each positive close is exploded over the days until the next one, which avoids a calendar join.
    """
    next_priced_date = (
        f"lead(IF(close_price > 0, trade_date, NULL)) IGNORE NULLS OVER ({BY_STOCK})"
    )
    last_date = over_full_history("max(trade_date)")
    spans = with_columns(
        bars, until_date=f"coalesce(date_sub({next_priced_date}, 1), {last_date})"
    )
    return (
        spans.where("close_price > 0")
        .withColumnRenamed("trade_date", "source_date")
        .selectExpr(
            "*",
            f"explode({calendar.open_days('source_date', 'until_date')}) trade_date",
        )
        .selectExpr(
            *BAR_KEY,
            "close_price",
            "source_date",
            "source_date < trade_date AS carried",
        )
    )


def adjust_closes(priced_bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Back-adjust trading-day closes for dividends and splits.

    The listed feed reports the change from an adjusted previous close. When that differs from the
    previous trading day's stored close, their ratio is the ``factor`` applied to all earlier bars.
    """
    with_previous = with_columns(
        priced_bars.where(calendar.is_open("trade_date")),
        previous_close=lag("close_price"),
        previous_date=lag("trade_date"),
        base="close_price - spread",
    )
    is_corporate_action = (
        f"base > 0 AND abs(base - previous_close) > {_HALF_CENT}"
        f" AND {calendar.are_adjacent('previous_date', 'trade_date')}"
    )
    later_bars_window = (
        Window.partitionBy("stock_id")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_columns(
            with_previous,
            factor=f"IF({is_corporate_action}, base / previous_close, 1D)",
        )
        .withColumn("later", product("factor").over(later_bars_window))
        .selectExpr(
            *BAR_KEY,
            "close_price",
            "factor",
            "close_price * coalesce(later, 1D) AS adjusted_close",
        )
    )


def roll_up_bars(priced_bars: DataFrame) -> DataFrame:
    """Aggregate into weekly and monthly bars, keyed by Monday and the first of the month."""
    periods = explode_variants(
        {"bar_period": f"'{name}'", "period_start": f"trunc(trade_date, '{unit}')"}
        for name, unit in {"Weekly": "week", "Monthly": "month"}.items()
    )
    # Repartition by stock before exploding, so each bar is shuffled once, not once per period type.
    return summarize(
        priced_bars.drop("bar_period").repartition("stock_id").selectExpr("*", periods),
        ["stock_id", "bar_period", "period_start"],
        open_price="min_by(open_price, trade_date)",
        high_price="max(high_price)",
        low_price="min(low_price)",
        close_price="max_by(close_price, trade_date)",
        volume="sum(volume)",
        amount="sum(amount)",
        trade_count="sum(trade_count)",
        bars="int(count(*))",
    )


def with_trailing_extremes(
    bars: DataFrame, column: str, days: int, **extremes: str
) -> DataFrame:
    """Add the named ``min`` or ``max`` of a column over the bars 1 to ``days`` days earlier.

    A sliding window would scan hundreds of bars per row. Instead, dates are bucketed into blocks of
    ``days`` days, so each window is a prefix of the current block plus a suffix of the previous
    one. Replicating each bar into the next block makes both parts running aggregates. This doubles
    the rows and sorts them twice, so the input should come from ``repartition_by_stock``.
    """
    replicated = bars.selectExpr("*", "explode(array(false, true)) AS echo").selectExpr(
        "*",
        f"floor(unix_date(trade_date) / {days}) + int(echo) AS block",
        f"pmod(unix_date(trade_date), {days}) * 2 + int(echo) AS position",
    )

    def build_expr(agg: str) -> str:
        parts = (
            f"{agg}(IF({condition}, {column}, NULL)) OVER (PARTITION BY stock_id, block"
            f" ORDER BY position {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            for condition, order in (("NOT echo", "ASC"), ("echo", "DESC"))
        )
        return f"{'greatest' if agg == 'max' else 'least'}({', '.join(parts)})"

    result = with_columns(
        replicated, **{name: build_expr(agg) for name, agg in extremes.items()}
    )
    return result.where("NOT echo").select(*bars.columns, *extremes)


def rolling_highs_lows(priced_bars: DataFrame) -> DataFrame:
    """Compute 20-bar and prior 52-week closing highs and lows, and flag new 52-week extremes."""
    recent = with_columns(
        repartition_by_stock(priced_bars),
        high20=f"IF({BAR_NO} >= 20, {trailing('max(close_price)', 20)}, NULL)",
        low20=f"IF({BAR_NO} >= 20, {trailing('min(close_price)', 20)}, NULL)",
    )
    yearly = with_trailing_extremes(
        recent, "close_price", _YEAR_DAYS, high52w="max", low52w="min"
    )
    return yearly.selectExpr(
        *BAR_KEY,
        "high20",
        "low20",
        "high52w",
        "low52w",
        "(close_price > high52w) IS TRUE AS new_high",
        "(close_price < low52w) IS TRUE AS new_low",
    )
