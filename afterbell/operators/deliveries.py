"""Report load outcomes for delivered quotes and reconcile them with the stored bars."""

from pyspark.sql import DataFrame

from afterbell.functions.calendar import TradingCalendar, collect_distinct_dates
from afterbell.functions.cells import number
from afterbell.functions.sql import TOLERANCE, date_in, summarize, with_columns
from afterbell.functions.windows import last_non_null_before
from afterbell.operators.bars import first_bars
from afterbell.operators.quotes import IS_LISTED, select_accepted, with_registration
from afterbell.schemas import BAR_KEY, BARS

# A volume counts as ``far_off`` if it differs by more than this fraction of the stored volume.
_MISMATCH_THRESHOLD = 0.01


def count_quote_outcomes(
    converted_quotes: DataFrame, securities: DataFrame
) -> DataFrame:
    """Count rejected, unregistered, duplicate and loaded quotes per market and feed date.

    The first valid quote per market, stock and trade date counts as loaded, regardless of feed
    date. Quotes are pre-aggregated by bar and feed date before any join or ranking.
    """
    group_keys = ["market", *BAR_KEY, "is_good"]
    deliveries = summarize(
        with_columns(converted_quotes, is_good="bad_fields IS NULL"),
        [*group_keys, "feed_date"],
        quotes="count(*)",
        first_id="min(quote_id)",
        first_close="min_by(close_price, quote_id)",
    )
    ranked = with_columns(
        with_registration(deliveries, securities),
        loadable=f"is_good AND (registered OR {IS_LISTED})",
        is_first=f"first_id = min(first_id) OVER (PARTITION BY {', '.join(group_keys)})",
    )
    return summarize(
        ranked,
        ["market", "feed_date"],
        received="sum(quotes)",
        rejected="sum(IF(is_good, 0, quotes))",
        unregistered="sum(IF(is_good AND NOT loadable, quotes, 0))",
        repeated="sum(IF(loadable, quotes - int(is_first), 0))",
        loaded="count_if(loadable AND is_first)",
        zero_close="count_if(loadable AND is_first AND first_close = 0)",
    )


def reconcile_volumes(converted_quotes: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Reconcile the latest valid quote volumes with stored volumes per market and trade date.

    A delivery revises only a few days, so only those dates are read from the price table.
    """
    bars = first_bars(
        stored_bars.where(
            date_in("trade_date", collect_distinct_dates(converted_quotes))
        ),
        "volume",
    )
    valid_quotes = select_accepted(converted_quotes)
    latest_quotes = summarize(
        valid_quotes, ["market", *BAR_KEY], quoted="max_by(volume, quote_id)"
    )
    abs_diff = "abs(quoted - volume)"
    return summarize(
        latest_quotes.join(bars, BAR_KEY),
        ["market", "trade_date"],
        compared="count(*)",
        matching=f"count_if({abs_diff} <= {TOLERANCE})",
        far_off=f"count_if({abs_diff} > {TOLERANCE} + {_MISMATCH_THRESHOLD} * abs(volume))",
        stored_volume="sum(volume)",
        feed_volume="sum(quoted)",
    )


def with_merge_action(incoming_bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Label each incoming bar with its upsert ``action``: inserted, updated or unchanged."""
    values_expr = f"struct({', '.join(name for name in BARS if name not in BAR_KEY)})"
    joined = incoming_bars.join(
        stored_bars.selectExpr(*BAR_KEY, f"{values_expr} AS before"), BAR_KEY, "left"
    )
    return joined.selectExpr(
        *BARS,
        f"""CASE WHEN before IS NULL THEN 'inserted'
                 WHEN before <=> {values_expr} THEN 'unchanged'
                 ELSE 'updated' END AS action""",
    )


def find_limit_hits(otc_bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find converted OTC quotes that closed at a price limit announced the previous trading day.

    Uses the latest delivery per stock and date. Non-numeric and non-positive limits are ignored.
    """
    latest_quotes = summarize(
        with_columns(
            otc_bars, up=number("next_limit_up"), down=number("next_limit_down")
        ),
        BAR_KEY,
        **{name: f"max_by({name}, quote_id)" for name in ("close_price", "up", "down")},
    )
    limits_expr = (
        f"IF({calendar.is_open('trade_date')}, struct(trade_date, up, down), NULL)"
    )
    quotes_with_limits = with_columns(
        latest_quotes, notice=last_non_null_before(limits_expr)
    )
    side_expr = """CASE WHEN notice.up > 0 AND close_price >= notice.up THEN 'up'
                   WHEN close_price <= notice.down THEN 'down' END"""
    return (
        with_columns(quotes_with_limits, side=side_expr)
        .where("close_price > 0 AND side IS NOT NULL")
        .where(calendar.are_adjacent("notice.trade_date", "trade_date"))
        .selectExpr(
            *BAR_KEY,
            "side",
            "close_price",
            "IF(side = 'up', notice.up, notice.down) AS limit_price",
        )
    )
