"""Deduplicate stored price rows to one bar per stock and date, and compute returns.

A stock that is redelivered all evening can heavily skew the table. Both deduplication strategies
therefore partition by stock *and* date and drop duplicates before the shuffle. Only their output,
at most one row per stock and calendar day, is ever grouped by stock.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from afterbell.functions.sql import date_literal, summarize, with_columns
from afterbell.functions.windows import lag
from afterbell.schemas import BAR_KEY, LOOKBACK_DAYS

# Daily price limits rule out larger returns, so they are treated as price errors.
MISPRINT_RETURN_THRESHOLD = 0.25


def keep_first(rows: DataFrame, key_columns: list[str], order_by: str) -> DataFrame:
    """Return the first row per key in the SQL ordering ``order_by``, which should have no ties.

    Spark applies the limit within each input partition before the shuffle.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY {order_by})"
    )
    return with_columns(rows, copy_no=rank_expr).where("copy_no = 1").drop("copy_no")


def dedupe_bars(rows: DataFrame, order_by: str = "bar_id") -> DataFrame:
    """Deduplicate by stock and date, keeping the first stored row by default."""
    return keep_first(rows, BAR_KEY, order_by)


def first_bars(stored_bars: DataFrame, *columns: str) -> DataFrame:
    """Select numeric or time columns from the first stored row per stock and date.

    This is a hash aggregate, so it avoids the sort that ``dedupe_bars`` needs for string columns.
    """
    return summarize(
        stored_bars, BAR_KEY, **{name: f"min_by({name}, bar_id)" for name in columns}
    )


def keep_earlier_than_stored(bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Keep bars whose key is new or whose ``bar_id`` is below the lowest stored for that key."""
    first_ids = summarize(stored_bars, BAR_KEY, first_id="min(bar_id)")
    joined = bars.join(first_ids, BAR_KEY, "left")
    return joined.where("first_id IS NULL OR bar_id < first_id").drop("first_id")


def priced_bars(stored_bars: DataFrame, *columns: str) -> DataFrame:
    """Run ``first_bars`` with the close price, dropping zero closes (no-trade days)."""
    return first_bars(stored_bars, "close_price", *columns).where("close_price > 0")


def compact_bars(stored_bars: DataFrame) -> DataFrame:
    """Return the first stored row per stock and date, with the key's row count as ``copies``."""
    fields = ", ".join(name for name in stored_bars.columns if name not in BAR_KEY)
    deduped = summarize(
        stored_bars, BAR_KEY, bar=f"min_by(struct({fields}), bar_id)", copies="count(*)"
    )
    return deduped.select(*BAR_KEY, "bar.*", "copies").select(
        *stored_bars.columns, "copies"
    )


def lookback_start(as_of: date, lookback_days: int = LOOKBACK_DAYS) -> date:
    """Return the first date of the indicator lookback window for ``as_of``."""
    return as_of - timedelta(days=lookback_days)


def scan_history(
    bars: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the rows dated from ``lookback_days`` before ``as_of`` through ``as_of``."""
    start_date = date_literal(lookback_start(as_of, lookback_days))
    return bars.where(f"trade_date BETWEEN {start_date} AND {date_literal(as_of)}")


def select_as_of(df: DataFrame, as_of: date) -> DataFrame:
    """Return the rows whose trade date is ``as_of``."""
    return df.where(f"trade_date = {date_literal(as_of)}")


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` to priced bars, relative to the previous bar regardless of date gaps."""
    return with_columns(bars, daily_return=f"close_price / {lag('close_price')} - 1")


def select_plausible_returns(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` to priced bars and keep those within ``MISPRINT_RETURN_THRESHOLD``."""
    return with_returns(bars).where(f"abs(daily_return) <= {MISPRINT_RETURN_THRESHOLD}")
