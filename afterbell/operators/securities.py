"""Filter stocks against the security master and keep the master up to date.

The master grows with the market, so these joins have no broadcast hints: Spark broadcasts it while
it is under the size threshold and falls back to a shuffle join otherwise. Stock IDs and markets
are compared as exact strings.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from afterbell.functions.sql import summarize
from afterbell.operators.bars import keep_first, scan_history
from afterbell.operators.skew import salted_join
from afterbell.schemas import LISTED_MARKET, OTC_MARKET, PRICES


def select_universe(
    securities: DataFrame, market: str | None = LISTED_MARKET
) -> DataFrame:
    """Return each stock ID in ``market`` (all markets if None) with its earliest ``listed_on``."""
    df = securities.where("stock_id IS NOT NULL")
    if market is not None:
        df = df.where(df.market == market)
    return summarize(df, ["stock_id"], listed_on="min(listed_on)")


def keep_listed(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Filter to listed stocks, the only ones for which indicators are stored."""
    return bars.join(select_universe(securities), "stock_id", "left_semi")


def build_pushdown_filter(df: DataFrame, most_stocks: int = 256) -> Column:
    """Build a predicate that matches every stock in ``df`` and can be pushed down to Parquet scans.

    Returns an IN filter for up to ``most_stocks`` stock IDs. Larger sets would touch most Parquet
    pages anyway, so above that limit the predicate is always true.
    """
    stock_ids = df.select("stock_id").distinct().limit(most_stocks + 1).collect()
    if len(stock_ids) > most_stocks:
        return lit(True)
    return col("stock_id").isin([stock_id for (stock_id,) in stock_ids])


def count_master_rows(securities: DataFrame) -> DataFrame:
    """Count the ``master_rows`` for each stock ID, including exact duplicates."""
    return summarize(securities, ["stock_id"], master_rows="count(*)")


def select_registered_securities(securities: DataFrame, *columns: str) -> DataFrame:
    """Return the stock IDs that appear exactly once in the master, with the given columns."""
    agg_exprs = {name: f"max({name})" for name in columns}
    counts = summarize(securities, ["stock_id"], master_rows="count(*)", **agg_exprs)
    return counts.where("master_rows = 1").drop("master_rows")


def keep_registered(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Filter to rows whose stock ID appears exactly once in the master, in any market."""
    return bars.join(select_registered_securities(securities), "stock_id", "left_semi")


def universe_history(
    stored_bars: DataFrame, securities: DataFrame, as_of: date
) -> DataFrame:
    """Return stored bars of listed stocks in the lookback of ``as_of``, including duplicates."""
    history = scan_history(stored_bars, as_of)
    listed_bars = salted_join(
        history, select_universe(securities), ["stock_id"], spread_by="bar_id"
    )
    return listed_bars.select(
        "bar_id", "stock_id", "trade_date", "listed_on", *PRICES, "volume"
    )


def check_registration(otc_quotes: DataFrame, securities: DataFrame) -> DataFrame:
    """Report each quoted OTC stock's registration status, which determines if it can be loaded."""
    quote_stats = summarize(
        otc_quotes.where("stock_id IS NOT NULL"),
        ["stock_id"],
        quotes="count(*)",
        first_feed_date="min(feed_date)",
        last_feed_date="max(feed_date)",
    )
    return quote_stats.join(
        count_master_rows(securities), "stock_id", "left"
    ).selectExpr(
        *quote_stats.columns,
        "coalesce(master_rows, 0) AS master_rows",
        """CASE WHEN master_rows IS NULL THEN 'absent'
                WHEN master_rows = 1 THEN 'registered'
                ELSE 'ambiguous' END AS status""",
    )


def merge_master(securities: DataFrame, listed: DataFrame, otc: DataFrame) -> DataFrame:
    """Upsert stocks from the raw quotes into the security master, returning one row per stock ID.

    Existing stocks keep their most recently listed master row and take the name from their latest
    quote. New stocks use their first quote date as ``listed_on``. ``action`` is ``kept``,
    ``renamed`` or ``added``.
    """
    current_master = keep_first(
        securities.where("stock_id != ''"),
        ["stock_id"],
        "listed_on DESC NULLS LAST, market NULLS LAST, stock_name NULLS LAST,"
        " industry NULLS LAST, remark NULLS LAST",
    ).selectExpr("*", "true AS known")

    quote_cols = ["stock_id", "stock_name", "feed_date", "received_at", "quote_id"]
    quotes = listed.selectExpr(*quote_cols, f"'{LISTED_MARKET}' AS market").unionByName(
        otc.selectExpr(*quote_cols, f"'{OTC_MARKET}' AS market")
    )
    recency_key = f"struct(received_at, market = '{LISTED_MARKET}', quote_id)"
    latest_quotes = summarize(
        quotes.where("stock_id != ''"),
        ["stock_id"],
        latest=f"max_by(struct(stock_name, market), {recency_key})",
        first_quoted="min(feed_date)",
    )

    action = """CASE WHEN known IS NULL THEN 'added'
                     WHEN latest.stock_name != '' AND latest.stock_name IS DISTINCT FROM stock_name
                     THEN 'renamed'
                     ELSE 'kept' END"""
    return (
        current_master.join(latest_quotes, "stock_id", "full")
        .selectExpr("*", f"{action} AS action")
        .selectExpr(
            "stock_id",
            "IF(action = 'kept', stock_name, latest.stock_name) AS stock_name",
            "IF(action = 'added', first_quoted, listed_on) AS listed_on",
            "IF(action = 'added', latest.market, market) AS market",
            "industry",
            "remark",
            "action",
        )
    )
