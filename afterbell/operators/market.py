"""Market-wide analytics. ``priced_bars`` has one bar per stock and date, with a valid close price.

Unpartitioned windows are only applied to data already aggregated to one row per date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, product

from afterbell.functions.calendar import fill_missing_dates
from afterbell.functions.indicators import price_ma
from afterbell.functions.sql import exceeds, explode_variants, summarize, with_columns
from afterbell.functions.windows import lag, running
from afterbell.operators.bars import (
    MISPRINT_RETURN_THRESHOLD,
    select_plausible_returns,
    with_returns,
)
from afterbell.operators.indicators import with_indicators
from afterbell.operators.ranking import with_rank_counts
from afterbell.operators.securities import keep_listed, select_registered_securities
from afterbell.schemas import BAR_KEY
from afterbell.sources.sizing import repartition_by_stock

BARS_PER_YEAR = 240
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Round ratios to this many decimals so that equal returns tie despite floating-point error.
_RATIO_DECIMALS = 9

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_industry_turnover(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Aggregate turnover by month, market and industry, with subtotals and share of monthly total.

    Stocks without exactly one security master row get an ``unknown`` market and industry.
    """
    monthly = summarize(
        bars,
        ["stock_id", "trunc(trade_date, 'month') AS month_start"],
        amount="sum(amount)",
    )
    sectors = select_registered_securities(securities, "market", "industry")
    group_cols = ["month_start", "market", "industry"]
    totals = (
        monthly.join(sectors, "stock_id", "left")
        .fillna("unknown", ["market", "industry"])
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            expr("grouping(market) + grouping(industry) AS height"),
            expr("count(*) AS stocks"),
            expr("sum(amount) AS amount"),
        )
    )
    month_total = "max(IF(height = 2, amount, NULL)) OVER (PARTITION BY month_start)"
    return totals.selectExpr(
        "month_start",
        "array('industry', 'market', 'month')[height] AS grain",
        "coalesce(market, 'all') AS market",
        "coalesce(industry, 'all') AS industry",
        "stocks",
        "amount",
        f"try_divide(amount, {month_total}) AS amount_share",
    )


def equal_weight_index(priced_bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute a base-100 index by compounding the mean daily return of listed stocks."""
    daily = summarize(
        select_plausible_returns(keep_listed(priced_bars, securities)),
        ["trade_date"],
        stocks="count(*)",
        mean_return="avg(daily_return)",
    )
    cumulative_growth = product(expr("1 + mean_return")).over(
        Window.orderBy("trade_date")
    )
    return daily.withColumn("index_level", cumulative_growth * 100)


def top_movers(priced_bars: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top gainers, losers and stocks by turnover, breaking ties by stock ID.

    Spark applies the rank limit within each partition before shuffling by date. That sorts two
    rows per bar, so the input is repartitioned to keep partitions small.
    """
    direction = "CASE WHEN move > 0 THEN 'gainers' WHEN move < 0 THEN 'losers' END"
    leaderboard_entries = explode_variants(
        [
            {"board": direction, "metric": "move", "merit": "abs(move)"},
            {"board": "'turnover'", "metric": "amount", "merit": "amount"},
        ]
    )
    rank_expr = "row_number() OVER (PARTITION BY trade_date, board ORDER BY merit DESC, stock_id)"
    returns = with_returns(repartition_by_stock(priced_bars))
    return (
        with_columns(returns, move=f"round(daily_return, {_RATIO_DECIMALS})")
        .selectExpr(*BAR_KEY, leaderboard_entries)
        .where("board IS NOT NULL")
        .selectExpr(
            "trade_date", "board", f"{rank_expr} AS place", "stock_id", "metric"
        )
        .where(f"place <= {places}")
    )


def compute_market_breadth(priced_bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Count listed stocks that advanced, declined or closed above their 20-bar average each day."""
    bars = with_columns(
        with_indicators(keep_listed(priced_bars, securities), price_ma([20])),
        previous_close=lag("close_price"),
    )
    daily = summarize(
        bars,
        ["trade_date"],
        stocks="count(*)",
        advances="count_if(close_price > previous_close)",
        declines="count_if(close_price < previous_close)",
        unchanged="count_if(close_price = previous_close)",
        above_ma20=f"count_if({exceeds('close_price', 'price_ma20')})",
    )
    ad_line = "sum(advances - declines) OVER (ORDER BY trade_date) AS ad_line"
    return daily.selectExpr("* EXCEPT (above_ma20)", ad_line, "above_ma20")


def rank_by_strength(priced_bars: DataFrame, span: int = 60) -> DataFrame:
    """Rank each day's stocks by the ratio of their close to their close ``span`` bars earlier."""
    strength_expr = f"round(close_price / earlier_close, {_RATIO_DECIMALS}) AS strength"
    strengths = (
        with_columns(priced_bars, earlier_close=lag("close_price", span))
        .where("earlier_close IS NOT NULL")
        .selectExpr(*BAR_KEY, strength_expr)
    )
    ranked = with_rank_counts(
        strengths, ["trade_date"], "strength", 1.0, spread_by="stock_id"
    )
    return ranked.selectExpr(
        *BAR_KEY,
        "strength",
        "greater + 1 AS place",
        "smaller / greatest(group_rows - 1, 1) AS strength_percentile",
    )


def compute_risk_profiles(priced_bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute per-stock annualized volatility, beta to the mean market return and max drawdown."""
    bars = with_columns(
        with_returns(priced_bars),
        daily_return=f"IF(abs(daily_return) <= {MISPRINT_RETURN_THRESHOLD}, daily_return, NULL)",
        drawdown=f"1 - close_price / {running('max(close_price)')}",
    )
    market_returns = summarize(bars, ["trade_date"], market_return="avg(daily_return)")
    has_min_returns = f"count(daily_return) >= {min_returns}"
    # Safe to broadcast: market returns have only one row per date.
    return summarize(
        bars.join(broadcast(market_returns), "trade_date"),
        ["stock_id"],
        return_count="count(daily_return)",
        volatility=f"IF({has_min_returns}, stddev_samp(daily_return) * sqrt({BARS_PER_YEAR}), NULL)",
        beta=f"IF({has_min_returns}, regr_slope(daily_return, market_return), NULL)",
        max_drawdown="max(drawdown)",
    )


def estimate_return_quantiles(
    priced_bars: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate monthly quantiles of daily returns within ``rank_error`` via mergeable sketches."""
    probabilities = ", ".join(map(str, RETURN_QUANTILES.values()))
    monthly = summarize(
        with_returns(priced_bars).where("daily_return IS NOT NULL"),
        ["trunc(trade_date, 'month') AS month_start"],
        return_count="count(*)",
        cuts=f"percentile_approx(daily_return, array({probabilities}), {round(1 / rank_error)})",
    )
    quantiles = (f"cuts[{i}] AS {name}" for i, name in enumerate(RETURN_QUANTILES))
    return monthly.selectExpr("month_start", "return_count", *quantiles)


def _with_trailing_distinct(
    daily_sketches: DataFrame, output_col: str, span: int
) -> DataFrame:
    """Add an approximate distinct count by merging ``sketch`` over the last ``span`` calendar days.

    Dates are bucketed into blocks of ``span`` days, so each window is a suffix of one block plus a
    prefix of the next. Two cumulative unions compute both, whereas a sliding frame would merge
    ``span`` sketches for every day.
    """
    union_template = (
        "hll_union_agg(sketch) OVER (PARTITION BY block ORDER BY trade_date {})"
    )
    partial_unions = with_columns(
        with_columns(daily_sketches, block=f"floor(unix_date(trade_date) / {span})"),
        head=union_template.format("ASC"),
        tail=union_template.format("DESC"),
    )
    lagged_suffix = f"coalesce(lag(tail, {span - 1}) OVER (ORDER BY trade_date), head)"
    estimate = f"hll_sketch_estimate(hll_union(head, {lagged_suffix}))"
    return with_columns(partial_unions, **{output_col: estimate}).drop(
        "block", "head", "tail"
    )


def estimate_active_stocks(stored_bars: DataFrame) -> DataFrame:
    """Estimate the distinct stocks traded on each date and over the trailing 4 and 60 weeks.

    Builds one HyperLogLog sketch per date in a single pass, without shuffling stock IDs.
    """
    spans = {"active_4w": 4 * 7, "active_60w": 60 * 7 + 1}
    # Hash the stock ID first: it can be an empty string, which sketches ignore.
    sketch_expr = f"hll_sketch_agg(xxhash64(stock_id), {_SKETCH_BITS})"
    daily_sketches = summarize(
        stored_bars.where("volume > 0"), ["trade_date"], sketch=sketch_expr
    )
    daily_counts = with_columns(
        fill_missing_dates(
            daily_sketches, "trade_date", lead_in_days=max(spans.values())
        ),
        active_day="hll_sketch_estimate(sketch)",
        sketch=f"coalesce(sketch, hll_sketch_agg(bigint(NULL), {_SKETCH_BITS}) OVER ())",
    )
    for name, span in spans.items():
        daily_counts = _with_trailing_distinct(daily_counts, name, span)
    return daily_counts.where("active_day IS NOT NULL").drop("sketch")
