"""Backtest the signal screen. Inputs must have one bar per stock and date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, product, trunc

from afterbell.functions.calendar import collect_distinct_dates
from afterbell.functions.sql import date_in, date_array, summarize, with_columns
from afterbell.functions.windows import lag
from afterbell.operators.bars import select_plausible_returns
from afterbell.operators.indicators import compute_indicator_rows
from afterbell.operators.securities import keep_listed
from afterbell.operators.signals import with_signals
from afterbell.sources.scratch import materialize


def get_week_end_dates(df: DataFrame) -> list[date]:
    """Return the last trade date of each ISO week (Monday to Sunday), in ascending order."""
    return list(
        {day.isocalendar()[:2]: day for day in collect_distinct_dates(df)}.values()
    )


def backtest_screen(
    bars: DataFrame,
    securities: DataFrame,
    rebalance_dates: list[date],
    min_score: int = 4,
) -> DataFrame:
    """Backtest an equal-weight portfolio with no transaction costs.

    Returns one row per period between consecutive ``rebalance_dates`` (from
    ``get_week_end_dates``). A period's candidates are the listed stocks with a positive close on
    its start date. The portfolio holds those with at least ``min_score`` bullish signals on that
    date, and the benchmark holds all of them. Selection never looks ahead to later bars. Both
    equity curves start at 100.
    """
    periods = bars.sparkSession.range(max(len(rebalance_dates) - 1, 0)).selectExpr(
        f"{date_array(rebalance_dates)}[int(id)] AS trade_date",
        f"{date_array(rebalance_dates)}[int(id) + 1] AS end_date",
    )
    listed_bars = materialize(keep_listed(bars, securities), "listed-bars")
    indicator_rows = compute_indicator_rows(
        with_columns(listed_bars, close="close_price"),
        f"close_price > 0 AND {date_in('trade_date', rebalance_dates)}",
        carried=["close"],
    ).withColumnRenamed("close", "close_price")
    # Safe to broadcast: there is only one period per week.
    candidates = with_columns(
        with_signals(indicator_rows).join(broadcast(periods), "trade_date"),
        week="trunc(end_date, 'week')",
        held=f"score >= {min_score}",
        held_until=lag(f"IF(score >= {min_score}, end_date, NULL)"),
    )
    weekly_growth = (
        select_plausible_returns(listed_bars.where("close_price > 0"))
        .groupBy("stock_id", trunc("trade_date", "week").alias("week"))
        .agg(product(expr("1 + daily_return")).alias("growth"))
    )
    period_results = summarize(
        candidates.join(weekly_growth, ["stock_id", "week"], "left").fillna(
            1.0, ["growth"]
        ),
        ["trade_date"],
        holdings="count_if(held)",
        retained="count_if(held AND held_until = trade_date)",
        period_return="avg(IF(held, growth, NULL)) - 1",
        benchmark_return="avg(growth) - 1",
    )
    cumulative_window = Window.orderBy("rebalance_date")
    return (
        periods.join(period_results, "trade_date", "left")
        .fillna(0)
        .selectExpr(
            "trade_date AS rebalance_date",
            "end_date",
            "holdings",
            "holdings - retained AS bought",
            "lag(holdings, 1, 0) OVER (ORDER BY trade_date) - retained AS sold",
            "period_return",
            "benchmark_return",
        )
        .withColumn(
            "equity", 100 * product(1 + col("period_return")).over(cumulative_window)
        )
        .withColumn(
            "benchmark_equity",
            100 * product(1 + col("benchmark_return")).over(cumulative_window),
        )
    )
