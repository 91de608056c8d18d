"""Indicator-based stock screens, trading signals and their backtests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.operators import signals
from afterbell.operators.bars import first_bars, priced_bars
from afterbell.operators.portfolio import backtest_screen, get_week_end_dates
from afterbell.queries.workspace import DEFAULT_RUN_DATE
from afterbell.sources.export import read_table, read_tables


def _read_hlc_bars(spark: SparkSession, data_dir: str, *more_columns: str) -> DataFrame:
    stored_bars = read_table(spark, data_dir, "price_bars")
    return first_bars(
        stored_bars, "high_price", "low_price", "close_price", *more_columns
    )


def signal_screen(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank listed stocks by their number of bullish indicators on the run date."""
    securities = read_table(spark, data_dir, "securities")
    return signals.screen_signals(
        _read_hlc_bars(spark, data_dir, "amount"), securities, run_date
    )


def screen_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly returns of the most bullish listed stocks against the full listed universe."""
    stored_bars, securities = read_tables(spark, data_dir, "price_bars", "securities")
    return backtest_screen(
        _read_hlc_bars(spark, data_dir, "volume"),
        securities,
        get_week_end_dates(stored_bars),
    )


def signal_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find golden and death crosses in KD, MACD, momentum, RSI and the 5/20-bar moving averages."""
    return signals.find_crossovers(_read_hlc_bars(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 5-, 20- and 60-bar forward returns by crossover type over the full history."""
    return signals.summarize_crossover_returns(_read_hlc_bars(spark, data_dir))


def overbought_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of at least three bars with the stochastic K above 80 or below 20."""
    return signals.find_stochastic_streaks(_read_hlc_bars(spark, data_dir))


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes outside the Bollinger bands on more than twice the average volume."""
    stored_bars = read_table(spark, data_dir, "price_bars")
    return signals.band_breakouts(first_bars(stored_bars, "close_price", "volume"))


def moving_average_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all 15 pairs of the stored moving averages as long/flat strategies for each stock."""
    return signals.sweep_average_rules(
        priced_bars(read_table(spark, data_dir, "price_bars"))
    )
