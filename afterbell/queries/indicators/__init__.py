"""Technical indicator queries: individual indicators over full history, and the indicator table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions import indicators as definitions
from afterbell.operators import securities as master
from afterbell.operators.bars import first_bars
from afterbell.operators.indicators import INDICATOR_INPUTS, compute_indicator_lines
from afterbell.queries.workspace import DEFAULT_RUN_DATE, create_warehouse
from afterbell.schemas import BAR_KEY, BAR_VALUES
from afterbell.sources.export import read_table, read_tables

DEFAULT_CUT_DATE = date(2024, 11, 29)


def _read_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return first_bars(read_table(spark, data_dir, "price_bars"), *columns)


def price_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of the close over 5, 10, 20, 60, 120 and 240 bars."""
    return compute_indicator_lines(
        _read_bars(spark, data_dir, "close_price"), definitions.price_ma()
    )


def volume_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of volume over 5, 10, 20 and 60 bars."""
    return compute_indicator_lines(
        _read_bars(spark, data_dir, "volume"), definitions.volume_ma()
    )


def price_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent deviation of the close from its 20-, 60- and 240-bar moving averages."""
    return compute_indicator_lines(
        _read_bars(spark, data_dir, "close_price"), definitions.bias()
    )


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bar momentum and its 10-bar moving average, flagging momentum above average."""
    return compute_indicator_lines(
        _read_bars(spark, data_dir, "close_price"), definitions.momentum()
    )


def stochastic_kd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slow stochastic oscillator (9, 3, 3), flagging bars where K is above D."""
    bars = _read_bars(spark, data_dir, "high_price", "low_price", "close_price")
    return compute_indicator_lines(bars, definitions.stochastic_kd())


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line (12, 26), 9-bar signal line, histogram and histogram colour."""
    return compute_indicator_lines(
        _read_bars(spark, data_dir, "close_price"), definitions.macd()
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger bands at two standard deviations from the 20-bar average close."""
    return compute_indicator_lines(
        _read_bars(spark, data_dir, "close_price"), definitions.bollinger()
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 6- and 12-bar relative strength index, flagging RSI(6) above RSI(12)."""
    return compute_indicator_lines(
        _read_bars(spark, data_dir, "close_price"), definitions.rsi()
    )


def universe_history(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return stored bars for listed stocks in the 60-week lookback window up to the run date."""
    tables = read_tables(spark, data_dir, "price_bars", "securities")
    return master.universe_history(*tables, run_date)
