"""Correlation, clustering and forecasting models fitted on price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.calendar import TradingCalendar
from afterbell.models import bad_bars, clusters, comovement, forecasts, regimes
from afterbell.operators.bars import first_bars, priced_bars
from afterbell.schemas import BAR_VALUES
from afterbell.sources.export import read_table, read_tables

DEFAULT_SPLIT_DATE = date(2024, 7, 1)


def _read_priced_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return priced_bars(read_table(spark, data_dir, "price_bars"), *columns)


def _build_return_profiles(
    spark: SparkSession, data_dir: str
) -> comovement.ReturnProfiles:
    return comovement.ReturnProfiles.from_bars(_read_priced_bars(spark, data_dir))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find security pairs with a daily return correlation of at least 0.8. May miss a few pairs."""
    return comovement.find_correlated_pairs(_build_return_profiles(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stocks with highly correlated returns within each industry."""
    securities = read_table(spark, data_dir, "securities")
    return comovement.find_comovement_groups(
        _build_return_profiles(spark, data_dir), securities
    )


def principal_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loading on the first principal component of daily returns."""
    return comovement.compute_principal_factor(_build_return_profiles(spark, data_dir))


def next_day_direction_model(
    spark: SparkSession, data_dir: str, split_date: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Train on pre-split returns and indicators; score later bars by next-day gain probability."""
    priced_bars = _read_priced_bars(spark, data_dir, "high_price", "low_price")
    return forecasts.forecast_direction(priced_bars, split_date)


def volume_forecast_model(
    spark: SparkSession, data_dir: str, split_date: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Train on pre-split volume moving averages and forecast next-bar volume for later bars."""
    bars = first_bars(read_table(spark, data_dir, "price_bars"), "volume")
    return forecasts.forecast_volume(bars, split_date)


def bad_bar_detector(
    spark: SparkSession, data_dir: str, split_date: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Train a bad-bar classifier on pre-split corrections and score later bars."""
    stored_bars, corrections = read_tables(
        spark, data_dir, "price_bars", "bar_corrections"
    )
    bars = first_bars(stored_bars, *BAR_VALUES, "spread")
    return bad_bars.score_bad_bars(bars, corrections, split_date)


def stock_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into four clusters by trend, volatility and turnover."""
    return clusters.cluster_stocks(_read_priced_bars(spark, data_dir, "amount"))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day's volatility regime (calm or stormy) and the underlying features."""
    stored_bars, securities, holidays = read_tables(
        spark, data_dir, "price_bars", "securities", "market_holidays"
    )
    trading_days = TradingCalendar.from_table(holidays).days_spanned(stored_bars)
    return regimes.label_regimes(
        priced_bars(stored_bars, "high_price", "low_price"), securities, trading_days
    )
