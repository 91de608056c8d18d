"""Individual steps of the daily job, run in isolation to debug unexpected values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.indicators import (
    bollinger,
    macd,
    stochastic_kd,
    stored_indicators,
)
from afterbell.operators import (
    bars,
    completeness,
    errors,
    indicators,
    quotes,
    securities,
)
from afterbell.queries.workspace import DEFAULT_RUN_DATE
from afterbell.schemas import BARS, LISTED_FIELDS, OTC_QUOTES
from afterbell.sources.export import read_table, read_tables
from afterbell.sources.scratch import materialize


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null and empty fields in the raw listed quotes with 0."""
    raw_quotes = read_table(spark, data_dir, "listed_quotes")
    return quotes.fill_missing(raw_quotes, LISTED_FIELDS, empty_too=True)


def replace_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the dash sentinels in the raw OTC quotes with 0."""
    string_columns = [
        name for name, data_type in OTC_QUOTES.items() if data_type == "string"
    ]
    return quotes.replace_sentinels(
        read_table(spark, data_dir, "otc_quotes"), string_columns
    )


def zero_untraded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and zero out untraded rows in the raw OTC quotes."""
    return quotes.zero_untraded(read_table(spark, data_dir, "otc_quotes"))


def keep_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid OTC quote per stock and date, for IDs unique in the security master."""
    raw_quotes, security_master = read_tables(
        spark, data_dir, "otc_quotes", "securities"
    )
    deduped_quotes = bars.dedupe_bars(quotes.normalize_otc(raw_quotes), "quote_id")
    return securities.keep_registered(deduped_quotes, security_master).select(
        "quote_id", *BARS
    )


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator universe: the listed stocks, with their listing dates."""
    return securities.select_universe(read_table(spark, data_dir, "securities"))


def scan_history(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return all stored bars in the 60-week lookback window up to the run date."""
    return bars.scan_history(read_table(spark, data_dir, "price_bars"), run_date)


def select_as_of(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each stock's deduplicated bar for the run date."""
    return bars.select_as_of(
        bars.dedupe_bars(read_table(spark, data_dir, "price_bars")), run_date
    )


def merge_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KD, MACD and Bollinger bands separately and join them to the closes."""
    stored_bars = read_table(spark, data_dir, "price_bars")
    hlc_bars = materialize(
        bars.first_bars(stored_bars, "high_price", "low_price", "close_price"), "bars"
    )
    closes = hlc_bars.drop("high_price", "low_price")
    return indicators.merge_indicators(
        closes,
        indicators.compute_indicator_lines(hlc_bars, stochastic_kd()),
        indicators.compute_indicator_lines(closes, macd()),
        indicators.compute_indicator_lines(closes, bollinger()),
    )


def finalize_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-history indicators for all stocks, zero-filled in the 37-column table schema."""
    stored_bars = read_table(spark, data_dir, "price_bars")
    input_bars = bars.first_bars(stored_bars, *indicators.INDICATOR_INPUTS)
    return indicators.finalize_indicators(
        indicators.with_indicators(input_bars, *stored_indicators())
    )


def missing_summary(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize the stocks missing from each table on the run date as numbered report lines."""
    tables = read_tables(spark, data_dir, "price_bars", "indicator_keys", "securities")
    return completeness.missing_summary(
        completeness.missing_stocks(*tables, [run_date])
    )


def error_count(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the errors logged on the run date and flag whether an alert is needed."""
    return errors.count_errors(read_table(spark, data_dir, "error_log"), run_date)
