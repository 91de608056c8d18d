"""Price table maintenance and derived price series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.calendar import TradingCalendar
from afterbell.operators import corrections, series
from afterbell.operators.bars import dedupe_bars, first_bars, priced_bars
from afterbell.plans import loading, maintenance
from afterbell.queries.workspace import create_warehouse
from afterbell.schemas import BAR_KEY, BAR_VALUES, BARS
from afterbell.sources.export import read_table, read_tables

DEFAULT_MOMENT = datetime(2024, 6, 28, 18)


def compact_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the price table, keeping the first row per stock and date."""
    stored_bars = read_table(spark, data_dir, "price_bars")
    return maintenance.write_compacted(
        create_warehouse(spark, data_dir), stored_bars
    ).read()


def correct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the price table with field-level corrections applied."""
    tables = read_tables(spark, data_dir, "price_bars", "bar_corrections")
    return maintenance.write_corrected(
        create_warehouse(spark, data_dir), *tables
    ).read()


def correction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each correction's outcome so that those with no effect can be investigated."""
    stored_bars, bar_corrections = read_tables(
        spark, data_dir, "price_bars", "bar_corrections"
    )
    return corrections.audit_corrections(
        first_bars(stored_bars, *BAR_VALUES), bar_corrections
    )


def rule_based_price_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the price table with obvious errors repaired, recording the repairs for each bar."""
    stored_bars = read_table(spark, data_dir, "price_bars")
    return maintenance.write_repaired(
        create_warehouse(spark, data_dir), stored_bars
    ).read()


def upsert_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and revised quotes and return the price table with each row's action."""
    warehouse = create_warehouse(spark, data_dir, "price_bars", "securities")
    raw_quotes = read_tables(spark, data_dir, "listed_quotes", "otc_quotes")
    actions = loading.upsert_quotes(warehouse, *raw_quotes).select(*BAR_KEY, "action")
    merged_bars = warehouse.bars.read().join(actions, BAR_KEY, "left")
    return merged_bars.selectExpr(*BARS, "coalesce(action, 'kept') AS action")


def replay_logged_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing bars by replaying quotes rejected for containing thousands separators."""
    warehouse = create_warehouse(spark, data_dir)
    loading.replay_rejects(
        warehouse, *read_tables(spark, data_dir, "error_log", "price_bars")
    )
    return warehouse.bars.read()


def bars_as_known(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Return a point-in-time snapshot of the corrected price table, flagging later restatements."""
    tables = read_tables(spark, data_dir, "price_bars", "bar_corrections")
    return corrections.get_point_in_time_bars(*tables, moment)


def harmonize_market_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize both markets' bars to volume in shares and a single numeric price change column."""
    return series.harmonize_units(
        dedupe_bars(read_table(spark, data_dir, "price_bars"))
    )


def market_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a stock changed market, which also changes its stored volume unit."""
    return series.find_market_transfers(
        dedupe_bars(read_table(spark, data_dir, "price_bars"))
    )


def amplitude_and_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percent range (amplitude) and change (extent), which loaders do not populate."""
    stored_bars = read_table(spark, data_dir, "price_bars")
    return series.compute_amplitude_and_extent(
        first_bars(stored_bars, "high_price", "low_price", "close_price")
    )


def carry_forward_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in each stock's close series with the last valid close."""
    stored_bars, holidays = read_tables(
        spark, data_dir, "price_bars", "market_holidays"
    )
    calendar = TradingCalendar.from_table(holidays)
    return series.carry_forward_closes(first_bars(stored_bars, "close_price"), calendar)


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes for dividends and splits inferred from the reported price changes."""
    stored_bars, holidays = read_tables(
        spark, data_dir, "price_bars", "market_holidays"
    )
    return series.adjust_closes(
        priced_bars(stored_bars, "spread"), TradingCalendar.from_table(holidays)
    )


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars by calendar week and month."""
    return series.roll_up_bars(
        priced_bars(read_table(spark, data_dir, "price_bars"), *BAR_VALUES)
    )


def rolling_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 20-bar and 52-week closing highs and lows, flagging new 52-week extremes."""
    return series.rolling_highs_lows(
        priced_bars(read_table(spark, data_dir, "price_bars"))
    )
