"""Queries that read, convert and load the listed and over-the-counter (OTC) market feeds."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.calendar import TradingCalendar
from afterbell.operators import deliveries, quotes
from afterbell.operators.securities import check_registration
from afterbell.plans.loading import load_files, quarantine_quotes
from afterbell.plans.maintenance import update_master
from afterbell.queries.workspace import (
    create_landing,
    create_warehouse_and_landing,
    create_warehouse,
)
from afterbell.schemas import BARS, LISTED_FEED, OTC_FEED
from afterbell.sources import feeds
from afterbell.sources.export import read_table, read_tables


def _read_market_files(spark: SparkSession, data_dir: str, market: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files").where(f"market = '{market}'")


def _read_raw_quotes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "listed_quotes", "otc_quotes")


def feed_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's structure to distinguish holidays, corrupt downloads and layout changes."""
    return feeds.check_feed_shape(read_table(spark, data_dir, "feed_files"))


def otc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys in each day's OTC files to detect added and renamed fields."""
    return feeds.profile_otc_keys(read_table(spark, data_dir, "feed_files"))


def read_listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the listed market's CSV files and read them back as text records."""
    landing = create_landing(spark, _read_market_files(spark, data_dir, LISTED_FEED))
    return feeds.read_listed_quotes(feeds.decode_files(landing.read())).drop("line")


def read_otc_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the OTC market's JSON files and read them back as text records."""
    landing = create_landing(spark, _read_market_files(spark, data_dir, OTC_FEED))
    return feeds.read_otc_quotes(feeds.decode_files(landing.read()))


def load_listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listed market's files into an empty price table and return the table."""
    warehouse, landing = create_warehouse_and_landing(
        spark, data_dir, _read_market_files(spark, data_dir, LISTED_FEED)
    )
    load_files(warehouse, landing)
    return warehouse.bars.read()


def load_otc_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load OTC files (registered codes only) into an empty price table and return the table."""
    files = _read_market_files(spark, data_dir, OTC_FEED)
    warehouse, landing = create_warehouse_and_landing(
        spark, data_dir, files, ["securities"]
    )
    load_files(warehouse, landing)
    return warehouse.bars.read()


def normalize_listed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert listed quotes whose values are all numeric or missing to typed bars."""
    raw = read_table(spark, data_dir, "listed_quotes")
    return quotes.normalize_listed(raw).select("quote_id", *BARS)


def normalize_otc_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid OTC quotes to typed bars, with volume in lots and untraded quotes zeroed."""
    raw = read_table(spark, data_dir, "otc_quotes")
    return quotes.normalize_otc(raw).select("quote_id", *BARS)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected quotes separately; return the rejects with their invalid fields."""
    return quarantine_quotes(
        create_warehouse(spark, data_dir), *_read_raw_quotes(spark, data_dir)
    ).read()


def otc_registration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check OTC codes against the security master and count quotes dropped as unregistered."""
    return check_registration(*read_tables(spark, data_dir, "otc_quotes", "securities"))


def load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered quotes by outcome: rejected, unregistered, duplicate or loaded."""
    converted = quotes.convert_quotes(*_read_raw_quotes(spark, data_dir))
    return deliveries.count_quote_outcomes(
        converted, read_table(spark, data_dir, "securities")
    )


def feed_volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the volumes of a second delivery against the stored bars."""
    converted = quotes.convert_quotes(*_read_raw_quotes(spark, data_dir))
    return deliveries.reconcile_volumes(
        converted, read_table(spark, data_dir, "price_bars")
    )


def otc_limit_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find OTC closes at the price limit published on the previous trading day."""
    raw, holidays = read_tables(spark, data_dir, "otc_quotes", "market_holidays")
    return deliveries.find_limit_hits(
        quotes.normalize_otc(raw), TradingCalendar.from_table(holidays)
    )


def merge_security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the security master from both feeds; return one row per code with its merge action."""
    warehouse = create_warehouse(spark, data_dir, "securities")
    merged = update_master(warehouse, *_read_raw_quotes(spark, data_dir))
    return merged.select("stock_id", "stock_name", "listed_on", "market", "action")
