"""Replay exported tables through streaming jobs in out-of-order batches, restarting after each.

Each query returns its job's output table after the final batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbell.operators.bars import first_bars
from afterbell.operators.indicators import INDICATOR_INPUTS
from afterbell.plans.maintenance import IMPORTABLE_TABLES
from afterbell.queries.workspace import create_landing, create_warehouse
from afterbell.schemas import BAR_KEY, BAR_VALUES, BARS, INDICATORS
from afterbell.sources.export import read_table, read_tables
from afterbell.streaming.daily import DailyStream
from afterbell.streaming.indicators import BandAlertStream, LatestIndicatorStream
from afterbell.streaming.monitoring import CompletenessStream, ErrorBurstStream
from afterbell.streaming.prices import CorrectionStream, FeedFileStream, QuoteStream
from afterbell.streaming.runner import replay_files, replay_tables


def _read_stored_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars").select(
        "bar_id", *BAR_KEY, *columns
    )


def stream_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both markets' feed files exactly once as they land."""
    landing = create_landing(spark)
    job = FeedFileStream(create_warehouse(spark, data_dir, "securities"), landing)
    replay_files(landing, read_table(spark, data_dir, "feed_files"), job.start)
    return job.table.read().select(*BARS, "market", "file_id")


def stream_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both quote streams into a price table, keeping the latest delivery for each bar."""
    job = QuoteStream(create_warehouse(spark, data_dir, "securities"))
    replay_tables(
        spark, read_tables(spark, data_dir, "listed_quotes", "otc_quotes"), job.start
    )
    return job.table.read().select(*BARS, "received_at", "deliveries")


def stream_corrected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain corrected bars from the bar and correction streams, regardless of arrival order."""
    job = CorrectionStream(create_warehouse(spark, data_dir))
    stored_bars = _read_stored_bars(spark, data_dir, *BAR_VALUES)
    replay_tables(
        spark, [stored_bars, read_table(spark, data_dir, "bar_corrections")], job.start
    )
    return job.table.read()


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each listed stock's latest indicator row as bars arrive, including late arrivals."""
    job = LatestIndicatorStream(create_warehouse(spark, data_dir, "securities"))
    replay_tables(
        spark, [_read_stored_bars(spark, data_dir, *INDICATOR_INPUTS)], job.start
    )
    return job.table.read()


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming listed quotes that close outside the last stored Bollinger bands."""
    job = BandAlertStream(create_warehouse(spark, data_dir))
    job.prepare(first_bars(read_table(spark, data_dir, "price_bars"), "close_price"))
    replay_tables(spark, read_tables(spark, data_dir, "listed_quotes"), job.start)
    return job.table.read()


def stream_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain row and stock counts per trade date, including late arrivals and unknown stocks."""
    job = CompletenessStream(create_warehouse(spark, data_dir, "securities"))
    replay_tables(spark, [_read_stored_bars(spark, data_dir, "loaded_at")], job.start)
    return job.table.read()


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the error log stream into bursts so that a bad load raises a single alert."""
    job = ErrorBurstStream(create_warehouse(spark, data_dir))
    replay_tables(spark, read_tables(spark, data_dir, "error_log"), job.start)
    return job.table.read()
