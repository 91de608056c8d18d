"""Completeness and data quality checks on the stored data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.calendar import TradingCalendar
from afterbell.operators import audits, completeness, errors
from afterbell.operators.bars import first_bars, priced_bars
from afterbell.queries.workspace import DEFAULT_RUN_DATE, create_warehouse
from afterbell.sources.export import read_table, read_tables


def daily_check_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write a date's completeness report as text and return its numbered lines."""
    warehouse = create_warehouse(spark, data_dir)
    *tables, master = read_tables(
        spark, data_dir, "price_bars", "indicator_keys", "securities"
    )
    counts = completeness.collect_report_counts(*tables, [run_date])
    missing = completeness.missing_stocks(
        *tables, master, [row.trade_date for row in counts]
    )
    summary = completeness.concat_summary_lines(completeness.missing_summary(missing))
    warehouse.write_reports(
        completeness.build_daily_report(counts, summary, [run_date]), [run_date]
    )
    return warehouse.report_lines.read().select("line_no", "line")


def coverage_check(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Check listed stocks for missing history and for missing or duplicate bars on the run date."""
    tables = read_tables(spark, data_dir, "price_bars", "securities")
    return completeness.check_coverage(*tables, run_date)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and stocks per date in the price and indicator tables."""
    return completeness.compute_table_counts(
        *read_tables(spark, data_dir, "price_bars", "indicator_keys")
    )


def missing_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expected stocks missing from the price or indicator table on each completed date."""
    tables = read_tables(
        spark, data_dir, "price_bars", "indicator_keys", "securities", "run_log"
    )
    return completeness.find_missing_on_completed_dates(*tables)


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each stock's history, for backfilling."""
    stored, holidays = read_tables(spark, data_dir, "price_bars", "market_holidays")
    return completeness.find_trading_gaps(stored, TradingCalendar.from_table(holidays))


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each calendar day as closed, unexpected, missed, partial, unlogged or ok."""
    stored, log, holidays = read_tables(
        spark, data_dir, "price_bars", "run_log", "market_holidays"
    )
    return completeness.audit_calendar(
        stored, log, TradingCalendar.from_table(holidays)
    )


def duplicate_bar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stock and date keys and flag those with conflicting values."""
    return audits.find_duplicate_conflicts(read_table(spark, data_dir, "price_bars"))


def bar_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows with invalid prices, volumes or amounts that need correction."""
    return audits.audit_bars(read_table(spark, data_dir, "price_bars"))


def stale_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each date's listed bars are a stale copy of the previous date's."""
    stored = read_table(spark, data_dir, "price_bars")
    return audits.detect_stale_snapshots(
        first_bars(stored, *audits.SNAPSHOT_VALUES, "spread")
    )


def clipped_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each stock's returns using iterative three-sigma clipping."""
    return audits.find_return_outliers(
        priced_bars(read_table(spark, data_dir, "price_bars"))
    )


def daily_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged errors per day, with an alert for each day that has errors."""
    return errors.build_daily_error_alerts(read_table(spark, data_dir, "error_log"))


def error_field_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quote failures by feed field and month, based on the logged error messages."""
    return errors.count_field_failures(read_table(spark, data_dir, "error_log"))
