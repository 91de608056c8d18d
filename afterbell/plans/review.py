"""Review of the daily job's output: coverage, signal screening and error alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from afterbell.operators.bars import lookback_start
from afterbell.operators.completeness import check_coverage_on_dates
from afterbell.operators.signals import rank_by_signals
from afterbell.plans.daily import rejected_records
from afterbell.schemas import BAR_KEY
from afterbell.sources.warehouse import Warehouse


def review_dates(
    spark: SparkSession, warehouse_dir: str, dates: list[date]
) -> DataFrame:
    """One row per date and listed stock, from the warehouse's tables alone, which stay as they are.

    It has the stock's ``history_rows`` and coverage ``status``; its ``score``, ``signals`` and
    ``place`` by the stored indicator row, or nulls without one; and the number of ``errors`` in
    that date's deliveries, with an ``alert`` if there are any.
    """
    warehouse = Warehouse.existing(spark, warehouse_dir)
    bars = warehouse.bars.read_dates(dates)
    history = (
        warehouse.bars.read_range(lookback_start(min(dates)), max(dates))
        if dates
        else bars
    )
    ranked = rank_by_signals(warehouse.indicators.read_dates(dates).join(bars, BAR_KEY))
    # Small enough to broadcast: one row per date.
    error_counts = broadcast(rejected_records(warehouse, dates))
    return (
        check_coverage_on_dates(history, warehouse.securities.read(), dates)
        .join(ranked.drop("close_price", "amount"), ["trade_date", "stock_id"], "left")
        .join(error_counts, "trade_date", "left")
        .selectExpr(
            "*", "coalesce(error_rows, 0) AS errors", "error_rows IS NOT NULL AS alert"
        )
        .drop("error_rows")
    )
