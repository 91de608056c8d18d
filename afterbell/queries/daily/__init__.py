"""The daily job and its pending-date check, run on a warehouse seeded from the exported tables."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.operators import completeness
from afterbell.operators.bars import first_bars
from afterbell.operators.indicators import (
    FLAGS,
    INDICATOR_INPUTS,
    find_changed_inputs,
    find_changed_flags,
    with_affected_flag,
)
from afterbell.operators.securities import keep_listed
from afterbell.plans.loading import reload_date
from afterbell.plans.maintenance import (
    IMPORTABLE_TABLES,
    apply_corrections,
    import_tables,
)
from afterbell.plans.review import review_dates
from afterbell.queries.workspace import (
    DEFAULT_RUN_DATE,
    create_landing,
    create_warehouse_and_landing,
    create_warehouse,
)
from afterbell.schemas import BAR_KEY, INDICATORS, LOOKBACK_DAYS, PRICES
from afterbell.session import run_concurrently
from afterbell.sources.export import read_table, read_tables
from afterbell.sources.revisions import COMPACTION_RATIO
from afterbell.sources.warehouse import Warehouse

_TABLES_WITHOUT_CORRECTIONS = ["price_bars", "securities", "run_log"]


class _SimulatedFailure(Exception):
    """Raised to abort a run deliberately."""


def pending_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed dates that the daily job still needs to process, based on the run log."""
    return completeness.find_pending_dates(
        *read_tables(spark, data_dir, "feed_files", "run_log")
    )


def rerun_logged_date(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reload one date of the price table from landed files and return control totals per date."""
    stored, files = read_tables(spark, data_dir, "price_bars", "feed_files")
    warehouse = create_warehouse(spark, data_dir, "securities")
    landing, _ = run_concurrently(
        spark,
        lambda: create_landing(spark, files),
        lambda: warehouse.bars.replace(stored),
    )
    reload_date(warehouse, landing, day)
    return completeness.compute_control_totals(warehouse.bars.read())
