"""Defaults and scratch directory helpers shared by the queries."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.plans.maintenance import import_tables
from afterbell.session import run_concurrently
from afterbell.sources.landing import Landing
from afterbell.sources.scratch import scratch_path
from afterbell.sources.warehouse import Warehouse

DEFAULT_RUN_DATE = date(2024, 12, 13)


def create_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a warehouse in a new scratch directory and import the named tables from the export."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    import_tables(warehouse, data_dir, *table_names)
    return warehouse


def create_landing(spark: SparkSession, files: DataFrame | None = None) -> Landing:
    """Create a landing directory, optionally populated with the given feed files."""
    landing = Landing(spark, scratch_path(spark, "landing"))
    if files is not None:
        landing.land(files)
    return landing


def create_warehouse_and_landing(
    spark: SparkSession,
    data_dir: str,
    files: DataFrame,
    table_names: Iterable[str] = (),
) -> tuple[Warehouse, Landing]:
    """Run ``create_warehouse`` and ``create_landing`` concurrently."""
    warehouse, landing = run_concurrently(
        spark,
        lambda: create_warehouse(spark, data_dir, *table_names),
        lambda: create_landing(spark, files),
    )
    return warehouse, landing
