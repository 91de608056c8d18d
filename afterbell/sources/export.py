"""Readers for a market database exported as one ``<table>.parquet`` per table.

A warehouse can be used in place of an export, so queries can also run on job output.
"""

from pyspark.sql import DataFrame, SparkSession

from afterbell import schemas
from afterbell.sources.filesystem import Folder
from afterbell.sources.warehouse import Warehouse

EXPORTED_TABLES = {
    "price_bars": schemas.STORED_BARS,
    "securities": schemas.SECURITIES,
    "feed_files": schemas.FEED_FILES,
    "listed_quotes": schemas.LISTED_QUOTES,
    "otc_quotes": schemas.OTC_QUOTES,
    "bar_corrections": schemas.CORRECTIONS,
    "indicator_keys": schemas.INDICATOR_KEYS,
    "error_log": schemas.ERROR_LOG,
    "run_log": schemas.RUN_LOG,
    "market_holidays": schemas.HOLIDAYS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an exported table, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def _read_warehouse_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a warehouse table by its export name. Load timestamps are not available."""
    if name == "price_bars":
        return warehouse.bars.read().selectExpr(
            "xxhash64(stock_id, trade_date) AS bar_id", "*"
        )
    tables = {
        "securities": warehouse.securities,
        "bar_corrections": warehouse.corrections,
        "indicator_keys": warehouse.indicators,
        "error_log": warehouse.error_log,
        "run_log": warehouse.run_log,
    }
    if name not in tables:
        raise FileNotFoundError(f"the warehouse {warehouse.root} keeps no table {name}")
    df = tables[name].read()
    return df.select(
        [column for column in EXPORTED_TABLES[name] if column in df.columns]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export or warehouse table. An explicit schema avoids opening files for inference."""
    if Folder(spark, f"{data_dir}/securities").exists():
        return _read_warehouse_table(Warehouse(spark, data_dir), name)
    return spark.read.schema(schemas.to_ddl(EXPORTED_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
