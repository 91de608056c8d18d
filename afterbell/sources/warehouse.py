"""The warehouse tables maintained by the jobs, stored under one root directory."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell import schemas
from afterbell.functions.sql import date_in
from afterbell.schemas import BAR_KEY, BAR_KEY_SCHEMA, Columns
from afterbell.session import run_concurrently
from afterbell.sources.revisions import COMPACTION_RATIO, RevisedTable
from afterbell.sources.tables import (
    STOCK_BUCKETS,
    DatePartitionedTable,
    StockBucketedTable,
    Table,
)

# ``source`` identifies the rejected record, so a rerun can detect errors that are already logged.
_ERROR_LOG = {
    **schemas.ERROR_LOG,
    "feed_date": "date",
    "source": "string",
    "bad_fields": "string",
}

_SKIPPED_FILES = {
    "feed_date": "date",
    "file_name": "string",
    "market": "string",
    "width": "int",
    "records": "bigint",
    "status": "string",
}

_REPORT = {"trade_date": "date", "line_no": "int", "line": "string"}
_MISSING = {"trade_date": "date", "table_name": "string", "missing_stock_id": "string"}


class Warehouse:
    """The tables under ``root``. A table that has never been written reads as empty.

    ``grain`` sets the partition granularity of the price table in a new warehouse. Once that table
    exists, the other date-partitioned tables inherit its granularity.
    """

    def __init__(self, spark: SparkSession, root: str, grain: str = "day"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.bars = RevisedTable(
            spark, f"{self.root}/bars", schemas.BARS, BAR_KEY, grain
        )
        self.grain = self.bars.grain
        self.indicators = RevisedTable(
            spark, f"{self.root}/indicators", schemas.INDICATORS, BAR_KEY, self.grain
        )
        self.error_log = self.dated_table(
            "error_log", _ERROR_LOG, ["feed_date", "source"], "feed_date"
        )
        self.skipped_files = self.dated_table(
            "skipped_files", _SKIPPED_FILES, ["feed_date", "file_name"], "feed_date"
        )
        self.report_lines = self.dated_table(
            "report_lines", _REPORT, ["trade_date", "line_no"]
        )
        self.missing_stocks = self.dated_table(
            "missing_stocks", _MISSING, list(_MISSING)
        )
        self.changed_bars = self.table("changed_bars", BAR_KEY_SCHEMA, BAR_KEY)
        self.stale_reports = self.table(
            "stale_reports", {"trade_date": "date"}, ["trade_date"]
        )
        self.repairs = self.table(
            "repairs", BAR_KEY_SCHEMA | {"repairs": "string"}, BAR_KEY
        )
        self.securities = self.table("securities", schemas.SECURITIES, ["stock_id"])
        self.corrections = self.table(
            "corrections", schemas.CORRECTIONS, ["correction_id"]
        )
        self.seen_corrections = self.table(
            "seen_corrections", {"correction_id": "bigint"}, ["correction_id"]
        )
        self.run_log = self.table("run_log", schemas.RUN_LOG, ["market", "trade_date"])

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open a warehouse, requiring a security master so that jobs do not silently drop bars."""
        warehouse = cls(spark, root)
        if not warehouse.securities.exists():
            raise FileNotFoundError(
                f"no security master at {warehouse.securities.path}"
            )
        return warehouse

    def table(self, name: str, columns: Columns, key: list[str]) -> Table:
        """Return a warehouse table that is overwritten in full."""
        return Table(self.spark, f"{self.root}/{name}", columns, key)

    def dated_table(
        self,
        name: str,
        columns: Columns,
        key: list[str] = BAR_KEY,
        date_column: str = "trade_date",
    ) -> DatePartitionedTable:
        """Return a warehouse table partitioned by date."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/{name}", columns, key, date_column, self.grain
        )

    def stock_table(
        self, name: str, columns: Columns, key: list[str], buckets: int = STOCK_BUCKETS
    ) -> StockBucketedTable:
        """Return a warehouse table bucketed by stock."""
        return StockBucketedTable(
            self.spark, f"{self.root}/{name}", columns, key, buckets
        )

    def corrections_of(self, dates: Collection[date]) -> DataFrame:
        """Return the corrections issued so far for the given trade dates."""
        return self.corrections.read().where(date_in("trade_date", dates))

    def note_changes(self, bars: DataFrame) -> None:
        """Record which bars are about to change, so stale indicators are detected after a crash.

        Call this before writing the bars. It is a no-op until indicators have been written.
        """
        if self.indicators.exists():
            self.changed_bars.append(bars)

    def compact(self, share: float = COMPACTION_RATIO) -> dict[str, list[date]]:
        """Compact the bars and indicators tables, and return the rewritten dates for each."""
        bar_dates, indicator_dates = run_concurrently(
            self.spark,
            lambda: self.bars.compact(share),
            lambda: self.indicators.compact(share),
        )
        return {"bars": bar_dates, "indicators": indicator_dates}

    def write_reports(self, lines_df: DataFrame, dates: list[date]) -> None:
        """Store the dates' report lines, and as text under ``reports/trade_date=<date>/``.

        A long report takes several files, which read in the order of their names.
        """
        self.report_lines.replace_dates(lines_df, dates)
        (
            self.report_lines.read_dates(dates)
            .repartitionByRange("trade_date", "line_no")
            .sortWithinPartitions("trade_date", "line_no")
            .select("trade_date", "line")
            .write.partitionBy("trade_date")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .text(f"{self.root}/reports")
        )
