"""Base class for streaming jobs that ingest files as they arrive in a landing directory."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.calendar import create_dates_df, collect_distinct_dates
from afterbell.functions.sql import date_literal
from afterbell.sources.landing import Landing
from afterbell.sources.warehouse import Warehouse
from afterbell.streaming.runner import start_foreach_batch


class LandingStream(ABC):
    """Hands every landed file to ``load``, and saves its progress in the warehouse by ``name``."""

    def __init__(self, warehouse: Warehouse, landing: Landing, name: str):
        schema = {"feed_date": "date", "changed_at": "bigint"}
        self._listed_folders = warehouse.table(
            f"listed_folders/{name}", schema, ["feed_date"]
        )
        self._warehouse = warehouse
        self._landing = landing
        self._name = name

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query on the landing directory."""
        files_df = self._landing.read_stream(files_per_batch)
        return start_foreach_batch(
            self._warehouse, self._name, files_df, self.process, interval
        )

    def process(self, files_df: DataFrame, batch_id: int) -> None:
        """Load one micro-batch of files.

        Spark's reader skips zero-byte files, so they are found by listing the batch's directories
        and any directories modified since the last listing.
        """
        mtimes = self._landing.folders()
        previous_mtimes = dict(self._listed_folders.read().collect())
        changed_dates = {
            day for day, mtime in mtimes.items() if previous_mtimes.get(day) != mtime
        }
        feed_dates = set(collect_distinct_dates(files_df, "feed_date"))
        empty_files_df = self._landing.empty_files(changed_dates | feed_dates)
        if changed_dates - feed_dates:
            feed_dates.update(collect_distinct_dates(empty_files_df, "feed_date"))
        self.load(files_df.unionByName(empty_files_df), feed_dates)
        if changed_dates:
            map_entries = ", ".join(
                f"{date_literal(day)}, {mtimes[day]}L" for day in mtimes
            )
            dates_df = create_dates_df(self._warehouse.spark, list(mtimes), "feed_date")
            listing_df = dates_df.selectExpr(
                "*", f"map({map_entries})[feed_date] AS changed_at"
            )
            self._listed_folders.replace(listing_df)

    @abstractmethod
    def load(self, files_df: DataFrame, feed_dates: set[date]) -> None:
        """Ingest the files for the given feed dates. Implementations must be idempotent."""
