"""Streaming jobs that maintain price tables. Each class exposes its output as ``table``."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.calendar import collect_distinct_dates
from afterbell.functions.sql import summarize
from afterbell.operators.bars import dedupe_bars, keep_earlier_than_stored, first_bars
from afterbell.operators.corrections import get_overridden_bars
from afterbell.operators.quotes import (
    FILE_ORDER,
    RECENCY_KEY,
    select_accepted,
    convert_quotes,
    get_latest_quoted_bars,
)
from afterbell.plans.loading import ingest_files, log_rejects
from afterbell.schemas import (
    BAR_KEY,
    BAR_VALUES,
    BARS,
    FILE_LINEAGE,
    BAR_KEY_SCHEMA,
    columns_of_type,
)
from afterbell.session import cached, run_concurrently
from afterbell.sources.landing import Landing
from afterbell.sources.warehouse import Warehouse
from afterbell.streaming.files import LandingStream
from afterbell.streaming.runner import start_foreach_batch


class FeedFileStream(LandingStream):
    """Ingests both markets' feed files as they land, reporting bad files and logging bad records.

    Each bar is stored with its file and record lineage, so an earlier file takes precedence even
    if it arrives late. The output table holds uncorrected bars from the files; the price table is
    populated by ``DailyStream`` instead.
    """

    def __init__(self, warehouse: Warehouse, landing: Landing):
        super().__init__(warehouse, landing, "feed_files")
        self.table = warehouse.dated_table("filed_bars", BARS | FILE_LINEAGE)

    def load(self, files: DataFrame, feed_dates: set[date]) -> None:
        """Merge the bars from a micro-batch of files into the table."""

        def keep_earliest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return dedupe_bars(
                existing.unionByName(incoming.select(*existing.columns)), FILE_ORDER
            )

        def merge_bars(bars: DataFrame, trade_dates: list[date]) -> None:
            self.table.merge(bars, keep_earliest, trade_dates)

        ingest_files(self._warehouse, files, merge_bars, feed_dates)


class QuoteStream:
    """Maintains the latest valid quote and a ``deliveries`` count for each stock and date."""

    def __init__(self, warehouse: Warehouse):
        lineage_fields = {
            "received_at": "timestamp_ntz",
            "market": "string",
            "quote_id": "bigint",
        }
        self._quote = BARS | lineage_fields
        tracking_fields = columns_of_type("bigint", "deliveries", "batch_id")
        self.table = warehouse.dated_table("quoted_bars", self._quote | tracking_fields)
        self._warehouse = warehouse

    def start(
        self,
        listed_quotes: DataFrame,
        otc_quotes: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on the raw listed and OTC quote streams."""
        quotes = convert_quotes(listed_quotes, otc_quotes)
        return start_foreach_batch(
            self._warehouse, "quotes", quotes, self.process, interval
        )

    def process(self, quotes: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of normalized quotes and log the rejected records."""
        value_columns = ", ".join(name for name in self._quote if name not in BAR_KEY)

        def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            # Keep retries idempotent: a stored row with this batch id already includes its count.
            committed_count = f"sum(deliveries) FILTER (WHERE batch_id = {batch_id})"
            return summarize(
                existing.unionByName(incoming, allowMissingColumns=True),
                BAR_KEY,
                winner=f"max_by(struct({value_columns}), {RECENCY_KEY})",
                deliveries=f"coalesce({committed_count}, sum(deliveries))",
            ).selectExpr(*BAR_KEY, "winner.*", "deliveries", f"{batch_id} AS batch_id")

        with cached(quotes):
            bars = get_latest_quoted_bars(
                select_accepted(quotes), self._warehouse.securities.read()
            )
            run_concurrently(
                self._warehouse.spark,
                lambda: self.table.merge(bars, keep_latest),
                lambda: log_rejects(self._warehouse, quotes),
            )


class CorrectionStream:
    """Maintains the corrected version of every bar with a correction, regardless of arrival order.

    Corrections, and bars with the lowest ``bar_id`` seen so far, are appended to date-partitioned
    journal tables. Only the (stock, date) keys that appear in the micro-batch and have a correction
    are then recomputed.
    """

    def __init__(self, warehouse: Warehouse):
        value_fields = columns_of_type("double", *BAR_VALUES)
        bar_schema = BAR_KEY_SCHEMA | {"bar_id": "bigint"} | value_fields
        self.table = warehouse.dated_table(
            "overridden_bars", bar_schema | {"corrections": "bigint"}
        )
        self.bars = warehouse.dated_table("bar_journal", bar_schema)
        self._corrections = warehouse.dated_table(
            "correction_journal",
            BAR_KEY_SCHEMA | {"correction_id": "bigint"} | value_fields,
            ["correction_id"],
        )
        self._warehouse = warehouse

    def start(
        self, bar_stream: DataFrame, corrections: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on the streams of stored bars and corrections."""
        valid_corrections = corrections.dropna(subset=BAR_KEY).select(
            *self._corrections.columns
        )
        entries = bar_stream.select(*self.bars.columns).unionByName(
            valid_corrections, allowMissingColumns=True
        )
        return start_foreach_batch(
            self._warehouse, "corrections", entries, self.process, interval
        )

    def process(self, entries: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the journals and upsert corrected bars for the affected keys."""
        spark = self._warehouse.spark
        dates = collect_distinct_dates(entries)
        incoming_bars = first_bars(
            entries.where("bar_id IS NOT NULL"), "bar_id", *BAR_VALUES
        )
        run_concurrently(
            spark,
            lambda: self.bars.append(
                keep_earlier_than_stored(incoming_bars, self.bars.read_dates(dates))
            ),
            lambda: self._corrections.append_new(
                entries.where("correction_id IS NOT NULL"), dates
            ),
        )
        corrections = self._corrections.read_dates(dates)
        keys = corrections.select(*BAR_KEY).distinct()
        keys = keys.join(entries.select(*BAR_KEY).distinct(), BAR_KEY)
        with cached(keys):
            affected_bars = self.bars.read_dates(collect_distinct_dates(keys)).join(
                keys, BAR_KEY, "left_semi"
            )
            bars = first_bars(affected_bars, "bar_id", *BAR_VALUES)
            self.table.upsert(get_overridden_bars(bars, corrections))
