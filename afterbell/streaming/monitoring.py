"""Streaming jobs that monitor ingestion. Each class exposes its output as ``table``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.calendar import collect_distinct_dates
from afterbell.functions.sql import summarize
from afterbell.operators.errors import sessionize_error_bursts, count_errors_by_window
from afterbell.operators.securities import count_master_rows
from afterbell.schemas import BAR_KEY, BAR_KEY_SCHEMA, columns_of_type
from afterbell.session import cached
from afterbell.sources.warehouse import Warehouse
from afterbell.streaming.runner import start_foreach_batch


class CompletenessStream:
    """Tracks counts of ingested rows, stocks, late rows and unknown stocks per trade date.

    Each micro-batch appends partial counts per stock and date, keyed by its batch id. The totals
    for the affected dates are then recomputed.
    """

    def __init__(self, warehouse: Warehouse):
        load_time_field = {"last_loaded_at": "timestamp_ntz"}
        count_fields = columns_of_type(
            "bigint", "bar_rows", "stocks", "unknown_stocks", "late_rows"
        )
        batch_counts_schema = (
            BAR_KEY_SCHEMA
            | columns_of_type("bigint", "batch_id", "bar_rows", "late_rows")
            | load_time_field
        )
        self.table = warehouse.table(
            "arrival_counts",
            {"trade_date": "date"} | count_fields | load_time_field,
            ["trade_date"],
        )
        self._tallies = warehouse.dated_table(
            "arrival_tallies", batch_counts_schema, ["batch_id", *BAR_KEY]
        )
        self._warehouse = warehouse

    def start(
        self, bar_stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of stored bars."""
        bars = bar_stream.select(*BAR_KEY, "loaded_at")
        return start_foreach_batch(
            self._warehouse, "completeness", bars, self.process, interval
        )

    def process(self, bars: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's partial counts and upsert the totals for its dates."""
        batch_counts = summarize(
            bars,
            BAR_KEY,
            bar_rows="count(*)",
            late_rows="count_if(date(loaded_at) > trade_date)",
            last_loaded_at="max(loaded_at)",
        ).selectExpr("*", f"{batch_id}L AS batch_id")
        dates = collect_distinct_dates(bars)
        self._tallies.append_new(batch_counts, dates)
        with cached(self._count(self._tallies.read_dates(dates))) as daily_counts:
            self.table.upsert(daily_counts)

    def _count(self, batch_counts: DataFrame) -> DataFrame:
        agg_exprs = {
            "bar_rows": "sum(bar_rows)",
            "late_rows": "sum(late_rows)",
            "last_loaded_at": "max(last_loaded_at)",
        }
        known_stocks = count_master_rows(self._warehouse.securities.read())
        return summarize(
            summarize(batch_counts, BAR_KEY, **agg_exprs).join(
                known_stocks, "stock_id", "left"
            ),
            ["trade_date"],
            stocks="count(*)",
            unknown_stocks="count_if(master_rows IS NULL)",
            **agg_exprs,
        )


class ErrorBurstStream:
    """Sessionizes the error log into bursts so that a bad load raises a single alert.

    The state store holds one count per table and ten-minute window, so it grows with time rather
    than error volume. Bursts are recomputed from that state, so a late row can merge two bursts.
    """

    def __init__(self, warehouse: Warehouse):
        time_fields = columns_of_type("timestamp_ntz", "first_error", "last_error")
        burst_schema = {"table_name": "string", **time_fields, "errors": "bigint"}
        self.table = warehouse.table(
            "error_bursts", burst_schema, ["table_name", "first_error"]
        )
        self._warehouse = warehouse

    def start(
        self, error_log: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of error log rows."""
        return start_foreach_batch(
            self._warehouse,
            "error_bursts",
            count_errors_by_window(error_log),
            self.process,
            interval,
            "complete",
        )

    def process(self, window_counts: DataFrame, batch_id: int) -> None:
        """Recompute the bursts from all window counts so far and overwrite the table."""
        self.table.replace(sessionize_error_bursts(window_counts))
