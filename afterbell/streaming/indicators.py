"""Streaming jobs based on technical indicators. Each class exposes its output as ``table``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.calendar import date_range, collect_distinct_dates
from afterbell.functions.indicators import bollinger
from afterbell.functions.sql import date_in, date_literal, summarize, with_columns
from afterbell.functions.windows import following, over_full_history
from afterbell.operators.bars import (
    keep_earlier_than_stored,
    first_bars,
    lookback_start,
)
from afterbell.operators.indicators import (
    INDICATOR_INPUTS,
    compute_latest_indicator_rows,
    with_indicators,
)
from afterbell.operators.quotes import normalize_listed
from afterbell.operators.securities import keep_listed
from afterbell.operators.signals import keep_outside_bands
from afterbell.operators.skew import salted_join
from afterbell.schemas import (
    BAR_KEY,
    INDICATORS,
    BAR_KEY_SCHEMA,
    LOOKBACK_DAYS,
    columns_of_type,
)
from afterbell.session import cached, run_concurrently
from afterbell.sources.tables import STOCK_BUCKETS
from afterbell.sources.warehouse import Warehouse
from afterbell.streaming.runner import start_foreach_batch


def _deduplicate_within_lookback(rows: DataFrame) -> DataFrame:
    """Keep the first row per stock and date within the lookback from each stock's latest date."""
    bars = first_bars(rows, "bar_id", *INDICATOR_INPUTS)
    with_age = with_columns(
        bars, age=f"datediff({over_full_history('max(trade_date)')}, trade_date)"
    )
    return with_age.where(f"age <= {LOOKBACK_DAYS}").drop("age")


class LatestIndicatorStream:
    """Maintains the indicator row for each listed stock's latest trade date.

    Each micro-batch is deduplicated to one bar per listed stock and date, and bars with the lowest
    ``bar_id`` seen so far are appended to a history table. Indicators for the affected stocks are
    then recomputed over the lookback window. Both tables are partitioned by stock into ``buckets``
    buckets, and a batch only accesses the buckets that contain its stocks.

    A stock's latest date never decreases, so bars outside its lookback window are no longer needed.
    Each bucket is compacted after ``most_appends`` batches to drop them, which bounds both the size
    of the history table and its file count.
    """

    def __init__(
        self, warehouse: Warehouse, buckets: int = STOCK_BUCKETS, most_appends: int = 16
    ):
        history_schema = {
            **BAR_KEY_SCHEMA,
            "bar_id": "bigint",
            **columns_of_type("double", *INDICATOR_INPUTS),
        }
        self.table = warehouse.stock_table(
            "latest_indicators", INDICATORS, ["stock_id"], buckets
        )
        self.history = warehouse.stock_table(
            "indicator_inputs", history_schema, ["bar_id"], buckets
        )
        self._warehouse = warehouse
        self._most_appends = most_appends

    def start(
        self, bar_stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of stored bars."""
        rows = bar_stream.select(*self.history.columns)
        return start_foreach_batch(
            self._warehouse, "latest_indicators", rows, self.process, interval
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the history and upsert indicators for the affected stocks."""
        spark = self._warehouse.spark
        securities = self._warehouse.securities.read()
        self.history.finish_swap()
        with cached(
            keep_listed(_deduplicate_within_lookback(rows), securities)
        ) as batch:
            affected_stocks = summarize(
                batch, ["stock_id"], trade_date="max(trade_date)"
            )
            if not (latest_dates := collect_distinct_dates(affected_stocks)):
                return
            dates, buckets = run_concurrently(
                spark,
                lambda: collect_distinct_dates(batch),
                lambda: self.history.buckets_of(batch),
            )
            existing_bars = self.history.read_buckets(buckets).where(
                date_in("trade_date", dates)
            )
            self.history.append(keep_earlier_than_stored(batch, existing_bars))
            self.history.compact(
                buckets, _deduplicate_within_lookback, self._most_appends
            )
            start_date = date_literal(lookback_start(latest_dates[0]))
            history = self.history.read_buckets(buckets).where(
                f"trade_date >= {start_date}"
            )
            affected_bars = history.join(affected_stocks, "stock_id", "left_semi")
            self.table.upsert(
                compute_latest_indicator_rows(
                    first_bars(affected_bars, *INDICATOR_INPUTS)
                )
            )


class BandAlertStream:
    """Appends an alert for each listed quote that closes outside its stock's Bollinger bands.

    The bands come from the last stored bar before the quote's date. ``prepare`` forward-fills them
    to every calendar day, which turns the as-of join into an equi-join.
    """

    def __init__(self, warehouse: Warehouse):
        self._band = {
            "band_date": "date",
            **columns_of_type("double", "bb_upper", "bb_lower"),
        }
        alert_schema = {"quote_id": "bigint", **BAR_KEY_SCHEMA, "side": "string"}
        alert_schema |= {"close_price": "double", "band": "double", "band_date": "date"}
        self.table = warehouse.dated_table("band_alerts", alert_schema, ["quote_id"])
        self._past_bands = warehouse.dated_table(
            "past_bands", BAR_KEY_SCHEMA | self._band
        )
        self._last_bands = warehouse.table(
            "last_bands", {"stock_id": "string"} | self._band, ["stock_id"]
        )
        self._warehouse = warehouse

    def prepare(self, bars: DataFrame) -> None:
        """Build the band lookup tables. ``bars`` must have one row per stock and date."""
        bands = with_columns(
            with_indicators(bars, bollinger()), next_date=following("trade_date")
        ).withColumnRenamed("trade_date", "band_date")
        effective_dates_expr = f"explode({date_range('date_add(band_date, 1)', 'next_date')}) AS trade_date"
        with cached(bands):
            run_concurrently(
                self._warehouse.spark,
                lambda: self._past_bands.replace(
                    bands.selectExpr("*", effective_dates_expr)
                ),
                lambda: self._last_bands.replace(bands.where("next_date IS NULL")),
            )

    def start(
        self, listed_quotes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw listed quotes."""
        quotes = normalize_listed(listed_quotes).select(
            "quote_id", *BAR_KEY, "close_price"
        )
        return start_foreach_batch(
            self._warehouse, "band_alerts", quotes, self.process, interval
        )

    def process(self, quotes: DataFrame, batch_id: int) -> None:
        """Append the alerts for a micro-batch of normalized quotes."""
        with cached(quotes):
            dates = collect_distinct_dates(quotes)
            with_past_bands = salted_join(
                quotes, self._past_bands.read_dates(dates), BAR_KEY, "quote_id"
            )
            with_last_bands = salted_join(
                quotes, self._last_bands.read(), ["stock_id"], "quote_id"
            )
            with_bands = with_past_bands.unionByName(
                with_last_bands.where("trade_date > band_date")
            )
            self.table.append_new(keep_outside_bands(with_bands), dates)
