"""Streaming version of the daily job, from landing files to indicators, reports and the run log."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from afterbell.functions.calendar import create_dates_df, collect_distinct_dates
from afterbell.functions.sql import date_in, summarize
from afterbell.operators.completeness import get_completed_dates
from afterbell.operators.corrections import correct_bars
from afterbell.operators.quotes import FILE_PRECEDENCE
from afterbell.plans.daily import finish_dates, log_step
from afterbell.plans.loading import ingest_files
from afterbell.schemas import BAR_KEY, BARS, FILE_LINEAGE, BAR_KEY_SCHEMA
from afterbell.session import run_concurrently
from afterbell.sources.landing import Landing
from afterbell.sources.scratch import materialize
from afterbell.sources.warehouse import Warehouse
from afterbell.streaming.files import LandingStream


class DailyStream(LandingStream):
    """Keeps the warehouse equivalent to a single daily run over all files received so far.

    The stream claims each date that is missing from the run log when its first file arrives, and
    marks it complete once that batch is written. Late files are processed for claimed dates, but
    ignored for dates completed by another job. A late bar triggers row-level updates to its stock's
    subsequent indicators and regenerates the affected reports.

    Bars are deduplicated by stock and date, preferring the listing market and then the earliest
    record, regardless of arrival order. ``origins`` tracks the lineage of the bars selected so far.
    A bar with no lineage was written by another job and is never replaced.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing: Landing,
        compat: bool = False,
        after_step: Callable[[str], None] = log_step,
    ):
        super().__init__(warehouse, landing, "daily")
        self.table = warehouse.indicators
        self.origins = warehouse.dated_table(
            "bar_origins", BAR_KEY_SCHEMA | FILE_LINEAGE
        )
        self._own_dates = warehouse.table(
            "streamed_dates", {"trade_date": "date"}, ["trade_date"]
        )
        self._compat = compat
        self._after_step = after_step

    def load(self, files_df: DataFrame, feed_dates: set[date]) -> None:
        """Run all steps for a batch, passing each name to ``after_step`` as ``run_daily`` does."""
        warehouse = self._warehouse
        completed_dates, claimed_dates = run_concurrently(
            warehouse.spark,
            lambda: set(
                collect_distinct_dates(get_completed_dates(warehouse.run_log.read()))
            ),
            lambda: set(collect_distinct_dates(self._own_dates.read())),
        )
        if not (dates_to_load := feed_dates - (completed_dates - claimed_dates)):
            return
        if new_dates := dates_to_load - claimed_dates:
            self._own_dates.append(create_dates_df(warehouse.spark, list(new_dates)))
        files_df = files_df.where(date_in("feed_date", dates_to_load))
        loaded = ingest_files(
            warehouse, files_df, self._store, dates_to_load, self._compat
        )
        self._after_step("load")
        finish_dates(
            warehouse,
            sorted(dates_to_load - completed_dates),
            loaded,
            self._after_step,
            self._compat,
        )

    def _store(self, bars: DataFrame, trade_dates: list[date]) -> None:
        """Apply corrections and upsert the bars that take precedence.

        Lineage is written first, so a replayed batch selects the same bars.
        """
        warehouse = self._warehouse
        table = self._warehouse.bars
        table.finish_swap()
        bar_struct = f"struct({', '.join(BARS)})"
        existing_df = table.read_dates(trade_dates).selectExpr(
            *BAR_KEY, f"{bar_struct} AS stored"
        )
        lineage_df = self.origins.read_dates(trade_dates)
        selected_df = materialize(
            correct_bars(
                bars.select(*BARS, *FILE_LINEAGE), warehouse.corrections_of(trade_dates)
            )
            .join(existing_df, BAR_KEY, "left")
            .join(
                summarize(lineage_df, BAR_KEY, best=f"min({FILE_PRECEDENCE})"),
                BAR_KEY,
                "left",
            )
            .where(f"stored IS NULL OR {FILE_PRECEDENCE} <= best")
            .selectExpr(
                *BARS,
                *FILE_LINEAGE,
                f"best IS DISTINCT FROM {FILE_PRECEDENCE} AS new_origin",
                "stored IS NULL AS absent",
                f"stored IS DISTINCT FROM {bar_struct} AS differs",
            ),
            "winning-bars",
        )
        run_concurrently(
            warehouse.spark,
            lambda: self.origins.append(selected_df.where("new_origin")),
            lambda: warehouse.note_changes(selected_df.where("differs")),
        )
        table.append(selected_df.where("absent"))
        table.upsert(selected_df.where("differs AND NOT absent"))
