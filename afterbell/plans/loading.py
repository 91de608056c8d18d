"""Jobs that load landed files and delivered quotes into the price table."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from afterbell.functions.calendar import collect_distinct_dates
from afterbell.operators.bars import select_as_of
from afterbell.operators.corrections import correct_bars
from afterbell.operators.deliveries import with_merge_action
from afterbell.operators.errors import recover_bars_from_log
from afterbell.operators.indicators import find_changed_inputs
from afterbell.operators.quotes import (
    select_accepted,
    convert_quotes,
    convert_records,
    dedupe_file_records,
    get_latest_quoted_bars,
    select_rejected,
)
from afterbell.schemas import BAR_KEY, BARS, columns_of_type
from afterbell.session import cached, run_concurrently
from afterbell.sources.feeds import decode_files, read_listed_quotes, read_otc_quotes
from afterbell.sources.landing import Landing
from afterbell.sources.scratch import materialize
from afterbell.sources.tables import DatePartitionedTable
from afterbell.sources.warehouse import Warehouse

_QUOTE_SCHEMA = {"market": "string", "quote_id": "bigint", "feed_date": "date"}
_QUARANTINE_SCHEMA = {
    **_QUOTE_SCHEMA,
    **columns_of_type("string", "stock_id", "table_name", "bad_fields", "message"),
}


def log_rejects(
    warehouse: Warehouse,
    converted: DataFrame,
    feed_dates: Collection[date] | None = None,
) -> None:
    """Append rejected quotes to the error log, skipping those already logged."""
    entries = select_rejected(converted).selectExpr("localtimestamp() AS log_time", "*")
    warehouse.error_log.append_new(entries, feed_dates)


def add_bars(warehouse: Warehouse, bars: DataFrame, dates: Collection[date]) -> None:
    """Correct and append bars missing from the price table. All bars must fall on ``dates``."""
    warehouse.bars.finish_swap()
    missing = bars.select(*BARS).join(
        warehouse.bars.read_dates(dates), BAR_KEY, "left_anti"
    )
    with cached(correct_bars(missing, warehouse.corrections_of(dates))) as new_bars:
        warehouse.note_changes(new_bars)
        warehouse.bars.append(new_bars)


def ingest_files(
    warehouse: Warehouse,
    files: DataFrame,
    write_bars: Callable[[DataFrame, list[date]], None],
    feed_dates: Collection[date] | None = None,
    compat: bool = False,
) -> list[date]:
    """Decode feed files once and route bars, rejects and skipped files to their sinks.

    Malformed files are reported and records that fail conversion are logged. Bars from both markets
    are deduplicated by stock and date and passed to ``write_bars`` with the records' trade dates.
    Returns those trade dates, which may differ from the files' directory dates.
    """
    securities = warehouse.securities.read()
    with cached(decode_files(files)) as decoded:
        skipped = decoded.where("status != 'ok'").select(
            *warehouse.skipped_files.columns
        )
        records = convert_records(
            read_listed_quotes(decoded), read_otc_quotes(decoded), compat
        )
        with cached(records):
            trade_dates = collect_distinct_dates(records)
            run_concurrently(
                warehouse.spark,
                lambda: write_bars(
                    dedupe_file_records(select_accepted(records), securities),
                    trade_dates,
                ),
                lambda: log_rejects(warehouse, records, feed_dates),
                lambda: warehouse.skipped_files.append_new(skipped, feed_dates),
            )
    return trade_dates


def load_files(
    warehouse: Warehouse,
    landing: Landing,
    feed_dates: Collection[date] | None = None,
    compat: bool = False,
) -> list[date]:
    """Load bars from landed files for ``feed_dates`` (default: all) and return their trade dates.

    Existing bars are left unchanged. New bars have all corrections issued so far applied.
    """
    files = landing.read(feed_dates)
    return ingest_files(
        warehouse, files, partial(add_bars, warehouse), feed_dates, compat
    )


def reload_date(
    warehouse: Warehouse, landing: Landing, day: date, compat: bool = False
) -> None:
    """Overwrite a date's rows in a single write with that date's bars from its landed files."""

    def overwrite_date(bars: DataFrame, _: list[date]) -> None:
        with cached(
            correct_bars(select_as_of(bars, day), warehouse.corrections_of([day]))
        ) as new_bars:
            warehouse.note_changes(
                find_changed_inputs(warehouse.bars.read_dates([day]), new_bars)
            )
            warehouse.bars.replace_dates(new_bars, [day])

    warehouse.bars.finish_swap()
    ingest_files(warehouse, landing.read([day]), overwrite_date, [day], compat)


def quarantine_quotes(
    warehouse: Warehouse, listed: DataFrame, otc: DataFrame
) -> DatePartitionedTable:
    """Write valid quotes to ``converted_quotes``; log rejects and return their quarantine table."""
    key = ["market", "quote_id"]
    valid = warehouse.dated_table(
        "converted_quotes", {**_QUOTE_SCHEMA, **BARS}, key, "feed_date"
    )
    quarantine = warehouse.dated_table(
        "quarantine", _QUARANTINE_SCHEMA, key, "feed_date"
    )
    with cached(convert_quotes(listed, otc)) as converted:
        run_concurrently(
            warehouse.spark,
            lambda: valid.append_new(select_accepted(converted)),
            lambda: quarantine.append_new(select_rejected(converted)),
            lambda: log_rejects(warehouse, converted),
        )
    return quarantine


def upsert_quotes(warehouse: Warehouse, listed: DataFrame, otc: DataFrame) -> DataFrame:
    """Upsert raw quotes into the price table; the latest delivery overwrites the entire bar.

    Returns the incoming bars with the ``action`` taken. Only new or changed bars are written.
    """

    def compute_actions(incoming: DataFrame) -> DataFrame:
        with cached(incoming):
            stored = warehouse.bars.read_dates(collect_distinct_dates(incoming))
            return materialize(with_merge_action(incoming, stored), "incoming-bars")

    with cached(convert_quotes(listed, otc)) as converted:
        latest = get_latest_quoted_bars(
            select_accepted(converted), warehouse.securities.read()
        )
        actions, _ = run_concurrently(
            warehouse.spark,
            lambda: compute_actions(latest),
            lambda: log_rejects(warehouse, converted),
        )
    changed = actions.where("action != 'unchanged'")
    warehouse.note_changes(changed)
    warehouse.bars.upsert(changed)
    return actions


def replay_rejects(
    warehouse: Warehouse,
    error_log: DataFrame | None = None,
    external_bars: DataFrame | None = None,
) -> list[date]:
    """Recover bars from an error log and append those missing from the price table.

    ``error_log`` defaults to the warehouse's own log. Stock and date keys in ``external_bars`` are
    also treated as already present. Returns the trade dates of the recovered bars.
    """
    use_default_log = error_log is None
    bars = recover_bars_from_log(
        warehouse.error_log.read() if use_default_log else error_log,
        empty_is_zero=use_default_log,
    )
    if external_bars is not None:
        bars = bars.join(
            external_bars.select(*BAR_KEY).distinct(), BAR_KEY, "left_anti"
        )
    with cached(bars):
        dates = collect_distinct_dates(bars)
        add_bars(warehouse, bars, dates)
    return dates
