"""Error log analysis: alerts, field parse failures, bar recovery and burst detection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from afterbell.functions.calendar import fill_missing_dates
from afterbell.functions.cells import number, strip_thousands_separators
from afterbell.functions.messages import (
    LISTED_LABELS,
    extract_logged_cells,
    extract_logged_code,
)
from afterbell.functions.sql import summarize, filter_without_pushdown, with_columns
from afterbell.operators.bars import dedupe_bars
from afterbell.schemas import BARS, LISTED_NUMERIC_FIELDS

BURST_GAP_MINUTES = 10


def count_errors(error_log: DataFrame, log_date: date) -> DataFrame:
    """Return one row with the error count for ``log_date`` and an ``alert`` flag set if nonzero."""
    start, end = (
        f"TIMESTAMP_NTZ'{bound}'" for bound in (log_date, log_date + timedelta(days=1))
    )
    return error_log.where(f"log_time >= {start} AND log_time < {end}").selectExpr(
        f"date({start}) AS log_date", "count(*) AS errors", "count(*) > 0 AS alert"
    )


def build_daily_error_alerts(error_log: DataFrame) -> DataFrame:
    """Compute ``count_errors`` for every calendar day the log spans, including error-free days."""
    counts = summarize(error_log, ["date(log_time) AS log_date"], logged="count(*)")
    return fill_missing_dates(counts, "log_date").selectExpr(
        "log_date", "coalesce(logged, 0) AS errors", "logged IS NOT NULL AS alert"
    )


def _parse_logged_quotes(error_log: DataFrame, empty_is_zero: bool) -> DataFrame:
    """Parse raw quote fields from price table errors. Other messages get a null ``trade_date``."""
    cells_expr = extract_logged_cells("message")
    code_expr = extract_logged_code("message")
    if empty_is_zero:
        cells_expr = f"transform({cells_expr}, cell -> IF(cell = '', '0', cell))"
        code_expr = f"coalesce(nullif({code_expr}, ''), '0')"
    field_exprs = {
        name: f"get(cells, {i})"
        for i, name in enumerate(LISTED_LABELS.values(), start=1)
    }
    return with_columns(
        with_columns(error_log.where("table_name = 'bars'"), cells=cells_expr),
        stock_id=code_expr,
        trade_date="try_cast(get(cells, 0) AS DATE)",
        **field_exprs,
    )


def count_field_failures(
    error_log: DataFrame, empty_is_zero: bool = False
) -> DataFrame:
    """Count numeric parse failures and affected stocks per month and logged quote field.

    A quote whose fields are all numeric counts as ``none``, a non-quote message as ``unparsed``.
    A warehouse's own log records missing fields as empty strings; ``empty_is_zero`` treats them as
    zero, as the loaders do.
    """
    labels = ", ".join(f"'{label}'" for label in LISTED_LABELS)
    failures_expr = f"filter(array({labels}), (label, no) -> {number('get(cells, no + 1)')} IS NULL)"
    fields_expr = """CASE WHEN trade_date IS NULL THEN array('unparsed')
                     WHEN size(failures) = 0 THEN array('none')
                     ELSE failures END"""
    validated = with_columns(
        _parse_logged_quotes(error_log, empty_is_zero), failures=failures_expr
    )
    return summarize(
        validated.selectExpr("*", f"explode({fields_expr}) AS field"),
        ["trunc(date(log_time), 'month') AS month_start", "field"],
        errors="count(*)",
        stocks="count(DISTINCT IF(trade_date IS NULL, NULL, stock_id))",
    )


def recover_bars_from_log(
    error_log: DataFrame, empty_is_zero: bool = False
) -> DataFrame:
    """Recover each bar from its latest logged quote that parses without thousands separators."""
    cleaned = with_columns(
        _parse_logged_quotes(error_log, empty_is_zero),
        **{name: strip_thousands_separators(name) for name in LISTED_NUMERIC_FIELDS},
    )
    bars = with_columns(
        cleaned,
        bar_period="'Daily'",
        direction="string(NULL)",
        amplitude="double(NULL)",
        extent="double(NULL)",
        **{name: number(name) for name in LISTED_NUMERIC_FIELDS},
    )
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in ["trade_date", *LISTED_NUMERIC_FIELDS]
    )
    return dedupe_bars(
        filter_without_pushdown(bars, is_complete), "log_time DESC, message DESC"
    ).select(*BARS)


def count_errors_by_window(
    error_log: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Count errors per table in tumbling windows of ``gap_minutes``. Supports streaming input.

    All errors in a window belong to one burst, so any error volume reduces to a few rows before
    the shuffle, and the number of rows left to sort grows only with the time span.
    """
    return summarize(
        error_log,
        ["table_name", f"window(log_time, '{gap_minutes} minutes') AS slot"],
        first_error="min(log_time)",
        last_error="max(log_time)",
        errors="count(*)",
    ).drop("slot")


def sessionize_error_bursts(
    window_counts: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Merge ``count_errors_by_window`` rows into bursts, splitting on gaps over ``gap_minutes``."""
    over_clause = "OVER (PARTITION BY table_name ORDER BY first_error)"
    is_new_burst = (
        f"first_error > lag(last_error) {over_clause} + INTERVAL {gap_minutes} MINUTES"
    )
    flagged = with_columns(window_counts, paused=is_new_burst)
    return summarize(
        with_columns(flagged, burst_no=f"count_if(paused) {over_clause}"),
        ["table_name", "burst_no"],
        first_error="min(first_error)",
        last_error="max(last_error)",
        errors="sum(errors)",
    ).drop("burst_no")
