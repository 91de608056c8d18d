"""Completeness checks: pending run dates, and stocks and days missing from the tables.

``stored_bars`` and ``indicators`` need only ``stock_id`` and ``trade_date`` and may contain
duplicate keys.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from afterbell.functions.calendar import (
    TradingCalendar,
    collect_distinct_dates,
    fill_missing_dates,
)
from afterbell.functions.sql import (
    date_in,
    date_array,
    date_literal,
    explode_variants,
    summarize,
    with_columns,
)
from afterbell.operators.bars import scan_history
from afterbell.operators.ranking import with_place
from afterbell.operators.securities import select_universe
from afterbell.operators.series import FROM_LISTED_FEED
from afterbell.schemas import (
    BAR_KEY,
    LISTED_FEED,
    LISTED_MARKET,
    LOOKBACK_DAYS,
    OTC_FEED,
)

# The market each table must cover; the price table must cover all markets.
_EXPECTED_MARKET = {"bars": None, "indicators": LISTED_MARKET}

CODES_PER_LINE = 100

_COVERAGE_STATUS_EXPR = """CASE WHEN history_rows = 0 THEN 'no_history'
                    WHEN day_rows = 0 THEN 'no_bar'
                    WHEN day_rows > 1 THEN 'duplicate'
                    ELSE 'ok' END"""


def get_completed_dates(run_log: DataFrame) -> DataFrame:
    """Return the completed dates. Listed-market entries determine completion for both markets."""
    return run_log.where(f"market = '{LISTED_FEED}'").select("trade_date").distinct()


def find_pending_dates(files: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return each landed date with its file counts and whether its job is pending (``to_run``).

    A skipped date stays pending even after later dates have completed.
    """
    completed = get_completed_dates(run_log)
    file_counts = summarize(
        files,
        ["feed_date"],
        listed_files=f"count_if(market = '{LISTED_FEED}')",
        otc_files=f"count_if(market = '{OTC_FEED}')",
    )
    return (
        file_counts.join(
            completed, file_counts.feed_date == completed.trade_date, "left"
        )
        .selectExpr(
            "feed_date", "listed_files", "otc_files", "trade_date IS NULL AS to_run"
        )
        .withColumn("last_done", completed.selectExpr("max(trade_date)").scalar())
    )


def check_coverage(
    stored_bars: DataFrame, securities: DataFrame, as_of: date
) -> DataFrame:
    """Check that each listed stock has price history and exactly one row on ``as_of``."""
    counts = summarize(
        scan_history(stored_bars, as_of),
        ["stock_id"],
        history_rows="count(*)",
        day_rows=f"count_if(trade_date = {date_literal(as_of)})",
    )
    listed = select_universe(securities).select("stock_id")
    return with_columns(
        listed.join(counts, "stock_id", "left").fillna(0), status=_COVERAGE_STATUS_EXPR
    )


def check_coverage_on_dates(
    bars: DataFrame, securities: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Compute ``check_coverage`` for several dates in one pass. ``bars`` must be deduplicated."""
    dates_by_stock = summarize(bars, ["stock_id"], days="collect_list(trade_date)")
    listed = select_universe(securities).join(dates_by_stock, "stock_id", "left")

    def bar_count_expr(lookback_days: int) -> str:
        in_window = f"datediff(trade_date, day) BETWEEN 0 AND {lookback_days}"
        return f"bigint(size(filter(coalesce(days, array()), day -> {in_window})))"

    counts = with_columns(
        listed.selectExpr("*", f"explode({date_array(dates)}) AS trade_date"),
        history_rows=bar_count_expr(LOOKBACK_DAYS),
        day_rows=bar_count_expr(0),
    )
    return counts.selectExpr(
        "trade_date", "stock_id", "history_rows", f"{_COVERAGE_STATUS_EXPR} AS status"
    )


def _union_bar_and_indicator_keys(
    stored_bars: DataFrame, indicators: DataFrame
) -> DataFrame:
    return stored_bars.selectExpr(
        *BAR_KEY, "1L AS bars", "0L AS indicators"
    ).unionByName(indicators.selectExpr(*BAR_KEY, "0L AS bars", "1L AS indicators"))


def compute_table_counts(stored_bars: DataFrame, indicators: DataFrame) -> DataFrame:
    """Count rows and distinct stocks per table for each date in either table, including zeros."""
    sum_exprs = {table: f"sum({table})" for table in _EXPECTED_MARKET}
    stock_count_exprs = {
        f"{table}_stocks": f"count_if({table} > 0)" for table in _EXPECTED_MARKET
    }
    per_bar = summarize(
        _union_bar_and_indicator_keys(stored_bars, indicators), BAR_KEY, **sum_exprs
    )
    return summarize(
        per_bar, ["trade_date"], **sum_exprs, **stock_count_exprs
    ).selectExpr(
        "trade_date",
        explode_variants(
            {
                "table_name": f"'{table}'",
                "row_count": table,
                "stocks": f"{table}_stocks",
            }
            for table in _EXPECTED_MARKET
        ),
    )


def compute_control_totals(stored_bars: DataFrame) -> DataFrame:
    """Compute a price table's control totals per date: rows, distinct stocks, volume and amount."""
    sum_exprs = {"volume": "sum(volume)", "amount": "sum(amount)"}
    per_bar = summarize(stored_bars, BAR_KEY, copies="count(*)", **sum_exprs)
    return summarize(
        per_bar, ["trade_date"], bar_rows="sum(copies)", stocks="count(*)", **sum_exprs
    )


def _find_missing_in_table(
    table: str, df: DataFrame, securities: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Find missing dates per stock by array difference, to avoid shuffling a stock-by-date grid."""
    dates_by_stock = summarize(df, ["stock_id"], present="collect_set(trade_date)")
    missing_dates_expr = (
        f"array_except({date_array(dates)}, coalesce(present, array()))"
    )
    return (
        select_universe(securities, _EXPECTED_MARKET[table])
        .join(dates_by_stock, "stock_id", "left")
        .selectExpr(
            "stock_id", "listed_on", f"explode({missing_dates_expr}) AS trade_date"
        )
        .where("listed_on <= trade_date")
        .selectExpr(
            "trade_date", f"'{table}' AS table_name", "stock_id AS missing_stock_id"
        )
    )


def missing_stocks(
    stored_bars: DataFrame,
    indicators: DataFrame,
    securities: DataFrame,
    dates: Collection[date],
) -> DataFrame:
    """Return the stocks missing from each table on the given dates.

    From its listing date onward, every security is expected to have a bar, and every
    listed-market security an indicator row.
    """
    date_filter = date_in("trade_date", dates)
    return _find_missing_in_table(
        "bars", stored_bars.where(date_filter), securities, dates
    ).unionByName(
        _find_missing_in_table(
            "indicators", indicators.where(date_filter), securities, dates
        )
    )


def find_missing_on_completed_dates(
    stored_bars: DataFrame,
    indicators: DataFrame,
    securities: DataFrame,
    run_log: DataFrame,
) -> DataFrame:
    """Compute ``missing_stocks`` for all completed dates, starting at each table's first date."""
    dates = collect_distinct_dates(get_completed_dates(run_log))

    def find_missing(table: str, df: DataFrame) -> DataFrame:
        missing = _find_missing_in_table(table, df, securities, dates)
        return missing.where(
            missing.trade_date >= df.selectExpr("min(trade_date)").scalar()
        )

    return find_missing("bars", stored_bars).unionByName(
        find_missing("indicators", indicators)
    )


def missing_summary(
    missing: DataFrame, codes_per_line: int = CODES_PER_LINE
) -> DataFrame:
    """Format the sorted codes of missing stocks as numbered lines per date and table."""
    group_keys = ["trade_date", "table_name"]
    ranked = with_place(missing, [], "missing_stock_id", within=group_keys)
    codes = "listagg(missing_stock_id, ',') WITHIN GROUP (ORDER BY missing_stock_id)"
    return summarize(
        ranked,
        [*group_keys, f"int((place - 1) DIV {codes_per_line}) + 1 AS line_no"],
        line=f"concat(table_name, ' misses ', {codes})",
    )


def concat_summary_lines(summary: DataFrame) -> DataFrame:
    """Concatenate ``missing_summary`` output into one line per date and table.

    This is for consumers that expect a single line. Its length grows with the number of stocks,
    so the daily job does not use this format.
    """
    codes = "substr(line, length(concat(table_name, ' misses ')) + 1)"
    return summarize(
        summary,
        ["trade_date", "table_name"],
        line_no="min(line_no)",
        line=f"table_name || ' misses ' || listagg({codes}, ',') WITHIN GROUP (ORDER BY line_no)",
    )


def collect_report_counts(
    stored_bars: DataFrame, indicators: DataFrame, dates: list[date]
) -> list[Row]:
    """Collect bar and indicator row counts per date, omitting dates with no bars (holidays)."""
    keys = _union_bar_and_indicator_keys(stored_bars, indicators).where(
        date_in("trade_date", dates)
    )
    sum_exprs = {table: f"sum({table})" for table in _EXPECTED_MARKET}
    return summarize(keys, ["trade_date"], **sum_exprs).where("bars > 0").collect()


def build_daily_report(
    counts: list[Row], summary: DataFrame, dates: list[date]
) -> DataFrame:
    """Build the numbered report lines for each date.

    ``counts`` comes from ``collect_report_counts``, ``summary`` from ``missing_summary``.
    A date without counts is reported as a holiday, and must not be in the summary.
    """
    status_lines = {day: [f"{day} is holiday"] for day in dates}
    status_lines |= {
        row.trade_date: [f"{t} has {row[t]}" for t in _EXPECTED_MARKET]
        for row in counts
    }
    header_expr = explode_variants(
        {"trade_date": date_literal(day), "line_no": str(line_no), "line": f"'{line}'"}
        for day, lines in status_lines.items()
        for line_no, line in enumerate([f"Daily check on {day}", *lines], start=1)
    )
    # One row per date and table, so it is small enough to broadcast.
    offsets = summarize(
        summary, ["trade_date", "table_name"], lines="max(line_no)"
    ).selectExpr(
        "*",
        "sum(lines) OVER (PARTITION BY trade_date ORDER BY table_name) - lines AS before",
    )
    detail_lines = summary.join(
        broadcast(offsets), ["trade_date", "table_name"]
    ).selectExpr(
        "trade_date",
        f"int({1 + len(_EXPECTED_MARKET)} + before + line_no) AS line_no",
        "line",
    )
    return summary.sparkSession.sql(f"SELECT {header_expr}").unionByName(detail_lines)


def find_trading_gaps(stored_bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find ranges of missing trading days between each stock's first and last trading day."""
    dates_by_stock = summarize(
        stored_bars.where(calendar.is_open("trade_date")),
        ["stock_id"],
        days="sort_array(collect_set(trade_date))",
    )
    date_pairs_expr = "arrays_zip(days, slice(days, 2, size(days)))"
    return (
        dates_by_stock.selectExpr(
            "stock_id", f"inline({date_pairs_expr}) AS (earlier, later)"
        )
        .where("datediff(later, earlier) > 1")
        .selectExpr(
            "stock_id", f"{calendar.open_days_between('earlier', 'later')} AS missed"
        )
        .where("size(missed) > 0")
        .selectExpr(
            "stock_id",
            "array_min(missed) AS gap_start",
            "array_max(missed) AS gap_end",
            "size(missed) AS missed_days",
        )
    )


def audit_calendar(
    stored_bars: DataFrame, run_log: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Derive a status for each calendar day the price table spans from row counts and the run log."""
    counts = summarize(
        stored_bars,
        ["trade_date"],
        listed_rows=f"count_if({FROM_LISTED_FEED})",
        otc_rows=f"count_if(NOT {FROM_LISTED_FEED})",
    )
    completed = get_completed_dates(run_log).selectExpr("trade_date", "true AS logged")
    calendar_days = (
        fill_missing_dates(counts, "trade_date")
        .join(completed, "trade_date", "left")
        .selectExpr(
            "trade_date",
            f"{calendar.is_open('trade_date')} AS trading_day",
            "coalesce(listed_rows, 0) AS listed_rows",
            "coalesce(otc_rows, 0) AS otc_rows",
            "logged IS NOT NULL AS logged",
        )
    )
    status_expr = """CASE
        WHEN NOT trading_day THEN IF(listed_rows + otc_rows = 0, 'closed', 'unexpected')
        WHEN listed_rows + otc_rows = 0 THEN 'missed'
        WHEN listed_rows = 0 OR otc_rows = 0 THEN 'partial'
        WHEN NOT logged THEN 'unlogged'
        ELSE 'ok' END"""
    return with_columns(calendar_days, status=status_expr)
