"""Convert raw string quotes from the feeds into typed bars.

Conversion never drops a quote or raises. Every quote gets the bar columns, its ``market``, and
``bad_fields``, which is null for valid quotes. ``select_accepted`` and ``select_rejected`` then
split valid from invalid rows. Conversion is row-wise, so it supports both batch and streaming.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from afterbell.functions.cells import is_zero_text, number, roc_date
from afterbell.functions.messages import LISTED_LABELS, OTC_LABELS, format_quote_message
from afterbell.functions.sql import (
    labels_where,
    alias_exprs,
    summarize,
    filter_without_pushdown,
    with_columns,
)
from afterbell.operators.bars import dedupe_bars
from afterbell.operators.securities import select_registered_securities
from afterbell.schemas import (
    BAR_KEY,
    BARS,
    LISTED_FIELDS,
    LISTED_FEED,
    LISTED_NUMERIC_FIELDS,
    OTC_FEED,
    PRICES,
    SHARES_PER_LOT,
)
from afterbell.sources.feeds import NULL_MARKERS, OTC_FIELDS

IS_LISTED = f"market = '{LISTED_FEED}'"

# Sort key for duplicate quotes of a bar: arrival time, then listed feed over OTC, then quote ID.
RECENCY_KEY = f"struct(received_at, {IS_LISTED}, quote_id)"

# Sort order for duplicate file records of a bar: listed feed first, then ingestion order.
FILE_ORDER = f"{IS_LISTED} DESC, file_id, record_no"
FILE_PRECEDENCE = f"struct(NOT {IS_LISTED}, file_id, record_no)"

_OTC_CELLS = list(OTC_FIELDS.values())
_CONVERTED_COLUMNS = ["market", *BARS, "raw_stock_id", "bad_fields", "message"]


def _is_sentinel(column: str) -> str:
    return " OR ".join(f"{column} <=> '{marker}'" for marker in NULL_MARKERS)


def fill_missing(
    raw: DataFrame, cells: Iterable[str], empty_too: bool = False
) -> DataFrame:
    """Replace nulls, and optionally empty strings, with ``'0'`` in the given columns."""
    value_template = "nullif({}, '')" if empty_too else "{}"
    return with_columns(
        raw, **{c: f"coalesce({value_template.format(c)}, '0')" for c in cells}
    )


def replace_sentinels(raw: DataFrame, cells: Iterable[str]) -> DataFrame:
    """Replace values that exactly match the feed's null markers (dashes) with ``'0'``."""
    return with_columns(raw, **{c: f"IF({_is_sentinel(c)}, '0', {c})" for c in cells})


def zero_untraded(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Flag ``untraded`` raw OTC quotes and set their prices, shares and amount to zero.

    A quote is untraded if its close is missing, or its trade count, shares or amount is missing or
    zero. ``compat`` preserves the quoted close, for compatibility with legacy price tables.
    """

    def is_missing(column: str) -> str:
        return f"{column} IS NULL OR {_is_sentinel(column)}"

    activity_cols = ["trade_count", "traded_shares", "amount"]
    conditions = [
        is_missing("close_price"),
        *map(is_missing, activity_cols),
        *map(is_zero_text, activity_cols),
    ]
    cols_to_zero = ["traded_shares", "amount", *PRICES]
    if compat:
        cols_to_zero.remove("close_price")
    flagged = with_columns(raw, untraded=" OR ".join(conditions))
    return with_columns(flagged, **{c: f"IF(untraded, '0', {c})" for c in cols_to_zero})


def _select_bar_columns(
    cleaned: DataFrame, passthrough_cols: list[str], market: str, **values: str
) -> DataFrame:
    """Select the bar columns from the given expressions, with nulls for columns the feed lacks."""
    exprs = {name: f"CAST(NULL AS {dtype})" for name, dtype in BARS.items()}
    exprs |= {
        "market": f"'{market}'",
        "stock_id": "stock_id",
        "bar_period": "'Daily'",
        **values,
    }
    return cleaned.selectExpr(*passthrough_cols, *alias_exprs(exprs), "raw")


def _with_validation_errors(
    bars: DataFrame, column_mapping: dict[str, str], message: str
) -> DataFrame:
    """Add ``bad_fields``, listing input fields whose bar column in ``column_mapping`` is null."""
    failures = labels_where(
        {c: f"{column_mapping[c]} IS NULL" for c in sorted(column_mapping)}
    )
    # array_compact breaks whole-stage codegen, whose output would otherwise be too large to JIT.
    return with_columns(
        bars, failures=f"array_join(array_compact({failures}), ',')"
    ).selectExpr(
        "* EXCEPT (raw, failures)",
        "raw.stock_id AS raw_stock_id",
        "IF(failures = '', NULL, failures) AS bad_fields",
        f"IF(failures = '', NULL, {message}) AS message",
    )


def convert_listed(raw: DataFrame) -> DataFrame:
    """Convert listed quotes, dated by ``feed_date``. Missing values are 0; volume is in shares."""
    passthrough_cols = [name for name in raw.columns if name not in LISTED_FIELDS]
    filled = fill_missing(
        raw.selectExpr(
            "*",
            f"struct(feed_date, stock_id, {', '.join(LISTED_NUMERIC_FIELDS)}) AS raw",
        ),
        ["stock_id", *LISTED_NUMERIC_FIELDS],
        empty_too=True,
    )
    numeric_exprs = {c: number(c) for c in LISTED_NUMERIC_FIELDS}
    bars = _select_bar_columns(
        filled, passthrough_cols, LISTED_FEED, trade_date="feed_date", **numeric_exprs
    )
    message = format_quote_message("raw", "feed_date", LISTED_LABELS)
    return _with_validation_errors(bars, {c: c for c in numeric_exprs}, message)


def convert_otc(
    raw: DataFrame, shares_per_lot: int = SHARES_PER_LOT, compat: bool = False
) -> DataFrame:
    """Convert OTC quotes, dated by ``roc_date``. Null markers become 0; volume is in lots.

    The price change is kept as a string in ``direction`` because it can be text such as
    'ex-dividend'. It is null for untraded quotes; with ``compat``, they get the string ``'None'``
    instead and keep their close.
    """
    passthrough_cols = [name for name in raw.columns if name not in _OTC_CELLS]
    cleaned = (
        raw.selectExpr("*", f"struct({', '.join(_OTC_CELLS)}) AS raw")
        .transform(zero_untraded, compat)
        .transform(fill_missing, _OTC_CELLS)
        .transform(replace_sentinels, _OTC_CELLS)
    )
    numeric_exprs = {c: number(c) for c in ["amount", *PRICES, "trade_count"]}
    untraded_direction = "'None'" if compat else "NULL"
    bars = _select_bar_columns(
        cleaned,
        passthrough_cols,
        OTC_FEED,
        trade_date=roc_date("roc_date"),
        volume=f"{number('traded_shares')} / {shares_per_lot}",
        direction=f"IF(untraded, {untraded_direction}, price_change)",
        **numeric_exprs,
    )
    column_mapping = {"roc_date": "trade_date", "traded_shares": "volume"} | {
        c: c for c in numeric_exprs
    }
    return _with_validation_errors(
        bars, column_mapping, format_quote_message("raw", "roc_date", OTC_LABELS)
    )


def convert_quotes(listed: DataFrame, otc: DataFrame) -> DataFrame:
    """Convert and union listed and OTC quotes, adding a ``source`` identifier to each."""
    columns = ["quote_id", "feed_date", "received_at", *_CONVERTED_COLUMNS]
    unioned = (
        convert_listed(listed)
        .select(*columns)
        .unionByName(convert_otc(otc).select(*columns))
    )
    return with_columns(unioned, source="concat(market, ' quote ', quote_id)")


def convert_records(
    listed: DataFrame, otc: DataFrame, compat: bool = False
) -> DataFrame:
    """Convert and union listed and OTC file records, adding a ``source`` identifier to each.

    A malformed CSV line is rejected as a whole, and its error message includes the raw line.
    """
    columns = ["file_id", "record_no", "feed_date", *_CONVERTED_COLUMNS]
    validated_listed = with_columns(
        convert_listed(listed),
        bad_fields="IF(malformed, 'line', bad_fields)",
        message="IF(malformed, concat('Malformed line:', line), message)",
    )
    unioned = validated_listed.select(*columns).unionByName(
        convert_otc(otc, compat=compat).select(*columns)
    )
    return with_columns(
        unioned, source="concat(market, ' file ', file_id, ' record ', record_no)"
    )


def select_accepted(converted: DataFrame) -> DataFrame:
    """Return the converted quotes that passed validation."""
    return filter_without_pushdown(converted, "bad_fields IS NULL").drop(
        "raw_stock_id", "bad_fields", "message"
    )


def select_rejected(converted: DataFrame) -> DataFrame:
    """Return the quotes that failed validation as error log entries with their raw stock ID."""
    return (
        filter_without_pushdown(converted, "bad_fields IS NOT NULL")
        .drop(*BARS)
        .selectExpr(
            "* EXCEPT (raw_stock_id)",
            "raw_stock_id AS stock_id",
            "'bars' AS table_name",
        )
    )


def normalize_listed(raw: DataFrame) -> DataFrame:
    """Convert listed quotes to bars, dropping invalid quotes."""
    return select_accepted(convert_listed(raw))


def normalize_otc(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Convert OTC quotes to bars, dropping invalid quotes."""
    return select_accepted(convert_otc(raw, compat=compat))


def with_registration(df: DataFrame, securities: DataFrame) -> DataFrame:
    """Add ``registered``, true if the stock ID appears exactly once in the security master."""
    registered_ids = select_registered_securities(securities).selectExpr(
        "stock_id", "true AS registered"
    )
    return with_columns(
        df.join(registered_ids, "stock_id", "left"), registered="registered IS NOT NULL"
    )


def dedupe_file_records(records: DataFrame, securities: DataFrame) -> DataFrame:
    """Deduplicate accepted file records by stock and date: listed feed first, then file order.

    OTC bars require a registered stock ID. That check depends only on the ID, so it runs after
    deduplication to avoid skew in the join.
    """
    deduped = dedupe_bars(records, FILE_ORDER)
    flagged = with_registration(deduped, securities)
    return flagged.where(f"registered OR {IS_LISTED}").drop("registered")


def get_latest_quoted_bars(quotes: DataFrame, securities: DataFrame) -> DataFrame:
    """Return the latest accepted quote per stock and date as a bar, with a ``deliveries`` count.

    OTC quotes count only for registered stock IDs. One aggregation selects the latest quote for
    both the registered and unregistered cases, so the security master is joined to deduplicated
    bars rather than to every quote.
    """
    value_cols = [
        *(name for name in BARS if name not in BAR_KEY),
        "received_at",
        "market",
        "quote_id",
    ]
    quote_struct = f"struct({', '.join(value_cols)})"
    candidates = summarize(
        quotes,
        BAR_KEY,
        latest=f"max_by({quote_struct}, {RECENCY_KEY})",
        latest_listed=f"max_by({quote_struct}, {RECENCY_KEY}) FILTER (WHERE {IS_LISTED})",
        quotes="count(*)",
        listed_quotes=f"count_if({IS_LISTED})",
    )
    latest_quotes = with_columns(
        with_registration(candidates, securities),
        winner="IF(registered, latest, latest_listed)",
        deliveries="IF(registered, quotes, listed_quotes)",
    )
    return latest_quotes.where("deliveries > 0").select(
        *BAR_KEY, "winner.*", "deliveries"
    )
