"""Market conventions and table schemas, defined as ``{name: Spark type}`` in column order."""

Columns = dict[str, str]

# Feed identifiers and the corresponding market names in the security master.
LISTED_FEED = "TWSE"
OTC_FEED = "OTC"
LISTED_MARKET = "上市"
OTC_MARKET = "上櫃"

# OTC volume is stored in lots of this many shares.
SHARES_PER_LOT = 1000

# Stored indicators use a 60-week lookback window, enough for a 240-bar moving average.
LOOKBACK_DAYS = 420

BAR_KEY = ["stock_id", "trade_date"]
PRICES = ["open_price", "high_price", "low_price", "close_price"]
BAR_VALUES = ["volume", "amount", *PRICES, "trade_count"]


def columns_of_type(data_type: str, *names: str) -> Columns:
    """Map each column name to the given data type."""
    return dict.fromkeys(names, data_type)


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


BAR_KEY_SCHEMA = {"stock_id": "string", "trade_date": "date"}

BARS = {
    **BAR_KEY_SCHEMA,
    "bar_period": "string",
    **columns_of_type("double", "volume", "amount", *PRICES),
    "direction": "string",
    **columns_of_type("double", "spread", "trade_count", "amplitude", "extent"),
}

# Append-only price table, which may contain multiple rows per stock and date.
STORED_BARS = {"bar_id": "bigint", **BARS, "loaded_at": "timestamp_ntz"}

# Net purchases and holdings of foreign investors, investment trusts and dealers. No feed
# supplies them, so the indicator table reserves the columns and stores zeros.
HOLDINGS = [
    "fi_balance",
    "fi_hold",
    "it_balance",
    "it_hold",
    "dealer_balance",
    "dealer_hold",
]

INDICATORS = {
    **BAR_KEY_SCHEMA,
    **columns_of_type("double", "price_ma5", "price_ma10", "price_ma20"),
    **columns_of_type("double", "price_ma60", "price_ma120", "price_ma240"),
    **columns_of_type("double", "bias20", "bias60", "bias240", "mtm", "mtm_ma"),
    "mtm_signal": "int",
    **columns_of_type(
        "double", "vol_ma5", "vol_ma10", "vol_ma20", "vol_ma60", "slow_k", "slow_d"
    ),
    "kd_signal": "int",
    **columns_of_type("double", "macd", "macd_signal", "macd_hist"),
    "macd_color": "int",
    **columns_of_type("double", "rsi6", "rsi12"),
    "rsi_signal": "int",
    **columns_of_type("double", "bb_upper", "bb_middle", "bb_lower"),
    **columns_of_type("int", *HOLDINGS),
}

SECURITIES = {
    **columns_of_type("string", "stock_id", "stock_name"),
    "listed_on": "date",
    **columns_of_type("string", "market", "industry", "remark"),
}

CORRECTIONS = {
    "correction_id": "bigint",
    **BAR_KEY_SCHEMA,
    **columns_of_type("double", *BAR_VALUES),
    "issued_at": "timestamp_ntz",
}

FEED_FILES = {
    "file_id": "bigint",
    "market": "string",
    "feed_date": "date",
    "landed_at": "timestamp_ntz",
    "body": "string",
}

# Lineage columns identifying a bar's source file and record.
FILE_LINEAGE = {"market": "string", "file_id": "bigint", "record_no": "int"}

# Listed quote fields, in CSV column order.
LISTED_NUMERIC_FIELDS = ["volume", "amount", *PRICES, "spread", "trade_count"]
LISTED_FIELDS = ["stock_id", "stock_name", *LISTED_NUMERIC_FIELDS]

_DELIVERY_METADATA = {
    "quote_id": "bigint",
    "feed_date": "date",
    "received_at": "timestamp_ntz",
}

LISTED_QUOTES = {**_DELIVERY_METADATA, **columns_of_type("string", *LISTED_FIELDS)}

OTC_QUOTES = {
    **_DELIVERY_METADATA,
    **columns_of_type(
        "string", "roc_date", "stock_id", "stock_name", "close_price", "price_change"
    ),
    **columns_of_type("string", "open_price", "high_price", "low_price"),
    **columns_of_type(
        "string", "traded_shares", "amount", "trade_count", "bid_price", "ask_price"
    ),
    **columns_of_type("string", "issued_shares", "next_limit_up", "next_limit_down"),
}

INDICATOR_KEYS = {**BAR_KEY_SCHEMA, "computed_at": "timestamp_ntz"}
ERROR_LOG = {"log_time": "timestamp_ntz", "table_name": "string", "message": "string"}
RUN_LOG = {"market": "string", "trade_date": "date", "finished_at": "timestamp_ntz"}
HOLIDAYS = {"holiday_date": "date", "holiday_name": "string"}
