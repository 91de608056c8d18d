"""SQL expressions to format and parse error log messages for rejected quotes and indicator rows."""

from collections.abc import Iterable

# Message labels mapped to their quote columns, in message order.
LISTED_LABELS = {
    "Volume": "volume",
    "Amount": "amount",
    "Opening_Price": "open_price",
    "Highest_Price": "high_price",
    "Lowest_Price": "low_price",
    "Closing_Price": "close_price",
    "Spread": "spread",
    "Transactions": "trade_count",
}
OTC_LABELS = {
    "Volume": "traded_shares",
    "Amount": "amount",
    "Opening_Price": "open_price",
    "Highest_Price": "high_price",
    "Lowest_Price": "low_price",
    "Closing_Price": "close_price",
    "direction": "price_change",
    "Transactions": "trade_count",
}

# Values may contain commas, so match up to the next label. Atomic groups keep matching linear.
_FIRST_LABEL, *_LATER_LABELS = LISTED_LABELS
_LISTED_PREFIX_PATTERN = (
    rf"(?s)\AStock_ID:(?>(.*?), the_dt:((?!0000)\d{{4}}-\d\d-\d\d), {_FIRST_LABEL}:)"
)
_LISTED_MESSAGE_PATTERN = (
    _LISTED_PREFIX_PATTERN
    + "".join(f"(?>(.*?),{label}:)" for label in _LATER_LABELS)
    + r"(.*)\z"
)


def format_quote_message(quote: str, date_field: str, labels: dict[str, str]) -> str:
    """Format a raw quote struct as a message. Never null: missing values render as empty."""
    prefix = f"'Stock_ID:', {quote}.stock_id, ', the_dt:', string({quote}.{date_field}), ', '"
    pairs = ", ',', ".join(
        f"'{label}:', {quote}.{field}" for label, field in labels.items()
    )
    return f"concat_ws('', {prefix}, {pairs})"


def format_row_message(columns: Iterable[str]) -> str:
    """Format a typed row as a message with one ``name:value`` pair per column."""
    pairs = ", ".join(f"concat('{name}:', string({name}))" for name in columns)
    return f"concat_ws(', ', {pairs})"


def extract_logged_code(message: str) -> str:
    """Extract the stock code from a listed quote's message."""
    return f"regexp_extract({message}, r'{_LISTED_PREFIX_PATTERN}', 1)"


def extract_logged_cells(message: str) -> str:
    """Extract an array of the date and raw values from a listed quote's message.

    The array is empty if the message does not match. Capture groups are joined with ``|`` and then
    split, so the regex runs once instead of once per value. A ``|`` inside a value is replaced with
    ``/``; such a value is non-numeric either way.
    """
    replacement = "".join(f"|${group}" for group in range(2, len(LISTED_LABELS) + 3))
    delimited = f"regexp_replace(replace({message}, '|', '/'), r'{_LISTED_MESSAGE_PATTERN}', '{replacement}')"
    return f"slice(split({delimited}, '[|]'), 2, {len(LISTED_LABELS) + 1})"
