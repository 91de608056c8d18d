"""Feed file parsers: CSV for the listed market and JSON for the over-the-counter (OTC) market.

Each file is one downloaded page, validated as a whole by its header or keys, so each body is held
in a single row. Fields remain strings to preserve leading zeros in stock IDs such as ``0050``.
"""

from pyspark.sql import DataFrame

from afterbell.functions.sql import alias_exprs, summarize, with_columns
from afterbell.schemas import LISTED_FIELDS, LISTED_FEED, OTC_FEED

# Expected key count of an OTC file, and the column mapping for the ten keys the loader reads.
OTC_WIDTH = 16
OTC_FIELDS = {
    "Date": "roc_date",
    "SecuritiesCompanyCode": "stock_id",
    "Close": "close_price",
    "Change": "price_change",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "TradingShares": "traded_shares",
    "TransactionAmount": "amount",
    "TransactionNumber": "trade_count",
}

# Sentinels that the OTC feed uses for missing values.
NULL_MARKERS = ("----", "---")

_LISTED_WIDTH = len(LISTED_FIELDS)
_QUOTED_FIELD_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+'
_WELL_FORMED_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{0,{_LISTED_WIDTH - 1}}}\z"

_CSV_LINES = (
    r"array_remove(split(regexp_replace(body, r'\A\x{FEFF}', ''), r'\r?\n'), '')"
)
_UNQUOTED_HEADER = (
    rf"""regexp_replace(get(lines, 0), r'(?<![^,]){_QUOTED_FIELD_PREFIX}"?', '')"""
)
_CSV_FIELDS = rf"regexp_extract_all(concat(line, ','), r'\G({_CSV_FIELD}),')"
_QUOTED_FIELD = rf'\A{_QUOTED_FIELD_PREFIX}"\z'

# from_json reformats unquoted numbers (50.50 becomes 50.5), so parse them as strings wrapped in
# markers that are stripped afterwards. The marker is the body's hash, which it cannot contain.
_JSON_TEXT_BEFORE_NUMBER = r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
_JSON_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*+[,\]}])"
_MARKED_BODY = f"""regexp_replace(
    body, r'{_JSON_TEXT_BEFORE_NUMBER}{_JSON_NUMBER}', concat('$1"', mark, '$2', mark, '"'))"""
_UNMARKED_VALUE = """replace(replace(replace(value, '"' || mark), mark || '"'), mark)"""

# from_json ignores trailing text and treats a bare object as a single-element array. Wrap the body
# in an outer array with the marker as its second element to require exactly one JSON array.
_JSON_PAIR = """from_json(
    concat('[', marked_body, ',[{"end":"', mark, '"}]]'),
    'array<array<map<string, string>>>',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
_JSON_OBJECTS = f"""CASE
    WHEN get(get(json_pair, 1), 0)['end'] IS DISTINCT FROM mark THEN NULL
    WHEN exists(json_pair[0], object -> object IS NULL) THEN NULL
    WHEN marked_body = body THEN json_pair[0]
    ELSE transform(json_pair[0], each -> transform_values(each, (key, value) -> {_UNMARKED_VALUE}))
    END"""


def _unquote_field(field: str) -> str:
    """Build a SQL expression that unquotes a CSV field and converts an empty result to null."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    is_quoted = f"""startswith({field}, '"') AND {field} RLIKE r'{_QUOTED_FIELD}'"""
    return f"nullif(IF({is_quoted}, {unquoted}, {field}), '')"


def decode_files(files: DataFrame, otc_width: int = OTC_WIDTH) -> DataFrame:
    """Parse each file body into CSV ``lines`` or JSON ``objects`` and validate its shape.

    ``status`` is ``unreadable`` for a corrupt download, ``empty`` for a file with no records (e.g.
    on a holiday), ``wrong_width`` for an unexpected field count, and ``ok`` otherwise.
    """
    marked_files = with_columns(
        with_columns(
            files, mark=f"IF(market = '{OTC_FEED}', concat('#', sha2(body, 224)), NULL)"
        ),
        marked_body=f"IF(market = '{OTC_FEED}', {_MARKED_BODY}, NULL)",
    )
    parsed_files = with_columns(
        marked_files,
        lines=f"IF(market = '{LISTED_FEED}', {_CSV_LINES}, NULL)",
        json_pair=f"IF(market = '{OTC_FEED}', {_JSON_PAIR}, NULL)",
    )
    keys_expr = (
        "array_distinct(flatten(transform(objects, object -> map_keys(object))))"
    )
    files_with_counts = with_columns(
        with_columns(parsed_files, objects=_JSON_OBJECTS),
        width=f"coalesce(regexp_count({_UNQUOTED_HEADER}, ',') + 1, array_size({keys_expr}))",
        records="bigint(coalesce(nullif(array_size(lines), 0) - 1, array_size(objects)))",
    )
    status_expr = f"""CASE
        WHEN records IS NULL THEN 'unreadable'
        WHEN records = 0 THEN 'empty'
        WHEN width != IF(market = '{OTC_FEED}', {otc_width}, {_LISTED_WIDTH}) THEN 'wrong_width'
        ELSE 'ok' END"""
    return with_columns(files_with_counts, status=status_expr).drop(
        "body", "mark", "marked_body", "json_pair"
    )


def check_feed_shape(files: DataFrame, otc_width: int = OTC_WIDTH) -> DataFrame:
    """Return the field count, record count and validation status of each file."""
    output_columns = ["file_id", "market", "feed_date", "width", "records", "status"]
    return decode_files(files, otc_width).select(*output_columns)


def _explode_records(
    decoded_files: DataFrame, market: str, array_expr: str, record_column: str
) -> DataFrame:
    """Explode valid files into records, rebalancing so a large file is not processed by one task."""
    # Check the status inside the generator, because a filter would decode the body a second time.
    explode_expr = f"posexplode(IF(status = 'ok', {array_expr}, NULL)) AS (position, {record_column})"
    return (
        decoded_files.where(f"market = '{market}'")
        .selectExpr("file_id", "feed_date", explode_expr)
        .selectExpr("file_id", "position + 1 AS record_no", "feed_date", record_column)
        .hint("rebalance")
    )


def read_listed_quotes(decoded_files: DataFrame) -> DataFrame:
    """Parse valid listed-market files into string columns, mapping fields by position.

    A ``line`` with too many fields or an unclosed quote is flagged ``malformed`` with null fields.
    """
    lines = with_columns(
        _explode_records(
            decoded_files, LISTED_FEED, "slice(lines, 2, size(lines))", "line"
        ),
        malformed=f"NOT line RLIKE r'{_WELL_FORMED_LINE}'",
    )
    values_expr = f"IF(malformed, NULL, transform({_CSV_FIELDS}, cell -> {_unquote_field('cell')}))"
    field_exprs = {
        name: f"get(cells, {position})" for position, name in enumerate(LISTED_FIELDS)
    }
    return with_columns(lines, cells=values_expr).selectExpr(
        "file_id",
        "record_no",
        "feed_date",
        *alias_exprs(field_exprs),
        "malformed",
        "line",
    )


def read_otc_quotes(decoded_files: DataFrame) -> DataFrame:
    """Extract the ten ``OTC_FIELDS`` as string columns from each record of the valid OTC files."""
    field_exprs = {column: f"object['{key}']" for key, column in OTC_FIELDS.items()}
    return _explode_records(decoded_files, OTC_FEED, "objects", "object").selectExpr(
        "file_id", "record_no", "feed_date", *alias_exprs(field_exprs)
    )


def profile_otc_keys(files: DataFrame) -> DataFrame:
    """Count files and records per date and JSON key to detect renames that pass the width check."""
    null_markers_sql = ", ".join(f"'{marker}'" for marker in ("", *NULL_MARKERS))
    objects = decode_files(files.where(f"market = '{OTC_FEED}'")).selectExpr(
        "feed_date", "file_id", "explode(objects) AS object"
    )
    # Append a null key, which cannot occur in JSON, to every object to count total files per date.
    keys = objects.selectExpr(
        "*",
        "explode(array_append(array_distinct(map_keys(object)), string(NULL))) AS field",
    )
    profile = summarize(
        keys,
        ["feed_date", "field"],
        files_with="count(DISTINCT file_id)",
        records="count(*)",
        no_value=f"count_if(coalesce(object[field], '') IN ({null_markers_sql}))",
    )
    return profile.selectExpr(
        "feed_date",
        "field",
        "files_with",
        "max(files_with) OVER (PARTITION BY feed_date) - files_with AS files_without",
        "records",
        "no_value",
    ).where("field IS NOT NULL")
