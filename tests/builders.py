"""Builders for small synthetic test datasets."""

import json
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from afterbell.schemas import LISTED_MARKET, PRICES, Columns, to_ddl
from afterbell.sources.export import EXPORTED_TABLES, table_path

RUN_DATE = date(2024, 12, 13)
CSV_HEADER = "code,name,shares,amount,open,high,low,close,change,trades"

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(columns: Columns, rows: list[dict]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, columns: Columns, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the given columns. Fields missing from a row are null."""
    return spark.createDataFrame(_to_arrow_table(columns, rows), to_ddl(columns))


def write_export(export_dir: Path, **tables: list[dict]) -> str:
    """Write a Parquet export and return its path. Omitted tables are written empty."""
    for name, columns in EXPORTED_TABLES.items():
        pq.write_table(
            _to_arrow_table(columns, tables.get(name, [])),
            table_path(str(export_dir), name),
        )
    return str(export_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    tuples = sorted(map(tuple, df.select(*columns).collect()), key=_nulls_first_key)
    return [value for (value,) in tuples] if len(columns) == 1 else tuples


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def data_files(directory: str) -> set[Path]:
    """List part files recursively. Spark names them uniquely, so an equal set means no rewrite."""
    return set(Path(directory).rglob("part-*"))


def read_parquet_rows(files: set[Path], *columns: str) -> list[tuple]:
    """Read the given columns from Parquet files as sorted tuples."""
    rows = (
        row
        for file in files
        for row in pq.ParquetFile(file).read(list(columns)).to_pylist()
    )
    return sorted(tuple(row.values()) for row in rows)


def local_datetime(day: date, hour: int = 15, minute: int = 0) -> datetime:
    """Return a naive local datetime on the given date."""
    return datetime.combine(day, time(hour, minute))


def weekdays(count: int, end_date: date = RUN_DATE) -> list[date]:
    """Return the last ``count`` weekdays on or before ``end_date``, in ascending order."""
    days = (end_date - timedelta(offset) for offset in range(2 * count + 3))
    return [day for day in days if day.weekday() < 5][:count][::-1]


def assign_ids(column: str, rows: list[dict]) -> list[dict]:
    """Return the rows with ascending, non-consecutive ids in ``column``."""
    return [row | {column: 10 * index + 7} for index, row in enumerate(rows)]


def make_bar(code: str, day: date, close: float, **changes) -> dict:
    """Build a valid listed bar with prices derived from ``close``."""
    return {
        "stock_id": code,
        "trade_date": day,
        "bar_period": "Daily",
        "volume": 1000.0,
        "amount": 1000.0 * close,
        "open_price": close,
        "high_price": close + 1,
        "low_price": close - 1,
        "close_price": close,
        "spread": 0.0,
        "trade_count": 5.0,
        "loaded_at": local_datetime(day),
    } | changes


def security(code: str | None, market: str | None = LISTED_MARKET, **changes) -> dict:
    """Build a security master row."""
    row = {
        "stock_id": code,
        "stock_name": f"Name {code}",
        "listed_on": date(2000, 1, 3),
    }
    return row | {"market": market, "industry": "chips"} | changes


def make_correction(code: str | None, day: date | None, **changes) -> dict:
    """Build a correction that overrides the given fields."""
    return {
        "stock_id": code,
        "trade_date": day,
        "issued_at": local_datetime(RUN_DATE, 20),
    } | changes


def make_listed_quote(code: str | None, day: date = RUN_DATE, **changes) -> dict:
    """Build a valid raw listed quote."""
    metadata = {
        "feed_date": day,
        "received_at": local_datetime(day),
        "stock_id": code,
        "stock_name": "Alpha",
    }
    prices = dict(zip(PRICES, ["100", "101.5", "99.5", "100.5"]))
    trade_stats = {
        "volume": "12000",
        "amount": "1206000",
        "spread": "0.50",
        "trade_count": "35",
    }
    return metadata | prices | trade_stats | changes


def format_roc_date(day: date) -> str:
    """Format a date in the ROC (Minguo) calendar format used by the OTC feed."""
    return f"{day.year - 1911:03}{day:%m%d}"


def make_otc_quote(code: str | None, day: date = RUN_DATE, **changes) -> dict:
    """Build a valid raw OTC quote."""
    metadata = {
        "feed_date": day,
        "received_at": local_datetime(day),
        "stock_id": code,
        "stock_name": "Zeta",
    }
    prices = dict(zip(PRICES, ["50.00", "51", "49.5", "50.50"]))
    trade_stats = {"traded_shares": "2500", "amount": "126250", "trade_count": "7"}
    change_and_limits = {
        "price_change": "+0.50",
        "next_limit_up": "55.50",
        "next_limit_down": "45.45",
    }
    return (
        metadata
        | prices
        | trade_stats
        | change_and_limits
        | {"roc_date": format_roc_date(day)}
        | changes
    )


def make_csv_line(code: str, close: str = "100.5") -> str:
    """Build a CSV record for the listed feed."""
    return f"{code},Alpha,12000,1206000,100,101.5,99.5,{close},0.5,35"


def json_record(code: str | None, day: date = RUN_DATE, **changes) -> dict:
    """Build an OTC feed record with all 16 keys."""
    return {
        "Date": format_roc_date(day),
        "SecuritiesCompanyCode": code,
        "CompanyName": "Zeta",
        "Close": "50.50",
        "Change": "+0.50",
        "Open": "50.00",
        "High": "51.00",
        "Low": "49.50",
        "TradingShares": "2500",
        "TransactionAmount": "126250",
        "TransactionNumber": "7",
        "LatestBidPrice": "50.40",
        "LatesAskPrice": "50.60",
        "Capitals": "1000000",
        "NextLimitUp": "55.50",
        "NextLimitDown": "45.45",
    } | changes


def make_feed_file(market: str, day: date, body: str | None) -> dict:
    """Build a row representing a downloaded feed file."""
    return {
        "market": market,
        "feed_date": day,
        "landed_at": local_datetime(day),
        "body": body,
    }


def make_csv_file(day: date, *lines: str) -> dict:
    """Build a listed CSV feed file with a header and the given lines."""
    return make_feed_file("TWSE", day, "\n".join([CSV_HEADER, *lines, ""]))


def make_json_file(day: date, *records: dict) -> dict:
    """Build an OTC JSON feed file with the given records."""
    return make_feed_file("OTC", day, json.dumps(records))
