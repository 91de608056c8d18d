"""A small export of edge cases. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from afterbell.schemas import BAR_VALUES, OTC_MARKET
from tests.builders import (
    CSV_HEADER,
    RUN_DATE,
    local_datetime,
    make_bar,
    make_correction,
    make_csv_file,
    make_csv_line,
    make_feed_file,
    make_json_file,
    json_record,
    make_listed_quote,
    assign_ids,
    make_otc_quote,
    security,
    weekdays,
)

MONDAY, TUESDAY, HOLIDAY, THURSDAY = (
    RUN_DATE + timedelta(days) for days in (3, 4, 5, 6)
)
SKIPPED_DAY = date(2024, 10, 17)

# Codes that differ only in leading zeros, whitespace or case, or that sort differently in UTF-16.
_CONFUSABLE_CODES = ["50", "0050 ", "", "a", "A", "Ａ", "\U00010000", "it's"]
_WARM_UP_LENGTHS = [1, 6, 7, 12, 13, 19, 20, 26, 33, 34, 40, 60]
_EDGE_CASE_FIELDS = [
    None,
    "",
    " ",
    "----",
    "---",
    " ---",
    "1,000",
    "12d",
    "1f",
    "0x10",
    "NaN",
    "Infinity",
]
_EDGE_CASE_FIELDS += [
    "1e999",
    "1e3",
    ".5",
    "5.",
    "+7",
    "-0",
    " 8\t",
    "9\n",
    "１２",
    ".",
    "0",
    "0 ",
    " 0",
    "0.0",
]


def _random_walk_bars(
    rng: random.Random, code: str, days: list[date], **changes
) -> list[dict]:
    rows, close = [], rng.uniform(20, 200)
    for day in days:
        prev_close = close
        close = round(close * (1 + rng.gauss(0, 0.02)), 2)
        volume = float(round(rng.lognormvariate(9, 1)))
        spread = round(close - prev_close + (rng.random() < 0.03), 2)
        row = make_bar(
            code, day, close, volume=volume, amount=volume * close, spread=spread
        )
        rows.append(row | changes)
    return rows


def _price_bars(rng: random.Random) -> list[dict]:
    lookback_start = RUN_DATE - timedelta(420)
    untraded = dict.fromkeys(BAR_VALUES, 0.0)
    otc_fields = {"spread": None, "direction": "+0.50 "}
    rows = _random_walk_bars(
        rng, "0050", [day for day in weekdays(520) if day != SKIPPED_DAY]
    )
    rows += _random_walk_bars(
        rng,
        "daily",
        [RUN_DATE + timedelta(2 - offset) for offset in range(440, -1, -1)],
    )
    rows += _random_walk_bars(
        rng, "paused", weekdays(70, lookback_start - timedelta(30)) + weekdays(25)
    )
    rows += _random_walk_bars(
        rng, "edge", [lookback_start - timedelta(1), lookback_start, RUN_DATE]
    )
    rows += _random_walk_bars(rng, "ended", weekdays(90, date(2023, 6, 30)))
    rows += _random_walk_bars(
        rng, "moved", weekdays(80)[:40], **otc_fields
    ) + _random_walk_bars(rng, "moved", weekdays(40))
    rows += _random_walk_bars(rng, "6001", weekdays(90), **otc_fields)
    for code in _CONFUSABLE_CODES:
        rows += _random_walk_bars(rng, code, weekdays(64), amount=5000.0)
    for length in _WARM_UP_LENGTHS:
        rows += _random_walk_bars(rng, f"short{length}", weekdays(length))
    for position, day in enumerate(weekdays(100)):
        rows.append(make_bar("flat", day, 33.33, high_price=33.33, low_price=33.33))
        rows.append(make_bar("still", day, 7.1))
        rows.append(make_bar("rising", day, 100 + position * 0.1))
        rows.append(make_bar("dead", day, 0, **untraded))
    anomalies = [
        untraded,
        {"close_price": 5e4},
        {"close_price": -3.0},
        {"open_price": 0.0},
    ]
    anomalies += [
        {"high_price": 1.0, "low_price": 900.0},
        {"amount": -5.0},
        {"volume": 0.0},
    ]
    anomalies += [
        otc_fields | {"direction": value}
        for value in (None, "", "除息", "None", "1e2", "-0.10")
    ]
    for position, row in enumerate(_random_walk_bars(rng, "dirty", weekdays(150))):
        anomaly = anomalies[position // 11 % len(anomalies)]
        rows.append(row if position % 11 else row | anomaly)
    # Append duplicates, some with an earlier load time than the row that deduplication retains.
    duplicates = [
        row | rng.choice([{}, {"close_price": 1.0}]) for row in rng.choices(rows, k=200)
    ]
    duplicates += [make_bar("0050", RUN_DATE, 80 + i % 7) for i in range(900)]
    duplicates.append(
        make_bar("short7", RUN_DATE, 2.0, loaded_at=datetime(2024, 6, 28, 18))
    )
    rows[300]["loaded_at"] = local_datetime(RUN_DATE - timedelta(2))
    rows[530]["loaded_at"] = local_datetime(RUN_DATE, 23)
    bars = assign_ids("bar_id", rows + duplicates)
    rng.shuffle(bars)
    return bars


def _securities() -> list[dict]:
    codes = [
        "0050",
        "daily",
        "paused",
        "edge",
        "ended",
        "flat",
        "rising",
        "dead",
        "dirty",
        "never",
    ]
    rows = [security(code) for code in codes + _CONFUSABLE_CODES]
    rows += [security(f"short{length}", industry="all") for length in _WARM_UP_LENGTHS]
    rows += [
        security(f"600{digit}", OTC_MARKET, industry=None) for digit in (1, 2, 3, 8, 8)
    ]
    return rows + [
        security("0050"),
        security("0", OTC_MARKET),
        security(None),
        security("moved", OTC_MARKET, listed_on=None),
        security("moved", listed_on=date(2024, 10, 21), stock_name=None),
        security("still", "上市 "),
        security("future", listed_on=date(2030, 1, 1)),
        security("undated", listed_on=None),
        security("nowhere", None),
    ]


def _feed_files() -> list[dict]:
    quoted_line = '"0050","Al, ""pha""","1","2","3","4","5","6","","8"'
    lines = [
        quoted_line,
        make_csv_line("0050", "7"),
        make_csv_line("daily", "x"),
        make_csv_line("daily"),
        ",,,",
        " ",
    ]
    lines += [
        "flat,short,1",
        make_csv_line("long") + ",",
        '"cut","off',
        make_csv_line("6001"),
        "#a,b\\",
    ]
    lines += [f'name,"{"n" * 3000}"', make_csv_line("daily", "x"), '""']
    renamed_field_record = {
        key.replace("Close", "close"): value
        for key, value in json_record("6002").items()
    }
    missing_field_record = {
        key: value
        for key, value in json_record("6003", MONDAY).items()
        if key != "Open"
    }
    valid_json = json.dumps([json_record("6002", MONDAY)])
    invalid_bodies = [
        None,
        "",
        "[]",
        "[{}]",
        "null",
        "[null]",
        "[1]",
        '["x"]',
        "[[]]",
        "<html>\n</html>",
    ]
    invalid_bodies += [
        valid_json[:-9],
        valid_json[1:-1],
        valid_json + " x",
        valid_json + valid_json,
        valid_json.replace('"', "'"),
    ]
    files = [
        make_feed_file(
            "TWSE", MONDAY, "\ufeff\r\n" + "\r\n\r\n".join([CSV_HEADER, *lines])
        ),
        make_csv_file(MONDAY, make_csv_line("0050", "9"), make_csv_line("edge")),
        make_feed_file(
            "TWSE", TUESDAY, '"a,b",c,d,e,f,g,h,i,j,\n' + make_csv_line("0050")
        ),
        *(
            make_feed_file("TWSE", TUESDAY, body)
            for body in (None, "", "\n\n", "\ufeff", "a,b\n1,2")
        ),
        make_feed_file(
            "TWSE", TUESDAY, f"{CSV_HEADER},note\n{make_csv_line('flat')},x"
        ),
        make_csv_file(HOLIDAY),
        make_csv_file(SKIPPED_DAY, make_csv_line("0050"), make_csv_line("daily")),
        make_csv_file(
            RUN_DATE,
            make_csv_line("0050"),
            make_csv_line("6001"),
            make_csv_line("bad", "?"),
        ),
        make_json_file(
            RUN_DATE,
            json_record("6001"),
            json_record("6002"),
            json_record("6003", MONDAY),
        ),
        make_json_file(
            MONDAY,
            *(json_record(code, MONDAY) for code in ("6001", "6007", "6008", None)),
        ),
        make_json_file(
            MONDAY,
            missing_field_record,
            json_record("6003", Open=None),
            json_record("6002", Open="?"),
        ),
        make_json_file(
            MONDAY, json_record("6002", TUESDAY, Close=51, Change=True, Low="---")
        ),
        make_json_file(
            MONDAY, json_record("6002", Date="1120229"), json_record("6002", Date=None)
        ),
        make_json_file(TUESDAY, renamed_field_record),
        make_json_file(TUESDAY, missing_field_record),
        make_json_file(
            TUESDAY, json_record("6001", TUESDAY, **{"均 價": "", "": "----"})
        ),
        make_feed_file(
            "OTC",
            TUESDAY,
            json.dumps([json_record("a", TUESDAY, Change="除息")], indent=1),
        ),
        *(make_feed_file("OTC", TUESDAY, body) for body in invalid_bodies),
        make_feed_file("otc", TUESDAY, valid_json),
        make_feed_file("", THURSDAY, None),
    ]
    return assign_ids("file_id", files)


def _listed_quotes() -> list[dict]:
    columns = ["volume", "close_price", "spread"]
    rows = [
        make_listed_quote("0050", MONDAY, **{column: text})
        for column in columns
        for text in _EDGE_CASE_FIELDS
    ]
    renamed_stocks = (None, "", "new", "moved", "flat", "a")
    rows += [make_listed_quote(code, stock_name=code) for code in renamed_stocks]
    rows += [
        make_listed_quote("6001", MONDAY),
        make_listed_quote("6007", MONDAY),
        make_listed_quote("short19"),
    ]
    rows += [
        make_listed_quote("paused", RUN_DATE - timedelta(offset))
        for offset in (0, 5, 200, 900)
    ]
    rows += [
        make_listed_quote("daily", TUESDAY, amount="?", volume="?"),
        make_listed_quote("ended", MONDAY),
    ]
    unchanged_values = {
        "open_price": "7.1",
        "high_price": "8.1",
        "low_price": "6.1",
        "close_price": "7.1",
    }
    unchanged_values |= {
        "volume": "1e3",
        "amount": "7100",
        "spread": "",
        "trade_count": "5",
    }
    rows.append(make_listed_quote("still", **unchanged_values))
    return assign_ids("quote_id", rows)


def _otc_quotes() -> list[dict]:
    numeric_columns = ["close_price", "traded_shares", "trade_count", "open_price"]
    columns = [*numeric_columns, "price_change", "stock_id"]
    rows = [
        make_otc_quote("6002", MONDAY, **{column: text})
        for column in columns
        for text in _EDGE_CASE_FIELDS
    ]
    roc_dates = [
        None,
        "1120229",
        "1130229",
        "113121",
        "1131301",
        "1131200",
        "1131213 ",
        "-131213",
    ]
    rows += [make_otc_quote("6003", roc_date=text) for text in roc_dates]
    rows += [
        make_otc_quote(code, MONDAY, received_at=local_datetime(TUESDAY))
        for code in ("6007", "6008", "flat")
    ]
    saturday = RUN_DATE + timedelta(1)
    closes = {
        RUN_DATE: "50",
        saturday: "60",
        MONDAY: "55.50",
        TUESDAY: "----",
        THURSDAY: "45.45",
    }
    rows += [
        make_otc_quote("6001", day, close_price=close) for day, close in closes.items()
    ]
    rows += [make_otc_quote("6003", MONDAY, next_limit_up="0", next_limit_down="x")]
    rows += [
        make_otc_quote("6003", TUESDAY),
        make_otc_quote("6003", TUESDAY, feed_date=THURSDAY),
    ]
    return assign_ids("quote_id", rows)


def _corrections() -> list[dict]:
    historical_date = date(2023, 3, 1)
    rows = [
        make_correction(
            "0050",
            historical_date,
            close_price=1.0,
            volume=2.0,
            issued_at=datetime(2024, 6, 28, 18),
        ),
        make_correction("0050", historical_date, close_price=3.0),
        make_correction("0050", historical_date),
        make_correction("0050", MONDAY, amount=0.0),
        make_correction("daily", RUN_DATE - timedelta(425), trade_count=0.0),
        make_correction("flat", RUN_DATE, close_price=99.0),
        make_correction("flat", RUN_DATE, close_price=33.33),
        make_correction("6001", RUN_DATE, high_price=1.0),
        make_correction("never", RUN_DATE, close_price=1.0),
        make_correction(None, RUN_DATE, close_price=1.0),
        make_correction("0050", None, close_price=1.0),
    ]
    return assign_ids("correction_id", rows)


def _indicator_keys() -> list[dict]:
    keys = [
        (code, day)
        for code in ("0050", "daily", "never", "6001")
        for day in weekdays(12)
    ]
    rows = [
        {"stock_id": code, "trade_date": day, "computed_at": local_datetime(day)}
        for code, day in keys
    ]
    future_row = {
        "stock_id": "flat",
        "trade_date": THURSDAY,
        "computed_at": local_datetime(THURSDAY),
    }
    return [
        *rows[1:],
        rows[3],
        rows[4] | {"computed_at": local_datetime(THURSDAY)},
        future_row,
    ]


def _error_log() -> list[dict]:
    def format_quote(code="lost", day="2024-03-08", volume="1,234,567", trades="5"):
        return (
            f"Stock_ID:{code}, the_dt:{day}, Volume:{volume},Amount:2,Opening_Price:3,"
            f"Highest_Price:4,Lowest_Price:1,Closing_Price:2,Spread:-0.5,Transactions:{trades}"
        )

    messages = [
        format_quote(),
        format_quote(),
        format_quote(volume="9,000"),
        format_quote("0050"),
        format_quote("a,b"),
        format_quote(""),
    ]
    volumes = ["12,34", "1,000.5", "", "7", " 7 ", "7|"]
    messages += [format_quote(f"v{text}", volume=text) for text in volumes]
    messages += [
        format_quote(day=text) for text in ("2023-02-29", "2024-3-8", "0000-01-01")
    ]
    messages += [
        format_quote("n", trades="5\nmore"),
        format_quote("t|", trades="1,000"),
        "|2024-03-08|1|2|3",
    ]
    messages += [
        None,
        "",
        "timed out\n" * 2000,
        format_quote()[:70],
        "x" + format_quote(),
    ]
    # These timestamps span New York's daylight saving time (DST) gap.
    start = datetime(2024, 3, 10, 1, 40)
    times = [
        start + timedelta(minutes=10 * (position // 3))
        for position in range(len(messages))
    ]
    rows = [
        {"log_time": t, "table_name": "bars", "message": m}
        for t, m in zip(times, messages)
    ]
    midnight = local_datetime(RUN_DATE, 0)
    for offset in (-1e-6, 0, 600, 1200.000001, 86400):
        log_time = midnight + timedelta(seconds=offset)
        rows.append(
            {
                "log_time": log_time,
                "table_name": "indicators",
                "message": format_quote("other"),
            }
        )
    return rows


def edge_case_tables() -> dict[str, list[dict]]:
    """Return the edge-case rows for every table, keyed by table name."""
    completed_dates = [day for day in weekdays(50) if day != SKIPPED_DAY] + [
        RUN_DATE,
        date(2020, 1, 2),
    ]
    run_log = [{"market": "TWSE", "trade_date": day} for day in completed_dates]
    run_log += [
        {"market": "OTC", "trade_date": MONDAY},
        {"market": "TWSE ", "trade_date": TUESDAY},
    ]
    holidays = [
        HOLIDAY,
        HOLIDAY,
        date(2024, 11, 13),
        date(2024, 11, 16),
        date(2024, 10, 18),
    ]
    return {
        "price_bars": _price_bars(random.Random(7)),
        "securities": _securities(),
        "feed_files": _feed_files(),
        "listed_quotes": _listed_quotes(),
        "otc_quotes": _otc_quotes(),
        "bar_corrections": _corrections(),
        "indicator_keys": _indicator_keys(),
        "error_log": _error_log(),
        "run_log": run_log,
        "market_holidays": [{"holiday_date": day} for day in holidays],
    }
