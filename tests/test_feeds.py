"""Tests for feed ingestion, decoding and conversion. All malformed input here is synthetic."""

import csv
import io
import json
import random
from datetime import date

import pytest

from afterbell.functions.cells import number, roc_date
from afterbell.operators.errors import recover_bars_from_log
from afterbell.operators.quotes import (
    convert_listed,
    convert_otc,
    normalize_otc,
    select_rejected,
)
from afterbell.schemas import FEED_FILES, LISTED_FIELDS, LISTED_QUOTES, OTC_QUOTES
from afterbell.sources.export import read_table
from afterbell.sources.feeds import (
    check_feed_shape,
    decode_files,
    read_listed_quotes,
    read_otc_quotes,
)
from tests.builders import (
    CSV_HEADER,
    RUN_DATE,
    make_csv_file,
    make_csv_line,
    make_feed_file,
    make_df,
    make_json_file,
    json_record,
    make_listed_quote,
    assign_ids,
    make_otc_quote,
    values,
)


def make_feed_files_df(spark, *rows):
    return make_df(spark, FEED_FILES, assign_ids("file_id", list(rows)))


def evaluate(spark, build_expr, texts):
    df = make_df(spark, {"cell": "string"}, [{"cell": text} for text in texts])
    return dict(df.selectExpr("cell", build_expr("cell")).collect())


def random_text(rng):
    return "".join(
        rng.choices("ab,\"\\ \t#'é股𠀋0", k=rng.choice([0, 1, 2, 3, 8, 3000]))
    )


def test_number_parses_only_finite_decimals(spark):
    valid = {
        "7": 7.0,
        " -1.5\t": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "007": 7.0,
    }
    invalid = [
        "",
        " ",
        "1,000",
        "----",
        "12d",
        "1f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "１",
        "1 2",
    ]
    assert evaluate(spark, number, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_roc_date_parses_only_valid_seven_digit_dates(spark):
    valid = {
        "1131213": RUN_DATE,
        "1130229": date(2024, 2, 29),
        "0990101": date(2010, 1, 1),
    }
    invalid = ["1120229", "990101", "113/12/13", "1131213\n", "1131300", "", None]
    assert evaluate(spark, roc_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_csv_fields_round_trip(spark):
    rng = random.Random(1)
    records = [
        [random_text(rng) for _ in range(rng.randint(2, 10))] for _ in range(600)
    ]
    body = io.StringIO(CSV_HEADER + "\n")
    body.seek(0, io.SEEK_END)
    for fields in records:
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        newline = rng.choice(["\n", "\r\n"])
        csv.writer(body, quoting=quoting, lineterminator=newline).writerow(fields)
    file = make_feed_file("TWSE", RUN_DATE, body.getvalue())
    quotes_df = read_listed_quotes(decode_files(make_feed_files_df(spark, file)))
    assert values(quotes_df, "record_no", *LISTED_FIELDS) == [
        (record_no, *(field or None for field in fields), *[None] * (10 - len(fields)))
        for record_no, fields in enumerate(records, start=1)
    ]


@pytest.mark.parametrize("escaped", [True, False])
def test_json_values_round_trip(spark, escaped):
    rng = random.Random(2)
    codes = [random_text(rng) + rng.choice(["", "\n", "]"]) for _ in range(200)]
    body = json.dumps(
        list(map(json_record, codes)), ensure_ascii=escaped, sort_keys=escaped
    )
    quotes_df = read_otc_quotes(
        decode_files(make_feed_files_df(spark, make_feed_file("OTC", RUN_DATE, body)))
    )
    assert values(quotes_df, "record_no", "stock_id") == list(enumerate(codes, start=1))


def test_unquoted_json_values_preserve_source_text(spark):
    tokens = [
        "50.50",
        "1e3",
        "12345678.90",
        "-0.0",
        "1E+400",
        "true",
        '[1.50,{"a":"2.0"}]',
    ]
    template = json.dumps(json_record('a "1", 2]', Close="?"))
    records = [template.replace('"?"', token) for token in tokens]
    body = f"[{','.join(records)}]"
    quotes_df = read_otc_quotes(
        decode_files(make_feed_files_df(spark, make_feed_file("OTC", RUN_DATE, body)))
    )
    assert values(quotes_df, "record_no", "close_price") == list(
        enumerate(tokens, start=1)
    )
    assert set(values(quotes_df, "stock_id")) == {'a "1", 2]'}


def test_otc_feed_requires_single_valid_json_array(spark):
    valid = json.dumps([json_record("6001")])
    bodies = [
        valid + suffix for suffix in (",[]] junk", ',[{"end":""}]]', "]", ",[]", " 1")
    ]
    bodies += [
        valid.replace('"7"', token) for token in ("07", "7.", "+7", "7 7", "NaN")
    ]
    bodies += ['[{7: "7"}]', "7"]
    shapes_df = check_feed_shape(
        make_feed_files_df(
            spark, *(make_feed_file("OTC", RUN_DATE, body) for body in bodies)
        )
    )
    assert values(shapes_df, "status") == ["unreadable"] * len(bodies)


def test_nul_character_in_quoted_last_field_is_preserved(spark):
    file = make_csv_file(RUN_DATE, '\0,"\0",1,1,1,1,1,1,1,"7\0"')
    quotes_df = read_listed_quotes(decode_files(make_feed_files_df(spark, file)))
    assert values(quotes_df, "stock_id", "stock_name", "trade_count") == [
        ("\0", "\0", "7\0")
    ]


def test_shape_check_distinguishes_empty_unreadable_and_wrong_width_files(spark):
    shapes_df = check_feed_shape(
        make_feed_files_df(
            spark,
            make_csv_file(RUN_DATE),
            make_json_file(RUN_DATE),
            make_feed_file("OTC", RUN_DATE, '[{"Date": "113'),
            make_json_file(RUN_DATE, json_record("6001", Average="50")),
            make_csv_file(RUN_DATE, make_csv_line("0050"), "short"),
        )
    )
    assert [
        row[1:] for row in values(shapes_df, "file_id", "width", "records", "status")
    ] == [
        (10, 0, "empty"),
        (0, 0, "empty"),
        (None, None, "unreadable"),
        (17, 1, "wrong_width"),
        (10, 2, "ok"),
    ]


def test_expected_width_is_configurable(spark):
    files_df = make_feed_files_df(
        spark, make_json_file(RUN_DATE, json_record("6001", Average="50"))
    )
    assert values(check_feed_shape(files_df, otc_width=17), "status") == ["ok"]


def test_listed_quotes_are_zero_filled_or_rejected(spark):
    raw_quotes = [
        make_listed_quote("0050"),
        make_listed_quote(None, volume="", close_price=None),
        make_listed_quote("1102", volume="1,000", amount="?"),
        make_listed_quote("1103", open_price="----"),
    ]
    converted_df = convert_listed(make_df(spark, LISTED_QUOTES, raw_quotes))
    assert values(converted_df, "stock_id", "volume", "close_price", "bad_fields") == [
        ("0", 0.0, 0.0, None),
        ("0050", 12000.0, 100.5, None),
        ("1102", None, 100.5, "amount,volume"),
        ("1103", 12000.0, 100.5, "open_price"),
    ]


def test_otc_quotes_are_converted_to_lots_and_zeroed_when_untraded(spark):
    raw_quotes = [
        make_otc_quote("6001"),
        make_otc_quote("6002", close_price="----", open_price="unneeded"),
        make_otc_quote("6003", traded_shares="0 "),
        make_otc_quote("6004", price_change="---"),
        make_otc_quote("6005", close_price="0.00"),
        make_otc_quote("6006", open_price="abc"),
        make_otc_quote("6009", roc_date="1120229"),
    ]
    bars = normalize_otc(make_df(spark, OTC_QUOTES, raw_quotes))
    assert values(
        bars, "stock_id", "volume", "close_price", "direction", "trade_count"
    ) == [
        ("6001", 2.5, 50.5, "+0.50", 7.0),
        ("6002", 0.0, 0.0, None, 7.0),
        ("6003", 0.0, 0.0, None, 7.0),
        ("6004", 2.5, 50.5, "0", 7.0),
        ("6005", 2.5, 0.0, "+0.50", 7.0),
    ]


def test_compat_mode_preserves_untraded_close_price(spark):
    raw_df = make_df(
        spark,
        OTC_QUOTES,
        [make_otc_quote("6003", traded_shares="0"), make_otc_quote("6004")],
    )
    converted_df = convert_otc(raw_df, shares_per_lot=1, compat=True)
    assert values(converted_df, "volume", "open_price", "close_price", "direction") == [
        (0.0, 0.0, 50.5, "None"),
        (2500.0, 50.0, 50.5, "+0.50"),
    ]


def test_rejected_quote_is_recoverable_from_log_message(spark):
    raw_df = make_df(
        spark, LISTED_QUOTES, [make_listed_quote("1102", volume="1,234,567")]
    )
    log_df = select_rejected(convert_listed(raw_df)).withColumnRenamed(
        "received_at", "log_time"
    )
    assert values(
        recover_bars_from_log(log_df), "stock_id", "trade_date", "volume", "close_price"
    ) == [("1102", RUN_DATE, 1234567.0, 100.5)]
