"""End-to-end tests for the daily job, covering interruptions, restarts and the CLI."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from afterbell.cli import main
from afterbell.plans.maintenance import IMPORTABLE_TABLES, import_tables
from afterbell.queries.checks import coverage_check, daily_error_alerts
from afterbell.queries.signals import signal_screen
from afterbell.schemas import CORRECTIONS, FEED_FILES, OTC_MARKET
from afterbell.sources.export import read_table
from tests.builders import (
    RUN_DATE,
    make_bar,
    make_correction,
    make_csv_file,
    make_csv_line,
    data_files,
    make_feed_file,
    make_json_file,
    json_record,
    assign_ids,
    security,
    values,
    weekdays,
    write_export,
)

MONDAY, HOLIDAY, WEDNESDAY = (RUN_DATE + timedelta(days) for days in (3, 4, 5))
STEPS = ["load", "correct", "indicators", "report", "record"]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    files = [
        make_csv_file(RUN_DATE, make_csv_line("1101", "77")),
        make_csv_file(
            MONDAY,
            make_csv_line("0050", "1050"),
            make_csv_line("1101", "?"),
            make_csv_line("1101", "?"),
        ),
        make_json_file(
            MONDAY, *(json_record(code, MONDAY) for code in ("0050", "6001", "6007"))
        ),
        make_json_file(MONDAY, json_record("6002", MONDAY, Open="abc")),
        make_feed_file("OTC", MONDAY, ""),
        make_csv_file(HOLIDAY),
    ]
    corrections = [
        make_correction("0050", day, close_price=105.0) for day in (MONDAY, WEDNESDAY)
    ]
    return write_export(
        tmp_path_factory.mktemp("export"),
        price_bars=assign_ids(
            "bar_id", [make_bar("0050", day, 100.0) for day in weekdays(30)]
        ),
        securities=[security("0050"), security("1101")]
        + [security(code, OTC_MARKET) for code in ("6001", "6002")],
        feed_files=assign_ids("file_id", files),
        bar_corrections=assign_ids("correction_id", corrections),
        run_log=[{"market": "TWSE", "trade_date": RUN_DATE}],
    )


def snapshot(warehouse):
    names = "bars indicators error_log skipped_files missing_stocks report_lines run_log".split()
    tables = {
        n: getattr(warehouse, n).read().drop("log_time", "finished_at") for n in names
    }
    return {name: values(df, *df.columns) for name, df in tables.items()}


def read_report(warehouse, trade_date):
    (file,) = data_files(f"{warehouse.root}/reports/trade_date={trade_date}")
    return file.read_text().splitlines()


def test_cli_runs_query_with_run_date_override(spark, export, tmp_path):
    output = str(Path(tmp_path, "out"))
    options = ["--data", export, "--set", "run_date=2024-12-12", "--output", output]
    main(["query", "select_as_of", *options])
    assert values(spark.read.parquet(output), "trade_date") == [RUN_DATE - timedelta(1)]
