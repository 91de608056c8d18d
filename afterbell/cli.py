"""End-of-day equity loading, indicators and data checks on Apache Spark."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.plans import daily, maintenance
from afterbell.plans.indicators import (
    backfill_indicators,
    complete_indicators,
    restate_indicators,
)
from afterbell.plans.loading import replay_rejects
from afterbell.plans.review import review_dates
from afterbell.queries.catalog import all_queries
from afterbell.session import build_session
from afterbell.sources.export import read_table
from afterbell.sources.landing import Landing
from afterbell.sources.revisions import COMPACTION_RATIO
from afterbell.sources.warehouse import Warehouse
from afterbell.streaming.daily import DailyStream


def _run_init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a new warehouse from an export."""
    warehouse = Warehouse(spark, args.warehouse)
    if warehouse.bars.exists():
        raise SystemExit(f"{args.warehouse} already holds a price table")
    maintenance.import_tables(warehouse, args.data, *maintenance.IMPORTABLE_TABLES)
    print(f"created {warehouse.root}")


def _run_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the security master and corrections tables from a newer export."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    maintenance.import_tables(warehouse, args.data, "securities", "bar_corrections")


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an export's feed files to a landing directory."""
    landing = Landing(spark, args.landing)
    landing.land(read_table(spark, args.data, "feed_files"))
    print(f"{landing.path} holds {len(landing.dates())} dates")


def _print_step_done(step: str) -> None:
    print(f"{step} done", flush=True)


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily job for every pending date in the landing directory."""
    options = {
        "compat": args.compat,
        "repair": args.repair,
        "restate": not args.restate_later,
    }
    print(
        daily.run_daily(
            spark, args.landing, args.warehouse, _print_step_done, **options
        )
    )


def _run_redo(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload a date's bars from its landing files and recompute all downstream data."""
    daily.redo_date(spark, args.landing, args.warehouse, args.date, args.compat)
    print(f"redid {args.date}")


def _run_indicators(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the indicator rows for one date."""
    daily.update_indicators(
        Warehouse.existing(spark, args.warehouse), [args.date], args.compat
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the indicator table for the full history."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    backfill_indicators(
        warehouse, warehouse.bars.read(), warehouse.securities.read(), args.compat
    )


def _run_correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply all corrections and recompute the affected historical indicator rows."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    maintenance.apply_corrections(warehouse)
    restate_indicators(warehouse, args.compat)
    daily.renew_reports(warehouse)


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply repair rules to obvious data errors and recompute the affected indicator rows."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    repaired_df = maintenance.apply_repair_rules(warehouse)
    restate_indicators(warehouse, args.compat)
    daily.renew_reports(warehouse)
    repaired_df.groupBy("repairs").count().orderBy("repairs").show(truncate=False)


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay rejected quotes that are valid once thousands separators are stripped."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    loaded = replay_rejects(warehouse)
    restate_indicators(warehouse, args.compat)
    daily.renew_reports(warehouse, loaded=loaded)


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute stale or missing indicator rows and delete those with no matching bar."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    complete_indicators(warehouse, args.compat)
    daily.renew_reports(warehouse)


def _run_review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check coverage, screen the stored indicators and count errors for one date."""
    review_df = review_dates(spark, args.warehouse, [args.date])
    _write_or_show(review_df.orderBy(review_df.place.asc_nulls_last()), args.output)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write and print the completeness report for one date."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    daily.write_reports(warehouse, [args.date])
    for row in (
        warehouse.report_lines.read_dates([args.date])
        .orderBy("line_no")
        .toLocalIterator()
    ):
        print(row.line)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily job on incoming files, including late-arriving ones."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    landing = Landing(spark, args.landing)
    DailyStream(warehouse, landing, args.compat, _print_step_done).start(
        args.interval
    ).awaitTermination()


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact revised rows into the base files of the bar and indicator tables."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    for table, dates in warehouse.compact(0 if args.all else COMPACTION_RATIO).items():
        print(f"{table}: rewrote {len(dates)} dates")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query against an export or a warehouse."""
    query = all_queries()[args.name]
    defaults = {
        name: p.default for name, p in inspect.signature(query).parameters.items()
    }
    options = {}
    for name, _, value in (setting.partition("=") for setting in args.set):
        if not isinstance(defaults.get(name), date):
            raise SystemExit(f"{args.name} has no parameter {name!r}")
        options[name] = type(defaults[name]).fromisoformat(value)
    _write_or_show(query(spark, args.data, **options), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


_ARGUMENTS = {
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "as the list shows it",
    },
    "--data": {"required": True, "help": "folder of exported <table>.parquet files"},
    "--landing": {"required": True, "help": "folder of feed_date=YYYY-MM-DD folders"},
    "--warehouse": {
        "required": True,
        "help": "folder of the tables that the jobs keep",
    },
    "--date": {"required": True, "type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "--compat": {
        "action": "store_true",
        "help": "keep the conventions of older tables",
    },
    "--repair": {
        "action": "store_true",
        "help": "also repair misprints in all bars by rule",
    },
    "--restate-later": {
        "action": "store_true",
        "help": "leave earlier dates to restate",
    },
    "--all": {
        "action": "store_true",
        "help": "every revised row, leaving plain Parquet folders",
    },
    "--interval": {
        "help": "keep running, looking for files this often, such as '1 minute'"
    },
    "--output": {
        "help": "new folder to write the result to, instead of showing its first rows"
    },
    "--set": {
        "action": "append",
        "default": [],
        "help": "a parameter, as in run_date=2024-12-12",
    },
}

_COMMANDS = {
    "init": (_run_init, ["--data", "--warehouse"]),
    "sync": (_run_sync, ["--data", "--warehouse"]),
    "land": (_run_land, ["--data", "--landing"]),
    "daily": (
        _run_daily,
        ["--landing", "--warehouse", "--compat", "--repair", "--restate-later"],
    ),
    "redo": (_run_redo, ["--landing", "--warehouse", "--date", "--compat"]),
    "indicators": (_run_indicators, ["--warehouse", "--date", "--compat"]),
    "backfill": (_run_backfill, ["--warehouse", "--compat"]),
    "restate": (_run_restate, ["--warehouse", "--compat"]),
    "correct": (_run_correct, ["--warehouse", "--compat"]),
    "repair": (_run_repair, ["--warehouse", "--compat"]),
    "replay": (_run_replay, ["--warehouse", "--compat"]),
    "review": (_run_review, ["--warehouse", "--date", "--output"]),
    "report": (_run_report, ["--warehouse", "--date"]),
    "watch": (_run_watch, ["--landing", "--warehouse", "--interval", "--compat"]),
    "compact": (_run_compact, ["--warehouse", "--all"]),
    "query": (_run_query, ["name", "--data", "--set", "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="afterbell", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        queries = all_queries().items()
        print(
            "\n".join(
                f"{name:30}{query.__doc__.splitlines()[0]}" for name, query in queries
            )
        )
        return
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error
