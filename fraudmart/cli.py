"""Command-line interface."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from fraudmart.catalog import discover_queries
from fraudmart.dataset import Dataset
from fraudmart.plans.daily_cycle import run_daily_cycle
from fraudmart.plans.daily_load import loaded_days, withdrawn_days
from fraudmart.plans.export import export_report, refresh_exports
from fraudmart.plans.file_run import restore_from_archive, run_from_files
from fraudmart.plans.reconciliation import EXCEPTIONS, reconcile
from fraudmart.plans.reporting import (
    find_stale_days,
    reported_days,
    restate_report,
    stale_days,
)
from fraudmart.plans.rollback import roll_back_deliveries
from fraudmart.session import build_session
from fraudmart.streaming import activity, alerts, ingest
from fraudmart.warehouse import tables
from fraudmart.warehouse.compaction import TARGET_FILE_BYTES, compact
from fraudmart.warehouse.errors import LoadRejected
from fraudmart.warehouse.store import Warehouse

DONE = 0
REFUSED = 1
WAITING_FOR_FILE = 3
MISMATCH = 4

_LOCATION_HELP = {
    "landing": "folder that the offices deliver to",
    "tables": "folder of raw Parquet tables",
    "warehouse": "location of the warehouse",
    "archive": "folder for loaded files",
    "reports": "folder for the CSV exports",
    "findings": "location for the table of exceptions",
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options) or DONE
    except (LoadRejected, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return REFUSED


def _run(options: argparse.Namespace) -> int:
    """Load, report, export and archive every complete day in the landing area."""
    result = run_from_files(
        build_session(),
        options.landing,
        options.warehouse,
        options.archive,
        options.reports,
        master_folder=options.master_data,
        offices=options.offices,
        strict=options.strict,
    )
    print(f"Loaded and reported: {_format_days(result.days)}")
    for file in result.too_late:
        print(f"Left in place, because its day is already loaded: {file.file_path}")
    if result.stop:
        print(result.stop)
        return WAITING_FOR_FILE
    return DONE


def _cycle(options: argparse.Namespace) -> None:
    """Load, report and export the new days of feeds that are already Parquet tables."""
    spark = build_session()
    days = run_daily_cycle(
        Warehouse(spark, options.warehouse),
        Dataset(spark, options.tables).deliveries,
        options.reports,
        master_folder=options.tables,
        strict=options.strict,
    )
    print(f"Loaded and reported: {_format_days(days)}")


def _rebuild(options: argparse.Namespace) -> None:
    """Report a range of days afresh, late deliveries included."""
    days = find_stale_days(
        _open_existing_warehouse(options.warehouse), options.first_day, options.last_day
    )
    print(f"Rebuilt: {_format_days(days)}")


def _restate(options: argparse.Namespace) -> None:
    """Report again the days that have received late transactions."""
    corrections = restate_report(_open_existing_warehouse(options.warehouse))
    print(f"Corrections: {corrections.count()}")


def _export(options: argparse.Namespace) -> None:
    """Export the report up to a day as CSV."""
    snapshot = _open_existing_warehouse(options.warehouse).latest()
    print(f"Exported: {export_report(snapshot, options.reports, options.day)}")


def _restore(options: argparse.Namespace) -> None:
    """Copy the archived files back to the landing area, so that a run can rebuild a warehouse."""
    restore_from_archive(build_session(), options.archive, options.landing)


def _withdraw(options: argparse.Namespace) -> None:
    """Take one day's deliveries out of the warehouse, as if they had never come."""
    warehouse = _open_existing_warehouse(options.warehouse)
    deliveries = Dataset(warehouse.spark, options.tables).deliveries
    is_changed = roll_back_deliveries(warehouse, deliveries, options.day)
    refresh_exports(warehouse.latest(), options.reports)
    print(f"Withdrawn: {options.day if is_changed else 'nothing'}")


def _reconcile(options: argparse.Namespace) -> int:
    """Check every delivered row against the warehouse, and store those that are lost or differ."""
    warehouse = _open_existing_warehouse(options.warehouse)
    findings = Warehouse(warehouse.spark, options.findings)
    deliveries = Dataset(warehouse.spark, options.tables).deliveries
    summary = reconcile(warehouse.latest(), deliveries, findings)
    for feed, status, row_count in sorted(
        summary.groupBy("feed", "status").sum("row_count").collect()
    ):
        print(f"{feed}: {row_count} {status}")
    return DONE if findings.read(EXCEPTIONS).isEmpty() else MISMATCH


def _compact(options: argparse.Namespace) -> None:
    """Merge each table's small files, and list the folders that are no longer needed."""
    all_tables = tables.ALL + tables.find_declared_tables(
        vars(activity) | vars(alerts) | vars(ingest)
    )
    unused = compact(
        _open_existing_warehouse(options.warehouse),
        options.file_megabytes << 20,
        all_tables,
    )
    print("Unused folders:", *unused, sep="\n")


def _status(options: argparse.Namespace) -> None:
    """Show which days are loaded, reported and in need of restating."""
    snapshot = _open_existing_warehouse(options.warehouse).latest()
    print(f"Loaded: {_format_days(loaded_days(snapshot))}")
    print(f"Reported: {_format_days(sorted(reported_days(snapshot)))}")
    print(f"Stale: {_format_days(stale_days(snapshot))}")
    print(f"Withdrawn: {_format_days(withdrawn_days(snapshot))}")
    if options.unused:
        print("Unused folders:", *snapshot.unused_folders(), sep="\n")


def _query(options: argparse.Namespace) -> None:
    """Run a named query over a folder of raw tables."""
    result = discover_queries()[options.name](build_session(), options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _open_existing_warehouse(location: str) -> Warehouse:
    warehouse = Warehouse(build_session(), location)
    if not warehouse.latest().number:
        raise FileNotFoundError(f"There is no warehouse at {warehouse.root}")
    return warehouse


def _format_days(days: Sequence[date]) -> str:
    if len(days) > 7:
        return f"{len(days)} days from {days[0]} to {days[-1]}"
    return ", ".join(map(str, days)) or "none"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fraudmart", description="The card-fraud warehouse."
    )
    subparsers = parser.add_subparsers(required=True)
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_command(
        name: str, command: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return subparser

    run = add_command("run", _run, "landing", "warehouse", "archive", "reports")
    run.add_argument(
        "--master-data", help="folder of cards, accounts and clients, for a first run"
    )
    run.add_argument(
        "--offices", nargs="+", help="the folders that must deliver, if not all"
    )
    run.add_argument(
        "--strict", action="store_true", help="refuse a day that repeats an id"
    )

    cycle = add_command("cycle", _cycle, "tables", "warehouse", "reports")
    cycle.add_argument(
        "--strict", action="store_true", help="refuse repeated ids or missing feeds"
    )

    rebuild = add_command("rebuild", _rebuild, "warehouse")
    rebuild.add_argument("--first-day", default=date.min, **date_kwargs)
    rebuild.add_argument("--last-day", default=date.max, **date_kwargs)

    add_command("restate", _restate, "warehouse")

    export = add_command("export", _export, "warehouse", "reports")
    export.add_argument("--day", required=True, **date_kwargs)

    add_command("restore", _restore, "archive", "landing")

    withdraw = add_command("withdraw", _withdraw, "tables", "warehouse", "reports")
    withdraw.add_argument("--day", required=True, **date_kwargs)

    add_command("reconcile", _reconcile, "tables", "warehouse", "findings")

    compaction = add_command("compact", _compact, "warehouse")
    compaction.add_argument(
        "--file-megabytes", type=int, default=TARGET_FILE_BYTES >> 20
    )

    status = add_command("status", _status, "warehouse")
    status.add_argument(
        "--unused", action="store_true", help="list folders that no table uses"
    )

    query = add_command("query", _query, "tables")
    query.add_argument(
        "name", choices=list(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--output", help="new folder for the whole result; else a preview is shown"
    )
    return parser
