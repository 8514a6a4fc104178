"""End-to-end tests from landing files to exported reports. Offices and bad files are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from fraudmart import cli
from fraudmart.definitions import get_sql_definition
from fraudmart.plans.file_run import run_from_files
from fraudmart.plans.queries import daily_load_and_report, warehouse_run_from_files
from fraudmart.sources.landing import LandingArea
from fraudmart.warehouse import tables
from fraudmart.warehouse.terminals import current_terminals
from tests.support import files
from tests.support.files import make_delivery_files, list_files, write_files
from tests.support.tables import (
    as_multiset,
    day,
    make_single_client_tables,
    run_sql,
    write_tables,
)


def test_report_from_files_matches_report_from_feed_tables(
    spark, sample_tables, tmp_path
):
    def to_feed_rows(rows):
        complete_day_rows = sorted(row for row in rows if row[2] < date(2024, 3, 11))
        return [(row_id, *row[2:]) for row_id, row in enumerate(complete_day_rows)]

    master_tables = ("bank_cards", "bank_accounts", "bank_clients")
    write_tables(
        tmp_path,
        transaction_feed=to_feed_rows(files.parse_transaction_lines(sample_tables)[0]),
        terminal_snapshots=to_feed_rows(files.terminal_rows(sample_tables)),
        blacklist_feed=to_feed_rows(files.blacklist_rows(sample_tables)),
        **{
            name: pq.read_table(sample_tables / f"{name}.parquet").to_pylist()
            for name in master_tables
        },
    )
    _, expected = run_sql(tmp_path, get_sql_definition(daily_load_and_report))
    assert expected and as_multiset(
        warehouse_run_from_files(spark, str(sample_tables))
    ) == as_multiset(expected)


def test_run_stops_at_bad_file_and_later_runs_resume(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    landing, archive, reports = (
        tmp_path / name for name in ("landing", "archive", "reports")
    )
    day1_files = make_delivery_files("north", 1) | make_delivery_files("south", 1)
    day2_files = make_delivery_files("north", 2, terminals=()) | make_delivery_files(
        "south", 2, terminals=()
    )
    paths = dict(
        landing=landing, warehouse=warehouse.root, archive=archive, reports=reports
    )

    def run_cli():
        exit_code = cli.main(
            ["run", *(f"--{name}={path}" for name, path in paths.items())]
        )
        return exit_code, capsys.readouterr().out

    def simulate_crash(*_):
        raise SystemExit

    write_files(
        landing,
        day1_files | make_delivery_files("north", 2) | {"north/notes.txt": b"stray"},
    )
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(LandingArea, "archive", simulate_crash)
        run_from_files(
            spark,
            **paths,
            master_folder=write_tables(tmp_path, **make_single_client_tables()),
        )

    # The second run must still wait for the south office, which has no landing files left by then.
    for _ in range(2):
        exit_code, output = run_cli()
        assert exit_code == cli.WAITING_FOR_FILE
        assert "south/passport_blacklist_09032024.xlsx (missing)" in output
        assert list_files(archive) == {f"{path}.backup" for path in day1_files}

    write_files(landing, day2_files | {"south/terminals_09032024.xlsx": b"cut off"})
    assert "south/terminals_09032024.xlsx (not_a_workbook)" in run_cli()[1]
    assert warehouse.read(tables.REPORT).count() == 1

    write_files(landing, day2_files)
    assert run_cli() == (cli.DONE, "Loaded and reported: 2024-03-09\n")
    assert run_cli() == (cli.DONE, "Loaded and reported: none\n")
    assert list_files(landing) == {"north/notes.txt"}
    assert {path.name for path in reports.iterdir()} == {
        f"report_{day(n)}.csv" for n in (1, 2)
    }
    assert as_multiset(
        warehouse.read(tables.TRANSACTIONS).select("transaction_id", "oper_type")
    ) == as_multiset([("1", "north"), ("2", "north")])
    assert warehouse.read(tables.REPORT).count() == 2
    assert warehouse.read(tables.REJECTED_LINES).count() == 4
    assert current_terminals(warehouse.read(tables.TERMINAL_HISTORY)).isEmpty()

    late_files = {
        f"{office}/transactions_08032024.txt": b"late" for office in ("north", "west")
    }
    write_files(landing, late_files)
    output = run_cli()[1]
    assert all(f"already loaded: {path}" in output for path in late_files)

    assert cli.main(["status", f"--warehouse={warehouse.root}"]) == cli.DONE
    assert "Reported: 2024-03-08, 2024-03-09\nStale: none" in capsys.readouterr().out


def test_cli_rejects_missing_warehouse_with_clear_error(spark, tmp_path, capsys):
    assert cli.main(["restate", f"--warehouse={tmp_path}"]) == cli.REFUSED
    assert "There is no warehouse" in capsys.readouterr().err


def test_cli_runs_named_query(spark, tmp_path):
    write_tables(tmp_path, terminal_snapshots=[(1, day(1), "A")])
    command = [
        "query",
        "terminals_current",
        f"--tables={tmp_path}",
        f"--output={tmp_path / 'out'}",
    ]
    assert cli.main(command) == cli.DONE
    assert pq.read_table(tmp_path / "out")["terminal_id"].to_pylist() == ["A"]
