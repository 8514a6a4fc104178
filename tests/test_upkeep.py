"""Tests for delivery rollback, reconciliation, compaction and rebuilding from the archive."""

import pytest

from fraudmart import cli
from fraudmart.dataset import Dataset
from fraudmart.plans.daily_cycle import run_daily_cycle
from fraudmart.plans.queries import warehouse_rebuild_from_archive
from fraudmart.plans.reconciliation import EXCEPTIONS
from fraudmart.plans.rollback import find_changed_keys, roll_back_deliveries
from fraudmart.warehouse import tables
from fraudmart.warehouse.compaction import compact, count_files
from fraudmart.warehouse.store import Update, Warehouse
from tests.support.files import make_delivery_files
from tests.support.tables import (
    timestamp_at,
    as_multiset,
    day,
    make_df,
    make_single_client_tables,
    operation,
    snapshot_warehouse,
    write_tables,
)

NOTES = tables.Table("notes", "note string, day date", day_column="day")
LOG = tables.Table("log", NOTES.schema)


def test_rollback_matches_skipping_the_day_and_is_flagged_by_reconciliation(
    spark, warehouse, tmp_path
):
    write_tables(
        tmp_path,
        transaction_feed=[
            operation(1, timestamp_at("10:00")),
            operation(2, timestamp_at("10:00", 2)),
            operation(3, None, batch_date=day(2)),
            operation(4, timestamp_at("11:00", 2), transaction_id="T001"),
            *(
                operation(n, timestamp_at("10:00", 3), transaction_id="T002")
                for n in (5, 6)
            ),
        ],
        terminal_snapshots=[
            (n, day(n), "A", "POS", ["Away", "Home"][n % 2]) for n in (1, 2, 3)
        ],
        blacklist_feed=[
            (1, day(1), "P8"),
            (2, day(2), "P1"),
            (3, day(2), "P9"),
            (4, day(3), "P1"),
        ],
        **make_single_client_tables(valid_to=day(0)),
    )
    deliveries = Dataset(spark, tmp_path).deliveries
    reports_dir = tmp_path / "reports"
    expected_warehouse = Warehouse(spark, tmp_path / "other")
    run_daily_cycle(
        expected_warehouse, deliveries.without([day(2)]), tmp_path / "exports", tmp_path
    )
    run_daily_cycle(warehouse, deliveries, reports_dir, tmp_path)

    before = warehouse.latest()
    path_args = [f"--tables={tmp_path}", f"--warehouse={warehouse.root}"]
    assert (
        cli.main(
            ["withdraw", *path_args, f"--reports={reports_dir}", f"--day={day(2)}"]
        )
        == cli.DONE
    )
    after = warehouse.latest()
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(expected_warehouse) | {
        "withdrawn_days": [str(day(2))]
    }
    assert after.partitions(tables.REPORT, [day(1)]) == before.partitions(
        tables.REPORT, [day(1)]
    )
    assert as_multiset(
        find_changed_keys(before, after).drop("table_name")
    ) == as_multiset(
        [("T002", 1, 1), ("T003", 1, 0), ("P1", 1, 1), ("P9", 1, 0), ("A", 3, 1)]
        + [(str(day(2)), 2, 0), (str(day(3)), 0, 2)]
    )
    assert {path.stem for path in reports_dir.glob("*.csv")} == {
        f"report_{day(n)}" for n in (1, 3)
    }

    assert not any(roll_back_deliveries(warehouse, deliveries, day(n)) for n in (2, 9))
    assert run_daily_cycle(warehouse, deliveries, reports_dir) == []
    assert (
        cli.main(["reconcile", *path_args, f"--findings={tmp_path / 'audit'}"])
        == cli.MISMATCH
    )
    assert warehouse.latest().number == after.number
    exceptions_df = Warehouse(spark, tmp_path / "audit").read(EXCEPTIONS)
    assert dict(exceptions_df.select("key_value", "status").collect()) == {
        **dict.fromkeys(["T001", "T002", "A"], "differs"),
        **dict.fromkeys(["T003", "P9"], "missing"),
    }


def test_compaction_preserves_rows_and_deletes_only_current_run_files(
    spark, warehouse, monkeypatch
):
    def append_rows(target_warehouse, day_number):
        df = make_df(
            spark,
            NOTES.schema,
            [(str(day_number), d) for d in (None, day(0), day(day_number))],
        )
        with target_warehouse.updating() as update:
            for table in (NOTES, LOG):
                update.append(table, df)
        return as_multiset(df)

    def fail_commit(_):
        raise OSError("disk full")

    expected_rows = (
        append_rows(Warehouse(spark, warehouse.root), 1)
        + append_rows(warehouse, 2)
        + append_rows(warehouse, 3)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Update, "commit", fail_commit)
        compact(warehouse, chosen=[NOTES, LOG])
    assert as_multiset(warehouse.read(NOTES)) == expected_rows

    unreferenced_dirs = compact(warehouse, chosen=[NOTES, LOG])
    assert (
        as_multiset(warehouse.read(NOTES))
        == as_multiset(warehouse.read(LOG))
        == expected_rows
    )
    assert [len(warehouse.read(table).inputFiles()) for table in (NOTES, LOG)] == [5, 1]
    assert len(unreferenced_dirs) == 3 and all(
        "/write=1-" in path for path in unreferenced_dirs
    )
    assert count_files(warehouse, NOTES) == 5 + 2

    assert compact(warehouse, chosen=[NOTES, LOG]) == unreferenced_dirs
    append_rows(warehouse, 4)
    compact(warehouse, target_bytes=1, chosen=[NOTES, LOG])
    assert warehouse.latest().number == 5


def test_rebuilds_warehouse_from_archive(spark, tmp_path):
    # The offices and their files are synthetic; the second day is incomplete.
    files = (
        make_delivery_files("north", 1)
        | make_delivery_files("_south", 1)
        | make_delivery_files("north", 2)
    )
    write_tables(tmp_path, landing_files=files.items(), **make_single_client_tables())
    summary_df = warehouse_rebuild_from_archive(spark, str(tmp_path))
    assert [row.asDict() for row in summary_df.collect()] == [
        {"run_day": day(1), "archived_files": 6, "files_left": 0, "new_transactions": 1}
        | {"total_amount": 5.5, "new_passports": 1, "new_versions": 1, "report_rows": 1}
    ]
