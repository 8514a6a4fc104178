"""Tests for the daily cycle: incremental runs, reruns, strict mode and late-arriving data."""

import csv
import io
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from fraudmart.cli import main
from fraudmart.dataset import Dataset
from fraudmart.plans.daily_cycle import run_daily_cycle
from fraudmart.plans.daily_load import loaded_days, run_daily_load
from fraudmart.plans.export import export_report, read_export
from fraudmart.plans.reporting import (
    reported_days,
    restate_report,
    stale_days,
    store_report,
)
from fraudmart.sources.feeds import Deliveries, Feed
from fraudmart.warehouse import tables
from fraudmart.warehouse.errors import (
    MissingFeed,
    OutOfOrderDelivery,
    DuplicateTransactionId,
)
from fraudmart.warehouse.store import State, Warehouse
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

ON_TIME = timestamp_at("10:00")
LATE = timestamp_at("11:00")
EARLY = timestamp_at("12:00", 2)
BEFORE_ALL = timestamp_at("13:00", 0)
SAME_ID_ON_BOTH_DAYS = [
    operation(n, timestamp_at("10:00", n), transaction_id="a") for n in (1, 2)
]


def make_two_day_deliveries(spark, folder, **overrides):
    """Build deliveries for a client with an expired contract, so every transaction is flagged."""
    defaults = {
        "transaction_feed": [
            operation(1, ON_TIME),
            operation(2, EARLY, batch_date=day(1)),
            operation(3, LATE, batch_date=day(2)),
            operation(4, BEFORE_ALL, batch_date=day(2)),
        ],
        "terminal_snapshots": [(1, day(1), "A"), (2, day(2), "B")],
        "blacklist_feed": [(1, day(1), "P8"), (2, day(2), "P9")],
    }
    write_tables(
        folder,
        **{**defaults, **overrides},
        **make_single_client_tables(valid_to=day(-9)),
    )
    return Dataset(spark, folder).deliveries


def read_reported_times(warehouse):
    return sorted(row.event_dt for row in warehouse.read(tables.REPORT).collect())


def test_late_rows_are_reported_only_after_restatement_or_rebuild(
    spark, warehouse, tmp_path
):
    deliveries = make_two_day_deliveries(spark, tmp_path)
    reports_dir = tmp_path / "reports"
    completed_days = run_daily_cycle(
        warehouse, deliveries, reports_dir, tmp_path, days_per_commit=1
    )
    assert completed_days == [day(1), day(2)]
    assert read_reported_times(warehouse) == [ON_TIME, EARLY]
    assert as_multiset(warehouse.read(tables.LOAD_LOG)) == as_multiset(
        [(day(1), 2, 0, 1, 1, 0, 1), (day(2), 2, 0, 2, 1, 1, 1)]
    )

    commit_number = warehouse.latest().number
    path_args = [f"--warehouse={warehouse.root}", f"--reports={reports_dir}"]
    assert main(["cycle", f"--tables={tmp_path}", *path_args]) == 0
    run_daily_load(warehouse, deliveries)
    assert warehouse.latest().number == commit_number

    day_2_report_files = warehouse.read(tables.REPORT, [day(2)]).inputFiles()
    with patch.object(State, "scan", side_effect=AssertionError("a table was read")):
        assert stale_days(warehouse.latest()) == [day(1)]
    corrections = restate_report(warehouse).select(
        "event_dt", "copies_before", "copies_after"
    )
    assert as_multiset(corrections) == as_multiset([(LATE, 0, 1)])
    assert warehouse.read(tables.REPORT, [day(2)]).inputFiles() == day_2_report_files
    assert restate_report(warehouse).isEmpty()

    assert (
        main(["rebuild", f"--warehouse={warehouse.root}", f"--last-day={day(1)}"]) == 0
    )
    assert read_reported_times(warehouse) == [BEFORE_ALL, ON_TIME, LATE, EARLY]
    assert read_export(spark, reports_dir, day(2)).count() == 2
    assert main(["export", f"--day={day(2)}", *path_args]) == 0
    assert read_export(spark, reports_dir, day(2)).count() == 4

    assert read_export(spark, reports_dir, day(1)).count() == 1
    day_2_export_files = read_export(spark, reports_dir, day(2)).inputFiles()
    run_daily_cycle(warehouse, deliveries, reports_dir)
    assert read_export(spark, reports_dir, day(1)).count() == 3
    assert read_export(spark, reports_dir, day(2)).inputFiles() == day_2_export_files


def test_single_pass_incremental_and_resumed_runs_produce_same_tables(
    spark, warehouse, tmp_path
):
    deliveries = make_two_day_deliveries(spark, tmp_path)
    reports_dir = tmp_path / "reports"
    single_pass, incremental = (
        Warehouse(spark, tmp_path / name) for name in ("unbroken", "daily")
    )
    run_daily_cycle(single_pass, deliveries, tmp_path / "one", tmp_path)
    run_daily_cycle(
        incremental, deliveries, tmp_path / "other", tmp_path, days_per_commit=1
    )
    assert (single_pass.latest().number, incremental.latest().number) == (2, 3)

    def fail_on_second_day(days, appended):
        if day(2) in days and not appended.accepted.isEmpty():
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_daily_cycle(
            warehouse, deliveries, reports_dir, tmp_path, audit=fail_on_second_day
        )
    assert list(reported_days(warehouse.latest())) == [day(1)]
    assert warehouse.read(tables.TRANSACTIONS).count() == 2
    assert {path.name for path in reports_dir.iterdir()} == {f"report_{day(1)}.csv"}
    assert as_multiset(spark.sql("SELECT terminal_id FROM v_terminals")) == as_multiset(
        [("A",)]
    )

    assert run_daily_cycle(
        Warehouse(spark, warehouse.root), deliveries, reports_dir
    ) == [day(2)]
    assert (
        snapshot_warehouse(warehouse)
        == snapshot_warehouse(single_pass)
        == snapshot_warehouse(incremental)
    )


def test_corrupt_delivery_fails_only_its_own_day(spark, warehouse, tmp_path):
    valid = make_two_day_deliveries(spark, tmp_path)
    corrupt_df = valid.blacklist.rows.selectExpr(
        "* EXCEPT (passport)",
        "if(passport = 'P9', raise_error('bad block'), passport) AS passport",
    )
    deliveries = Deliveries(
        valid.transactions, valid.terminals, Feed(corrupt_df, valid.dates)
    )
    with pytest.raises(PySparkException, match="bad block"):
        run_daily_load(warehouse, deliveries)
    assert loaded_days(warehouse.latest()) == [day(1)]


def test_store_report_overwrites_only_days_in_range_including_empty_ones(
    spark, warehouse, tmp_path
):
    make_two_day_deliveries(spark, tmp_path)
    existing_rows = [
        {"event_dt": timestamp_at("09:00", n), "report_dt": day(n)}
        for n in (1, 2, 3, 4)
    ]
    warehouse.replace(
        {tables.REPORT: make_df(spark, tables.REPORT.schema, existing_rows)}
    )
    with warehouse.updating() as update:
        store_report(update, Dataset(spark, tmp_path).rule_inputs(day(2), day(3)))
    assert read_reported_times(warehouse) == [
        timestamp_at("09:00", 1),
        EARLY,
        timestamp_at("09:00", 4),
    ]


@pytest.mark.parametrize(
    ("refusal", "changes"),
    [
        (MissingFeed, {"blacklist_feed": [(1, day(1), "P8")]}),
        (DuplicateTransactionId, {"transaction_feed": SAME_ID_ON_BOTH_DAYS}),
    ],
)
def test_strict_load_rejects_invalid_day_atomically(
    spark, warehouse, tmp_path, refusal, changes
):
    with pytest.raises(refusal):
        run_daily_load(
            warehouse, make_two_day_deliveries(spark, tmp_path, **changes), strict=True
        )
    assert loaded_days(warehouse.latest()) == [day(1)]
    assert warehouse.read(tables.BLACKLIST).count() == 1
    assert warehouse.read(tables.TERMINAL_HISTORY).count() == 1


def test_skipped_day_cannot_be_loaded_out_of_order(spark, warehouse, tmp_path):
    deliveries = make_two_day_deliveries(spark, tmp_path)
    run_daily_load(warehouse, deliveries.during([day(2)]))
    with pytest.raises(OutOfOrderDelivery):
        run_daily_load(warehouse, deliveries)


def test_late_arriving_snapshot_and_blacklist_are_backfilled(
    spark, warehouse, tmp_path
):
    deliveries = make_two_day_deliveries(spark, tmp_path)
    in_order = Warehouse(spark, tmp_path / "in order")
    run_daily_cycle(in_order, deliveries, tmp_path / "exports", tmp_path)
    second_day = deliveries.without([day(1)])
    partial_deliveries = Deliveries(
        deliveries.transactions, second_day.terminals, second_day.blacklist
    )
    for available_deliveries in (partial_deliveries, deliveries):
        run_daily_cycle(warehouse, available_deliveries, tmp_path / "reports", tmp_path)
    assert main(["compact", f"--warehouse={warehouse.root}"]) == 0
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(in_order)


def test_export_preserves_csv_dialect_and_overwrites_only_its_own_date(
    spark, warehouse, tmp_path
):
    def overwrite_report(*rows):
        warehouse.replace({tables.REPORT: make_df(spark, tables.REPORT.schema, rows)})

    def read_export_text(day_number):
        files = (tmp_path / f"report_{day(day_number)}.csv").glob("part-*")
        return b"".join(file.read_bytes() for file in files).decode()

    header = "event_dt,passport,fio,phone,event_type,report_dt\r\n"
    overwrite_report(
        (timestamp_at("10:00"), "withdrawn", "two\nlines", "c\r\nd\r", "rule", day(1))
    )
    for day_number in (0, 3):
        export_report(warehouse.latest(), tmp_path, day(day_number))
    record = [
        "2024-03-08 10:00:00",
        "withdrawn",
        "two\nlines",
        "c\r\nd\r",
        "rule",
        "2024-03-08",
    ]
    assert list(read_export(spark, tmp_path, day(3)).first()) == record
    assert list(csv.reader(io.StringIO(read_export_text(3), newline="")))[1:] == [
        record
    ]

    overwrite_report(
        (timestamp_at("02:30:00.5", 3), "", ' И"да, мл. ', None, "a\\b", day(3))
    )
    export_report(warehouse.latest(), tmp_path, day(3))
    assert read_export_text(0) == header
    assert (
        read_export_text(3)
        == header + '2024-03-10 02:30:00,," И""да, мл. ",,a\\b,2024-03-10\r\n'
    )
