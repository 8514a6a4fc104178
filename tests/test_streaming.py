"""Tests for streaming jobs: state across restarts, state eviction and crash recovery."""

import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from fraudmart import schemas
from fraudmart.dataset import Dataset
from fraudmart.plans.daily_cycle import run_daily_cycle
from fraudmart.plans.export import read_export
from fraudmart.sources.landing import LandingArea
from fraudmart.streaming import activity, alerts, ingest, loads
from fraudmart.streaming.inbox import Inbox
from fraudmart.streaming.queries import stream_ingest_once
from fraudmart.streaming.sink import WarehouseSink
from fraudmart.warehouse import tables
from fraudmart.warehouse.bootstrap import initialize_warehouse
from fraudmart.warehouse.store import Warehouse
from tests.support.files import HEADER, list_files, write_files, parse_transaction_lines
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


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Provide a helper that publishes rows, runs a job and returns the warehouse state."""
    inbox = Inbox(spark, tmp_path / "inbox", schemas.TRANSACTION_FEED)

    def publish_and_run(start_query, *rows):
        if rows:
            inbox.publish(make_df(spark, schemas.TRANSACTION_FEED, rows))
        start_query(inbox.stream(), WarehouseSink(warehouse)).awaitTermination()
        return warehouse.latest()

    return publish_and_run


def make_decline(row_id, timestamp, **overrides):
    return operation(row_id, timestamp, oper_result="REJECT", **overrides)


def test_batch_replay_after_crash_is_idempotent(deliver):
    def append_batch(update, batch_df):
        update.append(tables.STAGED_TRANSACTIONS, batch_df)

    def simulate_crash(_):
        raise RuntimeError("lost power")

    with pytest.raises(StreamingQueryException, match="lost power"):
        deliver(
            lambda stream, sink: sink.start(
                "copy", stream, append_batch, after_commit=simulate_crash
            ),
            operation(1, timestamp_at("10:00")),
        )
    state = deliver(
        lambda stream, sink: sink.start("copy", stream, append_batch),
        operation(2, timestamp_at("10:00", 2)),
    )
    assert as_multiset(
        state.read(tables.STAGED_TRANSACTIONS).select("row_id")
    ) == as_multiset([(1,), (2,)])


def test_probing_chain_spans_midnight_and_idle_cards_are_evicted(deliver):
    state = deliver(
        alerts.start_probing_alerts,
        make_decline(1, timestamp_at("23:40"), amount=300),
        make_decline(2, timestamp_at("23:59"), amount=200),
        make_decline(3, timestamp_at("23:39:59"), card_num="idle"),
    )
    assert as_multiset(
        state.read(alerts.OPEN_CHAINS).select("card_num")
    ) == as_multiset([("X",), ("X",)])
    state = deliver(alerts.start_probing_alerts, operation(4, timestamp_at("00:00", 2)))
    assert as_multiset(state.read(alerts.PROBING_ALERTS)) == as_multiset(
        [("X", "T004", timestamp_at("00:00", 2), timestamp_at("23:40"), 300, 100)]
    )
    assert state.read(alerts.OPEN_CHAINS).isEmpty()


def test_state_retains_last_two_cities_per_client_for_one_hour(
    spark, deliver, tmp_path
):
    snapshot = [
        (n, day(1), name, "POS", f"City {name}") for n, name in enumerate("ABC")
    ]
    dataset = Dataset(
        spark,
        write_tables(
            tmp_path, terminal_snapshots=snapshot, **make_single_client_tables()
        ),
    )

    def start_query(stream, sink):
        return alerts.start_city_alerts(
            stream, sink, dataset.master, lambda: dataset.terminal_history
        )

    evening_rows = [
        operation(n, timestamp_at(f"23:{n}0"), terminal=name)
        for n, name in enumerate("CBAA")
    ]
    assert deliver(start_query, *evening_rows).read(alerts.RECENT_VISITS).count() == 2
    state = deliver(start_query, operation(9, timestamp_at("00:10", 2)))
    assert as_multiset(
        state.read(alerts.CITY_ALERTS).select("event_dt", "previous_time")
    ) == as_multiset(
        [(timestamp_at("23:10"), timestamp_at("23:00"))]
        + [
            (timestamp, timestamp_at("23:10"))
            for timestamp in (
                timestamp_at("23:20"),
                timestamp_at("23:30"),
                timestamp_at("00:10", 2),
            )
        ]
    )
    assert state.read(alerts.RECENT_VISITS).isEmpty()


def test_alert_for_window_spanning_midnight_can_be_retracted(deliver):
    def get_alert_window_starts(state):
        return sorted(
            row.window_start for row in state.read(activity.DECLINE_ALERTS).collect()
        )

    declines = [make_decline(n, timestamp_at("23:55")) for n in range(3)]
    declines += [make_decline(7, timestamp_at("23:29")), {**declines[0], "row_id": 8}]
    state = deliver(activity.start_decline_alerts, *declines)
    assert get_alert_window_starts(state) == [
        timestamp_at("23:40"),
        timestamp_at("23:50"),
    ]
    assert as_multiset(state.read(activity.RECENT_WINDOW_STEPS)) == as_multiset(
        [("A", timestamp_at("23:50"), 3, 3, 300)]
    )
    successes = [operation(n, timestamp_at("00:05", 2)) for n in range(3, 7)]
    assert get_alert_window_starts(
        deliver(activity.start_decline_alerts, *successes)
    ) == [timestamp_at("23:40")]


def test_open_session_is_visible_and_extended_by_next_batch(deliver):
    def collect_sessions(state):
        return as_multiset(
            activity.card_sessions(state).select("started_at", "ended_at", "row_count")
        )

    evening_rows = [operation(n, timestamp_at(f"23:{2 * n}0")) for n in range(3)]
    duplicate_row = {**evening_rows[0], "row_id": 3}
    state = deliver(activity.start_sessions, *evening_rows, duplicate_row)
    assert collect_sessions(state) == as_multiset(
        [(timestamp_at("23:00"), timestamp_at("23:40"), 3)]
    )
    state = deliver(
        activity.start_sessions,
        operation(4, timestamp_at("00:00", 2)),
        operation(5, timestamp_at("00:20:01", 2)),
    )
    assert collect_sessions(state) == as_multiset(
        [(timestamp_at("23:00"), timestamp_at("00:00", 2), 4)]
    )
    assert state.read(activity.OPEN_SESSIONS).isEmpty()


def test_running_ingest_archives_only_loaded_files(spark, warehouse, tmp_path):
    # The files and their defects are synthetic.
    invalid_files = {
        "b/transactions_08032024.txt": b"no header",
        "b/transactions_31022024.txt": b"x",
    }
    valid_files = {"a/transactions_08032024.txt": HEADER.encode()}
    landing_area = LandingArea(
        spark, write_files(tmp_path / "landing", invalid_files | valid_files)
    )
    query = ingest.start_ingest(
        landing_area, tmp_path / "kept", WarehouseSink(warehouse, every="1 second")
    )
    try:
        deadline = time.monotonic() + 300
        while (
            query.isActive
            and not list_files(tmp_path / "kept")
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    assert list_files(tmp_path / "landing") == set(invalid_files)
    assert list_files(tmp_path / "kept") == {"a/transactions_08032024.txt.backup"}
    assert as_multiset(ingest.build_ingest_log(warehouse.latest())) == as_multiset(
        [(*valid_files, day(1), 0, 0, 0, "kept/a/transactions_08032024.txt.backup")]
    )
    assert warehouse.read(tables.UNREADABLE_FILES).first().problem == "missing_column"


def test_resent_hidden_and_previously_archived_files_are_loaded_once(
    spark, warehouse, tmp_path
):
    # The files and their defects are synthetic.
    name = "transactions_08032024.txt"
    content = f"{HEADER}\n1;;5;X;;;A".encode()
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "archive"

    def run_ingest(files):
        landing_area = LandingArea(spark, write_files(landing_dir, files))
        ingest.start_ingest(
            landing_area, archive_dir, WarehouseSink(warehouse), 2
        ).awaitTermination()
        return as_multiset(
            ingest.build_ingest_log(warehouse.latest()).select(
                "file_path", "loaded_rows"
            )
        )

    write_files(archive_dir, {f"c/{name}.backup": b"older"})
    initial_files = {
        f"a/{name}": b"no header",
        f"_b/{name}": content,
        f"c/{name}": content,
    }
    assert run_ingest(initial_files) == as_multiset(
        [(f"_b/{name}", 1), (f"c/{name}", 1)]
    )
    assert (
        run_ingest({f"a/{name}": content})
        == run_ingest({})
        == as_multiset((path, 1) for path in initial_files)
    )
    assert warehouse.read(tables.UNREADABLE_FILES).count() == 1
    assert not list_files(landing_dir)
    assert all(
        (archive_dir / f"{path}.backup").read_bytes() == content
        for path in initial_files
    )
    assert [path.read_bytes() for path in archive_dir.glob("c/*.backup.*")] == [
        b"older"
    ]


def test_streaming_matches_batch_when_feeds_lag_or_skip_a_day(
    spark, warehouse, deliver, tmp_path
):
    rows = [
        operation(1, timestamp_at("10:00")),
        operation(2, timestamp_at("10:30"), terminal="B"),
    ]
    rows += [
        operation(3, timestamp_at("10:00", 2)),
        operation(4, timestamp_at("10:30", 2), terminal="B"),
    ]
    terminal_rows = [(1, day(1), "A", "POS", "Here"), (2, day(1), "B", "POS", "There")]
    write_tables(
        tmp_path,
        transaction_feed=rows,
        terminal_snapshots=[*terminal_rows, (3, day(2), "A", "POS", "Here")],
        blacklist_feed=[(1, day(1), "P1")],
        **make_single_client_tables(),
    )
    dataset = Dataset(spark, tmp_path)
    batch_warehouse = Warehouse(spark, tmp_path / "batch")
    run_daily_cycle(batch_warehouse, dataset.deliveries, tmp_path / "exports", tmp_path)

    def make_report_job(last_feed_day):
        deliveries = dataset.deliveries.during([day(0), day(last_feed_day)])
        feed_readers = (
            lambda: deliveries.terminals.rows,
            lambda: deliveries.blacklist.rows,
        )
        return lambda stream, sink: loads.start_daily_report(
            stream, sink, *feed_readers, tmp_path
        )

    initialize_warehouse(warehouse, tmp_path)
    assert deliver(make_report_job(0), *rows[:2]).read(tables.REPORT).isEmpty()
    assert deliver(make_report_job(1), *rows[2:]).read(tables.REPORT).count() == 8
    deliver(make_report_job(2))
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(batch_warehouse) | {
        "stream_batches": {"daily_report": 1}
    }
    assert read_export(spark, tmp_path, day(2)).count() == 6


def test_ingest_totals_match_reference_parser(spark, sample_tables):
    valid_rows, rejected_rows = parse_transaction_lines(sample_tables)
    rejected_counts = Counter(row[0] for row in rejected_rows)
    assert as_multiset(stream_ingest_once(spark, str(sample_tables))) == as_multiset(
        (path, batch_date, row_count, rejected_counts[path])
        + (
            sum(row[5] or 0 for row in valid_rows if row[0] == path),
            f"archive/{path}.backup",
        )
        for (path, batch_date), row_count in Counter(
            (row[0], row[2]) for row in valid_rows
        ).items()
    )
