"""Tests for warehouse storage and merges under failures, replays and out-of-order batches."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from fraudmart import schemas
from fraudmart.scratch import materialize, scratch_scope
from fraudmart.sources.feeds import Feed
from fraudmart.warehouse import tables
from fraudmart.warehouse.blacklist import upsert_blacklist
from fraudmart.warehouse.bootstrap import register_views, initialize_warehouse
from fraudmart.warehouse.clients import upsert_clients
from fraudmart.warehouse.errors import (
    MissingMasterData,
    OutOfOrderDelivery,
    DuplicateTransactionId,
)
from fraudmart.warehouse.store import Warehouse
from fraudmart.warehouse.terminals import merge_terminals
from fraudmart.warehouse.transactions import (
    append_transactions,
    read_duplicate_candidates,
)
from tests.support.tables import (
    timestamp_at,
    as_multiset,
    day,
    make_df,
    make_single_client_tables,
    operation,
    write_tables,
)

NOTES = tables.Table("notes", "note string, day date", day_column="day")


def commit(warehouse, update_fn, *args, **kwargs):
    with warehouse.updating() as update:
        update_fn(update, *args, **kwargs)


def test_writes_are_invisible_until_committed_and_old_versions_stay_readable(
    spark, warehouse
):
    warehouse.replace({NOTES: make_df(spark, NOTES.schema, [("old", day(1))])})
    before = warehouse.latest()
    update = warehouse.begin()
    update.replace(NOTES, make_df(spark, NOTES.schema, [("new", None)]))
    assert as_multiset(warehouse.read(NOTES)) == as_multiset([("old", day(1))])
    update.commit()
    assert as_multiset(warehouse.read(NOTES)) == as_multiset([("new", None)])
    assert as_multiset(before.read(NOTES)) == as_multiset([("old", day(1))])
    assert len(warehouse.latest().unused_folders()) == 1


def test_replace_days_can_empty_a_partition_and_preserves_others(spark, warehouse):
    warehouse.replace(
        {NOTES: make_df(spark, NOTES.schema, [("old", day(n)) for n in (1, 2, 3)])}
    )
    with warehouse.updating() as update:
        update.replace_days(
            NOTES, make_df(spark, NOTES.schema, [("new", day(1))]), [day(1), day(2)]
        )
    assert as_multiset(warehouse.read(NOTES)) == as_multiset(
        [("new", day(1)), ("old", day(3))]
    )
    assert len(warehouse.read(NOTES, [day(3)]).inputFiles()) == 1


def test_partition_filter_on_unpartitioned_table_raises(warehouse):
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.read(tables.BLACKLIST, [day(1)])


def test_second_concurrent_commit_is_rejected(warehouse):
    first_update = warehouse.begin()
    second_update = warehouse.begin()
    first_update.commit()
    with pytest.raises(FileExistsError):
        second_update.commit()
    assert warehouse.latest().number == 1


def test_new_warehouse_instance_finds_latest_commit(spark, warehouse):
    for version in range(1, 20):
        warehouse.begin().commit()
        assert Warehouse(spark, warehouse.root).latest().number == version


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert inner_path.exists()
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_initialization_reports_missing_master_data_and_preserves_existing_tables(
    spark, warehouse, tmp_path
):
    with pytest.raises(MissingMasterData, match="bank_cards"):
        initialize_warehouse(warehouse, tmp_path)
    initialize_warehouse(
        warehouse, write_tables(tmp_path / "first", **make_single_client_tables())
    )
    snapshot_df = make_df(
        spark, schemas.TERMINAL_FEED, [(1, day(1), "A"), (2, day(2), "B")]
    )
    commit(warehouse, merge_terminals, Feed.of(snapshot_df))
    initialize_warehouse(warehouse, write_tables(tmp_path / "empty"))
    register_views(warehouse.latest())
    assert as_multiset(spark.sql("SELECT client_id FROM bank_clients")) == as_multiset(
        [("VIP-1",)]
    )
    assert as_multiset(spark.sql("SELECT terminal_id FROM v_terminals")) == as_multiset(
        [("B",)]
    )


def test_terminal_view_reflects_commits_and_closed_versions_are_not_rewritten(
    spark, warehouse, tmp_path
):
    initialize_warehouse(warehouse, write_tables(tmp_path))
    reader_session = spark.newSession()
    register_views(Warehouse(reader_session, warehouse.root).latest())
    assert reader_session.table("v_terminals").isEmpty()

    feed = Feed.of(
        make_df(spark, schemas.TERMINAL_FEED, [(n, day(n), f"T{n}") for n in (1, 2, 3)])
    )
    commit(warehouse, merge_terminals, feed.before_latest())
    closed_version_files = warehouse.read(
        tables.TERMINAL_HISTORY, [day(1)]
    ).inputFiles()
    merge_terminals(update := warehouse.begin(), feed.latest())
    assert as_multiset(reader_session.table("v_terminals")) == as_multiset(
        [("T2", None, None, None)]
    )
    update.commit()
    assert as_multiset(reader_session.table("v_terminals")) == as_multiset(
        [("T3", None, None, None)]
    )
    assert (
        closed_version_files
        and warehouse.read(tables.TERMINAL_HISTORY, [day(1)]).inputFiles()
        == closed_version_files
    )


def test_duplicate_candidates_are_filtered_before_shuffle(spark, warehouse, capsys):
    def make_batch(row_ids, timestamp):
        return make_df(
            spark, schemas.TRANSACTION_FEED, [operation(n, timestamp) for n in row_ids]
        )

    commit(
        warehouse,
        append_transactions,
        make_batch(range(0, 6000, 2), timestamp_at("10:00", -400)),
    )
    candidates_df, _ = read_duplicate_candidates(
        warehouse.latest(),
        make_batch([500, *range(1, 6000, 20)], timestamp_at("10:00")),
    )
    candidate_ids = {row.transaction_id for row in candidates_df.collect()}
    assert "T500" in candidate_ids and len(candidate_ids) < 15
    candidates_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning(transaction_id" not in plan


def test_duplicates_are_quarantined_once_and_never_overwrite_existing_rows(
    spark, warehouse
):
    def make_batch(*rows):
        return make_df(spark, schemas.TRANSACTION_FEED, rows)

    second_day_df = make_batch(
        operation(5, timestamp_at("10:00", 2), transaction_id="a"),
        operation(6, timestamp_at("10:00", 2), transaction_id="a"),
        operation(7, timestamp_at("10:00", 2), transaction_id=None),
    )
    first_day_df = make_batch(
        operation(1, timestamp_at("10:00"), transaction_id="a"),
        operation(2, timestamp_at("10:00")),
    )
    commit(warehouse, append_transactions, second_day_df)
    with pytest.raises(DuplicateTransactionId, match="'a'"):
        commit(warehouse, append_transactions, first_day_df, strict=True)
    assert warehouse.read(tables.TRANSACTIONS).count() == 1

    commit(warehouse, append_transactions, first_day_df.union(second_day_df))
    assert as_multiset(
        warehouse.read(tables.TRANSACTIONS).select("row_id")
    ) == as_multiset([(5,), (2,)])
    assert as_multiset(
        warehouse.read(tables.REJECTED_TRANSACTIONS).select("row_id", "reason")
    ) == as_multiset([(1, "already_loaded"), (6, "repeat_in_batch"), (7, "null_id")])


def test_blacklist_upsert_handles_late_batches_replays_and_failures(spark, warehouse):
    newer_df = make_df(spark, schemas.BLACKLIST_FEED, [(1, day(5), "P1", None)])
    older_df = make_df(
        spark, schemas.BLACKLIST_FEED, [(2, day(1), "P1", day(1)), (3, day(1), None)]
    )
    for batch_df in (newer_df, older_df, newer_df):
        commit(warehouse, upsert_blacklist, batch_df)
    with pytest.raises(PySparkException):
        commit(
            warehouse,
            upsert_blacklist,
            newer_df.filter("assert_true(row_id < 0) IS NULL"),
        )
    assert as_multiset(warehouse.read(tables.BLACKLIST)) == as_multiset(
        [("P1", None, day(1), day(5), 1)]
    )


def test_latest_snapshot_replay_is_idempotent_and_older_snapshot_is_rejected(
    spark, warehouse
):
    rows = [
        (1, day(1), "A", "POS"),
        (3, day(2), "A", "POS"),
        (2, day(2), "A", "ATM"),
        (4, day(2)),
    ]
    feed = Feed.of(make_df(spark, schemas.TERMINAL_FEED, rows))
    commit(warehouse, merge_terminals, feed)
    folders_before = warehouse.latest().folders
    commit(warehouse, merge_terminals, feed.latest())
    with pytest.raises(OutOfOrderDelivery):
        commit(warehouse, merge_terminals, feed.before_latest())
    assert warehouse.latest().folders == folders_before
    assert as_multiset(
        warehouse.read(tables.REJECTED_TERMINALS).select("row_id", "reason")
    ) == as_multiset([(3, "repeat_in_batch"), (4, "null_id")])


def test_client_upsert_applies_only_newer_changes(spark, warehouse):
    old_row = {"client_id": "1", "phone": "old", "create_dt": day(1)}
    new_row = {
        "client_id": "1",
        "phone": None,
        "create_dt": day(2),
        "update_dt": day(3),
    }
    for row in (old_row, new_row, old_row):
        commit(warehouse, upsert_clients, make_df(spark, schemas.CLIENTS, [row]))
    clients_df = warehouse.read(tables.CLIENT_DIMENSION).select(
        "phone", "create_dt", "update_dt"
    )
    assert as_multiset(clients_df) == as_multiset([(None, day(1), day(3))])
