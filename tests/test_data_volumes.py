"""Tests for the jobs' shuffle, memory and I/O usage. All card numbers and people are synthetic."""

import pytest

from fraudmart import schemas
from fraudmart.functions.measures import DECLINED
from fraudmart.paths import SharedPath
from fraudmart.plans.daily_load import run_daily_load
from fraudmart.plans.export import export_days, read_export
from fraudmart.plans.rollback import find_changed_keys
from fraudmart.rules import cities, documents, probing
from fraudmart.sources.contents import read_contents
from fraudmart.sources.feeds import Deliveries, Feed
from fraudmart.sources.landing import LandingArea
from fraudmart.streaming.inbox import Inbox
from fraudmart.warehouse import tables
from fraudmart.warehouse.store import Warehouse
from fraudmart.warehouse.terminals import (
    build_terminal_history,
    find_rejected_terminals,
)
from fraudmart.warehouse.transactions import (
    append_transactions,
    deduplicate_transactions,
    deduplicate_transactions_low_shuffle,
    with_transaction_day,
)
from tests.support.costs import costs
from tests.support.tables import as_multiset, day, make_df

ROWS = 20_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_wide_feed(session, **overrides):
    """Build a transaction feed whose card numbers alone take over 60 bytes per row in a shuffle."""
    columns = {
        "row_id": "id",
        "batch_date": f"DATE '{day(1)}'",
        "transaction_id": "string(id)",
        "transaction_date": f"TIMESTAMP_NTZ '{day(1)} 00:00:00' + id * INTERVAL 1 SECOND",
        "amount": "CAST(100 AS DECIMAL(18,2))",
        "card_num": "sha2(string(id), 256)",
        "oper_type": "'PAYMENT'",
        "oper_result": "'SUCCESS'",
        "terminal": "'A'",
    } | overrides
    df = session.range(ROWS, numPartitions=2)
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in columns.items()))


def test_only_transactions_on_blocked_cards_are_shuffled(session):
    cardholders = session.range(300).selectExpr(
        "sha2(string(id), 256) AS card_num",
        *(f"string(id) AS {name}" for name in ("passport_num", "fio", "phone")),
        *(f"date(NULL) AS {name}" for name in ("passport_valid_to", "first_seen_dt")),
        f"DATE '{day(1)}' + int(id % 2) AS account_valid_to",
    )
    with costs(session) as metrics:
        hits = as_multiset(
            documents.find_invalid_document_hits(
                with_transaction_day(make_wide_feed(session)), cardholders
            )
        )
    assert sorted(int(row[1]) for row in hits.elements()) == list(range(0, 300, 2))
    assert metrics["shuffled_rows"] < ROWS / 10


def test_prefilter_keeps_full_day_for_multi_city_clients_and_few_other_rows(session):
    feed = make_wide_feed(session, terminal="if(id % 1000 = 0, 'B', 'A')")
    cardholders = feed.selectExpr("card_num", "string(row_id DIV 4) AS client_id")
    snapshots = [(1, day(1), "A", "POS", "Home"), (2, day(1), "B", "POS", "Away")]
    history = build_terminal_history(
        Feed.of(make_df(session, schemas.TERMINAL_FEED, snapshots))
    )
    candidates = cities.prefilter_multi_city_transactions(
        with_transaction_day(feed), cardholders, history
    )
    candidate_ids = {row.row_id for row in candidates.collect()}
    assert (
        candidate_ids >= {n for n in range(ROWS) if n % 1000 < 4}
        and len(candidate_ids) < ROWS / 50
    )


def test_rewritten_but_unchanged_transactions_are_compared_without_a_shuffle(
    session, tmp_path
):
    def commit_transactions(**overrides):
        warehouse.replace(
            {
                tables.TRANSACTIONS: with_transaction_day(
                    make_wide_feed(session, **overrides)
                )
            }
        )
        return warehouse.latest()

    warehouse = Warehouse(session, tmp_path)
    before = commit_transactions(oper_type="if(id = 3, NULL, 'A')", oper_result="'A'")
    after = commit_transactions(
        oper_type="if(id = 2, 'B', 'A')",
        oper_result="if(id = 3, NULL, 'A')",
        transaction_id="if(id = 1, 'new', string(id))",
    )
    with costs(session) as metrics:
        changes = as_multiset(find_changed_keys(before, after).drop("table_name"))
    assert changes == as_multiset(
        [("1", 1, 0), ("new", 0, 1), ("2", 1, 1), ("3", 1, 1)]
    )
    assert metrics["shuffled_rows"] < ROWS / 2


def test_small_files_are_batched_into_tasks_and_archived_on_executors(
    spark, tmp_path, monkeypatch
):
    file_count = max(60 * spark.sparkContext.defaultParallelism, 200)
    names = [f"office {n}/transactions_08032024.txt" for n in range(file_count)]
    header = ";".join(schemas.column_names(schemas.TRANSACTION))
    landing_area = LandingArea(spark, tmp_path / "landing")
    archive_dir = tmp_path / "arch ive"
    landing_area.unpack(
        make_df(
            spark, schemas.LANDING_FILES, [(name, header.encode()) for name in names]
        )
    )
    with costs(spark) as metrics:
        files = landing_area.feed_files()
        assert read_contents(landing_area, files).unreadable.isEmpty()
    assert metrics["tasks"] < file_count

    existing_backup = archive_dir / f"{names[0]}.backup"
    SharedPath(spark, existing_backup).create_text("older")
    monkeypatch.delattr(SharedPath, "move_to")
    for _ in range(2):
        landing_area.archive(files, archive_dir)
    assert not landing_area.feed_files()
    assert {(archive_dir / f"{name}.backup").read_text() for name in names} == {header}
    assert SharedPath(spark, existing_backup).read_text() == header
    assert [path.read_text() for path in archive_dir.glob("*/trans*.backup.*")] == [
        "older"
    ]


def test_load_shuffles_only_ids_and_duplicate_rows(session, tmp_path):
    feed = make_wide_feed(
        session, transaction_id=f"if(id = 500, NULL, string(id % {ROWS - 100}))"
    )
    with costs(session) as metrics:
        accepted, rejected = append_transactions(
            Warehouse(session, tmp_path).begin(), feed
        )
    assert as_multiset(accepted.select("row_id")) == as_multiset(
        (n,) for n in range(ROWS - 100) if n != 500
    )
    assert as_multiset(rejected.select("reason")) == {
        ("repeat_in_batch",): 100,
        ("null_id",): 1,
    }
    assert metrics["shuffled_bytes"] < 30 * ROWS


def test_single_delivery_is_read_from_source_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source = make_wide_feed(spark).mapInArrow(count_rows, make_wide_feed(spark).schema)
    empty_feeds = (
        Feed(make_df(spark, s, []), [])
        for s in (schemas.TERMINAL_FEED, schemas.BLACKLIST_FEED)
    )
    run_daily_load(warehouse, Deliveries(Feed(source, [day(1)]), *empty_feeds))
    assert rows_read.value == warehouse.read(tables.TRANSACTIONS).count() == ROWS


def test_cumulative_exports_do_not_buffer_rows_in_memory(spark, warehouse, tmp_path):
    report = make_wide_feed(spark).selectExpr(
        "transaction_date AS event_dt",
        *(f"card_num AS {name}" for name in ("passport", "fio", "phone", "event_type")),
        "batch_date + int(row_id % 4) AS report_dt",
    )
    warehouse.replace({tables.REPORT: report})
    with costs(spark) as metrics:
        export_days(
            warehouse.latest(), tmp_path / "reports", [day(n) for n in range(5)]
        )
    for n in range(5):
        assert read_export(spark, tmp_path / "reports", day(n)).count() == n * ROWS / 4
    assert metrics["memory_bytes"] < 100 * ROWS


def test_deliveries_and_tables_are_smaller_on_disk_than_raw_text(
    spark, warehouse, tmp_path
):
    Inbox(spark, tmp_path / "inbox", schemas.TRANSACTION_FEED).publish(
        make_wide_feed(spark)
    )
    warehouse.replace(
        {tables.TRANSACTIONS: with_transaction_day(make_wide_feed(spark))}
    )
    for folder in (SharedPath(spark, tmp_path / "inbox"), warehouse.root):
        assert 0 < sum(folder.data_file_sizes()) < 55 * ROWS


def test_probing_rule_excludes_card_numbers_from_full_day_sort(session):
    declined_literal = DECLINED.partition("=")[2]
    feed = make_wide_feed(
        session,
        transaction_id="nullif(string(id), '2')",
        oper_result=f"if(id % 80 < 2, {declined_literal}, 'SUCCESS')",
        amount="100 - id % 80",
    )
    with costs(session) as metrics:
        chains = probing.find_probing_chains(with_transaction_day(feed))
        hits = as_multiset(chains.select("transaction_id", "card_num"))
    assert hits == as_multiset(
        feed.filter("row_id % 80 = 2").select("transaction_id", "card_num")
    )
    assert metrics["shuffled_bytes"] < 60 * ROWS


def test_terminal_validation_shuffles_full_rows_only_for_invalid_records(session):
    snapshots = make_wide_feed(session).selectExpr(
        "row_id",
        "batch_date",
        f"if(row_id = 500, NULL, string(row_id % {ROWS - 1})) AS terminal_id",
        "card_num AS terminal_address",
    )
    with costs(session) as metrics:
        rejected = {
            row.row_id: row.reason
            for row in find_rejected_terminals(snapshots).collect()
        }
    assert rejected == {500: "null_id", ROWS - 1: "repeat_in_batch"}
    assert metrics["shuffled_bytes"] < 30 * ROWS


def test_deduplicates_without_shuffling_rows_with_unique_ids(session):
    feed = make_wide_feed(
        session, transaction_id=f"if(id = 500, NULL, string(id % {ROWS - 100}))"
    )
    feed = feed.union(feed.filter("row_id = 700"))
    with costs(session) as metrics:
        deduplicated = as_multiset(deduplicate_transactions_low_shuffle(feed))
    assert deduplicated == as_multiset(deduplicate_transactions(feed))
    assert metrics["shuffled_bytes"] < 30 * ROWS
