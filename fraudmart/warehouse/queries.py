"""Queries that build each warehouse table independently from a folder of raw tables."""

from datetime import datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fraudmart.dataset import Dataset, get_latest_day, create_temp_warehouse
from fraudmart.operators import history
from fraudmart.sources.feeds import Feed
from fraudmart.warehouse import tables
from fraudmart.warehouse.blacklist import upsert_blacklist
from fraudmart.warehouse.bootstrap import (
    LOADED_TABLES,
    MASTER_TABLES,
    register_views,
    initialize_warehouse,
)
from fraudmart.warehouse.clients import upsert_clients
from fraudmart.warehouse.terminals import (
    TERMINALS,
    current_terminals,
    build_terminal_history,
    merge_terminals,
)
from fraudmart.warehouse.transactions import append_transactions


def warehouse_bootstrap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize a warehouse twice and return each table's row and distinct key counts."""
    warehouse = create_temp_warehouse(spark)
    initialize_warehouse(warehouse, sf_dir)
    initialize_warehouse(warehouse, sf_dir)
    state = warehouse.latest()
    register_views(state)
    table_counts = (
        state.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {table.columns[0]}) AS distinct_keys",
        )
        for table in MASTER_TABLES + LOADED_TABLES
    )
    return reduce(DataFrame.unionByName, table_counts)


def transaction_fact_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table after appending the earlier batches, then the latest batch twice."""
    feed = Feed.of(Dataset(spark, sf_dir).transaction_feed)
    warehouse = create_temp_warehouse(spark)
    for batch in (feed.before_latest(), feed.latest(), feed.latest()):
        with warehouse.updating() as update:
            append_transactions(update, batch.rows)
    return warehouse.read(tables.TRANSACTIONS).drop("row_id")


def blacklist_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the blacklist after upserting the earlier batches, then the latest batch."""
    feed = Feed.of(Dataset(spark, sf_dir).blacklist_feed)
    warehouse = create_temp_warehouse(spark)
    for batch in (feed.before_latest(), feed.latest()):
        with warehouse.updating() as update:
            upsert_blacklist(update, batch.rows)
    return warehouse.read(tables.BLACKLIST).select(
        "passport_num", "entry_dt", "first_seen_dt"
    )


def client_dimension_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the client dimension after upserting the never-updated rows, then the updated ones."""
    clients_df = Dataset(spark, sf_dir).master.clients
    warehouse = create_temp_warehouse(spark)
    for batch_df in (
        clients_df.filter("update_dt IS NULL"),
        clients_df.filter("update_dt IS NOT NULL"),
    ):
        with warehouse.updating() as update:
            upsert_clients(update, batch_df)
    return warehouse.read(tables.CLIENT_DIMENSION)


def terminal_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 2 history table built from all terminal snapshots."""
    warehouse = create_temp_warehouse(spark)
    with warehouse.updating() as update:
        merge_terminals(update, Feed.of(Dataset(spark, sf_dir).terminal_snapshots))
    return history.with_text_bounds(warehouse.read(tables.TERMINAL_HISTORY))


def terminal_history_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the versions closed or opened by merging the latest snapshot into the history."""
    feed = Feed.of(Dataset(spark, sf_dir).terminal_snapshots)
    warehouse = create_temp_warehouse(spark)
    for snapshots in (feed.before_latest(), feed.latest()):
        with warehouse.updating() as update:
            merge_terminals(update, snapshots)
    history_df = warehouse.read(tables.TERMINAL_HISTORY)
    changed_df = history.get_changed_versions(
        TERMINALS, history_df, get_latest_day(feed.rows)
    )
    return history.with_text_bounds(changed_df)


def terminal_history_null_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the terminal history in which a change to or from null also opens a version."""
    snapshots = Feed.of(Dataset(spark, sf_dir).terminal_snapshots)
    return history.with_text_bounds(build_terminal_history(snapshots, null_safe=True))


def terminal_snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each snapshot's new, changed and deleted terminals, with their old and new values."""
    return history.build_change_log(
        TERMINALS, Dataset(spark, sf_dir).terminal_history
    ).selectExpr(
        "batch_date",
        "terminal_id",
        "change_type",
        *(
            f"before.terminal_{field} AS old_{field}"
            for field in ("type", "city", "address")
        ),
        *(
            f"after.terminal_{field} AS new_{field}"
            for field in ("type", "city", "address")
        ),
    )


def terminals_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current terminals as of the latest snapshot, matching the ``v_terminals`` view."""
    return current_terminals(Dataset(spark, sf_dir).terminal_history)


def terminals_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the terminals as of noon on the latest snapshot date, and as of a week earlier."""
    dataset = Dataset(spark, sf_dir)
    noon = datetime.combine(get_latest_day(dataset.terminal_snapshots), time(12))
    return history.get_versions_as_of(
        dataset.terminal_history, [noon, noon - timedelta(7)]
    ).selectExpr(
        "as_of",
        TERMINALS.key,
        *TERMINALS.tracked,
        f"{history.OPENED_ON} AS valid_since",
    )
