"""Rollback of a day's faulty deliveries from a loaded warehouse."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr, isnull, lit, pmod, xxhash64

from fraudmart.operators.joins import bloom_prefilter
from fraudmart.plans.daily_load import (
    STAGING_TABLES,
    loaded_days,
    log_days_since,
    record_withdrawal,
    withdrawn_days,
)
from fraudmart.plans.reporting import report_days, reported_days, remove_report_day
from fraudmart.scratch import materialize, scratch_scope
from fraudmart.session import run_in_parallel
from fraudmart.sources.feeds import Deliveries
from fraudmart.warehouse import tables
from fraudmart.warehouse.blacklist import roll_back_entries
from fraudmart.warehouse.errors import MissingFeed
from fraudmart.warehouse.store import State, Update, Warehouse
from fraudmart.warehouse.tables import Table
from fraudmart.warehouse.terminals import replay_snapshots
from fraudmart.warehouse.transactions import roll_back_batch

_KEYS = {
    tables.TRANSACTIONS: "transaction_id",
    tables.BLACKLIST: "passport_num",
    tables.TERMINAL_HISTORY: "terminal_id",
    tables.REPORT: "report_dt",
}
# Lineage columns describe a row's source rather than its content, so diffs ignore them.
_METADATA_COLUMNS = {"row_id", "last_seen_dt", "last_row_id"}
_BUCKETS_PER_BATCH = 1024


def roll_back_deliveries(
    warehouse: Warehouse, deliveries: Deliveries, day: date
) -> bool:
    """Roll back the deliveries for ``day`` in one commit, as if they had never been loaded.

    A rolled-back transaction is replaced by its later duplicate, if any. Later snapshots are
    replayed and later days' reports are rebuilt; earlier report rows are unchanged. ``deliveries``
    must still contain the loaded snapshots and blacklists. The date is never loaded again.
    Returns False, changing nothing, if the date was already rolled back or never delivered.
    """
    state = warehouse.latest()
    if day in withdrawn_days(state) or day not in loaded_days(state) + deliveries.dates:
        return False
    with scratch_scope(warehouse.spark), warehouse.updating() as update:
        record_withdrawal(update, day)
        loaded_feeds = [
            name for name in deliveries.feeds if day in loaded_days(state, name)
        ]
        tasks = [
            partial(_roll_back_feed, update, deliveries, name, day)
            for name in loaded_feeds
        ]
        run_in_parallel(update.spark, *tasks)
        log_days_since(update, day)
        remove_report_day(update, day)
        if later_days := [
            run_day for run_day in reported_days(update) if run_day > day
        ]:
            report_days(update, later_days, include_late=False)
    return True


def find_changed_keys(before: State, after: State) -> DataFrame:
    """Return the fact, history and report table keys whose rows differ between two states."""
    changes = (
        _diff_table_keys(before, after, table, key) for table, key in _KEYS.items()
    )
    return reduce(DataFrame.unionByName, changes)


def _roll_back_feed(
    update: Update, deliveries: Deliveries, name: str, day: date
) -> None:
    feed = deliveries.feeds[name]
    remaining_days = loaded_days(update, name)
    remaining_batches = feed.on(remaining_days)
    if name == "transactions":
        roll_back_batch(update, day)
    elif missing_days := sorted({day, *remaining_days} - set(feed.dates)):
        raise MissingFeed(
            f"The {name} of {missing_days[0]} must be at hand to withdraw {day}"
        )
    elif name == "terminals":
        replay_snapshots(update, remaining_batches, since=day)
    else:
        roll_back_entries(update, feed.on([day]).rows, remaining_batches.rows)
    if day > max(remaining_days, default=date.min):
        update.replace(STAGING_TABLES[name], remaining_batches.latest().rows)


def _diff_table_keys(before: State, after: State, table: Table, key: str) -> DataFrame:
    old_folders, new_folders = (
        set(state.folders.get(table.name, [])) for state in (before, after)
    )
    # Skip folders shared by both states, except in terminal history, where a key spans folders.
    skipped_folders = (
        set() if table == tables.TERMINAL_HISTORY else old_folders & new_folders
    )
    combined = (
        before.scan(table, sorted(old_folders - skipped_folders))
        .selectExpr("*", "1 AS was", "0 AS now")
        .union(
            after.scan(table, sorted(new_folders - skipped_folders)).selectExpr(
                "*", "0", "1"
            )
        )
    )
    compare_columns = [
        column for column in table.columns if column not in _METADATA_COLUMNS
    ]
    if table == tables.TRANSACTIONS:
        combined = _filter_changed_buckets(combined, compare_columns)
    return (
        combined.groupBy(*compare_columns)
        .agg(expr("sum(was) AS was"), expr("sum(now) AS now"))
        .groupBy(
            lit(table.name).alias("table_name"), expr(f"string({key}) AS key_value")
        )
        .agg(
            expr("sum(was) AS rows_before"),
            expr("sum(now) AS rows_after"),
            expr("bool_or(was <> now) AS differs"),
        )
        .filter("differs")
        .drop("differs")
    )


def _filter_changed_buckets(df: DataFrame, compare_columns: list[str]) -> DataFrame:
    """Prefilter fact rows to hash buckets whose row count or checksum differs between states.

    IDs are unique within a state, so an ID in an unchanged bucket has no other rows to count.
    """
    bucket = xxhash64(
        "batch_date",
        "transaction_day",
        pmod(F.hash("transaction_id"), lit(_BUCKETS_PER_BATCH)),
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*compare_columns, *map(isnull, compare_columns))
    changed_buckets = materialize(
        df.groupBy(bucket.alias("part"))
        .agg(expr("sum(now - was) AS growth"), bit_xor(row_hash).alias("difference"))
        .filter("growth <> 0 OR difference <> 0")
        .select("part")
    )
    return bloom_prefilter(
        df.withColumn("part", bucket), changed_buckets, "part", changed_buckets.count()
    )
