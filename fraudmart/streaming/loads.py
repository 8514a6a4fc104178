"""Streaming warehouse loads. Each micro-batch runs the same merge as the batch job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fraudmart.paths import Location
from fraudmart.plans.daily_cycle import (
    load_and_report,
    load_late_deliveries,
    get_pending_run_days,
)
from fraudmart.plans.export import refresh_exports
from fraudmart.sources.feeds import Deliveries, Feed
from fraudmart.streaming.sink import WarehouseSink, on_every_trigger
from fraudmart.warehouse.blacklist import upsert_blacklist
from fraudmart.warehouse.store import Update
from fraudmart.warehouse.terminals import merge_terminals
from fraudmart.warehouse.transactions import append_transactions


def start_fact_append(transactions: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Append transactions to the fact table, deduplicated by transaction id.

    Ids are checked against the table itself, so duplicates are dropped however late they arrive.
    """
    return sink.start("fact_append", transactions, append_transactions)


def start_blacklist_upsert(blacklist: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Upsert streamed rows into the blacklist. Row order and batching do not affect the result."""
    return sink.start("blacklist_upsert", blacklist, upsert_blacklist)


def start_terminal_history(snapshots: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Merge full snapshots into the terminal history. Snapshots must arrive oldest first."""

    def merge_batch(update: Update, batch_df: DataFrame) -> None:
        merge_terminals(update, Feed.of(batch_df))

    return sink.start("terminal_history", snapshots, merge_batch)


def start_daily_report(
    transactions: DataFrame,
    sink: WarehouseSink,
    read_terminals: Callable[[], DataFrame],
    read_blacklist: Callable[[], DataFrame],
    reports: Location | None = None,
) -> StreamingQuery:
    """Load and report each day as its transactions arrive. Requires an initialized warehouse.

    Each micro-batch first re-reads the terminal and blacklist feeds and loads them up to the
    batch's last day. Late deliveries are loaded on the first trigger after they arrive, and the
    affected days' reports are recomputed. If ``reports`` is set, every run day is exported there.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        deliveries = Deliveries.of(batch_df, read_terminals(), read_blacklist())
        load_and_report(update, deliveries, get_pending_run_days(update, deliveries))

    def backfill_and_export(batch_df: DataFrame) -> None:
        reference_feeds = Feed.of(read_terminals()), Feed.of(read_blacklist())
        load_late_deliveries(
            sink.warehouse, Deliveries(Feed(batch_df, dates=[]), *reference_feeds)
        )
        if reports:
            refresh_exports(sink.warehouse.latest(), reports)

    stream_df = on_every_trigger(transactions)
    return sink.start(
        "daily_report", stream_df, process_batch, after_commit=backfill_and_export
    )
