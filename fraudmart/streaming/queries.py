"""Queries that replay raw tables through each streaming job, including a stop and restart."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from fraudmart.dataset import Dataset, create_temp_warehouse
from fraudmart.functions.measures import total
from fraudmart.operators.history import with_text_bounds
from fraudmart.rules.documents import card_blocks
from fraudmart.scratch import materialize, scratch_path
from fraudmart.sources import landing
from fraudmart.sources.feeds import Feed
from fraudmart.streaming import activity, alerts, ingest, loads
from fraudmart.streaming.inbox import Inbox
from fraudmart.streaming.sink import WarehouseSink
from fraudmart.warehouse import tables
from fraudmart.warehouse.bootstrap import initialize_warehouse
from fraudmart.warehouse.store import State


def arrivals(batch_dates: list[date]) -> list[list[date]]:
    """Split batch dates into an older and a newer half for replay, omitting empty halves."""
    midpoint = len(batch_dates) // 2
    return [
        group for group in (batch_dates[:midpoint], batch_dates[midpoint:]) if group
    ]


def replay(
    feed_df: DataFrame,
    start: Callable[[DataFrame, WarehouseSink], StreamingQuery],
    sink: WarehouseSink | None = None,
) -> State:
    """Stream the older half of a feed through a job, then restart the job to process the rest."""
    spark = feed_df.sparkSession
    feed = Feed.of(feed_df)
    sink = sink or WarehouseSink(create_temp_warehouse(spark))
    inbox = Inbox(spark, scratch_path(spark, "inbox"), feed_df.schema)
    for batch_dates in arrivals(feed.dates):
        inbox.publish(feed.during(batch_dates).rows)
        start(inbox.stream(), sink).awaitTermination()
    return sink.warehouse.latest()


def stream_ingest_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the first day's transaction files, restart for the rest, and return the ingest log."""
    files_df = Dataset(spark, sf_dir).landing_files
    dated_df = landing.parse_feed_paths(files_df).filter(
        f"feed = '{landing.TRANSACTIONS}'"
    )
    first_day_df = dated_df.filter(
        col("batch_date") == dated_df.selectExpr("min(batch_date)").first()[0]
    )

    landing_area = landing.LandingArea(spark, scratch_path(spark, "landing"))
    archive_path = scratch_path(spark, "site") / "archive"
    sink = WarehouseSink(create_temp_warehouse(spark))
    for join_type in ("semi", "anti"):
        landing_area.unpack(
            files_df.join(first_day_df.select("file_path"), "file_path", join_type)
        )
        ingest.start_ingest(landing_area, archive_path, sink).awaitTermination()
    return ingest.build_ingest_log(sink.warehouse.latest())


def stream_fact_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily totals of the fact table built from the transaction stream."""
    state = replay(Dataset(spark, sf_dir).transaction_feed, loads.start_fact_append)
    return (
        state.read(tables.TRANSACTIONS)
        .groupBy("transaction_day")
        .agg(
            expr("count(*) AS transaction_count"),
            total().alias("total_amount"),
            expr("min(batch_date) AS first_batch"),
            expr("max(batch_date) AS last_batch"),
        )
    )


def stream_blacklist_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the blacklist table built from the blacklist stream."""
    state = replay(Dataset(spark, sf_dir).blacklist_feed, loads.start_blacklist_upsert)
    return state.read(tables.BLACKLIST).drop("last_row_id")


def stream_terminal_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the terminal history built from the snapshot stream."""
    state = replay(
        Dataset(spark, sf_dir).terminal_snapshots, loads.start_terminal_history
    )
    return with_text_bounds(state.read(tables.TERMINAL_HISTORY))


def stream_daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cumulative report built incrementally from each day's deliveries."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_temp_warehouse(spark)
    initialize_warehouse(warehouse, sf_dir)
    start = partial(
        loads.start_daily_report,
        read_terminals=lambda: dataset.terminal_snapshots,
        read_blacklist=lambda: dataset.blacklist_feed,
    )
    return replay(dataset.transaction_feed, start, WarehouseSink(warehouse)).read(
        tables.REPORT
    )


def stream_blocked_card_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for transactions with an expired or blacklisted passport or expired contract."""
    dataset = Dataset(spark, sf_dir)
    blocks_df = materialize(card_blocks(dataset.master, dataset.blacklist))
    start = partial(alerts.start_blocked_card_alerts, read_blocks=lambda: blocks_df)
    state = replay(dataset.transaction_feed, start)
    return state.read(alerts.BLOCKED_CARD_ALERTS).drop("transaction_day")


def stream_city_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for clients who transact in two different cities within an hour."""
    dataset = Dataset(spark, sf_dir)
    history_df = materialize(dataset.terminal_history)
    start = partial(
        alerts.start_city_alerts,
        master=dataset.master,
        read_terminal_history=lambda: history_df,
    )
    return replay(dataset.transaction_feed, start).read(alerts.CITY_ALERTS)


def stream_amount_probing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return amount-probing alerts per card."""
    state = replay(Dataset(spark, sf_dir).transaction_feed, alerts.start_probing_alerts)
    return state.read(alerts.PROBING_ALERTS)


def stream_terminal_declines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for terminals with a burst of declines in a sliding window."""
    state = replay(
        Dataset(spark, sf_dir).transaction_feed, activity.start_decline_alerts
    )
    return state.read(activity.DECLINE_ALERTS).drop("window_day")


def stream_card_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each card's sessions of three or more transactions."""
    state = replay(Dataset(spark, sf_dir).transaction_feed, activity.start_sessions)
    return activity.card_sessions(state)
