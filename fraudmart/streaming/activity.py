"""Window and session aggregations over the transaction stream, deduplicated per delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from fraudmart.functions.clock import period_of_day, period_start
from fraudmart.functions.measures import DECLINED, reject_count, success_amount, total
from fraudmart.schemas import column_names
from fraudmart.scratch import materialize
from fraudmart.session import run_in_parallel
from fraudmart.sources.feeds import distinct_days
from fraudmart.streaming.alerts import near_day_end_sql
from fraudmart.streaming.inbox import filter_on_time
from fraudmart.streaming.sink import WarehouseSink
from fraudmart.warehouse.store import State, Update
from fraudmart.warehouse.tables import Table

_SLIDE_SECONDS = 600
_DECLINE_METRICS_SCHEMA = (
    "row_count bigint, reject_count bigint, reject_amount decimal(28,2)"
)
DECLINE_ALERTS = Table(
    "alert_terminal_declines",
    f"terminal string, window_start timestamp_ntz, {_DECLINE_METRICS_SCHEMA}, window_day date",
    day_column="window_day",
)
RECENT_WINDOW_STEPS = Table(
    "state_terminal_steps",
    f"terminal string, step timestamp_ntz, {_DECLINE_METRICS_SCHEMA}",
)
_SESSION_SCHEMA = """
    card_num string, started_at timestamp_ntz, ended_at timestamp_ntz, row_count bigint,
    reject_count bigint, success_amount decimal(28,2)
"""
CLOSED_SESSIONS = Table("agg_card_sessions", _SESSION_SCHEMA)
OPEN_SESSIONS = Table("state_open_sessions", _SESSION_SCHEMA)


def start_decline_alerts(
    transactions: DataFrame,
    sink: WarehouseSink,
    min_declines: int = 3,
    min_share: float = 0.5,
) -> StreamingQuery:
    """Alert on terminals with a burst of declines in a 20-minute window sliding every 10 minutes.

    Rows are pre-aggregated into 10-minute steps, two per window. The only state is each terminal's
    totals for the step before midnight. An alert is written as soon as its window meets the
    thresholds; if the window spans midnight, the next delivery may update or retract it.
    """

    def upsert_alerts(update: Update, batch_df: DataFrame) -> None:
        step_totals = materialize(
            batch_df.distinct()
            .groupBy(
                "terminal",
                period_start("transaction_date", _SLIDE_SECONDS).alias("step"),
            )
            .agg(
                expr("count(*) AS row_count"),
                reject_count(),
                total(where=DECLINED).alias("reject_amount"),
            )
        )
        window_starts_sql = (
            f"explode(array(step, step - INTERVAL {_SLIDE_SECONDS} SECONDS))"
        )
        updated_windows = materialize(
            step_totals.withColumn("window_start", expr(window_starts_sql))
            .unionByName(
                update.read(RECENT_WINDOW_STEPS).withColumn("window_start", col("step"))
            )
            .groupBy("terminal", "window_start")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in column_names(_DECLINE_METRICS_SCHEMA)
                )
            )
            .filter(f"reject_count >= {min_declines}")
            .withColumn("window_day", expr("CAST(window_start AS DATE)"))
        )
        days = distinct_days(updated_windows, "window_day")
        existing_alerts = update.read(DECLINE_ALERTS, days)
        unchanged = existing_alerts.join(
            updated_windows, ["terminal", "window_start"], "anti"
        )
        new_alerts = updated_windows.filter(f"reject_count >= row_count * {min_share}")
        is_last_step = near_day_end_sql(
            distinct_days(batch_df)[-1], "step", _SLIDE_SECONDS
        )
        run_in_parallel(
            update.spark,
            lambda: update.replace_days(
                DECLINE_ALERTS, unchanged.unionByName(new_alerts), days
            ),
            lambda: update.replace(
                RECENT_WINDOW_STEPS, step_totals.filter(is_last_step)
            ),
        )

    events = filter_on_time(transactions).filter("terminal IS NOT NULL").drop("row_id")
    return sink.start("decline_alerts", events, upsert_alerts)


def start_sessions(
    transactions: DataFrame, sink: WarehouseSink, gap_seconds: int = 1200
) -> StreamingQuery:
    """Sessionize each card's transactions with an inactivity gap of ``gap_seconds``.

    Open sessions, which the next delivery could still extend, are kept in a separate state table
    that readers can also query.
    """

    def update_sessions(update: Update, batch_df: DataFrame) -> None:
        is_open = near_day_end_sql(distinct_days(batch_df)[-1], "ended_at", gap_seconds)
        partial_sessions = _aggregate_partial_sessions(batch_df.distinct(), gap_seconds)
        sessions = materialize(
            _merge_partial_sessions(
                partial_sessions.unionByName(update.read(OPEN_SESSIONS)), gap_seconds
            )
        )
        run_in_parallel(
            update.spark,
            lambda: update.append(CLOSED_SESSIONS, sessions.filter(f"NOT {is_open}")),
            lambda: update.replace(OPEN_SESSIONS, sessions.filter(is_open)),
        )

    events = filter_on_time(transactions).filter("card_num IS NOT NULL").drop("row_id")
    return sink.start("card_sessions", events, update_sessions)


def card_sessions(state: State, min_rows: int = 3) -> DataFrame:
    """Return open and closed sessions with at least ``min_rows`` transactions."""
    sessions = state.read(CLOSED_SESSIONS).unionByName(state.read(OPEN_SESSIONS))
    return sessions.filter(f"row_count >= {min_rows}")


def _aggregate_partial_sessions(transactions: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each card's rows into gap-sized time buckets, which cannot span two sessions.

    This bounds the number of partial sessions per card per day, even for hot keys.
    """
    return (
        transactions.groupBy(
            "card_num", "batch_date", period_of_day("transaction_date", gap_seconds)
        )
        .agg(
            expr("min(transaction_date) AS started_at"),
            expr("max(transaction_date) AS ended_at"),
            expr("count(*) AS row_count"),
            reject_count(),
            success_amount(),
        )
        .select(*OPEN_SESSIONS.columns)
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    card_window = "OVER (PARTITION BY card_num ORDER BY started_at)"
    is_new_session = (
        f"started_at > lag(ended_at) {card_window} + INTERVAL {gap_seconds} SECONDS"
    )
    return (
        partial_sessions.withColumn("after_gap", expr(is_new_session))
        .withColumn("session_no", expr(f"count_if(after_gap) {card_window}"))
        .groupBy("card_num", "session_no")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(row_count) AS row_count"),
            expr("sum(reject_count) AS reject_count"),
            total("success_amount").alias("success_amount"),
        )
        .drop("session_no")
    )
