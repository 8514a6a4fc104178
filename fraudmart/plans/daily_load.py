"""Load the daily feeds: append transactions, upsert the blacklist and merge terminals (SCD Type 2).

Pending days are loaded in batches. Each merge gives the same result as loading day by day, so
backfilling a month takes one pass over the stored tables instead of thirty. Batching does not
affect table contents, and a failed day never blocks earlier days.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from fraudmart.functions.clock import date_array
from fraudmart.operators.history import CLOSED_ON, OPENED_ON
from fraudmart.scratch import scratch_scope
from fraudmart.session import run_in_parallel
from fraudmart.sources.feeds import Deliveries, Feed
from fraudmart.warehouse import tables
from fraudmart.warehouse.blacklist import upsert_blacklist
from fraudmart.warehouse.errors import MissingFeed, OutOfOrderDelivery
from fraudmart.warehouse.store import State, Update, Warehouse
from fraudmart.warehouse.terminals import (
    read_history_since,
    merge_terminals,
    replay_snapshots,
)
from fraudmart.warehouse.transactions import (
    AppendResult,
    append_transactions,
    read_batches_since,
)

logger = logging.getLogger(__name__)

# Maximum days per commit, which bounds the work an interrupted run has to repeat.
DAYS_PER_COMMIT = 31
STAGING_TABLES = {
    "transactions": tables.STAGED_TRANSACTIONS,
    "terminals": tables.STAGED_TERMINALS,
    "blacklist": tables.STAGED_BLACKLIST,
}

# Validation hook, called after a batch's transactions are written and before the other feeds are
# merged. It may raise to reject the batch.
Audit = Callable[[list[date], AppendResult], None]

_LOADED_DAYS_KEY = "loaded_days"
_WITHDRAWN_DAYS_KEY = "withdrawn_days"


def loaded_days(state: State, feed: str | None = None) -> list[date]:
    """Return the loaded delivery dates for ``feed``, or across all feeds if it is omitted."""
    days_by_feed = state.progress.get(_LOADED_DAYS_KEY, {})
    days = {
        day
        for name, feed_days in days_by_feed.items()
        if feed in (None, name)
        for day in feed_days
    }
    return sorted(map(date.fromisoformat, days))


def withdrawn_days(state: State) -> list[date]:
    """Return the dates whose deliveries were withdrawn and must not be reloaded."""
    return sorted(map(date.fromisoformat, state.progress.get(_WITHDRAWN_DAYS_KEY, [])))


def record_withdrawal(update: Update, day: date) -> None:
    days_by_feed = update.progress.get(_LOADED_DAYS_KEY, {})
    days_by_feed.update(
        {feed: sorted(set(days) - {str(day)}) for feed, days in days_by_feed.items()}
    )
    update.progress.setdefault(_WITHDRAWN_DAYS_KEY, []).append(str(day))


def get_pending_deliveries(state: State, deliveries: Deliveries) -> Deliveries:
    """Return each feed's deliveries that are neither loaded nor withdrawn."""
    withdrawn = withdrawn_days(state)
    feeds = deliveries.feeds.items()
    return Deliveries(
        *(feed.without(loaded_days(state, name) + withdrawn) for name, feed in feeds)
    )


def commit_days(
    warehouse: Warehouse,
    days: Sequence[date],
    process_batch: Callable[[Update, list[date]], None],
    days_per_commit: int = DAYS_PER_COMMIT,
) -> None:
    """Process and commit the days in order, in batches of up to ``days_per_commit``.

    A failed batch is split and retried, so any error raised belongs to a single day and all earlier
    days are committed. The latest day is split off first because it is the most likely to fail.
    """

    def commit_or_split(batch: list[date], split_at: int) -> None:
        try:
            with scratch_scope(warehouse.spark):
                process_batch(update := warehouse.begin(), batch)
        except Exception as error:
            if len(batch) == 1:
                raise
            logger.info(
                "Trying %s to %s in parts after: %s", batch[0], batch[-1], error
            )
        else:
            return update.commit()
        for sub_batch in (batch[:split_at], batch[split_at:]):
            commit_or_split(sub_batch, len(sub_batch) // 2)

    for start in range(0, len(days), days_per_commit):
        commit_or_split(list(days[start : start + days_per_commit]), -1)


def run_daily_load(
    warehouse: Warehouse,
    deliveries: Deliveries,
    strict: bool = False,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> None:
    """Load all pending deliveries, oldest first.

    With ``strict``, a duplicate transaction ID or a missing feed fails that day and stops the run.
    """

    def load_batch(update: Update, days: list[date]) -> None:
        load_deliveries(update, deliveries.during(days), strict)
        log_days_since(update, days[0])

    commit_days(
        warehouse,
        get_pending_deliveries(warehouse.latest(), deliveries).dates,
        load_batch,
        days_per_commit,
    )


def load_deliveries(
    update: Update,
    deliveries: Deliveries,
    strict: bool = False,
    audit: Audit | None = None,
) -> Deliveries:
    """Stage and merge the pending deliveries within ``update``, and return them.

    Progress is tracked per feed, so one may lag behind the others. Out-of-order transactions are
    rejected. So is an out-of-order snapshot, unless all later snapshots are provided for replay.
    """
    pending = get_pending_deliveries(update, deliveries)
    if not pending.dates:
        return pending
    _validate_load_order(update, pending, strict)
    staging_jobs = (
        partial(_stage_feed, update, name, feed) for name, feed in pending.feeds.items()
    )
    pending = Deliveries(*run_in_parallel(update.spark, *staging_jobs))

    def load_transactions() -> None:
        append_result = append_transactions(update, pending.transactions.rows, strict)
        if audit:
            audit(pending.transactions.dates, append_result)

    jobs = [_build_terminals_job(update, deliveries.terminals, pending.terminals)]
    if pending.blacklist.dates:
        jobs.append(partial(upsert_blacklist, update, pending.blacklist.rows))
    if pending.transactions.dates and audit:
        load_transactions()
    elif pending.transactions.dates:
        jobs.append(load_transactions)
    for name, feed in pending.feeds.items():
        days = sorted(loaded_days(update, name) + feed.dates)
        update.progress.setdefault(_LOADED_DAYS_KEY, {})[name] = list(map(str, days))
    run_in_parallel(update.spark, *jobs)
    return pending


def log_days_since(update: Update, first_day: date) -> None:
    """Rebuild the load log from ``first_day`` onward."""
    log_df = update.read(tables.LOAD_LOG).filter(f"batch_date < DATE '{first_day}'")
    if days := [day for day in loaded_days(update) if day >= first_day]:
        log_df = log_df.unionByName(_build_load_log(update, days))
    update.replace(tables.LOAD_LOG, log_df.coalesce(1))


def _stage_feed(update: Update, name: str, feed: Feed) -> Feed:
    """Stage the latest delivery, unless a later one is loaded, and return the feed to merge.

    A merge reads its input several times. A single delivery is therefore read from its staged copy,
    so the source, which may contain all days, is scanned only once for it.
    """
    if not feed.dates or feed.dates[-1] < max(
        loaded_days(update, name), default=date.min
    ):
        return feed
    staged_df = update.replace(STAGING_TABLES[name], feed.latest().rows)
    return Feed(staged_df, feed.dates) if len(feed.dates) == 1 else feed


def _build_terminals_job(
    update: Update, delivered: Feed, pending: Feed
) -> Callable[[], None]:
    applied_days = loaded_days(update, "terminals")
    first_pending_day = min(pending.dates, default=date.max)
    days_to_replay = {day for day in applied_days if day > first_pending_day}
    if days_to_replay and days_to_replay.issubset(delivered.dates):
        return partial(
            replay_snapshots,
            update,
            delivered.on(applied_days + pending.dates),
            first_pending_day,
        )
    return partial(merge_terminals, update, pending)


def _validate_load_order(state: State, pending: Deliveries, strict: bool) -> None:
    loaded = loaded_days(state, "transactions")
    if (
        loaded
        and pending.transactions.dates
        and pending.transactions.dates[0] < loaded[-1]
    ):
        raise OutOfOrderDelivery(
            f"{pending.transactions.dates[0]} cannot be loaded after {loaded[-1]}"
        )
    for day in pending.dates if strict else []:
        if missing_feeds := [
            name
            for name in pending.missing_on(day)
            if day not in loaded_days(state, name)
        ]:
            raise MissingFeed(f"Not delivered for {day}: {', '.join(missing_feeds)}")


def _build_load_log(state: State, days: list[date]) -> DataFrame:
    """Compute each day's change counts and end-of-day totals from the stored tables."""
    history_df = read_history_since(state, days[0] - timedelta(1))
    rejected_df = state.read(tables.REJECTED_TRANSACTIONS).filter(
        f"batch_date >= DATE '{days[0]}'"
    )
    event_sources = {
        "added": (read_batches_since(state, days[0]), "batch_date"),
        "rejected": (rejected_df, "batch_date"),
        "listed": (state.read(tables.BLACKLIST), "first_seen_dt"),
        "opened": (history_df, OPENED_ON),
        "closed": (history_df, CLOSED_ON),
    }
    # Seed with a load event so that every day gets a row even if there are no other events.
    events_df = state.spark.sql(f"SELECT 'loaded' AS kind, DATE '{days[0]}' AS day")
    for kind, (source_df, date_expr) in event_sources.items():
        events_df = events_df.unionByName(
            source_df.selectExpr(f"'{kind}' AS kind", f"{date_expr} AS day")
        )

    def count_sql(kind: str, comparison: str) -> str:
        return f"sum(if(kind = '{kind}' AND day {comparison} batch_date, count, 0))"

    return (
        events_df.groupBy("kind", "day")
        .count()
        .withColumn("batch_date", explode(date_array(days)))
        .groupBy("batch_date")
        .agg(
            expr(f"{count_sql('added', '=')} AS transactions_added"),
            expr(f"{count_sql('rejected', '=')} AS transactions_rejected"),
            expr(f"{count_sql('listed', '<=')} AS blacklist_size"),
            expr(f"{count_sql('opened', '=')} AS versions_opened"),
            expr(f"{count_sql('closed', '=')} AS versions_closed"),
            expr(
                f"{count_sql('opened', '<=')} - {count_sql('closed', '<=')} AS open_terminals"
            ),
        )
    )
