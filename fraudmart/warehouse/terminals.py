"""The terminal dimension (SCD Type 2), maintained from daily full snapshots."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart import schemas
from fraudmart.operators.history import (
    IS_OPEN,
    OPEN_DAY,
    Dimension,
    apply_snapshots,
    rewind_history,
)
from fraudmart.operators.joins import bloom_prefilter, skew_join
from fraudmart.operators.ranking import first_per_key
from fraudmart.scratch import materialize
from fraudmart.session import run_in_parallel
from fraudmart.sources.feeds import DELIVERY_ORDER, Feed
from fraudmart.warehouse import tables
from fraudmart.warehouse.errors import OutOfOrderDelivery
from fraudmart.warehouse.store import State, Update

TERMINALS = Dimension(
    "terminal_id", ("terminal_type", "terminal_city", "terminal_address")
)

_LAST_SNAPSHOT = "last_terminal_snapshot"


def deduplicate_terminals(snapshots: DataFrame) -> DataFrame:
    """Keep the first row for each non-null terminal id in each snapshot."""
    non_null_df = snapshots.filter("terminal_id IS NOT NULL")
    return first_per_key(non_null_df, ["terminal_id", "batch_date"], ["row_id"])


def find_rejected_terminals(snapshots: DataFrame) -> DataFrame:
    """Return the rows dropped for a null or duplicate terminal id, with a ``reason`` column."""
    counts_df = snapshots.groupBy("terminal_id", "batch_date").count()
    invalid_keys_df = materialize(counts_df.filter("count > 1 OR terminal_id IS NULL"))
    candidates_df = bloom_prefilter(
        snapshots, invalid_keys_df, "terminal_id, batch_date", invalid_keys_df.count()
    )
    rejected_df = candidates_df.join(
        deduplicate_terminals(candidates_df), [*DELIVERY_ORDER], "anti"
    )
    reason = expr("if(terminal_id IS NULL, 'null_id', 'repeat_in_batch')")
    return rejected_df.select(*snapshots.columns, reason.alias("reason"))


def build_terminal_history(
    snapshots: Feed, existing_df: DataFrame | None = None, null_safe: bool = False
) -> DataFrame:
    """Apply the snapshots, oldest first, to ``existing_df`` or to an empty history."""
    dimension = replace(TERMINALS, null_safe=null_safe)
    return apply_snapshots(
        dimension, deduplicate_terminals(snapshots.rows), snapshots.dates, existing_df
    )


def merge_terminals(update: Update, snapshots: Feed, null_safe: bool = False) -> None:
    """Merge snapshots into the stored history and quarantine rows with null or duplicate ids.

    The last applied snapshot is skipped if redelivered; an older one raises ``OutOfOrderDelivery``.
    Only open versions are read and rewritten; the files of closed versions are untouched.
    """
    last_applied = update.progress.get(_LAST_SNAPSHOT, "")
    if snapshots.dates and str(snapshots.dates[0]) < last_applied:
        raise OutOfOrderDelivery(
            f"The terminal snapshot of {snapshots.dates[0]} is older than that of {last_applied}"
        )
    pending = snapshots.during(
        day for day in snapshots.dates if str(day) > last_applied
    )
    if not pending.dates:
        return
    history_df = build_terminal_history(
        pending, update.read(tables.TERMINAL_HISTORY, [OPEN_DAY]), null_safe
    )
    run_in_parallel(
        update.spark,
        lambda: update.replace_days(tables.TERMINAL_HISTORY, history_df, [OPEN_DAY]),
        lambda: update.append(
            tables.REJECTED_TERMINALS, find_rejected_terminals(pending.rows)
        ),
    )
    update.progress[_LAST_SNAPSHOT] = str(pending.dates[-1])


def replay_snapshots(update: Update, snapshots: Feed, since: date) -> None:
    """Roll back and rebuild the history from ``since`` after a snapshot is added or withdrawn."""
    replay_feed = snapshots.during([since, date.max])
    affected_days = _partitions_since(update, since - timedelta(1))
    base_df = rewind_history(update.read(tables.TERMINAL_HISTORY, affected_days), since)
    update.replace_days(
        tables.TERMINAL_HISTORY,
        build_terminal_history(replay_feed, base_df),
        affected_days,
    )
    prior_rejected_df = update.read(tables.REJECTED_TERMINALS).filter(
        f"batch_date < DATE '{since}'"
    )
    rejected_df = find_rejected_terminals(replay_feed.rows).select(
        prior_rejected_df.columns
    )
    update.replace(tables.REJECTED_TERMINALS, prior_rejected_df.union(rejected_df))
    update.progress[_LAST_SNAPSHOT] = str(max(snapshots.dates, default=""))


def read_history_since(state: State, day: date) -> DataFrame:
    """Read the versions in effect on or after ``day``, pruning all other partitions."""
    return state.read(tables.TERMINAL_HISTORY, _partitions_since(state, day))


def _partitions_since(state: State, day: date) -> list[date]:
    return [
        end_date for end_date in state.days(tables.TERMINAL_HISTORY) if end_date >= day
    ]


def current_terminals(history_df: DataFrame) -> DataFrame:
    """Return the current terminals as of the latest snapshot."""
    return history_df.filter(IS_OPEN).select(*schemas.column_names(schemas.TERMINAL))


def with_terminal_version(
    df: DataFrame, history_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the type and city of each row's ``terminal`` as of its ``transaction_day``."""
    validity_cols = ("effective_from", "effective_to")
    versions_df = history_df.selectExpr(
        "terminal_id AS terminal", "terminal_type", "terminal_city", *validity_cols
    )
    is_effective = (
        "CAST(transaction_day AS TIMESTAMP_NTZ) BETWEEN effective_from AND effective_to"
    )
    return skew_join(df, versions_df, "terminal", how, is_effective).drop(
        *validity_cols
    )
