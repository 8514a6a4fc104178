"""Append-only transaction fact table, deduplicated to the first delivered row per id."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fraudmart.operators.joins import bloom_prefilter, skew_join, split_by_keys
from fraudmart.operators.ranking import first_per_key
from fraudmart.scratch import materialize
from fraudmart.session import run_in_parallel
from fraudmart.sources.feeds import DELIVERY_ORDER
from fraudmart.warehouse import tables
from fraudmart.warehouse.errors import DuplicateTransactionId
from fraudmart.warehouse.store import State, Update

_LATEST_DELIVERIES = "latest_deliveries"


class AppendResult(NamedTuple):
    """The rows that one append wrote to the fact table and the quarantine table."""

    accepted: DataFrame
    rejected: DataFrame


def with_transaction_day(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "CAST(transaction_date AS DATE) AS transaction_day")


def deduplicate_transactions(feed: DataFrame) -> DataFrame:
    """Return the first delivered row per non-null id, as the fact table would store it."""
    with_ids = feed.filter("transaction_id IS NOT NULL")
    return with_transaction_day(
        first_per_key(with_ids, ["transaction_id"], DELIVERY_ORDER)
    )


def deduplicate_transactions_low_shuffle(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed in three scans, shuffling only ids and duplicate candidates."""
    candidates, unique_rows = _split_duplicate_candidates(feed)
    return deduplicate_transactions(candidates).unionByName(
        with_transaction_day(unique_rows)
    )


def deduplicate_transactions_between(
    feed: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the rows of ``deduplicate_transactions`` within an inclusive date range.

    Only that range is read in full. Outside it, only possible duplicate ids are shuffled.
    """
    in_range = f"CAST(transaction_date AS DATE) BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    inside = feed.filter(in_range)
    outside = feed.filter(f"({in_range}) IS NOT TRUE").select(
        "transaction_id", *DELIVERY_ORDER
    )
    candidates = bloom_prefilter(outside, inside, "transaction_id", inside.count())
    deduped = deduplicate_transactions(
        inside.unionByName(candidates, allowMissingColumns=True)
    )
    return deduped.filter("transaction_date IS NOT NULL")


def check_keys(batch: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Add each row's rejection ``reason``, if any, and the ``kept_row_id`` of the retained row.

    Only ids are shuffled to detect duplicates; rows with unique ids are not shuffled.
    A row that has itself already been stored gets the reason ``replayed``.
    """
    candidates, unique_rows = _split_duplicate_candidates(batch, existing)
    occurrences = candidates.selectExpr(
        "transaction_id", "true AS is_new", *DELIVERY_ORDER
    )
    if existing is not None:
        occurrences = occurrences.unionByName(
            existing.selectExpr("transaction_id", "false AS is_new", *DELIVERY_ORDER)
        )
    duplicates = (
        occurrences.groupBy("transaction_id")
        .agg(
            expr("min(struct(is_new, batch_date, row_id)) AS kept"),
            expr("count(*) AS _n"),
        )
        .filter("_n > 1")
    )
    classified = skew_join(candidates, duplicates, "transaction_id", "left").selectExpr(
        *batch.columns,
        """CASE
               WHEN transaction_id IS NULL THEN 'null_id'
               WHEN kept.batch_date <> batch_date THEN 'already_loaded'
               WHEN kept.row_id <> row_id THEN 'repeat_in_batch'
               WHEN NOT kept.is_new THEN 'replayed'
           END AS reason""",
        "kept.row_id AS kept_row_id",
    )
    return classified.unionByName(unique_rows, allowMissingColumns=True)


def append_transactions(
    update: Update, batch: DataFrame, strict: bool = False
) -> AppendResult:
    """Append the batch's new transactions to the fact table and quarantine the other rows.

    Previously processed rows are skipped, so replaying a batch is idempotent. With
    ``strict``, a duplicate id raises before anything is written.
    """
    if update.is_blank(tables.TRANSACTIONS):
        checked = check_keys(batch)
        quarantined = update.read(tables.REJECTED_TRANSACTIONS)
    else:
        existing, quarantined = read_duplicate_candidates(update, batch)
        checked = check_keys(batch, materialize(existing))
    rejected = checked.filter("reason <> 'replayed'").join(
        quarantined, [*DELIVERY_ORDER], "anti"
    )
    if strict and (duplicate := rejected.filter("reason <> 'null_id'").first()):
        raise DuplicateTransactionId(
            f"The batch of {duplicate.batch_date} repeats transaction {duplicate.transaction_id!r}"
        )
    accepted = with_transaction_day(checked.filter("reason IS NULL"))
    written = run_in_parallel(
        update.spark,
        lambda: _record_latest_deliveries(
            update, update.append_in_place(tables.TRANSACTIONS, accepted)
        ),
        lambda: update.append(tables.REJECTED_TRANSACTIONS, rejected.hint("rebalance")),
    )
    return AppendResult(*written)


def roll_back_batch(update: Update, batch_date: date) -> None:
    """Remove the batch for ``batch_date`` and reprocess quarantined duplicates of its ids."""
    removed = read_batches_since(update, batch_date).filter(
        f"batch_date = DATE '{batch_date}'"
    )
    affected_days = [
        day for (day,) in removed.select("transaction_day").distinct().collect()
    ]
    is_other_batch = f"batch_date <> DATE '{batch_date}'"
    quarantined = update.read(tables.REJECTED_TRANSACTIONS).filter(is_other_batch)

    for day in affected_days:
        update.progress[_LATEST_DELIVERIES].pop(str(day), None)
    remaining = update.read(tables.TRANSACTIONS, affected_days).filter(is_other_batch)
    _record_latest_deliveries(
        update, update.replace_days(tables.TRANSACTIONS, remaining, affected_days)
    )
    ids = removed.select("transaction_id")
    to_reprocess = skew_join(quarantined, ids, "transaction_id", "semi")
    update.replace(
        tables.REJECTED_TRANSACTIONS, skew_join(quarantined, ids, ids.columns, "anti")
    )
    append_transactions(update, materialize(to_reprocess.drop("reason", "kept_row_id")))


def latest_deliveries(state: State) -> dict[date, date]:
    """Return the latest batch date per transaction day, without scanning the fact table."""
    latest_by_day = state.progress.get(_LATEST_DELIVERIES, {})
    return {
        date.fromisoformat(day): date.fromisoformat(batch)
        for day, batch in latest_by_day.items()
    }


def read_batches_since(state: State, since: date) -> DataFrame:
    """Read fact rows from batches on or after ``since``, scanning only the affected days."""
    affected_days = [
        day for day, batch in latest_deliveries(state).items() if batch >= since
    ]
    return state.read(tables.TRANSACTIONS, [*affected_days, None]).filter(
        f"batch_date >= DATE '{since}'"
    )


def read_duplicate_candidates(
    state: State, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the fact and quarantine rows that the batch could duplicate, regardless of age.

    Existing ids are Bloom-filtered against the batch during the scan to avoid shuffling unrelated
    ones. If ids increase over time, Parquet statistics also prune most of the scan.
    """
    min_batch_date, min_id, max_id, row_count = batch.selectExpr(
        "min(batch_date)", "min(transaction_id)", "max(transaction_id)", "count(*)"
    ).first()
    in_range = col("transaction_id").between(min_id, max_id)
    existing = state.read(tables.TRANSACTIONS).select("transaction_id", *DELIVERY_ORDER)
    return (
        bloom_prefilter(existing.filter(in_range), batch, "transaction_id", row_count),
        state.read(tables.REJECTED_TRANSACTIONS).filter(
            col("batch_date") >= min_batch_date
        ),
    )


def _split_duplicate_candidates(
    batch: DataFrame, existing: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a possibly null, duplicate or existing id (materialized) and others."""
    ids = batch.select("transaction_id")
    if existing is not None:
        ids = ids.union(existing.select("transaction_id"))
    counts = ids.groupBy("transaction_id").count()
    invalid_ids = materialize(counts.filter("count > 1 OR transaction_id IS NULL"))
    candidates, unique_rows = split_by_keys(
        batch, invalid_ids, "transaction_id", invalid_ids.count()
    )
    return materialize(candidates), unique_rows


def _record_latest_deliveries(update: Update, written: DataFrame) -> DataFrame:
    latest_by_day = update.progress.setdefault(_LATEST_DELIVERIES, {})
    max_batch_dates = (
        written.groupBy("transaction_day").agg(F.max("batch_date")).dropna()
    )
    for day, batch in max_batch_dates.collect():
        latest_by_day[str(day)] = max(str(batch), latest_by_day.get(str(day), ""))
    return written
