"""Incremental updates, backfills and restatements of the cumulative fraud report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fraudmart.functions.clock import is_in_dates
from fraudmart.plans.daily_load import loaded_days
from fraudmart.rules.report import RuleInputs, build_fraud_report
from fraudmart.scratch import scratch_scope
from fraudmart.warehouse import tables
from fraudmart.warehouse.bootstrap import read_master_data
from fraudmart.warehouse.store import State, Update, Warehouse
from fraudmart.warehouse.terminals import read_history_since
from fraudmart.warehouse.transactions import latest_deliveries

_REPORTED_DAYS = "reported_days"


def reported_days(state: State) -> dict[date, date]:
    """Map each reported day to its watermark, the latest batch date included in its report."""
    watermarks = state.progress.get(_REPORTED_DAYS, {})
    return {
        date.fromisoformat(day): date.fromisoformat(batch)
        for day, batch in watermarks.items()
    }


def store_report(update: Update, inputs: RuleInputs) -> None:
    """Overwrite only the report partitions covered by ``inputs``, clearing those with no hits."""
    days_to_replace = filter(inputs.covers, update.days(tables.REPORT))
    update.replace_days(tables.REPORT, build_fraud_report(inputs), days_to_replace)


def report_days(update: Update, days: Sequence[date], include_late: bool) -> None:
    """Build the report for ``days`` from the warehouse tables, overwriting their existing rows.

    Only those days' fact table partitions are read. Without ``include_late``, each day includes
    only transactions delivered by that day or by its last restatement, ignoring later batches.
    """
    transactions = update.read(tables.TRANSACTIONS, days)
    loaded_dates = loaded_days(update, "transactions")
    previous_watermarks = reported_days(update)
    if include_late:
        watermarks = {day: loaded_dates[-1] for day in days if day in loaded_dates}
    else:
        watermarks = {day: previous_watermarks.get(day, day) for day in days}
        within_watermark = expr("batch_date <= transaction_day")
        for batch in {batch for day, batch in watermarks.items() if batch > day}:
            is_restated = is_in_dates(
                "transaction_day", (day for day in days if watermarks[day] == batch)
            )
            within_watermark |= is_restated & (col("batch_date") <= batch)
        transactions = transactions.filter(within_watermark)
    inputs = RuleInputs(
        transactions,
        read_master_data(update),
        update.read(tables.BLACKLIST),
        read_history_since(update, min(days)),
        last_day=max(days),
        covers=lambda day: day in days,
    )
    store_report(update, inputs)
    stored_watermarks = update.progress.setdefault(_REPORTED_DAYS, {})
    stored_watermarks.update(
        {str(day): str(batch) for day, batch in watermarks.items()}
    )


def remove_report_day(update: Update, day: date) -> None:
    """Drop a day's report partition and watermark, so it no longer counts as a run day."""
    update.replace_days(tables.REPORT, update.read(tables.REPORT, []), [day])
    update.progress.get(_REPORTED_DAYS, {}).pop(str(day), None)


def find_stale_days(
    warehouse: Warehouse, first_day: date = date.min, last_day: date = date.max
) -> list[date]:
    """Rebuild the report for a date range (default: all), including late arrivals.

    Returns the days that were rebuilt.
    """
    state = warehouse.latest()
    stored_days = {*state.days(tables.TRANSACTIONS), *state.days(tables.REPORT)}
    days = sorted(day for day in stored_days if first_day <= day <= last_day)
    if days:
        with scratch_scope(warehouse.spark), warehouse.updating() as update:
            report_days(update, days, include_late=True)
    return days


def stale_days(state: State) -> list[date]:
    """Return the days that have received transactions since they were last reported."""
    latest_batches = latest_deliveries(state)
    return sorted(
        day
        for day, watermark in reported_days(state).items()
        if latest_batches.get(day, watermark) > watermark
    )


def restate_report(warehouse: Warehouse) -> DataFrame:
    """Rebuild the report for stale days and return the rows whose occurrence count changed.

    These rows are also appended to the corrections table in the same commit.
    """
    days = stale_days(warehouse.latest())
    if not days:
        return warehouse.read(tables.REPORT_CORRECTIONS).limit(0)
    with scratch_scope(warehouse.spark), warehouse.updating() as update:
        before = update.read(tables.REPORT, days).withColumn("is_new", lit(False))
        report_days(update, days, include_late=True)
        after = update.read(tables.REPORT, days).withColumn("is_new", lit(True))
        corrections = (
            before.unionByName(after)
            .groupBy(*tables.REPORT.columns)
            .agg(
                expr("count_if(NOT is_new) AS copies_before"),
                expr("count_if(is_new) AS copies_after"),
            )
            .filter("copies_before <> copies_after")
        )
        return update.append(tables.REPORT_CORRECTIONS, corrections)
