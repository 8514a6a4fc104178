"""Daily pipeline: load the deliveries, build the report and export it.

Each day's load and report are committed atomically. Rerunning after an interruption at any point
processes pending days exactly once and skips completed days.
"""

from datetime import date
from functools import partial

from fraudmart.paths import Location
from fraudmart.plans.daily_load import (
    DAYS_PER_COMMIT,
    Audit,
    commit_days,
    load_deliveries,
    log_days_since,
    get_pending_deliveries,
    withdrawn_days,
)
from fraudmart.plans.export import refresh_exports
from fraudmart.plans.reporting import report_days, reported_days
from fraudmart.scratch import scratch_scope
from fraudmart.session import run_in_parallel
from fraudmart.sources.feeds import Deliveries
from fraudmart.warehouse.bootstrap import initialize_warehouse
from fraudmart.warehouse.store import State, Update, Warehouse


def get_pending_run_days(state: State, deliveries: Deliveries) -> list[date]:
    """Return the transaction delivery dates that are neither reported nor withdrawn."""
    excluded_days = {*reported_days(state), *withdrawn_days(state)}
    return [day for day in deliveries.transactions.dates if day not in excluded_days]


def load_and_report(
    update: Update,
    deliveries: Deliveries,
    run_days: list[date],
    strict: bool = False,
    audit: Audit | None = None,
) -> None:
    """Load all three feeds through the last run day and build each run day's point-in-time report.

    Completed days affected by a late-arriving blacklist or terminal snapshot are recomputed, so
    the report is the same as if the data had arrived on time.
    """
    completed_days = reported_days(update)
    last_day = max([*completed_days, *run_days], default=date.min)
    loaded = load_deliveries(
        update, deliveries.during([date.min, last_day]), strict, audit
    )
    first_changed_day = min(
        loaded.terminals.dates + loaded.blacklist.dates, default=date.max
    )
    jobs = [partial(log_days_since, update, loaded.dates[0])] if loaded.dates else []
    if days := sorted(
        {*run_days, *(day for day in completed_days if day >= first_changed_day)}
    ):
        jobs.append(partial(report_days, update, days, include_late=False))
    run_in_parallel(update.spark, *jobs)


def load_late_deliveries(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Load any late-arriving deliveries for days that are already complete."""
    state = warehouse.latest()
    last_day = max(reported_days(state), default=date.min)
    if any(day <= last_day for day in get_pending_deliveries(state, deliveries).dates):
        with scratch_scope(warehouse.spark), warehouse.updating() as update:
            load_and_report(update, deliveries, run_days=[])


def run_daily_cycle(
    warehouse: Warehouse,
    deliveries: Deliveries,
    reports: Location,
    master_folder: Location | None = None,
    strict: bool = False,
    days_per_commit: int = DAYS_PER_COMMIT,
    audit: Audit | None = None,
) -> list[date]:
    """Load, report and export every pending run day, and return those days.

    If a day fails or ``audit`` rejects it, earlier days are still committed and exported.
    """

    def process_batch(update: Update, days: list[date]) -> None:
        load_and_report(update, deliveries, days, strict, audit)

    initialize_warehouse(warehouse, master_folder)
    run_days = get_pending_run_days(warehouse.latest(), deliveries)
    try:
        commit_days(warehouse, run_days, process_batch, days_per_commit)
        load_late_deliveries(warehouse, deliveries)
    finally:
        refresh_exports(warehouse.latest(), reports)
    return run_days
