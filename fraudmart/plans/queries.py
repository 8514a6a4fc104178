"""End-to-end jobs that load a folder of raw tables into a temporary warehouse."""

from contextlib import suppress
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from fraudmart.dataset import Dataset, get_latest_day, create_temp_warehouse
from fraudmart.functions.clock import date_array
from fraudmart.functions.measures import total
from fraudmart.operators.history import OPENED_ON
from fraudmart.paths import Location
from fraudmart.plans.daily_cycle import run_daily_cycle
from fraudmart.plans.daily_load import run_daily_load
from fraudmart.plans.export import export_name, read_exports
from fraudmart.plans.file_run import restore_from_archive, run_from_files
from fraudmart.plans.reporting import reported_days, restate_report, store_report
from fraudmart.plans.rollback import find_changed_keys, roll_back_deliveries
from fraudmart.scratch import scratch_path
from fraudmart.sources.landing import LandingArea, parse_feed_paths
from fraudmart.warehouse import tables
from fraudmart.warehouse.bootstrap import register_terminal_view, initialize_warehouse
from fraudmart.warehouse.compaction import compact, count_files
from fraudmart.warehouse.store import State, Warehouse
from fraudmart.warehouse.transactions import AppendResult


class _SimulatedFailure(Exception):
    """Failure injected to test recovery."""


def warehouse_run_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and archive every complete day of landing files, and return the cumulative report."""
    warehouse = create_temp_warehouse(spark)
    run_from_files(
        spark,
        landing=Dataset(spark, sf_dir).landing_area().root,
        warehouse=warehouse.root,
        archive=scratch_path(spark, "archive"),
        reports=scratch_path(spark, "reports"),
        master_folder=sf_dir,
    )
    return warehouse.read(tables.REPORT)


def warehouse_rebuild_from_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate disaster recovery: rebuild from the archive alone and return daily row counts."""
    landing = Dataset(spark, sf_dir).landing_area()
    archive = scratch_path(spark, "archive")
    archive.make_folder()

    def load_new_warehouse() -> State:
        warehouse = create_temp_warehouse(spark)
        reports_dir = scratch_path(spark, "reports")
        run_from_files(
            spark,
            landing.root,
            warehouse.root,
            archive,
            reports_dir,
            master_folder=sf_dir,
        )
        return warehouse.latest()

    load_new_warehouse()
    restore_from_archive(spark, archive, landing.root)
    state = load_new_warehouse()
    return _count_rows_per_run_day(
        state,
        archived_files=(
            parse_feed_paths(LandingArea(spark, archive).backups()),
            "batch_date",
        ),
        files_left=(landing.listing(), "batch_date"),
    )


def daily_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all three feeds into an empty warehouse and return the load log of daily changes."""
    warehouse = create_temp_warehouse(spark)
    run_daily_load(warehouse, Dataset(spark, sf_dir).deliveries)
    return warehouse.read(tables.LOAD_LOG)


def daily_load_and_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily cycle's cumulative report. Late arrivals are stored but not reported."""
    return _build_loaded_warehouse(
        Dataset(spark, sf_dir), scratch_path(spark, "reports")
    ).read(tables.REPORT)


def daily_run_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject a failure on the cycle's last day, restart it and return daily row counts."""
    deliveries = Dataset(spark, sf_dir).deliveries
    warehouse = create_temp_warehouse(spark)
    reports_dir = scratch_path(spark, "reports")

    def fail_on_last_day(days: list[date], _: AppendResult) -> None:
        if deliveries.transactions.dates[-1] in days:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        run_daily_cycle(
            warehouse, deliveries, reports_dir, sf_dir, audit=fail_on_last_day
        )
    restarted = Warehouse(spark, warehouse.root)
    run_daily_cycle(restarted, deliveries, reports_dir)
    return _count_rows_per_run_day(restarted.latest()).drop("total_amount")


def daily_publication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily cycle twice and return counts for each day's export and the terminals view."""
    deliveries = Dataset(spark, sf_dir).deliveries
    warehouse = create_temp_warehouse(spark)
    reports_dir = scratch_path(spark, "reports")
    initialize_warehouse(warehouse, sf_dir)
    reader_session = spark.newSession()
    register_terminal_view(Warehouse(reader_session, warehouse.root).latest())

    days = deliveries.transactions.dates
    view_row_counts = {}
    for last_day in days[-2:]:
        run_daily_cycle(warehouse, deliveries.during([date.min, last_day]), reports_dir)
        view_row_counts[last_day] = reader_session.table("v_terminals").count()

    count_exprs = {
        "export_rows": "count(*)",
        "day_rows": "count_if(contains(export_name, report_dt))",
        "passport_count": "count(DISTINCT passport)",
    }
    export_counts = (
        read_exports(spark, reports_dir, days)
        .groupBy("export_name")
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
    )
    calendar = spark.createDataFrame(
        [(day, export_name(day), view_row_counts.get(day)) for day in days],
        "run_day date, export_name string, view_rows bigint",
    )
    summary = calendar.join(export_counts, "export_name", "left").fillna(
        0, list(count_exprs)
    )
    return summary.select("run_day", "export_name", *count_exprs, "view_rows")


def daily_fraud_report(
    spark: SparkSession,
    sf_dir: str,
    report_day: date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Add one day to the report and return its rows. Defaults to the latest delivery date."""
    day = report_day or get_latest_day(Dataset(spark, sf_dir).transaction_feed)
    report = fraud_report_backfill(spark, sf_dir, day, day, warehouse)
    return report.filter(col("report_dt") == day)


def fraud_report_backfill(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = date.min,
    last_day: date = date.max,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill a date range (default: all), including late arrivals, and return the full report."""
    warehouse = warehouse or create_temp_warehouse(spark)
    with warehouse.updating() as update:
        store_report(update, Dataset(spark, sf_dir).rule_inputs(first_day, last_day))
    return warehouse.read(tables.REPORT)


def fraud_report_restate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restate the daily cycle's report to include late arrivals and return the corrections."""
    return restate_report(
        _build_loaded_warehouse(Dataset(spark, sf_dir), scratch_path(spark, "reports"))
    )


def fraud_report_export_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily cycle and read its latest CSV export back as strings."""
    dataset = Dataset(spark, sf_dir)
    reports_dir = scratch_path(spark, "reports")
    _build_loaded_warehouse(dataset, reports_dir)
    return read_exports(spark, reports_dir, dataset.deliveries.transactions.dates[-1:])


def delivery_rollback(
    spark: SparkSession, sf_dir: str, day: date | None = None
) -> DataFrame:
    """Roll back a day (default: three days before the latest) and return the changed keys."""
    dataset = Dataset(spark, sf_dir)
    warehouse = _build_loaded_warehouse(dataset, scratch_path(spark, "reports"))
    before = warehouse.latest()
    day = day or get_latest_day(dataset.transaction_feed) - timedelta(3)
    roll_back_deliveries(warehouse, dataset.deliveries, day)
    return find_changed_keys(before, warehouse.latest())


def warehouse_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each table's file and daily row counts after loading, compacting and loading again."""
    deliveries = Dataset(spark, sf_dir).deliveries
    warehouse = create_temp_warehouse(spark)
    exprs_by_table = {
        tables.TRANSACTIONS: ("transaction_day", "amount"),
        tables.BLACKLIST: ("first_seen_dt", "0"),
        tables.TERMINAL_HISTORY: (OPENED_ON, "0"),
    }
    run_daily_load(
        warehouse, deliveries.without(deliveries.dates[-1:]), days_per_commit=1
    )
    files_before = {table: count_files(warehouse, table) for table in exprs_by_table}
    compact(warehouse)
    files_after = {table: count_files(warehouse, table) for table in exprs_by_table}
    run_daily_load(warehouse, deliveries)

    summaries = (
        warehouse.read(table)
        .groupBy(lit(table.name).alias("table_name"), F.expr(day_expr).alias("row_day"))
        .agg(
            count("*").alias("row_count"),
            F.min(table.columns[0]).alias("min_key"),
            F.max(table.columns[0]).alias("max_key"),
            total(amount_expr).alias("total_amount"),
            lit(files_before[table]).cast("long").alias("files_before"),
            lit(files_after[table]).cast("long").alias("files_after"),
        )
        for table, (day_expr, amount_expr) in exprs_by_table.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _build_loaded_warehouse(dataset: Dataset, reports_dir: Location) -> Warehouse:
    warehouse = create_temp_warehouse(dataset.spark)
    run_daily_cycle(
        warehouse, dataset.deliveries, reports_dir, master_folder=dataset.folder
    )
    return warehouse


def _count_rows_per_run_day(
    state: State, **sources: tuple[DataFrame, str]
) -> DataFrame:
    """Count rows per run day in the given DataFrames and the warehouse tables."""
    sources |= {
        "new_transactions": (state.read(tables.TRANSACTIONS), "batch_date"),
        "new_passports": (state.read(tables.BLACKLIST), "first_seen_dt"),
        "new_versions": (state.read(tables.TERMINAL_HISTORY), OPENED_ON),
        "report_rows": (state.read(tables.REPORT), "report_dt"),
    }
    summary = state.spark.range(1).select(
        explode(date_array(reported_days(state))).alias("run_day")
    )
    for name, (df, day_expr) in sources.items():
        amount_aggs = [total().alias("total_amount")] if "amount" in df.columns else []
        metrics = df.groupBy(F.expr(day_expr).alias("run_day")).agg(
            count("*").alias(name), *amount_aggs
        )
        summary = summary.join(metrics, "run_day", "left")
    return summary.fillna(0)
