"""Pipeline entry point: ingest landing files, export the reports and archive the files.

Days are processed in calendar order. A day is loaded only if every office has delivered all three
files and they are readable. The run stops before the first incomplete day, and the next run
resumes from there.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from fraudmart.functions.clock import is_in_dates
from fraudmart.operators.joins import skew_join
from fraudmart.paths import Location
from fraudmart.plans.daily_cycle import load_and_report
from fraudmart.plans.daily_load import (
    DAYS_PER_COMMIT,
    commit_days,
    loaded_days,
    withdrawn_days,
)
from fraudmart.plans.export import refresh_exports
from fraudmart.scratch import materialize, scratch_scope
from fraudmart.session import run_in_parallel
from fraudmart.sources.contents import FeedContents, read_contents
from fraudmart.sources.feeds import Deliveries, Feed
from fraudmart.sources.landing import (
    EXTENSIONS,
    FILE_VERSION,
    FeedFile,
    LandingArea,
    build_file_listing,
    collect_feed_files,
    many_files_per_task,
    parse_feed_paths,
)
from fraudmart.warehouse import tables
from fraudmart.warehouse.bootstrap import initialize_warehouse
from fraudmart.warehouse.store import State, Update, Warehouse

logger = logging.getLogger(__name__)

# A row ID packs the file number from the loaded files table into the high bits and the row's
# position in that file into the low bits.
_POSITION_BITS = 40


@dataclass(frozen=True)
class BlockingFile:
    """A file that blocked its day's load. ``problem`` is ``missing`` or the read error."""

    file: FeedFile
    problem: str

    def __str__(self) -> str:
        return f"Stopped before {self.file.batch_date}: {self.file.file_path} ({self.problem})"


@dataclass
class RunOutcome:
    """The days a run completed and the file that stopped it, if any.

    ``too_late`` lists files delivered or redelivered after their day was loaded. They remain in
    the landing area.
    """

    days: list[date] = field(default_factory=list)
    stop: BlockingFile | None = None
    too_late: list[FeedFile] = field(default_factory=list)


def run_from_files(
    spark: SparkSession,
    landing: Location,
    warehouse: Location,
    archive: Location,
    reports: Location,
    master_folder: Location | None = None,
    offices: Collection[str] | None = None,
    strict: bool = False,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> RunOutcome:
    """Load, report, export and archive every complete day after the last loaded day.

    ``offices`` lists the directories that must contain a delivery. It defaults to those that hold a
    feed file or delivered the last loaded day, so pass it explicitly once after an office closes.
    """
    landing_area = LandingArea(spark, landing)
    store = Warehouse(spark, warehouse)
    with scratch_scope(spark):
        with many_files_per_task(spark):
            landed_df, _ = run_in_parallel(
                spark,
                lambda: materialize(landing_area.listing()),
                lambda: initialize_warehouse(store, master_folder),
            )
        outcome = _plan_run(store.latest(), landed_df, offices)
        try:
            for start in range(0, len(outcome.days), days_per_commit):
                days = outcome.days[start : start + days_per_commit]
                with scratch_scope(spark):
                    blocker = _load_days(
                        landing_area,
                        store,
                        _filter_by_offices(landed_df, offices),
                        days,
                        strict,
                    )
                if blocker:
                    outcome.days = [
                        day for day in outcome.days if day < blocker.file.batch_date
                    ]
                    outcome.stop = blocker
                    break
        finally:
            _export_and_archive(
                store.latest(), landing_area, landed_df, archive, reports
            )
    if outcome.stop:
        logger.warning("%s", outcome.stop)
    return outcome


def restore_from_archive(
    spark: SparkSession, archive: Location, landing: Location
) -> None:
    """Restore all archived feed files to their original landing paths, keeping the backups.

    A subsequent run against an empty warehouse rebuilds its tables, report and exports.
    """
    LandingArea(spark, landing).unpack(
        parse_feed_paths(LandingArea(spark, archive).backups())
    )


def _export_and_archive(
    state: State,
    landing_area: LandingArea,
    landed_df: DataFrame,
    archive: Location,
    reports: Location,
) -> None:
    """Refresh the exports, then archive the landing files that have been loaded.

    Archiving runs last, so files left in the landing area after a crash indicate unfinished work.
    """
    refresh_exports(state, reports)
    loaded_df = landed_df.join(state.read(tables.LOADED_FILES), FILE_VERSION, "semi")
    landing_area.archive(collect_feed_files(loaded_df), archive)


def _filter_by_offices(
    landed_df: DataFrame, offices: Collection[str] | None
) -> DataFrame:
    return (
        landed_df if offices is None else landed_df.filter(col("folder").isin(*offices))
    )


def _plan_run(
    state: State, landed_df: DataFrame, offices: Collection[str] | None
) -> RunOutcome:
    """Return the expected outcome based on daily file counts, assuming all files are readable."""
    outcome = RunOutcome()
    loaded_df = state.read(tables.LOADED_FILES)
    last_day = max(loaded_days(state) + withdrawn_days(state), default=None)
    if offices is None:
        last_delivery_df = loaded_df.filter(col("batch_date") == last_day)
        offices_df = (
            landed_df.select("folder")
            .union(last_delivery_df.select("folder"))
            .distinct()
        )
    else:
        folders = pa.array(set(offices), pa.string())
        offices_df = state.spark.createDataFrame(pa.table({"folder": folders}))
    file_counts_df = (
        _filter_by_offices(landed_df, offices).groupBy("batch_date").count()
    )
    file_counts, office_count = run_in_parallel(
        state.spark, lambda: dict(file_counts_df.collect()), offices_df.count
    )
    if last_day:
        past_files_df = landed_df.filter(col("batch_date") <= last_day)
        outcome.too_late = collect_feed_files(
            past_files_df.join(loaded_df, FILE_VERSION, "anti")
        )

    day = last_day + timedelta(1) if last_day else min(file_counts, default=date.max)
    while file_counts.get(day) == office_count * len(EXTENSIONS):
        outcome.days.append(day)
        day += timedelta(1)
    if day <= max(file_counts, default=date.min):
        expected_df = offices_df.withColumn("feed", explode(lit(list(EXTENSIONS))))
        delivered_df = landed_df.filter(col("batch_date") == day)
        missing_df = expected_df.join(delivered_df, ["folder", "feed"], "anti")
        folder, feed = missing_df.orderBy("folder", "feed").first()
        outcome.stop = BlockingFile(FeedFile.expected(folder, feed, day), "missing")
    return outcome


def _load_days(
    landing_area: LandingArea,
    warehouse: Warehouse,
    landed_df: DataFrame,
    days: list[date],
    strict: bool,
) -> BlockingFile | None:
    """Load and report the days before the first unreadable file, and return that file, if any."""
    files = collect_feed_files(landed_df.filter(is_in_dates("batch_date", days)))
    contents = read_contents(landing_area, files)
    listing_df = build_file_listing(landing_area.spark, files)
    blocker = None
    if unreadable := contents.unreadable.orderBy("batch_date", "file_path").first():
        blocker = BlockingFile(FeedFile.parse(unreadable.file_path), unreadable.problem)
        days = [day for day in days if day < unreadable.batch_date]
    deliveries = _build_deliveries(contents, listing_df, days)
    numbered_files_df = landed_df.join(
        listing_df.select("file_path", "file_no"), "file_path"
    )

    def load_batch(update: Update, days: list[date]) -> None:
        def filter_to_batch(df: DataFrame) -> DataFrame:
            return df.filter(is_in_dates("batch_date", days)).hint("rebalance")

        run_in_parallel(
            landing_area.spark,
            lambda: load_and_report(update, deliveries, days, strict),
            lambda: update.append(
                tables.REJECTED_LINES, filter_to_batch(contents.transactions.rejects)
            ),
            lambda: update.append(
                tables.LOADED_FILES, filter_to_batch(numbered_files_df)
            ),
        )

    commit_days(warehouse, days, load_batch)
    return blocker


def _build_deliveries(
    contents: FeedContents, listing_df: DataFrame, days: list[date]
) -> Deliveries:
    """Build feeds from the listed files. Every day counts as delivered, even with empty files."""

    def build_feed(df: DataFrame, position_column: str) -> Feed:
        numbered_df = skew_join(
            df, listing_df.select("file_path", "file_no"), "file_path"
        )
        row_id = expr(f"shiftleft(file_no, {_POSITION_BITS}) + {position_column}")
        return Feed(numbered_df.withColumn("row_id", row_id), days)

    blacklist_renames = {"passport_num": "passport", "entry_dt": "entry_date"}
    return Deliveries(
        build_feed(contents.transactions.rows, "line_no"),
        build_feed(contents.terminals.rows, "row_no"),
        build_feed(
            contents.blacklist.rows.withColumnsRenamed(blacklist_renames), "row_no"
        ),
    )
