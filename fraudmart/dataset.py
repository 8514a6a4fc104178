"""Access to a directory of the bank's raw tables, each stored as ``<name>.parquet``.

This is the input to the named queries. It exposes the raw tables and derives the warehouse tables
from them on the fly, so a rule or summary can run without loading the warehouse first.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fraudmart import schemas
from fraudmart.paths import Location, SharedPath
from fraudmart.rules import documents
from fraudmart.rules.cities import build_location_events
from fraudmart.rules.report import RuleInputs
from fraudmart.scratch import materialize, scratch_path
from fraudmart.session import run_in_parallel
from fraudmart.sources.feeds import Deliveries, Feed, MasterData
from fraudmart.sources.landing import LandingArea
from fraudmart.warehouse.blacklist import upsert_blacklist_rows
from fraudmart.warehouse.store import Warehouse
from fraudmart.warehouse.terminals import build_terminal_history
from fraudmart.warehouse.transactions import (
    deduplicate_transactions,
    deduplicate_transactions_between,
    with_transaction_day,
)

# Placeholder for the latest day of an empty feed, where any date gives the same result.
_FALLBACK_DAY = date(1970, 1, 1)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the Spark application."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def get_latest_day(df: DataFrame, column: str = "batch_date") -> date:
    return df.selectExpr(f"CAST(max({column}) AS DATE)").first()[0] or _FALLBACK_DAY


class Dataset:
    """The tables in one directory, each read or derived lazily on first access."""

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = SharedPath(spark, folder)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            (self.folder / f"{table_name}.parquet").pattern
        )

    @cached_property
    def transaction_feed(self) -> DataFrame:
        return self._read("transaction_feed", schemas.TRANSACTION_FEED)

    @cached_property
    def terminal_snapshots(self) -> DataFrame:
        return self._read("terminal_snapshots", schemas.TERMINAL_FEED)

    @cached_property
    def blacklist_feed(self) -> DataFrame:
        return self._read("blacklist_feed", schemas.BLACKLIST_FEED)

    @cached_property
    def landing_files(self) -> DataFrame:
        return self._read("landing_files", schemas.LANDING_FILES)

    @cached_property
    def master(self) -> MasterData:
        return MasterData(
            self._read("bank_cards", schemas.CARDS),
            self._read("bank_accounts", schemas.ACCOUNTS),
            self._read("bank_clients", schemas.CLIENTS),
        )

    @cached_property
    def deliveries(self) -> Deliveries:
        return Deliveries.of(
            self.transaction_feed, self.terminal_snapshots, self.blacklist_feed
        )

    @cached_property
    def all_transactions(self) -> DataFrame:
        """Transactions deduplicated to the first row per ID, including those with a null date."""
        return deduplicate_transactions(self.transaction_feed)

    @cached_property
    def transactions(self) -> DataFrame:
        """Deduplicated transactions, excluding those with a null date."""
        return self.all_transactions.filter("transaction_date IS NOT NULL")

    def transactions_between(self, first_day: date, last_day: date) -> DataFrame:
        """Return the ``transactions`` in a date range. The cost scales with the range."""
        if (first_day, last_day) == (date.min, date.max):
            return self.transactions
        return deduplicate_transactions_between(
            self.transaction_feed, first_day, last_day
        )

    def stored_transactions(self, *columns: str) -> DataFrame:
        """Materialize ``transactions`` for reuse, with ID, timestamp, day and the given columns."""
        selected_df = self.transactions.selectExpr(
            "transaction_id", "transaction_date", *columns
        )
        return with_transaction_day(materialize(selected_df))

    @cached_property
    def last_transaction_day(self) -> date:
        """An inclusive upper bound on transaction dates."""
        return get_latest_day(self.transaction_feed, "transaction_date")

    @cached_property
    def blacklist(self) -> DataFrame:
        return upsert_blacklist_rows(self.blacklist_feed)

    @cached_property
    def card_blocks(self) -> DataFrame:
        """Card blocks that start early enough to affect a transaction."""
        return documents.card_blocks(
            self.master, self.blacklist, self.last_transaction_day
        )

    @cached_property
    def terminal_history(self) -> DataFrame:
        return build_terminal_history(Feed.of(self.terminal_snapshots))

    @cached_property
    def sightings(self) -> DataFrame:
        return build_location_events(
            self.transactions, self.master, self.terminal_history
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """The ``is_fraud`` label from the latest decided case for each ``transaction_id``."""
        return (
            self._read("case_verdicts", schemas.CASE_VERDICTS)
            .dropna(subset=["transaction_id", "is_fraud"])
            .groupBy("transaction_id")
            .agg(expr("max_by(is_fraud, case_id) AS is_fraud"))
        )

    def rule_inputs(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> RuleInputs:
        """Build the rule inputs for a date range, which defaults to all dates."""
        in_range_df = self.transactions_between(first_day, last_day)
        transactions, terminal_history, latest_day = run_in_parallel(
            self.spark,
            lambda: materialize(in_range_df.drop("batch_date", "row_id", "oper_type")),
            lambda: materialize(self.terminal_history),
            lambda: min(last_day, self.last_transaction_day),
        )
        return RuleInputs(
            transactions,
            self.master,
            self.blacklist,
            terminal_history,
            latest_day,
            covers=lambda day: first_day <= day <= last_day,
        )

    def landing_area(self) -> LandingArea:
        """Unpack the ``landing_files`` table into files in a temporary landing area."""
        landing = LandingArea(self.spark, scratch_path(self.spark, "landing"))
        landing.unpack(self.landing_files)
        return landing
