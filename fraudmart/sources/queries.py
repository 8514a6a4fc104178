"""Staging queries for each type of landing file."""

from pyspark.sql import DataFrame, SparkSession

from fraudmart.dataset import Dataset, create_temp_warehouse
from fraudmart.sources import landing
from fraudmart.sources.contents import read_contents
from fraudmart.sources.transaction_files import read_transactions
from fraudmart.sources.workbooks import read_blacklist, read_terminals
from fraudmart.warehouse import tables


def read_transaction_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage and return valid transaction lines as typed rows, quarantining the rest."""
    area = Dataset(spark, sf_dir).landing_area()
    warehouse = create_temp_warehouse(spark)
    parsed = read_transactions(area, area.feed_files(landing.TRANSACTIONS))
    warehouse.replace(
        {
            tables.TRANSACTION_LINES: parsed.rows,
            tables.REJECTED_LINES: parsed.rejects,
            tables.UNREADABLE_FILES: parsed.unreadable,
        }
    )
    return warehouse.read(tables.TRANSACTION_LINES)


def transaction_file_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quarantined transaction lines with rejection reasons, to report to the sender."""
    area = Dataset(spark, sf_dir).landing_area()
    warehouse = create_temp_warehouse(spark)
    parsed = read_transactions(area, area.feed_files(landing.TRANSACTIONS))
    warehouse.replace({tables.REJECTED_LINES: parsed.rejects})
    return warehouse.read(tables.REJECTED_LINES)


def read_terminal_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage and return terminal workbook rows. Unreadable files are reported and skipped."""
    area = Dataset(spark, sf_dir).landing_area()
    warehouse = create_temp_warehouse(spark)
    workbooks = read_terminals(area, area.feed_files(landing.TERMINALS))
    warehouse.replace(
        {
            tables.TERMINAL_SHEETS: workbooks.rows,
            tables.UNREADABLE_FILES: workbooks.unreadable,
        }
    )
    return warehouse.read(tables.TERMINAL_SHEETS)


def read_blacklist_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage and return blacklist workbook rows. Unreadable files are reported and skipped."""
    area = Dataset(spark, sf_dir).landing_area()
    warehouse = create_temp_warehouse(spark)
    workbooks = read_blacklist(area, area.feed_files(landing.BLACKLIST))
    warehouse.replace(
        {
            tables.BLACKLIST_SHEETS: workbooks.rows,
            tables.UNREADABLE_FILES: workbooks.unreadable,
        }
    )
    return warehouse.read(tables.BLACKLIST_SHEETS)


def landing_unreadable_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every file that would fail the daily run, and why, so all can be resent at once."""
    area = Dataset(spark, sf_dir).landing_area()
    return read_contents(area, area.feed_files()).unreadable
