"""Queries that run the data quality checks on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from fraudmart.dataset import Dataset
from fraudmart.quality import blacklist, landing, master_data, terminals, transactions
from fraudmart.sources.feeds import Feed
from fraudmart.warehouse.terminals import find_rejected_terminals


def master_data_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find null keys, duplicate keys and orphan records in cards, accounts and clients."""
    return master_data.audit(Dataset(spark, sf_dir).master)


def unmatched_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions that no rule can report because their card does not join to a client."""
    dataset = Dataset(spark, sf_dir)
    return master_data.find_orphan_transactions(
        dataset.all_transactions, dataset.master
    )


def transaction_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find delivered rows with a null or duplicate ID and flag conflicts with the retained row."""
    return transactions.find_key_violations(Dataset(spark, sf_dir).transaction_feed)


def duplicate_charges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find charges repeated within five minutes with the same card, terminal, type and amount."""
    dataset = Dataset(spark, sf_dir)
    charges = transactions.find_duplicate_charges(dataset.transactions)
    return transactions.enrich_charges(
        charges, dataset.master, dataset.terminal_history
    )


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize late arrivals per batch and each day's completeness after that batch."""
    return transactions.summarize_late_arrivals(Dataset(spark, sf_dir).all_transactions)


def unlisted_terminal_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize activity on terminals that were removed, not yet listed or never listed."""
    dataset = Dataset(spark, sf_dir)
    return terminals.find_unlisted_terminal_traffic(
        dataset.transactions, Feed.of(dataset.terminal_snapshots)
    )


def terminal_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find snapshot rows rejected from the terminal history for a null or duplicate ID."""
    return find_rejected_terminals(Dataset(spark, sf_dir).terminal_snapshots)


def city_spelling_false_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions flagged by the cross-city rule only because of city spelling variants."""
    return terminals.find_spelling_false_positives(Dataset(spark, sf_dir).sightings)


def blacklist_feed_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find entries where the blacklist feed is not cumulative within a month."""
    return blacklist.find_accumulation_violations(
        Feed.of(Dataset(spark, sf_dir).blacklist_feed)
    )


def blacklist_format_misses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find clients missed by the passport rule only because of passport number formatting."""
    dataset = Dataset(spark, sf_dir)
    return blacklist.find_format_mismatches(dataset.master.clients, dataset.blacklist)


def blacklist_backdated_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions missed by the passport rule because the blacklist entry arrived late."""
    dataset = Dataset(spark, sf_dir)
    return blacklist.find_backdated_exposure(
        dataset.transactions, dataset.master, dataset.blacklist
    )


def landing_delivery_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which of the three daily files each office delivered and which days are complete."""
    files = Dataset(spark, sf_dir).landing_files
    listing = files.selectExpr("file_path", "bigint(length(content)) AS size_bytes")
    return landing.build_delivery_matrix(listing)
