"""Standalone queries that run each rule over all dates in a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from fraudmart.dataset import Dataset, get_latest_day, create_temp_warehouse
from fraudmart.operators.joins import skew_join
from fraudmart.rules import cities, documents, hits, overnight, pairs, probing
from fraudmart.rules.owners import card_owners, deduplicate_clients
from fraudmart.warehouse import tables
from fraudmart.warehouse.terminals import with_terminal_version


def transactions_enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each transaction to its card's owners and its terminal's city as of that day."""
    dataset = Dataset(spark, sf_dir)
    transactions_with_city = with_terminal_version(
        dataset.transactions, dataset.terminal_history
    )
    return skew_join(
        transactions_with_city, card_owners(dataset.master), "card_num"
    ).selectExpr(
        "transaction_id",
        "transaction_date",
        "amount",
        "card_num",
        "oper_result",
        "terminal",
        "account",
        "client_id",
        "passport_num",
        "fio",
        "phone",
        "terminal_city",
    )


def fraud_bad_passport(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report transactions by clients whose passport was expired or blacklisted as of that day."""
    dataset = Dataset(spark, sf_dir)
    owners = documents.with_blacklist_date(
        card_owners(dataset.master), dataset.blacklist
    )
    return documents.find_invalid_document_hits(
        dataset.transactions, owners, [hits.BAD_PASSPORT], dataset.last_transaction_day
    )


def fraud_bad_account(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report transactions on accounts whose contract was expired as of that day."""
    dataset = Dataset(spark, sf_dir)
    return documents.find_invalid_document_hits(
        dataset.transactions,
        card_owners(dataset.master),
        [hits.BAD_ACCOUNT],
        dataset.last_transaction_day,
    )


def card_stop_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the card stop list as of the latest blacklist batch."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_temp_warehouse(spark)
    stop_list = documents.build_stop_list(
        dataset.master, dataset.blacklist, get_latest_day(dataset.blacklist_feed)
    )
    warehouse.replace({tables.STOP_LIST: stop_list})
    return warehouse.read(tables.STOP_LIST)


def fraud_diff_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report clients who transact in different cities within an hour on the same day."""
    dataset = Dataset(spark, sf_dir)
    return cities.find_different_city_hits(dataset.sightings, dataset.master.clients)


def fraud_city_hop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a client's consecutive cross-city transactions within an hour, with contact details."""
    dataset = Dataset(spark, sf_dir)
    contact_cols = ("first_name", "patronymic", "last_name", "phone")
    contacts = deduplicate_clients(dataset.master.clients, *contact_cols)
    return skew_join(
        cities.find_city_hops(dataset.sightings), contacts, "client_id"
    ).selectExpr(
        "client_id",
        "transaction_id",
        *contact_cols,
        "transaction_date",
        "lead_date",
        "terminal_city",
        "lead_city",
    )


def fraud_city_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every pair of transactions that matches the cross-city rule."""
    return pairs.find_city_pairs(Dataset(spark, sf_dir).sightings)


def fraud_cities_across_midnight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cross-city matches that the daily report misses because they span midnight."""
    return overnight.find_cross_midnight_matches(Dataset(spark, sf_dir).sightings)


def fraud_amount_probing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report successes right after two declines with decreasing amounts, per day across all cards."""
    dataset = Dataset(spark, sf_dir)
    chains = probing.find_probing_chains(dataset.stored_transactions(*probing.COLUMNS))
    return probing.build_probing_hits(chains, card_owners(dataset.master))


def fraud_probing_per_card(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report amount probing per card, so other cards' transactions cannot form or break a chain."""
    dataset = Dataset(spark, sf_dir)
    transactions = dataset.stored_transactions(*probing.COLUMNS)
    chains = probing.find_probing_chains(transactions, probing.CARD_DAY_KEY)
    return probing.build_probing_hits(
        chains, card_owners(dataset.master), "transaction_id", "card_num"
    )


def fraud_probing_long_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return probing chains of more than three transactions, with their length and time span."""
    return probing.find_long_chains(
        Dataset(spark, sf_dir).stored_transactions(*probing.COLUMNS)
    )


def probing_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the per-card probing alerts for alternative chain lengths and time limits."""
    return probing.sweep_thresholds(
        Dataset(spark, sf_dir).stored_transactions(*probing.COLUMNS)
    )
