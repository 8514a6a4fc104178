"""Transactions flagged by each rule, for analyses that count transactions instead of report rows.

Each function returns a single ``transaction_id`` column, which may contain duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart.operators.joins import skew_join
from fraudmart.rules import cities, documents, probing
from fraudmart.rules.owners import card_holders
from fraudmart.sources.feeds import MasterData


def flag_blocked_cards(
    transactions: DataFrame, blocks: DataFrame, reasons: Sequence[str]
) -> DataFrame:
    """Flag transactions on cards blocked for any of ``reasons`` (see ``documents.card_blocks``)."""
    earliest_block_date = expr(
        f"min(array_min(array({', '.join(reasons)}))) AS blocked_from"
    )
    blocked_cards = blocks.groupBy("card_num").agg(earliest_block_date)
    return documents.join_card_blocks(transactions, blocked_cards).select(
        "transaction_id"
    )


def flag_different_cities(
    transactions: DataFrame, master: MasterData, terminal_history: DataFrame
) -> DataFrame:
    """Flag both transactions of every cross-city pair without enumerating the pairs."""
    location_events = cities.build_location_events(
        transactions, master, terminal_history
    )
    return cities.find_cross_city_matches(location_events).select("transaction_id")


def flag_amount_probing(
    transactions: DataFrame, master: MasterData, partition_by: Sequence[str]
) -> DataFrame:
    """Flag the final transaction of each probing chain, if its card has a known owner."""
    owned_cards = card_holders(master).select("card_num").distinct()
    chains = probing.find_probing_chains(transactions, partition_by)
    return skew_join(chains, owned_cards, "card_num").select("transaction_id")
