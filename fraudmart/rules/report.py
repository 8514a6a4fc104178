"""The fraud report, which combines all four rules."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from fraudmart.rules import cities, documents, probing
from fraudmart.rules.owners import card_owners
from fraudmart.scratch import materialize
from fraudmart.session import run_in_parallel
from fraudmart.sources.feeds import MasterData


@dataclass(frozen=True)
class RuleInputs:
    """Inputs to the rules. ``transactions`` is scanned several times, so it should be materialized.

    It holds all transactions for the days where ``covers`` is true, and none after ``last_day``.
    """

    transactions: DataFrame
    master: MasterData
    blacklist: DataFrame
    terminal_history: DataFrame
    last_day: date = date.max
    covers: Callable[[date], bool] = lambda day: True


def build_fraud_report(inputs: RuleInputs) -> DataFrame:
    """Build the report rows for all transaction days in a single pass.

    Every key includes the day, and blacklist and terminal lookups are point-in-time, so this is
    equivalent to running the report day by day. Duplicate rows are preserved.
    """
    transactions = inputs.transactions
    master = inputs.master

    def build_owners_and_city_hits() -> tuple[DataFrame, DataFrame]:
        owners = materialize(
            documents.with_blacklist_date(card_owners(master), inputs.blacklist)
        )
        holders = owners.select("card_num", "client_id").distinct()
        candidates = cities.prefilter_multi_city_transactions(
            transactions, owners, inputs.terminal_history
        )
        location_events = cities.build_location_events_from_holders(
            candidates, holders, inputs.terminal_history
        )
        return owners, cities.find_different_city_hits(location_events, master.clients)

    (owners, city_hits), chains = run_in_parallel(
        transactions.sparkSession,
        build_owners_and_city_hits,
        lambda: probing.find_probing_chains(transactions),
    )
    return (
        documents.find_invalid_document_hits(
            transactions, owners, last_day=inputs.last_day
        )
        .unionByName(city_hits)
        .unionByName(probing.build_probing_hits(chains, owners))
    )
