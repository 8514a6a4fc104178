"""Joins that resolve cards to their owners. Unmatched cards and accounts are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart.functions.people import full_name
from fraudmart.operators.joins import skew_join
from fraudmart.sources.feeds import MasterData


def card_owners(master: MasterData) -> DataFrame:
    """Join cards to accounts and clients. Duplicate master rows fan out in the result."""
    accounts = master.accounts.selectExpr(
        "account", "client AS client_id", "valid_to AS account_valid_to"
    )
    clients = master.clients.withColumn("fio", full_name()).selectExpr(
        "client_id", "passport_num", "passport_valid_to", "fio", "phone"
    )
    account_owners = skew_join(accounts, clients, "client_id")
    return skew_join(_cards(master), account_owners, "account")


def client_ids(master: MasterData) -> DataFrame:
    return master.clients.select("client_id").filter("client_id IS NOT NULL").distinct()


def account_holders(master: MasterData) -> DataFrame:
    """Return the distinct (``account``, ``client_id``) pairs for known clients."""
    account_clients = (
        master.accounts.selectExpr("account", "client AS client_id").dropna().distinct()
    )
    return skew_join(account_clients, client_ids(master), "client_id")


def card_holders(master: MasterData) -> DataFrame:
    """Return the distinct (``card_num``, ``client_id``) pairs, so duplicate rows count once."""
    card_clients = skew_join(_cards(master), account_holders(master), "account")
    return card_clients.select("card_num", "client_id").distinct()


def deduplicate_clients(clients: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the first row per ``client_id``, sorted by them with nulls first."""
    min_record = expr(f"min(struct({', '.join(columns)})) AS smallest")
    return (
        clients.groupBy("client_id").agg(min_record).select("client_id", "smallest.*")
    )


def _cards(master: MasterData) -> DataFrame:
    return master.cards.select("card_num", "account").filter("card_num IS NOT NULL")
