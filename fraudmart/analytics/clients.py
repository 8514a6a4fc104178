"""Client-level analytics for investigators and account managers.

Where possible, transactions are pre-aggregated per card before being joined to the master data.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart.functions.clock import is_in_date_range
from fraudmart.functions.measures import SUCCEEDED, reject_count, success_amount, total
from fraudmart.operators.joins import skew_join
from fraudmart.rules.documents import join_card_blocks
from fraudmart.rules.owners import account_holders, card_holders, client_ids
from fraudmart.sources.feeds import MasterData
from fraudmart.warehouse.terminals import with_terminal_version


def build_activity_profiles(
    transactions: DataFrame, master: MasterData, history: DataFrame
) -> DataFrame:
    """Profile every client, even if inactive: accounts, cards, activity, declines and top city."""
    holders = card_holders(master)
    by_card = (
        with_terminal_version(transactions, history, "left")
        .groupBy("card_num", "terminal_city")
        .agg(
            expr("count(*) AS visits"),
            reject_count(),
            success_amount(),
            expr("max(transaction_date) AS last_time"),
        )
    )
    by_city = (
        skew_join(by_card, holders, "card_num")
        .groupBy("client_id", "terminal_city")
        .agg(
            *(
                expr(f"sum({c}) AS {c}")
                for c in ("visits", "reject_count", "success_amount")
            ),
            expr("max(last_time) AS last_time"),
        )
    )
    client_facts = by_city
    for master_df in (
        client_ids(master),
        account_holders(master).selectExpr("client_id", "true AS is_account"),
        holders.selectExpr("client_id", "true AS is_card"),
    ):
        client_facts = client_facts.unionByName(master_df, allowMissingColumns=True)
    most_visited = (
        "min(struct(-visits, terminal_city)) FILTER (WHERE terminal_city IS NOT NULL)"
    )
    return client_facts.groupBy("client_id").agg(
        expr("count(is_account) AS account_count"),
        expr("count(is_card) AS card_count"),
        expr("coalesce(sum(visits), 0) AS transaction_count"),
        expr("coalesce(sum(reject_count), 0) AS reject_count"),
        expr("count(terminal_city) AS city_count"),
        total("success_amount").alias("success_amount"),
        expr("max(last_time) AS last_time"),
        expr(f"({most_visited}).terminal_city AS home_city"),
    )


def summarize_blocked_spending(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Summarize each client's transactions on blocked cards, including the amount approved."""
    return (
        join_card_blocks(transactions, blocks)
        .groupBy("client_id")
        .agg(
            expr("count(*) AS blocked_count"),
            expr(f"count_if({SUCCEEDED}) AS passed_count"),
            total(where=SUCCEEDED).alias("passed_amount"),
            expr("min(transaction_date) AS first_time"),
            expr("max(transaction_date) AS last_time"),
        )
    )


def find_expiring_documents(
    transactions: DataFrame,
    master: MasterData,
    as_of: date,
    days_ahead: int = 30,
    recent_days: int = 7,
) -> DataFrame:
    """Find passports and contracts about to expire, with the recent transaction count for each."""
    card_counts = (
        transactions.filter(
            is_in_date_range(
                "transaction_day", as_of - timedelta(recent_days - 1), as_of
            )
        )
        .groupBy("card_num")
        .count()
    )

    def build_watchlist(
        kind: str, documents: DataFrame, cards: DataFrame, join_key: str
    ) -> DataFrame:
        active_cards = skew_join(cards, card_counts, "card_num")
        activity = active_cards.groupBy(join_key).agg(expr("sum(count) AS operations"))
        expiring = (
            documents.withColumn(
                "days_left", expr(f"datediff(expires_on, DATE '{as_of}')")
            )
            .filter(f"days_left BETWEEN 1 AND {days_ahead}")
            .dropna()
            .distinct()
        )
        return skew_join(expiring, activity, join_key, "left").selectExpr(
            "client_id",
            f"'{kind}' AS kind",
            "document",
            "expires_on",
            "days_left",
            "coalesce(operations, 0) AS recent_count",
        )

    passports = master.clients.selectExpr(
        "client_id", "passport_num AS document", "passport_valid_to AS expires_on"
    )
    accounts = master.accounts.selectExpr(
        "client AS client_id", "account AS document", "valid_to AS expires_on"
    )
    client_accounts = skew_join(accounts, client_ids(master), "client_id")
    account_cards = master.cards.selectExpr(
        "card_num", "account AS document"
    ).distinct()
    return build_watchlist(
        "passport", passports, card_holders(master), "client_id"
    ).unionByName(
        build_watchlist("account", client_accounts, account_cards, "document")
    )
