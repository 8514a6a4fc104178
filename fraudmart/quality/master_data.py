"""Checks for key and referential integrity issues in master data that drop or duplicate hits."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart.operators.joins import skew_join
from fraudmart.rules.owners import client_ids
from fraudmart.sources.feeds import MasterData
from fraudmart.warehouse import tables


def audit(master: MasterData) -> DataFrame:
    """Return one row per table, key and issue, with the number of affected rows."""
    accounts = master.accounts.select("account").distinct()
    clients = client_ids(master).selectExpr("client_id AS client")
    findings = [
        (tables.CARDS, _find_key_issues(master.cards, "card_num")),
        (tables.ACCOUNTS, _find_key_issues(master.accounts, "account")),
        (tables.CLIENTS, _find_key_issues(master.clients, "client_id")),
        (tables.CARDS, _find_orphans(master.cards, "card_num", accounts)),
        (tables.ACCOUNTS, _find_orphans(master.accounts, "account", clients)),
    ]
    tagged = (
        issues.selectExpr(f"'{table.name}' AS table_name", "*")
        for table, issues in findings
    )
    return reduce(DataFrame.unionByName, tagged)


def _find_key_issues(df: DataFrame, key: str) -> DataFrame:
    issue_expr = f"""
        CASE
            WHEN {key} IS NULL THEN 'null_key'
            WHEN variants > 1 THEN 'conflicting_rows'
            WHEN row_count > 1 THEN 'exact_copies'
        END
    """
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(key)
        .agg(expr("count(*) AS variants"), expr("sum(count) AS row_count"))
        .selectExpr(f"{key} AS key_value", f"{issue_expr} AS issue", "row_count")
        .filter("issue IS NOT NULL")
    )


def _find_orphans(child_df: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    return (
        skew_join(
            child_df.filter(f"{key} IS NOT NULL"),
            parent_keys,
            parent_keys.columns,
            "anti",
        )
        .groupBy(key)
        .count()
        .selectExpr(f"{key} AS key_value", "'no_parent' AS issue", "count AS row_count")
    )


def find_orphan_transactions(transactions: DataFrame, master: MasterData) -> DataFrame:
    """Find transactions that cannot be joined to a client; ``reason`` names the failed lookup."""
    clients = client_ids(master).selectExpr("client_id AS client", "true AS has_client")
    accounts = (
        skew_join(master.accounts, clients, "client", "left")
        .groupBy("account")
        .agg(expr("count(has_client) > 0 AS has_client"))
    )
    cards = (
        skew_join(master.cards, accounts, "account", "left")
        .groupBy("card_num")
        .agg(expr("true AS has_card"), expr("bool_or(has_client) AS has_client"))
    )
    reason_expr = """
        CASE
            WHEN card_num IS NULL THEN 'no_card'
            WHEN has_card IS NULL THEN 'unknown_card'
            WHEN has_client IS NULL THEN 'unknown_account'
            ELSE 'unknown_client'
        END AS reason
    """
    return (
        skew_join(transactions, cards, "card_num", "left")
        .filter("has_client IS NOT TRUE")
        .selectExpr(
            "transaction_id", "transaction_date", "card_num", "amount", reason_expr
        )
    )
