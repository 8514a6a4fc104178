"""Data quality checks for the transaction feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart import schemas
from fraudmart.functions.measures import SUCCEEDED, total
from fraudmart.operators.joins import skew_join
from fraudmart.operators.ordered import with_previous
from fraudmart.rules.owners import card_holders
from fraudmart.scratch import materialize
from fraudmart.sources.feeds import MasterData
from fraudmart.warehouse.terminals import with_terminal_version
from fraudmart.warehouse.transactions import check_keys, with_transaction_day


def find_key_violations(feed: DataFrame) -> DataFrame:
    """Find primary key violations and flag whether each row ``differs`` from the retained one."""
    record_struct = f"struct({', '.join(schemas.column_names(schemas.TRANSACTION))})"
    checked = check_keys(feed)
    retained = checked.filter("reason IS NULL AND kept_row_id IS NOT NULL").selectExpr(
        "transaction_id", f"{record_struct} AS kept"
    )
    rejected = checked.filter("reason IS NOT NULL")
    return skew_join(rejected, retained, "transaction_id", "left").selectExpr(
        "row_id",
        "batch_date",
        "transaction_id",
        "reason",
        "kept_row_id",
        f"{record_struct} <> kept AS differs",
    )


def summarize_late_arrivals(transactions: DataFrame) -> DataFrame:
    """Summarize volume, delay and cumulative completeness per batch and transaction day."""
    day_partition = "PARTITION BY transaction_day"
    return (
        transactions.groupBy("batch_date", "transaction_day")
        .agg(expr("count(*) AS transaction_count"), total().alias("total_amount"))
        .selectExpr(
            "batch_date",
            "transaction_day",
            "datediff(batch_date, transaction_day) AS days_late",
            "transaction_count",
            "total_amount",
            f"""if(transaction_day IS NULL, NULL,
                   sum(transaction_count) OVER ({day_partition} ORDER BY batch_date)
                   / sum(transaction_count) OVER ({day_partition})) AS share_delivered""",
        )
    )


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 300
) -> DataFrame:
    """Find successful charges repeated within the limit under a new ID, which key checks miss."""
    match_keys = ["card_num", "terminal", "oper_type", "amount"]
    order_by = ["transaction_date", "transaction_id"]
    charges = (
        transactions.filter(f"{SUCCEEDED} AND amount > 0")
        .select(*match_keys, *order_by)
        .dropna()
    )
    max_gap = f"INTERVAL {within_seconds} SECONDS"
    return (
        with_previous(materialize(charges), match_keys, order_by, order_by)
        .filter(f"transaction_date - previous_1.transaction_date <= {max_gap}")
        .selectExpr(
            "transaction_id",
            *match_keys,
            "transaction_date",
            "previous_1.transaction_id AS repeats_id",
            "previous_1.transaction_date AS repeats_time",
        )
    )


def enrich_charges(
    charges: DataFrame, master: MasterData, history: DataFrame
) -> DataFrame:
    """Add ``terminal_type`` and ``has_owner`` to help identify transit fares and placeholders."""
    owned_cards = (
        card_holders(master).selectExpr("card_num", "true AS has_owner").distinct()
    )
    with_terminals = with_terminal_version(
        with_transaction_day(charges), history, "left"
    )
    return skew_join(with_terminals, owned_cards, "card_num", "left").selectExpr(
        *charges.columns, "terminal_type", "has_owner IS TRUE AS has_owner"
    )
