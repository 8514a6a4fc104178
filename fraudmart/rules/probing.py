"""Amount probing: declined transactions with decreasing amounts, soon followed by a successful one.

The transactions are scanned more than once, so they should come from a materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, struct

from fraudmart.functions.measures import DECLINED, SUCCEEDED, total
from fraudmart.operators.joins import skew_join, sparse_join
from fraudmart.operators.ordered import RunningAggregate, with_previous, with_running
from fraudmart.rules import hits
from fraudmart.scratch import materialize

CHAIN_LENGTH = 3
LIMIT_SECONDS = 1200

# Window partition keys. A chain's transactions must be consecutive within one partition.
DAY_KEY = ("transaction_day",)
CARD_DAY_KEY = ("card_num", "transaction_day")
CARD_KEY = ("card_num",)

ORDER = ("transaction_date", "transaction_id")
COLUMNS = ("card_num", "amount", "oper_result")
_LAG_COLUMNS = ("transaction_date", "amount", "oper_result")


def _with_predecessors(
    transactions: DataFrame, partition_by: Sequence[str], max_lag: int
) -> DataFrame:
    required_cols = dict.fromkeys([*partition_by, *ORDER, *_LAG_COLUMNS])
    df = transactions.selectExpr(*required_cols).dropna(
        subset=[*partition_by, "transaction_date"]
    )
    return with_previous(df, partition_by, ORDER, _LAG_COLUMNS, max_lag)


def _chain_end_sql(length: int) -> str:
    """Build a SQL predicate for a success after ``length - 1`` declines, all amounts decreasing."""
    prefixes = ["", *(f"previous_{lag}." for lag in range(1, length))]
    conditions = [
        f"{earlier}{DECLINED} AND {earlier}amount > {later}amount"
        for later, earlier in zip(prefixes, prefixes[1:])
    ]
    return " AND ".join([SUCCEEDED, *conditions])


def find_probing_chains(
    transactions: DataFrame,
    partition_by: Sequence[str] = DAY_KEY,
    chain_length: int = CHAIN_LENGTH,
    limit_seconds: int = LIMIT_SECONDS,
) -> DataFrame:
    """Return each chain's final, successful transaction with ``started_at`` and ``first_amount``.

    The report partitions by day only, so a chain can span cards and any unrelated transaction
    breaks it. At high transaction volumes, ``CARD_DAY_KEY`` gives more meaningful results.
    """
    start_col = f"previous_{chain_length - 1}"
    chain_ends = (
        _with_predecessors(transactions, partition_by, chain_length - 1)
        .filter(_chain_end_sql(chain_length))
        .filter(
            f"transaction_date <= {start_col}.transaction_date + INTERVAL {limit_seconds} SECONDS"
        )
    )
    if "card_num" not in partition_by:
        chain_ends = _with_cards(chain_ends, transactions)
    return chain_ends.selectExpr(
        "transaction_id",
        "card_num",
        "transaction_date",
        "CAST(transaction_date AS DATE) AS transaction_day",
        "amount",
        f"{start_col}.transaction_date AS started_at",
        f"{start_col}.amount AS first_amount",
    )


def _with_cards(chain_ends: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join ``card_num`` back onto the few chain ends, to avoid carrying it through the sort."""
    join_key = struct(*ORDER).alias("place")
    cards = transactions.select(join_key, "card_num")
    return sparse_join(cards, chain_ends.select("*", join_key), "place").distinct()


def build_probing_hits(
    chains: DataFrame, owners: DataFrame, *leading_cols: str
) -> DataFrame:
    """Return a report row per chain and owner of the card used in its successful transaction."""
    chain_owners = sparse_join(owners, chains, "card_num")
    return hits.report_rows(
        chain_owners.withColumn("event_type", lit(hits.AMOUNT_PROBING)), *leading_cols
    )


def find_long_chains(
    transactions: DataFrame,
    min_length: int = CHAIN_LENGTH + 1,
    limit_seconds: int = LIMIT_SECONDS,
) -> DataFrame:
    """Return per-card chains of at least ``min_length``, looking back up to ``limit_seconds``."""
    interval = f"INTERVAL {limit_seconds} SECONDS"
    continues_chain = f"(previous_1.{DECLINED} AND previous_1.amount > amount) IS TRUE"
    candidates = materialize(
        _with_predecessors(transactions, CARD_DAY_KEY, 1)
        .selectExpr(
            *CARD_DAY_KEY,
            "transaction_id",
            *_LAG_COLUMNS,
            f"{continues_chain} AS continues",
        )
        .filter(f"{DECLINED} OR {SUCCEEDED} AND continues")
    )
    run_no = RunningAggregate("sum", "if(continues, 0, 1)")
    runs = materialize(with_running(candidates, CARD_DAY_KEY, ORDER, run_no=run_no))
    join_keys = [*CARD_DAY_KEY, "run_no"]
    chain_ends = runs.filter(SUCCEEDED).selectExpr(
        *join_keys,
        "transaction_id",
        "transaction_date AS event_dt",
        "amount AS final_amount",
    )
    within_limit = f"event_dt <= transaction_date + {interval}"
    return (
        skew_join(
            runs.drop("transaction_id"), chain_ends, join_keys, where=within_limit
        )
        .groupBy("transaction_id", "card_num")
        .agg(
            expr("min(transaction_date) AS started_at"),
            expr("max(event_dt) AS event_dt"),
            expr("count(*) AS chain_length"),
            expr("max(amount) AS first_amount"),
            expr("min(final_amount) AS final_amount"),
        )
        .filter(f"chain_length >= {min_length}")
    )


def sweep_thresholds(
    transactions: DataFrame,
    lengths: Sequence[int] = (2, 3, 4, 5, 6),
    limits: Sequence[int] = (60, 300, 600, 1200, 3600),
) -> DataFrame:
    """Aggregate per-card probing alerts for every chain length and time limit, using one sort."""
    stack_args = ", ".join(
        f"{length}, if({_chain_end_sql(length)}, previous_{length - 1}.transaction_date, NULL)"
        for length in lengths
    )
    exploded_limits = explode(lit(list(limits)))
    alerts = (
        _with_predecessors(transactions, CARD_DAY_KEY, max(lengths) - 1)
        .filter(_chain_end_sql(min(lengths)))
        .selectExpr(
            "*", f"stack({len(lengths)}, {stack_args}) AS (chain_length, started_at)"
        )
        .withColumn("limit_seconds", exploded_limits)
        .filter("transaction_date <= started_at + limit_seconds * INTERVAL 1 SECOND")
        .select("chain_length", "limit_seconds", "card_num", "amount")
    )
    param_grid = (
        transactions.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(lengths))).alias("chain_length"))
        .withColumn("limit_seconds", exploded_limits)
    )
    return (
        alerts.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("chain_length", "limit_seconds")
        .agg(
            expr("count(card_num) AS hit_count"),
            expr("count(DISTINCT card_num) AS card_count"),
            total().alias("hit_amount"),
        )
    )
