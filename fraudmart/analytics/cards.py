"""Card usage analytics. Input transactions should come from a materialized table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart.functions.measures import DECLINED, SUCCEEDED
from fraudmart.operators.joins import skew_join
from fraudmart.operators.ordered import (
    RunningAggregate,
    TrailingSum,
    with_running,
    with_trailing_sums,
)
from fraudmart.scratch import materialize

COLUMNS = ("card_num", "amount", "oper_result")

_CARD_DAY_KEYS = ["card_num", "transaction_day"]


def compute_velocity(transactions: DataFrame) -> DataFrame:
    """Compute card velocity per transaction over trailing 20-minute, 1-hour and 24-hour windows."""
    card_transactions = transactions.filter("card_num IS NOT NULL").selectExpr(
        "transaction_id",
        "card_num",
        "transaction_date",
        f"if({DECLINED}, 1, 0) AS declined",
        f"coalesce(if({SUCCEEDED}, amount, NULL), 0) AS spent",
    )
    return (
        with_trailing_sums(
            card_transactions,
            ["card_num"],
            "transaction_date",
            "transaction_id",
            count_20m=TrailingSum("1", 1200),
            rejects_20m=TrailingSum("declined", 1200),
            count_1h=TrailingSum("1", 3600),
            count_24h=TrailingSum("1", 86400),
            success_amount_24h=TrailingSum("spent", 86400),
        )
        .withColumn(
            "success_amount_24h", expr("CAST(success_amount_24h AS DECIMAL(28,2))")
        )
        .drop("declined", "spent")
    )


def find_amount_spikes(
    transactions: DataFrame,
    factor: int = 10,
    baseline_days: int = 7,
    min_baseline: int = 5,
) -> DataFrame:
    """Find successful transactions of at least ``factor`` times their card's baseline median.

    The median is exact (the lower one for an even count) and covers the previous ``baseline_days``.
    It matters only if it is small enough to make the day's largest amount a spike, so only the few
    baseline amounts that small are sorted. The median is among them if their cumulative count
    reaches the midpoint of the full baseline.
    """
    spending = transactions.filter(
        f"card_num IS NOT NULL AND {SUCCEEDED} AND amount > 0"
    ).select("transaction_id", *_CARD_DAY_KEYS, "transaction_date", "amount")
    window = f"""OVER (PARTITION BY card_num ORDER BY transaction_day
                       RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"""
    candidate_days = (
        spending.groupBy(*_CARD_DAY_KEYS)
        .agg(
            expr("count(*) AS n"),
            expr("min(amount) AS low"),
            expr("max(amount) AS high"),
        )
        .selectExpr(
            "*",
            f"sum(n) {window} AS baseline_count",
            f"min(low) {window} AS baseline_low",
        )
        .filter(f"baseline_count >= {min_baseline} AND high >= {factor} * baseline_low")
        .selectExpr(
            "card_num",
            "transaction_day AS suspect_day",
            "baseline_count",
            "high",
            f"explode(sequence(1, {baseline_days})) AS days_before",
        )
        .withColumn("transaction_day", expr("suspect_day - days_before"))
    )
    baseline_keys = ["card_num", "suspect_day", "baseline_count"]
    small_amounts = materialize(
        skew_join(
            spending, candidate_days, _CARD_DAY_KEYS, where=f"high >= {factor} * amount"
        )
        .groupBy(*baseline_keys, "amount")
        .agg(expr("count(*) AS copies"))
    )
    medians = (
        with_running(
            small_amounts,
            baseline_keys,
            ["amount"],
            reached=RunningAggregate("sum", "copies"),
        )
        .filter("(baseline_count + 1) DIV 2 BETWEEN reached - copies + 1 AND reached")
        .selectExpr(
            "card_num",
            "suspect_day AS transaction_day",
            "baseline_count",
            "amount AS baseline_median",
        )
    )
    is_spike = f"amount >= {factor} * baseline_median"
    return skew_join(spending, medians, _CARD_DAY_KEYS, where=is_spike).drop(
        "transaction_day"
    )
