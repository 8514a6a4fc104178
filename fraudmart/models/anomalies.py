"""Unsupervised anomaly scoring of each transaction against its client's profile.

The score is a sum of surprisals in nats. For the city, time of day and operation type, it measures
how rare the value is among the client's transactions. For the amount, it measures how far the log
amount lies above the client's mean. The largest component is reported as the reason.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.operators.joins import skew_join
from fraudmart.operators.ordered import RunningAggregate, with_running
from fraudmart.rules.owners import card_holders
from fraudmart.scratch import materialize
from fraudmart.sources.feeds import MasterData
from fraudmart.warehouse.terminals import with_terminal_version

_FEATURES = {
    "city": "coalesce(terminal_city, '')",
    "time_of_day": "hour(transaction_date) DIV 6",
    "operation": "coalesce(oper_type, '')",
}

# Smooth each client's log-amount variance with a prior of this many operations with variance 1, so
# that a few similar amounts do not make every other amount look like an outlier.
_PRIOR_OPERATIONS = 5


def rank_anomalies(
    transactions: DataFrame, master: MasterData, terminal_history: DataFrame
) -> DataFrame:
    """Return one row per transaction and cardholder, with ``anomaly_rank`` 1 the most anomalous."""
    enriched = with_terminal_version(transactions, terminal_history, "left")
    output_cols = [
        "transaction_id",
        "client_id",
        "transaction_date",
        "amount",
        "terminal_city",
    ]
    features = materialize(
        skew_join(enriched, card_holders(master), "card_num").selectExpr(
            *output_cols,
            *(f"{expr} AS {feature}" for feature, expr in _FEATURES.items()),
        )
    )
    # Logarithms compress poorly, so recompute them where needed rather than store and shuffle them.
    log_amount = F.expr("ln(1 + abs(double(amount))) AS log_amount")
    profiles = _build_client_profiles(features.select("*", log_amount))
    surprisals = {
        "amount": "coalesce(pow(greatest(log_amount - usual, 0), 2) / (2 * variance), 0)",
        **{feature: f"{feature}_surprise" for feature in _FEATURES},
    }
    reasons = ", ".join(
        f"struct({expr} AS n, '{reason}' AS why)" for reason, expr in surprisals.items()
    )
    joined = skew_join(features, profiles, ["client_id", *_FEATURES]).select(
        "*", log_amount
    )
    scored = joined.selectExpr(
        *output_cols,
        f"round({' + '.join(surprisals.values())}, 6) AS anomaly_score",
        f"greatest({reasons}).why AS main_reason",
        "0 AS everyone",
    )
    return with_running(
        materialize(scored),
        ["everyone"],
        ["anomaly_score", "transaction_id", "client_id"],
        anomaly_rank=RunningAggregate("sum", "1", backwards=True),
    ).drop("everyone")


def _build_client_profiles(df: DataFrame) -> DataFrame:
    """Aggregate to one row per client and feature combination, keeping window partitions small."""

    def window_sum(column: str, *partition_cols: str) -> str:
        return f"sum({column}) OVER (PARTITION BY {', '.join(['client_id', *partition_cols])})"

    variance = f"(squares - total * usual + {_PRIOR_OPERATIONS}) / (amounts + {_PRIOR_OPERATIONS})"
    return (
        df.groupBy("client_id", *_FEATURES)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count(log_amount) AS amounts"),
            F.expr("sum(log_amount) AS total"),
            F.expr("sum(log_amount * log_amount) AS squares"),
        )
        # Apply the client-level windows first, so that the per-feature windows reuse their shuffle.
        .selectExpr(
            *("client_id", *_FEATURES, "n"),
            f"{window_sum('n')} AS operations",
            *(
                f"{window_sum(column)} AS {column}"
                for column in ("amounts", "total", "squares")
            ),
        )
        .selectExpr(
            "*",
            *(
                f"ln(operations / {window_sum('n', feature)}) AS {feature}_surprise"
                for feature in _FEATURES
            ),
        )
        .withColumn("usual", F.expr("try_divide(total, amounts)"))
        .withColumn("variance", F.expr(variance))
    )
