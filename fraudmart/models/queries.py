"""Queries that fit and apply the models over a directory of raw tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fraudmart.dataset import Dataset, get_latest_day
from fraudmart.models import anomalies, fraud_score, segments
from fraudmart.scratch import materialize, scratch_path
from fraudmart.warehouse.transactions import deduplicate_transactions_low_shuffle


def fraud_score_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score transactions from the last four batch dates onwards, training on earlier verdicts.

    If there is no labelled training data, every transaction gets the neutral score 0.5.
    """
    data = Dataset(spark, sf_dir)
    is_recent = f"transaction_day >= DATE '{get_latest_day(data.transaction_feed) - timedelta(3)}'"
    transactions = data.stored_transactions(*fraud_score.COLUMNS)
    features = fraud_score.with_features(transactions).join(
        data.verdicts, "transaction_id", "left"
    )
    model_input = materialize(features.filter(f"{is_recent} OR is_fraud IS NOT NULL"))
    training_df = model_input.filter(f"NOT {is_recent}")
    scoring_df = model_input.filter(is_recent).drop("is_fraud")
    if training_df.isEmpty():
        return scoring_df.selectExpr(
            "transaction_id", "transaction_date", "0.5D AS score"
        )
    model_path = scratch_path(spark, "model")
    fraud_score.train(training_df, model_path)
    return fraud_score.score(scoring_df, model_path)


def card_behaviour_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster cards into four segments by amount, cash usage and night-time activity."""
    return segments.with_segments(
        segments.compute_card_features(Dataset(spark, sf_dir).transactions)
    )


def transaction_anomaly_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all clients' transactions by how anomalous each is for its client."""
    data = Dataset(spark, sf_dir)
    transactions = deduplicate_transactions_low_shuffle(data.transaction_feed).filter(
        "transaction_date IS NOT NULL"
    )
    return anomalies.rank_anomalies(transactions, data.master, data.terminal_history)
