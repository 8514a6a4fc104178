"""Evaluate the models on held-out verdicts and on cluster quality."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from fraudmart.definitions import expand_sql
from fraudmart.models import queries, segments
from tests.support.tables import (
    timestamp_at,
    as_multiset,
    day,
    make_df,
    make_single_client_tables,
    operation,
    run_sql,
    write_tables,
)


def area_under_curve(scores: dict, tables) -> float:
    _, verdicts = run_sql(tables, expand_sql("FROM {verdicts}"))
    labelled = pd.DataFrame(
        [(scores[key], is_fraud) for key, is_fraud in verdicts if key in scores]
    )
    n_pos = labelled[1].sum()
    n_neg = (~labelled[1]).sum()
    return (labelled[0].rank()[labelled[1]].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def collect_fraud_scores(spark, tables) -> dict:
    return dict(
        queries.fraud_score_model(spark, str(tables)).drop("transaction_date").collect()
    )


def test_fraud_scores_predict_held_out_verdicts_without_leakage(
    spark, sample_tables, tmp_path
):
    scores = collect_fraud_scores(spark, sample_tables)
    holdout_sql = "SELECT transaction_id FROM dated WHERE day >= (SELECT max(batch_date) - 3 FROM dated)"
    assert scores.keys() == {
        key for (key,) in run_sql(sample_tables, expand_sql(holdout_sql))[1]
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert area_under_curve(scores, sample_tables) >= 0.85

    cases = pq.read_table(sample_tables / "case_verdicts.parquet").to_pylist()
    training_cases = [case for case in cases if case["transaction_id"] not in scores]
    write_tables(tmp_path, case_verdicts=training_cases)
    shutil.copy(sample_tables / "transaction_feed.parquet", tmp_path)
    assert collect_fraud_scores(spark, tmp_path) == scores


@pytest.mark.parametrize(
    ("verdicts", "score"), [([], 0.5), ([(1, "T001", None, True)], 1.0)]
)
def test_scoring_handles_empty_or_single_class_training_data(
    spark, tmp_path, verdicts, score
):
    feed = [
        operation(1, timestamp_at("10:00")),
        {**operation(2, timestamp_at("10:00", 9)), "card_num": None},
    ]
    write_tables(tmp_path, transaction_feed=feed, case_verdicts=verdicts)
    assert collect_fraud_scores(spark, tmp_path) == {"T002": score}


def test_segments_are_compact_and_converged(spark, sample_tables):
    cards = queries.card_behaviour_segments(spark, str(sample_tables)).collect()
    features_sql = """SELECT card_num, avg(ln(amount)),
                       count(*) FILTER (oper_type IN ('WITHDRAW', 'DEPOSIT')) / count(*),
                       avg((hour(transaction_date) >= 22 OR hour(transaction_date) < 6)::INT)
                FROM dated WHERE amount > 0 AND card_num IS NOT NULL
                GROUP BY card_num HAVING count(*) >= 5"""
    assert as_multiset(card[:4] for card in cards) == as_multiset(
        run_sql(sample_tables, expand_sql(features_sql))[1]
    )

    points, labels = np.array([card[1:4] for card in cards]), np.array(
        [card[4] for card in cards]
    )
    points /= points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = [points[labels == segment].mean(axis=0) for segment in range(4)]
    squared_distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.97
    assert squared_distances[labels, np.arange(len(labels))].sum() <= 0.65 * points.var(
        axis=0
    ).sum() * len(labels)


@pytest.mark.parametrize("kinds", [1, 4])
def test_segment_count_matches_distinct_feature_vectors(spark, kinds):
    rows = [(1.0 + max(n - 60 + kinds, 0) ** 8, 0.1, 0.0) for n in range(60)]
    features_df = make_df(
        spark, ", ".join(f"{name} double" for name in segments.BEHAVIOUR_FEATURES), rows
    )
    assert {
        row.segment for row in segments.with_segments(features_df).collect()
    } == set(range(kinds))


def test_anomaly_scores_predict_fraud_without_labels(spark, sample_tables):
    ranked = queries.transaction_anomaly_score(spark, str(sample_tables)).toPandas()
    ranked = ranked.sort_values("anomaly_rank")
    assert list(ranked.anomaly_rank) == list(range(1, len(ranked) + 1))
    assert ranked.anomaly_score.is_monotonic_decreasing
    scores = dict(zip(ranked.transaction_id, ranked.anomaly_score))
    assert area_under_curve(scores, sample_tables) > 0.75


def test_each_anomaly_reports_its_main_reason(spark, tmp_path):
    anomalies = {
        "amount": operation(91, timestamp_at("13:00"), amount=900_000),
        "city": operation(92, timestamp_at("13:00"), terminal="B"),
        "time_of_day": operation(93, timestamp_at("03:00")),
    }
    write_tables(
        tmp_path,
        transaction_feed=[
            *(operation(n, timestamp_at("13:00")) for n in range(30)),
            *anomalies.values(),
        ],
        terminal_snapshots=[
            (1, day(1), "A", "POS", "Home"),
            (2, day(1), "B", "POS", "Away"),
        ],
        **make_single_client_tables(),
    )
    top_df = queries.transaction_anomaly_score(spark, str(tmp_path)).where(
        "anomaly_rank <= 3"
    )
    assert {row.main_reason: row.transaction_id for row in top_df.collect()} == {
        reason: row["transaction_id"] for reason, row in anomalies.items()
    }
