"""Tests for the physical plan properties that keep jobs balanced on a cluster."""

import pytest

from fraudmart.dataset import Dataset
from fraudmart.operators.joins import skew_join
from fraudmart.rules.queries import fraud_bad_account
from tests.support.tables import timestamp_at, as_multiset, day, operation, write_tables


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_skew_join_splits_hot_key_when_other_operators_share_join_key(
    spark, plan_of, how
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    facts_df = session.range(50_000, numPartitions=8).selectExpr(
        "if(id % 20 > 0, 0, id) key", "id"
    )
    lookup_df = session.range(1000).selectExpr("id % 500 AS key").groupBy("key").count()

    baseline_df = facts_df.join(lookup_df, "key", how).groupBy("key").sum()
    joined_df = skew_join(facts_df, lookup_df, "key", how)
    aggregated_df = joined_df.groupBy("key").sum()
    chained_join_df = (
        skew_join(joined_df, session.range(999).toDF("key"), "key").groupBy().sum()
    )
    assert "skew=true" not in plan_of(baseline_df)
    assert "skew=true" in plan_of(aggregated_df)
    assert "skew=true" in plan_of(chained_join_df)
    assert sorted(aggregated_df.collect()) == sorted(baseline_df.collect())


def test_transactions_are_deduplicated_before_shuffle(spark, odd_tables, plan_of):
    assert ", 1, Partial" in plan_of(Dataset(spark, odd_tables).transactions)


def test_rule_uses_predicate_pushdown_and_column_pruning(spark, odd_tables, plan_of):
    plan = plan_of(fraud_bad_account(spark, str(odd_tables)))
    assert "LessThanOrEqual(valid_to" in plan
    assert "amount" not in plan and "date_of_birth" not in plan


def test_daily_read_pushes_down_time_range_and_deduplicates_against_earlier_rows(
    spark, tmp_path, plan_of
):
    earlier_rows = [
        operation(1, timestamp_at("10:00")),
        operation(2, None, batch_date=day(1)),
    ]
    target_day_rows = [
        operation(n, timestamp_at("10:00", 2), row_id=10 + n) for n in (1, 2, 3)
    ]
    later_rows = [operation(3, timestamp_at("10:00", 3))]
    write_tables(tmp_path, transaction_feed=earlier_rows + target_day_rows + later_rows)
    transactions_df = Dataset(spark, tmp_path).transactions_between(day(2), day(2))
    plan = plan_of(transactions_df)
    assert "GreaterThanOrEqual(transaction_date,2024-03-09T00:00" in plan
    assert "LessThan(transaction_date,2024-03-10T00:00" in plan
    assert as_multiset(transactions_df.select("row_id")) == as_multiset([(13,)])
