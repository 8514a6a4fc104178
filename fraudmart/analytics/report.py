"""Fraud report summaries and rule evaluation metrics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit


def summary(report: DataFrame) -> DataFrame:
    """Count hits and distinct passports by day and rule, with subtotals and a grand total."""
    return (
        _aggregate_daily_rule_hits(report)
        .cube("report_dt", "event_type")
        .agg(
            expr("array('day_rule', 'day', 'rule', 'total')[grouping_id()] AS grain"),
            expr("sum(hits) AS hit_count"),
            expr("count(DISTINCT passport) AS passport_count"),
            expr("min(first_event) AS first_event"),
            expr("max(last_event) AS last_event"),
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def find_repeat_offenders(report: DataFrame, min_days: int = 2) -> DataFrame:
    """Return each passport flagged on at least ``min_days`` days, with its longest daily streak."""
    # Pre-aggregation limits each passport's window to one row per rule and day, whatever its hits.
    # Gaps and islands: date minus rank is constant across consecutive days, identifying the streak.
    day_rank = "dense_rank() OVER (PARTITION BY passport ORDER BY report_dt)"
    streak_rank = (
        "dense_rank() OVER (PARTITION BY passport, streak_id ORDER BY report_dt)"
    )
    return (
        _aggregate_daily_rule_hits(report.filter("passport IS NOT NULL"))
        .withColumn("day_no", expr(day_rank))
        .withColumn("streak_id", expr("report_dt - day_no"))
        .withColumn("streak", expr(streak_rank))
        .groupBy("passport")
        .agg(
            expr("sum(hits) AS hit_count"),
            expr("count(DISTINCT event_type) AS rule_count"),
            expr("bigint(max(day_no)) AS day_count"),
            expr("min(first_event) AS first_event"),
            expr("max(last_event) AS last_event"),
            expr("bigint(max(streak)) AS longest_streak"),
        )
        .filter(f"day_count >= {min_days}")
    )


def _aggregate_daily_rule_hits(report: DataFrame) -> DataFrame:
    return report.groupBy("passport", "report_dt", "event_type").agg(
        expr("count(*) AS hits"),
        expr("min(event_dt) AS first_event"),
        expr("max(event_dt) AS last_event"),
    )


def compute_rule_precision(
    flagged_by_rule: dict[str, DataFrame], transactions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute each rule's precision and recall against the investigators' verdicts.

    ``flagged_by_rule`` maps rule names to ``transaction_id`` values, which may contain duplicates.
    """
    confirmed_frauds = transactions.join(
        verdicts.filter("is_fraud"), "transaction_id", "semi"
    )
    rule_flags = (
        ids.withColumn("rule_name", lit(rule)) for rule, ids in flagged_by_rule.items()
    )
    flags = reduce(DataFrame.unionByName, rule_flags).distinct()
    flags_with_verdicts = flags.join(verdicts, "transaction_id", "left")
    all_rules = transactions.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(flagged_by_rule))).alias("rule_name")
    )
    return (
        flags_with_verdicts.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule_name")
        .agg(
            expr("count(transaction_id) AS flagged_count"),
            expr("count(is_fraud) AS reviewed_count"),
            expr("count_if(is_fraud) AS confirmed_count"),
        )
        .selectExpr(
            "*",
            "try_divide(confirmed_count, reviewed_count) AS precision_rate",
            f"try_divide(confirmed_count, {confirmed_frauds.count()}) AS recall_rate",
        )
    )
