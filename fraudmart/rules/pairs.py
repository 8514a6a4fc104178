"""Pairs that match the cross-city rule. See ``cities`` for location events, periods and stays."""

from pyspark.sql import DataFrame

from fraudmart.operators.joins import skew_join
from fraudmart.rules.cities import (
    CLIENT_DAY_KEY,
    LIMIT_SECONDS,
    PERIOD_KEY,
    STAY_KEY,
    assign_periods,
    aggregate_stays,
)
from fraudmart.scratch import materialize

_ROWS_PER_BLOCK = 1000


def find_city_pairs(
    location_events: DataFrame, limit_seconds: int = LIMIT_SECONDS
) -> DataFrame:
    """Return each cross-city pair once, with the earlier transaction first.

    An event is joined only to stays known to contain a match, so the cost scales with the output
    size instead of quadratically with a client's transaction count. The pairs of a large stay are
    split into a grid of blocks to spread the join across many tasks.
    """
    bucketed_events = assign_periods(location_events, limit_seconds)
    stays = materialize(_with_block_counts(aggregate_stays(bucketed_events)))
    candidate_stays = stays.selectExpr(
        *CLIENT_DAY_KEY,
        "explode(array(period - 1, period)) AS period",
        "struct(period, terminal_city, first_blocks, second_blocks) AS stay",
        "arrived",
        "departed",
    )
    matches_stay = f"""
        terminal_city <> stay.terminal_city
        AND transaction_date BETWEEN arrived - INTERVAL {limit_seconds} SECONDS AND departed
    """
    first_events = skew_join(
        bucketed_events, candidate_stays, PERIOD_KEY, where=matches_stay
    ).selectExpr(
        *CLIENT_DAY_KEY,
        "stay.period",
        "stay.terminal_city",
        "pmod(xxhash64(transaction_id), stay.first_blocks) AS first_block",
        "explode(sequence(0, stay.second_blocks - 1)) AS second_block",
        "transaction_id AS first_id",
        "transaction_date AS first_time",
        "terminal_city AS first_city",
    )
    second_events = skew_join(bucketed_events, stays, STAY_KEY).selectExpr(
        *STAY_KEY,
        "explode(sequence(0, first_blocks - 1)) AS first_block",
        "pmod(xxhash64(transaction_id), second_blocks) AS second_block",
        "transaction_id AS second_id",
        "transaction_date AS second_time",
    )
    # The join output is far larger than its inputs, so partitions must not be coalesced by input size.
    num_partitions = int(
        location_events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = [*STAY_KEY, "first_block", "second_block"]
    return (
        first_events.repartition(num_partitions, *join_keys)
        .join(second_events.repartition(num_partitions, *join_keys), join_keys)
        .filter(
            "first_time < second_time OR first_time = second_time AND first_id < second_id"
        )
        .filter(f"second_time <= first_time + INTERVAL {limit_seconds} SECONDS")
        .selectExpr(
            "client_id",
            "first_id",
            "second_id",
            "first_time",
            "second_time",
            "first_city",
            "terminal_city AS second_city",
        )
    )


def _with_block_counts(stays: DataFrame) -> DataFrame:
    """Add each stay's block counts for both join sides: candidate earlier events and its own."""
    rolling_sum_template = (
        "sum(visits) OVER (PARTITION BY {} ORDER BY period RANGE 1 PRECEDING)"
    )
    total_visits = rolling_sum_template.format("client_id, transaction_day")
    same_city_visits = rolling_sum_template.format(
        "client_id, transaction_day, terminal_city"
    )
    return stays.selectExpr(
        "*",
        f"greatest(ceil(({total_visits} - {same_city_visits}) / {_ROWS_PER_BLOCK}), 1) AS first_blocks",
        f"ceil(visits / {_ROWS_PER_BLOCK}) AS second_blocks",
    )
