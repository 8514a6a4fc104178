"""The cross-city rule applied across day boundaries. Location events are defined in ``cities``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from fraudmart.operators.joins import skew_join
from fraudmart.operators.ordered import RunningAggregate, with_previous, with_running
from fraudmart.operators.ranking import top_per_key
from fraudmart.rules.cities import CLIENT_DAY_KEY, LIMIT_SECONDS
from fraudmart.scratch import materialize


def find_cross_midnight_matches(
    location_events: DataFrame, limit_seconds: int = LIMIT_SECONDS
) -> DataFrame:
    """Return events with a cross-city match on the previous day, which the daily report misses."""
    interval = f"INTERVAL {limit_seconds} SECONDS"
    is_early = f"CAST(transaction_date - {interval} AS DATE) < transaction_day"
    is_late = f"CAST(transaction_date + {interval} AS DATE) > transaction_day"
    boundary_events = materialize(
        location_events.filter(
            f"terminal_city IS NOT NULL AND ({is_early} OR {is_late})"
        )
    )
    prev_day_events = boundary_events.filter(is_late).withColumn(
        "transaction_day", expr("transaction_day + 1")
    )

    latest_per_city = prev_day_events.groupBy(
        *CLIENT_DAY_KEY, expr("terminal_city AS other_city")
    ).agg(expr("max(transaction_date) AS departed"))
    last_two_cities = top_per_key(
        latest_per_city, CLIENT_DAY_KEY, [desc("departed"), "other_city"], 2, "nth"
    )
    is_match = (
        f"terminal_city <> other_city AND transaction_date <= departed + {interval}"
    )
    matched_events = materialize(
        skew_join(
            boundary_events.filter(is_early),
            last_two_cities,
            CLIENT_DAY_KEY,
            where=is_match,
        )
        .groupBy(*boundary_events.columns)
        .agg(expr("max(departed) AS last_partner_time"))
    )

    # The match count is the previous day's events in the lookback window minus those in the same
    # city. Both are reverse running counts from midnight, evaluated at each event's window start.
    window_starts = matched_events.selectExpr(
        "*", f"transaction_date - {interval} AS moment", "0 AS weight"
    )
    weighted_events = prev_day_events.selectExpr(
        "*", "transaction_date AS moment", "1 AS weight"
    )
    running_counts = with_running(
        window_starts.unionByName(weighted_events, allowMissingColumns=True).selectExpr(
            "*", "stack(2, 1, '', -1, terminal_city) AS (sign, scope)"
        ),
        [*CLIENT_DAY_KEY, "sign", "scope"],
        ["moment", "weight", "transaction_id"],
        in_reach=RunningAggregate("sum", "weight", backwards=True),
    )
    return (
        running_counts.filter("weight = 0")
        .groupBy("client_id", "transaction_id", "transaction_date", "terminal_city")
        .agg(
            expr("sum(sign * in_reach) AS partner_count"),
            expr("max(last_partner_time) AS last_partner_time"),
        )
    )


def find_cross_city_arrivals(
    visits: DataFrame, limit_seconds: int = LIMIT_SECONDS
) -> DataFrame:
    """Return visits at most ``limit_seconds`` after one in another city, ignoring day boundaries.

    ``visits`` must be distinct (``client_id``, ``terminal_city``, ``event_dt``). ``previous_time``
    is the latest matching visit's time; simultaneous visits to different cities match each other.
    """
    partition_by = ["client_id"]
    order_by = ["event_dt", "terminal_city"]
    is_tied = expr("count(*) OVER (PARTITION BY client_id, event_dt) > 1")
    flagged_visits = materialize(visits.withColumn("tied", is_tied))
    transitions = with_previous(
        flagged_visits, partition_by, order_by, order_by
    ).selectExpr(
        *visits.columns,
        """CASE
               WHEN tied THEN event_dt
               WHEN previous_1.terminal_city <> terminal_city THEN previous_1.event_dt
           END AS elsewhere_at""",
    )
    return (
        with_running(
            materialize(transitions),
            partition_by,
            order_by,
            previous_time=RunningAggregate("max", "elsewhere_at"),
        )
        .filter(f"event_dt <= previous_time + INTERVAL {limit_seconds} SECONDS")
        .drop("elsewhere_at")
    )
