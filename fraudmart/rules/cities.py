"""Detect clients transacting in different cities within a time limit, for any card and result.

The rules use location events: transactions with their ``client_id`` and that day's
``terminal_city``. To avoid comparing all pairs of a client's transactions, events are bucketed into
periods as long as the limit, so a match can only be in the same or an adjacent period. Each period
is aggregated into stays: the first and last event time in each city.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from fraudmart.functions.clock import period_of_day
from fraudmart.functions.people import full_name
from fraudmart.operators.joins import bloom_prefilter, skew_join
from fraudmart.operators.ordered import with_previous
from fraudmart.rules import hits
from fraudmart.rules.owners import card_holders, deduplicate_clients
from fraudmart.scratch import materialize
from fraudmart.sources.feeds import MasterData
from fraudmart.warehouse.terminals import with_terminal_version

LIMIT_SECONDS = 3600

CLIENT_DAY_KEY = ["client_id", "transaction_day"]
PERIOD_KEY = [*CLIENT_DAY_KEY, "period"]
STAY_KEY = [*PERIOD_KEY, "terminal_city"]
_EVENT_KEY = [*CLIENT_DAY_KEY, "transaction_date", "terminal_city"]
_CARD_HASH_BITS = 40


def build_location_events(
    transactions: DataFrame, master: MasterData, history: DataFrame
) -> DataFrame:
    """Return each transaction at a listed terminal once per cardholder. The city may be null."""
    return build_location_events_from_holders(
        transactions, card_holders(master), history
    )


def build_location_events_from_holders(
    transactions: DataFrame, holders: DataFrame, history: DataFrame
) -> DataFrame:
    """Build location events given the distinct pairs of ``card_num`` and ``client_id``."""
    with_terminals = with_terminal_version(transactions, history)
    return skew_join(with_terminals, holders, "card_num").select(
        *CLIENT_DAY_KEY, "transaction_id", "transaction_date", "terminal_city"
    )


def prefilter_multi_city_transactions(
    transactions: DataFrame, holders: DataFrame, history: DataFrame
) -> DataFrame:
    """Prefilter transactions to days when a client was in several cities, allowing false positives.

    Those days are found using hashed keys and integer-encoded cities to reduce shuffle size. Hash
    collisions can only add cities to a day, so there are no false negatives.
    """
    city_names = history.select("terminal_city").dropna().distinct()
    city_ids = materialize(
        city_names.withColumn("city_no", monotonically_increasing_id())
    )
    encoded_history = skew_join(history, city_ids, "terminal_city").withColumns(
        {"terminal_id": F.hash("terminal_id"), "terminal_city": col("city_no")}
    )
    card_hash = shiftrightunsigned(xxhash64("card_num"), 64 - _CARD_HASH_BITS).alias(
        "card"
    )
    hashed_transactions = transactions.select(
        card_hash, F.hash("terminal").alias("terminal"), "transaction_day"
    )
    hashed_holders = materialize(
        holders.select(card_hash, xxhash64("client_id").alias("client_id")).distinct()
    )
    multi_city_days = (
        skew_join(
            with_terminal_version(hashed_transactions, encoded_history),
            hashed_holders,
            "card",
        )
        .groupBy(*CLIENT_DAY_KEY)
        .agg(expr("min(terminal_city) <> max(terminal_city) AS travels"))
        .filter("travels")
    )
    card_days = materialize(
        skew_join(multi_city_days, hashed_holders, "client_id").drop(
            "client_id", "travels"
        )
    )
    with_card_hash = transactions.select("*", card_hash)
    return bloom_prefilter(
        with_card_hash, card_days, "card, transaction_day", card_days.count()
    ).drop("card")


def _filter_multi_city_days(events: DataFrame) -> DataFrame:
    """Materialize the events of the few clients who were in more than one city that day."""
    materialized = materialize(events)
    multi_city_days = (
        materialized.groupBy(*CLIENT_DAY_KEY)
        .agg(expr("min(terminal_city) <> max(terminal_city) AS travels"))
        .filter("travels")
    )
    return materialize(skew_join(materialized, multi_city_days, CLIENT_DAY_KEY, "semi"))


def assign_periods(events: DataFrame, limit_seconds: int) -> DataFrame:
    """Keep the events that could have a cross-city match and add their ``period`` of the day."""
    candidates = _filter_multi_city_days(events.filter("terminal_city IS NOT NULL"))
    return candidates.withColumn(
        "period", period_of_day("transaction_date", limit_seconds)
    )


def aggregate_stays(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per client, day, period and city."""
    return events.groupBy(*STAY_KEY).agg(
        expr("min(transaction_date) AS arrived"),
        expr("max(transaction_date) AS departed"),
        expr("count(*) AS visits"),
    )


def find_cross_city_matches(
    events: DataFrame, limit_seconds: int = LIMIT_SECONDS
) -> DataFrame:
    """Find events whose client has a same-day event in another city within the time limit.

    ``settled_at`` is the later of the event's time and that of its earliest match. Only the two
    earliest and two latest stays per period are needed, since at most one of each pair is in the
    event's own city. Each event therefore joins to at most twelve stays.
    """
    bucketed_events = assign_periods(events, limit_seconds)
    period_window = Window.partitionBy(*PERIOD_KEY)
    arrival_rank = row_number().over(period_window.orderBy("arrived", "terminal_city"))
    departure_rank_desc = row_number().over(
        period_window.orderBy(desc("departed"), "terminal_city")
    )
    candidate_stays = (
        aggregate_stays(bucketed_events)
        .withColumn("nth", least(arrival_rank, departure_rank_desc))
        .filter("nth <= 2")
        .selectExpr(
            *CLIENT_DAY_KEY,
            "explode(sequence(period - 1, period + 1)) AS period",
            "terminal_city AS other_city",
            "arrived",
            "departed",
        )
    )
    max_gap = f"INTERVAL {limit_seconds} SECONDS"
    match_condition = f"""
        terminal_city <> other_city
        AND transaction_date BETWEEN arrived - {max_gap} AND departed + {max_gap}
    """
    # Deduplicate simultaneous events first: they take too few bytes for Spark to detect the skew.
    distinct_events = bucketed_events.select(*_EVENT_KEY, "period").distinct()
    matches = (
        skew_join(distinct_events, candidate_stays, PERIOD_KEY, where=match_condition)
        .groupBy(*_EVENT_KEY)
        .agg(expr("greatest(transaction_date, min(arrived)) AS settled_at"))
    )
    if set(events.columns) != set(_EVENT_KEY):
        matches = skew_join(bucketed_events, matches, _EVENT_KEY)
    return matches.select(*events.columns, "settled_at")


def find_different_city_hits(
    events: DataFrame, clients: DataFrame, limit_seconds: int = LIMIT_SECONDS
) -> DataFrame:
    """Return a report row per matched client, city and time; one pair yields two identical rows."""
    matches = find_cross_city_matches(events.select(*_EVENT_KEY), limit_seconds)
    client_details = deduplicate_clients(
        clients.withColumn("fio", full_name()), "passport_num", "fio", "phone"
    )
    return hits.report_rows(
        skew_join(matches, client_details, "client_id").withColumns(
            {
                "transaction_date": col("settled_at"),
                "event_type": lit(hits.DIFFERENT_CITIES),
            }
        )
    )


def find_city_hops(events: DataFrame, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """Find events where the client's next event that day is in another city within the limit."""
    order_by = ["transaction_date", "transaction_id"]
    max_gap = f"INTERVAL {limit_seconds} SECONDS"
    return (
        with_previous(
            _filter_multi_city_days(events),
            CLIENT_DAY_KEY,
            order_by,
            [*order_by, "terminal_city"],
        )
        .filter("previous_1.terminal_city <> terminal_city")
        .filter(f"transaction_date - previous_1.transaction_date <= {max_gap}")
        .selectExpr(
            "client_id",
            "previous_1.*",
            "transaction_date AS lead_date",
            "terminal_city AS lead_city",
        )
    )
