"""Terminal-level and city-level analytics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from fraudmart.functions.clock import seconds_between
from fraudmart.functions.measures import DECLINED, reject_count, success_amount, total
from fraudmart.operators.joins import skew_join
from fraudmart.operators.ordered import (
    RunningAggregate,
    compute_median_bounds,
    with_running,
)
from fraudmart.operators.ranking import top_per_key
from fraudmart.scratch import materialize
from fraudmart.warehouse.terminals import with_terminal_version


def build_turnover_rollup(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Roll up turnover and declines by day, city and terminal type, with city and day subtotals."""
    per_terminal = transactions.groupBy("transaction_day", "terminal").agg(
        expr("count(*) AS operations"), reject_count(), success_amount()
    )
    group_keys = ["transaction_day", "terminal_city", "terminal_type"]
    return (
        with_terminal_version(per_terminal, history, "left")
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            expr(
                "array('day_city_type', 'day_city', 'day')[bit_count(grouping_id())] AS grain"
            ),
            expr("sum(operations) AS transaction_count"),
            expr("sum(reject_count) AS reject_count"),
            expr("sum(reject_count) / sum(operations) AS reject_share"),
            total("success_amount").alias("success_amount"),
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def rank_terminals_by_risk(
    transactions: DataFrame, flagged: DataFrame, terminals: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each city's top terminals by ``flagged`` count, breaking ties by fewest transactions."""
    flags = flagged.distinct().withColumn("is_flagged", lit(True))
    counts = (
        transactions.join(flags, "transaction_id", "left")
        .groupBy(expr("terminal AS terminal_id"))
        .agg(
            expr("count(*) AS transaction_count"),
            expr("count(is_flagged) AS flagged_count"),
        )
        .filter("flagged_count > 0")
        .join(terminals.filter("terminal_city IS NOT NULL"), "terminal_id")
    )
    order_by = [desc("flagged_count"), "transaction_count", "terminal_id"]
    return top_per_key(
        counts, ["terminal_city"], order_by, top_n, "city_rank"
    ).selectExpr(
        "terminal_city",
        "city_rank",
        "terminal_id",
        "transaction_count",
        "flagged_count",
        "flagged_count / transaction_count AS flagged_share",
    )


def find_decline_streaks(transactions: DataFrame, min_length: int = 4) -> DataFrame:
    """Find consecutive declines per terminal, grouped by the next non-declined transaction."""
    order_by = ["transaction_date", "transaction_id"]
    sort_key = f"struct({', '.join(order_by)})"
    terminal_transactions = transactions.filter("terminal IS NOT NULL").selectExpr(
        "terminal",
        *order_by,
        f"{DECLINED} AS declined",
        f"if({DECLINED}, card_num, NULL) AS card_num",
    )
    next_non_decline = RunningAggregate(
        "min", f"if(declined, NULL, {sort_key})", backwards=True
    )
    return (
        with_running(
            terminal_transactions, ["terminal"], order_by, ended_by=next_non_decline
        )
        .filter("declined")
        .groupBy("terminal", "ended_by")
        .agg(
            expr(f"min({sort_key}).transaction_id AS first_id"),
            expr("min(transaction_date) AS started_at"),
            expr("max(transaction_date) AS ended_at"),
            expr("count(*) AS run_length"),
            expr("count(DISTINCT card_num) AS card_count"),
        )
        .filter(f"run_length >= {min_length}")
        .selectExpr("* EXCEPT (ended_by)", "ended_by.transaction_date AS next_time")
    )


def summarize_hop_routes(hops: DataFrame) -> DataFrame:
    """Compute hop count, distinct clients and exact median time gap per ordered pair of cities."""
    route_keys = ["from_city", "to_city"]
    hops = materialize(
        hops.withColumn(
            "gap", seconds_between("transaction_date", "lead_date")
        ).selectExpr(
            "terminal_city AS from_city", "lead_city AS to_city", "client_id", "gap"
        )
    )
    medians = compute_median_bounds(hops, route_keys, "gap").selectExpr(
        *route_keys, "double((lower_middle + upper_middle) / 2) AS median_seconds"
    )
    return (
        hops.groupBy(*route_keys)
        .agg(
            expr("count(*) AS hop_count"),
            expr("count(DISTINCT client_id) AS client_count"),
        )
        .join(medians, route_keys)
    )


def find_common_points_of_purchase(
    transactions: DataFrame,
    verdicts: DataFrame,
    lookback_hours: int = 96,
    min_cards: int = 2,
) -> DataFrame:
    """Find terminals where several cards were used shortly before their first confirmed fraud.

    ``lift`` is the terminal's share of such cards divided by the overall share of defrauded cards.
    """
    card_transactions = materialize(
        transactions.filter("card_num IS NOT NULL")
        .join(verdicts.filter("is_fraud"), "transaction_id", "left")
        .select("card_num", "terminal", "transaction_date", "is_fraud")
    )
    first_fraud_time = expr(
        "min(transaction_date) FILTER (WHERE is_fraud) AS fraud_time"
    )
    cards = materialize(card_transactions.groupBy("card_num").agg(first_fraud_time))
    defrauded_share = cards.selectExpr(
        "try_divide(count(fraud_time), count(*))"
    ).scalar()
    is_exposed = f"""
        transaction_date < fraud_time
        AND transaction_date >= fraud_time - INTERVAL {lookback_hours} HOURS
    """
    return (
        skew_join(
            card_transactions.filter("terminal IS NOT NULL"),
            cards.dropna(),
            "card_num",
            "left",
        )
        .groupBy("terminal", "card_num")
        .agg(expr(f"bool_or({is_exposed}) AS is_exposed"))
        .groupBy("terminal")
        .agg(
            expr("count_if(is_exposed) AS exposed_cards"), expr("count(*) AS all_cards")
        )
        .filter(f"exposed_cards >= {min_cards}")
        .withColumn("lift", expr("exposed_cards / all_cards") / defrauded_share)
    )
