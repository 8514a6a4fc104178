"""Checks for terminal data issues that affect the cross-city rule."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart.functions.measures import success_amount
from fraudmart.operators.history import OPENED_ON
from fraudmart.operators.joins import skew_join
from fraudmart.rules.cities import find_cross_city_matches
from fraudmart.scratch import materialize
from fraudmart.sources.feeds import Feed
from fraudmart.warehouse.terminals import build_terminal_history, with_terminal_version


def find_unlisted_terminal_traffic(
    transactions: DataFrame, snapshots: Feed
) -> DataFrame:
    """Summarize activity on terminals missing from that day's snapshot, whose city is unknown."""
    history = materialize(build_terminal_history(snapshots).drop("terminal_address"))
    first_listed = history.groupBy(expr("terminal_id AS terminal")).agg(
        expr(f"min({OPENED_ON}) AS first_listed")
    )
    has_snapshot = (
        f"transaction_day >= DATE '{snapshots.dates[0]}'"
        if snapshots.dates
        else "false"
    )
    eligible = transactions.filter(f"terminal IS NOT NULL AND {has_snapshot}")
    unmatched = with_terminal_version(eligible, history, "anti")
    status_expr = """
        CASE
            WHEN first_listed IS NULL THEN 'never_listed'
            WHEN first_listed > transaction_day THEN 'not_yet_listed'
            ELSE 'removed'
        END AS status
    """
    return (
        skew_join(unmatched, first_listed, "terminal", "left")
        .groupBy("terminal", expr(status_expr))
        .agg(
            expr("count(*) AS transaction_count"),
            expr("count(DISTINCT card_num) AS card_count"),
            success_amount(),
            expr("min(transaction_date) AS first_time"),
            expr("max(transaction_date) AS last_time"),
        )
    )


def find_spelling_false_positives(events: DataFrame) -> DataFrame:
    """Find location events flagged by the cross-city rule only because of spelling variants.

    City names are equivalent if they differ only in case, surrounding spaces or Unicode form.
    Normalizing names can only remove matches, so only the flagged events are re-evaluated.
    """
    flagged = materialize(find_cross_city_matches(events).drop("settled_at"))
    city_window = "OVER (PARTITION BY collate(trim(terminal_city), 'UNICODE_CI'))"
    canonical_names = (
        flagged.select("terminal_city")
        .distinct()
        .withColumn("one_spelling", expr(f"min(terminal_city) {city_window}"))
    )
    normalized = skew_join(flagged, canonical_names, "terminal_city").selectExpr(
        "* EXCEPT (terminal_city, one_spelling)", "one_spelling AS terminal_city"
    )
    return flagged.join(
        find_cross_city_matches(normalized), ["client_id", "transaction_id"], "anti"
    ).select("client_id", "transaction_id", "transaction_date", "terminal_city")
