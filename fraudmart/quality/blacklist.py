"""Data quality checks for the blacklist feed and the false negatives its defects cause."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, map_from_arrays, try_element_at

from fraudmart.functions.clock import date_array
from fraudmart.functions.people import passport_digits
from fraudmart.operators.joins import skew_join
from fraudmart.rules.owners import card_holders
from fraudmart.sources.feeds import Feed, MasterData


def find_accumulation_violations(feed: Feed) -> DataFrame:
    """Find passports that drop out or change entry date between consecutive batches in a month."""
    next_dates = {
        a: b for a, b in pairwise(feed.dates) if (a.year, a.month) == (b.year, b.month)
    }
    next_batch_map = map_from_arrays(
        date_array(next_dates), date_array(next_dates.values())
    )
    entries = (
        feed.rows.filter("passport IS NOT NULL")
        .groupBy("batch_date", "passport")
        .agg(
            expr("max_by(entry_date, row_id) AS entry_date"), expr("true AS is_listed")
        )
    )
    expected = entries.select(
        try_element_at(next_batch_map, "batch_date").alias("batch_date"),
        "passport",
        expr("batch_date AS previous_batch_date"),
        expr("entry_date AS previous_entry_date"),
    ).filter("batch_date IS NOT NULL")
    return (
        expected.join(entries, ["batch_date", "passport"], "left")
        .filter("is_listed IS NULL OR entry_date IS DISTINCT FROM previous_entry_date")
        .selectExpr(
            "batch_date",
            "passport",
            "if(is_listed, 'date_changed', 'dropped') AS issue",
            "previous_batch_date",
            "previous_entry_date",
            "entry_date",
        )
    )


def find_format_mismatches(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find clients whose passport matches the blacklist only after normalizing to digits."""
    unmatched = skew_join(_client_passports(clients), blacklist, "passport_num", "anti")
    normalized_blacklist = blacklist.select(
        expr("passport_num AS listed_passport"),
        "first_seen_dt",
        passport_digits("passport_num").alias("digits"),
    )
    normalized_clients = unmatched.withColumn("digits", passport_digits("passport_num"))
    return skew_join(normalized_clients, normalized_blacklist, "digits").drop("digits")


def find_backdated_exposure(
    transactions: DataFrame, master: MasterData, blacklist: DataFrame
) -> DataFrame:
    """Find transactions made after a blacklist entry took effect but before it was delivered."""
    backdated = blacklist.filter("entry_dt < first_seen_dt")
    clients = skew_join(_client_passports(master.clients), backdated, "passport_num")
    cards = (
        skew_join(card_holders(master), clients, "client_id")
        .select("card_num", "passport_num", "entry_dt", "first_seen_dt")
        .distinct()
    )
    in_exposure_window = (
        "transaction_day >= entry_dt AND transaction_day < first_seen_dt"
    )
    return skew_join(
        transactions, cards, "card_num", where=in_exposure_window
    ).selectExpr(
        "transaction_id",
        "passport_num",
        "transaction_date",
        "amount",
        "oper_result",
        "entry_dt",
        "first_seen_dt",
    )


def _client_passports(clients: DataFrame) -> DataFrame:
    return clients.select("client_id", "passport_num").dropna().distinct()
