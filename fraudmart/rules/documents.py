"""Rules that detect transactions with an expired or blacklisted passport, or an expired contract.

A document is invalid on and after its expiry date; a null expiry date means it never expires. The
rules apply regardless of the transaction result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from fraudmart.operators.joins import bloom_prefilter, skew_join
from fraudmart.rules import hits
from fraudmart.scratch import materialize
from fraudmart.sources.feeds import MasterData

PASSPORT_REASONS = ("passport_expired", "passport_blacklisted")
ACCOUNT_REASONS = ("account_expired",)
BLOCK_REASONS = PASSPORT_REASONS + ACCOUNT_REASONS

_INVALID_FROM = {
    hits.BAD_PASSPORT: "least(passport_valid_to, first_seen_dt)",
    hits.BAD_ACCOUNT: "account_valid_to",
}


def find_invalid_document_hits(
    transactions: DataFrame,
    owners: DataFrame,
    event_types: Sequence[str] = tuple(_INVALID_FROM),
    last_day: date = date.max,
) -> DataFrame:
    """Return a report row per transaction, card owner and rule violated on the transaction day.

    The passport rule requires ``owners`` to be enriched by ``with_blacklist_date``. Pass the latest
    transaction day as ``last_day`` to filter out owners whose documents are still valid on that
    day (the vast majority) before the join.
    """
    stack_args = ", ".join(
        f"'{event_type}', {_INVALID_FROM[event_type]}" for event_type in event_types
    )
    is_invalid = " OR ".join(
        f"{_INVALID_FROM[rule]} <= DATE '{last_day}'" for rule in event_types
    )
    blocks = owners.filter(is_invalid).selectExpr(
        *("card_num", "passport_num", "fio", "phone"),
        f"stack({len(event_types)}, {stack_args}) AS (event_type, blocked_from)",
    )
    active_blocks = blocks.filter(f"blocked_from <= DATE '{last_day}'")
    blocked_cards = materialize(active_blocks.select("card_num"))
    candidates = bloom_prefilter(
        transactions, blocked_cards, "card_num", blocked_cards.count()
    )
    return hits.report_rows(join_card_blocks(candidates, active_blocks))


def with_blacklist_date(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``first_seen_dt``, the date each ``passport_num`` was first blacklisted, or null."""
    blacklist_dates = blacklist.select("passport_num", "first_seen_dt")
    return skew_join(df, blacklist_dates, "passport_num", "left")


def join_card_blocks(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each transaction to every block active on its card on the transaction day."""
    return skew_join(
        transactions, blocks, "card_num", where="blocked_from <= transaction_day"
    )


def card_blocks(
    master: MasterData, blacklist: DataFrame, last_day: date = date.max
) -> DataFrame:
    """Return one row per card and client blocked on or before ``last_day``.

    Each ``BLOCK_REASONS`` column holds that reason's effective date, or null if it never applies.
    ``blocked_from`` is the earliest of them. Duplicate master rows are aggregated before each join.
    """
    clients = (
        with_blacklist_date(master.clients, blacklist)
        .groupBy("client_id")
        .agg(
            expr("min(passport_valid_to) AS passport_expired"),
            expr("min(first_seen_dt) AS passport_blacklisted"),
        )
    )
    accounts = master.accounts.groupBy("account", expr("client AS client_id")).agg(
        expr("min(valid_to) AS account_expired")
    )
    blocked_accounts = (
        skew_join(accounts, clients, "client_id")
        .withColumn("blocked_from", least(*BLOCK_REASONS))
        .filter(f"blocked_from <= DATE '{last_day}'")
    )
    return (
        skew_join(
            master.cards.filter("card_num IS NOT NULL"), blocked_accounts, "account"
        )
        .groupBy("card_num", "client_id")
        .agg(
            *(
                expr(f"min({column}) AS {column}")
                for column in ("blocked_from", *BLOCK_REASONS)
            )
        )
    )


def build_stop_list(master: MasterData, blacklist: DataFrame, as_of: date) -> DataFrame:
    """Return the cards blocked as of the given date, with a boolean flag per block reason."""
    as_of_sql = f"DATE '{as_of}'"
    return (
        card_blocks(master, blacklist, as_of)
        .groupBy("card_num")
        .agg(
            expr(f"{as_of_sql} AS as_of"),
            expr("min(blocked_from) AS blocked_from"),
            *(
                expr(f"(min({reason}) <= {as_of_sql}) IS TRUE AS {reason}")
                for reason in BLOCK_REASONS
            ),
        )
    )
