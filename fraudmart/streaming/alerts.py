"""Apply the fraud rules to the transaction stream and write alerts.

Spark's keyed state would send all rows for a card or client through a single task. Rules that span
deliveries therefore keep their state in a small table: the few rows from just before the last
midnight that could still contribute to an alert. Each micro-batch unions that state with its own
rows, runs the batch rule, and commits the alerts and the new state atomically.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import StreamingQuery

from fraudmart.operators.joins import skew_join
from fraudmart.operators.ranking import first_per_key, top_per_key
from fraudmart.rules import cities, documents, overnight, probing
from fraudmart.scratch import materialize
from fraudmart.session import run_in_parallel
from fraudmart.sources.feeds import MasterData, distinct_days
from fraudmart.streaming.inbox import filter_on_time
from fraudmart.streaming.sink import WarehouseSink
from fraudmart.warehouse.store import Update
from fraudmart.warehouse.tables import Table
from fraudmart.warehouse.transactions import with_transaction_day

BLOCKED_CARD_ALERTS = Table(
    "alert_blocked_cards",
    """transaction_id string, transaction_date timestamp_ntz, card_num string, client_id string,
       reason string, transaction_day date""",
    day_column="transaction_day",
)
CITY_ALERTS = Table(
    "alert_cities",
    "client_id string, terminal_city string, event_dt timestamp_ntz, previous_time timestamp_ntz",
)
RECENT_VISITS = Table(
    "state_recent_visits",
    "client_id string, terminal_city string, event_dt timestamp_ntz",
)
PROBING_ALERTS = Table(
    "alert_amount_probing",
    """card_num string, transaction_id string, event_dt timestamp_ntz, started_at timestamp_ntz,
       first_amount decimal(18,2), final_amount decimal(18,2)""",
)
OPEN_CHAINS = Table(
    "state_open_chains",
    """card_num string, transaction_id string, transaction_date timestamp_ntz,
       amount decimal(18,2), oper_result string""",
)


def near_day_end_sql(day: date, time_col: str, seconds: int) -> str:
    """Return a SQL predicate that is true if ``time_col`` plus ``seconds`` falls after ``day``."""
    return f"CAST({time_col} + INTERVAL {seconds} SECONDS AS DATE) > DATE '{day}'"


def start_blocked_card_alerts(
    transactions: DataFrame, sink: WarehouseSink, read_blocks: Callable[[], DataFrame]
) -> StreamingQuery:
    """Alert once per transaction, client and block reason, even for late or duplicate rows.

    ``read_blocks`` returns the current ``documents.card_blocks``. Alerts are deduplicated against
    those stored for the same transaction day, so there is no streaming state to grow or expire.
    """
    columns = BLOCKED_CARD_ALERTS.columns

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        block_reasons = read_blocks().unpivot(
            ["card_num", "client_id"],
            list(documents.BLOCK_REASONS),
            "reason",
            "blocked_from",
        )
        alerts = materialize(
            documents.join_card_blocks(batch_df, block_reasons)
            .select(*columns)
            .distinct()
        )
        existing_alerts = update.read(
            BLOCKED_CARD_ALERTS, distinct_days(alerts, "transaction_day")
        )
        update.append(
            BLOCKED_CARD_ALERTS, alerts.join(existing_alerts, columns, "anti")
        )

    events = transactions.select(
        "transaction_id", "transaction_date", "card_num"
    ).dropna()
    return sink.start(
        "blocked_card_alerts", with_transaction_day(events), process_batch
    )


def start_city_alerts(
    transactions: DataFrame,
    sink: WarehouseSink,
    master: MasterData,
    read_terminal_history: Callable[[], DataFrame],
    limit_seconds: int = cities.LIMIT_SECONDS,
) -> StreamingQuery:
    """Alert when a client turns up in a second city within the limit, also across midnight.

    Per client, only the last visits to its two latest cities are remembered: whichever city comes
    next, one of the two is the latest visit elsewhere.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        days = distinct_days(batch_df, "transaction_day")
        visits = materialize(
            cities.build_location_events(batch_df, master, read_terminal_history())
            .filter("terminal_city IS NOT NULL")
            .selectExpr("client_id", "terminal_city", "transaction_date AS event_dt")
            .unionByName(update.read(RECENT_VISITS))
        )
        last_visits = visits.groupBy("client_id", "terminal_city").agg(
            expr("max(event_dt) AS event_dt")
        )

        def write_alerts() -> None:
            multi_city_clients = (
                last_visits.groupBy("client_id").count().filter("count > 1")
            )
            candidate_visits = skew_join(
                visits, multi_city_clients, "client_id", "semi"
            ).distinct()
            arrivals = overnight.find_cross_city_arrivals(
                candidate_visits, limit_seconds
            )
            update.append(CITY_ALERTS, arrivals.filter(f"event_dt >= DATE '{days[0]}'"))

        def save_state() -> None:
            recent = last_visits.filter(
                near_day_end_sql(days[-1], "event_dt", limit_seconds)
            )
            latest_first = [desc("event_dt"), "terminal_city"]
            last_two_cities = top_per_key(recent, ["client_id"], latest_first, 2, "nth")
            update.replace(RECENT_VISITS, last_two_cities)

        run_in_parallel(update.spark, write_alerts, save_state)

    events = with_transaction_day(filter_on_time(transactions)).select(
        "transaction_id", "transaction_date", "transaction_day", "card_num", "terminal"
    )
    return sink.start("city_alerts", events, process_batch)


def start_probing_alerts(
    transactions: DataFrame,
    sink: WarehouseSink,
    chain_length: int = probing.CHAIN_LENGTH,
    limit_seconds: int = probing.LIMIT_SECONDS,
) -> StreamingQuery:
    """Alert on amount probing per card, including chains that span midnight and two deliveries."""

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        last_day = distinct_days(batch_df)[-1]
        deduped = first_per_key(
            batch_df, [*probing.CARD_KEY, *probing.ORDER], ["row_id"]
        )
        open_chains = update.read(OPEN_CHAINS)
        attempts = materialize(
            deduped.select(*OPEN_CHAINS.columns).unionByName(open_chains)
        )

        def write_alerts() -> None:
            chains = probing.find_probing_chains(
                attempts, probing.CARD_KEY, chain_length, limit_seconds
            )
            column_renames = {"transaction_date": "event_dt", "amount": "final_amount"}
            update.append(PROBING_ALERTS, chains.withColumnsRenamed(column_renames))

        def save_state() -> None:
            # Keep at most chain_length - 1 rows per card, so state alone cannot repeat an alert.
            recent = attempts.filter(
                near_day_end_sql(last_day, "transaction_date", limit_seconds)
            )
            latest_first = [desc(column) for column in probing.ORDER]
            last_attempts = top_per_key(
                recent, probing.CARD_KEY, latest_first, chain_length - 1, "nth"
            )
            update.replace(OPEN_CHAINS, last_attempts)

        run_in_parallel(update.spark, write_alerts, save_state)

    events = filter_on_time(transactions).dropna(subset=["card_num", "transaction_id"])
    return sink.start(
        "probing_alerts", events.drop("oper_type", "terminal"), process_batch
    )
