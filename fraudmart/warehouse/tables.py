"""Warehouse table definitions."""

from dataclasses import dataclass

from fraudmart import schemas


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. ``day_column`` is its date partition column, if any.

    If ``day_expression`` is set, that column is derived for partitioning and hidden from readers.
    """

    name: str
    schema: str
    day_column: str | None = None
    day_expression: str | None = None

    @property
    def columns(self) -> list[str]:
        return schemas.column_names(self.schema)


def find_declared_tables(namespace: dict) -> tuple[Table, ...]:
    """Return the ``Table`` instances in a module namespace."""
    return tuple(value for value in namespace.values() if isinstance(value, Table))


CARDS = Table("bank_cards", schemas.CARDS)
ACCOUNTS = Table("bank_accounts", schemas.ACCOUNTS)
CLIENTS = Table("bank_clients", schemas.CLIENTS)
CLIENT_DIMENSION = Table("dwh_dim_clients", schemas.CLIENTS)

TRANSACTIONS = Table(
    "dwh_fact_transactions",
    f"{schemas.TRANSACTION}, batch_date date, row_id bigint, transaction_day date",
    day_column="transaction_day",
)
BLACKLIST = Table(
    "dwh_fact_passport_blacklist",
    "passport_num string, entry_dt date, first_seen_dt date, last_seen_dt date, last_row_id bigint",
)
TERMINAL_HISTORY = Table(
    "dwh_dim_terminals_hist",
    f"""{schemas.TERMINAL}, deleted_flg int, effective_from timestamp_ntz,
        effective_to timestamp_ntz""",
    day_column="valid_until",
    day_expression="CAST(effective_to AS DATE)",
)
REPORT = Table(
    "rep_fraud",
    """event_dt timestamp_ntz, passport string, fio string, phone string, event_type string,
       report_dt date""",
    day_column="report_dt",
)
REPORT_CORRECTIONS = Table(
    "rep_fraud_corrections",
    f"{REPORT.schema}, copies_before bigint, copies_after bigint",
)
STOP_LIST = Table(
    "rep_card_stop_list",
    """card_num string, as_of date, blocked_from date, passport_expired boolean,
       passport_blacklisted boolean, account_expired boolean""",
)

# Staging tables for the most recently loaded delivery of each feed.
STAGED_TRANSACTIONS = Table("stg_transactions", schemas.TRANSACTION_FEED)
STAGED_TERMINALS = Table("stg_terminals", schemas.TERMINAL_FEED)
STAGED_BLACKLIST = Table("stg_passport_blacklist", schemas.BLACKLIST_FEED)

# Parsed landing files, with each row's source file and line or row number.
TRANSACTION_LINES = Table(
    "stg_transaction_files",
    f"file_path string, line_no bigint, batch_date date, {schemas.TRANSACTION}",
)
TERMINAL_SHEETS = Table(
    "stg_terminal_files",
    f"file_path string, row_no bigint, batch_date date, {schemas.TERMINAL}",
)
BLACKLIST_SHEETS = Table(
    "stg_passport_blacklist_files",
    "file_path string, row_no bigint, batch_date date, passport_num string, entry_dt date",
)

REJECTED_TRANSACTIONS = Table(
    "quarantine_transactions",
    f"{schemas.TRANSACTION_FEED}, reason string, kept_row_id bigint",
)
REJECTED_TERMINALS = Table(
    "quarantine_terminals", f"{schemas.TERMINAL_FEED}, reason string"
)
REJECTED_LINES = Table(
    "quarantine_lines",
    "file_path string, line_no bigint, batch_date date, reason string, raw_line string",
)
UNREADABLE_FILES = Table(
    "quarantine_files", "file_path string, feed string, batch_date date, problem string"
)

LOAD_LOG = Table(
    "meta_load_log",
    """batch_date date, transactions_added bigint, transactions_rejected bigint,
       blacklist_size bigint, versions_opened bigint, versions_closed bigint,
       open_terminals bigint""",
)
LOADED_FILES = Table(
    "meta_loaded_files",
    """file_path string, folder string, feed string, batch_date date, file_no bigint,
       size_bytes bigint, modified_at timestamp""",
)

ALL = find_declared_tables(globals())
