"""Explicit schemas for the bank's inputs. Schema inference is never used.

Business keys are strings: leading zeros matter, account numbers overflow a bigint, and some client
IDs contain letters. Timestamps are in the bank's local time, without a time zone.
"""

import re

TRANSACTION = """
    transaction_id string, transaction_date timestamp_ntz, amount decimal(18,2), card_num string,
    oper_type string, oper_result string, terminal string
"""
TERMINAL = "terminal_id string, terminal_type string, terminal_city string, terminal_address string"

# Every feed row records its batch (batch_date) and its position in that batch (row_id).
TRANSACTION_FEED = f"row_id bigint, batch_date date, {TRANSACTION}"
TERMINAL_FEED = f"row_id bigint, batch_date date, {TERMINAL}"
BLACKLIST_FEED = "row_id bigint, batch_date date, passport string, entry_date date"

CARDS = "card_num string, account string, create_dt date, update_dt date"
ACCOUNTS = (
    "account string, valid_to date, client string, create_dt date, update_dt date"
)
CLIENTS = """
    client_id string, last_name string, first_name string, patronymic string, date_of_birth date,
    passport_num string, passport_valid_to date, phone string, create_dt date, update_dt date
"""

LANDING_FILES = "file_path string, content binary"
CASE_VERDICTS = (
    "case_id bigint, transaction_id string, decided_on date, is_fraud boolean"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, in order."""
    return re.findall(r"(?:^|,)\s*([a-z_]\w*)\s", schema)
