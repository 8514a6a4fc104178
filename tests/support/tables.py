"""Helpers for building small test tables and comparing results as multisets."""

import re
from collections import Counter
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fraudmart import schemas
from fraudmart.warehouse import tables

SCHEMAS = {
    "transaction_feed": schemas.TRANSACTION_FEED,
    "terminal_snapshots": schemas.TERMINAL_FEED,
    "blacklist_feed": schemas.BLACKLIST_FEED,
    "bank_cards": schemas.CARDS,
    "bank_accounts": schemas.ACCOUNTS,
    "bank_clients": schemas.CLIENTS,
    "landing_files": schemas.LANDING_FILES,
    "case_verdicts": schemas.CASE_VERDICTS,
}
_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal": pa.decimal128(18, 2),
}


def day(number: int) -> date:
    """Return the date of a test day. Day 1 is 8 March 2024, so New York's DST starts on day 3."""
    return date(2024, 3, 7) + timedelta(number)


def timestamp_at(time_of_day: str, day_number: int = 1) -> datetime:
    return datetime.combine(day(day_number), time.fromisoformat(time_of_day))


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts, or tuples in schema order. Omitted fields are null."""
    types = {
        name: _TYPES[sql_type]
        for name, sql_type in re.findall(r"(\w+) +([a-z_]+)", schema)
    }
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **rows_by_table) -> Path:
    """Write every raw table as Parquet. Tables not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return folder


def operation(number: int, event_time: datetime | None, **overrides) -> dict:
    """Build a transaction feed row, by default successful and delivered on its transaction date."""
    return {
        "row_id": number,
        "batch_date": event_time and event_time.date(),
        "transaction_id": f"T{number:03}",
        "transaction_date": event_time,
        "card_num": "X",
        "oper_result": "SUCCESS",
        "terminal": "A",
        **overrides,
        "amount": Decimal(overrides.get("amount", 100)),
    }


def make_single_client_tables(**overrides) -> dict:
    """Build master data tables with one synthetic client who holds card X."""
    client = {
        "first_name": "Ида",
        "patronymic": "Ли",
        "last_name": "Тест",
        "passport_num": "P1",
    }
    return {
        "bank_cards": [("X", "A1")],
        "bank_accounts": [("A1", overrides.pop("valid_to", None), "VIP-1")],
        "bank_clients": [{"client_id": "VIP-1", **client, **overrides}],
    }


def run_sql(folder: Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB over the folder's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def as_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def snapshot_warehouse(warehouse) -> dict:
    """Return every table's rows and the job progress from the latest warehouse state."""
    state = warehouse.latest()
    assert set(state.folders) <= {table.name for table in tables.ALL}
    rows_by_table = {
        table.name: as_multiset(state.read(table))
        for table in tables.ALL
        if state.has(table)
    }
    return rows_by_table | state.progress
