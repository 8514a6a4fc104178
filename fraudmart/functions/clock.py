"""Arithmetic on wall-clock times (``timestamp_ntz``), independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` are avoided because they convert through the
session time zone and shift timestamps that fall in a daylight saving time gap.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_SECOND = 1_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> Column:
    """Return the exact elapsed time between two timestamp columns, as decimal seconds."""
    return expr(f"CAST({end} - {start} AS DECIMAL(18,6))")


def epoch_micros(timestamp: str) -> Column:
    return (seconds_between(_EPOCH, timestamp) * MICROS_PER_SECOND).cast("bigint")


def period_of_day(timestamp: str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` between midnight and the timestamp."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return expr(f"CAST({timestamp} - {midnight} AS BIGINT) DIV {seconds}")


def period_start(timestamp: str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of ``seconds`` since midnight."""
    midnight = expr(f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)")
    return midnight + period_of_day(timestamp, seconds) * expr(
        f"INTERVAL {seconds} SECONDS"
    )


def format_timestamp(timestamp: str) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return expr(f"substring_index(CAST({timestamp} AS STRING), '.', 1)")


def date_array(days: Iterable[date]) -> Column:
    """Return an array literal of the given dates."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"CAST(array({literals}) AS ARRAY<DATE>)")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Build an ``IN`` predicate on a date column that can be pushed down to the file scan."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{column} IN ({literals})" if literals else "false")


def is_in_date_range(column: str, first_day: date, last_day: date) -> Column:
    return expr(f"{column} BETWEEN DATE '{first_day}' AND DATE '{last_day}'")
