"""Export the cumulative report as a directory of CSV files, each with a header row."""

import hashlib
import re
import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    when,
)

from fraudmart.functions.clock import format_timestamp
from fraudmart.paths import Location, ScratchFolder, SharedPath, map_concurrently
from fraudmart.plans.daily_load import withdrawn_days
from fraudmart.plans.reporting import reported_days
from fraudmart.scratch import materialize, scratch_scope
from fraudmart.session import run_in_parallel
from fraudmart.warehouse import tables
from fraudmart.warehouse.store import State

# Sidecar file holding a fingerprint of the export's source partitions. Readers skip this file.
_ORIGIN_COLUMN = "_origin"
_EXPORT_NAME_PATTERN = re.compile(r"report_([0-9]{4}-[0-9]{2}-[0-9]{2})[.]csv")
# The low 33 bits of monotonically_increasing_id() are the zero-based row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1
_EXPORT_BATCH_SIZE = 16


def export_name(day: date) -> str:
    return f"report_{day}.csv"


def export_path(spark: SparkSession, reports: Location, day: date) -> SharedPath:
    return SharedPath(spark, reports) / export_name(day)


def export_report(state: State, reports: Location, day: date) -> SharedPath:
    """Export all report rows through ``day`` to ``reports``, alongside earlier exports."""
    export_days(state, reports, [day])
    return export_path(state.spark, reports, day)


def refresh_exports(state: State, reports: Location) -> None:
    """Create missing exports for reported days and replace stale ones.

    Days before the oldest remaining export are treated as purged and are not exported again.
    Exports of withdrawn days are moved to ``_replaced``.
    """
    reports_dir = SharedPath(state.spark, reports)
    for day in withdrawn_days(state):
        _archive_existing_export(reports_dir, day)
    matches = map(_EXPORT_NAME_PATTERN.fullmatch, reports_dir.names())
    oldest_export_day = min((match[1] for match in matches if match), default="")
    days = sorted(day for day in reported_days(state) if str(day) >= oldest_export_day)

    def is_current(day: date) -> bool:
        origin_path = export_path(state.spark, reports, day) / _ORIGIN_COLUMN
        return origin_path.exists() and origin_path.read_text() == _origin(state, day)

    stale_days = [
        day
        for day, current in zip(days, map_concurrently(is_current, days))
        if not current
    ]
    if stale_days:
        export_days(state, reports, stale_days)


def export_days(state: State, reports: Location, days: Sequence[date]) -> None:
    """Write the exports for multiple days from a single scan of the report.

    Each export is staged and renamed to its final path only when complete. Any existing export is
    archived in ``_replaced``, since downstream consumers may have acted on it.
    """
    reports_dir = SharedPath(state.spark, reports)
    staging_dir = ScratchFolder(reports_dir, "_drafts")
    staging_paths = {day: staging_dir / f"day={day}" for day in sorted(days)}

    # Write each day separately: a single write would sort one copy of each record per export.
    def write_export(records_df: DataFrame, day: date) -> None:
        writer = _build_export_lines(records_df, day).write.option(
            "maxRecordsPerFile", 0
        )
        writer.text(str(staging_paths[day]), lineSep="\r\n")

    with scratch_scope(state.spark):
        records_df = materialize(
            _to_csv_records(
                state.scan(tables.REPORT, _list_partitions_up_to(state, max(days)))
            )
        )
        jobs = [partial(write_export, records_df, day) for day in staging_paths]
        for start in range(0, len(jobs), _EXPORT_BATCH_SIZE):
            run_in_parallel(state.spark, *jobs[start : start + _EXPORT_BATCH_SIZE])
    map_concurrently(
        lambda day: (staging_paths[day] / _ORIGIN_COLUMN).create_text(
            _origin(state, day)
        ),
        days,
    )
    for day, staging_path in staging_paths.items():
        _archive_existing_export(reports_dir, day)
        staging_path.move_to(reports_dir / export_name(day))
    staging_dir.remove()


def read_exports(
    spark: SparkSession, reports: Location, days: Sequence[date]
) -> DataFrame:
    """Read exports as string columns, prepending ``export_name``. Empty fields become null."""
    schema = ", ".join(f"{column} string" for column in tables.REPORT.columns)
    # With a CRLF separator, the reader would also rewrite CRLF inside fields. Split on LF instead
    # and trim the trailing CR from the last field.
    reader = spark.read.options(header=True, escape='"', multiLine=True, lineSep="\n")
    paths = [export_path(spark, reports, day).pattern for day in days]
    return reader.csv(paths, schema).selectExpr(
        "element_at(split(_metadata.file_path, '/'), -2) AS export_name",
        "* EXCEPT (report_dt)",
        r"trim(TRAILING '\r' FROM report_dt) AS report_dt",
    )


def read_export(spark: SparkSession, reports: Location, day: date) -> DataFrame:
    """Read one export as string columns. Empty fields become null."""
    return read_exports(spark, reports, [day]).drop("export_name")


def _archive_existing_export(reports_dir: SharedPath, day: date) -> None:
    export_dir = reports_dir / export_name(day)
    if export_dir.exists():
        export_dir.move_to(
            reports_dir / "_replaced" / f"{export_name(day)}.{uuid.uuid4().hex}"
        )


def _list_partitions_up_to(state: State, day: date) -> list[str]:
    return state.partitions(
        tables.REPORT, (d for d in state.days(tables.REPORT) if d <= day)
    )


def _origin(state: State, day: date) -> str:
    return hashlib.sha256(
        " ".join(sorted(_list_partitions_up_to(state, day))).encode()
    ).hexdigest()


def _to_csv_records(report_df: DataFrame) -> DataFrame:
    """Serialize each row to a CSV ``record``, keeping its ``report_dt``.

    Spark's CSV writer is not used because it rewrites line breaks inside fields.
    """
    formatted_df = report_df.withColumn("event_dt", format_timestamp("event_dt"))
    record = concat_ws(",", *map(_escape_csv_field, tables.REPORT.columns))
    # An undated placeholder row ensures that even an empty report has a task to write the header.
    placeholder_df = report_df.sparkSession.sql(
        "SELECT CAST(NULL AS DATE), CAST(NULL AS STRING)"
    )
    return (
        formatted_df.select("report_dt", record.alias("record"))
        .union(placeholder_df)
        .hint("rebalance")
    )


def _build_export_lines(records_df: DataFrame, day: date) -> DataFrame:
    """Return the CSV lines for a day's export, with a header at the start of each partition."""
    return (
        records_df.selectExpr(
            "*", f"(monotonically_increasing_id() & {_ROW_INDEX_MASK}) = 0 AS is_first"
        )
        .withColumn(
            "is_record", expr("explode(if(is_first, array(false, true), array(true)))")
        )
        .filter(f"report_dt <= DATE '{day}' OR NOT is_record")
        .selectExpr(
            f"if(is_record, record, '{','.join(tables.REPORT.columns)}') AS line"
        )
    )


def _escape_csv_field(column: str) -> Column:
    """Quote and escape the column's values according to RFC 4180."""
    text = coalesce(col(column).cast("string"), lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
