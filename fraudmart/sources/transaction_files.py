"""Parse semicolon-delimited transaction files into typed rows, tracking every rejected line.

Spark's CSV source is unsuitable: it binds columns by position while column order varies by office,
parses ``1046,40`` as 104640, and cannot report which line failed. The files are instead read as
splittable text, so a large file is spread across many tasks, and parsed with built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart import schemas
from fraudmart.operators.joins import skew_join
from fraudmart.scratch import materialize
from fraudmart.sources.landing import FeedFile, LandingArea, build_file_listing

_COLUMNS = schemas.column_names(schemas.TRANSACTION)

# File format patterns. Only a leading quote opens a quoted field; quotes inside it are doubled.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^;]*+'
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_AMOUNT_PATTERN = r"^-?\d{1,16}([.,]\d{1,2})?\z"


@dataclass(frozen=True)
class TransactionFiles:
    """Non-empty ``lines`` from readable files, plus ``unreadable`` files and why they failed."""

    lines: DataFrame
    unreadable: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Valid lines as typed rows."""
        valid = self.lines.filter("reason IS NULL")
        return valid.select("file_path", "line_no", "batch_date", *_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        """Rejected lines, each with the first validation check it failed."""
        invalid = self.lines.filter("reason IS NOT NULL")
        return invalid.select(
            "file_path", "line_no", "batch_date", "reason", "raw_line"
        )


def read_transactions(
    landing: LandingArea, files: Sequence[FeedFile]
) -> TransactionFiles:
    """Parse the files into a scratch table, which stays usable after they have been archived."""
    raw_lines = landing.spark.read.text(landing.locations(files), lineSep="\n").select(
        landing.scanned_file_path(),
        expr("_metadata.file_block_start AS block"),
        expr("monotonically_increasing_id() AS position"),
        expr("is_valid_utf8(value) AS is_utf8"),
        expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS raw_line"
        ),
    )
    layouts = materialize(
        _parse_headers(raw_lines, build_file_listing(landing.spark, files))
    )
    parsed = materialize(
        _parse_lines(
            skew_join(raw_lines, layouts.filter("problem IS NULL"), "file_path")
        )
    )
    unreadable = layouts.filter("problem IS NOT NULL")
    return TransactionFiles(
        _with_line_numbers(parsed).filter("line_no > 1 AND NOT raw_line <=> ''"),
        unreadable.select("file_path", "feed", "batch_date", "problem"),
    )


def _parse_headers(raw_lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each file's business column indexes (``places``) and its ``problem``, if any."""
    # Collapse non-header lines into one group first. Running min_by on all lines would sort them.
    is_header_candidate = (
        """block = 0 AND contains(replace(raw_line, '"'), 'transaction_id')"""
    )
    headers = (
        raw_lines.groupBy(
            "file_path", expr(f"if({is_header_candidate}, raw_line, '') AS line")
        )
        .agg(
            expr("bool_and(is_utf8) AS is_utf8"),
            expr("min(position) FILTER (WHERE block = 0) AS position"),
        )
        .groupBy("file_path")
        .agg(
            expr("bool_and(is_utf8) AS is_utf8"),
            expr("min_by(line, position) AS header"),
        )
    )
    indexes_sql = ", ".join(
        f"array_position(names, '{column}') - 1" for column in _COLUMNS
    )
    problem_sql = """
        CASE
            WHEN header IS NULL THEN 'empty'
            WHEN NOT is_utf8 THEN 'not_utf8'
            WHEN names IS NULL OR array_min(places) < 0 THEN 'missing_column'
        END AS problem
    """
    return (
        listing.join(headers, "file_path", "left")
        .withColumn("names", expr(_split_fields_sql("header")))
        .withColumn("places", expr(f"CAST(array({indexes_sql}) AS ARRAY<INT>)"))
        .selectExpr(
            *listing.columns, "places", "array_size(names) AS field_count", problem_sql
        )
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into business columns. Invalid lines get a ``reason`` and keep their raw text."""
    source_cols = ["file_path", "batch_date", "block", "position", "raw_line"]
    timestamp_sql = (
        f"if(transaction_date RLIKE r'{_TIMESTAMP_PATTERN}', transaction_date, NULL)"
    )
    amount_sql = (
        f"if(amount RLIKE r'{_AMOUNT_PATTERN}', replace(amount, ',', '.'), NULL)"
    )
    reason_sql = """
        CASE
            WHEN NOT is_whole THEN 'field_count'
            WHEN transaction_date IS NOT NULL AND typed_time IS NULL THEN 'bad_date'
            WHEN amount IS NOT NULL AND typed_amount IS NULL THEN 'bad_amount'
        END
    """
    return (
        lines.withColumn("fields", expr(_split_fields_sql("raw_line")))
        .selectExpr(
            *source_cols,
            "array_size(fields) <=> field_count AS is_whole",
            *(
                f"nullif(get(fields, places[{i}]), '') AS {name}"
                for i, name in enumerate(_COLUMNS)
            ),
        )
        .selectExpr(
            "*",
            f"try_cast({timestamp_sql} AS TIMESTAMP_NTZ) AS typed_time",
            f"try_cast({amount_sql} AS DECIMAL(18,2)) AS typed_amount",
        )
        .withColumn("reason", expr(reason_sql))
        .withColumn("raw_line", expr("if(reason IS NULL, NULL, raw_line)"))
        .drop("is_whole", "transaction_date", "amount")
        .withColumnsRenamed(
            {"typed_time": "transaction_date", "typed_amount": "amount"}
        )
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``. Positions are consecutive within a block, so the lines need no sorting."""
    running_count = "sum(line_count) OVER (PARTITION BY file_path ORDER BY block)"
    offsets = (
        lines.groupBy("file_path", "block")
        .agg(expr("count(*) AS line_count"), expr("max(position) AS last_position"))
        .selectExpr(
            "file_path", "block", f"{running_count} - last_position AS to_line_no"
        )
    )
    with_offsets = skew_join(lines, materialize(offsets), ["file_path", "block"])
    return with_offsets.withColumn("line_no", expr("position + to_line_no"))


def _split_fields_sql(line_col: str) -> str:
    """Return SQL that splits a line into an array of fields, or null if a quote is unclosed."""
    inside_quotes = (
        f"""replace(regexp_extract(field, r'^{_QUOTED_PATTERN}', 1), '""', '"')"""
    )
    after_quotes = f"regexp_extract(field, r'^{_QUOTED_PATTERN}([^;]*)', 2)"
    return rf"""
        CASE
            WHEN NOT contains({line_col}, '"') THEN split({line_col}, ';')
            WHEN {line_col} || ';' RLIKE r'^(?:{_FIELD_PATTERN};)*+\z' THEN transform(
                regexp_extract_all({line_col} || ';', r'({_FIELD_PATTERN});', 1),
                field -> if(startswith(field, '"'), {inside_quotes} || {after_quotes}, field))
        END
    """
