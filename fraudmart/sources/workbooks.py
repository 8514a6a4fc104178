"""Read terminal and blacklist workbooks into typed rows. Files are decoded in parallel."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from fraudmart import schemas
from fraudmart.operators.joins import skew_join
from fraudmart.scratch import materialize
from fraudmart.sources import xlsx
from fraudmart.sources.landing import FeedFile, LandingArea, build_file_listing

# Epoch for Excel serial dates; the range covers the years 1 to 9999.
_SERIAL_EPOCH = "DATE '1899-12-30'"
_SERIAL_RANGE = "-693593 AND 2958465"
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"


@dataclass(frozen=True)
class Workbooks:
    """Decoded ``rows`` from readable files, plus ``unreadable`` files and why they failed."""

    rows: DataFrame
    unreadable: DataFrame


def read_terminals(landing: LandingArea, files: Sequence[FeedFile]) -> Workbooks:
    columns = schemas.column_names(schemas.TERMINAL)
    return _read(
        landing, files, columns, [f"texts[{i}] AS {c}" for i, c in enumerate(columns)]
    )


def read_blacklist(landing: LandingArea, files: Sequence[FeedFile]) -> Workbooks:
    """Read rows with warehouse column names. Dates other than serials or ISO text become null."""
    serial = "try_cast(try_cast(texts[1] AS DOUBLE) AS INT)"
    entry_dt = f"""
        CASE
            WHEN numeric[1] AND {serial} BETWEEN {_SERIAL_RANGE} THEN {_SERIAL_EPOCH} + {serial}
            WHEN texts[1] RLIKE r'{_ISO_DATE}' THEN try_cast(texts[1] AS DATE)
        END AS entry_dt
    """
    return _read(
        landing, files, ["passport", "date"], ["texts[0] AS passport_num", entry_dt]
    )


def _read(
    landing: LandingArea,
    files: Sequence[FeedFile],
    headers: list[str],
    select_exprs: list[str],
) -> Workbooks:
    cloudpickle.register_pickle_by_value(xlsx)
    decoded = materialize(
        landing.spark.read.format("binaryFile")
        .load(landing.locations(files))
        .select(landing.scanned_file_path(), "content")
        .mapInArrow(xlsx.make_sheet_decoder(headers), xlsx.SCHEMA)
    )
    listing = build_file_listing(landing.spark, files)
    data_rows = skew_join(decoded.filter("row_no > 1"), listing, "file_path")
    file_statuses = decoded.filter("row_no = 1").select(
        "file_path", "row_no", "problem"
    )
    unreadable = listing.join(file_statuses, "file_path", "left").selectExpr(
        "file_path",
        "feed",
        "batch_date",
        "if(row_no IS NULL, 'empty', problem) AS problem",
    )
    return Workbooks(
        data_rows.selectExpr("file_path", "row_no", "batch_date", *select_exprs),
        unreadable.filter("problem IS NOT NULL"),
    )
