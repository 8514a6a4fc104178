"""Ingest each transaction file exactly once on arrival, then archive it."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.streaming import StreamingQuery

from fraudmart import schemas
from fraudmart.functions.measures import total
from fraudmart.paths import Location
from fraudmart.scratch import materialize
from fraudmart.session import run_in_parallel
from fraudmart.sources import landing
from fraudmart.sources.landing import FILE_VERSION, LandingArea, collect_feed_files
from fraudmart.sources.transaction_files import read_transactions
from fraudmart.streaming.sink import WarehouseSink, on_every_trigger
from fraudmart.warehouse import tables
from fraudmart.warehouse.store import State, Update

INGESTED_LINES = tables.Table(
    "raw_transactions",
    f"file_path string, line_no bigint, batch_date date, {schemas.TRANSACTION}",
)
_FILE_VERSION_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"
INGESTED_FILES = tables.Table(
    "meta_ingested_files",
    f"{_FILE_VERSION_SCHEMA}, batch_date date, archive_path string",
)
REFUSED_FILES = tables.Table("meta_refused_files", _FILE_VERSION_SCHEMA)

_FILE_SOURCE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_ingest(
    area: LandingArea,
    archive: Location,
    sink: WarehouseSink,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Watch the landing area, load or quarantine each new file's lines, then archive the file.

    The stream carries only file metadata; the batch reader reads the contents in parallel. A file
    is archived after its rows are committed, so a failure in between loses no data. An unreadable
    file is reported once and stays in place until it is redelivered.

    Spark's file source reports each path only once and ignores old files, so the warehouse's own
    metadata determines what to load: every trigger also ingests landed files not yet recorded.
    """
    spark, warehouse = area.spark, sink.warehouse
    archive_name = posixpath.basename(str(archive).rstrip("/"))
    archive_path = concat(
        lit(f"{archive_name}/"), "file_path", lit(landing.ARCHIVE_SUFFIX)
    )

    def ingest_batch(update: Update, landed_files: DataFrame) -> bool:
        pending = materialize(
            landed_files.filter(col("feed") == landing.TRANSACTIONS)
            .join(update.read(INGESTED_FILES), "file_path", "anti")
            .join(update.read(REFUSED_FILES), FILE_VERSION, "anti")
            .orderBy("batch_date", "file_path")
            .limit(files_per_batch)
        )
        files = collect_feed_files(pending)
        if not files:
            return False
        parsed = read_transactions(area, files)
        readable = pending.join(parsed.unreadable, "file_path", "anti")
        unreadable = pending.join(parsed.unreadable, "file_path", "semi")
        run_in_parallel(
            spark,
            lambda: update.append(INGESTED_LINES, parsed.rows),
            lambda: update.append(
                tables.REJECTED_LINES, parsed.rejects.hint("rebalance")
            ),
            lambda: update.append(tables.UNREADABLE_FILES, parsed.unreadable),
            lambda: update.append(REFUSED_FILES, unreadable),
            lambda: update.append(
                INGESTED_FILES, readable.withColumn("archive_path", archive_path)
            ),
        )
        return True

    def ingest_backlog_and_archive(_: DataFrame) -> None:
        landed_files = materialize(area.listing())
        while ingest_batch(update := warehouse.begin(), landed_files):
            update.commit()
        ingested_files = landed_files.join(
            warehouse.read(INGESTED_FILES), FILE_VERSION, "semi"
        )
        area.archive(collect_feed_files(ingested_files), archive)

    return sink.start(
        "ingest",
        _read_file_stream(area),
        ingest_batch,
        after_commit=ingest_backlog_and_archive,
    )


def _read_file_stream(area: LandingArea) -> DataFrame:
    files = (
        area.spark.readStream.format("binaryFile")
        .schema(_FILE_SOURCE_SCHEMA)
        .options(recursiveFileLookup=True, ignoreMissingFiles=True)
        .load(area.everything)
    )
    return on_every_trigger(landing.parse_feed_paths(area.versions_in(files)))


def build_ingest_log(state: State) -> DataFrame:
    """Return one row per ingested file, with totals from its loaded and quarantined lines."""
    loaded = (
        state.read(INGESTED_LINES)
        .groupBy("file_path")
        .agg(expr("count(*) AS loaded_rows"), total().alias("total_amount"))
    )
    rejected = (
        state.read(tables.REJECTED_LINES)
        .groupBy("file_path")
        .agg(expr("count(*) AS rejected_rows"))
    )
    return (
        state.read(INGESTED_FILES)
        .join(loaded, "file_path", "left")
        .join(rejected, "file_path", "left")
        .selectExpr(
            "file_path",
            "batch_date",
            *(
                f"coalesce({c}, 0) AS {c}"
                for c in ("loaded_rows", "rejected_rows", "total_amount")
            ),
            "archive_path",
        )
    )
