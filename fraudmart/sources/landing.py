"""The landing area: one directory per source office, containing its dated feed files."""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import count
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fraudmart.paths import Location, SharedPath, map_concurrently
from fraudmart.session import overriding
from fraudmart.sources import file_writer

TRANSACTIONS = "transactions"
TERMINALS = "terminals"
BLACKLIST = "passport_blacklist"

# A feed file is named <feed>_DDMMYYYY.<extension>.
EXTENSIONS = {TRANSACTIONS: "txt", TERMINALS: "xlsx", BLACKLIST: "xlsx"}
ARCHIVE_SUFFIX = ".backup"
# Columns that distinguish a file from a later redelivery with the same name.
FILE_VERSION = ["file_path", "size_bytes", "modified_at"]

_SCHEME_AND_HOST = "^[^:/]+:(?://[^/]*)?"
_FEED_FILE_PATTERN = "([a-z_]+)_([0-9]{2})([0-9]{2})(?!0000)([0-9]{4})[.]([a-z]+)"

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 256 << 10
_LOCAL_SCHEME = "file:"
# Below this threshold, renaming files on the driver is faster than starting a Spark job.
_MIN_FILES_FOR_JOB = 100


@dataclass(frozen=True, order=True)
class FeedFile:
    """An office's file for one feed and date. ``file_path`` is relative to the landing area."""

    file_path: str
    feed: str
    batch_date: date

    @classmethod
    def parse(cls, file_path: str) -> "FeedFile | None":
        """Parse a feed file path, returning None if the file name or its date is invalid."""
        match = re.fullmatch(_FEED_FILE_PATTERN, file_path.rpartition("/")[2])
        if not match or EXTENSIONS.get(match[1]) != match[5]:
            return None
        try:
            return cls(
                file_path, match[1], date(int(match[4]), int(match[3]), int(match[2]))
            )
        except ValueError:
            return None

    @classmethod
    def expected(cls, folder: str, feed: str, day: date) -> "FeedFile":
        name = f"{feed}_{day:%d%m}{day.year:04}.{EXTENSIONS[feed]}"
        return cls(f"{folder}/{name}" if folder else name, feed, day)

    @property
    def folder(self) -> str:
        return self.file_path.rpartition("/")[0]


def parse_feed_paths(files: DataFrame) -> DataFrame:
    """Filter to rows whose ``file_path`` is a feed file, adding folder, feed and batch_date."""

    def extract_sql(group: int) -> str:
        return f"regexp_extract(file_path, r'(?:^|/){_FEED_FILE_PATTERN}\\z', {group})"

    known_feeds = ", ".join(
        f"'{feed}.{extension}'" for feed, extension in EXTENSIONS.items()
    )
    return files.selectExpr(
        "*",
        "regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder",
        f"{extract_sql(1)} AS feed",
        f"try_cast(concat_ws('-', {extract_sql(4)}, {extract_sql(3)}, {extract_sql(2)}) AS DATE) AS batch_date",
    ).filter(
        f"batch_date IS NOT NULL AND concat(feed, '.', {extract_sql(5)}) IN ({known_feeds})"
    )


def build_file_listing(spark: SparkSession, files: Sequence[FeedFile]) -> DataFrame:
    """Build a DataFrame of files, where ``file_no`` numbers each day's files in path order."""
    schema = pa.schema(
        {
            "file_path": pa.string(),
            "feed": pa.string(),
            "batch_date": pa.date32(),
            "file_no": pa.int64(),
        }
    )
    counters = defaultdict(count)
    rows = [
        {**vars(file), "file_no": next(counters[file.batch_date])}
        for file in sorted(files)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def collect_feed_files(listing: DataFrame) -> list[FeedFile]:
    """Collect a listing to the driver. Filter it first to the files to be read or moved next."""
    paths = listing.select("file_path").toArrow()["file_path"].to_pylist()
    return sorted(map(FeedFile.parse, paths))


@contextmanager
def many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Tune Spark for small files. By default it lists one file per task and reads 32 per task."""
    with (
        overriding(spark, _LISTING_TASKS, 2 * spark.sparkContext.defaultParallelism),
        overriding(spark, _OPEN_COST, _OPEN_COST_BYTES),
    ):
        yield


class LandingArea:
    """Lists, locates and archives feed files. File contents are read only on executors."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.root = SharedPath(spark, location).qualified()
        self._prefix = re.sub(_SCHEME_AND_HOST, "", f"{self.root}/")

    @property
    def everything(self) -> str:
        """Recursive scan glob. Matches each office directly, as Spark skips ``_``-prefixed ones."""
        return f"{self.root.pattern}/*"

    def listing(self) -> DataFrame:
        """Return each feed file's ``FILE_VERSION``, ``folder``, ``feed`` and ``batch_date``.

        Spark lists the office directories, on executors if there are many, without opening files.
        """
        scan = self._scan()
        # The scan omits zero-byte files, but they must still count as delivered.
        input_files = pa.table({"location": pa.array(scan.inputFiles(), pa.string())})
        files = self.spark.createDataFrame(input_files).select(
            self._relative("location")
        )
        versions = files.join(self.versions_in(scan), "file_path", "left")
        return parse_feed_paths(versions).withColumns(
            {
                "size_bytes": expr("coalesce(size_bytes, 0)"),
                "modified_at": expr("coalesce(modified_at, timestamp_seconds(0))"),
            }
        )

    def feed_files(self, feed: str | None = None) -> list[FeedFile]:
        """List the files of one feed, or of all feeds by default, sorted by path."""
        paths = (
            unquote(urlsplit(location).path) for location in self._scan().inputFiles()
        )
        parsed_files = (FeedFile.parse(path[len(self._prefix) :]) for path in paths)
        return sorted(
            file for file in parsed_files if file and feed in (None, file.feed)
        )

    def versions_in(self, scan: DataFrame) -> DataFrame:
        """Select ``FILE_VERSION`` columns from a ``binaryFile`` scan or stream of this area."""
        versions = scan.select(self.scanned_file_path(), "length", "modificationTime")
        return versions.toDF(*FILE_VERSION)

    def holds(self, file: FeedFile) -> bool:
        return (self.root / file.file_path).exists()

    def locations(self, files: Sequence[FeedFile]) -> list[str]:
        return [(self.root / file.file_path).pattern for file in files]

    def scanned_file_path(self) -> Column:
        """Return a column with each row's source ``file_path`` in a scan of this area."""
        return self._relative("_metadata.file_path")

    def archive(self, files: Sequence[FeedFile], archive: Location) -> None:
        """Move loaded files to the same relative path under ``archive``, appending ``.backup``.

        Idempotent. An existing backup with the same name is preserved with a unique suffix. On a
        mounted file system, large batches of moves are distributed across executors.
        """
        folders = str(self.root), str(SharedPath(self.spark, archive).qualified())
        if len(files) >= _MIN_FILES_FOR_JOB and all(
            f.startswith(_LOCAL_SCHEME) for f in folders
        ):
            paths = (re.sub(_SCHEME_AND_HOST, "", folder) for folder in folders)
            mover = file_writer.make_file_mover(*paths, ARCHIVE_SUFFIX)
            return _for_each_file(build_file_listing(self.spark, files), mover)

        def archive_file(file: FeedFile) -> None:
            source = self.root / file.file_path
            target = (
                SharedPath(self.spark, archive) / f"{file.file_path}{ARCHIVE_SUFFIX}"
            )
            if source.exists():
                if target.exists():
                    target.move_to(
                        SharedPath(self.spark, f"{target}.{uuid.uuid4().hex}")
                    )
                source.move_to(target)

        map_concurrently(archive_file, files)

    def backups(self) -> DataFrame:
        """Read this area as an archive: each backup's original ``file_path`` and ``content``."""
        files = self._scan().select(self.scanned_file_path(), "content")
        return files.filter(col("file_path").endswith(ARCHIVE_SUFFIX)).selectExpr(
            f"left(file_path, length(file_path) - {len(ARCHIVE_SUFFIX)}) AS file_path",
            "content",
        )

    def unpack(self, files: DataFrame) -> None:
        """Write each (``file_path``, ``content``) row as a file in this area, on the executors."""
        self.root.make_folder()
        writer = file_writer.make_file_writer(str(self.root))
        _for_each_file(files.select("file_path", "content"), writer)

    def _scan(self) -> DataFrame:
        if not self.root.exists():
            raise FileNotFoundError(f"There is no folder of feed files at {self.root}")
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        with many_files_per_task(self.spark):
            return reader.load(
                self.root.pattern if self.root.is_empty() else self.everything
            )

    def _relative(self, uri_col: str) -> Column:
        path = f"url_decode(replace(regexp_replace({uri_col}, '{_SCHEME_AND_HOST}', ''), '+', '%2B'))"
        return expr(f"substr({path}, {len(self._prefix) + 1}) AS file_path")


def _for_each_file(files: DataFrame, action: Callable) -> None:
    cloudpickle.register_pickle_by_value(file_writer)
    with many_files_per_task(files.sparkSession):
        files.mapInArrow(action, "file_path string").write.format("noop").mode(
            "append"
        ).save()
