"""Parquet table storage with atomic multi-table commits.

Parquet files are immutable, and a daily load modifies several tables. Each write therefore goes to
a new folder, and a small numbered manifest in ``_commits`` lists the folders of each table. Writes
are invisible to readers until the manifest exists, so a failed job needs no rollback. Existing data
is never overwritten. A warehouse supports one writer at a time.
"""

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudmart.paths import Location, ScratchFolder, SharedPath
from fraudmart.scratch import COMPRESSION
from fraudmart.session import run_in_parallel
from fraudmart.warehouse.tables import Table

COMMITS_FOLDER = "_commits"
_WRITE_FOLDER_PATTERN = re.compile(r"write=[0-9]+-[0-9a-f]+")


class Warehouse:
    """A set of tables stored under one root location."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.root = SharedPath(spark, location).qualified()
        self._known_commit = 0
        self._own_writes: list[ScratchFolder] = []

    def latest(self) -> "State":
        """Return a snapshot as of the latest commit, isolated from later commits."""
        # Commit numbers have no gaps, so an exponential search avoids listing the directory.
        number, step = self._known_commit, 1
        while step:
            if commit_file(self.root, number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        self._known_commit = number
        if not number:
            return State(self.root, number=0, folders={}, progress={})
        return State(
            self.root, **json.loads(commit_file(self.root, number).read_text())
        )

    def read(self, table: Table, days: Iterable[date] | None = None) -> DataFrame:
        return self.latest().read(table, days)

    def begin(self) -> "Update":
        """Begin an update whose changes are invisible to other readers until committed."""
        state = self.latest()
        return Update(
            self.root, state.number + 1, state.folders, state.progress, self._own_writes
        )

    @contextmanager
    def updating(self) -> Iterator["Update"]:
        """Yield an update and commit it on exit, unless the block raises."""
        update = self.begin()
        yield update
        update.commit()

    def replace(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite the given tables in a single commit."""
        with self.updating() as update:
            run_in_parallel(
                self.spark,
                *(partial(update.replace, *item) for item in table_dfs.items()),
            )

    def free_own_writes(self) -> None:
        """Delete the folders written by this instance that no table references any more.

        This makes older snapshots unreadable, so call it only while no job is running. Folders
        written by other runs are never deleted; ``State.unused_folders`` lists them.
        """
        unused_paths = set(self.latest().unused_folders())
        for folder in self._own_writes:
            folder.remove_parts(lambda path: str(path) in unused_paths)
        self._own_writes[:] = filter(ScratchFolder.exists, self._own_writes)


class State:
    """A consistent snapshot of all tables and the job ``progress`` committed with them."""

    def __init__(self, root: SharedPath, number: int, folders: dict, progress: dict):
        self.spark = root.spark
        self.root = root
        self.number = number
        self.folders = folders
        self.progress = progress

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def is_blank(self, table: Table) -> bool:
        """Return whether the table has no data files."""
        return not self.folders.get(table.name)

    def days(self, table: Table) -> list[date]:
        """Return the table's partition dates without scanning its data."""
        return sorted(
            {parse_partition_day(folder) for folder in self.folders.get(table.name, [])}
            - {None}
        )

    def read(
        self, table: Table, days: Iterable[date | None] | None = None
    ) -> DataFrame:
        """Read the table, or only the given day partitions. An unwritten table reads as empty.

        A None entry in ``days`` selects the null partition.
        """
        if days is None:
            return self.scan(table, self.folders.get(table.name, []))
        return self.scan(table, self.partitions(table, days))

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders for a retention policy to delete while no job runs."""
        unused_paths = []
        for table_name in sorted(set(self.root.names()) - {COMMITS_FOLDER}):
            table_path, referenced = self.root / table_name, set(
                self.folders.get(table_name, [])
            )
            referenced_write_dirs = {folder.partition("/")[0] for folder in referenced}
            for write_dir in sorted(
                set(filter(_WRITE_FOLDER_PATTERN.fullmatch, table_path.names()))
                - referenced
            ):
                candidates = [write_dir]
                if write_dir in referenced_write_dirs:
                    candidates = [
                        f"{write_dir}/{name}"
                        for name in (table_path / write_dir).names()
                        if "=" in name
                    ]
                unused_paths += [
                    str(table_path / folder)
                    for folder in candidates
                    if folder not in referenced
                ]
        return unused_paths

    def partitions(self, table: Table, days: Iterable[date | None]) -> list[str]:
        """Return the partition folders for the given days."""
        if not table.day_column:
            raise ValueError(f"{table.name} is not partitioned by day")
        requested_days = set(days)
        return [
            folder
            for folder in self.folders.get(table.name, [])
            if parse_partition_day(folder) in requested_days
        ]

    def scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given folders of the table."""
        reader = self.spark.read.schema(table.schema)
        if not folders:
            return reader.parquet().limit(0)
        table_path = self.root / table.name
        paths = [(table_path / folder).pattern for folder in folders]
        return (
            reader.option("basePath", str(table_path))
            .parquet(*paths)
            .selectExpr(*table.columns)
        )


class Update(State):
    """An uncommitted update. It reads its own writes; threads may write to different tables."""

    def __init__(
        self,
        root: SharedPath,
        number: int,
        folders: dict,
        progress: dict,
        created_folders: list[ScratchFolder],
    ):
        super().__init__(root, number, folders, progress)
        self._made = created_folders

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.folders.setdefault(table.name, [])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and return its rows, read back from storage."""
        return self._write(table, df, keep=self.folders.get(table.name, []))

    def append_in_place(self, table: Table, df: DataFrame) -> DataFrame:
        """Append large data without a shuffle. Each task writes one file per day in its input."""
        return self._write(table, df, self.folders.get(table.name, []), rebalance=False)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(table, df, keep=[])

    def replace_days(
        self, table: Table, df: DataFrame, days: Iterable[date]
    ) -> DataFrame:
        """Overwrite the given day partitions, clearing any that have no rows in ``df``."""
        return self.replace_folders(table, df, self.partitions(table, days))

    def replace_folders(
        self, table: Table, df: DataFrame, folders: Iterable[str]
    ) -> DataFrame:
        """Replace the given folders of the table with ``df``."""
        replaced = set(folders)
        retained = [
            folder
            for folder in self.folders.get(table.name, [])
            if folder not in replaced
        ]
        return self._write(table, df, keep=retained)

    def commit(self) -> None:
        """Publish the changes. Raises ``FileExistsError`` if another writer committed first."""
        manifest = {
            "number": self.number,
            "folders": self.folders,
            "progress": self.progress,
        }
        commit_file(self.root, self.number).create_text(
            json.dumps(manifest, sort_keys=True)
        )

    def _write(
        self, table: Table, df: DataFrame, keep: list[str], rebalance: bool = True
    ) -> DataFrame:
        target = ScratchFolder(self.root / table.name, f"write={self.number}")
        self._made.append(target)
        write_dir = str(target).rpartition("/")[2]
        df = df.selectExpr(*table.columns).to(StructType.fromDDL(table.schema))
        if table.day_expression:
            df = df.selectExpr("*", f"{table.day_expression} AS {table.day_column}")
        if table.day_column:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            output_df = df.hint("rebalance", table.day_column) if rebalance else df
            output_df.write.parquet(
                str(target), "append", table.day_column, COMPRESSION
            )
            new_folders = [
                f"{write_dir}/{name}" for name in target.names() if "=" in name
            ]
        else:
            df.write.parquet(str(target), "append", compression=COMPRESSION)
            new_folders = [write_dir]
        self.folders[table.name] = keep + new_folders
        return self.scan(table, new_folders)


def commit_file(root: SharedPath, number: int) -> SharedPath:
    return root / COMMITS_FOLDER / f"{number:010}.json"


def parse_partition_day(folder: str) -> date | None:
    """Parse a folder's partition date. Return None for null partitions and other folders."""
    try:
        return date.fromisoformat(folder.rpartition("=")[2])
    except ValueError:
        return None
