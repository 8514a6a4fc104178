"""Path utilities for any cluster-accessible file system, using the Hadoop FileSystem API."""

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from os import PathLike

from pyspark.sql import SparkSession

_CONCURRENT_CALLS = 16


def map_concurrently(func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool, since file system calls are I/O-bound."""
    with ThreadPoolExecutor(_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


class SharedPath:
    """A file or directory path, resolved with Spark's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: "Location"):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._location}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark readers match it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._location)

    def qualified(self) -> "SharedPath":
        """Return the absolute path, including its scheme."""
        return SharedPath(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_empty(self) -> bool:
        return not self._fs.listStatusIterator(self._path).hasNext()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def data_file_sizes(self) -> list[int]:
        """Return the size in bytes of every Parquet file under this directory, recursively."""
        sizes = []
        for entry in self._fs.listStatus(self._path):
            name = entry.getPath().getName()
            if entry.isDirectory():
                sizes += (self / name).data_file_sizes()
            elif name.endswith(".parquet"):
                sizes.append(entry.getLen())
        return sizes

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. It must not already exist."""
        temp_path = SharedPath(self.spark, f"{self._location}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path within the same file system, failing if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.exists(target._path.getParent()):
            self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")


# Jobs accept any location as a URI, a local path or a SharedPath.
Location = str | PathLike | SharedPath


class ScratchFolder(SharedPath):
    """A randomly named temporary directory for this run. No other directories are ever deleted."""

    def __init__(self, parent: SharedPath, label: str):
        super().__init__(parent.spark, parent / f"{label}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_parts(self, should_remove: Callable[[SharedPath], bool]) -> None:
        """Delete this directory if it matches ``should_remove``, otherwise its matching entries."""
        entries = (
            [self] if should_remove(self) else [self / name for name in self.names()]
        )
        for entry in filter(should_remove, entries):
            self._fs.delete(entry._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
