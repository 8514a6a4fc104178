"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from fraudmart.paths import ScratchFolder, SharedPath

# Compression codec for all Parquet output. Spark's default produces much larger files.
COMPRESSION = "zstd"

_scope: ContextVar[ScratchFolder | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fraudmart-"))
    return sc.getCheckpointDir()


def _run_folder(spark: SparkSession) -> ScratchFolder:
    return _run_folder_in(spark, _checkpoint_root(spark))


@cache
def _run_folder_in(spark: SparkSession, root: str) -> ScratchFolder:
    folder = ScratchFolder(SharedPath(spark, root).qualified(), "fraudmart")
    folder.remove_at_exit()
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or the application exits."""
    return (_scope.get() or _run_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate during a long run."""
    folder = ScratchFolder(_run_folder(spark), "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage. Because the table is Parquet, later steps benefit from column
    pruning and Spark knows its actual size when choosing between a broadcast and a shuffle join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(str(path), compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path.pattern)
