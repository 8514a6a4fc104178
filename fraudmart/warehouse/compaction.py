"""Compaction of the small files produced by daily and late-arriving loads."""

from collections import defaultdict
from collections.abc import Iterable
from functools import partial

from fraudmart.paths import map_concurrently
from fraudmart.session import run_in_parallel, overriding
from fraudmart.warehouse import tables
from fraudmart.warehouse.store import State, Update, Warehouse, parse_partition_day
from fraudmart.warehouse.tables import Table

TARGET_FILE_BYTES = 256 << 20
_BYTES_PER_TASK = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def compact(
    warehouse: Warehouse,
    target_bytes: int = TARGET_FILE_BYTES,
    chosen: Iterable[Table] = tables.ALL,
) -> list[str]:
    """Compact the tables' small files into files of about ``target_bytes``, in one commit.

    Rows and job progress are unchanged, and a failure leaves every table intact. Afterwards,
    superseded and orphaned folders written by this ``warehouse`` instance are deleted. Unused
    folders from other runs are only returned, for a retention policy to clean up.
    """
    update = warehouse.begin()
    original_folders = dict(update.folders)
    jobs = [partial(_compact_files, update, table, target_bytes) for table in chosen]
    with overriding(warehouse.spark, _BYTES_PER_TASK, target_bytes):
        run_in_parallel(warehouse.spark, *jobs)
    if update.folders != original_folders:
        update.commit()
    warehouse.free_own_writes()
    return warehouse.latest().unused_folders()


def count_files(warehouse: Warehouse, table: Table) -> int:
    """Count the table's data files, including superseded ones."""
    table_path = warehouse.root / table.name
    return len(table_path.data_file_sizes()) if table_path.exists() else 0


def _compact_files(update: Update, table: Table, target_bytes: int) -> None:
    if folders := sorted(set(_find_fragmented_folders(update, table, target_bytes))):
        df = update.scan(table, folders)
        update.replace_folders(
            table, df if table.day_column else df.hint("rebalance"), folders
        )


def _find_fragmented_folders(
    state: State, table: Table, target_bytes: int
) -> list[str]:
    """Return the folders of small files in day partitions that have more than one such file."""
    table_path = state.root / table.name
    folders = state.folders.get(table.name, [])
    file_sizes = map_concurrently(
        lambda folder: (table_path / folder).data_file_sizes(), folders
    )
    folders_by_day = defaultdict(list)
    for folder, sizes in zip(folders, file_sizes):
        # Use a lower threshold: the target applies to shuffle size, and written files are smaller.
        if sum(sizes) < len(sizes) * target_bytes / 4:
            folders_by_day[parse_partition_day(folder)] += [folder] * len(sizes)
    return [
        folder
        for group in folders_by_day.values()
        if len(group) > 1
        for folder in group
    ]
