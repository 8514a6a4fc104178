"""File writes and moves on executors. Self-contained, so the code can be serialized with a task."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path, PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def make_file_writer(folder_uri: str) -> Callable:
    """Return a ``mapInArrow`` function that writes each row's ``content`` to its ``file_path``.

    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_dir = FileSystem.from_uri(
            quote(folder_uri.replace("s3a:", "s3:", 1), ":/@")
        )
        for batch in batches:
            for file_path, content in zip(batch["file_path"], batch["content"]):
                relative_path = PurePosixPath(file_path.as_py())
                if relative_path.is_absolute() or ".." in relative_path.parts:
                    raise ValueError(f"{relative_path} would lie outside {folder_uri}")
                target = base_dir / relative_path
                fs.create_dir(str(target.parent))
                with fs.open_output_stream(str(target), compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_path"])

    return write_files


def make_file_mover(source_folder: str, target_folder: str, suffix: str) -> Callable:
    """Return a ``mapInArrow`` function that moves each ``file_path`` between mounted directories.

    An existing file at the target path is preserved under a unique suffix. A retried task skips
    source files that no longer exist.
    """

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path in batch["file_path"].to_pylist():
                source = Path(source_folder, file_path)
                target = Path(target_folder, file_path + suffix)
                if source.exists():
                    target.parent.mkdir(parents=True, exist_ok=True)
                    if target.exists():
                        _rename(target, Path(f"{target}.{uuid.uuid4().hex}"))
                    _rename(source, target)
            yield batch.select(["file_path"])

    return move_files


def _rename(source: Path, target: Path) -> None:
    """Rename a file along with its Hadoop ``.crc`` checksum file, if present."""
    source.rename(target)
    with suppress(FileNotFoundError):
        source.with_name(f".{source.name}.crc").rename(
            target.with_name(f".{target.name}.crc")
        )
