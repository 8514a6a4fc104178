"""Read a workbook's first sheet on an executor. Self-contained so it can be pickled by value.

Spark has no Excel source. This module only extracts cell text; type casting is left to Spark.
"""

import io
import posixpath
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

SCHEMA = """
    file_path string, row_no bigint, texts array<string>, numeric array<boolean>, problem string
"""
_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "row_no": pa.int64(),
        "texts": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
        "problem": pa.string(),
    }
)

# Errors the standard library raises for a missing, truncated or corrupt archive or XML part.
_PACKAGE_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
    zlib.error,
)
_EMPTY_CELL = (None, False)
_ROWS_PER_BATCH = 10_000


class _UnreadableFileError(Exception):
    """Raised for an invalid input file. Any other exception is a decoder bug and fails the task."""

    def __init__(self, problem: str = "not_a_workbook"):
        self.problem = problem


@contextmanager
def _reraise_as_unreadable(*errors: type[Exception]) -> Iterator[None]:
    try:
        yield
    except errors as error:
        raise _UnreadableFileError from error


def make_sheet_decoder(columns: Sequence[str]) -> Callable:
    """Return a ``mapInArrow`` function that extracts the named columns from each workbook.

    Row 1 is the file's status row and carries its ``problem``, if any. An unreadable file emits no
    other rows, so sheets are buffered one at a time in Arrow format (at most about a million rows).
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["file_path"].to_pylist(), batch["content"]
            ):
                yield from _decode_sheet(file_path, content.as_py(), columns)

    return decode


def _decode_sheet(
    file_path: str, content: bytes, columns: Sequence[str]
) -> list[pa.RecordBatch]:
    def build_batch(rows) -> pa.RecordBatch:
        rows_with_path = [{"file_path": file_path, **row} for row in rows]
        return pa.RecordBatch.from_pylist(rows_with_path, _ARROW_SCHEMA)

    records = _iter_records(content, columns)
    batches = [build_batch([{"row_no": 1}])]
    try:
        while batch := build_batch(islice(records, _ROWS_PER_BATCH)):
            batches.append(batch)
    except _UnreadableFileError as error:
        return [build_batch([{"row_no": 1, "problem": error.problem}])]
    return batches


def _iter_records(content: bytes, columns: Sequence[str]) -> Iterator[dict]:
    with _reraise_as_unreadable(*_PACKAGE_ERRORS):
        package = ZipFile(io.BytesIO(content))
    with package:
        rows = _iter_first_sheet_rows(package)
        row_no, header = next(rows, (None, {}))
        col_indexes = {
            name: index for index, (name, _) in sorted(header.items(), reverse=True)
        }
        if row_no != 1 or not col_indexes.keys() >= set(columns):
            raise _UnreadableFileError("missing_column")
        for row_no, cells in rows:
            texts, numeric = zip(
                *(cells.get(col_indexes[name], _EMPTY_CELL) for name in columns)
            )
            if any(texts):
                yield {"row_no": row_no, "texts": texts, "numeric": numeric}


def _iter_first_sheet_rows(package: ZipFile) -> Iterator[tuple[int, dict]]:
    """Yield each row's number and its cells keyed by column number, inferring omitted numbers."""
    workbook = _require_part(_read_relationships(package, "").get("officeDocument"))
    rels = _read_relationships(package, workbook)
    sheet = _require_part(next(_iter_elements(package, workbook, "sheet"), None))
    sheet_rel_id = next(
        (value for name, value in sheet.items() if name.endswith("}id")), None
    )
    shared_strings = []
    if "sharedStrings" in rels:
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(package, rels["sharedStrings"], "si")
        ]

    row_no = 0
    for row in _iter_elements(package, _require_part(rels.get(sheet_rel_id)), "row"):
        with _reraise_as_unreadable(ValueError):
            row_no = int(row.get("r", row_no + 1))
        cells, column = {}, 0
        for cell in row.iterfind("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            cells[column] = _cell_value(cell, shared_strings)
        yield row_no, cells


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in _iter_elements(
        package, posixpath.join(folder, f"_rels/{name}.rels"), "Relationship"
    ):
        rel_id, rel_type, target = (
            _require_part(rel.get(key)) for key in ("Id", "Type", "Target")
        )
        target = posixpath.normpath(posixpath.join(folder, target)).lstrip("/")
        rels[rel_id] = rels[rel_type.rpartition("/")[2]] = target
    return rels


def _require_part(part):
    if part is None:
        raise _UnreadableFileError
    return part


def _iter_elements(
    package: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with _reraise_as_unreadable(*_PACKAGE_ERRORS), package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    """Return plain text or concatenated rich-text runs, excluding phonetic hints."""
    return "".join(
        node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> tuple[str | None, bool]:
    """Return the cell's text (None if empty) and whether it is stored as a number."""
    cell_type = cell.get("t", "n")
    text = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        text = "".join(_extract_text(item) for item in cell.iterfind("{*}is"))
    elif cell_type == "s" and text:
        with _reraise_as_unreadable(ValueError, IndexError):
            text = shared_strings[int(text)]
    return text or None, cell_type == "n"


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
