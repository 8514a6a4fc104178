"""Feed file builders, and reference parsers that use only the standard library."""

import csv
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from html import escape, unescape
from pathlib import Path

import pyarrow.parquet as pq

from fraudmart import schemas
from tests.support.tables import day

TRANSACTION_COLUMNS = schemas.column_names(schemas.TRANSACTION)
TERMINAL_COLUMNS = schemas.column_names(schemas.TERMINAL)
HEADER = ";".join(TRANSACTION_COLUMNS)

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_xlsx_package(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook from raw sheet XML. Its first sheet is not the part named ``sheet1``."""

    def make_relationships(*targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    parts = {
        "_rels/.rels": make_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": make_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
        '<sheet sheetId="2" r:id="r1"/><sheet sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_data}</sheetData>"
        "</worksheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_sheet_row(*values) -> str:
    def make_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return f"<row>{''.join(map(make_cell, values))}</row>"


def make_workbook(*rows) -> bytes:
    return make_xlsx_package("".join(make_sheet_row(*row) for row in rows))


def write_files(folder: Path, files: dict[str, bytes]) -> Path:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


def list_files(folder: Path) -> set[str]:
    return {
        str(path.relative_to(folder))
        for path in folder.rglob("[!.]*")
        if path.is_file()
    }


def _match_landing_files(tables: Path, pattern: str):
    """Yield (path, date, content) for landing files whose name matches a ``strptime`` pattern."""
    for file in pq.read_table(tables / "landing_files.parquet").to_pylist():
        if parsed := _parse_datetime(file["file_path"].split("/")[-1], pattern):
            yield file["file_path"], parsed.date(), file["content"]


def _parse_datetime(text: str, pattern: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text, pattern)
    except ValueError:
        return None
    return parsed if parsed.strftime(pattern) == text else None


def parse_transaction_lines(tables: Path) -> tuple[list[tuple], list[tuple]]:
    """Parse transaction files into valid and rejected rows. Assumes every file is readable."""
    valid, rejected = [], []
    for path, batch_date, content in _match_landing_files(
        tables, "transactions_%d%m%Y.txt"
    ):
        header, *lines = re.split("\r?\n", content.decode("utf-8-sig"))
        columns = header.split(";")
        for line_no, line in enumerate(lines, 2):
            if not line:
                continue
            fields = next(csv.reader([line], delimiter=";"))
            row = {name: value or None for name, value in zip(columns, fields)}
            raw_date = row.get("transaction_date")
            amount = row.get("amount")
            row["transaction_date"] = raw_date and _parse_datetime(
                raw_date, "%Y-%m-%d %H:%M:%S"
            )
            lineage = (path, line_no, batch_date)
            if len(fields) != len(columns) or line.count('"') % 2:
                rejected.append((*lineage, "field_count", line))
            elif raw_date and not row["transaction_date"]:
                rejected.append((*lineage, "bad_date", line))
            elif amount and not re.fullmatch(r"-?[0-9]{1,16}([.,][0-9]{1,2})?", amount):
                rejected.append((*lineage, "bad_amount", line))
            else:
                row["amount"] = amount and Decimal(amount.replace(",", "."))
                valid.append((*lineage, *(row[name] for name in TRANSACTION_COLUMNS)))
    return valid, rejected


def _sheet_rows(tables: Path, feed: str, columns: list[str]):
    """Yield rows from machine-generated workbooks, parsing their XML with regular expressions."""

    def extract_text(xml: str) -> str:
        return unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)", xml)))

    for path, batch_date, content in _match_landing_files(
        tables, f"{feed}_%d%m%Y.xlsx"
    ):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            continue
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            parts = {name: archive.read(name).decode() for name in archive.namelist()}
        rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
        sheet_path = re.search(
            f'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
        shared_strings = re.findall(
            "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
        )
        rows = {}
        for letter, row_no, cell in re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"([^>]*/>|.*?</c>)', parts[f"xl/{sheet_path}"]
        ):
            value = extract_text(
                shared_strings[int(extract_text(cell))] if 't="s"' in cell else cell
            )
            rows.setdefault(int(row_no), {})[letter] = value or None
        column_letters = {name: letter for letter, name in rows.pop(1).items()}
        for row_no, cells in rows.items():
            if any(values := [cells.get(column_letters[name]) for name in columns]):
                yield path, row_no, batch_date, *values


def terminal_rows(tables: Path) -> list[tuple]:
    return list(_sheet_rows(tables, "terminals", TERMINAL_COLUMNS))


def blacklist_rows(tables: Path) -> list[tuple]:
    def parse_date(value: str | None) -> date | None:
        if value and re.fullmatch(r"\d+(\.\d+)?", value):
            return date(1899, 12, 30) + timedelta(int(float(value)))
        parsed = value and _parse_datetime(value, "%Y-%m-%d")
        return parsed and parsed.date()

    rows = _sheet_rows(tables, "passport_blacklist", ["passport", "date"])
    return [(*row[:-1], parse_date(row[-1])) for row in rows]


def make_delivery_files(
    office, day_number, terminals=(["A", "POS", "City", "Street"],)
):
    """Build an office's three synthetic feed files for one day.

    The transaction file has one valid line and one with too few fields.
    """
    date_suffix = f"{day(day_number):%d%m%Y}"
    lines = [
        HEADER,
        f"{day_number};{day(day_number)} 10:00:00;5,5;X;{office};SUCCESS;A",
        "short",
    ]
    return {
        f"{office}/transactions_{date_suffix}.txt": "\n".join(lines).encode(),
        f"{office}/terminals_{date_suffix}.xlsx": make_workbook(
            TERMINAL_COLUMNS, *terminals
        ),
        f"{office}/passport_blacklist_{date_suffix}.xlsx": make_workbook(
            ["passport", "date"], ["P1", 45352]
        ),
    }
