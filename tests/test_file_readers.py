"""Tests for the landing file readers. The corrupt files and malformed lines are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PythonException

from fraudmart import schemas
from fraudmart.sources import queries
from fraudmart.sources.landing import FeedFile, LandingArea, parse_feed_paths
from fraudmart.sources.transaction_files import read_transactions
from fraudmart.sources.workbooks import read_blacklist, read_terminals
from tests.support import files
from tests.support.files import (
    HEADER,
    TERMINAL_COLUMNS,
    write_files,
    make_xlsx_package,
    make_sheet_row,
    make_workbook,
)
from tests.support.tables import timestamp_at, as_multiset, day, make_df, write_tables


def read(spark, reader, folder, name, **contents):
    """Write and read back one file per office. ``contents`` maps office names to file bytes."""
    write_files(
        folder, {f"{office}/{name}": content for office, content in contents.items()}
    )
    landing_area = LandingArea(spark, folder)
    return reader(landing_area, landing_area.feed_files())


def collect_problems(result):
    return {
        row.file_path.split("/")[0]: row.problem for row in result.unreadable.collect()
    }


@pytest.mark.parametrize(
    ("query", "plain_reading"),
    [
        (
            queries.read_transaction_files,
            lambda tables: files.parse_transaction_lines(tables)[0],
        ),
        (
            queries.transaction_file_rejects,
            lambda tables: files.parse_transaction_lines(tables)[1],
        ),
        (queries.read_terminal_workbooks, files.terminal_rows),
        (queries.read_blacklist_workbooks, files.blacklist_rows),
    ],
)
def test_staged_rows_match_reference_parser(spark, sample_tables, query, plain_reading):
    expected = as_multiset(plain_reading(sample_tables))
    assert expected and as_multiset(query(spark, str(sample_tables))) == expected


def test_feed_file_names_require_exact_pattern_and_valid_date(spark):
    valid_paths = ["transactions_29022024.txt", "a/b/passport_blacklist_01012024.xlsx"]
    invalid_paths = [
        "transactions_29022023.txt",
        "transactions_01010000.txt",
        "transactions_01012024.xlsx",
        "transactions_01012024.txt.backup",
        "transactions_01012024.txt\n",
        "Terminals_01012024.xlsx",
        "a/~$terminals_01012024.xlsx",
        "old_terminals_01012024.xlsx",
    ]
    assert [
        path for path in valid_paths + invalid_paths if FeedFile.parse(path)
    ] == valid_paths
    parsed_df = parse_feed_paths(
        make_df(spark, "file_path string", zip(valid_paths + invalid_paths))
    )
    assert as_multiset(parsed_df) == as_multiset(
        (file.file_path, file.folder, file.feed, file.batch_date)
        for file in map(FeedFile.parse, valid_paths)
    )


def test_each_line_is_parsed_or_rejected_with_first_error(spark, tmp_path):
    lines = {
        '007;2024-03-10 02:30:00;1046,4;"a;""b"""; x ;5"5;""': None,
        ";;-9999999999999999.99;;;;a\rb": None,
        "": None,
        " ": "field_count",
        "1;never;1;;;": "field_count",
        "1;;1;;;;;": "field_count",
        '1;;1;;;;"open""': "field_count",
        "1;2024-02-30 10:00:00;x;;;;": "bad_date",
        "1;2024-03-08T10:00:00;1;;;;": "bad_date",
        "1;2024-03-08 24:00:00;1;;;;": "bad_date",
        "1;;1.234;;;;": "bad_amount",
        "1;; 1;;;;": "bad_amount",
        "1;;10000000000000000;;;;": "bad_amount",
    }
    content = "\r\n".join([HEADER, *lines]).encode("utf-8-sig")
    result = read(
        spark, read_transactions, tmp_path, "transactions_08032024.txt", office=content
    )
    assert as_multiset(result.rows.drop("file_path", "batch_date")) == as_multiset(
        [
            (
                2,
                "007",
                timestamp_at("02:30", 3),
                Decimal("1046.40"),
                'a;"b"',
                " x ",
                '5"5',
                None,
            ),
            (3, None, None, Decimal("-9999999999999999.99"), None, None, None, "a\rb"),
        ]
    )
    assert as_multiset(
        result.rejects.select("line_no", "raw_line", "reason")
    ) == as_multiset(
        (line_no, line, reason)
        for line_no, (line, reason) in enumerate(lines.items(), 2)
        if reason
    )


def test_unreadable_text_file_yields_no_lines(spark, tmp_path):
    result = read(
        spark,
        read_transactions,
        tmp_path,
        "transactions_08032024.txt",
        empty=b"",
        not_utf8=f"{HEADER}\n1;;;;;;\n2;;;;;;я\n".encode("cp1251"),
        missing_column=b"transaction_id;amount\n1;2\n",
        header_only=HEADER.encode(),
    )
    assert result.lines.isEmpty()
    assert collect_problems(result) == {
        name: name for name in ("empty", "not_utf8", "missing_column")
    }


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    long_line = '2;;;"' + 'a""' * 5000 + '";;;'
    content = "\n".join(
        [HEADER, long_line, *(f"{n};;;;;;" for n in range(3, 2000))]
    ).encode()
    offices = {"офис [1] + 50%": content, "_second": content}
    df = read(
        session, read_transactions, tmp_path, "transactions_08032024.txt", **offices
    ).rows
    assert as_multiset(
        df.select("file_path", "line_no", "transaction_id")
    ) == as_multiset(
        (f"{office}/transactions_08032024.txt", n, str(n))
        for office in offices
        for n in range(2, 2000)
    )


def test_workbook_cells_are_parsed_regardless_of_storage_format(spark, tmp_path):
    shared_strings = (
        "<si><r><t>Го</t></r><r><t>род </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    sheet = (
        make_sheet_row("note", *reversed(TERMINAL_COLUMNS))
        + '<row r="5"><c r="C5" t="s"><v>0</v></c><c t="s"><v>1</v></c><c><v>0042</v></c></row>'
        + make_sheet_row("only a note")
        + make_sheet_row(None, "A & B")
    )
    valid_workbook = make_xlsx_package(sheet, shared_strings)
    result = read(
        spark,
        read_terminals,
        tmp_path,
        "terminals_08032024.xlsx",
        good=valid_workbook,
        cut_off=valid_workbook[:-40],
        garbled=make_xlsx_package(sheet + "<row>", shared_strings),
        narrow=make_workbook(TERMINAL_COLUMNS[:3], ["A"]),
        nothing=b"",
    )
    assert as_multiset(result.rows.drop("file_path")) == as_multiset(
        [
            (5, day(1), "0042", None, "Город ", None),
            (7, day(1), None, None, None, "A & B"),
        ]
    )
    assert collect_problems(result) == {
        "cut_off": "not_a_workbook",
        "garbled": "not_a_workbook",
        "narrow": "missing_column",
        "nothing": "empty",
    }


def test_entry_dates_are_parsed_from_excel_serials_or_iso_strings(spark, tmp_path):
    dates = {
        45352.9: date(2024, 3, 1),
        "2024-02-29": date(2024, 2, 29),
        "45352": None,
        "2023-02-29": None,
        "2024-3-1": None,
        1e30: None,
    }
    content = make_workbook(["date", "passport"], *([value, None] for value in dates))
    result = read(
        spark, read_blacklist, tmp_path, "passport_blacklist_08032024.xlsx", a=content
    )
    assert [row.entry_dt for row in result.rows.orderBy("row_no").collect()] == [
        *dates.values()
    ]


def test_unreadable_files_are_listed_across_all_feeds(spark, tmp_path):
    landing_files = {
        "transactions_08032024.txt": b"",
        "a/transactions_08032024.txt": HEADER.encode(),
        "a/terminals_09032024.xlsx": b"not a zip",
        "a/notes.txt": b"stray",
    }
    write_tables(tmp_path, landing_files=landing_files.items())
    assert as_multiset(
        queries.landing_unreadable_files(spark, str(tmp_path))
    ) == as_multiset(
        [
            ("transactions_08032024.txt", "transactions", day(1), "empty"),
            ("a/terminals_09032024.xlsx", "terminals", day(2), "not_a_workbook"),
        ]
    )


def test_unpack_rejects_path_traversal(spark, tmp_path):
    traversal_df = make_df(spark, schemas.LANDING_FILES, [("../x", b"")])
    with pytest.raises(PythonException, match="outside"):
        LandingArea(spark, tmp_path / "in").unpack(traversal_df)
    assert not (tmp_path / "x").exists()
