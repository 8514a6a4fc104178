"""Test fraud rules on hand-computed cases. Cases use disjoint dates, so all run in one pass."""

from datetime import timedelta

import pytest

from fraudmart import schemas
from fraudmart.rules import cities, hits, pairs, probing
from fraudmart.rules.queries import fraud_bad_account, fraud_bad_passport
from fraudmart.warehouse.transactions import with_transaction_day
from tests.support.tables import (
    timestamp_at,
    as_multiset,
    day,
    make_df,
    make_single_client_tables,
    operation,
    write_tables,
)


def parse_case_steps(cases):
    """Yield each case's steps with parsed timestamps. A ``+`` suffix means the next day."""
    for case_index, (steps, *_) in enumerate(cases.values()):
        for step in steps.split(", "):
            name, time_str, *rest = step.split()
            yield name, timestamp_at(
                time_str.rstrip("+"), 3 * case_index + time_str.endswith("+")
            ), *rest


def group_times_by_case(cases, timestamps_df):
    times_by_case = {name: [] for name in cases}
    for (timestamp,) in sorted(timestamps_df.collect()):
        times_by_case[list(cases)[(timestamp.date() - day(0)).days // 3]].append(
            f"{timestamp:%H:%M}"
        )
    return {name: " ".join(times) for name, times in times_by_case.items()}


# Each case holds the input (city, time) events, expected report event times and expected hop times.
CITY_CASES = {
    "lone pair": ("A 10:00, B 10:30", "10:30 10:30", "10:00"),
    "on the limit": ("A 10:00, B 11:00", "11:00 11:00", "10:00"),
    "over the limit": ("A 10:00, B 11:00:00.000001", "", ""),
    "same city": ("A 10:00, A 10:30", "", ""),
    "several partners": ("A 10:00, B 10:20, B 10:40", "10:20 10:20 10:40", "10:00"),
    "repeated city and time": ("A 10:00, A 10:00, B 10:30", "10:30 10:30", "10:00"),
    "same moment": ("A 10:00, B 10:00", "10:00 10:00", "10:00"),
    "no city in between": ("A 10:00, - 10:10, B 10:30", "10:30 10:30", ""),
    "across midnight": ("A 23:50, B 00:10+", "", ""),
}


@pytest.fixture(scope="module")
def sightings(spark):
    rows = [
        ("1", f"{index:03}", timestamp, city.strip("-") or None)
        for index, (city, timestamp) in enumerate(parse_case_steps(CITY_CASES))
    ]
    schema = "client_id string, transaction_id string, transaction_date timestamp_ntz"
    return with_transaction_day(make_df(spark, f"{schema}, terminal_city string", rows))


def test_different_city_hits(spark, sightings):
    report_df = cities.find_different_city_hits(
        sightings, make_df(spark, schemas.CLIENTS, [("1",)])
    )
    expected = {name: case[1] for name, case in CITY_CASES.items()}
    assert group_times_by_case(CITY_CASES, report_df.select("event_dt")) == expected


def test_city_hops(sightings):
    expected = {name: case[2] for name, case in CITY_CASES.items()}
    assert (
        group_times_by_case(
            CITY_CASES, cities.find_city_hops(sightings).select("transaction_date")
        )
        == expected
    )


def test_city_pairs_are_independent_of_block_size(sightings, monkeypatch):
    baseline = as_multiset(pairs.find_city_pairs(sightings))
    monkeypatch.setattr(pairs, "_ROWS_PER_BLOCK", 1)
    assert as_multiset(pairs.find_city_pairs(sightings)) == baseline
    assert baseline.total() == 8


# Each case holds the input transactions, then whether a hit is expected when partitioning
# by day, by card and day, and by card and day with a chain length of four.
PROBING_CASES = {
    "basic": ("X 10:00 300 R, X 10:05 200 R, X 10:20 100 S", True, True, False),
    "too slow": (
        "X 10:00 300 R, X 10:05 200 R, X 10:20:00.000001 100 S",
        False,
        False,
        False,
    ),
    "equal amounts": (
        "X 10:00 300 R, X 10:05 300 R, X 10:20 100 S",
        False,
        False,
        False,
    ),
    "numeric order": ("X 10:00 1000 R, X 10:05 900 R, X 10:20 95 S", True, True, False),
    "four steps": (
        "X 10:00 9 R, X 10:03 8 R, X 10:06 7 R, X 10:20 6 S",
        True,
        True,
        True,
    ),
    "mixed cards": ("X 10:00 300 R, Y 10:05 200 R, Z 10:20 100 S", True, False, False),
    "interrupted": (
        "X 10:00 3 R, X 10:05 2 R, Y 10:07 9 S, X 10:20 1 S",
        False,
        True,
        False,
    ),
    "across midnight": (
        "X 23:55 300 R, X 23:58 200 R, X 00:02+ 100 S",
        False,
        False,
        False,
    ),
}


@pytest.mark.parametrize(
    ("outcome", "within", "length"),
    [
        (1, probing.DAY_KEY, 3),
        (2, probing.CARD_DAY_KEY, 3),
        (3, probing.CARD_DAY_KEY, 4),
    ],
)
def test_amount_probing(spark, outcome, within, length):
    oper_results = {"R": "REJECT", "S": "SUCCESS"}
    rows = [
        operation(
            index,
            timestamp,
            card_num=card,
            amount=amount,
            oper_result=oper_results[code],
        )
        for index, (card, timestamp, amount, code) in enumerate(
            parse_case_steps(PROBING_CASES)
        )
    ]
    transactions_df = with_transaction_day(
        make_df(spark, schemas.TRANSACTION_FEED, rows)
    )
    chains_df = probing.find_probing_chains(transactions_df, within, length)
    expected = {
        name: "10:20" if case[outcome] else "" for name, case in PROBING_CASES.items()
    }
    assert (
        group_times_by_case(PROBING_CASES, chains_df.select("transaction_date"))
        == expected
    )


@pytest.mark.parametrize(
    ("rule", "client", "blacklist"),
    [
        (fraud_bad_account, {"valid_to": day(2)}, []),
        (fraud_bad_passport, {"passport_valid_to": day(2)}, [(1, day(3), "P1", None)]),
        (
            fraud_bad_passport,
            {},
            [(1, day(2), "P1", day(1)), (2, day(3), "P2", day(1))],
        ),
    ],
    ids=["contract", "expired and then listed", "listed late and then dropped"],
)
def test_document_is_invalid_on_and_after_expiry_or_blacklisting(
    spark, tmp_path, rule, client, blacklist
):
    timestamps = [
        timestamp_at("00:00", 2) - timedelta(seconds=1),
        timestamp_at("00:00", 2),
        timestamp_at("02:30", 3),
    ]
    feed = [
        operation(n, timestamp, oper_result="REJECT")
        for n, timestamp in enumerate(timestamps)
    ]
    write_tables(
        tmp_path,
        transaction_feed=feed,
        blacklist_feed=blacklist,
        **make_single_client_tables(**client),
    )
    result_df = rule(spark, str(tmp_path)).select("event_dt", "fio")
    assert as_multiset(result_df) == as_multiset(
        (timestamp, "Ида Ли Тест") for timestamp in timestamps[1:]
    )


def test_rule_labels_have_expected_code_point_counts():
    labels = (
        hits.BAD_PASSPORT,
        hits.BAD_ACCOUNT,
        hits.DIFFERENT_CITIES,
        hits.AMOUNT_PROBING,
    )
    assert [len(label) for label in labels] == [65, 47, 59, 21]
