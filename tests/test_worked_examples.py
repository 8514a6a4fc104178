"""Tests for checks, analyses and rule variants against hand-computed results.

Each example uses a few synthetic rows to cover its query's boundary values, ties and nulls.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fraudmart.catalog import discover_queries
from fraudmart.rules.hits import BAD_ACCOUNT, BAD_PASSPORT
from tests.support.tables import (
    timestamp_at,
    as_multiset,
    day,
    make_single_client_tables,
    operation,
    write_tables,
)

EXAMPLES = {}
NO_AMOUNT = {"amount": None}
TWO_CITIES = [(1, day(1), "A", "POS", "Here"), (2, day(1), "B", "ATM", "There")]


def example(name: str, expected: list[tuple], **tables) -> None:
    EXAMPLES[name] = tables, expected


def at_ten_am(day_number: int):
    return timestamp_at("10:00", day_number)


def make_rejected_transaction(row_id, timestamp, **overrides):
    return operation(row_id, timestamp, oper_result="REJECT", **overrides)


def client(client_id, **fields):
    return {"client_id": client_id, **fields}


example(
    "master_data_audit",
    [
        ("bank_cards", None, "null_key", 2),
        ("bank_cards", "copied", "exact_copies", 2),
        ("bank_cards", "moved", "conflicting_rows", 3),
        ("bank_cards", "moved", "no_parent", 2),
        ("bank_accounts", "A2", "no_parent", 1),
        ("bank_clients", "1", "conflicting_rows", 2),
    ],
    bank_cards=[
        *[(None, "gone"), ("copied", "A1")] * 2,
        *(("moved", account) for account in ("A1", "gone", None)),
    ],
    bank_accounts=[("A1", None, "1"), ("A2", None, "01")],
    bank_clients=[client("1"), client("1", phone="")],
)
example(
    "unmatched_transactions",
    [
        ("T001", at_ten_am(1), None, 100, "no_card"),
        ("T002", at_ten_am(1), "ok ", 100, "unknown_card"),
        ("T003", at_ten_am(1), "no account", 100, "unknown_account"),
        ("T005", None, "no client", 100, "unknown_client"),
    ],
    transaction_feed=[
        *(
            operation(n, at_ten_am(1), card_num=c)
            for n, c in enumerate([None, "ok ", "no account"], 1)
        ),
        operation(4, at_ten_am(1), card_num="ok"),
        operation(5, None, card_num="no client", batch_date=day(1)),
    ],
    bank_cards=[
        ("ok", "A1"),
        ("ok", "gone"),
        ("no account", "gone"),
        *[("no client", "A2")] * 2,
    ],
    bank_accounts=[("A1", None, "1"), ("A2", None, "9")],
    bank_clients=[client("1")],
)
example(
    "transaction_key_check",
    [
        (3, day(1), "", "repeat_in_batch", 2, False),
        (1, day(2), "", "already_loaded", 2, True),
        (4, day(1), None, "null_id", None, None),
    ],
    transaction_feed=[
        operation(1, at_ten_am(1), transaction_id="", batch_date=day(2)) | NO_AMOUNT,
        *(operation(n, at_ten_am(1), transaction_id="") for n in (2, 3)),
        operation(4, at_ten_am(1), transaction_id=None),
    ],
)
example(
    "late_arrivals",
    [
        (day(1), day(1), 0, 1, 100, 0.5),
        (day(2), day(1), 1, 1, 0, 1.0),
        (day(1), day(2), -1, 1, 100, 1.0),
        (day(1), None, None, 1, 100, None),
    ],
    transaction_feed=[
        *(
            operation(n, timestamp, batch_date=day(1))
            for n, timestamp in enumerate([at_ten_am(1), at_ten_am(2), None])
        ),
        operation(3, at_ten_am(1), batch_date=day(2)) | NO_AMOUNT,
        operation(4, at_ten_am(2), transaction_id="T000"),
    ],
)
example(
    "unlisted_terminal_activity",
    [
        ("B", "not_yet_listed", 1, 1, 100, at_ten_am(2), at_ten_am(2)),
        ("A", "removed", 2, 1, 100, at_ten_am(3), at_ten_am(4)),
        ("Z", "never_listed", 1, 1, 100, at_ten_am(1), at_ten_am(1)),
    ],
    terminal_snapshots=[(1, day(1), "A"), (2, day(3), "B")],
    transaction_feed=[
        *(
            operation(n, at_ten_am(n), terminal=terminal)
            for n, terminal in enumerate("ZZBA")
        ),
        make_rejected_transaction(4, at_ten_am(4), card_num=None),
        operation(5, at_ten_am(2)),
        operation(6, at_ten_am(2), terminal=None),
    ],
)
example(
    "terminal_key_check",
    [
        (3, day(1), "A", "ATM", None, None, "repeat_in_batch"),
        (4, day(1), None, None, None, None, "null_id"),
    ],
    terminal_snapshots=[
        (3, day(1), "A", "ATM"),
        (2, day(1), "A"),
        (4, day(1)),
        (1, day(2), "A"),
    ],
)
example(
    "duplicate_charges",
    [
        (
            "T001",
            "X",
            "A",
            "PAY",
            100,
            timestamp_at("10:05"),
            "T000",
            at_ten_am(1),
            "POS",
            True,
        ),
        (
            "T005",
            "0",
            "A",
            "PAY",
            100,
            at_ten_am(1),
            "T004",
            at_ten_am(1),
            "POS",
            False,
        ),
    ],
    transaction_feed=[
        *(operation(n, timestamp_at(f"10:0{5 * n}"), oper_type="PAY") for n in (0, 1)),
        operation(2, timestamp_at("10:10:01"), oper_type="PAY"),
        make_rejected_transaction(3, timestamp_at("10:10:02"), oper_type="PAY"),
        *(operation(n, at_ten_am(1), card_num="0", oper_type="PAY") for n in (4, 5)),
    ],
    terminal_snapshots=TWO_CITIES,
    **make_single_client_tables(),
)
example(
    "city_spelling_false_alerts",
    [("VIP-1", "T000", at_ten_am(1), "Here"), ("VIP-1", "T001", at_ten_am(1), "here ")],
    transaction_feed=[
        operation(n, at_ten_am(1 + (n > 1)), terminal=t) for n, t in enumerate("ACACB")
    ],
    terminal_snapshots=[*TWO_CITIES, (3, day(1), "C", "POS", "here ")],
    **make_single_client_tables(),
)
example(
    "blacklist_feed_check",
    [
        (day(3), "gone", "dropped", day(1), day(1), None),
        (day(3), "moved", "date_changed", day(1), None, day(2)),
    ],
    blacklist_feed=[
        *[(1, day(-7), "of February"), (2, day(1), "gone", day(1)), (3, day(1), None)],
        *[(4, day(1), "moved"), (5, day(3), "moved", day(2)), (6, day(3), "new")],
        *[(7, day(1), "same"), (8, day(3), "same", day(2)), (9, day(3), "same")],
    ],
)
example(
    "blacklist_format_misses",
    [("1", "01 2", "012", day(1)), ("1", "01 2", "0-12", day(3))],
    bank_clients=[
        client(n, passport_num=p) for n, p in zip("1123", ["01 2", "01 2", "3 4", "?"])
    ],
    blacklist_feed=[
        (n, day(n), p)
        for n, p in enumerate(["012", "012", "0-12", "12", "3 4", "34", "!"], 1)
    ],
)
example(
    "blacklist_backdated_exposure",
    [
        (f"T00{n}", "P1", timestamp_at("00:00", n), 100, "REJECT", day(1), day(3))
        for n in (1, 2)
    ],
    transaction_feed=[
        make_rejected_transaction(n, timestamp_at("00:00", n)) for n in range(4)
    ],
    blacklist_feed=[(1, day(3), "P1", day(0)), (2, day(4), "P1", day(1))],
    **make_single_client_tables(),
)
example(
    "landing_delivery_check",
    [
        ("", day(1), "transactions", True, 0, False, False),
        ("", day(1), "terminals", False, None, False, False),
        ("", day(1), "passport_blacklist", False, None, False, False),
        ("", day(2), "transactions", True, 1, True, False),
        ("", day(2), "terminals", True, 2, True, False),
        ("", day(2), "passport_blacklist", True, 3, True, False),
    ],
    landing_files=[
        ("transactions_08032024.txt", b""),
        ("transactions_09032024.txt", b"1"),
        ("terminals_09032024.xlsx", b"22"),
        ("passport_blacklist_09032024.xlsx", b"333"),
        ("stray/Transactions_10032024.txt", b""),
    ],
)
example(
    "card_stop_list",
    [
        ("X", day(2), day(2), False, False, True),
        ("Z", day(2), day(0), True, True, False),
    ],
    bank_cards=[("X", "A1"), ("Y", "A2"), ("Z", "A3"), ("Z", "A3"), (None, "A3")],
    bank_accounts=[("A1", day(2), "1"), ("A2", day(3), "1"), ("A3", None, "2")],
    bank_clients=[
        client("1"),
        client("2", passport_num="P2", passport_valid_to=day(0)),
    ],
    blacklist_feed=[(1, day(1), "P2", day(9)), (2, day(2), None)],
)
example(
    "fraud_cities_across_midnight",
    [("VIP-1", "T004", timestamp_at("00:00", 2), "There", 2, timestamp_at("23:30"))],
    transaction_feed=[
        *(
            operation(n, timestamp_at(time_of_day))
            for n, time_of_day in enumerate(["22:59:59", "23:00", "23:30"])
        ),
        operation(3, timestamp_at("23:45"), terminal="B"),
        operation(4, timestamp_at("00:00", 2), terminal="B"),
        operation(5, timestamp_at("00:30:01", 2), terminal="B"),
    ],
    terminal_snapshots=TWO_CITIES,
    **make_single_client_tables(),
)

AMOUNT_PROBING_TRANSACTIONS = [
    *(
        make_rejected_transaction(n, timestamp_at(time_of_day), amount=600 - 100 * n)
        for n, time_of_day in enumerate(["09:59:59", "10:00", "10:10", "10:19"])
    ),
    operation(4, timestamp_at("10:20"), amount=200),
    *(
        make_rejected_transaction(n, at_ten_am(1), card_num="equal amounts")
        for n in (5, 6, 7)
    ),
    operation(8, at_ten_am(1), card_num="equal amounts"),
]
example(
    "fraud_probing_long_chains",
    [("T004", "X", at_ten_am(1), timestamp_at("10:20"), 4, 500, 200)],
    transaction_feed=AMOUNT_PROBING_TRANSACTIONS,
)
example(
    "probing_threshold_sweep",
    [
        (
            chain_length,
            window_seconds,
            *((1, 1, 200) if span_seconds <= window_seconds else (0, 0, 0)),
        )
        for chain_length, span_seconds in {
            2: 60,
            3: 600,
            4: 1200,
            5: 1201,
            6: float("inf"),
        }.items()
        for window_seconds in (60, 300, 600, 1200, 3600)
    ],
    transaction_feed=AMOUNT_PROBING_TRANSACTIONS,
)

REPEAT_OFFENDER_TABLES = {
    "transaction_feed": [operation(n, at_ten_am(n)) for n in (0, 1, 2, 4)],
    **make_single_client_tables(valid_to=day(1), passport_valid_to=day(4)),
}
example(
    "fraud_report_summary",
    [
        *(
            ("day_rule", day(n), BAD_ACCOUNT, 1, 1, at_ten_am(n), at_ten_am(n))
            for n in (1, 2, 4)
        ),
        ("day_rule", day(4), BAD_PASSPORT, 1, 1, at_ten_am(4), at_ten_am(4)),
        *(
            ("day", day(n), None, hit_count, 1, at_ten_am(n), at_ten_am(n))
            for n, hit_count in [(1, 1), (2, 1), (4, 2)]
        ),
        ("rule", None, BAD_ACCOUNT, 3, 1, at_ten_am(1), at_ten_am(4)),
        ("rule", None, BAD_PASSPORT, 1, 1, at_ten_am(4), at_ten_am(4)),
        ("total", None, None, 4, 1, at_ten_am(1), at_ten_am(4)),
    ],
    **REPEAT_OFFENDER_TABLES,
)
example(
    "fraud_repeat_offenders",
    [("P1", 4, 2, 3, at_ten_am(1), at_ten_am(4), 2)],
    **REPEAT_OFFENDER_TABLES,
)
example(
    "rule_precision",
    [
        ("fraud_bad_account", 3, 2, 1, 0.5, 0.5),
        ("fraud_bad_passport", 1, 1, 1, 1.0, 0.5),
        ("fraud_amount_probing", 0, 0, 0, None, 0.0),
        ("fraud_probing_per_card", 0, 0, 0, None, 0.0),
        ("fraud_city_pairs", 0, 0, 0, None, 0.0),
    ],
    case_verdicts=[
        *[
            (1, "T001", day(5), True),
            (2, "T001", day(4), False),
            (3, "unknown", day(5), True),
        ],
        *[
            (4, "T004", day(5), True),
            (5, "T004", None, None),
            (6, "T000", day(5), True),
        ],
    ],
    **REPEAT_OFFENDER_TABLES,
)
example(
    "blocked_spending_by_client",
    [("VIP-1", 3, 2, 70, at_ten_am(2), at_ten_am(4))],
    transaction_feed=[
        *(operation(n, at_ten_am(n)) for n in (1, 2)),
        operation(3, at_ten_am(3), amount=-30),
        make_rejected_transaction(4, at_ten_am(4)),
    ],
    **make_single_client_tables(valid_to=day(2), passport_valid_to=day(3)),
)
example(
    "expiry_watchlist",
    [("VIP-1", "account", "A1", day(38), 30, 2)],
    transaction_feed=[
        operation(1, timestamp_at("23:59:59")),
        operation(2, timestamp_at("00:00", 2)),
        make_rejected_transaction(3, at_ten_am(8)),
        operation(4, at_ten_am(8), transaction_id="T001"),
    ],
    **make_single_client_tables(valid_to=day(38), passport_valid_to=day(8)),
)
example(
    "client_activity_profile",
    [
        ("VIP-1", 1, 1, 3, 1, 2, 200, at_ten_am(3), "Here"),
        ("idle", 0, 0, 0, 0, 0, 0, None, None),
    ],
    transaction_feed=[
        operation(1, at_ten_am(1), terminal="B"),
        make_rejected_transaction(2, at_ten_am(2)),
        operation(3, at_ten_am(3), terminal="unlisted"),
    ],
    terminal_snapshots=TWO_CITIES,
    **make_single_client_tables()
    | {"bank_clients": [client("VIP-1"), client("VIP-1"), client("idle")]},
)
example(
    "card_velocity",
    [
        ("T001", "X", timestamp_at("00:10"), 1, 0, 1, 1, 100),
        ("T002", "X", timestamp_at("23:50"), 1, 1, 1, 2, 100),
        *(
            (transaction_id, "X", timestamp_at("00:10", 2), 3, 1, 3, 4, 300)
            for transaction_id in ("T003", "T004")
        ),
    ],
    transaction_feed=[
        operation(1, timestamp_at("00:10")),
        make_rejected_transaction(2, timestamp_at("23:50")),
        *(
            operation(n, timestamp_at("00:10", 2), card_num=c)
            for n, c in enumerate(["X", "X", None], 3)
        ),
    ],
)
example(
    "card_amount_spikes",
    [("T007", "X", at_ten_am(8), 30, 6, 3)],
    transaction_feed=[
        *(operation(n, at_ten_am(1), amount=n) for n in range(7)),
        operation(7, at_ten_am(8), amount=30),
        operation(8, at_ten_am(8), amount=29),
        operation(9, at_ten_am(9), amount=999),
    ],
)
example(
    "city_turnover_rollup",
    [
        ("day_city_type", day(1), "Here", "POS", 2, 1, 0.5, 100),
        ("day_city", day(1), "Here", None, 2, 1, 0.5, 100),
        *(
            (grain, day(1), None, None, 1, 0, 0.0, -5)
            for grain in ("day_city_type", "day_city")
        ),
        ("day", day(1), None, None, 3, 1, 1 / 3, 95),
    ],
    transaction_feed=[
        operation(1, at_ten_am(1)),
        make_rejected_transaction(2, at_ten_am(1)),
        operation(3, at_ten_am(1), terminal="unlisted", amount=-5),
    ],
    terminal_snapshots=TWO_CITIES,
)
example(
    "city_hop_routes",
    [("Here", "There", 2, 1, 1805.0)],
    transaction_feed=[
        operation(n, timestamp_at(time_of_day), terminal="AB"[n % 2])
        for n, time_of_day in enumerate(["10:00", "11:00", "12:00:01", "12:00:11"])
    ],
    terminal_snapshots=TWO_CITIES,
    **make_single_client_tables(),
)
example(
    "terminal_risk_ranking",
    [
        ("Here", 1, "L", 2, 2, 1.0),
        *(("Here", rank, name, 1, 1, 1.0) for rank, name in enumerate("BCDEFGHIJ", 2)),
    ],
    transaction_feed=[
        *(
            operation(n, at_ten_am(1), terminal=name)
            for n, name in enumerate("ABCDEFGHIJKLLZ")
        ),
        operation(99, at_ten_am(1), card_num="ownerless"),
    ],
    terminal_snapshots=[
        *((n, day(1), name, "POS", "Here") for n, name in enumerate("ABCDEFGHIJKL")),
        (99, day(1), "Z", "POS", None),
    ],
    **make_single_client_tables(valid_to=day(1)),
)
example(
    "terminal_decline_runs",
    [("A", "T001", at_ten_am(1), at_ten_am(4), 4, 2, at_ten_am(5))],
    transaction_feed=[
        *(
            make_rejected_transaction(n, at_ten_am(n), card_num=card)
            for n, card in enumerate(["X", "X", None, "Y"], 1)
        ),
        operation(5, at_ten_am(5), oper_result=None),
        *(make_rejected_transaction(n, at_ten_am(5)) for n in (6, 7, 8)),
    ],
)
example(
    "common_point_of_purchase",
    [("A", 2, 4, 2 / 3)],
    transaction_feed=[
        *(
            operation(n, at_ten_am(5), card_num=card, terminal="F")
            for n, card in enumerate("PQR")
        ),
        operation(3, at_ten_am(1), card_num="P"),
        make_rejected_transaction(4, timestamp_at("09:59:59", 5), card_num="Q"),
        operation(5, timestamp_at("09:59:59"), card_num="R"),
        operation(6, at_ten_am(4), card_num="S"),
    ],
    case_verdicts=[(n, f"T00{n}", day(6), True) for n in range(3)],
)

FRAUD_RING_TABLES = {
    "bank_clients": [
        *[
            client("10", phone="1"),
            client("9", phone="1"),
            client("8", passport_num="P8"),
        ],
        *[client("7", phone=""), client("6", phone="")],
    ],
    "bank_accounts": [
        ("A1", None, "9"),
        ("A1", None, "8"),
        (None, None, "7"),
        (None, None, "6"),
    ],
    "blacklist_feed": [(1, day(1), "P8"), (2, day(1), None)],
}
example(
    "identity_rings",
    [(member, "10", 3, 1) for member in ("8", "9", "10")],
    **FRAUD_RING_TABLES,
)
example(
    "blacklist_proximity",
    [("8", 0, "8"), ("9", 1, "8"), ("10", 2, "8")],
    **FRAUD_RING_TABLES,
)

# With a single edge, each iteration updates the seed's score s to 1 - 0.85 * s.
SEED_SCORE = (1 + 0.85**11) / 1.85
example(
    "terminal_risk_propagation",
    [
        *[("card", "X", SEED_SCORE), ("terminal", "A", 1 - SEED_SCORE)],
        *[("card", "Y", 0.0), ("terminal", "B", 0.0)],
    ],
    transaction_feed=[
        *(operation(n, None, batch_date=day(1)) for n in (1, 2)),
        operation(3, at_ten_am(1), card_num="Y", terminal="B"),
        operation(4, at_ten_am(1), terminal=None),
    ],
    case_verdicts=[(1, "T001", day(2), True), (2, "T003", day(2), False)],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since they mostly wait on small Spark jobs."""

    def run_example(name, tables_dir):
        return as_multiset(
            discover_queries()[name](
                spark, str(write_tables(tables_dir, **EXAMPLES[name][0]))
            )
        )

    items = [item for item in request.session.items if item.parent is request.node]
    names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(name, results):
    assert results[name].result() == as_multiset(EXAMPLES[name][1])
