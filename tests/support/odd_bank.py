"""Generate a small synthetic bank dataset dominated by edge cases.

Timestamps lie on a coarse grid around midnight and the daylight-saving gap, so they tie and fall
exactly on the rules' boundaries. The data is skewed: one card, one terminal and one timestamp each
account for a large share of the rows.
"""

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from tests.support.tables import timestamp_at, day, write_tables

CARDS = [f"card {n}" for n in range(24)]
ACCOUNTS = [f"{n:020}" for n in range(18)]
CLIENTS = ["", "007", "7", "VIP-1", "a:b", *(f"1{n}" for n in range(12))]
PASSPORTS = ["", "no digits", "0001000001", *(f"000{n} 00000{n}" for n in range(30))]
TERMINALS = [f"T{n}" for n in range(10)]


def write_odd_bank(folder: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)

    def pick(values, null_rate=0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    def pick_date(null_rate=0.2):
        return pick(
            [day(n) for n in (-3, 1, 2, 3, 4, 6, 7, 36, 37, 900, 901, 902)], null_rate
        )

    def with_duplicates(rows):
        return rows + rng.sample(rows, 3)

    names = ["Ида", "ида", " Ида ", "", 'И"да, мл.']
    phones = ["", *(f"+0 {n}" for n in range(25))]
    clients = [
        (client, pick(names), pick(names), pick(names), pick_date(), pick(PASSPORTS))
        + (pick_date(0.5), pick(phones), pick_date(), pick_date(0.6))
        for client in [*CLIENTS, *rng.sample(CLIENTS, 5), None]
    ]
    accounts = [
        (account, pick_date(0.4), pick([*CLIENTS, "unknown"]))
        for account in [*ACCOUNTS, *rng.sample(ACCOUNTS, 4), "", None]
    ]
    cards = [
        (card, pick([*ACCOUNTS, "unknown"])) for card in [*CARDS, *CARDS[:4], None]
    ]
    snapshots = [
        (day(n), terminal, pick(["POS"] * 9 + ["ATM"], 0.1))
        + (
            pick([f"City {index % 3}"] * 8 + ["city 0", "City 0 ", ""], 0.1),
            pick(["Street"], 0.2),
        )
        for n in (1, 2, 4, 5, 6)
        for index, terminal in enumerate([*TERMINALS, *rng.sample(TERMINALS, 2), None])
        if rng.random() < 0.85
    ]
    blacklist = [
        (day(n), pick([*PASSPORTS[:12], "0002-000002", "0020 0000020"]), pick_date())
        for n in (-8, -7, 2, 3, 3, 4, 4, 6)
        for _ in range(2 if n < 0 else 6)
    ]
    # One passport has a late-arriving blacklist entry; another is listed only in other formats.
    clients += [
        (CLIENTS[1], *[None] * 4, "0099 000099"),
        (CLIENTS[2], *[None] * 4, "0098 000098"),
    ]
    accounts += [(ACCOUNTS[0], None, CLIENTS[1])]
    cards += [(CARDS[0], ACCOUNTS[0])]
    blacklist += [
        (day(4), passport, day(2))
        for passport in ("0099 000099", "0098-000098", "0098000098")
    ]
    transactions = _generate_transactions(rng, pick)
    verdicts = [
        (n, pick(transactions, 0)[1], None, pick([True, False, False]))
        for n in range(150)
    ]

    def with_row_ids(rows):
        return [(n, *row) for n, row in zip(rng.sample(range(10**6), len(rows)), rows)]

    return write_tables(
        folder,
        transaction_feed=with_row_ids(transactions),
        terminal_snapshots=with_row_ids(snapshots),
        blacklist_feed=with_row_ids(blacklist),
        bank_cards=with_duplicates(cards),
        bank_accounts=with_duplicates(accounts),
        bank_clients=with_duplicates(clients),
        case_verdicts=verdicts,
        landing_files=[
            ("transactions_08032024.txt", b""),
            ("a/b/terminals_10032024.xlsx", b"abc"),
            ("a/b/Terminals_11032024.xlsx", b""),
            ("c/transactions_31022024.txt", b""),
            ("c/transactions_01032024.txt.backup", b""),
            ("c/transactions_01032024.xlsx", b""),
        ],
    )


def _generate_transactions(rng: random.Random, pick) -> list[tuple]:
    minute_offsets = [*range(-90, 200, 10), *range(700, 760, 5)]
    amounts = [-5, 0, 1, 1, 2, 2, 3, 10, 20, 30, 900, 1000, "9999999999999999.99"]
    rows = []
    while len(rows) < 1500:
        event_time = timestamp_at("00:00", rng.randint(1, 6)) + timedelta(
            minutes=rng.choice(minute_offsets)
        )
        event_time = timestamp_at("00:00", 2) if rng.random() < 0.1 else event_time
        event_time += timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
        card = pick([*CARDS, *CARDS[:1] * 10, "unknown"], 0.02)
        terminal = pick([*TERMINALS, *TERMINALS[:1] * 4, "unknown"], 0.02)
        decline_count = rng.choice([0] * 12 + [1, 2, 2, 3, 4, 6])
        interval = timedelta(minutes=rng.choice([0, 1, 5, 10]))
        for remaining in reversed(range(decline_count + 1)):
            amount = 100 * remaining + 50 if decline_count else pick(amounts)
            result = (
                "REJECT"
                if remaining
                else pick(["SUCCESS"] * 8 + ["REJECT", "REJECT "], 0.02)
            )
            batch_date = min(
                event_time.date() + timedelta(rng.choice([0] * 18 + [1, -1])), day(6)
            )
            transaction_id = len(rows) if rng.random() < 0.95 else rng.randrange(1500)
            rows.append(
                (
                    batch_date,
                    pick([f"{transaction_id:04}"], 0.02),
                    pick([event_time], 0.02),
                )
                + (None if amount is None else Decimal(amount), card)
                + (pick(["PAYMENT", "WITHDRAW", "DEPOSIT"]), result, terminal)
            )
            event_time += interval
    duplicates = rng.sample(rows, 40)
    rekeyed_duplicates = [
        (row[0], f"again {n}", *row[2:]) for n, row in enumerate(duplicates[:15])
    ]
    return rows + duplicates + rekeyed_duplicates
