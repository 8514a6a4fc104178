"""Check that sketch estimates stay within their stated error bounds of the exact results."""

import hashlib
from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from fraudmart.analytics import estimates, queries
from fraudmart.definitions import expand_sql
from fraudmart.operators import bloom
from fraudmart.scratch import materialize
from tests.support.tables import run_sql


@pytest.fixture(scope="module", params=["odd", "large"])
def tables(request, odd_tables, sample_tables):
    """Return the dataset path. The large dataset has enough rows to force approximation."""
    return odd_tables if request.param == "odd" else sample_tables.with_name("sf0.1")


def query_exact_rows(tables, sql):
    return run_sql(tables, expand_sql(sql))[1]


def test_active_cards(spark, tables):
    expected = query_exact_rows(
        tables,
        """WITH used AS (SELECT DISTINCT terminal_city, day, card_num FROM {located})
           SELECT terminal_city, d.day, count(DISTINCT card_num) FILTER (u.day = d.day),
                  count(DISTINCT card_num)
           FROM (SELECT DISTINCT terminal_city, day FROM used WHERE card_num IS NOT NULL) d
           JOIN used u USING (terminal_city) WHERE d.day - u.day BETWEEN 0 AND 6 GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_active_cards(spark, str(tables)).collect()
    }
    assert actual == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in expected
    }


def test_amount_quantiles(spark, tables):
    expected = query_exact_rows(
        tables,
        """SELECT oper_type, oper_result, list(amount ORDER BY amount) FROM {transactions}
           WHERE amount IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row
        for row in queries.approx_amount_quantiles(spark, str(tables)).collect()
    }
    assert len(actual) == len(expected)
    for oper_type, oper_result, amounts in expected:
        row, tolerance = actual[oper_type, oper_result], 0.0005 * len(amounts) + 1
        assert row.amount_count == len(amounts)
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_heavy_hitters(spark, tables):
    counts = """SELECT batch_date, '{}', {}, count(*), sum(count(*)) OVER (PARTITION BY batch_date)
                FROM transaction_feed GROUP BY 1, 3"""
    union_sql = f"{counts.format('card', 'card_num')} UNION ALL {counts.format('terminal', 'terminal')}"
    expected = {
        row[:3]: row[3:]
        for row in query_exact_rows(tables, union_sql)
        if row[2] is not None
    }
    actual = {
        row[:3]: row[3:]
        for row in queries.approx_heavy_hitters(spark, str(tables)).collect()
    }
    assert {
        key for key, (count, total) in expected.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, (estimate, batch_rows) in actual.items():
        count, total = expected[key]
        assert batch_rows == total and abs(estimate - count) <= 0.005 * total <= count


def test_prescreen_has_no_false_negatives_and_few_false_positives(spark, tables):
    expected = query_exact_rows(
        tables,
        """SELECT DISTINCT passport_num, passport IS NOT NULL FROM bank_clients
           LEFT JOIN blacklist_feed ON passport = passport_num WHERE passport_num IS NOT NULL""",
    )
    actual = dict(queries.blacklist_prescreen(spark, str(tables)).collect())
    unlisted_flags = [
        actual[passport] for passport, is_listed in expected if not is_listed
    ]
    assert len(actual) == len(expected)
    assert all(actual[passport] for passport, is_listed in expected if is_listed)
    assert sum(unlisted_flags) <= 0.01 * len(unlisted_flags) + 3


def test_large_bloom_filter_is_compact_and_readable_without_spark(spark):
    count = 200_000
    filter_df = materialize(
        bloom.build_filter(spark.range(count).selectExpr("string(id) v"), "v")
    )
    size_bytes = sum(
        Path(file.removeprefix("file:")).stat().st_size
        for file in filter_df.inputFiles()
    )
    words = [
        word for row in filter_df.orderBy("first_word").collect() for word in row.words
    ]

    def might_contain(value):
        digest = hashlib.sha256(str(value).encode()).digest()
        word = words[int(digest.hex()[:15], 16) % len(words)]
        return all(word >> (byte % 64) & 1 for byte in digest[8:15])

    assert size_bytes <= 3 * count
    assert all(map(might_contain, range(count)))
    assert sum(map(might_contain, range(count, 2 * count))) < 0.004 * count
