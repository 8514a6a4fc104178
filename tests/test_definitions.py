"""Check that every query with an exact result matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fraudmart.catalog import discover_queries
from fraudmart.definitions import get_sql_definition
from fraudmart.streaming import queries as streams
from tests.support.tables import as_multiset, run_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_definition(query)
}
CASES = [(name, "odd_tables") for name in QUERIES] + [
    (name, "sample_tables")
    for name in ("daily_load_and_report", "fraud_report_backfill", "identity_rings")
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, run concurrently as they mostly wait on small jobs."""

    def run_query(name, folder):
        result = QUERIES[name](spark, str(folder))
        return result.columns, as_multiset(result)

    items = [item for item in request.session.items if item.parent is request.node]
    selected_cases = [
        item.callspec.params for item in items if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_sql_definition(name, tables, results, request):
    columns, rows = run_sql(
        request.getfixturevalue(tables), get_sql_definition(QUERIES[name])
    )
    assert rows, "the tables do not exercise this query"
    assert results[name, tables].result() == (columns, as_multiset(rows))


def test_streams_match_sql_definitions_with_one_micro_batch_and_restart_per_day(
    spark, odd_tables, monkeypatch
):
    def differs_from_sql(name):
        _, rows = run_sql(odd_tables, get_sql_definition(QUERIES[name]))
        return as_multiset(QUERIES[name](spark, str(odd_tables))) != as_multiset(rows)

    monkeypatch.setattr(streams, "arrivals", lambda days: [[day] for day in days])
    names = [name for name in QUERIES if name.startswith("stream_")]
    with ThreadPoolExecutor(4) as pool:
        assert dict(zip(names, pool.map(differs_from_sql, names))) == dict.fromkeys(
            names, False
        )
