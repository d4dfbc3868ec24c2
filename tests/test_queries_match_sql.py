"""Test that every query with a reference SQL statement returns the same rows as that statement."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pyarrow as pa
import pytest

from barloom.plans.catalog import all_queries
from barloom.plans.common_sql import is_after_watermark
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

QUERIES_BY_MARKET = {
    "small_market": list(SQL_STATEMENTS),
    "odd_market": list(SQL_STATEMENTS),
    "rough_market": [
        name
        for name, sql in SQL_STATEMENTS.items()
        if "daily_bars" in sql or "bar_drops" in sql
    ],
    "empty_market": list(SQL_STATEMENTS),
    "market_without_history": [
        "replay_daily_merges",
        "upsert_bar_corrections",
        *(
            name
            for name, sql in SQL_STATEMENTS.items()
            if is_after_watermark("file_date") in sql
        ),
    ],
}
CASES = [
    (market, name) for market, names in QUERIES_BY_MARKET.items() for name in names
]


def compare(spark, name, folder):
    assert_same_rows(
        QUERIES[name](spark, folder), run_sql(SQL_STATEMENTS[name], folder)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since one query on such small tables leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (market, name): pool.submit(
                compare, spark, name, request.getfixturevalue(market)
            )
            for market, name in map(itemgetter("market", "name"), selected_cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("market", "name"), CASES)
def test_query_matches_reference_sql(comparisons, market, name):
    comparisons[market, name].result()


@pytest.mark.parametrize(
    "other",
    [
        {"key": [1, 2], "x": [[0.5], [0.500001]]},
        {"key": [1, 2], "x": [[0.5], [None]]},
        {"key": [1, 2], "x": [[0.5, 0.5], []]},
        {"key": [1, 1], "x": [[0.5], [0.5]]},
        {"key": [1.0, 2.0], "x": [[0.5], [0.5]]},
        {"key": [1], "x": [[0.5]]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": [2, 1], "x": [[0.5], [0.5]]}), pa.table(other)
        )
