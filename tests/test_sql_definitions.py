"""Test that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.operators.joins import HOT_KEY_ROWS_SETTING
from tallyhouse.plans.catalog import discover_queries, load_sql_definitions
from tallyhouse.session import preferring
from tests.support import assert_same_result, connect_duckdb, get_selected_names

QUERIES = discover_queries()
SQL_DEFINITIONS = load_sql_definitions()
ORDERED_QUERIES = [
    "dashboard_from_rollups",
    "dau_live",
    "dau_rolling_avg",
    "funnel",
    "list_partitions",
    "weekly_retention",
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    data_dir = request.getfixturevalue(request.param)

    def assert_matches_sql(name: str) -> None:
        assert_same_result(
            QUERIES[name](spark, data_dir),
            connect_duckdb(data_dir),
            SQL_DEFINITIONS[name],
        )

    settings = {HOT_KEY_ROWS_SETTING: "4"} if request.param == "awkward" else {}
    with preferring(spark, settings), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(assert_matches_sql, name)
            for name in get_selected_names(request)
        }


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()


def test_every_sql_definition_has_a_query():
    assert SQL_DEFINITIONS.keys() <= QUERIES.keys()
