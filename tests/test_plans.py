"""Test that physical plans have the expected scans and no single-partition bottlenecks."""

import io
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout

import pytest

from tallyhouse.errors import IntegrityError, MissingTableError
from tallyhouse.plans.catalog import discover_queries
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.support import get_selected_names

QUERIES = discover_queries()

# Required event columns and expected scan counts for queries that run as a single plan.
VISIT_COLUMNS = {"tenant_id", "user_id", "event_time"}
PURCHASE_COLUMNS = {"tenant_id", "event_name", "properties"}
EXPECTED_SCANS = {
    "dau_live": (VISIT_COLUMNS, 1),
    "active_user_stickiness": (VISIT_COLUMNS, 1),
    "weekly_retention": (VISIT_COLUMNS, 1),
    "retention_matrix": (VISIT_COLUMNS, 2),
    "lapsed_users": (VISIT_COLUMNS, 1),
    "funnel": ({"tenant_id", "user_id", "event_name"}, 1),
    "top_users": ({"tenant_id", "user_id"}, 1),
    "revenue_per_tenant": (PURCHASE_COLUMNS, 1),
    "mv_revenue_summary": (PURCHASE_COLUMNS | VISIT_COLUMNS, 1),
    "tenant_overview": (PURCHASE_COLUMNS | VISIT_COLUMNS, 1),
    "user_sessions": (VISIT_COLUMNS | {"event_id", "event_name"}, 1),
    "session_gap_flags": (VISIT_COLUMNS | {"event_id"}, 2),
}
# These jobs raise an error on empty input.
EMPTY_INPUT_ERRORS = {
    "archive_partition": MissingTableError,
    "restore_snapshot": IntegrityError,
    "restore_tenant": MissingTableError,
}


@pytest.fixture
def plan(spark, sample):
    def explain(name: str) -> str:
        with redirect_stdout(io.StringIO()) as output:
            QUERIES[name](spark, sample).explain("formatted")
        return output.getvalue()

    return explain


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_report_scans_only_required_columns_and_stays_parallel(plan, name):
    plan_text, (expected_columns, expected_scan_count) = (
        plan(name),
        EXPECTED_SCANS[name],
    )
    read_schemas = re.findall(
        r"Location: .*events_\w+\.parquet.*\n(?:.+\n)*?ReadSchema: struct<(.*)>",
        plan_text,
    )
    assert len(read_schemas) == expected_scan_count
    assert {
        column for schema in read_schemas for column in re.findall(r"(\w+):", schema)
    } == expected_columns
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan_text
    )


def test_filters_are_pushed_down(plan):
    assert "EqualTo(event_name,purchase)" in plan("mv_revenue_basic")
    assert "In(event_name" in plan("funnel")
    assert "GreaterThanOrEqual(event_time" in plan("lapsed_users")


@pytest.mark.parametrize("name", ["top_users", "top_products", "first_event_per_user"])
def test_rankings_apply_window_group_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit\n.*\n.*, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["mv_revenue_summary", "parse_event_batch", "property_key_profile"]
)
def test_json_is_parsed_once(plan, name):
    assert plan(name).count("parseJson") == 1


@pytest.fixture(scope="module")
def runs_on_nothing(request, spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_tables(1), []),
    )

    def run_query(name: str) -> list:
        return QUERIES[name](spark, data_dir).collect()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name) for name in get_selected_names(request)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(runs_on_nothing, name):
    if name in EMPTY_INPUT_ERRORS:
        assert isinstance(runs_on_nothing[name].exception(), EMPTY_INPUT_ERRORS[name])
    else:
        runs_on_nothing[name].result()
