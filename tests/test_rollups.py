"""Test full and incremental refreshes of materialized rollups."""

from decimal import Decimal

import pytest

from tallyhouse import Dataset
from tallyhouse.errors import MissingTableError
from tallyhouse.jobs.load import write_events
from tallyhouse.jobs.rollups import merge_arrivals, refresh, build_rollup_report
from tallyhouse.plans.activity.queries import dau_from_rollup, dau_live
from tallyhouse.plans.catalog import load_sql_definitions
from tallyhouse.sources.dataset import create_working_copy
from tallyhouse.sources.tables import (
    DAILY_ACTIVE_USERS,
    DAILY_ROLLUPS,
    EVENTS,
    REVENUE_SUMMARY,
    ROLLUPS,
    TENANTS,
    USERS,
)
from tests.builders import at, event, create_dataframe, purchase, tenant
from tests.support import (
    assert_same_result,
    read_warehouse_contents,
    connect_duckdb,
    to_tuples,
)


def test_rollup_is_missing_or_stale_until_refreshed(spark, warehouse_of):
    warehouse = warehouse_of({EVENTS: [purchase("10.005")]})
    with pytest.raises(MissingTableError):
        warehouse.read(REVENUE_SUMMARY)
    refresh(warehouse, DAILY_ROLLUPS)
    write_events(
        warehouse, create_dataframe(spark, EVENTS, [purchase('"2"'), purchase("null")])
    )
    stale_df = warehouse.read(REVENUE_SUMMARY)
    refresh(warehouse, DAILY_ROLLUPS)

    measures = ["purchase_count", "total_revenue", "unique_buyers"]
    assert to_tuples(stale_df, *measures) == [(1, Decimal("10.01"), 1)]
    assert to_tuples(warehouse.read(REVENUE_SUMMARY), *measures) == [
        (2, Decimal("12.01"), 1)
    ]


def test_warehouse_serves_materialized_rollup_even_when_stale(spark, warehouse_of):
    warehouse = warehouse_of({TENANTS: [tenant()], EVENTS: [event()]})
    refresh(warehouse, [DAILY_ACTIVE_USERS])
    write_events(warehouse, create_dataframe(spark, EVENTS, [event(user_id="bob")]))
    assert to_tuples(dau_from_rollup(spark, warehouse.root.location), "dau") == [(1,)]
    assert to_tuples(dau_live(spark, warehouse.root.location), "dau") == [(2,)]


def test_failed_refresh_leaves_all_rollups_unchanged(spark, warehouse_of):
    warehouse = warehouse_of({EVENTS: [purchase("1")]})
    refresh(warehouse, DAILY_ROLLUPS)
    write_events(
        warehouse, create_dataframe(spark, EVENTS, [purchase('"free"', user_id="bob")])
    )
    before = read_warehouse_contents(warehouse)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        refresh(warehouse, DAILY_ROLLUPS)
    assert read_warehouse_contents(warehouse) == before


def test_empty_rollups_count_as_built(warehouse_of):
    warehouse = warehouse_of({})
    refresh(warehouse)
    assert to_tuples(build_rollup_report(warehouse)) == [
        (rollup.name, 0, 0) for rollup in ROLLUPS
    ]


def test_full_refresh_materializes_user_days_once(warehouse_of, stored_steps):
    warehouse = warehouse_of({EVENTS: [event(), event(), event(user_id="bob")]})
    refresh(warehouse, DAILY_ROLLUPS)
    assert stored_steps == []
    refresh(warehouse)
    assert [step.columns for step in stored_steps] == [
        ["tenant_id", "user_id", "event_date"]
    ]
    assert to_tuples(warehouse.read(DAILY_ACTIVE_USERS), "dau") == [(2,)]


def test_incremental_merge_is_idempotent_and_matches_full_refresh(spark, awkward):
    warehouse = create_working_copy(Dataset(spark, awkward), [USERS], copied=[EVENTS])
    refresh(warehouse, DAILY_ROLLUPS, arrived_before=at("2026-05-01"))
    for since in ("2026-05-01", "2026-05-01", "2030-01-01"):
        merge_arrivals(warehouse, at(since), DAILY_ROLLUPS)
    for rollup in DAILY_ROLLUPS:
        assert_same_result(
            warehouse.read(rollup),
            connect_duckdb(awkward),
            load_sql_definitions()[rollup.name],
        )
