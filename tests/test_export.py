"""Test shuffling, partitioning and edge-case rows in the all-tenant export."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse import Dataset
from tallyhouse.jobs.export import export_all_tenants, read_export
from tallyhouse.operators.joins import HOT_KEY_ROWS_SETTING, TenantPartitioner
from tallyhouse.session import preferring
from tallyhouse.sources.tables import ARCHIVE, EVENTS, TENANTS, USERS
from tests.builders import (
    BLOG,
    DAY,
    NOW,
    SHOP,
    UNKNOWN,
    event,
    tenant,
    three_tenants,
    user,
    uuid,
    write_tables,
)
from tests.support import to_multiset, to_local_path


@pytest.fixture
def export(spark, tmp_path):
    """Provide a helper that exports rows with auto-broadcast disabled and returns the output path."""

    def run_export(events, users, archive=(), tenants=None, hot_key_rows=100):
        rows_by_table = {EVENTS: events, USERS: users, ARCHIVE: list(archive)}
        folder = write_tables(
            tmp_path / "tables", rows_by_table | {TENANTS: tenants or three_tenants()}
        )
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            HOT_KEY_ROWS_SETTING: str(hot_key_rows),
        }
        with preferring(spark, settings):
            return export_all_tenants(
                Dataset(spark, folder), str(tmp_path / "exports")
            ).location

    return run_export


@pytest.mark.parametrize("hot_key_rows", [4, 200_000])
def test_no_shuffle_between_profile_join_and_write(export, monkeypatch, hot_key_rows):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(self, path, **options):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(self, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    export([event() for _ in range(8)], [user()], hot_key_rows=hot_key_rows)

    after_join, _, before_join = plans[-1].partition("SortMergeJoin")
    shuffles = [
        line for line in before_join.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert "Exchange" not in after_join
    assert not any("user_id" in line for line in shuffles)


@pytest.mark.parametrize("hot_key_rows", [2, 200_000])
def test_null_keys_and_duplicate_rows_follow_join_semantics(
    spark, export, hot_key_rows
):
    def make_event(number, event_time=NOW, **overrides):
        return event(event_time, event_id=uuid(number), **overrides)

    events = [
        make_event(1),
        make_event(1),
        make_event(2, user_id="bob"),
        make_event(3, user_id=None),
        make_event(4, None),
    ]
    events += [
        make_event(5, tenant_id=BLOG),
        make_event(6, tenant_id=None),
        make_event(7, tenant_id=UNKNOWN),
    ]
    archive = [
        make_event(1, user_id="bob"),
        make_event(8, NOW - 500 * DAY),
        event(event_id=None),
    ]
    users = [
        user(email="a"),
        user("bob", email="b"),
        user("bob", email="c"),
        user(None, email="d"),
    ]
    export_dir = export(events, users, archive, three_tenants() * 2, hot_key_rows)

    emails = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (3, None),
        (4, "a"),
        (5, None),
        (8, "a"),
    ]
    expected = [(uuid(number), email) for number, email in emails] + [(None, "a")]
    assert to_multiset(read_export(spark, export_dir), "event_id", "email") == Counter(
        expected
    )


def test_empty_input_produces_empty_export(spark, export):
    assert read_export(spark, export([], [])).isEmpty()


def test_large_tenant_gets_bounded_files_and_small_tenants_get_one_each(export):
    small_tenants = [uuid(number) for number in range(30)]
    events = [event(user_id=f"user{n}" if n % 3 else "bot") for n in range(900)]
    events += [
        event(tenant_id=tenant_id, user_id=f"user{n}")
        for tenant_id in small_tenants
        for n in range(5)
    ]
    export_dir = to_local_path(
        export(events, [user("bot")], tenants=list(map(tenant, [SHOP, *small_tenants])))
    )

    def count_rows_per_file(tenant_id):
        return [
            pq.read_metadata(f).num_rows
            for f in export_dir.glob(f"tenant={tenant_id}/*.parquet")
        ]

    assert sum(count_rows_per_file(SHOP)) == 900
    assert max(count_rows_per_file(SHOP)) < 150
    assert all(count_rows_per_file(tenant_id) == [5] for tenant_id in small_tenants)


def test_tenant_with_many_profiles_and_few_events_is_split_across_tasks(
    export, monkeypatch
):
    max_task_sizes = []
    original_deal = TenantPartitioner.deal

    def deal_spy(self, df, key):
        partitioned_df = original_deal(self, df, key)
        max_task_sizes.append(max(to_multiset(partitioned_df, "task").values()))
        return partitioned_df

    monkeypatch.setattr(TenantPartitioner, "deal", deal_spy)
    export([event()], [user(f"user{n}") for n in range(600)])
    assert max(max_task_sizes) < 150
