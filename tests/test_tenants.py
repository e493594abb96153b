"""Tests for tenant registration, updates, scoping, export and erasure."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyhouse import Warehouse
from tallyhouse.errors import (
    IntegrityError,
    MissingTableError,
    TenantScopeError,
    WriteConflictError,
)
from tallyhouse.jobs import tenants as jobs
from tallyhouse.jobs.export import export_all_tenants, export_tenant, read_export
from tallyhouse.jobs.load import write_events
from tallyhouse.jobs.rollups import refresh
from tallyhouse.jobs.tenant_restore import restore_tenant
from tallyhouse.operators.scope import Caller
from tallyhouse.plans.activity.queries import dau_from_rollup
from tallyhouse.plans.tenancy import queries
from tallyhouse.plans.users.queries import cross_tenant_users
from tallyhouse.sources.tables import (
    CALLS,
    DAILY_ACTIVE_USERS,
    DEDUP_LOG,
    EVENTS,
    REJECTED_CHANGES,
    ROLLUPS,
    TENANT_CHANGES,
    TENANTS,
    USERS,
)
from tests.builders import (
    BLOG,
    DAY,
    NOW,
    SHOP,
    UNKNOWN,
    change,
    event,
    create_dataframe,
    dedup_log_entry,
    tenant,
    three_tenants,
    user,
    uuid,
)
from tests.one_at_a_time import ReferenceWarehouse, sort_and_deduplicate
from tests.support import (
    to_multiset,
    read_warehouse_contents,
    to_local_path,
    to_records,
    read_input_rows,
    to_tuples,
)


def mask_new_tenant_ids(tenants, input_dir) -> Counter:
    known_ids = {
        row["tenant_id"]
        for table in (TENANTS, TENANT_CHANGES)
        for row in read_input_rows(input_dir, table)
    }
    return to_multiset(
        [
            row if row["tenant_id"] in known_ids else row | {"tenant_id": "new"}
            for row in tenants
        ]
    )


def holds(version: dict, as_of) -> bool:
    return (
        (version["valid_from"] or as_of) <= as_of < (version["valid_to"] or as_of + DAY)
    )


def read_tenant_ids(location: str) -> set[str]:
    files = to_local_path(location).rglob("*.parquet")
    return {
        value
        for file in files
        for value in pq.ParquetFile(file).read()["tenant_id"].to_pylist()
    }


@pytest.fixture
def warehouse(warehouse_of) -> Warehouse:
    return warehouse_of(
        {
            TENANTS: [tenant(SHOP), tenant(BLOG)],
            USERS: [
                user(display_name="Shopper"),
                user(tenant_id=BLOG, display_name="Reader"),
            ],
            EVENTS: [
                event(NOW - 40 * DAY),
                event(),
                event(tenant_id=BLOG),
                event(tenant_id=UNKNOWN),
            ],
            DEDUP_LOG: [
                dedup_log_entry(uuid(1)),
                dedup_log_entry(uuid(2)) | {"tenant_id": BLOG},
            ],
        }
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_registration_matches_sequential_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    reference = ReferenceWarehouse(input_dir)
    for row in sort_and_deduplicate(
        read_input_rows(input_dir, TENANT_CHANGES), "requested_at", "change_id"
    ):
        if row["change_kind"] == "insert":
            reference.change_tenant(row)
    actual = to_records(queries.register_tenants(spark, input_dir))
    assert mask_new_tenant_ids(actual, input_dir) == mask_new_tenant_ids(
        reference.tenants.values(), input_dir
    )
    assert len({row["tenant_id"] for row in actual} - {None}) == len(actual)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_history_matches_point_in_time_tenant_state(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    reference = ReferenceWarehouse(input_dir)
    history = to_records(queries.tenant_history(spark, input_dir))
    expected = {}
    for row in sort_and_deduplicate(
        read_input_rows(input_dir, TENANT_CHANGES), "requested_at", "change_id"
    ):
        reference.change_tenant(row)
        expected[row["requested_at"]] = mask_new_tenant_ids(
            reference.tenants.values(), input_dir
        )
    for as_of, expected_tenants in expected.items():
        snapshot = [
            {column: version[column] for column in TENANTS.columns}
            for version in history
            if holds(version, as_of)
        ]
        assert mask_new_tenant_ids(snapshot, input_dir) == expected_tenants

    calls = sort_and_deduplicate(read_input_rows(input_dir, CALLS), "call_id")
    for version in history:
        tenant_calls = [
            row for row in calls if row["tenant_id"] == version["tenant_id"]
        ]
        assert version["call_count"] == sum(
            holds(version, row["received_at"]) for row in tenant_calls
        )


def test_rejected_change_is_reported_and_reserves_no_unique_keys(spark, warehouse_of):
    changes = [
        change(1, "insert", tenant_id=uuid(1), name="A", slug="a"),
        change(2, "insert", tenant_id=uuid(2), name="B", slug="a"),
        change(3, "insert", tenant_id=uuid(2), name="C", slug="c"),
        change(4, "insert", tenant_id=SHOP, name="D", slug="d"),
        change(5, "insert", slug="e"),
        change(6, "insert", name="F", slug="f", plan_type="gold"),
        change(7, "update", tenant_id=SHOP, name="G", plan_type="gold"),
    ]
    warehouse = warehouse_of({TENANTS: [tenant(SHOP, name="Shop")]})
    jobs.register_tenants(warehouse, create_dataframe(spark, TENANT_CHANGES, changes))
    jobs.update_tenants(warehouse, create_dataframe(spark, TENANT_CHANGES, changes))
    assert sorted(to_tuples(warehouse.read(TENANTS), "name")) == [
        ("A",),
        ("C",),
        ("Shop",),
    ]
    assert dict(
        to_tuples(warehouse.read(REJECTED_CHANGES), "change_id", "reject_reason")
    ) == {
        2: "slug taken",
        4: "tenant_id taken",
        5: "missing name or slug",
        6: "unknown plan",
        7: "unknown plan",
    }


def test_erasure_covers_all_tables_and_files_written_by_current_run(spark, warehouse):
    refresh(warehouse)
    unaffected_partition = warehouse.partitions(EVENTS)["2026-05-01"]
    changes_df = create_dataframe(
        spark, TENANT_CHANGES, [change(1, "delete", tenant_id=BLOG)]
    )
    erasure = jobs.erase_tenants(warehouse, changes_df)

    assert (erasure.rows_removed[EVENTS], erasure.rows_removed[DAILY_ACTIVE_USERS]) == (
        2,
        2,
    )
    assert erasure.left_on_disk == []
    assert read_tenant_ids(warehouse.root.location) == {SHOP}
    assert warehouse.read(EVENTS).count() == 2
    assert warehouse.partitions(EVENTS)["2026-05-01"] == unaffected_partition


def test_erasure_query_removes_erased_rows_from_all_files(spark, awkward):
    files = queries.erase_tenant_data(spark, awkward).inputFiles()
    (root,) = {file.partition("/tenants/")[0] for file in files if "/tenants/" in file}
    changes = read_input_rows(awkward, TENANT_CHANGES)
    deleted_ids = {
        row["tenant_id"] for row in changes if row["change_kind"] == "delete"
    }
    assert all(file.startswith(root) for file in files)
    known_ids = {row["tenant_id"] for row in read_input_rows(awkward, TENANTS)}
    assert read_tenant_ids(root) == known_ids - deleted_ids


def test_erasure_reports_directories_from_earlier_runs_without_deleting_them(
    spark, warehouse
):
    reopened_warehouse = Warehouse.open(spark, warehouse.root.location)
    erasure = jobs.erase_tenants(
        reopened_warehouse, create_dataframe(spark, TENANT_CHANGES, [])
    )
    (remaining_dir,) = erasure.left_on_disk
    assert UNKNOWN in read_tenant_ids(remaining_dir)
    assert all(
        UNKNOWN not in read_tenant_ids(path)
        for path in reopened_warehouse.locations(EVENTS)
    )


def test_erasure_requires_tenants_table(spark, warehouse_of):
    with pytest.raises(MissingTableError):
        jobs.erase_tenants(
            warehouse_of({USERS: [user()]}), create_dataframe(spark, TENANT_CHANGES, [])
        )


def test_non_admin_caller_requires_valid_tenant_id():
    for tenant_id in (None, "", "shop", f"{SHOP}\n", f"{{{SHOP}"):
        with pytest.raises(TenantScopeError):
            Caller(tenant_id)
    assert Caller(is_admin=True).tenant_id is None


def test_tenant_scope_applies_to_rollups_and_queries(spark, warehouse):
    refresh(warehouse, [DAILY_ACTIVE_USERS])
    blog_view = Caller(BLOG).view(warehouse)
    admin_view = Caller(is_admin=True).view(warehouse)
    assert to_tuples(blog_view.read(DAILY_ACTIVE_USERS), "tenant_id") == [(BLOG,)]
    assert to_tuples(dau_from_rollup(spark, blog_view, NOW + DAY), "tenant_id") == [
        (BLOG,)
    ]
    assert to_tuples(cross_tenant_users(spark, blog_view)) == []
    assert to_tuples(cross_tenant_users(spark, admin_view)) == [("ann", 2)]


@pytest.mark.parametrize("stray", [BLOG, None])
def test_scoped_write_fails_if_any_row_is_out_of_scope(spark, warehouse_of, stray):
    warehouse = warehouse_of({TENANTS: three_tenants()})
    contents_before = read_warehouse_contents(warehouse)
    with pytest.raises(TenantScopeError):
        write_events(
            warehouse,
            create_dataframe(spark, EVENTS, [event(), event(tenant_id=stray)]),
            Caller(SHOP),
        )
    assert read_warehouse_contents(warehouse) == contents_before
    write_events(warehouse, create_dataframe(spark, EVENTS, [event()]), Caller(SHOP))
    assert warehouse.read(EVENTS).count() == 1


def test_export_writes_compressed_parquet_and_supersedes_previous_export(
    spark, warehouse, tmp_path
):
    destination = str(tmp_path / "blog")
    first_export = export_tenant(warehouse, BLOG, destination)
    second_export = export_tenant(warehouse, BLOG.upper().replace("-", ""), destination)

    assert (first_export.superseded, second_export.superseded) == (
        [],
        [first_export.location],
    )
    exported_rows = to_records(pq.read_table(to_local_path(second_export.location)))
    assert [(row["tenant_id"], row["display_name"]) for row in exported_rows] == [
        (BLOG, "Reader")
    ]
    assert to_records(read_export(spark, destination)) == exported_rows
    file_metadata = [
        pq.read_metadata(file)
        for file in to_local_path(second_export.location).glob("*.parquet")
    ]
    assert {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"ZSTD"}
    empty_export = export_tenant(warehouse, uuid(9), str(tmp_path / "empty"))
    assert read_export(spark, empty_export.location).isEmpty()


def test_export_destination_is_restricted_to_one_tenant(warehouse, tmp_path):
    destination = str(tmp_path / "blog")
    with pytest.raises(TenantScopeError):
        export_tenant(warehouse, None, destination)
    export_tenant(warehouse, BLOG, destination)
    for conflicting_path in (destination, str(tmp_path)):
        with pytest.raises(WriteConflictError):
            export_tenant(warehouse, SHOP, conflicting_path)
    with pytest.raises(WriteConflictError):
        export_all_tenants(warehouse, destination)
    assert read_tenant_ids(str(tmp_path)) == {BLOG}


def test_export_all_tenants_partitions_events_by_tenant(spark, warehouse, tmp_path):
    def export_and_read_tenant_ids():
        export_dir = to_local_path(
            export_all_tenants(warehouse, str(tmp_path)).location
        )
        return {
            partition_dir.name: pq.read_table(partition_dir)["tenant_id"].to_pylist()
            for partition_dir in export_dir.glob("tenant=*")
        }

    assert export_and_read_tenant_ids() == {
        f"tenant={SHOP}": [SHOP] * 2,
        f"tenant={BLOG}": [BLOG],
    }
    jobs.delete_tenants(
        warehouse,
        create_dataframe(spark, TENANT_CHANGES, [change(1, "delete", tenant_id=BLOG)]),
    )
    assert export_and_read_tenant_ids() == {f"tenant={SHOP}": [SHOP] * 2}


def test_restore_requires_readable_export_of_same_tenant(warehouse, tmp_path):
    export = export_tenant(warehouse, SHOP, str(tmp_path / "shop"))
    target = str(tmp_path / "new")
    corrupt_location = export_tenant(
        warehouse, SHOP, str(tmp_path / "damaged")
    ).location
    for file in to_local_path(corrupt_location).glob("*.parquet"):
        file.write_text("corrupted on purpose by the test")
    for tenant_id, location, expected_error in [
        (BLOG, export.location, TenantScopeError),
        (UNKNOWN, export.location, MissingTableError),
        (SHOP, str(tmp_path / "nothing"), MissingTableError),
        (SHOP, corrupt_location, IntegrityError),
    ]:
        with pytest.raises(expected_error):
            restore_tenant(tenant_id, location, warehouse, target)
    with pytest.raises(WriteConflictError):
        restore_tenant(SHOP, export.location, warehouse, warehouse.root.location)

    restored = restore_tenant(SHOP.upper(), export.location, warehouse, target)
    assert to_multiset(restored.read(EVENTS)) == to_multiset(
        Caller(SHOP).visible(warehouse.read(EVENTS))
    )
    assert to_tuples(restored.read(TENANTS), "tenant_id") == [(SHOP,)]
    assert all(map(restored.has, ROLLUPS))
