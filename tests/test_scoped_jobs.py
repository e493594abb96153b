"""Test tenant-scoped jobs against a reference model that processes requests sequentially."""

import pytest

from tallyhouse import Dataset
from tallyhouse.jobs import ingest, load, tenants
from tallyhouse.operators.scope import Caller
from tallyhouse.plans import TENANT_ID
from tallyhouse.sources.dataset import create_working_copy
from tallyhouse.sources.tables import (
    BATCHES,
    CALLS,
    CORE_TABLES,
    DEDUP_LOG,
    EVENTS,
    REJECTED_CHANGES,
    REJECTED_ENVELOPES,
    REJECTED_IMPORTS,
    TENANT_CHANGES,
    TENANTS,
    USER_IMPORTS,
    USERS,
)
from tests.builders import (
    BLOG,
    CLOSED,
    NOW,
    SHOP,
    UNKNOWN,
    batch,
    call,
    change,
    envelope,
    create_dataframe,
    dedup_log_entry,
    three_tenants,
    user,
    uuid,
)
from tests.one_at_a_time import ReferenceWarehouse, sort_and_deduplicate, parse_envelope
from tests.support import read_warehouse_contents, read_input_rows, to_tuples


@pytest.mark.parametrize(
    "tables, tenant_id", [("sample", TENANT_ID), ("awkward", SHOP)]
)
def test_ingest_requests_matches_sequential_reference(
    spark, request, tables, tenant_id
):
    data_dir = request.getfixturevalue(tables)
    requests = [
        ("call", row)
        for row in sort_and_deduplicate(read_input_rows(data_dir, CALLS), "call_id")
    ]
    requests += [
        ("batch", row)
        for row in sort_and_deduplicate(read_input_rows(data_dir, BATCHES), "batch_id")
    ]
    reference = ReferenceWarehouse(data_dir)
    expected = []
    for kind, row in sorted(requests, key=lambda entry: entry[1]["received_at"]):
        events = (
            [row]
            if kind == "call"
            else [parse_envelope(text) for text in row["envelopes"] or []]
        )
        event_tenant_ids = {
            event["tenant_id"]
            for event in events
            if event["event_id"] not in reference.log
        }
        if reference.checked(events, row["received_at"]) is None:
            receipt = ("failed", 0, 0)
        elif not row.get("is_admin") and event_tenant_ids - {
            row.get("caller_tenant_id", tenant_id)
        }:
            receipt = ("denied", 0, 0)
        else:
            inserted_count = reference.send(events, row["received_at"])
            receipt = ("committed", inserted_count, len(events) - inserted_count)
        expected.append((kind, row[f"{kind}_id"], *receipt))

    source = Dataset(spark, data_dir)
    warehouse = create_working_copy(source, CORE_TABLES)
    caller = Caller(f"{{{tenant_id.upper()}}}")
    for _ in range(2):
        receipts_df = ingest.ingest_requests(
            warehouse, source.read(CALLS), source.read(BATCHES), caller
        )
        assert sorted(to_tuples(receipts_df)) == sorted(expected)
    reference.assert_matches(warehouse)


def test_cross_tenant_envelope_denies_batch_unless_id_is_in_dedup_log(
    spark, warehouse_of
):
    def make_envelope(number, tenant_id=SHOP, **overrides):
        return envelope(event_id=uuid(number), tenant_id=tenant_id, **overrides)

    cases = [
        ([make_envelope(1), make_envelope(2, BLOG)], "denied"),
        ([make_envelope(1), make_envelope(1, BLOG)], "denied"),
        ([make_envelope(1, event_name=""), make_envelope(2, BLOG)], "failed"),
        ([make_envelope(1)], "committed"),
        ([make_envelope(1, event_name=""), make_envelope(2, BLOG)], "denied"),
        ([make_envelope(1, BLOG), make_envelope(2)], "committed"),
    ]
    warehouse = warehouse_of({TENANTS: three_tenants()})
    batches_df = create_dataframe(
        spark, BATCHES, [batch(n, case[0]) for n, case in enumerate(cases)]
    )
    receipts_df = ingest.ingest_batches(warehouse, batches_df, Caller(SHOP))
    assert [row[1] for row in sorted(to_tuples(receipts_df))] == [
        status for _, status in cases
    ]

    cross_tenant_df = create_dataframe(
        spark, BATCHES, [batch(9, [make_envelope(3, BLOG)])]
    )
    ingest.ingest_batches_with_quarantine(warehouse, cross_tenant_df, Caller(SHOP))
    assert to_tuples(warehouse.read(REJECTED_ENVELOPES), "reject_reason") == [
        ("wrong tenant",)
    ]
    assert to_tuples(warehouse.read(EVENTS), "tenant_id") == [(SHOP,)] * 2


def test_scoped_ingest_materializes_classified_events_once(
    spark, warehouse_of, stored_steps
):
    warehouse = warehouse_of(
        {TENANTS: three_tenants(), DEDUP_LOG: [dedup_log_entry(uuid(1))]}
    )
    batches_df = create_dataframe(
        spark, BATCHES, [batch(1, [envelope(), envelope(tenant_id=BLOG)])]
    )
    ingest.ingest_requests(
        warehouse, create_dataframe(spark, CALLS, [call()]), batches_df, Caller(SHOP)
    )

    assert (
        sum({"verdict", "user_id"} <= set(step.columns) for step in stored_steps) == 1
    )
    assert sum(DEDUP_LOG.name in str(step.inputFiles()) for step in stored_steps) == 1


def test_null_duplicate_and_empty_requests_each_get_one_receipt(spark, warehouse_of):
    def make_cross_tenant_envelopes(number):
        return [
            envelope(event_id=uuid(number), event_name=""),
            envelope(tenant_id=BLOG),
        ]

    calls = [
        (call(event_id=uuid(1)), ("committed", 1, 0)),
        (call(event_id=uuid(1), caller_tenant_id=None), ("committed", 0, 1)),
        (call(None, event_id=uuid(2), event_time=NOW), ("committed", 0, 1)),
        (call(event_id=None), ("failed", 0, 0)),
        (call(tenant_id=None), ("failed", 0, 0)),
        (call(tenant_id=BLOG, user_id=None), ("failed", 0, 0)),
        (call(is_admin=None, caller_tenant_id=None), ("denied", 0, 0)),
    ]
    batches = [
        (batch(1, None), ("committed", 0, 0)),
        (batch(2, []), ("committed", 0, 0)),
        (batch(3, [None, envelope(tenant_id=BLOG)]), ("failed", 0, 0)),
        (batch(4, [envelope()] * 2), ("committed", 1, 1)),
        (batch(5, make_cross_tenant_envelopes(1)), ("denied", 0, 0)),
        (batch(6, make_cross_tenant_envelopes(2)), ("failed", 0, 0)),
        (batch(7, make_cross_tenant_envelopes(3)), ("denied", 0, 0)),
        (batch(8, make_cross_tenant_envelopes(4)), ("failed", 0, 0)),
        (batch(9, [envelope(event_id=uuid(4))]), ("committed", 1, 0)),
    ]
    warehouse = warehouse_of(
        {TENANTS: three_tenants(), DEDUP_LOG: [dedup_log_entry(uuid(3))]}
    )
    receipts_df = ingest.ingest_requests(
        warehouse,
        create_dataframe(spark, CALLS, [row for row, _ in calls] * 2),
        create_dataframe(spark, BATCHES, [row for row, _ in batches] * 2),
        Caller(SHOP),
    )
    assert sorted(to_tuples(receipts_df)) == [
        (kind, row[f"{kind}_id"], *receipt)
        for kind, cases in (("batch", batches), ("call", calls))
        for row, receipt in cases
    ]
    assert (warehouse.read(EVENTS).count(), warehouse.read(DEDUP_LOG).count()) == (3, 4)


def test_admin_requests_each_get_one_outcome_and_preserve_tenant_isolation(
    spark, warehouse_of
):
    imports = [
        ({"user_id": "ann"}, "updated"),
        ({"user_id": "bob"}, "superseded"),
        ({"user_id": "bob"}, "inserted"),
        ({"user_id": "bob", "metadata": "no JSON"}, "rejected"),
        ({"user_id": None, "tenant_id": BLOG}, "denied"),
        ({"user_id": "ann", "tenant_id": None}, "denied"),
        ({"user_id": "ann", "tenant_id": SHOP.upper()}, "denied"),
    ]
    changes = [
        ("update", {}, "updated"),
        ("update", {"plan_type": "gold"}, "rejected"),
        ("update", {"tenant_id": BLOG, "plan_type": "gold"}, "no match"),
        ("delete", {"tenant_id": BLOG}, "no match"),
        ("insert", {"tenant_id": None, "name": "N", "slug": "n"}, "denied"),
        ("insert", {"name": "N", "slug": "n"}, "rejected"),
        (None, {"tenant_id": BLOG}, "rejected"),
        ("merge", {}, "rejected"),
        ("delete", {}, "deleted"),
        ("delete", {}, "no match"),
        ("update", {"plan_type": "gold"}, "no match"),
        ("insert", {"name": "N", "slug": "slug-bbbb"}, "rejected"),
        ("insert", {"name": "N", "slug": "n"}, "inserted"),
        ("update", {"name": "Renamed"}, "updated"),
    ]
    import_rows = [
        {"import_id": n, "tenant_id": SHOP} | row for n, (row, _) in enumerate(imports)
    ]
    change_rows = [
        change(n, operation, **{"tenant_id": SHOP} | row)
        for n, (operation, row, _) in enumerate(changes)
    ]

    def run_admin_requests(change_rows):
        warehouse = warehouse_of(
            {TENANTS: three_tenants(), USERS: [user(), user(tenant_id=BLOG)]}
        )
        imports_df = create_dataframe(spark, USER_IMPORTS, import_rows * 2)
        changes_df = create_dataframe(spark, TENANT_CHANGES, change_rows)
        outcomes_df = tenants.apply_admin_requests(
            warehouse, imports_df, changes_df, Caller(SHOP), NOW
        )
        return [row[2] for row in sorted(to_tuples(outcomes_df))], warehouse

    outcomes, warehouse = run_admin_requests(change_rows * 2)
    assert outcomes == [case[-1] for case in changes + imports]
    tenant_names = dict(to_tuples(warehouse.read(TENANTS), "tenant_id", "name"))
    assert tenant_names == {SHOP: "Renamed", BLOG: "Some name", CLOSED: "Some name"}
    assert to_tuples(warehouse.read(USERS), "tenant_id") == [(BLOG,)]
    assert run_admin_requests([])[1].read(USERS).count() == 3


def test_individual_jobs_cannot_modify_another_tenant(spark, warehouse_of):
    warehouse = warehouse_of({TENANTS: three_tenants(), USERS: [user(tenant_id=BLOG)]})
    before = read_warehouse_contents(warehouse)
    changes = [
        change(1, "insert", tenant_id=UNKNOWN, name="N", slug="n"),
        change(2, "update", tenant_id=BLOG, name="N"),
        change(3, "delete", tenant_id=BLOG),
    ]
    for job in (
        tenants.register_tenants,
        tenants.update_tenants,
        tenants.delete_tenants,
    ):
        job(warehouse, create_dataframe(spark, TENANT_CHANGES, changes), Caller(SHOP))
    imports = [
        {"import_id": 1, "tenant_id": BLOG, "user_id": "ann", "display_name": "N"}
    ]
    load.import_profiles(
        warehouse, create_dataframe(spark, USER_IMPORTS, imports), NOW, Caller(SHOP)
    )

    assert before.items() <= read_warehouse_contents(warehouse).items()
    for quarantine_table in (REJECTED_CHANGES, REJECTED_IMPORTS):
        assert to_tuples(warehouse.read(quarantine_table), "reject_reason") == [
            ("wrong tenant",)
        ]
