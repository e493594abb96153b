"""Test ingestion against a sequential reference model and check the resulting warehouse state."""

import re

import pytest

from tallyhouse import Dataset, Warehouse
from tallyhouse.errors import WriteConflictError
from tallyhouse.functions.dates import timestamp_literal, in_time_range
from tallyhouse.jobs.ingest import (
    ingest_batches,
    ingest_batches_with_quarantine,
    ingest_calls,
    sync_users,
)
from tallyhouse.jobs.load import bulk_load, import_profiles
from tallyhouse.operators.defaults import apply_defaults
from tallyhouse.operators.validation import validate_events
from tallyhouse.plans.ingestion import queries
from tallyhouse.sources.dataset import create_working_copy
from tallyhouse.sources.frames import create_small_dataframe
from tallyhouse.sources.tables import (
    BATCHES,
    CALLS,
    CORE_TABLES,
    DEDUP_LOG,
    EVENTS,
    REJECTED_CALLS,
    REJECTED_ENVELOPES,
    REJECTED_EVENTS,
    REJECTED_IMPORTS,
    REVENUE_SUMMARY,
    TENANTS,
    UNSYNCED_ACTIVITY,
    USER_IMPORTS,
    USERS,
)
from tests.builders import (
    CLOSED,
    DAY,
    HOUR,
    NOW,
    SHOP,
    MICROSECOND,
    UNKNOWN,
    batch,
    call,
    envelope,
    event,
    create_dataframe,
    dedup_log_entry,
    three_tenants,
    user,
    uuid,
    write_tables,
)
from tests.one_at_a_time import ReferenceWarehouse, sort_and_deduplicate, parse_envelope
from tests.support import (
    to_multiset,
    read_warehouse_contents,
    corrupt_partitions,
    to_records,
    read_input_rows,
    to_tuples,
)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_batch_ingestion_matches_sequential_reference(
    spark, request, small_keys_are_hot, tables
):
    folder = request.getfixturevalue(tables)
    reference = ReferenceWarehouse(folder)
    expected = []
    for row in sort_and_deduplicate(
        read_input_rows(folder, BATCHES), "received_at", "batch_id"
    ):
        events = [parse_envelope(text) for text in row["envelopes"] or []]
        inserted_count = reference.send(events, row["received_at"])
        receipt = (
            ("failed", 0, 0)
            if inserted_count is None
            else ("committed", inserted_count, len(events) - inserted_count)
        )
        expected.append((row["batch_id"], *receipt))

    source = Dataset(spark, folder)
    warehouse = create_working_copy(source, CORE_TABLES)
    assert sorted(to_tuples(ingest_batches(warehouse, source.read(BATCHES)))) == sorted(
        expected
    )
    reference.assert_matches(warehouse)


def test_call_ingestion_matches_sequential_reference(spark, awkward):
    reference = ReferenceWarehouse(awkward)
    for row in sort_and_deduplicate(
        read_input_rows(awkward, CALLS), "received_at", "call_id"
    ):
        reference.send([row], row["received_at"])
    source = Dataset(spark, awkward)
    warehouse = create_working_copy(source, CORE_TABLES)
    ingest_calls(warehouse, source.read(CALLS))
    reference.assert_matches(warehouse)


def test_users_are_current_without_being_rewritten(spark, awkward):
    reference = ReferenceWarehouse(awkward)
    for row in sort_and_deduplicate(
        read_input_rows(awkward, CALLS), "received_at", "call_id"
    ):
        reference.send([row], row["received_at"])
    source = Dataset(spark, awkward)
    warehouse = create_working_copy(source, CORE_TABLES)
    for time_range in ((None, NOW + 3 * DAY), (NOW + 3 * DAY, None)):
        ingest_calls(
            warehouse,
            source.read(CALLS).where(in_time_range("received_at", *time_range)),
        )
    assert warehouse.locations(USERS) == source.locations(USERS)
    assert to_multiset(
        create_working_copy(warehouse, [USERS]).read(USERS)
    ) == to_multiset(list(reference.users.values()))

    contents_before = read_warehouse_contents(warehouse)
    sync_users(warehouse)
    assert read_warehouse_contents(warehouse) == contents_before | {
        UNSYNCED_ACTIVITY.name: {}
    }
    reference.assert_matches(warehouse)


def test_ingestion_prunes_unaffected_partitions_within_its_date_range(
    spark, warehouse_of
):
    existing_events = [event(NOW - days * DAY) for days in (85, 60, 30)]
    rejected = call(NOW - 9 * DAY, reject_reason="missing field")
    warehouse = warehouse_of(
        {TENANTS: three_tenants(), EVENTS: existing_events, REJECTED_CALLS: [rejected]}
    )
    corrupt_partitions(warehouse, EVENTS, "2026-0[45]-01")
    corrupt_partitions(warehouse, REJECTED_CALLS, "*")
    version_before = warehouse.version
    replay = call(
        event_id=existing_events[0]["event_id"],
        event_time=existing_events[0]["event_time"],
    )
    ingest_calls(
        warehouse, create_dataframe(spark, CALLS, [replay, call(), call(user_id=None)])
    )
    assert to_tuples(warehouse.read_added(EVENTS, version_before), "event_time") == [
        (NOW,)
    ]


def test_concurrent_ingests_cannot_accept_the_same_event_id(spark, warehouse_of):
    first_writer = warehouse_of({TENANTS: three_tenants()})
    second_writer = Warehouse.open(spark, first_writer.root.location)
    calls_df = create_dataframe(spark, CALLS, [call()])
    ingest_calls(first_writer, calls_df)
    with pytest.raises(WriteConflictError):
        ingest_calls(second_writer, calls_df)
    assert second_writer.reload().read(EVENTS).count() == 1


def test_commit_or_failure_cascades_through_dependent_batches(spark, warehouse_of):
    def make_chain(first_id):
        return [
            batch(
                n,
                [
                    envelope(event_id=uuid(n), event_name=""),
                    envelope(event_id=uuid(n + 1)),
                ],
            )
            for n in range(first_id, first_id + 300)
        ]

    warehouse = warehouse_of(
        {TENANTS: three_tenants(), DEDUP_LOG: [dedup_log_entry(uuid(1000))]}
    )
    receipts_df = ingest_batches(
        warehouse, create_dataframe(spark, BATCHES, make_chain(1000) + make_chain(2000))
    )
    assert sorted(to_tuples(receipts_df)) == [
        *((n, "committed", 1, 1) for n in range(1000, 1300)),
        *((n, "failed", 0, 0) for n in range(2000, 2300)),
    ]


def test_failed_batch_stays_failed_on_redelivery(spark, warehouse_of):
    invalid_batch = batch(
        1, [envelope(event_id=uuid(1), user_id=None), envelope(event_id=uuid(2))]
    )
    corrected_batch = batch(2, [envelope(event_id=uuid(1))])
    batches_df = create_dataframe(spark, BATCHES, [invalid_batch, corrected_batch])
    warehouse = warehouse_of({TENANTS: three_tenants()})
    first_receipts = sorted(to_tuples(ingest_batches(warehouse, batches_df)))
    contents_after_first_run = read_warehouse_contents(warehouse)

    assert first_receipts == [(1, "failed", 0, 0), (2, "committed", 1, 0)]
    assert to_tuples(warehouse.read(DEDUP_LOG), "event_id") == [(uuid(1),)]
    assert sorted(to_tuples(ingest_batches(warehouse, batches_df))) == first_receipts
    assert read_warehouse_contents(warehouse) == contents_after_first_run


def test_quarantine_stores_payload_and_reason_without_dedup_log_entry(
    spark, warehouse_of
):
    existing_event = event(NOW - DAY)
    envelopes = [
        "{cut off",
        envelope(event_id=uuid(1), tenant_id=CLOSED),
        envelope(event_id=uuid(2), user_id="bob", properties={"n": 1}),
        envelope(
            event_id=existing_event["event_id"], event_time=existing_event["event_time"]
        ),
    ]
    warehouse = warehouse_of({TENANTS: three_tenants(), EVENTS: [existing_event]})
    version_before = warehouse.version
    outcomes_df = ingest_batches_with_quarantine(
        warehouse, create_dataframe(spark, BATCHES, [batch(1, envelopes, NOW + HOUR)])
    )

    assert [
        outcome
        for _, outcome in sorted(to_tuples(outcomes_df, "envelope_index", "outcome"))
    ] == [
        "rejected",
        "rejected",
        "inserted",
        "skipped",
    ]
    assert set(
        to_tuples(warehouse.read(REJECTED_ENVELOPES), "envelope", "reject_reason")
    ) == {
        (envelopes[0], "not an object"),
        (envelopes[1], "invalid tenant"),
    }
    assert to_tuples(warehouse.read_added(EVENTS, version_before)) == [
        (uuid(2), SHOP, "bob", "click", NOW, '{"n":1}', None, NOW + HOUR)
    ]
    assert set(to_tuples(warehouse.read(DEDUP_LOG), "event_id")) == {
        (uuid(2),),
        (existing_event["event_id"],),
    }
    assert to_tuples(warehouse.read(USERS), "user_id", "last_seen_at") == [("bob", NOW)]


def test_extreme_timestamps_are_rejected_as_out_of_range(spark, warehouse_of):
    timestamps = [
        "0001-01-01T00:00:00+18:00",
        "1582-10-10T00:00:00",
        "9999-12-31T23:59:59-18:00",
    ]
    warehouse = warehouse_of({TENANTS: three_tenants()})
    input_batch = batch(1, [envelope(event_time=timestamp) for timestamp in timestamps])
    ingest_batches_with_quarantine(
        warehouse, create_dataframe(spark, BATCHES, [input_batch])
    )
    reasons = sorted(to_tuples(warehouse.read(REJECTED_ENVELOPES), "reject_reason"))
    assert reasons == [("event too old",), ("event too old",), ("future event",)]


def test_duplicate_invalid_calls_are_quarantined_once(spark, warehouse_of):
    late_call = call(event_time=NOW - 91 * DAY)
    warehouse = warehouse_of({TENANTS: three_tenants()})
    ingest_calls(
        warehouse, create_dataframe(spark, CALLS, [late_call, late_call, call()])
    )
    assert to_records(warehouse.read(REJECTED_CALLS)) == [
        late_call | {"reject_reason": "event too old"}
    ]


def test_validation_reports_first_failed_rule(spark):
    cases = [
        (call(event_time=NOW + HOUR), None),
        (call(event_time=NOW - 90 * DAY), None),
        (call(event_name="\t", user_id=""), None),
        (
            call(event_name=" ", event_time=NOW + DAY, tenant_id=UNKNOWN),
            "event_name blank",
        ),
        (call(event_time=NOW + HOUR + MICROSECOND, tenant_id=CLOSED), "future event"),
        (call(event_time=NOW - 90 * DAY - MICROSECOND), "event too old"),
        (call(tenant_id=None, event_name=None), "invalid tenant"),
        (call(event_time=None), "missing field"),
    ]
    validated_df = validate_events(
        create_dataframe(spark, CALLS, [row for row, _ in cases]),
        create_dataframe(spark, TENANTS, three_tenants()),
    )
    expected = {row["call_id"]: reason for row, reason in cases}
    assert dict(to_tuples(validated_df, "call_id", "reject_reason")) == expected


def test_defaults_fill_only_missing_values(spark, awkward):
    result_df = queries.apply_defaults(spark, awkward)
    actual = {row["call_id"]: row for row in to_records(result_df)}
    calls = sort_and_deduplicate(read_input_rows(awkward, CALLS), "call_id")
    assert result_df.count() == len(calls)
    for input_row in calls:
        row = actual[input_row["call_id"]]
        filled = {
            "event_id": input_row["event_id"] or row["event_id"],
            "properties": input_row["properties"] or "{}",
            "ingested_at": NOW,
            "id_is_new": input_row["event_id"] is None,
        }
        assert row.items() <= (input_row | filled).items()

    new_ids = [row["event_id"] for row in actual.values() if row["id_is_new"]]
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", i) for i in new_ids
    )
    assert (
        0
        < len(new_ids)
        == len(set(new_ids) - {input_row["event_id"] for input_row in calls})
    )
    assert {
        row["call_id"]: row for row in to_records(result_df.repartition(3))
    } == actual


def test_defaults_add_missing_columns(spark):
    df = create_small_dataframe(
        spark, [(SHOP, "ann")], "tenant_id string, user_id string"
    )
    assert to_records(apply_defaults(df, USERS, timestamp_literal(NOW))) == [
        user(created_at=NOW)
    ]


def test_bulk_load_quarantines_invalid_events_and_leaves_dedup_log_empty(
    spark, tmp_path, warehouse_of
):
    events = [event(), event(tenant_id=CLOSED), event(NOW - 91 * DAY)]
    folder = write_tables(
        tmp_path, {TENANTS: three_tenants(), USERS: [], EVENTS: events}
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    bulk_load(warehouse, Dataset(spark, folder), NOW)

    reasons = sorted(to_tuples(warehouse.read(REJECTED_EVENTS), "reject_reason"))
    assert reasons == [("event too old",), ("invalid tenant",)]
    assert to_records(warehouse.read(EVENTS)) == events[:1]
    assert warehouse.read(DEDUP_LOG).isEmpty()
    assert warehouse.has(REVENUE_SUMMARY)
    with pytest.raises(WriteConflictError):
        bulk_load(warehouse_of({TENANTS: three_tenants()}), Dataset(spark, folder), NOW)


def test_invalid_imports_are_quarantined_with_reject_reason(spark, warehouse_of):
    valid_import = {
        "import_id": 1,
        "tenant_id": CLOSED,
        "user_id": "ann",
        "display_name": "Ann",
    }
    imports = [
        valid_import,
        valid_import | {"import_id": 2, "user_id": None},
        valid_import | {"import_id": 3, "tenant_id": None},
        valid_import
        | {"import_id": 4, "display_name": "Newer", "metadata": "plan=team"},
    ]
    warehouse = warehouse_of({TENANTS: three_tenants()})
    import_profiles(warehouse, create_dataframe(spark, USER_IMPORTS, imports), NOW)
    assert dict(
        to_tuples(warehouse.read(REJECTED_IMPORTS), "import_id", "reject_reason")
    ) == {
        2: "missing user_id",
        3: "unknown tenant",
        4: "invalid metadata",
    }
    assert to_tuples(warehouse.read(USERS), "display_name") == [("Ann",)]
