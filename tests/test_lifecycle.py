"""Test archiving and dropping monthly partitions, dedup log purging and integrity checks."""

import pytest

from tallyhouse import Warehouse
from tallyhouse.errors import IntegrityError, MissingTableError
from tallyhouse.jobs import lifecycle
from tallyhouse.jobs.integrity import verify_integrity
from tallyhouse.plans.upkeep import queries
from tallyhouse.sources.tables import ARCHIVE, DEDUP_LOG, EVENTS, USERS
from tests.builders import (
    HOUR,
    NOW,
    MICROSECOND,
    at,
    event,
    dedup_log_entry,
    user,
    uuid,
)
from tests.support import to_multiset, get_file_mtimes, to_local_path, to_tuples

CUTOFF = at("2025-06-01")
HALF_MOVED = event(at("2025-03-02"))
MARCH = event(at("2025-03-03"))
MAY = event(CUTOFF - MICROSECOND)
RETAINED_EVENTS = [event(CUTOFF, ingested_at=at("2024-01-01")), event(NOW)]
FIRST_ARCHIVE_TIME = at("2026-04-01")


@pytest.fixture
def warehouse(warehouse_of) -> Warehouse:
    ages = [48 * HOUR + MICROSECOND, 48 * HOUR, -HOUR]
    return warehouse_of(
        {
            EVENTS: [HALF_MOVED, MARCH, MAY, *RETAINED_EVENTS],
            ARCHIVE: [HALF_MOVED | {"archived_at": FIRST_ARCHIVE_TIME}],
            DEDUP_LOG: [
                dedup_log_entry(uuid(n), NOW - age) for n, age in enumerate(ages)
            ],
        }
    )


def test_archives_expired_partitions_without_rewriting_retained_ones(warehouse):
    retained_partitions = {
        month: warehouse.partitions(EVENTS)[month]
        for month in ("2025-06-01", "2026-06-01")
    }
    assert to_tuples(lifecycle.run_lifecycle(warehouse, NOW)) == [
        (1, "create_partitions", None, None, "COMPLETED"),
        (2, "lifecycle_partition", "events_2025_03", 2, "ARCHIVED AND DROPPED"),
        (3, "lifecycle_partition", "events_2025_05", 1, "ARCHIVED AND DROPPED"),
        (4, "purge_dedup", "event_dedup", 1, "Purged 48h"),
    ]
    assert warehouse.partitions(EVENTS) == retained_partitions
    newly_archived = [row | {"archived_at": NOW} for row in (MARCH, MAY)]
    assert to_multiset(warehouse.read(ARCHIVE)) == to_multiset(
        [HALF_MOVED | {"archived_at": FIRST_ARCHIVE_TIME}, *newly_archived]
    )
    assert sorted(to_tuples(warehouse.read(DEDUP_LOG), "event_id")) == [
        (uuid(1),),
        (uuid(2),),
    ]


def test_drops_expired_partitions_when_archiving_is_disabled(warehouse):
    report_df = lifecycle.run_lifecycle(warehouse, NOW, archive=False)
    assert to_tuples(report_df, "action")[1:3] == [("DROPPED",)] * 2
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset(RETAINED_EVENTS)
    assert warehouse.read(ARCHIVE).count() == 1
    assert not list(
        to_local_path(warehouse.root / EVENTS.name).glob("*=2025-0[35]-01/*")
    )


def test_dry_runs_report_without_modifying_files(warehouse):
    mtimes_before = get_file_mtimes(warehouse)
    for archive in (True, False):
        report_df = lifecycle.run_lifecycle(
            warehouse, NOW, archive=archive, dry_run=True
        )
        assert to_tuples(report_df, "rows_affected", "action") == [
            (n, "DRY RUN") for n in (None, 2, 1, 1)
        ]
    assert to_tuples(
        lifecycle.drop_old_partitions(warehouse, NOW, 14, dry_run=True)
    ) == [("events_2025_03", 2, "DRY RUN")]
    archive_result = lifecycle.archive_partition(
        warehouse, "events_2025_03", NOW, dry_run=True
    )
    assert archive_result == ("events_2025_03", 2, 1, "DRY RUN")
    assert get_file_mtimes(warehouse) == mtimes_before


def test_archiving_requires_an_existing_partition(warehouse):
    for name in (
        "tenant_users",
        "events_2025_13",
        "events_2025_3",
        "events_2025_04",
        "../events",
    ):
        with pytest.raises(MissingTableError):
            lifecycle.archive_partition(warehouse, name, NOW)


def test_partition_is_retained_if_archive_copy_is_incomplete(warehouse, monkeypatch):
    original_write = Warehouse._write

    def write_one_row(self, table, df, *args):
        return original_write(self, table, df.limit(1), *args)

    monkeypatch.setattr(Warehouse, "_write", write_one_row)
    with pytest.raises(IntegrityError):
        lifecycle.run_lifecycle(warehouse, NOW)
    assert warehouse.reload().read(EVENTS).count() == 5


def test_negative_retention_is_rejected(warehouse):
    with pytest.raises(ValueError, match="negative"):
        lifecycle.drop_old_partitions(warehouse, NOW, retain_months=-1)


def test_partition_age_in_months_is_truncated_toward_zero(warehouse_of):
    months = ["2025-03", "2025-04", "2026-03", "2026-04", "2026-05", "2026-06"]
    warehouse = warehouse_of({EVENTS: [event(at(f"{month}-09")) for month in months]})
    status_df = lifecycle.lifecycle_status(warehouse, at("2026-04-01 03:00"))
    assert to_tuples(status_df, "age_months", "status") == [
        (13, "ELIGIBLE FOR ARCHIVAL"),
        (12, "HOT"),
        (1, "HOT"),
        (0, "CURRENT / FUTURE"),
        (0, "CURRENT / FUTURE"),
        (-1, "CURRENT / FUTURE"),
    ]
    bytes_on_disk = sum(
        f.stat().st_size
        for f in to_local_path(warehouse.root.location).rglob("*.parquet")
    )
    assert sum(size for (size,) in to_tuples(status_df, "size_bytes")) == bytes_on_disk


def test_lifecycle_status_matches_partition_listing(spark, sample):
    common_cols = ["partition_name", "estimated_rows"]
    status_df = queries.lifecycle_status(spark, sample)
    assert to_tuples(status_df, *common_cols) == to_tuples(
        queries.list_partitions(spark, sample), *common_cols
    )


def test_every_check_is_reported_when_some_fail(spark, warehouse_of):
    duplicate = event()
    warehouse = warehouse_of(
        {USERS: [user()] * 3, EVENTS: [duplicate, duplicate, event(tenant_id=None)]}
    )
    mtimes_before = get_file_mtimes(warehouse)
    integrity_result = verify_integrity(warehouse)
    assert to_tuples(integrity_result.report(spark)) == [
        ("tenants", 0, "FAIL"),
        ("users", 3, "PASS"),
        ("events", 3, "PASS"),
        ("archive", 0, "PASS"),
        ("partitions", 1, "PASS"),
        ("duplicate_keys", 3, "FAIL"),
        ("null_tenant_ids", 1, "FAIL"),
        ("unbuilt_rollups", 4, "FAIL"),
        ("result", 4, "FAIL"),
    ]
    assert get_file_mtimes(warehouse) == mtimes_before
    with pytest.raises(IntegrityError):
        integrity_result.require_pass()
