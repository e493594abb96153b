"""Tests for snapshots and restores. Some tests corrupt snapshots deliberately."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse import Dataset, Warehouse
from tallyhouse.errors import IntegrityError, MissingTableError, WriteConflictError
from tallyhouse.jobs.backup import MANIFEST, Snapshot, restore_snapshot, take_snapshot
from tallyhouse.jobs.integrity import verify_integrity
from tallyhouse.operators.quality import fingerprint
from tallyhouse.plans.upkeep.queries import snapshot_tables
from tallyhouse.sources.dataset import create_working_copy
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import (
    CORE_TABLES,
    EVENTS,
    ROLLUPS,
    TENANTS,
    UNSYNCED_ACTIVITY,
    USERS,
)
from tests.builders import DAY, NOW, event, create_dataframe, tenant, user, write_tables
from tests.support import to_multiset, to_local_path, read_input_rows, to_tuples


@pytest.fixture
def warehouse(warehouse_of) -> Warehouse:
    return warehouse_of({TENANTS: [tenant()], EVENTS: [event(), event()]})


@pytest.fixture
def events_read(spark, monkeypatch):
    """Count the rows that Spark scans from a warehouse's hot events table."""
    counter = spark.sparkContext.accumulator(0)
    scan = Warehouse.scan

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    def scan_spy(self, table, folders=None):
        df = scan(self, table, folders)
        return df.mapInArrow(count_rows, df.schema) if table == EVENTS else df

    monkeypatch.setattr(Warehouse, "scan", scan_spy)
    return counter


def empty_out(file: Path) -> None:
    pq.write_table(pq.read_table(file).slice(0, 0), file)
    file.with_name(f".{file.name}.crc").unlink()


def test_restore_preserves_all_values_and_types(spark, awkward, tmp_path):
    source = Dataset(spark, awkward)
    snapshot = take_snapshot(
        create_working_copy(source, CORE_TABLES), str(tmp_path / "backups"), NOW
    )
    restored = restore_snapshot(
        Snapshot(spark, snapshot.folder.location), str(tmp_path / "new")
    )
    for table in CORE_TABLES:
        assert restored.read(table).dtypes == source.read(table).dtypes
        assert to_multiset(restored.read(table)) == to_multiset(
            read_input_rows(awkward, table)
        )
    assert restored.is_divided(EVENTS)
    assert all(map(restored.has, ROLLUPS))


def test_report_matches_source_table_fingerprints(spark, sample):
    source = Dataset(spark, sample)
    expected = [
        (t.name, *source.read(t).agg(*fingerprint(t)).first()) for t in CORE_TABLES
    ]
    assert to_tuples(snapshot_tables(spark, sample)) == expected


def test_checksums_ignore_layout_and_detect_data_changes(spark):
    def checksum(rows, partitions=1):
        return (
            create_dataframe(spark, USERS, rows)
            .repartition(partitions)
            .agg(*fingerprint(USERS))
            .first()[1]
        )

    ann, bob = user("ann", email="x"), user("bob")
    assert checksum([ann, bob]) == checksum([bob, ann], partitions=3)
    swapped_fields = ann | {"email": None, "display_name": "x"}
    variants = [
        [ann, bob],
        [ann],
        [ann, bob, bob],
        [swapped_fields, bob],
        [ann, bob | {"email": ""}],
        [],
    ]
    assert len({checksum(rows) for rows in variants} - {None}) == len(variants)


@pytest.mark.parametrize(
    "damage", [Path.unlink, empty_out, lambda file: file.write_text("junk")]
)
def test_corrupt_snapshot_fails_verification_and_restores_nothing(
    spark, warehouse, tmp_path, damage
):
    snapshot = take_snapshot(warehouse, str(tmp_path / "backups"), NOW)
    snapshot.verify()
    files = to_local_path(snapshot.folder.location).glob(
        f"{EVENTS.name}.parquet/*.parquet"
    )
    damage(max(files, key=lambda file: file.stat().st_size))
    with pytest.raises(IntegrityError):
        snapshot.verify()
    with pytest.raises(IntegrityError):
        restore_snapshot(snapshot, str(tmp_path / "new"))
    assert Warehouse(spark, str(tmp_path / "new")).is_new


def test_backup_scans_table_once(warehouse, tmp_path, events_read):
    take_snapshot(warehouse, str(tmp_path), NOW)
    assert events_read.value == 2


def test_integrity_check_scans_events_once(warehouse, events_read):
    assert verify_integrity(warehouse).observed["partitions"] == 1
    assert events_read.value == 2


def test_backup_fails_if_copy_loses_rows(warehouse, tmp_path, monkeypatch):
    write = DataFrameWriter.parquet

    def write_and_truncate_events(self, path, **options):
        write(self, path, **options)
        if path.endswith(f"{EVENTS.name}.parquet"):
            for file in to_local_path(path).glob("*.parquet"):
                empty_out(file)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_truncate_events)
    with pytest.raises(IntegrityError, match=f"{EVENTS.name} differs"):
        take_snapshot(warehouse, str(tmp_path), NOW)


def test_null_and_duplicate_keys_are_backed_up_and_counted(
    spark, warehouse_of, tmp_path
):
    events = [event(), event(None)] * 2 + [
        event(NOW - 40 * DAY, event_id=None, tenant_id=None)
    ]
    working_copy = create_working_copy(
        Dataset(spark, write_tables(tmp_path, {EVENTS: events})), [EVENTS]
    )
    for warehouse in (working_copy, warehouse_of({EVENTS: events})):
        snapshot = take_snapshot(warehouse, str(tmp_path / "backups"), NOW)
        assert to_multiset(snapshot.read(EVENTS)) == to_multiset(events)
        assert to_tuples(snapshot.report(), "row_count") == [
            (0,),
            (0,),
            (5,),
            (0,),
            (0,),
        ]
        expected = {
            "events": 5,
            "partitions": 2,
            "duplicate_keys": 2,
            "null_tenant_ids": 1,
        }
        assert expected.items() <= verify_integrity(warehouse).observed.items()
    assert verify_integrity(warehouse_of({EVENTS: []})).observed["partitions"] == 0


@pytest.mark.parametrize("tenants", [[], [tenant()]])
def test_backup_includes_users_found_only_in_unsynced_activity(
    warehouse_of, tmp_path, tenants
):
    warehouse = warehouse_of(
        {TENANTS: tenants, USERS: [], UNSYNCED_ACTIVITY: [event()]}
    )
    assert take_snapshot(warehouse, str(tmp_path), NOW).read(USERS).count() == len(
        tenants
    )


def test_interrupted_backup_is_not_published_and_leaves_previous_snapshot_intact(
    spark, warehouse, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    previous_snapshot = take_snapshot(warehouse, str(tmp_path), NOW)
    monkeypatch.setattr(Folder, "publish_text", interrupt)
    with pytest.raises(KeyboardInterrupt):
        take_snapshot(warehouse, str(tmp_path), NOW)

    (incomplete_path,) = set(tmp_path.iterdir()) - {
        to_local_path(previous_snapshot.folder.location)
    }
    with pytest.raises(MissingTableError):
        Snapshot(spark, str(incomplete_path))
    previous_snapshot.verify()
    manifest_entry = json.loads(previous_snapshot.folder.read_text(MANIFEST))["tables"][
        EVENTS.name
    ]
    assert (manifest_entry["schema"], manifest_entry["row_count"]) == (EVENTS.schema, 2)


def test_restore_does_not_overwrite_existing_warehouse(warehouse, tmp_path):
    with pytest.raises(WriteConflictError):
        restore_snapshot(
            take_snapshot(warehouse, str(tmp_path), NOW), warehouse.root.location
        )


def test_restore_fails_if_integrity_check_fails(warehouse_of, tmp_path):
    snapshot = take_snapshot(
        warehouse_of({EVENTS: [event()]}), str(tmp_path / "backups"), NOW
    )
    with pytest.raises(IntegrityError, match="tenants"):
        restore_snapshot(snapshot, str(tmp_path / "new"))
