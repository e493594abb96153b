"""Tests for warehouse table layout, commits, reads and file cleanup."""

from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse import Warehouse, open_tables
from tallyhouse.errors import MissingTableError, TallyhouseError, WriteConflictError
from tallyhouse.jobs.compaction import compact
from tallyhouse.jobs.lifecycle import drop_old_partitions, purge_dedup_log
from tallyhouse.jobs.load import write_events
from tallyhouse.operators.scope import Caller
from tallyhouse.plans.traffic.queries import tenant_range_count
from tallyhouse.session import PREFERRED_SETTINGS, configure
from tallyhouse.sources.dataset import create_working_copy
from tallyhouse.sources.scratch import ScratchDir, get_checkpoint_dir
from tallyhouse.sources.tables import DEDUP_LOG, EVENTS, TENANTS, USERS
from tests.builders import (
    BLOG,
    HOUR,
    NOW,
    SHOP,
    MICROSECOND,
    at,
    event,
    create_dataframe,
    dedup_log_entry,
    tenant,
    user,
    uuid,
    write_tables,
)
from tests.support import (
    to_multiset,
    corrupt_partitions,
    to_local_path,
    to_records,
    to_tuples,
)


def test_events_are_partitioned_by_half_open_month_and_later_writes_append(
    spark, warehouse_of
):
    month_start = at("2019-02-01")
    events = [
        event(month_start - MICROSECOND),
        event(month_start),
        event(at("1969-12-31")),
        event(month_start),
    ]
    warehouse = warehouse_of({EVENTS: events[:3]})
    write_events(warehouse, create_dataframe(spark, EVENTS, events[3:]))

    partition_dirs = to_local_path(warehouse.root / EVENTS.name).glob("event_month=*")
    assert sorted(path.name[-10:] for path in partition_dirs) == [
        "1969-12-01",
        "2019-01-01",
        "2019-02-01",
    ]
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset(events)
    assert to_multiset(warehouse.scan(EVENTS), "event_month")[date(2019, 2, 1),] == 2


def test_files_are_sorted_by_tenant_and_time(warehouse_of):
    events = [
        event(NOW - n * 7 % 50 * 30 * HOUR, tenant_id=[SHOP, BLOG][n % 2])
        for n in range(200)
    ]
    for file in to_local_path(warehouse_of({EVENTS: events}).root.location).rglob(
        "*.parquet"
    ):
        rows = [
            (r["tenant_id"], r["event_time"])
            for r in to_records(pq.ParquetFile(file).read())
        ]
        assert rows == sorted(rows)


def test_range_count_prunes_partitions_outside_range(spark, warehouse_of):
    start, end = at("2026-04-01"), at("2026-05-01")
    event_times = [start - MICROSECOND, start, end - MICROSECOND, end]
    warehouse = warehouse_of(
        {EVENTS: [*map(event, event_times), event(start, tenant_id=BLOG)]}
    )
    corrupt_partitions(warehouse, EVENTS, "2026-0[35]-01")
    working_copy = create_working_copy(warehouse, divided=[EVENTS])
    for source in (warehouse.root.location, Caller(SHOP).view(warehouse), working_copy):
        assert to_tuples(tenant_range_count(spark, source, SHOP, start, end)) == [(2,)]


def test_purge_does_not_read_or_rewrite_partitions_after_cutoff(warehouse_of):
    ages_hours = [80, 49, 47, 1]
    warehouse = warehouse_of(
        {
            DEDUP_LOG: [
                dedup_log_entry(uuid(age), NOW - age * HOUR) for age in ages_hours
            ]
        }
    )
    current_day_dirs = warehouse.folders_of(DEDUP_LOG, [NOW.date()])
    corrupt_partitions(warehouse, DEDUP_LOG, str(NOW.date()))
    assert purge_dedup_log(warehouse, NOW) == 2
    assert sorted(warehouse.partitions(DEDUP_LOG)) == ["2026-06-13", "2026-06-15"]
    assert warehouse.folders_of(DEDUP_LOG, [NOW.date()]) == current_day_dirs


def test_reader_keeps_snapshot_until_reload(spark, warehouse_of):
    writer = warehouse_of({USERS: [user("old")]})
    reader = Warehouse.open(spark, writer.root.location)
    writer.commit(replace={USERS: create_dataframe(spark, USERS, [user("new")])})
    assert to_tuples(reader.read(USERS), "user_id") == [("old",)]
    assert to_tuples(reader.reload().read(USERS), "user_id") == [("new",)]


def test_multi_table_commit_is_atomic(spark, warehouse_of):
    warehouse = warehouse_of({USERS: [user()]})
    failing_df = warehouse.read(USERS).withColumn(
        "email", F.raise_error(F.lit("made to fail"))
    )
    with pytest.raises(Exception, match="made to fail"):
        warehouse.commit(
            append={EVENTS: create_dataframe(spark, EVENTS, [event()])},
            replace={USERS: failing_df},
        )
    assert warehouse.reload().read(EVENTS).isEmpty()
    assert warehouse.read(USERS).count() == 1
    assert any(name.startswith(EVENTS.name) for name in warehouse.retired_folders())


def test_concurrent_overwrites_of_same_table_conflict(spark, warehouse_of):
    first_writer = warehouse_of({USERS: []})
    second_writer, third_writer = (
        Warehouse.open(spark, first_writer.root.location) for _ in range(2)
    )
    first_writer.commit(
        replace={USERS: create_dataframe(spark, USERS, [user("first")])}
    )
    second_writer.commit(
        replace={TENANTS: create_dataframe(spark, TENANTS, [tenant()])}
    )
    with pytest.raises(WriteConflictError):
        third_writer.commit(
            replace={USERS: create_dataframe(spark, USERS, [user("third")])}
        )
    assert to_tuples(third_writer.reload().read(USERS), "user_id") == [("first",)]
    assert third_writer.read(TENANTS).count() == 1


def test_purge_preserves_concurrent_appends(spark, warehouse_of):
    stream_writer = warehouse_of(
        {
            DEDUP_LOG: [
                dedup_log_entry(uuid(0), NOW - 99 * HOUR),
                dedup_log_entry(uuid(1)),
            ]
        }
    )
    purge_writer, conflicting_writer = (
        Warehouse.open(spark, stream_writer.root.location) for _ in range(2)
    )
    stream_writer.commit(
        append={
            DEDUP_LOG: create_dataframe(spark, DEDUP_LOG, [dedup_log_entry(uuid(2))])
        }
    )
    purge_dedup_log(purge_writer, NOW)
    stream_writer.commit(
        append={
            DEDUP_LOG: create_dataframe(spark, DEDUP_LOG, [dedup_log_entry(uuid(3))])
        }
    )
    with pytest.raises(WriteConflictError):
        purge_dedup_log(conflicting_writer, NOW)
    assert sorted(to_tuples(stream_writer.read(DEDUP_LOG), "event_id")) == [
        (uuid(n),) for n in (1, 2, 3)
    ]


def test_open_finds_latest_version(spark, tmp_path):
    with pytest.raises(MissingTableError):
        Warehouse.open(spark, str(tmp_path))
    for version_number in range(1, 11):
        Warehouse(spark, str(tmp_path)).commit(marks={"step": version_number})
        assert Warehouse.open(spark, str(tmp_path)).version.number == version_number


def test_reclaim_deletes_only_unreferenced_directories_from_current_run(
    spark, warehouse_of
):
    earlier_run = warehouse_of({USERS: [user("a")]})
    warehouse = Warehouse.open(spark, earlier_run.root.location)
    data_dirs = warehouse.locations(USERS)
    for user_id in "bc":
        warehouse.commit(
            replace={USERS: create_dataframe(spark, USERS, [user(user_id)])}
        )
        data_dirs += warehouse.locations(USERS)
    assert warehouse.reclaim() == data_dirs[:1]
    assert [to_local_path(data_dir).exists() for data_dir in data_dirs] == [
        True,
        False,
        True,
    ]


def test_working_copy_does_not_modify_source(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "with space", {EVENTS: [event()], USERS: [user()]}
    )
    contents_before = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    warehouse = create_working_copy(open_tables(spark, source_dir), [EVENTS, USERS])
    warehouse.commit(
        append={EVENTS: create_dataframe(spark, EVENTS, [event()])},
        replace={USERS: create_dataframe(spark, USERS, [])},
    )
    warehouse.reclaim()

    assert (warehouse.read(EVENTS).count(), warehouse.read(USERS).count()) == (2, 0)
    assert {
        path: path.read_bytes() for path in tmp_path.rglob("*.parquet")
    } == contents_before
    with pytest.raises(MissingTableError):
        drop_old_partitions(warehouse, at("2030-01-01"))


def test_working_copy_can_link_to_another_warehouse(warehouse_of):
    events = [event(), event(at("2026-01-01"))]
    assert to_multiset(
        create_working_copy(warehouse_of({EVENTS: events}), [EVENTS]).read(EVENTS)
    ) == to_multiset(events)


def test_compaction_merges_only_small_loads_in_fragmented_partitions(
    spark, warehouse_of
):
    events = [
        event(at("2026-01-01")),
        *(event(user_id=uuid(n**3)) for n in range(3000)),
    ]
    warehouse = warehouse_of({EVENTS: events})
    initial_load_dirs = set(warehouse.locations(EVENTS))
    for n in range(3):
        events.append(event())
        dedup_log_df = create_dataframe(spark, DEDUP_LOG, [dedup_log_entry(uuid(n))])
        warehouse.commit(
            append={
                EVENTS: create_dataframe(spark, EVENTS, events[-1:]),
                DEDUP_LOG: dedup_log_df,
            }
        )

    assert [
        compact(warehouse, table, max_loads=4) for table in (EVENTS, DEDUP_LOG)
    ] == [0, 0]
    assert [
        compact(warehouse, table, max_loads=2) for table in (EVENTS, DEDUP_LOG)
    ] == [3, 3]
    assert initial_load_dirs < set(warehouse.locations(EVENTS))
    assert (len(warehouse.locations(EVENTS)), len(warehouse.locations(DEDUP_LOG))) == (
        3,
        1,
    )
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset(events)
    assert warehouse.read(DEDUP_LOG).count() == 3


def test_scratch_dir_is_created_under_checkpoint_dir_and_removed_on_exit(spark):
    checkpoint_dir = to_local_path(spark.conf.get("spark.checkpoint.dir"))
    with ScratchDir(spark) as scratch:
        file = to_local_path(scratch.keep(spark.range(3)).inputFiles()[0])
        assert file.is_relative_to(checkpoint_dir) and file.exists()
    assert checkpoint_dir.exists() and not file.exists()


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_mock_session(master: str) -> Mock:
        mock_config = {
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
        return Mock(**mock_config, **{"sparkContext.master": master})

    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn"))
    local_session = make_mock_session("local[2]")
    get_checkpoint_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_configure_preserves_custom_tuning_but_forces_utc(spark):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(config_key, "9")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    configure(session)
    assert (
        float(session.conf.get(config_key))
        == 9
        != float(PREFERRED_SETTINGS[config_key])
    )
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
