"""Test file compaction for monthly event partitions in the hot tier."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse import Warehouse
from tallyhouse.errors import IntegrityError
from tallyhouse.jobs import compaction
from tallyhouse.jobs.compaction import compact_events, get_event_file_stats
from tallyhouse.jobs.load import write_events
from tallyhouse.plans.upkeep import queries
from tallyhouse.sources.frames import union_all
from tallyhouse.sources.tables import EVENTS
from tests.builders import DAY, MINUTE, NOW, event, create_dataframe, write_tables
from tests.support import to_multiset, to_records, to_tuples

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)
ROWS = [
    event(NOW - 30 * DAY),
    *(event(NOW - n * MINUTE, user_id=f"user{n}") for n in range(40)),
]


@pytest.fixture
def warehouse(spark, warehouse_of):
    warehouse = warehouse_of({})
    for load_index in range(4):
        write_events(warehouse, create_dataframe(spark, EVENTS, ROWS[load_index::4]))
    return warehouse


def test_compacts_to_target_file_size_and_preserves_concurrent_writes(spark, warehouse):
    may_folders = warehouse.folders_of(EVENTS, [MAY])
    june_bytes = dict(
        to_tuples(get_event_file_stats(warehouse), "event_month", "bytes")
    )[JUNE]
    assert compact_events(warehouse, june_bytes // 2 + 1) == [JUNE]
    assert dict(to_tuples(get_event_file_stats(warehouse), "event_month", "files")) == {
        MAY: 1,
        JUNE: 2,
    }

    late_event = event()
    write_events(
        Warehouse.open(spark, warehouse.root.location),
        create_dataframe(spark, EVENTS, [late_event]),
    )
    assert compact_events(warehouse) == [JUNE]
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset([*ROWS, late_event])
    assert warehouse.folders_of(EVENTS, [MAY]) == may_folders


@pytest.mark.parametrize("busy_rows", [0, 2000])
def test_each_compacted_file_is_written_by_a_separate_task(
    spark, warehouse_of, busy_rows
):
    rows = [event(NOW - months * 30 * DAY) for months in range(1, 4) for _ in range(3)]
    rows += [event(user_id=f"user{n}") for n in range(busy_rows)]
    warehouse = warehouse_of({})
    for load_index in range(3):
        write_events(warehouse, create_dataframe(spark, EVENTS, rows[load_index::3]))
    max_partition_bytes = max(
        size for (size,) in to_tuples(get_event_file_stats(warehouse), "bytes")
    )

    compact_events(
        warehouse, max_partition_bytes - 1 if busy_rows else max_partition_bytes
    )

    compacted_df = warehouse.read(EVENTS)
    task_ids = [
        path.rpartition("/part-")[2].partition("-")[0]
        for path in compacted_df.inputFiles()
    ]
    assert len(set(task_ids)) == len(task_ids) == (5 if busy_rows else 3)
    assert to_multiset(compacted_df) == to_multiset(rows)


def test_mismatched_compaction_output_is_not_committed(warehouse, monkeypatch):
    def union_and_corrupt(dfs):
        return union_all(dfs).withColumn("properties", F.lit("{ }"))

    version = warehouse.version
    monkeypatch.setattr(compaction, "union_all", union_and_corrupt)
    with pytest.raises(IntegrityError):
        compact_events(warehouse)
    assert warehouse.reload().version == version


@pytest.mark.parametrize("days", [0, 50])
def test_compaction_query_merges_daily_files(spark, tmp_path, days):
    events = [event(NOW - n // 2 * DAY, properties='{"é": 1}') for n in range(2 * days)]
    expected_counts = Counter(f"events_{row['event_time']:%Y_%m}" for row in events)
    actual = to_records(
        queries.compact_events(spark, write_tables(tmp_path, {EVENTS: events}))
    )
    assert {
        row["partition_name"]: row["row_count"] for row in actual
    } == expected_counts
    for row in actual:
        assert row["files_before"] == row["arrival_days"] == row["row_count"] / 2
        assert (row["files_after"], row["user_count"]) == (1, 1)
        assert 0 < row["properties_bytes"] == 9 * row["row_count"] < row["bytes_before"]
