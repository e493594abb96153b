"""Test partition pruning and predicate pushdown for row group skipping."""

from tallyhouse import Dataset
from tallyhouse.sources.dataset import create_working_copy
from tallyhouse.sources.frames import create_small_dataframe
from tallyhouse.sources.pruning import read_pruned_by_time
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import EVENTS
from tests.builders import DAY, NOW, MICROSECOND, event, create_dataframe, write_tables
from tests.support import to_multiset, to_local_path, to_tuples


def test_load_time_ranges_are_pushed_down_to_unpartitioned_files(
    spark, tmp_path, capsys
):
    in_range = [event(NOW - days * DAY) for days in (0, 1, 2, 60)]
    out_of_range = [
        event(time)
        for time in (
            NOW + MICROSECOND,
            NOW - 2 * DAY - MICROSECOND,
            NOW - 30 * DAY,
            None,
        )
    ]
    source = Dataset(spark, write_tables(tmp_path, {EVENTS: in_range + out_of_range}))
    warehouse = create_working_copy(source, [EVENTS])
    incoming_df = create_dataframe(
        spark, EVENTS, [event(NOW - days * DAY) for days in (0, 2, 60)] + [event(None)]
    )

    pruned_df = read_pruned_by_time(warehouse, EVENTS, incoming_df, "event_time")
    assert to_multiset(pruned_df) == to_multiset(in_range)
    assert read_pruned_by_time(
        warehouse, EVENTS, incoming_df.limit(0), "event_time"
    ).isEmpty()
    pruned_df.explain("formatted")
    (pushed_filters,) = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert "GreaterThanOrEqual(event_time" in pushed_filters


def test_partitioned_result_supports_partition_pruning(spark):
    df = create_small_dataframe(
        spark, [("yes", 1), ("no", 2), (None, 3)], "answer string, number bigint"
    )
    with ScratchDir(spark) as scratch:
        assert scratch.keep_divided(df.limit(0), "answer").isEmpty()
        partitioned_df = scratch.keep_divided(df, "answer")
        assert (partitioned_df.dtypes, to_multiset(partitioned_df)) == (
            df.dtypes,
            to_multiset(df),
        )

        (pruned_file,) = [
            file for file in partitioned_df.inputFiles() if "answer=no" in file
        ]
        to_local_path(pruned_file).write_text("corrupted on purpose by the test")
        assert to_tuples(partitioned_df.where("answer = 'yes'")) == [("yes", 1)]
        assert to_tuples(partitioned_df.where("answer IS NULL")) == [(None, 3)]
