"""Tests for streaming queries across restarts, batch replays and varying batch boundaries."""

from concurrent.futures import ThreadPoolExecutor
from itertools import chain, count

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Dataset, Warehouse
from tallyhouse.errors import IntegrityError
from tallyhouse.jobs.ingest import ingest_calls
from tallyhouse.jobs.load import import_profiles
from tallyhouse.plans.catalog import load_sql_definitions
from tallyhouse.sources import tables
from tallyhouse.sources.dataset import create_working_copy
from tallyhouse.sources.frames import create_small_dataframe
from tallyhouse.sources.tables import CALLS, EVENTS, TENANTS
from tallyhouse.streaming import intake, journeys, metrics
from tallyhouse.streaming.runtime import (
    MicroBatch,
    await_stream,
    read_live_table,
    progress_marker_name,
    read_stream,
)
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    SHOP,
    MICROSECOND,
    call,
    event,
    create_dataframe,
    tenant,
    three_tenants,
    uuid,
    write_rows,
)
from tests.support import (
    assert_same_result,
    corrupt_partitions,
    connect_duckdb,
    get_selected_names,
    read_input_rows,
    to_tuples,
)

ARRIVAL_ORDER_COLUMNS = {CALLS: ("received_at", "call_id"), EVENTS: ("ingested_at",)}
STREAMS = {
    "stream_ingest": (
        CALLS,
        intake.stream_ingest,
        lambda w: w.read(EVENTS, list(chain(*w.partitions(EVENTS).values()))),
    ),
    "stream_dedup": (CALLS, intake.stream_dedup, lambda w: w.read(tables.PASSED_CALLS)),
    "stream_user_activity": (
        CALLS,
        intake.stream_user_activity,
        lambda w: read_live_table(w, tables.LIVE_USER_ACTIVITY),
    ),
    "stream_ingest_health": (
        CALLS,
        intake.stream_ingest_health,
        lambda w: read_live_table(w, tables.LIVE_INGEST_HEALTH),
    ),
    "stream_dau": (
        EVENTS,
        metrics.stream_dau,
        lambda w: read_live_table(w, tables.LIVE_DAU),
    ),
    "stream_revenue_summary": (EVENTS, metrics.stream_revenue, metrics.current_revenue),
    "stream_sessions": (EVENTS, journeys.stream_sessions, journeys.current_sessions),
    "stream_funnel": (EVENTS, journeys.stream_funnel, journeys.current_funnel),
    "stream_cart_conversion": (
        EVENTS,
        journeys.stream_cart_conversion,
        lambda w: read_live_table(w, tables.LIVE_CARTS),
    ),
}


class MicroBatchFeeder:
    """Feeds rows to a stream one micro-batch at a time, restarting the query for each batch."""

    def __init__(self, name: str, warehouse: Warehouse, inbox):
        self.table, self._start, self._result = STREAMS[name]
        self.warehouse = warehouse
        self._inbox = inbox
        self._numbers = count()

    def deliver(self, *rows: dict, crash: bool = False):
        """Process ``rows`` as one micro-batch and return the stream's current result.

        With ``crash``, the first attempt fails after the warehouse commit but before Spark's
        checkpoint commit, so the batch is replayed.
        """
        write_rows(
            self._inbox / f"{next(self._numbers)}.parquet", self.table, list(rows)
        )
        if crash:
            with pytest.raises(StreamingQueryException, match="made to crash"):
                self._run(
                    CrashAfterCommitWarehouse(
                        self.warehouse.spark, self.warehouse.root.location
                    )
                )
        self._run(self.warehouse)
        return self._result(self.warehouse)

    def _run(self, warehouse: Warehouse) -> None:
        stream_df = read_stream(warehouse.spark, self._inbox, self.table.schema)
        self._start(stream_df, warehouse).awaitTermination()


class CrashAfterCommitWarehouse(Warehouse):
    def commit(self, **changes):
        super().commit(**changes)
        raise RuntimeError("made to crash")


@pytest.fixture
def feed(warehouse_of, tmp_path):
    return lambda name: MicroBatchFeeder(
        name, warehouse_of({TENANTS: three_tenants()}), tmp_path
    )


@pytest.fixture(scope="module")
def rough_runs(request, spark, awkward, tmp_path_factory):
    def run_and_verify(name, inbox):
        feeder = MicroBatchFeeder(
            name,
            create_working_copy(Dataset(spark, awkward), tables.CORE_TABLES),
            inbox,
        )
        sort_columns = ARRIVAL_ORDER_COLUMNS[feeder.table]
        rows = sorted(
            read_input_rows(awkward, feeder.table),
            key=lambda row: [row[c] for c in sort_columns],
        )
        first_split = len(rows) // 7
        second_split = len(rows) * 3 // 4
        feeder.deliver(*rows[:first_split])
        feeder.deliver(*rows[first_split:second_split], crash=True)
        result_df = feeder.deliver(*rows[second_split:])
        assert_same_result(
            result_df, connect_duckdb(awkward), load_sql_definitions()[name]
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_and_verify, name, tmp_path_factory.mktemp("inbox"))
            for name in get_selected_names(request)
        }


def test_dedup_accepts_repeated_id_only_after_48_hours_and_evicts_expired_state(feed):
    def make_call(offset):
        return call(NOW + offset, event_id=uuid(1))

    feeder = feed("stream_dedup")
    first_call = make_call(0 * HOUR)
    feeder.deliver(first_call)
    assert (
        feeder.deliver(first_call, make_call(47 * HOUR), make_call(48 * HOUR)).count()
        == 1
    )
    deduplicated_df = feeder.deliver(
        make_call(48 * HOUR + MICROSECOND), make_call(96 * HOUR), make_call(240 * HOUR)
    )
    expected_times = [NOW, NOW + 48 * HOUR + MICROSECOND, NOW + 240 * HOUR]
    assert sorted(to_tuples(deduplicated_df, "received_at")) == [
        (time,) for time in expected_times
    ]
    assert to_tuples(feeder.warehouse.read(tables.REMEMBERED_IDS), "received_at") == [
        (expected_times[2],)
    ]


def test_dedup_accepts_daily_repeated_id_every_third_day(feed):
    calls = [call(NOW + day * DAY, event_id=uuid(1)) for day in range(365)]
    deduplicated_df = feed("stream_dedup").deliver(*calls)
    assert sorted(to_tuples(deduplicated_df, "call_id")) == [
        (row["call_id"],) for row in calls[::3]
    ]


def test_late_event_merges_two_sessions(feed):
    feeder = feed("stream_sessions")
    columns = ["session_start", "session_end", "event_count"]
    assert feeder.deliver(event(NOW), event(NOW + HOUR)).count() == 2
    late_event = event(NOW + 30 * MINUTE, ingested_at=NOW + 90 * DAY)
    assert to_tuples(feeder.deliver(late_event), *columns) == [(NOW, NOW + HOUR, 3)]

    feeder.deliver(event(NOW + 200 * DAY))
    assert feeder.deliver(event(NOW + 201 * DAY)).count() == 3


def test_sessions_are_readable_while_stream_is_active(spark, warehouse_of, tmp_path):
    warehouse = warehouse_of({})
    write_rows(tmp_path / "0.parquet", EVENTS, [event(NOW), event(NOW + MINUTE)])
    events_df = read_stream(spark, tmp_path, EVENTS.schema)
    query = journeys.stream_sessions(events_df, warehouse, "100 milliseconds")
    try:
        query.processAllAvailable()
        sessions_df = journeys.current_sessions(
            Warehouse.open(spark, warehouse.root.location)
        )
        assert to_tuples(sessions_df) == [(SHOP, "ann", NOW, NOW + MINUTE, 2)]
        assert query.isActive
    finally:
        query.stop()


def test_skewed_user_events_are_pre_aggregated_before_shuffle(
    spark, warehouse_of, tmp_path
):
    events = [
        event(user_id="guest" if n % 3 == 0 else f"user{n % 30}") for n in range(3000)
    ]
    write_rows(tmp_path / "0.parquet", EVENTS, events)
    query = metrics.stream_dau(
        read_stream(spark, tmp_path, EVENTS.schema), warehouse_of({})
    )
    query.awaitTermination()
    plan_node = query._jsq.streamingQuery().lastExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() == 21


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_cart_conversion", tables.LIVE_CARTS),
        ("stream_sessions", tables.LIVE_SESSIONS),
    ],
)
def test_stream_skips_old_partitions_and_evicts_expired_purchases(feed, name, table):
    def make_cart_and_purchase_events(time):
        properties = '{"product_id": "p"}'
        return [
            event(time, event_name, properties=properties)
            for event_name in ("add_to_cart", "purchase")
        ]

    feeder = feed(name)
    feeder.deliver(*make_cart_and_purchase_events(NOW - 150 * DAY))
    corrupt_partitions(feeder.warehouse, table, "2026-01-01")
    previous_version = feeder.warehouse.version
    feeder.deliver(*make_cart_and_purchase_events(NOW))
    assert feeder.warehouse.read_added(table, previous_version).count() == 1
    assert "2026-01-01" not in feeder.warehouse.partitions(tables.PRODUCT_PURCHASES)


@pytest.mark.parametrize("max_delay, dropped", [(HOUR, 1), (2 * DAY, 0)])
def test_calls_dropped_by_watermark_are_reported(
    spark, warehouse_of, tmp_path, max_delay, dropped
):
    warehouse = warehouse_of({TENANTS: three_tenants()})
    late_count = 0
    for file_index, time in enumerate([NOW, NOW, NOW - DAY]):
        write_rows(tmp_path / f"{file_index}.parquet", CALLS, [call(time)])
        calls_df = read_stream(spark, tmp_path, CALLS.schema)
        late_count += await_stream(
            intake.stream_ingest_health(calls_df, warehouse, max_delay=max_delay)
        )
    counts = to_tuples(
        read_live_table(warehouse, tables.LIVE_INGEST_HEALTH), "call_count"
    )
    assert (late_count, sum(count for (count,) in counts)) == (dropped, 3 - dropped)


def test_ingest_stream_handles_concurrent_commits_during_trigger(
    spark, feed, monkeypatch
):
    feeder = feed("stream_ingest")
    input_calls = [call(), call(user_id="bob")]
    concurrent_writers = [Warehouse.open(spark, feeder.warehouse.root.location)]

    def ingest_with_concurrent_commits(warehouse, calls, marks):
        if concurrent_writers:
            imports = [
                {
                    "import_id": 1,
                    "tenant_id": SHOP,
                    "user_id": "bob",
                    "display_name": "Bob",
                }
            ]
            import_profiles(
                concurrent_writers[0],
                create_dataframe(spark, tables.USER_IMPORTS, imports),
                NOW,
            )
            ingest_calls(
                concurrent_writers.pop(),
                create_dataframe(spark, CALLS, input_calls[:1]),
            )
        ingest_calls(warehouse, calls, marks)

    monkeypatch.setattr(intake, "ingest_calls", ingest_with_concurrent_commits)
    assert feeder.deliver(*input_calls).count() == 2
    users = to_tuples(
        feeder.warehouse.read(tables.USERS), "display_name", "last_seen_at"
    )
    assert set(users) == {(None, NOW), ("Bob", NOW)}


def test_far_future_event_does_not_cause_late_events_to_be_dropped(feed):
    feeder = feed("stream_dau")
    feeder.deliver(
        event(NOW + HOUR, ingested_at=NOW), event(NOW + 9000 * DAY, ingested_at=NOW)
    )
    feeder.deliver(event(user_id="bob"))
    dau_df = feeder.deliver(event(NOW - 90 * DAY, ingested_at=NOW))
    assert dict(to_tuples(dau_df, "event_date", "dau")) == {
        NOW.date(): 2,
        (NOW - 90 * DAY).date(): 1,
    }


def test_cart_matches_earliest_purchase_regardless_of_arrival_order(feed):
    def make_product_event(name, offset):
        return event(
            NOW + offset,
            name,
            properties='{"product_id": "p"}',
            ingested_at=NOW + 3 * DAY,
        )

    def get_purchase_delays(carts_df):
        rows = sorted(to_tuples(carts_df, "event_time", "purchased_at"))
        return [
            purchased_at and purchased_at - added_at for added_at, purchased_at in rows
        ]

    feeder = feed("stream_cart_conversion")
    feeder.deliver(make_product_event("purchase", DAY))
    result_df = feeder.deliver(
        make_product_event("add_to_cart", -MICROSECOND),
        make_product_event("add_to_cart", 0 * DAY),
    )
    assert get_purchase_delays(result_df) == [None, DAY]
    assert get_purchase_delays(
        feeder.deliver(make_product_event("purchase", 0 * DAY))
    ) == [MICROSECOND, 0 * DAY]


def test_running_ingest_stream_detects_tenant_deactivation(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of({TENANTS: [tenant()]})
    inbox = tmp_path / "inbox"
    write_rows(inbox / "0.parquet", CALLS, [call()])
    query = intake.stream_ingest(
        read_stream(spark, inbox, CALLS.schema), warehouse, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        concurrent_writer = Warehouse.open(spark, warehouse.root.location)
        concurrent_writer.commit(
            replace={
                TENANTS: create_dataframe(spark, TENANTS, [tenant(is_active=False)])
            }
        )
        write_rows(tmp_path / "1.parquet", CALLS, [call()])
        (tmp_path / "1.parquet").rename(inbox / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read(EVENTS).count() == 1
    assert to_tuples(warehouse.read(tables.REJECTED_CALLS), "reject_reason") == [
        ("invalid tenant",)
    ]


def test_stream_fails_to_start_after_checkpoint_loss(feed):
    feeder = feed("stream_dau")
    feeder.warehouse.commit(marks={progress_marker_name(tables.LIVE_DAU.name): 7})
    with pytest.raises(IntegrityError):
        feeder.deliver(event())


def test_upsert_compacts_superseded_row_versions(spark, warehouse_of):
    warehouse = warehouse_of({})
    schema = "tenant_id string, event_date date, dau bigint"
    for batch_id in range(26):
        batch_df = create_small_dataframe(spark, [(SHOP, NOW.date(), batch_id)], schema)
        MicroBatch(warehouse, "counts", batch_id, batch_df).upsert(
            tables.LIVE_DAU, batch_df
        )
    assert to_tuples(read_live_table(warehouse, tables.LIVE_DAU), "dau") == [(25,)]
    assert warehouse.read(tables.LIVE_DAU).count() == 2
