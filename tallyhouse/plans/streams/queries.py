"""Named queries that replay a stored table through a stream and return its final result."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.validation import REQUIRED_FIELDS
from tallyhouse.sources.dataset import Tables, open_tables, create_working_copy
from tallyhouse.sources.tables import (
    CALLS,
    DEDUP_LOG,
    EVENTS,
    LIVE_CARTS,
    LIVE_DAU,
    LIVE_INGEST_HEALTH,
    LIVE_USER_ACTIVITY,
    PASSED_CALLS,
    TENANTS,
    USER_KEY,
    USERS,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import intake, journeys, metrics
from tallyhouse.streaming.replay import replay
from tallyhouse.streaming.runtime import read_live_table

_ARRIVAL_COLUMNS = {CALLS: "received_at", EVENTS: "ingested_at"}
_VISIT_COLUMNS = (*USER_KEY, "event_time")


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest pending calls as a stream and return the events added to hot storage."""
    tables = open_tables(spark, folder)
    warehouse = create_working_copy(tables, [TENANTS, USERS, EVENTS, DEDUP_LOG])
    start_version = warehouse.version
    replay(
        tables.read(CALLS),
        _ARRIVAL_COLUMNS[CALLS],
        partial(intake.stream_ingest, warehouse=warehouse),
    )
    return warehouse.read_added(EVENTS, start_version)


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate calls by event ID, keeping each ID in state for 48 hours after it is emitted."""
    warehouse = _run(
        open_tables(spark, folder), CALLS, PASSED_CALLS.columns, intake.stream_dedup
    )
    return warehouse.read(PASSED_CALLS)


def stream_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Track each user's first and last event times from a stream of out-of-order calls."""
    warehouse = _run(
        open_tables(spark, folder), CALLS, _VISIT_COLUMNS, intake.stream_user_activity
    )
    return read_live_table(warehouse, LIVE_USER_ACTIVITY)


def stream_ingest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly counts of valid calls and of rejections by reason from the call stream."""
    columns = ["call_id", "tenant_id", *REQUIRED_FIELDS]
    tables = open_tables(spark, folder)
    warehouse = _run(tables, CALLS, columns, intake.stream_ingest_health, [TENANTS])
    return read_live_table(warehouse, LIVE_INGEST_HEALTH)


def stream_dau(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily active users from a stream of events arriving up to 90 days late."""
    return read_live_table(
        _run(open_tables(spark, folder), EVENTS, _VISIT_COLUMNS, metrics.stream_dau),
        LIVE_DAU,
    )


def stream_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily purchases and revenue per tenant from the event stream, with tenant names."""
    columns = ["tenant_id", "event_name", "event_time", "properties"]
    warehouse = _run(
        open_tables(spark, folder), EVENTS, columns, metrics.stream_revenue, [TENANTS]
    )
    return metrics.current_revenue(warehouse)


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the event stream, extending and merging sessions as late events arrive."""
    warehouse = _run(
        open_tables(spark, folder), EVENTS, _VISIT_COLUMNS, journeys.stream_sessions
    )
    return journeys.current_sessions(warehouse)


def stream_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tenant's signup, cart and purchase funnel from the event stream."""
    columns = [*USER_KEY, "event_name"]
    warehouse = _run(
        open_tables(spark, folder), EVENTS, columns, journeys.stream_funnel
    )
    return journeys.current_funnel(warehouse)


def stream_cart_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Match each add-to-cart event in the stream to its purchase within 24 hours, if any."""
    columns = ["event_id", *_VISIT_COLUMNS, "event_name", "properties"]
    warehouse = _run(
        open_tables(spark, folder), EVENTS, columns, journeys.stream_cart_conversion
    )
    return read_live_table(warehouse, LIVE_CARTS)


def _run(
    tables: Tables,
    source: Table,
    columns: Sequence[str],
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
    lookup_tables: Sequence[Table] = (),
) -> Warehouse:
    """Replay ``columns`` of ``source`` through a streaming query into a scratch warehouse."""
    warehouse = create_working_copy(tables, lookup_tables)
    arrival_column = _ARRIVAL_COLUMNS[source]
    source_df = tables.read(source).select(*dict.fromkeys([*columns, arrival_column]))
    replay(source_df, arrival_column, partial(start_query, warehouse=warehouse))
    return warehouse
