"""Streaming jobs for incoming calls, which are expected to arrive in ``received_at`` order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import WriteConflictError
from tallyhouse.functions.dates import TICK, from_micros, micros
from tallyhouse.jobs.compaction import compact
from tallyhouse.jobs.ingest import ingest_calls
from tallyhouse.operators.claims import resolve_claims
from tallyhouse.operators.dedup import is_expired
from tallyhouse.operators.profiles import activity_bounds, outermost_activity
from tallyhouse.operators.validation import validate_events
from tallyhouse.policy import DEDUP_HOURS
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import (
    DEDUP_LOG,
    EVENTS,
    LIVE_INGEST_HEALTH,
    LIVE_USER_ACTIVITY,
    PASSED_CALLS,
    REJECTED_CALLS,
    REMEMBERED_IDS,
    TENANTS,
    UNSYNCED_ACTIVITY,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runtime import MicroBatch, start_upsert_stream, start_stream

# How late a call may arrive, relative to the latest one, and still count in the health metrics.
MAX_DELIVERY_DELAY = timedelta(hours=DEDUP_HOURS)

_MAX_ATTEMPTS = 5


def stream_ingest(
    calls: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest single events continuously, validating each micro-batch against the current tenants.

    IDs are checked against the warehouse's dedup log rather than streaming state, so events are
    deduplicated across this stream and the batch jobs. On a write conflict, the micro-batch is
    reprocessed against the latest version.
    """

    def ingest_batch(batch: MicroBatch) -> None:
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                ingest_calls(warehouse, batch.rows, batch.marks)
                break
            except WriteConflictError:
                if not attempts_left:
                    raise
                warehouse.reload()
        for table in (EVENTS, DEDUP_LOG, REJECTED_CALLS):
            compact(warehouse, table)
        compact(warehouse, UNSYNCED_ACTIVITY, condense=outermost_activity)

    return start_stream("ingest", calls, warehouse, ingest_batch, every, "append")


def stream_dedup(
    calls: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    retain_hours: int = DEDUP_HOURS,
) -> StreamingQuery:
    """Append calls to ``passed_calls`` unless their event ID was accepted within ``retain_hours``.

    ``dropDuplicatesWithinWatermark`` evicts an ID only when the watermark advances, so its result
    depends on micro-batch boundaries. Instead, each call is compared with the time its ID was last
    accepted. Those times are partitioned by day, and a partition is dropped once all its IDs have
    expired.
    """
    retention = timedelta(hours=retain_hours)
    expires_at = F.col("received_at") + F.lit(retention + TICK)
    claims = calls.where(F.col("event_id").isNotNull()).select(
        *PASSED_CALLS.columns, F.struct("received_at", "call_id").alias("turn")
    )

    def deduplicate_batch(batch: MicroBatch) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            seen_ids = warehouse.read(REMEMBERED_IDS)
            accepted, _ = resolve_claims(
                batch.rows.distinct(), seen_ids, scratch, expires_at
            )
            latest_micros = accepted.agg(F.unix_micros(F.max("received_at"))).first()[0]
            if latest_micros is None:
                return
            now = from_micros(latest_micros)
            days = map(date.fromisoformat, warehouse.partitions(REMEMBERED_IDS))
            expired_days = [day for day in days if day < (now - retention).date()]
            warehouse.commit(
                append={
                    PASSED_CALLS: accepted,
                    REMEMBERED_IDS: accepted.where(~is_expired(now, retain_hours)),
                },
                drop={
                    REMEMBERED_IDS: warehouse.folders_of(REMEMBERED_IDS, expired_days)
                },
                marks=batch.marks,
            )
        for table in (PASSED_CALLS, REMEMBERED_IDS):
            compact(warehouse, table)

    return start_stream("dedup", claims, warehouse, deduplicate_batch, every, "append")


def stream_user_activity(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each user's first and last event time in ``live_user_activity``.

    Events may arrive out of order.
    """
    return start_upsert_stream(
        LIVE_USER_ACTIVITY, activity_bounds(events), warehouse, every
    )


def stream_ingest_health(
    calls: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    max_delay: timedelta = MAX_DELIVERY_DELAY,
) -> StreamingQuery:
    """Maintain hourly counts of valid calls and rejections by reason in ``live_ingest_health``.

    Calls are validated against the tenants snapshot from when the stream started, and deduplicated
    with a watermark of ``max_delay``. Calls that arrive behind the watermark are dropped;
    ``runtime.await_stream`` reports how many.
    """
    delay = f"{micros(max_delay)} microseconds"
    deduped = calls.withWatermark("received_at", delay).dropDuplicates(
        ["call_id", "received_at"]
    )
    counts = (
        validate_events(deduped, warehouse.read(TENANTS))
        .groupBy(
            F.window("received_at", "1 hour"),
            F.coalesce("reject_reason", F.lit("valid")).alias("outcome"),
        )
        .agg(F.count("*").alias("call_count"))
        .withColumn("hour_start", F.col("window.start"))
    )
    return start_upsert_stream(LIVE_INGEST_HEALTH, counts, warehouse, every)
