"""Sessions, funnels and cart conversions maintained from a stream of accepted events."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import timedelta
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import WriteConflictError
from tallyhouse.functions.dates import (
    event_date,
    from_micros,
    month_start,
    time_bucket_start,
)
from tallyhouse.functions.payloads import is_purchase
from tallyhouse.operators.funnels import (
    CART_CONVERSION_WINDOW,
    USER_PRODUCT_KEY,
    match_carts_to_purchases,
    get_product_interactions,
    stage_columns,
)
from tallyhouse.operators.validation import is_within_time_bounds
from tallyhouse.policy import FUNNEL_STEPS, SESSION_GAP
from tallyhouse.sources.pruning import read_days
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import (
    LIVE_CARTS,
    LIVE_FUNNEL,
    LIVE_SESSIONS,
    PRODUCT_PURCHASES,
    USER_KEY,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.metrics import WATERMARK_DELAY
from tallyhouse.streaming.runtime import (
    MicroBatch,
    read_live_table,
    is_news,
    get_latest_records,
    with_batch_time,
    start_stream,
)


def stream_sessions(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain open and closed sessions in ``live_sessions``, updated after each micro-batch.

    A session window would delay output for the 90 days in which a session can still change.
    Instead, each batch aggregates its events into one partial session per user and ``gap``-sized
    time bucket, merges these with overlapping or adjacent stored sessions, and upserts the changes.
    """

    def upsert_sessions(batch: MicroBatch) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            partials = scratch.keep(
                batch.rows.withColumn(
                    "slice", time_bucket_start(F.unix_micros("event_time"), gap)
                )
                .groupBy(*USER_KEY, "slice")
                .agg(
                    F.min("event_time").alias("session_start"),
                    F.max("event_time").alias("session_end"),
                    F.count("*").alias("event_count"),
                )
                .drop("slice")
            )
            earliest_micros = partials.agg(
                F.unix_micros(F.min("session_start"))
            ).first()[0]
            if earliest_micros is None:
                return
            cutoff = from_micros(earliest_micros) - gap
            versions = (
                warehouse.scan(LIVE_SESSIONS)
                .where(
                    (F.col("month") >= month_start(cutoff))
                    & (F.col("session_end") >= cutoff)
                )
                .join(
                    partials.select(*USER_KEY).distinct(), list(USER_KEY), "left_semi"
                )
            )
            stored = get_latest_records(versions, LIVE_SESSIONS).where(
                F.col("event_count") > 0
            )
            batch.upsert(
                LIVE_SESSIONS,
                scratch.keep(_compute_session_updates(stored, partials, gap)),
            )

    activity = events.where(is_within_time_bounds()).select(*USER_KEY, "event_time")
    return start_stream(
        LIVE_SESSIONS.name, activity, warehouse, upsert_sessions, every, "append"
    )


def current_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the current output of :func:`stream_sessions`, excluding tombstones."""
    sessions = read_live_table(warehouse, LIVE_SESSIONS).where(F.col("event_count") > 0)
    return sessions.select(*USER_KEY, "session_start", "session_end", "event_count")


def stream_funnel(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    steps: Sequence[str] = FUNNEL_STEPS,
) -> StreamingQuery:
    """Maintain user counts per tenant and stage in ``live_funnel``, regardless of event order.

    The state tracks when each user first completed each step. A stage is reached in the batch that
    contains its last missing step, so each batch increments the counts for users who newly reached
    a stage without reading any other users.
    """

    def update_stage_counts(batch: MicroBatch) -> None:
        reached_stages = batch.rows.select(
            "tenant_id", F.explode("new_stages").alias("stage")
        )
        batch.count_into(LIVE_FUNNEL, "users", reached_stages.dropna(subset="stage"))

    step_conditions = [F.col("event_name") == step for step in steps]
    all_steps_done = accumulate(map(F.bool_or, step_conditions), and_)
    any_step_new = accumulate(map(is_news, step_conditions), or_)
    new_stages = map(
        F.when, map(and_, all_steps_done, any_step_new), stage_columns(steps)
    )
    progress = (
        with_batch_time(events.where(F.col("event_name").isin(*steps)))
        .groupBy(*USER_KEY)
        .agg(F.array(*new_stages).alias("new_stages"))
    )
    return start_stream(
        LIVE_FUNNEL.name, progress, warehouse, update_stage_counts, every
    )


def current_funnel(
    warehouse: Warehouse, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Return the current output of :func:`stream_funnel`, pivoted to one row per tenant."""
    stage_counts = [
        F.sum(F.when(F.col("stage") == stage, F.col("users")).otherwise(0)).alias(name)
        for stage, name in stage_columns(steps).items()
    ]
    return (
        read_live_table(warehouse, LIVE_FUNNEL).groupBy("tenant_id").agg(*stage_counts)
    )


def stream_cart_conversion(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    patience: timedelta = CART_CONVERSION_WINDOW,
) -> StreamingQuery:
    """Maintain every cart addition and its purchase time, if any, in ``live_carts``.

    A stream-stream join would pair every cart of a high-volume user with every purchase, and could
    mark a cart abandoned only after 90 days. Instead, each batch reads the stored carts and
    purchases within the conversion window (``patience``) of its events, and runs an as-of join over
    the stored and new rows. A monthly purchase partition is dropped once no cart within the
    accepted time bounds could match it.
    """

    def upsert_conversions(batch: MicroBatch) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            interactions = scratch.keep(batch.rows)
            carts = interactions.where(~is_purchase()).select(*LIVE_CARTS.key)
            purchases = interactions.where(is_purchase()).select(
                *PRODUCT_PURCHASES.columns
            )
            stored_carts = _read_matching_rows(
                warehouse, LIVE_CARTS, purchases, -patience
            )
            stored_purchases = _read_matching_rows(
                warehouse, PRODUCT_PURCHASES, carts, patience
            )
            outcomes = match_carts_to_purchases(
                get_latest_records(stored_carts, LIVE_CARTS)
                .withColumnRenamed("purchased_at", "known")
                .unionByName(carts, allowMissingColumns=True),
                purchases.unionByName(stored_purchases),
                patience,
                scratch,
            ).withColumn("purchased_at", F.least("purchased_at", "known"))
            changed = F.col("batch_no").isNull() | ~F.col("purchased_at").eqNullSafe(
                F.col("known")
            )
            batch.upsert(
                LIVE_CARTS, outcomes.where(changed), {PRODUCT_PURCHASES: purchases}
            )
            _drop_expired_purchases(warehouse, interactions)

    interactions = get_product_interactions(events.where(is_within_time_bounds()))
    return start_stream(
        LIVE_CARTS.name, interactions, warehouse, upsert_conversions, every, "append"
    )


def _compute_session_updates(
    stored: DataFrame, partials: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge partial sessions with the ``stored`` ones and return new or extended sessions.

    Superseded sessions are returned as tombstones with 0 events. The input has at most two rows
    per user and ``gap`` interval, regardless of event volume.
    """
    start = F.col("session_start")
    end = F.col("session_end")
    is_new = F.col("batch_no").isNull()
    user_window = Window.partitionBy(*USER_KEY).orderBy(start, end)
    max_prev_end = F.max(end).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        stored.unionByName(partials, allowMissingColumns=True)
        .withColumn("after_pause", start > max_prev_end + F.lit(gap))
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy(*USER_KEY, "session")
        .agg(
            F.min(start).alias("session_start"),
            F.max(end).alias("new_end"),
            F.collect_list(F.when(~is_new, end)).alias("old_ends"),
            F.sum("event_count").alias("events"),
            F.bool_or(is_new).alias("has_changed"),
        )
    )
    return (
        merged.where("has_changed")
        .withColumn(
            "session_end", F.explode(F.array_union("old_ends", F.array("new_end")))
        )
        .withColumn(
            "event_count", F.when(end == F.col("new_end"), F.col("events")).otherwise(0)
        )
        .select(*LIVE_SESSIONS.key, start, "event_count")
    )


def _read_matching_rows(
    warehouse: Warehouse, table: Table, events: DataFrame, offset: timedelta
) -> DataFrame:
    """Read the rows of ``table`` that match ``events`` on user, product and date range.

    Each event's range covers the days from its ``event_time`` to ``event_time + offset``.
    """
    event_time = F.col("event_time")
    offset_time = event_time + F.lit(offset)
    days = F.sequence(F.to_date(event_time), F.to_date(offset_time))
    join_keys = events.select(*USER_PRODUCT_KEY, F.explode(days).alias("event_date"))
    stored = read_days(warehouse, table, join_keys).withColumn(
        "event_date", event_date()
    )
    return stored.join(join_keys.distinct(), join_keys.columns, "left_semi").select(
        *table.columns
    )


def _drop_expired_purchases(warehouse: Warehouse, interactions: DataFrame) -> None:
    if latest_micros := interactions.agg(F.unix_micros(F.max("event_time"))).first()[0]:
        cutoff = str(month_start(from_micros(latest_micros) - WATERMARK_DELAY))
        expired = [
            month for month in warehouse.partitions(PRODUCT_PURCHASES) if month < cutoff
        ]
        if expired:
            # On a write conflict, the next batch retries the drop.
            with suppress(WriteConflictError):
                folders = warehouse.folders_of(PRODUCT_PURCHASES, expired)
                warehouse.commit(drop={PRODUCT_PURCHASES: folders})
