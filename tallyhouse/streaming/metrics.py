"""Daily metrics maintained from a stream of accepted events ordered by ``ingested_at``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import with_tenant_name
from tallyhouse.operators.revenue import purchases
from tallyhouse.operators.validation import is_within_time_bounds
from tallyhouse.policy import MAX_CLOCK_LEAD, MAX_EVENT_AGE
from tallyhouse.sources.tables import LIVE_DAU, LIVE_REVENUE, TENANTS, USER_KEY
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runtime import (
    MicroBatch,
    read_live_table,
    is_news,
    start_upsert_stream,
    with_batch_time,
    start_stream,
)

# Maximum lag of an accepted event behind the latest one, plus a day to allow for date truncation.
WATERMARK_DELAY = MAX_EVENT_AGE + MAX_CLOCK_LEAD + timedelta(days=1)


def apply_watermark(events: DataFrame, time_col: str) -> DataFrame:
    """Filter events to the accepted time bounds and apply a watermark that drops none of them.

    The filter runs first, since a single far-future event would advance the watermark past all
    other events.
    """
    delay = f"{int(WATERMARK_DELAY.total_seconds())} seconds"
    return events.where(is_within_time_bounds()).withWatermark(time_col, delay)


def stream_dau(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain exact daily active user counts in ``live_daily_active_users``.

    The state holds one entry per user and day until the watermark passes that day. Each batch
    increments a day's count by the number of users not previously seen on that day.
    """

    def update_dau(batch: MicroBatch) -> None:
        batch.count_into(LIVE_DAU, "dau", batch.rows.where("is_first"))

    by_user_day = _with_daily_watermark(with_batch_time(events)).groupBy(
        *USER_KEY, "day"
    )
    user_days = _with_event_date(
        by_user_day.agg(is_news(F.lit(True)).alias("is_first"))
    )
    return start_stream(LIVE_DAU.name, user_days, warehouse, update_dau, every)


def stream_revenue(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each tenant's daily purchase count and exact revenue in ``live_revenue``."""
    totals = (
        purchases(_with_daily_watermark(events))
        .groupBy("tenant_id", "day")
        .agg(
            F.count("amount").alias("purchase_count"),
            F.sum("amount").alias("total_revenue"),
        )
        .where(F.col("purchase_count") > 0)
    )
    return start_upsert_stream(LIVE_REVENUE, _with_event_date(totals), warehouse, every)


def current_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the current output of :func:`stream_revenue`, joined with current tenant names."""
    return with_tenant_name(
        read_live_table(warehouse, LIVE_REVENUE), warehouse.read(TENANTS)
    )


def _with_daily_watermark(events: DataFrame) -> DataFrame:
    return apply_watermark(
        events.withColumn("day", F.date_trunc("day", "event_time")), "day"
    )


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date("day"))
