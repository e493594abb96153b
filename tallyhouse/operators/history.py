"""Operators over the combined hot and archived event tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.payloads import is_purchase, purchase_amount, sum_or_zero
from tallyhouse.sources.frames import union_all
from tallyhouse.sources.tables import EVENT_KEY


def union_with_archive(hot: DataFrame, archive: DataFrame) -> DataFrame:
    """Union hot and archived events without deduplicating, for queries that tolerate duplicates."""
    return hot.unionByName(archive.select(*hot.columns))


def get_deduplicated_history(hot: DataFrame, archive: DataFrame) -> DataFrame:
    """Union hot and archived events, keeping the hot row when an event is in both tables.

    An interrupted archive run can leave such duplicates. Only the overlapping time range is
    compared, so rows outside it are not shuffled.
    """
    event_time = F.col("event_time")
    archive = archive.select(*hot.columns)
    min_hot_time = hot.agg(
        F.coalesce(F.min(event_time), F.timestamp_micros(F.lit(0)))
    ).scalar()
    max_archive_time = archive.agg(F.max(event_time)).scalar()
    hot_overlap_keys = hot.where(event_time <= max_archive_time).select(*EVENT_KEY)
    archive_only = archive.where(event_time >= min_hot_time).join(
        hot_overlap_keys, list(EVENT_KEY), "left_anti"
    )
    return union_all([hot, archive.where(event_time < min_hot_time), archive_only])


def monthly_usage(events: DataFrame) -> DataFrame:
    """Aggregate event count, active users, purchases and revenue by tenant and UTC month."""
    return events.groupBy(
        "tenant_id", truncate_to_month("event_time").alias("event_month")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_if(is_purchase()).alias("purchases"),
        sum_or_zero(purchase_amount()).alias("revenue"),
    )


def find_replayed_events(events: DataFrame) -> DataFrame:
    """Find duplicate event ids, caused by replays that arrived after their dedup entry expired."""
    return (
        events.groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") > 1)
    )
