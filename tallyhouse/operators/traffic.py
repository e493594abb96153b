"""Event traffic analysis: event names, properties, segments and daily volume."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import TICK, event_date, month_start, in_time_range
from tallyhouse.functions.json_text import (
    json_type,
    get_variant_field,
    variant_to_map,
    string_value,
)
from tallyhouse.functions.payloads import is_purchase, string_property
from tallyhouse.functions.ratios import percentage
from tallyhouse.operators.joins import with_tenant_name
from tallyhouse.sources.tables import TENANT_DAY_KEY, USER_KEY

UNKNOWN = "unknown"


def event_type_summary(events: DataFrame, *also_by: str) -> DataFrame:
    """Count events by tenant, UTC day, event name and any ``also_by`` columns."""
    return events.groupBy("tenant_id", event_date(), "event_name", *also_by).agg(
        F.count("*").alias("event_count")
    )


def event_distribution(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return each event name's count and its percentage of the tenant's events."""
    counts = events.groupBy("tenant_id", "event_name").agg(
        F.count("*").alias("event_count")
    )
    totals = counts.groupBy("tenant_id").agg(
        F.sum("event_count").alias("tenant_events")
    )
    shares = counts.join(totals, "tenant_id").select(
        *counts.columns,
        percentage(F.col("event_count"), F.col("tenant_events"), 2).alias("pct"),
    )
    return with_tenant_name(shares, tenants)


def events_between(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter events to the time range ``[start, end)``.

    ``events`` must include ``event_month``: partition pruning requires a filter on that column.
    """
    partition_filter = F.col("event_month").between(
        month_start(start), month_start(end - TICK)
    )
    return events.where(partition_filter & in_time_range("event_time", start, end))


def property_key_profile(events: DataFrame) -> DataFrame:
    """Profile the top-level property keys and their JSON types for each event name."""
    properties = F.explode(variant_to_map(F.try_parse_json("properties")))
    return (
        events.select(
            "tenant_id", "event_name", properties.alias("property_key", "value")
        )
        .withColumn("variant_type", F.schema_of_variant("value"))
        .groupBy(
            "event_name",
            "property_key",
            json_type(F.col("variant_type")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("tenant_id").alias("tenant_count"),
        )
    )


def segment_activity(
    events: DataFrame,
    users: DataFrame,
    attribute: str = "country",
    prop: str = "device",
) -> DataFrame:
    """Count events, users and purchases by profile ``attribute`` and event property ``prop``.

    Events are pre-aggregated to one row per user and property value before joining to profiles,
    so high-volume users do not skew the join.
    """
    per_user = (
        events.withColumn(
            "value", get_variant_field(F.try_parse_json("properties"), prop)
        )
        .groupBy(
            *USER_KEY,
            F.coalesce(string_value(F.col("value")), F.lit(UNKNOWN)).alias(prop),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )
    profiles = users.select(
        *USER_KEY, string_property(attribute, "metadata").alias(attribute)
    )
    return (
        per_user.join(profiles, list(USER_KEY), "left")
        .groupBy(
            "tenant_id", F.coalesce(attribute, F.lit(UNKNOWN)).alias(attribute), prop
        )
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count("*").alias("user_count"),
            F.sum("purchases").alias("purchases"),
        )
    )


def traffic_anomalies(
    events: DataFrame, baseline_days: int = 28, threshold: int = 3
) -> DataFrame:
    """Find days whose volume is over ``threshold`` standard deviations from the trailing mean.

    Missing days between a tenant's first and last event are zero-filled to detect outages. The
    check compares squared integers, so a z-score of exactly ``threshold`` is never flagged.
    """
    date_window = Window.partitionBy("tenant_id").orderBy("event_date")
    last_idle_day = F.coalesce(
        F.date_sub(F.lead("event_date").over(date_window), 1), "event_date"
    )
    daily_counts = (
        events.groupBy("tenant_id", event_date())
        .count()
        .withColumn("days", F.sequence("event_date", last_idle_day))
        .select(
            "tenant_id", "count", F.posexplode("days").alias("days_later", "event_date")
        )
        .withColumn(
            "event_count", F.when(F.col("days_later") == 0, F.col("count")).otherwise(0)
        )
    )
    baseline_window = date_window.rowsBetween(-baseline_days, -1)
    volume = F.col("event_count").cast("decimal(16,0)")
    total = F.sum(volume).over(baseline_window)
    # Scale the deviation by baseline_days and the variance by its square to keep both integers.
    daily_stats = daily_counts.withColumns(
        {
            "days_seen": F.count("*").over(baseline_window),
            "total": total,
            "distance": volume * baseline_days - total,
            "variance": F.sum(volume * volume).over(baseline_window) * baseline_days
            - total * total,
        }
    )
    deviation = F.col("distance")
    variance = F.col("variance")
    return daily_stats.where(
        (F.col("days_seen") == baseline_days)
        & (variance > 0)
        & (deviation * deviation > variance * threshold**2)
    ).select(
        *TENANT_DAY_KEY,
        "event_count",
        (F.col("total").cast("double") / baseline_days).alias("baseline_mean"),
        (F.sqrt(variance) / baseline_days).alias("baseline_stddev"),
        (deviation / F.sqrt(variance)).alias("z_score"),
    )
