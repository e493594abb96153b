"""Approximate aggregations that shuffle bounded-size sketches instead of user or event rows."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import event_date, truncate_to_month, truncate_to_week

# 2**14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
SKETCH_PRECISION = 14
LAG_PERCENTILES = (50, 90, 99)
# The relative error of ranks and counts is at most a small multiple of 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of user ids per tenant and UTC day."""
    # Hash the id first: the sketch ignores empty strings, which are valid user ids.
    user_hash = F.xxhash64("user_id")
    return events.groupBy("tenant_id", event_date()).agg(
        F.hll_sketch_agg(user_hash, SKETCH_PRECISION).alias("sketch")
    )


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users per tenant by merging daily sketches."""
    day = F.col("event_date")
    period_starts = {
        "day": day,
        "week": truncate_to_week(day),
        "month": truncate_to_month(day),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("tenant_id", "sketch", F.inline(F.array(*periods)))
        .groupBy("tenant_id", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_users"))
    )


def ingest_lag(events: DataFrame) -> DataFrame:
    """Compute ingestion lag per tenant in microseconds: approximate percentiles and the exact maximum."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    quantiles = F.percentile_approx(
        lag_us, [pct / 100 for pct in LAG_PERCENTILES], _PERCENTILE_ACCURACY
    )
    return events.groupBy("tenant_id").agg(
        F.count("*").alias("event_count"),
        *(
            quantiles[index].alias(f"p{pct}_lag_us")
            for index, pct in enumerate(LAG_PERCENTILES)
        ),
        F.max(lag_us).alias("max_lag_us"),
    )


def heavy_users(events: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find heavy hitters: users with at least ``1 / share_denominator`` of their tenant's events.

    Counts come from a frequent-items sketch whose error is under 4% of that threshold. The cutoff
    is set to 96% of the threshold to prevent false negatives.
    """
    # Large enough to include every user whose estimate can reach the cutoff.
    k = ceil(1.25 * share_denominator)
    top_k = F.call_function(
        "approx_top_k", "user_id", F.lit(k), F.lit(100 * share_denominator)
    )
    return (
        events.groupBy("tenant_id")
        .agg(top_k.alias("frequent"), F.count("*").alias("tenant_events"))
        .select(
            "tenant_id",
            F.inline("frequent").alias("user_id", "estimated_events"),
            "tenant_events",
        )
        .where(
            F.col("estimated_events") * share_denominator
            >= 0.96 * F.col("tenant_events")
        )
    )
