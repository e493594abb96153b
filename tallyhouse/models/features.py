"""Point-in-time features and outcome labels for active users."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal, micros
from tallyhouse.functions.payloads import is_purchase
from tallyhouse.policy import ADD_TO_CART, LAPSE_DAYS
from tallyhouse.sources.tables import USER_KEY

HORIZON_DAYS = LAPSE_DAYS

# Pre-cutoff counts, as (feature name, column to sum, lookback in days or None for all history).
_COUNT_FEATURES = (
    ("visits_7", "visits", 7),
    ("visits_30", "visits", HORIZON_DAYS),
    ("visits_90", "visits", 90),
    ("visits_ever", "visits", None),
    ("events_30", "events", HORIZON_DAYS),
    ("events_ever", "events", None),
    ("carts_30", "carts", HORIZON_DAYS),
    ("carts_ever", "carts", None),
    ("purchases_30", "purchases", HORIZON_DAYS),
    ("purchases_ever", "purchases", None),
)
_LOG_SCALED_FEATURES = (
    *(name for name, _, _ in _COUNT_FEATURES),
    "idle_days",
    "tenure_days",
    "visits_missed",
)
FEATURES = (
    *(f"log_{name}" for name in _LOG_SCALED_FEATURES),
    "idle_share",
    "shopping_share",
)


def build_user_snapshots(
    events: DataFrame, cutoff: datetime, days_back: Sequence[int]
) -> DataFrame:
    """Compute ``FEATURES`` and labels for users active in the horizon before each snapshot.

    Snapshots are taken ``days_back`` days before ``cutoff`` and identified by the ``days_back``
    column. Features use only events before the snapshot. The ``purchased`` and ``lapsed`` labels
    cover the horizon after it, except that for the snapshot at ``cutoff`` itself, any later event
    marks the user as not lapsed.
    """
    micros_before = F.unix_micros(timestamp_literal(cutoff)) - F.unix_micros(
        "event_time"
    )
    days_before = micros_before / micros(timedelta(days=1))
    daily_activity = events.groupBy(
        *USER_KEY, (F.ceil(days_before) - 1).alias("day")
    ).agg(
        F.lit(1).alias("visits"),
        F.count("*").alias("events"),
        F.count_if(F.col("event_name") == ADD_TO_CART).alias("carts"),
        F.count_if(is_purchase()).alias("purchases"),
        F.min(days_before).alias("days_before"),
    )

    snapshot_offset = F.col("days_back")
    age_days = F.col("day") - snapshot_offset

    def sum_over_lookback(measure: str, days: int | None) -> Column:
        in_lookback = age_days.between(0, days - 1) if days else age_days >= 0
        return F.sum(F.when(in_lookback, F.col(measure)).otherwise(0))

    in_horizon = age_days.between(-HORIZON_DAYS, -1)
    idle_days = F.col("idle_days")
    tenure_days = F.col("tenure_days")
    n_shopping_events = F.col("carts_ever") + F.col("purchases_ever")
    return (
        # With one row per user per day, partitioning by user is safe and serves every snapshot.
        daily_activity.repartition(*USER_KEY)
        .withColumn("days_back", F.explode(F.lit(list(days_back))))
        .groupBy(*USER_KEY, snapshot_offset)
        .agg(
            *(
                sum_over_lookback(measure, days).alias(name)
                for name, measure, days in _COUNT_FEATURES
            ),
            F.min(F.when(age_days >= 0, F.col("days_before") - snapshot_offset)).alias(
                "idle_days"
            ),
            F.max(age_days + 1).alias("tenure_days"),
            (~F.bool_or(in_horizon | ((snapshot_offset == 0) & (age_days < 0)))).alias(
                "lapsed"
            ),
            F.bool_or(in_horizon & (F.col("purchases") > 0)).alias("purchased"),
        )
        .where(F.col("visits_30") > 0)
        # Expected visits during the idle period, based on the user's historical visit rate.
        .withColumn(
            "visits_missed",
            idle_days * F.col("visits_ever") / (tenure_days - idle_days + 7),
        )
        .select(
            *USER_KEY,
            snapshot_offset,
            "lapsed",
            "purchased",
            *(F.log1p(name).alias(f"log_{name}") for name in _LOG_SCALED_FEATURES),
            (idle_days / HORIZON_DAYS).alias("idle_share"),
            ((n_shopping_events + 1) / (F.col("events_ever") + 10)).alias(
                "shopping_share"
            ),
        )
    )
