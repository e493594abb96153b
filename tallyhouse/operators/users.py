"""User-level analysis: top users, lapsed users and profile audits."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.payloads import purchase_amount, sum_or_zero
from tallyhouse.operators.joins import with_match_flag, with_tenant_name
from tallyhouse.operators.ranking import top_per_tenant
from tallyhouse.policy import LAPSE_DAYS
from tallyhouse.sources.tables import USER_KEY


def top_users(events: DataFrame, tenants: DataFrame, k: int = 5) -> DataFrame:
    """Return each tenant's top ``k`` users by event count. Ties share a rank and may add rows."""
    counts = events.groupBy(*USER_KEY).agg(F.count("*").alias("event_count"))
    return with_tenant_name(top_per_tenant(counts, "event_count", k), tenants)


def lapsed_users(
    users: DataFrame,
    events: DataFrame,
    tenants: DataFrame,
    as_of: datetime,
    days: int = LAPSE_DAYS,
) -> DataFrame:
    """Return profiles inactive for the last ``days``, based on events rather than ``last_seen_at``."""
    recent_events = events.where(
        F.col("event_time") >= timestamp_literal(as_of - timedelta(days=days))
    )
    lapsed = users.join(
        recent_events.select(*USER_KEY).distinct(), list(USER_KEY), "left_anti"
    )
    return with_tenant_name(lapsed.select(*USER_KEY, "last_seen_at"), tenants)


def cross_tenant_users(users: DataFrame) -> DataFrame:
    """Return user ids that have a profile in multiple tenants, with their tenant count."""
    # Profiles are unique per tenant and user id, so the row count equals the tenant count.
    return (
        users.groupBy("user_id")
        .agg(F.count("*").alias("t_count"))
        .where(F.col("t_count") > 1)
    )


def first_event_per_user(events: DataFrame) -> DataFrame:
    """Return the full row of each user's earliest event, breaking ties by lowest ``event_id``.

    Spark first selects each user's earliest row per input partition, so only those are shuffled.
    """
    window = Window.partitionBy("user_id", "tenant_id").orderBy(
        "event_time", "event_id"
    )
    ranked = events.withColumn("position", F.row_number().over(window))
    return ranked.where(F.col("position") == 1).drop("position")


def audit_user_activity(
    tenants: DataFrame, users: DataFrame, events: DataFrame
) -> DataFrame:
    """Find users with no tenant, no profile, or first/last seen times that do not cover their events."""
    event_bounds = events.groupBy(*USER_KEY).agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    profiles = users.select(
        *USER_KEY, "first_seen_at", "last_seen_at", F.lit(True).alias("has_profile")
    )
    first_seen = F.col("first_seen_at")
    last_seen = F.col("last_seen_at")
    is_out_of_bounds = (first_seen > F.col("first_event_time")) | (
        last_seen < F.col("last_event_time")
    )
    problem = (
        F.when(~F.col("has_tenant"), "no tenant")
        .when(F.col("has_profile").isNull(), "no profile")
        .when(first_seen.isNull() | last_seen.isNull(), "bounds unset")
        .when(is_out_of_bounds, "bounds too narrow")
    )
    joined = event_bounds.join(profiles, list(USER_KEY), "left")
    return (
        with_match_flag(joined, tenants, ["tenant_id"], "has_tenant")
        .select(
            *USER_KEY, problem.alias("problem"), "first_event_time", "last_event_time"
        )
        .where(F.col("problem").isNotNull())
    )


def tenant_overview(
    tenants: DataFrame,
    users: DataFrame,
    events: DataFrame,
    as_of: datetime,
    days: int = LAPSE_DAYS,
) -> DataFrame:
    """Summarize each tenant's profile count, and its activity and revenue in the last ``days``."""
    is_recent = F.col("event_time") >= timestamp_literal(as_of - timedelta(days=days))
    facts = events.select(
        *USER_KEY, "event_time", F.when(is_recent, purchase_amount()).alias("amount")
    )
    profiles = users.select(*USER_KEY, F.lit(1).alias("profile"))
    per_user = (
        facts.unionByName(profiles, allowMissingColumns=True)
        .groupBy(*USER_KEY)
        .agg(
            F.count("profile").alias("profiles"),
            F.count_if(is_recent).alias("recent_events"),
            F.sum("amount").alias("revenue"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    is_active = F.col("recent_events") > 0
    per_tenant = per_user.groupBy("tenant_id").agg(
        F.sum("profiles").alias("profiles"),
        F.sum("recent_events").alias("recent_events"),
        F.count_if(is_active).alias("active_users"),
        F.count_if((F.col("profiles") > 0) & ~is_active).alias("lapsed_users"),
        sum_or_zero("revenue").alias("recent_revenue"),
        F.max("last_event_time").alias("last_event_time"),
    )
    return (
        tenants.select(
            "tenant_id", F.col("name").alias("tenant_name"), "plan_type", "is_active"
        )
        .join(per_tenant, "tenant_id", "left")
        .fillna(0)
    )
