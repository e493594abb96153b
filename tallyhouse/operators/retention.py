"""Cohort retention and revenue, with users grouped by when they were first seen."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    event_date,
    truncate_to_month,
    calendar_months_between,
    truncate_to_week,
)
from tallyhouse.functions.ratios import percentage
from tallyhouse.operators.activity import daily_visits
from tallyhouse.operators.joins import with_tenant_name
from tallyhouse.operators.revenue import purchases
from tallyhouse.policy import RETENTION_DAY_OFFSETS
from tallyhouse.sources.tables import USER_KEY

WEEKLY_COHORT_KEY = ("tenant_id", "cohort_week")
MONTHLY_COHORT_KEY = ("tenant_id", "cohort_month")


def cohort_retention(
    users: DataFrame, events: DataFrame, days: Sequence[int] = RETENTION_DAY_OFFSETS
) -> DataFrame:
    """Compute each weekly cohort's size and day-N retention for each N in ``days``.

    A user is retained on day N if they have an event exactly N days after they were first seen,
    regardless of activity on earlier days.
    """
    return retention_from_visits(users, daily_visits(events), days)


def retention_from_visits(
    users: DataFrame, visits: DataFrame, days: Sequence[int] = RETENTION_DAY_OFFSETS
) -> DataFrame:
    """Compute :func:`cohort_retention` from ``visits``, with one row per user and active day."""
    visits = visits.withColumn("retained", F.lit(True))
    size = F.col("cohort_size")
    return _count_retained_users(users, visits, days, ["retained"]).withColumns(
        {
            f"day{day}_ret_pct": percentage(F.col(f"retained_day{day}"), size, 2)
            for day in days
        }
    )


def weekly_retention(
    users: DataFrame,
    events: DataFrame,
    tenants: DataFrame,
    days: Sequence[int] = RETENTION_DAY_OFFSETS,
) -> DataFrame:
    """Return the :func:`cohort_retention` counts with tenant names, newest cohort first."""
    counts = cohort_retention(users, events, days).select(
        *WEEKLY_COHORT_KEY,
        "cohort_size",
        *(F.col(f"retained_day{day}").alias(f"ret{day}") for day in days),
    )
    return with_tenant_name(counts, tenants).orderBy(F.desc("cohort_week"), "tenant_id")


def retention_with_archive(
    users: DataFrame,
    hot: DataFrame,
    archive: DataFrame,
    days: Sequence[int] = RETENTION_DAY_OFFSETS,
) -> DataFrame:
    """Compare full-history retention to hot-only retention, which drops as events are archived."""

    def select_visits(events: DataFrame, is_hot: bool) -> DataFrame:
        return events.select(*USER_KEY, event_date(), F.lit(is_hot).alias("hot"))

    visits = (
        select_visits(hot, True)
        .unionByName(select_visits(archive, False))
        .groupBy(*USER_KEY, "event_date")
        .agg(F.bool_or("hot").alias("hot"))
        .withColumn("retained", F.lit(True))
    )
    return _count_retained_users(users, visits, days, ["retained", "hot"])


def retention_matrix(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each weekly cohort's active users and retention rate by week offset, from week 0."""
    members = _get_cohort_members(
        users, truncate_to_week("first_seen_at").alias("cohort_week")
    )
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        events.select(*USER_KEY, truncate_to_week("event_time").alias("week"))
        .distinct()
        .join(members, list(USER_KEY))
        .where(F.col("week") >= F.col("cohort_week"))
        .groupBy(*WEEKLY_COHORT_KEY, offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
        .join(
            _count_cohort_members(members, WEEKLY_COHORT_KEY), list(WEEKLY_COHORT_KEY)
        )
        .select(*WEEKLY_COHORT_KEY, "week_offset", "cohort_size", "active_users")
        .withColumn(
            "retention_pct", percentage(F.col("active_users"), F.col("cohort_size"), 2)
        )
    )


def cohort_revenue(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute monthly revenue, cumulative revenue and lifetime value per user by monthly cohort."""
    members = _get_cohort_members(
        users, truncate_to_month("first_seen_at").alias("cohort_month")
    )
    cumulative_window = Window.partitionBy(*MONTHLY_COHORT_KEY).orderBy("month_offset")
    return (
        purchases(events)
        .groupBy(*USER_KEY, truncate_to_month("event_time").alias("month"))
        .agg(F.sum("amount").alias("spend"))
        .where(F.col("spend").isNotNull())
        .join(members, list(USER_KEY))
        .where(F.col("month") >= F.col("cohort_month"))
        .groupBy(
            *MONTHLY_COHORT_KEY,
            calendar_months_between("cohort_month", "month").alias("month_offset"),
        )
        .agg(F.sum("spend").alias("revenue"))
        .join(
            _count_cohort_members(members, MONTHLY_COHORT_KEY), list(MONTHLY_COHORT_KEY)
        )
        .select(*MONTHLY_COHORT_KEY, "month_offset", "cohort_size", "revenue")
        .withColumn("cumulative_revenue", F.sum("revenue").over(cumulative_window))
        .withColumn(
            "value_per_user",
            F.col("cumulative_revenue").cast("double") / F.col("cohort_size"),
        )
    )


def _get_cohort_members(users: DataFrame, cohort: Column) -> DataFrame:
    seen_users = users.where(F.col("first_seen_at").isNotNull())
    return seen_users.select(*USER_KEY, "first_seen_at", cohort)


def _count_cohort_members(members: DataFrame, cohort_key: Sequence[str]) -> DataFrame:
    return members.groupBy(*cohort_key).agg(F.count("*").alias("cohort_size"))


def _count_retained_users(
    users: DataFrame, visits: DataFrame, days: Sequence[int], flag_cols: Sequence[str]
) -> DataFrame:
    """Count the cohort members whose day-n visit has each flag set, as ``<flag>_day<n>``.

    Members are exploded to one row per day offset, so one join and one scan cover all offsets.
    """
    day = F.col("day")
    return (
        _get_cohort_members(
            users, truncate_to_week("first_seen_at").alias("cohort_week")
        )
        .withColumn("day", F.explode(F.lit(list(days))))
        .withColumn("event_date", F.date_add(F.to_date("first_seen_at"), day))
        .join(visits, [*USER_KEY, "event_date"], "left")
        .groupBy(*WEEKLY_COHORT_KEY)
        .agg(
            F.count_if(day == days[0]).alias("cohort_size"),
            *(
                F.count_if((day == offset) & F.col(flag)).alias(f"{flag}_day{offset}")
                for flag in flag_cols
                for offset in days
            ),
        )
    )
