"""Daily and weekly active user metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import event_date, truncate_to_week
from tallyhouse.functions.ratios import percentage, rounded_ratio
from tallyhouse.operators.joins import with_tenant_name
from tallyhouse.sources.tables import TENANT_DAY_KEY, USER_KEY

# Trailing window lengths, in days, for the active user counts in the stickiness report.
_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def daily_visits(events: DataFrame) -> DataFrame:
    """Return one row for each user and UTC day with events."""
    return events.select(*USER_KEY, event_date()).distinct()


def count_active_users_from_visits(
    visits: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Compute ``dau`` from :func:`daily_visits` rows, which are already deduplicated."""
    return visits.groupBy(*TENANT_DAY_KEY, *extra_group_cols).agg(
        F.count("user_id").alias("dau")
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Return the exact distinct user count, ``dau``, for each tenant and UTC day with events."""
    return count_active_users_from_visits(daily_visits(events))


def build_dau_report(daily: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add tenant names to live or stored DAU counts and sort by date, descending."""
    return with_tenant_name(daily, tenants).orderBy(F.desc("event_date"), "tenant_id")


def with_rolling_average(daily: DataFrame, window_size: int = 7) -> DataFrame:
    """Add the mean ``dau`` over each tenant's last ``window_size`` days, skipping inactive days."""
    window = (
        Window.partitionBy("tenant_id")
        .orderBy("event_date")
        .rowsBetween(1 - window_size, 0)
    )
    mean = rounded_ratio(F.sum("dau").over(window), F.count("dau").over(window), 1)
    return daily.withColumn(
        f"dau_{window_size}day_avg", mean.cast("decimal(20,1)")
    ).orderBy("tenant_id", F.desc("event_date"))


def stickiness(events: DataFrame) -> DataFrame:
    """Compute exact DAU, trailing 7-day WAU, trailing 30-day MAU and the DAU/MAU percentage.

    A visit counts toward a trailing window until it ages out or the user visits again. Each visit
    therefore emits a +1 delta and a later -1 delta, and the counts are running sums. This avoids
    exploding each visit into the 30 days it affects.
    """
    visits = events.select(*USER_KEY, event_date()).distinct()
    next_visit = F.lead("event_date").over(
        Window.partitionBy(*USER_KEY).orderBy("event_date")
    )
    interval_days = F.least(
        F.datediff(next_visit, "event_date"), F.lit(max(_WINDOW_DAYS.values()))
    )
    interval_counts = (
        visits.withColumn("days_held", interval_days)
        .groupBy(*TENANT_DAY_KEY, "days_held")
        .count()
    )

    def build_delta(metric: str, offset_days: Column, user_delta: Column) -> Column:
        day = F.date_add("event_date", offset_days)
        return F.struct(
            F.lit(metric).alias("span"),
            day.alias("event_date"),
            user_delta.alias("users"),
        )

    deltas = [
        build_delta(metric, F.lit(0), F.col("count")) for metric in _WINDOW_DAYS
    ] + [
        build_delta(metric, F.least("days_held", F.lit(days)), -F.col("count"))
        for metric, days in _WINDOW_DAYS.items()
    ]
    running_window = Window.partitionBy("tenant_id").orderBy("event_date")
    return (
        interval_counts.select("tenant_id", F.inline(F.array(*deltas)))
        .groupBy(*TENANT_DAY_KEY)
        .agg(
            *(
                F.sum(F.when(F.col("span") == metric, F.col("users"))).alias(metric)
                for metric in _WINDOW_DAYS
            )
        )
        .select(
            *TENANT_DAY_KEY,
            *(
                F.sum(metric).over(running_window).alias(metric)
                for metric in _WINDOW_DAYS
            ),
        )
        .where(F.col("dau") > 0)
        .withColumn("stickiness_pct", percentage(F.col("dau"), F.col("mau"), 2))
    )


def growth_accounting(events: DataFrame) -> DataFrame:
    """Count new, retained, returned and lost users for each tenant and week.

    Lost users are the previous week's active users minus those retained. Weeks after the last
    week with any event are excluded.
    """
    week = F.col("week_start")
    previous_active_week = F.lag(week).over(Window.partitionBy(*USER_KEY).orderBy(week))
    weekly = (
        events.select(*USER_KEY, truncate_to_week("event_time").alias("week_start"))
        .distinct()
        .withColumn("days_away", F.datediff(week, previous_active_week))
        .groupBy("tenant_id", week)
        .agg(
            F.count_if(F.col("days_away").isNull()).alias("new_users"),
            F.count_if(F.col("days_away") == 7).alias("retained_users"),
            F.count_if(F.col("days_away") > 7).alias("returned_users"),
        )
    )
    count_cols = ["new_users", "retained_users", "returned_users"]
    is_same_week = F.col("days_later") == 0
    churn_delta = F.when(is_same_week, -F.col("retained_users")).otherwise(
        sum(map(F.col, count_cols))
    )
    last_week = events.agg(truncate_to_week(F.max("event_time"))).scalar()
    return (
        weekly.withColumn("days_later", F.explode(F.lit([0, 7])))
        .groupBy("tenant_id", F.date_add(week, "days_later").alias("week_start"))
        .agg(
            *(
                F.sum(F.when(is_same_week, F.col(name)).otherwise(0)).alias(name)
                for name in count_cols
            ),
            F.sum(churn_delta).alias("lost_users"),
        )
        .where(week <= last_week)
    )
