"""Named queries for active user metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.rollups import dashboard, refresh
from tallyhouse.operators import activity, history, sketches
from tallyhouse.plans import AS_OF
from tallyhouse.sources.dataset import Tables, open_tables, create_working_copy
from tallyhouse.sources.tables import (
    ARCHIVE,
    DAILY_ACTIVE_USERS,
    DAILY_ROLLUPS,
    EVENTS,
    TENANTS,
    USER_SKETCHES,
    Table,
)

LAST_REFRESH = AS_OF.replace(hour=1)


def mv_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact active user counts per tenant and UTC day."""
    return activity.daily_active_users(open_tables(spark, folder).read(EVENTS))


def dau_live(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily active users with tenant names, computed from the current events table."""
    tables = open_tables(spark, folder)
    dau = activity.daily_active_users(tables.read(EVENTS))
    return activity.build_dau_report(dau, tables.read(TENANTS))


def dau_from_rollup(
    spark: SparkSession, folder: str, refreshed_at: datetime = LAST_REFRESH
) -> DataFrame:
    """Return daily active users with tenant names, read from the rollup as of its last refresh."""
    tables = open_tables(spark, folder)
    dau = _ensure_rollups(tables, [DAILY_ACTIVE_USERS], refreshed_at).read(
        DAILY_ACTIVE_USERS
    )
    return activity.build_dau_report(dau, tables.read(TENANTS))


def dau_rolling_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily active users with a rolling average over each tenant's last seven active days."""
    return activity.with_rolling_average(mv_daily_active_users(spark, folder))


def dashboard_from_rollups(
    spark: SparkSession, folder: str, refreshed_at: datetime = LAST_REFRESH
) -> DataFrame:
    """Return each tenant's daily events, DAU with its rolling average, and sales from the rollups."""
    return dashboard(
        _ensure_rollups(open_tables(spark, folder), DAILY_ROLLUPS, refreshed_at)
    )


def active_user_stickiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact active user counts over the last 1, 7 and 30 days, and DAU/MAU stickiness."""
    return activity.stickiness(open_tables(spark, folder).read(EVENTS))


def growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, resurrected and churned users per tenant and week, including the archive."""
    tables = open_tables(spark, folder)
    return activity.growth_accounting(
        history.union_with_archive(tables.read(EVENTS), tables.read(ARCHIVE))
    )


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users by merging stored daily sketches."""
    daily_sketches = _ensure_rollups(open_tables(spark, folder), [USER_SKETCHES]).read(
        USER_SKETCHES
    )
    return sketches.active_users_from_sketches(daily_sketches)


def _ensure_rollups(
    tables: Tables, rollups: Sequence[Table], as_of: datetime | None = None
) -> Tables:
    """Return ``tables`` if all ``rollups`` exist, else a working copy with them built up to ``as_of``."""
    if not all(map(tables.has, rollups)):
        tables = create_working_copy(tables, [EVENTS])
        refresh(tables, rollups, arrived_before=as_of)
    return tables
