"""Named queries for cohort retention and revenue."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import history, retention
from tallyhouse.sources.dataset import open_tables
from tallyhouse.sources.tables import ARCHIVE, EVENTS, TENANTS, USERS


def mv_weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return day-1 and day-7 retention counts and percentages per weekly cohort."""
    tables = open_tables(spark, folder)
    return retention.cohort_retention(tables.read(USERS), tables.read(EVENTS))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return day-1 and day-7 retention per weekly cohort, with tenant names."""
    tables = open_tables(spark, folder)
    return retention.weekly_retention(
        tables.read(USERS), tables.read(EVENTS), tables.read(TENANTS)
    )


def retention_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compare day-1 and day-7 retention with and without archived events."""
    tables = open_tables(spark, folder)
    return retention.retention_with_archive(*map(tables.read, [USERS, EVENTS, ARCHIVE]))


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each weekly cohort's active users in every subsequent week, including the archive."""
    tables = open_tables(spark, folder)
    events = history.union_with_archive(tables.read(EVENTS), tables.read(ARCHIVE))
    return retention.retention_matrix(tables.read(USERS), events)


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly and cumulative revenue per monthly cohort, including the archive."""
    tables = open_tables(spark, folder)
    events = history.get_deduplicated_history(tables.read(EVENTS), tables.read(ARCHIVE))
    return retention.cohort_revenue(tables.read(USERS), events)
