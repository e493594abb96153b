"""Named queries for users and their profiles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.jobs.load import import_profiles
from tallyhouse.operators import identity, profiles, sketches, users
from tallyhouse.plans import AS_OF
from tallyhouse.sources.dataset import open_tables, create_working_copy
from tallyhouse.sources.tables import CALLS, EVENTS, TENANTS, USER_IMPORTS, USERS


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's top five users by event count, with the tenant name."""
    tables = open_tables(spark, folder)
    return users.top_users(tables.read(EVENTS), tables.read(TENANTS))


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely bots and shared accounts: users with at least 1% of their tenant's events."""
    return sketches.heavy_users(open_tables(spark, folder).read(EVENTS))


def lapsed_users(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return profiles with no events in the last 30 days."""
    tables = open_tables(spark, folder)
    return users.lapsed_users(*map(tables.read, [USERS, EVENTS, TENANTS]), as_of)


def cross_tenant_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return user IDs that have a profile in more than one tenant."""
    return users.cross_tenant_users(open_tables(spark, folder).read(USERS))


def first_event_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's earliest event in hot storage."""
    return users.first_event_per_user(open_tables(spark, folder).read(EVENTS))


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve identities by clustering profiles transitively linked by user ID or address."""
    return identity.identity_clusters(open_tables(spark, folder).read(USERS))


def sync_user_activity(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert users and their activity ranges from known tenants' calls; return the users table."""
    tables = open_tables(spark, folder)
    warehouse = create_working_copy(tables, [USERS])
    events = (
        tables.read(CALLS)
        .dropna(subset=["user_id", "event_time"])
        .join(tables.read(TENANTS), "tenant_id", "left_semi")
        .withColumn("ingested_at", timestamp_literal(as_of))
    )
    warehouse.commit(
        replace={USERS: profiles.sync_user_activity(warehouse.read(USERS), events)}
    )
    return warehouse.read(USERS)


def import_user_profiles(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge pending profile imports and return the resulting users table."""
    tables = open_tables(spark, folder)
    warehouse = create_working_copy(tables, [TENANTS, USERS])
    import_profiles(warehouse, tables.read(USER_IMPORTS), as_of)
    return warehouse.read(USERS)
