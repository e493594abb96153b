"""Named queries for data quality audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import integrity
from tallyhouse.jobs.rollups import refresh
from tallyhouse.operators import history, quality, users
from tallyhouse.sources.dataset import open_tables, create_working_copy
from tallyhouse.sources.tables import (
    ARCHIVE,
    CALLS,
    CORE_TABLES,
    EVENTS,
    TENANT_CHANGES,
    TENANTS,
    USER_IMPORTS,
    USERS,
)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Report the constraint violations that would exist if pending input were loaded unvalidated."""
    tables = open_tables(spark, folder)
    pending = {
        TENANTS: tables.read(TENANT_CHANGES).where(F.col("change_kind") == "insert"),
        USERS: tables.read(USER_IMPORTS),
        EVENTS: tables.read(CALLS),
    }
    combined = {table: tables.read(table) for table in CORE_TABLES}
    for table, df in pending.items():
        combined[table] = combined[table].unionByName(df, allowMissingColumns=True)
    return quality.check_constraints(combined)


def verify_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Run integrity checks on a working copy of the tables with freshly built rollups."""
    warehouse = create_working_copy(
        open_tables(spark, folder), [TENANTS, USERS, EVENTS, ARCHIVE]
    )
    refresh(warehouse)
    return integrity.verify_integrity(warehouse).report(spark)


def audit_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Find users with no tenant, no profile, or first/last seen times that do not cover their events."""
    tables = open_tables(spark, folder)
    events = history.union_with_archive(tables.read(EVENTS), tables.read(ARCHIVE))
    return users.audit_user_activity(tables.read(TENANTS), tables.read(USERS), events)


def audit_replayed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find event ids that were missed by deduplication and are stored with multiple timestamps."""
    tables = open_tables(spark, folder)
    return history.find_replayed_events(
        history.get_deduplicated_history(tables.read(EVENTS), tables.read(ARCHIVE))
    )
