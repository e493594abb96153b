"""Named queries for tenant management, isolation, export and erasure."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import export
from tallyhouse.jobs import tenants as jobs
from tallyhouse.operators import scope, tenants, users
from tallyhouse.operators.quality import table_sizes
from tallyhouse.plans import AS_OF, TENANT_ID
from tallyhouse.sources.dataset import open_tables, create_working_copy
from tallyhouse.sources.frames import union_all
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import (
    CALLS,
    CORE_TABLES,
    EVENTS,
    TENANT_CHANGES,
    TENANTS,
    USER_IMPORTS,
    USERS,
    Table,
)


def register_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Apply pending tenant registrations and return the resulting tenants table."""
    tables = open_tables(spark, folder)
    warehouse = create_working_copy(tables, [TENANTS])
    jobs.register_tenants(warehouse, tables.read(TENANT_CHANGES))
    return warehouse.read(TENANTS)


def update_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Apply pending tenant updates and return the resulting tenants table."""
    tables = open_tables(spark, folder)
    warehouse = create_working_copy(tables, [TENANTS])
    jobs.update_tenants(warehouse, tables.read(TENANT_CHANGES))
    return warehouse.read(TENANTS)


def delete_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Apply pending deletions; report whether each tenant exists and its user and event counts."""
    tables = open_tables(spark, folder)
    warehouse = create_working_copy(tables, [TENANTS, USERS, EVENTS])

    def read_ids(table: Table, label: str) -> DataFrame:
        return warehouse.read(table).select("tenant_id", F.lit(label).alias("label"))

    ids_before = [read_ids(TENANTS, "before"), read_ids(USERS, "before")]
    jobs.delete_tenants(warehouse, tables.read(TENANT_CHANGES))
    ids_after = [
        read_ids(TENANTS, "tenant"),
        read_ids(USERS, "user"),
        read_ids(EVENTS, "event"),
    ]
    label = F.col("label")
    return (
        union_all(ids_before + ids_after)
        .groupBy("tenant_id")
        .agg(
            F.bool_or(label == "tenant").alias("tenant_exists"),
            F.count_if(label == "user").alias("user_count"),
            F.count_if(label == "event").alias("event_count"),
        )
    )


def scoped_tenant_upkeep(
    spark: SparkSession,
    folder: str,
    tenant_id: str = TENANT_ID,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Submit all pending profile imports and tenant changes as one tenant; return each outcome."""
    tables = open_tables(spark, folder)
    caller = scope.Caller(tenant_id)
    imports = tables.read(USER_IMPORTS)
    changes = tables.read(TENANT_CHANGES)
    warehouse = create_working_copy(tables, [TENANTS, USERS])
    return jobs.apply_admin_requests(warehouse, imports, changes, caller, as_of).drop(
        "reject_reason"
    )


def tenant_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each tenant's state history from pending changes, with the call count per state."""
    tables = open_tables(spark, folder)
    states, _ = tenants.tenant_history(
        tables.read(TENANTS), tables.read(TENANT_CHANGES)
    )
    return tenants.with_call_counts(ScratchDir(spark).keep(states), tables.read(CALLS))


def erase_tenant_data(spark: SparkSession, folder: str) -> DataFrame:
    """Erase all data for deleted tenants; return removed and remaining row counts per table."""
    tables = open_tables(spark, folder)
    warehouse = create_working_copy(tables, copied=CORE_TABLES)
    erasure_result = jobs.erase_tenants(warehouse, tables.read(TENANT_CHANGES))
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(removed_count).cast("bigint").alias("rows_removed"),
            F.count("*").alias("rows_kept"),
        )
        for table, removed_count in erasure_result.rows_removed.items()
    )


def tenant_scope(
    spark: SparkSession, folder: str, tenant_id: str = TENANT_ID
) -> DataFrame:
    """Compare the table sizes visible to one tenant with those visible to an administrator."""
    tables = open_tables(spark, folder)
    table_dfs = {table: tables.read(table) for table in CORE_TABLES}
    callers_by_role = {
        "tenant": scope.Caller(tenant_id),
        "admin": scope.Caller(is_admin=True),
    }
    return union_all(
        table_sizes(
            {table: caller.visible(df) for table, df in table_dfs.items()}
        ).select(F.lit(role).alias("reader"), "*")
        for role, caller in callers_by_role.items()
    )


def tenant_write_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return calls that attempt to write an event for a tenant other than the caller's."""
    return scope.write_violations(open_tables(spark, folder).read(CALLS))


def tenant_overview(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a dashboard row per tenant: profiles, plus the last 30 days' activity and revenue."""
    tables = open_tables(spark, folder)
    return users.tenant_overview(*map(tables.read, [TENANTS, USERS, EVENTS]), as_of)


def export_tenant_data(
    spark: SparkSession, folder: str, tenant_id: str = TENANT_ID
) -> DataFrame:
    """Export one tenant's hot events enriched with profile fields, and read the export back."""
    export_path = ScratchDir(spark).new_path("export")
    export_result = export.export_tenant(
        open_tables(spark, folder), tenant_id, export_path
    )
    return export.read_export(spark, export_result.location)


def export_all_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Export every tenant's full history and summarize the exported data per tenant."""
    tables = open_tables(spark, folder)
    export_result = export.export_all_tenants(
        tables, ScratchDir(spark).new_path("exports")
    )
    summary = (
        export.read_export(spark, export_result.location)
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_if(F.col("user_metadata").isNull()).alias("events_without_profile"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return (
        tables.read(TENANTS)
        .select("tenant_id")
        .join(summary, "tenant_id", "left")
        .fillna(0)
    )
