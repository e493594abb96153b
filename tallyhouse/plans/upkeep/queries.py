"""Named queries for rollup refreshes, data retention, backup and restore."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.jobs import (
    backup,
    compaction,
    export,
    lifecycle,
    maintenance,
    rollups,
    tenant_restore,
)
from tallyhouse.operators import months
from tallyhouse.operators.quality import table_sizes
from tallyhouse.plans import AS_OF, TENANT_ID
from tallyhouse.sources.dataset import (
    open_tables,
    create_scratch_warehouse,
    create_working_copy,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.frames import create_small_dataframe
from tallyhouse.sources.parquet import COMPRESSION
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import (
    ARCHIVE,
    COHORT_RETENTION,
    CORE_TABLES,
    DAILY_ACTIVE_USERS,
    DAILY_ROLLUPS,
    DEDUP_LOG,
    EVENTS,
    ROLLUPS,
    TENANT_DAY_KEY,
    TENANTS,
    USER_KEY,
    USERS,
    WEEKLY_ROLLUPS,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse


def refresh_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly refresh and return the sizes of the three daily rollups."""
    warehouse = create_working_copy(open_tables(spark, folder), [EVENTS])
    rollups.refresh(warehouse, DAILY_ROLLUPS)
    return rollups.build_rollup_report(warehouse, DAILY_ROLLUPS)


def refresh_weekly_views(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly refresh and return the cohort retention rollup."""
    warehouse = create_working_copy(open_tables(spark, folder), [EVENTS, USERS])
    rollups.refresh(warehouse, WEEKLY_ROLLUPS)
    return warehouse.read(COHORT_RETENTION)


def refresh_all_views_full(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh of all four rollups and return their sizes."""
    warehouse = create_working_copy(open_tables(spark, folder), [EVENTS, USERS])
    rollups.refresh(warehouse)
    return rollups.build_rollup_report(warehouse)


def incremental_dau_refresh(
    spark: SparkSession,
    folder: str,
    refreshed_at: datetime = datetime(2026, 6, 8, 1, tzinfo=UTC),
) -> DataFrame:
    """Merge events ingested since ``refreshed_at`` into the DAU rollup; return the changed rows."""
    warehouse = create_working_copy(open_tables(spark, folder), [EVENTS])
    rollups.refresh(warehouse, [DAILY_ACTIVE_USERS], arrived_before=refreshed_at)
    old_dau = warehouse.read(DAILY_ACTIVE_USERS).withColumnRenamed("dau", "old_dau")
    rollups.merge_arrivals(warehouse, since=refreshed_at)
    new_dau = warehouse.read(DAILY_ACTIVE_USERS).withColumnRenamed("dau", "new_dau")
    comparison = old_dau.join(new_dau, list(TENANT_DAY_KEY), "right")
    return comparison.where(~F.col("new_dau").eqNullSafe(F.col("old_dau")))


def list_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """List the monthly event partitions in hot storage with their bounds and row counts."""
    return months.list_partitions(open_tables(spark, folder).scan(EVENTS))


def lifecycle_status(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each hot partition's row count, size in bytes, age and retention status."""
    warehouse = create_working_copy(open_tables(spark, folder), divided=[EVENTS])
    return lifecycle.lifecycle_status(warehouse, as_of)


def drop_old_partitions(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Drop expired partitions without archiving them, and report which were dropped."""
    warehouse = create_working_copy(open_tables(spark, folder), divided=[EVENTS])
    return lifecycle.drop_old_partitions(warehouse, as_of)


def archive_partition(
    spark: SparkSession,
    folder: str,
    name: str = "events_2025_03",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Archive one monthly partition; return the outcome and resulting row counts of both tables."""
    warehouse = create_working_copy(
        open_tables(spark, folder), [ARCHIVE], divided=[EVENTS]
    )
    result = lifecycle.archive_partition(warehouse, name, as_of)
    row_counts = [warehouse.read(table).count() for table in (ARCHIVE, EVENTS)]
    return create_small_dataframe(
        spark,
        [(name, result.rows_archived, result.rows_copied, *row_counts, result.action)],
        "partition_name string, rows_archived bigint, rows_copied bigint, "
        "archive_rows bigint, hot_rows bigint, action string",
    )


def purge_dedup_log(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Purge IDs accepted more than 48 hours ago and return the remaining dedup log."""
    warehouse = create_working_copy(open_tables(spark, folder), [DEDUP_LOG])
    lifecycle.purge_dedup_log(warehouse, as_of)
    return warehouse.read(DEDUP_LOG)


def run_lifecycle(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the monthly partition archival and dedup log purge, and report each step."""
    warehouse = create_working_copy(
        open_tables(spark, folder), [ARCHIVE, DEDUP_LOG], divided=[EVENTS]
    )
    return lifecycle.run_lifecycle(warehouse, as_of)


def run_maintenance(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run all scheduled jobs in order and return the size of every table and rollup."""
    linked_tables = [TENANTS, USERS, ARCHIVE, DEDUP_LOG]
    warehouse = create_working_copy(
        open_tables(spark, folder), linked_tables, divided=[EVENTS]
    )
    maintenance.run_maintenance(warehouse, as_of)
    return _get_table_sizes(warehouse, CORE_TABLES + ROLLUPS).drop("tenant_count")


def snapshot_tables(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Create and verify a snapshot, and return each table's row count and checksum."""
    return _create_snapshot(spark, folder, as_of).report()


def restore_snapshot(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Create and restore a snapshot, and return the size of every restored table and rollup."""
    snapshot = _create_snapshot(spark, folder, as_of)
    restored = backup.restore_snapshot(snapshot, ScratchDir(spark).new_path("restored"))
    return _get_table_sizes(restored, CORE_TABLES + ROLLUPS)


def restore_tenant(
    spark: SparkSession, folder: str, tenant_id: str = TENANT_ID
) -> DataFrame:
    """Export and restore one tenant, and return the restored profiles with their event counts."""
    tables = open_tables(spark, folder)
    scratch = ScratchDir(spark)
    export_result = export.export_tenant(tables, tenant_id, scratch.new_path("export"))
    target_path = scratch.new_path("restored")
    restored = tenant_restore.restore_tenant(
        tenant_id, export_result.location, tables, target_path
    )
    event_counts = (
        restored.read(EVENTS).groupBy(*USER_KEY).agg(F.count("*").alias("event_count"))
    )
    return restored.read(USERS).drop("created_at").join(event_counts, list(USER_KEY))


def compact_events(
    spark: SparkSession, folder: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the files from simulated daily loads; return data and file statistics per month."""
    warehouse = _simulate_daily_loads(open_tables(spark, folder).read(EVENTS))
    stats_before = compaction.get_event_file_stats(warehouse).toDF(
        "event_month", "files_before", "bytes_before"
    )
    compaction.compact_events(warehouse, target_bytes)
    aggregations = {
        "row_count": F.count("*"),
        "user_count": F.count_distinct(*USER_KEY),
        "arrival_days": F.count_distinct(F.to_date("ingested_at")),
        "properties_bytes": F.sum(F.octet_length("properties")),
    }
    return (
        warehouse.scan(EVENTS)
        .groupBy("event_month")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(stats_before, "event_month")
        .join(compaction.get_event_file_stats(warehouse), "event_month")
        .select(
            F.date_format("event_month", "'events_'yyyy_MM").alias("partition_name"),
            *aggregations,
            "files_before",
            F.col("files").alias("files_after"),
            "bytes_before",
        )
    )


def _simulate_daily_loads(events: DataFrame) -> Warehouse:
    """Create a working copy of ``events`` with the file layout of one load per ingestion date."""
    spark = events.sparkSession
    loads_dir = Folder(spark, ScratchDir(spark).new_path("loads"))
    partition_columns = {
        "event_month": truncate_to_month("event_time"),
        "load": F.to_date("ingested_at"),
    }
    rebalanced = events.withColumns(partition_columns).hint(
        "rebalance", *partition_columns
    )
    rebalanced.write.parquet(
        loads_dir.location, partitionBy=list(partition_columns), compression=COMPRESSION
    )
    warehouse = create_scratch_warehouse(spark)
    warehouse.commit(
        link={EVENTS: [loads_dir / name for name in loads_dir.glob("*=*/load=*")]}
    )
    return warehouse


def _create_snapshot(
    spark: SparkSession, folder: str, as_of: datetime
) -> backup.Snapshot:
    warehouse = create_working_copy(open_tables(spark, folder), CORE_TABLES)
    return backup.take_snapshot(warehouse, ScratchDir(spark).new_path("backups"), as_of)


def _get_table_sizes(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    return table_sizes({table: warehouse.read(table) for table in tables})
