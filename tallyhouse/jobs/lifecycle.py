"""Data retention: archive or drop expired monthly partitions and purge the dedup log."""

from collections.abc import Collection
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import IntegrityError, MissingTableError
from tallyhouse.functions.dates import as_utc, timestamp_literal, month_start
from tallyhouse.operators.dedup import is_expired
from tallyhouse.operators.months import (
    parse_partition_month,
    partition_name,
    with_retention_status,
)
from tallyhouse.policy import DEDUP_HOURS, RETAIN_MONTHS
from tallyhouse.sources.frames import create_small_dataframe
from tallyhouse.sources.tables import ARCHIVE, DEDUP_LOG, EVENT_KEY, EVENTS
from tallyhouse.sources.warehouse import TableRows, Warehouse

# Values of the ``action`` column in lifecycle reports.
ARCHIVED = "ARCHIVED AND DROPPED"
DROPPED = "DROPPED"
COMPLETED = "COMPLETED"
DRY_RUN = "DRY RUN"


class ArchivedMonth(NamedTuple):
    """A month's hot row count before archiving, and how many of those rows were new to the archive."""

    partition_name: str
    rows_archived: int
    rows_copied: int
    action: str


def lifecycle_status(
    warehouse: Warehouse, as_of: datetime, retain_months: int = RETAIN_MONTHS
) -> DataFrame:
    """Return each hot partition's row count, size on disk, age and retention status, oldest first."""
    partition_stats = [
        (
            partition_name(month),
            month,
            row_count,
            _get_month_size_bytes(warehouse, month),
        )
        for month, row_count in _count_rows_by_month(warehouse, F.lit(True)).items()
    ]
    stats_df = create_small_dataframe(
        warehouse.spark,
        partition_stats,
        "partition_name string, partition_month date, estimated_rows bigint, size_bytes bigint",
    )
    return with_retention_status(stats_df, as_of, retain_months)


def drop_old_partitions(
    warehouse: Warehouse,
    as_of: datetime,
    retain_months: int = RETAIN_MONTHS,
    dry_run: bool = False,
) -> DataFrame:
    """Drop expired partitions without archiving them, and return one report row for each."""
    expired_months = _find_expired_months(warehouse, as_of, retain_months)
    if expired_months and not dry_run:
        _drop_partitions(warehouse, expired_months)
    action = DRY_RUN if dry_run else DROPPED
    return create_small_dataframe(
        warehouse.spark,
        [
            (partition_name(month), row_count, action)
            for month, row_count in expired_months.items()
        ],
        "dropped_partition string, rows_dropped bigint, action string",
    )


def archive_partition(
    warehouse: Warehouse, name: str, as_of: datetime, dry_run: bool = False
) -> ArchivedMonth:
    """Move the partition ``name`` to the archive, or resume an interrupted move."""
    month = parse_partition_month(name)
    row_counts = _count_rows_by_month(warehouse, F.col("event_month") == month)
    if not row_counts:
        raise MissingTableError(f"{name} has no events in hot storage")
    if dry_run:
        return ArchivedMonth(
            name,
            row_counts[month],
            _find_unarchived_events(warehouse, row_counts).count(),
            DRY_RUN,
        )
    previous_version = warehouse.version
    _archive_partitions(warehouse, row_counts, as_of)
    rows_copied = warehouse.read_added(ARCHIVE, previous_version).count()
    return ArchivedMonth(name, row_counts[month], rows_copied, ARCHIVED)


def purge_dedup_log(
    warehouse: Warehouse,
    as_of: datetime,
    retain_hours: int = DEDUP_HOURS,
    dry_run: bool = False,
) -> int:
    """Delete the ids accepted more than ``retain_hours`` before ``as_of``, and return their count.

    Earlier daily partitions are dropped and later ones are not read, so only the cutoff day's
    partition is rewritten.
    """
    folders = warehouse.version.of(DEDUP_LOG)
    if warehouse.is_divided(DEDUP_LOG):
        cutoff_day = str((as_utc(as_of) - timedelta(hours=retain_hours)).date())
        days = [day for day in warehouse.partitions(DEDUP_LOG) if day <= cutoff_day]
        folders = warehouse.folders_of(DEDUP_LOG, days)
    dedup_log = warehouse.read(DEDUP_LOG, folders)
    expired_count = dedup_log.where(is_expired(as_of, retain_hours)).count()
    if expired_count and not dry_run:
        # Replace only the folders that were read, so a running stream can keep appending new ones.
        warehouse.commit(
            drop={DEDUP_LOG: folders},
            append={DEDUP_LOG: dedup_log.where(~is_expired(as_of, retain_hours))},
        )
    return expired_count


def run_lifecycle(
    warehouse: Warehouse,
    as_of: datetime,
    retain_months: int = RETAIN_MONTHS,
    archive: bool = True,
    dry_run: bool = False,
) -> DataFrame:
    """Archive or drop expired partitions, purge the dedup log and report each step. Runs monthly.

    The ``create_partitions`` step is a no-op because partitions are created on first write.
    """
    expired_months = _find_expired_months(warehouse, as_of, retain_months)
    if expired_months and not dry_run:
        if archive:
            _archive_partitions(warehouse, expired_months, as_of)
        else:
            _drop_partitions(warehouse, expired_months)
    purged_count = purge_dedup_log(warehouse, as_of, dry_run=dry_run)

    steps = [
        ("create_partitions", None, None, COMPLETED),
        *(
            (
                "lifecycle_partition",
                partition_name(month),
                row_count,
                ARCHIVED if archive else DROPPED,
            )
            for month, row_count in expired_months.items()
        ),
        ("purge_dedup", DEDUP_LOG.name, purged_count, f"Purged {DEDUP_HOURS}h"),
    ]
    report = create_small_dataframe(
        warehouse.spark,
        [(step_no, *step) for step_no, step in enumerate(steps, start=1)],
        "step_no bigint, step string, partition_name string, rows_affected bigint, action string",
    )
    return report.withColumn("action", F.lit(DRY_RUN)) if dry_run else report


def _find_expired_months(
    warehouse: Warehouse, as_of: datetime, retain_months: int
) -> dict[date, int]:
    if retain_months < 0:
        raise ValueError("retain_months must not be negative")
    return _count_rows_by_month(
        warehouse, F.col("event_month") < month_start(as_of, retain_months)
    )


def _count_rows_by_month(warehouse: Warehouse, condition: Column) -> dict[date, int]:
    """Count the hot rows matching ``condition`` per month, oldest month first."""
    counts = warehouse.scan(EVENTS).where(condition).groupBy("event_month").count()
    return dict(sorted(counts.collect()))


def _get_month_size_bytes(warehouse: Warehouse, month: date) -> int:
    return sum(map(warehouse.size, warehouse.folders_of(EVENTS, [month])))


def _find_unarchived_events(
    warehouse: Warehouse, months: Collection[date]
) -> DataFrame:
    month_filter = F.col("event_month").isin(*months)
    archived_df = warehouse.scan(ARCHIVE).where(month_filter)
    return (
        warehouse.scan(EVENTS)
        .where(month_filter)
        .join(archived_df, list(EVENT_KEY), "left_anti")
    )


def _archive_partitions(
    warehouse: Warehouse, months: Collection[date], as_of: datetime
) -> None:
    """Copy unarchived events to the archive, verify the written files, then drop the hot partitions."""
    unarchived_df = _find_unarchived_events(warehouse, months)

    def verify_all_archived(written: TableRows) -> None:
        if not unarchived_df.join(
            written[ARCHIVE], list(EVENT_KEY), "left_anti"
        ).isEmpty():
            raise IntegrityError(
                "the archive lacks some events, so their months stay hot"
            )

    warehouse.commit(
        append={
            ARCHIVE: unarchived_df.withColumn("archived_at", timestamp_literal(as_of))
        },
        drop={EVENTS: warehouse.folders_of(EVENTS, months)},
        check=verify_all_archived,
    )
    warehouse.reclaim()


def _drop_partitions(warehouse: Warehouse, months: Collection[date]) -> None:
    warehouse.commit(drop={EVENTS: warehouse.folders_of(EVENTS, months)})
    warehouse.reclaim()
