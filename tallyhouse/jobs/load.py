"""Load files directly into a warehouse, without deduplication."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import WriteConflictError
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.jobs.ingest import set_aside
from tallyhouse.jobs.rollups import refresh
from tallyhouse.operators.profiles import (
    validate_imports,
    merge_profiles,
    sync_user_activity,
)
from tallyhouse.operators.scope import ADMINISTRATOR, Caller
from tallyhouse.operators.validation import validate_events
from tallyhouse.sources.dataset import Tables
from tallyhouse.sources.tables import (
    DAILY_ACTIVE_USERS,
    EVENTS,
    REJECTED_EVENTS,
    REJECTED_IMPORTS,
    REVENUE_SUMMARY,
    TENANTS,
    USERS,
)
from tallyhouse.sources.warehouse import Warehouse

_LOADED_FROM_KEY = "bulk_load.source"


def write_events(
    warehouse: Warehouse, events: DataFrame, caller: Caller | None = None
) -> None:
    """Append ``events`` to their monthly partitions without validation.

    If ``caller`` is given, the entire write is rejected when any row belongs to another tenant.
    """
    warehouse.commit(append={EVENTS: caller.writable(events) if caller else events})


def bulk_load(warehouse: Warehouse, source: Tables, as_of: datetime) -> None:
    """Load the tenants, users and events from ``source`` into an empty warehouse.

    Events are validated against ``as_of``, and invalid ones are quarantined. First and last seen
    times are derived only from the stored events. A rerun skips tables that are already committed.
    """
    tenants = source.read(TENANTS)
    source_id = ",".join(sorted(tenants.inputFiles()))
    if warehouse.is_new:
        validated_df = validate_events(
            source.read(EVENTS), tenants, timestamp_literal(as_of)
        )
        is_valid = F.col("reject_reason").isNull()
        null_timestamp = F.lit(None).cast("timestamp")
        users = sync_user_activity(
            source.read(USERS).withColumns(
                {"first_seen_at": null_timestamp, "last_seen_at": null_timestamp}
            ),
            validated_df.where(is_valid).withColumn(
                "ingested_at", timestamp_literal(as_of)
            ),
        )
        warehouse.commit(
            replace={
                TENANTS: tenants,
                USERS: users,
                EVENTS: validated_df.where(is_valid),
                REJECTED_EVENTS: validated_df.where(~is_valid),
            },
            marks={_LOADED_FROM_KEY: source_id},
        )
    elif warehouse.mark(_LOADED_FROM_KEY) != source_id:
        raise WriteConflictError(f"{warehouse.root.location} already holds other data")
    refresh(warehouse, [DAILY_ACTIVE_USERS, REVENUE_SUMMARY])


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Summarize the rows a bulk load stored and rejected for every tenant id in the data."""
    user_stats = (
        warehouse.read(USERS)
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("users_stored"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
    tables_by_metric = {
        "events_stored": EVENTS,
        "events_rejected": REJECTED_EVENTS,
        "active_days": DAILY_ACTIVE_USERS,
    }
    report = (
        warehouse.read(TENANTS)
        .select("tenant_id")
        .join(user_stats, "tenant_id", "full")
    )
    for metric, table in tables_by_metric.items():
        counts = (
            warehouse.read(table).groupBy("tenant_id").agg(F.count("*").alias(metric))
        )
        report = report.join(counts, "tenant_id", "full")
    columns = [
        "tenant_id",
        "users_stored",
        *tables_by_metric,
        "first_seen_at",
        "last_seen_at",
    ]
    return report.select(*columns).fillna(0)


def import_profiles(
    warehouse: Warehouse,
    imports: DataFrame,
    as_of: datetime,
    caller: Caller = ADMINISTRATOR,
) -> None:
    """Merge imported profiles into the users table and quarantine invalid or unauthorized rows."""
    validated_df = caller.refuse_foreign(
        validate_imports(imports, warehouse.read(TENANTS))
    )
    is_valid = F.col("reject_reason").isNull()
    warehouse.commit(
        replace={
            USERS: merge_profiles(
                warehouse.read(USERS), validated_df.where(is_valid), as_of
            )
        },
        append=set_aside(warehouse, REJECTED_IMPORTS, validated_df.where(~is_valid)),
    )
