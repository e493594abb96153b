"""Restore a single tenant's export into a standalone warehouse."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import IntegrityError, MissingTableError, WriteConflictError
from tallyhouse.jobs.export import find_export, read_export
from tallyhouse.jobs.integrity import verify_integrity
from tallyhouse.jobs.rollups import refresh
from tallyhouse.operators.defaults import apply_defaults
from tallyhouse.operators.scope import Caller
from tallyhouse.sources.dataset import Tables
from tallyhouse.sources.tables import EVENTS, TENANTS, USER_KEY, USERS
from tallyhouse.sources.warehouse import Warehouse

_RESTORED_FROM_KEY = "restore_tenant.export"


def restore_tenant(
    tenant_id: str, export_path: str, live_tables: Tables, target_path: str
) -> Warehouse:
    """Restore a tenant's export into a new warehouse, build its rollups and verify its integrity.

    Only the tenant record comes from ``live_tables``. Events are restored without validation,
    regardless of age, and a profile is created for each of their users. Rerunning resumes an
    interrupted restore.
    """
    caller = Caller(tenant_id)
    export_path = find_export(live_tables.spark, export_path)
    warehouse = Warehouse(live_tables.spark, target_path)
    if warehouse.is_new:
        tenant_record = caller.visible(live_tables.read(TENANTS))
        if tenant_record.isEmpty():
            raise MissingTableError(f"there is no tenant {caller.tenant_id}")
        try:
            events = caller.writable(read_export(live_tables.spark, export_path))
            warehouse.commit(
                replace={
                    TENANTS: tenant_record,
                    USERS: _extract_profiles(events),
                    EVENTS: events,
                },
                marks={_RESTORED_FROM_KEY: export_path},
            )
        except (Py4JJavaError, PySparkException) as exc:
            raise IntegrityError(f"{export_path} could not be read and copied") from exc
    elif warehouse.mark(_RESTORED_FROM_KEY) != export_path:
        raise WriteConflictError(
            f"{target_path} already holds a warehouse; restore into a new folder"
        )
    refresh(warehouse)
    verify_integrity(warehouse).require_pass()
    return warehouse


def _extract_profiles(events: DataFrame) -> DataFrame:
    """Return one profile per user. A user's exported events all have the same profile fields."""
    profile_columns = [
        "email",
        "display_name",
        F.col("user_metadata").alias("metadata"),
    ]
    users = events.groupBy(*USER_KEY, *profile_columns).agg(
        F.min("event_time").alias("first_seen_at"),
        F.max("event_time").alias("last_seen_at"),
        F.min("ingested_at").alias("arrived_at"),
    )
    return apply_defaults(users, USERS, F.col("arrived_at"))
