"""Run all scheduled maintenance jobs in order."""

from datetime import datetime

from tallyhouse.functions.dates import as_utc
from tallyhouse.jobs.ingest import sync_users
from tallyhouse.jobs.integrity import HealthReport, verify_integrity
from tallyhouse.jobs.lifecycle import run_lifecycle
from tallyhouse.jobs.rollups import refresh
from tallyhouse.policy import RETAIN_MONTHS
from tallyhouse.sources.warehouse import Warehouse

_REFRESHED_FOR_KEY = "maintenance.refreshed_for"


def run_maintenance(
    warehouse: Warehouse, as_of: datetime, retain_months: int = RETAIN_MONTHS
) -> HealthReport:
    """Refresh all rollups, archive expired partitions, purge the dedup log, then verify integrity.

    A restart with the same ``as_of`` skips the refresh: expired partitions may already have been
    archived, and refreshing again would remove their data from the rollups.
    """
    run_id = as_utc(as_of).isoformat()
    if warehouse.mark(_REFRESHED_FOR_KEY) != run_id:
        sync_users(warehouse)
        refresh(warehouse, marks={_REFRESHED_FOR_KEY: run_id})
    run_lifecycle(warehouse, as_of, retain_months)
    return verify_integrity(warehouse)
