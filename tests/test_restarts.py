"""Test that rerunning a job after a crash before or after any commit produces the same tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from tallyhouse import Dataset, Warehouse
from tallyhouse.jobs import ingest, lifecycle, load, maintenance, tenants
from tallyhouse.sources.dataset import create_scratch_warehouse, create_working_copy
from tallyhouse.sources.tables import (
    ARCHIVE,
    BATCHES,
    CALLS,
    DEDUP_LOG,
    EVENTS,
    TENANT_CHANGES,
    TENANTS,
    USER_IMPORTS,
    USERS,
)
from tests.builders import NOW
from tests.support import read_warehouse_contents, get_selected_names

JOBS = {
    "bulk_load": lambda w, source: load.bulk_load(w, source, NOW),
    "batches": lambda w, source: ingest.ingest_batches(w, source.read(BATCHES)),
    "quarantine": lambda w, source: ingest.ingest_batches_with_quarantine(
        w, source.read(BATCHES)
    ),
    "calls": lambda w, source: ingest.ingest_calls(w, source.read(CALLS)),
    "profiles": lambda w, source: load.import_profiles(
        w, source.read(USER_IMPORTS), NOW
    ),
    "register": lambda w, source: tenants.register_tenants(
        w, source.read(TENANT_CHANGES)
    ),
    "update": lambda w, source: tenants.update_tenants(w, source.read(TENANT_CHANGES)),
    "delete": lambda w, source: tenants.delete_tenants(w, source.read(TENANT_CHANGES)),
    "erase": lambda w, source: tenants.erase_tenants(w, source.read(TENANT_CHANGES)),
    "drop": lambda w, _: lifecycle.drop_old_partitions(w, NOW),
    "lifecycle": lambda w, _: lifecycle.run_lifecycle(w, NOW),
    "maintenance": lambda w, _: maintenance.run_maintenance(w, NOW),
}


class SimulatedCrash(Exception):
    pass


def make_crashing_warehouse(
    warehouse: Warehouse, crash_after_commit: bool
) -> Warehouse:
    """Return a new Warehouse at the same location that simulates a crash on its first commit."""
    crashing_warehouse = Warehouse(warehouse.spark, warehouse.root.location)
    original_publish = crashing_warehouse.root.publish_text

    def simulate_crash(name: str, text: str) -> None:
        if crash_after_commit:
            original_publish(name, text)
        raise SimulatedCrash

    crashing_warehouse.root.publish_text = simulate_crash
    return crashing_warehouse


def check_restarts(name: str, source: Dataset) -> None:
    def create_warehouse() -> Warehouse:
        if name == "bulk_load":
            return create_scratch_warehouse(source.spark)
        return create_working_copy(
            source, [TENANTS, USERS, ARCHIVE, DEDUP_LOG], copied=[EVENTS]
        )

    baseline = create_warehouse()
    restarted = create_warehouse()
    JOBS[name](baseline, source)
    for _ in range(baseline.version.number - restarted.version.number):
        for crash_after_commit in (False, True):
            with suppress(SimulatedCrash):
                JOBS[name](
                    make_crashing_warehouse(restarted, crash_after_commit), source
                )
    JOBS[name](restarted.reload(), source)
    assert read_warehouse_contents(restarted) == read_warehouse_contents(baseline)


@pytest.fixture(scope="module")
def checks(request, spark, awkward):
    with ThreadPoolExecutor(4) as pool:
        source = Dataset(spark, awkward)
        yield {
            name: pool.submit(check_restarts, name, source)
            for name in get_selected_names(request)
        }


@pytest.mark.parametrize("name", JOBS)
def test_restarted_job_matches_uninterrupted_run(checks, name):
    checks[name].result()
