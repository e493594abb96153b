"""Export tenant events, enriched with user profile fields, as Parquet.

Each export is a full, immutable snapshot in its own directory under the destination
(``export-000001`` and so on). It fully supersedes earlier exports, which are reported but not
deleted. A destination holds exports for a single owner.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingTableError, WriteConflictError
from tallyhouse.operators.history import union_with_archive, get_deduplicated_history
from tallyhouse.operators.joins import HotKeys, TenantPartitioner, get_sample_fraction
from tallyhouse.operators.scope import Caller
from tallyhouse.sources.dataset import Tables
from tallyhouse.sources.files import Folder
from tallyhouse.sources.parquet import write_table
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import (
    ARCHIVE,
    EVENT_KEY,
    EVENTS,
    TENANTS,
    USER_KEY,
    USERS,
    Partitioning,
    Table,
)

TENANT_EXPORT = Table(
    "tenant_export",
    {
        **EVENTS.columns,
        "email": "string",
        "display_name": "string",
        "user_metadata": "string",
    },
    key=EVENT_KEY,
)
EXPORTS_BY_TENANT = Table(
    "tenant_exports",
    TENANT_EXPORT.columns,
    key=EVENT_KEY,
    partitioning=Partitioning("tenant", "string", "tenant_id"),
)

_EXPORT_DIR_GLOB = "export-" + "[0-9]" * 6
# Records a destination's owner. Also written last in each export directory as a completion marker.
_OWNER = "_OWNER"

_log = logging.getLogger(__name__)


class Export(NamedTuple):
    """Locations of a new export and of the exports it supersedes, which are safe to delete."""

    location: str
    superseded: list[str]


def export_tenant(source: Tables, tenant_id: str, destination: str) -> Export:
    """Export one tenant's hot events to a new directory in ``destination``."""
    caller = Caller(tenant_id)
    events = caller.visible(source.read(EVENTS))
    users = caller.visible(source.read(USERS))
    export_df = _join_profiles(events, users, HotKeys.find(events, USER_KEY))
    return _publish_export(
        TENANT_EXPORT, export_df, destination, f"tenant {caller.tenant_id}"
    )


def export_all_tenants(source: Tables, destination: str) -> Export:
    """Export all hot and archived events to a new directory, partitioned by tenant.

    A single job writes all tenants, splitting large tenants across multiple tasks and files.
    Events are shuffled only once because the profile join runs in the same task as the write.
    """
    hot_events = source.read(EVENTS)
    archive = source.read(ARCHIVE)
    users = source.read(USERS)
    user_keys = (
        union_with_archive(hot_events, archive)
        .select(*USER_KEY)
        .unionByName(users.select(*USER_KEY))
    )
    with ScratchDir(source.spark) as scratch:
        # The sample only affects how rows are assigned to tasks.
        fraction = get_sample_fraction(source.spark)
        sample = scratch.keep(user_keys.sample(fraction, seed=0))
        hot_keys = HotKeys.find(sample, USER_KEY, fraction)
        partitioner = TenantPartitioner.plan(
            source.read(TENANTS), sample, fraction, scratch
        )
        export_df = _join_profiles(
            get_deduplicated_history(hot_events, archive), users, hot_keys, partitioner
        )
        return _publish_export(EXPORTS_BY_TENANT, export_df, destination, "all tenants")


def find_export(spark: SparkSession, location: str) -> str:
    """Return ``location`` if it is a complete export, or the latest complete export under it."""
    folder = Folder(spark, location)
    if completion_markers := folder.glob(f"{_EXPORT_DIR_GLOB}/{_OWNER}"):
        return folder / completion_markers[-1].removesuffix(f"/{_OWNER}")
    if not (folder.exists(_OWNER) and folder.glob("{*.parquet,tenant=*,_SUCCESS}")):
        raise MissingTableError(f"there is no complete export at {location}")
    return folder.location


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the export resolved by :func:`find_export`."""
    df = spark.read.schema(TENANT_EXPORT.schema).parquet(find_export(spark, location))
    return df.select(*TENANT_EXPORT.columns)


def _join_profiles(
    events: DataFrame,
    users: DataFrame,
    hot_keys: HotKeys,
    partitioner: TenantPartitioner | None = None,
) -> DataFrame:
    profiles = users.withColumnRenamed("metadata", "user_metadata")
    return hot_keys.join(
        events, profiles, "left", spread_by="event_id", tasks=partitioner
    )


def _publish_export(
    table: Table, df: DataFrame, destination: str, owner: str
) -> Export:
    folder = Folder(df.sparkSession, destination)
    if not folder.exists(_OWNER):
        if folder.glob("[!_.]*"):
            raise WriteConflictError(f"{destination} holds files that are no export")
        folder.publish_text(_OWNER, owner)
    if (existing_owner := folder.read_text(_OWNER)) != owner:
        raise WriteConflictError(f"{destination} holds the exports of {existing_owner}")
    previous_exports = folder.glob(_EXPORT_DIR_GLOB)
    export_dir = (
        f"export-{int(previous_exports[-1][-6:]) + 1 if previous_exports else 1:06d}"
    )
    write_table(df.select(*table.columns), table, folder / export_dir, arranged=True)
    folder.publish_text(f"{export_dir}/{_OWNER}", owner)
    export = Export(folder / export_dir, [folder / name for name in previous_exports])
    for location in export.superseded:
        _log.warning("%s is superseded and can be removed", location)
    return export
