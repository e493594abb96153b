"""Register, update, delete and erase the tenants of a warehouse."""

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import MissingTableError
from tallyhouse.jobs.ingest import set_aside
from tallyhouse.operators import tenants as requests
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.operators.profiles import (
    validate_imports,
    classify_imports,
    merge_profiles,
)
from tallyhouse.operators.scope import ADMINISTRATOR, WRONG_TENANT, Caller
from tallyhouse.session import run_concurrently
from tallyhouse.sources.frames import union_all
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import (
    REJECTED_CHANGES,
    REJECTED_IMPORTS,
    TENANTS,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """Erased row counts per table, and the obsolete folders that could not be deleted."""

    rows_removed: dict[Table, int]
    left_on_disk: list[str]


def register_tenants(
    warehouse: Warehouse, changes: DataFrame, caller: Caller = ADMINISTRATOR
) -> None:
    """Insert new tenants. Rejected and cross-tenant requests go to ``rejected_tenant_changes``."""
    tenants, rejected = requests.register_tenants(
        warehouse.read(TENANTS), caller.visible(changes)
    )
    cross_tenant_inserts = changes.where(
        caller.is_foreign() & (F.col("change_kind") == "insert")
    )
    denied = cross_tenant_inserts.withColumn("reject_reason", F.lit(WRONG_TENANT))
    _commit_tenant_changes(
        warehouse, requests.TenantChangeResult(tenants, rejected.unionByName(denied))
    )


def update_tenants(
    warehouse: Warehouse, changes: DataFrame, caller: Caller = ADMINISTRATOR
) -> None:
    """Update tenants visible to ``caller``. Rejected requests go to ``rejected_tenant_changes``."""
    _commit_tenant_changes(
        warehouse,
        requests.update_tenants(warehouse.read(TENANTS), caller.visible(changes)),
    )


def delete_tenants(
    warehouse: Warehouse, changes: DataFrame, caller: Caller = ADMINISTRATOR
) -> None:
    """Delete the requested tenants visible to ``caller`` and their profiles, retaining events."""
    warehouse.commit(
        replace={
            table: requests.exclude_deleted_tenants(
                warehouse.read(table), caller.visible(changes)
            )
            for table in (TENANTS, USERS)
        }
    )


def apply_admin_requests(
    warehouse: Warehouse,
    imports: DataFrame,
    changes: DataFrame,
    caller: Caller,
    as_of: datetime,
) -> DataFrame:
    """Apply ``caller``'s profile imports, then their tenant changes in order, in one commit.

    Returns each request's ``outcome``, and its ``reject_reason`` if it was ``denied`` or
    ``rejected``. Tenants are isolated: cross-tenant imports and registrations are denied, and
    cross-tenant updates and deletes report ``no match``. A failed request does not block others.
    """
    tenants = warehouse.read(TENANTS)
    users = warehouse.read(USERS)
    validated_imports = caller.refuse_foreign(validate_imports(imports, tenants))
    is_rejected = F.col("reject_reason").isNotNull()
    kind = F.col("change_kind")
    is_cross_tenant = (
        caller.is_foreign() & kind.isNotNull() & kind.isin("insert", "update", "delete")
    )
    final_tenants, in_scope_changes = requests.apply_changes(
        tenants, changes.where(~is_cross_tenant)
    )
    no_match_columns = {
        "reject_reason": F.when(kind == "insert", WRONG_TENANT),
        "outcome": F.lit("no match"),
    }
    cross_tenant_changes = (
        changes.where(is_cross_tenant).distinct().withColumns(no_match_columns)
    )

    scratch = ScratchDir(warehouse.spark)
    import_results = scratch.keep(classify_imports(users, validated_imports))
    change_results = scratch.keep(in_scope_changes.unionByName(cross_tenant_changes))
    merged_users = merge_profiles(users, validated_imports.where(~is_rejected), as_of)
    deleted = change_results.where(F.col("outcome") == "deleted")
    warehouse.commit(
        replace={
            TENANTS: final_tenants,
            USERS: merged_users.join(deleted, "tenant_id", "left_anti"),
        },
        append={
            **set_aside(warehouse, REJECTED_IMPORTS, import_results.where(is_rejected)),
            **set_aside(warehouse, REJECTED_CHANGES, change_results.where(is_rejected)),
        },
    )
    outcome = F.when(F.col("reject_reason") == WRONG_TENANT, "denied").otherwise(
        F.col("outcome")
    )
    return union_all(
        df.select(
            F.lit(request_kind).alias("request_kind"),
            F.col(f"{request_kind}_id").alias("request_id"),
            outcome.alias("outcome"),
            "reject_reason",
        )
        for request_kind, df in {
            "import": import_results,
            "change": change_results,
        }.items()
    )


def erase_tenants(warehouse: Warehouse, changes: DataFrame) -> ErasureResult:
    """Purge the requested tenants, and any previously deleted ones, from every warehouse table.

    Only affected tables and month partitions are rewritten. Replaced folders are deleted if this
    run wrote them. The erasure is not complete until the ``left_on_disk`` folders are deleted too.
    """
    if not warehouse.has(TENANTS):
        raise MissingTableError(
            "without a tenant table, every tenant would count as deleted"
        )
    tables = [
        t for t in WAREHOUSE_TABLES if warehouse.has(t) and "tenant_id" in t.columns
    ]
    with ScratchDir(warehouse.spark) as scratch:
        remaining = scratch.keep(
            requests.exclude_deleted_tenants(warehouse.read(TENANTS), changes)
        )
        counts = run_concurrently(
            warehouse.spark, partial(_count_rows_to_erase, warehouse, remaining), tables
        )
        affected_folders = {
            t: _get_partition_folders(warehouse, t, counts[t])
            for t in tables
            if counts[t]
        }
        retained_rows = {
            table: _flag_erased(warehouse.read(table, folders), remaining).where(
                "NOT is_erased"
            )
            for table, folders in affected_folders.items()
        }
        warehouse.commit(drop=affected_folders, append=retained_rows)
    result = ErasureResult(
        {
            table: sum(partition_counts.values())
            for table, partition_counts in counts.items()
        },
        left_on_disk=warehouse.reclaim(),
    )
    if result.left_on_disk:
        _log.warning(
            "%d retired folders may still hold erased rows", len(result.left_on_disk)
        )
    return result


def _count_rows_to_erase(
    warehouse: Warehouse, remaining: DataFrame, table: Table
) -> dict[object, int]:
    """Count the rows to erase per partition, keyed by None if the table is unpartitioned."""
    partition_column = (
        table.partitioning.column if warehouse.is_divided(table) else F.lit(None)
    )
    rows_to_erase = _flag_erased(warehouse.scan(table), remaining).where("is_erased")
    return dict(rows_to_erase.groupBy(partition_column).count().collect())


def _get_partition_folders(
    warehouse: Warehouse, table: Table, partitions: Iterable[object]
) -> list[str]:
    if warehouse.is_divided(table):
        return warehouse.folders_of(table, partitions)
    return warehouse.version.of(table)


def _flag_erased(df: DataFrame, remaining: DataFrame) -> DataFrame:
    flagged = with_match_flag(df, remaining, ["tenant_id"], "remains")
    return flagged.withColumn(
        "is_erased", F.col("tenant_id").isNotNull() & ~F.col("remains")
    )


def _commit_tenant_changes(
    warehouse: Warehouse, result: requests.TenantChangeResult
) -> None:
    warehouse.commit(
        replace={TENANTS: result.tenants},
        append=set_aside(warehouse, REJECTED_CHANGES, result.refused),
    )
