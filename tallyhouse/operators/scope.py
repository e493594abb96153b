"""Scope reads and writes to the caller's tenant.

These filters and checks are for trusted code. They are not a security boundary: anyone who can
read the files can read every tenant's data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import TenantScopeError
from tallyhouse.functions.identifiers import parse_uuid
from tallyhouse.sources.dataset import FilteredTables, Tables

WRONG_TENANT = "wrong tenant"


@dataclass(frozen=True)
class Caller:
    """A caller scoped to one tenant, or an administrator with access to all tenants.

    ``tenant_id`` may use any case, hyphenation or enclosing braces. It is normalized to canonical
    UUID form.
    """

    tenant_id: str | None = None
    is_admin: bool = False

    def __post_init__(self) -> None:
        if not (self.is_admin or self.tenant_id):
            raise TenantScopeError(
                "a tenant id is required unless the caller is an administrator"
            )
        if self.tenant_id:
            if (canonical_id := parse_uuid(self.tenant_id)) is None:
                raise TenantScopeError(f"{self.tenant_id!r} is not a tenant id")
            object.__setattr__(self, "tenant_id", canonical_id)

    def is_foreign(self) -> Column:
        """Return a predicate for rows with a different or null tenant; always false for admins."""
        return (
            F.lit(False)
            if self.is_admin
            else ~F.col("tenant_id").eqNullSafe(self.tenant_id)
        )

    def refuse_foreign(self, validated: DataFrame) -> DataFrame:
        """Set ``reject_reason`` on out-of-scope rows, overriding any existing reason."""
        reason = F.when(self.is_foreign(), WRONG_TENANT).otherwise(
            F.col("reject_reason")
        )
        return validated.withColumn("reject_reason", reason)

    def visible(self, df: DataFrame) -> DataFrame:
        """Filter any table or rollup with a ``tenant_id`` to the rows this caller may read."""
        return df if self.is_admin else df.where(F.col("tenant_id") == self.tenant_id)

    def view(self, tables: Tables) -> FilteredTables:
        """Return a scoped view of ``tables``, which named queries accept in place of a folder."""
        return FilteredTables(tables, self.visible)

    def writable(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, or raise ``TenantScopeError`` if any row is out of scope."""
        if not df.where(self.is_foreign()).isEmpty():
            raise TenantScopeError(
                f"the write holds rows that do not belong to {self.tenant_id}"
            )
        return df


ADMINISTRATOR = Caller(is_admin=True)


def write_violation(is_admin: Column, caller_tenant_id: Column) -> Column:
    """Return why a write is denied (``tenant not set`` or ``wrong tenant``), or null if allowed."""
    return (
        F.when(is_admin | (caller_tenant_id == F.col("tenant_id")), None)
        .when(caller_tenant_id.isNull(), "tenant not set")
        .otherwise(WRONG_TENANT)
    )


def write_violations(calls: DataFrame) -> DataFrame:
    """Return the distinct calls that send an event outside the caller's tenant scope."""
    violation = write_violation(F.col("is_admin"), F.col("caller_tenant_id"))
    return (
        calls.withColumn("violation", violation)
        .where(F.col("violation").isNotNull())
        .select("call_id", "caller_tenant_id", "tenant_id", "event_id", "violation")
        .distinct()
    )
