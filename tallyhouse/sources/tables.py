"""The schema, key and partitioning of every stored table. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column and the SQL expression that derives it.

    The ``order`` expression sorts each partition, enabling data skipping via Parquet statistics.
    """

    column: str
    data_type: str
    expression: str
    order: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. Equality and hashing are based on the name only.

    Reading a ``derived`` table before it is built raises an error; other tables start out empty.
    """

    name: str
    columns: Mapping[str, str] = field(compare=False)
    key: tuple[str, ...] = field(compare=False)
    partitioning: Partitioning | None = field(default=None, compare=False)
    derived: bool = field(default=False, compare=False)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


USER_KEY = ("tenant_id", "user_id")
EVENT_KEY = ("event_id", "event_time")
TENANT_DAY_KEY = ("tenant_id", "event_date")

BY_MONTH = Partitioning(
    "event_month",
    "date",
    "trunc(event_time, 'month')",
    # Sort by tenant, then time. Spark sorts one packed bigint far faster than two columns.
    order="shiftleft(try_cast(conv(left(tenant_id, 7), 16, 10) AS bigint), 34)"
    " + unix_seconds(event_time)",
)
BY_ARRIVAL_DAY = Partitioning("received_on", "date", "to_date(received_at)")

# Event fields supplied by the client.
EVENT_FIELDS = {
    "event_id": "string",
    "tenant_id": "string",
    "user_id": "string",
    "event_name": "string",
    "event_time": "timestamp",
    "properties": "string",
    "session_id": "string",
}

# Core warehouse tables.

TENANTS = Table(
    "tenants",
    {
        "tenant_id": "string",
        "name": "string",
        "slug": "string",
        "plan_type": "string",
        "is_active": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("tenant_id",),
)
USERS = Table(
    "tenant_users",
    {
        "tenant_id": "string",
        "user_id": "string",
        "email": "string",
        "display_name": "string",
        "metadata": "string",
        "first_seen_at": "timestamp",
        "last_seen_at": "timestamp",
        "created_at": "timestamp",
    },
    key=USER_KEY,
)
EVENTS = Table(
    "events_hot",
    {**EVENT_FIELDS, "ingested_at": "timestamp"},
    key=EVENT_KEY,
    partitioning=BY_MONTH,
)
ARCHIVE = Table(
    "events_archive",
    {**EVENTS.columns, "archived_at": "timestamp"},
    key=EVENT_KEY,
    partitioning=BY_MONTH,
)
DEDUP_LOG = Table(
    "event_dedup",
    {"event_id": "string", "tenant_id": "string", "received_at": "timestamp"},
    key=("event_id",),
    partitioning=BY_ARRIVAL_DAY,
)
CORE_TABLES = (TENANTS, USERS, EVENTS, ARCHIVE, DEDUP_LOG)

# Pending event times, merged into user activity bounds on read until the users table is rewritten.
UNSYNCED_ACTIVITY = Table(
    "unsynced_activity",
    {name: EVENTS.columns[name] for name in (*USER_KEY, "event_time", "ingested_at")},
    key=(),
)

# Raw input. The collector may deliver a row more than once; rows with the same key are duplicates.

TENANT_CHANGES = Table(
    "tenant_changes",
    {
        "change_id": "bigint",
        "requested_at": "timestamp",
        "change_kind": "string",
        "tenant_id": "string",
        "name": "string",
        "slug": "string",
        "plan_type": "string",
        "is_active": "boolean",
        "updated_at": "timestamp",
    },
    key=("change_id",),
)
USER_IMPORTS = Table(
    "user_imports",
    {
        "import_id": "bigint",
        "tenant_id": "string",
        "user_id": "string",
        "email": "string",
        "display_name": "string",
        "metadata": "string",
        "created_at": "timestamp",
    },
    key=("import_id",),
)
CALLS = Table(
    "ingest_calls",
    {
        "call_id": "bigint",
        "received_at": "timestamp",
        "is_admin": "boolean",
        "caller_tenant_id": "string",
        **EVENT_FIELDS,
    },
    key=("call_id",),
)
BATCHES = Table(
    "ingest_batches",
    {"batch_id": "bigint", "received_at": "timestamp", "envelopes": "array<string>"},
    key=("batch_id",),
)

# Ingestion results: the receipt returned for each batch, and the quarantined rows.

BATCH_RECEIPTS = Table(
    "batch_receipts",
    {
        "batch_id": "bigint",
        "status": "string",
        "inserted": "bigint",
        "skipped": "bigint",
    },
    key=("batch_id",),
)
CALL_RECEIPTS = Table(
    "call_receipts",
    {
        "call_id": "bigint",
        "status": "string",
        "inserted": "bigint",
        "skipped": "bigint",
    },
    key=("call_id",),
)
REJECTED_ENVELOPES = Table(
    "rejected_envelopes",
    {
        "batch_id": "bigint",
        "envelope_index": "int",
        "received_at": "timestamp",
        "tenant_id": "string",
        "envelope": "string",
        "reject_reason": "string",
    },
    key=("batch_id", "envelope_index"),
)


def _define_quarantine_table(
    name: str, source: Table, partitioning: Partitioning | None = None
) -> Table:
    return Table(
        name, {**source.columns, "reject_reason": "string"}, source.key, partitioning
    )


REJECTED_CALLS = _define_quarantine_table("rejected_calls", CALLS, BY_ARRIVAL_DAY)
REJECTED_EVENTS = _define_quarantine_table("rejected_events", EVENTS)
REJECTED_IMPORTS = _define_quarantine_table("rejected_imports", USER_IMPORTS)
REJECTED_CHANGES = _define_quarantine_table("rejected_tenant_changes", TENANT_CHANGES)
QUARANTINE_TABLES = (
    REJECTED_ENVELOPES,
    REJECTED_CALLS,
    REJECTED_EVENTS,
    REJECTED_IMPORTS,
    REJECTED_CHANGES,
)

# Rollups.

DAILY_ACTIVE_USERS = Table(
    "mv_daily_active_users",
    {"tenant_id": "string", "event_date": "date", "dau": "bigint"},
    key=TENANT_DAY_KEY,
    derived=True,
)
REVENUE_SUMMARY = Table(
    "mv_revenue_summary",
    {
        "tenant_id": "string",
        "event_date": "date",
        "purchase_count": "bigint",
        "total_revenue": "decimal(38,2)",
        "unique_buyers": "bigint",
    },
    key=TENANT_DAY_KEY,
    derived=True,
)
EVENT_TYPE_SUMMARY = Table(
    "mv_event_type_summary",
    {
        "tenant_id": "string",
        "event_date": "date",
        "event_name": "string",
        "event_count": "bigint",
    },
    key=(*TENANT_DAY_KEY, "event_name"),
    derived=True,
)
COHORT_RETENTION = Table(
    "mv_weekly_cohort_retention",
    {
        "tenant_id": "string",
        "cohort_week": "date",
        "cohort_size": "bigint",
        "retained_day1": "bigint",
        "retained_day7": "bigint",
        "day1_ret_pct": "decimal(5,2)",
        "day7_ret_pct": "decimal(5,2)",
    },
    key=("tenant_id", "cohort_week"),
    derived=True,
)
DAILY_ROLLUPS = (DAILY_ACTIVE_USERS, REVENUE_SUMMARY, EVENT_TYPE_SUMMARY)
WEEKLY_ROLLUPS = (COHORT_RETENTION,)
ROLLUPS = DAILY_ROLLUPS + WEEKLY_ROLLUPS

USER_SKETCHES = Table(
    "daily_user_sketches",
    {"tenant_id": "string", "event_date": "date", "sketch": "binary"},
    key=TENANT_DAY_KEY,
    derived=True,
)

# Streaming output tables. Those with ``batch_no`` store successive row versions for each key.


def _define_live_table(
    name: str,
    key_fields: Mapping[str, str],
    value_fields: Mapping[str, str],
    partitioning: Partitioning | None = None,
) -> Table:
    return Table(
        name,
        {**key_fields, **value_fields, "batch_no": "bigint"},
        tuple(key_fields),
        partitioning,
    )


def _monthly_partitioning(time_col: str) -> Partitioning:
    """Partition by month and sort by ``time_col``, so streams read only days near their input."""
    return Partitioning("month", "date", f"trunc({time_col}, 'month')", order=time_col)


_USER_KEY_FIELDS = {"tenant_id": "string", "user_id": "string"}
_TENANT_DAY_FIELDS = {"tenant_id": "string", "event_date": "date"}

LIVE_USER_ACTIVITY = _define_live_table(
    "live_user_activity",
    _USER_KEY_FIELDS,
    {"first_seen_at": "timestamp", "last_seen_at": "timestamp"},
)
LIVE_DAU = _define_live_table(
    "live_daily_active_users", _TENANT_DAY_FIELDS, {"dau": "bigint"}
)
LIVE_REVENUE = _define_live_table(
    "live_revenue",
    _TENANT_DAY_FIELDS,
    {"purchase_count": "bigint", "total_revenue": "decimal(38,6)"},
)
LIVE_INGEST_HEALTH = _define_live_table(
    "live_ingest_health",
    {"hour_start": "timestamp", "outcome": "string"},
    {"call_count": "bigint"},
)
LIVE_FUNNEL = _define_live_table(
    "live_funnel", {"tenant_id": "string", "stage": "int"}, {"users": "bigint"}
)
LIVE_CARTS = _define_live_table(
    "live_carts",
    {
        "event_id": "string",
        "event_time": "timestamp",
        **_USER_KEY_FIELDS,
        "product_id": "string",
    },
    {"purchased_at": "timestamp"},
    _monthly_partitioning("event_time"),
)
PRODUCT_PURCHASES = Table(
    "product_purchases",
    {
        "event_id": "string",
        "event_time": "timestamp",
        **_USER_KEY_FIELDS,
        "product_id": "string",
    },
    key=EVENT_KEY,
    partitioning=_monthly_partitioning("event_time"),
)
# A session extended past its end, or merged into another, gets a tombstone version with 0 events.
LIVE_SESSIONS = _define_live_table(
    "live_sessions",
    {**_USER_KEY_FIELDS, "session_end": "timestamp"},
    {"session_start": "timestamp", "event_count": "bigint"},
    _monthly_partitioning("session_end"),
)
PASSED_CALLS = Table(
    "passed_calls",
    {
        "call_id": "bigint",
        "event_id": "string",
        "tenant_id": "string",
        "event_time": "timestamp",
        "received_at": "timestamp",
    },
    key=("call_id",),
)
REMEMBERED_IDS = Table(
    "remembered_ids",
    DEDUP_LOG.columns,
    key=("event_id", "received_at"),
    partitioning=BY_ARRIVAL_DAY,
)

WAREHOUSE_TABLES = (
    *CORE_TABLES,
    UNSYNCED_ACTIVITY,
    BATCH_RECEIPTS,
    CALL_RECEIPTS,
    *QUARANTINE_TABLES,
    *ROLLUPS,
    USER_SKETCHES,
    LIVE_USER_ACTIVITY,
    LIVE_DAU,
    LIVE_REVENUE,
    LIVE_INGEST_HEALTH,
    LIVE_FUNNEL,
    LIVE_CARTS,
    PRODUCT_PURCHASES,
    LIVE_SESSIONS,
    PASSED_CALLS,
    REMEMBERED_IDS,
)
