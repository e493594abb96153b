"""Test data builders. Each row builder returns a valid row whose columns can be overridden."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import Table

NOW = datetime(2026, 6, 15, 3, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_id_counter = count(1_000_000)


def uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012x}"


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


SHOP, BLOG, CLOSED, UNKNOWN = (
    f"{digit * 8}-0000-4000-8000-{digit * 12}" for digit in "abcd"
)


def tenant(tenant_id: str = SHOP, **overrides) -> dict:
    return {
        "tenant_id": tenant_id,
        "name": "Some name",
        "slug": f"slug-{tenant_id[-4:]}",
        "plan_type": "pro",
        "is_active": True,
        "created_at": at("2024-01-01"),
        "updated_at": at("2024-01-01"),
    } | overrides


def three_tenants() -> list[dict]:
    return [tenant(SHOP), tenant(BLOG), tenant(CLOSED, is_active=False)]


def user(user_id: str = "ann", **overrides) -> dict:
    row = {
        "tenant_id": SHOP,
        "user_id": user_id,
        "metadata": "{}",
        "created_at": at("2024-01-01"),
    }
    null_fields = dict.fromkeys(
        ["email", "display_name", "first_seen_at", "last_seen_at"]
    )
    return null_fields | row | overrides


def event_fields(
    event_time: datetime | None = NOW, event_name: str | None = "click", **overrides
) -> dict:
    return {
        "event_id": uuid(next(_id_counter)),
        "tenant_id": SHOP,
        "user_id": "ann",
        "event_name": event_name,
        "event_time": event_time,
        "properties": "{}",
        "session_id": None,
    } | overrides


def event(event_time: datetime = NOW, event_name: str = "click", **overrides) -> dict:
    return event_fields(
        event_time, event_name, **{"ingested_at": event_time} | overrides
    )


def purchase(amount: str, event_time: datetime = NOW, **overrides) -> dict:
    """Build a purchase event. ``amount`` is a raw JSON value."""
    return event(
        event_time, "purchase", properties=f'{{"amount": {amount}}}', **overrides
    )


def dedup_log_entry(event_id: str, received_at: datetime = NOW) -> dict:
    return {"event_id": event_id, "tenant_id": SHOP, "received_at": received_at}


def call(received_at: datetime = NOW, **overrides) -> dict:
    header = {"call_id": next(_id_counter), "is_admin": False, "caller_tenant_id": SHOP}
    return header | event_fields(
        **{"event_time": received_at, "received_at": received_at} | overrides
    )


def envelope(**overrides) -> str:
    return json.dumps(
        event_fields(**{"properties": {}} | overrides), default=datetime.isoformat
    )


def batch(
    batch_id: int, envelopes: list[str | None] | None, received_at: datetime = NOW
) -> dict:
    return {"batch_id": batch_id, "received_at": received_at, "envelopes": envelopes}


def change(change_id: int, change_kind: str | None, **overrides) -> dict:
    null_fields = dict.fromkeys(
        ["tenant_id", "name", "slug", "plan_type", "is_active", "updated_at"]
    )
    header = {"change_id": change_id, "requested_at": NOW + change_id * MINUTE}
    return null_fields | header | {"change_kind": change_kind} | overrides


def create_dataframe(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_tables(output_dir: Path, rows_by_table: dict[Table, list[dict]]) -> str:
    for table, rows in rows_by_table.items():
        write_rows(output_dir / f"{table.name}.parquet", table, rows)
    return str(output_dir)


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def _to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)
