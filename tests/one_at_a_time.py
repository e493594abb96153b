"""Sequential pure-Python reference implementation of ingestion, used to validate Spark results."""

import json
import re
from datetime import datetime
from uuid import UUID

from tallyhouse import Warehouse
from tallyhouse.functions.dates import as_utc
from tallyhouse.sources.tables import DEDUP_LOG, EVENT_FIELDS, EVENTS, TENANTS, USERS
from tests.builders import DAY, HOUR, user
from tests.support import to_multiset, read_input_rows

PLANS = (None, "free", "pro", "enterprise")


def sort_and_deduplicate(rows: list[dict], *columns: str) -> list[dict]:
    """Sort and deduplicate ``rows`` by ``columns``, keeping the last row for each key."""
    rows_by_key = {tuple(row[column] for column in columns): row for row in rows}
    return [rows_by_key[key] for key in sorted(rows_by_key)]


def parse_envelope(text: str | None) -> dict:
    """Parse an envelope into event fields and ``parse_error``. ``properties`` is a Python value."""
    try:
        payload = json.loads(text or "")
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return dict.fromkeys(EVENT_FIELDS) | {"parse_error": "not an object"}
    fields = {name: _as_text(payload.get(name)) for name in EVENT_FIELDS}
    errors = []
    for name, parse in (
        ("event_id", _parse_uuid),
        ("tenant_id", _parse_uuid),
        ("event_time", _parse_timestamp),
    ):
        if fields[name] is not None:
            fields[name] = parse(fields[name])
            errors += [] if fields[name] else [f"bad {name}"]
    properties = payload.get("properties", {})
    return fields | {"properties": properties, "parse_error": next(iter(errors), None)}


class ReferenceWarehouse:
    """In-memory model of the tenants, users, hot events and dedup log loaded from ``folder``."""

    def __init__(self, folder: str):
        self.tenants = {
            row["tenant_id"]: row for row in read_input_rows(folder, TENANTS)
        }
        self.users = {
            (row["tenant_id"], row["user_id"]): row
            for row in read_input_rows(folder, USERS)
        }
        self.events = {
            (row["event_id"], row["event_time"]): row
            for row in read_input_rows(folder, EVENTS)
        }
        self.log = {row["event_id"]: row for row in read_input_rows(folder, DEDUP_LOG)}

    def send(self, events: list[dict], now: datetime) -> int | None:
        """Ingest one batch or call. Return the number of inserted events, or None if it fails."""
        valid_events = self.checked(events, now)
        return (
            None
            if valid_events is None
            else sum(self._accept(row, now) for row in valid_events)
        )

    def checked(self, events: list[dict], now: datetime) -> list[dict] | None:
        """Return the events a request would add to the dedup log, or None if validation fails."""
        if any(row["event_id"] is None or row["tenant_id"] is None for row in events):
            return None
        new_events = {}
        for row in sorted(
            events, key=lambda row: (row["event_time"] is None, row["event_time"])
        ):
            if row["event_id"] not in self.log:
                new_events.setdefault(row["event_id"], row)
        if not all(self._is_valid(row, now) for row in new_events.values()):
            return None
        return list(new_events.values())

    def change_tenant(self, request: dict) -> None:
        """Apply one tenant change. An insert without a tenant ID gets ``open-<change_id>``."""
        tenant_id, now = request["tenant_id"], request["requested_at"]
        updates = {name: request[name] for name in ("name", "plan_type", "is_active")}
        updates = {name: value for name, value in updates.items() if value is not None}
        if request["change_kind"] == "delete":
            self.tenants.pop(tenant_id, None)
            self.users = {
                key: row for key, row in self.users.items() if key[0] != tenant_id
            }
        elif request["plan_type"] not in PLANS:
            return
        elif request["change_kind"] == "update" and tenant_id in self.tenants:
            self.tenants[tenant_id] |= updates | {"updated_at": now}
        elif request["change_kind"] == "insert" and "name" in updates:
            slugs = {None, *(row["slug"] for row in self.tenants.values())}
            if tenant_id not in self.tenants and request["slug"] not in slugs:
                tenant_id = tenant_id or f"open-{request['change_id']}"
                row = {
                    "tenant_id": tenant_id,
                    "slug": request["slug"],
                    "plan_type": "free",
                }
                defaults = {"is_active": True, "created_at": now, "updated_at": now}
                self.tenants[tenant_id] = row | defaults | updates

    def purge(self, now: datetime) -> int:
        """Delete dedup log entries older than 48 hours and return the number deleted."""
        expired = [
            key for key, row in self.log.items() if row["received_at"] < now - 48 * HOUR
        ]
        for key in expired:
            del self.log[key]
        return len(expired)

    def assert_matches(self, warehouse: Warehouse) -> None:
        """Assert that users, dedup log and events match ``warehouse``, ignoring event properties.

        The ``properties`` column is excluded because its JSON formatting may differ.
        """
        columns = [name for name in EVENTS.columns if name != "properties"]
        assert to_multiset(warehouse.read(EVENTS), *columns) == to_multiset(
            list(self.events.values()), *columns
        )
        assert to_multiset(warehouse.read(USERS)) == to_multiset(
            list(self.users.values())
        )
        assert to_multiset(warehouse.read(DEDUP_LOG)) == to_multiset(
            list(self.log.values())
        )

    def _is_valid(self, row: dict, now: datetime) -> bool:
        return (
            None not in (row["user_id"], row["event_name"], row["event_time"])
            and row["event_name"].strip(" ") != ""
            and now - 90 * DAY <= row["event_time"] <= now + HOUR
            and self.tenants.get(row["tenant_id"], {}).get("is_active", False)
        )

    def _accept(self, row: dict, now: datetime) -> bool:
        event_id = row["event_id"]
        tenant_id = row["tenant_id"]
        event_time = row["event_time"]
        self.log[event_id] = {
            "event_id": event_id,
            "tenant_id": tenant_id,
            "received_at": now,
        }
        if (event_id, event_time) in self.events:
            return False
        self.events[event_id, event_time] = row | {"ingested_at": now}
        new_user = user(row["user_id"], tenant_id=tenant_id, created_at=now)
        profile = self.users.setdefault((tenant_id, row["user_id"]), new_user)
        profile["first_seen_at"] = min(
            event_time, profile["first_seen_at"] or event_time
        )
        profile["last_seen_at"] = max(event_time, profile["last_seen_at"] or event_time)
        return True


def _as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _parse_uuid(text: str) -> str | None:
    digits = text[1:-1] if text.startswith("{") and text.endswith("}") else text
    digits = digits.replace("-", "")
    return str(UUID(digits)) if re.fullmatch("[0-9a-fA-F]{32}", digits) else None


def _parse_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", text
    ):
        return None
    try:
        return as_utc(datetime.fromisoformat(text))
    except ValueError:
        return None
