"""Synthetic low-cardinality tables in which ties, duplicates and boundary values are common.

The malformed JSON, IDs and timestamps are intentional.
"""

import json
from datetime import datetime
from random import Random

from tallyhouse.plans import TENANT_ID
from tallyhouse.sources import tables
from tests import builders as make
from tests.builders import (
    BLOG,
    CLOSED,
    DAY,
    HOUR,
    MINUTE,
    NOW,
    SHOP,
    MICROSECOND,
    UNKNOWN,
    at,
    uuid,
)

TENANT_IDS = [TENANT_ID] * 5 + [SHOP] * 3 + [BLOG, CLOSED, UNKNOWN]
USER_IDS = ["guest"] * 5 + [
    "ann",
    "Ann",
    "ann ",
    "",
    "7",
    "é",
    "e\u0301",
    "\uffee",
    "😀",
]
EVENT_NAMES = ["signup", "add_to_cart", "purchase"] * 3 + [
    "click",
    "Purchase",
    "purchase ",
    "\t",
    " ",
]
BASE_TIMES = [
    at("2025-03-01"),
    at("2025-04-01"),
    at("2025-06-01"),
    at("2025-12-29"),
    at("2026-04-01"),
    at("2026-05-01"),
    NOW - 90 * DAY,
    NOW - 30 * DAY,
    at("2026-06-08 01:00"),
    NOW,
]
TIME_OFFSETS = [0 * MICROSECOND] * 3 + [
    -MICROSECOND,
    MICROSECOND,
    MINUTE,
    30 * MINUTE,
    30 * MINUTE + MICROSECOND,
    HOUR,
    HOUR + MICROSECOND,
]
DAY_OFFSETS = [0 * DAY] * 6 + [DAY, -DAY, -7 * DAY]
INGEST_LAGS = [0 * MICROSECOND] * 6 + [
    MINUTE,
    40 * DAY,
    90 * DAY,
    90 * DAY + MICROSECOND,
    -HOUR,
    -HOUR - MICROSECOND,
]
AMOUNTS = ["10", "10.005", '"2.50"', "-3.125", "0", "null", "1e2", "0.000001"]
PROPERTY_VALUES = [
    '"a"',
    '"a"',
    '"b"',
    '"A"',
    '"unknown"',
    '"7"',
    "7",
    "null",
    '["a"]',
    '{"a": 1}',
    "true",
]
EMAILS = [None, "", "  ", "a@x.example", " A@x.example", "É@x.example", "é@x.example"]


def generate_edge_case_tables(seed: int) -> dict[tables.Table, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = Random(seed)
    events = list(
        {(e["event_id"], e["event_time"]): e for e in _random_events(rng, 900)}.values()
    )
    hot_events = events[:800]
    old_events = [e for e in events if e["event_time"] < at("2025-04-02")]
    archived_events = [
        row | {"archived_at": at("2026-04-01"), "event_name": "purchase"}
        for row in old_events[::2]
    ]
    return {
        tables.TENANTS: [
            make.tenant(TENANT_ID),
            *make.three_tenants(),
            make.tenant(uuid(5)),
        ],
        tables.USERS: _random_users(rng),
        tables.EVENTS: hot_events,
        tables.ARCHIVE: archived_events,
        tables.DEDUP_LOG: [
            make.dedup_log_entry(
                uuid(n), NOW - rng.choice([HOUR, 48 * HOUR, 48 * HOUR + MICROSECOND])
            )
            for n in range(0, 120, 8)
        ],
        tables.TENANT_CHANGES: _shuffle_with_duplicates(
            rng, [_random_change(rng, n) for n in range(50)]
        ),
        tables.USER_IMPORTS: _shuffle_with_duplicates(
            rng, [_random_import(rng, n) for n in range(80)]
        ),
        tables.CALLS: _shuffle_with_duplicates(
            rng, [_random_call(rng, hot_events) for _ in range(300)]
        ),
        tables.BATCHES: _shuffle_with_duplicates(
            rng, [_random_batch(rng, n, hot_events) for n in range(120)]
        ),
    }


def _random_event_time(rng: Random) -> datetime:
    return rng.choice(BASE_TIMES) + rng.choice(TIME_OFFSETS) + rng.choice(DAY_OFFSETS)


def _random_arrival_time(rng: Random) -> datetime:
    return NOW + rng.choice([0, 1, 2, 4, 15, 16]) * DAY + rng.choice(TIME_OFFSETS)


def _random_json(rng: Random, *keys: str) -> str:
    if rng.random() < 0.05:
        return rng.choice(["null", "[]", '"none"', '[{"amount": 1}]'])
    members = [
        f'"{key}": {rng.choice(AMOUNTS if key == "amount" else PROPERTY_VALUES)}'
        for key in keys
        if rng.random() < 0.9
    ]
    return "{" + ", ".join(members) + "}"


def _random_events(rng: Random, count: int) -> list[dict]:
    return [
        make.event(
            event_time := _random_event_time(rng),
            rng.choice(EVENT_NAMES),
            event_id=uuid(rng.randrange(2000)),
            tenant_id=rng.choice(TENANT_IDS),
            user_id=rng.choice(USER_IDS),
            properties=_random_json(
                rng, "amount", "product_id", "source", "device", "a.b"
            ),
            ingested_at=event_time + rng.choice(INGEST_LAGS),
        )
        for _ in range(count)
    ]


def _random_users(rng: Random) -> list[dict]:
    return [
        make.user(
            user_id,
            tenant_id=tenant_id,
            email=rng.choice(EMAILS) if rng.random() < 0.3 else None,
            metadata=_random_json(rng, "country"),
            first_seen_at=rng.choice(
                [
                    None,
                    _random_event_time(rng),
                    _random_event_time(rng),
                    at("2024-01-01"),
                ]
            ),
            last_seen_at=rng.choice([None, _random_event_time(rng), NOW + 9 * DAY]),
        )
        for tenant_id in (TENANT_ID, SHOP, BLOG, CLOSED)
        for user_id in dict.fromkeys([*USER_IDS, "never seen"])
        if rng.random() < 0.8
    ]


def _random_change(rng: Random, change_id: int) -> dict:
    return make.change(
        change_id,
        rng.choice(["insert"] * 4 + ["update"] * 3 + ["delete", "Delete", None]),
        requested_at=_random_arrival_time(rng),
        tenant_id=rng.choice(
            [None, None, BLOG, BLOG, CLOSED, UNKNOWN, uuid(6), uuid(7)]
        ),
        name=rng.choice([None, "", "One", "Two", "Three"]),
        slug=rng.choice([None, "slug-bbbb", "x", "X", "y", "z", "w"]),
        plan_type=rng.choice([None, None, "free", "enterprise", "Pro"]),
        is_active=rng.choice([None, True, False]),
        updated_at=rng.choice([None, at("2020-01-01")]),
    )


def _random_import(rng: Random, import_id: int) -> dict:
    return {
        "import_id": import_id,
        "tenant_id": rng.choice([None, *TENANT_IDS]),
        "user_id": rng.choice([None, "newcomer", *USER_IDS]),
        "email": rng.choice(EMAILS),
        "display_name": rng.choice([None, "", "Ann"]),
        "metadata": rng.choice(
            [None, _random_json(rng, "country"), " 1 ", "", "{} x", '{"a":']
        ),
        "created_at": rng.choice([None, _random_event_time(rng)]),
    }


def _random_event_fields(
    rng: Random, arrival_time: datetime, hot_events: list[dict]
) -> dict:
    """Generate an event payload: usually valid, often a duplicate, sometimes with an existing key."""
    payload = {
        "event_id": uuid(1 if rng.random() < 0.3 else rng.randrange(120)),
        "tenant_id": rng.choice([TENANT_ID, TENANT_ID, SHOP, BLOG]),
        "user_id": rng.choice([*USER_IDS, "newcomer"]),
        "event_name": "click",
        "event_time": rng.choice(
            [NOW, arrival_time, arrival_time + HOUR, arrival_time - 90 * DAY]
        ),
    }
    if rng.random() < 0.1:
        replayed_event = rng.choice(
            [row for row in hot_events if row["event_time"] > NOW - 60 * DAY]
        )
        payload |= {name: replayed_event[name] for name in tables.EVENT_KEY}
    invalid_overrides = [
        *({name: None} for name in payload),
        *({"event_name": name} for name in ("", "  ", "\t")),
        *({"tenant_id": tenant_id} for tenant_id in (CLOSED, UNKNOWN)),
        *(
            {"event_time": arrival_time + offset}
            for offset in (HOUR + MICROSECOND, -90 * DAY - MICROSECOND, 9000 * DAY)
        ),
    ]
    while rng.random() < 0.2:
        payload |= rng.choice(invalid_overrides)
    return payload


def _random_call(rng: Random, hot_events: list[dict]) -> dict:
    arrival_time = _random_arrival_time(rng)
    return make.call(
        arrival_time,
        call_id=rng.getrandbits(40),
        is_admin=rng.choice([None, False, True]),
        caller_tenant_id=rng.choice([None, TENANT_ID, SHOP]),
        properties=rng.choice([None, "null", '{"device": "a"}']),
        **_random_event_fields(rng, arrival_time, hot_events),
    )


def _random_batch(rng: Random, batch_id: int, hot_events: list[dict]) -> dict:
    arrival_time = _random_arrival_time(rng)

    def random_envelope() -> str | None:
        payload = _random_event_fields(rng, arrival_time, hot_events)
        if payload["event_id"] and rng.random() < 0.2:
            payload["event_id"] = (
                "{" + payload["event_id"].upper().replace("-", "") + "}"
            )
        if rng.random() < 0.03:
            payload[rng.choice(["event_id", "tenant_id", "event_time"])] = "garbled"
        text = json.dumps(payload, default=datetime.isoformat)
        if batch_id % 4 == 0:
            text = '{"event_name": "", ' + text[1:]
        return (
            rng.choice([None, "", text[:-1], f"[{text}]"])
            if rng.random() < 0.02
            else text
        )

    size = rng.choice([None, 0, 1, 1, 2, 2, 3, 3, 5])
    envelopes = None if size is None else [random_envelope() for _ in range(size)]
    return make.batch(batch_id, envelopes, arrival_time)


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rng.sample(rows, len(rows)) + rng.sample(rows, len(rows) // 10)
