"""Tests for the catch-up job against an hour-by-hour simulation of the outage window."""

from collections import Counter
from dataclasses import dataclass, field

import pytest

from tallyhouse import Dataset, Warehouse
from tallyhouse.jobs import catch_up as job
from tallyhouse.jobs import rollups
from tallyhouse.operators.activity import daily_active_users
from tallyhouse.operators.revenue import revenue_summary
from tallyhouse.operators.traffic import event_type_summary
from tallyhouse.sources.dataset import create_working_copy
from tallyhouse.sources.tables import (
    ARCHIVE,
    BATCHES,
    CALLS,
    COHORT_RETENTION,
    DAILY_ACTIVE_USERS,
    DEDUP_LOG,
    EVENT_KEY,
    EVENT_TYPE_SUMMARY,
    EVENTS,
    REVENUE_SUMMARY,
    TENANT_CHANGES,
    TENANTS,
    USERS,
)
from tests.builders import (
    DAY,
    HOUR,
    NOW,
    MICROSECOND,
    at,
    call,
    event,
    purchase,
    tenant,
    write_tables,
)
from tests.one_at_a_time import ReferenceWarehouse, sort_and_deduplicate, parse_envelope
from tests.support import to_multiset, read_input_rows, to_tuples


@dataclass
class SimulationResult:
    """The reference model's final state, rollup refresh results and hourly activity log."""

    plain: ReferenceWarehouse
    archived: set
    daily_users: list[Counter] = field(default_factory=list)
    cohort_members: int = 0
    log: Counter = field(default_factory=Counter)

    def run_jobs(self, hour):
        reference = self.plain
        self.log[hour, "purge_dedup_log", "COMPLETED"] = reference.purge(hour)
        if hour.hour == 1:
            events = reference.events.values()
            user_days = {
                (e["tenant_id"], e["event_time"].date(), e["user_id"]) for e in events
            }
            self.daily_users.append(Counter(user_day[:2] for user_day in user_days))
        if (hour.weekday(), hour.hour) == (0, 2):
            self.cohort_members = sum(
                bool(u["first_seen_at"]) for u in reference.users.values()
            )
        if hour == at("2026-07-01 03:00"):
            for key in [key for key in reference.events if key[1] < at("2025-07-01")]:
                self.archived.add(key)
                del reference.events[key]

    def send(self, channel, events, received_at):
        hour = received_at.replace(minute=0, second=0, microsecond=0)
        inserted = self.plain.send(events, received_at)
        if inserted is None:
            self.log[hour, channel, "failed"] += len(events)
        else:
            self.log[hour, channel, "inserted"] += inserted
            self.log[hour, channel, "skipped"] += len(events) - inserted

    def assert_matches(self, warehouse: Warehouse):
        self.plain.assert_matches(warehouse)
        columns = [name for name in TENANTS.columns if name != "tenant_id"]
        tenants = list(self.plain.tenants.values())
        assert to_multiset(warehouse.read(TENANTS), *columns) == to_multiset(
            tenants, *columns
        )
        assert sorted(to_tuples(warehouse.read(ARCHIVE), *EVENT_KEY)) == sorted(
            self.archived
        )
        assert daily_users(warehouse) == self.daily_users[-1]
        sizes = to_tuples(warehouse.read(COHORT_RETENTION), "cohort_size")
        assert sum(size for (size,) in sizes) == self.cohort_members


def daily_users(warehouse: Warehouse) -> dict:
    return {row[:2]: row[2] for row in to_tuples(warehouse.read(DAILY_ACTIVE_USERS))}


def simulate_hourly_runs(folder: str) -> SimulationResult:
    simulation = SimulationResult(
        ReferenceWarehouse(folder),
        set(to_multiset(read_input_rows(folder, ARCHIVE), *EVENT_KEY)),
    )
    time_columns = {
        TENANT_CHANGES: "requested_at",
        CALLS: "received_at",
        BATCHES: "received_at",
    }
    requests = [
        (row[time_column], table, row)
        for table, time_column in time_columns.items()
        for row in sort_and_deduplicate(
            read_input_rows(folder, table), time_column, *table.key
        )
    ]
    last_request_time = max(timestamp for timestamp, _, _ in requests)
    hourly_runs = [
        (NOW + n * HOUR, None, None)
        for n in range(1, (last_request_time - NOW) // HOUR + 1)
    ]
    for timestamp, table, row in sorted(
        hourly_runs + requests, key=lambda entry: entry[0]
    ):
        if table is None:
            simulation.run_jobs(timestamp)
        elif table == TENANT_CHANGES:
            simulation.plain.change_tenant(row)
        else:
            events = (
                [row]
                if table == CALLS
                else [parse_envelope(text) for text in row["envelopes"] or []]
            )
            simulation.send(table.name, events, timestamp)
    return simulation


def copy_warehouse(source: Dataset) -> Warehouse:
    return create_working_copy(
        source, [TENANTS, USERS, ARCHIVE, DEDUP_LOG], copied=[EVENTS]
    )


def test_final_state_matches_run_without_outage(spark, sample):
    simulation = simulate_hourly_runs(sample)
    source = Dataset(spark, sample)
    warehouse, published = copy_warehouse(source), []
    commit = warehouse.commit

    def commit_spy(**changes):
        commit(**changes)
        if DAILY_ACTIVE_USERS in changes.get("replace", ()):
            published.append(daily_users(warehouse))

    warehouse.commit = commit_spy
    report = to_tuples(job.catch_up(warehouse, source, NOW))

    simulation.assert_matches(warehouse)
    logged_steps = {step for _, step, _ in simulation.log}
    assert (
        Counter({row[:3]: row[3] for row in report if row[1] in logged_steps})
        == simulation.log
    )
    run_counts = Counter(row[1:3] for row in report)
    jobs = (job.DAILY_REFRESH, job.WEEKLY_REFRESH, job.LIFECYCLE)
    assert [run_counts[name, "COMPLETED"] for name in jobs] == [20, 2, 1]
    assert published == simulation.daily_users


def test_resumes_after_interruption(spark, awkward, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    source = Dataset(spark, awkward)
    warehouse = copy_warehouse(source)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(job, "run_lifecycle", interrupt)
        job.catch_up(warehouse, source, NOW)
    job.catch_up(warehouse, source, NOW)

    simulate_hourly_runs(awkward).assert_matches(warehouse)
    version = warehouse.version
    assert job.catch_up(warehouse, source, NOW).isEmpty()
    assert warehouse.reload().version == version


def test_late_events_produce_exact_rollups_with_one_read_of_affected_days(
    spark, tmp_path, monkeypatch
):
    first_refresh = at("2026-06-29 01:00")
    event_time = at("2026-05-10 12:00")

    def make_late_purchase(received_at, user_id, amount):
        purchase_fields = {
            "event_name": "purchase",
            "properties": f'{{"amount": {amount}}}',
        }
        return call(
            received_at, event_time=event_time, user_id=user_id, **purchase_fields
        )

    hot_events = [
        purchase("0.004", event_time),
        event(event_time, user_id="bob"),
        purchase("5", at("2025-06-20")),
    ]
    calls = [
        make_late_purchase(first_refresh, "ann", "0.004"),
        make_late_purchase(first_refresh + DAY - MICROSECOND, "cy", "null"),
        make_late_purchase(first_refresh + DAY, "bob", "0.004"),
        make_late_purchase(first_refresh + 2 * DAY, "cy", "0.004"),
        call(first_refresh + 2 * DAY + 5 * HOUR),
        make_late_purchase(first_refresh + 3 * DAY, "dee", "9"),
    ]
    tables = dict.fromkeys([USERS, ARCHIVE, DEDUP_LOG, BATCHES, TENANT_CHANGES], [])
    tables |= {TENANTS: [tenant()], EVENTS: hot_events, CALLS: calls}
    source = Dataset(spark, write_tables(tmp_path, tables))
    full_recompute = {
        DAILY_ACTIVE_USERS: daily_active_users,
        REVENUE_SUMMARY: revenue_summary,
        EVENT_TYPE_SUMMARY: event_type_summary,
    }
    warehouse = copy_warehouse(source)
    publish_counts = Counter()
    reads = []
    commit = warehouse.commit
    read_days = rollups.read_days

    def commit_and_verify(**changes):
        commit(**changes)
        for rollup in full_recompute.keys() & changes.get("replace", {}).keys():
            expected_df = full_recompute[rollup](warehouse.read(EVENTS)).select(
                *rollup.columns
            )
            assert sorted(warehouse.read(rollup).collect()) == sorted(
                expected_df.collect()
            )
            publish_counts[rollup] += 1

    def read_days_spy(*args):
        reads.append(args)
        return read_days(*args)

    warehouse.commit = commit_and_verify
    monkeypatch.setattr(rollups, "read_days", read_days_spy)
    job.catch_up(warehouse, source, first_refresh - HOUR)

    assert publish_counts == dict.fromkeys(full_recompute, 4)
    assert len(reads) == 1
