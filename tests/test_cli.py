"""End-to-end tests for the CLI workflows documented in the README."""

import shlex

import pytest

from tallyhouse import Warehouse
from tallyhouse.cli import main
from tallyhouse.sources import tables
from tests.builders import (
    BLOG,
    DAY,
    NOW,
    SHOP,
    at,
    batch,
    call,
    change,
    envelope,
    event,
    dedup_log_entry,
    three_tenants,
    uuid,
    write_rows,
    write_tables,
)

AS_OF_ARG = f"--as-of {NOW.isoformat()}"


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a command, checks its exit status and returns its output."""

    def run_command(command_line: str, status: int = 0) -> str:
        assert main(shlex.split(command_line)) == status
        return "".join(capsys.readouterr())

    return run_command


def test_load_backup_and_restore(spark, run, tmp_path):
    live = tmp_path / "live"
    restored = tmp_path / "restored"
    events = [event(NOW - n * DAY / 4, user_id=f"user{n % 9}") for n in range(300)]
    rows_by_table = {
        tables.TENANTS: three_tenants(),
        tables.USERS: [],
        tables.EVENTS: events,
    }
    write_tables(tmp_path / "demo", rows_by_table)
    run(f"load --input {tmp_path}/demo --warehouse {live} {AS_OF_ARG}")
    assert (
        "unbuilt_rollups"
        in run(f"verify --warehouse {live}", status=1).splitlines()[-1]
    )
    assert "FAIL" not in run(f"maintain --warehouse {live} {AS_OF_ARG}")
    assert "Some name" in run(f"query funnel --input {live}")

    snapshot = run(f"backup --warehouse {live} --output {tmp_path}/backups").strip()
    assert "300" in run(f"verify-backup --snapshot {snapshot}")
    run(f"restore --snapshot {snapshot} --warehouse {restored}")
    run(f"query session_gap_flags --input {restored} --save-to {tmp_path}/flags")
    assert spark.read.parquet(f"{tmp_path}/flags").count() == 300


def test_ingests_all_input_types(spark, run, warehouse_of, tmp_path):
    location = warehouse_of({tables.TENANTS: three_tenants()}).root.location
    pending = {
        tables.BATCHES: [
            batch(1, [envelope(), envelope(tenant_id=BLOG), "{broken on purpose"])
        ],
        tables.USER_IMPORTS: [
            {"import_id": 1, "tenant_id": SHOP, "user_id": "imported"}
        ],
        tables.TENANT_CHANGES: [
            change(1, "insert"),
            change(2, "delete", tenant_id=BLOG),
        ],
    }
    path_args = f"--input {write_tables(tmp_path, pending)} --warehouse {location}"
    write_rows(tmp_path / "inbox" / "0.parquet", tables.CALLS, [call(NOW + DAY)])

    assert "failed" in run(f"ingest {path_args}")
    assert "rejected" in run(f"ingest {path_args} --quarantine")
    run(f"refresh daily --warehouse {location}")
    run(f"stream ingest --inbox {tmp_path}/inbox --warehouse {location}")
    run(f"merge-arrivals --warehouse {location} --since {NOW.isoformat()}")
    run(f"import-profiles {path_args}")
    assert "missing name or slug" in run(f"tenants register {path_args}")
    assert "remove to complete the erasure" in run(f"erase {path_args}", status=1)
    assert "dau_7day_avg" in run(
        f"dashboard --warehouse {location} --tenant {SHOP.upper()}"
    )

    warehouse = Warehouse.open(spark, location)
    output_tables = (tables.EVENTS, tables.USERS, tables.DAILY_ACTIVE_USERS)
    assert [warehouse.read(table).count() for table in output_tables] == [2, 2, 2]


def test_retention_and_exports(run, warehouse_of, tmp_path):
    rows_by_table = {
        tables.TENANTS: three_tenants(),
        tables.EVENTS: [
            event(at("2025-01-05")),
            event(at("2025-02-05")),
            event(tenant_id=BLOG),
        ],
        tables.DEDUP_LOG: [dedup_log_entry(uuid(1), NOW - DAY)],
    }
    location = warehouse_of(rows_by_table).root.location
    warehouse_arg = f"--warehouse {location}"

    assert run(f"status {warehouse_arg} {AS_OF_ARG}").count("ELIGIBLE") == 2
    assert run(f"lifecycle {warehouse_arg} {AS_OF_ARG} --dry-run").count("DRY RUN") == 4
    assert "rows_copied=1" in run(f"archive events_2025_01 {warehouse_arg}")
    assert "events_2025_02" in run(f"drop-expired {warehouse_arg} {AS_OF_ARG}")
    assert len(run(f"retired {warehouse_arg}").split()) == 2
    assert (
        run(f"purge {warehouse_arg} {AS_OF_ARG} --retain-hours 1")
        == "1 ids forgotten\n"
    )
    assert run(f"compact {warehouse_arg}") == "0 folders merged\n"

    assert SHOP not in run(f"query tenant_overview --input {location} --tenant {BLOG}")
    june_args = "--set start 2026-06-01 --set end 2026-07-01"
    assert "|1 " in run(
        f"query tenant_range_count --input {location} --tenant {BLOG} {june_args}"
    )
    assert "tenant id is required" in run(
        f"export {warehouse_arg} --output {tmp_path}/one", status=1
    )
    assert str(tmp_path) in run(
        f"export {warehouse_arg} --tenant {BLOG} --output {tmp_path}/one"
    )
    assert "export-000001" in run(f"export-all {warehouse_arg} --output {tmp_path}/all")
    assert "|0 " in run(f"query tenant_range_count --input {location}")
    assert "not a tenant id" in run(
        f"query funnel --input {location} --tenant blog", status=1
    )
    assert "never been built" in run(f"dashboard {warehouse_arg}", status=1)
    assert run(f"compact-events {warehouse_arg}") == "0 months compacted\n"
    run(
        f"restore-tenant {warehouse_arg} --tenant {BLOG} --export {tmp_path}/one --output {tmp_path}/own"
    )


def test_scoring_requires_a_trained_model(run, warehouse_of):
    warehouse_arg = (
        f"--warehouse {warehouse_of({tables.EVENTS: [event(NOW - DAY)]}).root.location}"
    )
    assert "never been built" in run(
        f"score lapsed {warehouse_arg} {AS_OF_ARG}", status=1
    )
    assert "brier_score" in run(f"train lapsed {warehouse_arg} {AS_OF_ARG}")
    assert "0.5" in run(f"score lapsed {warehouse_arg} {AS_OF_ARG}")
    assert "ann" in run(f"segment {warehouse_arg}")


def test_invalid_arguments_produce_clear_errors(run, tmp_path):
    assert "dau_live: " in run("queries")
    assert "no query named" in run(f"query nonsense --input {tmp_path}", status=1)
    assert "no parameter" in run(
        f"query funnel --input {tmp_path} --set colour red", status=1
    )
    assert "no warehouse" in run(f"refresh all --warehouse {tmp_path}", status=1)
