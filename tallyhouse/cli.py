"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.dates import as_utc
from tallyhouse.jobs import (
    backup,
    export,
    ingest,
    lifecycle,
    load,
    maintenance,
    rollups,
    tenants,
)
from tallyhouse.jobs.catch_up import catch_up
from tallyhouse.jobs.compaction import TARGET_FILE_BYTES, compact, compact_events
from tallyhouse.jobs.integrity import HealthReport, verify_integrity
from tallyhouse.jobs.tenant_restore import restore_tenant
from tallyhouse.models.features import HORIZON_DAYS
from tallyhouse.models.propensity import (
    TRAINING_PERIODS,
    PropensityModel,
    evaluation_table,
    train_and_test,
)
from tallyhouse.models.segments import segment_users
from tallyhouse.operators.scope import ADMINISTRATOR, Caller
from tallyhouse.plans.catalog import discover_queries
from tallyhouse.policy import DEDUP_HOURS, RETAIN_MONTHS
from tallyhouse.session import build_session
from tallyhouse.sources import tables
from tallyhouse.sources.dataset import Dataset, open_tables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import intake, journeys, metrics
from tallyhouse.streaming.runtime import await_stream, read_stream

_MAX_DISPLAY_ROWS = 50

_ROLLUP_SETS = {
    "daily": tables.DAILY_ROLLUPS,
    "weekly": tables.WEEKLY_ROLLUPS,
    "all": tables.ROLLUPS,
    "sketches": (tables.USER_SKETCHES,),
}
_TENANT_JOBS = {
    "register": tenants.register_tenants,
    "update": tenants.update_tenants,
    "delete": tenants.delete_tenants,
}
_STREAMS = {
    "ingest": (tables.CALLS, intake.stream_ingest),
    "dedup": (tables.CALLS, intake.stream_dedup),
    "user-activity": (tables.CALLS, intake.stream_user_activity),
    "health": (tables.CALLS, intake.stream_ingest_health),
    "dau": (tables.EVENTS, metrics.stream_dau),
    "revenue": (tables.EVENTS, metrics.stream_revenue),
    "sessions": (tables.EVENTS, journeys.stream_sessions),
    "funnel": (tables.EVENTS, journeys.stream_funnel),
    "carts": (tables.EVENTS, journeys.stream_cart_conversion),
}


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


_ARGUMENTS = {
    "--warehouse": {"required": True, "dest": "warehouse_folder", "metavar": "FOLDER"},
    "--input": {
        "required": True,
        "metavar": "FOLDER",
        "help": "holds <table name>.parquet",
    },
    "--output": {"required": True, "metavar": "FOLDER"},
    "--inbox": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where Parquet files arrive",
    },
    "--snapshot": {"required": True, "metavar": "FOLDER"},
    "--export": {
        "required": True,
        "metavar": "FOLDER",
        "help": "as printed by the export command",
    },
    "--save-to": {
        "metavar": "FOLDER",
        "help": "write the whole result here instead of showing it",
    },
    "--tenant": {"metavar": "ID", "help": "the tenant to act for"},
    "--as-of": {
        "type": _parse_timestamp,
        "metavar": "TIME",
        "help": "the job's clock (default: now)",
    },
    "--set": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("PARAMETER", "VALUE"),
    },
    "--since": {"type": _parse_timestamp, "metavar": "TIME", "required": True},
    "--every": {
        "metavar": "INTERVAL",
        "help": "such as '5 minutes' (default: catch up and stop)",
    },
    "--retain-months": {"type": int, "default": RETAIN_MONTHS},
    "--retain-hours": {"type": int, "default": DEDUP_HOURS},
    "--periods": {
        "type": int,
        "default": TRAINING_PERIODS,
        "help": "of 30 days, to learn from",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size to merge up to",
    },
    "--dry-run": {"action": "store_true", "help": "report, but change nothing"},
    "--no-archive": {"action": "store_true", "help": "discard expired months"},
    "--quarantine": {
        "action": "store_true",
        "help": "set bad envelopes aside, keep the others",
    },
    "name": {"help": "as shown by the queries command"},
    "month": {"help": "such as events_2025_03"},
    "rollups": {"choices": _ROLLUP_SETS},
    "requests": {"choices": _TENANT_JOBS},
    "stream": {"choices": _STREAMS},
    "outcome": {"choices": ["lapsed", "purchased"]},
}


class _CommandContext(Namespace):
    """Parsed CLI arguments and the lazily initialized resources they refer to."""

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.open(self.spark, self.warehouse_folder)

    @cached_property
    def now(self) -> datetime:
        return self.as_of or datetime.now(UTC)

    @cached_property
    def caller(self) -> Caller:
        return ADMINISTRATOR if self.tenant is None else Caller(self.tenant)

    def pending(self, table: tables.Table) -> DataFrame:
        return Dataset(self.spark, self.input).read(table)

    def deliver(self, result: DataFrame) -> DataFrame | None:
        return result.write.parquet(self.save_to) if self.save_to else result


_Command = Callable[[_CommandContext], object]
_COMMANDS: dict[str, tuple[_Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the job aborts or a check fails."""
    parser = ArgumentParser(
        prog="tallyhouse", description="Multi-tenant product analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    run = parser.parse_args(argv, _CommandContext())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        _print_result(run.command(run))
    except TallyhouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _command(name: str, *arguments: str) -> Callable[[_Command], _Command]:
    def register(command: _Command) -> _Command:
        _COMMANDS[name] = (command, arguments)
        return command

    return register


def _print_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)


def _report_health(run: _CommandContext, health: HealthReport) -> None:
    _print_result(health.report(run.spark))
    health.require_pass()


@_command("queries")
def _list_queries(run: _CommandContext) -> list[str]:
    """List the named queries."""
    return [
        f"{name}: {query.__doc__}" for name, query in sorted(discover_queries().items())
    ]


@_command("query", "name", "--input", "--tenant", "--as-of", "--set", "--save-to")
def _run_query(run: _CommandContext) -> DataFrame | None:
    """Run a named, read-only query against a warehouse or a directory of tables."""
    query = discover_queries().get(run.name)
    if query is None:
        raise TallyhouseError(f"there is no query named {run.name}")
    parameters = inspect.signature(query).parameters
    defaults = {"as_of": run.now, "tenant_id": run.caller.tenant_id}
    kwargs = {
        name: value for name, value in defaults.items() if value and name in parameters
    }
    for name, text in run.set:
        if name not in parameters:
            raise TallyhouseError(f"{run.name} has no parameter {name}")
        kwargs[name] = {datetime: _parse_timestamp, int: int}.get(
            parameters[name].annotation, str
        )(text)
    source = open_tables(run.spark, run.input)
    if run.tenant is not None:
        source = run.caller.view(source)
    return run.deliver(query(run.spark, source, **kwargs))


@_command("dashboard", "--warehouse", "--tenant", "--save-to")
def _show_dashboard(run: _CommandContext) -> DataFrame | None:
    """Show the daily dashboard from materialized rollups, without scanning events."""
    return run.deliver(rollups.dashboard(run.caller.view(run.warehouse)))


@_command("train", "outcome", "--warehouse", "--as-of", "--periods")
def _train(run: _CommandContext) -> DataFrame:
    """Train and save a churn or purchase propensity model, and evaluate it on the last 30 days."""
    cutoff = run.now - timedelta(days=HORIZON_DAYS)
    events = run.warehouse.read(tables.EVENTS)
    train_and_test(events, cutoff, run.outcome, run.warehouse, run.periods)
    return run.warehouse.read(evaluation_table(run.outcome))


@_command("score", "outcome", "--warehouse", "--as-of", "--save-to")
def _score(run: _CommandContext) -> DataFrame | None:
    """Score active users with the saved model."""
    model = PropensityModel.load(run.warehouse, run.outcome)
    return run.deliver(model.score(run.warehouse.read(tables.EVENTS), run.now))


@_command("segment", "--warehouse", "--save-to")
def _segment(run: _CommandContext) -> DataFrame | None:
    """Cluster users by behavior, and save each segment's centroid and size."""
    return run.deliver(segment_users(run.warehouse.read(tables.EVENTS), run.warehouse))


@_command("load", "--input", "--warehouse", "--as-of")
def _load(run: _CommandContext) -> DataFrame:
    """Bulk load tenant, user and event files into a new warehouse."""
    warehouse = Warehouse(run.spark, run.warehouse_folder)
    load.bulk_load(warehouse, Dataset(run.spark, run.input), run.now)
    return load.build_load_report(warehouse)


@_command("ingest", "--input", "--warehouse", "--tenant", "--quarantine")
def _ingest(run: _CommandContext) -> DataFrame:
    """Ingest batches of JSON envelopes."""
    batches = run.pending(tables.BATCHES)
    if run.quarantine:
        outcomes = ingest.ingest_batches_with_quarantine(
            run.warehouse, batches, run.caller
        )
        return outcomes.groupBy("outcome").count()
    return (
        ingest.ingest_batches(run.warehouse, batches, run.caller)
        .groupBy("status")
        .count()
    )


@_command("ingest-requests", "--input", "--warehouse", "--tenant")
def _ingest_requests(run: _CommandContext) -> DataFrame:
    """Ingest calls and batches together, enforcing each sender's permissions."""
    calls = run.pending(tables.CALLS)
    batches = run.pending(tables.BATCHES)
    receipts = ingest.ingest_requests(run.warehouse, calls, batches, run.caller)
    return receipts.groupBy("request_kind", "status").count()


@_command("stream", "stream", "--inbox", "--warehouse", "--every")
def _stream(run: _CommandContext) -> None:
    """Run a streaming query over the calls or events arriving in a directory."""
    table, start_stream = _STREAMS[run.stream]
    stream_df = read_stream(run.spark, run.inbox, table.schema)
    await_stream(start_stream(stream_df, run.warehouse, run.every))


@_command("sync-users", "--warehouse")
def _sync_users(run: _CommandContext) -> None:
    """Merge the activity recorded during ingestion into the users table."""
    ingest.sync_users(run.warehouse)


@_command("catch-up", "--input", "--warehouse", "--since")
def _catch_up(run: _CommandContext) -> DataFrame:
    """Process the backlog from an outage, including missed scheduled jobs."""
    log = catch_up(run.warehouse, Dataset(run.spark, run.input), run.since)
    return log.groupBy("step", "outcome").sum("row_count").orderBy("step", "outcome")


@_command("import-profiles", "--input", "--warehouse", "--tenant", "--as-of")
def _import_profiles(run: _CommandContext) -> None:
    """Merge imported profiles into the users table."""
    load.import_profiles(
        run.warehouse, run.pending(tables.USER_IMPORTS), run.now, run.caller
    )


@_command("tenants", "requests", "--input", "--warehouse", "--tenant")
def _apply_tenant_requests(run: _CommandContext) -> DataFrame:
    """Apply tenant requests of one type, and show the rejected ones."""
    start_version = run.warehouse.version
    _TENANT_JOBS[run.requests](
        run.warehouse, run.pending(tables.TENANT_CHANGES), run.caller
    )
    return run.warehouse.read_added(tables.REJECTED_CHANGES, start_version)


@_command("upkeep", "--input", "--warehouse", "--tenant", "--as-of", "--save-to")
def _apply_admin_requests(run: _CommandContext) -> DataFrame | None:
    """Apply profile imports and then all tenant requests, and show the outcome of each."""
    imports = run.pending(tables.USER_IMPORTS)
    changes = run.pending(tables.TENANT_CHANGES)
    return run.deliver(
        tenants.apply_admin_requests(
            run.warehouse, imports, changes, run.caller, run.now
        )
    )


@_command("erase", "--input", "--warehouse")
def _erase(run: _CommandContext) -> None:
    """Erase deleted tenants' data from every table. Fails if stale files may still contain it."""
    erasure = tenants.erase_tenants(run.warehouse, run.pending(tables.TENANT_CHANGES))
    _print_result(
        [
            f"{table.name}: {count} rows removed"
            for table, count in erasure.rows_removed.items()
        ]
    )
    if erasure.left_on_disk:
        _print_result(
            [
                f"remove to complete the erasure: {folder}"
                for folder in erasure.left_on_disk
            ]
        )
        raise TallyhouseError(
            "the erasure is not complete until the listed folders are removed"
        )


@_command("refresh", "rollups", "--warehouse")
def _refresh(run: _CommandContext) -> None:
    """Recompute rollups from the events in hot storage."""
    rollups.refresh(run.warehouse, _ROLLUP_SETS[run.rollups])


@_command("merge-arrivals", "--warehouse", "--since")
def _merge_arrivals(run: _CommandContext) -> None:
    """Incrementally update the daily rollups for dates with newly ingested events."""
    rollups.merge_arrivals(run.warehouse, run.since, tables.DAILY_ROLLUPS)


@_command("status", "--warehouse", "--as-of", "--retain-months")
def _show_status(run: _CommandContext) -> DataFrame:
    """Show the size, age and retention status of each monthly partition in hot storage."""
    return lifecycle.lifecycle_status(run.warehouse, run.now, run.retain_months)


@_command(
    "lifecycle",
    "--warehouse",
    "--as-of",
    "--retain-months",
    "--no-archive",
    "--dry-run",
)
def _lifecycle(run: _CommandContext) -> DataFrame:
    """Archive or drop expired monthly partitions, and purge the dedup log."""
    return lifecycle.run_lifecycle(
        run.warehouse, run.now, run.retain_months, not run.no_archive, run.dry_run
    )


@_command("archive", "month", "--warehouse", "--as-of", "--dry-run")
def _archive(run: _CommandContext) -> lifecycle.ArchivedMonth:
    """Archive one monthly partition."""
    return lifecycle.archive_partition(run.warehouse, run.month, run.now, run.dry_run)


@_command("drop-expired", "--warehouse", "--as-of", "--retain-months", "--dry-run")
def _drop_expired(run: _CommandContext) -> DataFrame:
    """Drop expired monthly partitions without archiving them."""
    return lifecycle.drop_old_partitions(
        run.warehouse, run.now, run.retain_months, run.dry_run
    )


@_command("purge", "--warehouse", "--as-of", "--retain-hours")
def _purge(run: _CommandContext) -> str:
    """Purge expired event ids from the dedup log."""
    return f"{lifecycle.purge_dedup_log(run.warehouse, run.now, run.retain_hours)} ids forgotten"


@_command("maintain", "--warehouse", "--as-of", "--retain-months")
def _maintain(run: _CommandContext) -> None:
    """Refresh all rollups, run the lifecycle job, then verify warehouse integrity."""
    _report_health(
        run, maintenance.run_maintenance(run.warehouse, run.now, run.retain_months)
    )


@_command("verify", "--warehouse")
def _verify(run: _CommandContext) -> None:
    """Run integrity checks on a warehouse."""
    _report_health(run, verify_integrity(run.warehouse))


@_command("compact", "--warehouse")
def _compact(run: _CommandContext) -> str:
    """Compact the small files produced by frequent writes."""
    compacted_count = sum(
        compact(run.warehouse, table) for table in tables.WAREHOUSE_TABLES
    )
    return f"{compacted_count} folders merged"


@_command("compact-events", "--warehouse", "--file-bytes")
def _compact_events(run: _CommandContext) -> str:
    """Compact hot monthly partitions to the target file size, and verify the rows are unchanged."""
    return f"{len(compact_events(run.warehouse, run.file_bytes))} months compacted"


@_command("retired", "--warehouse")
def _list_retired_folders(run: _CommandContext) -> list[str]:
    """List directories that no table references. They are safe to delete when no job is running."""
    return [run.warehouse.root / name for name in run.warehouse.retired_folders()]


@_command("backup", "--warehouse", "--output", "--as-of")
def _backup(run: _CommandContext) -> str:
    """Write a verified snapshot to a new subdirectory, and print its path."""
    return backup.take_snapshot(run.warehouse, run.output, run.now).folder.location


@_command("verify-backup", "--snapshot")
def _verify_backup(run: _CommandContext) -> DataFrame:
    """Verify a snapshot against its manifest without restoring it."""
    snapshot = backup.Snapshot(run.spark, run.snapshot)
    snapshot.verify()
    return snapshot.report()


@_command("restore", "--snapshot", "--warehouse")
def _restore(run: _CommandContext) -> None:
    """Restore a snapshot into a new warehouse, rebuild its rollups and verify its integrity."""
    backup.restore_snapshot(
        backup.Snapshot(run.spark, run.snapshot), run.warehouse_folder
    )


@_command("export", "--warehouse", "--tenant", "--output")
def _export(run: _CommandContext) -> str:
    """Export one tenant's events from hot storage, and print the export path."""
    return export.export_tenant(run.warehouse, run.tenant, run.output).location


@_command("export-all", "--warehouse", "--output")
def _export_all(run: _CommandContext) -> str:
    """Export every tenant's whole history, and print the folder that holds one for each."""
    return export.export_all_tenants(run.warehouse, run.output).location


@_command("restore-tenant", "--tenant", "--export", "--warehouse", "--output")
def _restore_tenant(run: _CommandContext) -> None:
    """Build a new warehouse from one tenant's export and its row in the live warehouse."""
    restore_tenant(run.tenant, run.export, run.warehouse, run.output)
