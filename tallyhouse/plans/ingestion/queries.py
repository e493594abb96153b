"""Named queries that parse, validate and store incoming events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.jobs import ingest, load
from tallyhouse.jobs.catch_up import catch_up
from tallyhouse.operators import dedup, defaults, envelopes, validation
from tallyhouse.operators.scope import Caller
from tallyhouse.plans import AS_OF, TENANT_ID
from tallyhouse.sources.dataset import (
    open_tables,
    create_scratch_warehouse,
    create_working_copy,
)
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import (
    BATCHES,
    CALLS,
    CORE_TABLES,
    DEDUP_LOG,
    EVENT_FIELDS,
    EVENTS,
    TENANTS,
    USERS,
)

INGEST_TABLES = (TENANTS, USERS, EVENTS, DEDUP_LOG)


def parse_event_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON envelopes in pending batches into typed rows, flagging parse errors."""
    parsed = envelopes.parse_batches(open_tables(spark, folder).read(BATCHES))
    return parsed.select("batch_id", "envelope_index", *EVENT_FIELDS, "parse_error")


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending call with the first validation rule it fails, if any."""
    tables = open_tables(spark, folder)
    validated = validation.validate_events(tables.read(CALLS), tables.read(TENANTS))
    return validated.select("call_id", "event_id", "reject_reason").distinct()


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return one pending call per event ID not yet in the dedup log, and log those IDs."""
    tables = open_tables(spark, folder)
    warehouse = create_working_copy(tables, [DEDUP_LOG])
    output_columns = [
        "event_id",
        "call_id",
        "tenant_id",
        "user_id",
        "event_name",
        "event_time",
    ]
    calls = tables.read(CALLS).select(*output_columns, "received_at")
    new_events = ScratchDir(spark).keep(
        dedup.dedup_events(calls, warehouse.read(DEDUP_LOG))
    )
    warehouse.commit(append={DEDUP_LOG: dedup.build_log_entries(new_events)})
    return new_events.select(*output_columns, "copies")


def apply_defaults(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Prepare pending calls for a direct load by filling missing values with defaults."""
    calls = (
        open_tables(spark, folder)
        .read(CALLS)
        .select("call_id", "received_at", *EVENT_FIELDS)
        .distinct()
        .withColumn("id_is_new", F.col("event_id").isNull())
    )
    with_defaults = defaults.apply_defaults(
        calls, EVENTS, timestamp_literal(as_of), ["call_id", "received_at"]
    )
    return with_defaults.select("call_id", *EVENTS.columns, "id_is_new")


def write_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write events partitioned by month; return row counts and time ranges per month and tenant."""
    warehouse = create_scratch_warehouse(spark)
    load.write_events(warehouse, open_tables(spark, folder).read(EVENTS))
    return (
        warehouse.scan(EVENTS)
        .groupBy("event_month", "tenant_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def bulk_load_warehouse(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Bulk load tenants, profiles and events into a new warehouse; return a per-tenant report."""
    warehouse = create_scratch_warehouse(spark)
    load.bulk_load(warehouse, open_tables(spark, folder), as_of)
    return load.build_load_report(warehouse)


def ingest_event_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest pending batches in order, each atomically, and return a receipt per batch."""
    tables = open_tables(spark, folder)
    return ingest.ingest_batches(
        create_working_copy(tables, INGEST_TABLES), tables.read(BATCHES)
    )


def ingest_batch_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest pending batches, quarantine invalid envelopes and return each envelope's outcome."""
    tables = open_tables(spark, folder)
    warehouse = create_working_copy(tables, INGEST_TABLES)
    return ingest.ingest_batches_with_quarantine(warehouse, tables.read(BATCHES))


def scoped_ingest(
    spark: SparkSession, folder: str, tenant_id: str = TENANT_ID
) -> DataFrame:
    """Ingest pending calls and one tenant's batches under caller permissions; return receipts."""
    tables = open_tables(spark, folder)
    caller = Caller(tenant_id)
    warehouse = create_working_copy(tables, INGEST_TABLES)
    return ingest.ingest_requests(
        warehouse, tables.read(CALLS), tables.read(BATCHES), caller
    )


def catch_up_after_outage(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Process the input backlog, running scheduled jobs as they come due; return an hourly log."""
    tables = open_tables(spark, folder)
    linked_tables = [table for table in CORE_TABLES if table != EVENTS]
    warehouse = create_working_copy(tables, linked_tables, divided=[EVENTS], sort=False)
    return catch_up(warehouse, tables, down_since=as_of)
