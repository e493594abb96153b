"""Event ingestion: parse, validate, deduplicate, write to monthly partitions and update users.

Events, the dedup log, users and the quarantine are updated in one atomic commit, so an interrupted
job leaves no partial changes. Ingestion is append-only, so its cost scales with the input size:
new user activity goes to a separate table and is merged on read, making it visible immediately.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.identifiers import canonical_uuid
from tallyhouse.operators import admission
from tallyhouse.operators.dedup import build_log_entries
from tallyhouse.operators.defaults import apply_defaults
from tallyhouse.operators.envelopes import parse_batches
from tallyhouse.operators.joins import (
    exclude_existing_rows,
    with_match_flag,
    find_existing_keys,
)
from tallyhouse.operators.profiles import outermost_activity
from tallyhouse.operators.scope import ADMINISTRATOR, Caller, write_violation
from tallyhouse.operators.validation import validate_events
from tallyhouse.sources.frames import union_all
from tallyhouse.sources.pruning import read_pruned_by_time
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import (
    BATCH_RECEIPTS,
    CALL_RECEIPTS,
    DEDUP_LOG,
    EVENT_KEY,
    EVENTS,
    REJECTED_CALLS,
    REJECTED_ENVELOPES,
    TENANTS,
    UNSYNCED_ACTIVITY,
    USERS,
    Table,
)
from tallyhouse.sources.warehouse import Mark, TableRows, Warehouse

# These columns make up most of an event's size and do not affect its outcome after validation.
_PAYLOAD_COLUMNS = ("event_name", "properties", "session_id")


def ingest_batches(
    warehouse: Warehouse, batches: DataFrame, caller: Caller = ADMINISTRATOR
) -> DataFrame:
    """Ingest batches of JSON envelopes in arrival order, applying each batch atomically.

    Returns one receipt per batch with its ``inserted`` and ``skipped`` counts and its ``status``:
    ``committed``, ``failed``, or ``denied`` if it has a new event for a tenant that ``caller`` is
    not authorized to write to. Receipts are persisted, so a redelivered batch gets its original
    receipt. If re-evaluated, it could succeed because of ids that later batches have logged.
    """
    _ingest_new_requests(warehouse, batches, caller)
    return warehouse.read(BATCH_RECEIPTS).join(batches, "batch_id", "left_semi")


def ingest_requests(
    warehouse: Warehouse, calls: DataFrame, batches: DataFrame, caller: Caller
) -> DataFrame:
    """Ingest calls and batches together in arrival order, each with its sender's permissions.

    A call is a single-event batch that specifies its own caller; ``caller`` applies to the batches.
    Calls sort before batches on ties. Returns receipts like :func:`ingest_batches`, keyed by
    ``request_kind`` and ``request_id``.
    """
    _ingest_new_requests(warehouse, batches, caller, calls)
    requests_by_kind = {
        "call": (CALL_RECEIPTS, calls),
        "batch": (BATCH_RECEIPTS, batches),
    }
    return union_all(
        warehouse.read(table)
        .join(requests, list(table.key), "left_semi")
        .select(F.lit(kind).alias("request_kind"), "*")
        .withColumnRenamed(*table.key, "request_id")
        for kind, (table, requests) in requests_by_kind.items()
    )


def ingest_batches_with_quarantine(
    warehouse: Warehouse, batches: DataFrame, caller: Caller = ADMINISTRATOR
) -> DataFrame:
    """Ingest the valid envelopes in each batch and quarantine the rest with a reject reason.

    Returns each envelope's ``outcome``: ``inserted``, ``skipped`` or ``rejected``. Envelopes for
    tenants that ``caller`` is not authorized to write to are also rejected. Rejected ids are not
    added to the dedup log, so the sender can correct the event and resend it.
    """
    with ScratchDir(warehouse.spark) as scratch:
        envelopes = scratch.keep(
            caller.refuse_foreign(
                validate_events(parse_batches(batches), warehouse.read(TENANTS))
            ).withColumn("reject_reason", F.coalesce("parse_error", "reject_reason"))
            # Keep the raw text only for envelopes that may be rejected.
            .withColumn(
                "envelope",
                F.when(F.col("reject_reason").isNotNull(), F.col("envelope")),
            )
        )
        classified_df = admission.classify_envelopes(
            envelopes.drop(*_PAYLOAD_COLUMNS), warehouse.read(DEDUP_LOG)
        )
        outcomes = scratch.keep(with_outcomes(warehouse, classified_df, envelopes))
        report = ScratchDir(warehouse.spark).keep(
            outcomes.select("batch_id", "envelope_index", "event_id", "outcome")
        )
        rejected_df = outcomes.where(F.col("verdict") == "rejected")
        events = _join_payloads(outcomes, envelopes, "batch_id")
        _commit(
            warehouse,
            outcomes,
            events,
            set_aside(warehouse, REJECTED_ENVELOPES, rejected_df),
        )
    return report


def ingest_calls(
    warehouse: Warehouse, calls: DataFrame, marks: Mapping[str, Mark] | None = None
) -> None:
    """Ingest individual typed events, dropping duplicate ids and quarantining invalid calls."""
    with ScratchDir(warehouse.spark) as scratch:
        validated_df = scratch.keep(validate_events(calls, warehouse.read(TENANTS)))
        accepted_df = admission.filter_accepted_calls(
            validated_df, warehouse.read(DEDUP_LOG)
        )
        outcomes = scratch.keep(with_outcomes(warehouse, accepted_df, validated_df))
        rejected_df = validated_df.where(F.col("reject_reason").isNotNull())
        quarantine_rows = set_aside(warehouse, REJECTED_CALLS, rejected_df)
        _commit(warehouse, outcomes, build_event_rows(outcomes), quarantine_rows, marks)


def sync_users(warehouse: Warehouse) -> None:
    """Merge unsynced activity into the users table so that readers can skip the join."""
    if warehouse.version.of(UNSYNCED_ACTIVITY):
        warehouse.commit(replace={USERS: warehouse.read(USERS)})


def next_ingest_marker(warehouse: Warehouse) -> dict[str, Mark]:
    """Return the marker each ingest updates so concurrent ingests cannot accept the same id."""
    return {"ingest.after_version": warehouse.version.number}


def set_aside(
    warehouse: Warehouse, quarantine: Table, rejected_df: DataFrame
) -> TableRows:
    """Return the distinct rejected rows to append, excluding those already in ``quarantine``."""
    distinct_df = rejected_df.select(*quarantine.columns).distinct()
    if quarantine.partitioning:
        existing_df = read_pruned_by_time(
            warehouse, quarantine, rejected_df, "received_at"
        )
    else:
        existing_df = warehouse.read(quarantine)
    return {quarantine: exclude_existing_rows(distinct_df, existing_df, quarantine.key)}


def with_outcomes(
    warehouse: Warehouse,
    classified_df: DataFrame,
    validated_df: DataFrame,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Add ``outcome``: ``inserted`` or ``skipped`` for accepted rows, otherwise the ``verdict``.

    An accepted event is skipped if its key already exists in hot storage, e.g. a replay of an event
    that was loaded directly or has expired from the dedup log. ``validated_df`` holds the same rows
    before classification. The key lookup is pruned by the event times of its valid rows, so it does
    not depend on the verdicts. With ``scratch``, the existing keys are materialized first, so a
    small set can be broadcast instead of shuffling a large input.
    """
    valid_df = validated_df.where(F.col("reject_reason").isNull())
    existing_keys = find_existing_keys(
        valid_df,
        read_pruned_by_time(warehouse, EVENTS, valid_df, "event_time"),
        EVENT_KEY,
    )
    existing_keys = scratch.keep(existing_keys) if scratch else existing_keys
    verdict = F.col("verdict")
    outcome = F.when(verdict != "accepted", verdict).when(F.col("is_stored"), "skipped")
    return with_match_flag(classified_df, existing_keys, EVENT_KEY, "is_stored").select(
        *classified_df.columns, outcome.otherwise("inserted").alias("outcome")
    )


def build_event_rows(outcomes: DataFrame) -> DataFrame:
    """Build the rows to append to the events table."""
    inserted_df = outcomes.where(F.col("outcome") == "inserted")
    return apply_defaults(inserted_df, EVENTS, F.col("received_at")).select(
        *EVENTS.columns
    )


def build_dedup_log_rows(outcomes: DataFrame) -> DataFrame:
    """Build dedup log rows for every accepted id, whether or not its event was inserted."""
    return build_log_entries(outcomes.where(F.col("verdict") == "accepted"))


def build_activity_rows(outcomes: DataFrame) -> DataFrame:
    """Build the user activity updates for the inserted events."""
    inserted_df = outcomes.where(F.col("outcome") == "inserted")
    return outermost_activity(
        inserted_df.withColumn("ingested_at", F.col("received_at"))
    )


def build_receipts(
    requests: DataFrame, outcomes: DataFrame, request_id_col: str
) -> DataFrame:
    """Build one receipt per request, including empty requests, with its ``received_at``."""
    outcome_names = ("failed", "denied", "inserted", "skipped")
    status = F.when(F.col("failed") > 0, "failed").when(F.col("denied") > 0, "denied")
    return (
        outcomes.select(request_id_col, "received_at", "outcome")
        .where(F.col(request_id_col).isNotNull())
        .unionByName(
            requests.select(request_id_col, "received_at"), allowMissingColumns=True
        )
        .groupBy(request_id_col, "received_at")
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in outcome_names
            )
        )
        .withColumn("status", status.otherwise("committed"))
    )


def _ingest_new_requests(
    warehouse: Warehouse,
    batches: DataFrame,
    caller: Caller,
    calls: DataFrame | None = None,
) -> None:
    """Ingest the requests that have no receipt yet and write their receipts."""
    pending = {
        BATCH_RECEIPTS: exclude_existing_rows(
            batches, warehouse.read(BATCH_RECEIPTS), ["batch_id"]
        )
    }
    incoming_df = parse_batches(pending[BATCH_RECEIPTS]).withColumn(
        "is_forbidden", caller.is_foreign()
    )
    if calls is not None:
        pending[CALL_RECEIPTS] = exclude_existing_rows(
            calls, warehouse.read(CALL_RECEIPTS), ["call_id"]
        )
        violation = write_violation(
            F.col("is_admin"), canonical_uuid(F.col("caller_tenant_id"))
        )
        envelope_columns = {
            "envelope_index": F.lit(0),
            "is_forbidden": violation.isNotNull(),
        }
        call_envelopes = pending[CALL_RECEIPTS].distinct().withColumns(envelope_columns)
        incoming_df = incoming_df.unionByName(call_envelopes, allowMissingColumns=True)
    all_permitted = caller.is_admin and calls is None
    admit = (
        admission.admit_whole_batches
        if all_permitted
        else admission.admit_permitted_batches
    )

    with ScratchDir(warehouse.spark) as scratch:
        # Calls have a null batch id, so they sort before batches on ties.
        arrival_order = F.struct("received_at", *(table.key[0] for table in pending))
        envelopes = scratch.keep(
            validate_events(incoming_df, warehouse.read(TENANTS))
            .withColumn("turn", arrival_order)
            .drop("envelope", "parse_error", "is_admin", "caller_tenant_id")
        )
        classified_df = admit(
            envelopes.drop(*_PAYLOAD_COLUMNS), warehouse.read(DEDUP_LOG), scratch
        )
        # Receipts omit reject reasons, and materializing them would compare a batch's copies again.
        classified_df = classified_df.drop("reject_reason", "is_forbidden")
        outcomes = scratch.keep_divided(
            with_outcomes(warehouse, classified_df, envelopes), "verdict"
        )
        receipts = {
            table: build_receipts(requests, outcomes, *table.key)
            for table, requests in pending.items()
        }
        accepted_df = outcomes.where(F.col("verdict") == "accepted")
        _commit(
            warehouse,
            accepted_df,
            _join_payloads(accepted_df, envelopes, "turn"),
            receipts,
        )


def _join_payloads(
    outcomes: DataFrame, envelopes: DataFrame, request_col: str
) -> DataFrame:
    """Join ``outcomes`` back to their payloads and build the rows for the events table."""
    join_keys = [request_col, "envelope_index"]
    return build_event_rows(
        envelopes.join(outcomes.select(*join_keys, "outcome"), join_keys)
    )


def _commit(
    warehouse: Warehouse,
    outcomes: DataFrame,
    events: DataFrame,
    extra_rows: TableRows,
    marks: Mapping[str, Mark] | None = None,
) -> None:
    derived_rows = {
        DEDUP_LOG: build_dedup_log_rows(outcomes),
        UNSYNCED_ACTIVITY: build_activity_rows(outcomes),
    }
    warehouse.commit(
        append={EVENTS: events, **derived_rows, **extra_rows},
        marks={**next_ingest_marker(warehouse), **(marks or {})},
    )
