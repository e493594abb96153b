"""Apply tenant insert, update and delete requests.

Requests are ordered by the sequence key ``turn``, which is ``(requested_at, change_id)``. A tenant
owns its id and slug between the sequence keys ``since`` and ``until``; ``until`` is null unless it
is deleted. Tenants and their requests come from administrators and do not grow with traffic, so
windows over them need no skew handling.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.defaults import apply_defaults
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.operators.validation import any_null
from tallyhouse.policy import PLAN_TYPES
from tallyhouse.sources.frames import union_all
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import TENANT_CHANGES, TENANTS

_UNIQUE_COLUMNS = ("tenant_id", "slug")
_UPDATABLE_COLUMNS = ("name", "plan_type", "is_active")

# Insert request verdicts that do not count as rejections.
_ADMITTED = "admitted"
_GRANTED_EARLIER = "granted by an earlier run"


class TenantChangeResult(NamedTuple):
    """The resulting tenants, and the rejected requests with their ``reject_reason``."""

    tenants: DataFrame
    refused: DataFrame


def register_tenants(tenants: DataFrame, changes: DataFrame) -> TenantChangeResult:
    """Apply ``insert`` requests in order, rejecting any whose id or slug is already in use."""
    lifetimes, rejected = _build_lifetimes(tenants, changes, deletions=None)
    return TenantChangeResult(lifetimes.select(*TENANTS.columns), rejected)


def update_tenants(tenants: DataFrame, changes: DataFrame) -> TenantChangeResult:
    """Apply ``update`` requests. Each sets ``updated_at``, even if no other value changes."""
    updates, rejected = _validate_updates(changes)

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("turn"))).alias(
            name
        )

    update_columns = (*_UPDATABLE_COLUMNS, "updated_at")
    latest = updates.groupBy("tenant_id").agg(
        F.struct(*map(last_non_null, update_columns)).alias("new")
    )
    updated = tenants.join(latest, "tenant_id", "left").withColumns(
        {name: F.coalesce(f"new.{name}", name) for name in update_columns}
    )
    return TenantChangeResult(updated.select(*TENANTS.columns), rejected)


def exclude_deleted_tenants(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter out rows whose tenant has a ``delete`` request."""
    return df.join(
        _filter_requests(changes, "delete"), "tenant_id", "left_anti"
    ).select(*df.columns)


def tenant_history(tenants: DataFrame, changes: DataFrame) -> TenantChangeResult:
    """Build the SCD Type 2 tenant history by applying inserts, updates and deletes in order.

    Each version is valid over ``[valid_from, valid_to)``; a null bound is open-ended. Deleting a
    tenant frees its id and slug for reuse. ``registered_at`` is null for pre-existing tenants.
    """
    lifetimes, rejected_inserts = _build_lifetimes(
        tenants, changes, _filter_requests(changes, "delete")
    )
    updates, rejected_updates = _validate_updates(changes)
    return TenantChangeResult(
        _build_state_history(lifetimes, updates),
        rejected_inserts.unionByName(rejected_updates),
    )


def apply_changes(
    tenants: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply all requests in order and return the final tenants and each request's ``outcome``.

    The outcome is ``inserted``, ``updated`` or ``deleted``; ``no match`` if the tenant to update
    or delete did not exist at that point; or ``rejected``, with a ``reject_reason``.
    """
    lifetimes, rejected_inserts = _build_lifetimes(
        tenants, changes, _filter_requests(changes, "delete")
    )
    kind = F.col("change_kind")
    sequence_key = F.struct("requested_at", "change_id")
    since, until = F.col("since"), F.col("until")
    matched = (
        changes.join(lifetimes.select("tenant_id", since, until), "tenant_id")
        .where((since < sequence_key) & (until.isNull() | (sequence_key <= until)))
        .select("change_id")
        .distinct()
    )
    is_unmatched = kind.isin("update", "delete") & ~F.col("is_matched")
    reason = (
        F.when(kind == "insert", F.col("reject_reason"))
        .when(
            kind == "update",
            F.when(~is_unmatched & _has_unknown_plan(), "unknown plan"),
        )
        .when(~kind.eqNullSafe("delete"), "unknown change_kind")
    )
    outcome = F.when(is_unmatched, "no match").when(reason.isNotNull(), "rejected")
    for name, label in {
        "insert": "inserted",
        "update": "updated",
        "delete": "deleted",
    }.items():
        outcome = outcome.when(kind == name, label)
    outcomes = (
        with_match_flag(changes.distinct(), matched, ["change_id"], "is_matched")
        .join(
            rejected_inserts.select("change_id", "reject_reason"), "change_id", "left"
        )
        .select(
            *changes.columns, reason.alias("reject_reason"), outcome.alias("outcome")
        )
    )
    current = _build_state_history(lifetimes, _validate_updates(changes)[0]).where(
        F.col("valid_to").isNull()
    )
    return current.select(*TENANTS.columns), outcomes


def _build_state_history(lifetimes: DataFrame, updates: DataFrame) -> DataFrame:
    matched_updates = updates.join(
        lifetimes.select("tenant_id", "since", "until"), "tenant_id"
    ).where(_is_within(F.col("turn"), F.col("since"), F.col("until")))
    window = Window.partitionBy("tenant_id", "since").orderBy("turn")
    states = (
        lifetimes.withColumn("turn", F.col("since"))
        .unionByName(matched_updates, allowMissingColumns=True)
        .select(
            *(
                F.last(name, ignorenulls=True).over(window).alias(name)
                for name in TENANTS.columns
            ),
            F.col("since.requested_at").alias("registered_at"),
            F.col("turn.requested_at").alias("valid_from"),
            F.coalesce(F.lead("turn").over(window), "until")["requested_at"].alias(
                "valid_to"
            ),
        )
    )
    return states.where(
        F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
    )


def is_valid_at(timestamp: Column) -> Column:
    """Check whether a :func:`tenant_history` row is in effect at ``timestamp``."""
    return _is_within(timestamp, F.col("valid_from"), F.col("valid_to"))


def with_call_counts(states: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``call_count``: the calls received while each :func:`tenant_history` row was in effect."""
    distinct_calls = calls.select("call_id", "tenant_id", "received_at").distinct()
    matched_calls = distinct_calls.join(states, "tenant_id").where(
        is_valid_at(F.col("received_at"))
    )
    return (
        states.unionByName(matched_calls, allowMissingColumns=True)
        .groupBy(*states.columns)
        .agg(F.count("call_id").alias("call_count"))
    )


def _is_within(value: Column, start: Column, end: Column) -> Column:
    return (start.isNull() | (start <= value)) & (end.isNull() | (value < end))


def _filter_requests(changes: DataFrame, kind: str) -> DataFrame:
    sequence_key = F.struct("requested_at", "change_id")
    return (
        changes.where(F.col("change_kind") == kind)
        .distinct()
        .withColumn("turn", sequence_key)
    )


def _has_unknown_plan() -> Column:
    return F.col("plan_type").isNotNull() & ~F.col("plan_type").isin(*PLAN_TYPES)


def _validate_updates(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split update requests into valid and rejected DataFrames."""
    requests = _filter_requests(changes, "update")
    valid = requests.where(~_has_unknown_plan()).select(
        "tenant_id",
        "turn",
        *_UPDATABLE_COLUMNS,
        F.col("requested_at").alias("updated_at"),
    )
    rejected = requests.where(_has_unknown_plan()).select(
        *TENANT_CHANGES.columns, F.lit("unknown plan").alias("reject_reason")
    )
    return valid, rejected


def _build_lifetimes(
    tenants: DataFrame, changes: DataFrame, deletions: DataFrame | None
) -> TenantChangeResult:
    """Return existing and new tenants with ``since`` and ``until``, plus the rejected inserts."""
    validation_error = F.when(any_null("name", "slug"), "missing name or slug").when(
        _has_unknown_plan(), "unknown plan"
    )
    requests = _filter_requests(changes, "insert").select(
        *_UNIQUE_COLUMNS,
        *_UPDATABLE_COLUMNS,
        F.col("turn").alias("since"),
        F.struct(*TENANT_CHANGES.columns).alias("request"),
        validation_error.alias("verdict"),
    )
    candidates = apply_defaults(
        requests, TENANTS, F.col("since.requested_at"), ["since", "slug"]
    )
    # A sequence key with null fields sorts before every real request.
    min_sequence_key = F.struct(
        F.lit(None).cast("timestamp").alias("requested_at"),
        F.lit(None).cast("bigint").alias("change_id"),
    )
    existing = _with_lifetime_end(
        tenants.withColumn("since", min_sequence_key), deletions
    )
    resolved = _resolve_insert_conflicts(
        _with_lifetime_end(candidates, deletions), existing
    )

    verdict = F.col("verdict")
    rejected = resolved.where(~verdict.isin(_ADMITTED, _GRANTED_EARLIER))
    return TenantChangeResult(
        existing.unionByName(
            resolved.where(verdict == _ADMITTED).select(*existing.columns)
        ),
        rejected.select("request.*", verdict.alias("reject_reason")),
    )


def _with_lifetime_end(lifetimes: DataFrame, deletions: DataFrame | None) -> DataFrame:
    """Add ``until``: the sequence key of the tenant's first deletion after ``since``, or null."""
    if deletions is None:
        return lifetimes.withColumn(
            "until", F.lit(None).cast(lifetimes.schema["since"].dataType)
        )
    tombstones = deletions.select(
        "tenant_id", F.col("turn").alias("since"), F.col("turn").alias("end")
    )
    desc_window = Window.partitionBy("tenant_id").orderBy(F.desc("since"))
    return (
        lifetimes.unionByName(tombstones, allowMissingColumns=True)
        .withColumn("until", F.min("end").over(desc_window))
        .where(F.col("end").isNull())
        .drop("end")
    )


def _resolve_insert_conflicts(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Set each candidate's ``verdict``, accepting it if its id and slug are free when requested.

    Each iteration accepts the candidates that are the earliest pending request for both their id
    and slug. Conflicting candidates are then rejected, which may unblock others. This repeats
    until no candidates are pending.
    """
    verdict, since = F.col("verdict"), F.col("since")
    is_first_for_id, is_first_for_slug = (
        F.min(F.when(verdict.isNull(), since)).over(Window.partitionBy(column)) == since
        for column in _UNIQUE_COLUMNS
    )
    new_verdict = F.when(is_first_for_id & is_first_for_slug, _ADMITTED).otherwise(
        verdict
    )
    results = []
    with ScratchDir(existing.sparkSession) as scratch:
        while not (results and candidates.isEmpty()):
            for column in _UNIQUE_COLUMNS:
                candidates = _reject_on_conflict(candidates, existing, column)
            evaluated = scratch.keep(candidates.withColumn("verdict", new_verdict))
            results.append(evaluated.where(verdict.isNotNull()))
            existing, candidates = evaluated.where(
                verdict == _ADMITTED
            ), evaluated.where(verdict.isNull())
        return ScratchDir(scratch.spark).keep(union_all(results))


def _reject_on_conflict(
    candidates: DataFrame, existing: DataFrame, column: str
) -> DataFrame:
    registration = F.struct(*_UNIQUE_COLUMNS, "created_at")
    existing_keys = existing.select(
        registration.alias("holder"), F.struct("since", "until").alias("term")
    )
    is_conflict = (F.col(column) == F.col(f"holder.{column}")) & _is_within(
        F.col("since"), F.col("term.since"), F.col("term.until")
    )
    is_replay = (F.col("holder") == registration) & F.col(
        "term.since.change_id"
    ).isNull()
    conflict_verdict = F.when(is_replay, _GRANTED_EARLIER).when(
        F.col("holder").isNotNull(), f"{column} taken"
    )
    return (
        candidates.join(existing_keys, is_conflict, "left")
        .withColumn("verdict", F.coalesce("verdict", conflict_verdict))
        .select(*candidates.columns)
    )
