"""Decide which incoming events to accept, per batch, per envelope or per call.

Each function takes validated rows with a ``reject_reason`` column and adds a ``verdict``, which is
``accepted`` for the row selected for each event id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.claims import ClaimResolution, resolve_claims
from tallyhouse.operators.joins import (
    HotKeys,
    exclude_existing_rows,
    with_match_flag,
    find_existing_keys,
)
from tallyhouse.operators.scope import WRONG_TENANT
from tallyhouse.operators.validation import any_null
from tallyhouse.sources.scratch import ScratchDir


def admit_whole_batches(
    envelopes: DataFrame,
    log: DataFrame,
    scratch: ScratchDir,
    forgotten_at: Column | None = None,
) -> DataFrame:
    """Process batches atomically in ``turn`` order.

    Each envelope is marked ``accepted``, ``skipped`` or ``failed``. A missing or unparseable event
    or tenant id fails the whole batch. Ids in the dedup log are skipped without validation. For
    every other id, the envelope with the earliest event time is checked and fails the batch if it
    is invalid. Envelopes with an ``is_flawed`` column come from :func:`admit_permitted_batches`
    and may be ``denied`` instead.
    """
    envelope_key = ["received_at", "turn", "envelope_index"]
    invalid_flag_cols = ["is_flawed"] if "is_flawed" in envelopes.columns else []
    malformed_batches = scratch.keep(envelopes.where(_has_missing_ids()).select("turn"))
    claims = (
        envelopes.join(malformed_batches, "turn", "left_anti")
        .withColumn("copy", _occurrence_number())
        .where(F.col("copy") == 1)
        .select(
            *envelope_key, "event_id", _is_valid().alias("is_valid"), *invalid_flag_cols
        )
    )
    resolution = resolve_claims(claims, log, scratch, forgotten_at)
    invalid_flag = F.lit(True).alias("is_flawed")
    failures = (
        _find_claim_failures(resolution)
        if invalid_flag_cols
        else resolution.failed_turns.select("turn", invalid_flag)
    )
    rejected_batches = (
        failures.unionByName(malformed_batches.select("turn", invalid_flag))
        .groupBy("turn")
        .agg(
            F.when(F.bool_or("is_flawed"), "failed")
            .otherwise("denied")
            .alias("refusal")
        )
    )

    flagged = with_match_flag(
        envelopes, resolution.accepted, envelope_key, "is_accepted"
    )
    flagged = flagged.join(rejected_batches, "turn", "left")
    verdict = F.coalesce(
        "refusal", F.when(F.col("is_accepted"), "accepted").otherwise("skipped")
    )
    return flagged.select(*envelopes.columns, verdict.alias("verdict"))


def admit_permitted_batches(
    envelopes: DataFrame, log: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Apply :func:`admit_whole_batches` to envelopes that also have an ``is_forbidden`` flag.

    A batch that would otherwise commit is ``denied`` if it has a forbidden envelope whose id is
    not in the dedup log when the batch is processed. Like a failed batch, it logs none of its ids.
    """
    is_forbidden = F.bool_or("is_forbidden").over(
        Window.partitionBy("event_id", "turn")
    )
    flagged = envelopes.withColumns(
        {
            "is_flawed": ~_is_valid(),
            "reject_reason": F.coalesce(
                "reject_reason", F.when(is_forbidden, WRONG_TENANT)
            ),
        }
    )
    return admit_whole_batches(flagged, log, scratch).drop("is_flawed")


def classify_envelopes(envelopes: DataFrame, log: DataFrame) -> DataFrame:
    """Classify envelopes individually as ``accepted``, ``skipped`` or ``rejected``.

    The first valid envelope for each id is accepted, and invalid ones before it are rejected.
    Later envelopes, and all those whose id is in the dedup log, are skipped without validation.
    """
    sort_key = F.struct(
        "received_at",
        "batch_id",
        F.col("event_time").isNull().alias("is_untimed"),
        "event_time",
        "envelope_index",
    )
    first_valid = F.col("first_valid")
    verdict = (
        F.when(F.col("is_logged") | (sort_key > first_valid), "skipped")
        .when(sort_key == first_valid, "accepted")
        .otherwise("rejected")
    )
    rows_with_ids = envelopes.where(~_has_missing_ids())
    with_first_valid = HotKeys.find(rows_with_ids, ["event_id"]).with_aggregate(
        rows_with_ids, "first_valid", F.min(F.when(_is_valid(), sort_key))
    )
    return (
        with_match_flag(
            with_first_valid,
            find_existing_keys(rows_with_ids, log, ["event_id"]),
            ["event_id"],
            "is_logged",
        )
        .select(*envelopes.columns, verdict.alias("verdict"))
        .unionByName(
            envelopes.where(_has_missing_ids()).withColumn("verdict", F.lit("rejected"))
        )
    )


def filter_accepted_calls(calls: DataFrame, log: DataFrame) -> DataFrame:
    """Return the first valid call for each event id not in the dedup log, marked ``accepted``."""
    value_cols = [column for column in calls.columns if column != "event_id"]
    first_valid_calls = (
        calls.where(_is_valid())
        .groupBy("event_id")
        .agg(
            F.min_by(F.struct(*value_cols), F.struct("received_at", "call_id")).alias(
                "call"
            )
        )
        .select("event_id", "call.*", F.lit("accepted").alias("verdict"))
    )
    return exclude_existing_rows(first_valid_calls, log, ["event_id"])


def _find_claim_failures(resolution: ClaimResolution) -> DataFrame:
    """Return ``turn`` and ``is_flawed`` for failed claims whose id no earlier batch committed."""
    # A request with a null received_at stores nothing, so it cannot suppress a later failure.
    accepted_ids = resolution.accepted.where(F.col("received_at").isNotNull()).select(
        F.col("event_id").alias("taken_id"), F.col("turn").alias("taken_at")
    )
    already_accepted = (F.col("event_id") == F.col("taken_id")) & (
        F.col("taken_at") < F.col("turn")
    )
    return resolution.failed.join(accepted_ids, already_accepted, "left_anti").select(
        "turn", "is_flawed"
    )


def _occurrence_number() -> Column:
    """Number the envelopes for each event id within a batch, starting at 1 for the earliest."""
    window = Window.partitionBy("event_id", "turn")
    return F.row_number().over(
        window.orderBy(F.asc_nulls_last("event_time"), "envelope_index")
    )


def _is_valid() -> Column:
    return F.col("reject_reason").isNull()


def _has_missing_ids() -> Column:
    return any_null("event_id", "tenant_id")
