"""Resolve conflicting claims to event ids in parallel, with the same result as serial execution."""

import sys
from collections.abc import Iterator
from itertools import groupby, islice, tee
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.identity import connected_components
from tallyhouse.operators.joins import HotKeys
from tallyhouse.sources.scratch import ScratchDir


class ClaimResolution(NamedTuple):
    """The accepted claims and the claims whose transaction failed."""

    accepted: DataFrame
    failed: DataFrame

    @property
    def failed_turns(self) -> DataFrame:
        """The ``turn`` of each failed transaction, with one row per failed claim."""
        return self.failed.select("turn")


def resolve_claims(
    claims: DataFrame,
    log: DataFrame,
    scratch: ScratchDir,
    forgotten_at: Column | None = None,
) -> ClaimResolution:
    """Resolve claims to event ids exactly as if their transactions had run serially.

    A claim has an ``event_id``, a ``received_at``, a sortable ``turn`` identifying its transaction
    and an optional ``is_valid`` (true by default). A transaction claims each id at most once.
    Claims to ids that are in the dedup log when their transaction runs are ignored. If any other
    claim is invalid, the whole transaction fails; otherwise its ids are logged. ``forgotten_at``
    computes a log entry's expiry time from its ``received_at``. By default, entries never expire.

    A first pass over all ids resolves the claims that no other transaction can affect and drops
    the duplicates this makes redundant, however many an id has. The few remaining claims are split
    into independent groups. Groups run in parallel, and each is streamed in order.
    """
    verdict = F.col("verdict")
    claims = scratch.keep(claims)
    hot_ids = HotKeys.find(claims, ["event_id"])
    log_entries = log.join(
        claims.select("event_id").distinct(), "event_id", "left_semi"
    )
    available = _filter_available_claims(claims, log_entries, forgotten_at)
    results = scratch.keep_divided(
        _resolve_independent_claims(available, hot_ids), "verdict"
    )
    pending = _filter_available_claims(
        results.where(verdict.isNull()).drop("verdict"),
        results.where(verdict == "accepted"),
        forgotten_at,
    )
    serial_results = _serve_in_order(
        _with_dependency_group(pending, hot_ids, scratch), forgotten_at
    )
    results = results.unionByName(scratch.keep(serial_results))
    return ClaimResolution(
        accepted=results.where(verdict == "accepted").drop("verdict"),
        failed=results.where(verdict == "failed").drop("verdict"),
    )


def _resolve_independent_claims(claims: DataFrame, hot_ids: HotKeys) -> DataFrame:
    """Add a ``verdict`` for claims that depend on no other transaction, leaving the rest null."""
    txn_order = F.col("turn")
    is_valid = _is_valid(claims)
    first_valid = F.col("first_valid")
    verdict = F.when(txn_order == first_valid, "accepted")
    if "is_valid" in claims.columns:
        must_fail = first_valid.isNull() | (txn_order < first_valid)
        txn_window = Window.partitionBy("received_at", txn_order)
        verdict = F.when(F.bool_or(must_fail).over(txn_window), "failed").when(
            F.bool_and(is_valid).over(txn_window), verdict
        )
    with_first_valid = hot_ids.with_aggregate(
        claims, "first_valid", F.min(F.when(is_valid, txn_order))
    )
    return with_first_valid.select(*claims.columns, verdict.alias("verdict"))


def _with_dependency_group(
    claims: DataFrame, hot_ids: HotKeys, scratch: ScratchDir
) -> DataFrame:
    """Add a ``group`` such that no claim's verdict depends on another group.

    Only transactions that may still fail link their ids. Every other id forms its own group.
    """
    if "is_valid" not in claims.columns:
        return claims.withColumn("group", F.col("event_id"))
    may_fail = ~F.bool_and("is_valid").over(Window.partitionBy("received_at", "turn"))
    claim_nodes = claims.withColumn(
        "node", F.when(may_fail, F.col("turn").cast("string"))
    )
    linked_claims = scratch.keep(
        hot_ids.with_aggregate(claim_nodes, "neighbor", F.min("node"))
    )
    edges = linked_claims.select("node", "neighbor").where(
        F.col("node") != F.col("neighbor")
    )
    group = F.coalesce("neighbor", "event_id")
    if not edges.isEmpty():
        components = connected_components(edges.distinct(), scratch)
        linked_claims = linked_claims.join(
            components.toDF("neighbor", "component"), "neighbor", "left"
        )
        group = F.coalesce("component", group)
    return linked_claims.select(*claims.columns, group.alias("group"))


def _serve_in_order(claims: DataFrame, forgotten_at: Column | None) -> DataFrame:
    """Resolve each group serially, replacing ``group`` with a ``verdict`` (null if ignored)."""

    def generate_verdicts(rows: Iterator[dict]) -> Iterator[str | None]:
        for _, group in groupby(rows, itemgetter("group")):
            expiry_by_id: dict[str, int] = {}
            for _, txn_claims in groupby(group, itemgetter("turn")):
                txn_claims = [
                    (row, expiry_by_id.get(row["id"], row["at"]) <= row["at"])
                    for row in txn_claims
                ]
                can_commit = all(
                    row["is_valid"] for row, is_available in txn_claims if is_available
                )
                for row, is_available in txn_claims:
                    if is_available and can_commit:
                        expiry_by_id[row["id"]] = row["until"]
                    yield (
                        ("accepted" if can_commit else "failed")
                        if is_available
                        else None
                    )

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookahead, batches = tee(batches)
        verdicts = generate_verdicts(
            row for batch in lookahead for row in batch["claim"].to_pylist()
        )
        for batch in batches:
            column = pa.array(list(islice(verdicts, batch.num_rows)), pa.string())
            yield batch.drop_columns("claim").append_column("verdict", column)

    expiry_micros = (
        F.lit(sys.maxsize) if forgotten_at is None else F.unix_micros(forgotten_at)
    )
    claim = F.struct(
        "group",
        F.col("turn").cast("string").alias("turn"),
        F.col("event_id").alias("id"),
        _is_valid(claims).alias("is_valid"),
        F.unix_micros("received_at").alias("at"),
        expiry_micros.alias("until"),
    )
    sorted_claims = claims.repartition("group").sortWithinPartitions("group", "turn")
    output_template = claims.drop("group").withColumn(
        "verdict", F.lit(None).cast("string")
    )
    return (
        sorted_claims.withColumn("claim", claim)
        .drop("group")
        .mapInArrow(resolve_partition, output_template.schema)
    )


def _is_valid(claims: DataFrame) -> Column:
    return F.col("is_valid") if "is_valid" in claims.columns else F.lit(True)


def _filter_available_claims(
    claims: DataFrame, existing: DataFrame, forgotten_at: Column | None
) -> DataFrame:
    """Return claims whose id is absent from ``existing`` or had expired when the claim arrived."""
    if forgotten_at is None:
        return claims.join(existing, "event_id", "left_anti")
    expirations = existing.select(
        F.col("event_id").alias("held_id"), forgotten_at.alias("held_until")
    )
    is_duplicate = (F.col("event_id") == F.col("held_id")) & (
        F.col("received_at") < F.col("held_until")
    )
    return claims.join(expirations, is_duplicate, "left_anti")
