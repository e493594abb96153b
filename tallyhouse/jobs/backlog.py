"""Bulk processing of backlogged calls, batches and tenant changes, equivalent to serial replay.

Replaying weeks of requests and hourly purges sequentially would take thousands of Spark jobs.
Instead, events use a point-in-time join against the tenant history, and each dedup log entry gets
a computed purge time. Timestamp ties are ordered as follows: purges, tenant changes, calls, then
batches.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    TICK,
    event_date,
    from_micros,
    timestamp_literal,
    in_time_range,
)
from tallyhouse.jobs.ingest import (
    next_ingest_marker,
    build_activity_rows,
    build_event_rows,
    build_dedup_log_rows,
    build_receipts,
    with_outcomes,
)
from tallyhouse.operators.admission import admit_whole_batches
from tallyhouse.operators.envelopes import parse_batches
from tallyhouse.operators.joins import exclude_existing_rows, with_match_flag
from tallyhouse.operators.profiles import sync_user_activity
from tallyhouse.operators.tenants import is_valid_at, tenant_history
from tallyhouse.operators.validation import reject_reason
from tallyhouse.policy import DEDUP_HOURS
from tallyhouse.sources.frames import union_all
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import (
    BATCH_RECEIPTS,
    BATCHES,
    CALLS,
    DEDUP_LOG,
    EVENT_KEY,
    EVENTS,
    REJECTED_CALLS,
    REJECTED_CHANGES,
    TENANT_CHANGES,
    TENANTS,
    UNSYNCED_ACTIVITY,
    USERS,
)
from tallyhouse.sources.warehouse import Mark, TableRows, Warehouse

# Maps each backlog table to its arrival timestamp column.
ARRIVAL_TIME_COLUMNS = {
    CALLS: "received_at",
    BATCHES: "received_at",
    TENANT_CHANGES: "requested_at",
}


class Backlog:
    """Computed outcomes of all ``pending`` requests, uncommitted until :meth:`store` is called."""

    def __init__(
        self,
        warehouse: Warehouse,
        pending: TableRows,
        down_since: datetime,
        scratch: ScratchDir,
    ):
        self._warehouse = warehouse
        self._changes = pending[TENANT_CHANGES]
        tenant_states, self._refused = tenant_history(
            warehouse.read(TENANTS), self._changes
        )
        self._tenant_states = scratch.keep(tenant_states)

        # An entry is removed by the first hourly purge after both its expiry and the outage start.
        expires_at = F.col("received_at") + F.lit(timedelta(hours=DEDUP_HOURS))
        previous_purge_at = F.date_trunc(
            "hour", F.greatest(expires_at, timestamp_literal(down_since))
        )
        self._forgotten_at = previous_purge_at + F.lit(timedelta(hours=1))

        batches = exclude_existing_rows(
            pending[BATCHES], warehouse.read(BATCH_RECEIPTS), ["batch_id"]
        )
        envelopes = scratch.keep(self._validated(pending[CALLS], batches))
        dedup_log = warehouse.read(DEDUP_LOG)
        admission_results = admit_whole_batches(
            envelopes, dedup_log, scratch, self._forgotten_at
        )
        outcomes = scratch.keep(
            with_outcomes(warehouse, admission_results, envelopes, scratch)
        )
        # Sort by arrival time so time range filters can skip data using Parquet statistics.
        sorted_outcomes = _skip_duplicate_keys(outcomes, scratch).sortWithinPartitions(
            "received_at"
        )
        self._outcomes = scratch.keep(sorted_outcomes)
        self._receipts = scratch.keep(
            build_receipts(batches, self._outcomes, "batch_id")
        )
        self._log = dedup_log.unionByName(build_dedup_log_rows(self._outcomes))
        # For each hour with tenant changes, record whether any is a deletion.
        hour = F.unix_micros(F.date_trunc("hour", "requested_at"))
        delete_flags = self._changes.groupBy(hour).agg(
            F.bool_or(F.col("change_kind") == "delete")
        )
        self._deletes_in = {
            from_micros(start): has_delete
            for start, has_delete in delete_flags.collect()
        }

    def store(
        self,
        start: datetime | None,
        end: datetime,
        purged_at: datetime,
        marks: Mapping[str, Mark],
    ) -> None:
        """Commit the requests in ``[start, end)`` and the dedup log purges through ``purged_at``.

        Tenants are rewritten only if any may have changed, and users only if a tenant may have
        been deleted.
        """
        warehouse = self._warehouse
        time_filter = in_time_range("received_at", start, end)
        outcomes = self._outcomes.where(time_filter)
        dedup_log = warehouse.read(DEDUP_LOG).unionByName(
            build_dedup_log_rows(outcomes)
        )
        append = {
            EVENTS: build_event_rows(outcomes),
            BATCH_RECEIPTS: self._receipts.where(time_filter),
            REJECTED_CALLS: outcomes.where(_is_call() & (F.col("outcome") == "failed")),
        }
        replace = {
            DEDUP_LOG: dedup_log.where(
                self._forgotten_at > timestamp_literal(purged_at)
            )
        }
        delete_flags = [
            has_delete
            for hour, has_delete in self._deletes_in.items()
            if hour < end and (start is None or start < hour + timedelta(hours=1))
        ]
        if delete_flags:
            replace[TENANTS] = self._tenant_states.where(
                is_valid_at(timestamp_literal(end - TICK))
            )
            append[REJECTED_CHANGES] = self._refused.where(
                in_time_range("requested_at", start, end)
            )
        if any(delete_flags):
            replace[USERS] = self._surviving_users(
                replace[TENANTS], append[EVENTS], start, end
            )
        else:
            append[UNSYNCED_ACTIVITY] = build_activity_rows(outcomes)
        warehouse.commit(
            append=append,
            replace=replace,
            marks={**next_ingest_marker(warehouse), **marks},
        )

    def events(self, start: datetime, end: datetime) -> DataFrame:
        """Return the events added by requests in ``[start, end)``, whether committed or not."""
        return build_event_rows(
            self._outcomes.where(in_time_range("received_at", start, end))
        )

    def days_touched(self, start: datetime, end: datetime) -> DataFrame:
        """Return the tenant id and event date of each event ingested in ``[start, end)``."""
        return self.events(start, end).select("tenant_id", event_date())

    def requests_by_hour(self) -> DataFrame:
        """Count envelopes, calls and tenant changes by hour, source table and ``outcome``."""
        changes = with_match_flag(
            self._changes.distinct(), self._refused, ["change_id"], "refused"
        )
        change_outcome = F.when(F.col("refused"), "refused").otherwise("processed")
        source_table = F.when(_is_call(), CALLS.name).otherwise(BATCHES.name)
        requests = [
            self._outcomes.select("received_at", source_table, "outcome"),
            changes.select("requested_at", F.lit(TENANT_CHANGES.name), change_outcome),
        ]
        return (
            union_all(df.toDF("time", "step", "outcome") for df in requests)
            .groupBy(
                F.date_trunc("hour", "time").alias("hour_start"), "step", "outcome"
            )
            .agg(F.count("*").alias("row_count"))
        )

    def forgotten_by_hour(self) -> DataFrame:
        """Count the dedup log entries purged at each ``hour_start``."""
        by_purge_hour = self._log.groupBy(self._forgotten_at.alias("hour_start"))
        return by_purge_hour.agg(F.count("*").alias("row_count"))

    def _surviving_users(
        self,
        tenants: DataFrame,
        events: DataFrame,
        start: datetime | None,
        end: datetime,
    ) -> DataFrame:
        """Drop users of deleted tenants, even if the id was re-registered, then sync activity."""
        registered_at = F.col("registered_at")
        existing_tenants = tenants.where(
            registered_at.isNull() | ~in_time_range("registered_at", start, end)
        )
        return sync_user_activity(
            self._warehouse.read(USERS).join(
                existing_tenants, "tenant_id", "left_semi"
            ),
            events.join(tenants.select("tenant_id", registered_at), "tenant_id").where(
                registered_at.isNull() | (registered_at <= F.col("ingested_at"))
            ),
        )

    def _validated(self, calls: DataFrame, batches: DataFrame) -> DataFrame:
        """Union calls and envelopes, and validate each against its tenant's state as of arrival."""
        active_tenants = self._tenant_states.where("is_active").select(
            F.col("tenant_id").alias("active_id"), "valid_from", "valid_to"
        )
        join_condition = (F.col("tenant_id") == F.col("active_id")) & is_valid_at(
            F.col("received_at")
        )
        # Parsing is expensive relative to input size, so Spark would create too few partitions.
        num_partitions = int(
            self._warehouse.spark.conf.get("spark.sql.shuffle.partitions")
        )
        envelopes = parse_batches(batches.repartition(num_partitions, "batch_id"))
        # Treat a call as a single-envelope batch. Its batch id is null, which sorts first.
        return (
            calls.distinct()
            .withColumn("envelope_index", F.lit(0))
            .unionByName(envelopes, allowMissingColumns=True)
            .join(active_tenants, join_condition, "left")
            .withColumn("reject_reason", reject_reason(F.col("active_id").isNotNull()))
            .withColumn("turn", F.struct("received_at", "batch_id", "call_id"))
            .drop("envelope", "parse_error", *active_tenants.columns)
        )


def _is_call() -> Column:
    return F.col("call_id").isNotNull()


def _skip_duplicate_keys(outcomes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Mark all but the first insert of each event key as skipped.

    An id purged from the dedup log and accepted again can duplicate a key in the same backlog.
    """
    duplicates = scratch.keep(
        outcomes.where(F.col("outcome") == "inserted")
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy(*EVENT_KEY).orderBy("turn"))
        )
        .where(F.col("copy") > 1)
        .select("event_id", "turn")
    )
    outcome = F.when(F.col("is_repeat"), "skipped").otherwise(F.col("outcome"))
    flagged = with_match_flag(outcomes, duplicates, ["event_id", "turn"], "is_repeat")
    return flagged.withColumn("outcome", outcome).drop("is_repeat")
