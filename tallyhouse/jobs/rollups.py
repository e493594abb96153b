"""Build and refresh the rollup tables. Readers see the previous rows until the commit."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import event_date, timestamp_literal
from tallyhouse.operators.activity import (
    count_active_users_from_visits,
    daily_active_users,
    daily_visits,
    with_rolling_average,
)
from tallyhouse.operators.retention import retention_from_visits
from tallyhouse.operators.revenue import revenue_summary
from tallyhouse.operators.sketches import daily_user_sketches
from tallyhouse.operators.tallies import (
    sum_event_types,
    sum_revenue,
    sum_visitors,
    tally_event_types,
    tally_revenue,
    tally_visitors,
)
from tallyhouse.operators.traffic import event_type_summary
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Tables
from tallyhouse.sources.frames import union_all
from tallyhouse.sources.pruning import read_days
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import (
    COHORT_RETENTION,
    DAILY_ACTIVE_USERS,
    EVENT_TYPE_SUMMARY,
    EVENTS,
    REVENUE_SUMMARY,
    ROLLUPS,
    TENANT_DAY_KEY,
    USER_SKETCHES,
    USERS,
    Table,
)
from tallyhouse.sources.warehouse import Mark, TableRows, Warehouse

# The rollups whose rows for one tenant and day depend only on that tenant's events of that day.
_DAILY_ROLLUP_BUILDERS: dict[Table, Callable[[DataFrame], DataFrame]] = {
    DAILY_ACTIVE_USERS: daily_active_users,
    REVENUE_SUMMARY: revenue_summary,
    EVENT_TYPE_SUMMARY: event_type_summary,
    USER_SKETCHES: daily_user_sketches,
}

# Each rollup's (partial, final) aggregation functions. Partials are computed per event delivery.
_INCREMENTAL_AGGREGATORS = {
    DAILY_ACTIVE_USERS: (tally_visitors, sum_visitors),
    REVENUE_SUMMARY: (tally_revenue, sum_revenue),
    EVENT_TYPE_SUMMARY: (tally_event_types, sum_event_types),
}

# The measure column that the refresh report sums for each rollup.
_MEASURES = {
    DAILY_ACTIVE_USERS: "dau",
    REVENUE_SUMMARY: "purchase_count",
    EVENT_TYPE_SUMMARY: "event_count",
    COHORT_RETENTION: "cohort_size",
}


@dataclass(frozen=True)
class PartialAggregates:
    """Partial aggregates of the daily rollups per ``delivery``, reused across refreshes.

    Late-arriving events affect the same days repeatedly. Recomputing those days from raw events
    would scan months of data for every delivery.
    """

    rows: TableRows

    @classmethod
    def count(
        cls, warehouse: Warehouse, incoming: DataFrame, scratch: ScratchDir
    ) -> Self:
        """Aggregate ``incoming`` deliveries (numbered from 1) and their days' stored events (0)."""
        days = scratch.keep(incoming.select("tenant_id", event_date()).distinct())
        stored = _read_events_for_days(warehouse, days).withColumn("delivery", F.lit(0))
        events = incoming.unionByName(stored.select(*incoming.columns))
        partials = {
            rollup: partial_agg(events)
            for rollup, (partial_agg, _) in _INCREMENTAL_AGGREGATORS.items()
        }
        return cls(
            run_concurrently(
                warehouse.spark, lambda rollup: scratch.keep(partials[rollup]), partials
            )
        )

    def where(self, condition: Column) -> Self:
        """Filter the partial aggregates by a ``condition`` on tenant, date and delivery."""
        return type(self)(
            {rollup: df.where(condition) for rollup, df in self.rows.items()}
        )

    def total(self, rollup: Table, days: DataFrame) -> DataFrame:
        """Merge the partial aggregates into ``rollup`` rows for the given tenant ``days``."""
        _, final_agg = _INCREMENTAL_AGGREGATORS[rollup]
        return final_agg(
            self.rows[rollup].join(days, list(TENANT_DAY_KEY), "left_semi")
        )


def refresh(
    warehouse: Warehouse,
    rollups: Iterable[Table] = ROLLUPS,
    arrived_before: datetime | None = None,
    marks: Mapping[str, Mark] | None = None,
) -> None:
    """Recompute ``rollups`` from the hot events and create or replace them in one commit.

    ``arrived_before`` is an exclusive ingestion cutoff, which gives :func:`merge_arrivals` an exact
    watermark to resume from. Active users and cohort retention share one pass for daily visits.
    """
    events = warehouse.read(EVENTS)
    if arrived_before:
        events = events.where(F.col("ingested_at") < timestamp_literal(arrived_before))
    rollups, visits = list(rollups), daily_visits(events)

    def build_rollup(rollup: Table) -> DataFrame:
        if rollup == COHORT_RETENTION:
            return retention_from_visits(warehouse.read(USERS), visits)
        return (
            count_active_users_from_visits(visits)
            if rollup == DAILY_ACTIVE_USERS
            else _DAILY_ROLLUP_BUILDERS[rollup](events)
        )

    with ScratchDir(warehouse.spark) as scratch:
        if DAILY_ACTIVE_USERS in rollups and COHORT_RETENTION in rollups:
            visits = scratch.keep(visits)
        warehouse.commit(
            replace={rollup: build_rollup(rollup) for rollup in rollups}, marks=marks
        )


def merge_arrivals(
    warehouse: Warehouse,
    since: datetime,
    rollups: Iterable[Table] = (DAILY_ACTIVE_USERS,),
) -> None:
    """Incrementally update daily ``rollups`` with the events ingested at or after ``since``.

    Distinct counts are not additive, so the tenant days that received events are recomputed and
    upserted. Unaffected months are not rescanned. The merge is idempotent, so ``since`` may safely
    be earlier than necessary.
    """
    new_events = warehouse.read(EVENTS).where(
        F.col("ingested_at") >= timestamp_literal(since)
    )
    recompute_daily_rollups(
        warehouse, new_events.select("tenant_id", event_date()), rollups
    )


def recompute_daily_rollups(
    warehouse: Warehouse,
    days: DataFrame,
    rollups: Iterable[Table],
    partials: PartialAggregates | None = None,
) -> None:
    """Recompute daily ``rollups`` for the tenant ``days``, reading only their month partitions.

    If given, ``partials`` must cover all hot events of those days. They are merged instead of
    rescanning the events.
    """
    with ScratchDir(warehouse.spark) as scratch:
        affected_days = scratch.keep(days.select(*TENANT_DAY_KEY).distinct())
        events = None if partials else _read_events_for_days(warehouse, affected_days)

        def upsert_days(rollup: Table) -> DataFrame:
            unchanged = warehouse.read(rollup).join(
                affected_days, list(TENANT_DAY_KEY), "left_anti"
            )
            recomputed = (
                partials.total(rollup, affected_days)
                if partials
                else _DAILY_ROLLUP_BUILDERS[rollup](events)
            )
            return unchanged.unionByName(recomputed)

        warehouse.commit(replace={rollup: upsert_days(rollup) for rollup in rollups})


def dashboard(tables: Tables) -> DataFrame:
    """Return daily metrics per tenant, newest first, using only the stored daily rollups.

    Each row has the event count, active users and their rolling average over seven active days,
    purchases, buyers and revenue. Raises an error if any of the rollups has not been built.
    """
    events_by_day = tables.read(EVENT_TYPE_SUMMARY).groupBy(*TENANT_DAY_KEY)
    revenue_columns = ["purchase_count", "unique_buyers", "total_revenue"]
    return (
        with_rolling_average(tables.read(DAILY_ACTIVE_USERS))
        .join(
            events_by_day.agg(F.sum("event_count").alias("event_count")),
            list(TENANT_DAY_KEY),
            "left",
        )
        .join(tables.read(REVENUE_SUMMARY), list(TENANT_DAY_KEY), "left")
        .select(*TENANT_DAY_KEY, "event_count", "dau", "dau_7day_avg", *revenue_columns)
        .fillna(0)
        .orderBy("tenant_id", F.desc("event_date"))
    )


def build_rollup_report(
    warehouse: Warehouse, rollups: Iterable[Table] = ROLLUPS
) -> DataFrame:
    """Return each stored rollup's ``row_count`` and the sum of its main measure."""
    return union_all(
        warehouse.read(rollup).agg(
            F.lit(rollup.name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(_MEASURES[rollup])).alias("measure_total"),
        )
        for rollup in rollups
    )


def _read_events_for_days(warehouse: Warehouse, days: DataFrame) -> DataFrame:
    return (
        read_days(warehouse, EVENTS, days)
        .withColumn("event_date", event_date())
        .join(days, list(TENANT_DAY_KEY), "left_semi")
    )
