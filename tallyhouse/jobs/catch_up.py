"""Replay an outage backlog, leaving the warehouse in the same state as an uninterrupted run."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    TICK,
    as_utc,
    from_micros,
    timestamp_literal,
    month_start,
    in_time_range,
)
from tallyhouse.jobs.backlog import ARRIVAL_TIME_COLUMNS, Backlog
from tallyhouse.jobs.lifecycle import COMPLETED, run_lifecycle
from tallyhouse.jobs.rollups import PartialAggregates, recompute_daily_rollups, refresh
from tallyhouse.policy import RETAIN_MONTHS
from tallyhouse.sources.dataset import Tables
from tallyhouse.sources.frames import create_small_dataframe, union_all
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import (
    DAILY_ACTIVE_USERS,
    DAILY_ROLLUPS,
    TENANT_DAY_KEY,
    WEEKLY_ROLLUPS,
)
from tallyhouse.sources.warehouse import TableRows, Warehouse

PURGE = "purge_dedup_log"
DAILY_REFRESH = "refresh_daily_views"
WEEKLY_REFRESH = "refresh_weekly_views"
LIFECYCLE = "run_lifecycle"

_HOUR = timedelta(hours=1)
_REPORT_SCHEMA = "hour_start timestamp, step string, outcome string, row_count bigint"


def catch_up(warehouse: Warehouse, inbox: Tables, down_since: datetime) -> DataFrame:
    """Replay the calls, batches and tenant changes in ``inbox``, running scheduled jobs in between.

    The backlog is committed in intervals that end at each scheduled refresh or lifecycle run, so
    each job sees the warehouse as of its scheduled time. The first daily refresh is a full refresh.
    Later ones are incremental: they recompute only the tenant days that gained or lost events,
    using partial aggregates computed once for all of them. A restart resumes after the last
    committed interval.

    Returns a report with one row per hour, ``step`` and ``outcome``.
    """
    down_since = as_utc(down_since)
    checkpoint_key = f"catch_up.{down_since.isoformat()}"
    checkpoint = warehouse.mark(checkpoint_key)
    start = datetime.fromisoformat(checkpoint) if checkpoint else None

    pending = {
        table: inbox.read(table).where(in_time_range(time_col, start))
        for table, time_col in ARRIVAL_TIME_COLUMNS.items()
    }
    last_arrival = _get_latest_arrival_time(pending)
    if last_arrival is None:
        return create_small_dataframe(warehouse.spark, [], _REPORT_SCHEMA)
    hours = [
        hour
        for hour in _hourly_range(down_since, last_arrival)
        if hour >= (start or hour)
    ]
    schedule = {hour: job for hour in hours if (job := _get_scheduled_job(hour))}
    daily_refresh_times = [
        hour for hour, job in schedule.items() if job == DAILY_REFRESH
    ]

    with ScratchDir(warehouse.spark) as scratch:
        backlog = Backlog(warehouse, pending, down_since, scratch)
        jobs = [(hour, job, COMPLETED) for hour, job in schedule.items()]
        report = ScratchDir(warehouse.spark).keep(
            _build_report(warehouse.spark, backlog, hours, jobs)
        )
        refreshed_at, archived_days, partial_aggs = None, [], None
        for end, job in [*schedule.items(), (last_arrival + TICK, None)]:
            backlog.store(
                start, end, min(end, last_arrival), {checkpoint_key: end.isoformat()}
            )
            start = end
            if job == LIFECYCLE:
                run_lifecycle(warehouse, end)
                if partial_aggs:
                    archived_days = [_find_expired_days(warehouse, end)]
                    partial_aggs = partial_aggs.where(~_is_expired(end))
            elif job == WEEKLY_REFRESH:
                refresh(warehouse, WEEKLY_ROLLUPS)
            elif job == DAILY_REFRESH:
                if refreshed_at:
                    changed_days = union_all(
                        [backlog.days_touched(refreshed_at, end), *archived_days]
                    )
                    visible_aggs = partial_aggs.where(
                        F.col("delivery") <= daily_refresh_times.index(end)
                    )
                    recompute_daily_rollups(
                        warehouse, changed_days, DAILY_ROLLUPS, visible_aggs
                    )
                else:
                    refresh(warehouse, DAILY_ROLLUPS)
                    if end < daily_refresh_times[-1]:
                        partial_aggs = PartialAggregates.count(
                            warehouse,
                            _assign_refresh_batches(backlog, daily_refresh_times),
                            scratch,
                        )
                refreshed_at, archived_days = end, []
    return report.orderBy("hour_start", "step", "outcome")


def _assign_refresh_batches(
    backlog: Backlog, refresh_times: list[datetime]
) -> DataFrame:
    """Tag events between ``refresh_times`` with ``delivery``, the index of their first refresh."""
    elapsed_days = F.timestamp_diff(
        "DAY", timestamp_literal(refresh_times[0]), F.col("ingested_at")
    )
    return backlog.events(refresh_times[0], refresh_times[-1]).withColumn(
        "delivery", elapsed_days + 1
    )


def _is_expired(as_of: datetime) -> Column:
    """Check whether ``event_date`` is past retention. Events that old are no longer accepted."""
    return F.col("event_date") < month_start(as_of, RETAIN_MONTHS)


def _find_expired_days(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the tenant days in the rollups whose events a lifecycle run at ``as_of`` removes."""
    return (
        warehouse.read(DAILY_ACTIVE_USERS)
        .where(_is_expired(as_of))
        .select(*TENANT_DAY_KEY)
    )


def _get_latest_arrival_time(pending: TableRows) -> datetime | None:
    arrival_times = union_all(
        df.select(ARRIVAL_TIME_COLUMNS[table]).toDF("time")
        for table, df in pending.items()
    )
    latest_micros = arrival_times.agg(F.unix_micros(F.max("time"))).first()[0]
    return None if latest_micros is None else from_micros(latest_micros)


def _hourly_range(after: datetime, through: datetime) -> list[datetime]:
    start = after.replace(minute=0, second=0, microsecond=0)
    return [
        start + _HOUR * offset for offset in range(1, (through - start) // _HOUR + 1)
    ]


def _get_scheduled_job(hour: datetime) -> str | None:
    """Return the job scheduled for this UTC hour, if any, excluding the hourly purge."""
    if hour.hour == 1:
        return DAILY_REFRESH
    if hour.hour == 2 and hour.weekday() == 0:
        return WEEKLY_REFRESH
    if hour.hour == 3 and hour.day == 1:
        return LIFECYCLE
    return None


def _build_report(
    spark: SparkSession, backlog: Backlog, hours: list[datetime], jobs: list[tuple]
) -> DataFrame:
    purges_df = (
        create_small_dataframe(
            spark, [(hour, PURGE, COMPLETED, None) for hour in hours], _REPORT_SCHEMA
        )
        .drop("row_count")
        .join(backlog.forgotten_by_hour(), "hour_start", "left")
        .fillna(0)
    )
    jobs_df = create_small_dataframe(
        spark, [(*job, None) for job in jobs], _REPORT_SCHEMA
    )
    return union_all([backlog.requests_by_hour(), purges_df, jobs_df])
