"""Sessionization: group each user's events into sessions separated by an inactivity gap.

A per-user window would send all events of a hot key, such as a shared guest account, to one task.
Instead, events are bucketed into time slices as long as the gap. A slice cannot span two sessions,
so its events are pre-aggregated before the shuffle, leaving at most one row per user and slice.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import time_bucket_start
from tallyhouse.functions.payloads import is_purchase
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.policy import SESSION_GAP
from tallyhouse.sources.tables import EVENT_KEY, USER_KEY


def session_gap_flags(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Label each event ``new_session`` after inactivity longer than ``gap``, else ``same_session``.

    A user's first event is labeled ``same_session``. Timestamp ties are broken by ``event_id``.
    """
    first_event = F.min(F.struct("event_time", "event_id")).alias("opener")
    session_starts = (
        _aggregate_time_slices(events, gap, first_event)
        .where("ends_silence")
        .select("opener.*")
    )
    flagged = with_match_flag(
        events.select("event_id", *USER_KEY, "event_time"),
        session_starts,
        EVENT_KEY,
        "ends_silence",
    )
    label = F.when(F.col("ends_silence"), "new_session").otherwise("same_session")
    return flagged.withColumn("session_flag", label).drop("ends_silence")


def user_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each session's number, time range, entry and exit events, and event and purchase counts."""
    sort_key = F.struct("event_time", "event_id", "event_name")
    slices = _aggregate_time_slices(
        events,
        gap,
        F.count("*").alias("event_count"),
        F.count_if(is_purchase()).alias("purchases"),
        F.min(sort_key)["event_name"].alias("entry_event"),
        F.max(sort_key)["event_name"].alias("exit_event"),
    )
    return (
        slices.withColumn(
            "session_no", F.count_if("ends_silence").over(_user_slice_window()) + 1
        )
        .groupBy(*USER_KEY, "session_no")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.min_by("entry_event", "slice").alias("entry_event"),
            F.max_by("exit_event", "slice").alias("exit_event"),
            F.sum("purchases").alias("purchases"),
        )
    )


def _user_slice_window() -> WindowSpec:
    return Window.partitionBy(*USER_KEY).orderBy("slice")


def _aggregate_time_slices(
    events: DataFrame, gap: timedelta, *aggregations: Column
) -> DataFrame:
    """Aggregate by user and slice. ``ends_silence`` flags preceding inactivity longer than ``gap``."""
    idle_time = F.col("first_time") - F.lag("last_time").over(_user_slice_window())
    return (
        events.groupBy(
            time_bucket_start(F.unix_micros("event_time"), gap).alias("slice"),
            *USER_KEY,
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            *aggregations,
        )
        .withColumn("ends_silence", idle_time > F.lit(gap))
    )
