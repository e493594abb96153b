"""Accepting each event id once, across all tenants, with the help of a log of accepted ids."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.joins import exclude_existing_rows
from tallyhouse.policy import DEDUP_HOURS
from tallyhouse.sources.tables import DEDUP_LOG


def dedup_events(calls: DataFrame, log: DataFrame) -> DataFrame:
    """One call for each id that ``log`` has not seen, with its number of ``copies``.

    The call with the earliest ``event_time`` wins, then the lowest ``call_id``. Winners are
    picked by aggregation, so an id sent a billion times is reduced before it is shuffled.
    """
    details = [column for column in calls.columns if column != "event_id"]
    precedence = F.struct(F.col("event_time").isNull(), "event_time", "call_id")
    winners = (
        calls.where(F.col("event_id").isNotNull())
        .dropDuplicates(["call_id"])
        .groupBy("event_id")
        .agg(
            F.min_by(F.struct(*details), precedence).alias("call"),
            F.count("*").alias("copies"),
        )
        .select("event_id", "call.*", "copies")
    )
    return exclude_existing_rows(winners, log, ["event_id"])


def build_log_entries(accepted: DataFrame) -> DataFrame:
    """The rows that record ``accepted`` events in the log."""
    return accepted.select(*DEDUP_LOG.columns)


def is_expired(as_of: datetime, retain_hours: int = DEDUP_HOURS) -> Column:
    """Whether a log entry is more than ``retain_hours`` old."""
    return F.col("received_at") < timestamp_literal(
        as_of - timedelta(hours=retain_hours)
    )
