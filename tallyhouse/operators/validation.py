"""Validation rules for incoming events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import with_match_flag
from tallyhouse.policy import MAX_CLOCK_LEAD, MAX_EVENT_AGE

REQUIRED_FIELDS = ("event_id", "user_id", "event_name", "event_time")


def validate_events(
    events: DataFrame,
    tenants: DataFrame,
    arrival_time: Column | None = None,
    max_lead: timedelta = MAX_CLOCK_LEAD,
    max_age: timedelta = MAX_EVENT_AGE,
) -> DataFrame:
    """Add ``reject_reason``: the first failed rule, or null. Supports streaming DataFrames.

    Event times are checked against ``arrival_time``, which defaults to each row's ``received_at``.
    """
    flagged = with_match_flag(
        events, tenants.where("is_active"), ["tenant_id"], "tenant_is_active"
    )
    reason = reject_reason(F.col("tenant_is_active"), arrival_time, max_lead, max_age)
    return flagged.select(*events.columns, reason.alias("reject_reason"))


def reject_reason(
    tenant_is_active: Column,
    arrival_time: Column | None = None,
    max_lead: timedelta = MAX_CLOCK_LEAD,
    max_age: timedelta = MAX_EVENT_AGE,
) -> Column:
    """Return the first validation rule an event fails, or null. Time bounds are inclusive."""
    arrival_time = F.col("received_at") if arrival_time is None else arrival_time
    event_time = F.col("event_time")
    return (
        F.when(F.trim("event_name") == "", "event_name blank")
        .when(event_time > arrival_time + F.lit(max_lead), "future event")
        .when(event_time < arrival_time - F.lit(max_age), "event too old")
        .when(~tenant_is_active, "invalid tenant")
        .when(any_null(*REQUIRED_FIELDS), "missing field")
    )


def is_within_time_bounds() -> Column:
    """Check whether a stored event's time is within the allowed range of its ``ingested_at``."""
    arrival_time = F.col("ingested_at")
    return F.col("event_time").between(
        arrival_time - F.lit(MAX_EVENT_AGE), arrival_time + F.lit(MAX_CLOCK_LEAD)
    )


def any_null(*columns: str) -> Column:
    """Check whether any of ``columns`` is null."""
    return F.greatest(F.lit(False), *(F.col(column).isNull() for column in columns))
