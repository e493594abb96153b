"""Additive per-batch deltas for the daily rollups.

The ``delivery`` column holds each event's batch number. For each day, a user is counted only in
their first batch and revenue is left unrounded, so summing up to any batch gives the exact rollup
as of that batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import event_date
from tallyhouse.operators.activity import count_active_users_from_visits
from tallyhouse.operators.revenue import round_to_cents, aggregate_revenue
from tallyhouse.operators.traffic import event_type_summary
from tallyhouse.sources.tables import TENANT_DAY_KEY, USER_KEY


def tally_visitors(events: DataFrame) -> DataFrame:
    """Compute each batch's ``dau`` delta per tenant and UTC day."""
    visits = events.groupBy(*USER_KEY, event_date()).agg(
        F.min("delivery").alias("delivery")
    )
    return count_active_users_from_visits(visits, "delivery")


def sum_visitors(tallies: DataFrame) -> DataFrame:
    """Sum the deltas from :func:`tally_visitors` into daily active users."""
    return tallies.groupBy(*TENANT_DAY_KEY).agg(F.sum("dau").alias("dau"))


def tally_revenue(events: DataFrame) -> DataFrame:
    """Compute each batch's purchase, revenue and buyer deltas per tenant and UTC day."""
    first_batch = F.min("delivery").over(Window.partitionBy(*USER_KEY, "event_date"))
    return (
        aggregate_revenue(events, *USER_KEY, event_date(), "delivery")
        .withColumn("buyers", (F.col("delivery") == first_batch).cast("long"))
        .groupBy(*TENANT_DAY_KEY, "delivery")
        .agg(*(F.sum(name).alias(name) for name in ("purchases", "revenue", "buyers")))
    )


def sum_revenue(tallies: DataFrame) -> DataFrame:
    """Sum the deltas from :func:`tally_revenue` into the revenue summary."""
    return tallies.groupBy(*TENANT_DAY_KEY).agg(
        F.sum("purchases").alias("purchase_count"),
        round_to_cents(F.sum("revenue")).alias("total_revenue"),
        F.sum("buyers").alias("unique_buyers"),
    )


def tally_event_types(events: DataFrame) -> DataFrame:
    """Compute each batch's ``event_count`` delta per tenant, UTC day and event name."""
    return event_type_summary(events, "delivery")


def sum_event_types(tallies: DataFrame) -> DataFrame:
    """Sum the deltas from :func:`tally_event_types` into the event type summary."""
    return tallies.groupBy(*TENANT_DAY_KEY, "event_name").agg(
        F.sum("event_count").alias("event_count")
    )
