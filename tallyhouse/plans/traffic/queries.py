"""Named queries for event volume and distribution."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import history, sketches, traffic
from tallyhouse.operators.scope import Caller
from tallyhouse.plans import TENANT_ID
from tallyhouse.sources.dataset import ensure_partitioned_by_month, open_tables
from tallyhouse.sources.tables import ARCHIVE, EVENTS, TENANTS, USERS


def mv_event_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per tenant, UTC day and event name."""
    return traffic.event_type_summary(open_tables(spark, folder).read(EVENTS))


def event_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of each tenant's events by event name."""
    tables = open_tables(spark, folder)
    return traffic.event_distribution(tables.read(EVENTS), tables.read(TENANTS))


def tenant_range_count(
    spark: SparkSession,
    folder: str,
    tenant_id: str = TENANT_ID,
    start: datetime = datetime(2026, 4, 1, tzinfo=UTC),
    end: datetime = datetime(2026, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Count one tenant's events in a time range, using partition pruning on the month."""
    events = ensure_partitioned_by_month(open_tables(spark, folder)).scan(EVENTS)
    events_in_range = traffic.events_between(
        Caller(tenant_id).visible(events), start, end
    )
    return events_in_range.agg(F.count("*").alias("event_count"))


def property_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the property keys and their JSON types for each event type."""
    return traffic.property_key_profile(open_tables(spark, folder).read(EVENTS))


def segment_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count events, users and purchases per tenant, profile country and event device."""
    tables = open_tables(spark, folder)
    return traffic.segment_activity(tables.read(EVENTS), tables.read(USERS))


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a tenant's volume is over 3 standard deviations from its prior four weeks."""
    return traffic.traffic_anomalies(open_tables(spark, folder).read(EVENTS))


def approx_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail ingestion lag per tenant."""
    return sketches.ingest_lag(open_tables(spark, folder).read(EVENTS))


def monthly_usage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly events, active users, purchases and revenue per tenant, archive included."""
    tables = open_tables(spark, folder)
    return history.monthly_usage(
        history.get_deduplicated_history(tables.read(EVENTS), tables.read(ARCHIVE))
    )
