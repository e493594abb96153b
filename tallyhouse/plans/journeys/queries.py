"""Named queries for session, funnel and path analysis."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import funnels, paths, sessions
from tallyhouse.sources.dataset import open_tables
from tallyhouse.sources.tables import EVENTS, TENANTS


def funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each tenant's users through the signup, cart and purchase funnel, in any order."""
    tables = open_tables(spark, folder)
    return funnels.funnel(tables.read(EVENTS), tables.read(TENANTS))


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time-ordered funnel and time to conversion by signup week."""
    return funnels.ordered_funnel(open_tables(spark, folder).read(EVENTS))


def session_gap_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return all events, flagging those that follow more than 30 minutes of user inactivity."""
    return sessions.session_gap_flags(open_tables(spark, folder).read(EVENTS))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's time range, event count, first and last events, and purchases."""
    return sessions.user_sessions(open_tables(spark, folder).read(EVENTS))


def top_event_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's five most common three-event sequences within a session."""
    return paths.top_event_paths(open_tables(spark, folder).read(EVENTS))


def purchase_reach_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability that a session reaches a purchase, per tenant and event name."""
    return paths.reach_probability(open_tables(spark, folder).read(EVENTS))
