"""Named queries for purchase and revenue metrics."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import revenue
from tallyhouse.sources.dataset import open_tables
from tallyhouse.sources.tables import EVENTS, TENANTS


def mv_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate purchases, revenue (rounded to cents) and buyers per tenant and UTC day."""
    return revenue.revenue_summary(open_tables(spark, folder).read(EVENTS))


def mv_revenue_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate unrounded revenue and purchases per tenant and UTC day."""
    return revenue.daily_revenue(open_tables(spark, folder).read(EVENTS))


def revenue_per_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's name, sales count and total revenue."""
    tables = open_tables(spark, folder)
    return revenue.revenue_per_tenant(tables.read(EVENTS), tables.read(TENANTS))


def above_average_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return buyers whose spend exceeds their tenant's average spend per buyer."""
    return revenue.above_average_spenders(open_tables(spark, folder).read(EVENTS))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's top five products by revenue."""
    return revenue.top_products(open_tables(spark, folder).read(EVENTS))


def revenue_by_signup_source(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate purchases, buyers and revenue by the buyer's most recent signup source."""
    return revenue.revenue_by_signup_source(open_tables(spark, folder).read(EVENTS))
