"""Revenue by day, tenant, buyer, product and signup channel, using exact decimal arithmetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import event_date
from tallyhouse.functions.payloads import (
    is_purchase,
    purchase_amount,
    string_property,
    sum_or_zero,
)
from tallyhouse.operators.joins import with_tenant_name
from tallyhouse.operators.ranking import top_per_tenant
from tallyhouse.operators.timelines import asof_join
from tallyhouse.policy import SIGNUP
from tallyhouse.sources.tables import TENANT_DAY_KEY, USER_KEY


def purchases(events: DataFrame) -> DataFrame:
    """Filter to purchase events and add a nullable ``amount`` column."""
    return events.where(is_purchase()).withColumn("amount", purchase_amount())


def aggregate_revenue(events: DataFrame, *group_cols) -> DataFrame:
    """Sum ``revenue`` and count ``purchases`` with a non-null amount, omitting groups with none."""
    # Filter after aggregating so that each purchase is parsed only once.
    return (
        purchases(events)
        .groupBy(*group_cols)
        .agg(F.sum("amount").alias("revenue"), F.count("amount").alias("purchases"))
        .where(F.col("purchases") > 0)
    )


def round_to_cents(amount: Column) -> Column:
    """Round ``amount`` to two decimal places."""
    return F.round(amount, 2).cast("decimal(38,2)")


def daily_revenue(events: DataFrame) -> DataFrame:
    """Aggregate revenue by tenant and UTC day, unrounded so it can be summed over any period."""
    return aggregate_revenue(events, "tenant_id", event_date()).withColumnsRenamed(
        {"revenue": "total_revenue", "purchases": "purchase_count"}
    )


def revenue_summary(events: DataFrame) -> DataFrame:
    """Aggregate purchases, revenue rounded to cents, and unique buyers by tenant and UTC day."""
    return (
        aggregate_revenue(events, *USER_KEY, event_date())
        .groupBy(*TENANT_DAY_KEY)
        .agg(
            F.sum("purchases").alias("purchase_count"),
            round_to_cents(F.sum("revenue")).alias("total_revenue"),
            F.count("*").alias("unique_buyers"),
        )
    )


def revenue_per_tenant(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return each tenant's ``revenue`` and ``sales`` count, including sales with a null amount."""
    totals = (
        purchases(events)
        .groupBy("tenant_id")
        .agg(F.count("*").alias("sales"), F.sum("amount").alias("revenue"))
    )
    return with_tenant_name(totals, tenants)


def above_average_spenders(events: DataFrame) -> DataFrame:
    """Return the buyers whose ``spend`` is strictly above their tenant's mean spend per buyer."""
    buyers = aggregate_revenue(events, *USER_KEY).select(
        *USER_KEY, F.col("revenue").alias("spend")
    )
    tenant_totals = buyers.groupBy("tenant_id").agg(
        F.sum("spend").alias("tenant_spend"), F.count("*").alias("tenant_buyers")
    )
    # Cross-multiply instead of dividing to keep the comparison exact.
    return (
        buyers.join(tenant_totals, "tenant_id")
        .where(F.col("spend") * F.col("tenant_buyers") > F.col("tenant_spend"))
        .select(*buyers.columns)
    )


def top_products(events: DataFrame, k: int = 5) -> DataFrame:
    """Return each tenant's top ``k`` products by revenue. Ties share a rank."""
    products = (
        aggregate_revenue(
            events, *USER_KEY, string_property("product_id").alias("product_id")
        )
        .groupBy("tenant_id", "product_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("purchases").alias("purchases"),
            F.count("product_id").alias("buyers"),
        )
        # Drop null product ids only after aggregating, so their amounts are still validated.
        .where(F.col("buyers") > 0)
    )
    return top_per_tenant(products, "revenue", k)


def revenue_by_signup_source(events: DataFrame) -> DataFrame:
    """Attribute each purchase to the ``source`` of its buyer's latest signup at or before it."""
    signups = events.where(F.col("event_name") == SIGNUP).select(
        *USER_KEY,
        "event_time",
        "event_id",
        F.coalesce(string_property("source"), F.lit("unknown")).alias("source"),
    )
    purchase_events = purchases(events).select(*USER_KEY, "event_time", "amount")
    return (
        asof_join(purchase_events, signups, USER_KEY, "backward")
        .groupBy(
            "tenant_id",
            F.coalesce("match.source", F.lit("no signup")).alias("signup_source"),
        )
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            sum_or_zero("amount").alias("revenue"),
        )
    )
