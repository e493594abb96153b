"""Named queries that train models on earlier events for evaluation against later ones."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_utc, timestamp_literal
from tallyhouse.models.features import HORIZON_DAYS
from tallyhouse.models.forecast import forecast_dau
from tallyhouse.models.propensity import TRAINING_PERIODS, Outcome, train_and_test
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.models.segments import segment_users
from tallyhouse.plans import AS_OF
from tallyhouse.sources.dataset import open_tables, create_scratch_warehouse
from tallyhouse.sources.tables import EVENTS

FORECAST_DAYS = 14
RECOMMENDATION_TEST_DAYS = 90


def lapse_prediction(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Return each active user's lapse probability as of 30 days ago, and the actual outcome."""
    return _backtest(spark, folder, as_of, "lapsed", training_periods)


def purchase_propensity(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Return each active user's purchase probability as of 30 days ago, and the actual outcome."""
    return _backtest(spark, folder, as_of, "purchased", training_periods)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each user to one of five segments by visit, shopping and purchase activity."""
    return segment_users(
        open_tables(spark, folder).read(EVENTS), create_scratch_warehouse(spark)
    )


def dau_forecast(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return forecast and actual daily active users per tenant, holding out the last two weeks."""
    forecast_start = as_utc(as_of).date() - timedelta(days=FORECAST_DAYS)
    return forecast_dau(
        open_tables(spark, folder).read(EVENTS), forecast_start, FORECAST_DAYS
    )


def product_recommendations(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recommend five new products per shopper, holding out the last 90 days from training."""
    cutoff = timestamp_literal(as_of - timedelta(days=RECOMMENDATION_TEST_DAYS))
    events = open_tables(spark, folder).read(EVENTS)
    return recommend_products(events.where(F.col("event_time") < cutoff))


def _backtest(
    spark: SparkSession,
    folder: str,
    as_of: datetime,
    outcome: Outcome,
    training_periods: int,
) -> DataFrame:
    cutoff = as_of - timedelta(days=HORIZON_DAYS)
    events = open_tables(spark, folder).read(EVENTS)
    return train_and_test(
        events, cutoff, outcome, create_scratch_warehouse(spark), training_periods
    )
