"""Funnel analysis and cart-to-purchase conversion."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import accumulate
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_week
from tallyhouse.functions.json_text import get_variant_field, string_value
from tallyhouse.functions.ratios import percentage
from tallyhouse.operators.joins import HotKeys
from tallyhouse.operators.ranking import exact_median
from tallyhouse.operators.timelines import asof_join
from tallyhouse.policy import ADD_TO_CART, FUNNEL_STEPS, PURCHASE
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import EVENT_KEY, USER_KEY

USER_PRODUCT_KEY = (*USER_KEY, "product_id")
CART_CONVERSION_WINDOW = timedelta(hours=24)


def stage_columns(steps: Sequence[str]) -> dict[int, str]:
    """Map each stage number, starting at 1, to the name of its user count column."""
    return {stage: f"stage{stage}" for stage in range(1, len(steps) + 1)}


def furthest_stage(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Return each user's ``stage``: the number of consecutive steps completed, from the first.

    Only users with a funnel event are included. Event order is ignored. ``events`` may be a stream.
    """
    step_flags = [F.bool_or(F.col("event_name") == step) for step in steps]
    stage = reduce(
        add,
        (reached_stage.cast("int") for reached_stage in accumulate(step_flags, and_)),
    )
    funnel_events = events.where(F.col("event_name").isin(*steps))
    return funnel_events.groupBy(*USER_KEY).agg(stage.alias("stage"))


def funnel(
    events: DataFrame, tenants: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Return user counts per stage and stage-to-stage conversion percentages for every tenant."""
    stages = stage_columns(steps)
    counts = (
        furthest_stage(events, steps)
        .groupBy("tenant_id")
        .agg(
            *(
                F.count_if(F.col("stage") >= stage).alias(name)
                for stage, name in stages.items()
            )
        )
    )
    conversions = {
        f"conv{stage - 1}_{stage}": percentage(
            F.col(stages[stage]), F.col(stages[stage - 1]), 1
        )
        for stage in list(stages)[1:]
    }
    return (
        tenants.select("tenant_id", F.col("name").alias("tenant_name"))
        .join(counts, "tenant_id", "left")
        .fillna(0)
        .withColumns(conversions)
        .orderBy(F.desc(stages[1]), "tenant_id")
    )


def ordered_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Compute a strictly time-ordered funnel, with cohorts by the week of the first step.

    ``median_seconds`` is the exact median time from the first step to the last.
    """

    def get_event_times(*event_names: str) -> DataFrame:
        return events.where(F.col("event_name").isin(*event_names)).select(
            *USER_KEY, "event_time"
        )

    hot_users = HotKeys.find(get_event_times(*steps), USER_KEY)
    progress = (
        get_event_times(steps[0])
        .groupBy(*USER_KEY)
        .agg(F.min("event_time").alias("started_at"))
    )
    progress = progress.withColumns(
        {"stage": F.lit(1), "reached_at": F.col("started_at")}
    )
    for step in steps[1:]:
        next_step = (
            hot_users.join(
                get_event_times(step), progress, "inner", spread_by="event_time"
            )
            .where(F.col("event_time") > F.col("reached_at"))
            .groupBy(*USER_KEY)
            .agg(F.min("event_time").alias("reached_at"))
        )
        progress = (
            progress.drop("reached_at")
            .join(next_step, list(USER_KEY), "left")
            .withColumn(
                "stage", F.col("stage") + F.col("reached_at").isNotNull().cast("int")
            )
        )

    cohort_key = ["tenant_id", "signup_week"]
    journeys = ScratchDir(events.sparkSession).keep(
        progress.select(
            "tenant_id",
            truncate_to_week("started_at").alias("signup_week"),
            "stage",
            (F.unix_micros("reached_at") - F.unix_micros("started_at")).alias("micros"),
        )
    )
    stages = stage_columns(steps)
    return (
        journeys.groupBy(*cohort_key)
        .agg(
            *(
                F.count_if(F.col("stage") >= stage).alias(name)
                for stage, name in stages.items()
            )
        )
        .join(exact_median(journeys, cohort_key, "micros"), cohort_key, "left")
        .select(
            *cohort_key,
            *stages.values(),
            (F.col("median") / 1e6).alias("median_seconds"),
        )
    )


def get_product_interactions(events: DataFrame) -> DataFrame:
    """Return the add-to-cart and purchase events that have a ``product_id``."""
    product_id = get_variant_field(F.try_parse_json("properties"), "product_id")
    return (
        events.where(F.col("event_name").isin(ADD_TO_CART, PURCHASE))
        # The explode blocks predicate pushdown, which would otherwise parse the JSON again.
        .withColumn("named", F.explode(F.array(product_id)))
        .withColumn("product_id", string_value(F.col("named")))
        .where(F.col("product_id").isNotNull())
        .select(*EVENT_KEY, *USER_PRODUCT_KEY, "event_name")
    )


def match_carts_to_purchases(
    carts: DataFrame,
    purchases: DataFrame,
    conversion_window: timedelta = CART_CONVERSION_WINDOW,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Add ``purchased_at``, the time of the user's next purchase of the product, to ``carts``.

    The value is null if there is no such purchase within ``conversion_window``.
    """
    purchase_times = purchases.select(*USER_PRODUCT_KEY, "event_time")
    purchased_at = F.col("match.event_time")
    is_within_window = purchased_at <= F.col("event_time") + F.lit(conversion_window)
    return asof_join(
        carts, purchase_times, USER_PRODUCT_KEY, "forward", scratch
    ).select(
        *carts.columns, F.when(is_within_window, purchased_at).alias("purchased_at")
    )
