"""Test that each model beats a simple baseline on held-out events without data leakage."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import Dataset
from tallyhouse.models.forecast import forecast_dau
from tallyhouse.models.propensity import (
    PropensityModel,
    evaluation_table,
    train_and_test,
)
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.models.segments import SEGMENT_FEATURES, SEGMENT_CENTERS, segment_users
from tallyhouse.plans.catalog import load_sql_definitions
from tallyhouse.plans.predictions import queries
from tallyhouse.sources.dataset import FilteredTables, create_scratch_warehouse
from tallyhouse.sources.tables import EVENTS, TENANT_DAY_KEY, USER_KEY
from tests.builders import BLOG, DAY, NOW, SHOP, at, event, create_dataframe
from tests.support import connect_duckdb, to_tuples

CUTOFF = NOW - 30 * DAY


def to_indexed_pandas(df, key_columns) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(list(key_columns)).sort_index()


def aggregate_per_user(data_dir: str, aggregations: str) -> pd.DataFrame:
    sql = f"""
        WITH timed AS (SELECT *, TIMESTAMPTZ '{CUTOFF}' AS cutoff FROM events_hot)
        SELECT tenant_id, user_id, {aggregations} FROM timed GROUP BY tenant_id, user_id
    """
    return connect_duckdb(data_dir).sql(sql).df().set_index(list(USER_KEY)).sort_index()


def filter_events_before(spark, data_dir, cutoff) -> FilteredTables:
    return FilteredTables(
        Dataset(spark, data_dir), lambda df: df.where(F.col("event_time") < cutoff)
    )


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("query", "outcome", "rule"),
    [
        (queries.lapse_prediction, "lapsed", "idle"),
        (queries.purchase_propensity, "purchased", "bought"),
    ],
)
def test_propensity_model_beats_baseline_without_leakage(
    spark, large_sample, query, outcome, rule
):
    user_stats = aggregate_per_user(
        large_sample,
        """
        min(epoch(cutoff) - epoch(event_time)) FILTER (event_time < cutoff) / 86400 AS idle,
        count(*) FILTER (event_time < cutoff AND event_name = 'purchase') AS bought,
        bool_and(event_time < cutoff) AS lapsed,
        bool_or(event_name = 'purchase' AND event_time >= cutoff
            AND event_time < cutoff + INTERVAL 30 DAYS) AS purchased
        """,
    ).query("idle <= 30")
    events_df = Dataset(spark, large_sample).read(EVENTS)
    warehouse = create_scratch_warehouse(spark)
    actual = to_indexed_pandas(
        train_and_test(events_df, CUTOFF, outcome, warehouse), USER_KEY
    )

    assert actual[outcome].equals(user_stats[outcome])
    assert actual.score.between(0, 1).all()
    assert (
        auc(actual.score, user_stats[outcome])
        > auc(user_stats[rule], user_stats[outcome]) + 0.02
    )
    evaluation = warehouse.read(evaluation_table(outcome)).first()
    assert evaluation.auc == pytest.approx(
        auc(actual.score, user_stats[outcome]), abs=0.005
    )

    reloaded = to_indexed_pandas(
        PropensityModel.load(warehouse, outcome).score(events_df, CUTOFF), USER_KEY
    )
    without_holdout = to_indexed_pandas(
        query(spark, filter_events_before(spark, large_sample, CUTOFF)), USER_KEY
    )
    assert np.allclose(reloaded.score, actual.score, rtol=0, atol=1e-12)
    assert np.allclose(without_holdout.score, actual.score, rtol=0, atol=1e-9)


def test_insufficient_training_data_gives_constant_score(spark):
    rows = [
        event(CUTOFF - 30 * DAY),
        event(CUTOFF, user_id="late"),
        event(CUTOFF + 99 * DAY),
    ]
    scores_df = train_and_test(
        create_dataframe(spark, EVENTS, rows),
        CUTOFF,
        "lapsed",
        create_scratch_warehouse(spark),
    )
    assert to_tuples(scores_df) == [(SHOP, "ann", False, 0.5)]


def test_scores_users_with_identical_features(spark):
    rows = [event(CUTOFF - 40 * DAY, user_id=str(n)) for n in range(80)]
    rows += [event(CUTOFF - 10 * DAY, user_id=str(n)) for n in range(20)]
    scores_df = train_and_test(
        create_dataframe(spark, EVENTS, rows),
        CUTOFF,
        "lapsed",
        create_scratch_warehouse(spark),
    )
    assert [score for (score,) in to_tuples(scores_df, "score")] == pytest.approx(
        [0.75] * 20, abs=0.02
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_segments_converge_with_lower_inertia_than_quintiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    warehouse = create_scratch_warehouse(spark)
    actual = to_indexed_pandas(
        segment_users(Dataset(spark, data_dir).read(EVENTS), warehouse), USER_KEY
    )
    features = aggregate_per_user(
        data_dir,
        """
        count(*) AS event_count, count(DISTINCT CAST(event_time AS DATE)) AS active_days,
        count(*) FILTER (event_name = 'add_to_cart') AS carts,
        count(*) FILTER (event_name = 'purchase') AS purchases
        """,
    )
    assert actual[list(SEGMENT_FEATURES)].equals(features)

    points = np.log1p(features)
    centers = points.groupby(actual.segment).mean()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centers.to_numpy(), axis=2)
    assert list(centers.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.99

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    quintiles = (features.event_count.rank(method="first") - 1) * 5 // len(features)
    assert compute_inertia(actual.segment) < 0.9 * compute_inertia(quintiles)
    stored_centers = to_indexed_pandas(warehouse.read(SEGMENT_CENTERS), ["segment"])
    assert stored_centers.users.to_dict() == Counter(actual.segment)
    assert np.allclose(stored_centers.drop(columns="users"), centers)


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample):
    sql = load_sql_definitions()["mv_daily_active_users"]
    observed_dau = Counter(
        {row[:2]: row[2] for row in connect_duckdb(large_sample).sql(sql).fetchall()}
    )
    start = at("2026-06-01")
    tenants = {tenant_id for tenant_id, day in observed_dau if day < start.date()}
    forecast = to_indexed_pandas(
        queries.dau_forecast(spark, large_sample), TENANT_DAY_KEY
    )

    day_offsets = {(t, start.date() + n * DAY): n for t in tenants for n in range(14)}
    assert forecast.actual_dau.to_dict() == {
        key: observed_dau[key] for key in day_offsets
    }
    baseline_error = sum(
        abs(observed_dau[t, day] - observed_dau[t, start.date() + (n % 7 - 7) * DAY])
        for (t, day), n in day_offsets.items()
    )
    assert (forecast.forecast_dau >= 0).all()
    assert (
        forecast.forecast_dau - forecast.actual_dau
    ).abs().sum() < 0.8 * baseline_error
    without_holdout = to_indexed_pandas(
        queries.dau_forecast(spark, filter_events_before(spark, large_sample, start)),
        TENANT_DAY_KEY,
    )
    assert without_holdout.forecast_dau.equals(forecast.forecast_dau)


def test_forecast_preserves_weekly_seasonality_and_ignores_outlier(spark):
    def get_dau(days_ago):
        return (
            200 if days_ago == 4 else 20 if (NOW - days_ago * DAY).weekday() < 5 else 5
        )

    rows = [
        event(NOW - n * DAY, user_id=str(u))
        for n in range(1, 43)
        for u in range(get_dau(n))
    ]
    rows.append(event(NOW - 400 * DAY, tenant_id=BLOG))
    forecast_df = forecast_dau(create_dataframe(spark, EVENTS, rows), NOW.date(), 7)
    predicted_dau = to_indexed_pandas(forecast_df, TENANT_DAY_KEY).forecast_dau
    assert predicted_dau[SHOP].tolist() == [20] * 5 + [5] * 2
    assert predicted_dau[BLOG].tolist() == [0] * 7


def test_forecast_is_near_zero_for_churned_tenant(spark):
    rows = [
        event(NOW - days_ago * DAY, tenant_id=tenant_id, user_id=str(n))
        for tenant_id, days_since_active in ((SHOP, 1), (BLOG, 8))
        for days_ago in range(days_since_active, 29)
        for n in range(60)
    ]
    forecast_df = forecast_dau(create_dataframe(spark, EVENTS, rows), NOW.date(), 7)
    assert to_indexed_pandas(forecast_df, TENANT_DAY_KEY).forecast_dau[BLOG].max() <= 2


def test_recommendations_beat_popularity_baseline(spark, large_sample):
    sql = f"""
        SELECT DISTINCT tenant_id, user_id, properties ->> 'product_id' AS product_id,
            event_time < TIMESTAMPTZ '{NOW - 90 * DAY}' AS is_history
        FROM events_hot
        WHERE event_name IN ('add_to_cart', 'purchase')
            AND json_type(properties, '$.product_id') = 'VARCHAR'
    """
    interactions = connect_duckdb(large_sample).sql(sql).df()
    history, holdout = (
        interactions[interactions.is_history == flag]
        .groupby(list(USER_KEY))
        .product_id.apply(set)
        .to_dict()
        for flag in (True, False)
    )
    popularity_rankings = {
        tenant_id: sorted(
            set(products), key=lambda p, counts=Counter(products): (-counts[p], p)
        )
        for tenant_id, products in interactions[interactions.is_history]
        .groupby("tenant_id")
        .product_id
    }
    actual = to_indexed_pandas(
        queries.product_recommendations(spark, large_sample), [*USER_KEY, "rnk"]
    )
    recommendations = {
        key: rows.droplevel([0, 1])
        for key, rows in actual.product_id.groupby(level=[0, 1])
    }

    hits = Counter()
    assert recommendations.keys() <= history.keys()
    for key, seen_products in history.items():
        best_sellers = [
            product
            for product in popularity_rankings[key[0]]
            if product not in seen_products
        ]
        recommended = dict(recommendations.get(key, {}))
        assert list(recommended) == list(range(1, min(5, len(best_sellers)) + 1))
        assert len(set(recommended.values()) & set(best_sellers)) == len(recommended)
        hits["model"] += bool(
            holdout.get(key, set()).intersection(recommended.values())
        )
        hits["best sellers"] += bool(
            holdout.get(key, set()).intersection(best_sellers[:5])
        )
    assert hits["model"] > 1.3 * hits["best sellers"]


def test_recommendations_rank_affinity_above_popularity_and_isolate_tenants(spark):
    baskets = ["tent stove", "tent stove", "tent", *["novel"] * 5, "tent stove novel"]
    rows = [
        event(
            NOW,
            "add_to_cart",
            user_id=str(n),
            properties=f'{{"product_id": "{product}"}}',
        )
        for n, basket in enumerate(baskets)
        for product in basket.split()
    ]
    rows.append(
        event(NOW, "purchase", tenant_id=BLOG, properties='{"product_id": "mug"}')
    )
    actual = sorted(
        to_tuples(
            recommend_products(create_dataframe(spark, EVENTS, rows)),
            "user_id",
            "rnk",
            "product_id",
        )
    )
    assert [row for row in actual if row[0] in ("2", "8", "ann")] == [
        ("2", 1, "stove"),
        ("2", 2, "novel"),
    ]


def test_recommends_remaining_products_when_user_owns_most_of_catalog(spark):
    products_by_user = {"shared": range(2500), "other": range(2490, 2505)}
    rows = [
        event(
            NOW,
            "purchase",
            user_id=user_id,
            properties=f'{{"product_id": "p{number}"}}',
        )
        for user_id, product_numbers in products_by_user.items()
        for number in product_numbers
    ]
    actual = to_tuples(
        recommend_products(create_dataframe(spark, EVENTS, rows)),
        "user_id",
        "rnk",
        "product_id",
    )
    assert sorted(actual)[5:] == [
        ("shared", rank, f"p{2499 + rank}") for rank in range(1, 6)
    ]
