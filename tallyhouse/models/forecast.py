"""Forecast daily active users (DAU) for each tenant.

Most tenants are too small to estimate their own trend or weekly seasonality, so the forecast is
top-down: the platform total is forecast first, then allocated by each tenant's recent share.
Shares are also unaffected by campaigns that lift all tenants.
"""

from datetime import UTC, date, datetime, time, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_time_range
from tallyhouse.operators.activity import daily_active_users
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import TENANT_DAY_KEY

# Half-lives of the exponential decay weights applied to the full history.
SHARE_HALF_LIFE_DAYS = 21
TOTAL_HALF_LIFE_WEEKS = 6
# Lag between the weeks compared to estimate growth, capped at half the history.
GROWTH_SPAN_WEEKS = 6
# Last week's share is treated as a level shift beyond this many standard deviations from baseline.
CHANGE_DEVIATIONS = 3
# Prior strength: visits needed on a weekday for a tenant's seasonality to outweigh the platform's.
WEEKDAY_PRIOR_VISITS = 500


def forecast_dau(
    events: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Return ``forecast_dau`` and observed ``actual_dau`` for ``horizon_days`` from ``start_date``.

    Every tenant with an event before ``start_date`` gets a forecast. The forecast uses all events
    before that date and none on or after it.
    """
    start_time = datetime.combine(start_date, time.min, UTC)
    before_horizon_end = in_time_range(
        "event_time", None, start_time + timedelta(horizon_days)
    )
    daily = ScratchDir(events.sparkSession).keep(
        daily_active_users(events.where(before_horizon_end)).withColumn(
            "day", F.datediff("event_date", F.lit(start_date))
        )
    )
    day = F.col("day")
    history = daily.where(day < 0)
    totals_by_day = dict(history.groupBy(day).agg(F.sum("dau")).collect())
    totals = np.zeros(7 * -(min(totals_by_day, default=-1) // 7))
    totals[list(totals_by_day)] = list(totals_by_day.values())

    expected = F.get(
        F.lit(_forecast_totals(totals, horizon_days).tolist()), day
    ) * F.get("shares", day % 7)
    # Approximate the Poisson median, which has a lower absolute error than the mean.
    median = F.floor(expected + 1 / 3).cast("double")
    return (
        history.select("tenant_id")
        .distinct()
        .join(_forecast_weekday_shares(history, totals), "tenant_id", "left")
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .join(daily.drop("event_date"), ["tenant_id", "day"], "left")
        .withColumn("event_date", F.date_add(F.lit(start_date), day))
        .select(
            *TENANT_DAY_KEY,
            F.col("dau").alias("actual_dau"),
            median.alias("forecast_dau")
        )
        .fillna(0)
    )


def _forecast_weekday_shares(history: DataFrame, totals: np.ndarray) -> DataFrame:
    """Return each tenant's expected ``shares`` of platform DAU for the next seven days."""
    day, dau = F.col("day"), F.col("dau")
    decay_weights = 0.5 ** (np.arange(len(totals), 0, -1) / SHARE_HALF_LIFE_DAYS)
    platform_visits = (totals * decay_weights).reshape(-1, 7).sum(axis=0).tolist()
    weighted_visits = dau * F.pow(F.lit(0.5), -day / SHARE_HALF_LIFE_DAYS)
    baseline_share = F.try_divide(F.sum(weighted_visits), F.lit(sum(platform_visits)))

    # Shift toward last week's share for tenants that recently joined, grew or churned.
    last_week_total = max(float(totals[-7:].sum()), 1.0)
    residual = (
        F.sum(F.when(day >= -7, dau).otherwise(0)) - baseline_share * last_week_total
    )
    squared_threshold = CHANGE_DEVIATIONS**2 * (baseline_share * last_week_total + 1)
    shift_weight = 1 - squared_threshold / F.greatest(
        residual * residual, squared_threshold
    )
    share = baseline_share + shift_weight * residual / last_week_total

    def compute_weekday_factor(weekday: int) -> Column:
        observed = F.sum(
            F.when(F.pmod(day, 7) == weekday, weighted_visits).otherwise(0.0)
        )
        expected = baseline_share * platform_visits[weekday]
        return (observed + WEEKDAY_PRIOR_VISITS) / (expected + WEEKDAY_PRIOR_VISITS)

    return (
        history.groupBy("tenant_id")
        .agg(
            share.alias("share"),
            F.array(*map(compute_weekday_factor, range(7))).alias("leanings"),
        )
        .select(
            "tenant_id",
            F.transform("leanings", lambda x: x * F.col("share")).alias("shares"),
        )
    )


def _forecast_totals(totals: np.ndarray, horizon_days: int) -> np.ndarray:
    """Extrapolate full weeks of daily ``totals`` using their trend and weekly seasonality.

    Both are estimated with weighted medians to be robust to campaign spikes. Weeks with no users,
    such as during an outage or before launch, are excluded.
    """
    if not totals.any():
        return np.zeros(horizon_days)
    log_totals = np.log1p(totals.reshape(-1, 7))
    active_weeks = np.flatnonzero(log_totals.any(axis=1))
    lag = min(len(active_weeks) // 2, GROWTH_SPAN_WEEKS)
    end_weeks = np.intersect1d(active_weeks, active_weeks + lag)
    daily_growth = 0.0
    if lag > 1 and len(end_weeks):
        daily_growth = _recency_weighted_median(
            log_totals[end_weeks] - log_totals[end_weeks - lag]
        ) / (7 * lag)
    trend = daily_growth * np.arange(-log_totals.size, horizon_days)
    seasonality = _recency_weighted_median(
        (log_totals - trend[: log_totals.size].reshape(-1, 7))[active_weeks], axis=0
    )
    return np.expm1(
        np.resize(seasonality, horizon_days) + trend[log_totals.size :]
    ).clip(min=0)


def _recency_weighted_median(
    weekly_values: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Return the median of an array with one row per week, weighting recent weeks more heavily."""
    decay_weights = 0.5 ** (
        np.arange(len(weekly_values), 0, -1) / TOTAL_HALF_LIFE_WEEKS
    )
    weights = np.broadcast_to(decay_weights[:, None], weekly_values.shape)
    return np.quantile(weekly_values, 0.5, axis, method="inverted_cdf", weights=weights)
