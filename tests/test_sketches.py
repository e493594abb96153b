"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.plans.activity.queries import approx_active_users
from tallyhouse.plans.traffic.queries import approx_ingest_lag
from tallyhouse.plans.users.queries import approx_heavy_users
from tallyhouse.sources.tables import EVENTS
from tests.builders import DAY, NOW, MICROSECOND, event, write_rows
from tests.support import read_input_rows, to_tuples


@pytest.fixture(scope="module")
def crowd(tmp_path_factory) -> str:
    """Write far more users than a sketch holds, some on each side of the heavy-hitter threshold."""
    heavy_user_counts = {"exactly": 1000, "far under": 899, "bot": 20_000}
    user_ids = [
        user_id for user_id, count in heavy_user_counts.items() for _ in range(count)
    ]
    user_ids += [str(n % 60_000) for n in range(100_000 - len(user_ids))]
    events = [
        event(
            NOW - n % 19 * DAY,
            user_id=user_id,
            ingested_at=NOW + (n * n % 99_991) * MICROSECOND,
        )
        for n, user_id in enumerate(user_ids)
    ]
    data_dir = tmp_path_factory.mktemp("crowd")
    for part in range(4):
        rows = events[part * 25_000 : (part + 1) * 25_000]
        write_rows(
            data_dir / f"{EVENTS.name}.parquet" / f"{part}.parquet", EVENTS, rows
        )
    return str(data_dir)


@pytest.fixture(scope="module", params=["sample", "awkward", "crowd"])
def tables(request) -> tuple[str, list[dict]]:
    data_dir = request.getfixturevalue(request.param)
    return data_dir, read_input_rows(data_dir, EVENTS)


def test_active_user_estimates_are_within_five_percent(spark, tables):
    data_dir, events = tables
    users_by_period = defaultdict(set)
    for row in events:
        day = row["event_time"].date()
        period_starts = {
            "day": day,
            "week": day - day.weekday() * DAY,
            "month": day.replace(day=1),
        }
        for period in period_starts.items():
            users_by_period[row["tenant_id"], *period].add(row["user_id"])
    estimates = {
        row[:3]: row[3] for row in to_tuples(approx_active_users(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {key: len(ids) for key, ids in users_by_period.items()}, rel=0.05
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    data_dir, events = tables
    lags = defaultdict(list)
    for row in events:
        lags[row["tenant_id"]].append(
            (row["ingested_at"] - row["event_time"]) // MICROSECOND
        )
    actual = to_tuples(approx_ingest_lag(spark, data_dir))
    assert len(actual) == len(lags)
    for tenant_id, count, *estimates, max_lag in actual:
        sorted_lags = sorted(lags[tenant_id])
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(sorted_lags, estimate) + 1,
                bisect_right(sorted_lags, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_heavy_users_have_no_false_negatives_and_bounded_error(spark, tables):
    data_dir, events = tables
    exact_counts = Counter((row["tenant_id"], row["user_id"]) for row in events)
    tenant_totals = Counter(row["tenant_id"] for row in events)
    estimates = {
        row[:2]: row[2:] for row in to_tuples(approx_heavy_users(spark, data_dir))
    }
    assert {
        key for key, n in exact_counts.items() if 100 * n >= tenant_totals[key[0]]
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        assert total == tenant_totals[key[0]]
        assert exact_counts[key] >= 0.009 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total
