"""Test metric semantics on examples small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators import (
    activity,
    funnels,
    retention,
    revenue,
    sessions,
    traffic,
    users,
)
from tallyhouse.operators.history import get_deduplicated_history
from tallyhouse.sources.tables import ARCHIVE, EVENTS, TENANTS, USERS
from tests.builders import (
    BLOG,
    DAY,
    MINUTE,
    NOW,
    SHOP,
    MICROSECOND,
    UNKNOWN,
    at,
    event,
    create_dataframe,
    purchase,
    tenant,
    user,
    uuid,
)
from tests.support import to_multiset, to_tuples


@pytest.fixture
def events(spark):
    return lambda rows: create_dataframe(spark, EVENTS, list(rows))


@pytest.fixture
def namesakes(spark):
    return create_dataframe(
        spark, TENANTS, [tenant(SHOP), tenant(BLOG, is_active=False)]
    )


def test_dau_report_separates_same_name_tenants_and_drops_unknown_tenants(
    events, namesakes
):
    dau_df = activity.daily_active_users(
        events(event(tenant_id=t) for t in (SHOP, BLOG, UNKNOWN))
    )
    assert dau_df.count() == 3
    report_df = activity.build_dau_report(dau_df, namesakes)
    assert to_tuples(report_df, "tenant_id") == [(SHOP,), (BLOG,)]


def test_rolling_average_skips_inactive_days(events):
    rows = [event(NOW - 20 * DAY), event(user_id="a"), event(user_id="b")]
    rolling_df = activity.with_rolling_average(
        activity.daily_active_users(events(rows))
    )
    assert to_tuples(rolling_df, "dau_7day_avg") == [
        (Decimal("1.5"),),
        (Decimal("1.0"),),
    ]


def test_stickiness_uses_trailing_7_and_30_day_windows(events):
    rows = [event(NOW - days * DAY, user_id=str(days)) for days in (0, 6, 7, 29, 30)]
    latest_row = max(to_tuples(activity.stickiness(events(rows))))
    assert latest_row[2:] == (1, 2, 4, Decimal(25))


def test_only_ordered_funnel_enforces_step_order(events, namesakes):
    journeys = {
        "backwards": ["purchase", "add_to_cart", "signup"],
        "skipper": ["signup", "purchase"],
        "buyer": ["add_to_cart", "signup", "purchase", "add_to_cart", "purchase"],
    }
    events_df = events(
        event(NOW + step * MINUTE, name, user_id=user_id)
        for user_id, event_names in journeys.items()
        for step, name in enumerate(event_names)
    )
    assert [row[2:] for row in to_tuples(funnels.funnel(events_df, namesakes))] == [
        (3, 2, 2, Decimal("66.7"), Decimal(100)),
        (0, 0, 0, None, None),
    ]
    assert to_tuples(funnels.ordered_funnel(events_df))[0][2:] == (3, 1, 1, 180.0)
    two_step_df = funnels.funnel(events_df, namesakes, ["purchase", "add_to_cart"])
    assert to_tuples(two_step_df, "stage1", "stage2", "conv1_2")[0] == (
        3,
        2,
        Decimal("66.7"),
    )


def test_retention_counts_exact_calendar_days(spark, events):
    users_df = create_dataframe(
        spark, USERS, [user(first_seen_at=at("2024-01-07 23:59")), user("never seen")]
    )
    events_df = events([event(at("2024-01-08 00:01")), event(at("2024-01-15"))])
    assert to_tuples(retention.cohort_retention(users_df, events_df)) == [
        (SHOP, date(2024, 1, 1), 1, 1, 0, Decimal(100), Decimal(0))
    ]
    assert to_tuples(
        retention.cohort_retention(users_df, events_df, days=[8]), "retained_day8"
    ) == [(1,)]


def test_top_users_includes_ties_at_rank_five(events, namesakes):
    event_counts = [9, 8, 7, 6, 5, 5, 4]
    events_df = events(
        event(user_id=str(n))
        for n, count in enumerate(event_counts)
        for _ in range(count)
    )
    ranks = [
        rank for (rank,) in to_tuples(users.top_users(events_df, namesakes), "rnk")
    ]
    assert sorted(ranks) == [1, 2, 3, 4, 5, 5]


def test_gap_of_exactly_30_minutes_does_not_split_session(events):
    events_df = events(
        map(event, [NOW, NOW + 30 * MINUTE, NOW + 60 * MINUTE + MICROSECOND])
    )
    flags = sorted(
        to_tuples(sessions.session_gap_flags(events_df), "event_time", "session_flag")
    )
    assert [flag for _, flag in flags] == [
        "same_session",
        "same_session",
        "new_session",
    ]
    session_sizes = to_tuples(
        sessions.user_sessions(events_df), "session_no", "event_count"
    )
    assert sorted(session_sizes) == [(1, 2), (2, 1)]
    assert sessions.user_sessions(events_df, gap=5 * MINUTE).count() == 3


def test_first_event_breaks_timestamp_ties_by_lowest_id(events):
    events_df = events(
        [
            event(event_id=uuid(2)),
            event(event_id=uuid(1)),
            event(NOW + MICROSECOND, event_id=uuid(0)),
        ]
    )
    assert to_tuples(users.first_event_per_user(events_df), "event_id") == [(uuid(1),)]


def test_average_spend_excludes_buyers_with_null_amounts(events):
    purchases_df = events(
        purchase(amount, user_id=amount) for amount in ("10", "20", "30", "null")
    )
    assert to_tuples(revenue.above_average_spenders(purchases_df), "user_id") == [
        ("30",)
    ]


def test_invalid_amount_raises_even_without_product_id(events):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        revenue.top_products(events([purchase('"free"')])).collect()


def test_event_exactly_30_days_old_keeps_user_active(spark, events, namesakes):
    users_df = create_dataframe(
        spark, USERS, [user("edge"), user("gone", last_seen_at=NOW), user("never")]
    )
    events_df = events(
        [
            event(NOW - 30 * DAY, user_id="edge"),
            event(NOW - 30 * DAY - MICROSECOND, user_id="gone"),
        ]
    )
    lapsed_df = users.lapsed_users(users_df, events_df, namesakes, NOW)
    assert sorted(to_tuples(lapsed_df, "user_id", "last_seen_at")) == [
        ("gone", NOW),
        ("never", None),
    ]


@pytest.mark.parametrize(
    ("volume", "flagged"), [(8, []), (9, [(9, 4.0)]), (2, []), (0, [(0, -5.0)])]
)
def test_traffic_anomaly_must_exceed_three_standard_deviations(events, volume, flagged):
    daily_counts = [4, 6] * 14 + [volume, 5]
    events_df = events(
        event(NOW + day * DAY)
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    )
    assert (
        to_tuples(traffic.traffic_anomalies(events_df), "event_count", "z_score")
        == flagged
    )


def test_property_profile_uses_last_value_of_duplicate_key(events):
    events_df = events(
        [event(properties='{"k": 1, "k": "x", "a.b": {"inner": 1}, "": 1e999}')]
    )
    assert sorted(
        to_tuples(traffic.property_key_profile(events_df), "property_key", "json_type")
    ) == [
        ("", "number"),
        ("a.b", "object"),
        ("k", "string"),
    ]


def test_history_is_complete_when_either_table_is_empty(spark, events):
    rows = [event(at("1960-01-01")), event()]
    assert to_multiset(
        get_deduplicated_history(events([]), create_dataframe(spark, ARCHIVE, rows))
    ) == to_multiset(rows)
    assert to_multiset(
        get_deduplicated_history(events(rows), create_dataframe(spark, ARCHIVE, []))
    ) == to_multiset(rows)
