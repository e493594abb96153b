"""Test identity clusters and reach probabilities against Python reference implementations."""

from collections import Counter, defaultdict
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest

from tallyhouse.operators.identity import identity_clusters
from tallyhouse.operators.paths import reach_probability
from tallyhouse.plans.journeys.queries import purchase_reach_probability
from tallyhouse.plans.users import queries
from tallyhouse.sources.tables import EVENTS, USERS
from tests.builders import (
    BLOG,
    CLOSED,
    DAY,
    MINUTE,
    NOW,
    SHOP,
    UNKNOWN,
    event,
    create_dataframe,
    user,
)
from tests.support import read_input_rows, to_tuples


def compute_reference_clusters(profiles: list[dict]) -> list[tuple]:
    cluster_by_node = {}
    for row in profiles:
        email = (row["email"] or "").strip(" ").encode().lower()
        nodes = [
            (row["tenant_id"], row["user_id"]),
            row["user_id"],
            *filter(None, [email]),
        ]
        merged = set(nodes).union(*(cluster_by_node.get(node, ()) for node in nodes))
        cluster_by_node.update(dict.fromkeys(merged, merged))
    expected = []
    for node, cluster in cluster_by_node.items():
        if isinstance(node, tuple):
            members = [member for member in cluster if isinstance(member, tuple)]
            expected.append((*node, *min(members), len(members), len(dict(members))))
    return sorted(expected)


def compute_reference_probabilities(events: list[dict]) -> dict[tuple, float]:
    transitions = defaultdict(Counter)
    sort_keys = ["tenant_id", "user_id", "event_time", "event_id"]
    sorted_events = sorted(events, key=itemgetter(*sort_keys))
    for (tenant_id, _), user_events in groupby(
        sorted_events, itemgetter("tenant_id", "user_id")
    ):
        rows = list(user_events)
        for row, next_row in zip(rows, [*rows[1:], None], strict=True):
            same_session = (
                next_row and next_row["event_time"] - row["event_time"] <= 30 * MINUTE
            )
            transitions[tenant_id, row["event_name"]][
                next_row["event_name"] if same_session else None
            ] += 1
    probabilities = {key: float(key[1] == "purchase") for key in transitions}
    for _ in range(1000):
        for (tenant_id, name), counts in transitions.items():
            if name != "purchase":
                total = sum(
                    n * probabilities.get((tenant_id, next_name), 0)
                    for next_name, n in counts.items()
                )
                probabilities[tenant_id, name] = total / counts.total()
    return {
        (*key, transitions[key].total()): probability
        for key, probability in probabilities.items()
    }


def assert_probabilities_match(result_df, events):
    actual = {row[:3]: row[3] for row in to_tuples(result_df)}
    assert actual == pytest.approx(
        compute_reference_probabilities(events), rel=1e-10, abs=0
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_identity_clusters_match_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    actual = sorted(to_tuples(queries.identity_clusters(spark, folder)))
    assert actual == compute_reference_clusters(read_input_rows(folder, USERS))


def test_identity_clusters_handle_long_chains_and_skewed_emails(
    spark, small_keys_are_hot
):
    # All email addresses are synthetic.
    user_ids = [f"link{n}" for n in Random(0).sample(range(200), 200)]
    profiles = [
        user(user_id, tenant_id=tenant_id, email=f"{position + offset}@chain.example")
        for position, user_id in enumerate(user_ids)
        for offset, tenant_id in enumerate([SHOP, BLOG])
    ]
    profiles += [user(f"fan{n}", email=" Info@shared.example") for n in range(100)]
    profiles += [user("é", email="é@x.example"), user("É", email="É@x.example")]
    actual = sorted(
        to_tuples(identity_clusters(create_dataframe(spark, USERS, profiles)))
    )
    assert actual == compute_reference_clusters(profiles)
    assert Counter(row[4] for row in actual) == {400: 400, 100: 100, 1: 2}


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_reach_probabilities_match_fixed_point_iteration(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_probabilities_match(
        purchase_reach_probability(spark, folder), read_input_rows(folder, EVENTS)
    )


def test_high_cardinality_event_names_need_no_extra_passes(spark, stored_steps):
    rng = Random(0)
    event_names = [f"rare{n}" for n in range(150)] + ["purchase"] * 10
    sessions_by_tenant = {
        SHOP: ["a a a b purchase a", "b c", "c c", "b d b", *["d"] * 300],
        BLOG: ["a purchase", "a a", *(f"once{n} a" for n in range(1001))],
        CLOSED: [" ".join(rng.choices(event_names, k=6)) for _ in range(200)],
        UNKNOWN: ["a b a", "b"],
    }
    events = [
        event(NOW + day * DAY + step * MINUTE, name, tenant_id=tenant_id)
        for tenant_id, sessions in sessions_by_tenant.items()
        for day, session in enumerate(sessions)
        for step, name in enumerate(session.split())
    ]
    assert_probabilities_match(
        reach_probability(create_dataframe(spark, EVENTS, events)), events
    )
    assert len(stored_steps) == 1
