"""Test event ID claim resolution against a sequential reference on adversarial inputs."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import claims as operator
from tallyhouse.sources.frames import create_small_dataframe
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import DEDUP_LOG
from tests.builders import create_dataframe
from tests.support import to_tuples


def resolve_claims_sequentially(claims, ttl_seconds):
    claims_by_turn, expiry_by_id, accepted, failed = defaultdict(list), {}, set(), set()
    for turn, event_id, is_valid in claims:
        claims_by_turn[turn].append((event_id, is_valid))
    for turn in sorted(claims_by_turn):
        available = {
            key: valid
            for key, valid in claims_by_turn[turn]
            if expiry_by_id.get(key, turn) <= turn
        }
        if all(available.values()):
            expiry_by_id |= dict.fromkeys(
                available, turn + (ttl_seconds or float("inf"))
            )
            accepted |= {(turn, key) for key in available}
        else:
            failed.add((turn,))
    return accepted, failed


def resolve_claims_with_spark(spark, claims, ttl_seconds=None):
    """Resolve claims in Spark, using each turn number as its arrival time in epoch seconds."""
    claims_df = create_small_dataframe(
        spark, claims, "turn bigint, event_id string, is_valid boolean"
    )
    claims_df = claims_df.withColumn("received_at", F.timestamp_seconds("turn"))
    expires_at = ttl_seconds and F.timestamp_seconds(
        F.unix_seconds("received_at") + ttl_seconds
    )
    with ScratchDir(spark) as scratch:
        result = operator.resolve_claims(
            claims_df, create_dataframe(spark, DEDUP_LOG, []), scratch, expires_at
        )
        return set(to_tuples(result.accepted, "turn", "event_id")), set(
            to_tuples(result.failed_turns)
        )


@pytest.mark.parametrize("lifetime", [None, 150])
def test_overlapping_claims_match_sequential_reference(
    spark, small_keys_are_hot, lifetime
):
    rng = Random(1)
    claims = [
        (turn, f"id{turn // 3 + offset}", rng.random() < 0.8)
        for turn in range(1500)
        for offset in rng.sample(range(120), rng.randint(1, 3))
    ]
    assert resolve_claims_with_spark(
        spark, claims, lifetime
    ) == resolve_claims_sequentially(claims, lifetime)


def test_long_chain_of_large_batches_resolves_in_bounded_passes(spark, stored_steps):
    claims = [(turn, f"{turn}-{n}", True) for turn in range(600) for n in range(199)]
    claims += [(turn, f"{turn - 1}-0", False) for turn in range(1, 600)] + [
        (400, "new", False)
    ]
    assert resolve_claims_with_spark(spark, claims) == resolve_claims_sequentially(
        claims, None
    )
    assert len(stored_steps) < 40


def test_hot_key_duplicates_are_not_processed_in_one_task(
    spark, stored_steps, monkeypatch
):
    claims = [(turn, "same", turn % 7 > 0) for turn in range(300_000)]
    row_counts = []
    original_serve = operator._serve_in_order

    def serve_spy(df, expires_at):
        row_counts.append(df.count())
        return original_serve(df, expires_at)

    monkeypatch.setattr(operator, "_serve_in_order", serve_spy)
    assert resolve_claims_with_spark(
        spark, claims, 299_000
    ) == resolve_claims_sequentially(claims, 299_000)
    assert row_counts == [999]
    assert len(stored_steps) < 10
