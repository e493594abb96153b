"""Tests for Order MinHash and banded alignment against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import near_dedup
from tallyhouse.llm.alignment import within_edit_distance
from tallyhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.order_minhash import SimilarityConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    words,
)


def edit_distance(left, right):
    row = np.arange(len(right) + 1)
    offsets = np.arange(len(right) + 1)
    right = np.array(right)
    for i, item in enumerate(left, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right != item)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def are_near_duplicates(left, right):
    left_shingles, right_shingles = (
        {tuple(t[n : n + 5]) for n in range(max(len(t) - 4, 1))} for t in (left, right)
    )
    return 5 * len(left_shingles & right_shingles) >= 4 * len(
        left_shingles | right_shingles
    ) and (5 * edit_distance(left, right) <= max(len(left), len(right)))


def apply_random_edits(rng, text, num_edits):
    text = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2))
    return text


@settings(max_examples=400, deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=14)] * 2)
def test_within_edit_distance_matches_reference(left, right):
    distance = edit_distance(left, right)
    for limit in range(16):
        assert within_edit_distance(np.array(left), np.array(right), limit) == (
            distance <= limit
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    config = SimilarityConfig(sketches=400)
    text = np.arange(2000, dtype=np.uint32)

    def match_rate(other):
        return np.mean(config.sketch(text) == config.sketch(other))

    assert match_rate(np.delete(text, 900)) > 0.9
    assert match_rate(text[:1600]) == pytest.approx(0.8**4, abs=0.08)
    assert match_rate(text.reshape(10, -1)[::-1].ravel()) < 0.05
    assert match_rate(np.tile(text, 3)) < 0.05


@pytest.mark.parametrize("block_words", [400_000, 300])
def test_groups_match_all_pairs_comparison(spark, block_words):
    rng = random.Random(8)
    texts = []
    for length, num_copies, max_edits in [
        (100, 40, 4),
        (30, 5, 1),
        (400, 6, 14),
        (6, 3, 1),
    ]:
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(num_copies)
        ]
    texts.append(words(rng, 120))
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = words(rng, 80)
    texts += [passage + words(rng, rng.randint(5, 40)) for _ in range(30)]
    halves = words(rng, 100), words(rng, 100)
    texts += [halves[0] + halves[1], halves[1] + halves[0]]
    rng.shuffle(texts)
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if are_near_duplicates(texts[a], texts[b])
    ]
    expected = find_connected_components(range(len(texts)), pairs)

    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = find_near_duplicates(docs, block_words=block_words).collect()

    assert {row.doc_id: row.group_id for row in actual} == expected
    assert {row.doc_id for row in actual if row.kept} == set(expected.values())


@pytest.fixture
def tiles(monkeypatch) -> list[int]:
    """Record the number of texts assigned to cross-block tiles."""
    counts = []
    plan_tiles = near_dedup._tiles_across_blocks

    def plan_tiles_spy(*args):
        tiles_df = plan_tiles(*args)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_dedup, "_tiles_across_blocks", plan_tiles_spy)
    return counts


def test_large_buckets_of_duplicates_or_shared_passages_skip_cross_block_tiles(
    spark, tiles
):
    rng = random.Random(2)
    original = words(rng, 200)
    passage = words(rng, 120)
    texts = [apply_random_edits(rng, original, 1) for _ in range(600)]
    texts += [passage + words(rng, 50) for _ in range(600)]
    groups_df = find_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), block_words=8000
    )
    assert sorted(row.group_id for row in groups_df.collect()) == [0] * 600 + list(
        range(600, 1200)
    )
    assert tiles == [0]


@pytest.mark.parametrize("block_words", [400_000, 8000])
def test_large_group_edges_are_not_duplicated_per_sketch(
    spark, monkeypatch, block_words
):
    graphs = []
    least_reachable = near_dedup.least_reachable

    def least_reachable_spy(edges, work):
        graphs.append([frozenset(edge) for edge in edges.collect()])
        return least_reachable(edges, work)

    monkeypatch.setattr(near_dedup, "least_reachable", least_reachable_spy)
    original = words(random.Random(4), 200)
    texts = [[*original[:pos], "changed", *original[pos + 1 :]] for pos in range(200)]
    docs = documents(spark, enumerate(map(" ".join, texts)))

    groups_df = find_near_duplicates(docs, block_words=block_words)

    assert [row.group_id for row in groups_df.collect()] == [0] * len(texts)
    assert all(len(edge_list) == len(set(edge_list)) for edge_list in graphs)
    assert len(graphs[-1]) <= 4 * len(texts)


def test_templated_documents_match_their_template_but_not_each_other(spark, tiles):
    rng = random.Random(3)
    template = words(rng, 120)
    missing_template = words(rng, 120)
    texts = [
        template,
        *(
            prefix + words(rng, 20)
            for prefix in (template, missing_template)
            for _ in range(600)
        ),
    ]
    assert are_near_duplicates(texts[0], texts[1]) and not are_near_duplicates(
        texts[1], texts[2]
    )

    groups_df = find_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), block_words=2000
    )

    assert sorted(row.group_id for row in groups_df.collect()) == [0] * 601 + list(
        range(601, 1201)
    )
    assert 0 < sum(tiles) <= 600 * SimilarityConfig.sketches


@pytest.mark.parametrize("partitions", [1, 7])
def test_shared_shingle_is_listed_once_with_null_node(spark, partitions):
    passage = np.arange(104)
    # The shared passage has 100 shingles. A text with 27 additional unique shingles is clearly
    # below the similarity threshold, as is a pair of texts with 14 each.
    texts = [np.append(passage, 1000 * node + np.arange(node)) for node in range(1, 41)]
    texts += [np.arange(90_000, 90_050)] * 2
    batch = pa.record_batch(
        {
            "node": range(1, 43),
            "words": [text.astype(np.uint32).tobytes() for text in texts],
        }
    )

    [shingles] = near_dedup._list_shingles(SimilarityConfig(), [batch])
    df = spark.createDataFrame(pa.table(batch)).repartition(partitions, "node")
    dissimilar_nodes = near_dedup._find_dissimilar_nodes(
        df, SimilarityConfig()
    ).collect()

    assert (len(shingles), shingles["node"].null_count) == (146 + sum(range(41)), 146)
    assert sorted(row.node for row in dissimilar_nodes if row.is_loner) == list(
        range(27, 41)
    )
    assert sorted(row.node for row in dissimilar_nodes) == list(range(14, 41))


def test_edge_case_rows(spark):
    rng = random.Random(5)
    long_text = words(rng, 300_000)
    short_text = words(rng, 50)
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(long_text)),
        (22, " ".join(short_text)),
        (30, "twice"),
    ]
    expected += [(None, "no id"), (None, "no id"), (40, "first text")]
    duplicates = [
        expected.pop(1),
        (21, " ".join(apply_random_edits(rng, long_text, 200))),
        (30, "twice"),
    ]
    duplicates += [
        (23, ",\n".join(short_text).upper()),
        (40, "second text"),
        (41, "second text"),
    ]
    docs = documents(spark, expected + duplicates)

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
