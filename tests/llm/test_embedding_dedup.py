"""Tests for the cover-tree similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import embedding_dedup
from tallyhouse.llm.cover_tree import (
    CoverTree,
    compute_adjacency_matrix,
    normalize_vectors,
)
from tallyhouse.llm.embedding_dedup import find_embedding_duplicates, find_similar_pairs
from tallyhouse.llm.runtime import Workspace
from tallyhouse.sources.frames import create_small_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    assert_matches_sql,
    find_connected_components,
)


def table(spark, rows, element_type="float"):
    df = create_small_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>, label int"
    )
    extra_cols = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "id", "copies"] if name != "label"
    ]
    return df.repartition(3).withColumns(dict.fromkeys(extra_cols, F.lit("extra")))


def generate_clustered_embeddings(count, dimensions, seed):
    """Generate vectors of varying norm, in clusters far tighter to far looser than the threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 8, count)
    noise_scale = np.array([0, 1e-7, 0.01, 0.1, 0.14, 0.16, 0.3, 2])[cluster_ids, None]
    noise = noise_scale * rng.normal(size=(count, dimensions))
    vectors = rng.normal(size=(8, dimensions))[cluster_ids] + noise
    return (vectors * rng.choice([1, 2, 3], (count, 1))).astype(np.float32)


@pytest.mark.parametrize("dimensions", [2, 4, 64])
def test_cover_tree_invariants_hold_and_join_is_exact(dimensions):
    join_args = []
    for points in np.split(
        normalize_vectors(generate_clustered_embeddings(1500, dimensions, 0)), [900]
    ):
        tree, order = CoverTree.build(points)
        points = points[order]
        join_args += [tree, points]
        for node in np.flatnonzero(tree.n_children):
            children = tree.descend(np.array([node]))
            centres = points[tree.first_point[children]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2) + 9 * np.eye(
                len(centres)
            )
            assert tree.first_point[children[0]] == tree.first_point[node]
            assert tree.n_points[children].sum() == tree.n_points[node]
            assert (
                tree.radius[children].max() - 1e-7
                <= tree.radius[node] / 2
                <= distances.min() + 1e-7
            )
    for threshold in (0.5, 0.98, 0.9999):
        assert np.array_equal(
            compute_adjacency_matrix(*join_args, threshold),
            join_args[1] @ join_args[3].T >= threshold,
        )


@pytest.mark.parametrize("dimensions, block_size", [(3, 60), (32, 150), (32, 2048)])
def test_neighbour_counts_and_components_match_brute_force(
    spark, dimensions, block_size
):
    vectors = generate_clustered_embeddings(700, dimensions, dimensions)
    labels = (np.arange(len(vectors)) % 4 == 0).astype(int)
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = table(spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())))

    actual = (
        find_embedding_duplicates(df, block_size=block_size).sort("vec_id").collect()
    )

    assert list(map(tuple, actual)) == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_pairs_between_representatives(spark):
    vectors = generate_clustered_embeddings(200, 5, 1)
    unit_vectors = normalize_vectors(vectors)
    df = table(spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())])
    pairs_df, members_df = find_similar_pairs(df, block_size=80)
    representative_ids = {
        vector.tobytes(): n for n, vector in reversed(list(enumerate(vectors)))
    }
    assert dict(members_df.collect()) == {
        n: representative_ids[row.tobytes()] for n, row in enumerate(vectors)
    }
    cosines = {
        (a, b): unit_vectors[a] @ unit_vectors[b]
        for a, b in combinations(sorted(representative_ids.values()), 2)
    }
    assert sorted(map(tuple, pairs_df.collect())) == [
        (*pair, pytest.approx(cosine))
        for pair, cosine in cosines.items()
        if cosine >= 0.98
    ]


def test_splits_large_label_group_and_prunes_distant_block_pairs(spark):
    angles = np.linspace(0, 6, 3000)
    rows = [(n, [np.cos(angle), np.sin(angle)], 0) for n, angle in enumerate(angles)]
    rows += [(5000 + n, [n + 2.0, 0.0], 0) for n in range(300)]
    with Workspace(spark) as workspace:
        _, block_pairs_df = embedding_dedup._find_candidate_block_pairs(
            table(spark, rows, "double"), 0.98, 200, workspace
        )
        agg_exprs = (
            F.count("*"),
            F.count_distinct("left.node"),
            F.max(F.size("left.ids")),
        )
        n_block_pairs, n_blocks, max_block_size = block_pairs_df.agg(*agg_exprs).first()
    assert max_block_size <= 200
    assert n_block_pairs < n_blocks * (n_blocks + 1) / 2 / 3


def test_handles_edge_case_rows(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [infinity, 1.0],
        [-infinity, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (24, [-1.0, -1.0], 1), (None, [1.0, 1.0], 1)]
    singletons = {(vec_id, 0, vec_id, True) for vec_id, _, _ in rows}
    rows += [(30, [1.0, 1.0], 1)] * 2 + [
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
    ]
    rows += [(40, [1.0, 0.0, 0.0, 0.0], 1), (41, [49.0, 9.0, 3.0, 3.0], 1)]

    actual = find_embedding_duplicates(table(spark, rows, "double")).collect()

    duplicates = {(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)}
    duplicates_at_threshold = {(40, 1, 40, True), (41, 1, 40, False)}
    assert set(map(tuple, actual)) == singletons | duplicates | duplicates_at_threshold
    assert len(actual) == len(rows) - 1


def test_empty_table(spark):
    assert (
        find_embedding_duplicates(table(spark, [(1, [1.0], 1)]).limit(0)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(spark, sample, "embedding_dedup")
