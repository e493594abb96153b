"""Find near-duplicate embeddings exactly, using dual-tree traversal of one cover tree per label.

Spark builds and traverses the upper levels of each tree: nodes that exceed the block size are
partitioned around a net of centres, level by level, and node pairs are pruned by their covering
radii. Each block then becomes a subtree, and each remaining block pair is traversed in one task.
No task holds more than two blocks, regardless of the size of a label or duplicate cluster.

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors allow
little pruning, in which case the cost is quadratic in a label's size, as for any exact method.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    euclidean_distances,
    compute_adjacency_matrix,
    cosine_to_distance,
    normalize_vectors,
)
from tallyhouse.llm.runtime import Workspace, least_reachable
from tallyhouse.sources.frames import union_all

# Maximum fan-out when Spark splits a node, and the approximate sample size for selecting centres.
_MAX_CHILDREN = 64
_NET_CANDIDATES = 512


class _Block(NamedTuple):
    """A block of distinct vectors, with each one's minimum id and copy count, and a cover tree."""

    node: int
    ids: np.ndarray
    copies: np.ndarray
    points: np.ndarray
    tree: CoverTree

    @classmethod
    def read(cls, row: pa.StructScalar) -> Self:
        ids, copies, vectors, *tree_fields = (
            row[name].values.to_numpy()
            for name in ("ids", "copies", "vectors", *CoverTree._fields)
        )
        points = normalize_vectors(vectors.reshape(len(ids), -1))
        return cls(row["node"].as_py(), ids, copies, points, CoverTree(*tree_fields))


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.98, block_size: int = 2048
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the minimum id in its
    component) and ``kept`` (whether it has that minimum id).

    Two rows of ``vectors`` are linked if they have the same ``label`` and the double-precision
    cosine similarity of their ``embedding`` is at least ``threshold``. Links are counted and merged
    within each task, without materializing an edge list. ``block_size`` does not affect the result.

    A vector has no links if its id or label is null, or if it is null, zero, or has a null or
    non-finite element. Vectors of different dimensions are never linked. Rows with the same id are
    deduplicated, keeping the minimum by label and embedding.
    """
    result_workspace = Workspace(vectors.sparkSession)
    with Workspace(vectors.sparkSession) as workspace:
        members, block_pairs = _find_candidate_block_pairs(
            vectors, threshold, block_size, workspace
        )
        summarize = partial(_compare_block_pairs, _summarize_links, threshold)
        summaries = workspace.keep(
            block_pairs.mapInArrow(summarize, "node long, neighbor long, reached long")
        )
        match_counts = summaries.groupBy("node").agg(F.sum("reached").alias("reached"))
        components = least_reachable(summaries.drop("reached"), workspace)
        points = workspace.keep(match_counts.join(components, "node", "left"))
        component_id = F.coalesce("component", "representative")
        return result_workspace.keep(
            members.join(
                points, F.col("representative") == F.col("node"), "left"
            ).select(
                "vec_id",
                F.coalesce(F.col("reached") - 1, F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                F.col("vec_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def find_similar_pairs(
    vectors: DataFrame, threshold: float = 0.98, block_size: int = 2048
) -> tuple[DataFrame, DataFrame]:
    """List the links used by ``find_embedding_duplicates``, with identical vectors deduplicated.

    Returns the pairs of representatives, each once as ``left_id < right_id`` with its ``cosine``,
    and the ``representative`` of every ``vec_id``. Dense clusters produce quadratically many pairs.
    """
    workspace = Workspace(vectors.sparkSession)
    members, block_pairs = _find_candidate_block_pairs(
        vectors, threshold, block_size, workspace
    )
    list_pairs = partial(_compare_block_pairs, _list_pairs, threshold)
    return (
        block_pairs.mapInArrow(
            list_pairs, "left_id long, right_id long, cosine double"
        ),
        members,
    )


def _find_candidate_block_pairs(
    vectors: DataFrame, threshold: float, block_size: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each id's ``representative`` and the candidate ``left``/``right`` block pairs."""
    members, points = _deduplicate_vectors(vectors, workspace)
    leaf_points, levels = _split_into_blocks(points, block_size, workspace)
    element_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    blocks = workspace.keep(
        leaf_points.groupBy("node").applyInArrow(
            _build_block,
            f"node long, ids array<long>, copies array<long>, vectors array<{element_type}>, "
            "first_point array<long>, n_points array<long>, first_child array<long>, "
            "n_children array<long>, radius array<double>",
        )
    )
    block_pairs = _prune_block_pairs(
        points.select("node").distinct(), levels, threshold
    )
    for side in ("left", "right"):
        side_blocks = blocks.select(
            F.col("node").alias(f"{side}_node"), F.struct("*").alias(side)
        )
        block_pairs = block_pairs.join(side_blocks, f"{side}_node")
    return members, block_pairs.select("left", "right")


def _deduplicate_vectors(
    vectors: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each id's ``representative`` and the distinct valid vectors with their root node."""
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        & F.exists("embedding", lambda value: value != 0)
    )
    root = F.xxhash64("label", F.size("embedding"))
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), root, "embedding") for seed in range(2))
    )
    rows = workspace.keep(
        vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct("label", "embedding")).alias("least"))
        .select("vec_id", "least.*")
        .select(
            "vec_id",
            F.when(is_valid, root).alias("node"),
            digest.alias("digest"),
            "embedding",
        )
    )
    valid_rows = rows.where(F.col("node").isNotNull())
    points = workspace.keep(
        valid_rows.groupBy("node", "digest").agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    invalid_rows = rows.where(F.col("node").isNull()).select(
        "vec_id", F.col("vec_id").alias("id")
    )
    members = (
        valid_rows.join(points, "digest")
        .select("vec_id", "id")
        .unionByName(invalid_rows)
    )
    return members.withColumnRenamed("id", "representative"), points.drop("digest")


def _split_into_blocks(
    points: DataFrame, block_size: int, workspace: Workspace
) -> tuple[DataFrame, list[DataFrame]]:
    """Return ``points`` with their block's ``node``, and each level's nodes, centres and radii."""
    leaf_points, levels = [], []
    columns = points.columns
    assigned_schema = f"{points.schema.toDDL()}, distance double"
    while True:
        oversized_nodes = workspace.keep(
            points.groupBy("node").count().where(F.col("count") > block_size)
        )
        if oversized_nodes.isEmpty():
            return union_all([*leaf_points, points]), levels
        leaf_points.append(points.join(oversized_nodes, "node", "left_anti"))
        rows = points.join(oversized_nodes, "node")
        hash_bucket = F.pmod(F.xxhash64("node", "id"), "count")
        centres = workspace.keep(
            rows.where(hash_bucket < _NET_CANDIDATES)
            .withColumn("children", F.ceil(2 * F.col("count") / block_size))
            .groupBy("node")
            .applyInArrow(
                _select_centres,
                "parent long, count long, node long, centre array<double>",
            )
        )
        slice_ids = F.explode(
            F.sequence(F.lit(0), F.floor((F.col("count") - 1) / block_size))
        )
        assigned = workspace.keep(
            rows.withColumn("slice", F.floor(hash_bucket / block_size))
            .groupBy("node", "slice")
            .cogroup(centres.withColumn("slice", slice_ids).groupBy("parent", "slice"))
            .applyInArrow(_assign_to_centres, assigned_schema)
        )
        radii = assigned.groupBy("node").agg(F.max("distance").alias("radius"))
        levels.append(centres.join(radii, "node"))
        points = assigned.select(*columns)


def _prune_block_pairs(
    roots: DataFrame, levels: list[DataFrame], threshold: float
) -> DataFrame:
    """Traverse each tree against itself, keeping block pairs whose bounding balls allow a link."""
    unbounded_ball = F.struct(
        "node",
        F.lit(None).cast("array<double>").alias("centre"),
        F.lit(None).cast("double").alias("radius"),
    )
    pairs = roots.select(unbounded_ball.alias("left"), unbounded_ball.alias("right"))
    left, right = F.col("left"), F.col("right")
    is_in_range = _euclidean_distance(left.centre, right.centre) <= (
        left.radius + right.radius + cosine_to_distance(threshold) + DISTANCE_TOLERANCE
    )
    for level in levels:
        children = level.select(
            "parent", F.struct("node", "centre", "radius").alias("child")
        )
        pairs = pairs.withColumn("siblings", left.node == right.node)
        for side in ("left", "right"):
            pairs = (
                pairs.join(children, F.col(side).node == F.col("parent"), "left")
                .withColumn(side, F.coalesce("child", side))
                .drop("parent", "child")
            )
        is_canonical_pair = ~F.col("siblings") | (left.node < right.node)
        pairs = pairs.where(
            (left.node == right.node) | (is_canonical_pair & is_in_range)
        )
    return pairs.select(left.node.alias("left_node"), right.node.alias("right_node"))


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _select_centres(candidates: pa.Table) -> pa.Table:
    """Run farthest-point sampling until the covering radius halves or the fan-out limit is hit."""
    candidates = candidates.sort_by("id")
    points = normalize_vectors(_to_matrix(candidates["embedding"]))
    max_centres = min(candidates["children"][0].as_py(), _MAX_CHILDREN)
    centres = [0]
    min_distances = euclidean_distances(points, points[0])
    half_radius = min_distances.max() / 2
    while len(centres) < max_centres and min_distances.max() >= half_radius:
        centres.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, euclidean_distances(points, points[centres[-1]])
        )
    centre_rows = candidates.take(centres)
    child_numbers = np.arange(1, len(centres) + 1, dtype=np.uint64)
    return pa.table(
        {
            "parent": centre_rows["node"],
            "count": centre_rows["count"],
            "node": mix64(mix64(centre_rows["node"].to_numpy()) + child_numbers).view(
                np.int64
            ),
            "centre": list(points[centres]),
        }
    )


def _assign_to_centres(rows: pa.Table, net: pa.Table) -> pa.Table:
    """Assign each point to the child node with the nearest centre."""
    rows = rows.select(["node", "id", "copies", "embedding"])
    if not len(rows):
        return rows.append_column("distance", pa.array([], pa.float64()))
    children = net["node"].to_numpy()
    distances = euclidean_distances(
        normalize_vectors(_to_matrix(rows["embedding"])), _to_matrix(net["centre"]).T
    )
    # Break near-ties by hash so that even vectors with the same direction are split.
    jitter = mix64(rows["id"].to_numpy()[:, None] ^ children) * (
        DISTANCE_TOLERANCE / 2**64
    )
    nearest = (distances + jitter).argmin(axis=1)
    assigned = rows.set_column(0, "node", pa.array(children[nearest]))
    return assigned.append_column(
        "distance", pa.array(distances[np.arange(len(rows)), nearest])
    )


def _build_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    vectors = _to_matrix(rows["embedding"])
    tree, order = CoverTree.build(normalize_vectors(vectors))
    fields = {
        "ids": rows["id"].to_numpy()[order],
        "copies": rows["copies"].to_numpy()[order],
        "vectors": vectors[order].ravel(),
        **tree._asdict(),
    }
    return pa.table(
        {"node": rows["node"][:1], **{name: [array] for name, array in fields.items()}}
    )


def _compare_block_pairs(
    report: Callable[[_Block, _Block, np.ndarray], pa.RecordBatch],
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(
            map(_Block.read, batch["left"]), map(_Block.read, batch["right"])
        ):
            links = compute_adjacency_matrix(
                left.tree, left.points, right.tree, right.points, threshold
            )
            if left.node == right.node:
                links = links | links.T
                np.fill_diagonal(links, True)
            yield report(left, right, links)


def _summarize_links(left: _Block, right: _Block, links: np.ndarray) -> pa.RecordBatch:
    """Compute match counts and connected components within one block pair.

    Returns one row per linked point with ``reached`` (its number of matching vectors, including
    copies) and ``neighbor`` (the id of its component's breadth-first search seed).
    """
    rows = np.flatnonzero(links.any(axis=1))
    columns = np.flatnonzero(links.any(axis=0))
    links = links[np.ix_(rows, columns)]
    row_seed = np.full(len(rows), -1)
    column_seed = np.full(len(columns), -1)
    for seed in range(len(rows)):
        frontier = [seed] if row_seed[seed] < 0 else []
        while len(frontier):
            row_seed[frontier] = seed
            column_frontier = np.flatnonzero(
                links[frontier].any(axis=0) & (column_seed < 0)
            )
            column_seed[column_frontier] = seed
            frontier = np.flatnonzero(
                links[:, column_frontier].any(axis=1) & (row_seed < 0)
            )

    sides = [
        (left.ids[rows], row_seed, np.einsum("ij,j", links, right.copies[columns]))
    ]
    if left.node != right.node:
        sides.append(
            (
                right.ids[columns],
                column_seed,
                np.einsum("ij,i", links, left.copies[rows]),
            )
        )
    nodes, seeds, match_counts = map(np.concatenate, zip(*sides))
    return pa.record_batch(
        {"node": nodes, "neighbor": left.ids[rows[seeds]], "reached": match_counts}
    )


def _list_pairs(left: _Block, right: _Block, links: np.ndarray) -> pa.RecordBatch:
    links = np.triu(links, 1) if left.node == right.node else links
    linked_rows = np.flatnonzero(links.any(axis=1))
    rows, columns = np.nonzero(links[linked_rows])
    left_ids = left.ids[linked_rows[rows]]
    right_ids = right.ids[columns]
    return pa.record_batch(
        {
            "left_id": np.minimum(left_ids, right_ids),
            "right_id": np.maximum(left_ids, right_ids),
            "cosine": (left.points[linked_rows] @ right.points.T)[rows, columns],
        }
    )
