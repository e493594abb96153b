"""Cover trees (Beygelzimer, Kakade and Langford, 2006) for similarity joins of vector blocks.

Vectors are L2-normalised, so a cosine similarity of at least ``t`` is a distance of at most
``sqrt(2 - 2t)``, and the triangle inequality bounds the distances between two nodes' points.
"""

from typing import NamedTuple, Self

import numpy as np

from tallyhouse.llm.arrays import ranges

# Slack added to distance bounds to allow for floating-point error in dot-product distances.
DISTANCE_TOLERANCE = 1e-6

_LEAF_SIZE = 32


class CoverTree(NamedTuple):
    """An array-backed cover tree with the root at index 0 and each node's points contiguous.

    A node's first point is its centre, and all of its points lie within ``radius`` of it. Its
    children cover those points with at most half that radius, and their centres are more than half
    that radius apart. The first child shares its parent's centre.
    """

    first_point: np.ndarray
    n_points: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[Self, np.ndarray]:
        """Build a tree over unit vectors. Return it and the permutation to apply to ``points``."""
        order = np.arange(len(points))
        spans, nodes = [(0, len(points))], []
        while len(nodes) < len(spans):
            start, size = spans[len(nodes)]
            unassigned = order[start : start + size].copy()
            radius = (
                euclidean_distances(points[unassigned], points[unassigned[0]]).max()
                if size > 1
                else 0.0
            )
            first_child, offset = len(spans), start
            while size > _LEAF_SIZE and radius > DISTANCE_TOLERANCE and len(unassigned):
                covered = (
                    euclidean_distances(points[unassigned], points[unassigned[0]])
                    <= radius / 2
                )
                child = unassigned[covered]
                unassigned = unassigned[~covered]
                order[offset : offset + len(child)] = child
                spans.append((offset, len(child)))
                offset += len(child)
            nodes.append((start, size, first_child, len(spans) - first_child, radius))
        return cls(*map(np.array, zip(*nodes))), order

    def points_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points in the subtrees rooted at ``nodes``."""
        return ranges(self.first_point[nodes], self.n_points[nodes])

    def descend(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of ``nodes``, passing leaf nodes through unchanged."""
        is_leaf = self.n_children[nodes] == 0
        starts = np.where(is_leaf, nodes, self.first_child[nodes])
        return ranges(starts, self.n_children[nodes] + is_leaf)


def compute_adjacency_matrix(
    left: CoverTree,
    left_points: np.ndarray,
    right: CoverTree,
    right_points: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a boolean matrix of point pairs with cosine similarity of at least ``threshold``.

    Uses dual-tree traversal. A node pair is pruned if its distance lower bound is too large, and
    accepted in bulk if its upper bound is small enough. Points are compared only for leaf pairs.
    """
    adjacency = np.zeros((len(left_points), len(right_points)), bool)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        centres = (
            left_points[left.first_point[left_nodes]],
            right_points[right.first_point[right_nodes]],
        )
        excess_distance = euclidean_distances(
            centres[0], centres[1].T
        ) - cosine_to_distance(threshold)
        radius_sum = (
            left.radius[left_nodes, None]
            + right.radius[right_nodes]
            + DISTANCE_TOLERANCE
        )
        rows, columns = np.nonzero(excess_distance <= radius_sum)
        all_match = excess_distance[rows, columns] <= -radius_sum[rows, columns]

        if all_match.any():
            node_mask = np.zeros(excess_distance.shape, bool)
            node_mask[rows[all_match], columns[all_match]] = True
            point_mask = node_mask.repeat(left.n_points[left_nodes], 0).repeat(
                right.n_points[right_nodes], 1
            )
            adjacency[
                np.ix_(left.points_of(left_nodes), right.points_of(right_nodes))
            ] |= point_mask

        left_nodes = left_nodes[rows[~all_match]]
        right_nodes = right_nodes[columns[~all_match]]
        left_is_internal = left.n_children[left_nodes] > 0
        right_is_internal = right.n_children[right_nodes] > 0
        is_leaf_pair = ~left_is_internal & ~right_is_internal
        rows = left.points_of(np.unique(left_nodes[is_leaf_pair]))
        columns = right.points_of(np.unique(right_nodes[is_leaf_pair]))
        adjacency[np.ix_(rows, columns)] |= (
            left_points[rows] @ right_points[columns].T >= threshold
        )

        # Group the remaining pairs by internal node and descend each group as one batch.
        group_keys = np.where(left_is_internal, left_nodes, ~right_nodes)[~is_leaf_pair]
        left_nodes = left_nodes[~is_leaf_pair]
        right_nodes = right_nodes[~is_leaf_pair]
        for in_group in (group_keys == key for key in np.unique(group_keys)):
            children = left.descend(np.unique(left_nodes[in_group])), right.descend(
                np.unique(right_nodes[in_group])
            )
            stack.append(children)
    return adjacency


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero ``vectors`` in double precision, avoiding overflow."""
    scaled = np.ldexp(
        vectors.astype(float), -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def euclidean_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the distances from unit ``points`` to a unit vector, or to each column of a matrix."""
    return np.sqrt(np.maximum(2 - 2 * (points @ targets), 0))


def cosine_to_distance(similarity: float) -> float:
    """Convert a cosine ``similarity`` to the Euclidean distance between unit vectors."""
    return (2 - 2 * similarity) ** 0.5
