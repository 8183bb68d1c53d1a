"""Dual-tree maximum inner product search with cover trees, run within a task on one tile of queries and data.

For a query within r of a centre q and a point within s of a centre p, the inner product is at most
``q.p + r |p| + s |q| + r s`` (Curtin and Ram, 2014). A pair of nodes is pruned, along with its descendants, when
this bound is below the lowest k-th best score among its queries.
"""

from __future__ import annotations

import numpy as np

# The covering radius shrinks by this factor at each level, unless that would require more than FAN_OUT children.
SCALE_BASE = 2.0
FAN_OUT = 12
LEAF_POINTS = 96
MAX_LEAVES_PER_PRODUCT = 64
NO_SCORE = np.iinfo(np.int64).min


def select_centres(
    points: np.ndarray, max_centres: int, shrink_factor: float = np.inf
) -> tuple[list[int], np.ndarray]:
    """Select centres by farthest-first traversal from point 0, and assign each point to its nearest centre.

    Selection stops at ``max_centres`` or once the covering radius has shrunk by ``shrink_factor``. No two centres
    are closer than the final radius. Assignments are indices into the returned list of centres.
    """
    centres = [0]
    assignments = np.zeros(len(points), int)
    distances = np.linalg.norm(points - points[0], axis=1)
    target_radius = distances.max() / shrink_factor
    while len(centres) < max_centres and distances.max() > target_radius:
        centres.append(int(distances.argmax()))
        new_distances = np.linalg.norm(points - points[centres[-1]], axis=1)
        assignments[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, assignments


def score_bounds(
    centre: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return inner product upper bounds between a query ball and each data ball, padded for rounding error."""
    query_norm = np.linalg.norm(centre)
    data_norms = np.linalg.norm(centres, axis=1)
    tolerance = 1e-9 * (query_norm + radius) * (data_norms + radii)
    return (
        centres @ centre
        + radius * data_norms
        + radii * (query_norm + radius)
        + tolerance
    )


class CoverTree:
    """A hierarchy of bounding balls over a set of points. Node 0 is the root; a node's first member is its centre."""

    def __init__(self, vectors: np.ndarray):
        points = vectors.astype(float)
        self.members = [np.arange(len(points))]
        self.children = []
        radii = []
        for members in self.members:
            radii.append(
                np.linalg.norm(points[members] - points[members[0]], axis=1).max()
            )
            clusters = (
                _split_node(points[members]) if len(members) > LEAF_POINTS else []
            )
            self.children.append(len(self.members) + np.arange(len(clusters)))
            self.members.extend(members[cluster] for cluster in clusters)
        self.centres = points[[members[0] for members in self.members]]
        self.radii = np.array(radii)
        self.is_leaf = np.array([len(children) == 0 for children in self.children])


def _split_node(points: np.ndarray) -> list[np.ndarray]:
    """Partition a node's points into child clusters.

    A cluster with over 90% of the points (e.g. due to duplicates) is split in half to bound the tree depth.
    """
    centres, assignments = select_centres(points, FAN_OUT, SCALE_BASE)
    clusters = []
    for cluster_id, centre in enumerate(centres):
        members = np.flatnonzero(assignments == cluster_id)
        cluster = np.append(centre, members[members != centre])
        clusters.extend(
            np.array_split(cluster, 2 if 10 * len(cluster) > 9 * len(points) else 1)
        )
    return clusters


class DualTreeSearch:
    """Top-k search for the points that meet each query's minimum score, excluding points with the query's own id.

    Results are stored in ``scores`` and ``found`` (ids) by descending score, with ``NO_SCORE`` marking empty slots.
    ``n_products`` counts the inner products actually computed after pruning.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        ids: np.ndarray,
        points: np.ndarray,
        k: int,
    ):
        # Matrix multiplication is much faster on doubles than on integers, and exact while every sum is below 2^53.
        max_product = np.prod(
            [
                np.linalg.norm(vectors.astype(float), axis=1).max()
                for vectors in (queries, points)
            ]
        )
        dtype = float if max_product < 2**52 else np.int64
        self.query_ids = query_ids
        self.queries = queries.astype(dtype)
        self.floors = min_scores.copy()
        self.ids, self.points = ids, points.astype(dtype)
        self.query_tree = CoverTree(queries)
        self.tree = CoverTree(points)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.found = np.zeros((len(queries), k), np.int64)
        self.n_products = 0
        self._descend(0, np.array([0]))

    def _descend(self, query_node: int, nodes: np.ndarray) -> None:
        """Traverse both trees, expanding the side with the larger radius until leaves can be compared directly."""
        is_leaf = self.query_tree.is_leaf[query_node]
        radius = self.query_tree.radii[query_node]
        while len(nodes := self._promising(query_node, nodes)):
            expand_mask = ~self.tree.is_leaf[nodes] & (
                is_leaf | (self.tree.radii[nodes] >= radius)
            )
            if not expand_mask.any():
                break
            nodes = np.concatenate(
                [
                    nodes[~expand_mask],
                    *(self.tree.children[node] for node in nodes[expand_mask]),
                ]
            )
        for child in self.query_tree.children[query_node] if len(nodes) else ():
            self._descend(child, nodes)
        batch_size = 1
        while is_leaf and len(nodes):
            self._compare(
                self.query_tree.members[query_node],
                np.concatenate([self.tree.members[n] for n in nodes[:batch_size]]),
            )
            nodes, batch_size = self._promising(query_node, nodes[batch_size:]), min(
                2 * batch_size, MAX_LEAVES_PER_PRODUCT
            )

    def _promising(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Return the nodes whose upper bound meets the query node's lowest score threshold, highest bound first."""
        query_ball = (
            self.query_tree.centres[query_node],
            self.query_tree.radii[query_node],
        )
        bounds = score_bounds(
            *query_ball, self.tree.centres[nodes], self.tree.radii[nodes]
        )
        is_candidate = bounds >= self.floors[self.query_tree.members[query_node]].min()
        return nodes[is_candidate][np.argsort(-bounds[is_candidate])]

    def _compare(self, query_indices: np.ndarray, point_indices: np.ndarray) -> None:
        products = (self.queries[query_indices] @ self.points[point_indices].T).astype(
            np.int64
        )
        k = self.scores.shape[1]
        self.n_products += products.size
        not_self_match = self.query_ids[query_indices, None] != self.ids[point_indices]
        rows, cols = np.nonzero(
            (products >= self.floors[query_indices, None]) & not_self_match
        )
        candidate_rows = np.concatenate(
            [np.repeat(np.arange(len(query_indices)), k), rows]
        )
        scores = np.concatenate(
            [self.scores[query_indices].ravel(), products[rows, cols]]
        )
        candidate_ids = np.concatenate(
            [self.found[query_indices].ravel(), self.ids[point_indices[cols]]]
        )
        order = np.lexsort((candidate_ids, ~scores, candidate_rows))
        top_k = order[
            np.searchsorted(candidate_rows[order], np.arange(len(query_indices)))[
                :, None
            ]
            + np.arange(k)
        ]
        self.scores[query_indices], self.found[query_indices] = (
            scores[top_k],
            candidate_ids[top_k],
        )
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )
