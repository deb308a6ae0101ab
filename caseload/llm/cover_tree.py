"""Cover trees and dual-tree maximum inner product search (MIPS), run locally within a task."""

from dataclasses import dataclass, field

import numpy as np

NO_LOWER_BOUND = np.iinfo(np.int64).min
# The factor by which the covering radius shrinks at each level. In high dimensions, the usual base
# of 2 would put nearly every point in its own ball.
_EXPANSION_BASE = 1.3
_MAX_CHILDREN = 16
_ROUNDING_TOLERANCE = 1e-9


@dataclass
class Node:
    """A ball covering points `start:stop`, all within `radius` of the member point `centre`."""

    centre: np.ndarray
    radius: float
    start: int
    stop: int
    children: list["Node"] = field(default_factory=list)


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    diffs = points - centre
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def net(
    points: np.ndarray, max_centres: int, base: float = np.inf
) -> tuple[list[int], np.ndarray]:
    """Select centres by farthest-first traversal and assign each point to its nearest centre.

    The traversal starts at the first point. At every step, the distance between centres is at least
    the covering radius. It stops at `max_centres`, or once that radius shrinks by a factor of `base`.
    """
    centres = [0]
    assignments = np.zeros(len(points), np.int64)
    min_dists = distances(points, points[0])
    target_radius = min_dists.max() / base
    while len(centres) < max_centres and min_dists.max() > target_radius:
        centres.append(int(min_dists.argmax()))
        new_dists = distances(points, points[centres[-1]])
        assignments[new_dists < min_dists] = len(centres) - 1
        min_dists = np.minimum(min_dists, new_dists)
    return centres, assignments


def build_cover_tree(points: np.ndarray, leaf_size: int) -> tuple[Node, np.ndarray]:
    """Build a cover tree and return its root and the point permutation that node ranges index into.

    Each node shares its centre with its first child (nesting), its children cover its points
    (covering), and their centres are spaced apart (separation). Nodes with at most `leaf_size`
    points are not split.
    """
    order = np.arange(len(points))

    def make_node(start: int, stop: int) -> Node:
        node_points = points[order[start:stop]]
        return Node(
            node_points[0].copy(),
            float(distances(node_points, node_points[0]).max()),
            start,
            stop,
        )

    root = make_node(0, len(points))
    stack = [root]
    while stack:
        parent = stack.pop()
        members = order[parent.start : parent.stop]
        if len(members) <= leaf_size:
            continue
        if parent.radius:
            centres, assignments = net(points[members], _MAX_CHILDREN, _EXPANSION_BASE)
        else:
            centres = [0]
            assignments = np.arange(len(members)) // leaf_size
        members[:] = members[
            np.lexsort((~np.isin(np.arange(len(members)), centres), assignments))
        ]
        ends = (parent.start + np.cumsum(np.bincount(assignments))).tolist()
        parent.children = [
            make_node(start, stop) for start, stop in zip([parent.start, *ends], ends)
        ]
        stack += parent.children
    return root, order


def score_upper_bound(
    centre_dot: np.ndarray,
    norm: np.ndarray,
    radius: np.ndarray,
    other_norm: np.ndarray,
    other_radius,
) -> np.ndarray:
    """Bound the inner product between points of two balls using their centres and radii."""
    slack = radius * other_norm + other_radius * norm + radius * other_radius
    return centre_dot + slack + _ROUNDING_TOLERANCE * (slack + norm * other_norm)


def exact_scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer-valued doubles, clipped to the int64 range."""
    max_abs_score = (
        np.abs(queries).max(initial=0)
        * np.abs(points).max(initial=0)
        * queries.shape[1]
    )
    if max_abs_score < 2**53:
        return (queries @ points.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_int(queries) @ to_int(points).T, NO_LOWER_BOUND, -1 - NO_LOWER_BOUND
    ).astype(np.int64)


class DualTreeSearch:
    """Finds the top `k` points per query, excluding self-matches and breaking ties by smaller id.

    A node pair is pruned if its score upper bound is below the smallest lower bound (`floors`) of
    its queries. A query's lower bound starts at a score that `k` other points are known to reach,
    and tightens to its kth best score.
    """

    def __init__(self, k: int, leaf_size: int = 512):
        self.k, self.leaf_size = k, leaf_size
        self.scored = 0

    def run(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        lower_bounds: np.ndarray,
        points: np.ndarray,
        point_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, point id and score of every hit."""
        query_root, order = build_cover_tree(queries, self.leaf_size)
        self.queries, self.query_ids, self.floors = (
            queries[order],
            query_ids[order],
            lower_bounds[order],
        )
        point_root, order = build_cover_tree(points, self.leaf_size)
        self.points, self.ids = points[order], point_ids[order]
        self.best: dict[int, tuple[np.ndarray, ...]] = {}

        stack = [(self._bound(query_root, point_root), query_root, point_root)]
        while stack:
            upper_bound, query_node, point_node = stack.pop()
            if (
                max(upper_bound, NO_LOWER_BOUND)
                < self.floors[query_node.start : query_node.stop].min()
            ):
                continue
            if not query_node.children and not point_node.children:
                self._score_leaves(query_node, point_node)
                continue
            for query_child in query_node.children or [query_node]:
                pairs = [
                    (self._bound(query_child, c), query_child, c)
                    for c in point_node.children or [point_node]
                ]
                # Pop the pair with the highest upper bound first to tighten the lower bounds early.
                stack += sorted(pairs, key=lambda pair: pair[0])
        no_hits = (np.zeros(0, np.int64),) * 3
        rows, hit_ids, scores = map(np.concatenate, zip(no_hits, *self.best.values()))
        return self.query_ids[rows], hit_ids, scores

    @staticmethod
    def _bound(query_node: Node, point_node: Node) -> float:
        norms = np.linalg.norm(query_node.centre), np.linalg.norm(point_node.centre)
        centre_dot = query_node.centre @ point_node.centre
        return score_upper_bound(
            centre_dot, norms[0], query_node.radius, norms[1], point_node.radius
        )

    def _score_leaves(self, query_node: Node, point_node: Node) -> None:
        query_slice = slice(query_node.start, query_node.stop)
        ids = self.ids[point_node.start : point_node.stop]
        scores = exact_scores(
            self.queries[query_slice], self.points[point_node.start : point_node.stop]
        )
        self.scored += scores.size
        rows, columns = np.nonzero(scores >= self.floors[query_slice, None])
        not_self = ids[columns] != self.query_ids[query_slice][rows]
        rows, columns = rows[not_self], columns[not_self]
        if not len(rows):
            return
        hits = rows + query_node.start, ids[columns], scores[rows, columns]
        if query_node.start in self.best:
            hits = tuple(map(np.concatenate, zip(hits, self.best[query_node.start])))
        order = np.lexsort((hits[1], ~hits[2], hits[0]))
        rows, hit_ids, scores = (column[order] for column in hits)
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        self.floors[rows[rank == self.k - 1]] = scores[rank == self.k - 1]
        self.best[query_node.start] = (
            rows[rank < self.k],
            hit_ids[rank < self.k],
            scores[rank < self.k],
        )
