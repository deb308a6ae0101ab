"""Batched top-k search within score windows, pruned using a spanning tree of the anchors.

If anchor a has parent p in the tree, then a.x lies within |a - p| |x| of p.x for any candidate x
(Cauchy-Schwarz). Only the root scores every candidate. Each other anchor inherits its parent's
score intervals, widens them according to its edge length, and rescores only the candidates whose
interval overlaps one of its windows. The remaining intervals propagate to its children, so the
bound holds along entire paths.

Once a window has k hits, its lower bound is raised to the minimum score that could enter the top k.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_INT64_MAX = np.iinfo(np.int64).max
_FIRST_CHUNK, _CHUNK = 128, 1024
# A dense matrix product costs as much as gathering the vectors for this fraction of its pairs.
_DENSE_FRACTION = 1 / 32
# Pad each edge by this fraction of its endpoints' norms to absorb floating-point error.
_ROUNDING_TOLERANCE = 1e-12


class SpanningTree(NamedTuple):
    """Each anchor's `parent`, `edge` length to that parent, and `depth`. The root is index 0."""

    parent: np.ndarray
    edge: np.ndarray
    depth: np.ndarray


class LabelledVectors(NamedTuple):
    """A matrix of integer row vectors, with a numeric label for each row."""

    vectors: np.ndarray
    labels: np.ndarray


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def build_spanning_tree(vectors: np.ndarray) -> SpanningTree:
    """Build the Euclidean minimum spanning tree rooted at the first vector (Prim's algorithm)."""
    points = vectors.astype(float)
    norms = _norms(vectors)
    parent, depth = np.zeros((2, len(points)), np.int32)
    min_sq_dist = np.full(len(points), np.inf)
    unvisited = np.ones(len(points), bool)
    current = 0
    for _ in range(len(points) - 1):
        unvisited[current], min_sq_dist[current] = False, np.inf
        sq_dist = norms**2 + norms[current] ** 2 - 2 * (points @ points[current])
        is_closer = unvisited & (sq_dist < min_sq_dist)
        min_sq_dist[is_closer], parent[is_closer] = sq_dist[is_closer], current
        current = min_sq_dist.argmin()
        depth[current] = depth[parent[current]] + 1
    return SpanningTree(
        parent,
        _norms(points - points[parent]) + _ROUNDING_TOLERANCE * (norms + norms[parent]),
        depth,
    )


def select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return `float` if doubles hold all inner products exactly, else `object` (Python ints)."""
    return float if _norms(left).max() * _norms(right).max() < 2**52 else object


def clip_to_int64(products: np.ndarray) -> np.ndarray:
    """Cast exact products to int64, saturating on overflow."""
    clipped = (
        products.clip(-_INT64_MAX, _INT64_MAX) if products.dtype == object else products
    )
    return clipped.astype(np.int64)


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, tiebreakers: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` highest scores per group, sorted by group and then rank."""
    order = np.lexsort((tiebreakers, -scores, groups))
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


class WindowSearch:
    """Find the top `count` candidates in each anchor's score windows, excluding the anchor's label.

    `lowest` and `highest` are the inclusive window bounds, with one row per anchor. `rescored`
    counts the anchor-candidate pairs that could not be pruned.
    """

    def __init__(
        self,
        anchors: LabelledVectors,
        tree: SpanningTree,
        lowest: np.ndarray,
        highest: np.ndarray,
        count: int,
    ):
        self.anchors = anchors
        self.tree = tree
        self.count = count
        self.lowest, self.highest = lowest.copy(), highest
        order = np.argsort(tree.depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(tree.depth))[:-1])
        self.rescored = 0

    def run(self, candidates: LabelledVectors) -> np.ndarray:
        """Return the hits as three rows: flat window index, candidate index and score.

        Ties are broken by the lowest candidate index.
        """
        dtype = select_exact_dtype(self.anchors.vectors, candidates.vectors)
        anchors = self.anchors.vectors.astype(dtype)
        vectors = candidates.vectors.astype(dtype)
        hits, start = np.zeros((3, 0), np.int64), 0
        while start < len(vectors):
            # Start with small chunks, since the windows are still wide and most scores are hits.
            chunk = slice(start, start + min(max(start, _FIRST_CHUNK), _CHUNK))
            chunk_hits = np.hstack(
                [*self._walk(anchors, vectors[chunk], candidates.labels[chunk])]
            )
            chunk_hits[1] += start
            hits = np.hstack([hits, chunk_hits])
            hits = hits[:, top_k_per_group(hits[0], hits[2], hits[1], self.count)]
            self._narrow(hits)
            start = chunk.stop
        return hits

    def _narrow(self, hits: np.ndarray) -> None:
        windows, _, scores = hits
        is_kth = (
            np.arange(len(windows)) - np.searchsorted(windows, windows)
            == self.count - 1
        )
        self.lowest.flat[windows[is_kth]] = (
            np.minimum(scores[is_kth], _INT64_MAX - 1) + 1
        )

    def _walk(
        self, anchors: np.ndarray, vectors: np.ndarray, labels: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Traverse the tree level by level, yielding the hits for a chunk of candidates.

        For each anchor-candidate pair, `estimate` is the score at the nearest ancestor that
        computed it, and `max_error` bounds how far the anchor's own score can be from that.
        """
        norms = _norms(vectors)
        prev_level = self.levels[0]
        estimate = np.zeros((1, len(norms)))
        max_error = np.full((1, len(norms)), np.inf)
        for level in self.levels:
            parents = np.searchsorted(prev_level, self.tree.parent[level])
            estimate = estimate[parents]
            max_error = max_error[parents] + self.tree.edge[level, None] * norms
            is_negative = self.anchors.labels[level, None] != labels
            needs_score = np.isinf(max_error) | is_negative & self._overlaps(
                level, estimate - max_error, estimate + max_error
            )
            scores = self._rescore(anchors[level], vectors, needs_score)
            estimate = np.where(needs_score, scores, estimate)
            max_error = np.where(needs_score, 0, max_error)
            prev_level = level

            in_window = (
                needs_score & is_negative & self._overlaps(level, scores, scores)
            )
            rows, candidates = np.nonzero(in_window)
            anchor_idx = level[rows]
            scores = scores[in_window][:, None]
            hit_idx, window_idx = np.nonzero(
                (scores >= self.lowest[anchor_idx])
                & (scores <= self.highest[anchor_idx])
            )
            windows = anchor_idx[hit_idx] * self.lowest.shape[1] + window_idx
            yield np.stack([windows, candidates[hit_idx], scores[hit_idx, 0]])

    def _overlaps(
        self, level: np.ndarray, min_scores: np.ndarray, max_scores: np.ndarray
    ) -> np.ndarray:
        has_overlap = np.zeros(min_scores.shape, bool)
        for low, high in zip(
            self.lowest[level].T[..., None], self.highest[level].T[..., None]
        ):
            has_overlap |= (max_scores >= low) & (min_scores <= high) & (low <= high)
        return has_overlap

    def _rescore(
        self, anchors: np.ndarray, vectors: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return a matrix with the exact score of every pair selected by `mask`."""
        self.rescored += (num_pairs := np.count_nonzero(mask))
        if num_pairs > _DENSE_FRACTION * mask.size:
            return clip_to_int64(anchors @ vectors.T)
        scores, (rows, columns) = np.zeros(mask.shape, np.int64), np.nonzero(mask)
        for start in range(0, num_pairs, _CHUNK):
            chunk = rows[start : start + _CHUNK], columns[start : start + _CHUNK]
            scores[chunk] = clip_to_int64(
                (anchors[chunk[0]] * vectors[chunk[1]]).sum(axis=1)
            )
        return scores
