"""Cluster cases by their symptoms to identify clinical presentations."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.dictionary import SYMPTOMS
from caseload.functions import cohorts
from caseload.operators.aggregate import group_count
from caseload.operators.rows import create_local_df

log = logging.getLogger(__name__)

_RESTARTS = 24
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class ClusterProfile:
    """A cluster's case count and the prevalence of each symptom within it."""

    cluster: int
    cases: int
    shares: dict[str, float]


@dataclass(frozen=True)
class ClusteringResult:
    """Each case's `cluster` and squared `distance` to its centroid, plus the cluster profiles."""

    cases: DataFrame
    presentations: list[ClusterProfile]


def symptom_clusters(
    cases: DataFrame, num_clusters: int = 4, seed: int = 0
) -> ClusteringResult:
    """Cluster cases with k-means on their symptom flags; cluster 0 is the largest.

    Thirteen flags allow at most 8,192 distinct patterns. Spark counts the cases per pattern, and
    weighted k-means runs on the driver. The same bound makes the assignments safe to broadcast.
    """
    patterns_df = cases.select("src_seq", cohorts.flag_mask(SYMPTOMS).alias("pattern"))
    pattern_counts = np.array(
        sorted(group_count(patterns_df, ["pattern"]).collect()), dtype=np.int64
    )
    patterns, weights = pattern_counts.reshape(-1, 2).T
    points = (patterns[:, None] >> np.arange(len(SYMPTOMS)) & 1).astype(float)

    assignments, profiles = [], []
    if len(points):
        labels = _fit_best_k_means(
            points, weights, min(num_clusters, len(points)), seed
        )
        centroids = _compute_centroids(points, weights, labels)
        distances = ((points - centroids[labels]) ** 2).sum(axis=1)
        rows = zip(patterns.tolist(), labels.tolist(), distances.tolist())
        assignments = [
            dict(zip(("pattern", "cluster", "distance"), row)) for row in rows
        ]
        profiles = [
            ClusterProfile(
                label,
                int(weights[labels == label].sum()),
                dict(zip(SYMPTOMS, centroid)),
            )
            for label, centroid in enumerate(centroids.tolist())
        ]
    for profile in profiles:
        shares = ", ".join(
            f"{name} {share:.0%}" for name, share in profile.shares.items()
        )
        log.info("Cluster %d has %d cases: %s", profile.cluster, profile.cases, shares)

    lookup_df = create_local_df(
        cases.sparkSession, assignments, "pattern int, cluster int, distance double"
    )
    clustered_df = patterns_df.join(F.broadcast(lookup_df), "pattern").select(
        "src_seq", F.bit_count("pattern").alias("symptoms"), "cluster", "distance"
    )
    return ClusteringResult(clustered_df, profiles)


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    membership = np.eye(labels.max() + 1)[labels].T * weights
    return membership @ points / membership.sum(axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _fit_best_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the labels of the lowest-inertia restart, numbered by descending cluster size."""
    rng = np.random.default_rng(seed)

    def inertia(labels: np.ndarray) -> float:
        return weights @ (
            (points - _compute_centroids(points, weights, labels)[labels]) ** 2
        ).sum(axis=1)

    best_labels = min(
        (_fit_k_means(points, weights, k, rng) for _ in range(_RESTARTS)), key=inertia
    )
    size_order = np.argsort(-np.bincount(best_labels, weights), kind="stable")
    return np.argsort(size_order)[best_labels]


def _fit_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding, stopping early if a cluster would be empty."""
    centroids = []
    sampling_weights = weights.astype(float)
    for _ in range(k):
        centroids.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(
            points, np.array(centroids)
        ).min(axis=1)

    labels = _squared_distances(points, np.array(centroids)).argmin(axis=1)
    for _ in range(_MAX_ITERATIONS):
        new_labels = _squared_distances(
            points, _compute_centroids(points, weights, labels)
        ).argmin(axis=1)
        if np.array_equal(new_labels, labels) or len(np.unique(new_labels)) < k:
            return labels
        labels = new_labels
    log.warning(
        "A start of the clustering had not settled after %d steps", _MAX_ITERATIONS
    )
    return labels
