"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row. Node n has children 2n + 1 and 2n + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, samples: np.ndarray) -> np.ndarray:
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        num_internal = self.features.shape[1]
        total = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(samples), np.intp)
            for _ in range(num_internal.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[row_offsets + features[node]] > thresholds[node])
                )
            total += leaves[node - num_internal]
        return total


def fit(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 200,
    depth: int = 6,
    learning_rate: float = 0.15,
    samples_per_tree: int = 2500,
    seed: int = 0,
) -> Forest:
    """Fit a tree ensemble by Newton boosting on the logistic loss.

    Each tree is trained on about `samples_per_tree` samples. Samples with larger gradients are more
    likely to be drawn, and inverse probability weighting corrects for the sampling bias.
    """
    rng = np.random.default_rng(seed)
    bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    binned = [
        np.searchsorted(edges, column).astype(np.uint8)
        for edges, column in zip(bin_edges, samples.T)
    ]
    binned = np.stack(binned, axis=1)
    logits, fitted_trees = np.zeros(len(samples)), []
    for _ in range(trees):
        probs = 1 / (1 + np.exp(-logits))
        residuals, hessians = labels - probs, probs * (1 - probs)
        importance = np.abs(residuals) + 1e-4
        sample_probs = np.minimum(importance * samples_per_tree / importance.sum(), 1)
        sampled = np.flatnonzero(rng.random(len(samples)) < sample_probs)
        weighted = (
            values[sampled] / sample_probs[sampled] for values in (residuals, hessians)
        )
        features, bins, leaves = _grow_tree(binned[sampled], *weighted, depth)
        fitted_trees.append(
            (features, bin_edges[features, bins], learning_rate * leaves)
        )
        logits += Forest(*(array[None] for array in fitted_trees[-1])).logits(samples)
    return Forest(*map(np.stack, zip(*fitted_trees)))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges, damping counts so a dominant value uses few bins."""
    values, counts = np.unique(column, return_counts=True)
    cum_weights = np.cumsum(np.sqrt(counts))
    return values[
        np.searchsorted(cum_weights, np.linspace(0, cum_weights[-1], _NUM_BINS))
    ]


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return its split features, split bins (last on the left) and leaf values."""
    n_samples, n_features = binned.shape
    feature_bins = binned + np.arange(n_features) * _NUM_BINS
    hist_weights = [np.repeat(values, n_features) for values in (residuals, hessians)]
    node, splits = np.zeros(n_samples, np.intp), []
    for level in range(depth):
        hist_idx = (feature_bins + node[:, None] * n_features * _NUM_BINS).ravel()
        g, h = (
            np.bincount(hist_idx, values, n_features * _NUM_BINS << level)
            .reshape(-1, n_features, _NUM_BINS)
            .cumsum(2)
            for values in hist_weights
        )
        gain = g**2 / (h + _L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _L2_PENALTY
        )
        feature, split_bin = np.divmod(
            gain.reshape(1 << level, -1).argmax(axis=1), _NUM_BINS
        )
        splits.append((feature, split_bin))
        node = 2 * node + (
            binned[np.arange(n_samples), feature[node]] > split_bin[node]
        )
    g, h = (np.bincount(node, values, 1 << depth) for values in (residuals, hessians))
    return *map(np.concatenate, zip(*splits)), g / (h + _L2_PENALTY)
