"""Gradient-boosted trees for binary classification, stored as NumPy arrays for in-task scoring.

Scoring in the task that parsed the pages avoids a JVM round trip for every node.
"""

from dataclasses import dataclass

import numpy as np

from barloom.llm.training import sigmoid

_NUM_BINS = 32
_L2_REGULARIZATION = 5.0
# Confidently misclassified rows have a near-zero Hessian, so a full Newton step would overshoot.
_MAX_DELTA_STEP = 3.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``i`` has children ``2 i`` and ``2 i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        *,
        trees: int = 100,
        depth: int = 6,
        learning_rate: float = 0.4,
        rows_per_tree: int = 6_000,
        seed: int = 0,
    ) -> "BoostedTrees":
        """Fit the model by Newton boosting on the logistic loss, with histogram-based splits.

        Each tree's splits are chosen from about ``rows_per_tree`` rows, sampled by gradient
        magnitude and weighted by inverse probability. Leaf values are then computed from all rows.
        """
        rng = np.random.default_rng(seed)
        quantile_levels = np.arange(1, _NUM_BINS) / _NUM_BINS
        edges = np.array(
            [_compute_bin_edges(column, quantile_levels) for column in samples.T]
        )
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)], np.uint8
        )
        binned = np.ascontiguousarray(binned.T)
        margins, ensemble = np.zeros(len(samples)), []
        for _ in range(trees):
            predictions = sigmoid(margins)
            gradients, hessians = predictions - labels, predictions * (1 - predictions)
            sample_probs = np.minimum(
                1, rows_per_tree * np.abs(gradients) / (np.abs(gradients).sum() + 1e-12)
            )
            sample_indices = np.flatnonzero(rng.random(len(samples)) < sample_probs)
            weighted = (
                values[sample_indices] / sample_probs[sample_indices]
                for values in (gradients, hessians)
            )
            features, bins = _grow_tree(binned[sample_indices], *weighted, depth)
            thresholds = edges[features, bins]
            leaf_indices = _find_leaf_indices(samples, features, thresholds)
            grad_sum = np.bincount(leaf_indices, gradients, len(bins))
            hess_sum = np.bincount(leaf_indices, hessians, len(bins))
            steps = np.clip(
                -grad_sum / (hess_sum + _L2_REGULARIZATION),
                -_MAX_DELTA_STEP,
                _MAX_DELTA_STEP,
            )
            ensemble.append((features, thresholds, learning_rate * steps))
            margins += learning_rate * steps[leaf_indices]
        return cls(*map(np.array, zip(*ensemble, strict=True)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        trees = zip(self.features, self.thresholds, self.leaves, strict=True)
        return sum(
            leaves.take(_find_leaf_indices(samples, *splits))
            for *splits, leaves in trees
        )


def _compute_bin_edges(column: np.ndarray, quantile_levels: np.ndarray) -> np.ndarray:
    """Return the upper bin edges. Rare values at either extreme also get a bin."""
    interior = column[(column > column.min()) & (column < column.max())]
    quantiles = np.quantile(
        np.append(interior, column.min()), quantile_levels[1:], method="lower"
    )
    return np.concatenate([[column.min()], quantiles, [np.inf]], dtype=np.float32)


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple:
    n_samples, n_features = binned.shape
    flat_bins = binned + np.arange(n_features) * _NUM_BINS
    weights = [np.repeat(values, n_features) for values in (gradients, hessians)]
    features, bins = np.zeros((2, 1 << depth), np.intp)
    nodes = np.zeros(n_samples, np.intp)
    for level in range(depth):
        n_nodes = 1 << level
        hist_indices = (flat_bins + nodes[:, None] * (n_features * _NUM_BINS)).ravel()
        grad_sum, hess_sum = (
            np.bincount(hist_indices, values, n_nodes * n_features * _NUM_BINS)
            .reshape(n_nodes, n_features, _NUM_BINS)
            .cumsum(2)
            for values in weights
        )
        gain = grad_sum**2 / (hess_sum + _L2_REGULARIZATION)
        grad_sum = grad_sum[..., -1:] - grad_sum
        hess_sum = hess_sum[..., -1:] - hess_sum
        gain += grad_sum**2 / (hess_sum + _L2_REGULARIZATION)
        best_feature, best_bin = np.divmod(
            gain.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
        )
        features[n_nodes : 2 * n_nodes], bins[n_nodes : 2 * n_nodes] = (
            best_feature,
            best_bin,
        )
        nodes = 2 * nodes + (
            binned[np.arange(n_samples), best_feature[nodes]] > best_bin[nodes]
        )
    return features, bins


def _find_leaf_indices(
    samples: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the index of the leaf that each sample falls into."""
    row_offsets = np.arange(len(samples)) * samples.shape[1]
    nodes = np.ones(len(samples), np.intp)
    for _ in range(len(features).bit_length() - 1):
        nodes += nodes + (
            samples.take(row_offsets + features.take(nodes)) > thresholds.take(nodes)
        )
    return nodes - len(features)
