"""Gradient-boosted trees for binary classification, with isotonic calibration."""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2_PENALTY = 1.0
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. A row goes to the right child if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        node = np.zeros(len(rows), np.int64)
        row_idx = np.arange(len(rows))
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (rows[row_idx, self.features[node]] > self.thresholds[node])
            )
        return self.leaves[node - len(self.features)]


@dataclass(frozen=True)
class Classifier:
    """A tree ensemble with a monotonic calibration curve that maps margins (summed leaf values) to probabilities."""

    trees: tuple[Tree, ...]
    margins: np.ndarray
    probabilities: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return np.interp(
            _predict_margin(self.trees, rows), self.margins, self.probabilities
        )


def _predict_margin(trees: tuple[Tree, ...], rows: np.ndarray) -> np.ndarray:
    return sum((tree.predict(rows) for tree in trees), np.zeros(len(rows)))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return evenly sampled midpoints between distinct values. The last edge is infinite and means no split."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).round().astype(int)]


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Fit one tree as a Newton step, choosing each level's splits from gradient and Hessian histograms."""
    node = np.zeros(len(grad), np.int64)
    row_idx = np.arange(len(grad))
    features, thresholds = [], []
    for num_nodes in 2 ** np.arange(depth):
        hist_idx = bins + node * _BINS
        cum_grad, cum_hess = (
            np.stack(
                [
                    np.bincount(idx, values, num_nodes * _BINS).reshape(
                        num_nodes, _BINS
                    )
                    for idx in hist_idx
                ],
                1,
            ).cumsum(2)
            for values in (grad, hess)
        )
        scores = cum_grad**2 / (cum_hess + _L2_PENALTY) + (
            cum_grad[..., -1:] - cum_grad
        ) ** 2 / (cum_hess[..., -1:] - cum_hess + _L2_PENALTY)
        scores[..., -1] += _MIN_GAIN
        feature, split_bin = np.divmod(scores.reshape(num_nodes, -1).argmax(1), _BINS)
        features.append(feature)
        thresholds.append(edges[feature, split_bin])
        node = 2 * node + (bins[feature[node], row_idx] > split_bin[node])
    leaves = (
        -learning_rate
        * np.bincount(node, grad, 2**depth)
        / (np.bincount(node, hess, 2**depth) + _L2_PENALTY)
    )
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)


def _fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    depth: int,
    learning_rate: float,
) -> tuple[Tree, ...]:
    edges = np.stack([_bin_edges(column) for column in rows.T])
    bins = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ]
    )
    log_odds = np.full(len(rows), np.log(prior / (1 - prior)))
    trees = []
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        trees.append(
            _grow_tree(
                bins, edges, probs - labels, probs * (1 - probs), depth, learning_rate
            )
        )
        log_odds += trees[-1].predict(rows)
    return tuple(trees)


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) and return each block's mean margin and mean label, both increasing."""
    values, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    blocks = []
    for size, positives, margin_sum in zip(
        counts.tolist(),
        np.bincount(inverse, labels).tolist(),
        (values * counts).tolist(),
    ):
        while blocks and blocks[-1][1] * size >= positives * blocks[-1][0]:
            prev_block = blocks.pop()
            size = size + prev_block[0]
            positives = positives + prev_block[1]
            margin_sum = margin_sum + prev_block[2]
        blocks.append((size, positives, margin_sum))
    sizes, positives, margin_sums = np.array(blocks).T
    return margin_sums / sizes, positives / sizes


def fit_classifier(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.3,
    num_folds: int = 3,
) -> Classifier:
    """Fit boosted trees on all rows and calibrate them on out-of-fold margins.

    If either class has fewer than two rows, the model always predicts the positive rate, or 0 for empty input.
    """
    prior = labels.sum() / max(len(labels), 1)
    if min(labels.sum(), (~labels).sum()) < 2:
        return Classifier((), np.zeros(1), np.array([prior]))
    fold_ids = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % num_folds
    oof_margins = np.zeros(len(rows))
    for holdout in (fold_ids == fold for fold in range(num_folds)):
        oof_margins[holdout] = _predict_margin(
            _fit_boosted_trees(
                rows[~holdout], labels[~holdout], prior, trees, depth, learning_rate
            ),
            rows[holdout],
        )
    return Classifier(
        _fit_boosted_trees(rows, labels, prior, trees, depth, learning_rate),
        *fit_isotonic(oof_margins, labels)
    )
