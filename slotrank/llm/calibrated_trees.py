"""A calibrated gradient-boosted classifier for a bounded sample of dense features.

Trees are fitted by Newton boosting on binned features, once per cross-validation fold. Isotonic regression on the
out-of-fold scores then calibrates margins into probabilities.
"""

from typing import NamedTuple

import numpy as np

N_BINS = 32
N_FOLDS = 3

# Splits whose gains differ only by rounding error are tied; ties go to the lowest feature index.
_TIE_TOLERANCE = 1e-9


class TreeSettings(NamedTuple):
    rounds: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    l2: float = 1.0


class Forest(NamedTuple):
    """Complete binary trees, one per array row. A sample goes right if its feature exceeds the node's threshold."""

    base_margin: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.limits[trees, nodes])
        return self.base_margin + self.leaves[trees, nodes - n_internal].sum(axis=1)


class CalibratedTrees(NamedTuple):
    """One forest per fold, and the breakpoints of the non-decreasing mapping from margin to probability."""

    forests: list[Forest]
    margins: np.ndarray
    chances: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(
            np.mean([forest.margins(rows) for forest in self.forests], axis=0),
            self.margins,
            self.chances,
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ``N_BINS`` edges between distinct values, padded with infinity. The minimum gets its own bin."""
    distinct = np.unique(values)
    if len(distinct) > N_BINS:
        above_min = values[values > distinct[0]]
        cuts = np.unique(
            np.quantile(above_min, np.arange(N_BINS - 1) / (N_BINS - 1), method="lower")
        )
    else:
        cuts = distinct[1:]
    edges = (distinct[np.searchsorted(distinct, cuts) - 1] + cuts) / 2
    return np.pad(edges, (0, N_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, resid: np.ndarray, hess: np.ndarray, settings: TreeSettings
) -> tuple[np.ndarray, ...]:
    """Fit one tree to the residuals (negative gradients) and Hessians.

    Return each internal node's split feature and last left bin, the leaf values, and each row's leaf index.
    """
    nodes, splits = np.zeros(len(resid), np.intp), []
    for level in range(settings.depth):
        hist_indices = nodes * N_BINS + bins
        left_resid, left_hess = (
            np.stack(
                [
                    np.bincount(row, values, N_BINS << level).reshape(-1, N_BINS)
                    for row in hist_indices
                ],
                1,
            ).cumsum(2)
            for values in (resid, hess)
        )
        right_resid = left_resid[..., -1:] - left_resid
        right_hess = left_hess[..., -1:] - left_hess
        gain = left_resid**2 / (left_hess + settings.l2) + right_resid**2 / (
            right_hess + settings.l2
        )
        is_best = gain >= gain.max(axis=(1, 2), keepdims=True) * (1 - _TIE_TOLERANCE)
        features, split_bins = np.divmod(
            is_best.reshape(2**level, -1).argmax(axis=1), N_BINS
        )
        splits.append([features, split_bins])
        nodes = 2 * nodes + (
            bins[features[nodes], np.arange(len(nodes))] > split_bins[nodes]
        )
    leaf_resid, leaf_hess = (
        np.bincount(nodes, values, 2**settings.depth) for values in (resid, hess)
    )
    return (
        *np.hstack(splits),
        settings.learning_rate * leaf_resid / (leaf_hess + settings.l2),
        nodes,
    )


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, settings: TreeSettings = TreeSettings()
) -> Forest:
    """Fit gradient-boosted trees to 0/1 labels using log loss."""
    bin_edges = np.array([_compute_bin_edges(column) for column in rows.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    margins = np.full(len(labels), base_margin)
    trees = []
    for _ in range(settings.rounds):
        probs = 1 / (1 + np.exp(-margins))
        features, split_bins, leaves, leaf_indices = _grow_tree(
            bins, labels - probs, probs * (1 - probs), settings
        )
        margins += leaves[leaf_indices]
        trees.append((features, bin_edges[features, split_bins], leaves))
    return Forest(base_margin, *map(np.array, zip(*trees)))


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit least-squares isotonic regression by pooling adjacent violators (PAVA) and return its breakpoints."""
    distinct, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, total, size in zip(
        distinct.tolist(), np.bincount(inverse, labels).tolist(), counts.tolist()
    ):
        low = high
        while pools and pools[-1][2] * size >= total * pools[-1][3]:
            low, _, pooled_total, pooled_size = pools.pop()
            total, size = total + pooled_total, size + pooled_size
        pools.append((low, high, total, size))
    breakpoints = {
        end: total / size for low, high, total, size in pools for end in (low, high)
    } or {0.0: 0.0}
    return np.array(list(breakpoints)), np.array(list(breakpoints.values()))


def fit_calibrated_trees(
    rows: np.ndarray, labels: np.ndarray, settings: TreeSettings = TreeSettings()
) -> CalibratedTrees:
    """Fit and calibrate the classifier. Single-class data always predicts that label; empty data predicts 0."""
    folds = np.argsort(np.argsort(labels, kind="stable")) % N_FOLDS
    forests = [
        fit_forest(rows[folds != fold], labels[folds != fold], settings)
        for fold in range(N_FOLDS)
    ]
    out_of_fold_margins = np.zeros(len(labels))
    for fold, forest in enumerate(forests):
        out_of_fold_margins[folds == fold] = forest.margins(rows[folds == fold])
    return CalibratedTrees(forests, *fit_isotonic(out_of_fold_margins, labels))
