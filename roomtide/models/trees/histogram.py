"""Histogram-based gradient boosting for models whose training rows fit in one task.

Uses second-order boosting with learned default directions for missing values (Chen and Guestrin, 2016).
The models in a task are trained as a batch, so every array operation is vectorized across them.
When Java can be compiled, Spark runs the same algorithm with the faster UDF in ``compiled``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from roomtide.models.trees.forest import Forest
from roomtide.models.trees.splits import HistogramLayout, Splits, compute_leaf_values
from roomtide.settings import TreeSettings

# Exclusive upper bound for row hashes (``ticket``) and the per-tree sampling hashes derived from them.
SAMPLING_HASH_RANGE = 2**31


class TrainingSet(NamedTuple):
    """One model's deduplicated training rows, random seed and initial log prediction."""

    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray
    ticket: np.ndarray
    seed: int
    intercept: float


def draw_tree_subsamples(
    seed: int, num_features: int, params: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Draw each tree's hash multiplier for row subsampling and mask for feature subsampling."""
    rng = np.random.RandomState(seed)
    multipliers = (
        rng.randint(SAMPLING_HASH_RANGE, size=params.trees, dtype=np.int64) | 1
    )
    permutations = rng.random_sample((params.trees, num_features)).argsort(axis=1)
    return multipliers, permutations < max(1, int(num_features * params.feature_share))


def _compute_bin_edges(
    values: np.ndarray, weight: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return edges for one bin per distinct value, or for weighted quantile bins if that exceeds ``max_bins``."""
    is_present = ~np.isnan(values)
    unique_values = np.unique(values[is_present])
    if len(unique_values) <= max_bins:
        return unique_values[:-1]
    value_weights = np.bincount(
        unique_values.searchsorted(values[is_present]), weight[is_present]
    )
    bin_idx = np.floor(
        (value_weights.cumsum() - value_weights / 2) * max_bins / value_weights.sum()
    )
    return unique_values[:-1][np.diff(bin_idx) > 0]


def compute_feature_bin_edges(data: TrainingSet, max_bins: int) -> list[np.ndarray]:
    """Compute the bin edges of each feature in a training set."""
    return [
        _compute_bin_edges(values, data.weight, max_bins)
        for values in data.x.astype(np.float32).T
    ]


def compute_grad_hess(
    y_pred: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray,
    sampling_hash: np.ndarray,
    params: TreeSettings,
) -> np.ndarray:
    """Return each row's Poisson loss gradient (real part) and Hessian (imaginary part), or 0 if it is not sampled.

    The Hessian is inflated by ``exp(max_delta_step)`` and steps are capped at ``max_delta_step``, the
    usual guard against overshooting when the predicted mean is small.
    """
    grad_hess = y_pred * (1 + 1j * np.exp(params.max_delta_step)) - y
    grad_hess *= weight * (
        sampling_hash & (SAMPLING_HASH_RANGE - 1)
        < params.row_share * SAMPLING_HASH_RANGE
    )
    return grad_hess


class _ModelBatch:
    """The concatenated, binned training rows of several models."""

    def __init__(self, training_sets: list[TrainingSet], max_bins: int):
        self.cuts = [
            compute_feature_bin_edges(data, max_bins) for data in training_sets
        ]
        self.cells = HistogramLayout(
            [max(map(len, feature_edges)) for feature_edges in zip(*self.cuts)]
        )
        self.rows = np.concatenate(
            [
                self.cells.of_rows(data.x, edges)
                for data, edges in zip(training_sets, self.cuts)
            ]
        )
        self.sizes = [len(data.y) for data in training_sets]
        self.model = np.repeat(np.arange(len(training_sets)), self.sizes)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._root_places = np.ascontiguousarray(
            self.rows.T + self.model * self.cells.count
        )

    def make_exact(self, grad_hess: np.ndarray) -> np.ndarray:
        """Round ``grad_hess`` in place to the precision of each model's sums and return a per-model overflow mask.

        Values of overflowing models are set to 0. All sums are then exact, so a bin emptied by histogram
        subtraction is exactly zero.
        """
        abs_sums = np.add.reduceat(abs(grad_hess.view(float)), 2 * self._starts)
        overflows = ~np.isfinite(8 * abs_sums)
        rounding_offset = (np.ldexp(3.0, np.frexp(abs_sums)[1]) * (1 + 1j)).repeat(
            self.sizes
        )
        grad_hess += rounding_offset
        grad_hess -= rounding_offset
        grad_hess[overflows.repeat(self.sizes)] = 0
        return overflows

    def grow_trees(
        self, grad_hess: np.ndarray, feature_mask: np.ndarray, params: TreeSettings
    ) -> tuple[Splits, np.ndarray, np.ndarray]:
        """Grow one tree per model; return the splits, per-leaf gradient and Hessian sums, and each row's leaf index.

        The child with the smaller Hessian sum gets a new node ID, while its sibling keeps the parent's.
        Only the moved rows are aggregated again; the sibling is derived by histogram subtraction.
        ``position`` maps each node ID to its position within the tree level.
        """
        layout = self.cells
        num_models = len(feature_mask)
        feature_mask = feature_mask.take(self.cells.feature, axis=1)
        node_ids = self.model.copy()
        position = np.arange(num_models)
        totals = np.add.reduceat(grad_hess, self._starts)
        histograms = np.zeros(
            (num_models << params.max_depth - 1, layout.count), complex
        )
        for bin_idx in self._root_places:
            np.add.at(histograms.ravel(), bin_idx, grad_hess)
        splits_by_level = []
        for level in range(params.max_depth):
            num_nodes, node_order = len(totals), position.argsort().reshape(
                num_models, -1
            )
            splits = layout.best_splits(
                histograms[:num_nodes], totals, feature_mask, params
            )
            splits_by_level.append([array[node_order] for array in splits])
            right_is_smaller = 2 * splits.left.imag >= totals.imag
            moved_totals = np.where(right_is_smaller, totals - splits.left, splits.left)
            moved_idx = (
                layout.go_right(self.rows, node_ids, splits)
                == right_is_smaller.take(node_ids)
            ).nonzero()[0]
            node_ids[moved_idx] = new_node_ids = node_ids.take(moved_idx) + num_nodes
            totals = np.concatenate([totals - moved_totals, moved_totals])
            position = np.concatenate(
                [2 * position + ~right_is_smaller, 2 * position + right_is_smaller]
            )
            if level + 1 < params.max_depth:
                layout.add(
                    histograms,
                    self.rows.take(moved_idx, axis=0),
                    new_node_ids,
                    grad_hess.take(moved_idx),
                )
                histograms[:num_nodes] -= histograms[num_nodes : 2 * num_nodes]
        leaf_totals = totals[position.argsort()].reshape(num_models, -1)
        return (
            Splits(*map(np.hstack, zip(*splits_by_level))),
            leaf_totals,
            position.take(node_ids),
        )


def grow_forests(
    training_sets: list[TrainingSet], params: TreeSettings
) -> list[Forest]:
    """Train one Poisson forest per training set. All sets must have the same features."""
    batch = _ModelBatch(training_sets, params.max_bins)
    y, weight, row_hash = map(
        np.concatenate,
        zip(*((data.y, data.weight, data.ticket) for data in training_sets)),
    )
    subsamples = (
        draw_tree_subsamples(data.seed, data.x.shape[1], params)
        for data in training_sets
    )
    y_pred = np.exp([data.intercept for data in training_sets]).repeat(batch.sizes)
    trees = []
    for multipliers, feature_mask in zip(
        *(np.stack(arrays, axis=1) for arrays in zip(*subsamples))
    ):
        grad_hess = compute_grad_hess(
            y_pred, y, weight, row_hash * multipliers.repeat(batch.sizes), params
        )
        overflows = batch.make_exact(grad_hess)
        splits, leaf_totals, leaf_idx = batch.grow_trees(
            grad_hess, feature_mask, params
        )
        y_pred *= np.exp(compute_leaf_values(leaf_totals, params)).take(leaf_idx)
        leaf_totals.imag[overflows] = np.inf
        trees.append((leaf_totals, *splits))
    by_model = zip(batch.cuts, *(np.stack(arrays, axis=1) for arrays in zip(*trees)))
    return [
        batch.cells.as_forest(edges, Splits(*splits), leaf_totals, params)
        for edges, leaf_totals, *splits in by_model
    ]
